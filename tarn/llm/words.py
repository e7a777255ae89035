"""Vectorised word tokenisation and n-gram hashing for batches of texts."""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from tarn.llm.batches import make_binary_array, get_binary_buffers, owners

# Word character classes. Both match every non-ASCII character, so they can be applied directly to UTF-8 bytes.
NOT_SPACE = r"[^\x20\x09-\x0D]"
LOWER_CASE_OR_DIGIT = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]"

# Odd multipliers with well-mixed bits, from the SplitMix64 generator.
HASH_MULTIPLIERS = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9))


@dataclass(frozen=True)
class Words:
    """A tokenised batch. Word `k` is `data[starts[k]:ends[k]]`, and text `i` has words `bounds[i]:bounds[i + 1]`."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def split(
        cls, texts: pa.Array, char_class: str = NOT_SPACE, lower: bool = False
    ) -> Words:
        """Tokenise texts into maximal runs of `char_class`. If `lower` is set, lowercase ASCII letters first."""
        text_offsets, data = get_binary_buffers(texts)
        data = data.tobytes().lower() if lower else data.tobytes()
        word_bytes = set(b"".join(re.findall(char_class.encode(), bytes(range(256)))))
        in_word = np.frombuffer(
            data.translate(bytes(byte in word_bytes for byte in range(256))), bool
        )
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[text_offsets] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        return cls(data, starts, ends, np.searchsorted(starts, text_offsets))

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return owners(self.bounds)

    def remaining(self) -> np.ndarray:
        """Return the number of words from each word to the end of its text, inclusive."""
        return np.repeat(self.bounds[1:], self.counts) - np.arange(len(self.starts))

    def spelled(self) -> pa.Array:
        """Return the words as an Arrow binary array."""
        offsets = np.append(np.column_stack([self.starts, self.ends]), len(self.data))
        return make_binary_array(offsets, self.data).take(
            np.arange(0, len(offsets) - 1, 2)
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash per word. Words of up to 15 bytes (nearly all) are read as two integers and mixed."""
        sizes = self.ends - self.starts
        uint64_view = np.ndarray(
            len(self.data) + 8, "<u8", self.data + bytes(16), strides=1
        )
        byte_masks = np.array([256**count - 1 for count in range(9)], np.uint64)
        head = uint64_view[self.starts] & byte_masks[np.minimum(sizes, 8)]
        tail = uint64_view[self.starts + 8] & byte_masks[np.clip(sizes - 8, 0, 7)]
        hashes = combine(
            combine(combine(sizes.astype(np.uint64), head), np.uint64(0)), tail
        )
        long_indices = np.flatnonzero(sizes > 15)
        spans = zip(
            self.starts[long_indices].tolist(), self.ends[long_indices].tolist()
        )
        hashes[long_indices] = np.fromiter(
            (xxhash.xxh3_64_intdigest(self.data[start:end]) for start, end in spans),
            np.uint64,
        )
        return hashes


def combine(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine two arrays of 64-bit values element-wise into order-dependent hashes."""
    mixed = first * HASH_MULTIPLIERS[0] + second
    mixed ^= mixed >> np.uint64(32)
    mixed *= HASH_MULTIPLIERS[1]
    mixed ^= mixed >> np.uint64(29)
    return mixed


def sliding_window_reduce(
    reducer: np.ufunc, values: np.ndarray, width: int
) -> np.ndarray:
    """Reduce each sliding window of `width` values by repeatedly merging two shorter, possibly overlapping windows.

    With `combine` this hashes every n-gram, and with `np.minimum` it computes a rolling minimum.
    """
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = reducer(values[:-step], values[step:])
        current_width += step
    return values
