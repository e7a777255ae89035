"""Language-independent line features for the quality model: character and word statistics, and repetition."""

from __future__ import annotations

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tarn.llm.batches import get_binary_buffers, owners, run_start_mask, segment_sums
from tarn.llm.words import Words, combine, sliding_window_reduce

# Each class's fraction of a line's bytes is a feature. Non-ASCII letters count as lower case, the implicit remainder.
BYTE_CLASSES = {
    "upper": string.ascii_uppercase,
    "digit": string.digits,
    "space": string.whitespace,
    "stop": ".",
    "pause": ",;:",
    "exclamation": "!?",
    "symbol": "#$%&*+/<=>@[\\]^_`{|}~",
}
SHORT_WORD_BYTES, LONG_WORD_BYTES = 3, 20

FEATURES = (
    *BYTE_CLASSES,
    "log_words",
    "log_word_length",
    "short_words",
    "long_words",
    "starts_upper",
    "ends_sentence",
    "distinct_words",
    "repeated_trigrams",
    "repeated_line",
)


class LineFeatures(NamedTuple):
    """Features of the non-blank lines in a batch. The lines of text `i` are rows `bounds[i]:bounds[i + 1]`."""

    bounds: np.ndarray
    numbers: np.ndarray
    lengths: np.ndarray
    features: np.ndarray


def extract_line_features(texts: pa.Array) -> LineFeatures:
    """Return the line number, length in code points and `FEATURES` of each non-blank line."""
    split_texts = pc.split_pattern(texts, "\n")
    trimmed_lines = pc.ascii_trim_whitespace(split_texts.flatten())
    text_offsets = split_texts.offsets.to_numpy()
    non_blank_indices = np.flatnonzero(pc.binary_length(trimmed_lines).to_numpy())
    lines = trimmed_lines.take(non_blank_indices)
    text_indices = owners(text_offsets)[non_blank_indices]
    features = (
        np.column_stack(_compute_features(lines, text_indices))
        if len(lines)
        else np.zeros((0, len(FEATURES)))
    )
    offsets = np.searchsorted(non_blank_indices, text_offsets)
    return LineFeatures(
        offsets,
        non_blank_indices - text_offsets[text_indices],
        pc.utf8_length(lines).to_numpy(),
        features,
    )


def add_neighbour_features(features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Append the previous and next lines' features and a bias term. A missing neighbour defaults to the line itself."""
    rows = np.arange(len(features))
    text_indices = owners(offsets)
    prev_rows = np.maximum(rows - 1, offsets[text_indices])
    next_rows = np.minimum(rows + 1, offsets[text_indices + 1] - 1)
    return np.column_stack(
        [features, features[prev_rows], features[next_rows], np.ones(len(rows))]
    )


def _compute_features(lines: pa.Array, text_indices: np.ndarray) -> list[np.ndarray]:
    words, (byte_offsets, data) = Words.split(lines), get_binary_buffers(lines)
    line_sizes = np.diff(byte_offsets)
    word_sizes = words.ends - words.starts
    hashes = words.hashes()

    def byte_fraction(class_chars: str) -> np.ndarray:
        in_class = np.frombuffer(
            words.data.translate(
                bytes(chr(byte) in class_chars for byte in range(256))
            ),
            bool,
        )
        return (
            np.diff(np.searchsorted(np.flatnonzero(in_class), byte_offsets))
            / line_sizes
        )

    def mean_per_line(word_values: np.ndarray) -> np.ndarray:
        return segment_sums(word_values, words.bounds) / words.counts

    line_indices = words.owners()
    trigram_starts = np.flatnonzero(words.remaining() >= 3)
    is_repeated = np.zeros(len(hashes), bool)
    is_repeated[trigram_starts] = (
        _count_occurrences(
            sliding_window_reduce(combine, hashes, 3)[trigram_starts],
            text_indices[line_indices[trigram_starts]],
        )
        > 1
    )
    line_codes = lines.dictionary_encode().indices.to_numpy().astype(np.uint64)
    return [
        *map(byte_fraction, BYTE_CLASSES.values()),
        np.log(words.counts),
        np.log(mean_per_line(word_sizes)),
        mean_per_line(word_sizes <= SHORT_WORD_BYTES),
        mean_per_line(word_sizes > LONG_WORD_BYTES),
        np.isin(data[byte_offsets[:-1]], list(string.ascii_uppercase.encode())),
        np.isin(data[byte_offsets[1:] - 1], list(b'.!?"')),
        np.add.reduceat(1 / _count_occurrences(hashes, line_indices), words.bounds[:-1])
        / words.counts,
        segment_sums(is_repeated, words.bounds) / np.maximum(words.counts - 2, 1),
        1 - 1 / _count_occurrences(line_codes, text_indices),
    ]


def _count_occurrences(hashes: np.ndarray, group_ids: np.ndarray) -> np.ndarray:
    """Return the number of times each hash occurs within its group."""
    keys = combine(hashes, group_ids.astype(np.uint64))
    order = np.argsort(keys)
    run_lengths = np.diff(np.flatnonzero(run_start_mask(keys[order])), append=len(keys))
    counts = np.empty(len(keys), np.int64)
    counts[order] = np.repeat(run_lengths, run_lengths)
    return counts
