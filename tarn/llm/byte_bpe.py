"""Byte-level BPE with the `tokenizers` library over Arrow batches.

The library operates on text, so each byte is mapped to a printable character, and a rank file is converted into a
vocabulary and merges over that alphabet. Decoding maps the characters back to bytes and concatenates all of a text's
bytes before reading them as UTF-8, since a token may end in the middle of a character. No shuffle is required.
"""

from __future__ import annotations

import base64
import os
import string
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, pre_tokenizers

from tarn.llm.batches import (
    sizes_to_offsets,
    make_binary_array,
    get_binary_buffers,
    make_list_array,
    map_texts,
    chunk_by_size,
    make_struct_array,
)
from tarn.llm.columns import with_struct_fields

DEFAULT_RANK_FILE = "byte_bpe_50k.tiktoken"
# Bytes that map to their own code point. The rest are assigned code points from 256 upwards, in order.
PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
# Non-ASCII whitespace, plus the separator characters that some regex engines treat as whitespace.
OTHER_SPACES = "\x1c\x1d\x1e\x1f\x85\xa0\u1680\u2028\u2029\u202f\u205f\u3000" + "".join(
    map(chr, range(0x2000, 0x200B))
)

# Words are deduplicated within a chunk of this size, so each distinct word is encoded once.
ENCODE_CHUNK_BYTES = 2 * 2**20
# The library needs a few hundred bytes of memory per input byte in a single call.
BYTES_PER_TOKENIZER_CALL = 2**11
WORDS_PER_RUN = 64
DECODE_CHUNK_TOKENS = 2**19


def build_byte_alphabet() -> list[str]:
    """Return the character that represents each of the 256 byte values."""
    spare_code_points = iter(range(256, 512))
    return [
        chr(byte if byte in PRINTABLE_BYTES else next(spare_code_points))
        for byte in range(256)
    ]


def load_tokenizer(rank_file: str | None = None) -> Tokenizer:
    """Load a tokenizer from a file of base64 tokens and their ranks, by default the one in `TOKENIZER_DIR`.

    A rank file lists no merges: any two tokens that concatenate to a third may merge, at the rank of the third. Text is
    pre-tokenized by the library's byte-level regex into contractions and runs of letters, digits, symbols or whitespace.
    """
    path = (
        Path(rank_file)
        if rank_file
        else Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANK_FILE)
    )
    alphabet = build_byte_alphabet()
    entries = (line.split() for line in path.read_bytes().splitlines() if line)
    ranks = {
        base64.b64decode(token).decode("latin-1").translate(alphabet): int(rank)
        for token, rank in entries
    }
    if not all(char in ranks for char in alphabet):
        raise ValueError(f"{path} does not rank every single byte")
    merges = [
        (token[:split_at], token[split_at:])
        for token in sorted(ranks, key=ranks.get)
        for split_at in range(1, len(token))
        if token[:split_at] in ranks and token[split_at:] in ranks
    ]
    tokenizer = Tokenizer(models.BPE(ranks, merges, ignore_merges=True))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    return tokenizer


class ByteBpe:
    """Encodes and decodes columns with a broadcast byte-level tokenizer. There are no special tokens."""

    def __init__(self, spark: SparkSession, tokenizer: Tokenizer) -> None:
        self._tokenizer = spark.sparkContext.broadcast(tokenizer)
        self._token_bytes = spark.sparkContext.broadcast(_token_bytes(tokenizer))

    def encode(
        self, docs: DataFrame, offsets: bool = True, decoded: bool = False
    ) -> DataFrame:
        """Add the `token_ids` of each `text`, without truncation. A null or empty text has no tokens.

        With `offsets`, also add `token_starts` and `token_ends` as zero-based, end-exclusive code point offsets.
        A token that contains only part of a character spans that whole character. With `decoded`, add a `decoded`
        column holding the `decode_bytes` of the ids, which avoids sending them to a second Python worker.
        """
        tokenizer = self._tokenizer
        token_bytes = self._token_bytes
        field_types = {"token_ids": "array<int>"}
        field_types |= (
            {"token_starts": "array<int>", "token_ends": "array<int>"}
            if offsets
            else {}
        )
        field_types |= {"decoded": "binary"} if decoded else {}

        def encode(texts: pa.Array) -> pa.Array:
            fields = _encode(
                tokenizer.value,
                pc.binary_length(token_bytes.value).to_numpy(),
                texts,
                offsets,
            )
            if decoded:
                fields["decoded"] = _decode(token_bytes.value, fields["token_ids"])
            return make_struct_array(**fields)

        result_type = f"struct<{', '.join(f'{name}: {data_type}' for name, data_type in field_types.items())}>"
        return with_struct_fields(
            docs, map_texts(encode, F.col("text"), result_type, ENCODE_CHUNK_BYTES)
        )

    def decode_bytes(self, token_ids: Column) -> Column:
        """Decode an array of token ids to bytes. A null array is treated as empty; an unknown or null id is an error."""
        token_bytes = self._token_bytes

        def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in batches:
                for chunk in chunk_by_size(_list_sizes(batch), DECODE_CHUNK_TOKENS):
                    yield _decode(token_bytes.value, batch[chunk])

        return F.arrow_udf(decode, "binary")(token_ids)

    def decode(self, token_ids: Column) -> Column:
        """Decode an array of token ids to text, replacing incomplete UTF-8 sequences with U+FFFD."""
        return F.make_valid_utf8(self.decode_bytes(token_ids).cast("string"))


def _token_bytes(tokenizer: Tokenizer) -> pa.Array:
    """Build a lookup array from token id to bytes by inverting the byte alphabet."""
    char_to_byte = {ord(char): byte for byte, char in enumerate(build_byte_alphabet())}
    id_to_token = {
        token_id: token
        for token, token_id in tokenizer.get_vocab(with_added_tokens=False).items()
    }
    id_to_bytes = {
        token_id: token.translate(char_to_byte).encode("latin-1")
        for token_id, token in id_to_token.items()
    }
    return pa.array(
        [id_to_bytes.get(token_id) for token_id in range(max(id_to_bytes) + 1)],
        pa.binary(),
    )


def _encode(
    tokenizer: Tokenizer, token_sizes: np.ndarray, texts: pa.Array, offsets: bool
) -> dict[str, pa.Array]:
    text_bounds, data = get_binary_buffers(texts)
    split_mask = _find_safe_split_points(data)
    split_mask[text_bounds] = True
    word_bounds = np.flatnonzero(split_mask)
    words = make_binary_array(word_bounds, data).dictionary_encode()
    ids_per_word = _encode_words(tokenizer, token_sizes, words.dictionary).take(
        words.indices
    )
    ids = ids_per_word.values.to_numpy()
    bounds = ids_per_word.offsets.to_numpy()[np.searchsorted(word_bounds, text_bounds)]
    fields = {"token_ids": ids}
    if offsets:
        fields["token_starts"], fields["token_ends"] = _compute_char_offsets(
            data, token_sizes[ids], bounds
        )
    return {name: make_list_array(bounds, values) for name, values in fields.items()}


def _decode(token_bytes: pa.Array, token_ids: pa.Array) -> pa.Array:
    tokens = token_bytes.take(token_ids.flatten())
    if tokens.null_count:
        raise ValueError("an id is null or not in the vocabulary")
    return pc.binary_join(
        make_list_array(sizes_to_offsets(_list_sizes(token_ids)), tokens), b""
    )


def _list_sizes(values: pa.Array) -> np.ndarray:
    return pc.list_value_length(values).fill_null(0).to_numpy()


def _find_safe_split_points(data: np.ndarray) -> np.ndarray:
    """Return a mask of the byte boundaries that no match or lookahead of the pre-tokenizer regex can cross.

    A boundary is safe where whitespace begins, and where punctuation follows a letter or a digit.
    """

    def is_in(values: bytes) -> np.ndarray:
        return np.frombuffer(
            data.tobytes().translate(bytes(byte in values for byte in range(256))), bool
        )

    may_end_space = is_in(
        bytes(space.encode()[-1] for space in string.whitespace + OTHER_SPACES)
    )
    split_mask = np.zeros(len(data) + 1, bool)
    split_mask[1:-1] = is_in(string.whitespace.encode())[1:] & ~may_end_space[:-1]
    split_mask[1:-1] |= (
        is_in(string.punctuation.encode())[1:]
        & is_in((string.ascii_letters + string.digits).encode())[:-1]
    )
    return split_mask


def _encode_words(
    tokenizer: Tokenizer, token_sizes: np.ndarray, words: pa.Array
) -> pa.ListArray:
    """Encode each word. The library is faster on fewer strings, so words are concatenated where it will re-split them."""
    bounds, data = get_binary_buffers(words)
    is_joined = _find_safe_split_points(data)[bounds] & (
        np.arange(len(bounds)) % WORDS_PER_RUN > 0
    )
    runs = make_binary_array(bounds[~is_joined], data).cast(pa.large_string())
    ids = [np.zeros(0, np.int32)]
    for chunk in chunk_by_size(np.diff(bounds[~is_joined]), BYTES_PER_TOKENIZER_CALL):
        (encoded,) = tokenizer.encode_batch_fast(
            [runs[chunk].to_pylist()], is_pretokenized=True
        )
        ids.append(np.array(encoded.ids, np.int32))
    ids = np.concatenate(ids)
    return make_list_array(
        np.searchsorted(sizes_to_offsets(token_sizes[ids]), bounds), ids
    )


def _compute_char_offsets(
    data: np.ndarray, sizes: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Convert each token's byte range to start and end character offsets relative to its own text."""
    char_counts = np.cumsum(data & 0xC0 != 0x80, dtype=np.int32)
    byte_ends = np.cumsum(sizes, dtype=np.int32)
    starts = char_counts[byte_ends - sizes] - 1
    ends = char_counts[byte_ends - 1]
    text_starts = np.repeat(
        np.append(starts, np.int32(0))[bounds[:-1]], np.diff(bounds)
    )
    return starts - text_starts, ends - text_starts
