"""Detect benchmark text in training documents with suffix arrays, and remove contaminated documents.

Each task splits its documents into shards, builds a word-level suffix array per shard, and binary-searches it for every
suffix of every benchmark item. The corpus is never shuffled. The benchmark is broadcast in size-bounded blocks, and
each block requires one pass over the corpus.

Words are runs of letters, digits and non-ASCII characters, with A-Z lowercased. They are compared by exact value, not
by hash. Positions are zero-based word offsets.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarn.functions.frames import union_by_name
from tarn.llm.batches import (
    make_list_array,
    map_texts,
    chunk_by_size,
    concat_ranges,
    run_start_mask,
    make_struct_array,
)
from tarn.llm.columns import with_derived_columns
from tarn.llm.suffix_array import SEPARATOR_TOKEN, SuffixArray
from tarn.llm.words import LOWER_CASE_OR_DIGIT, Words
from tarn.storage.scratch import Scratch

WINDOW_WORDS = 13
MIN_HIT_PERCENT = 5
SHARD_BYTES = 4 * 2**20
BLOCK_BYTES = 8 * 2**20
# Fixed per-item overhead, so that a block of empty items is also bounded in size.
ITEM_OVERHEAD_BYTES = 16

MATCH_TYPE = (
    "struct<start: bigint, length: bigint, item_id: string, item_start: bigint>"
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    scratch: Scratch,
    window: int = WINDOW_WORDS,
    min_hit_percent: int = MIN_HIT_PERCENT,
    shard_bytes: int = SHARD_BYTES,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add columns describing the overlap between each document's `text` and the `benchmark` items (`item_id`, `text`).

    - `matches`: every maximal exact match that has at least `window` words or covers an entire shorter item, with its
      `start` in the document, its `length`, the `item_id` as a string and the `item_start`.
    - `n_words` and `n_hit`: the total word count and the number of words covered by any match.
    - `contaminated`: whether `n_hit` is positive and at least `min_hit_percent` percent of `n_words`.

    Null and empty texts have no words and never match. Duplicate items count once, items that share an id are matched
    independently, and a null `item_id` is reported as an empty string.
    """
    for block_idx, block in enumerate(_blocks(benchmark, block_bytes)):
        previous_matches = F.col("matches") if block_idx else F.array()
        docs = with_derived_columns(
            scratch.keep(docs) if block_idx else docs,
            _find_block_matches(block, window, shard_bytes),
            lambda result: {
                "n_words": result["n_words"],
                "matches": F.array_union(previous_matches, result["matches"]),
            },
        )
    return (
        docs.withColumn("matches", F.sort_array("matches"))
        .withColumn("n_hit", _count_covered_words(F.col("matches")))
        .withColumn(
            "contaminated",
            (F.col("n_hit") > 0)
            & (100 * F.col("n_hit") >= min_hit_percent * F.col("n_words")),
        )
    )


def remove_contaminated(
    docs: DataFrame, benchmark: DataFrame, scratch: Scratch, **rule: int
) -> DataFrame:
    """Drop the documents that `find_contamination` flags as contaminated, preserving the input schema."""
    packed_df = docs.select("text", F.struct("*").alias("document"))
    return (
        find_contamination(packed_df, benchmark, scratch, **rule)
        .filter("NOT contaminated")
        .select("document.*")
    )


def find_longest_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    shard_bytes: int = SHARD_BYTES,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Find one occurrence of each item's longest exact match in the corpus, with no minimum length.

    Returns `item_id` as a string, `length`, `item_start`, `doc_id` and `start`. Items that share no word with any
    document are omitted. Tie-breaking between equally long matches depends on the sharding.
    """
    matches_df = union_by_name(
        docs.select("doc_id", F.inline(_find_longest_block_matches(block, shard_bytes)))
        for block in _blocks(benchmark, block_bytes)
    )
    longest_match = F.max(F.struct("length", "item_start", "doc_id", "start"))
    return (
        matches_df.groupBy("item_id")
        .agg(longest_match.alias("longest"))
        .select("item_id", "longest.*")
    )


@dataclass(frozen=True)
class _TokenisedTexts:
    """Texts concatenated into one token array, with separators around each. Text `i` starts at `firsts[i]`."""

    tokens: np.ndarray
    firsts: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, words: Words, vocabulary: pa.Array) -> _TokenisedTexts:
        """Encode words as token ids. Words outside the benchmark vocabulary cannot match, so they become separators."""
        token_ids = (
            pc.index_in(words.spelled(), vocabulary).fill_null(-1).to_numpy() + 1
        )
        start_offsets = words.bounds[:-1] + np.arange(1, len(words.bounds))
        return cls(
            np.insert(token_ids, words.bounds, SEPARATOR_TOKEN),
            start_offsets,
            words.counts,
        )

    def locate(self, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Map each global token offset to its text index and its position within that text."""
        text_indices = np.searchsorted(self.firsts, offsets, "right") - 1
        return text_indices, offsets - self.firsts[text_indices]


class _ShardIndex:
    """Suffix array over one shard of documents, queried with the suffixes of a block of benchmark items."""

    def __init__(self, texts: pa.Array, block: dict) -> None:
        self._item_ids = block["item_ids"]
        self._items = _TokenisedTexts(**block["items"])
        self._docs = _TokenisedTexts.of(_split_words(texts), block["vocabulary"])
        self._index = SuffixArray(self._docs.tokens)

    def matches(self, window: int) -> pa.Array:
        """Return each document's word count and its maximal matches that span a full window or an entire item."""
        items = self._items
        min_lengths = np.minimum(items.sizes, window)
        window_counts = np.where(items.sizes > 0, items.sizes - min_lengths + 1, 0)
        suffixes = concat_ranges(items.firsts, window_counts)
        min_lengths = np.repeat(min_lengths, window_counts)
        hits = self._index.search(items.tokens, suffixes, min_lengths)
        hit_counts = np.where(hits.lengths == min_lengths, hits.high - hits.low, 0)
        match_starts = [np.zeros((2, 0), np.int64)]
        for chunk in chunk_by_size(hit_counts, len(self._docs.tokens)):
            doc_offsets = self._index.order[
                concat_ranges(hits.low[chunk], hit_counts[chunk])
            ]
            item_offsets = np.repeat(suffixes[chunk], hit_counts[chunk])
            previous_tokens = items.tokens[item_offsets - 1]
            extends_left = (previous_tokens != SEPARATOR_TOKEN) & (
                previous_tokens == self._docs.tokens[doc_offsets - 1]
            )
            match_starts.append(np.stack([doc_offsets, item_offsets])[:, ~extends_left])
        doc_offsets, item_offsets = np.concatenate(match_starts, axis=1)
        lengths = self._index.match_lengths(doc_offsets, items.tokens, item_offsets)
        return make_struct_array(
            n_words=self._docs.sizes,
            matches=self._by_document(doc_offsets, item_offsets, lengths),
        )

    def longest(self) -> pa.Array:
        """Return each item's longest match in this shard, grouped by document."""
        items = self._items
        suffixes = concat_ranges(items.firsts, items.sizes)
        item_indices, positions = items.locate(suffixes)
        hits = self._index.search(
            items.tokens, suffixes, items.sizes[item_indices] - positions
        )
        best = np.lexsort([-hits.lengths, item_indices])[run_start_mask(item_indices)]
        best = best[hits.lengths[best] > 0]
        return self._by_document(
            self._index.order[hits.low[best]], suffixes[best], hits.lengths[best]
        )

    def _by_document(
        self, doc_offsets: np.ndarray, item_offsets: np.ndarray, lengths: np.ndarray
    ) -> pa.Array:
        order = np.argsort(doc_offsets)
        doc_indices, doc_starts = self._docs.locate(doc_offsets[order])
        item_indices, item_starts = self._items.locate(item_offsets[order])
        item_ids = self._item_ids.take(item_indices)
        matches = make_struct_array(
            start=doc_starts,
            length=lengths[order],
            item_id=item_ids,
            item_start=item_starts,
        )
        return make_list_array(
            np.searchsorted(doc_indices, np.arange(len(self._docs.sizes) + 1)), matches
        )


def _split_words(texts: pa.Array) -> Words:
    return Words.split(texts, LOWER_CASE_OR_DIGIT, lower=True)


def _blocks(benchmark: DataFrame, block_bytes: int) -> Iterator[Broadcast]:
    """Broadcast the items in one or more blocks. A block exceeds `block_bytes` only if a single item does."""

    def broadcast_block(rows: list) -> Broadcast:
        words = _split_words(pa.array([row["text"] for row in rows], pa.string()))
        vocabulary = words.spelled().unique()
        item_ids = pa.array([row["item_id"] for row in rows], pa.string())
        block = {
            "item_ids": item_ids,
            "vocabulary": vocabulary,
            "items": vars(_TokenisedTexts.of(words, vocabulary)),
        }
        return benchmark.sparkSession.sparkContext.broadcast(block)

    items_df = benchmark.select(F.col("item_id").cast("string"), "text").fillna("")
    items_df = items_df.withColumn(
        "bytes",
        F.octet_length("item_id") + F.octet_length("text") + ITEM_OVERHEAD_BYTES,
    )
    buffer, buffer_bytes = [], 0
    for item in items_df.toLocalIterator():
        if buffer and buffer_bytes + item["bytes"] > block_bytes:
            yield broadcast_block(buffer)
            buffer, buffer_bytes = [], 0
        buffer.append(item)
        buffer_bytes += item["bytes"]
    yield broadcast_block(buffer)


def _find_block_matches(block: Broadcast, window: int, shard_bytes: int) -> Column:
    result_type = f"struct<n_words: bigint, matches: array<{MATCH_TYPE}>>"
    return map_texts(
        lambda texts: _ShardIndex(texts, block.value).matches(window),
        F.col("text"),
        result_type,
        shard_bytes,
    )


def _find_longest_block_matches(block: Broadcast, shard_bytes: int) -> Column:
    result_type = f"array<{MATCH_TYPE}>"
    return map_texts(
        lambda texts: _ShardIndex(texts, block.value).longest(),
        F.col("text"),
        result_type,
        shard_bytes,
    )


def _count_covered_words(matches: Column) -> Column:
    """Count the words covered by at least one match. `matches` must be sorted by start position."""

    def merge_interval(acc: Column, match: Column) -> Column:
        end = F.greatest(acc["end"], match["start"] + match["length"])
        newly_covered = end - F.greatest(acc["end"], match["start"])
        return F.struct(
            (acc["covered"] + newly_covered).alias("covered"), end.alias("end")
        )

    zero = F.lit(0).cast("bigint")
    return F.aggregate(
        matches, F.struct(zero.alias("covered"), zero.alias("end")), merge_interval
    )["covered"]
