"""Remove long substrings that already occur in an earlier document, using relative Lempel-Ziv parsing.

Documents are split into overlapping blocks so that every window of `min_words` words is fully contained in one block.
Every block is a reference for all later documents, and an index selects the references to factorise a block against:

- Each window has an anchor (a minimizer): the smallest hash among its n-grams of half the window length. Equal windows
  have equal anchors, and about a dozen adjacent windows share one, so the index is small. An anchor that occurs in
  exactly two blocks makes them a candidate pair.
- An anchor that occurs in more blocks is hot ("crowded"). Its windows are indexed individually, and each pairs a block
  with the earliest block containing it. A passage in a million documents thus yields a million pairs, not their square.

The long factors of each pair are the duplicate spans. Hashes only select candidate pairs; the parse compares the actual
words. Words are split on ASCII whitespace without normalisation, and positions are zero-based word offsets.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from tarn.llm.batches import (
    sizes_to_offsets,
    make_list_array,
    map_texts,
    owners,
    concat_ranges,
    run_start_mask,
    make_struct_array,
)
from tarn.llm.columns import document_key, apply_lookup, with_struct_fields
from tarn.llm.lempel_ziv import ReferenceIndex
from tarn.llm.words import Words, combine, sliding_window_reduce
from tarn.operators.joins import lookup_join, semi_join
from tarn.storage.scratch import Scratch

MIN_WORDS = 50
WINDOWS_PER_BLOCK = 512

BLOCK = ["doc_id", "block"]
REFERENCE = ["source_doc_id", "source_block"]
FACTORS_TYPE = pa.list_(
    pa.struct(dict.fromkeys(("start", "length", "source"), pa.int64()))
)


def duplicate_spans(
    docs: DataFrame,
    scratch: Scratch,
    min_words: int = MIN_WORDS,
    block_windows: int = WINDOWS_PER_BLOCK,
) -> DataFrame:
    """Return spans covering exactly the words of every window that also occurs in a document with a smaller id.

    Each row has the `document` (`doc_id` and `text_hash`), the span's `start` and `length`, and its origin in
    `source_doc_id` and `source_start`. Spans may overlap. A document is never matched against itself or another
    document with the same id, and documents with a null id are ignored.
    """
    if min_words < 1 or block_windows < 1:
        raise ValueError("min_words and block_windows must be positive")
    splitter = _BlockSplitter(min_words, block_windows)
    texts = docs.where(F.col("doc_id").isNotNull()).select("doc_id", "text")
    with Scratch(docs.sparkSession) as temp_dir:
        anchor_index = temp_dir.keep(
            _map_blocks(texts, splitter.anchors, "anchors", "array<bigint>")
        )
        anchors = anchor_index.select(
            *BLOCK, F.explode(F.array_distinct("anchors")).alias("anchor")
        )
        shared_anchors = temp_dir.keep(_find_shared_anchors(anchors))
        anchor_pairs = shared_anchors.where(
            "holders = 2 AND source_doc_id < doc_id"
        ).select(*BLOCK, *REFERENCE)
        candidates = temp_dir.keep(
            _find_candidate_blocks(
                anchors, shared_anchors.where("holders > 2"), anchor_pairs
            )
        )
        blocks = _map_blocks(
            semi_join(texts, candidates, ["doc_id"]), splitter.texts, "words", "binary"
        )
        blocks = temp_dir.keep(blocks.dropDuplicates(BLOCK).join(candidates, BLOCK))
        pairs = temp_dir.keep(
            anchor_pairs.union(_find_pairs_by_window(blocks, splitter)).distinct()
        )
        return scratch.keep(_factorise_blocks(pairs, blocks, splitter))


def remove_duplicate_spans(
    docs: DataFrame,
    scratch: Scratch,
    min_words: int = MIN_WORDS,
    block_windows: int = WINDOWS_PER_BLOCK,
) -> DataFrame:
    """Remove the `duplicate_spans` from each `text`, and add `n_words` and `n_removed`, both counted on the input.

    Each word is removed together with its trailing whitespace; the rest of the text is unchanged. A null text becomes
    an empty string. Every row is returned, even if all of its text is removed.
    """
    spans = duplicate_spans(docs, scratch, min_words, block_windows)
    span_range = F.struct("start", (F.col("start") + F.col("length")).alias("end"))
    spans_by_doc = spans.groupBy("document").agg(
        F.sort_array(F.collect_set(span_range)).alias("spans")
    )

    def apply_removal(df: DataFrame, match: Column) -> DataFrame:
        result_type = "struct<text: string, n_words: bigint, n_removed: bigint>"
        return with_struct_fields(
            df,
            map_texts(
                _remove_spans, F.col("text"), result_type, along=[match["spans"]]
            ),
        )

    return apply_lookup(docs, document_key(), spans_by_doc, apply_removal)


@dataclass(frozen=True)
class _BlockSplitter:
    """Splits texts into overlapping blocks and provides the per-block functions that run on executors."""

    min_words: int
    block_windows: int

    def anchors(self, texts: pa.Array) -> pa.Array:
        """Return the window anchors of each block of each text."""
        words = Words.split(texts)
        text_offsets, block_starts, window_counts = self._blocks(words)
        anchors = self._anchors(words.hashes())[
            concat_ranges(block_starts, window_counts)
        ]
        block_offsets = sizes_to_offsets(window_counts)
        is_run_start = run_start_mask(anchors)
        is_run_start[block_offsets[:-1]] = True
        run_starts = np.flatnonzero(is_run_start)
        return make_list_array(
            text_offsets,
            make_list_array(
                np.searchsorted(run_starts, block_offsets), anchors[run_starts]
            ),
        )

    def texts(self, texts: pa.Array) -> pa.Array:
        """Return the bytes of each block of each text."""
        words = Words.split(texts)
        text_offsets, block_starts, window_counts = self._blocks(words)
        spans = zip(
            words.starts[block_starts].tolist(),
            words.ends[block_starts + window_counts + self.min_words - 2].tolist(),
        )
        return make_list_array(
            text_offsets,
            pa.array([words.data[start:end] for start, end in spans], pa.binary()),
        )

    def crowded_windows(self, blocks: pa.Array, hot_anchors: pa.Array) -> pa.Array:
        """Return, for each block, the hashes of the windows that have a hot anchor."""
        words = Words.split(blocks)
        hashes = words.hashes()
        starts = concat_ranges(words.bounds[:-1], words.counts - self.min_words + 1)
        starts = starts[
            pc.is_in(self._anchors(hashes)[starts], hot_anchors.flatten()).to_numpy(
                zero_copy_only=False
            )
        ]
        window_hashes = sliding_window_reduce(combine, hashes, self.min_words).view(
            np.int64
        )
        return make_list_array(
            np.searchsorted(starts, words.bounds), window_hashes[starts]
        )

    def factors(
        self, batches: Iterator[tuple[pa.Array, pa.Array]]
    ) -> Iterator[pa.Array]:
        """Yield each block's long factors, reusing the index across consecutive pairs with the same reference."""
        indexed_source = reference_index = None
        for blocks, sources in batches:
            batch_factors = []
            for block, source in zip(blocks, sources):
                if source != indexed_source:
                    indexed_source = source
                    reference_index = ReferenceIndex(source.as_py().split())
                batch_factors.append(
                    list(
                        reference_index.long_factors(
                            block.as_py().split(), self.min_words
                        )
                    )
                )
            yield pa.array(batch_factors, FACTORS_TYPE)

    def _blocks(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the offsets of each text's blocks, and each block's first word index and window count."""
        window_counts = np.maximum(words.counts - self.min_words + 1, 0)
        offsets = sizes_to_offsets(-(-window_counts // self.block_windows))
        text_indices = owners(offsets)
        start_in_text = (
            np.arange(len(text_indices)) - offsets[text_indices]
        ) * self.block_windows
        return (
            offsets,
            words.bounds[text_indices] + start_in_text,
            np.minimum(window_counts[text_indices] - start_in_text, self.block_windows),
        )

    def _anchors(self, hashes: np.ndarray) -> np.ndarray:
        ngram_size = (self.min_words + 1) // 2
        return sliding_window_reduce(
            np.minimum,
            sliding_window_reduce(combine, hashes, ngram_size),
            self.min_words - ngram_size + 1,
        ).view(np.int64)


def _map_blocks(
    texts: DataFrame,
    func: Callable[[pa.Array], pa.Array],
    output_col: str,
    value_type: str,
) -> DataFrame:
    """Return one row per block with its value from `func`. `block` distinguishes blocks with the same `doc_id`."""
    values = map_texts(func, F.col("text"), f"array<{value_type}>")
    doc_values = texts.select(
        "doc_id", document_key()["text_hash"].alias("text_hash"), values.alias("values")
    )
    blocks = doc_values.select(
        "doc_id", "text_hash", F.posexplode("values").alias("number", output_col)
    )
    return blocks.withColumn("block", F.xxhash64("text_hash", "number"))


def _earliest_source_aggs() -> list[Column]:
    return [
        F.min("doc_id").alias("source_doc_id"),
        F.min_by("block", "doc_id").alias("source_block"),
    ]


def _find_shared_anchors(anchors: DataFrame) -> DataFrame:
    """Return anchors found in multiple blocks, with the count (`holders`), earliest block (reference) and latest."""
    latest_aggs = [
        F.max("doc_id").alias("doc_id"),
        F.max_by("block", "doc_id").alias("block"),
    ]
    return (
        anchors.groupBy("anchor")
        .agg(F.count("*").alias("holders"), *_earliest_source_aggs(), *latest_aggs)
        .where("holders > 1")
    )


def _find_candidate_blocks(
    anchors: DataFrame, hot_anchors: DataFrame, anchor_pairs: DataFrame
) -> DataFrame:
    """Return the blocks whose text is needed, with their hot anchors (at most one per window) in `crowded`."""
    paired_blocks = (
        anchor_pairs.select(*BLOCK).union(anchor_pairs.select(*REFERENCE)).distinct()
    )
    hot_occurrences = lookup_join(
        anchors, hot_anchors.select("anchor"), ["anchor"], "left_semi"
    )
    return (
        hot_occurrences.unionByName(paired_blocks, True)
        .groupBy(*BLOCK)
        .agg(F.collect_set("anchor").alias("crowded"))
    )


def _find_pairs_by_window(blocks: DataFrame, splitter: _BlockSplitter) -> DataFrame:
    words = F.col("words").cast("string")
    hashes = map_texts(
        splitter.crowded_windows, words, "array<bigint>", along=[F.col("crowded")]
    )
    block_hashes = blocks.where(F.size("crowded") > 0).select(
        *BLOCK, hashes.alias("hashes")
    )
    windows = block_hashes.select(*BLOCK, F.explode("hashes").alias("window"))
    earliest = windows.groupBy("window").agg(
        *_earliest_source_aggs(), F.max("doc_id").alias("last")
    )
    pairs = lookup_join(
        windows, earliest.where("source_doc_id < last").drop("last"), ["window"]
    )
    return pairs.where("source_doc_id < doc_id").select(*BLOCK, *REFERENCE)


def _factorise_blocks(
    pairs: DataFrame, blocks: DataFrame, splitter: _BlockSplitter
) -> DataFrame:
    """Join each block to its references and factorise it. The join can spread a hot reference over many tasks."""
    word_offset = F.col("number").cast("bigint") * splitter.block_windows
    targets = blocks.select(*BLOCK, "text_hash", word_offset.alias("first"), "words")
    references = blocks.select(*BLOCK, word_offset, "words").toDF(
        *REFERENCE, "source_first", "source_words"
    )
    factors_udf = F.arrow_udf(splitter.factors, from_arrow_type(FACTORS_TYPE))
    return (
        lookup_join(pairs.join(targets, BLOCK), references, REFERENCE)
        .withColumn(
            "factors", factors_udf.asNondeterministic()("words", "source_words")
        )
        .select("*", F.inline("factors"))
        .select(
            F.struct("doc_id", "text_hash").alias("document"),
            (F.col("first") + F.col("start")).alias("start"),
            "length",
            "source_doc_id",
            (F.col("source_first") + F.col("source")).alias("source_start"),
        )
    )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Remove sorted, possibly overlapping spans from each text. Texts with null spans are unchanged."""
    words = Words.split(texts)
    has_spans = spans.is_valid()
    text_offsets = sizes_to_offsets(pc.binary_length(texts).to_numpy())
    removed_counts = np.zeros(len(texts), np.int64)
    cleaned_texts = []
    for text_idx, text_spans in zip(
        np.flatnonzero(has_spans), spans.drop_null().to_pylist()
    ):
        word_offsets = np.append(
            words.starts[words.bounds[text_idx] : words.bounds[text_idx + 1]],
            text_offsets[text_idx + 1],
        )
        segments = [words.data[text_offsets[text_idx] : word_offsets[0]]]
        cursor = 0
        for span in text_spans:
            start = max(span["start"], cursor)
            end = max(span["end"], cursor)
            segments.append(words.data[word_offsets[cursor] : word_offsets[start]])
            removed_counts[text_idx] += end - start
            cursor = end
        cleaned_texts.append(
            b"".join([*segments, words.data[word_offsets[cursor] : word_offsets[-1]]])
        )
    output_texts = pc.replace_with_mask(
        texts, has_spans, pa.array(cleaned_texts, texts.type)
    )
    return make_struct_array(
        text=output_texts, n_words=words.counts, n_removed=removed_counts
    )
