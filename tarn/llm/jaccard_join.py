"""Exact self-join of documents on the Jaccard similarity of their word shingles, using T-occurrence search.

A set of n shingles can only link to sets that contain at least T = ceil(n * threshold) of them.

1. Sets known to have more than n - T shingles that occur nowhere else are pruned, and identical sets are deduplicated.
2. Prefix filtering: each remaining set skips its T - 1 longest posting lists, and any list whose sets are all too large
   to link to it at that rank. Linked sets always share one of the remaining prefix shingles.
3. Sets of equal size that differ only in shingles no other set has, such as pages that differ in a serial number, form
   a duplicate group. Its members have the same links, so a large group is searched through a single representative.
4. Sets are compared in size-bounded blocks (`tarn.llm.block_search`), where a task runs DivideSkip for each set.

No step materialises document pairs. Counting links between near-duplicates outside a duplicate group still takes time
quadratic in their number, distributed across their blocks; removing them needs no counts and avoids that cost. Shingles
are compared by 64-bit hashes and whole sets by 128-bit hashes.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarn.functions.rows import coalesce_to_zero
from tarn.llm.batches import (
    sizes_to_offsets,
    make_list_array,
    map_texts,
    run_start_mask,
    make_struct_array,
)
from tarn.llm.block_search import BLOCK_SHINGLES, all_links, connecting_links
from tarn.llm.columns import document_key
from tarn.llm.links import aggregate_link_components
from tarn.llm.words import Words, combine, sliding_window_reduce
from tarn.operators.joins import broadcast_if_small, lookup_join
from tarn.storage.scratch import Scratch

SHINGLE_WORDS = 5
MIN_JACCARD_PERCENT = 80
# Duplicate groups below this size are cheaper to search directly than to collapse into a representative.
MIN_TWINS = 32

DOCUMENT_KEY_COLUMNS = ["doc_id", "text_hash"]


def jaccard_join(
    docs: DataFrame,
    scratch: Scratch,
    shingle_words: int = SHINGLE_WORDS,
    min_percent: int = MIN_JACCARD_PERCENT,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `n_links` and `component_id` for each row with a `doc_id` and a `text`.

    Text is split on ASCII whitespace, with A-Z lowercased. A document's set contains its distinct n-grams of
    `shingle_words` words, or a single shingle of all its words if it has fewer. Two rows link if their intersection is
    at least `min_percent` percent of their union. `component_id` is the smallest id in the row's connected component.

    A null or blank text has an empty set and no links. Rows that share an id are treated as separate documents, so
    duplicate rows link to each other. `component_id` is null only if the component has no non-null id.
    """
    components_df = _classes(
        docs, scratch, shingle_words, min_percent, block_shingles, count_links=True
    )
    return components_df.select(
        "document.doc_id",
        "n_shingles",
        "n_links",
        F.col("first.doc_id").alias("component_id"),
    )


def remove_near_duplicates(
    docs: DataFrame,
    scratch: Scratch,
    shingle_words: int = SHINGLE_WORDS,
    min_percent: int = MIN_JACCARD_PERCENT,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Keep exactly one row per `jaccard_join` component, with its smallest id. Rows without words are all kept."""
    with Scratch(docs.sparkSession) as work_dir:
        components_df = _classes(
            docs,
            work_dir,
            shingle_words,
            min_percent,
            block_shingles,
            count_links=False,
        )
        is_canonical = (F.col("document") == F.col("first")).alias("stays")
        counts_df = (
            components_df.filter("n_links > 0")
            .groupBy("document", is_canonical)
            .count()
        )
        duplicates_df = scratch.keep(
            counts_df.filter("NOT stays OR count > 1").drop("count")
        )
    packed_df = docs.select(
        document_key().alias("document"), F.struct("*").alias("row")
    )
    deduplicated_df = _by_document(
        packed_df, duplicates_df.filter("stays"), "left_semi"
    ).dropDuplicates(DOCUMENT_KEY_COLUMNS)
    return (
        _by_document(packed_df, duplicates_df, "left_anti")
        .union(deduplicated_df)
        .select("row.*")
    )


def compute_shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text. Texts that are too short are padded to one shingle."""
    words = Words.split(texts, lower=True)
    padding = shingle_words - 1
    padded = np.insert(words.hashes(), np.repeat(words.bounds[1:], padding), 0)
    shingles = sliding_window_reduce(combine, padded, shingle_words).view(np.int64)
    starts = words.bounds[:-1] + padding * np.arange(len(texts))
    ends = starts + np.maximum(words.counts - padding, words.counts > 0)
    sorted_hashes = (
        np.sort(shingles[start:end])
        for start, end in zip(starts.tolist(), ends.tolist())
    )
    return [hashes[run_start_mask(hashes)] for hashes in sorted_hashes]


def _classes(
    docs: DataFrame,
    scratch: Scratch,
    shingle_words: int,
    min_percent: int,
    block_shingles: int,
    count_links: bool,
) -> DataFrame:
    """Return each row's `document` key, `n_shingles`, `n_links`, and the key of its component's `first` document.

    If `count_links` is false, the components are the same, but `n_links` only indicates whether a row has any link.
    """
    if shingle_words < 1 or not 0 < min_percent <= 100:
        raise ValueError(
            "shingle_words must be positive, and min_percent between 1 and 100"
        )
    search_fn = partial(
        all_links if count_links else connecting_links,
        min_percent=min_percent,
        block_shingles=block_shingles,
    )
    texts_df = docs.select(document_key().alias("document"), "text")
    with Scratch(docs.sparkSession) as work_dir:
        sketches_df = work_dir.keep(
            _compute_set_sketches(texts_df, shingle_words, min_percent)
        )
        nodes_df = work_dir.keep(_filter_candidate_sets(sketches_df, min_percent))
        sets_df = work_dir.keep(_with_shingles(nodes_df, texts_df, shingle_words))
        link_counts_df = _search_group_representatives(
            search_fn, sets_df, min_percent, work_dir
        )
        components_df = lookup_join(
            sketches_df.drop("witnesses"),
            aggregate_link_components(nodes_df, link_counts_df, work_dir),
            ["key"],
            "left",
        )
        canonical_key = F.coalesce("component_id.document", "document")
        output_cols = [
            F.col("size").alias("n_shingles"),
            coalesce_to_zero("n_links").alias("n_links"),
            canonical_key.alias("first"),
        ]
        return scratch.keep(components_df.select("document", *output_cols))


def _compute_set_sketches(
    texts_df: DataFrame, shingle_words: int, min_percent: int
) -> DataFrame:
    """Compute each row's id, the `key` and `size` of its set, and `witnesses`, a hash-range sample of its shingles.

    The sampling rate is twice the maximum fraction of a linked set's shingles that can be unique to it.
    """
    hash_cutoff = min(2**64 * 2 * (100 - min_percent) // 100, 2**64 - 1) - 2**63

    def sketch_batch(batch: pa.Array) -> pa.Array:
        shingle_sets = compute_shingle_sets(batch, shingle_words)
        return make_struct_array(
            key=pa.array(map(xxhash.xxh3_128_digest, shingle_sets), pa.binary()),
            size=pa.array(map(len, shingle_sets), pa.int64()),
            witnesses=_to_list_array(
                [hashes[: hashes.searchsorted(hash_cutoff)] for hashes in shingle_sets]
            ),
        )

    sketch_col = map_texts(
        sketch_batch,
        F.col("text"),
        "struct<key: binary, size: bigint, witnesses: array<bigint>>",
    )
    sketches_df = texts_df.select("document", sketch_col.alias("outline"))
    return sketches_df.select(
        "document", F.monotonically_increasing_id().alias("row"), "outline.*"
    )


def _filter_candidate_sets(sketches_df: DataFrame, min_percent: int) -> DataFrame:
    """Return one node per distinct set, pruning sets with too many unique sampled shingles to have a link.

    Counting only sampled shingles may miss some prunable sets, which costs time later but never loses a link.
    """
    by_shingle = sketches_df.select(
        "row", F.explode("witnesses").alias("shingle")
    ).groupBy("shingle")
    unique_shingles_df = by_shingle.agg(
        F.count("*").alias("holders"), F.max("row").alias("row")
    ).filter("holders = 1")
    counts_df = sketches_df.join(
        unique_shingles_df.groupBy("row").count(), "row", "left"
    )
    nulls_last_key = F.struct(
        F.col("document.doc_id").isNull().alias("unnamed"), "document"
    )
    return (
        counts_df.filter(
            (F.col("size") > 0)
            & (
                F.col("size") - coalesce_to_zero("count")
                >= _min_required_overlap(min_percent)
            )
        )
        .groupBy("key", "size")
        .agg(
            F.min("row").alias("node"),
            F.count("*").alias("copies"),
            F.min(nulls_last_key).alias("first_id"),
        )
    )


def _by_document(docs: DataFrame, stored: DataFrame, how: str) -> DataFrame:
    """Join on the `document` key, broadcasting `stored` if it is small enough, to avoid shuffling the corpus."""
    docs, lookup_df = (
        df.select("document.*", "*").drop("document") for df in (docs, stored)
    )
    return lookup_join(
        docs,
        broadcast_if_small(lookup_df, lookup_df.count()),
        DOCUMENT_KEY_COLUMNS,
        how,
        nulls_match=True,
    )


def _with_shingles(
    nodes_df: DataFrame, texts_df: DataFrame, shingle_words: int
) -> DataFrame:
    node_texts_df = _by_document(
        texts_df,
        nodes_df.select("first_id.document", "node", "copies", "size"),
        "inner",
    )
    shingles = map_texts(
        lambda batch: _to_list_array(compute_shingle_sets(batch, shingle_words)),
        F.col("text"),
        "array<bigint>",
    )
    return (
        node_texts_df.drop(*DOCUMENT_KEY_COLUMNS)
        .distinct()
        .withColumn("shingles", shingles)
        .drop("text")
    )


def _min_required_overlap(min_percent: int) -> Column:
    """Return the overlap threshold T, computed from the `size` column."""
    return F.expr(f"(size * {min_percent} + 99) div 100")


def _meets_jaccard_threshold(
    overlap: Column, size: Column, other_size: Column, min_percent: int
) -> Column:
    """Return whether two sets with the given sizes and overlap meet the Jaccard threshold."""
    return 100 * overlap >= min_percent * (size + other_size - overlap)


def _compute_prefix_shingles(sets_df: DataFrame, min_percent: int) -> DataFrame:
    """Return each set's prefix shingles: those that could be the rarest shingle it shares with a linked set.

    All sets rank their shared shingles in the same order, most frequent first. The rank of the rarest common shingle is
    therefore an upper bound on the overlap, which must reach T and suffice for the smallest set in its posting list.

    Each row also includes `profile`, a fingerprint of the set's shared shingles that is identical within a duplicate
    group, and `centrality`, which increases with the set's cosine similarity to the sum of all sets.
    """
    postings_df = sets_df.select(
        "node", "copies", "size", F.explode("shingles").alias("shingle")
    )
    shingle_stats_df = postings_df.groupBy("shingle").agg(
        F.count("*").alias("holders"), F.min("size").alias("smallest")
    )
    frequency_window = Window.partitionBy("node").orderBy(F.desc("holders"), "shingle")
    full_window = frequency_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    fingerprint_aggs = {
        "shared": F.count("*"),
        "half_0": F.bit_xor("shingle"),
        "half_1": F.bit_xor(F.xxhash64("shingle")),
    }
    ranked_df = lookup_join(
        postings_df, shingle_stats_df.filter("holders > 1"), ["shingle"]
    ).withColumns(
        {
            "rank": F.row_number().over(frequency_window).cast("bigint"),
            "profile": F.struct(
                "size",
                *[
                    agg.over(full_window).alias(name)
                    for name, agg in fingerprint_aggs.items()
                ],
            ),
            "centrality": F.sum("holders").over(full_window) / F.sqrt("size"),
        }
    )
    rank = F.col("rank")
    is_prefix = (rank >= _min_required_overlap(min_percent)) & _meets_jaccard_threshold(
        rank, F.col("size"), F.col("smallest"), min_percent
    )
    return ranked_df.filter(is_prefix).select(
        "node", "copies", "size", "profile", "centrality", "shingle"
    )


def _find_duplicate_groups(prefixes_df: DataFrame, min_percent: int) -> DataFrame:
    """Return the members of large duplicate groups.

    Each has its group's representative (`eldest`) and row count (`rows`), and its own in-group link count (`within`).
    """
    members_df = prefixes_df.select("node", "copies", "profile").distinct()
    groups_df = members_df.groupBy("profile").agg(
        F.min("node").alias("eldest"),
        F.sum("copies").alias("rows"),
        F.count("*").alias("members"),
    )
    is_similar = _meets_jaccard_threshold(
        F.col("profile.shared"),
        F.col("profile.size"),
        F.col("profile.size"),
        min_percent,
    )
    in_group_links = coalesce_to_zero(
        F.when(is_similar, F.col("rows") - F.col("copies"))
    )
    group_members_df = lookup_join(
        members_df, groups_df.filter(F.col("members") >= MIN_TWINS), ["profile"]
    )
    return group_members_df.select(
        "node", "eldest", "rows", in_group_links.alias("within")
    )


def _search_group_representatives(
    search_fn: Callable[[DataFrame, DataFrame, Scratch], DataFrame],
    sets_df: DataFrame,
    min_percent: int,
    scratch: Scratch,
) -> DataFrame:
    """Count links for all sets, searching one representative per duplicate group and copying its links to the rest."""
    prefixes_df = scratch.keep(_compute_prefix_shingles(sets_df, min_percent))
    group_members_df = scratch.keep(_find_duplicate_groups(prefixes_df, min_percent))
    if group_members_df.isEmpty():
        return search_fn(sets_df, prefixes_df, scratch)
    is_representative = F.col("node") == F.col("eldest")
    weighted_df = sets_df.join(
        group_members_df.filter(is_representative).select("node", "rows"),
        "node",
        "left",
    )
    weighted_df = weighted_df.withColumn("copies", F.coalesce("rows", "copies")).drop(
        "rows"
    )
    link_counts_df = scratch.keep(
        search_fn(
            weighted_df,
            prefixes_df.join(
                group_members_df.filter(~is_representative), "node", "left_anti"
            ),
            scratch,
        )
    )
    external_links_df = link_counts_df.groupBy(F.col("node").alias("eldest")).agg(
        F.sum("links").alias("beyond")
    )
    link_count = F.col("within") + coalesce_to_zero(
        F.when(~is_representative, F.col("beyond"))
    )
    return link_counts_df.union(
        lookup_join(group_members_df, external_links_df, ["eldest"], "left")
        .filter(link_count > 0)
        .select("node", link_count, "eldest")
    )


def _to_list_array(arrays: list[np.ndarray]) -> pa.ListArray:
    return make_list_array(
        sizes_to_offsets([len(array) for array in arrays]), np.concatenate(arrays)
    )
