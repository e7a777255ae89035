"""Partition a Jaccard join into tasks that each hold at most one block of indexed sets and as many probe sets.

Sets that share short posting lists are grouped into blocks of bounded size. Each set probes its home block and the
lower-ordered blocks that share a short list with it, so each candidate pair is checked exactly once.

When only the connected components are needed, a hot anchor (one with many blocks) is first connected using about two
probes per set. Sets that are then known to be connected are not compared again.

Both entry points take `sets` (`node`, `copies`, `size`, `shingles`) and their `short_lists` (`node`, `size`,
`centrality`, `shingle`), and return rows of `TALLY_SCHEMA`.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarn.functions.rows import coalesce_to_zero
from tarn.llm.divide_skip import InvertedIndex
from tarn.llm.links import TALLY_SCHEMA, LinkAccumulator
from tarn.operators.components import connected_components
from tarn.operators.joins import lookup_join, semi_join
from tarn.session import shuffle_partitions
from tarn.storage.scratch import Scratch

BLOCK_SHINGLES = 2**17
# Fixed per-set cost, in shingles, added when sizing blocks. It also bounds the number of sets per block.
SET_OVERHEAD = 2048
# With at least this many blocks, connecting an anchor's sets first is cheaper than comparing all its blocks pairwise.
HOT_ANCHOR_MIN_BLOCKS = 8


def all_links(
    sets: DataFrame,
    short_lists: DataFrame,
    scratch: Scratch,
    min_percent: int,
    block_shingles: int,
) -> DataFrame:
    """Return tallies that count every link exactly once."""
    homes = scratch.keep(_assign_home_blocks(short_lists, block_shingles))
    return _tallies(
        sets,
        min_percent,
        block_shingles,
        homes,
        scratch.keep(_find_probe_blocks(short_lists, homes)),
    )


def connecting_links(
    sets: DataFrame,
    short_lists: DataFrame,
    scratch: Scratch,
    min_percent: int,
    block_shingles: int,
) -> DataFrame:
    """Return tallies with the same components as `all_links`. The counts only indicate whether a set has any link."""
    homes = scratch.keep(_assign_home_blocks(short_lists, block_shingles))
    search = partial(_tallies, sets, min_percent, block_shingles)
    if _find_hot_anchors(homes).isEmpty():
        return search(homes, scratch.keep(_find_probe_blocks(short_lists, homes)))
    initial_tallies = scratch.keep(
        search(*_plan_hot_anchor_probes(short_lists, homes, scratch))
    )
    homes = scratch.keep(
        _reblock_by_component(homes, initial_tallies, block_shingles, scratch)
    )
    return initial_tallies.union(
        search(
            homes,
            scratch.keep(_find_probe_blocks(short_lists, homes, any_connected=True)),
        )
    )


def _assign_home_blocks(short_lists: DataFrame, block_shingles: int) -> DataFrame:
    """Assign each set a `block`. Similar sets share an anchor: the smallest node on any of their short lists."""
    list_stats = short_lists.groupBy("shingle").agg(
        F.min("node").alias("head"), F.count("*").alias("length")
    )
    shared_postings = lookup_join(
        short_lists, list_stats.filter("length > 1"), ["shingle"]
    )
    anchored_sets = shared_postings.groupBy("node", "size", "centrality").agg(
        F.min("head").alias("anchor")
    )
    return _split_into_blocks(
        anchored_sets.withColumn("loose", F.lit(True)), block_shingles
    )


def _split_into_blocks(anchored_sets: DataFrame, block_shingles: int) -> DataFrame:
    """Split each anchor's sets into blocks, marked `loose` unless all are known to be connected. Loose sorts higher."""
    partitioned = _hash_partition_sets(
        anchored_sets.withColumn("group", F.struct("loose", "anchor")),
        "group",
        block_shingles,
    )
    return partitioned.select(
        *anchored_sets.drop("loose", "anchor").columns,
        F.struct("loose", "anchor", "part").alias("block"),
    )


def _find_hot_anchors(homes: DataFrame) -> DataFrame:
    return homes.filter(F.col("block.part") >= HOT_ANCHOR_MIN_BLOCKS - 1).select(
        "block.anchor"
    )


def _plan_hot_anchor_probes(
    short_lists: DataFrame, homes: DataFrame, scratch: Scratch
) -> tuple[DataFrame, DataFrame]:
    """Return the home blocks and probes that connect most sets of each hot anchor.

    The anchor's blocks form a binary tree, and each set probes the parent of its home block. Copies that were edited
    in different places may link only to their original, so the anchor's most central set, which is the most likely
    original, also probes every block in which it could have a link.
    """
    hot_sets = semi_join(
        homes.select("*", "block.anchor"), _find_hot_anchors(homes), ["anchor"]
    )
    parent_block = F.col("block").withField("part", F.expr("(block.part - 1) div 2"))
    parent_probes = hot_sets.filter("block.part > 0").select(
        "node", "size", parent_block.alias("block")
    )
    most_central = F.max(F.struct("centrality", "node", F.col("block").alias("home")))
    hubs = (
        hot_sets.groupBy("anchor")
        .agg(most_central.alias("hub"))
        .select("hub.node", "hub.home")
    )
    hub_probes = (
        _held(short_lists, homes)
        .join(short_lists.join(hubs, "node"), "shingle")
        .filter("block != home")
    )
    visits = scratch.keep(
        parent_probes.union(hub_probes.select("node", "size", "block").distinct())
    )
    return (
        semi_join(
            homes, hot_sets.select("block").union(visits.select("block")), ["block"]
        ),
        visits,
    )


def _held(short_lists: DataFrame, homes: DataFrame) -> DataFrame:
    """Return the distinct short-list shingles of each block."""
    return (
        short_lists.join(homes.select("node", "block"), "node")
        .select("shingle", "block")
        .distinct()
    )


def _reblock_by_component(
    homes: DataFrame, tallies: DataFrame, block_shingles: int, scratch: Scratch
) -> DataFrame:
    """Assign dedicated blocks to each connected component that is larger than one block. Other sets stay `loose`."""
    components = connected_components(
        tallies.select(F.col("node").alias("a"), F.col("root").alias("b")), scratch
    )
    members = scratch.keep(homes.join(components, "node", "left"))
    large_components = (
        members.groupBy("component")
        .agg(_required_partition_count(block_shingles))
        .filter("parts > 1")
    )
    is_loose = F.col("parts").isNull()
    anchor = F.when(is_loose, F.col("block.anchor")).otherwise(F.col("component"))
    joined = lookup_join(members, large_components, ["component"], "left")
    return _split_into_blocks(
        joined.select("node", "size", is_loose.alias("loose"), anchor.alias("anchor")),
        block_shingles,
    )


def _find_probe_blocks(
    short_lists: DataFrame, homes: DataFrame, any_connected: bool = False
) -> DataFrame:
    """For each set, find the lower blocks that share a short list with its home block and are not yet connected to it."""
    block_lists = _held(short_lists, homes)
    loose_lists = block_lists.filter("block.loose") if any_connected else block_lists
    block_pairs = loose_lists.join(
        block_lists.toDF("shingle", "lower"), "shingle"
    ).filter("lower < block")
    if any_connected:
        # Pair components before their blocks, so the join never produces block pairs within a single component.
        connected_lists = block_lists.filter("NOT block.loose")
        lower_lists = connected_lists.select("*", "block.anchor").toDF(
            "shingle", "lower", "other"
        )
        cross_component = connected_lists.join(
            lower_lists.drop("lower").distinct(), "shingle"
        ).filter("other < block.anchor")
        block_pairs = block_pairs.unionByName(
            cross_component.join(lower_lists, ["shingle", "other"]).drop("other")
        )
    return homes.join(block_pairs.drop("shingle").distinct(), "block").select(
        "node", "size", F.col("lower").alias("block")
    )


def _tallies(
    sets: DataFrame,
    min_percent: int,
    block_shingles: int,
    homes: DataFrame,
    visits: DataFrame,
) -> DataFrame:
    """Search for each set's links in its home block and in the probe blocks listed in `visits`."""
    return (
        _build_search_requests(homes, visits, block_shingles)
        .join(sets, "node")
        .repartition(shuffle_partitions(sets.sparkSession), "block", "shift")
        .sortWithinPartitions("block", "shift", "visiting")
        .select(*_SearchRequest._fields)
        .mapInArrow(partial(_search_blocks, min_percent), TALLY_SCHEMA)
    )


def _build_search_requests(
    homes: DataFrame, visits: DataFrame, block_shingles: int
) -> DataFrame:
    """Split each block's probes into bounded batches (`shift`), and replicate the block's own sets to every batch."""
    probes = _hash_partition_sets(visits, "block", block_shingles).withColumnRenamed(
        "part", "shift"
    )
    last_batches = probes.groupBy("block").agg(F.max("shift").alias("last_shift"))
    batch_ids = F.explode(F.sequence(F.lit(0), coalesce_to_zero("last_shift")))
    indexed_sets = lookup_join(homes, last_batches, ["block"], "left").withColumn(
        "shift", batch_ids
    )
    columns = ["node", "block", "shift"]
    return indexed_sets.select(*columns, F.lit(False).alias("visiting")).union(
        probes.select(*columns, F.lit(True))
    )


def _hash_partition_sets(
    sets: DataFrame, group_col: str, block_shingles: int
) -> DataFrame:
    """Hash-partition the sets of each group into as many `part`s as its total shingle count requires."""
    partition_counts = sets.groupBy(group_col).agg(
        _required_partition_count(block_shingles)
    )
    return lookup_join(sets, partition_counts, [group_col]).withColumn(
        "part", F.pmod(F.xxhash64("node"), F.col("parts"))
    )


def _required_partition_count(block_shingles: int) -> Column:
    return F.ceil(F.sum(F.col("size") + SET_OVERHEAD) / block_shingles).alias("parts")


class _SearchRequest(NamedTuple):
    block: dict
    shift: int
    visiting: bool
    node: int
    copies: int
    shingles: np.ndarray


def _search_blocks(
    min_percent: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    requests = (
        _SearchRequest(**row, shingles=shingles.values.to_numpy())
        for batch in batches
        for row, shingles in zip(
            batch.drop_columns("shingles").to_pylist(), batch["shingles"]
        )
    )
    for _, group in groupby(requests, attrgetter("block", "shift")):
        block_requests = list(group)
        # Hash partitioning can leave a block in a hot anchor's tree empty, so it has probes but nothing to index.
        if not block_requests[0].visiting:
            yield from _search_block(block_requests, min_percent).to_batches()


def _search_block(requests: list[_SearchRequest], min_percent: int) -> pa.Table:
    """Index and probe the block's own sets, which sort first. In the first batch, each also probes those before it."""
    index = InvertedIndex(
        [request.shingles for request in requests if not request.visiting]
    )
    accumulator = LinkAccumulator(
        *np.array([(request.node, request.copies) for request in requests]).T
    )
    for position, request in enumerate(requests):
        if request.visiting or (position and request.shift == 0):
            size = len(request.shingles)
            upper_bound = min(position, len(index.sizes))
            candidates, overlaps = index.search(
                request.shingles, (size * min_percent + 99) // 100, upper_bound
            )
            matches = candidates[
                100 * overlaps
                >= min_percent * (size + index.sizes[candidates] - overlaps)
            ]
            accumulator.add(np.full_like(matches, position), matches)
    return accumulator.table()
