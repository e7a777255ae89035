"""Connected components by randomised contraction.

Each iteration ranks the nodes at random, merges every node into the lowest-ranked node that it is known to be
connected to, and keeps only the edges between different merged nodes. In expectation, each iteration eliminates
at least a quarter of the nodes regardless of the graph's shape, so even a long chain needs only a logarithmic
number of iterations (Boegeholz, Brand and Todor, "In-database connected component analysis", 2020). Each task
also computes the local components of its own edges, so very few iterations are needed in practice.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarn.operators.joins import lookup_join
from tarn.storage.scratch import Scratch

# Approximate number of edges a task holds in memory at a time, regardless of partition size.
EDGES_PER_CHUNK = 1_000_000


def connected_components(
    edges: DataFrame, scratch: Scratch, edges_per_chunk: int = EDGES_PER_CHUNK
) -> DataFrame:
    """Return one row per `node` with its `component`, given edges between bigint nodes `a` and `b`.

    The component id is an arbitrary node of that component. Nodes that only have self-loops are excluded.
    """
    edges = scratch.keep(_canonicalise_edges(edges))
    mappings = []
    while not edges.isEmpty():
        mappings.append(
            scratch.keep(_merge_nodes(edges, len(mappings), edges_per_chunk))
        )
        edges = scratch.keep(
            _canonicalise_edges(
                _relabel_nodes(
                    _relabel_nodes(edges, "a", mappings[-1]), "b", mappings[-1]
                )
            )
        )
    if not mappings:
        return edges.toDF("node", "component")
    components = mappings.pop()
    for mapping in reversed(mappings):
        components = _relabel_nodes(mapping, "component", components)
    return components


def _canonicalise_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("a != b")
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .distinct()
    )


def _relabel_nodes(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    joined = lookup_join(df, mapping.toDF(column, "_merged"), [column], "left")
    return joined.withColumn(column, F.coalesce("_merged", column)).drop("_merged")


def _merge_nodes(edges: DataFrame, seed: int, edges_per_chunk: int) -> DataFrame:
    ranked = edges.select(
        "a",
        "b",
        *[
            F.xxhash64(F.lit(seed), endpoint).alias(f"{endpoint}_rank")
            for endpoint in "ab"
        ],
    )
    local_labels = ranked.mapInArrow(
        _make_component_labeller(edges_per_chunk), "node bigint, best bigint"
    )
    return local_labels.groupBy("node").agg(
        F.min_by("best", F.xxhash64(F.lit(seed), "best")).alias("component")
    )


def _make_component_labeller(
    edges_per_chunk: int,
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Build the `mapInArrow` function. It is nested so Spark pickles it by value and workers need not import tarn."""

    def label_chunk(chunk: pa.Table) -> pa.RecordBatch:
        endpoints = np.concatenate([chunk["a"].to_numpy(), chunk["b"].to_numpy()])
        ranks = np.concatenate([chunk["a_rank"].to_numpy(), chunk["b_rank"].to_numpy()])
        nodes, first_indices, node_indices = np.unique(
            endpoints, return_index=True, return_inverse=True
        )
        rank_order = np.argsort(ranks[first_indices])
        nodes = nodes[rank_order]
        a, b = np.split(np.argsort(rank_order)[node_indices], 2)
        parent = np.arange(len(nodes))
        while len(a):
            np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
            while not np.array_equal(parent, parent[parent]):
                parent = parent[parent]
            is_cross_edge = parent[a] != parent[b]
            a = parent[a[is_cross_edge]]
            b = parent[b[is_cross_edge]]
        return pa.record_batch({"node": nodes, "best": nodes[parent]})

    def label_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = None
        for batch in batches:
            buffer = pa.Table.from_batches(
                [*(buffer.to_batches() if buffer else []), batch]
            )
            while len(buffer) >= edges_per_chunk:
                yield label_chunk(buffer.slice(0, edges_per_chunk))
                buffer = buffer.slice(edges_per_chunk)
        if buffer:
            yield label_chunk(buffer)

    return label_partition
