"""Compute connected components of linked rows without materialising the edge list.

A cluster of near-duplicates has a link between almost every pair of its members. Each task that finds links therefore
emits only each node's link count and one node that it is connected to.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarn.functions.rows import coalesce_to_zero
from tarn.operators.components import connected_components
from tarn.operators.joins import lookup_join
from tarn.storage.scratch import Scratch

TALLY_SCHEMA = "node bigint, links bigint, root bigint"


class LinkAccumulator:
    """Link counts and union-find roots for one task's nodes. Each node represents `copies` identical rows."""

    def __init__(self, nodes: np.ndarray, copies: np.ndarray) -> None:
        self._nodes, self._copies = nodes, copies
        self._links = np.zeros(len(nodes), np.int64)
        self._roots = np.arange(len(nodes))

    def add(self, src: np.ndarray, dst: np.ndarray) -> None:
        """Record links, given as the indices of their two endpoints. Each link must be added only once."""
        np.add.at(self._links, src, self._copies[dst])
        np.add.at(self._links, dst, self._copies[src])
        while (unmerged := self._roots[src] != self._roots[dst]).any():
            src = self._roots[src[unmerged]]
            dst = self._roots[dst[unmerged]]
            np.minimum.at(self._roots, np.maximum(src, dst), np.minimum(src, dst))
            while not np.array_equal(
                self._roots, grandparents := self._roots[self._roots]
            ):
                self._roots = grandparents

    def table(self) -> pa.Table:
        """Return a `TALLY_SCHEMA` table with one row per linked node."""
        linked_indices = np.flatnonzero(self._links)
        roots = self._nodes[self._roots[linked_indices]]
        return pa.table(
            {
                "node": self._nodes[linked_indices],
                "links": self._links[linked_indices],
                "root": roots,
            }
        )


def aggregate_link_components(
    nodes: DataFrame, partial_counts: DataFrame, scratch: Scratch
) -> DataFrame:
    """Merge per-task link counts into `key`, `n_links` and `component_id` for each node whose rows have a link.

    `nodes` has `node`, the `key` shared by its rows, their count in `copies` and their smallest id in `first_id`.
    Exact duplicates count as linked to each other, and a component's id is the smallest id in it.
    """
    partial_counts = scratch.keep(partial_counts)
    components = connected_components(
        partial_counts.select(F.col("node").alias("a"), F.col("root").alias("b")),
        scratch,
    )
    combined = (
        nodes.select("node", "copies", "first_id")
        .unionByName(partial_counts, True)
        .unionByName(components, True)
    )
    linked_nodes = scratch.keep(
        combined.groupBy("node")
        .agg(
            F.min("first_id").alias("first_id"),
            (coalesce_to_zero(F.sum("links")) + F.max("copies") - 1).alias("n_links"),
            F.coalesce(F.max("component"), "node").alias("component"),
        )
        .filter("n_links > 0")
        .join(nodes.select("node", "key"), "node")
    )
    component_ids = linked_nodes.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    return lookup_join(linked_nodes, component_ids, ["component"]).select(
        "key", "n_links", "component_id"
    )
