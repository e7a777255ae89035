"""Link embeddings whose cosine similarity meets a threshold, using tiled comparison along their principal axes.

1. Identical vectors are deduplicated, and the principal axes are fitted on the distinct vectors.
2. Vectors are ordered by their first coordinate and partitioned into size-bounded tiles. Two tiles are compared only if
   they are close enough on that axis to contain a link. Tile pairs are processed in waves, nearest first. Each wave's
   shuffle is freed before the next starts, so disk usage stays at a few copies of the vectors for any number of tiles.
3. Within a tile pair, dot products are accumulated over the leading axes first. The norms of the remaining coordinates
   bound their contribution, and a vector is pruned as soon as none of its partial sums can reach the threshold.
4. The remaining candidates are verified in double precision on the original values.

All bounds are conservative, so the result equals an all-pairs comparison. Pruning efficiency depends on the variance
explained by the leading axes: on isotropic data, most tile pairs are compared and the cost is quadratic.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarn.functions.frames import union_by_name
from tarn.functions.rows import coalesce_to_zero
from tarn.llm.columns import apply_lookup
from tarn.llm.links import TALLY_SCHEMA, LinkAccumulator, aggregate_link_components
from tarn.operators.joins import lookup_join
from tarn.storage.scratch import Scratch

MIN_COSINE = 0.9
# Maximum number of values per tile (32 MB in double precision), regardless of vector dimension.
TILE_VALUES = 2**22
MIN_TILE_ROWS, MAX_TILE_ROWS = 2**11, 2**16
# Number of tiles in each direction that a tile is compared with in one wave.
TILES_PER_WAVE = 4
# Tasks compare panels of this many vectors at a time, so that the partial sums fit in the CPU cache.
PANEL_ROWS = 512
# Bin width for the first coordinate, which ranges from -1 to 1.
BIN_WIDTH = 1 / 1024
# Bounds are computed in single precision and relaxed by this much per dimension to allow for rounding error.
FLOAT32_TOLERANCE = 4 * float(np.finfo(np.float32).eps)


def link_embeddings(
    vectors: DataFrame,
    scratch: Scratch,
    min_cosine: float = MIN_COSINE,
    tile_rows: int | None = None,
) -> DataFrame:
    """Add `n_links`, `component_id` and `kept` to rows with a `vec_id` and an `embedding`.

    `n_links` counts the other rows with a cosine similarity of at least `min_cosine`. `component_id` is the smallest id
    in the row's connected component, and `kept` flags the rows that have this id.

    A vector has no links if it is null, empty or all zeros, or contains a null or non-finite value. Vectors of
    different dimensions never link. Duplicate rows link to each other. A null id is never chosen over a non-null one as
    `component_id`, so its row is kept only if its component has no other id.

    Larger tiles reduce shuffling, so by default `tile_rows` is as large as possible while fitting in task memory and
    keeping every core busy. Tile size does not affect the result.
    """
    if not 0 < min_cosine <= 1:
        raise ValueError("min_cosine must be above 0 and at most 1")
    if tile_rows is not None and tile_rows < 1:
        raise ValueError("tile_rows must be positive")
    hash_key = F.struct(
        *[F.xxhash64(F.lit(seed), "embedding").alias(f"half_{seed}") for seed in (0, 1)]
    )
    is_finite = F.forall(
        "embedding", lambda value: F.coalesce(F.abs(value) < math.inf, F.lit(False))
    )
    is_valid = is_finite & F.exists("embedding", lambda value: value != 0)
    with Scratch(vectors.sparkSession) as work_dir:
        grouped = vectors.filter(is_valid).groupBy("embedding")
        nodes_df = grouped.agg(
            F.count("*").alias("copies"), F.min("vec_id").alias("first_id")
        )
        nodes_df = work_dir.keep(
            nodes_df.withColumns(
                {"key": hash_key, "node": F.monotonically_increasing_id()}
            )
        )
        axes = vectors.sparkSession.sparkContext.broadcast(
            compute_principal_axes(nodes_df)
        )
        binned_df = work_dir.keep(_assign_bins(nodes_df, axes))
        max_tile_distance = F.max(
            F.expr("(near_to - 1) div tile_rows - start div tile_rows")
        )
        bin_stats_df, metrics = work_dir.keep_and_measure(
            _compute_bin_stats(binned_df, min_cosine, tile_rows),
            reach=coalesce_to_zero(max_tile_distance),
        )

        def compare_wave(distance: int) -> DataFrame:
            tile_pairs = _assign_tile_pairs(binned_df, bin_stats_df, distance).groupBy(
                "length", "lower", "upper"
            )
            return tile_pairs.applyInArrow(
                lambda tile_pair: _compare_tiles(tile_pair, axes.value, min_cosine),
                TALLY_SCHEMA,
            )

        link_counts_df = union_by_name(
            work_dir.keep(compare_wave(distance))
            for distance in range(0, metrics["reach"] + 1, TILES_PER_WAVE)
        )
        components_df = scratch.keep(
            aggregate_link_components(nodes_df, link_counts_df, work_dir)
        )

    def add_component_columns(rows: DataFrame, match: Column) -> DataFrame:
        component_id = F.coalesce(match["component_id"], "vec_id")
        is_kept = component_id.eqNullSafe(F.col("vec_id"))
        return rows.withColumns(
            {
                "n_links": coalesce_to_zero(match["n_links"]),
                "component_id": component_id,
                "kept": is_kept,
            }
        )

    return apply_lookup(
        vectors, F.when(is_valid, hash_key), components_df, add_component_columns
    )


def compute_principal_axes(vectors: DataFrame) -> np.ndarray:
    """Return the principal axes of the normalised vectors of the most common dimension, largest eigenvalue first.

    The second moments are uncentred, so that rotating onto the axes preserves cosine similarity.
    """
    dim = vectors.agg(F.mode(F.size("embedding"), deterministic=True)).first()[0]
    if dim is None:
        return np.zeros((0, 0))

    def compute_partial_moments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros((dim, dim))
        for batch in batches:
            unit_vectors = _l2_normalise(_to_scaled_matrix(batch["embedding"], dim))
            total += unit_vectors.T @ unit_vectors
        nonzero_indices = np.flatnonzero(total)
        yield pa.record_batch(
            {"cell": nonzero_indices, "moment": total.ravel()[nonzero_indices]}
        )

    embeddings_df = vectors.filter(F.size("embedding") == dim).select("embedding")
    partials_df = embeddings_df.mapInArrow(
        compute_partial_moments, "cell bigint, moment double"
    )
    sums = partials_df.groupBy("cell").agg(F.sum("moment").alias("moment")).toArrow()
    moments = np.zeros(dim * dim)
    moments[sums["cell"].to_numpy()] = sums["moment"].to_numpy()
    return np.linalg.eigh(moments.reshape(dim, dim)).eigenvectors[:, ::-1].copy()


def _assign_bins(nodes_df: DataFrame, axes: Broadcast) -> DataFrame:
    """Add each vector's `length` and the `bin` of its first coordinate. Rounding may differ between machines."""
    first_coordinate_udf = F.arrow_udf(
        lambda embeddings: _first_coordinates(embeddings, axes.value), "double"
    )
    bin_id = F.floor(first_coordinate_udf("embedding") / BIN_WIDTH)
    return nodes_df.select(
        "node",
        "copies",
        "embedding",
        F.size("embedding").alias("length"),
        bin_id.alias("bin"),
    )


def _compute_bin_stats(
    binned_df: DataFrame, min_cosine: float, tile_rows: int | None
) -> DataFrame:
    """Compute each bin's `count`, `start` offset in sort order, offset range of candidate links, and `tile_rows`."""
    bin_radius = math.ceil(math.sqrt(2 - 2 * min_cosine) / BIN_WIDTH) + 1
    dim_window = Window.partitionBy("length")

    def cumulative_count(offset: int) -> Column:
        return coalesce_to_zero(
            F.sum("count").over(
                dim_window.orderBy("bin").rangeBetween(
                    Window.unboundedPreceding, offset
                )
            )
        )

    target_tiles = max(
        TILES_PER_WAVE,
        binned_df.sparkSession.sparkContext.defaultParallelism // TILES_PER_WAVE,
    )
    balanced_tile_rows = F.greatest(
        F.ceil(F.sum("count").over(dim_window) / target_tiles), F.lit(MIN_TILE_ROWS)
    )
    default_tile_rows = F.least(
        balanced_tile_rows,
        F.expr(f"greatest({TILE_VALUES} div length, 1)"),
        F.lit(MAX_TILE_ROWS),
    )
    offset_cols = {
        "start": cumulative_count(-1),
        "near_from": cumulative_count(-bin_radius - 1),
        "near_to": cumulative_count(bin_radius),
    }
    bin_stats_df = binned_df.groupBy("length", "bin").count().withColumns(offset_cols)
    return bin_stats_df.withColumn(
        "tile_rows", default_tile_rows if tile_rows is None else F.lit(tile_rows)
    )


def _assign_tile_pairs(
    binned_df: DataFrame, bin_stats_df: DataFrame, distance: int
) -> DataFrame:
    """Replicate each vector for every tile pair (`lower`, `upper`) in one wave where it may have a link.

    Paired tiles are at least `distance` apart. A vector's position is its bin's start plus a hash-based offset, which
    spreads a skewed bin across many tiles.
    """
    steps = sorted(
        {
            sign * step
            for step in range(distance, distance + TILES_PER_WAVE)
            for sign in (-1, 1)
        }
    )
    tile = F.expr("(start + pmod(xxhash64(node), count)) div tile_rows")
    other_tile = F.col("tile") + F.col("step")
    tiled_df = lookup_join(binned_df, bin_stats_df, ["length", "bin"]).withColumn(
        "tile", tile
    )
    is_in_range = other_tile.between(
        F.expr("near_from div tile_rows"), F.expr("(near_to - 1) div tile_rows")
    )
    pair_cols = F.least("tile", other_tile).alias("lower"), F.greatest(
        "tile", other_tile
    ).alias("upper")
    paired_df = tiled_df.withColumn("step", F.explode(F.lit(steps))).filter(is_in_range)
    return paired_df.select("node", "copies", "embedding", "length", "tile", *pair_cols)


def _to_scaled_matrix(embeddings: pa.Array, dim: int) -> np.ndarray:
    """Convert equal-length vectors to a float64 matrix, scaling each by a power of two so squares cannot overflow."""
    values = pc.list_flatten(embeddings).to_numpy().astype(np.float64).reshape(-1, dim)
    return np.ldexp(values, -np.frexp(np.abs(values).max(axis=1, keepdims=True))[1])


def _l2_normalise(values: np.ndarray) -> np.ndarray:
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def _project_onto_axes(values: np.ndarray, axes: np.ndarray) -> np.ndarray:
    """Normalise vectors and project them onto the axes. Other dimensions are only normalised, which is still exact."""
    return (
        _l2_normalise(values) @ axes
        if values.shape[1] == len(axes)
        else _l2_normalise(values)
    )


def _first_coordinates(embeddings: pa.Array, axes: np.ndarray) -> pa.Array:
    dims = pc.list_value_length(embeddings).to_numpy()
    coordinates = np.empty(len(dims))
    for dim in np.unique(dims):
        mask = dims == dim
        coordinates[mask] = _project_onto_axes(
            _to_scaled_matrix(embeddings.filter(mask), dim), axes[:, :1]
        )[:, 0]
    return pa.array(coordinates)


def _compare_tiles(
    tile_pair: pa.Table, axes: np.ndarray, min_cosine: float
) -> pa.Table:
    """Count the links between two tiles, or within a single tile."""
    values = _to_scaled_matrix(tile_pair["embedding"], tile_pair["length"][0].as_py())
    squared_norms = np.einsum("ij,ij->i", values, values)
    projected = _project_onto_axes(values, axes).astype(np.float32)
    prune = partial(
        _prune_candidates,
        _build_pruning_stages(projected, min_cosine),
        min_cosine - FLOAT32_TOLERANCE * values.shape[1],
    )
    order = np.argsort(projected[:, 0])
    tile_ids = tile_pair["tile"].to_numpy()[order]
    lower_panels, upper_panels = (
        _split_into_panels(order[tile_ids == tile_pair[side][0].as_py()])
        for side in ("lower", "upper")
    )
    is_same_tile = tile_pair["lower"][0] == tile_pair["upper"][0]
    accumulator = LinkAccumulator(
        tile_pair["node"].to_numpy(), tile_pair["copies"].to_numpy()
    )
    for panel_idx, panel in enumerate(lower_panels):
        for other_panel in lower_panels[panel_idx:] if is_same_tile else upper_panels:
            rows, columns = prune(panel, other_panel)
            cosines = (
                values[rows]
                @ values[columns].T
                / np.sqrt(np.outer(squared_norms[rows], squared_norms[columns]))
            )
            is_linked = cosines >= min_cosine
            if other_panel is panel:
                is_linked &= rows[:, None] < columns
            row_indices, column_indices = np.nonzero(is_linked)
            accumulator.add(rows[row_indices], columns[column_indices])
    return accumulator.table()


def _split_into_panels(positions: np.ndarray) -> list[np.ndarray]:
    return [
        positions[start : start + PANEL_ROWS]
        for start in range(0, len(positions), PANEL_ROWS)
    ]


def _build_pruning_stages(projected: np.ndarray, min_cosine: float) -> list[np.ndarray]:
    """Split the coordinates into stages of doubling width, each ending with the norm of all remaining coordinates.

    The first stage covers four times the variance ratio at which an average pair's upper bound equals the threshold.
    """
    cumulative_variance = np.cumsum(np.mean(projected**2, axis=0))
    start = 0
    end = int(np.searchsorted(cumulative_variance, 4 * (1 - min_cosine))) + 1
    stages = []
    while start < projected.shape[1]:
        stages.append(
            np.column_stack(
                [projected[:, start:end], np.linalg.norm(projected[:, end:], axis=1)]
            )
        )
        start, end = end, 2 * end
    return stages


def _prune_candidates(
    stages: list[np.ndarray], floor: float, rows: np.ndarray, columns: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Filter `rows` and `columns` to the vectors whose cosine with some vector on the other side may reach `floor`."""
    partial_sums = None
    for stage in stages:
        upper_bounds = stage[rows] @ stage[columns].T
        if partial_sums is not None:
            upper_bounds += partial_sums
        row_mask = upper_bounds.max(axis=1, initial=-1) >= floor
        column_mask = upper_bounds[row_mask].max(axis=0, initial=-1) >= floor
        rows = rows[row_mask]
        columns = columns[column_mask]
        if not len(rows):
            break
        partial_sums = upper_bounds[np.ix_(row_mask, column_mask)] - np.outer(
            stage[rows, -1], stage[columns, -1]
        )
    return rows, columns
