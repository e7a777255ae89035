import math

import numpy as np
import pytest

from tarn.llm.embedding_dedup import (
    TILE_VALUES,
    TILES_PER_WAVE,
    _compute_bin_stats,
    _assign_tile_pairs,
    link_embeddings,
    compute_principal_axes,
)
from tests.llm.corpus import (
    brute_force_components,
    add_conflicting_columns,
    check_and_drop_conflicting_columns,
)
from tests.support import to_multiset, make_df


def make_embeddings_df(spark, rows):
    return add_conflicting_columns(
        make_df(spark, "vec_id bigint, embedding array<double>", rows).coalesce(2)
    )


def run_link_embeddings(spark, scratch, rows, **options):
    return to_multiset(
        check_and_drop_conflicting_columns(
            link_embeddings(make_embeddings_df(spark, rows), scratch, **options)
        ).drop_columns("embedding")
    )


@pytest.mark.parametrize(("decay", "tile_rows"), [(1.0, 8192), (0.7, 100), (1.0, 150)])
def test_links_match_brute_force_comparison(spark, scratch, decay, tile_rows):
    rng = np.random.default_rng(1)
    centroids = rng.normal(size=(200, 24))
    # Many pairs are near the threshold, a third of the rows are near-duplicates of one vector, and some are exact duplicates.
    noisy_vectors = np.vstack(
        [
            centroids[rng.integers(200, size=700)] + 0.33 * rng.normal(size=(700, 24)),
            centroids[[0] * 350],
        ]
    )
    noisy_vectors[700:] += 0.01 * rng.normal(size=(350, 24))
    vectors = np.vstack([noisy_vectors, noisy_vectors[::20]]) * decay ** np.arange(24)
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    ids = rng.permutation(len(vectors)).tolist()
    is_similar = (unit_vectors @ unit_vectors.T >= 0.9).tolist()
    expected = [
        (vec_id, *link_stats, vec_id == link_stats[1])
        for vec_id, link_stats in zip(
            ids, brute_force_components(ids, lambda a, b: is_similar[a][b])
        )
    ]
    assert run_link_embeddings(
        spark, scratch, list(zip(ids, vectors.tolist())), tile_rows=tile_rows
    ) == to_multiset(expected)


def test_handles_edge_case_vectors_and_cosine_exactly_at_threshold(spark, scratch):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ] * 2
    rows = [
        (1, [3.0, 4.0]),
        (2, [1.0, 0.0]),
        (3, [1e300, -1e299]),
        (4, [1.0, 0.0, 0.0]),
        (None, [2e-300, 0.0, 0.0]),
    ]
    rows += [(5, [-1.0, 0.0]), (5, [-1.0, -0.0]), *enumerate(invalid_vectors, 10)]
    expected = [
        (1, 1, 1, True),
        (2, 2, 1, False),
        (3, 1, 1, False),
        (4, 1, 4, True),
        (None, 1, 4, False),
    ]
    expected += [(5, 1, 5, True)] * 2 + [
        (vec_id, 0, vec_id, True) for vec_id in range(10, 22)
    ]
    assert run_link_embeddings(spark, scratch, rows, min_cosine=0.6) == to_multiset(
        expected
    )


def test_high_dimensional_vectors_use_smaller_tiles_with_bounded_replication_per_wave(
    spark,
):
    num_dimensions = TILE_VALUES // 10
    binned_df = spark.range(1000).selectExpr(
        "id node", "1 copies", "'' embedding", f"{num_dimensions} length", "0 bin"
    )
    bin_stats_df = _compute_bin_stats(binned_df, 0.9, None)
    assert to_multiset(bin_stats_df.select("tile_rows")) == to_multiset([(10,)])
    replica_counts_df = (
        _assign_tile_pairs(binned_df, bin_stats_df, TILES_PER_WAVE)
        .groupBy("node")
        .count()
    )
    assert replica_counts_df.agg({"count": "max"}).first()[0] == 2 * TILES_PER_WAVE


def test_dominant_principal_axis_comes_first(spark):
    axes = compute_principal_axes(
        make_embeddings_df(
            spark, [(1, [0.0, 2.0]), (2, [0.0, -1.0]), (3, [9.0, 0.0]), (4, [1.0])]
        )
    )
    assert np.abs(axes).tolist() == [[0, 1], [1, 0]]


def test_handles_empty_input(spark, scratch):
    assert not run_link_embeddings(spark, scratch, [])
