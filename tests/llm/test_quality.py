"""Tests for quality scoring. Both the clean and the deliberately corrupted texts are synthetic."""

import random
from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from tarn.llm.crf import ChainCrf
from tarn.llm.quality import QualityModel, keep_good, score_quality, train_quality_model
from tests.llm.corpus import (
    documents,
    generate_text,
    check_and_drop_conflicting_columns,
)
from tests.support import to_multiset, make_df, get_physical_plan

BOUNDS = np.array([0, 1, 1, 8, 11])


def good_line(rng):
    return f"The {generate_text(rng, rng.randrange(8, 30))}."


def bad_line(rng):
    return generate_text(rng, rng.randrange(8, 30)).replace(" ", "$$$ ")


def make_labels_df(spark, rows):
    return make_df(spark, "doc_id bigint, quality int", rows)


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    bad_layouts = [
        [bad_line, bad_line, good_line, bad_line],
        [good_line, bad_line, bad_line, good_line],
    ]
    layouts = [
        [good_line] * 4 if doc_id % 3 else rng.choice(bad_layouts)
        for doc_id in range(150)
    ]
    docs_df = documents(
        spark,
        enumerate(
            "\n".join(make_line(rng) for make_line in layout) for layout in layouts
        ),
    )
    labels = [(doc_id, int(doc_id % 3 > 0)) for doc_id in range(150)]
    return train_quality_model(
        docs_df,
        make_labels_df(
            spark, [*labels, *labels[:9], (0, 1), (1, None), (None, 1), (999, 0)]
        ),
    )


def test_crf_marginals_match_brute_force():
    rng = np.random.default_rng(1)
    features = rng.normal(size=(11, 3))
    crf = ChainCrf(rng.normal(size=3), rng.normal(size=(2, 2)))
    expected = []
    for start, end in pairwise(np.unique(BOUNDS)):
        label_sequences = np.array(list(product([0, 1], repeat=end - start)))
        transition_scores = crf.transitions[
            label_sequences[:, :-1], label_sequences[:, 1:]
        ].sum(axis=1)
        weights = np.exp(
            label_sequences @ features[start:end] @ crf.weights + transition_scores
        )
        expected.extend(weights @ label_sequences / weights.sum())
    assert crf.marginals(features, BOUNDS) == pytest.approx(expected)


def test_crf_gradient_matches_finite_differences():
    rng = np.random.default_rng(2)
    features = rng.normal(size=(11, 3))
    labels = rng.integers(2, size=11)
    params = rng.normal(size=7)

    def compute_loss(theta):
        return ChainCrf(theta[4:], theta[:4].reshape(2, 2)).loss(
            features, labels, BOUNDS
        )

    numerical_gradient = [
        (compute_loss(params + step)[0] - compute_loss(params - step)[0]) / 2e-6
        for step in 1e-6 * np.eye(7)
    ]
    assert compute_loss(params)[1] == pytest.approx(numerical_gradient, abs=1e-6)


def test_document_score_is_length_weighted_mean_of_line_scores(spark, model):
    rng = random.Random(2)
    lines = [good_line(rng), "", bad_line(rng), bad_line(rng), good_line(rng)]
    (row,) = score_quality(
        documents(spark, [(1, "\n".join(lines))]),
        QualityModel.from_json(model.to_json()),
    ).collect()
    assert [
        (line_number, round(score)) for line_number, score in row["line_scores"]
    ] == [(0, 1), (2, 0), (3, 0), (4, 1)]
    weighted_sum = sum(
        len(lines[line_number]) * score for line_number, score in row["line_scores"]
    )
    assert row["score"] == pytest.approx(weighted_sum / sum(map(len, lines)))


def test_drops_blank_texts_and_scores_long_texts_without_truncation(spark, model):
    rng = random.Random(3)
    good_text, bad_text = (
        "\n".join(make_line(rng) for _ in range(5000))
        for make_line in (good_line, bad_line)
    )
    expected = [(1, good_text), *[(None, good_line(rng))] * 2]
    filtered_df = keep_good(
        documents(
            spark,
            [
                *expected,
                (2, None),
                (3, ""),
                (4, " \n"),
                (5, f"{good_text[:9000]}\n{bad_text}"),
            ],
        ),
        model,
    )
    assert to_multiset(check_and_drop_conflicting_columns(filtered_df)) == to_multiset(
        expected
    )
    assert "Exchange" not in get_physical_plan(filtered_df)


def test_untrained_model_gives_neutral_line_scores(spark):
    untrained_model = train_quality_model(
        documents(spark, []), make_labels_df(spark, [])
    )
    scored_df = score_quality(
        documents(spark, [(1, "a\nb"), (2, None)]).withColumn("score", F.lit("old")),
        untrained_model,
    )
    assert to_multiset(scored_df.select("doc_id", "score", "predicted")) == to_multiset(
        [(1, 0.5, 1), (2, 0.0, 0)]
    )
    assert score_quality(documents(spark, []), untrained_model).collect() == []
