"""Tests for secret scanning. All credentials are fake, either hard-coded or from a seeded random generator."""

import random
import re
import string

import pytest
from pyspark.sql import functions as F

from tarn.llm.secret_features import SHAPE_FEATURES, extract_candidates, shape
from tarn.llm.secret_scan import (
    PLACEHOLDER_WORDS,
    build_word_dictionary,
    find_candidates,
    redact,
    train_secret_forest,
)
from tests.llm.corpus import (
    documents,
    generate_text,
    add_conflicting_columns,
    check_and_drop_conflicting_columns,
)
from tests.support import to_multiset, make_df

DICTIONARY = frozenset(PLACEHOLDER_WORDS)


def files(spark, rows):
    return add_conflicting_columns(
        make_df(spark, "doc_id bigint, text string, source string", rows).coalesce(2)
    )


def random_text(rng, length, alphabet=string.ascii_letters + string.digits):
    return "".join(rng.choices(alphabet, k=length))


def make_labeled_file(rng, doc_id):
    """Return a file row with a secret for even IDs. Odd IDs are negatives that differ only in value, context or path."""
    value = random_text(rng, rng.randrange(24, 40))
    prefix = "token ="
    path = "deploy/prod.env"
    if doc_id % 6 == 1:
        value = "_".join(rng.choices(PLACEHOLDER_WORDS, k=4))
    elif doc_id % 6 == 3:
        prefix = "checksum"
    elif doc_id % 6 == 5:
        path = "tests/fixtures.py"
    return (
        doc_id,
        f"{generate_text(rng, 5)} {prefix} {value} {generate_text(rng, 5)}",
        path,
    )


@pytest.mark.parametrize(
    ("rule", "before", "value", "after"),
    [
        ("cloud_key", "é ", "AKIA" + "Q7" * 8, "."),
        ("service_token", "(", "ghp_" + "a1" * 18, ")"),
        ("web_token", "Bearer ", ".".join(["eyJ" + "a1" * 6] * 3), ""),
        ("url_password", "db://me:", "p4ss", "@example.com"),
        ("assignment", 'API_KEY = "', "hunter22", '"'),
        (
            "private_key",
            "-----BEGIN EC PRIVATE KEY-----\n",
            "QUJD" * 4 + "\nQQ==",
            "\n-----END",
        ),
        ("opaque_string", "", "0f" * 20, " x"),
    ],
)
def test_each_rule_extracts_expected_span(rule, before, value, after):
    (candidate,) = extract_candidates(before + value + after, "", DICTIONARY)
    assert (candidate["rule"], candidate["start"], candidate["end"]) == (
        rule,
        len(before),
        len(before + value),
    )


def test_shape_features_measure_transitions_and_dictionary_coverage():
    features = dict(zip(SHAPE_FEATURES, shape("YourKey_9z", DICTIONARY), strict=True))
    assert (features["length"], features["dictionary_coverage"]) == (10, 0.7)
    assert (features["case_changes"], features["letter_digit_changes"]) == (
        3 / 9,
        1 / 9,
    )


def test_classifier_rejects_false_positives_in_held_out_files(spark, scratch):
    # Observing metrics, as the load jobs do, makes the SparkSession non-serialisable.
    scratch.keep_and_measure(spark.range(1), total=F.count("*"))
    rng = random.Random(1)
    candidates_df = find_candidates(
        files(spark, [make_labeled_file(rng, doc_id) for doc_id in range(900)]),
        DICTIONARY,
    )
    label = F.col("doc_id") % 2 == 0
    forest = train_secret_forest(
        candidates_df.withColumn("is_secret", F.when(F.col("doc_id") < 600, label))
    )
    predictions = check_and_drop_conflicting_columns(
        forest.classify(add_conflicting_columns(candidates_df.filter("doc_id >= 600")))
    ).to_pylist()
    assert len(predictions) == 300
    assert (
        sum(row["is_secret"] == (row["doc_id"] % 2 == 0) for row in predictions) >= 294
    )


def test_edge_case_rows_are_fully_scanned_and_redacted_in_place(spark):
    long_text = "word " * 400_000 + "pwd=hunter22"
    rows = [
        *[(1, "é pwd=hunter22, key: hunter22", None)] * 2,
        (1, "clean", "a"),
        (2, None, "a"),
        (None, long_text, ""),
    ]
    docs_df = files(spark, [*rows, (3, "", "a")])
    candidates_df = find_candidates(docs_df, DICTIONARY)
    untrained_forest = train_secret_forest(
        candidates_df.withColumn("is_secret", F.lit(False))
    )
    assert to_multiset(
        check_and_drop_conflicting_columns(
            redact(
                docs_df,
                untrained_forest.classify(candidates_df).filter("is_secret"),
                "#",
            )
        )
    ) == to_multiset(
        (doc_id, text and re.sub("hunter22", "#", text), path)
        for doc_id, text, path in [*rows, (3, "", "a")]
    )


def test_dictionary_keeps_most_frequent_words_and_breaks_ties_alphabetically(spark):
    docs_df = documents(spark, [(1, "Zoo zoo, of of of bee"), (2, None), (3, "ant")])
    assert build_word_dictionary(docs_df, 2) - DICTIONARY == {"zoo", "ant"}


def test_handles_empty_input(spark):
    docs_df = files(spark, [])
    candidates_df = find_candidates(docs_df, build_word_dictionary(docs_df))
    assert (
        train_secret_forest(candidates_df.withColumn("is_secret", F.lit(True)))
        .classify(candidates_df)
        .collect()
        == []
    )
