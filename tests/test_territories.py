from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tarn.queries.customers import territory_prediction
from tarn.queries.exports import Exports
from tarn.reports.territories import customer_states, predict, train
from tarn.storage.scratch import Scratch
from tests.support import connect_duckdb, make_df

EXAMPLE_SCHEMA = "customerid bigint, known_territoryid int, states array<int>"


def fit_min_state_baseline(training_examples):
    """Group training customers by their minimum state ID and return the most common territory per group."""
    territory_counts = defaultdict(Counter)
    for territory, states in training_examples:
        territory_counts[min(states)][territory] += 1
    return {
        state: counts.most_common(1)[0][0] for state, counts in territory_counts.items()
    }


def test_holdout_accuracy_matches_or_exceeds_baseline(spark, large_tables):
    with Scratch(spark) as scratch:
        examples_df = scratch.keep(
            customer_states(*Exports(spark, large_tables).read_all("silver")).dropna()
        )
        is_held_out = F.pmod(F.hash("customerid"), F.lit(4)) == 0
        baseline = fit_min_state_baseline(
            examples_df.filter(~is_held_out)
            .select("known_territoryid", "states")
            .collect()
        )
        held_out = predict(
            train(examples_df.filter(~is_held_out)), examples_df.filter(is_held_out)
        ).collect()
    accuracy = sum(
        row.predicted_territoryid == row.known_territoryid for row in held_out
    ) / len(held_out)
    assert accuracy >= sum(
        baseline.get(min(row.states)) == row.known_territoryid for row in held_out
    ) / len(held_out)
    assert sum(row.confidence for row in held_out) / len(held_out) == pytest.approx(
        accuracy, abs=0.05
    )


@pytest.mark.parametrize("tables", ["sample_tables", "awkward_tables", "empty_tables"])
def test_every_customer_with_a_state_gets_the_prediction_for_its_state_set(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    query = """
    SELECT customerid, max(territoryid), list(DISTINCT stateprovinceid)
    FROM silver_customer JOIN silver_customeraddress USING (customerid) JOIN silver_address USING (addressid)
    WHERE stateprovinceid IS NOT NULL GROUP BY customerid"""
    expected = {
        customer_id: (label, frozenset(states))
        for customer_id, label, states in connect_duckdb(data_dir).sql(query).fetchall()
    }
    training_examples = [
        example for example in expected.values() if example[0] is not None
    ]
    rows = territory_prediction(spark, data_dir).collect()

    assert sorted(row[:2] for row in rows) == sorted(
        (customer_id, label) for customer_id, (label, _) in expected.items()
    )
    assert {row.predicted_territoryid for row in rows} <= {
        label for label, _ in training_examples
    }
    assert all(0 < row.confidence <= 1 for row in rows)
    assert len({(expected[row.customerid][1], *row[2:]) for row in rows}) == len(
        {s for _, s in expected.values()}
    )
    baseline = fit_min_state_baseline(training_examples)
    assert sum(row[1] == row[2] for row in rows) >= sum(
        baseline[min(states)] == label for label, states in training_examples
    )


def test_unseen_state_sets_fall_back_to_individual_states_then_global_prior(spark):
    labeled_rows = [(1, 10, [1]), (2, 10, [1]), (3, 20, [2])]
    examples_df = make_df(
        spark, EXAMPLE_SCHEMA, [*labeled_rows, (4, None, [2, 9]), (5, None, [9])]
    )
    predictions = dict(
        predict(train(examples_df), examples_df)
        .select("customerid", "predicted_territoryid")
        .collect()
    )
    assert predictions == {1: 10, 2: 10, 3: 20, 4: 20, 5: 10}


def test_predictions_are_null_without_training_data(spark):
    examples_df = make_df(spark, EXAMPLE_SCHEMA, [(1, None, [1])])
    assert predict(train(examples_df), examples_df).collect() == [
        (1, None, [1], None, None)
    ]
