import pytest
from pyspark.sql import functions as F

from tarn.errors import SchemaError
from tarn.operators.joins import lookup_join, semi_join, anti_join
from tests.support import to_multiset, make_df, settings

SCHEMA = "a int, b int"
# Spark's hash functions skip nulls, so these two rows hash to the same value.
HASH_COLLISION_ROWS = [(None, 5), (5, None)]


@pytest.mark.parametrize("broadcast_bytes", ["-1", "10m"])
def test_hash_collisions_do_not_cause_false_matches(spark, broadcast_bytes):
    assert (
        len(
            to_multiset(
                make_df(spark, SCHEMA, HASH_COLLISION_ROWS).select(F.xxhash64("a", "b"))
            )
        )
        == 1
    )
    left_df = make_df(spark, SCHEMA, [*HASH_COLLISION_ROWS, (1, 2), (1, 2)])
    right_df = make_df(spark, SCHEMA, [(None, 5), (1, 2)] * 2)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_bytes}):
        assert to_multiset(semi_join(left_df, right_df, ["a", "b"])) == to_multiset(
            [(1, 2), (1, 2)]
        )
        assert to_multiset(anti_join(left_df, right_df, ["a", "b"])) == to_multiset(
            HASH_COLLISION_ROWS
        )
        assert to_multiset(
            anti_join(left_df, right_df, ["a", "b"], nulls_match=True)
        ) == to_multiset([(5, None)])


def test_signed_zero_and_nan_join_keys_match(spark):
    left_df, right_df = (
        make_df(spark, "x double", [(zero,), (float("nan"),)]) for zero in (0.0, -0.0)
    )
    assert (
        anti_join(left_df, right_df, ["x"]).isEmpty()
        and anti_join(right_df, left_df, ["x"]).isEmpty()
    )


def test_mismatched_join_key_types_are_rejected(spark):
    with pytest.raises(SchemaError, match="type int with a of type bigint"):
        lookup_join(
            make_df(spark, "a int", [(1,)]), make_df(spark, "a bigint", [(1,)]), ["a"]
        )
