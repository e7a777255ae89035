"""Test that a supplied history is rejected if any file is missing a column, whichever file Spark infers the schema from."""

import pyarrow.parquet as pq
import pytest

from tarn import CUSTOMER
from tarn.errors import MissingColumnsError
from tarn.sources.history import read_history
from tests.support import to_multiset, day, make_df

FILLED = (1, 10, "A1", "P", b"guid", day(1))
BLANK = (2, None, None, None, None, None)


@pytest.mark.parametrize("position", ["a", "z"])
def test_error_lists_columns_missing_from_one_file(spark, tmp_path, position):
    arrow_table = make_df(spark, CUSTOMER.schema, [FILLED]).toArrow()
    missing_columns = ["territoryid", "accountnumber", "rowguid", "modifieddate"]
    pq.write_table(arrow_table, tmp_path / "m.parquet")
    pq.write_table(
        arrow_table.drop_columns(missing_columns), tmp_path / f"{position}.parquet"
    )
    with pytest.raises(MissingColumnsError, match=", ".join(missing_columns)):
        read_history(spark, str(tmp_path), CUSTOMER)


def test_file_with_all_null_columns_is_accepted(spark, tmp_path):
    history_path = str(tmp_path / "history")
    make_df(spark, CUSTOMER.schema, [FILLED, BLANK]).write.partitionBy(
        CUSTOMER.partition
    ).parquet(history_path)
    assert to_multiset(read_history(spark, history_path, CUSTOMER)) == to_multiset(
        [FILLED, BLANK]
    )
