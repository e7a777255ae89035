"""Persistent log of erased customers, which prevents later loads from re-ingesting their address links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StructField, StructType

from tarn.operators.joins import anti_join
from tarn.spec import TableSpec
from tarn.storage.lake import Lake
from tarn.storage.table import StoredTable
from tarn.tables import CUSTOMER, CUSTOMER_ADDRESS

COLUMNS = (
    "customerid",
    "bronze_customer_rows",
    "silver_customer_rows",
    "bronze_link_rows",
    "silver_link_rows",
)


def erasure_log_table(lake: Lake) -> StoredTable:
    """Return the table of erased customers and the number of rows deleted from each of the four main tables."""
    schema = StructType([StructField(name, LongType()) for name in COLUMNS])
    return StoredTable(lake.spark, lake.path("erasures", CUSTOMER.name), schema)


def exclude_erased_links(lake: Lake, spec: TableSpec, df: DataFrame) -> DataFrame:
    """Filter out erased customers' address links, which remain in the source because its deletes do not cascade."""
    erasure_log = erasure_log_table(lake)
    if spec.name != CUSTOMER_ADDRESS.name or not erasure_log.exists():
        return df
    return anti_join(df, erasure_log.read(), CUSTOMER.keys)
