"""Reports on the current customers and their addresses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tarn.plans import dimension, silver
from tarn.queries.exports import Exports
from tarn.reports import customers, identity, territories
from tarn.session import run_concurrently
from tarn.spec import TableSpec
from tarn.storage.scratch import Scratch
from tarn.tables import ADDRESS, CUSTOMER, CUSTOMER_ADDRESS, TABLES


def customer_address_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join customers to their addresses, publish the result as a dimension table and read it back."""
    exports = Exports(spark, data_dir)
    dimension_df = customers.customer_dimension(*exports.read_all("silver"))
    return dimension.dimension_table(exports.trial_lake()).replace(dimension_df).read()


def customer_dimension_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dimension, merge the three Silver tables, and return the dimension refreshed from the change feeds."""
    exports = Exports(spark, data_dir)
    lake = exports.trial_lake(silver=TABLES)

    def merge_table(spec: TableSpec) -> None:
        silver.load_incremental(lake, spec, exports.read("bronze", spec), feed=True)

    dimension.rebuild(lake)
    run_concurrently(spark, merge_table, TABLES, at_once=len(TABLES))
    return dimension.refresh(lake).read()


def customers_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct customers and addresses by territory and state, with subtotals and a grand total."""
    return customers.customers_by_region(*Exports(spark, data_dir).read_all("silver"))


def orphan_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Silver links that reference a missing customer or address."""
    return customers.orphan_links(*Exports(spark, data_dir).read_all("silver"))


def reused_identifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the account numbers and row identifiers shared by multiple source customers."""
    return identity.reused_identifiers(Exports(spark, data_dir).read("src", CUSTOMER))


def duplicate_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Silver addresses stored under multiple address ids, with one master id for each."""
    return identity.duplicate_addresses(
        Exports(spark, data_dir).read("silver", ADDRESS)
    )


def shared_address_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the groups of customers connected by shared addresses, such as households."""
    return identity.shared_address_groups(
        Exports(spark, data_dir).read("silver", CUSTOMER_ADDRESS), Scratch(spark)
    )


def territory_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose a territory for every customer that has an address in a known state."""
    return territories.propose_territories(
        *Exports(spark, data_dir).read_all("silver"), Scratch(spark)
    )
