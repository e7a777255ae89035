"""Build the customer dimension from the three Silver tables and refresh it incrementally."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tarn.functions.frames import union_by_name
from tarn.operators.joins import lookup_join, semi_join
from tarn.plans.rewrite import replace_rows
from tarn.plans.silver import is_change_feed_complete, read_change_feed
from tarn.reports.customers import customer_dimension
from tarn.storage.lake import Lake
from tarn.storage.scratch import Scratch
from tarn.storage.table import Marks, Snapshot, StoredTable
from tarn.tables import ADDRESS, CUSTOMER, CUSTOMER_ADDRESS, TABLES

DIMENSION_SCHEMA = (
    "customerid bigint, addressid bigint, territoryid int, accountnumber string, customertype string, "
    "addresstypeid int, addressline1 string, addressline2 string, city string, stateprovinceid int, "
    "postalcode string, last_modified timestamp_ntz"
)


def dimension_table(lake: Lake) -> StoredTable:
    """Return the dimension table of customers and their addresses, partitioned by territory."""
    path = lake.path("derived", "customer_dimension")
    return StoredTable(
        lake.spark, path, StructType.fromDDL(DIMENSION_SCHEMA), CUSTOMER.partition
    )


def rebuild(lake: Lake) -> Snapshot:
    """Overwrite the dimension with a full rebuild from Silver."""
    silver = _get_silver_snapshots(lake)
    dimension_df = customer_dimension(
        *[snapshot.read() for snapshot in silver.values()]
    )
    return dimension_table(lake).replace(dimension_df, _build_lineage_metadata(silver))


def refresh(lake: Lake) -> Snapshot:
    """Produce the same result as `rebuild`, recomputing only the customers affected by Silver's change feeds.

    Falls back to a full rebuild if the feeds do not cover every change since the last run.
    """
    base_snapshot = dimension_table(lake).current(missing_ok=True)
    silver = _get_silver_snapshots(lake)
    processed_versions = base_snapshot.own_mark("built_from")
    if processed_versions is None or not all(
        is_change_feed_complete(silver[name], version)
        for name, version in processed_versions.items()
    ):
        return rebuild(lake)

    customers_df, links_df, addresses_df = (
        snapshot.read() for snapshot in silver.values()
    )
    changes = {
        spec.name: read_change_feed(lake, spec, processed_versions[spec.name])
        for spec in TABLES
    }
    with Scratch(lake.spark) as scratch:
        affected_keys_df = scratch.keep(_find_affected_customers(changes, links_df))
        customers_df = lookup_join(
            customers_df, affected_keys_df, CUSTOMER.keys, "left_semi"
        )
        links_df = scratch.keep(
            lookup_join(links_df, affected_keys_df, CUSTOMER.keys, "left_semi")
        )
        refreshed_df = scratch.keep(
            customer_dimension(
                customers_df, links_df, semi_join(addresses_df, links_df, ADDRESS.keys)
            )
        )
        return replace_rows(
            base_snapshot,
            CUSTOMER.keys,
            removed=affected_keys_df,
            added=refreshed_df,
            marks=_build_lineage_metadata(silver),
        )


def _get_silver_snapshots(lake: Lake) -> dict[str, Snapshot]:
    return {spec.name: lake.silver(spec).current() for spec in TABLES}


def _build_lineage_metadata(silver: Mapping[str, Snapshot]) -> Marks:
    return {"built_from": {name: snapshot.version for name, snapshot in silver.items()}}


def _find_affected_customers(
    changes: Mapping[str, DataFrame], links: DataFrame
) -> DataFrame:
    """Return the keys of customers whose own row, address links or linked addresses have changed."""
    changed_address_links_df = semi_join(links, changes[ADDRESS.name], ADDRESS.keys)
    affected_dfs = (
        changes[CUSTOMER.name],
        changes[CUSTOMER_ADDRESS.name],
        changed_address_links_df,
    )
    return union_by_name(df.select(*CUSTOMER.keys) for df in affected_dfs).distinct()
