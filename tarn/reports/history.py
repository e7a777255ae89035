"""Reports on how rows changed over time, based on the Bronze history.

When several rows have the same key and version, the tie is broken by taking the greatest row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarn.errors import SchemaError
from tarn.functions.rows import (
    is_distinct_from,
    extract_struct_fields,
    coalesce_to_zero,
)
from tarn.functions.time import start_of_month
from tarn.operators.timeline import Timeline
from tarn.operators.versions import filter_valid_rows
from tarn.spec import TableSpec
from tarn.tables import ADDRESS, CUSTOMER

TRAILING_WINDOW_DAYS = 28


def validity_intervals(
    history: DataFrame, spec: TableSpec, tracked_columns: Sequence[str]
) -> DataFrame:
    """Build an SCD Type 2 table with one row per interval in which a key's tracked columns were unchanged.

    An interval runs from `valid_from` (inclusive) to `valid_to` (exclusive), which is null for the current interval.
    """
    valid_rows = filter_valid_rows(history, spec)
    timeline = Timeline(valid_rows, spec.keys, spec.version)
    versions = timeline.with_previous(
        valid_rows, _get_tiebreak_columns(spec, tracked_columns)
    )
    has_changed = is_distinct_from(
        F.struct(*tracked_columns),
        F.struct(*extract_struct_fields("_previous", tracked_columns)),
    )
    return timeline.with_periods(
        versions.filter(F.col("_previous").isNull() | has_changed)
    ).select(
        *spec.keys,
        F.col("_number").alias("interval_no"),
        *tracked_columns,
        F.col(spec.version).alias("valid_from"),
        F.col("_until").alias("valid_to"),
        F.col("_until").isNull().alias("is_current"),
    )


def field_changes(
    history: DataFrame, spec: TableSpec, tracked_columns: Sequence[str]
) -> DataFrame:
    """Build an audit trail with one row per version and tracked column that differs from the previous version."""
    valid_rows = filter_valid_rows(history, spec)
    timeline = Timeline(valid_rows, spec.keys, spec.version)
    versions = timeline.with_previous(
        valid_rows, _get_tiebreak_columns(spec, tracked_columns)
    )
    comparisons = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.col(f"_previous.{spec.version}").alias("previous_modified"),
            F.col(f"_previous.{name}").cast("string").alias("old_value"),
            F.col(name).cast("string").alias("new_value"),
        )
        for name in tracked_columns
    ]
    unpivoted = versions.filter(F.col("_previous").isNotNull()).select(
        *spec.identity, F.inline(F.array(comparisons))
    )
    return unpivoted.filter(is_distinct_from(F.col("old_value"), F.col("new_value")))


def territory_moves(customers: DataFrame) -> DataFrame:
    """Count monthly customer moves between territories, which also move their rows between partitions.

    A version's territory is the maximum among its rows. Null is treated as a separate territory.
    """
    valid_rows = filter_valid_rows(customers, CUSTOMER)
    with_previous = Timeline(valid_rows, CUSTOMER.keys, CUSTOMER.version).with_previous(
        valid_rows, ["territoryid"]
    )
    origin = F.col("_previous.territoryid")
    destination = F.col("territoryid")
    return (
        with_previous.filter(
            F.col("_previous").isNotNull() & is_distinct_from(origin, destination)
        )
        .groupBy(
            start_of_month(F.col(CUSTOMER.version)).alias("move_month"),
            origin.alias("from_territoryid"),
            destination.alias("to_territoryid"),
        )
        .agg(
            F.count("*").alias("move_count"),
            F.count_distinct("customerid").alias("customer_count"),
        )
    )


def daily_volume(history: DataFrame, spec: TableSpec) -> DataFrame:
    """Count versions, changed keys and new keys per day, along with the versions in the preceding 28 days."""
    versions = filter_valid_rows(history, spec).select(spec.identity).distinct()
    day = F.col("change_day")
    key_day_counts = versions.groupBy(
        *spec.keys, F.col(spec.version).cast("date").alias("change_day")
    ).count()
    # Partitions of both windows hold at most one row per calendar day, however many rows a key or a day has.
    is_new = day == F.min(day).over(Window.partitionBy(*spec.keys))
    trailing_window = Window.orderBy(F.unix_date(day)).rangeBetween(
        -TRAILING_WINDOW_DAYS, -1
    )
    daily_counts = (
        key_day_counts.withColumn("_is_new", is_new)
        .groupBy(day)
        .agg(
            F.sum("count").alias("version_count"),
            F.count("*").alias("changed_keys"),
            F.count_if("_is_new").alias("new_keys"),
        )
    )
    return daily_counts.withColumn(
        f"prior_{TRAILING_WINDOW_DAYS}d_versions",
        coalesce_to_zero(F.sum("version_count").over(trailing_window)),
    )


def links_point_in_time(
    customers: DataFrame, links: DataFrame, addresses: DataFrame
) -> DataFrame:
    """Join each link row to its customer and address as of the link's modification date."""
    result = links.select("customerid", "addressid", "addresstypeid", "modifieddate")
    for spec, history, columns in (
        (CUSTOMER, customers, ["territoryid"]),
        (ADDRESS, addresses, ["city", "stateprovinceid"]),
    ):
        timeline = Timeline(
            links.select(spec.identity).union(history.select(spec.identity)),
            spec.keys,
            spec.version,
        )
        version = F.struct(spec.version, *_get_tiebreak_columns(spec, columns))
        result = timeline.as_of_join(result, history, version, "_in_force").select(
            *result.columns,
            *extract_struct_fields("_in_force", columns),
            F.col(f"_in_force.{spec.version}").alias(f"{spec.name}_modified"),
        )
    return result


def _get_tiebreak_columns(spec: TableSpec, tracked_columns: Sequence[str]) -> list[str]:
    """Return the attributes up to the last tracked column. Later ones cannot affect which tracked values win a tie."""
    if not tracked_columns or not set(tracked_columns) <= set(spec.attributes):
        raise SchemaError(
            f"cannot track {list(tracked_columns)} of {spec.name}; choose from {', '.join(spec.attributes)}"
        )
    return spec.attributes[: max(map(spec.attributes.index, tracked_columns)) + 1]
