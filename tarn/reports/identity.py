"""Entity resolution reports that find duplicate or related records with different IDs.

Groups are aggregated and joined back to their members. This avoids comparing members pairwise or
collecting a whole group in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarn.functions.text import normalise_text
from tarn.operators.components import connected_components
from tarn.operators.joins import lookup_join
from tarn.operators.versions import deduplicate_by_key
from tarn.storage.scratch import Scratch
from tarn.tables import ADDRESS, ADDRESS_FIELDS


def reused_identifiers(customers: DataFrame) -> DataFrame:
    """Return the account numbers and row GUIDs shared by multiple customers, with one row per identifier and customer."""
    identifiers = customers.filter(F.col("customerid").isNotNull()).select(
        "customerid",
        "accountnumber",
        F.translate(F.hex("rowguid"), "ABCDEF", "abcdef").alias("rowguid"),
    )
    join_keys = ["column_name", "identifier_value"]
    unpivoted = (
        identifiers.unpivot("customerid", None, *join_keys)
        .filter("identifier_value != ''")
        .distinct()
    )
    shared = (
        unpivoted.groupBy(join_keys)
        .agg(F.count("*").alias("customer_count"))
        .filter("customer_count > 1")
    )
    return lookup_join(unpivoted, shared, join_keys).select(
        *join_keys, "customerid", "customer_count"
    )


def duplicate_addresses(addresses: DataFrame) -> DataFrame:
    """Return the addresses that match after normalising case and whitespace, each with its group's minimum ID."""
    normalised_columns = {
        name: normalise_text(F.col(name))
        for name in ("addressline1", "addressline2", "city", "postalcode")
    }
    normalised = (
        deduplicate_by_key(addresses, ADDRESS)
        .withColumns(normalised_columns)
        .filter("addressline1 != ''")
    )
    groups = normalised.groupBy(*ADDRESS_FIELDS).agg(
        F.min("addressid").alias("master_addressid"), F.count("*").alias("group_size")
    )
    duplicates = lookup_join(
        normalised, groups.filter("group_size > 1"), ADDRESS_FIELDS, nulls_match=True
    )
    return duplicates.select("addressid", "master_addressid", "group_size")


def shared_address_groups(links: DataFrame, scratch: Scratch) -> DataFrame:
    """Assign each customer to its connected component in the graph of shared addresses.

    The result reads from `scratch`, which must outlive it.
    """
    links = links.select("customerid", "addressid").dropna()
    # Linking each customer to its address's minimum customer ID (the anchor) gives the same components as all pairs.
    anchors = links.groupBy("addressid").agg(F.min("customerid").alias("anchor"))
    edges = (
        lookup_join(links, anchors, ["addressid"])
        .select("customerid", "anchor")
        .toDF("a", "b")
    )
    components = connected_components(edges, scratch).toDF("customerid", "component")

    # Attribute each address to its anchor customer so that it is counted only once.
    address_counts = links.select("customerid", F.lit(0).alias("addresses")).union(
        anchors.select("anchor", F.lit(1))
    )
    customers = address_counts.groupBy("customerid").agg(
        F.sum("addresses").alias("addresses")
    )
    members = customers.join(components, "customerid", "left")
    members = scratch.keep(
        members.withColumn("component", F.coalesce("component", "customerid"))
    )
    groups = members.groupBy("component").agg(
        F.min("customerid").alias("group_id"),
        F.count("*").alias("customer_count"),
        F.sum("addresses").alias("address_count"),
    )
    return lookup_join(members, groups, ["component"]).select(
        "customerid", "group_id", "customer_count", "address_count"
    )
