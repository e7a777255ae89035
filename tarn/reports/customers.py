"""Reports that join the current customers, addresses and customer-address links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarn.functions.frames import names_to_dataframe
from tarn.functions.rows import coalesce_to_zero
from tarn.operators.joins import lookup_join, anti_join
from tarn.operators.versions import deduplicate_by_key
from tarn.tables import ADDRESS, ADDRESS_FIELDS, CUSTOMER, CUSTOMER_ADDRESS


def customer_dimension(
    customers: DataFrame, links: DataFrame, addresses: DataFrame
) -> DataFrame:
    """Return one row per customer and address, or a single row with null address columns if a customer has none.

    Links to an unknown address keep their own columns; links to an unknown customer are dropped.
    """
    customer, link, address = (
        deduplicate_by_key(df, spec)
        .drop("rowguid")
        .withColumnRenamed(spec.version, f"_{spec.name}_modified")
        for df, spec in (
            (customers, CUSTOMER),
            (links, CUSTOMER_ADDRESS),
            (addresses, ADDRESS),
        )
    )
    # Start from the links so that skewed customer keys are on the side of the join that Spark can split.
    linked = lookup_join(
        lookup_join(link, customer, CUSTOMER.keys), address, ADDRESS.keys, "left"
    )
    unlinked = anti_join(customer, links, CUSTOMER.keys)
    return linked.unionByName(unlinked, allowMissingColumns=True).select(
        "customerid",
        "addressid",
        "territoryid",
        "accountnumber",
        "customertype",
        "addresstypeid",
        *ADDRESS_FIELDS,
        F.greatest(
            "_customer_modified", "_customeraddress_modified", "_address_modified"
        ).alias("last_modified"),
    )


def customers_by_region(
    customers: DataFrame, links: DataFrame, addresses: DataFrame
) -> DataFrame:
    """Count distinct linked customers and addresses by territory and state, by territory, and in total."""
    links_with_region = (
        links.select("customerid", "addressid")
        .distinct()
        .join(customers.select("customerid", "territoryid").distinct(), "customerid")
        .join(addresses.select("addressid", "stateprovinceid").distinct(), "addressid")
    )
    grain = (
        F.when(F.grouping_id() == 0, "state")
        .when(F.grouping_id() == 1, "territory")
        .otherwise("total")
    )
    counts = links_with_region.rollup("territoryid", "stateprovinceid").agg(
        grain.alias("grain"),
        F.count_distinct("customerid").alias("customer_count"),
        F.count_distinct("addressid").alias("address_count"),
    )
    # A rollup over empty input produces no grand total row, so add one explicitly.
    return (
        counts.unionByName(
            names_to_dataframe(links.sparkSession, "grain", ["total"]),
            allowMissingColumns=True,
        )
        .groupBy("grain", "territoryid", "stateprovinceid")
        .agg(
            *[
                coalesce_to_zero(F.sum(name)).alias(name)
                for name in ("customer_count", "address_count")
            ]
        )
    )


def orphan_links(
    customers: DataFrame, links: DataFrame, addresses: DataFrame
) -> DataFrame:
    """Return the links whose customer or address is missing, which can happen because the tables load separately."""
    pairs = links.groupBy(*CUSTOMER_ADDRESS.keys).agg(
        F.count("*").alias("link_rows"), F.max("modifieddate").alias("last_modified")
    )
    for df, spec in ((customers, CUSTOMER), (addresses, ADDRESS)):
        existing_keys = df.select(*spec.keys, F.lit(True).alias("_known")).distinct()
        joined = lookup_join(pairs, existing_keys, spec.keys, "left")
        pairs = joined.withColumn(
            f"{spec.name}_missing", F.col("_known").isNull()
        ).drop("_known")
    return pairs.filter("customer_missing OR address_missing").select(
        *CUSTOMER_ADDRESS.keys,
        "customer_missing",
        "address_missing",
        "link_rows",
        "last_modified",
    )
