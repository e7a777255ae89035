"""Test that an incremental refresh of the customer dimension matches a full rebuild."""

from unittest import mock

import pytest

from tarn import ADDRESS, CUSTOMER, CUSTOMER_ADDRESS, TABLES
from tarn.plans import dimension, silver
from tarn.reports.customers import customer_dimension
from tests.support import to_multiset, day, get_data_file_stats, make_df


def make_customers_df(spark, *rows, on=1):
    return make_df(
        spark,
        CUSTOMER.schema,
        [
            (customer_id, territory_id, "AC", "P", None, day(on))
            for customer_id, territory_id in rows
        ],
    )


def make_links_df(spark, *rows, on=1):
    return make_df(
        spark, CUSTOMER_ADDRESS.schema, [(*ids, 1, None, day(on)) for ids in rows]
    )


def make_addresses_df(spark, *rows, on=1):
    return make_df(
        spark,
        ADDRESS.schema,
        [
            (address_id, "1 Way", None, city, 5, "1", None, day(on))
            for address_id, city in rows
        ],
    )


def recompute_dimension(lake):
    return to_multiset(
        customer_dimension(*[lake.silver(spec).read() for spec in TABLES])
    )


@pytest.fixture
def built(spark, lake):
    lake.silver(CUSTOMER).replace(
        make_customers_df(spark, (1, 10), (2, 10), (3, 10), (4, 10), (5, 10), (9, 90))
    )
    lake.silver(CUSTOMER_ADDRESS).replace(
        make_links_df(spark, (1, 11), (2, 12), (3, 13), (4, 14), (9, 19))
    )
    lake.silver(ADDRESS).replace(
        make_addresses_df(spark, (11, "Lund"), (12, "Lund"), (13, "Lund"), (19, "Lund"))
    )
    return dimension.refresh(lake)


def test_refresh_applies_all_change_types_and_skips_unaffected_partitions(
    spark, lake, built
):
    customer_upserts_df = make_customers_df(spark, (1, None), (6, 10), on=2)
    current_links_df = make_links_df(spark, (1, 11), (3, 13), (4, 14), (5, 11), (9, 19))
    address_upserts_df = make_addresses_df(spark, (13, "Bern"), (14, "Graz"), on=2)
    silver.load_incremental(lake, CUSTOMER, customer_upserts_df, feed=True)
    silver.load_incremental(lake, CUSTOMER, customer_upserts_df)
    silver.load_incremental(
        lake, CUSTOMER_ADDRESS, current_links_df, living=current_links_df, feed=True
    )
    silver.load_incremental(lake, ADDRESS, address_upserts_df, feed=True)

    with mock.patch.object(
        dimension, "rebuild", side_effect=AssertionError("the feeds were complete")
    ):
        refreshed = dimension.refresh(lake)
        refreshed_again = dimension.refresh(lake)
    assert (
        to_multiset(refreshed.read())
        == recompute_dimension(lake)
        != to_multiset(built.read())
    )
    assert get_data_file_stats(refreshed.in_partitions(["90"])) == get_data_file_stats(
        built.in_partitions(["90"])
    )
    assert get_data_file_stats(refreshed_again) == get_data_file_stats(refreshed)


def test_gap_in_change_feed_triggers_rebuild(spark, lake, built):
    silver.load_incremental(lake, ADDRESS, make_addresses_df(spark, (11, "Bern"), on=2))
    silver.load_incremental(
        lake, ADDRESS, make_addresses_df(spark, (12, "Graz"), on=2), feed=True
    )
    assert (
        to_multiset(dimension.refresh(lake).read())
        == recompute_dimension(lake)
        != to_multiset(built.read())
    )
