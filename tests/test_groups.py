"""Test connected components and address groups against a reference breadth-first search."""

import random
from collections import defaultdict

import pytest

from tarn import ADDRESS
from tarn.operators.components import connected_components
from tarn.queries.customers import shared_address_groups
from tarn.reports import identity
from tarn.storage.scratch import Scratch
from tests.support import to_multiset, day, connect_duckdb, make_df


def compute_expected_components(edges):
    neighbours = defaultdict(set)
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    unvisited, components = set(neighbours), set()
    while unvisited:
        members = [unvisited.pop()]
        for node in members:
            members.extend(neighbours[node] & unvisited)
            unvisited -= neighbours[node]
        components.add(frozenset(members))
    return components


def compute_expected_groups(links):
    rows = []
    for members in compute_expected_components(
        (("customer", c), ("address", a)) for c, a in links
    ):
        customer_ids = [
            node_id for node_type, node_id in members if node_type == "customer"
        ]
        rows += [
            (
                customer_id,
                min(customer_ids),
                len(customer_ids),
                len(members) - len(customer_ids),
            )
            for customer_id in customer_ids
        ]
    return rows


@pytest.mark.parametrize("edges_per_chunk", [25, 1_000_000])
def test_connected_components_of_chain_star_and_random_graphs(spark, edges_per_chunk):
    rng = random.Random(5)
    edges = [(n, n + 1) for n in range(400)] + [
        (-(2**63), n) for n in range(1000, 1200)
    ]
    edges += [tuple(rng.sample(range(2000, 2300), 2)) for _ in range(150)] * 2
    nodes_by_component = defaultdict(set)
    with Scratch(spark) as scratch:
        edges_df = make_df(
            spark, "a bigint, b bigint", [*edges, (5000, 5000), (None, 1)]
        )
        result = connected_components(edges_df, scratch, edges_per_chunk).collect()
    for node, component in result:
        nodes_by_component[component].add(node)
    assert len(result) == len({node for edge in edges for node in edge})
    assert set(
        map(frozenset, nodes_by_component.values())
    ) == compute_expected_components(edges)
    assert all(component in nodes for component, nodes in nodes_by_component.items())


@pytest.mark.parametrize(
    "links",
    [
        [(1, 2), (2, 1), (3, 3)],
        [(1, 10), (1, 10), (2, 10), (2, 11), (3, 11), (4, 12), (4, 13)],
    ],
    ids=["equal numbers connect nothing", "repeats and chains"],
)
def test_address_groups_on_small_inputs(spark, links):
    with Scratch(spark) as scratch:
        groups_df = identity.shared_address_groups(
            make_df(spark, "customerid bigint, addressid bigint", links), scratch
        )
        assert to_multiset(groups_df) == to_multiset(compute_expected_groups(links))


@pytest.mark.parametrize("tables", ["large_tables", "awkward_tables", "empty_tables"])
def test_address_groups_on_full_tables(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    links = (
        connect_duckdb(data_dir)
        .sql("SELECT customerid, addressid FROM silver_customeraddress")
        .fetchall()
    )
    assert to_multiset(shared_address_groups(spark, data_dir)) == to_multiset(
        compute_expected_groups(links)
    )


def test_duplicate_detection_uses_full_unicode_case_mapping_and_is_accent_sensitive(
    spark,
):
    address_lines = ["1 ΟΔΟΣ", " 1\tοδος", "1 οδοσ"]
    address_lines += [
        "2 \u0130l",
        "2 i\u0307l",
        "2 il",
        "3 caf\u00e9",
        "3 cafe\u0301",
        "3 cafe",
        " ",
        None,
    ]
    rows = [
        (n, line, None if n % 2 else "", "Lund", None, "1", None, day(1))
        for n, line in enumerate(address_lines)
    ]
    duplicates_df = identity.duplicate_addresses(make_df(spark, ADDRESS.schema, rows))
    assert to_multiset(duplicates_df) == to_multiset(
        [(0, 0, 2), (1, 0, 2), (3, 3, 2), (4, 3, 2)]
    )
