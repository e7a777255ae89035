"""Generate directories of synthetic table exports for tests.

Values are sampled from small pools of edge cases, so nulls, duplicates, ties and near-matches are frequent.
"""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tarn import TABLES
from tarn.queries.runs import LINEITEM
from tarn.sources.change_log import change_log_schema

ONE_MICROSECOND = timedelta(microseconds=1)
IDS = [None, -(2**63), -1, 0, 2**40, 2**63 - 1, *range(1, 13)]
# Includes New York's DST gap and overlap, and the cutoff timestamps that the jobs use.
DATES = [
    None,
    datetime(1969, 12, 31, 23, 59, 59, 500_000),
    datetime(1970, 1, 1),
    datetime(2023, 3, 12, 2, 30),
    datetime(2023, 3, 12, 3, 30),
    datetime(2023, 4, 1),
    datetime(2023, 4, 1) + ONE_MICROSECOND,
    datetime(2023, 4, 29),
    datetime(2023, 4, 30),
    datetime(2023, 11, 5, 1, 30),
    datetime(2024, 1, 1) - ONE_MICROSECOND,
    datetime(2024, 1, 1),
    datetime(2024, 1, 1) + ONE_MICROSECOND,
]
LATER_DATES = [
    datetime(2025, 1, 31),
    datetime(2025, 3, 8, 2, 30),
    datetime(9999, 12, 31, 23, 59, 59),
]
COMMIT_TIMES = [
    timestamp + offset
    for timestamp in (datetime(2025, 2, 1), datetime(2025, 3, 9, 2, 30))
    for offset in (
        -ONE_MICROSECOND,
        timedelta(0),
        ONE_MICROSECOND,
        timedelta(hours=1),
        timedelta(hours=-1),
    )
]
COLUMN_VALUE_POOLS = {
    "customerid": IDS,
    "addressid": IDS,
    "territoryid": [None, -1, 0, 2],
    "stateprovinceid": [None, 0, 79],
    "addresstypeid": [None, 0, 3],
    "accountnumber": [None, "", "AC1", "ac1", "AC1 "],
    "customertype": [None, "P"],
    "addressline1": [
        None,
        " \t",
        "1 Café Way",
        " 1  CAFÉ\tway\r\n",
        "1 Café Way",
        "\U0001f3e0",
        "～",
    ],
    "addressline2": [None, None, "", 'note "x"\n' * 400],
    "city": ["Lund", "LUND "],
    "postalcode": [None, "", "00123"],
    "rowguid": [None, b"", b"\x01", *[b"\x7f" * 16, b"\x80" * 16] * 3],
    "modifieddate": DATES,
    "l_orderkey": [1, 2],
    "l_partkey": IDS,
    "l_suppkey": [None, 1, 2, 3],
    "l_linenumber": [None, 1],
    **dict.fromkeys(
        ("l_quantity", "l_extendedprice", "l_discount", "l_tax"),
        [None, 0.1, float("inf")],
    ),
    "l_returnflag": [
        None,
        "",
        " ",
        "a",
        "A",
        "01",
        "1",
        "1.0",
        "a/b=c",
        "%41",
        "~",
        "é*",
        "null",
    ],
    "l_linestatus": [None, ""],
    "l_shipdate": DATES,
}


def arrow_table(schema, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(schema))


def write_table(path: Path, schema, rows: list[dict]) -> None:
    pq.write_table(arrow_table(schema, rows), path)


def write_empty_tables(output_dir: Path) -> str:
    for spec in TABLES:
        for layer in ("src", "bronze", "silver"):
            write_table(output_dir / f"{layer}_{spec.name}.parquet", spec.schema, [])
    write_table(output_dir / "source_changes.parquet", change_log_schema(), [])
    write_table(output_dir / "lineitem.parquet", LINEITEM.schema, [])
    return str(output_dir)


def write_edge_case_tables(output_dir: Path, seed: int = 7) -> str:
    rng = random.Random(seed)

    def generate_rows(spec, count, **pool_overrides):
        return [
            {
                name: rng.choice({**COLUMN_VALUE_POOLS, **pool_overrides}[name])
                for name in spec.columns
            }
            for _ in range(count)
        ]

    def add_duplicates(spec, rows):
        """Return the rows plus some exact duplicates and some rows that tie on key and version only."""
        tied_rows = [
            {**generate_rows(spec, 1)[0], **{name: row[name] for name in spec.identity}}
            for row in rng.sample(rows, 8)
        ]
        return rows + rng.sample(rows, 8) + tied_rows

    changes = []
    for spec in TABLES:
        num_rows = 50 * len(spec.keys) ** 2
        bronze = [
            row
            for row in add_duplicates(spec, generate_rows(spec, num_rows))
            if row[spec.keys[0]] != 1
        ]
        source = add_duplicates(
            spec,
            rng.sample(bronze, num_rows // 2)
            + generate_rows(spec, 30, modifieddate=DATES + LATER_DATES),
        )
        silver = add_duplicates(
            spec, rng.sample(bronze, num_rows // 3) + generate_rows(spec, num_rows // 4)
        )
        layers = {
            "bronze": bronze,
            "src": [row for row in source if row[spec.keys[0]] not in (2, 3)],
            "silver": [
                r
                for r in silver
                if r[spec.keys[0]] not in (4, 5)
                and None not in map(r.get, spec.identity)
            ],
        }
        for layer, rows in layers.items():
            write_table(output_dir / f"{layer}_{spec.name}.parquet", spec.schema, rows)
        for row in add_duplicates(
            spec,
            generate_rows(spec, 70, modifieddate=DATES + LATER_DATES)
            + rng.sample(bronze, 10),
        ):
            change_type = rng.choice(
                ["insert", "insert", "insert", "update", "delete", "Delete"]
            )
            values = (
                {name: row[name] for name in spec.keys}
                if change_type == "delete"
                else row
            )
            source_table = rng.choices([spec.name, "worknote"], [9, 1])[0]
            changes.append(
                {
                    "committed_at": rng.choice(COMMIT_TIMES),
                    "source_table": source_table,
                    "change_type": change_type,
                    **values,
                }
            )
    rng.shuffle(changes)
    changes = [{"change_id": 3 * i, **change} for i, change in enumerate(changes)]
    changes += rng.sample(changes, 40)
    rng.shuffle(changes)
    write_table(output_dir / "source_changes.parquet", change_log_schema(), changes)
    write_table(
        output_dir / "lineitem.parquet",
        LINEITEM.schema,
        add_duplicates(LINEITEM, generate_rows(LINEITEM, 150)),
    )
    return str(output_dir)
