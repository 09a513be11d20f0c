"""Small rental tables of mostly dirty data. All names and corrupted text are synthetic.

Values are sampled from short lists, so nulls, ties, duplicate keys and duplicate rows are common.
"""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quaymark.rental.project import LANDED_TABLES, SCHEMAS

Tables = dict[str, list[tuple]]

NAMES = [
    None,
    "",
    " ",
    "Ada",
    "ada",
    "ADA ",
    " ada",
    "Bo",
    "Éva",
    "Éva",
    "Bo ",
    "🎬",
    "～",
]
TITLES = [
    None,
    "",
    "Tide",
    "tide ",
    " Tide",
    "Tids",
    "Tde",
    "Tied",
    "Tidee",
    "T🎬de",
    "a",
    "b",
    "é" * 45,
]
PRICES = [
    None,
    "",
    " 1.005 ",
    "-1.005",
    "+3",
    "1,50",
    "1.",
    ".5",
    "1e2",
    "999999.995",
    "n/a",
    "٣",
    "7\n",
]
DATES = [
    None,
    "",
    "2024-02-29",
    " 2023-02-29",
    "2024-3-5",
    "0000-01-01",
    "0001-01-01",
    "1582-10-10",
]
BARCODES = [
    None,
    "",
    "007",
    "7",
    "+7",
    " 12 ",
    "1-2",
    "1.0",
    "9223372036854775808",
    "\t5",
]
STATES = [None, "", "rented", "Rented", "rented ", "lost"]


def generate_tables(seed: int) -> Tables:
    """Generate rows for every rental table, keyed by table name."""
    rng = random.Random(seed)
    choice = rng.choice

    def random_key(max_key: int) -> int | None:
        return choice(
            [None, 0, 3, *(rng.randint(-max_key // 4, max_key) for _ in range(6))]
        )

    def random_timestamp() -> datetime | None:
        # The base timestamp falls in the US daylight saving time gap.
        base = datetime(2024, 3, 10, 2, 30)
        offset = timedelta(
            days=rng.randint(-20, 20), microseconds=rng.randrange(10**10)
        )
        return choice([None, base, base + offset, base + offset, base + offset])

    def random_amount() -> Decimal | None:
        return choice([None, *(Decimal(rng.randint(-50, 900)) / 100 for _ in range(4))])

    def make_inventory_row() -> tuple:
        store_id = choice([None, 1, 1, 2, 3])
        text_fields = choice(BARCODES), choice(STATES), choice(PRICES), choice(DATES)
        return (
            choice([random_key(900), random_key(40)]),
            random_key(70),
            store_id,
            *text_fields,
            random_timestamp(),
        )

    def make_film_row() -> tuple:
        text_fields = choice(TITLES), choice([None, "", "storm at sea", "🎬" * 201])
        year = choice([None, 1900, 1901, 2000, 2000, 2000, 2024, 2024, 2025])
        numeric_fields = (
            choice([None, 0, 90, 95, 100, 2**31 - 1]),
            random_amount(),
            random_amount(),
        )
        rating = choice([None, "ALL", "all", "ALL ", "7+"])
        return (
            random_key(60),
            *text_fields,
            year,
            random_key(6),
            choice([None, random_key(60)]),
            *numeric_fields,
            rating,
            random_timestamp(),
        )

    def make_change_row(change_id: int) -> tuple:
        polled_at = datetime(2024, 3, 10, 2) + timedelta(
            hours=choice([0, 6, rng.randint(-200, 200)])
        )
        change_type = choice([None, "insert", "insert", "update", "delete", "DELETE"])
        return change_id, polled_at, change_type, *make_inventory_row()

    def shuffle_with_duplicates(rows: list[tuple]) -> list[tuple]:
        rows = rows + rng.choices(rows, k=len(rows) // 5)
        return rng.sample(rows, len(rows))

    table_specs = {
        "actor": (
            90,
            lambda: (random_key(60), choice(NAMES), choice(NAMES), random_timestamp()),
        ),
        "category": (12, lambda: (random_key(8), choice(NAMES), random_timestamp())),
        "film": (140, make_film_row),
        "film_actor": (
            200,
            lambda: (random_key(70), random_key(70), random_timestamp()),
        ),
        "film_category": (
            200,
            lambda: (random_key(70), random_key(9), random_timestamp()),
        ),
        "film_language": (
            10,
            lambda: (random_key(6), choice(NAMES), random_timestamp()),
        ),
        "inventory": (900, make_inventory_row),
    }
    tables = {
        name: shuffle_with_duplicates([make_row() for _ in range(n)])
        for name, (n, make_row) in table_specs.items()
    }
    for name in LANDED_TABLES:
        n_rows, make_row = table_specs[name]
        raw_rows = rng.sample(tables[name], n_rows * 3 // 4) + [
            make_row() for _ in range(n_rows // 10)
        ]
        tables[f"raw_{name}"] = [row for row in raw_rows if (row[0] or 0) <= 30]
    tables["inventory_feed"] = shuffle_with_duplicates(
        [make_change_row(change_id) for change_id in range(-5, 300)]
    )
    tables["film_export"] = [
        (line_id, datetime(2024, 1, 1 + line_id % 9), _generate_export_line(rng))
        for line_id in range(200)
    ]
    return tables


def _generate_export_line(rng: random.Random) -> str | None:
    field_values = {
        "film_id": [1, -7, 2**63 - 1, 2**63, 1.0, None],
        "title": ["Tide", 'a "b" 🎬', "", 5],
        "release_year": [2000, 1999, 2**31, "2000"],
        "rental_rate": [2.5, 3, 0.125, -0.125, 10000, True],
        "Rating": ["ALL", [1], {"title": 5}],
    }
    record = {
        name: rng.choice(values)
        for name, values in field_values.items()
        if rng.random() < 0.6
    }
    line = json.dumps(record, ensure_ascii=rng.random() < 0.5)
    malformed_lines = [
        None,
        "",
        "  ",
        "\t",
        line[:-1],
        line + line,
        line + "] x",
        f"[{line}]",
        "null",
        "{'a': 1}",
    ]
    return rng.choice([line, line, f" {line}\n", rng.choice(malformed_lines)])


def write_table(path: Path, table_name: str, rows: list[tuple]) -> None:
    """Write rows to a single Parquet file using the named table's schema."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write(output_dir: Path, tables: Tables, n_files: int = 3) -> str:
    """Write each table as a directory of `n_files` Parquet files and return the root path."""
    for name, rows in tables.items():
        for part in range(n_files):
            write_table(
                output_dir / f"{name}.parquet" / f"part-{part}.parquet",
                name,
                rows[part::n_files],
            )
    return str(output_dir)
