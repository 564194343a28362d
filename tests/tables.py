"""Helpers for building small test tables. All data is synthetic, and malformed rows are intentional."""

from __future__ import annotations

import datetime as dt
import random
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelrank.functions.formats import WATCH_HEADER
from reelrank.sources.literal import create_local_table
from reelrank.sources.schemas import SCHEMAS

FIRST_DAY = dt.date(2024, 1, 1)


def day(offset: int) -> dt.date:
    """Return the date ``offset`` days after Monday, 1 January 2024."""
    return FIRST_DAY + dt.timedelta(offset)


def make_watch_row(
    user: int,
    item: int,
    day_offset: int = 0,
    duration: int | None = 3000,
    pct: int | None = 50,
) -> tuple:
    """Build a row of the interactions table."""
    return user, item, day(day_offset), duration, pct


def table(spark: SparkSession, name: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from ``rows`` with the schema of the raw table ``name``."""
    return create_local_table(spark, rows, SCHEMAS[name])


def make_item_row(item_id: int, **values) -> tuple:
    """Build a row of the items table, with unspecified columns set to null."""
    column_names = [field.split()[0] for field in SCHEMAS["items"].split(",")]
    return tuple({"item_id": item_id, **values}.get(name) for name in column_names)


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, with nulls first."""
    return sorted(
        map(tuple, df.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )


def collect_user_lists(df: DataFrame) -> dict:
    """Collect a DataFrame as a mapping from ``user_id`` to ``item_ids``."""
    return {row.user_id: row.item_ids for row in df.collect()}


def write_raw_file(path: Path, name: str, rows: Iterable[Sequence]) -> None:
    """Write rows of the raw table ``name`` as one Parquet file."""
    schema = StructType.fromDDL(SCHEMAS[name])
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, to_arrow_schema(schema)), path)


def write_raw_tables(output_dir: Path, tables: Mapping[str, Iterable[Sequence]]) -> str:
    """Write the raw tables to ``output_dir`` and return its path. Omitted tables are written empty."""
    for name in SCHEMAS.keys() - {"unused"}:
        stem = {"users": "viewers", "items": "titles"}.get(name, name)
        write_raw_file(output_dir / f"{stem}.parquet", name, tables.get(name, ()))
    return str(output_dir)


def make_edge_case_tables() -> dict[str, list[tuple]]:
    """Generate edge-case rows for all raw tables.

    Covers nulls, duplicates, ties, extreme IDs, a user who watched every item and a heavily duplicated row.
    """
    rng = random.Random(7)
    user_ids = [-5, 0, *range(1, 50), 2**40, 2**63 - 1]
    item_ids = [-1, *range(40), 2**62]
    interactions = [
        make_watch_row(
            rng.choice(user_ids[: 12 + day_offset // 2]),
            rng.choice(item_ids[: rng.randint(3, 8 + day_offset // 2)]),
            day_offset,
            rng.choice([None, 0, 1999, 2000, 7000, 9000, 200_000, 250_000]),
            rng.choice([None, 0, 5, 10, 20, 50, 90, 95, 100]),
        )
        for day_offset in [*range(72), *range(74, 84)]
        for _ in range(8)
    ]
    interactions += [
        make_watch_row(2**63 - 1, item, 60 + index % 20)
        for index, item in enumerate(item_ids)
    ]
    interactions += [make_watch_row(3, 2, 64, None, None)] * 350
    rng.shuffle(interactions)

    ages = [None, "", "age_18_24", "age_25_34", "unknown"]
    incomes = [None, "income_0_20", " rich.`x` "]
    user_rows = [
        (
            user,
            rng.choice(ages),
            rng.choice(incomes),
            rng.choice([None, "М", "Ж", "м", "Другой"]),
            flag,
        )
        for user in [*user_ids[3:], 900, 901]
        for flag in [rng.choice([None, 0, 1, 2])]
    ]
    list_values = [
        None,
        "",
        ",",
        "Драма",
        "драма, Драма",
        "b, a,  c",
        "a, b",
        "b, a, a",
        "x,,y, , z ",
        "a,   b",
    ]
    item_rows = [
        make_item_row(
            item,
            content_type=rng.choice([None, "film"]),
            title=rng.choice([None, "Ёж", "ёЖ"]),
            title_orig=rng.choice([None, "", "None"]),
            release_year=rng.choice([None, 1899, 1919, 1920, 1999, 2019, 2020, 2031]),
            genres=rng.choice(list_values),
            countries=rng.choice([None, "россия", "a, b", "b, a, a"]),
            for_kids=rng.choice([None, 0, 1]),
            age_rating=rng.choice([None, 0, 12, 13]),
            studios=rng.choice(list_values),
            directors=rng.choice([None, "UNKNOWN"]),
            description=rng.choice(
                [None, "", ' a "b", \\ \\" c\nd\r\ne\r 🎬 ', "\\", '"']
            ),
        )
        for item in [*item_ids[4:], 700, 701]
    ]
    templates = [
        None,
        "",
        "[]",
        "[ ]",
        "[1]",
        "[ 1 ,2,  2 ]",
        "[1, 2",
        "[1,]",
        "[-1]",
        "[1]\n",
        "[١]",
        f"[{10**18}]",
    ]
    target_users = [
        (user, templates[index % len(templates)])
        for index, user in enumerate([*user_ids[::2], 900, 950])
    ]

    candidates = [
        (user, source, item, 1.5 if source == "session" else float(rng.randint(-2, 3)))
        for user in [*user_ids[::3], 900, 960]
        for source in rng.sample(["editorial", "session", "third"], rng.randint(1, 3))
        for item in rng.sample(range(130), rng.choice([1, 12, 25, 120]))
    ]

    def make_factor_vector() -> list[float]:
        return [
            rng.choice([-0.5, 0.0, 0.5]) * scale
            for scale in [rng.choice([0, 1, 1, 1])] * 10
        ]

    base_timestamp = dt.datetime(2024, 1, 31, 12)
    actions = [
        (
            rng.choice([None, 1, 2, 2**40]),
            base_timestamp + dt.timedelta(hours=rng.randint(0, 30)),
            rng.choice(
                [None, "", "play", "Play", " play", "ｚ", "🎬", f"search:{index}"]
            ),
        )
        for index in range(120)
    ]
    raw_lines = [
        None,
        "",
        WATCH_HEADER,
        "1,2,2024-02-30,1,1",
        "1,2,2024-03-01,1,101",
        "1,2,2024-03-01,1,1\n",
    ]
    raw_lines += [
        "1,2,2024-03-01,1",
        " 1,2,2024-03-01,1,1",
        "1,2,2024-3-1,1,1",
        "1,2,2024-03-01,1,1.5",
        "x" * 5000,
    ]
    raw_lines += [
        "3,2,2024-04-01,,",
        "03,2,2024-04-01,,0.0",
        "3,2,2024-04-01,0,000",
        "3,2,2023-01-01,5,100.0",
    ]
    watch_lines = [
        (index, "made-up.csv", base_timestamp + dt.timedelta(index % 3), line)
        for index, line in enumerate(raw_lines * 2)
    ]
    return {
        "interactions": interactions,
        "users": user_rows,
        "items": item_rows,
        "target_users": target_users,
        "candidates": candidates + candidates[::7],
        "user_factors": [
            (user, rng.choice([-4.0, 0.25]), make_factor_vector())
            for user in user_ids[2:]
        ],
        "item_factors": [
            (item, rng.choice([0.0, 0.25]), make_factor_vector())
            for item in item_ids[2:]
        ],
        "action_log": actions + actions[::9],
        "watch_lines": watch_lines,
    }
