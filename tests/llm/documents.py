"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.sources.literal import create_local_table

SYLLABLES = "ba do fi gu ke la mo ni pé ru sa tö".split()
STOP_WORDS = "the of and to in".split()

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    *(
        "key",
        "row",
        "size",
        "score",
        "kept",
        "node",
        "draw",
        "origin",
        "copies",
        "removed",
        "label",
        "lot",
    ),
    *(
        "n_words",
        "failed",
        "license",
        "spans",
        "shard",
        "start",
        "case",
        "others",
        "col",
        "threshold",
    ),
)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed: int, n_words: int = 60) -> str:
    """Generate text from synthetic words, with random sentence and line breaks."""
    rng = random.Random(seed)

    def sample_word() -> str:
        return (
            rng.choice(STOP_WORDS)
            if rng.random() < 0.25
            else "".join(rng.choices(SYLLABLES, k=3))
        )

    return "".join(
        sample_word() + rng.choices([" ", ". ", ".\n"], [30, 2, 1])[0]
        for _ in range(n_words)
    ).strip()


def make_edge_case_rows() -> list[tuple]:
    """Return (doc_id, text) rows with nulls, blanks, unusual characters, long texts, and duplicate IDs and rows."""
    return [
        (900, None),
        (901, ""),
        (902, " \t\n\v\f\r"),
        (903, "one"),
        (904, "ONE\n"),
        (905, "Ünï côdé 😀 \x00   ends\r\n\n\n"),
        (906, generate_text(906, 30_000)),
        (907, "x" * 40_000),
        (908, generate_text(908)),
        (908, generate_text(908)),
        (909, generate_text(909)),
        (909, generate_text(910)),
        (None, generate_text(909)),
        (None, generate_text(911)),
        (None, None),
        (-(2**63), generate_text(912)),
        (2**63 - 1, generate_text(912)),
    ]


def create_documents_df(
    spark: SparkSession, rows: Iterable[tuple], partitions: int = 3
) -> DataFrame:
    """Create a DataFrame from (doc_id, text[, lang[, source]]) rows, with extra columns to expose name collisions."""
    padded_rows = [(*row, None, None, None)[:5] for row in rows]
    df = create_local_table(
        spark,
        padded_rows,
        "doc_id bigint, text string, lang string, source string, n_chars bigint",
    )
    return df.withColumns(
        {name: F.lit("other") for name in CONFLICTING_COLUMNS}
    ).repartition(partitions)


def create_labels_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return create_local_table(spark, rows, "doc_id bigint, label int")


def null_last(doc_id: int | None) -> tuple:
    return doc_id is None, doc_id or 0


def sort_rows(rows: Iterable[tuple] | DataFrame) -> list[tuple]:
    """Return the rows as tuples in a deterministic, null-safe order."""
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows), key=repr
    )
