import random

import pytest
from pyspark.sql import functions as F

from reelrank.llm.line_dedup import remove_repeated_lines
from tests.llm.documents import (
    create_documents_df,
    sort_rows,
    null_last,
    make_edge_case_rows,
)


def brute_force(rows, width):
    seen, results = set(), {}
    for doc_id, text in sorted(set(rows), key=lambda row: null_last(row[0])):
        lines = [] if text is None else text.split("\n")
        non_blank_lines = [
            (line_no, content)
            for line_no, line in enumerate(lines)
            if (content := line.strip(" \t\v\f\r"))
        ]
        removed = set()
        for start in range(len(non_blank_lines) - width + 1):
            line_numbers, window = zip(
                *non_blank_lines[start : start + width], strict=True
            )
            if window in seen:
                removed.update(range(line_numbers[0], line_numbers[-1] + 1))
            seen.add(window)
        deduped_text = text and "\n".join(
            line for line_no, line in enumerate(lines) if line_no not in removed
        )
        results[doc_id, text] = doc_id, deduped_text, len(lines), len(removed)
    return [results[row] for row in rows]


@pytest.mark.parametrize("width", [1, 3])
def test_line_dedup_matches_sequential_reference(spark, width):
    rng = random.Random(0)
    texts = [
        "\n".join(rng.choices([*"abcdefg", "", " a\r"], k=n % 25)) for n in range(90)
    ]
    rows = [*make_edge_case_rows(), *enumerate(texts), (95, "x\ny\n" * 10_000)]
    result_df = remove_repeated_lines(create_documents_df(spark, rows), width).drop(
        "removed"
    )
    assert sort_rows(result_df) == sort_rows(brute_force(rows, width))


def test_merges_overlapping_windows_into_one_span(spark):
    rows = [(2, "new\na\nb\n\nc\nd\nown\na\nb\nc\na\nb"), (1, "a\nb\nc\nd")]
    first, second = (
        remove_repeated_lines(create_documents_df(spark, rows))
        .orderBy("doc_id")
        .collect()
    )
    assert (first.text, first.removed) == ("a\nb\nc\nd", [])
    assert (second.text, second.removed) == ("new\nown\na\nb", [(1, 6), (7, 10)])


def test_skewed_duplicate_rows_are_spread_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    docs_df = session.range(0, 4000, 1, 16).select(
        F.expr("if(id % 2 = 1, 1, id)").alias("doc_id"), F.lit("a\nb\nc").alias("text")
    )
    results = (
        remove_repeated_lines(docs_df)
        .select("doc_id", "text", F.spark_partition_id())
        .collect()
    )
    assert len(results) == 4000 and [doc_id for doc_id, text, _ in results if text] == [
        0
    ]
    assert len({partition_id for doc_id, _, partition_id in results if doc_id == 1}) > 3
