"""Deduplicate sequences of lines, such as navigation menus and footers, keeping the first occurrence."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.llm.corpus import (
    KEY_TYPE,
    document_key,
    let,
    map_sliding_windows,
    text_or_empty,
)
from reelrank.operators.joins import salted_join
from reelrank.sources.scratch import ScratchSpace, materialize

WINDOW_LINES = 3


def _hash_line_windows(docs: DataFrame, width: int) -> DataFrame:
    """Hash each sliding window of ``width`` non-blank lines.

    Returns the document ``key``, the ``first`` and ``last`` line numbers, and the ``digest``.
    """

    def trim_and_number(line: Column, line_number: Column) -> Column:
        return F.struct(
            F.btrim(line, F.lit(" \t\v\f\r")).alias("content"),
            line_number.alias("number"),
        )

    def hash_window(window: list[Column]) -> Column:
        digest = F.unhex(
            F.md5(F.concat_ws("\n", *(line["content"] for line in window)))
        )
        return F.struct(
            window[0]["number"].alias("first"),
            window[-1]["number"].alias("last"),
            digest.alias("digest"),
        )

    non_blank_lines = F.filter(
        F.transform(F.split(text_or_empty(), "\n"), trim_and_number),
        lambda line: line["content"] != "",
    )
    doc_windows = docs.select(
        document_key(),
        let(
            non_blank_lines,
            lambda lines: map_sliding_windows(lines, width, hash_window),
        ),
    ).toDF("key", "windows")
    # Use inline_outer: with inline, Spark would compute the windows a second time to filter out empty arrays.
    return doc_windows.select("key", F.inline_outer("windows")).filter(
        F.col("digest").isNotNull()
    )


def _merge_windows(windows: Column) -> Column:
    """Merge sorted windows that overlap or are adjacent into disjoint line spans [``start``, ``end``)."""

    def is_span_start(window: Column, index: Column) -> Column:
        return (index == 0) | (window["first"] > F.get(windows, index - 1)["last"] + 1)

    def is_span_end(window: Column, index: Column) -> Column:
        return (index == F.size(windows) - 1) | (
            F.get(windows, index + 1)["first"] > window["last"] + 1
        )

    def to_span(first_window: Column, last_window: Column) -> Column:
        return F.struct(
            first_window["first"].alias("start"), (last_window["last"] + 1).alias("end")
        )

    return F.zip_with(
        F.filter(windows, is_span_start), F.filter(windows, is_span_end), to_span
    )


def _lines_outside_spans(lines: Column, spans: Column) -> Column:
    """Return the lines that are not covered by any span."""

    def index_range(start: Column, end: Column) -> Column:
        return F.when(start < end, F.sequence(start, end - 1)).otherwise(F.array())

    starts = F.array_prepend(spans["end"], 0)
    ends = F.array_append(spans["start"], F.size(lines))
    return F.transform(
        F.flatten(F.zip_with(starts, ends, index_range)), lambda index: lines[index]
    )


def find_duplicate_spans(docs: DataFrame, width: int = WINDOW_LINES) -> DataFrame:
    """Return the line spans (``removed``) that duplicate an earlier window, for each document ``key`` that has any."""
    with ScratchSpace(docs.sparkSession) as workspace:
        windows = workspace.store(_hash_line_windows(docs, width))
        position = F.struct("key", "first")
        digest_counts = windows.groupBy("digest").agg(
            F.min(position).alias("earliest"), F.count("*").alias("n")
        )
        duplicate_digests = digest_counts.filter(F.col("n") > 1).drop("n")
        duplicate_windows = salted_join(
            windows, duplicate_digests, ["digest"], "inner"
        ).filter(position != F.col("earliest"))
        duplicates_by_doc = duplicate_windows.groupBy("key").agg(
            F.sort_array(F.collect_set(F.struct("first", "last"))).alias("windows")
        )
        return materialize(
            duplicates_by_doc.select(
                "key", let(F.col("windows"), _merge_windows).alias("removed")
            )
        )


def remove_repeated_lines(docs: DataFrame, width: int = WINDOW_LINES) -> DataFrame:
    """Remove every window of ``width`` consecutive lines that already occurred earlier in the corpus.

    Occurrences are ordered by ``doc_id`` (nulls last), then by position; different texts with the same id are ordered
    by hash. Lines are trimmed before comparison. Blank lines are skipped when forming windows, and are removed along
    with the window that contains them. Only digests are shuffled to find duplicates, and hot keys are salted.

    Returns one row per input row with ``doc_id``, the remaining ``text``, the ``removed`` line spans (zero-based, end
    exclusive), ``n_lines`` and ``n_removed``. A null text stays null and has no lines; a text with fewer than
    ``width`` lines is unchanged. Rows with the same id and text count as one document and all get the same result;
    heavily duplicated rows are also salted. Processing time is linear in text length. Other columns are ignored, and
    empty input returns no rows.
    """
    if width < 1:
        raise ValueError("a window needs at least one line")
    # The spans grow with the corpus, so never broadcast them. A shuffle hash join also avoids sorting the texts.
    spans = find_duplicate_spans(docs, width).hint("shuffle_hash")
    keyed_docs = docs.select(document_key().cast(KEY_TYPE).alias("key"), "text")
    docs_with_spans = salted_join(keyed_docs, spans, ["key"], salt_from=["key"])
    removed_spans = F.coalesce("removed", F.array())
    deduplicated_text = F.array_join(
        let(
            F.split("text", "\n"),
            lambda lines: _lines_outside_spans(lines, F.col("removed")),
        ),
        "\n",
    )
    return docs_with_spans.select(
        "key.doc_id",
        F.when(F.col("removed").isNull(), F.col("text"))
        .otherwise(deduplicated_text)
        .alias("text"),
        removed_spans.alias("removed"),
        F.coalesce(F.array_size(F.split("text", "\n")), F.lit(0)).alias("n_lines"),
        F.aggregate(
            removed_spans, F.lit(0), lambda acc, span: acc + span["end"] - span["start"]
        ).alias("n_removed"),
    )
