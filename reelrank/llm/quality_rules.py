"""Heuristic quality rules: a table of thresholds compiled into a single projection of built-in functions."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.llm.corpus import (
    has_word,
    let,
    map_sliding_windows,
    text_or_empty,
    split_words,
)

REPEAT_WINDOW = 5

# The most common function words in English, German, French and Spanish.
STOP_WORDS = (
    *"the of and to a in is that it for on with as was be are by this from at have".split(),
    *"der die und den von zu das mit sich des auf für ist im dem nicht ein eine als".split(),
    *"de la le et les en un du une que est pour qui dans par sur pas au avec".split(),
    *"el y los del se las por con no una su para es al lo".split(),
)


@dataclass(frozen=True)
class QualityRule:
    """A text with at least ``from_words`` words fails if its ``measure`` is below ``low`` or above ``high``."""

    name: str
    measure: str
    low: float | None = None
    high: float | None = None
    from_words: int = 0

    def fails(self, value: Column, n_words: Column) -> Column:
        """Return whether the rule is violated. A null value, such as a ratio with a zero denominator, passes."""
        out_of_range = (value < F.lit(self.low)) | (value > F.lit(self.high))
        return F.coalesce(out_of_range & (n_words >= self.from_words), F.lit(False))


BASE_RULES = (
    QualityRule("too_short", "n_words", low=10),
    QualityRule("repeated_phrases", "repeat_word_ratio", high=0.2),
)
RULES = (
    *BASE_RULES,
    QualityRule("odd_word_length", "mean_word_length", low=2, high=15),
    QualityRule("symbols", "symbol_ratio", high=0.1),
    QualityRule("few_letters", "lettered_word_ratio", low=0.6),
    QualityRule("shouting", "capital_word_ratio", high=0.5),
    QualityRule("no_stop_words", "stop_word_ratio", low=0.02, from_words=50),
    QualityRule("repeated_lines", "dup_line_ratio", high=0.5),
    QualityRule("bullet_list", "bullet_line_ratio", high=0.9, from_words=50),
    QualityRule("teasers", "ellipsis_line_ratio", high=0.3, from_words=50),
)

# Maps each ratio to its (numerator, denominator) counts. A rule can also reference a count directly.
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbol_ratio": ("n_symbols", "n_words"),
    "lettered_word_ratio": ("n_lettered_words", "n_words"),
    "capital_word_ratio": ("n_capital_words", "n_words"),
    "stop_word_ratio": ("n_stop_words", "n_words"),
    "repeat_word_ratio": ("n_repeat_words", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
    "dup_line_ratio": ("n_dup_lines", "n_lines"),
    "bullet_line_ratio": ("n_bullet_lines", "n_lines"),
    "ellipsis_line_ratio": ("n_ellipsis_lines", "n_lines"),
}


def _count_covered_words(starts: Column) -> Column:
    """Count the words covered by the n-grams at the sorted positions ``starts``, counting overlaps only once."""

    def count_new_words(start: Column, index: Column) -> Column:
        return F.least(start - F.get(starts, index - 1), F.lit(REPEAT_WINDOW))

    return F.aggregate(
        F.transform(starts, count_new_words),
        F.lit(0),
        lambda total, count: total + count,
    )


def _repeated_window_starts(ngrams: Column) -> Column:
    """Return the sorted start positions of n-grams that occur more than once. Sorting makes duplicates adjacent."""

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(entry: Column, index: Column) -> Column:
            prev_entry = F.get(sorted_ngrams, index - 1)
            next_entry = F.get(sorted_ngrams, index + 1)
            return (entry["window"] == prev_entry["window"]) | (
                entry["window"] == next_entry["window"]
            )

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    indexed_ngrams = F.transform(
        ngrams,
        lambda ngram, start: F.struct(ngram.alias("window"), start.alias("start")),
    )
    return let(F.sort_array(indexed_ngrams), find_duplicate_starts)


def _count_repeated_words(tokens: Column) -> Column:
    """Count the words covered by n-grams of ``REPEAT_WINDOW`` words that occur more than once."""

    def count_words(ngrams: Column) -> Column:
        has_duplicates = F.size(F.array_distinct(ngrams)) < F.size(ngrams)
        return F.when(
            has_duplicates, let(_repeated_window_starts(ngrams), _count_covered_words)
        ).otherwise(0)

    return let(
        map_sliding_windows(
            tokens, REPEAT_WINDOW, lambda window: F.concat_ws(" ", *window)
        ),
        count_words,
    )


def _compute_text_counts(
    text: Column, tokens: Column, lines: Column, stop_words: Sequence[str]
) -> Column:
    def count_matches(values: Column, pattern: str) -> Column:
        return F.size(F.filter(values, lambda value: value.rlike(pattern)))

    counts = {
        "n_words": F.size(tokens),
        "word_chars": F.length(F.array_join(tokens, "")),
        "n_symbols": F.octet_length(text)
        - F.octet_length(F.regexp_replace(text, "[#*$%&|<>]+", "")),
        "n_lettered_words": count_matches(tokens, r"\p{L}"),
        "n_capital_words": count_matches(tokens, r"^\p{Lu}{2,}+\P{L}*+$"),
        "n_stop_words": F.size(
            F.filter(tokens, lambda word: F.lower(word).isin(list(stop_words)))
        ),
        "n_repeat_words": _count_repeated_words(tokens),
        "n_lines": F.size(lines),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_bullet_lines": count_matches(lines, r"^\s*+[-*•]"),
        "n_ellipsis_lines": count_matches(lines, r"(\.\.\.|…)\s*+$"),
    }
    return F.struct(
        *(count.cast("bigint").alias(name) for name, count in counts.items())
    )


def apply_rules(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Compute text metrics and evaluate ``rules`` in a single pass, without a shuffle or UDF.

    Returns each row's ``doc_id``, the counts, the ``RATIOS``, ``failed`` (names of the violated rules) and ``kept``.
    Lines are split on line feeds and counted only if they contain a word. Null or empty text has zero counts and null
    ratios. A value equal to a threshold passes. Rows are evaluated independently, so duplicate rows and null ids pass
    through. The cost is O(n log n) in the text length. Other columns are ignored, and empty input returns no rows.
    """
    text = text_or_empty()
    parts = F.struct(
        split_words(text).alias("words"),
        F.filter(F.split(text, "\n"), has_word).alias("lines"),
    )
    # Expand the counts with a generator so they are computed once, however many ratios, rules and filters use them.
    counts = F.transform(
        F.array(parts),
        lambda part: _compute_text_counts(
            text, part["words"], part["lines"], stop_words
        ),
    )
    ratios = {name: F.try_divide(*operands) for name, operands in RATIOS.items()}
    violations = [
        F.when(
            rule.fails(ratios.get(rule.measure, F.col(rule.measure)), F.col("n_words")),
            rule.name,
        )
        for rule in rules
    ]
    failed_rules = F.array_compact(F.array(*violations).cast("array<string>"))
    result_columns = {"failed": failed_rules, "kept": F.size(failed_rules) == 0}
    return docs.select("doc_id", F.inline(counts)).withColumns(ratios | result_columns)
