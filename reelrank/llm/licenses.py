"""Licence notice detection using the Dice coefficient of word bigrams and only built-in Spark functions.

For bigram sets A and B the coefficient is 2 |intersection(A, B)| / (|A| + |B|). It can reach a threshold t only if both
the smaller set and the intersection are at least t / (2 - t) times the size of the larger set. This bound prunes
candidates twice: a document is compared only with templates that share enough of its bigrams, and a passage only with
templates of similar size.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.llm.corpus import let, map_sliding_windows, text_or_empty
from reelrank.llm.license_templates import ALL_RIGHTS_RESERVED, TEMPLATES

MIN_DICE = 0.8

# Delimiters for splitting a text into candidate passages. The full text is also a candidate.
_PARAGRAPH_BREAK = r"\n[^\p{L}\p{N}\n]*+\n"
_LINE_BREAK = r"\n"
_SENTENCE_BREAK = r"[.!?]\s"
_MAX_PARAGRAPHS = 4

# Common opening phrases of one-line notices, all normalized to "licensed under".
_LEAD_IN_PATTERN = r"\b(?:(?:this|the) \w+ is )?(?:licensed|released|distributed|published|available) under(?: the terms of)?\b"
_EPSILON = 1e-9
_MATCHES_TYPE = "array<struct<dice double, license string, shared int, passage string>>"


def _bigrams(text: Column) -> Column:
    """Return the word bigrams of ``text``, lowercased and without punctuation. Duplicates are kept."""
    normalized = F.replace(F.lower(text), F.lit("licence"), F.lit("license"))

    def normalize_lead_in(col: Column) -> Column:
        return F.when(
            col.contains(" under"),
            F.regexp_replace(col, _LEAD_IN_PATTERN, "licensed under"),
        ).otherwise(col)

    tokens = F.array_remove(
        F.split(let(normalized, normalize_lead_in), r"[^\p{L}\p{N}]+"), ""
    )
    return let(
        tokens,
        lambda words: map_sliding_windows(
            words, 2, lambda pair: F.concat_ws(" ", *pair)
        ),
    )


def _prepare_templates(
    spark: SparkSession, templates: Sequence[tuple[str, str]]
) -> list[dict]:
    """Compute each template's distinct bigrams with the same expression that is applied to documents."""
    template_texts = F.lit([template_text for _, template_text in templates]).cast(
        "array<string>"
    )
    bigrams_df = spark.range(0, 1, 1, 1).select(
        F.transform(template_texts, lambda text: F.array_distinct(_bigrams(text)))
    )
    license_bigrams = zip(
        (license_id for license_id, _ in templates), bigrams_df.first()[0], strict=True
    )
    return [
        {"license": license_id, "bigrams": bigrams}
        for license_id, bigrams in license_bigrams
        if bigrams
    ]


def _candidate_passages(text: Column) -> Column:
    def paragraph_windows(paragraphs: Column) -> Column:
        widths = range(1, _MAX_PARAGRAPHS + 1)
        return F.concat(
            *(
                map_sliding_windows(
                    paragraphs, width, lambda window: F.concat_ws("\n\n", *window)
                )
                for width in widths
            )
        )

    lines_and_sentences = (
        F.split(text, pattern)
        for pattern in (
            _LINE_BREAK,
            _SENTENCE_BREAK,
            f"{_LINE_BREAK}|{_SENTENCE_BREAK}",
        )
    )
    return F.array_distinct(
        F.concat(
            F.array(text),
            let(F.split(text, "\n\n"), paragraph_windows),
            *lines_and_sentences,
        )
    )


def _best_match(passage: Column, candidates: Column, min_size_ratio: float) -> Column:
    """Return the highest-scoring match among candidate templates of similar size, or null if there are none."""

    def match_bigrams(bigrams: Column) -> Column:
        def has_similar_size(template: Column) -> Column:
            sizes = F.size(bigrams), F.size(template["bigrams"])
            return F.least(*sizes) >= min_size_ratio * F.greatest(*sizes)

        def score_template(template: Column) -> Column:
            overlap = F.size(F.array_intersect(bigrams, template["bigrams"]))
            dice = 2 * overlap / (F.size(bigrams) + F.size(template["bigrams"]))
            fields = {
                "dice": dice,
                "license": template["license"],
                "shared": overlap,
                "passage": passage,
            }
            return F.struct(*(value.alias(name) for name, value in fields.items()))

        return F.array_max(
            F.transform(F.filter(candidates, has_similar_size), score_template)
        )

    return let(F.array_distinct(_bigrams(passage)), match_bigrams)


def _best_per_license(matches: Column) -> Column:
    def get_best_match(license_id: Column) -> Column:
        return F.array_max(
            F.filter(matches, lambda match: match["license"] == license_id)
        )

    def drop_subsumed(best_matches: Column) -> Column:
        def subsumes(other: Column, match: Column) -> Column:
            return (other["shared"] > match["shared"]) & F.contains(
                other["passage"], match["passage"]
            )

        return F.filter(
            best_matches,
            lambda match: ~F.exists(best_matches, lambda other: subsumes(other, match)),
        )

    return F.sort_array(
        let(
            F.transform(F.array_distinct(matches["license"]), get_best_match),
            drop_subsumed,
        ),
        asc=False,
    )


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_dice: float = MIN_DICE,
) -> DataFrame:
    """Detect licences by matching each document's passages against (identifier, text) templates.

    Passages are the full text, windows of up to four paragraphs, single lines and sentences. A passage matches its
    closest template if their Dice coefficient is at least ``min_dice``; ties go to the identifier that sorts last. A
    licence is dropped if its best passage is contained in that of another licence with more shared bigrams, as with
    BSD-2-Clause inside BSD-3-Clause.

    Returns one row per input row with ``doc_id``, the best ``license`` and its ``dice`` (null if nothing matches, and
    "all rights reserved" only if no other licence does), all ``licenses`` in alphabetical order, and ``matches``: the
    best (dice, license, shared bigrams, passage) for each licence, highest score first.

    Templates are embedded in the plan as literals, so there is no join or shuffle. Null and empty texts never match,
    nor do templates with fewer than two words. Duplicate rows and null ids are preserved, long texts are not truncated,
    other columns are ignored, and empty input returns no rows.
    """
    if not 0 < min_dice <= 1:
        raise ValueError("min_dice must lie above 0, and at 1 at most")
    min_size_ratio = min_dice / (2 - min_dice) - _EPSILON
    prepared_templates = _prepare_templates(docs.sparkSession, templates)
    templates_col = F.from_json(
        F.lit(json.dumps(prepared_templates)),
        "array<struct<license string, bigrams array<string>>>",
    )
    vocabulary = sorted(
        {bigram for template in prepared_templates for bigram in template["bigrams"]}
    )
    text = text_or_empty()

    def select_candidates(doc_bigrams: Column) -> Column:
        def has_enough_overlap(template: Column) -> Column:
            min_overlap = min_size_ratio * F.size(template["bigrams"])
            return (F.size(doc_bigrams) >= min_overlap) & (
                F.size(F.array_intersect(template["bigrams"], doc_bigrams))
                >= min_overlap
            )

        return F.filter(templates_col, has_enough_overlap)

    def match_passages(candidates: Column) -> Column:
        passages = let(
            F.regexp_replace(text, _PARAGRAPH_BREAK, "\n\n"), _candidate_passages
        )
        passage_matches = F.transform(
            passages, lambda passage: _best_match(passage, candidates, min_size_ratio)
        )
        license_matches = let(
            F.filter(passage_matches, lambda match: match["dice"] >= min_dice),
            _best_per_license,
        )
        return F.when(F.size(candidates) > 0, license_matches).otherwise(
            F.array().cast(_MATCHES_TYPE)
        )

    def summarize(matches: Column) -> Column:
        best = F.get(
            F.concat(
                F.filter(
                    matches, lambda match: match["license"] != ALL_RIGHTS_RESERVED
                ),
                matches,
            ),
            0,
        )
        return F.struct(
            best["license"].alias("license"),
            best["dice"].alias("dice"),
            F.sort_array(matches["license"]).alias("licenses"),
            matches.alias("matches"),
        )

    in_vocab_bigrams = F.array_distinct(
        F.filter(_bigrams(text), lambda bigram: bigram.isin(vocabulary))
    )
    return docs.select(
        "doc_id",
        F.inline(
            F.transform(
                F.array(let(let(in_vocab_bigrams, select_candidates), match_passages)),
                summarize,
            )
        ),
    )
