"""Report queries that run each corpus operator with its production settings on a folder's ``documents`` table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.llm.corpus import read_benchmark, read_documents, read_labels
from reelrank.llm.exact_dedup import find_exact_duplicates
from reelrank.llm.jaccard_join import link_documents
from reelrank.llm.labelled import is_held_out
from reelrank.llm.lexical_search import LexicalIndex
from reelrank.llm.licenses import scan_licenses
from reelrank.llm.line_dedup import remove_repeated_lines
from reelrank.llm.line_quality import fit_line_model, score_quality
from reelrank.llm.mixing import SourceMixer, cyclic_weights
from reelrank.llm.packing import SequencePacker
from reelrank.llm.personal_data import find_personal_data
from reelrank.llm.quality_rules import BASE_RULES, apply_rules
from reelrank.llm.secret_scan import SECRET_FORMATS, SecretScanner, read_vocabulary
from reelrank.llm.tokenizing import read_tokenizer
from reelrank.llm.toxicity import DEFAULT_THRESHOLD, classify_toxicity
from reelrank.sources.scratch import ScratchSpace

SOURCE_WEIGHTS = (5, 2, 1)
MIN_QUALITY = 0.3
COUNTED_ENTITY_TYPES = ("email", "ip", "card", "phone")


def read_training_labels(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the ``name`` labels, excluding documents held out for evaluation."""
    return read_labels(spark, folder, name).filter(~is_held_out())


def _select_predictions(
    scored_df: DataFrame, threshold: float, *extra_columns: Column | str
) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scored_df.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted, *extra_columns
    )


def _format_spans(spans: Column) -> Column:
    span_strings = F.transform(
        spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])
    )
    return F.array_join(span_strings, ",")


def jaccard_join(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's connected component and link count at 0.9 Jaccard similarity on three-word shingles."""
    linked_df = link_documents(read_documents(spark, folder), width=3, threshold=0.9)
    return linked_df.select("doc_id", "n_shingles", "component_id", "n_links")


def exact_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Return the retained id and size of each document's exact-duplicate group, ignoring whitespace."""
    return find_exact_duplicates(read_documents(spark, folder)).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's counts, whether it is too short or repetitive (``base_failed``), and all failed rules."""
    base_failed = F.arrays_overlap("failed", F.lit([rule.name for rule in BASE_RULES]))
    return apply_rules(read_documents(spark, folder)).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        base_failed.alias("base_failed"),
        "kept",
        F.array_join("failed", ",").alias("failed_rules"),
    )


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's text without previously seen three-line spans, and the number of lines removed."""
    return remove_repeated_lines(read_documents(spark, folder)).select(
        "doc_id", "text", "n_lines", "n_removed"
    )


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Return per-document counts and a digest of format-matched PII, plus all spans including bootstrapped ones."""

    def filter_format_matches(*kinds: str) -> Column:
        return F.filter(
            "spans", lambda span: span["pattern"].isNull() & span["kind"].isin(*kinds)
        )

    return find_personal_data(read_documents(spark, folder)).select(
        "doc_id",
        *(
            F.size(filter_format_matches(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in COUNTED_ENTITY_TYPES
        ),
        F.sha2(_format_spans(filter_format_matches(*COUNTED_ENTITY_TYPES)), 256).alias(
            "base_sha256"
        ),
        _format_spans(F.col("spans")).alias("spans"),
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's sampled word count in a corpus-sized mix, with source weights cycling through 5, 2, 1."""
    assigned_df = SourceMixer(cyclic_weights(SOURCE_WEIGHTS)).assign(
        read_documents(spark, folder)
    )
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return assigned_df.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity score and its predictions at 0.5 and at its language-specific threshold."""
    scored_df = classify_toxicity(
        read_documents(spark, folder), read_training_labels(spark, folder, "toxic")
    )
    return _select_predictions(scored_df, DEFAULT_THRESHOLD, "threshold", "rejected")


def quality_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's expected fraction of text in good lines, its prediction, and its predicted bad lines."""
    docs = read_documents(spark, folder)
    scored_df = score_quality(
        docs, fit_line_model(docs, read_training_labels(spark, folder, "quality"))
    )
    n_bad = F.size(F.filter("lines", lambda line: line["good"] < 0.5))
    return _select_predictions(
        scored_df,
        MIN_QUALITY,
        F.size("lines").alias("n_lines"),
        n_bad.alias("n_bad_lines"),
    )


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's best-matching license, the matching notice, and all detected licenses."""
    return scan_licenses(read_documents(spark, folder)).select(
        "doc_id",
        "license",
        "dice",
        F.get("matches", 0)["passage"].alias("notice"),
        F.array_join("licenses", ",").alias("licenses"),
    )


def with_checksums(chunks_df: DataFrame) -> DataFrame:
    """Add a CRC-32 of each packed chunk's token ids so that a data loader can verify what it reads."""
    checksum = F.crc32("ids").alias("ids_crc32")
    return chunks_df.select(*chunks_df.columns[:3], checksum, *chunks_df.columns[3:])


def packing(spark: SparkSession, folder: str) -> DataFrame:
    """Return the position of each document chunk in the packed 1,024-token sequences."""
    return with_checksums(
        SequencePacker().pack(read_documents(spark, folder), read_tokenizer())
    ).drop("ids")


def lexical_search(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 10 documents by BM25 for each benchmark item, the most likely sources of contamination."""
    with ScratchSpace(spark) as scratch:
        return LexicalIndex.build(read_documents(spark, folder), scratch).search(
            read_benchmark(spark, folder), k=10
        )


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Return per-document counts and a digest of known-format secrets, plus all spans including random strings."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    scanned_df = SecretScanner(read_vocabulary()).scan(read_documents(spark, folder))
    return scanned_df.select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in SECRET_FORMATS
        ),
        F.sha2(_format_spans(filter_by_kind(*SECRET_FORMATS)), 256).alias(
            "base_sha256"
        ),
        _format_spans(F.col("spans")).alias("spans"),
    )
