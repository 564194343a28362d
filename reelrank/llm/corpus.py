"""Corpus table readers, plus the tokenization and document key shared by all operators."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.sources.scratch import materialize

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
KEY_TYPE = "struct<unnamed boolean, doc_id bigint, text_hash bigint>"
BLOOM_FILTER_WORDS = 2**20


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table from ``data_dir``."""
    schema = "doc_id bigint, text string, lang string, source string, n_chars bigint"
    return spark.read.schema(schema).parquet(f"{data_dir}/documents.parquet")


def read_labels(spark: SparkSession, data_dir: str, label_col: str) -> DataFrame:
    """Read ``doc_id`` and ``label_col``, aliased to ``label``, from the ``labels`` table in ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/labels.parquet").select(
        "doc_id", F.col(label_col).alias("label")
    )


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``benchmark`` table of evaluation items from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/benchmark.parquet").select("item_id", "text")


def read_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``conversations`` table, which has one row per turn, from ``data_dir``."""
    schema = "conv_id bigint, turn bigint, role string, text string"
    return spark.read.schema(schema).parquet(f"{data_dir}/conversations.parquet")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text"), F.lit(""))


def split_words(text: Column) -> Column:
    """Split ``text`` into words on ASCII whitespace."""
    # Splitting on a single literal character avoids a regex match per word.
    return F.array_remove(F.split(F.regexp_replace(text, r"[\x09-\x0D]", " "), " "), "")


def has_word(text: Column) -> Column:
    """Return whether ``text`` contains any character other than ASCII whitespace."""
    return text.rlike(r"[^\x20\x09-\x0D]")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if ``body`` uses it in a higher-order array function."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def map_sliding_windows(
    values: Column, width: int, combine: Callable[[list[Column]], Column]
) -> Column:
    """Apply ``combine`` to each window of ``width`` elements. ``values`` should be a plain column or bound by ``let``."""
    # Spark's slice copies the whole array on every call, so slice just once, for the last element of each window.
    window_ends = F.slice(values, width, F.size(values))
    return F.transform(
        window_ends,
        lambda _, start: combine([values[start + offset] for offset in range(width)]),
    )


def document_key() -> Column:
    """Return a non-null struct that identifies a row and sorts by ``doc_id`` (nulls last), then by text hash.

    As a join key, it neither drops rows with a null id nor skews them into one partition.
    """
    doc_id = F.col("doc_id").cast("bigint")
    return F.struct(
        doc_id.isNull().alias("unnamed"),
        doc_id.alias("doc_id"),
        F.xxhash64("text").alias("text_hash"),
    )


def with_bloom_filter_flag(df: DataFrame, key: Column, keys_df: DataFrame) -> DataFrame:
    """Add a ``suspect`` column that is true if ``key`` may be in the single-column ``keys_df``, with no false negatives.

    Broadcasts a Bloom filter of at most ``BLOOM_FILTER_WORDS`` rows, so ``df`` is not shuffled. False positives are
    rare, but become more frequent as ``keys_df`` grows beyond a few million keys.
    """

    def hash_to_word_and_bits(column: Column) -> tuple[Column, Column]:
        bits = (
            F.call_function(
                "shiftleft", F.lit(1).cast("bigint"), F.hash(F.lit(seed), column)
            )
            for seed in range(3)
        )
        return F.pmod(F.xxhash64(column), F.lit(BLOOM_FILTER_WORDS)), reduce(
            lambda a, b: a.bitwiseOR(b), bits
        )

    (build_word, build_bits), (probe_word, probe_bits) = hash_to_word_and_bits(
        keys_df[0]
    ), hash_to_word_and_bits(key)
    bloom_filter = materialize(
        keys_df.groupBy(build_word.alias("word")).agg(
            F.bit_or(build_bits).alias("mask")
        )
    )
    might_contain = (
        F.col("mask").bitwiseAND(probe_bits).eqNullSafe(probe_bits).alias("suspect")
    )
    return df.join(
        F.broadcast(bloom_filter), F.col("word") == probe_word, "left"
    ).select(*df.columns, might_contain)


def filter_kept_documents(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return the full rows of ``docs`` whose ``key`` is marked ``kept``. ``decisions`` needs one row per input row.

    Rows with the same id and text are deduplicated, keeping the first when ordered by the remaining columns. Only rows
    that the Bloom filter flags as possibly dropped or duplicated are shuffled.
    """
    key_stats = decisions.groupBy("key").agg(
        F.bool_or("kept").alias("kept"), F.count("*").alias("rows")
    )
    dropped_or_duplicated = materialize(
        key_stats.filter(~F.col("kept") | (F.col("rows") > 1))
    )
    tiebreaker = F.to_json(F.struct("*").dropFields("text"))
    # Match the materialized key's exact type so the join below needs no cast and reuses the aggregate's partitioning.
    keyed = docs.select(document_key().cast(KEY_TYPE), F.struct("*"), tiebreaker).toDF(
        "key", "row", "others"
    )
    keyed = with_bloom_filter_flag(
        keyed, F.col("key"), dropped_or_duplicated.select("key")
    )
    deduplicated = (
        keyed.filter("suspect")
        .groupBy("key")
        .agg(F.min_by("row", "others").alias("row"))
    )
    retained = deduplicated.join(
        dropped_or_duplicated.filter(~F.col("kept")), "key", "left_anti"
    )
    return (
        keyed.filter(~F.col("suspect")).select("row.*").union(retained.select("row.*"))
    )
