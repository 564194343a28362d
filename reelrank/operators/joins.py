"""Join helpers that keep partitions balanced when keys are skewed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.operators.ranking import union_all
from reelrank.session import get_task_count
from reelrank.sources.files import largest_input_bytes

HOT_KEY_SHARE = 0.01
INPUT_BYTES_PER_TASK = 4 * 2**20
MAX_BROADCAST_ROWS = 100_000
COUNTED_PER_TASK = 1_000_000
# Maximum Bloom filter size in 64-bit words. Once it is reached, more keys raise the false positive rate.
MAX_BLOOM_FILTER_WORDS = 2**20

_BLOOM_KEYS_PER_WORD = 6
_MAX_AUTO_PARTITIONS = 20_000
_SKEW_SAMPLE_FRACTION = 0.02
# Minimum sampled rows for a hot key, since every key has a large share of a tiny sample.
_MIN_SAMPLED_ROWS = 5


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the number of shuffle partitions, using the configured value if one is explicitly set.

    Otherwise, choose enough to keep all cores busy and suit the size of the largest input table of ``rows``.
    """
    spark = rows.sparkSession
    if configured := spark.conf.get("spark.sql.shuffle.partitions", None):
        return int(configured)
    return min(
        get_task_count(spark, largest_input_bytes(rows), INPUT_BYTES_PER_TASK),
        _MAX_AUTO_PARTITIONS,
    )


def repartition_for_compute(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition ``rows``, by ``keys`` if given, before a step that is expensive per row.

    By default Spark sizes tasks by their input, and would give one task millions of narrow user rows
    that then expand a hundredfold.
    """
    n_partitions = get_shuffle_partitions(rows)
    # Use a different partition count, since Spark removes a redundant repartition and then coalesces small partitions.
    return rows.repartition(
        n_partitions - 1 if n_partitions > 4 else 2 * n_partitions, *keys
    )


def apply_join_hint(table: DataFrame) -> DataFrame:
    """A stored ``table`` that joins will shuffle if it has more than ``MAX_BROADCAST_ROWS``.

    Spark goes by the bytes on disk, where a user's row takes a few. As a broadcast it takes hundreds in the driver.
    """
    return table.hint("merge") if table.count() > MAX_BROADCAST_ROWS else table


def split_by_bloom_filter(
    rows: DataFrame, table: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into those whose key may be in a materialized ``table`` and those whose key definitely isn't.

    Uses a size-bounded Bloom filter in which each key sets three bits of one word. Neither input is shuffled.
    """
    if rows.schema[key].dataType != table.schema[key].dataType:
        return rows, rows.limit(0)
    n_words = min(table.count() // _BLOOM_KEYS_PER_WORD + 1, MAX_BLOOM_FILTER_WORDS)
    word_index = F.shiftrightunsigned(F.xxhash64(key), 18) % n_words
    mask = F.expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(xxhash64(`{key}`), {shift}) & 63))"
            for shift in (0, 6, 12)
        )
    )
    bloom_filter = F.broadcast(
        table.groupBy(word_index.alias("_word")).agg(F.bit_or(mask).alias("_bits"))
    )
    might_contain = (word_index == F.col("_word")) & (
        F.bitwise_not("_bits").bitwiseAND(mask) == 0
    )
    return rows.join(bloom_filter, might_contain, "semi"), rows.join(
        bloom_filter, might_contain, "anti"
    )


def prefilter_for_join(rows: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """Filter ``rows`` to the join keys in a materialized ``table``. A few false positives may remain.

    Spark can't broadcast the preserved side of an outer join, so it would otherwise shuffle all of the other side.
    """
    if table.count() <= MAX_BROADCAST_ROWS:
        return rows.join(F.broadcast(table.select(key)), key, "semi")
    return split_by_bloom_filter(rows, table, key)[0]


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    salt_from: Sequence[str] = (),
) -> DataFrame:
    """Join ``rows`` to a lookup table with one row per key, salting hot keys across all shuffle partitions.

    Sampling detects keys with roughly ``HOT_KEY_SHARE`` of the rows or more, at most ``1 / HOT_KEY_SHARE`` of them.
    It only affects partitioning, so the result matches an unsalted join (inner, left, semi or anti). Sampling takes
    an extra pass over ``rows``, which should therefore be a scan rather than an expensive computation. The salt is
    a hash of the ``salt_from`` columns, or of all columns by default.
    """
    key_hash = F.xxhash64(*keys)
    sampled_keys = rows.select(key_hash.alias("key")).sample(
        _SKEW_SAMPLE_FRACTION, seed=0
    )
    n_sampled, top_keys = sampled_keys.agg(
        F.count("*"), F.expr(f"approx_top_k(key, {round(1 / HOT_KEY_SHARE)})")
    ).first()
    is_hot = key_hash.isin(
        [
            key
            for key, count in top_keys
            if count >= max(HOT_KEY_SHARE * n_sampled, _MIN_SAMPLED_ROWS)
        ]
    )
    n_salts = get_shuffle_partitions(rows)
    # Neither the partition ID nor the column values depend on row order, so the salt is stable across task retries.
    salt = F.pmod(
        F.hash(F.spark_partition_id(), *(salt_from or rows.columns)), F.lit(n_salts)
    )
    all_salts = F.sequence(F.lit(0), F.when(is_hot, n_salts - 1).otherwise(0))
    typed_lookup = lookup.withColumns(
        {key: F.col(key).cast(rows.schema[key].dataType) for key in keys}
    )
    return (
        rows.withColumn("_salt", F.when(is_hot, salt).otherwise(0))
        .join(
            typed_lookup.withColumn("_salt", F.explode(all_salts)),
            [*keys, "_salt"],
            how,
        )
        .drop("_salt")
    )


def build_membership_flags(key: str, **tables: DataFrame) -> DataFrame:
    """Return one row per ``key`` found in any table, with a boolean membership column named after each table.

    A single aggregation replaces a chain of outer joins and deduplicates keys before the shuffle.
    """
    tagged = union_all(
        table.select(key, *(F.lit(name == source).alias(name) for name in tables))
        for source, table in tables.items()
    )
    return tagged.groupBy(key).agg(*(F.bool_or(name).alias(name) for name in tables))


def distinct_pairs(rows: DataFrame) -> DataFrame:
    """Return the distinct (``user_id``, ``item_id``) pairs. Joins on the pair can't be skewed by one user or item."""
    return rows.select("user_id", "item_id").distinct()


def count_pairs(rows: DataFrame, name: str = "n_rows") -> DataFrame:
    """Count the rows for each (``user_id``, ``item_id``) pair. Triggers a count of ``rows`` first.

    Pairs rarely repeat, so a task holds about as many groups as it reads rows. Inputs above ``COUNTED_PER_TASK``
    rows are therefore repartitioned into tasks of that size. Each user's rows are pre-aggregated per input
    partition before the final aggregation.
    """
    row_count = rows.count()
    if row_count <= COUNTED_PER_TASK:
        return rows.groupBy("user_id", "item_id").agg(F.count("*").alias(name))
    n_tasks = get_task_count(rows.sparkSession, row_count, COUNTED_PER_TASK)
    tagged = rows.select("user_id", "item_id", F.spark_partition_id().alias("part"))
    partial_counts = (
        tagged.repartition(n_tasks, "user_id", "part").groupBy(*tagged.columns).count()
    )
    return (
        partial_counts.repartition(n_tasks, "user_id")
        .groupBy("user_id", "item_id")
        .agg(F.sum("count").alias(name))
    )


def exclude_watched(pairs: DataFrame, log: DataFrame) -> DataFrame:
    """Return the rows of ``pairs`` whose user-item pair is not in ``log``."""
    return pairs.join(distinct_pairs(log), ["user_id", "item_id"], "left_anti")


def mark_watched(pairs: DataFrame, log: DataFrame, name: str) -> DataFrame:
    """Add a boolean column ``name`` to ``pairs`` indicating whether the pair is in ``log``."""
    watched = distinct_pairs(log).withColumn(name, F.lit(True))
    return pairs.join(watched, ["user_id", "item_id"], "left").withColumn(
        name, F.col(name).isNotNull()
    )


def label_watched(pairs: DataFrame, log: DataFrame) -> DataFrame:
    """Add the classifier label ``y`` to ``pairs``: 1 if the pair is in ``log``, otherwise 0."""
    return mark_watched(pairs, log, "y").withColumn("y", F.col("y").cast("int"))
