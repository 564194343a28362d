"""Seeded sampling based on id hashes, so results are reproducible regardless of row order or partitioning."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.operators.indexing import build_dense_index, find_free_slots
from reelrank.operators.selection import locate_positions
from reelrank.sources.scratch import materialize


def _ticket(seed: int) -> Column:
    return F.xxhash64(F.lit(seed), "user_id", "item_id")


def sample_pairs(
    pairs: DataFrame, fraction: float | Column, seed: int = 0
) -> DataFrame:
    """Keep each (``user_id``, ``item_id``) with probability ``fraction``, using a filter that needs no extra scan."""
    return pairs.filter(_ticket(seed) / 2.0**64 + 0.5 <= fraction)


def sample_by_label(examples: DataFrame, per_label: int, seed: int = 0) -> DataFrame:
    """Sample about ``per_label`` pairs per 0/1 label ``y`` (all if fewer), dividing ``weight`` by the sampling rate."""
    counts = examples.agg(
        *(F.count_if(F.col("y") == label) for label in (0, 1))
    ).first()
    fraction = F.lit([min(per_label / max(count, 1), 1.0) for count in counts])[
        F.col("y")
    ]
    # Invert the seed to get different hashes, as the examples may have been through ``sample_pairs`` with this seed.
    return sample_pairs(examples, fraction, ~seed).withColumn(
        "weight", F.col("weight") / fraction
    )


def sample_pairs_exactly(pairs: DataFrame, fraction: float, seed: int = 0) -> DataFrame:
    """Sample exactly ``floor(n * fraction)`` of ``n`` distinct pairs by taking those with the lowest hashes.

    ``pairs`` is scanned a few times to find the cutoff, which is the first excluded hash.
    """
    sort_cols = [_ticket(seed).alias("ticket"), "user_id", "item_id"]
    hashed_df = pairs.select(*sort_cols)
    ratio = Fraction(str(fraction))
    _, runs = locate_positions(
        hashed_df,
        lambda count: [math.floor(count * ratio)],
        coarse=F.shiftright("ticket", 54),
    )
    if not runs:
        return pairs
    (cutoff,) = runs.values()
    return pairs.filter(
        F.struct(*sort_cols) < F.struct(*cutoff.literals(hashed_df.schema))
    )


def _sample_without_replacement(
    sample_size: int, population_size: Column, seed: int
) -> Column:
    """Uniformly sample up to ``sample_size`` distinct indices below ``population_size`` (Floyd's algorithm)."""

    def add_sample(acc: Column, max_index: Column) -> Column:
        candidate = F.pmod(F.xxhash64(F.lit(seed), "user_id", max_index), max_index + 1)
        return F.array_append(
            acc,
            F.when(F.array_contains(acc, candidate), max_index).otherwise(candidate),
        )

    steps = F.sequence(
        F.greatest(population_size - sample_size, F.lit(0)), population_size - 1
    )
    return F.when(
        population_size > 0,
        F.aggregate(steps, F.array().cast("array<bigint>"), add_sample),
    )


def sample_unwatched(
    log: DataFrame, items: DataFrame | None, per_user: int = 10, seed: int = 0
) -> DataFrame:
    """Sample ``per_user`` distinct unwatched items for each user in ``log``, or all of them if there are fewer.

    The pool consists of the items in ``log``, restricted to the ``items`` catalogue if given. Indices are
    sampled directly from each user's unwatched part of the pool. This avoids rejection sampling and stays
    exact even for users who have watched nearly everything.
    """
    if per_user < 1:
        raise ValueError("per_user must be at least 1")
    pool = log.select("item_id").distinct()
    if items is not None:
        pool = pool.join(items, "item_id", "semi")
    item_index = materialize(build_dense_index(pool, "item_id", "slot"))
    pool_size = item_index.count()
    sampled_slots = find_free_slots(
        log.select("user_id").distinct(),
        log.join(item_index, "item_id"),
        lambda n_watched: _sample_without_replacement(
            per_user, pool_size - n_watched, seed
        ),
    )
    return sampled_slots.join(item_index, "slot").select("user_id", "item_id")
