"""Scoring with factor tables (an id, ``bias`` and ``factors``): a pair's score is the dot product plus both biases.

Each user's top items are found with a tiled matrix multiplication. Spark partitions users into shards and items into
blocks, both of bounded size, and cogroups each shard with each block. A task multiplies the two and emits only
the top ``n`` per user, so user-item pairs are never materialized as rows and nothing is broadcast.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from reelrank.functions.arrays import dot
from reelrank.operators.matrices import to_list_array, to_matrix
from reelrank.session import get_task_count
from reelrank.sources.scratch import ScratchSpace

USERS_PER_SHARD = 50_000
ITEMS_PER_BLOCK = 50_000
# Shards shrink for long lists, capping each task's output at about this many list entries (48 MB).
MAX_LIST_ENTRIES_PER_SHARD = 3_000_000
PROBE_USERS = 512

# Within a task: users per matrix multiplication, and items per slab (a group scored or pruned as a unit).
_USERS_PER_BATCH = 64
_ITEMS_PER_SLAB = 256


@dataclass(frozen=True)
class Tiling:
    """A partitioning of the score matrix into user ``shards`` and item ``blocks``."""

    shards: int
    blocks: int

    @classmethod
    def of(
        cls,
        n_users: int,
        item_factors: DataFrame,
        items_per_block: int = ITEMS_PER_BLOCK,
        n: int = 1,
    ) -> Tiling:
        """Choose a tiling that keeps shards and blocks within their size limits, given ``n`` results per user."""
        spark = item_factors.sparkSession
        n_items = item_factors.count()
        n_entries = n_users * min(n, n_items, items_per_block)
        shards = max(
            get_task_count(spark, n_users, USERS_PER_SHARD),
            math.ceil(n_entries / MAX_LIST_ENTRIES_PER_SHARD),
        )
        return cls(shards, max(1, math.ceil(n_items / items_per_block)))

    @property
    def block_of_item(self) -> Column:
        """The block index for a row's ``item_id``."""
        return F.pmod(F.hash("item_id"), F.lit(self.blocks))

    def apply(
        self,
        users: DataFrame,
        item_factors: DataFrame,
        barred: DataFrame | None,
        tile_fn: Callable[[pa.Table, pa.Table], pa.Table],
        schema: StructType | str,
    ) -> DataFrame:
        """Apply ``tile_fn`` to each shard-block pair. Users get a ``barred`` array of items to exclude in the block."""

        def explode_range(count: int) -> Column:
            return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

        def group_by_tile(df: DataFrame, shard: Column, block: Column):
            tiled_df = df.withColumn("tile", shard * self.blocks + block)
            return tiled_df.repartitionById(self.shards * self.blocks, "tile").groupBy(
                "tile"
            )

        users = users.withColumn("block", explode_range(self.blocks))
        if barred is None:
            users = users.withColumn(
                "barred",
                F.array().cast(f"array<{dict(item_factors.dtypes)['item_id']}>"),
            )
        else:
            # Collect exclusions per block and only for scored items, so a user's array never exceeds the block size.
            exclusions = barred.join(item_factors.select("item_id"), "item_id", "semi")
            by_block = exclusions.groupBy("user_id", self.block_of_item.alias("block"))
            users = users.join(
                by_block.agg(F.collect_set("item_id").alias("barred")),
                ["user_id", "block"],
                "left",
            )
        items = item_factors.select("item_id", "bias", "factors").withColumn(
            "shard", explode_range(self.shards)
        )
        shards = group_by_tile(
            users, F.pmod(F.hash("user_id"), F.lit(self.shards)), F.col("block")
        )
        return shards.cogroup(
            group_by_tile(items, F.col("shard"), self.block_of_item)
        ).applyInArrow(tile_fn, schema)


class _Tile:
    """A user shard and an item block as matrices, with the biases encoded as two extra factors.

    Items are sorted by a heuristic score based on bias and vector norm. A user's n-th best score among the leading
    items sets a threshold for the rest: slabs whose Cauchy-Schwarz bound is below it are pruned, and in the
    remaining slabs only scores that reach it are sorted. Neither optimization changes the result.
    """

    def __init__(
        self, users: pa.Table, items: pa.Table, n: int, decimals: int | None
    ) -> None:
        self.n, self.decimals = n, decimals
        items = items.sort_by("item_id")
        user_factors = to_matrix(users["factors"])
        item_factors = to_matrix(items["factors"])
        user_bias = users["bias"].to_numpy()
        item_bias = items["bias"].to_numpy()
        user_norms = np.linalg.norm(user_factors, axis=1)
        item_norms = np.linalg.norm(item_factors, axis=1)
        norm_weight = 2 * np.median(user_norms) / math.sqrt(user_factors.shape[1])

        self.place_by_id = order = np.argsort(
            -(item_bias + norm_weight * item_norms), kind="stable"
        )
        self.item_ids = items["item_id"].take(order).combine_chunks()
        self.users = np.column_stack([user_factors, user_bias, np.ones(len(users))])
        self.items = np.column_stack([item_factors, np.ones(len(items)), item_bias])[
            order
        ]
        # With norms in place of the vectors, the same product gives an upper bound on each user's scores per slab.
        self.user_bounds = np.column_stack(
            [user_norms * (1 + 1e-9), self.users[:, -2:]]
        )
        item_bounds = np.column_stack([item_norms[order], self.items[:, -2:]])
        self.slab_bounds = np.maximum.reduceat(
            item_bounds, range(0, len(items), _ITEMS_PER_SLAB)
        )
        self.barred_user = pc.list_parent_indices(users["barred"]).to_numpy()
        self.barred_item = pc.index_in(
            pc.list_flatten(users["barred"]), self.item_ids
        ).to_numpy()

    def lists(self) -> Iterator[tuple[pa.Array, pa.Array]]:
        """Yield the lists of top item ids and scores for each batch of users."""
        for start in range(0, len(self.users), _USERS_PER_BATCH):
            users = slice(start, min(start + _USERS_PER_BATCH, len(self.users)))
            user_idx, item_idx, scores = self._best(users)
            lengths = np.bincount(user_idx, minlength=users.stop - start)
            yield to_list_array(self.item_ids.take(item_idx), lengths), to_list_array(
                pa.array(scores), lengths
            )

    def _scores(self, users: slice, n_items: int) -> np.ndarray:
        scores = self.users[users] @ self.items[:n_items].T
        exclusion_slice = slice(
            *np.searchsorted(self.barred_user, [users.start, users.stop])
        )
        user_idx = self.barred_user[exclusion_slice] - users.start
        item_idx = self.barred_item[exclusion_slice]
        scores[user_idx[item_idx < n_items], item_idx[item_idx < n_items]] = -np.inf
        return scores

    def _best(self, users: slice) -> tuple[np.ndarray, ...]:
        n_items = len(self.items)
        scores = self._scores(
            users, min(n_items, _ITEMS_PER_SLAB * (2 + 4 * self.n // _ITEMS_PER_SLAB))
        )
        nth = -min(self.n, scores.shape[1])
        tolerance = 0 if self.decimals is None else 10.0**-self.decimals
        threshold = np.partition(scores, nth)[:, [nth]] - tolerance
        threshold = np.maximum(
            threshold - 1e-12 * (1 + np.abs(threshold)), np.finfo(float).min
        )

        candidate_slabs = np.flatnonzero(
            (self.user_bounds[users] @ self.slab_bounds.T >= threshold).any(axis=0)
        )
        scan_limit = min(
            n_items, (candidate_slabs.max(initial=0) + 1) * _ITEMS_PER_SLAB
        )
        if scan_limit > scores.shape[1]:
            scores = self._scores(users, scan_limit)

        user_idx, item_idx = np.divmod(
            np.flatnonzero(scores >= threshold), scores.shape[1]
        )
        candidate_scores = scores[user_idx, item_idx]
        sort_scores = (
            candidate_scores
            if self.decimals is None
            else candidate_scores.round(self.decimals)
        )
        # Packing user, score and id into one integer key sorts several times faster than using three keys.
        unique_scores, score_rank = np.unique(-sort_scores, return_inverse=True)
        order = (
            (user_idx * len(unique_scores) + score_rank) * n_items
            + self.place_by_id[item_idx]
        ).argsort()
        top_idx = order[
            np.arange(len(user_idx)) - np.searchsorted(user_idx, user_idx) < self.n
        ]
        return user_idx[top_idx], item_idx[top_idx], candidate_scores[top_idx]


def _top_items_in_tile(
    users: pa.Table, items: pa.Table, n: int, decimals: int | None
) -> pa.Table:
    if len(users) and len(items):
        item_ids, scores = map(
            pa.concat_arrays,
            zip(*_Tile(users, items, n, decimals).lists(), strict=True),
        )
    else:
        dtypes = items["item_id"].type, pa.float64()
        item_ids, scores = (
            to_list_array(pa.array([], dtype), np.zeros(len(users), int))
            for dtype in dtypes
        )
    return pa.table(
        {"user_id": users["user_id"], "item_ids": item_ids, "scores": scores}
    )


def score_top_items(
    user_factors: DataFrame,
    item_factors: DataFrame,
    n: int,
    barred: DataFrame | None = None,
    *,
    decimals: int | None = None,
    most_users: int | None = None,
    items_per_block: int = ITEMS_PER_BLOCK,
    kept: Sequence[str] = (),
    factors_of: Callable[[pa.Table], pa.Array] | None = None,
) -> DataFrame:
    """Return a list of the ``n`` highest-scoring items for each user, excluding the pairs in ``barred``.

    If ``decimals`` is set, scores are rounded for comparison. ``most_users`` is an upper bound on the number of
    users, which avoids a count. The user columns in ``kept`` are passed through to the output. If given,
    ``factors_of`` computes ``factors`` within each task from other user columns supplied in their place.
    """
    dtypes = dict(user_factors.dtypes + item_factors.dtypes)
    ddl = f"user_id {dtypes['user_id']}, item_ids array<{dtypes['item_id']}>, scores array<double>"
    extra_fields = user_factors.select(*kept).schema.toNullable()
    tiling = Tiling.of(
        user_factors.count() if most_users is None else most_users,
        item_factors,
        items_per_block,
        n,
    )

    def score_tile(users: pa.Table, items: pa.Table) -> pa.Table:
        users = (
            users.append_column("factors", factors_of(users))
            if factors_of and len(users)
            else users
        )
        result = _top_items_in_tile(users, items, n, decimals)
        for field in extra_fields:
            result = result.append_column(
                field.name, users[field.name].cast(to_arrow_type(field.dataType))
            )
        return result

    users_df = (
        user_factors
        if factors_of
        else user_factors.select("user_id", "bias", "factors", *kept)
    )
    lists = tiling.apply(
        users_df,
        item_factors,
        barred,
        score_tile,
        StructType([*StructType.fromDDL(ddl), *extra_fields]),
    )
    return lists if tiling.blocks == 1 else _merge_blocks(lists, n, decimals, kept)


def prune_items_by_recall(
    user_factors: DataFrame,
    item_factors: DataFrame,
    n: int,
    recall: float,
    probe_users: int = PROBE_USERS,
) -> DataFrame:
    """Prune ``item_factors`` to a subset that covers roughly the fraction ``recall`` of the users' top ``n`` items.

    An item's heuristic score is its bias plus its weighted vector norm. A hash-based sample of users is scored
    against all items, and their top items set one global threshold on that score, independent of cluster size.
    """
    norm = F.sqrt(dot(F.col("factors"), F.col("factors")))
    with ScratchSpace(user_factors.sparkSession) as scratch:
        probe_df = scratch.store(
            user_factors.orderBy(F.xxhash64("user_id"), "user_id").limit(probe_users)
        )
        norm_weight = (
            probe_df.agg(
                F.median(F.try_divide(2 * norm, F.sqrt(F.size("factors"))))
            ).first()[0]
            or 0.0
        )
        heuristic = F.col("bias") + norm_weight * norm
        lists = score_top_items(probe_df, item_factors, n, most_users=probe_users)
        top_items = lists.select(F.explode("item_ids").alias("item_id")).join(
            item_factors, "item_id"
        )
        top_rows = top_items.select(heuristic, "item_id").collect()
    if not top_rows:
        return item_factors
    top_n_cutoff = sorted(set(top_rows))[-n:][0][0]
    return item_factors.where(
        heuristic
        >= min(
            float(np.quantile([row[0] for row in top_rows], 1 - recall)), top_n_cutoff
        )
    )


def _merge_blocks(
    lists: DataFrame, n: int, decimals: int | None, kept: Sequence[str]
) -> DataFrame:
    """Merge each user's per-block lists into a single top-``n`` list."""

    def build_entry(item_id: Column, score: Column) -> Column:
        sort_score = score if decimals is None else F.round(score, decimals)
        return F.struct(
            (-sort_score).alias("order"), item_id.alias("item_id"), score.alias("score")
        )

    merged = F.slice(
        F.sort_array(
            F.flatten(F.collect_list(F.zip_with("item_ids", "scores", build_entry)))
        ),
        1,
        n,
    )
    extra_cols = (F.first(name).alias(name) for name in kept)
    return lists.groupBy("user_id").agg(
        merged["item_id"].alias("item_ids"),
        merged["score"].alias("scores"),
        *extra_cols,
    )


def score_pairs(
    pairs: DataFrame, user_factors: DataFrame, item_factors: DataFrame
) -> DataFrame:
    """Add ``user_vector``, ``item_vector`` and ``factor_score`` to ``pairs``, with nulls for unmatched ids."""
    items = item_factors.select(
        "item_id",
        F.col("bias").alias("item_bias"),
        F.col("factors").alias("item_vector"),
    )
    users = user_factors.select(
        "user_id",
        F.col("bias").alias("user_bias"),
        F.col("factors").alias("user_vector"),
    )
    score = (
        dot(F.col("user_vector"), F.col("item_vector"))
        + F.col("user_bias")
        + F.col("item_bias")
    )
    joined = pairs.join(users, "user_id", "left").join(items, "item_id", "left")
    return joined.select(
        *pairs.columns, "user_vector", "item_vector", score.alias("factor_score")
    )


def lookup_user_factors(
    users: DataFrame, user_factors: DataFrame, strict: bool = False
) -> DataFrame:
    """Look up ``bias`` and ``factors``. Users that aren't ``known`` get nulls, or raise ``KeyError`` if ``strict``."""
    if strict:
        unknown = (
            users.join(user_factors, "user_id", "left_anti").select("user_id").first()
        )
        if unknown:
            raise KeyError(
                f"the factor model doesn't know some users, such as {unknown.user_id}"
            )
    joined = users.select("user_id").join(user_factors, "user_id", "left")
    return joined.select(
        "user_id", F.col("factors").isNotNull().alias("known"), "bias", "factors"
    )
