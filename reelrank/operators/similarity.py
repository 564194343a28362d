"""Item nearest neighbours by cosine similarity of TF-IDF weighted viewer vectors.

A self-join of the log would emit every pair of each user's items. Instead, the sparse matrix product is tiled:
users are partitioned into shards of bounded size and items into blocks, and each task computes its block's
partial cosines within its shard, one item at a time (Gustavson's row-wise product). This mitigates skew by
spreading a popular item over all shards and a heavy user over all blocks.

Only partial sums that can affect the top k are shuffled (Cao and Wang, "Efficient Top-K Query Calculation in
Distributed Networks", 2004). This takes three passes, or one if there is a single shard:

1. Each shard emits an item's local top neighbours. Their sums are lower bounds, and the k-th largest is the threshold.
2. A sum can reach the threshold only if some shard contributes its share of it, so shards emit the partial sums that
   do, plus those of the top candidates. This raises the threshold and gives an upper bound on every other sum.
3. Full sums are computed for the few candidates that can still reach the threshold.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import batched, groupby
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from reelrank.operators.joins import count_pairs
from reelrank.operators.matrices import narrowed, to_list_array
from reelrank.operators.ranking import STABLE_DECIMALS
from reelrank.operators.sharding import hash_bucket, in_shards
from reelrank.session import get_task_count
from reelrank.sources.literal import create_local_table
from reelrank.sources.scratch import ScratchSpace, materialize

ROWS_PER_SHARD = 5_000_000
PRODUCTS_PER_TASK = 500_000_000

# When a tolerance is set, the smallest products are pruned only for users with more items than this.
HEAVY_USER_ITEMS = 100

_SHARD_SCHEMA = "shard int, entries binary"
_ITEMS_PER_BATCH = 64
# The first pass over-fetches neighbours by this factor.
_INITIAL_DEPTH = 3
# Thresholds are lowered by this margin to keep values that tie with them after rounding.
_ROUNDING_TOLERANCE = 2 * 10.0**-STABLE_DECIMALS


class NeighbourSums(NamedTuple):
    """An item with candidate neighbours and their (possibly partial) dot products.

    In a shard's response, ``bound`` is the largest sum it omitted. In a request to the shards, it is the threshold.
    """

    item_id: object
    neighbour_ids: np.ndarray
    sums: np.ndarray
    bound: float


def count_watches(log: DataFrame) -> DataFrame:
    """Return the distinct (user, item) pairs with their ``n_rows`` and the user's item count as ``user_items``."""
    # Each user has one row per item, so a window partition is no larger than the catalogue.
    counts = count_pairs(log).dropna(subset="user_id")
    return counts.withColumn(
        "user_items", F.count("*").over(Window.partitionBy("user_id"))
    )


def _build_item_vectors(
    counts: DataFrame, n_items: int, tolerance: float
) -> tuple[DataFrame, DataFrame]:
    """Return the non-zero entries (``weight``) of the item vectors, and each item's ``norm`` and pruning ``floor``.

    All of a user's entries have the same sign, which cancels in every product, so it is dropped. An item may skip
    its heavy users' entries below ``tolerance`` / (its own weight on those users): the skipped products then
    sum to less than ``tolerance`` for any neighbour.
    """
    weight = F.col("weight")
    is_heavy_user = F.col("user_items") > HEAVY_USER_ITEMS
    tf_idf = F.sqrt("n_rows") * F.abs(
        F.log(F.lit(n_items)) - F.log(F.col("user_items") + 1)
    )
    entries = (
        counts.withColumn("weight", tf_idf).where(weight > 0).dropna(subset="item_id")
    )
    items = entries.groupBy("item_id").agg(
        F.sqrt(F.sum(weight * weight)).alias("norm"),
        F.sum(F.when(is_heavy_user, weight)).alias("on_heavy"),
    )
    min_weight = F.least(tolerance * F.col("norm") / F.col("on_heavy"), F.lit(1.0))
    return entries.select("user_id", "item_id", "weight"), items.select(
        "item_id", "norm", min_weight.alias("floor")
    )


class _Shard(NamedTuple):
    """A shard's entries, dictionary-encoded to a few bytes each and sent to each of its tiles as a single row.

    ``lengths`` holds the number of entries per user. For each entry, ``level`` indexes into ``weights``, and ``item``
    indexes into the sorted ``ids`` and their ``norms``, ``floors`` and ``blocks``.
    """

    ids: np.ndarray
    norms: np.ndarray
    floors: np.ndarray
    blocks: np.ndarray
    weights: np.ndarray
    lengths: np.ndarray
    level: np.ndarray
    item: np.ndarray

    def unit_weights(self) -> np.ndarray:
        """Return the entries of the L2-normalized item vectors."""
        return self.weights[self.level] / self.norms[self.item]


def _pack_shard(number: int, entries: pa.Table, items: pa.Table) -> pa.Table:
    items = items.sort_by("item_id")
    users, weights = (
        entries[name].combine_chunks().dictionary_encode()
        for name in ("user_id", "weight")
    )
    user_idx = users.indices.to_numpy()
    item_idx = pc.index_in(entries["item_id"], items["item_id"]).to_numpy()
    order = user_idx.argsort(kind="stable")
    encoded_arrays = (
        np.bincount(user_idx),
        weights.indices.to_numpy()[order],
        item_idx[order],
    )
    item_arrays = (
        items[name].to_numpy() for name in ("item_id", "norm", "floor", "block")
    )
    packed = pickle.dumps(
        (*item_arrays, weights.dictionary.to_numpy(), *map(narrowed, encoded_arrays))
    )
    return pa.table({"shard": pa.array([number], pa.int32()), "entries": [packed]})


def _iter_cosine_rows(
    shard: _Shard, query_entries: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each item referenced by ``query_entries`` with the shard's contribution to its cosine similarities."""
    user_idx = np.repeat(np.arange(len(shard.lengths), dtype=np.int32), shard.lengths)
    item_idx = shard.item
    weights = shard.unit_weights()
    min_weights = np.where(
        shard.lengths[user_idx[query_entries]] > HEAVY_USER_ITEMS,
        shard.floors[item_idx[query_entries]],
        0.0,
    )
    # Sort by user, then by descending weight, so each entry is multiplied with a contiguous range of entries.
    sort_key = 4.0 * user_idx - weights
    order = np.argsort(sort_key)
    range_starts = np.searchsorted(sort_key[order], 4.0 * user_idx[query_entries] - 2)
    range_lengths = (
        np.searchsorted(
            sort_key[order], 4.0 * user_idx[query_entries] - min_weights, "right"
        )
        - range_starts
    )
    sorted_items = item_idx[order]
    sorted_weights = weights[order]

    by_item = np.argsort(item_idx[query_entries], kind="stable")
    query_items, group_starts = np.unique(
        item_idx[query_entries][by_item], return_index=True
    )
    for query_item, group in zip(
        query_items, np.split(by_item, group_starts[1:]), strict=False
    ):
        lengths = range_lengths[group]
        pair_indices = np.arange(lengths.sum()) + np.repeat(
            range_starts[group] - lengths.cumsum() + lengths, lengths
        )
        products = (
            np.repeat(weights[query_entries[group]], lengths)
            * sorted_weights[pair_indices]
        )
        yield query_item, np.bincount(sorted_items[pair_indices], products)


def _packed(
    records: Iterable[NeighbourSums], id_type: pa.DataType
) -> Iterator[pa.RecordBatch]:
    for batch in batched(records, _ITEMS_PER_BATCH):
        items, neighbours, sums, bounds = zip(*batch, strict=True)
        lengths = np.array(list(map(len, sums)))
        yield pa.record_batch(
            {
                "item_id": pa.array(items, id_type),
                "neighbour_ids": to_list_array(
                    pa.array(np.concatenate(neighbours), id_type), lengths
                ),
                "sums": to_list_array(
                    pa.array(np.concatenate(sums, dtype=float)), lengths
                ),
                "bound": pa.array(bounds, pa.float64()),
            }
        )


def _iter_neighbour_sums(batches: Iterable[pa.RecordBatch]) -> Iterator[NeighbourSums]:
    for batch in batches:
        for item, neighbours, sums, bound in zip(
            *batch.select(NeighbourSums._fields).columns, strict=True
        ):
            ids = neighbours.values.to_numpy(zero_copy_only=False)
            yield NeighbourSums(
                item.as_py(), ids, sums.values.to_numpy(), bound.as_py()
            )


def _compute_partial_sums(
    tile: pa.Table, block: int, depth: int | None
) -> Iterator[NeighbourSums]:
    """Yield a tile's partial sums per item: the top ``depth`` if set, otherwise those matching the item's request."""
    shard = _Shard(*pickle.loads(tile["entries"].drop_null()[0].as_buffer()))
    ids = shard.ids
    requests = {
        request.item_id: request
        for request in _iter_neighbour_sums(
            tile.filter(tile["item_id"].is_valid()).to_batches()
        )
    }
    # Item vectors have unit norm, so each item's shares sum to 1 across all shards.
    shares = np.bincount(shard.item, shard.unit_weights() ** 2)
    for query_item, row in _iter_cosine_rows(
        shard, np.flatnonzero((shard.blocks == block)[shard.item])
    ):
        nonzero = np.flatnonzero(row > 0)
        neighbours, sums = ids[nonzero], row[nonzero]
        if depth:
            emit_mask = np.zeros(len(nonzero), bool)
            emit_mask[_top_k_indices(sums, depth)] = True
        else:
            request = requests[ids[query_item]]
            emit_mask = sums >= request.bound * shares[query_item]
            indices = neighbours.searchsorted(request.neighbour_ids)
            emit_mask[
                indices[
                    neighbours.searchsorted(request.neighbour_ids, "right") > indices
                ]
            ] = True
        yield NeighbourSums(
            ids[query_item],
            neighbours[emit_mask],
            sums[emit_mask],
            sums.max(where=~emit_mask, initial=0),
        )


def _top_k_indices(sums: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the ``k`` largest sums in descending order, breaking ties by lower index."""
    candidates = np.flatnonzero(sums >= _top_k_threshold(sums, k))
    return candidates[
        np.argsort(-sums[candidates].round(STABLE_DECIMALS), kind="stable")[:k]
    ]


def _top_k_threshold(sums: np.ndarray, k: int) -> float:
    """Return a lower bound for entering the top ``k``, which remains valid if the sums increase."""
    return np.partition(sums, -k)[-k] - _ROUNDING_TOLERANCE if len(sums) >= k else 0.0


def _merge_partial_sums(
    partials: Iterator[NeighbourSums],
) -> Iterator[tuple[object, np.ndarray, np.ndarray, np.ndarray]]:
    """Merge each item's consecutive records into its neighbours, sorted by id, with lower and upper bounds per sum."""
    for item, records in groupby(partials, attrgetter("item_id")):
        _, neighbours, lower_bounds, total_bound = next(records)
        excess = lower_bounds - total_bound
        for batch in batched(records, _ITEMS_PER_BATCH):
            all_ids = np.concatenate(
                [neighbours, *(record.neighbour_ids for record in batch)]
            )
            neighbours, inverse = np.unique(all_ids, return_inverse=True)
            lower_bounds = np.bincount(
                inverse,
                np.concatenate([lower_bounds, *(record.sums for record in batch)]),
            )
            excess = np.bincount(
                inverse,
                np.concatenate(
                    [excess, *(record.sums - record.bound for record in batch)]
                ),
            )
            total_bound += sum(record.bound for record in batch)
        yield item, neighbours, lower_bounds, excess + total_bound


def _select_top_candidates(
    k: int,
    depth: int,
    item: object,
    neighbours: np.ndarray,
    least: np.ndarray,
    _: np.ndarray,
) -> NeighbourSums:
    top_indices = _top_k_indices(least, depth)
    return NeighbourSums(
        item, neighbours[top_indices], least[top_indices], _top_k_threshold(least, k)
    )


def _prune_candidates(
    k: int, item: object, neighbours: np.ndarray, least: np.ndarray, most: np.ndarray
) -> NeighbourSums:
    is_candidate = most >= _top_k_threshold(least, k)
    return NeighbourSums(item, neighbours[is_candidate], least[is_candidate], math.inf)


class _Tiles:
    """Normalized item vectors partitioned into user ``shards``, each processed in item ``blocks``."""

    def __init__(
        self,
        entries: DataFrame,
        items: DataFrame,
        shards: int,
        blocks: int,
        workspace: ScratchSpace,
    ):
        self._shards = shards
        self._blocks = blocks
        self._id_type = entries.schema["item_id"].dataType
        type_name = self._id_type.simpleString()
        self._schema = f"item_id {type_name}, neighbour_ids array<{type_name}>, sums array<double>, bound double"
        entries = entries.withColumn(
            "shard", F.pmod(F.xxhash64("user_id"), F.lit(shards)).cast("int")
        )
        shard_items = (
            entries.select("shard", "item_id").distinct().join(items, "item_id")
        )
        shard_items = workspace.store(
            shard_items.withColumn("block", hash_bucket("item_id", blocks))
        )
        self._packed = workspace.store_packed(
            in_shards(entries, shard_items, shards, _pack_shard, _SHARD_SCHEMA)
        )
        self._routes = shard_items.select(
            "item_id", (F.col("shard") * blocks + F.col("block")).alias("tile")
        )

    def ask(
        self, depth: int | None = None, requests: DataFrame | None = None
    ) -> DataFrame:
        """Run one pass over all tiles; see ``_compute_partial_sums``."""
        blocks = self._blocks
        id_type = to_arrow_type(self._id_type)

        def process_tile(
            key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            return _packed(
                _compute_partial_sums(
                    pa.Table.from_batches(batches), key[0].as_py() % blocks, depth
                ),
                id_type,
            )

        first_tile = F.col("shard") * blocks
        tile = F.explode(F.sequence(first_tile, first_tile + blocks - 1)).alias("tile")
        tile_requests = create_local_table(self._packed.sparkSession, [], self._schema)
        if requests is not None:
            tile_requests = (
                requests.withColumn("sums", F.slice("sums", 1, 0))
                .hint("merge")
                .join(self._routes, "item_id")
            )
        tile_inputs = self._packed.select(tile, "entries").unionByName(
            tile_requests, allowMissingColumns=True
        )
        return (
            tile_inputs.repartitionById(self._shards * blocks, "tile")
            .groupBy("tile")
            .applyInArrow(process_tile, self._schema)
        )

    def add(
        self, partials: DataFrame, select_fn: Callable[..., NeighbourSums]
    ) -> DataFrame:
        """Merge each item's ``partials`` in a streaming pass and apply ``select_fn`` to the result."""
        id_type = to_arrow_type(self._id_type)

        def merge_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return _packed(
                (
                    select_fn(*merged)
                    for merged in _merge_partial_sums(_iter_neighbour_sums(batches))
                ),
                id_type,
            )

        return (
            partials.repartition("item_id")
            .sortWithinPartitions("item_id")
            .mapInArrow(merge_partition, self._schema)
        )


def find_nearest_items(
    counts: DataFrame,
    k: int,
    tolerance: float = 0.0,
    rows_per_shard: int = ROWS_PER_SHARD,
) -> DataFrame:
    """Return each item's ``k`` most similar items, including itself, as ``item_id, rank, neighbour_id, similarity``.

    ``counts`` is the materialized output of ``count_watches``. A user's weight in an item vector is sqrt(n_rows) *
    (ln(n_items) - ln(1 + user_items)). Results are exact by default. With a ``tolerance``, heavy users' products
    are pruned such that no similarity is underestimated by more than that amount.
    """
    by_item = counts.groupBy("item_id").agg(
        F.count("*").alias("rows"), F.sum("user_items").alias("products")
    )
    n_items, n_entries, n_products = by_item.agg(
        F.count("*"), F.sum("rows"), F.sum("products")
    ).first()
    shards = math.ceil((n_entries or 1) / rows_per_shard)
    blocks = math.ceil(
        get_task_count(counts.sparkSession, n_products or 0, PRODUCTS_PER_TASK) / shards
    )
    with ScratchSpace(counts.sparkSession) as workspace:
        tiles = _Tiles(
            *_build_item_vectors(counts, n_items, tolerance), shards, blocks, workspace
        )
        if shards == 1:
            final_partials = tiles.ask(k)
        else:
            top_candidates = tiles.add(
                tiles.ask(_INITIAL_DEPTH * k),
                partial(_select_top_candidates, k, _INITIAL_DEPTH * k),
            )
            final_candidates = tiles.add(
                tiles.ask(requests=top_candidates), partial(_prune_candidates, k)
            )
            final_partials = tiles.ask(requests=final_candidates)
        top_k_df = tiles.add(final_partials, partial(_select_top_candidates, k, k))
        exploded_df = top_k_df.select(
            "item_id",
            "sums",
            F.posexplode("neighbour_ids").alias("index", "neighbour_id"),
        )
        rank = (F.col("index") + 1).alias("rank")
        similarity = F.get("sums", "index").alias("similarity")
        return materialize(
            exploded_df.select("item_id", rank, "neighbour_id", similarity)
        )
