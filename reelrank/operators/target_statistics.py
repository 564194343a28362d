"""Ordered target encoding: replace categories and tokens with the smoothed positive rate of the pairs that have them.

To prevent target leakage, a training pair's encoding must exclude its own label. Labelled pairs are therefore ordered
by hash, and each is encoded from the preceding pairs only (Prokhorenkova et al., "Unbiased Boosting with Categorical
Features", 2018). At inference time, pairs are encoded from the totals over all labelled pairs.

The ordering is split into shards of bounded size. The first pass computes per-shard totals, Spark computes their prefix
sums, and the second pass uses those as offsets for the running sums within each shard. Each pair is shuffled as one
narrow row, regardless of how many tokens and feature crosses it has.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelrank.operators.features import UNKNOWN, LookupTable, as_category
from reelrank.operators.matrices import lengths_to_offsets, run_starts
from reelrank.sources.scratch import ScratchSpace, materialize

PAIRS_PER_SHARD = 200_000

_PAIR_KEYS = ["user_id", "item_id"]
_FEATURE_VALUE_KEYS = ["feature", "value"]
_PROFILE_ITEM_KEYS = ["_profile", "item_id"]
_SUM_COLUMNS = ["positives", "total"]
_TERM_COLUMNS = ["_hits", "_weight"]
_SHARD_TOTALS_SCHEMA = (
    "_shard int, feature string, value string, positives double, total double"
)


@dataclass(frozen=True)
class TargetEncoding:
    """Target encoder that maps the configured user and item columns to ``<column>_stat`` features.

    A ``categorical`` column uses its whole string as the value, or ``unknown`` if it is null or the id is missing from
    the table. A ``text`` column is split on commas and spaces and encoded as the mean over its distinct tokens, or null
    if it has none. Values are case-sensitive and not trimmed. A value that occurs in m pairs, s of them positive, is
    encoded as (s + ``strength`` * ``prior``) / (m + ``strength``).

    Each entry in ``crosses`` lists several of those columns, such as ``("age", "genres")``, and adds a statistic
    ``age_x_genres_stat`` for their combined values, capturing an age group's preference for a genre.
    A cross may include one text column, in which case it is averaged over that column's tokens.
    """

    categorical: tuple[str, ...] = ()
    text: tuple[str, ...] = ()
    prior: float = 0.5
    strength: float = 1.0
    crosses: tuple[tuple[str, ...], ...] = ()

    def __post_init__(self) -> None:
        if not self.features or self.strength <= 0:
            raise ValueError(
                "name at least one column, and give the prior a positive strength"
            )
        for columns in map(set, self.crosses):
            if (
                len(columns) < 2
                or columns.difference(self.features)
                or len(columns.intersection(self.text)) > 1
            ):
                raise ValueError(
                    "a cross needs two or more of the encoded columns, of which at most one is text"
                )

    @property
    def features(self) -> list[str]:
        """The input columns to encode."""
        return [*self.categorical, *self.text]

    @property
    def crossed(self) -> dict[str, Sequence[str]]:
        """The input columns of each feature cross, keyed by cross name."""
        return {"_x_".join(columns): columns for columns in self.crosses}

    @property
    def names(self) -> list[str]:
        """All feature names: the input columns followed by the crosses."""
        return [*self.features, *self.crossed]

    @property
    def outputs(self) -> list[str]:
        """The output column names."""
        return [f"{name}_stat" for name in self.names]

    def held(self, name: str) -> Column:
        """Return a categorical column's category, or a text column's array of distinct tokens."""
        if name not in self.text:
            return as_category(name)
        return F.array_distinct(
            F.array_remove(F.split(F.coalesce(F.col(name), F.lit("")), "[, ]"), "")
        )

    def values(self, names: Sequence[str]) -> Column:
        """Explode the features in ``names`` into one row per ``feature`` and ``value``."""

        def build_cross_values(columns: Sequence[str]) -> Column:
            # Length-prefix the categories so that different category and token combinations can't collide.
            categories = [
                as_category(name) for name in columns if name not in self.text
            ]
            prefix = F.concat_ws(
                ":",
                *(
                    part
                    for category in categories
                    for part in (F.octet_length(category), category)
                ),
            )
            tokens = next(
                (self.held(name) for name in columns if name in self.text), None
            )
            return (
                F.array(prefix)
                if tokens is None
                else F.transform(tokens, lambda token: F.concat_ws(":", prefix, token))
            )

        def build_feature_values(name: str) -> Column:
            if name in self.crossed:
                value_array = build_cross_values(self.crossed[name])
            else:
                value_array = (
                    self.held(name) if name in self.text else F.array(as_category(name))
                )
            return F.transform(
                value_array,
                lambda value: F.struct(
                    F.lit(name).alias("feature"), value.alias("value")
                ),
            )

        return F.inline(F.concat(*map(build_feature_values, names)))

    def means(self, names: Sequence[str]) -> list[Column]:
        """Build aggregates that average each feature's smoothed rate from its values' ``positives`` and ``total``."""
        statistic = (F.col("positives") + self.strength * self.prior) / (
            F.col("total") + self.strength
        )
        return [
            F.avg(F.when(F.col("feature") == name, statistic)).alias(f"{name}_stat")
            for name in names
        ]

    def fit_transform(
        self,
        examples: DataFrame,
        users: DataFrame | None,
        items: DataFrame | None,
        store: Callable[[DataFrame], DataFrame] = materialize,
        *,
        whole_rows: bool = False,
    ) -> tuple[TargetEncodingModel, DataFrame]:
        """Fit the encoder and encode each distinct pair in ``examples`` from the preceding pairs.

        Returns the model and the encoded pairs, materialized with ``store``. Examples have a label ``y`` and an
        optional ``weight``. Pairs are ordered by the MD5 digest of ``<user_id>:<item_id>``, and all examples of a pair
        share one position. With ``whole_rows``, every example is returned with all its columns and its pair's
        statistics, which avoids a join.
        """
        tables = {
            key: table
            for key, table in zip(_PAIR_KEYS, (users, items), strict=True)
            if table is not None
        }
        features_by_key = {
            key: [name for name in self.features if name in table.columns]
            for key, table in tables.items()
        }
        if sorted(sum(features_by_key.values(), [])) != sorted(self.features):
            raise ValueError(f"each of {self.features} must be in exactly one table")
        tables = {
            key: tables[key].select(key, *names)
            for key, names in features_by_key.items()
            if names
        }

        weight = F.col("weight") if "weight" in examples.columns else F.lit(1)
        terms = dict(zip(_TERM_COLUMNS, (F.col("y") * weight, weight), strict=True))
        if whole_rows:
            rows = examples.withColumns(terms)
        else:
            rows = examples.groupBy(*_PAIR_KEYS).agg(
                *(F.sum(term).alias(name) for name, term in terms.items())
            )
        passthrough = rows.drop(*_TERM_COLUMNS)
        # Prefix the passthrough columns to avoid name collisions with the profile columns.
        carried = {
            name: name if name in _PAIR_KEYS else f"_kept_{name}"
            for name in passthrough.columns
        }
        schema = passthrough.withColumns(
            dict.fromkeys(self.outputs, F.lit(None).cast("double"))
        ).schema
        with ScratchSpace(examples.sparkSession) as workspace:
            shards = _Shards(self, rows.withColumnsRenamed(carried), tables, workspace)
            shard_totals = workspace.store(shards.totals())
            totals = shard_totals.groupBy(*_FEATURE_VALUE_KEYS).agg(
                *(F.sum(name).alias(name) for name in _SUM_COLUMNS)
            )
            return TargetEncodingModel(self, materialize(totals), tables), store(
                shards.encoded(shard_totals, carried, schema)
            )

    def screen(
        self, examples: DataFrame, users: DataFrame | None, items: DataFrame | None
    ) -> DataFrame:
        """Compute the ``log_loss`` of each ``feature`` (column or cross), using its statistic as the prediction.

        Each pair's encoding excludes its own label, so this is a held-out loss that needs no model or validation split.
        A cross's ``gain`` is its loss reduction over its best input column, and is negative if its values are too
        sparse to learn from. Null statistics default to the prior. The result is empty if there are no examples.
        """
        if not 0 < self.prior < 1:
            raise ValueError("a log loss needs a prior between 0 and 1")
        weight = F.col("weight") if "weight" in examples.columns else F.lit(1)

        def weighted_log_loss(name: str) -> Column:
            probability = F.coalesce(f"{name}_stat", F.lit(self.prior))
            row_loss = -F.log(
                F.when(F.col("y") == 1, probability).otherwise(1 - probability)
            )
            return F.try_divide(
                F.sum(F.col("weight") * row_loss), F.sum("weight")
            ).alias(name)

        def build_metrics(name: str) -> Column:
            gain = (
                F.least(*self.crossed[name]) - F.col(name)
                if name in self.crossed
                else F.lit(None).cast("double")
            )
            return F.struct(
                F.lit(name).alias("feature"),
                F.col(name).alias("log_loss"),
                gain.alias("gain"),
            )

        with ScratchSpace(examples.sparkSession) as workspace:
            aggregated = examples.groupBy(*_PAIR_KEYS, "y").agg(
                F.sum(weight).alias("weight")
            )
            _, encoded = self.fit_transform(
                aggregated, users, items, workspace.store, whole_rows=True
            )
            losses = encoded.agg(*map(weighted_log_loss, self.names))
            return materialize(
                losses.select(
                    F.inline(F.array(*map(build_metrics, self.names)))
                ).dropna(subset="log_loss")
            )


class _EncodingSpec(NamedTuple):
    """The ``TargetEncoding`` settings that executors need, since its methods are driver-only."""

    features: Sequence[str]
    text: Sequence[str]
    crossed: Mapping[str, Sequence[str]]
    names: Sequence[str]
    outputs: Sequence[str]
    prior: float
    strength: float


def _numbers(rows: pa.Table, names: Sequence[str]) -> np.ndarray:
    return np.column_stack(
        [
            rows[name].cast(pa.float64(), safe=False).fill_null(0).to_numpy()
            for name in names
        ]
    )


def _index_feature_values(
    recipe: _EncodingSpec, name: str, pairs: pa.Table
) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Return each occurrence's pair and value indices, and the distinct values (``TargetEncoding.values`` in Arrow)."""
    columns = recipe.crossed.get(name, [name])
    tokens = next((pairs[column] for column in columns if column in recipe.text), None)
    pair_idx = (
        np.arange(len(pairs))
        if tokens is None
        else pc.list_parent_indices(tokens).to_numpy()
    )
    parts = [
        pairs[column].take(pair_idx) for column in columns if column not in recipe.text
    ]
    if name in recipe.crossed:
        parts = [
            part
            for category in parts
            for part in (pc.binary_length(category).cast(category.type), category)
        ]
    if tokens is not None:
        parts.append(pc.list_flatten(tokens))
    values = (
        pc.binary_join_element_wise(*parts, pa.scalar(":", parts[0].type))
        .combine_chunks()
        .dictionary_encode()
    )
    return pair_idx, values.indices.to_numpy(), values.dictionary


def _join_item_features(
    recipe: _EncodingSpec, pairs: pa.Table, items: pa.Table
) -> pa.Table:
    """Return a shard's feature columns, taking user features from ``pairs`` and item features from ``items``."""
    item_idx = pc.index_in(pairs["item_id"], items["item_id"].combine_chunks())
    pair_columns = pairs.column_names
    return pa.table(
        {
            name: pairs[name] if name in pair_columns else items[name].take(item_idx)
            for name in recipe.features
        }
    )


def _compute_shard_totals(
    recipe: _EncodingSpec, rows: pa.Table, items: pa.Table
) -> pa.Table:
    features = _join_item_features(recipe, rows, items)
    terms = _numbers(rows, _TERM_COLUMNS)

    def compute_feature_totals(name: str) -> pa.Table:
        pair_idx, value_idx, values = _index_feature_values(recipe, name, features)
        sums = (
            np.bincount(value_idx, term[pair_idx]).astype(float) for term in terms.T
        )
        key_columns = (
            pa.repeat(key, len(values))
            for key in (rows["_shard"][0], pa.scalar(name, values.type))
        )
        return pa.table(
            [*key_columns, values, *sums],
            names=["_shard", *_FEATURE_VALUE_KEYS, *_SUM_COLUMNS],
        )

    return pa.concat_tables(map(compute_feature_totals, recipe.names))


def _compute_shard_statistics(
    recipe: _EncodingSpec, carried: Mapping[str, str], rows: pa.Table, sent: pa.Table
) -> pa.Table:
    """Encode a shard, keeping the ``carried`` columns. ``sent`` holds its items and the preceding shards' totals."""
    rows = rows.sort_by(
        [(name, "ascending") for name in ("_ticket", *_PAIR_KEYS)],
        null_placement="at_start",
    )
    ids = (
        rows[key].combine_chunks().dictionary_encode("encode").indices.to_numpy()
        for key in _PAIR_KEYS
    )
    starts = np.union1d(*map(run_starts, ids))
    terms = np.add.reduceat(_numbers(rows, _TERM_COLUMNS), starts)
    rows_per_pair = np.diff(starts, append=len(rows))
    features = _join_item_features(
        recipe, rows.take(starts), sent.filter(sent["_earlier"].is_null())
    )
    preceding_totals = pa.Table.from_struct_array(
        sent["_earlier"].drop_null().combine_chunks()
    )

    def encode_feature(name: str) -> pa.Array:
        pair_idx, value_idx, values = _index_feature_values(recipe, name, features)
        order = value_idx.argsort(kind="stable")
        counts = np.bincount(value_idx)
        pair_idx, value_idx = pair_idx[order], value_idx[order]
        prefix_sums = np.vstack(
            [np.zeros(len(_TERM_COLUMNS)), terms[pair_idx].cumsum(axis=0)]
        )
        feature_totals = preceding_totals.filter(
            pc.equal(preceding_totals["feature"], name)
        )
        base_sums = _numbers(
            feature_totals.take(
                pc.index_in(values, feature_totals["value"].combine_chunks())
            ),
            _SUM_COLUMNS,
        )
        positives, total = (
            prefix_sums[:-1]
            - prefix_sums[lengths_to_offsets(counts)[value_idx]]
            + base_sums[value_idx]
        ).T
        rates = (positives + recipe.strength * recipe.prior) / (total + recipe.strength)
        rate_sums, n_values = (
            np.repeat(np.bincount(pair_idx, term, len(starts)), rows_per_pair)
            for term in (rates, None)
        )
        return pa.array(rate_sums / np.maximum(n_values, 1), mask=n_values == 0)

    columns = [
        *(rows[name] for name in carried.values()),
        *map(encode_feature, recipe.names),
    ]
    return pa.table(columns, names=[*carried, *recipe.outputs])


class _Shards:
    """Labelled rows joined to user profiles and sharded by hash range. Each item's features are sent once per shard."""

    def __init__(
        self,
        encoding: TargetEncoding,
        rows: DataFrame,
        tables: dict[str, DataFrame],
        workspace: ScratchSpace,
    ):
        users, items = map(tables.get, _PAIR_KEYS)
        user_exprs, item_exprs = (
            (
                {}
                if table is None
                else {name: encoding.held(name) for name in table.columns[1:]}
            )
            for table in (users, items)
        )
        rows = workspace.store(
            rows if users is None else rows.join(users.hint("merge"), "user_id", "left")
        )
        self._recipe = _EncodingSpec(
            *(getattr(encoding, name) for name in _EncodingSpec._fields)
        )
        self._of_users = user_exprs
        self._count = max(1, math.ceil(rows.count() / PAIRS_PER_SHARD))
        self._ticket = F.md5(F.concat_ws(":", *_PAIR_KEYS))
        hash_prefix = F.conv(F.substring(self._ticket, 1, 8), 16, 10).cast("bigint")
        self._rows = rows.withColumn(
            "_shard", F.shiftright(hash_prefix * self._count, 32).cast("int")
        )
        shard_items = (
            self._rows.select("_shard", "item_id")
            .repartitionById(self._count, "_shard")
            .distinct()
        )
        shard_items = (
            shard_items if items is None else shard_items.join(items, "item_id", "left")
        )
        self._items = workspace.store(shard_items.withColumns(item_exprs))

    def _apply(
        self,
        rows: DataFrame,
        derived_columns: dict[str, Column],
        sent: DataFrame,
        func: Callable,
        schema: StructType | str,
    ) -> DataFrame:
        """Cogroup ``rows`` and ``sent`` by shard and apply ``func``, adding ``derived_columns`` after the shuffle."""
        left, right = (df.repartitionById(self._count, "_shard") for df in (rows, sent))
        cogrouped = (
            left.withColumns(self._of_users | derived_columns)
            .groupBy("_shard")
            .cogroup(right.groupBy("_shard"))
        )
        return cogrouped.applyInArrow(
            lambda left_table, right_table: func(left_table, right_table), schema
        )

    def totals(self) -> DataFrame:
        """Compute ``positives`` and ``total`` per shard, ``feature`` and ``value``."""
        rows = self._rows.select("_shard", "item_id", *_TERM_COLUMNS, *self._of_users)
        return self._apply(
            rows,
            {},
            self._items,
            partial(_compute_shard_totals, self._recipe),
            _SHARD_TOTALS_SCHEMA,
        )

    def encoded(
        self, totals: DataFrame, carried: Mapping[str, str], schema: StructType
    ) -> DataFrame:
        """Encode the rows from the materialized per-shard ``totals``, keeping the ``carried`` columns."""
        window = (
            Window.partitionBy(*_FEATURE_VALUE_KEYS)
            .orderBy("_shard")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        prefix_sums = F.struct(
            *_FEATURE_VALUE_KEYS,
            *(F.sum(name).over(window).alias(name) for name in _SUM_COLUMNS),
        )
        side_input = self._items.unionByName(
            totals.select("_shard", prefix_sums.alias("_earlier")),
            allowMissingColumns=True,
        )
        encode_shard = partial(_compute_shard_statistics, self._recipe, carried)
        return self._apply(
            self._rows, {"_ticket": self._ticket}, side_input, encode_shard, schema
        )


@dataclass(frozen=True)
class TargetEncodingModel:
    """A fitted encoder: training ``totals`` per ``feature`` and ``value``, and the user and item tables by join key."""

    encoding: TargetEncoding
    totals: DataFrame
    tables: dict[str, DataFrame]

    @cached_property
    def _lookups(self) -> dict[str, LookupTable]:
        """Lookup tables of per-user and per-item statistics, which are independent of the pair at inference time."""
        unknown_means = self.totals.filter(F.col("value") == UNKNOWN).agg(
            *self.encoding.means(self.encoding.features)
        )
        unknown_stats = unknown_means.fillna(self.encoding.prior).first()

        def get_default(name: str) -> Column:
            return F.lit(
                None if name in self.encoding.text else unknown_stats[f"{name}_stat"]
            )

        def build_lookup(key: str, table: DataFrame) -> LookupTable:
            names = table.columns[1:]
            return LookupTable(
                self._encoded(table, [key], names),
                key,
                {f"{name}_stat": get_default(name) for name in names},
            )

        return {key: build_lookup(key, table) for key, table in self.tables.items()}

    @property
    def _crossed_profile(self) -> list[str]:
        """The user columns that appear in a feature cross."""
        users = self.tables.get("user_id")
        cross_columns = {
            column for columns in self.encoding.crosses for column in columns
        }
        return (
            []
            if users is None
            else [column for column in users.columns if column in cross_columns]
        )

    def _with_profiles(self, rows: DataFrame) -> DataFrame:
        """Add a ``_profile`` array holding the user's values for the ``_crossed_profile`` columns."""
        profile_columns = self._crossed_profile
        default = F.array_repeat(F.lit(None).cast("string"), len(profile_columns))
        if not profile_columns:
            return rows.withColumn("_profile", default)
        profile = F.array(
            *(F.col(name).cast("string") for name in profile_columns)
        ).alias("_profile")
        return LookupTable(
            self.tables["user_id"].select("user_id", profile),
            "user_id",
            {"_profile": default},
        ).attach(rows)

    def _with_crosses(self, profiled: DataFrame) -> DataFrame:
        """Add the feature cross statistics, computed once per distinct (profile, item) combination.

        The number of combinations barely grows with the user count, and the pairs are never exploded by token.
        """
        items = self.tables.get("item_id")
        names = list(self.encoding.crossed)
        profile_columns = (
            F.col("_profile")[i].alias(name)
            for i, name in enumerate(self._crossed_profile)
        )
        profile_items = (
            profiled.select(*_PROFILE_ITEM_KEYS)
            .distinct()
            .select("*", *profile_columns)
        )
        profile_items = (
            profile_items
            if items is None
            else profile_items.join(items, "item_id", "left")
        )
        return profiled.join(
            self._encoded(profile_items, _PROFILE_ITEM_KEYS, names),
            _PROFILE_ITEM_KEYS,
            "left",
        )

    def _encoded(
        self, rows: DataFrame, keys: Sequence[str], names: Sequence[str]
    ) -> DataFrame:
        """Compute and materialize the statistics of the features in ``names``, grouped by ``keys``."""
        value_totals = rows.select(*keys, self.encoding.values(names)).join(
            self.totals, _FEATURE_VALUE_KEYS, "left"
        )
        return materialize(
            value_totals.fillna(0, ["positives", "total"])
            .groupBy(*keys)
            .agg(*self.encoding.means(names))
        )

    def transform(
        self,
        rows: DataFrame,
        unpack: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ) -> DataFrame:
        """Add target statistics to unlabelled pairs. Values not seen in training default to the prior.

        ``rows`` holds either pairs or per-user rows that ``unpack`` expands into pairs, preserving other columns.
        All user-level data is joined before unpacking, in one shuffle. With crosses, ``rows`` is read twice.
        """
        users, items = map(self._lookups.get, _PAIR_KEYS)
        encoded = users.attach(rows) if users else rows
        encoded = (
            self._with_crosses(unpack(self._with_profiles(encoded)))
            if self.encoding.crosses
            else unpack(encoded)
        )
        encoded = items.attach(encoded) if items else encoded
        return encoded.select(*unpack(rows).columns, *self.encoding.outputs)
