"""Build model features from user profile and catalogue columns."""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.functions.text import list_entries, spaced_text, words
from reelrank.operators.boosting import token
from reelrank.operators.cleaning import MISSING_VALUE_DEFAULTS
from reelrank.operators.joins import apply_join_hint
from reelrank.operators.profiling import value_counts
from reelrank.sources.scratch import materialize

# Catalogue columns that hold comma-separated lists.
LIST_COLUMNS = ("genres", "countries", "studios", "directors", "actors", "keywords")

UNKNOWN = "unknown"
MAX_INDICATOR_COLUMNS = 50_000


def as_category(name: str) -> Column:
    """Cast a column to a string category, replacing nulls with ``UNKNOWN``."""
    return F.coalesce(F.col(name).cast("string"), F.lit(UNKNOWN))


def build_feature_lists(
    df: DataFrame,
    key: str,
    columns: Sequence[str],
    list_columns: Sequence[str] = LIST_COLUMNS,
) -> DataFrame:
    """Build each row's ``features`` array from the non-null values of ``columns`` in order, splitting list columns."""
    feature_arrays = [
        (
            list_entries(F.col(name))
            if name in list_columns
            else F.array_compact(F.array(F.col(name).cast("string")))
        )
        for name in columns
    ]
    return df.select(key, F.concat(*feature_arrays).alias("features"))


def build_feature_vocabulary(feature_lists: DataFrame) -> DataFrame:
    """Return the distinct features from ``build_feature_lists``, with the number of ids that have each."""
    features = feature_lists.select(
        F.explode(F.array_distinct("features")).alias("feature")
    )
    return features.groupBy("feature").agg(F.count("*").alias("n_ids"))


def prepare_ranker_inputs(
    pairs: DataFrame,
    users: DataFrame,
    items: DataFrame,
    categorical_columns: Sequence[str],
    text_columns: Sequence[str],
) -> DataFrame:
    """Enrich ``pairs`` with null-filled categories, and each list column as space-separated text in ``<name>_text``."""
    enriched_df = pairs.join(users, "user_id", "left").join(items, "item_id", "left")
    return enriched_df.select(
        *pairs.columns,
        *(as_category(name).alias(name) for name in categorical_columns),
        *(spaced_text(F.col(name)).alias(f"{name}_text") for name in text_columns),
    )


def expand_factor_columns(df: DataFrame, n_factors: int, prefix: str) -> DataFrame:
    """Replace the ``factors`` array with one column per factor, starting at ``<prefix>_0``."""
    return df.select(
        "*", *(F.col("factors")[j].alias(f"{prefix}_{j}") for j in range(n_factors))
    ).drop("factors")


@dataclass(frozen=True)
class OneHotEncoding:
    """A fitted one-hot encoding with the sorted ``values`` of each column. Null and unseen values encode as all zeros.

    There is one value per indicator, so the vocabulary is no larger than a single encoded row.
    """

    prefixes: Mapping[str, str]
    values: Mapping[str, list[str]]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        prefixes: Mapping[str, str],
        max_indicators: int = MAX_INDICATOR_COLUMNS,
    ) -> OneHotEncoding:
        """Fit one indicator per distinct value of the columns in ``prefixes``, named prefix + value.

        Above ``max_indicators`` values, raises ``ValueError`` without collecting them all; ``FeatureEncoder`` has no limit.
        """
        distinct_values = (
            value_counts(df, list(prefixes))
            .select("column_name", "value")
            .take(max_indicators + 1)
        )
        if len(distinct_values) > max_indicators:
            raise ValueError(
                f"{list(prefixes)} have over {max_indicators} values; encode them with FeatureEncoder"
            )
        values = {column: [] for column in prefixes}
        for column, value in sorted(distinct_values):
            values[column].append(value)
        return cls(prefixes, values)

    def _column_names(self, existing_columns: Sequence[str]) -> list[str]:
        """Return unique indicator names, since Spark is case-insensitive and two columns may share a value."""
        names = []
        used = {"", *(name.lower() for name in existing_columns)}
        for name in (
            prefix + value
            for column, prefix in self.prefixes.items()
            for value in self.values[column]
        ):
            while name.lower() in used:
                name += "_"
            used.add(name.lower())
            names.append(name)
        return names

    def transform(self, df: DataFrame) -> DataFrame:
        """Add the one-hot array ``flags``, the original names of the ``active`` indicators, and a column per indicator."""
        flags, active = [], []
        for column, prefix in self.prefixes.items():
            value = F.col(column).cast("string")
            count = len(self.values[column])
            vocabulary = F.from_json(
                F.lit(json.dumps(self.values[column])), "array<string>"
            )
            position = F.array_position(vocabulary, value).cast("int")
            one_hot = F.concat(
                F.array_repeat(F.lit(0), position - 1),
                F.lit([1]),
                F.array_repeat(F.lit(0), count - position),
            )
            flags.append(
                F.when(position > 0, one_hot).otherwise(F.array_repeat(F.lit(0), count))
            )
            active.append(F.when(position > 0, F.concat(F.lit(prefix), value)))
        encoded_df = df.withColumns(
            {"flags": F.concat(*flags), "active": F.array_compact(F.array(*active))}
        )
        names = enumerate(self._column_names(encoded_df.columns))
        return encoded_df.selectExpr(
            "*",
            *(
                f"flags[{index}] AS `{name.replace('`', '``')}`"
                for index, name in names
            ),
        )


@dataclass(frozen=True)
class LookupTable:
    """A table with one row per ``key``, and per-column default values (``blanks``) for unmatched keys."""

    table: DataFrame
    key: str
    blanks: Mapping[str, Column]

    def attach(self, df: DataFrame) -> DataFrame:
        """Left join ``df`` to the lookup table and fill nulls with the defaults."""
        filled = {
            name: F.coalesce(name, default) for name, default in self.blanks.items()
        }
        return df.join(apply_join_hint(self.table), self.key, "left").withColumns(
            filled
        )

    def derive(self, columns: Mapping[str, Column]) -> LookupTable:
        """Return a materialized lookup with only the key and ``columns``, computed from this lookup's columns."""
        aliased = [column.alias(name) for name, column in columns.items()]
        default_row = (
            self.table.sparkSession.range(0, 1, 1, 1)
            .withColumns(dict(self.blanks))
            .select(*aliased)
            .first()
        )
        defaults = {name: F.lit(default_row[name]) for name in columns}
        return LookupTable(
            materialize(self.table.select(self.key, *aliased)), self.key, defaults
        )


@dataclass(frozen=True)
class FeatureColumns:
    """Model input columns by type: ``numeric`` columns are scalars or vectors, and the others are tokenized.

    A ``categorical`` column yields one label, a ``text`` column a set of lowercase words, and a ``lists`` column its set
    of ``', '``-separated entries, unmodified. With ``fill_gaps``, missing values are imputed with the cleaning defaults.
    Otherwise, missing numeric values stay null and other missing values produce no tokens.
    """

    numeric: Sequence[str] = ()
    categorical: Sequence[str] = ()
    text: Sequence[str] = ()
    lists: Sequence[str] = ()
    fill_gaps: bool = True

    @property
    def labelled(self) -> list[str]:
        """The columns that are tokenized."""
        return [*self.categorical, *self.text, *self.lists]

    def within(self, df: DataFrame) -> FeatureColumns:
        """Return a copy restricted to the columns present in ``df``."""
        groups = self.numeric, self.categorical, self.text, self.lists
        return FeatureColumns(
            *([name for name in names if name in df.columns] for names in groups),
            self.fill_gaps,
        )

    def labels(self, name: str, value: Column) -> Column:
        """Convert ``value`` to an array of labels, words or list entries, based on the type of column ``name``."""
        text = value.cast("string")
        if self.fill_gaps:
            text = F.coalesce(
                text,
                F.lit(
                    str(
                        MISSING_VALUE_DEFAULTS.get(
                            name, "" if name in self.text else UNKNOWN
                        )
                    )
                ),
            )
        labels = (
            words(text)
            if name in self.text
            else F.split(text, ", ") if name in self.lists else F.array(text)
        )
        return F.when(text.isNotNull(), labels).otherwise(
            F.array().cast("array<string>")
        )


@dataclass(frozen=True)
class FeatureEncoder(LookupTable):
    """Encodes each profile or catalogue row as a numeric array, aligned with ``number_names``, and a token array.

    A token is a hash of a column name and a label, so no label is dropped, and training and scoring stay consistent
    without a vocabulary lookup. Its lowest bit is the encoder's ``side``, which prevents collisions between user and
    item tokens. ``vocabulary`` maps each ``token`` to a ``feature`` name such as ``sex=m``. An id missing from the table
    is encoded as a row of nulls.
    """

    number_names: Sequence[str]
    vocabulary: DataFrame
    has_vectors: bool
    side: int

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        key: str,
        columns: FeatureColumns,
        side: int = 0,
        store: Callable[[DataFrame], DataFrame] = materialize,
    ) -> FeatureEncoder:
        """Fit an encoder for ``columns``. Expensive encodings (text, lists, vectors) are materialized with ``store``."""
        vector_columns = [
            name
            for name in columns.numeric
            if dict(df.dtypes)[name].startswith("array")
        ]
        feature_names = {name: [name] for name in columns.numeric}
        for name in vector_columns:
            feature_names[name] = [
                f"{name}[{index}]"
                for index in range(df.agg(F.max(F.array_size(name))).first()[0] or 0)
            ]

        def hash_label(name: str, label: Column) -> Column:
            return token(F.lit(name), label).bitwiseAND(-2) + side

        def encode(get_column: Callable[[str], Column]) -> dict[str, Column]:
            def encode_numeric(name: str) -> Column:
                values = (
                    get_column(name)
                    if name in vector_columns
                    else F.array(get_column(name))
                ).cast("array<float>")
                default = F.lit(
                    MISSING_VALUE_DEFAULTS.get(name, 0) if columns.fill_gaps else None
                ).cast("float")
                return F.when(
                    F.get(values, 0).isNull(),
                    F.array_repeat(default, len(feature_names[name])),
                ).otherwise(values)

            def encode_tokens(name: str) -> Column:
                return F.transform(
                    columns.labels(name, get_column(name)),
                    lambda label: hash_label(name, label),
                )

            return {
                f"{key}_numbers": F.concat(
                    F.array().cast("array<float>"),
                    *map(encode_numeric, columns.numeric),
                ),
                f"{key}_tokens": F.concat(
                    F.array().cast("array<bigint>"),
                    *map(encode_tokens, columns.labelled),
                ),
            }

        def build_vocab_entries(name: str) -> Column:
            def build_entry(label: Column) -> Column:
                feature = F.concat(F.lit(f"{name}="), label)
                return F.struct(
                    hash_label(name, label).alias("token"), feature.alias("feature")
                )

            return F.transform(columns.labels(name, F.col(name)), build_entry)

        entries = F.concat(
            F.array().cast("array<struct<token bigint, feature string>>"),
            *map(build_vocab_entries, columns.labelled),
        )
        encoded_df = df.select(
            key, *(value.alias(name) for name, value in encode(F.col).items())
        )
        return cls(
            table=(
                store(encoded_df)
                if columns.text or columns.lists or vector_columns
                else encoded_df
            ),
            key=key,
            blanks=encode(lambda _: F.lit(None)),
            number_names=sum(feature_names.values(), []),
            vocabulary=df.select(F.inline(entries)).distinct(),
            has_vectors=bool(vector_columns),
            side=side,
        )

    @property
    def numbers(self) -> str:
        """The name of the numeric array column."""
        return f"{self.key}_numbers"

    @property
    def tokens(self) -> str:
        """The name of the token array column."""
        return f"{self.key}_tokens"
