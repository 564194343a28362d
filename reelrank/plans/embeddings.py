"""Export a factor model's embeddings as feature tables for downstream models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelrank.models.factors import FactorRecommender
from reelrank.operators.features import expand_factor_columns
from reelrank.sources.tables import Dataset, overwrite_table


def store_embeddings(
    spark: SparkSession,
    data_folder: str,
    recommender: FactorRecommender,
    output_folder: str,
) -> tuple[DataFrame, DataFrame]:
    """Fit the model, then write and return ``user_embeddings`` (``ue_0``...) and ``item_embeddings`` (``ie_0``...)."""
    model = recommender.fit(Dataset.load(spark, data_folder))
    return (
        overwrite_table(
            expand_factor_columns(model.user_factors, model.width, "ue"),
            output_folder,
            "user_embeddings",
        ),
        overwrite_table(
            expand_factor_columns(model.item_factors, model.width, "ie"),
            output_folder,
            "item_embeddings",
        ),
    )
