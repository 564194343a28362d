"""Submission job: generate recommendations for each user in a template, validate them and write them as CSV."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.plans.serving import ServingPolicy
from reelrank.sources.schemas import RawKeyColumns
from reelrank.sources.scratch import materialize
from reelrank.sources.submissions import write_submission
from reelrank.sources.tables import Dataset, read_raw_file


def validate_submission(recs: DataFrame, template: DataFrame) -> None:
    """Raise ``ValueError`` if the row count differs from the template's or any recommendation list is null."""
    template_count = template.agg(F.count("*")).scalar()
    n_rows, n_non_null, n_expected = (
        recs.agg(F.count("*"), F.count("item_ids")).select("*", template_count).first()
    )
    if n_rows != n_expected:
        raise ValueError(f"{n_rows} lists for {n_expected} users")
    if n_non_null != n_rows:
        raise ValueError(f"{n_rows - n_non_null} lists are null")


def submit(
    spark: SparkSession,
    data_folder: str,
    template_path: str,
    policy: ServingPolicy,
    output_path: str,
    keys: RawKeyColumns = RawKeyColumns(),
) -> DataFrame:
    """Fit the policy on the full dataset, write recommendations for the template's users, and return them with tiers.

    Nothing is written unless the recommendations pass ``validate_submission``.
    """
    template = read_raw_file(spark, template_path, "target_users", keys)
    recs = materialize(
        policy.fit(Dataset.load(spark, data_folder, keys)).serve(template)
    )
    validate_submission(recs, template)
    write_submission(recs, output_path, keys)
    return recs
