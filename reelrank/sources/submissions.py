"""The submission format: CSV with a ``user_id`` column and an ``item_id`` column of lists like ``[1, 2, 3]``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.functions.formats import format_id_list, parse_id_list
from reelrank.sources.csv_files import write_csv
from reelrank.sources.schemas import RawKeyColumns


def write_submission(
    recs_df: DataFrame, path: str, keys: RawKeyColumns = RawKeyColumns()
) -> None:
    """Write recommendations (``user_id``, ``item_ids``) to a new folder. Never overwrites an existing submission."""
    write_csv(
        recs_df.select("user_id", format_id_list(F.col("item_ids"))).toDF(
            keys.user, keys.item
        ),
        path,
    )


def explode_submission(submission_df: DataFrame) -> DataFrame:
    """Explode a submission's item lists into ranked rows. Malformed lists produce no rows."""
    exploded_items = F.posexplode(parse_id_list(F.col("item_id"))).alias(
        "index", "item_id"
    )
    return submission_df.select("user_id", exploded_items).select(
        "user_id", (F.col("index") + 1).alias("rank"), "item_id"
    )
