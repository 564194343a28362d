"""Incrementally retrain a saved ranking-loss model and evaluate it against a stale baseline."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.functions.watches import within_days
from reelrank.models.summed import RankingFactors, SummedModel
from reelrank.operators.accuracy import with_average_precision
from reelrank.operators.joins import build_membership_flags
from reelrank.operators.ranking import union_with_label
from reelrank.sources.scratch import materialize, create_scratch_dir
from reelrank.sources.tables import Dataset, read_optional_table, overwrite_table

MODEL_TABLE = "ranking_vectors"
REFRESH_EPOCHS = 3


def refresh_model(
    recommender: RankingFactors,
    data: Dataset,
    folder: str,
    days: int,
    epochs: int = REFRESH_EPOCHS,
) -> SummedModel:
    """Train the model in ``folder`` for ``epochs`` more epochs on users active in the log's last ``days`` days.

    If no saved model exists, fit one on all interactions. The result is written as a new table version, so a failed
    run leaves the previous model intact.
    """
    interactions = data.interactions
    saved_vectors = read_optional_table(interactions.sparkSession, folder, MODEL_TABLE)
    if saved_vectors is None:
        model = recommender.fit(data)
    else:
        recent = interactions.filter(
            within_days(days, interactions.agg(F.max("last_watch_dt")).first()[0])
        )
        incremental_recommender = replace(
            recommender, loss=replace(recommender.loss, epochs=epochs)
        )
        model = incremental_recommender.refresh(
            recommender.restore(saved_vectors, data), data, recent
        )
    return recommender.restore(
        overwrite_table(model.vectors(), folder, MODEL_TABLE), data
    )


def evaluate_refresh(
    recommender: RankingFactors, data: Dataset, days: int, n: int
) -> DataFrame:
    """Compare MAP at ``n`` of a ``stale`` model and its ``refreshed`` version on the log's last ``days`` days.

    The stale model's training data also excludes the ``days`` days before the test window. Users ``active`` in that
    period are reported separately, and both models exclude the same pairs from their recommendations.
    """
    interactions = data.interactions
    folder = create_scratch_dir(data.interactions.sparkSession)
    last_day = interactions.agg(F.max("last_watch_dt")).first()[0]
    is_test = within_days(days, last_day)
    after_cutoff = within_days(2 * days, last_day)
    stale = refresh_model(
        recommender,
        data.with_interactions(interactions.filter(~after_cutoff)),
        folder,
        days,
    )
    refreshed = refresh_model(
        recommender, data.with_interactions(interactions.filter(~is_test)), folder, days
    )
    models = {"stale": replace(stale, barred=refreshed.barred), "refreshed": refreshed}

    flags = build_membership_flags(
        "user_id",
        asked=interactions.filter(is_test),
        active=interactions.filter(after_cutoff & ~is_test),
    )
    users = materialize(flags.filter("asked").drop("asked"))
    recs = union_with_label(
        "model",
        {name: model.lists(users, n).drop("scores") for name, model in models.items()},
    )
    scored = with_average_precision(recs, interactions.filter(is_test), ["model"]).join(
        users, "user_id"
    )
    return scored.groupBy("model", "active").agg(
        F.count("*").alias("n_users"), F.avg("ap").alias(f"map{n}")
    )
