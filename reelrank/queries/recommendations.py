"""Queries that fit models and generate recommendations for the target users."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelrank.functions.watches import abandoned_or_finished, within_days
from reelrank.models import (
    BoostedRanker,
    Factors,
    ItemNeighbours,
    Popular,
    RankingFactors,
    Recommender,
)
from reelrank.models.hybrid import ranker_tables
from reelrank.operators.blending import rank_product_blend, pivot_scores_by_model
from reelrank.operators.catalogue_ranks import catalogue_ranks
from reelrank.operators.classification import evaluate_classifier
from reelrank.operators.joins import distinct_pairs, label_watched
from reelrank.operators.ranking import (
    STABLE_DECIMALS,
    order_by_score_desc,
    union_with_label,
    rank_candidates,
    to_ranked,
)
from reelrank.operators.scoring import prune_items_by_recall, score_top_items
from reelrank.queries import presets
from reelrank.queries.presets import CANDIDATE_DEPTH, LIST_LENGTH
from reelrank.session import run_concurrently
from reelrank.sources.scratch import materialize
from reelrank.sources.tables import Dataset, read_table, read_tables


def _recommend_for_targets(
    spark: SparkSession, folder: str, recommender: Recommender
) -> DataFrame:
    model = recommender.fit(Dataset.load(spark, folder))
    return model.recommend(
        read_table(spark, folder, "target_users").select("user_id"), LIST_LENGTH
    )


def _recommend_for_warm_targets(
    spark: SparkSession, folder: str, recommender: Recommender, n: int
) -> DataFrame:
    dataset = Dataset.load(spark, folder)
    target_users = read_table(spark, folder, "target_users")
    warm_users = target_users.select("user_id").join(
        dataset.interactions.select("user_id").distinct(), "user_id", "semi"
    )
    return recommender.fit(dataset).recommend(materialize(warm_users), n)


def popular_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten most watched items of the last two weeks with their titles, counting only long watches."""
    dataset = Dataset.load(spark, folder)
    top_items = Popular(days=14, min_pct=20, min_dur=7000).fit(dataset).top(LIST_LENGTH)
    return top_items.join(dataset.items, "item_id", "left").select(
        "rank", "item_id", F.lower("title").alias("title"), "score"
    )


def popular_recs(spark: SparkSession, folder: str) -> DataFrame:
    """Recommend the most popular recent items to each target user, with counts and including watched items."""
    return _recommend_for_targets(spark, folder, presets.POPULAR)


def popular_unseen_recs(spark: SparkSession, folder: str) -> DataFrame:
    """Recommend the most popular recent items to each target user, excluding watched items."""
    return _recommend_for_targets(spark, folder, presets.UNSEEN_POPULAR)


def segment_top_items(spark: SparkSession, folder: str) -> DataFrame:
    """Return the segment model's 100 most popular recent items for each age and sex segment."""
    model = replace(presets.SUBSTANTIAL_BY_SEGMENT, missing=None).fit(
        Dataset.load(spark, folder)
    )
    age = F.col("segment")[0].alias("age")
    sex = F.col("segment")[1].alias("sex")
    return model.top(CANDIDATE_DEPTH).select(age, sex, "rank", "item_id", "score")


def segment_recs(spark: SparkSession, folder: str) -> DataFrame:
    """Recommend the top items in each target user's segment, with counts, falling back to global popularity."""
    return _recommend_for_targets(spark, folder, presets.SUBSTANTIAL_BY_SEGMENT)


def segment_unseen_recs(spark: SparkSession, folder: str) -> DataFrame:
    """Recommend the top unwatched items in each target user's segment, falling back to global popularity if too few."""
    return _recommend_for_targets(spark, folder, presets.UNSEEN_BY_SEGMENT)


def socdem_recs(spark: SparkSession, folder: str) -> DataFrame:
    """Recommend the last week's most popular items in each target user's age, income and sex segment."""
    return _recommend_for_targets(spark, folder, presets.WEEKLY_BY_GROUP)


def item_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Return each item's ten nearest neighbours by TF-IDF weighted co-occurrence in the last 60 days."""
    return ItemNeighbours().fit(Dataset.load(spark, folder)).neighbours


def approx_item_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate ``item_neighbours`` at lower cost for heavy users, underestimating similarities by at most 0.04."""
    neighbours = (
        ItemNeighbours(tolerance=0.04).fit(Dataset.load(spark, folder)).neighbours
    )
    return neighbours.withColumn("similarity", F.round("similarity", STABLE_DECIMALS))


def neighbour_recs(spark: SparkSession, folder: str) -> DataFrame:
    """Recommend the items most similar to those each target user watched in the last 60 days."""
    return _recommend_for_targets(spark, folder, ItemNeighbours())


def stored_factor_recs(spark: SparkSession, folder: str) -> DataFrame:
    """Return the stored factor model's top ten items per target user, excluding finished and abandoned items."""
    user_factors, item_factors = read_tables(
        spark, folder, "user_factors", "item_factors"
    )
    target_users, interactions = read_tables(
        spark, folder, "target_users", "interactions"
    )
    target_factors = user_factors.join(target_users, "user_id", "semi")
    excluded_pairs = interactions.filter(abandoned_or_finished(5, 95))
    top_items = score_top_items(
        target_factors,
        item_factors,
        LIST_LENGTH,
        excluded_pairs,
        decimals=STABLE_DECIMALS,
        most_users=target_users.count(),
    )
    return to_ranked(top_items)


def approx_factor_recs(spark: SparkSession, folder: str) -> DataFrame:
    """Return the approximate top ten items for every user in the stored factor model, using a pruned catalogue."""
    user_factors, item_factors = read_tables(
        spark, folder, "user_factors", "item_factors"
    )
    return to_ranked(
        score_top_items(
            user_factors,
            prune_items_by_recall(user_factors, item_factors, LIST_LENGTH, recall=0.97),
            LIST_LENGTH,
        )
    )


def stored_factor_ranks(spark: SparkSession, folder: str) -> DataFrame:
    """Count the unwatched items that the stored factor model ranks above each pair first watched in the last week."""
    interactions, user_factors, item_factors = read_tables(
        spark, folder, "interactions", "user_factors", "item_factors"
    )
    first_watches = materialize(
        interactions.groupBy("user_id", "item_id").agg(
            F.min("last_watch_dt").alias("last_watch_dt")
        )
    )
    recent_pairs = first_watches.filter(
        within_days(7, interactions.agg(F.max("last_watch_dt")).first()[0])
    )
    return catalogue_ranks(recent_pairs, user_factors, item_factors, first_watches)


def factor_unseen_recs(spark: SparkSession, folder: str) -> DataFrame:
    """Recommend ten new items to each warm target user, using a factor model trained on partial watches."""
    recommender = Factors(factors=10, pct_low=10, pct_high=90, exclude="learned")
    return _recommend_for_warm_targets(spark, folder, recommender, LIST_LENGTH)


def weighted_factor_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Generate 100 scored candidates per warm target user, using a factor model weighted by watch percentage."""
    recommender = Factors(factors=20, pct_low=10, pct_high=90, weighted=True)
    return _recommend_for_warm_targets(spark, folder, recommender, CANDIDATE_DEPTH)


def featured_factor_recs(spark: SparkSession, folder: str) -> DataFrame:
    """Recommend ten unwatched items to each warm target user, using a factor model with age, sex and genre features."""
    recommender = Factors(
        factors=10,
        user_features=("age", "sex"),
        item_features=("genres",),
        exclude="learned",
    )
    return _recommend_for_warm_targets(spark, folder, recommender, LIST_LENGTH)


def serve_from_features(spark: SparkSession, folder: str) -> DataFrame:
    """Recommend ten items to every target user, including cold-start users, with a breakdown of each score.

    Users and items are represented by the sums of their ID and side-feature (age, sex, genre) embeddings.
    """
    side_features = {"user_features": ("age", "sex"), "item_features": ("genres",)}
    recommender = RankingFactors(
        factors=10, weighted=True, exclude="closed", **side_features
    )
    return recommender.fit(Dataset.load(spark, folder)).explain(
        read_table(spark, folder, "target_users"), LIST_LENGTH
    )


def rank_blend(spark: SparkSession, folder: str) -> DataFrame:
    """Blend the external models' lists into one list per user by rank product."""
    ranked = rank_candidates(read_table(spark, folder, "candidates"), CANDIDATE_DEPTH)
    return rank_product_blend(ranked, CANDIDATE_DEPTH, LIST_LENGTH)


def rank_blend_unseen(spark: SparkSession, folder: str) -> DataFrame:
    """Blend lists as in ``rank_blend``, excluding items the user has watched."""
    candidates, interactions = read_tables(spark, folder, "candidates", "interactions")
    return rank_product_blend(
        rank_candidates(candidates, CANDIDATE_DEPTH),
        CANDIDATE_DEPTH,
        LIST_LENGTH,
        interactions,
    )


def _load_labelled_candidates(
    spark: SparkSession, folder: str, interactions: DataFrame
) -> DataFrame:
    scores = pivot_scores_by_model(
        read_table(spark, folder, "candidates"), presets.CANDIDATE_MODELS
    ).fillna(0.0)
    return materialize(label_watched(scores, interactions))


def _is_holdout_user() -> Column:
    return F.pmod(F.xxhash64("user_id"), F.lit(5)) == 0


def _rerank_candidates(
    spark: SparkSession, folder: str, ranker: BoostedRanker, train_filter: Column
) -> DataFrame:
    """Fit the ranker on the candidates matching ``train_filter``, and return all candidates with labels and ranks."""
    dataset = Dataset.load(spark, folder)
    examples = _load_labelled_candidates(spark, folder, dataset.interactions)
    scored = ranker.fit(examples.filter(train_filter), *ranker_tables(dataset)).score(
        examples, "y"
    )
    rank = F.row_number().over(
        Window.partitionBy("user_id").orderBy(*order_by_score_desc("probability"))
    )
    return scored.select("user_id", "item_id", "y", "probability", rank.alias("rank"))


def boosted_rerank(spark: SparkSession, folder: str) -> DataFrame:
    """Re-rank all external candidates per user with boosted trees on score, categorical and text features."""
    ranker = BoostedRanker(
        ("score_0", "score_1"),
        presets.RANKER_CATEGORIES,
        ("countries", "genres"),
        trees=20,
    )
    return _rerank_candidates(spark, folder, ranker, F.lit(True))


def target_encoded_rerank(spark: SparkSession, folder: str) -> DataFrame:
    """Re-rank with target-encoded categorical, director and text features; 20% of the users are ``held_out``."""
    ranked = _rerank_candidates(
        spark, folder, presets.TARGET_ENCODED_RANKER, ~_is_holdout_user()
    )
    return ranked.withColumn("held_out", _is_holdout_user())


def symmetric_rerank(spark: SparkSession, folder: str) -> DataFrame:
    """Re-rank as in ``target_encoded_rerank``, using symmetric trees of depth 6."""
    ranker = replace(
        presets.TARGET_ENCODED_RANKER, symmetric=True, depth=6, penalty=3.0
    )
    return _rerank_candidates(spark, folder, ranker, ~_is_holdout_user()).withColumn(
        "held_out", _is_holdout_user()
    )


def crossed_rerank(spark: SparkSession, folder: str) -> DataFrame:
    """Re-rank as in ``target_encoded_rerank``, adding feature crosses of age and sex with genres and content type."""
    base_ranker = presets.TARGET_ENCODED_RANKER
    ranker = replace(
        base_ranker,
        targets=replace(base_ranker.targets, crosses=presets.CROSSED_TARGETS.crosses),
    )
    return _rerank_candidates(spark, folder, ranker, ~_is_holdout_user()).withColumn(
        "held_out", _is_holdout_user()
    )


def boosting_learning_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Return the re-ranker's loss on held-out users after each of up to 60 trees, with early stopping (patience 3)."""
    dataset = Dataset.load(spark, folder)
    features = (("score_0", "score_1"), presets.RANKER_CATEGORIES, ("genres",))
    ranker = BoostedRanker(*features, trees=60, learning_rate=0.5, patience=3)
    return ranker.fit(
        _load_labelled_candidates(spark, folder, dataset.interactions),
        *ranker_tables(dataset),
    ).learning_curve()


def compare_boosters(spark: SparkSession, folder: str) -> DataFrame:
    """Compare two boosters by AUC and log loss on the training and holdout sets.

    One uses asymmetric trees on one-hot features; the other uses symmetric trees on target statistics.
    """
    dataset = Dataset.load(spark, folder)
    base_ranker = presets.TARGET_ENCODED_RANKER
    examples = _load_labelled_candidates(spark, folder, dataset.interactions)
    rankers = {
        "one_hot": BoostedRanker(
            base_ranker.numeric,
            base_ranker.targets.categorical,
            base_ranker.targets.text,
        ),
        "symmetric": replace(base_ranker, symmetric=True),
    }

    def fit_and_score(ranker: BoostedRanker) -> DataFrame:
        return ranker.fit(
            examples.filter(~_is_holdout_user()), *ranker_tables(dataset)
        ).score(examples, "y")

    predictions = union_with_label(
        "booster",
        dict(
            zip(
                rankers,
                run_concurrently(spark, fit_and_score, rankers.values()),
                strict=True,
            )
        ),
    )
    return evaluate_classifier(
        materialize(predictions).withColumn("held_out", _is_holdout_user()),
        ["booster", "held_out"],
    )


def fit_boosted_trees(spark: SparkSession, folder: str) -> DataFrame:
    """Fit 20 trees to predict watches from release year, age, sex, content type and actors, and return their nodes."""
    candidates, interactions, users, items = read_tables(
        spark, folder, "candidates", "interactions", "users", "items"
    )
    nodes = presets.ONE_HOT_RANKER.fit(
        label_watched(distinct_pairs(candidates), interactions), users, items
    ).nodes()
    return nodes.withColumn(
        "weight", F.round("weight").cast("bigint")
    ).withColumnRenamed("weight", "n_cases")
