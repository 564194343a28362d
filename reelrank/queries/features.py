"""Model training tables: histories, matrices, encoded features and labelled candidates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.models import (
    ConfidenceFactors,
    DocumentEmbedding,
    Factors,
    ParagraphVectors,
    TargetEncoding,
)
from reelrank.models.documents import filter_document_actions
from reelrank.operators import features
from reelrank.operators.blending import with_score_features, pivot_scores_by_model
from reelrank.operators.cleaning import (
    MISSING_VALUE_DEFAULTS,
    SEX_TRANSLITERATION,
    USER_FILL_VALUES,
    clean_items,
    clean_users,
)
from reelrank.operators.indexing import build_sparse_matrix
from reelrank.operators.joins import (
    distinct_pairs,
    label_watched,
    count_pairs,
    salted_join,
)
from reelrank.operators.ranking import (
    order_by_score_desc,
    union_with_label,
    rank_candidates,
    top_n,
    union_all,
)
from reelrank.operators.sampling import sample_pairs_exactly, sample_unwatched
from reelrank.operators.scoring import lookup_user_factors, score_pairs
from reelrank.operators.sequences import collect_ordered_sequences
from reelrank.plans.embeddings import store_embeddings
from reelrank.queries.presets import (
    CANDIDATE_DEPTH,
    CROSSED_TARGETS,
    CANDIDATE_MODELS,
    RANKER_CATEGORIES,
)
from reelrank.sources.scratch import materialize, create_scratch_dir
from reelrank.sources.tables import Dataset, read_table, read_tables, overwrite_table


def user_histories(spark: SparkSession, folder: str) -> DataFrame:
    """Return each user's watched items in chronological order, including duplicates."""
    interactions = read_table(spark, folder, "interactions")
    return collect_ordered_sequences(
        interactions, "user_id", "last_watch_dt", "item_id", "item_ids"
    )


def user_top_items(spark: SparkSession, folder: str) -> DataFrame:
    """Return each user's two most frequently watched items."""
    counts = count_pairs(read_table(spark, folder, "interactions"))
    return top_n(counts, ["user_id"], order_by_score_desc("n_rows"), 2).select(
        "user_id", "rank", "item_id", "n_rows"
    )


def action_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Collect each signed-in user's actions into one time-ordered document."""
    actions = filter_document_actions(read_table(spark, folder, "action_log"))
    documents = collect_ordered_sequences(
        actions, "user_id", "event_timestamp", "action", "doc"
    )
    return documents.select("user_id", F.size("doc").alias("doc_len"), "doc")


def action_doc_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Learn a 50-dimensional embedding of each user's action document."""
    actions = read_table(spark, folder, "action_log")
    vectors = DocumentEmbedding(size=50).fit(actions).transform(actions)
    return vectors.withColumns(
        {name: F.col(name).cast("int") for name in ("doc_len", "n_known")}
    )


def infer_action_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Infer paragraph vectors for each user's actions in the last 28 days (``new``) and earlier (``old``).

    The model is trained on the ``old`` actions only. ``sorted_vector`` embeds the same actions in alphabetical
    order, which shows how sensitive the embedding is to ordering.
    """
    actions = filter_document_actions(read_table(spark, folder, "action_log"))
    event_date = F.col("event_timestamp").cast("date")
    is_new = event_date > F.date_sub(
        F.lit(actions.agg(F.max(event_date)).first()[0]), 28
    )
    with_period = actions.withColumn("period", F.when(is_new, "new").otherwise("old"))
    model = ParagraphVectors(size=50, min_count=2, passes=50).fit(
        with_period.filter(~is_new)
    )

    # Timestamp ties are broken alphabetically, so a constant timestamp sorts the actions by name.
    with_constant_timestamp = with_period.withColumn(
        "event_timestamp", F.lit("1970-01-01").cast("timestamp_ntz")
    )
    orderings = union_with_label(
        "order", {"vector": with_period, "sorted_vector": with_constant_timestamp}
    )
    inferred = model.infer(orderings, ["user_id", "period", "order"])
    size_cols = (F.col(name).cast("int").alias(name) for name in ("doc_len", "n_known"))
    documents = inferred.groupBy("user_id", "period", *size_cols)
    return documents.pivot("order", ["vector", "sorted_vector"]).agg(F.first("vector"))


def interaction_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Build a sparse interaction matrix with contiguous user and item indices."""
    return build_sparse_matrix(read_table(spark, folder, "interactions"))


def onehot_users(spark: SparkSession, folder: str) -> DataFrame:
    """One-hot encode each user's age, income and sex as ``flags``, with the nonzero features' names in ``active``."""
    users = clean_users(read_table(spark, folder, "users"), SEX_TRANSLITERATION)
    encoder = features.OneHotEncoding.fit(
        users, {"age": "", "income": "", "sex": "sex_"}
    )
    return encoder.transform(users).select("user_id", "flags", "active")


def _load_side_features(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    users, items = read_tables(spark, folder, "users", "items")
    return {
        "user": features.build_feature_lists(
            users.fillna(USER_FILL_VALUES), "user_id", ["age", "sex"]
        ),
        "item": features.build_feature_lists(items, "item_id", ["genres"]),
    }


def feature_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """Build the age, sex and genre vocabulary for a factor model with side features."""
    side_features = _load_side_features(spark, folder)
    return union_with_label(
        "entity",
        {
            entity: features.build_feature_vocabulary(df)
            for entity, df in side_features.items()
        },
    )


def feature_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Return the side features of the users (age, sex) and items (genres) that appear in ``interactions``."""
    interactions = read_table(spark, folder, "interactions")

    def filter_by_interactions(df: DataFrame, join_key: str) -> DataFrame:
        return df.join(
            interactions.select(join_key).distinct(), join_key, "semi"
        ).withColumnRenamed(join_key, "id")

    side_features = _load_side_features(spark, folder)
    return union_with_label(
        "entity",
        {
            entity: filter_by_interactions(df, f"{entity}_id")
            for entity, df in side_features.items()
        },
    )


def ranker_input_table(spark: SparkSession, folder: str) -> DataFrame:
    """Join the external candidate pairs with the user and item features used by the re-ranker."""
    candidates, users, items = read_tables(
        spark, folder, "candidates", "users", "items"
    )
    users = clean_users(users, SEX_TRANSLITERATION)
    items = clean_items(items)
    return features.prepare_ranker_inputs(
        distinct_pairs(candidates), users, items, RANKER_CATEGORIES, ["genres"]
    )


def ranker_training_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Write the side-feature rankers' training set: every watch and ten negative samples per user, with features."""
    interactions, users, items = read_tables(
        spark, folder, "interactions", "users", "items"
    )
    pairs_by_label = {
        1: interactions,
        0: materialize(sample_unwatched(interactions, items)),
    }
    examples = union_all(
        df.select("user_id", "item_id", F.lit(label).alias("y"))
        for label, df in pairs_by_label.items()
    )
    user_features = clean_users(users).select("user_id", "age", "income", "sex")
    genres_text = F.replace("genres", F.lit(", "), F.lit(" ")).alias("genres_text")
    item_features = clean_items(items).select(
        "item_id", "content_type", "release_year_cat", genres_text
    )
    enriched = salted_join(examples, user_features, ["user_id"]).join(
        materialize(item_features), "item_id", "left"
    )
    fill_values = {
        name: USER_FILL_VALUES[name] for name in user_features.columns[1:]
    } | {"genres_text": MISSING_VALUE_DEFAULTS["genres"]}
    training_set = enriched.select(
        *examples.columns, *user_features.columns[1:], *item_features.columns[1:]
    ).fillna(fill_values)
    return overwrite_table(training_set, create_scratch_dir(spark), "examples")


def candidate_union(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct user-item pairs that are in any model's top 100 for the user."""
    return distinct_pairs(
        rank_candidates(read_table(spark, folder, "candidates"), CANDIDATE_DEPTH)
    )


def two_stage_features(spark: SparkSession, folder: str) -> DataFrame:
    """Build the re-ranker's training table: both external model scores, their weighted z-score, and the label."""
    candidates, interactions = read_tables(spark, folder, "candidates", "interactions")
    ranked = rank_candidates(
        candidates.filter(F.col("model_name").isin(*CANDIDATE_MODELS)), CANDIDATE_DEPTH
    )
    return label_watched(
        with_score_features(
            pivot_scores_by_model(ranked, CANDIDATE_MODELS), weights=(0.2, 0.8)
        ),
        interactions,
    )


def sample_candidate_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Randomly sample exactly half of the external candidate pairs and label them."""
    candidates, interactions = read_tables(spark, folder, "candidates", "interactions")
    return label_watched(
        sample_pairs_exactly(materialize(distinct_pairs(candidates)), 0.5), interactions
    )


def ordered_target_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Target-encode the labelled candidates' categorical features and genres, using only preceding pairs' labels."""
    candidates, interactions, users, items = read_tables(
        spark, folder, "candidates", "interactions", "users", "items"
    )
    examples = label_watched(distinct_pairs(candidates), interactions)
    encoder = TargetEncoding(
        categorical=("age", "sex", "content_type", "directors"), text=("genres",)
    )
    return encoder.fit_transform(examples, users, items, whole_rows=True)[1]


def crossed_target_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute ordered target statistics that include user-item feature crosses, such as age group by genre."""
    candidates, interactions, users, items = read_tables(
        spark, folder, "candidates", "interactions", "users", "items"
    )
    examples = label_watched(distinct_pairs(candidates), interactions)
    return CROSSED_TARGETS.fit_transform(examples, users, items, whole_rows=True)[1]


def screen_category_crosses(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each target statistic's univariate log loss and each feature cross's gain over its best component."""
    candidates, interactions, users, items = read_tables(
        spark, folder, "candidates", "interactions", "users", "items"
    )
    return CROSSED_TARGETS.screen(
        label_watched(distinct_pairs(candidates), interactions), users, items
    )


def pair_factor_features(spark: SparkSession, folder: str) -> DataFrame:
    """Join the external candidate pairs with their stored user and item vectors, and score each pair."""
    candidates, user_factors, item_factors = read_tables(
        spark, folder, "candidates", "user_factors", "item_factors"
    )
    return score_pairs(distinct_pairs(candidates), user_factors, item_factors)


def user_factor_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Look up each target user's stored bias and vector, and flag whether the user is in the model."""
    return lookup_user_factors(
        *read_tables(spark, folder, "target_users", "user_factors")
    )


def export_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Write a watch-weighted model's 50 factors to user and item feature tables, and return them as vectors."""
    model = Factors(factors=50, weighted=True)
    user_embeddings, item_embeddings = store_embeddings(
        spark, folder, model, create_scratch_dir(spark)
    )

    def assemble_vectors(df: DataFrame) -> DataFrame:
        id_col, bias_col, *factor_cols = df.columns
        return df.select(
            F.col(id_col).alias("id"), bias_col, F.array(*factor_cols).alias("factors")
        )

    return union_with_label(
        "entity",
        {
            "user": assemble_vectors(user_embeddings),
            "item": assemble_vectors(item_embeddings),
        },
    )


def confidence_weighted_factors(spark: SparkSession, folder: str) -> DataFrame:
    """Return 20 factors per user and item and the final loss, using partial watches' percentages as confidence."""
    model = ConfidenceFactors(factors=20, pct_low=10, pct_high=90, penalty=0.1).fit(
        Dataset.load(spark, folder)
    )
    factor_tables = {"user": model.user_factors, "item": model.item_factors}
    vectors = union_with_label(
        "entity",
        {
            entity: df.drop("bias").toDF("id", "factors")
            for entity, df in factor_tables.items()
        },
    )
    return vectors.withColumn("loss", F.lit(model.losses[-1]))
