"""Toxicity filtering with a convolutional classifier and per-language score thresholds."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.llm.buffers import slice_batches
from reelrank.llm.convnet import ConvNet
from reelrank.llm.corpus import document_key, with_bloom_filter_flag
from reelrank.llm.labelled import TrainingSampler, clean_labels
from reelrank.operators.joins import salted_join
from reelrank.sources.literal import create_local_table
from reelrank.sources.scratch import materialize

DEFAULT_THRESHOLD = 0.5
THRESHOLD_STEPS = 20
MIN_CALIBRATION_ROWS = 20


def _fit_scorer(
    docs: DataFrame, labels: DataFrame, network: ConvNet, sample: TrainingSampler
) -> tuple[Column, DataFrame]:
    """Fit the network and return a score column that depends only on ``text``, and the training ``text_hash`` values."""
    examples = sample.draw(docs, labels)
    # The broadcast size is fixed by the network architecture: 16 MB by default.
    broadcast_weights = docs.sparkSession.sparkContext.broadcast(network.fit(examples))

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        batches = slice_batches([pa.record_batch({"text": texts})])
        return pa.array(
            np.concatenate(
                [
                    [],
                    *(
                        network.score(broadcast_weights.value, batch["text"])
                        for batch in batches
                    ),
                ]
            )
        )

    training_hashes = create_local_table(
        docs.sparkSession, zip(examples["text_hash"].to_pylist()), "text_hash bigint"
    )
    return score("text"), training_hashes


def _scores(docs: DataFrame, score: Column) -> DataFrame:
    return docs.select(document_key().alias("key"), "lang", score.alias("score"))


def _exclude_training_texts(scores: DataFrame, training_hashes: DataFrame) -> DataFrame:
    """Drop the training texts, on which the network is overconfident. The sample size bounds the broadcast."""
    return scores.join(
        F.broadcast(training_hashes),
        F.col("key.text_hash") == F.col("text_hash"),
        "left_anti",
    )


def language_thresholds(
    scores: DataFrame, labels: DataFrame, min_rows: int = MIN_CALIBRATION_ROWS
) -> DataFrame:
    """Return the ``threshold`` with the fewest errors for each ``lang`` that has at least ``min_rows`` rows per class.

    Errors are counted from a histogram of all labelled rows in ``scores``. Ties go to the threshold closest to the
    default.
    """
    labelled = (
        scores.select("key.doc_id", "lang", "score")
        .distinct()
        .join(clean_labels(labels), "doc_id")
    )
    histogram = labelled.groupBy(
        "lang", "label", F.floor(F.col("score") * THRESHOLD_STEPS).alias("step")
    ).count()
    candidates = histogram.withColumn(
        "cut", F.explode(F.sequence(F.lit(1), F.lit(THRESHOLD_STEPS - 1)))
    )
    is_toxic = F.col("label") == 1
    threshold = F.col("cut") / THRESHOLD_STEPS
    metrics = candidates.groupBy("lang", "cut").agg(
        F.sum(
            F.when(
                is_toxic != (F.col("step") >= F.col("cut")), F.col("count")
            ).otherwise(0)
        ).alias("errors"),
        F.sum(F.when(is_toxic, F.col("count"))).alias("n_toxic"),
        F.sum(F.when(~is_toxic, F.col("count"))).alias("n_clean"),
    )
    sort_key = F.struct(
        "errors", F.abs(F.col("cut") - DEFAULT_THRESHOLD * THRESHOLD_STEPS), "cut"
    )
    eligible = metrics.filter(
        (F.col("n_toxic") >= min_rows) & (F.col("n_clean") >= min_rows)
    )
    return eligible.groupBy("lang").agg(
        F.min_by(threshold, sort_key).alias("threshold")
    )


def classify_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    network: ConvNet = ConvNet(),
    sample: TrainingSampler = TrainingSampler(),
) -> DataFrame:
    """Train on ``labels`` (``doc_id``, ``label``: 1 for toxic) and classify every row of ``docs``, which needs ``lang``.

    The network is fitted on a bounded ``sample`` of the labelled rows, and the held-out rows calibrate the thresholds.
    Returns ``doc_id``, ``lang``, ``score``, ``threshold``, ``rejected`` (``score >= threshold``) and ``key`` for each
    row. Null languages and those with too few labels use the default threshold. Null and empty texts are scored as
    texts with no words; long texts are scored in full, in bounded chunks. Duplicate rows are preserved and get the
    same result. Rows with a null id are classified but never used for training. With no labels, nothing is rejected.
    Other columns are ignored, and empty input produces empty output.
    """
    score, training_hashes = _fit_scorer(docs, labels, network, sample)
    scores = materialize(_scores(docs, score))
    thresholds = materialize(
        language_thresholds(_exclude_training_texts(scores, training_hashes), labels)
    )
    with_thresholds = salted_join(scores, thresholds, ["lang"]).fillna(
        {"threshold": DEFAULT_THRESHOLD}
    )
    rejected = (F.col("score") >= F.col("threshold")).alias("rejected")
    return with_thresholds.select(
        "key.doc_id", "lang", "score", "threshold", rejected, "key"
    )


def drop_toxic(
    docs: DataFrame,
    labels: DataFrame,
    network: ConvNet = ConvNet(),
    sample: TrainingSampler = TrainingSampler(),
) -> DataFrame:
    """Drop the rows of ``docs`` that ``classify_toxicity`` rejects, preserving all columns and duplicate rows.

    Labelled rows are scored first to calibrate the thresholds. All rows are then scored and filtered in a single pass
    within their partitions.
    """
    score, training_hashes = _fit_scorer(docs, labels, network, sample)
    doc_id = F.col("doc_id").cast("bigint")
    labelled = with_bloom_filter_flag(
        docs.select("doc_id", "lang", "text"), doc_id, labels.select(doc_id)
    ).filter("suspect")
    thresholds = materialize(
        language_thresholds(
            _exclude_training_texts(_scores(labelled, score), training_hashes), labels
        )
    )
    packed_docs = docs.select(
        "doc_id", "lang", "text", F.struct("*").dropFields("text").alias("others")
    )
    with_thresholds = salted_join(
        packed_docs, thresholds, ["lang"], salt_from=["doc_id"]
    )
    non_toxic = with_thresholds.filter(
        score < F.coalesce("threshold", F.lit(DEFAULT_THRESHOLD))
    )
    return non_toxic.select(
        [
            name if name == "text" else F.col("others")[name].alias(name)
            for name in docs.columns
        ]
    )
