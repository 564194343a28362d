"""Test AUC and log loss against brute-force reference calculations."""

import numpy as np
import pytest

from reelrank.operators.classification import evaluate_classifier
from reelrank.sources.literal import create_local_table

SCHEMA = "model string, y int, probability double"


def test_metrics_match_brute_force_across_range_partitions(spark):
    session = spark.newSession()
    rng = np.random.default_rng(0)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    true_probs = np.where(
        rng.random(900) < 1 / 3, 0.25, rng.integers(1, 200, 900) / 200
    )
    labels = rng.random(900) < true_probs
    predictions = {"right": true_probs, "reversed": 1 - true_probs}
    rows = [
        (name, int(y), float(p))
        for name, probs in predictions.items()
        for y, p in zip(labels, probs, strict=True)
    ]
    results = evaluate_classifier(
        create_local_table(session, rows, SCHEMA), ["model"]
    ).collect()
    assert sorted(row.model for row in results) == sorted(predictions)
    for name, *metrics in results:
        probs = predictions[name]
        auc = np.mean(0.5 + np.sign(probs[labels, None] - probs[~labels]) / 2)
        assert metrics == pytest.approx(
            [900, labels.sum(), auc, -np.log(np.where(labels, probs, 1 - probs)).mean()]
        )


def test_auc_is_null_for_single_class_and_log_loss_is_clipped(spark):
    scored_df = create_local_table(
        spark, [("a", 1, 0.0), ("a", 1, 1.0), ("a", None, 0.5), ("a", 0, None)], SCHEMA
    )
    assert tuple(evaluate_classifier(scored_df).first()) == (
        2,
        2,
        None,
        pytest.approx(np.log(1e15) / 2),
    )
    assert tuple(evaluate_classifier(scored_df.limit(0)).first()) == (0, 0, None, None)
