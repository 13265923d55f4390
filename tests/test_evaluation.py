"""Tests for metrics and ROC results on small inputs, and for the error bounds of their approximations."""

import json
from pathlib import Path

import numpy as np
import pytest

from netsift.operators import metrics
from netsift.runtime import create_local_df

CASE_SCHEMA = "model string, y int, probability array<double>"
TWO_CLASSES = ("quiet", "loud")


def _cases(spark, labels, predictions, model="m"):
    rows = [
        (model, y, np.eye(5)[prediction].tolist(), prediction)
        for y, prediction in zip(labels, predictions)
    ]
    return create_local_df(spark, rows, f"{CASE_SCHEMA}, prediction int")


@pytest.fixture(scope="module")
def crowded(spark):
    """Return scores for two models: one concentrated very close to 0 and 1, the other with many ties."""
    rng = np.random.default_rng(3)
    y = (rng.random(30_000) < 0.3).astype(int)
    signal = rng.normal(y, 1)
    scores = {"crowded": 1 / (1 + np.exp(-12 * signal)), "tied": signal.round()}
    rows = [
        (model, label, [-x, x])
        for model in scores
        for label, x in zip(y.tolist(), scores[model].tolist())
    ]
    return create_local_df(spark, rows, CASE_SCHEMA).repartition(6), y, scores


def test_weighted_f1_is_weighted_mean_of_per_class_f1(spark):
    predictions_df = _cases(
        spark, [0, 0, 0, 1, 1, 1, 1, 2, 3, 4], [0, 0, 1, 1, 1, 1, 0, 2, 1, 4]
    )
    assert list(
        metrics.weighted_metrics(predictions_df, by=()).first()
    ) == pytest.approx([10, 7, 0.7, 0.64, 0.7, 2 / 3])
    assert tuple(
        metrics.class_report(predictions_df, by=())
        .where("attack_class = 'R2L'")
        .first()
    ) == ("R2L", 1, 0, 0, 0, 0, 0)
    assert metrics.confusion_matrix(predictions_df).count() == 25
