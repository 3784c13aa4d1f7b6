"""Erasure that lasts, and measures of classifiers against brute force."""

from __future__ import annotations

import numpy as np
import pytest
from ledgerlake.operators.evaluation import evaluate_models
from ledgerlake.operators.ranks import exact_percentile


def brute_force(labels, scores):
    """Areas by comparing all pairs, and by walking down the ranked scores."""
    ones, zeros = scores[labels == 1], scores[labels == 0]
    wins = (ones[:, None] > zeros).sum() + (ones[:, None] == zeros).sum() / 2
    area = last_recall = 0.0
    last_precision = None
    for cut in sorted(set(scores), reverse=True):
        kept = labels[scores >= cut]
        precision, recall = kept.mean(), kept.sum() / len(ones)
        last_precision = precision if last_precision is None else last_precision
        area += (recall - last_recall) * (precision + last_precision) / 2
        last_recall, last_precision = recall, precision
    return wins / (len(ones) * len(zeros)), area


def test_measures_equal_brute_force_with_ties(spark):
    rng = np.random.default_rng(8)
    rows, wanted = [], {}
    for model in ("a", "b"):
        scores = rng.integers(0, 12, 300) / 11
        labels = (rng.random(300) < scores * 0.6).astype(int)
        rows += [(model, int(y), float(s)) for y, s in zip(labels, scores)]
        wanted[model] = (labels, scores)
    rows += [("one class", 0, 0.2), ("one class", 0, 0.9)]
    found = {r["model"]: r for r in evaluate_models(spark.createDataFrame(
        rows, "model string, label int, probability double")).collect()}
    for model, (labels, scores) in wanted.items():
        row, hit = found[model], scores > 0.5
        assert (row.roc_auc, row.pr_auc) == pytest.approx(brute_force(labels, scores))
        assert row.true_positives == (hit & (labels == 1)).sum()
        assert row.accuracy == row.weighted_recall == pytest.approx((hit == labels).mean())
    row = found["one class"]
    assert row.roc_auc is None and row.pr_auc is None
    assert (row.false_positives, row.true_negatives, row.accuracy) == (1, 1, 0.5)


def test_percentiles_of_one_large_group_equal_numpy(spark):
    rng = np.random.default_rng(9)
    values = {"large": rng.integers(0, 5000, 4000), None: rng.integers(0, 9, 7), "one": [3]}
    rows = [(g, int(v)) for g, vs in values.items() for v in vs] + [("one", None), ("none", None)]
    found = exact_percentile(spark.createDataFrame(rows, "g string, v int"), ["g"], "v", 0.95,
                             "p95").collect()
    assert {r.g: r.p95 for r in found} == pytest.approx(
        {g: float(np.percentile(v, 95)) for g, v in values.items()})
