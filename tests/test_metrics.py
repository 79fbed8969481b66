"""Classifier metrics against brute-force computations on small built score tables."""

import math
import random

import pytest
from pyspark.sql import functions as F

from flightops.operators import metrics


def _rows(seed=7, n=400):
    rnd = random.Random(seed)
    rows = []
    for _ in range(n):
        label = 1 if rnd.random() < 0.3 else 0
        # Coarse scores so that many rows tie, as model probabilities often do.
        score = round(min(1.0, max(0.0, rnd.gauss(0.55 if label else 0.4, 0.2))), 2)
        rows.append((label, score, int(score >= 0.5)))
    # Odd rows: extreme scores and a tie across classes at the top.
    rows += [(1, 1.0, 1), (0, 1.0, 1), (0, 0.0, 0), (1, 0.0, 0)]
    return rows


@pytest.fixture(scope="module")
def scored(spark):
    return spark.createDataFrame(_rows(), "label int, score double, predicted int")


def _brute_auc(rows):
    pos = [s for label, s, _ in rows if label == 1]
    neg = [s for label, s, _ in rows if label == 0]
    wins = sum(1.0 if p > q else 0.5 if p == q else 0.0 for p in pos for q in neg)
    return wins / (len(pos) * len(neg))


def _brute_points(rows):
    """(threshold, tp, fp) for every distinct score, highest first."""
    out = []
    for t in sorted({s for _, s, _ in rows}, reverse=True):
        tp = sum(1 for label, s, _ in rows if s >= t and label == 1)
        fp = sum(1 for label, s, _ in rows if s >= t and label == 0)
        out.append((t, tp, fp))
    return out


def test_confusion_matrix_counts_every_cell(spark, scored):
    rows = _rows()
    got = {(r.actual, r.predicted): r.rows for r in metrics.confusion_matrix(scored).collect()}
    for a in (0, 1):
        for p in (0, 1):
            assert got[(a, p)] == sum(1 for label, _, pr in rows if label == a and pr == p)


def test_confusion_matrix_keeps_empty_cells(spark):
    df = spark.createDataFrame([(1, 0.9, 1), (1, 0.8, 1)], "label int, score double, predicted int")
    got = {(r.actual, r.predicted): r.rows for r in metrics.confusion_matrix(df).collect()}
    assert got == {(0, 0): 0, (0, 1): 0, (1, 0): 0, (1, 1): 2}


def test_classification_report(scored):
    rows = _rows()
    got = {r.name: r for r in metrics.classification_report(scored).collect()}
    f1s, supports = [], []
    for c in (0, 1):
        tp = sum(1 for label, _, p in rows if label == c and p == c)
        pred = sum(1 for _, _, p in rows if p == c)
        actual = sum(1 for label, _, _ in rows if label == c)
        precision, recall = tp / pred, tp / actual
        f1 = 2 * precision * recall / (precision + recall)
        assert math.isclose(got[str(c)].precision, precision)
        assert math.isclose(got[str(c)].recall, recall)
        assert math.isclose(got[str(c)].f1, f1)
        assert got[str(c)].support == actual
        f1s.append(f1)
        supports.append(actual)
    accuracy = sum(1 for label, _, p in rows if label == p) / len(rows)
    assert math.isclose(got["accuracy"].f1, accuracy)
    assert math.isclose(got["macro avg"].f1, sum(f1s) / 2)
    assert math.isclose(got["weighted avg"].f1, sum(f * s for f, s in zip(f1s, supports)) / sum(supports))


@pytest.mark.parametrize("buckets", [1, 3, 64])
def test_roc_auc_matches_pair_count(scored, buckets):
    got = metrics.roc_auc(scored, buckets=buckets).first()
    assert math.isclose(got.roc_auc, _brute_auc(_rows()), rel_tol=1e-12)


def _by_threshold(point):
    return (point[0] is not None, -(point[0] or 0))


def test_roc_curve_points(scored):
    rows = _rows()
    pos = sum(1 for label, _, _ in rows if label == 1)
    neg = len(rows) - pos
    want = [(None, 0.0, 0.0)] + [(t, fp / neg, tp / pos) for t, tp, fp in _brute_points(rows)]
    got = [(r.threshold, r.fpr, r.tpr) for r in metrics.roc_curve(scored, buckets=5).collect()]
    got, want = sorted(got, key=_by_threshold), sorted(want, key=_by_threshold)
    assert [p[0] for p in got] == [p[0] for p in want]
    for g, w in zip(got, want):
        assert math.isclose(g[1], w[1]) and math.isclose(g[2], w[2]), (g, w)


def test_pr_auc_trapezoid(scored):
    rows = _rows()
    pos = sum(1 for label, _, _ in rows if label == 1)
    area, prev_recall, prev_precision = 0.0, 0.0, 1.0
    for _, tp, fp in _brute_points(rows):
        if prev_recall >= 1.0:
            break
        recall, precision = tp / pos, tp / (tp + fp)
        area += (recall - prev_recall) * (precision + prev_precision) / 2
        prev_recall, prev_precision = recall, precision
    assert math.isclose(metrics.pr_auc(scored, buckets=4).first().pr_auc, area, rel_tol=1e-12)


def test_binned_auc_close_to_exact(scored):
    approx = metrics.roc_auc_binned(scored).first().roc_auc_approx
    assert abs(approx - _brute_auc(_rows())) < 0.002


def test_score_separation(scored):
    rows = _rows()
    mp = sum(s for label, s, _ in rows if label == 1) / sum(1 for label, _, _ in rows if label == 1)
    mn = sum(s for label, s, _ in rows if label == 0) / sum(1 for label, _, _ in rows if label == 0)
    assert math.isclose(metrics.score_separation(scored).first().separation, mp - mn)


def test_calibration_table_matches_brute_force(scored):
    rows = _rows()
    got = {r.band: r for r in metrics.calibration_table(scored).collect()}
    assert sorted(got) == list(range(10))
    for b in range(10):
        members = [(label, s) for label, s, _ in rows if min(9, max(0, math.floor(s * 10))) == b]
        assert got[b].rows == len(members)
        if members:
            assert math.isclose(got[b].mean_score, sum(s for _, s in members) / len(members))
            assert math.isclose(got[b].observed_rate, sum(label for label, _ in members) / len(members))
        else:
            assert got[b].mean_score is None and got[b].observed_rate is None


def test_rows_are_scored_once_for_an_area(spark):
    scored_rows = spark.sparkContext.accumulator(0)

    @F.udf("double")
    def score(i):
        scored_rows.add(1)
        return i / 100

    rows = spark.range(100).select((F.col("id") % 2).alias("label"), score("id").alias("score"), F.lit(0).alias("predicted"))
    assert metrics.roc_auc(rows).first().roc_auc is not None
    assert scored_rows.value == 100
