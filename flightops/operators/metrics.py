"""Classifier quality metrics over any table of (label, score, predicted).

Nothing here needs a model: ``scored`` is any DataFrame with a 0/1
``label``, a numeric ``score`` and a 0/1 ``predicted`` column.

Curves need running totals over the score order. Instead of one
unpartitioned window (which would pull every distinct score into one task),
:func:`running_totals` splits the score range into quantile buckets, takes
running sums inside each bucket in parallel and adds per-bucket offsets that
come from a table with one row per bucket.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightops.operators.star import checked_broadcast
from flightops.plans.workspace import stored


def confusion_matrix(scored: DataFrame) -> DataFrame:
    """Counts of (actual, predicted) for all four cells, empty ones included."""
    c = scored.agg(*[
        F.count_if((F.col("label") == a) & (F.col("predicted") == p)).alias(f"c{a}{p}")
        for a in (0, 1) for p in (0, 1)])
    return c.select(F.explode(F.array(*[
        F.struct(F.lit(a).alias("actual"), F.lit(p).alias("predicted"), F.col(f"c{a}{p}").alias("rows"))
        for a in (0, 1) for p in (0, 1)])).alias("r")).select("r.*")


def _ratio(a, b):
    return F.coalesce(F.try_divide(a.cast("double"), b.cast("double")), F.lit(0.0))


def classification_report(scored: DataFrame) -> DataFrame:
    """Per-class precision, recall, F1 and support, with accuracy and macro and weighted averages."""
    c = scored.agg(*[
        F.count_if((F.col("label") == a) & (F.col("predicted") == p)).alias(f"c{a}{p}")
        for a in (0, 1) for p in (0, 1)])
    tn, fp, fn, tp = F.col("c00"), F.col("c01"), F.col("c10"), F.col("c11")
    total = tn + fp + fn + tp
    p1, r1 = _ratio(tp, tp + fp), _ratio(tp, tp + fn)
    p0, r0 = _ratio(tn, tn + fn), _ratio(tn, tn + fp)
    f1_1 = _ratio(F.lit(2.0) * p1 * r1, p1 + r1)
    f1_0 = _ratio(F.lit(2.0) * p0 * r0, p0 + r0)
    s0, s1 = tn + fp, fn + tp
    metrics = c.select(
        p0.alias("p0"), r0.alias("r0"), f1_0.alias("f0"), s0.alias("s0"),
        p1.alias("p1"), r1.alias("r1"), f1_1.alias("f1"), s1.alias("s1"),
        _ratio(tn + tp, total).alias("acc"), total.alias("n"))

    def row(name, p, r, f, s):
        return F.struct(F.lit(name).alias("name"), p.cast("double").alias("precision"),
                        r.cast("double").alias("recall"), f.cast("double").alias("f1"),
                        s.cast("bigint").alias("support"))

    P0, R0, F0, S0 = F.col("p0"), F.col("r0"), F.col("f0"), F.col("s0")
    P1, R1, F1, S1 = F.col("p1"), F.col("r1"), F.col("f1"), F.col("s1")
    N = F.col("n")
    rows = [
        row("0", P0, R0, F0, S0),
        row("1", P1, R1, F1, S1),
        row("accuracy", F.lit(None), F.lit(None), F.col("acc"), N),
        row("macro avg", (P0 + P1) / 2, (R0 + R1) / 2, (F0 + F1) / 2, N),
        row("weighted avg", _ratio(P0 * S0 + P1 * S1, N), _ratio(R0 * S0 + R1 * S1, N),
            _ratio(F0 * S0 + F1 * S1, N), N),
    ]
    return metrics.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


# Distinct scores that one task sums up at most, about.
RANGE_ROWS = 2_000_000


def _quantile_splits(df: DataFrame, column: str, buckets: int) -> list[float]:
    probs = [i / buckets for i in range(1, buckets)]
    found = df.approxQuantile(column, probs, 1.0 / (4 * buckets)) if probs else []
    # Bucketizer needs three split points; without rows, any single cut gives one range per side.
    cuts = sorted(set(q for q in found if q is not None)) or [0.0]
    return [float("-inf")] + cuts + [float("inf")]


def running_totals(df: DataFrame, order: str, values: list[str], descending: bool = True,
                   buckets: int | None = None) -> DataFrame:
    """Inclusive running sums of ``values`` in the order of ``order``, computed in parallel.

    ``order`` must be unique per row (aggregate by it first). Rows are put in
    ``buckets`` contiguous ranges of ``order`` (approximate quantiles, so the
    ranges hold similar row counts); each range computes its own running sums,
    and the sums of all earlier ranges are added from a one-row-per-bucket
    table. Without ``buckets`` their number grows with the rows, so that no range
    outgrows a task. Output: ``df`` plus ``cum_<v>`` for every value and ``all_<v>``,
    the grand total.
    """
    if buckets is None:
        buckets = max(64, -(-df.count() // RANGE_ROWS))
    splits = _quantile_splits(df, order, buckets)
    b = Bucketizer(splits=splits, inputCol=order, outputCol="_bucket", handleInvalid="keep").transform(
        df.withColumn(order, F.col(order).cast("double")))
    key = F.desc(order) if descending else F.asc(order)
    bkey = F.desc("_bucket") if descending else F.asc("_bucket")
    inside = Window.partitionBy("_bucket").orderBy(key).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    partial = b.select("*", *[F.sum(v).over(inside).alias(f"_in_{v}") for v in values])
    per_bucket = b.groupBy("_bucket").agg(*[F.sum(v).alias(f"_t_{v}") for v in values])
    earlier = Window.orderBy(bkey).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    offsets = per_bucket.select(
        "_bucket",
        *[F.coalesce(F.sum(f"_t_{v}").over(earlier), F.lit(0)).alias(f"_off_{v}") for v in values],
        *[F.sum(f"_t_{v}").over(everything).alias(f"all_{v}") for v in values])
    joined = partial.join(checked_broadcast(offsets), "_bucket")
    return joined.select(
        *df.columns,
        *[(F.col(f"_in_{v}") + F.col(f"_off_{v}")).alias(f"cum_{v}") for v in values],
        *[F.col(f"all_{v}") for v in values])


def score_counts(scored: DataFrame) -> DataFrame:
    """Positives and negatives per distinct score."""
    return scored.groupBy("score").agg(
        F.count_if(F.col("label") == 1).alias("pos"), F.count_if(F.col("label") == 0).alias("neg"))


def _cumulative(scored: DataFrame, buckets: int | None) -> DataFrame:
    # Running totals read their input several times, and rows may be scored by a large model: keep the counts aside.
    counts = stored(score_counts(scored), "score-counts")
    return running_totals(counts, "score", ["pos", "neg"], descending=True, buckets=buckets)


def roc_curve(scored: DataFrame, buckets: int | None = None) -> DataFrame:
    """(fpr, tpr) at every distinct score threshold, plus the (0, 0) anchor with NULL threshold."""
    c = _cumulative(scored, buckets)
    points = c.select(
        F.col("score").alias("threshold"),
        F.try_divide(F.col("cum_neg").cast("double"), F.col("all_neg").cast("double")).alias("fpr"),
        F.try_divide(F.col("cum_pos").cast("double"), F.col("all_pos").cast("double")).alias("tpr"))
    anchor = scored.sparkSession.createDataFrame([(None, 0.0, 0.0)], "threshold double, fpr double, tpr double")
    return anchor.unionByName(points)


def roc_auc(scored: DataFrame, buckets: int | None = None) -> DataFrame:
    """Trapezoid area under the ROC curve (ties count half), with class sizes."""
    c = _cumulative(scored, buckets)
    term = F.col("neg").cast("double") * (F.lit(2.0) * F.col("cum_pos") - F.col("pos"))
    g = c.agg(F.coalesce(F.max("all_pos"), F.lit(0)).cast("bigint").alias("positives"),
              F.coalesce(F.max("all_neg"), F.lit(0)).cast("bigint").alias("negatives"),
              F.sum(term).alias("s"))
    return g.select(
        "positives", "negatives",
        F.when((F.col("positives") > 0) & (F.col("negatives") > 0),
               F.col("s") / (F.lit(2.0) * F.col("positives") * F.col("negatives"))).alias("roc_auc"))


def pr_curve(scored: DataFrame, buckets: int | None = None) -> DataFrame:
    """Precision and recall per distinct threshold until recall first reaches 1, plus the anchor."""
    c = _cumulative(scored, buckets)
    tp, fp, p = F.col("cum_pos"), F.col("cum_neg"), F.col("all_pos")
    points = c.where((p > 0) & (tp - F.col("pos") < p)).select(
        F.col("score").alias("threshold"),
        (tp / (tp + fp)).cast("double").alias("precision"),
        (tp / p).cast("double").alias("recall"))
    anchor = scored.sparkSession.createDataFrame([(None, 1.0, 0.0)],
                                                 "threshold double, precision double, recall double")
    return anchor.unionByName(points)


def pr_auc(scored: DataFrame, buckets: int | None = None) -> DataFrame:
    """Trapezoid area under the precision-recall curve (not average precision)."""
    c = _cumulative(scored, buckets)
    tp, fp, p = F.col("cum_pos"), F.col("cum_neg"), F.col("all_pos")
    prev_tp, prev_fp = tp - F.col("pos"), fp - F.col("neg")
    prec = tp / (tp + fp)
    prev_prec = F.when(prev_tp + prev_fp > 0, prev_tp / (prev_tp + prev_fp)).otherwise(F.lit(1.0))
    term = (tp - prev_tp) / p * (prec + prev_prec) / F.lit(2.0)
    kept = F.when((p > 0) & (prev_tp < p), term)
    g = c.agg(F.coalesce(F.max("all_pos"), F.lit(0)).alias("positives"), F.sum(kept).alias("a"))
    return g.select(
        F.when(F.col("positives") > 0, F.coalesce(F.col("a"), F.lit(0.0))).cast("double").alias("pr_auc"))


def score_separation(scored: DataFrame) -> DataFrame:
    """Mean score of positives minus mean score of negatives."""
    g = scored.agg(F.avg(F.when(F.col("label") == 1, F.col("score"))).alias("mean_positive"),
                   F.avg(F.when(F.col("label") == 0, F.col("score"))).alias("mean_negative"))
    return g.select("mean_positive", "mean_negative",
                    (F.col("mean_positive") - F.col("mean_negative")).alias("separation"))


def roc_auc_binned(scored: DataFrame, bins: int = 100_000) -> DataFrame:
    """Approximate ROC AUC for scores in [0, 1] from a fixed histogram.

    One partial aggregation into ``bins`` equal-width score bins (no sort of
    the scored rows); the exact tie-aware area is then taken over the bins.
    Distinct scores that fall into one bin count as ties, so the error is at
    most half the share of positive-negative pairs that share a bin and
    differ in score, far below 0.002 at the default width of 1e-5.
    """
    b = scored.select("label", F.least(F.greatest(F.floor(F.col("score") * bins), F.lit(0)),
                                       F.lit(bins - 1)).cast("int").alias("bin"))
    h = b.groupBy("bin").agg(F.count_if(F.col("label") == 1).alias("pos"),
                             F.count_if(F.col("label") == 0).alias("neg"))
    above = Window.orderBy(F.desc("bin")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = h.select("pos", "neg", F.sum("pos").over(above).alias("cum_pos"))
    g = cum.agg(F.coalesce(F.sum("pos"), F.lit(0)).alias("positives"),
                F.coalesce(F.sum("neg"), F.lit(0)).alias("negatives"),
                F.sum(F.col("neg").cast("double") * (F.lit(2.0) * F.col("cum_pos") - F.col("pos"))).alias("s"))
    return g.select(
        F.col("positives").cast("bigint").alias("positives"), F.col("negatives").cast("bigint").alias("negatives"),
        F.when((F.col("positives") > 0) & (F.col("negatives") > 0),
               F.col("s") / (F.lit(2.0) * F.col("positives") * F.col("negatives"))).alias("roc_auc_approx"))


def calibration_table(scored: DataFrame, bands: int = 10) -> DataFrame:
    """Mean predicted score against observed positive rate in ``bands`` equal-width score bands.

    Band ``b`` holds scores in [b / bands, (b + 1) / bands), the last band
    also 1.0. Every band appears; an empty one has 0 rows and NULL means.
    One partial aggregation; the band grid is generated, not collected.
    """
    band = F.least(F.greatest(F.floor(F.col("score") * bands), F.lit(0)), F.lit(bands - 1)).cast("int")
    g = scored.select(band.alias("band"), "score", "label").groupBy("band").agg(
        F.count(F.lit(1)).alias("rows"), F.avg("score").alias("mean_score"),
        F.avg(F.col("label").cast("double")).alias("observed_rate"))
    grid = scored.sparkSession.range(bands).select(F.col("id").cast("int").alias("band"))
    return grid.join(F.broadcast(g), "band", "left").select(
        "band", (F.col("band") / F.lit(float(bands))).alias("score_from"),
        ((F.col("band") + 1) / F.lit(float(bands))).alias("score_to"),
        F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"), "mean_score", "observed_rate"
    ).orderBy("band")
