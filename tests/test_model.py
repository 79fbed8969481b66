"""Delay model: exact save/load round trip, held-out quality and the derived listings."""

import os

import pytest
from pyspark.sql import functions as F

from flightops.operators import metrics
from flightops.operators import model as mdl
from flightops.operators import model_table as mt
from flightops.plans import model_jobs
from flightops.sources import versions


@pytest.fixture(scope="module")
def model(spark, mid_dir):
    return model_jobs.saved_model(spark, mid_dir)


@pytest.fixture(scope="module")
def test_rows(spark, mid_dir):
    return spark.read.parquet(os.path.join(mid_dir, "model_test.parquet"))


def test_saved_model_scores_exactly_as_trained(spark, model, test_rows, scratch):
    path = os.path.join(scratch, "model-round-trip")
    model.save(path)
    again = mdl.DelayModel.load(spark, path)
    a = model.score(test_rows).select("delay_probability", "predicted_delayed")
    b = again.score(test_rows).select("delay_probability", "predicted_delayed")
    assert a.count() == test_rows.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_held_out_rows_rank_well(model, test_rows):
    auc = metrics.roc_auc(mdl.as_scored(model.score(test_rows))).first().roc_auc
    assert auc >= 0.62
    assert model.record["val_roc_auc"] >= 0.62


def test_all_rounds_are_trained_and_split_on_single_categories(model):
    boosted = model.pipeline.stages[-1]
    assert len(boosted.trees) == 150
    assert sum(tree.numNodes > 1 for tree in boosted.trees) >= 140
    categories = sum(model.pipeline.stages[1].categorySizes)
    assert any(i < categories for i in boosted.featureImportances.indices)


def test_a_model_trains_on_rows_with_empty_columns(spark, small_dir):
    rows = spark.read.parquet(os.path.join(small_dir, "model_train.parquet"))
    empty = rows.withColumn("FLT_ATTENDANTS_PER_PASS", F.lit(None).cast("double"))
    fitted = mdl.train(empty, {"maxIter": 2})
    assert fitted.record["left_out"] == ["FLT_ATTENDANTS_PER_PASS"]
    assert fitted.score(rows).where("delay_probability IS NULL").count() == 0


def test_a_damaged_model_is_an_error_not_a_reason_to_train(spark, small_dir, monkeypatch, scratch):
    base = os.path.join(scratch, "damaged-model")
    versions.switch(spark, base, 1, {"model": [f"{base}/no/such/model"]})
    monkeypatch.setattr(model_jobs, "model_path", lambda spark, folder: base)
    with pytest.raises(Exception, match="no/such/model"):
        model_jobs.saved_model(spark, small_dir)


def test_new_training_data_has_a_model_of_its_own(spark, small_dir, mid_dir, scratch):
    folder = os.path.join(scratch, "growing-feed")
    rows = spark.read.parquet(os.path.join(small_dir, "model_train.parquet"))
    rows.write.parquet(f"{folder}/model_train.parquet")
    first = model_jobs.model_path(spark, folder)
    assert model_jobs.model_path(spark, folder) == first
    rows.limit(1).write.mode("append").parquet(f"{folder}/model_train.parquet")
    assert model_jobs.model_path(spark, folder) != first


def test_summary_and_evaluation_agree_with_the_scores(spark, mid_dir, model, test_rows):
    scored = mdl.as_scored(model.score(test_rows)).collect()
    right = sum(r.label == r.predicted for r in scored) / len(scored)
    summary, evaluated = model_jobs.model_summary(spark, mid_dir).first(), model_jobs.evaluate_saved_model(spark, mid_dir).first()
    for row in (summary, evaluated):
        assert row.test_samples == len(scored) and row.test_accuracy == pytest.approx(right)
    assert summary.val_roc_auc == model.record["val_roc_auc"] and summary.test_roc_auc == pytest.approx(evaluated.test_roc_auc)


def test_training_record(spark, mid_dir, model):
    rec = model.record
    labelled = mt.labelled(spark.read.parquet(os.path.join(mid_dir, "model_train.parquet"))).count()
    assert rec["train_samples"] + rec["val_samples"] == labelled
    assert 0.0 <= rec["val_roc_auc"] <= 1.0


def test_high_risk_listing_is_the_scored_rows_above_the_cut(spark, mid_dir):
    risky = model_jobs.high_risk_flights(spark, mid_dir)
    scored = model_jobs.score_model_rows(spark, mid_dir)
    assert risky.exceptAll(scored.where("delay_probability > 0.6")).count() == 0
    assert risky.count() == scored.where("delay_probability > 0.6").count()


def test_permutation_importance_covers_every_input(spark, model, small_dir):
    rows = spark.read.parquet(os.path.join(small_dir, "model_test.parquet"))
    imp = mdl.permutation_importance(model, rows, repeats=2).collect()
    assert sorted(r.feature for r in imp) == sorted(mt.FEATURES)
    assert [r.rank for r in imp] == list(range(1, len(mt.FEATURES) + 1))
    assert all(r.std >= 0 for r in imp)


def test_shuffled_copies_are_dealt_out_evenly_for_scoring(spark, small_dir):
    scored = []

    class ByBlock:
        """Predicts from the departure block alone."""

        def features(self, df):
            return df.select("*", *[F.hash(c).cast("double").alias(f"_f_{c}") for c in mt.FEATURES])

        def score_features(self, df):
            scored.append(df)
            return df.withColumn("predicted_delayed", (F.col("_f_DEP_TIME_BLK") > 0).cast("int"))

    rows = mt.labelled(spark.read.parquet(os.path.join(small_dir, "model_test.parquet"))).crossJoin(spark.range(20)).drop("id")
    found = {r.feature: r for r in mdl.permutation_importance(ByBlock(), rows, repeats=2).collect()}
    tasks = mdl.scoring_tasks(2 * rows.count())
    assert tasks > 1 and scored[1].rdd.getNumPartitions() == tasks
    assert found["DEP_TIME_BLK"].std > 0
    assert all(r.importance == r.std == 0 for feature, r in found.items() if feature != "DEP_TIME_BLK")
