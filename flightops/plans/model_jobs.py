"""Model jobs over the prepared model tables: analytics, training, scoring, evaluation.

Every job has the signature ``(spark, folder) -> DataFrame`` and reads
``model_train`` / ``model_test`` from ``folder``. Jobs that persist something
(rates, vocabularies, the model, metrics) write under
:func:`flightops.plans.workspace.job_root` and return what they read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightops.operators import metrics
from flightops.operators import model as mdl
from flightops.operators import model_table as mt
from flightops.plans.workspace import job_root
from flightops.sources import versions
from flightops.sources.feeds import feed_stamp, is_complete, read_artifact, read_feed, write_artifact

RATES_SCHEMA = "dimension string, key string, labelled_rows bigint, rate double"


def _train(spark, folder):
    return read_feed(spark, folder, "model_train")


def _test(spark, folder):
    return read_feed(spark, folder, "model_test")


def stand_in_scores(model_test: DataFrame) -> DataFrame:
    """Model-free scored rows: label DEP_DEL15, score twice the block's historical rate."""
    s = model_test.where(F.col("DEP_DEL15").isNotNull() & mt.present("DEP_BLOCK_HIST").isNotNull())
    score = F.lit(2.0) * F.col("DEP_BLOCK_HIST")
    return s.select(F.col("DEP_DEL15").cast("int").alias("label"), score.alias("score"),
                    (score > 0.5).cast("int").alias("predicted"))


# --- metrics on stand-in scores ----------------------------------------------

def confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.confusion_matrix(stand_in_scores(_test(spark, folder)))


def classification_report(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.classification_report(stand_in_scores(_test(spark, folder)))


def roc_curve(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.roc_curve(stand_in_scores(_test(spark, folder)))


def roc_auc(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.roc_auc(stand_in_scores(_test(spark, folder)))


def pr_curve(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.pr_curve(stand_in_scores(_test(spark, folder)))


def pr_auc(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.pr_auc(stand_in_scores(_test(spark, folder)))


def score_separation(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.score_separation(stand_in_scores(_test(spark, folder)))


def roc_auc_binned(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.roc_auc_binned(stand_in_scores(_test(spark, folder)))


# --- model-table analytics ---------------------------------------------------

def profile_columns(spark: SparkSession, folder: str) -> DataFrame:
    return mt.profile_columns(_train(spark, folder))


def class_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return mt.class_distribution(_train(spark, folder))


def rate_by_carrier(spark: SparkSession, folder: str) -> DataFrame:
    return mt.rate_by_carrier(_train(spark, folder))


def rate_by_block(spark: SparkSession, folder: str) -> DataFrame:
    return mt.rate_by_block(_train(spark, folder))


def correlation_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return mt.correlation_matrix(_train(spark, folder))


def _of_training_data(spark: SparkSession, folder: str, name: str) -> str:
    """Where something learned from the training table is kept; new training data has another place."""
    return f"{job_root(spark, folder)}/{name}/{feed_stamp(spark, folder, 'model_train')}"


def historical_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Rates over the whole training table, saved as an artifact and read back."""
    path = _of_training_data(spark, folder, "historical_rates")
    write_artifact(mt.historical_rates(_train(spark, folder)), path)
    return read_artifact(spark, path, RATES_SCHEMA)


def saved_rates(spark: SparkSession, folder: str) -> DataFrame:
    """The saved historical rates, computed and saved first when absent."""
    path = _of_training_data(spark, folder, "historical_rates")
    return read_artifact(spark, path, RATES_SCHEMA) if is_complete(spark, path) else historical_rates(spark, folder)


def category_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """Vocabularies fitted on labelled training rows, saved for the scoring form."""
    path = f"{job_root(spark, folder)}/category_vocabulary"
    write_artifact(mt.category_vocabulary(_train(spark, folder)), path)
    return read_artifact(spark, path, mdl.VOCAB_SCHEMA).select("feature", "position", "category", "capped")


def encode_model_features(spark: SparkSession, folder: str) -> DataFrame:
    vocab = mt.category_vocabulary(_train(spark, folder))
    return mt.encode_features(_test(spark, folder), mt.vocabulary_maps(vocab))


def sample_model_rows(spark: SparkSession, folder: str, n: int = 200_000, seed: int = 42) -> DataFrame:
    return mt.sample_exact(_train(spark, folder), n, seed)


def stratified_split(spark: SparkSession, folder: str) -> DataFrame:
    return mt.stratified_split(_train(spark, folder), 0.2, 42)


def balanced_weights(spark: SparkSession, folder: str) -> DataFrame:
    return mt.balanced_weights(_train(spark, folder))


# --- training, scoring, evaluation -------------------------------------------

def model_path(spark: SparkSession, folder: str) -> str:
    return _of_training_data(spark, folder, "delay_model")


def save_model(spark: SparkSession, model: mdl.DelayModel, base: str, others: dict[str, DataFrame] | None = None) -> None:
    """Save a model, and tables that belong to it, and switch over to them in one step."""
    version = versions.new_version(spark, base)
    folder = f"{base}/model/version={version}"
    model.save(folder)
    tables = {name: versions.write_version(frame, base, name, version) for name, frame in (others or {}).items()}
    versions.switch(spark, base, version, {"model": [folder], **tables})


def load_model(spark: SparkSession, base: str) -> mdl.DelayModel:
    return mdl.DelayModel.load(spark, versions.current(spark, base)["model"][0])


def train_delay_model(spark: SparkSession, folder: str, params: dict | None = None) -> DataFrame:
    """Train on all labelled training rows (stratified 80/20), save the model, return the record."""
    model, record = mdl.train_and_validate(_train(spark, folder), 0.2, 42, params)
    save_model(spark, model, model_path(spark, folder))
    return spark.createDataFrame(
        [(record["train_samples"], record["val_samples"], record["val_roc_auc"], record["trained_at"])],
        "train_samples bigint, val_samples bigint, val_roc_auc double, trained_at string")


def saved_model(spark: SparkSession, folder: str) -> mdl.DelayModel:
    """The model saved for these feeds, trained and saved first when there is none."""
    path = model_path(spark, folder)
    if not is_complete(spark, path):
        train_delay_model(spark, folder)
    return load_model(spark, path)


def score_model_rows(spark: SparkSession, folder: str) -> DataFrame:
    return saved_model(spark, folder).score(_test(spark, folder))


def high_risk_flights(spark: SparkSession, folder: str, cut: float = 0.6) -> DataFrame:
    return score_model_rows(spark, folder).where(F.col("delay_probability") > cut)


def model_summary(spark: SparkSession, folder: str) -> DataFrame:
    model = saved_model(spark, folder)
    rec = model.record
    test = mdl.quality_summary(mdl.as_scored(model.score(_test(spark, folder))))
    return test.select(
        F.lit(rec.get("train_samples")).cast("bigint").alias("train_samples"),
        F.lit(rec.get("val_samples")).cast("bigint").alias("val_samples"),
        F.lit(rec.get("val_roc_auc")).cast("double").alias("val_roc_auc"),
        "test_samples", "test_accuracy", "test_macro_f1", "test_weighted_f1", "test_roc_auc")


def permutation_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Importances on all labelled test rows, saved as an artifact and read back."""
    model = saved_model(spark, folder)
    path = f"{job_root(spark, folder)}/evaluation/permutation_importance"
    write_artifact(mdl.permutation_importance(model, _test(spark, folder)), path)
    return read_artifact(spark, path, "feature string, importance double, std double, rank int").orderBy("rank")


def evaluate_saved_model(spark: SparkSession, folder: str) -> DataFrame:
    """Score all labelled test rows with the saved model and save metrics, curves and importances."""
    model = saved_model(spark, folder)
    root = f"{job_root(spark, folder)}/evaluation"
    test = _test(spark, folder)
    scored_rows = model.score(test).persist()
    try:
        scored = mdl.as_scored(scored_rows)
        summary = mdl.quality_summary(scored)
        write_artifact(summary, f"{root}/test_metrics")
        write_artifact(metrics.roc_curve(scored), f"{root}/roc_curve")
        write_artifact(metrics.pr_curve(scored), f"{root}/pr_curve")
        write_artifact(metrics.confusion_matrix(scored), f"{root}/confusion_matrix")
        write_artifact(mdl.permutation_importance(model, test), f"{root}/permutation_importance")
    finally:
        scored_rows.unpersist()
    return read_artifact(spark, f"{root}/test_metrics",
                         "test_samples bigint, test_accuracy double, test_macro_f1 double, "
                         "test_weighted_f1 double, test_roc_auc double")


def calibration_table(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted delay probability against observed delay rate in ten bands of scored test rows."""
    return metrics.calibration_table(mdl.as_scored(saved_model(spark, folder).score(_test(spark, folder))))
