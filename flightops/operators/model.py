"""Departure-delay classifier: training, persistence, scoring and importances.

The model is an MLlib pipeline (mean imputer, one-hot categories, vector
assembler, gradient-boosted trees) behind the category encoder of
:mod:`flightops.operators.model_table`. A saved model is one folder holding
the fitted pipeline, the category vocabulary it was trained with and a
training record, so a reloaded model encodes and scores exactly as trained.
"""

from __future__ import annotations

import datetime
import json

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import Imputer, OneHotEncoder, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flightops.operators import boosting, metrics
from flightops.operators import model_table as mt
from flightops.plans.workspace import shared_root, stored
from flightops.sources.feeds import read_artifact, write_artifact

VOCAB_SCHEMA = "feature string, position int, category string, capped boolean, kept boolean"

# Boosting settings of the delay model. Every round sees part of the rows and inputs and has large leaves,
# which keeps 150 deep rounds from learning single airports by heart.
GBT_PARAMS = dict(maxIter=150, stepSize=0.08, maxDepth=6, subsamplingRate=0.9, featureSubsetStrategy="0.1",
                  maxBins=256, seed=42)


def leaf_rows(rows: int) -> int:
    """Rows that each leaf has at least: a sixteenth of a small table, 400 of a large one, never under 20."""
    return max(20, min(400, rows // 16))


def boosting_tasks(rows: int) -> int:
    """Tasks of a boosting round. A round runs several short jobs, so a task has 20,000 rows, and 80,000 in large tables."""
    return max(1, min(12, -(-rows // 20_000)), -(-rows // 80_000))


def scoring_tasks(pairs: int) -> int:
    """Tasks that score shuffled copies. Each pair of rows gives 29 copies, so a task has 2,500 pairs, and 25,000 in large tables."""
    return max(1, min(48, -(-pairs // 2_500)), -(-pairs // 25_000))


class DelayModel:
    """A fitted pipeline together with the vocabulary that encodes its inputs."""

    def __init__(self, pipeline: PipelineModel, vocab: DataFrame, record: dict | None = None):
        self.pipeline = pipeline
        self.vocab = vocab
        self.record = record or {}
        self.maps = mt.vocabulary_maps(vocab)

    def features(self, df: DataFrame) -> DataFrame:
        """Model inputs, all original columns kept.

        Categoricals become their vocabulary codes, marked as nominal; a value
        absent from the vocabulary gets a category of its own.
        """
        encoded = []
        for c in mt.CATEGORICAL:
            size = len(self.maps[c]["positions"])
            code = mt.category_code(c, self.maps[c], absent=size)
            meta = {"ml_attr": {"type": "nominal", "name": f"_f_{c}", "vals": [str(i) for i in range(size + 1)]}}
            encoded.append(code.alias(f"_f_{c}", metadata=meta))
        nums = [number.alias(f"_f_{c}") for c, number in mt.numbers(df).items()]
        return df.select("*", *encoded, *nums)

    def score(self, df: DataFrame) -> DataFrame:
        """``df`` plus ``delay_probability`` and ``predicted_delayed`` (probability above 0.5)."""
        return self.score_features(self.features(df)).select(*df.columns, "delay_probability", "predicted_delayed")

    def score_features(self, features: DataFrame) -> DataFrame:
        """Rows that have their model inputs already, plus the two columns of :meth:`score`."""
        prob = vector_to_array(F.col("_probability"))[1]
        return self.pipeline.transform(features).select(*features.columns, prob.alias("delay_probability")).withColumn(
            "predicted_delayed", (F.col("delay_probability") > 0.5).cast("int"))

    def save(self, path: str) -> None:
        self.pipeline.write().overwrite().save(f"{path}/pipeline")
        write_artifact(self.vocab, f"{path}/vocabulary")
        spark = self.vocab.sparkSession
        write_artifact(spark.createDataFrame([(json.dumps(self.record),)], "record string"), f"{path}/record")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "DelayModel":
        pipeline = PipelineModel.load(f"{path}/pipeline")
        vocab = read_artifact(spark, f"{path}/vocabulary", VOCAB_SCHEMA)
        rec = read_artifact(spark, f"{path}/record", "record string").first()
        return cls(pipeline, vocab, json.loads(rec["record"]) if rec else {})


def _inputs(numeric: list[str]) -> Pipeline:
    codes = [f"_f_{c}" for c in mt.CATEGORICAL]
    flags = [f"_c_{c}" for c in mt.CATEGORICAL]
    imputed = [f"_i_{c}" for c in numeric]
    imputer = Imputer(strategy="mean", inputCols=[f"_f_{c}" for c in numeric], outputCols=imputed)
    one_hot = OneHotEncoder(inputCols=codes, outputCols=flags, dropLast=False)
    assembler = VectorAssembler(inputCols=flags + imputed, outputCol="_features", handleInvalid="keep")
    return Pipeline(stages=[imputer, one_hot, assembler])


def _boosting(params: dict) -> GBTClassifier:
    gbt = GBTClassifier(featuresCol="_features", labelCol="_label", weightCol="_weight",
                        predictionCol="_prediction", **params)
    return gbt.setProbabilityCol("_probability").setRawPredictionCol("_raw")


def train(train_rows: DataFrame, params: dict | None = None) -> DelayModel:
    """Fit vocabulary, imputer and boosted trees on all labelled training rows, with balanced class weights.

    Numeric inputs without a single value are left out of the fit. Rows are dealt out evenly and put in an order of
    their own first, so that the draws of the boosting rounds are the same each time.
    """
    shared_root(train_rows.sparkSession)  # a local session gets its checkpoint folder here
    rows = mt.labelled(train_rows)
    vocab = stored(mt.category_vocabulary(rows).coalesce(1), "vocabulary")
    weights = mt.balanced_weights(rows).select(F.col("label").alias(mt.LABEL), F.col("weight").alias("_weight"))
    shell = DelayModel(PipelineModel(stages=[]), vocab)
    prepared = shell.features(rows.join(F.broadcast(weights), mt.LABEL)).select(
        *[f"_f_{c}" for c in mt.FEATURES], "_weight", F.col(mt.LABEL).cast("double").alias("_label"))
    filled = prepared.agg(F.count(F.lit(1)).alias("rows"), *[F.count(f"_f_{c}").alias(c) for c in mt.NUMERIC]).first()
    numeric = [c for c in mt.NUMERIC if filled[c]]
    spread = prepared.repartition(boosting_tasks(filled["rows"])).sortWithinPartitions(F.xxhash64(*prepared.columns)).persist()
    try:
        inputs = _inputs(numeric).fit(spread)
        codes = [F.col(f"_f_{c}") for c in mt.CATEGORICAL]
        ready = inputs.stages[0].transform(spread).select(*codes, *[f"_i_{c}" for c in numeric], "_weight", "_label")
        settings = _boosting({**GBT_PARAMS, "minInstancesPerNode": leaf_rows(filled["rows"]), **(params or {})})
        boosted = boosting.fit(ready, settings, list(inputs.stages[1].categorySizes))
    finally:
        spread.unpersist()
    pipeline = PipelineModel(stages=[*inputs.stages, boosted])
    return DelayModel(pipeline, vocab, {"left_out": [c for c in mt.NUMERIC if not filled[c]]})


def as_scored(scored_model_rows: DataFrame) -> DataFrame:
    """(label, score, predicted) view of rows scored by :meth:`DelayModel.score`."""
    return mt.labelled(scored_model_rows).select(
        F.col(mt.LABEL).cast("int").alias("label"), F.col("delay_probability").alias("score"),
        F.col("predicted_delayed").alias("predicted"))


def train_and_validate(model_train: DataFrame, fraction: float = 0.2, seed: int = 42,
                       params: dict | None = None) -> tuple[DelayModel, dict]:
    """Stratified split, fit on the training side, AUC on the validation side."""
    split = mt.stratified_split(model_train, fraction, seed).persist()
    try:
        train_side = split.where(F.col("split") == "train").drop("split")
        val_side = split.where(F.col("split") == "validation").drop("split")
        model = train(train_side, params)
        auc = metrics.roc_auc(as_scored(model.score(val_side))).first()
        record = {
            **model.record,
            "train_samples": train_side.count(),
            "val_samples": val_side.count(),
            "val_roc_auc": auc["roc_auc"] if auc else None,
            "trained_at": datetime.datetime.now(datetime.timezone.utc).isoformat(),
        }
    finally:
        split.unpersist()
    model.record = record
    return model, record


def quality_summary(scored: DataFrame) -> DataFrame:
    """One row: sample count, accuracy, macro and weighted F1 and ROC AUC of (label, score, predicted)."""
    auc = metrics.roc_auc(scored).first()["roc_auc"]
    report = metrics.classification_report(scored)
    flat = report.agg(
        F.max(F.when(F.col("name") == "accuracy", F.col("support"))).alias("test_samples"),
        F.max(F.when(F.col("name") == "accuracy", F.col("f1"))).alias("test_accuracy"),
        F.max(F.when(F.col("name") == "macro avg", F.col("f1"))).alias("test_macro_f1"),
        F.max(F.when(F.col("name") == "weighted avg", F.col("f1"))).alias("test_weighted_f1"))
    return flat.select(F.col("test_samples").cast("bigint"), "test_accuracy", "test_macro_f1",
                       "test_weighted_f1", F.lit(auc).cast("double").alias("test_roc_auc"))


def permutation_importance(model: DelayModel, rows: DataFrame, repeats: int = 5, seed: int = 42) -> DataFrame:
    """Accuracy lost when each input is shuffled across rows: mean and population std over repeats.

    Rows get positions 0..n-1 from a seeded draw; each repeat draws a second
    exact permutation mapping every position to a donor position. One join per
    repeat pairs each row with its donor, and an ``explode`` makes the 29
    variants (one input taken from the donor, the rest kept), so all
    ``29 * repeats`` shuffled copies are scored in one distributed plan. Inputs are encoded before
    they are copied, so each value is looked up in the vocabulary once.
    """
    labelled = mt.labelled(rows)
    cols = [mt.LABEL, *[f"_f_{c}" for c in mt.FEATURES]]
    spark = labelled.sparkSession
    base = model.features(labelled).select(*cols)
    if labelled.limit(1).count() == 0:
        return spark.createDataFrame([], "feature string, importance double, std double, rank int")
    positioned = mt.exact_rank(base.withColumn("_u", F.rand(seed)), "_u").select(
        *cols, (F.col("_rank") - 1).alias("_pos"))
    reps = positioned.select("_pos", F.explode(F.sequence(F.lit(0), F.lit(repeats - 1))).alias("_repeat"))
    # Hash-based draws depend only on (position, repeat, seed), not on row order, so a
    # recomputed task reproduces the same permutation.
    draws = reps.withColumn("_u2", (F.xxhash64("_pos", "_repeat", F.lit(seed + 1)).bitwiseAND(
        F.lit((1 << 53) - 1))).cast("double") / F.lit(float(1 << 53)))
    targets = mt.exact_rank(draws, "_u2", ["_repeat"]).select(
        "_pos", "_repeat", (F.col("_rank") - 1).alias("_src"))
    donors = positioned.select(F.col("_pos").alias("_src"), F.struct(*cols).alias("_d"))
    pairs = positioned.join(targets, "_pos").join(donors, "_src")
    pairs = pairs.repartition(scoring_tasks(labelled.count() * repeats))
    variants = F.explode(F.array(*[
        F.struct(F.lit(feature).alias("_feature"),
                 *[(F.col(f"_d.{c}") if c == f"_f_{feature}" else F.col(c)).alias(c) for c in cols])
        for feature in mt.FEATURES]))
    stacked = pairs.select("_repeat", variants.alias("_v")).select("_repeat", "_v.*")
    correct = (F.col("predicted_delayed") == F.col(mt.LABEL)).cast("double")
    base_acc = model.score_features(base).agg(F.avg(correct).alias("a")).first()["a"]
    acc = model.score_features(stacked).groupBy("_feature", "_repeat").agg(F.avg(correct).alias("acc"))
    drops = acc.select("_feature", (F.lit(base_acc) - F.col("acc")).alias("drop"))
    g = drops.groupBy(F.col("_feature").alias("feature")).agg(
        F.avg("drop").alias("importance"), F.stddev_pop("drop").alias("std"))
    return g.select("feature", "importance", "std", F.row_number().over(
        Window.orderBy(F.desc("importance"), F.asc("feature"))).cast("int").alias("rank")).orderBy("rank")
