"""Corpus preparation: toxic, poor and repeated documents go, the rest is packed into token sequences.

Each stage takes ``(spark, docs, sf_dir)`` and works on all documents that the stage before it kept. All
but the last return the columns of ``docs``. Null and empty texts fail the quality rules.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightops.llm import neardup, packing, quality, toxicity
from flightops.llm.common import read_table, stored
from flightops.llm.tokens import tokenizer_path


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the pattern grammar, learned from the labels in ``sf_dir``, doesn't call toxic."""
    grammar = toxicity.learn_grammar(docs, read_table(spark, sf_dir, "labels"))
    return toxicity.score_toxicity(docs, grammar, into="_toxicity").where("_toxicity < 0.5").drop("_toxicity")


def drop_poor(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents within the quality fences of their language and source."""
    judged = quality.judge(stored(docs.withColumn("_measures", quality.measures()), "measured"), m="_measures")
    return judged.where("kept").select(docs.columns)


def drop_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near duplicates, the document with the smallest id.

    Rows are told apart by their contents, so that equal rows leave one and different texts under one id
    are judged apart.
    """
    rows = docs.withColumn("_row", F.xxhash64(*docs.columns))
    groups = neardup.group_near_duplicates(rows, key="_row").distinct()
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_row"))
    stay = rows.select("doc_id", "_row").join(groups, "_row").groupBy("component_id").agg(first["_row"].alias("_row"))
    return rows.join(stay.select("_row"), "_row", "left_semi").dropDuplicates(["_row"]).drop("_row")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every piece of every document in sequences of 1024 tokens."""
    return packing.pack_corpus(docs, tokenizer_path())


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("quality rules", drop_poor),
    ("near duplicates", drop_repeats),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages in turn over the table ``documents``, each written before the next one reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
