"""Model-table operators: exact splits and samples, vocabularies, encoding and rates."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from flightops.operators import model_table as mt


@pytest.fixture(scope="module")
def train(spark, small_dir):
    return spark.read.parquet(os.path.join(small_dir, "model_train.parquet"))


def test_stratified_split_keeps_class_quotas_exactly(train):
    split = mt.stratified_split(train, fraction=0.2, seed=3).cache()
    rows = mt.labelled(train)
    assert split.count() == rows.count()
    for r in rows.groupBy(mt.LABEL).count().collect():
        c = r["count"]
        side = split.where(split[mt.LABEL] == r[mt.LABEL]).where("split = 'validation'").count()
        assert side == int(c * 0.2 + 0.5)
    # Every labelled row lands on exactly one side.
    assert split.drop("split").exceptAll(rows).count() == 0


def test_stratified_split_is_reproducible(train):
    a = mt.stratified_split(train, seed=5).where("split = 'validation'")
    b = mt.stratified_split(train, seed=5).where("split = 'validation'")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.mark.parametrize("n", [0, 1, 57, 10_000_000])
def test_sample_exact_size(spark, train, n):
    total = train.count()
    s = mt.sample_exact(train, n, seed=11)
    assert s.count() == min(n, total)
    assert s.exceptAll(train).count() == 0


def test_sample_exact_draws_every_row_alike(spark):
    # Over many seeds each of 40 rows is drawn about equally often.
    df = spark.range(40).toDF("id")
    seen = Counter()
    for seed in range(60):
        seen.update(r.id for r in mt.sample_exact(df, 10, seed=seed).collect())
    assert sum(seen.values()) == 600
    assert max(seen.values()) - min(seen.values()) < 30


def test_identical_rows_draw_apart_in_any_blocks(spark):
    df = spark.range(500).selectExpr("CAST(id % 3 = 0 AS INT) AS a", "CAST(NULL AS STRING) AS b")
    draws = [sorted(map(tuple, mt.seeded_draw(df, 5, copies).select("a", "_u").collect())) for copies in (7, 1_000_000)]
    assert draws[0] == draws[1] and len(set(draws[0])) == 500


def test_exact_rank_many_ranges(spark):
    df = spark.range(5000).selectExpr("id", "rand(9) AS u")
    ranked = mt.exact_rank(df, "u", buckets=37).orderBy("u").collect()
    assert [r["_rank"] for r in ranked] == list(range(1, 5001))


def test_vocabulary_caps_wide_columns(spark):
    # 260 airports: the 230 most frequent stay, the rest read as OTHER.
    rows = []
    for i in range(260):
        rows += [(f"Airport {i:03d}", "0600-0659", "Carrier", None, 1.0 * (i % 2))] * (1 + (i < 100))
    df = spark.createDataFrame(rows, "DEPARTING_AIRPORT string, DEP_TIME_BLK string, CARRIER_NAME string, "
                                     "PREVIOUS_AIRPORT string, DEP_DEL15 double")
    vocab = mt.category_vocabulary(df)
    maps = mt.vocabulary_maps(vocab)
    airports = maps["DEPARTING_AIRPORT"]
    assert airports["capped"]
    assert len(airports["kept"]) == 230
    assert {f"Airport {i:03d}" for i in range(100)} <= airports["kept"]
    assert mt.OTHER in airports["positions"] and mt.UNKNOWN in airports["positions"]
    names = [c for c, _ in sorted(airports["positions"].items(), key=lambda kv: kv[1])]
    assert names[-1] == mt.UNKNOWN and names[:-1] == sorted(names[:-1])
    previous = maps["PREVIOUS_AIRPORT"]
    assert not previous["capped"] and list(previous["positions"]) == [mt.UNKNOWN]


def test_encoding_maps_unseen_values(spark, train):
    maps = mt.vocabulary_maps(mt.category_vocabulary(train))
    enc = mt.encode_features(train, maps)
    assert len(enc.columns) == 1 + len(mt.FEATURES)
    codes = enc.agg(*[F.min(c) for c in mt.CATEGORICAL]).first()
    assert all(v >= 0 for v in codes)
    odd = train.limit(1).withColumn("CARRIER_NAME", F.lit("never seen"))
    carriers = maps["CARRIER_NAME"]
    want = float(carriers["positions"][mt.OTHER]) if carriers["capped"] else -1.0
    assert mt.encode_features(odd, maps).first()["CARRIER_NAME"] == want


def test_historical_rates_match_plain_means(spark, train):
    rates = {(r.dimension, r.key): r.rate for r in mt.historical_rates(train).collect()}
    pdf = train.select(mt.LABEL, "CARRIER_NAME").toPandas().dropna(subset=[mt.LABEL])
    assert rates[("global", "")] == pytest.approx(pdf[mt.LABEL].mean())
    for name, mean in pdf.groupby("CARRIER_NAME")[mt.LABEL].mean().items():
        assert rates[("carrier", name)] == pytest.approx(mean)


def test_balanced_weights(train):
    w = {r.label: r for r in mt.balanced_weights(train).collect()}
    total = sum(r.class_rows for r in w.values())
    for r in w.values():
        assert r.weight == pytest.approx(total / (len(w) * r.class_rows))


def test_numbers_are_read_by_their_text_only_where_they_are_text(spark):
    values = [F.col("id") - 1, F.col("id") / 7, F.when(F.col("id") > 0, F.lit(float("nan")))]
    rows = spark.range(4).select(*[values[i % 3].alias(c) for i, c in enumerate(mt.NUMERIC)])
    as_text = rows.select(*[F.col(c).cast("string").alias(c) for c in mt.NUMERIC])
    typed = rows.select(*[number.alias(c) for c, number in mt.numbers(rows).items()])
    parsed = as_text.select(*[number.alias(c) for c, number in mt.numbers(as_text).items()])
    assert typed.exceptAll(parsed).count() == 0 and parsed.exceptAll(typed).count() == 0
    assert "as string" not in typed._jdf.queryExecution().optimizedPlan().toString().lower()


def test_the_draw_of_a_split_is_computed_once(spark):
    split = mt.stratified_split(spark.range(40).select("id", (F.col("id") % 2).alias(mt.LABEL)))
    assert split.inputFiles() and all("split-draw" in file for file in split.inputFiles())
