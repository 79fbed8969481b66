"""The prepared model table: profiling, historical rates, vocabularies, encoding,
sampling and splitting.

The model table has one row per departure with the label ``DEP_DEL15``, four
categorical and twenty-five numeric inputs. Everything here is a DataFrame
transformation; the only values brought to the Spark driver are bounded by
construction (category vocabularies are capped at a few hundred entries).
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightops.functions.scalars import nan_to_null, pearson
from flightops.operators.star import checked_broadcast
from flightops.plans.workspace import stored

LABEL = "DEP_DEL15"
CATEGORICAL = ["DEP_TIME_BLK", "CARRIER_NAME", "DEPARTING_AIRPORT", "PREVIOUS_AIRPORT"]
NUMERIC = [
    "MONTH", "DAY_OF_WEEK", "DISTANCE_GROUP", "SEGMENT_NUMBER", "CONCURRENT_FLIGHTS", "NUMBER_OF_SEATS",
    "AIRPORT_FLIGHTS_MONTH", "AIRLINE_FLIGHTS_MONTH", "AIRLINE_AIRPORT_FLIGHTS_MONTH",
    "AVG_MONTHLY_PASS_AIRPORT", "AVG_MONTHLY_PASS_AIRLINE", "FLT_ATTENDANTS_PER_PASS",
    "GROUND_SERV_PER_PASS", "PLANE_AGE", "LATITUDE", "LONGITUDE", "PRCP", "SNOW", "SNWD", "TMAX", "AWND",
    "CARRIER_HISTORICAL", "DEP_AIRPORT_HIST", "DAY_HISTORICAL", "DEP_BLOCK_HIST",
]
FEATURES = CATEGORICAL + NUMERIC

# Value used for a missing category, and for categories outside a capped vocabulary.
UNKNOWN = "UNKNOWN"
OTHER = "OTHER"

# Default overall delay rate when the saved rates have none.
DEFAULT_GLOBAL_RATE = 0.1891


def present(c: str) -> Column:
    """The column with NaN read as NULL (only floating columns can hold NaN)."""
    return nan_to_null(F.col(c)) if c.upper() in NUMERIC or c == LABEL else F.col(c)


def _present_num(df: DataFrame, c: str) -> Column:
    dtype = dict(df.dtypes)[c]
    return nan_to_null(F.col(c)) if dtype in ("double", "float") else F.col(c)


def labelled(df: DataFrame) -> DataFrame:
    """Rows with a label."""
    return df.where(F.col(LABEL).isNotNull())


# --- profiling ---------------------------------------------------------------

def profile_columns(df: DataFrame) -> DataFrame:
    """Row count, and each column's type and number of present (non-NULL, non-NaN) values."""
    types = dict(df.dtypes)
    g = df.agg(F.count(F.lit(1)).alias("__rows"),
               *[F.count(_present_num(df, c)).alias(f"n{i}") for i, c in enumerate(df.columns)])
    rows = [F.struct(F.lit(c).alias("column_name"), F.lit(types[c]).alias("data_type"),
                     F.col(f"n{i}").alias("non_null"), F.col("__rows").alias("row_count"))
            for i, c in enumerate(df.columns)]
    return g.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def class_distribution(df: DataFrame) -> DataFrame:
    """Count and share of each non-NULL label value."""
    g = labelled(df).groupBy(F.col(LABEL).alias("label")).agg(F.count(F.lit(1)).alias("rows"))
    return g.select("label", "rows", (F.col("rows") / F.sum("rows").over(Window.partitionBy())).alias(
        "proportion")).orderBy("label")


def rate_by_carrier(df: DataFrame) -> DataFrame:
    """Mean label per carrier name, highest first."""
    g = df.where(F.col("CARRIER_NAME").isNotNull()).groupBy(F.col("CARRIER_NAME").alias("carrier_name")).agg(
        F.count(LABEL).alias("labelled_rows"), F.avg(LABEL).alias("delay_rate"))
    return g.orderBy(F.desc_nulls_last("delay_rate"), "carrier_name")


def rate_by_block(df: DataFrame) -> DataFrame:
    """Mean label per departure block, in time order."""
    g = df.where(F.col("DEP_TIME_BLK").isNotNull()).groupBy(F.col("DEP_TIME_BLK").alias("dep_time_blk")).agg(
        F.count(LABEL).alias("labelled_rows"), F.avg(LABEL).alias("delay_rate"))
    return g.orderBy("dep_time_blk")


CORRELATED = [LABEL, "PRCP", "SNOW", "SNWD", "TMAX", "AWND", "PLANE_AGE"]


def correlation_matrix(df: DataFrame, cols=CORRELATED) -> DataFrame:
    """Pairwise Pearson correlations (pairwise deletion) of ``cols``; all ordered pairs."""
    vals = df.select(*[_present_num(df, c).cast("double").alias(c) for c in cols])
    aggs = []
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            if j < i:
                continue
            aggs.append(F.regr_count(b, a).alias(f"n_{i}_{j}"))
            aggs.append(pearson(a, b).alias(f"r_{i}_{j}"))
    g = vals.agg(*aggs)
    rows = []
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            lo, hi = min(i, j), max(i, j)
            rows.append(F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"),
                                 F.col(f"n_{lo}_{hi}").alias("pairs"), F.col(f"r_{lo}_{hi}").alias("corr")))
    return g.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


# --- historical rates --------------------------------------------------------

RATE_DIMENSIONS = [("carrier", "CARRIER_NAME"), ("airport", "DEPARTING_AIRPORT"), ("day", "DAY_OF_WEEK"),
                   ("block", "DEP_TIME_BLK")]


def historical_rates(df: DataFrame) -> DataFrame:
    """Unsmoothed mean label overall and per carrier, airport, weekday and block, in one pass.

    Each row is expanded to its five (dimension, key) groups and aggregated
    once; the partial aggregation collapses the expansion before any shuffle.
    """
    keys = [F.struct(F.lit("global").alias("dimension"), F.lit("").alias("key"))] + [
        F.struct(F.lit(dim).alias("dimension"), F.col(c).cast("string").alias("key")) for dim, c in RATE_DIMENSIONS]
    exploded = df.select(F.explode(F.array(*keys)).alias("g"), F.col(LABEL).alias("label")).select("g.*", "label")
    return exploded.where(F.col("key").isNotNull()).groupBy("dimension", "key").agg(
        F.count("label").alias("labelled_rows"), F.avg("label").alias("rate"))


# --- vocabularies and encoding -----------------------------------------------

def category_vocabulary(df: DataFrame, limit: int = 240, keep: int = 230) -> DataFrame:
    """Vocabulary of each categorical input, fitted on labelled rows.

    NULL reads as UNKNOWN. A column with more than ``limit`` distinct values
    keeps its ``keep`` most frequent (ties to the smaller value) and maps the
    rest to OTHER. Values are sorted by code point; UNKNOWN is appended when
    absent. Columns: feature, position, category, capped, kept (whether the
    category is an input value kept as itself).
    """
    long = labelled(df).select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.coalesce(F.col(c).cast("string"), F.lit(UNKNOWN)).alias("value"))
        for c in CATEGORICAL])).alias("p")).select("p.*")
    counts = long.groupBy("feature", "value").agg(F.count(F.lit(1)).alias("n"))
    by_feature = Window.partitionBy("feature")
    ranked = counts.select(
        "feature", "value",
        (F.count(F.lit(1)).over(by_feature) > limit).alias("capped"),
        F.row_number().over(by_feature.orderBy(F.desc("n"), F.asc("value"))).alias("freq_rank"))
    kept = ranked.where(~F.col("capped") | (F.col("freq_rank") <= keep)).select(
        "feature", F.col("value").alias("category"), "capped", F.lit(True).alias("kept"))
    others = ranked.where(F.col("capped") & (F.col("freq_rank") > keep)).select(
        "feature", F.lit(OTHER).alias("category"), "capped", F.lit(False).alias("kept")).distinct()
    values = kept.unionByName(others).groupBy("feature", "category").agg(
        F.max("capped").alias("capped"), F.max("kept").alias("kept"))
    ordered = values.select("*", (F.row_number().over(by_feature.orderBy("category")) - 1).cast("int").alias(
        "position"))
    stats = ordered.groupBy("feature").agg(
        F.count(F.lit(1)).cast("int").alias("size"), F.max("capped").alias("capped"),
        F.max((F.col("category") == UNKNOWN).cast("int")).alias("has_unknown"))
    unknown = stats.where(F.col("has_unknown") == 0).select(
        "feature", F.col("size").alias("position"), F.lit(UNKNOWN).alias("category"), "capped",
        F.lit(False).alias("kept"))
    return ordered.select("feature", "position", "category", "capped", "kept").unionByName(unknown).orderBy(
        "feature", "position")


def vocabulary_maps(vocab: DataFrame) -> dict[str, dict]:
    """The fitted vocabulary as plain dictionaries (a few hundred entries per feature at most)."""
    out = {c: {"positions": {}, "kept": set(), "capped": False} for c in CATEGORICAL}
    for r in vocab.select("feature", "position", "category", "capped", "kept").collect():
        entry = out[r["feature"]]
        entry["positions"][r["category"]] = int(r["position"])
        entry["capped"] = bool(r["capped"])
        if r["kept"]:
            entry["kept"].add(r["category"])
    return out


def _literal_map(d: dict) -> Column:
    if not d:
        return F.create_map().cast("map<string,int>")
    return F.create_map(*[x for k, v in sorted(d.items()) for x in (F.lit(k), F.lit(v))])


def category_code(column: str, entry: dict, absent: int = -1) -> Column:
    """Vocabulary position of a categorical value (``absent`` for values outside it), per the rules above."""
    value = F.coalesce(F.col(column).cast("string"), F.lit(UNKNOWN))
    positions = entry["positions"]
    if entry["capped"]:
        absent = positions.get(OTHER, absent)
        positions = {c: position for c, position in positions.items() if c in entry["kept"]}
    return F.coalesce(F.try_element_at(_literal_map(positions), value), F.lit(absent)).cast("double")


def numbers(df: DataFrame) -> dict[str, Column]:
    """The numeric inputs as doubles; NULL for NaN and for text that is no number.

    Whole numbers and doubles are taken as they are. Other types are read by their text, which costs far more.
    """
    types = [t for _, t in df.select(*NUMERIC).dtypes]
    plain = ("tinyint", "smallint", "int", "bigint")
    return {c: F.col(c).cast("double") if t in plain else nan_to_null(F.col(c)) if t == "double"
            else nan_to_null(F.col(c).cast("string").try_cast("double")) for c, t in zip(NUMERIC, types)}


def encode_features(df: DataFrame, maps: dict[str, dict], label: bool = True) -> DataFrame:
    """The 29 numeric model inputs: category positions, then numbers as doubles.

    NULL and NaN numbers stay NULL, unparseable text becomes NULL; imputation
    belongs to the model.
    """
    cols = [F.col(LABEL).cast("bigint").alias("label")] if label else []
    cols += [category_code(c, maps[c]).alias(c) for c in CATEGORICAL]
    cols += [number.alias(c) for c, number in numbers(df).items()]
    return df.select(*cols)


# --- sampling, splitting, weights --------------------------------------------

RANK_ROWS_PER_RANGE = 2_000_000


def rank_buckets(rows: int, rows_per_range: int = RANK_ROWS_PER_RANGE) -> int:
    """Ranges for :func:`exact_rank` so that one range holds about ``rows_per_range`` rows at most."""
    return max(256, -(-rows // rows_per_range))


def exact_rank(df: DataFrame, u: str, partition: list[str] | None = None, buckets: int | None = None) -> DataFrame:
    """1-based position of each row in ``u`` order (within ``partition``), computed in parallel.

    ``u`` must lie in [0, 1) and be roughly uniform (a seeded ``rand``), so
    ``floor(u * buckets)`` splits rows into even ranges; ranks are counted
    inside each range and offset by the sizes of earlier ranges, taken from a
    table with one row per (partition, range). Without ``buckets`` the range
    count grows with the row count, so no range outgrows one task. Also adds
    ``_group_rows``.
    """
    parts = list(partition or [])
    if buckets is None:
        buckets = rank_buckets(df.count())
    b = df.withColumn("_rb", F.floor(F.col(u) * buckets).cast("int"))
    inside = Window.partitionBy(*parts, "_rb").orderBy(u)
    ranked = b.withColumn("_rn", F.row_number().over(inside))
    sizes = b.groupBy(*parts, "_rb").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*parts).orderBy("_rb").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*parts, "_rb",
                           F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"),
                           F.sum("_n").over(Window.partitionBy(*parts)).alias("_group_rows"))
    joined = ranked.join(checked_broadcast(offsets), parts + ["_rb"])
    return joined.withColumn("_rank", F.col("_rn") + F.col("_off")).drop("_rb", "_rn", "_off")


COPIES = 1_000_000  # identical rows that one task numbers


def seeded_draw(df: DataFrame, seed: int, copies: int = COPIES) -> DataFrame:
    """``df`` with ``_u``, a number in [0, 1) that depends on the row and the seed alone, not on how the input is split.

    Identical rows draw by their number among themselves. They are counted first and numbered in blocks of
    ``copies``, which spread over the tasks.
    """
    counted = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies")).withColumn("_row", F.xxhash64(*df.columns))
    blocks = counted.withColumn("_first", F.explode(F.sequence(F.lit(1).cast("long"), F.col("_copies"), F.lit(copies).cast("long"))))
    last = F.least(F.col("_copies"), F.col("_first") + (copies - 1))
    numbered = blocks.repartition("_row", "_first").withColumn("_copy", F.explode(F.sequence(F.col("_first"), last)))
    # Numbers above the range of an integer start again; such copies draw alike, which changes no sample.
    draw = F.xxhash64("_row", F.pmod("_copy", F.lit(1 << 31)).cast("int"), F.lit(seed))
    return numbered.select(*df.columns, (F.shiftrightunsigned(draw, 11) / F.lit(float(1 << 53))).alias("_u"))


def sample_exact(df: DataFrame, n: int, seed: int = 42) -> DataFrame:
    """Exactly min(n, rows) rows drawn uniformly without replacement, reproducible for a seed.

    Each row draws a seeded uniform number; the n smallest win. Only rows
    below a threshold chosen so that more than n of them survive (with
    overwhelming probability; else everything is kept) are ranked, so the
    shuffle is about n rows, not the table.
    """
    columns = df.columns
    drawn = seeded_draw(df, seed)
    total = df.count()
    if total == 0 or n <= 0:
        return df.limit(0)
    if n >= total:
        return df
    margin = 6.0 * math.sqrt(n) + 100.0
    cut = min(1.0, (n + margin) / total)
    candidates = drawn.where(F.col("_u") < cut) if cut < 1.0 else drawn
    if cut < 1.0 and candidates.count() < n:
        candidates = drawn
    scaled = candidates.withColumn("_v", F.col("_u") / F.lit(cut))
    ranked = exact_rank(scaled, "_v", buckets=rank_buckets(int(min(total, n + margin))))
    return ranked.where(F.col("_rank") <= n).select(*columns)


def stratified_split(df: DataFrame, fraction: float = 0.2, seed: int = 42, label: str = LABEL) -> DataFrame:
    """Split labelled rows so each class sends exactly round(fraction * rows) to validation.

    Rows are ranked within their class by a seeded uniform draw; the first
    ``floor(fraction * c + 0.5)`` of a class of c rows form the validation side. The draw is kept aside, as
    ranking reads it several times.
    """
    columns = df.columns
    drawn = stored(seeded_draw(labelled(df), seed), "split-draw")
    ranked = exact_rank(drawn, "_u", [label])
    quota = F.floor(F.col("_group_rows") * F.lit(fraction) + F.lit(0.5))
    return ranked.select(*columns, F.when(F.col("_rank") <= quota, F.lit("validation"))
                         .otherwise(F.lit("train")).alias("split"))


def balanced_weights(df: DataFrame, label: str = LABEL) -> DataFrame:
    """Per label value: class rows and the weight rows / (classes * class rows)."""
    g = labelled(df).groupBy(F.col(label).alias("label")).agg(F.count(F.lit(1)).alias("class_rows"))
    everything = Window.partitionBy()
    return g.select("label", "class_rows", (F.sum("class_rows").over(everything) / (
        F.count(F.lit(1)).over(everything) * F.col("class_rows"))).alias("weight")).orderBy("label")


# --- reference SQL ---------------------------------------------------------------
# DuckDB statements over the model table registered as the view ``model_train``;
# tests compare the profiling and rate operators above with them.

CLASS_DISTRIBUTION_SQL = """
SELECT DEP_DEL15 AS label, count(*) AS rows, count(*) * 1.0 / sum(count(*)) OVER () AS proportion
FROM model_train WHERE DEP_DEL15 IS NOT NULL GROUP BY DEP_DEL15 ORDER BY label
"""

RATE_BY_CARRIER_SQL = """
SELECT CARRIER_NAME AS carrier_name, count(DEP_DEL15) AS labelled_rows, avg(DEP_DEL15) AS delay_rate
FROM model_train WHERE CARRIER_NAME IS NOT NULL GROUP BY CARRIER_NAME
ORDER BY delay_rate DESC NULLS LAST, carrier_name
"""

RATE_BY_BLOCK_SQL = """
SELECT DEP_TIME_BLK AS dep_time_blk, count(DEP_DEL15) AS labelled_rows, avg(DEP_DEL15) AS delay_rate
FROM model_train WHERE DEP_TIME_BLK IS NOT NULL GROUP BY DEP_TIME_BLK ORDER BY dep_time_blk
"""

HISTORICAL_RATES_SQL = """
SELECT 'global' AS dimension, '' AS key, count(DEP_DEL15) AS labelled_rows, avg(DEP_DEL15) AS rate
FROM model_train
UNION ALL
SELECT 'carrier', CARRIER_NAME, count(DEP_DEL15), avg(DEP_DEL15)
FROM model_train WHERE CARRIER_NAME IS NOT NULL GROUP BY CARRIER_NAME
UNION ALL
SELECT 'airport', DEPARTING_AIRPORT, count(DEP_DEL15), avg(DEP_DEL15)
FROM model_train WHERE DEPARTING_AIRPORT IS NOT NULL GROUP BY DEPARTING_AIRPORT
UNION ALL
SELECT 'day', CAST(DAY_OF_WEEK AS VARCHAR), count(DEP_DEL15), avg(DEP_DEL15)
FROM model_train WHERE DAY_OF_WEEK IS NOT NULL GROUP BY DAY_OF_WEEK
UNION ALL
SELECT 'block', DEP_TIME_BLK, count(DEP_DEL15), avg(DEP_DEL15)
FROM model_train WHERE DEP_TIME_BLK IS NOT NULL GROUP BY DEP_TIME_BLK
"""

BALANCED_WEIGHTS_SQL = """
SELECT DEP_DEL15 AS label, count(*) AS class_rows,
       sum(count(*)) OVER () * 1.0 / (count(*) OVER () * count(*)) AS weight
FROM model_train WHERE DEP_DEL15 IS NOT NULL GROUP BY DEP_DEL15 ORDER BY label
"""

CATEGORY_VOCABULARY_SQL = """
WITH lab AS (SELECT * FROM model_train WHERE DEP_DEL15 IS NOT NULL),
long AS (
  SELECT 'DEP_TIME_BLK' AS feature, coalesce(DEP_TIME_BLK, 'UNKNOWN') AS value FROM lab
  UNION ALL SELECT 'CARRIER_NAME', coalesce(CARRIER_NAME, 'UNKNOWN') FROM lab
  UNION ALL SELECT 'DEPARTING_AIRPORT', coalesce(DEPARTING_AIRPORT, 'UNKNOWN') FROM lab
  UNION ALL SELECT 'PREVIOUS_AIRPORT', coalesce(PREVIOUS_AIRPORT, 'UNKNOWN') FROM lab
),
counts AS (SELECT feature, value, count(*) AS n FROM long GROUP BY feature, value),
ranked AS (
  SELECT *, count(*) OVER (PARTITION BY feature) > 240 AS capped,
         row_number() OVER (PARTITION BY feature ORDER BY n DESC, value) AS r
  FROM counts
),
mapped AS (
  SELECT DISTINCT feature, CASE WHEN capped AND r > 230 THEN 'OTHER' ELSE value END AS category, capped
  FROM ranked
),
ordered AS (
  SELECT feature, CAST(row_number() OVER (PARTITION BY feature ORDER BY category) - 1 AS INTEGER) AS position,
         category, capped
  FROM mapped
)
SELECT * FROM ordered
UNION ALL
SELECT feature, CAST(count(*) AS INTEGER), 'UNKNOWN', bool_or(capped) FROM ordered
GROUP BY feature HAVING NOT bool_or(category = 'UNKNOWN')
"""

CORRELATION_MATRIX_SQL = """
WITH m AS (
  SELECT row_number() OVER () AS rid, CAST(DEP_DEL15 AS DOUBLE) AS DEP_DEL15,
         CASE WHEN isnan(PRCP) THEN NULL ELSE PRCP END AS PRCP,
         CASE WHEN isnan(SNOW) THEN NULL ELSE SNOW END AS SNOW,
         CASE WHEN isnan(SNWD) THEN NULL ELSE SNWD END AS SNWD,
         CASE WHEN isnan(TMAX) THEN NULL ELSE TMAX END AS TMAX,
         CASE WHEN isnan(AWND) THEN NULL ELSE AWND END AS AWND,
         CASE WHEN isnan(PLANE_AGE) THEN NULL ELSE PLANE_AGE END AS PLANE_AGE
  FROM model_train
),
long AS (UNPIVOT m ON DEP_DEL15, PRCP, SNOW, SNWD, TMAX, AWND, PLANE_AGE INTO NAME col VALUE v),
fits AS (
  SELECT a.col AS col_a, b.col AS col_b, count(*) AS pairs,
         CASE WHEN count(*) >= 2 AND var_pop(a.v) > 0 AND var_pop(b.v) > 0
              THEN covar_pop(a.v, b.v) / sqrt(var_pop(a.v) * var_pop(b.v)) END AS corr
  FROM long a JOIN long b USING (rid) GROUP BY a.col, b.col
),
names(name) AS (VALUES ('DEP_DEL15'), ('PRCP'), ('SNOW'), ('SNWD'), ('TMAX'), ('AWND'), ('PLANE_AGE'))
SELECT x.name AS col_a, y.name AS col_b, coalesce(f.pairs, 0) AS pairs, f.corr
FROM names x CROSS JOIN names y LEFT JOIN fits f ON f.col_a = x.name AND f.col_b = y.name
"""


def _vocab_code_sql(column: str) -> str:
    value = f"coalesce(CAST(t.{column} AS VARCHAR), 'UNKNOWN')"
    mapped = (f"CASE WHEN (SELECT bool_or(capped) FROM vocab WHERE feature = '{column}') "
              f"AND {value} NOT IN (SELECT value FROM kept WHERE feature = '{column}') "
              f"THEN 'OTHER' ELSE {value} END")
    return (f"coalesce((SELECT CAST(position AS DOUBLE) FROM vocab WHERE feature = '{column}' "
            f"AND category = {mapped}), -1.0) AS {column}")


def _numeric_sql(column: str) -> str:
    as_double = f"TRY_CAST(t.{column} AS DOUBLE)"
    return f"CASE WHEN isnan({as_double}) THEN NULL ELSE {as_double} END AS {column}"


ENCODE_MODEL_FEATURES_SQL = f"""
WITH lab AS (SELECT * FROM model_train WHERE DEP_DEL15 IS NOT NULL),
long AS (
  SELECT 'DEP_TIME_BLK' AS feature, coalesce(DEP_TIME_BLK, 'UNKNOWN') AS value FROM lab
  UNION ALL SELECT 'CARRIER_NAME', coalesce(CARRIER_NAME, 'UNKNOWN') FROM lab
  UNION ALL SELECT 'DEPARTING_AIRPORT', coalesce(DEPARTING_AIRPORT, 'UNKNOWN') FROM lab
  UNION ALL SELECT 'PREVIOUS_AIRPORT', coalesce(PREVIOUS_AIRPORT, 'UNKNOWN') FROM lab
),
counts AS (SELECT feature, value, count(*) AS n FROM long GROUP BY feature, value),
ranked AS (
  SELECT *, count(*) OVER (PARTITION BY feature) > 240 AS capped,
         row_number() OVER (PARTITION BY feature ORDER BY n DESC, value) AS r
  FROM counts
),
kept AS (SELECT feature, value FROM ranked WHERE NOT capped OR r <= 230),
vocab AS ({CATEGORY_VOCABULARY_SQL})
SELECT t.DEP_DEL15 AS label, {", ".join(_vocab_code_sql(c) for c in CATEGORICAL)},
       {", ".join(_numeric_sql(c) for c in NUMERIC)}
FROM model_test t
"""

PROFILE_COLUMNS_SQL = """
WITH types AS (
  SELECT column_name,
         CASE column_type WHEN 'BIGINT' THEN 'bigint' WHEN 'DOUBLE' THEN 'double' WHEN 'VARCHAR' THEN 'string'
                          WHEN 'INTEGER' THEN 'int' ELSE lower(column_type) END AS data_type,
         column_type = 'DOUBLE' AS floating
  FROM (DESCRIBE model_train)
),
vals AS (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM model_train) ON COLUMNS(*) INTO NAME column_name VALUE v),
present AS (
  SELECT vals.column_name, count(*) FILTER (WHERE NOT (types.floating AND lower(v) = 'nan')) AS non_null
  FROM vals JOIN types USING (column_name) GROUP BY vals.column_name
)
SELECT t.column_name, t.data_type, coalesce(p.non_null, 0) AS non_null,
       (SELECT count(*) FROM model_train) AS row_count
FROM types t LEFT JOIN present p USING (column_name)
"""
