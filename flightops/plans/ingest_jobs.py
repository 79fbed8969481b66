"""Ingest and reporting jobs: the star schema as tables, the report pack, exports and checks.

The star tables are loaded into versioned folders, see :mod:`flightops.plans.publishing_jobs`: they change
together once every write has succeeded, so a failed run leaves the previous tables whole.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightops.operators import reports, star
from flightops.plans.publishing_jobs import (
    loaded_flights, loaded_star, publish_datasets, star_base, star_loaded_once, write_flights, write_star,
)
from flightops.plans.star_inputs import Star, star_from_feeds
from flightops.plans.workspace import job_root
from flightops.sources.feeds import read_feed, read_jdbc, write_jdbc


def star_tables(s: Star) -> dict[str, DataFrame]:
    return {"airlines": s.airlines, "airports": s.airports, "delay_reasons": s.reasons, "flights": s.flights}


def load_star_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Recreate the four star tables from the raw feeds and report their row counts as read back."""
    base = star_base(spark, folder)
    write_star(spark, base, star_from_feeds(spark, folder, with_id=True))
    counts = [(name, table.count()) for name, table in star_tables(loaded_star(spark, base)).items()]
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def ingest_flights(spark: SparkSession, folder: str) -> DataFrame:
    """Write the cleaned flights fact in place of the loaded one and return it as written."""
    base = star_base(spark, folder)
    write_flights(spark, base, star_from_feeds(spark, folder, with_id=True).flights)
    return loaded_flights(spark, base)


def write_fact_layout(spark: SparkSession, folder: str) -> DataFrame:
    """Write the fact in a folder per month, rows sorted for airport, carrier and flag access.

    Reports over the loaded tables read this layout. Returns rows per month as read back from the folders.
    """
    return ingest_flights(spark, folder).groupBy("month").agg(F.count(F.lit(1)).alias("row_count")).orderBy("month")


REPORT_PACK = {
    "kpi_summary": lambda s: reports.kpi_summary(s.flights),
    "airline_leaderboard": lambda s: reports.airline_leaderboard(s.flights, s.airlines),
    "airline_otp_total": lambda s: reports.airline_otp_total(s.flights, s.airlines),
    "airport_delay_table": lambda s: reports.airport_delay_table(s.flights, s.airports),
    "monthly_trend": lambda s: reports.monthly_trend(s.flights),
    "flight_detail": lambda s: reports.flight_detail(s.flights, s.airlines, s.airports),
}


def report_pack_base(spark: SparkSession, folder: str) -> str:
    return f"{job_root(spark, folder)}/report_pack"


def export_report_pack(spark: SparkSession, folder: str) -> DataFrame:
    """Write the workbook's six report tables from the loaded star, all switched over together, and count them."""
    loaded = star_loaded_once(spark, folder)
    builds = {name: partial(build, loaded) for name, build in REPORT_PACK.items()}
    return spark.createDataFrame(list(publish_datasets(spark, report_pack_base(spark, folder), builds).items()), "dataset string, row_count bigint")


# In-process database used when no URL is given: an embedded in-memory Derby
# database that lives only inside this Spark application.
EMBEDDED_DB_URL = "jdbc:derby:memory:flightops;create=true"


def export_star_to_database(spark: SparkSession, folder: str, url: str = EMBEDDED_DB_URL,
                            batch_size: int = 5000, properties: dict | None = None) -> DataFrame:
    """Copy the four star tables into a relational database in batches, replacing earlier rows.

    Each task inserts its partition in batches of ``batch_size``; returns the
    row count of each database table, which the database works out itself.
    """
    counts = []
    for name, df in star_tables(star_loaded_once(spark, folder)).items():
        table = f"star_{name}"
        write_jdbc(df, url, table, properties, batch_size=batch_size)
        counts.append((name, int(read_jdbc(spark, url, f"(SELECT count(*) AS n FROM {table}) counted", properties).first()[0])))
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


# Named report templates with their bound parameters and defaults.
REPORT_TEMPLATES = {
    "busy_delay_airports": (
        """SELECT a.display_airport_name AS airport_name, a.origin_city_name AS city, count(*) AS total_flights,
                  CAST(sum(f.dep_del15) AS BIGINT) AS delayed_flights,
                  round(sum(f.dep_del15) * 1e2 / count(*), 2) AS delay_rate_pct
           FROM flights f JOIN airports a ON f.origin_airport_id = a.origin_airport_id
           GROUP BY a.display_airport_name, a.origin_city_name
           HAVING count(*) > :min_flights
           ORDER BY delay_rate_pct DESC, airport_name, city LIMIT :k""",
        {"min_flights": 100, "k": 10}),
    "airline_otp_ranking": (
        """SELECT l.carrier_name, count(*) AS total_flights,
                  count_if(f.dep_del15 = 0 AND f.cancelled = 0) AS on_time_flights,
                  round(count_if(f.dep_del15 = 0 AND f.cancelled = 0) * 1e2 / count(*), 2)
                    AS otp_pct,
                  round(avg(f.dep_delay_new), 2) AS avg_dep_delay
           FROM flights f JOIN airlines l ON f.op_unique_carrier = l.op_unique_carrier
           GROUP BY l.carrier_name
           HAVING count(*) >= :min_flights
           ORDER BY otp_pct DESC, l.carrier_name""",
        {"min_flights": 1}),
    "cancellation_reasons": (
        """SELECT f.cancellation_code, r.reason_description, count(*) AS cancellation_count,
                  round(count(*) * 1e2 / (SELECT sum(cancelled) FROM flights), 2) AS share_pct
           FROM flights f JOIN delay_reasons r ON r.reason_code = concat('CANCEL_', f.cancellation_code)
           WHERE f.cancelled = 1 AND f.month BETWEEN :first_month AND :last_month
           GROUP BY f.cancellation_code, r.reason_description
           ORDER BY cancellation_count DESC, f.cancellation_code""",
        {"first_month": 1, "last_month": 12}),
    "delayed_routes": (
        """SELECT origin, origin_city_name AS origin_city, dest, dest_city_name AS dest_city,
                  count(*) AS route_volume, round(avg(dep_delay_new), 1) AS avg_dep_delay,
                  round(sum(dep_del15) * 1e2 / count(*), 2) AS delay_rate_pct
           FROM flights
           GROUP BY origin, origin_city_name, dest, dest_city_name
           HAVING count(*) >= :min_volume
           ORDER BY delay_rate_pct DESC, origin, origin_city, dest, dest_city LIMIT :k""",
        {"min_volume": 20, "k": 15}),
}


def run_sql(spark: SparkSession, tables: dict[str, DataFrame], text: str | None = None,
            template: str | None = None, args: dict | None = None) -> DataFrame:
    """Analyst SQL over the star tables: free text, or a named template with bound parameters.

    The tables are exposed as temporary views; parameters are bound by
    Spark (``:name`` markers), never pasted into the text.
    """
    if (text is None) == (template is None):
        raise ValueError("give either SQL text or a template name")
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    if template is not None:
        text, defaults = REPORT_TEMPLATES[template]
        args = {**defaults, **(args or {})}
    if not text.strip():
        raise ValueError("empty SQL")
    return spark.sql(text, args=args or None)


def run_report_sql(spark: SparkSession, folder: str, text: str | None = None, template: str | None = None,
                   args: dict | None = None) -> DataFrame:
    """Run SQL over the loaded star tables (default: the delayed-routes template); a month filter reads only those months."""
    if text is None and template is None:
        template = "delayed_routes"
    return run_sql(spark, star_tables(star_loaded_once(spark, folder)), text, template, args)


def validate_raw_feeds(spark: SparkSession, folder: str) -> DataFrame:
    """Key, NOT NULL and foreign-key violations in the raw feeds, one row per check."""
    carriers = read_feed(spark, folder, "carrier_decode")
    listing = read_feed(spark, folder, "airport_list")
    raw = read_feed(spark, folder, "ontime_reporting")
    airlines = star.build_airlines(carriers)
    ids = listing.where(F.col("ORIGIN_AIRPORT_ID").isNotNull()).select(F.col("ORIGIN_AIRPORT_ID").alias("origin_airport_id")).distinct()
    c = carriers.agg(
        F.count_if(F.col("OP_UNIQUE_CARRIER").isNull() | F.col("CARRIER_NAME").isNull()).alias("carrier_null_key"))
    dup_c = carriers.where(F.col("OP_UNIQUE_CARRIER").isNotNull() & F.col("CARRIER_NAME").isNotNull()).groupBy(
        "OP_UNIQUE_CARRIER").count().agg(F.count_if(F.col("count") > 1).alias("carrier_duplicate_key"))
    a = listing.agg(F.count_if(F.col("ORIGIN_AIRPORT_ID").isNull()).alias("airport_null_key"))
    dup_a = listing.where(F.col("ORIGIN_AIRPORT_ID").isNotNull()).groupBy("ORIGIN_AIRPORT_ID").count().agg(
        F.count_if(F.col("count") > 1).alias("airport_duplicate_key"))
    carrier_ok = star.checked_broadcast(airlines.select(F.col("op_unique_carrier").alias("_c"),
                                                        F.lit(True).alias("_c_ok")))
    origin_ok = star.checked_broadcast(ids.select(F.col("origin_airport_id").alias("_o"), F.lit(True).alias("_o_ok")))
    dest_ok = star.checked_broadcast(ids.select(F.col("origin_airport_id").alias("_d"), F.lit(True).alias("_d_ok")))
    keyed = F.col("OP_UNIQUE_CARRIER").isNotNull() & F.col("ORIGIN_AIRPORT_ID").isNotNull() & F.col(
        "DEST_AIRPORT_ID").isNotNull()
    flagged = (raw.join(carrier_ok, raw["OP_UNIQUE_CARRIER"] == F.col("_c"), "left")
               .join(origin_ok, raw["ORIGIN_AIRPORT_ID"] == F.col("_o"), "left")
               .join(dest_ok, raw["DEST_AIRPORT_ID"] == F.col("_d"), "left"))
    fl = flagged.agg(
        F.count_if(~keyed).alias("flight_null_key"),
        F.count_if(keyed & F.col("_c_ok").isNull()).alias("flight_unknown_carrier"),
        F.count_if(keyed & F.col("_o_ok").isNull()).alias("flight_unknown_origin"),
        F.count_if(keyed & F.col("_d_ok").isNull()).alias("flight_unknown_dest"))
    checks = ["carrier_null_key", "carrier_duplicate_key", "airport_null_key", "airport_duplicate_key",
              "flight_null_key", "flight_unknown_carrier", "flight_unknown_origin", "flight_unknown_dest"]
    parts = [c, dup_c, a, dup_a, fl]
    longs = [p.unpivot([], p.columns, "check_name", "violations") for p in parts]
    out = longs[0]
    for x in longs[1:]:
        out = out.unionByName(x)
    return out.select("check_name", F.col("violations").cast("bigint")).orderBy(
        F.array_position(F.array(*[F.lit(n) for n in checks]), F.col("check_name")))



# Reference SQL (DuckDB, over the raw feeds as views) of the feed checks above.
VALIDATE_RAW_FEEDS_SQL = star.with_star_sql("""
, keyed AS (
  SELECT * FROM ontime_reporting
  WHERE OP_UNIQUE_CARRIER IS NOT NULL AND ORIGIN_AIRPORT_ID IS NOT NULL AND DEST_AIRPORT_ID IS NOT NULL
)
SELECT * FROM (VALUES
  ('carrier_null_key',
   (SELECT count(*) FROM carrier_decode WHERE OP_UNIQUE_CARRIER IS NULL OR CARRIER_NAME IS NULL)),
  ('carrier_duplicate_key',
   (SELECT count(*) FROM (SELECT OP_UNIQUE_CARRIER FROM carrier_decode
                          WHERE OP_UNIQUE_CARRIER IS NOT NULL AND CARRIER_NAME IS NOT NULL
                          GROUP BY OP_UNIQUE_CARRIER HAVING count(*) > 1))),
  ('airport_null_key', (SELECT count(*) FROM airport_list WHERE ORIGIN_AIRPORT_ID IS NULL)),
  ('airport_duplicate_key',
   (SELECT count(*) FROM (SELECT ORIGIN_AIRPORT_ID FROM airport_list WHERE ORIGIN_AIRPORT_ID IS NOT NULL
                          GROUP BY ORIGIN_AIRPORT_ID HAVING count(*) > 1))),
  ('flight_null_key',
   (SELECT count(*) FROM ontime_reporting
    WHERE OP_UNIQUE_CARRIER IS NULL OR ORIGIN_AIRPORT_ID IS NULL OR DEST_AIRPORT_ID IS NULL)),
  ('flight_unknown_carrier',
   (SELECT count(*) FROM keyed WHERE OP_UNIQUE_CARRIER NOT IN (SELECT op_unique_carrier FROM airlines))),
  ('flight_unknown_origin',
   (SELECT count(*) FROM keyed WHERE ORIGIN_AIRPORT_ID NOT IN (SELECT origin_airport_id FROM airports))),
  ('flight_unknown_dest',
   (SELECT count(*) FROM keyed WHERE DEST_AIRPORT_ID NOT IN (SELECT origin_airport_id FROM airports)))
) AS checks(check_name, violations)
""")

# Reference SQL of the publishing jobs' read-back counts.
LOAD_STAR_SCHEMA_SQL = star.with_star_sql("""
SELECT 'airlines' AS table_name, (SELECT count(*) FROM airlines) AS row_count
UNION ALL SELECT 'airports', (SELECT count(*) FROM airports)
UNION ALL SELECT 'delay_reasons', 9
UNION ALL SELECT 'flights', (SELECT count(*) FROM flights)
""")

WRITE_FACT_LAYOUT_SQL = star.with_star_sql("""
SELECT month, count(*) AS row_count FROM flights GROUP BY month
""")

EXPORT_REPORT_PACK_SQL = star.with_star_sql("""
SELECT 'kpi_summary' AS dataset, 1 AS row_count
UNION ALL SELECT 'airline_leaderboard', least(5, (SELECT count(DISTINCT carrier_name) FROM flights
                                                  JOIN airlines USING (op_unique_carrier)))
UNION ALL SELECT 'airline_otp_total', (SELECT count(DISTINCT carrier_name) + 1 FROM flights
                                        JOIN airlines USING (op_unique_carrier))
UNION ALL SELECT 'airport_delay_table', least(10, (SELECT count(*) FROM (
                  SELECT DISTINCT a.display_airport_name, a.origin_city_name FROM flights f
                  JOIN airports a USING (origin_airport_id))))
UNION ALL SELECT 'monthly_trend', (SELECT count(DISTINCT month) FROM flights)
UNION ALL SELECT 'flight_detail', (SELECT count(*) FROM flights)
""")
