"""Fixed operational reports over the star schema.

Every report is one scan of the flights fact with partial (map-side)
aggregation; dimension joins broadcast the dimension, so a hub airport or a
dominant carrier never concentrates fact rows in one task. Top-k reports
finish with ``orderBy().limit(k)``, which Spark runs as a per-partition top-k
followed by a k-row merge.

Counting conventions of these reports (unlike the dashboard measures):
``total`` includes cancelled flights, a delay rate is ``sum(dep_del15) * 100 /
total`` with NULL flags ignored, and on-time means ``dep_del15 = 0 AND
cancelled = 0``. Rates and means are rounded half up to 2 places unless the
report says otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightops.functions.scalars import TIME_BLOCKS, div0, flight_status, month_name, percent, prefixed_key, round_half_up
from flightops.operators.star import checked_broadcast, reason_values_sql, with_star_sql


def _by_airline(flights: DataFrame, airlines: DataFrame) -> DataFrame:
    names = checked_broadcast(airlines.select("op_unique_carrier", "carrier_name"))
    return flights.join(names, "op_unique_carrier", "inner")


def _by_origin(flights: DataFrame, airports: DataFrame) -> DataFrame:
    dims = checked_broadcast(airports.select(
        "origin_airport_id", "display_airport_name",
        F.col("origin_city_name").alias("airport_city")))
    return flights.join(dims, "origin_airport_id", "inner")


def airline_delay_summary(flights: DataFrame, airlines: DataFrame) -> DataFrame:
    """Per airline name: flights, delayed departures, delay rate and mean delay, worst first."""
    g = _by_airline(flights, airlines).groupBy("carrier_name").agg(
        F.count(F.lit(1)).alias("total_flights"),
        F.sum("dep_del15").cast("bigint").alias("delayed_flights"),
        F.avg("dep_delay_new").alias("avg_delay"),
    )
    return g.select(
        "carrier_name", "total_flights", "delayed_flights",
        round_half_up(percent("delayed_flights", "total_flights"), 2).alias("delay_rate"),
        round_half_up("avg_delay", 2).alias("avg_delay"),
    ).orderBy(F.desc_nulls_last("delay_rate"), F.asc_nulls_last("carrier_name"))


def _origin_delay_groups(flights: DataFrame, airports: DataFrame, keys: list[str]) -> DataFrame:
    return _by_origin(flights, airports).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("dep_del15").cast("bigint").alias("delayed"),
        F.avg("dep_delay_new").alias("avg_delay"),
    )


def top_delay_airports(flights: DataFrame, airports: DataFrame, k: int = 10) -> DataFrame:
    """The k origin airport names with the highest delay rate, no minimum volume."""
    g = _origin_delay_groups(flights, airports, ["display_airport_name"])
    out = g.select(
        F.col("display_airport_name").alias("airport_name"),
        F.col("n").alias("total_departures"),
        F.col("delayed").alias("delayed_departures"),
        round_half_up(percent("delayed", "n"), 2).alias("delay_rate"),
        round_half_up("avg_delay", 2).alias("avg_delay"),
    )
    return out.orderBy(F.desc_nulls_last("delay_rate"), F.asc_nulls_last("airport_name")).limit(k)


def precipitation_impact(flights: DataFrame, min_flights: int = 10) -> DataFrame:
    """Mean departure delay per exact precipitation value seen on more than ``min_flights`` flights."""
    g = flights.where(F.col("prcp").isNotNull()).groupBy("prcp").agg(
        F.avg("dep_delay_new").alias("avg_delay"),
        F.count(F.lit(1)).alias("flight_count"),
    )
    return g.where(F.col("flight_count") > min_flights).orderBy("prcp")


def time_block_profile(flights: DataFrame) -> DataFrame:
    """Unrounded mean departure delay and delay rate per departure block, in time order."""
    g = flights.groupBy("dep_time_blk").agg(
        F.avg("dep_delay_new").alias("avg_delay"),
        percent(F.sum("dep_del15"), F.count(F.lit(1))).alias("delay_rate"),
    )
    return g.orderBy(F.asc_nulls_last("dep_time_blk"))


def busy_delay_airports(flights: DataFrame, airports: DataFrame, k: int = 10,
                        min_flights: int = 100) -> DataFrame:
    """Top k (airport name, city) by delay rate among those with more than ``min_flights``."""
    g = _origin_delay_groups(flights, airports, ["display_airport_name", "airport_city"])
    out = g.where(F.col("n") > min_flights).select(
        F.col("display_airport_name").alias("airport_name"),
        F.col("airport_city").alias("city"),
        F.col("n").alias("total_flights"),
        F.col("delayed").alias("delayed_flights"),
        round_half_up(percent("delayed", "n"), 2).alias("delay_rate_pct"),
    )
    return out.orderBy(F.desc_nulls_last("delay_rate_pct"), F.asc_nulls_last("airport_name"),
                       F.asc_nulls_last("city")).limit(k)


def _airline_counts(flights: DataFrame, airlines: DataFrame) -> DataFrame:
    return _by_airline(flights, airlines).groupBy("carrier_name").agg(
        F.count(F.lit(1)).alias("total_flights"),
        F.count_if((F.col("dep_del15") == 0) & (F.col("cancelled") == 0)).alias("on_time_flights"),
        F.count_if((F.col("dep_del15") == 1) & (F.col("cancelled") == 0)).alias("delayed_flights"),
        F.coalesce(F.sum("cancelled"), F.lit(0)).cast("bigint").alias("cancelled_flights"),
        F.sum("dep_delay_new").alias("delay_sum"),
        F.count("dep_delay_new").alias("delay_n"),
    )


def airline_otp_ranking(flights: DataFrame, airlines: DataFrame) -> DataFrame:
    """Airline names ranked by on-time share of all flights."""
    g = _airline_counts(flights, airlines)
    return g.select(
        "carrier_name", "total_flights", "on_time_flights",
        round_half_up(percent("on_time_flights", "total_flights"), 2).alias("otp_pct"),
        round_half_up(F.try_divide("delay_sum", "delay_n"), 2).alias("avg_dep_delay"),
    ).orderBy(F.desc_nulls_last("otp_pct"), F.asc_nulls_last("carrier_name"))


def _otp_table(g: DataFrame) -> DataFrame:
    return g.select(
        "carrier_name", "total_flights", "on_time_flights", "delayed_flights", "cancelled_flights",
        round_half_up(percent("on_time_flights", "total_flights"), 2).alias("otp_pct"),
        round_half_up(F.try_divide("delay_sum", "delay_n"), 2).alias("avg_dep_delay"),
        "delay_sum", "delay_n",
    )


def airline_otp_table(flights: DataFrame, airlines: DataFrame) -> DataFrame:
    """Per airline name: flights, on-time, delayed and cancelled counts, OTP and mean delay."""
    t = _otp_table(_airline_counts(flights, airlines)).drop("delay_sum", "delay_n")
    return t.orderBy(F.desc_nulls_last("otp_pct"), F.asc_nulls_last("carrier_name"))


def airline_otp_total(flights: DataFrame, airlines: DataFrame) -> DataFrame:
    """The airline on-time table plus a grand-total row.

    The total keeps the workbook's plain mean of the carriers' rounded mean
    delays and adds ``weighted_avg_dep_delay``, the mean over all flights.
    The total is computed from the per-carrier rows, so the fact is scanned once.
    """
    t = _otp_table(_airline_counts(flights, airlines))
    carriers = t.select(
        "carrier_name", F.lit(False).alias("is_total"), "total_flights", "on_time_flights",
        "delayed_flights", "cancelled_flights", "otp_pct", "avg_dep_delay",
        F.col("avg_dep_delay").alias("weighted_avg_dep_delay"), "delay_sum", "delay_n")
    total = carriers.agg(
        F.lit("Grand Total").alias("carrier_name"),
        F.lit(True).alias("is_total"),
        F.coalesce(F.sum("total_flights"), F.lit(0)).cast("bigint").alias("total_flights"),
        F.coalesce(F.sum("on_time_flights"), F.lit(0)).cast("bigint").alias("on_time_flights"),
        F.coalesce(F.sum("delayed_flights"), F.lit(0)).cast("bigint").alias("delayed_flights"),
        F.coalesce(F.sum("cancelled_flights"), F.lit(0)).cast("bigint").alias("cancelled_flights"),
        round_half_up(percent(F.sum("on_time_flights"), F.sum("total_flights")), 2).alias("otp_pct"),
        F.avg("avg_dep_delay").alias("avg_dep_delay"),
        round_half_up(F.try_divide(F.sum("delay_sum"), F.sum("delay_n")), 2).alias("weighted_avg_dep_delay"),
    )
    ordered = carriers.drop("delay_sum", "delay_n")
    return ordered.unionByName(total).orderBy(
        F.col("is_total"), F.desc_nulls_last("otp_pct"), F.asc_nulls_last("carrier_name"))


def airport_delay_table(flights: DataFrame, airports: DataFrame, k: int = 10) -> DataFrame:
    """The k (airport name, city) groups with the highest delay rate, no minimum volume."""
    g = _origin_delay_groups(flights, airports, ["display_airport_name", "airport_city"])
    out = g.select(
        F.col("display_airport_name").alias("airport_name"),
        F.col("airport_city").alias("city"),
        F.col("n").alias("total_departures"),
        F.col("delayed").alias("delayed_departures"),
        round_half_up(percent("delayed", "n"), 2).alias("delay_rate"),
        round_half_up("avg_delay", 2).alias("avg_delay"),
    )
    return out.orderBy(F.desc_nulls_last("delay_rate"), F.asc_nulls_last("airport_name"),
                       F.asc_nulls_last("city")).limit(k)


def cancellation_reasons(flights: DataFrame, reasons: DataFrame) -> DataFrame:
    """Cancellations per code with description and share of all cancellations.

    One pass: per-code counts and per-code sums of the cancelled flag; the
    denominator is the total of the per-code sums, taken over that small table.
    """
    per_code = flights.groupBy("cancellation_code").agg(
        F.count_if(F.col("cancelled") == 1).alias("cancellation_count"),
        F.coalesce(F.sum("cancelled"), F.lit(0)).alias("cancelled_sum"),
    )
    with_total = per_code.withColumn("all_cancelled", F.sum("cancelled_sum").over(Window.partitionBy()))
    desc = checked_broadcast(reasons.select("reason_code", "reason_description"))
    coded = with_total.where(F.col("cancellation_code").isNotNull() & (F.col("cancellation_count") > 0))
    joined = coded.join(desc, prefixed_key("CANCEL_", coded["cancellation_code"]) == desc["reason_code"])
    return joined.select(
        "cancellation_code", "reason_description", "cancellation_count",
        round_half_up(percent("cancellation_count", "all_cancelled"), 2).alias("share_pct"),
    ).orderBy(F.desc("cancellation_count"), F.asc_nulls_last("cancellation_code"))


def delayed_routes(flights: DataFrame, k: int = 15, min_volume: int = 20) -> DataFrame:
    """The k routes with at least ``min_volume`` flights and the highest delay rate."""
    keys = ["origin", "origin_city_name", "dest", "dest_city_name"]
    g = flights.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("route_volume"),
        F.avg("dep_delay_new").alias("avg_dep_delay"),
        F.sum("dep_del15").alias("delayed"),
    ).where(F.col("route_volume") >= min_volume)
    out = g.select(
        "origin", F.col("origin_city_name").alias("origin_city"), "dest",
        F.col("dest_city_name").alias("dest_city"), "route_volume",
        round_half_up("avg_dep_delay", 1).alias("avg_dep_delay"),
        round_half_up(percent("delayed", "route_volume"), 2).alias("delay_rate_pct"),
    )
    return out.orderBy(F.desc_nulls_last("delay_rate_pct"), *[F.asc_nulls_last(c) for c in
                       ("origin", "origin_city", "dest", "dest_city")]).limit(k)


def monthly_trend(flights: DataFrame) -> DataFrame:
    """Per month present: flights, delayed departures, delay rate and cancellation percentage."""
    g = flights.groupBy("month").agg(
        F.count(F.lit(1)).alias("total_flights"),
        F.sum("dep_del15").cast("bigint").alias("delayed_flights"),
        F.sum("cancelled").alias("cancelled"),
    )
    return g.select(
        "month", month_name("month").alias("month_name"), "total_flights", "delayed_flights",
        round_half_up(percent("delayed_flights", "total_flights"), 2).alias("delay_rate"),
        round_half_up(percent("cancelled", "total_flights"), 2).alias("cancellation_rate"),
    ).orderBy(F.asc_nulls_last("month"))


def typical_concurrency(flights: DataFrame, airports: DataFrame, default: int = 15) -> DataFrame:
    """Typical same-block departures per day for every airport and departure block.

    Daily counts per (airport, block, date) are partially aggregated, then
    averaged per (airport, block); the full grid of listed airports times the
    19 blocks is generated from the airport dimension with ``explode``.
    """
    daily = flights.groupBy("origin_airport_id", "dep_time_blk", "flight_date").agg(
        F.count(F.lit(1)).alias("n"))
    typical = daily.groupBy("origin_airport_id", "dep_time_blk").agg(
        F.floor(F.avg("n")).cast("int").alias("typical_flights"))
    grid = airports.select(
        "origin_airport_id", F.explode(F.array(*[F.lit(b) for b in TIME_BLOCKS])).alias("dep_time_blk"))
    return grid.join(typical, ["origin_airport_id", "dep_time_blk"], "left").select(
        "origin_airport_id", "dep_time_blk",
        F.coalesce(F.col("typical_flights"), F.lit(default)).cast("int").alias("typical_flights"))


def kpi_summary(flights: DataFrame, otp_goal: float = 0.80, cancellation_goal: float = 0.02) -> DataFrame:
    """Headline cards from data: flights, OTP, mean delay, cancellation rate and goal checks."""
    operated = F.coalesce(F.col("cancelled"), F.lit(0)) == 0
    g = flights.agg(
        F.count(F.lit(1)).alias("total_flights"),
        F.count_if(operated & (F.coalesce(F.col("dep_del15"), F.lit(0)) == 0)).alias("on_time"),
        F.count_if(operated).alias("operated"),
        F.avg("dep_delay_new").alias("avg_dep_delay"),
        F.coalesce(F.sum("cancelled"), F.lit(0)).alias("cancelled"),
    )
    return g.select(
        "total_flights",
        div0("on_time", "operated").alias("otp"),
        "avg_dep_delay",
        div0("cancelled", "total_flights").alias("cancellation_rate"),
    ).select("*", (F.col("otp") > otp_goal).alias("otp_goal_met"),
             (F.col("cancellation_rate") < cancellation_goal).alias("cancellation_goal_met"))


def weather_coverage(weather: DataFrame) -> DataFrame:
    """Number of airports that received any daily weather."""
    return weather.agg(F.count_distinct("origin_airport_id").alias("airports_with_weather"))


def flight_detail(flights: DataFrame, airlines: DataFrame, airports: DataFrame) -> DataFrame:
    """Readable listing of every flight with airline and airport names and a status label."""
    names = checked_broadcast(airlines.select("op_unique_carrier", F.col("carrier_name").alias("airline")))
    ap = airports.select("origin_airport_id", "display_airport_name")
    origin = checked_broadcast(ap.select(F.col("origin_airport_id").alias("_o"),
                                         F.col("display_airport_name").alias("origin_airport")))
    dest = checked_broadcast(ap.select(F.col("origin_airport_id").alias("_d"),
                                       F.col("display_airport_name").alias("dest_airport")))
    j = (flights.join(names, "op_unique_carrier", "left")
         .join(origin, F.col("origin_airport_id") == F.col("_o"), "left")
         .join(dest, F.col("dest_airport_id") == F.col("_d"), "left"))
    return j.select(
        "flight_id", "month", "day_of_month", "day_of_week", "airline",
        F.col("op_carrier_fl_num").alias("flight_num"), "origin_airport", "dest_airport",
        F.col("dep_delay_new").alias("dep_delay_mins"), F.col("arr_delay_new").alias("arr_delay_mins"),
        F.col("dep_del15").alias("is_delayed_over_15"), "cancelled",
        flight_status().alias("flight_status"),
    )


def airline_leaderboard(flights: DataFrame, airlines: DataFrame, k: int = 5) -> DataFrame:
    """The k airline names with the best OTP, numbered 1..k (ties get distinct ranks)."""
    top = airline_otp_table(flights, airlines).limit(k)
    order = Window.orderBy(F.desc_nulls_last("otp_pct"), F.asc_nulls_last("carrier_name"))
    return top.select(
        F.row_number().over(order).cast("int").alias("rank"),
        "carrier_name", "total_flights", "otp_pct", "avg_dep_delay",
    ).orderBy("rank")


def flight_status_breakdown(flights: DataFrame) -> DataFrame:
    """Flights per month and status label, with the label's share of the month."""
    g = flights.groupBy("month", flight_status().alias("flight_status")).agg(
        F.count(F.lit(1)).alias("flights"))
    month_total = F.sum("flights").over(Window.partitionBy("month"))
    return g.select("month", "flight_status", "flights",
                    (F.col("flights") / month_total).alias("share")).orderBy("month", "flight_status")


# Reference SQL of the reports (DuckDB dialect, over the raw feeds). Each
# states what its report returns; tests compare the report with it.
AIRLINE_DELAY_SUMMARY_SQL = with_star_sql("""
SELECT carrier_name, count(*) AS total_flights, CAST(sum(dep_del15) AS BIGINT) AS delayed_flights,
       floor(sum(dep_del15) * 100.0 / count(*) * 100 + 0.5) / 100 AS delay_rate,
       floor(avg(dep_delay_new) * 100 + 0.5) / 100 AS avg_delay
FROM flights JOIN airlines USING (op_unique_carrier)
GROUP BY carrier_name
ORDER BY delay_rate DESC NULLS LAST, carrier_name
""")

TOP_DELAY_AIRPORTS_SQL = with_star_sql("""
SELECT display_airport_name AS airport_name, count(*) AS total_departures,
       CAST(sum(dep_del15) AS BIGINT) AS delayed_departures,
       floor(sum(dep_del15) * 100.0 / count(*) * 100 + 0.5) / 100 AS delay_rate,
       floor(avg(dep_delay_new) * 100 + 0.5) / 100 AS avg_delay
FROM flights JOIN airports USING (origin_airport_id)
GROUP BY display_airport_name
ORDER BY delay_rate DESC NULLS LAST, airport_name
LIMIT 10
""")

PRECIPITATION_IMPACT_SQL = with_star_sql("""
SELECT prcp, avg(dep_delay_new) AS avg_delay, count(*) AS flight_count
FROM flights WHERE prcp IS NOT NULL
GROUP BY prcp HAVING count(*) > 10
ORDER BY prcp
""")

TIME_BLOCK_PROFILE_SQL = with_star_sql("""
SELECT dep_time_blk, avg(dep_delay_new) AS avg_delay, sum(dep_del15) * 100.0 / count(*) AS delay_rate
FROM flights GROUP BY dep_time_blk ORDER BY dep_time_blk NULLS LAST
""")

BUSY_DELAY_AIRPORTS_SQL = with_star_sql("""
SELECT a.display_airport_name AS airport_name, a.origin_city_name AS city, count(*) AS total_flights,
       CAST(sum(dep_del15) AS BIGINT) AS delayed_flights,
       floor(sum(dep_del15) * 100.0 / count(*) * 100 + 0.5) / 100 AS delay_rate_pct
FROM flights f JOIN airports a USING (origin_airport_id)
GROUP BY a.display_airport_name, a.origin_city_name
HAVING count(*) > 100
ORDER BY delay_rate_pct DESC NULLS LAST, airport_name, city
LIMIT 10
""")

AIRLINE_OTP_RANKING_SQL = with_star_sql("""
SELECT carrier_name, count(*) AS total_flights,
       count(*) FILTER (WHERE dep_del15 = 0 AND cancelled = 0) AS on_time_flights,
       floor(count(*) FILTER (WHERE dep_del15 = 0 AND cancelled = 0) * 100.0 / count(*) * 100 + 0.5) / 100
         AS otp_pct,
       floor(avg(dep_delay_new) * 100 + 0.5) / 100 AS avg_dep_delay
FROM flights JOIN airlines USING (op_unique_carrier)
GROUP BY carrier_name
ORDER BY otp_pct DESC NULLS LAST, carrier_name
""")

CANCELLATION_REASONS_SQL = with_star_sql(f"""
, reasons(reason_code, reason_description) AS (VALUES {reason_values_sql()})
SELECT cancellation_code, reason_description, count(*) AS cancellation_count,
       floor(count(*) * 100.0 / (SELECT sum(cancelled) FROM flights) * 100 + 0.5) / 100 AS share_pct
FROM flights JOIN reasons ON reason_code = 'CANCEL_' || cancellation_code
WHERE cancelled = 1
GROUP BY cancellation_code, reason_description
ORDER BY cancellation_count DESC, cancellation_code
""")

DELAYED_ROUTES_SQL = with_star_sql("""
SELECT origin, origin_city_name AS origin_city, dest, dest_city_name AS dest_city, count(*) AS route_volume,
       floor(avg(dep_delay_new) * 10 + 0.5) / 10 AS avg_dep_delay,
       floor(sum(dep_del15) * 100.0 / count(*) * 100 + 0.5) / 100 AS delay_rate_pct
FROM flights
GROUP BY origin, origin_city_name, dest, dest_city_name
HAVING count(*) >= 20
ORDER BY delay_rate_pct DESC NULLS LAST, origin, origin_city, dest, dest_city
LIMIT 15
""")

AIRLINE_OTP_TABLE_SQL = with_star_sql("""
SELECT carrier_name, count(*) AS total_flights,
       count(*) FILTER (WHERE dep_del15 = 0 AND cancelled = 0) AS on_time_flights,
       count(*) FILTER (WHERE dep_del15 = 1 AND cancelled = 0) AS delayed_flights,
       CAST(coalesce(sum(cancelled), 0) AS BIGINT) AS cancelled_flights,
       floor(count(*) FILTER (WHERE dep_del15 = 0 AND cancelled = 0) * 100.0 / count(*) * 100 + 0.5) / 100
         AS otp_pct,
       floor(avg(dep_delay_new) * 100 + 0.5) / 100 AS avg_dep_delay
FROM flights JOIN airlines USING (op_unique_carrier)
GROUP BY carrier_name
ORDER BY otp_pct DESC NULLS LAST, carrier_name
""")

AIRLINE_OTP_TOTAL_SQL = with_star_sql("""
, t AS (
  SELECT carrier_name, count(*) AS total_flights,
         count(*) FILTER (WHERE dep_del15 = 0 AND cancelled = 0) AS on_time_flights,
         count(*) FILTER (WHERE dep_del15 = 1 AND cancelled = 0) AS delayed_flights,
         CAST(coalesce(sum(cancelled), 0) AS BIGINT) AS cancelled_flights,
         floor(count(*) FILTER (WHERE dep_del15 = 0 AND cancelled = 0) * 100.0 / count(*) * 100 + 0.5) / 100
           AS otp_pct,
         floor(avg(dep_delay_new) * 100 + 0.5) / 100 AS avg_dep_delay
  FROM flights JOIN airlines USING (op_unique_carrier)
  GROUP BY carrier_name
)
SELECT carrier_name, false AS is_total, total_flights, on_time_flights, delayed_flights, cancelled_flights,
       otp_pct, avg_dep_delay, avg_dep_delay AS weighted_avg_dep_delay
FROM t
UNION ALL
SELECT 'Grand Total', true, CAST(sum(total_flights) AS BIGINT), CAST(sum(on_time_flights) AS BIGINT),
       CAST(sum(delayed_flights) AS BIGINT), CAST(sum(cancelled_flights) AS BIGINT),
       floor(sum(on_time_flights) * 100.0 / sum(total_flights) * 100 + 0.5) / 100,
       avg(avg_dep_delay),
       (SELECT floor(avg(dep_delay_new) * 100 + 0.5) / 100 FROM flights JOIN airlines USING (op_unique_carrier))
FROM t
""")

AIRPORT_DELAY_TABLE_SQL = with_star_sql("""
SELECT a.display_airport_name AS airport_name, a.origin_city_name AS city, count(*) AS total_departures,
       CAST(sum(dep_del15) AS BIGINT) AS delayed_departures,
       floor(sum(dep_del15) * 100.0 / count(*) * 100 + 0.5) / 100 AS delay_rate,
       floor(avg(dep_delay_new) * 100 + 0.5) / 100 AS avg_delay
FROM flights f JOIN airports a USING (origin_airport_id)
GROUP BY a.display_airport_name, a.origin_city_name
ORDER BY delay_rate DESC NULLS LAST, airport_name, city
LIMIT 10
""")

MONTHLY_TREND_SQL = with_star_sql("""
SELECT month, monthname(make_date(2000, month, 1)) AS month_name, count(*) AS total_flights,
       CAST(sum(dep_del15) AS BIGINT) AS delayed_flights,
       floor(sum(dep_del15) * 100.0 / count(*) * 100 + 0.5) / 100 AS delay_rate,
       floor(sum(cancelled) * 100.0 / count(*) * 100 + 0.5) / 100 AS cancellation_rate
FROM flights GROUP BY month ORDER BY month
""")

TYPICAL_CONCURRENCY_SQL = with_star_sql("""
, blocks AS (
  SELECT '0001-0559' AS dep_time_blk
  UNION ALL SELECT lpad(h::VARCHAR, 2, '0') || '00-' || lpad(h::VARCHAR, 2, '0') || '59' FROM range(6, 24) r(h)
), daily AS (
  SELECT origin_airport_id, dep_time_blk, flight_date, count(*) AS n FROM flights GROUP BY ALL
), typical AS (
  SELECT origin_airport_id, dep_time_blk, CAST(floor(avg(n)) AS INT) AS t FROM daily GROUP BY ALL
)
SELECT a.origin_airport_id, b.dep_time_blk, coalesce(t.t, 15) AS typical_flights
FROM airports a CROSS JOIN blocks b
LEFT JOIN typical t ON t.origin_airport_id = a.origin_airport_id AND t.dep_time_blk = b.dep_time_blk
""")

KPI_SUMMARY_SQL = with_star_sql("""
, k AS (
  SELECT count(*) AS total_flights,
         coalesce(count(*) FILTER (WHERE coalesce(cancelled, 0) = 0 AND coalesce(dep_del15, 0) = 0)
                  / nullif(count(*) FILTER (WHERE coalesce(cancelled, 0) = 0), 0), 0.0) AS otp,
         avg(dep_delay_new) AS avg_dep_delay,
         coalesce(coalesce(sum(cancelled), 0) / nullif(count(*), 0), 0.0) AS cancellation_rate
  FROM flights
)
SELECT *, otp > 0.80 AS otp_goal_met, cancellation_rate < 0.02 AS cancellation_goal_met FROM k
""")

WEATHER_COVERAGE_SQL = with_star_sql("""
SELECT count(DISTINCT origin_airport_id) AS airports_with_weather FROM airport_weather
""")

AIRLINE_LEADERBOARD_SQL = with_star_sql("""
, t AS (
  SELECT carrier_name, count(*) AS total_flights,
         floor(count(*) FILTER (WHERE dep_del15 = 0 AND cancelled = 0) * 100.0 / count(*) * 100 + 0.5) / 100
           AS otp_pct,
         floor(avg(dep_delay_new) * 100 + 0.5) / 100 AS avg_dep_delay
  FROM flights JOIN airlines USING (op_unique_carrier)
  GROUP BY carrier_name
)
SELECT CAST(row_number() OVER (ORDER BY otp_pct DESC NULLS LAST, carrier_name) AS INT) AS rank,
       carrier_name, total_flights, otp_pct, avg_dep_delay
FROM t ORDER BY rank LIMIT 5
""")

FLIGHT_STATUS_BREAKDOWN_SQL = with_star_sql("""
, s AS (
  SELECT month, CASE WHEN cancelled = 1 THEN 'Cancelled' WHEN dep_del15 = 1 THEN 'Delayed (>15m)'
                     ELSE 'On-Time' END AS flight_status
  FROM flights
)
SELECT month, flight_status, count(*) AS flights,
       count(*) / sum(count(*)) OVER (PARTITION BY month) AS share
FROM s GROUP BY month, flight_status ORDER BY month, flight_status
""")

BUILD_AIRLINES_SQL = """
SELECT arg_min({'id': AIRLINE_ID},
               {'n': CARRIER_NAME, 'nul': AIRLINE_ID IS NULL, 'id': coalesce(AIRLINE_ID, 0)}).id::INT
         AS airline_id,
       OP_UNIQUE_CARRIER AS op_unique_carrier, min(CARRIER_NAME) AS carrier_name
FROM carrier_decode
WHERE OP_UNIQUE_CARRIER IS NOT NULL AND CARRIER_NAME IS NOT NULL
GROUP BY OP_UNIQUE_CARRIER
"""

BUILD_AIRPORTS_SQL = with_star_sql("""
SELECT origin_airport_id, display_airport_name, origin_city_name, name, latitude, longitude FROM airports
""")

MAP_STATION_WEATHER_SQL = with_star_sql("""
SELECT origin_airport_id, weather_date, w.prcp AS prcp, w.snow AS snow, w.snwd AS snwd, w.tmax AS tmax,
       w.awnd AS awnd
FROM airport_weather
""")
