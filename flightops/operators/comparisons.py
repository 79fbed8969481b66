"""Comparisons across the network: airlines against their peers, lasting bottlenecks, routes that could merge flights.

Each function first aggregates the flights to their days or routes. Windows run over these small tables
only: the airlines of an airport's day, or the days of an airport.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightops.functions import measures as M
from flightops.operators.dashboards import distinct_aircraft
from flightops.operators.star import checked_broadcast, with_star_sql


def airline_vs_peers(flights: DataFrame, airlines: DataFrame) -> DataFrame:
    """Each airline name's delay rate next to that of other airlines at the same airport on the same day.

    An airline that is late where its peers are not has causes of its own. Only operated flights count, and
    of these only the ones with peers. Flights without a date have no known day and thus no peers.
    """
    names = checked_broadcast(airlines.select("op_unique_carrier", "carrier_name"))
    by_day = (
        flights.where(M.operated() & F.col("flight_date").isNotNull()).join(names, "op_unique_carrier")
        .groupBy("origin_airport_id", "flight_date", "carrier_name")
        .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("dep_del15") == 1).alias("late"))
    )
    day = Window.partitionBy("origin_airport_id", "flight_date")
    peers = by_day.select("carrier_name", "n", "late", (F.sum("n").over(day) - F.col("n")).alias("peers"),
                          (F.sum("late").over(day) - F.col("late")).alias("late_peers"))
    compared = F.sum("n")
    return peers.where("peers > 0").groupBy("carrier_name").agg(
        compared.alias("compared_flights"), (F.sum("late") / compared).alias("delay_rate"),
        (F.sum(F.col("n") * F.col("late_peers") / F.col("peers")) / compared).alias("peer_delay_rate"))


def missed_goal_spells(flights: DataFrame, airports: DataFrame, goal: float = 0.80) -> DataFrame:
    """Unbroken runs of days on which an origin airport was not above the on-time goal.

    A day on which every flight was cancelled misses the goal; a day without flights ends the run.
    """
    missed = (
        flights.where(F.col("flight_date").isNotNull()).groupBy("origin_airport_id", "flight_date")
        .agg(*M.measure_columns(["otp", "total_flights", "delayed_flights"]), F.count_if(~M.operated()).alias("cancelled_flights"))
        .where(F.col("otp") <= goal)
    )
    # Successive dates less their place in the order all give the same date.
    place = F.row_number().over(Window.partitionBy("origin_airport_id").orderBy("flight_date"))
    spells = missed.withColumn("_run", F.date_sub("flight_date", place)).groupBy("origin_airport_id", "_run").agg(
        F.min("flight_date").alias("first_date"), F.max("flight_date").alias("last_date"), F.count(F.lit(1)).cast("int").alias("days"),
        F.sum("total_flights").alias("flights"), *[F.sum(c).alias(c) for c in ("delayed_flights", "cancelled_flights")])
    names = checked_broadcast(airports.select("origin_airport_id", "display_airport_name"))
    return spells.join(names, "origin_airport_id").select(
        "origin_airport_id", "display_airport_name", "first_date", "last_date", "days", "flights", "delayed_flights", "cancelled_flights")


def route_consolidation(flights: DataFrame, aircraft: DataFrame) -> DataFrame:
    """Per route and month, how many fewer flights would carry the same seats in the largest aircraft flown there.

    Operated flights of registered aircraft count. Where no seats are known, every flight is still needed.
    """
    planes = checked_broadcast(distinct_aircraft(aircraft).select("tail_num", "number_of_seats"))
    routes = flights.where(M.operated()).join(planes, "tail_num").groupBy("origin_airport_id", "dest_airport_id", "month").agg(
        F.count(F.lit(1)).alias("flights"), F.count_if(F.col("dep_del15") == 1).alias("_late"),
        F.sum("number_of_seats").cast("bigint").alias("seats"), F.max("number_of_seats").cast("int").alias("largest_seats"))
    needed = F.when(F.col("largest_seats") > 0, F.expr("(seats + largest_seats - 1) div largest_seats")).otherwise(F.col("flights"))
    return routes.withColumn("flights_needed", needed).select(
        "origin_airport_id", "dest_airport_id", "month", "flights", (F.col("_late") / F.col("flights")).alias("delay_rate"),
        "seats", "largest_seats", "flights_needed", (F.col("flights") - F.col("flights_needed")).alias("flights_saved"))


# --- reference SQL ---------------------------------------------------------------
# DuckDB statements over the feeds, written row by row rather than from aggregates.

AIRLINE_VS_PEERS_SQL = with_star_sql("""
, f AS (
  SELECT carrier_name, origin_airport_id, flight_date, CASE WHEN dep_del15 = 1 THEN 1 ELSE 0 END AS late
  FROM flights JOIN airlines USING (op_unique_carrier) WHERE coalesce(cancelled, 0) = 0
)
, compared AS (
  SELECT a.carrier_name, a.late,
         (SELECT avg(b.late) FROM f b WHERE b.origin_airport_id = a.origin_airport_id AND b.flight_date = a.flight_date
                                        AND b.carrier_name <> a.carrier_name) AS peer_share
  FROM f a
)
SELECT carrier_name, count(*) AS compared_flights, avg(late) AS delay_rate, avg(peer_share) AS peer_delay_rate
FROM compared WHERE peer_share IS NOT NULL GROUP BY carrier_name
""")

MISSED_GOAL_SPELLS_SQL = with_star_sql("""
, days AS (
  SELECT origin_airport_id, flight_date, count(*) AS flights,
         count(*) FILTER (WHERE coalesce(cancelled, 0) = 0 AND dep_del15 = 1) AS delayed,
         count(*) FILTER (WHERE coalesce(cancelled, 0) <> 0) AS cancelled,
         coalesce(count(*) FILTER (WHERE coalesce(cancelled, 0) = 0 AND coalesce(dep_del15, 0) = 0)
                  / nullif(count(*) FILTER (WHERE coalesce(cancelled, 0) = 0), 0), 0.0) > 0.80 AS met
  FROM flights WHERE flight_date IS NOT NULL GROUP BY origin_airport_id, flight_date
)
, missed AS (SELECT * FROM days WHERE NOT met)
, starts AS (
  SELECT *, CASE WHEN lag(flight_date) OVER w = flight_date - 1 THEN 0 ELSE 1 END AS starts
  FROM missed WINDOW w AS (PARTITION BY origin_airport_id ORDER BY flight_date)
)
, spells AS (SELECT *, sum(starts) OVER (PARTITION BY origin_airport_id ORDER BY flight_date) AS spell FROM starts)
SELECT origin_airport_id, any_value(display_airport_name) AS display_airport_name, min(flight_date) AS first_date,
       max(flight_date) AS last_date, CAST(count(*) AS INT) AS days, CAST(sum(flights) AS BIGINT) AS flights,
       CAST(sum(delayed) AS BIGINT) AS delayed_flights, CAST(sum(cancelled) AS BIGINT) AS cancelled_flights
FROM spells JOIN airports USING (origin_airport_id) GROUP BY origin_airport_id, spell
""")

ROUTE_CONSOLIDATION_SQL = with_star_sql("""
, planes AS (SELECT DISTINCT TAIL_NUM, NUMBER_OF_SEATS FROM aircraft)
, routes AS (
  SELECT origin_airport_id, dest_airport_id, month, count(*) AS flights,
         count(*) FILTER (WHERE dep_del15 = 1) / count(*) AS delay_rate,
         CAST(sum(NUMBER_OF_SEATS) AS BIGINT) AS seats, CAST(max(NUMBER_OF_SEATS) AS INT) AS largest_seats
  FROM flights f JOIN planes p ON p.TAIL_NUM = f.tail_num WHERE coalesce(cancelled, 0) = 0
  GROUP BY origin_airport_id, dest_airport_id, month
)
, needed AS (
  SELECT *, CASE WHEN largest_seats > 0 THEN CAST(ceil(seats / largest_seats) AS BIGINT) ELSE flights END AS flights_needed FROM routes
)
SELECT *, flights - flights_needed AS flights_saved FROM needed
""")
