"""Dashboard jobs: each reads the raw feeds in a folder and returns one visual's table.

Signature of every job: ``(spark, folder) -> DataFrame``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightops.operators import comparisons
from flightops.operators import dashboards as D
from flightops.operators import star as star_ops
from flightops.plans.publishing_jobs import star_loaded_once
from flightops.plans.star_inputs import star_from_feeds
from flightops.sources.feeds import read_feed


def monthly_performance(spark: SparkSession, folder: str) -> DataFrame:
    return D.monthly_performance(star_from_feeds(spark, folder).flights)


def otp_by_airline(spark: SparkSession, folder: str) -> DataFrame:
    s = star_from_feeds(spark, folder)
    return D.otp_by_airline(s.flights, s.airlines)


def minutes_by_cause(spark: SparkSession, folder: str) -> DataFrame:
    s = star_from_feeds(spark, folder)
    return D.minutes_by_cause(s.flights, s.reasons)


def airport_map(spark: SparkSession, folder: str) -> DataFrame:
    s = star_from_feeds(spark, folder)
    return D.airport_map(s.flights, s.airports)


def airport_kpis(spark: SparkSession, folder: str) -> DataFrame:
    s = star_from_feeds(spark, folder)
    return D.airport_kpis(s.flights, s.airports)


def airport_bottlenecks(spark: SparkSession, folder: str) -> DataFrame:
    s = star_from_feeds(spark, folder)
    return D.airport_bottlenecks(s.flights, s.airports)


def volume_vs_delay(spark: SparkSession, folder: str) -> DataFrame:
    return D.volume_vs_delay(star_from_feeds(spark, folder).flights)


def inbound_vs_outbound(spark: SparkSession, folder: str) -> DataFrame:
    s = star_from_feeds(spark, folder)
    return D.inbound_vs_outbound(s.flights, s.airports)


def best_worst_airline(spark: SparkSession, folder: str) -> DataFrame:
    s = star_from_feeds(spark, folder)
    return D.best_worst_airline(s.flights, s.airlines)


def fleet_age_vs_delay(spark: SparkSession, folder: str) -> DataFrame:
    s = star_from_feeds(spark, folder)
    return D.fleet_age_vs_delay(s.flights, s.airlines, read_feed(spark, folder, "aircraft"))


def airline_matrix(spark: SparkSession, folder: str) -> DataFrame:
    s = star_from_feeds(spark, folder)
    return D.airline_matrix(s.flights, s.airlines)


def top_airline_weekday_otp(spark: SparkSession, folder: str) -> DataFrame:
    s = star_from_feeds(spark, folder)
    return D.top_airline_weekday_otp(s.flights, s.airlines)


def delay_cause_kpis(spark: SparkSession, folder: str) -> DataFrame:
    return D.delay_cause_kpis(star_from_feeds(spark, folder).flights)


def cause_share_by_airline(spark: SparkSession, folder: str) -> DataFrame:
    s = star_from_feeds(spark, folder)
    return D.cause_share_by_airline(s.flights, s.airlines)


def weather_delay_curve(spark: SparkSession, folder: str) -> DataFrame:
    return D.weather_delay_curve(star_from_feeds(spark, folder).flights)


def weekday_block_grid(spark: SparkSession, folder: str) -> DataFrame:
    return D.weekday_block_grid(star_from_feeds(spark, folder).flights)


def cancellation_kpis(spark: SparkSession, folder: str) -> DataFrame:
    return D.cancellation_kpis(star_from_feeds(spark, folder).flights)


def cancellations_by_code(spark: SparkSession, folder: str) -> DataFrame:
    s = star_from_feeds(spark, folder)
    return D.cancellations_by_code(s.flights, s.reasons)


def daily_cancellations(spark: SparkSession, folder: str) -> DataFrame:
    return D.daily_cancellations(star_from_feeds(spark, folder).flights)


def cancellation_by_airline(spark: SparkSession, folder: str) -> DataFrame:
    s = star_from_feeds(spark, folder)
    return D.cancellation_by_airline(s.flights, s.airlines)


def weather_sensitivity(spark: SparkSession, folder: str) -> DataFrame:
    return D.weather_sensitivity(star_from_feeds(spark, folder).flights)


def late_day_buildup(spark: SparkSession, folder: str) -> DataFrame:
    return D.late_day_buildup(star_from_feeds(spark, folder).flights)


def measures_by_airline_month(spark: SparkSession, folder: str) -> DataFrame:
    s = star_from_feeds(spark, folder)
    return D.measures_by_airline_month(s.flights, s.airlines)


def calendar_dimension(spark: SparkSession, folder: str) -> DataFrame:
    return D.calendar_dimension(star_from_feeds(spark, folder).flights)


def busiest_city(flights: DataFrame, airports: DataFrame) -> str | None:
    """The origin city (as listed for its airports) with the most departures; ties by name."""
    row = (flights.join(star_ops.checked_broadcast(airports.select("origin_airport_id", "origin_city_name")
                                                   .withColumnRenamed("origin_city_name", "city")),
                        "origin_airport_id")
           .groupBy("city").count().orderBy(F.desc("count"), F.asc("city")).select("city").first())
    return None if row is None else row["city"]


def airport_drill_through(spark: SparkSession, folder: str, city: str | None = None, months=None) -> DataFrame:
    """Flights departing from a city's airports in chosen months (default: busiest city, all months).

    They come from the loaded tables, of which only the folders of these months are read.
    """
    s = star_loaded_once(spark, folder)
    if city is None:
        city = busiest_city(s.flights, s.airports)
    return star_ops.slice_facts(s.flights, s.airports, city, months)


def route_delay_trend(spark: SparkSession, folder: str) -> DataFrame:
    return D.route_delay_trend(star_from_feeds(spark, folder).flights)


def weather_delay_by_band(spark: SparkSession, folder: str) -> DataFrame:
    return D.weather_delay_by_band(star_from_feeds(spark, folder).flights)


def distance_group_delay(spark: SparkSession, folder: str) -> DataFrame:
    s = star_from_feeds(spark, folder)
    return D.distance_group_delay(s.flights, s.airlines)


def cancellation_by_weather_band(spark: SparkSession, folder: str) -> DataFrame:
    return D.cancellation_by_weather_band(star_from_feeds(spark, folder).flights)


def departure_buffer_plan(spark: SparkSession, folder: str) -> DataFrame:
    s = star_from_feeds(spark, folder)
    return D.departure_buffer_plan(s.flights, s.airports)


def airline_vs_peers(spark: SparkSession, folder: str) -> DataFrame:
    s = star_from_feeds(spark, folder)
    return comparisons.airline_vs_peers(s.flights, s.airlines)


def missed_goal_spells(spark: SparkSession, folder: str) -> DataFrame:
    s = star_from_feeds(spark, folder)
    return comparisons.missed_goal_spells(s.flights, s.airports)


def route_consolidation(spark: SparkSession, folder: str) -> DataFrame:
    return comparisons.route_consolidation(star_from_feeds(spark, folder).flights, read_feed(spark, folder, "aircraft"))
