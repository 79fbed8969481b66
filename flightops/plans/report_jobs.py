"""Report jobs: each reads the raw feeds in a folder and returns one report.

Every function has the signature ``(spark, folder) -> DataFrame``. The star
schema is planned lazily from the feeds (see :mod:`flightops.plans.star_inputs`)
and the report is one more lazy step on top, so a single Spark job scans the
on-time records once per report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flightops.operators import reports
from flightops.operators import star as star_ops
from flightops.plans.star_inputs import star_from_feeds
from flightops.sources.feeds import read_feed


def airline_delay_summary(spark: SparkSession, folder: str) -> DataFrame:
    s = star_from_feeds(spark, folder)
    return reports.airline_delay_summary(s.flights, s.airlines)


def top_delay_airports(spark: SparkSession, folder: str) -> DataFrame:
    s = star_from_feeds(spark, folder)
    return reports.top_delay_airports(s.flights, s.airports)


def precipitation_impact(spark: SparkSession, folder: str) -> DataFrame:
    return reports.precipitation_impact(star_from_feeds(spark, folder).flights)


def time_block_profile(spark: SparkSession, folder: str) -> DataFrame:
    return reports.time_block_profile(star_from_feeds(spark, folder).flights)


def busy_delay_airports(spark: SparkSession, folder: str) -> DataFrame:
    s = star_from_feeds(spark, folder)
    return reports.busy_delay_airports(s.flights, s.airports)


def airline_otp_ranking(spark: SparkSession, folder: str) -> DataFrame:
    s = star_from_feeds(spark, folder)
    return reports.airline_otp_ranking(s.flights, s.airlines)


def cancellation_reasons(spark: SparkSession, folder: str) -> DataFrame:
    s = star_from_feeds(spark, folder)
    return reports.cancellation_reasons(s.flights, s.reasons)


def delayed_routes(spark: SparkSession, folder: str) -> DataFrame:
    return reports.delayed_routes(star_from_feeds(spark, folder).flights)


def airline_otp_table(spark: SparkSession, folder: str) -> DataFrame:
    s = star_from_feeds(spark, folder)
    return reports.airline_otp_table(s.flights, s.airlines)


def airline_otp_total(spark: SparkSession, folder: str) -> DataFrame:
    s = star_from_feeds(spark, folder)
    return reports.airline_otp_total(s.flights, s.airlines)


def airport_delay_table(spark: SparkSession, folder: str) -> DataFrame:
    s = star_from_feeds(spark, folder)
    return reports.airport_delay_table(s.flights, s.airports)


def monthly_trend(spark: SparkSession, folder: str) -> DataFrame:
    return reports.monthly_trend(star_from_feeds(spark, folder).flights)


def typical_concurrency(spark: SparkSession, folder: str) -> DataFrame:
    s = star_from_feeds(spark, folder)
    return reports.typical_concurrency(s.flights, s.airports)


def kpi_summary(spark: SparkSession, folder: str) -> DataFrame:
    return reports.kpi_summary(star_from_feeds(spark, folder).flights)


def weather_coverage(spark: SparkSession, folder: str) -> DataFrame:
    weather = star_ops.map_station_weather(
        read_feed(spark, folder, "station_weather"), read_feed(spark, folder, "airport_list"))
    return reports.weather_coverage(weather)


def flight_detail(spark: SparkSession, folder: str) -> DataFrame:
    s = star_from_feeds(spark, folder, with_id=True)
    return reports.flight_detail(s.flights, s.airlines, s.airports)


def airline_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    s = star_from_feeds(spark, folder)
    return reports.airline_leaderboard(s.flights, s.airlines)


def flight_status_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    return reports.flight_status_breakdown(star_from_feeds(spark, folder).flights)


def build_airlines(spark: SparkSession, folder: str) -> DataFrame:
    return star_ops.build_airlines(read_feed(spark, folder, "carrier_decode"))


def build_airports(spark: SparkSession, folder: str) -> DataFrame:
    return star_ops.build_airports(read_feed(spark, folder, "airport_list"),
                                   read_feed(spark, folder, "airport_coords"))


def map_station_weather(spark: SparkSession, folder: str) -> DataFrame:
    return star_ops.map_station_weather(read_feed(spark, folder, "station_weather"),
                                        read_feed(spark, folder, "airport_list"))
