"""Lazy construction of the star schema from a folder of raw feeds.

Jobs that report on flights call :func:`star_from_feeds` and get lazily
planned DataFrames: nothing is read until an action runs, and Catalyst prunes
every feed column a report does not use.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from flightops.operators import star
from flightops.sources.feeds import read_feed


@dataclass
class Star:
    airlines: DataFrame
    airports: DataFrame
    weather: DataFrame
    flights: DataFrame
    reasons: DataFrame


def star_from_feeds(spark: SparkSession, folder: str, year: int = 2019, with_id: bool = False,
                    read: Callable[[SparkSession, str, str], DataFrame] = read_feed) -> Star:
    """The four star tables (and the airport-day weather) planned from raw feeds.

    ``with_id`` adds the surrogate ``flight_id``; reports leave it out so that
    their filters push down into the on-time scan. ``read`` gives a feed by its folder and name.
    """
    airlines = star.build_airlines(read(spark, folder, "carrier_decode"))
    listing = read(spark, folder, "airport_list")
    airports = star.build_airports(listing, read(spark, folder, "airport_coords"))
    weather = star.map_station_weather(read(spark, folder, "station_weather"), listing)
    flights = star.ingest_flights(
        read(spark, folder, "ontime_reporting"), airlines, airports, weather, year=year, with_id=with_id)
    return Star(airlines, airports, weather, flights, star.reason_dimension(spark))
