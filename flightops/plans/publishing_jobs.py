"""Jobs over the loaded star tables: load once, publish every dashboard dataset, replace single months.

The tables live under one base folder and always change together, see :mod:`flightops.sources.versions`.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightops.operators import dashboards as D
from flightops.operators import reports, star
from flightops.plans.star_inputs import Star, star_from_feeds
from flightops.plans.workspace import job_root
from flightops.sources import versions
from flightops.sources.feeds import CSV_FEEDS, feed_stamp, land_csv_feed, read_feed, read_landed_feed

FACT_SORT = ["origin_airport_id", "op_unique_carrier", "dep_del15", "cancelled"]


FLIGHTS_SCHEMA = ", ".join(f"{name} {dtype}" for name, dtype in star.FLIGHT_COLUMNS)


def star_base(spark: SparkSession, folder: str) -> str:
    """Where the star tables loaded from these feeds lie; changed feeds are loaded anew, to another place."""
    return f"{job_root(spark, folder)}/loaded-star/{feed_stamp(spark, folder, *CSV_FEEDS)}"


def by_month(flights: DataFrame) -> DataFrame:
    """The fact laid out for month folders: a month's rows in few files, sorted by airport, carrier and flags."""
    return flights.repartitionByRange("month", *FACT_SORT).sortWithinPartitions("month", *FACT_SORT)


def write_star(spark: SparkSession, base: str, tables: Star) -> None:
    """Replace all four star tables at once, the fact in a folder per month."""
    version = versions.new_version(spark, base)
    named = {"airlines": tables.airlines, "airports": tables.airports, "delay_reasons": tables.reasons}
    folders = {name: versions.write_version(frame, base, name, version) for name, frame in named.items()}
    folders["flights"] = versions.write_version(by_month(tables.flights), base, "flights", version, by="month")
    versions.switch(spark, base, version, folders)


def write_flights(spark: SparkSession, base: str, flights: DataFrame) -> None:
    """Replace the flights alone; the other tables stay as they are."""
    version = versions.new_version(spark, base)
    folders = versions.write_version(by_month(flights), base, "flights", version, by="month")
    versions.switch(spark, base, version, {**versions.current(spark, base), "flights": folders})


def loaded_flights(spark: SparkSession, base: str) -> DataFrame:
    """The flights as last written; a filter on the month prunes their folders."""
    folders = versions.current(spark, base)["flights"]
    return versions.read_folders(spark, base, "flights", folders, FLIGHTS_SCHEMA).select(*[name for name, _ in star.FLIGHT_COLUMNS])


def loaded_star(spark: SparkSession, base: str) -> Star:
    """The star tables as last written."""
    read = lambda name: versions.read_current(spark, base, name)
    return Star(read("airlines"), read("airports"), None, loaded_flights(spark, base), read("delay_reasons"))


def star_loaded_once(spark: SparkSession, folder: str) -> Star:
    """The star tables of these feeds, loaded first if that has not been done."""
    base = star_base(spark, folder)
    if "airlines" not in versions.current(spark, base):
        write_star(spark, base, star_from_feeds(spark, folder, with_id=True))
    return loaded_star(spark, base)


def _month_counts(flights: DataFrame, name: str) -> DataFrame:
    return flights.groupBy("month").agg(F.count(F.lit(1)).alias(name))


def refresh_flight_months(spark: SparkSession, folder: str, delivery: DataFrame, months: list[int],
                          base: str | None = None) -> DataFrame:
    """Put a corrected delivery of raw records in place of the given months of the loaded flights.

    The delivery is cleaned against the reference feeds in ``folder``. Only its months are written; the
    others stay in the folders they are in, with all their values. Returns the rows of each month before
    and after.
    """
    base = base or star_base(spark, folder)
    state = versions.current(spark, base)
    before = loaded_flights(spark, base)
    feeds = star_from_feeds(spark, folder)
    fresh = star.ingest_flights(delivery.where(F.col("MONTH").isin(months)), feeds.airlines, feeds.airports, feeds.weather)
    taken = before.agg(F.coalesce(F.max("flight_id"), F.lit(-1)) + 1).first()[0]
    fresh = fresh.withColumn("flight_id", F.col("flight_id") + taken)
    version = versions.new_version(spark, base)
    gone = {f"month={m}" for m in months}
    kept = [f for f in state["flights"] if f.rsplit("/", 1)[-1] not in gone]
    added = versions.write_version(by_month(fresh), base, "flights", version, by="month")
    versions.switch(spark, base, version, {**state, "flights": kept + added})
    counts = _month_counts(before, "rows_before").join(_month_counts(loaded_flights(spark, base), "rows_after"), "month", "full")
    return counts.select("month", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("rows_before", "rows_after")],
                         F.col("month").isin(months).alias("replaced")).orderBy("month")


# Each dashboard page's datasets, computed from the loaded star and the aircraft register.
PAGES = {
    1: {
        "kpi_summary": lambda s, planes: reports.kpi_summary(s.flights),
        "monthly_performance": lambda s, planes: D.monthly_performance(s.flights),
        "otp_by_airline": lambda s, planes: D.otp_by_airline(s.flights, s.airlines),
        "minutes_by_cause": lambda s, planes: D.minutes_by_cause(s.flights, s.reasons),
        "airport_map": lambda s, planes: D.airport_map(s.flights, s.airports),
    },
    2: {
        "airport_kpis": lambda s, planes: D.airport_kpis(s.flights, s.airports),
        "airport_bottlenecks": lambda s, planes: D.airport_bottlenecks(s.flights, s.airports),
        "volume_vs_delay": lambda s, planes: D.volume_vs_delay(s.flights),
        "inbound_vs_outbound": lambda s, planes: D.inbound_vs_outbound(s.flights, s.airports),
    },
    3: {
        "best_worst_airline": lambda s, planes: D.best_worst_airline(s.flights, s.airlines),
        "fleet_age_vs_delay": lambda s, planes: D.fleet_age_vs_delay(s.flights, s.airlines, planes),
        "airline_matrix": lambda s, planes: D.airline_matrix(s.flights, s.airlines),
        "top_airline_weekday_otp": lambda s, planes: D.top_airline_weekday_otp(s.flights, s.airlines),
    },
    4: {
        "delay_cause_kpis": lambda s, planes: D.delay_cause_kpis(s.flights),
        "cause_share_by_airline": lambda s, planes: D.cause_share_by_airline(s.flights, s.airlines),
        "weather_delay_curve": lambda s, planes: D.weather_delay_curve(s.flights),
        "weekday_block_grid": lambda s, planes: D.weekday_block_grid(s.flights),
    },
    5: {
        "cancellation_kpis": lambda s, planes: D.cancellation_kpis(s.flights),
        "cancellations_by_code": lambda s, planes: D.cancellations_by_code(s.flights, s.reasons),
        "daily_cancellations": lambda s, planes: D.daily_cancellations(s.flights),
        "cancellation_by_airline": lambda s, planes: D.cancellation_by_airline(s.flights, s.airlines),
    },
}


def dashboard_base(spark: SparkSession, folder: str) -> str:
    return f"{job_root(spark, folder)}/dashboard"


def publish_datasets(spark: SparkSession, base: str, builds: dict[str, Callable[[], DataFrame]], at_once: int = 4) -> dict[str, int]:
    """Write datasets, up to ``at_once`` side by side, switch all over together, and count what can be read back."""
    version = versions.new_version(spark, base)
    with ThreadPoolExecutor(at_once) as pool:
        written = pool.map(lambda name: versions.write_version(builds[name](), base, name, version), builds)
        folders = dict(zip(builds, written))
    versions.switch(spark, base, version, folders)
    return {name: versions.read_current(spark, base, name).count() for name in builds}


def publish_dashboard(spark: SparkSession, folder: str) -> DataFrame:
    """Load the star tables once, write every page's datasets from them, and switch all over together.

    Returns the rows of each dataset as read back.
    """
    write_star(spark, star_base(spark, folder), star_from_feeds(spark, folder, with_id=True))
    loaded, planes = loaded_star(spark, star_base(spark, folder)), read_feed(spark, folder, "aircraft")
    builds = {name: partial(build, loaded, planes) for page in PAGES.values() for name, build in page.items()}
    rows = publish_datasets(spark, dashboard_base(spark, folder), builds)
    counts = [(page, name, rows[name]) for page, names in PAGES.items() for name in names]
    return spark.createDataFrame(counts, "page int, dataset string, row_count bigint")


def cross_filter_cube(spark: SparkSession, folder: str, base: str | None = None) -> DataFrame:
    """Write the measures of every selection of airline, airport and month for the dashboard, in place of the earlier ones.

    Map, list and charts then filter each other by looking up rows. Returns the table as written.
    """
    base = base or f"{job_root(spark, folder)}/selections"
    s = star_from_feeds(spark, folder)
    version = versions.new_version(spark, base)
    folders = versions.write_version(D.cross_filter_cube(s.flights, s.airlines), base, "measures", version)
    versions.switch(spark, base, version, {"measures": folders})
    return versions.read_current(spark, base, "measures")


def import_csv_feeds(spark: SparkSession, folder: str, base: str | None = None) -> DataFrame:
    """Load the star tables from headed CSV files, ``<folder>/<feed>/*.csv``, and return the written flights.

    Each feed is parsed once, by its declared types, into a landing folder. Lines that don't fit are
    kept there too, with their text, see :func:`flightops.sources.feeds.lines_set_aside`.
    """
    base = base or f"{job_root(spark, folder)}/loaded-star"
    landing = f"{base}/landing/version={versions.new_version(spark, base)}"
    for feed in CSV_FEEDS:
        land_csv_feed(spark, f"{folder}/{feed}", feed, landing)
    write_star(spark, base, star_from_feeds(spark, landing, with_id=True, read=read_landed_feed))
    return loaded_flights(spark, base)
