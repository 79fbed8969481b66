"""Star-schema construction: dimensions, weather mapping and the flights fact.

The dimensions (airlines, airports, delay reasons) and the airport-day weather
table come from reference feeds of bounded size, so the fact-side joins
broadcast them once their row count has been checked; beyond the bound the
planner falls back to a shuffled join. The fact itself is never shuffled by
the ingest: every step is a scan, a broadcast semi or left join, or a
projection, so the plan is a single map-only stage over the on-time records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightops.functions.scalars import fill_order_key, flight_date, nan_to_null, parse_mixed_date

# Largest dimension (in rows) that is broadcast to every task. Reference feeds
# are far below this; a feed that grows past it is joined with a shuffle.
BROADCAST_MAX_ROWS = 2_000_000

# Delay and cancellation reason codes with our own descriptions.
REASONS = [
    ("CARRIER", "Delay caused by the airline (crew, maintenance, baggage, fueling)"),
    ("WEATHER", "Delay caused by significant weather"),
    ("NAS", "Delay caused by the national air system (traffic control, airport operations)"),
    ("SECURITY", "Delay caused by security (evacuation, screening lines)"),
    ("LATE_AIRCRAFT", "Delay caused by the late arrival of the same aircraft"),
    ("CANCEL_A", "Cancelled by the carrier"),
    ("CANCEL_B", "Cancelled because of weather"),
    ("CANCEL_C", "Cancelled by the national air system"),
    ("CANCEL_D", "Cancelled for security reasons"),
]

# Columns of the flights fact, in table order, with their Spark types.
FLIGHT_COLUMNS = [
    ("flight_id", "bigint"), ("month", "int"), ("day_of_month", "int"), ("day_of_week", "int"),
    ("op_unique_carrier", "string"), ("tail_num", "string"), ("op_carrier_fl_num", "int"),
    ("origin_airport_id", "int"), ("origin", "string"), ("origin_city_name", "string"),
    ("dest_airport_id", "int"), ("dest", "string"), ("dest_city_name", "string"),
    ("crs_dep_time", "int"), ("dep_time", "int"), ("dep_delay_new", "double"), ("dep_del15", "int"),
    ("dep_time_blk", "string"), ("crs_arr_time", "int"), ("arr_time", "int"),
    ("arr_delay_new", "double"), ("arr_time_blk", "string"), ("cancelled", "int"),
    ("cancellation_code", "string"), ("crs_elapsed_time", "double"),
    ("actual_elapsed_time", "double"), ("distance", "double"), ("distance_group", "int"),
    ("carrier_delay", "double"), ("weather_delay", "double"), ("nas_delay", "double"),
    ("security_delay", "double"), ("late_aircraft_delay", "double"),
    ("prcp", "double"), ("snow", "double"), ("snwd", "double"), ("tmax", "double"),
    ("awnd", "double"), ("flight_date", "date"),
]

WEATHER_VALUES = ["prcp", "snow", "snwd", "tmax", "awnd"]

# Records must have these columns. Other absent ones are 0 if listed below, else NULL.
REQUIRED = ["month", "day_of_month", "op_unique_carrier", "origin_airport_id", "dest_airport_id"]
ZERO_IF_ABSENT = ["dep_delay_new", "dep_del15", "arr_delay_new", "cancelled", "carrier_delay", "weather_delay",
                  "nas_delay", "security_delay", "late_aircraft_delay"]


_SIZE_CHECKS: dict[tuple, bool] = {}


def proven_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> bool:
    """Whether ``df`` has at most ``max_rows`` rows, counted once per plan and input file set.

    The count stops after ``max_rows + 1`` rows. The outcome is remembered per
    plan and input files, so a table used by several joins of one job is
    counted once; rewritten inputs have new files and are counted again.
    """
    key = (df.sparkSession.sparkContext.applicationId, df.semanticHash(),
           tuple(sorted(df.inputFiles())), max_rows)
    small = _SIZE_CHECKS.get(key)
    if small is None:
        small = df.limit(max_rows + 1).count() <= max_rows
        _SIZE_CHECKS[key] = small
    return small


def checked_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only after proving it has at most ``max_rows`` rows.

    The count runs on the small side only (see :func:`proven_small`). A larger
    table is returned unmarked, so the planner and adaptive execution pick a
    shuffled join instead.
    """
    return F.broadcast(df) if proven_small(df, max_rows) else df


def broadcast_if(df: DataFrame, small: bool) -> DataFrame:
    """Mark ``df`` for broadcast when a size check of a table containing it has passed."""
    return F.broadcast(df) if small else df


def reason_dimension(spark: SparkSession) -> DataFrame:
    """The nine delay and cancellation reasons with descriptions."""
    return spark.createDataFrame(REASONS, "reason_code string, reason_description string")


def build_airlines(carrier_decode: DataFrame) -> DataFrame:
    """Airline dimension: one row per carrier code that has a code and a name.

    Values are kept exactly as stored. When one code has differing rows, the
    values of one of them are taken together (the smallest, so runs agree).
    """
    candidates = carrier_decode.where(
        F.col("OP_UNIQUE_CARRIER").isNotNull() & F.col("CARRIER_NAME").isNotNull()
    )
    picked = candidates.groupBy(F.col("OP_UNIQUE_CARRIER").alias("op_unique_carrier")).agg(
        F.min_by(
            F.struct(F.col("CARRIER_NAME").alias("carrier_name"), F.col("AIRLINE_ID").alias("airline_id")),
            F.struct(F.col("CARRIER_NAME"), F.col("AIRLINE_ID").isNull(),
                     F.coalesce(F.col("AIRLINE_ID"), F.lit(0))),
        ).alias("v")
    )
    return picked.select(
        F.col("v.airline_id").cast("int").alias("airline_id"),
        "op_unique_carrier",
        F.col("v.carrier_name").alias("carrier_name"),
    )


def build_airports(airport_list: DataFrame, airport_coords: DataFrame) -> DataFrame:
    """Airport dimension: one row per listed airport id, with station and position.

    Coordinates are those of a position row with the same id (NULL when there
    is none); positions of airports that are not listed are ignored.
    """
    listed = (
        airport_list.where(F.col("ORIGIN_AIRPORT_ID").isNotNull())
        .groupBy(F.col("ORIGIN_AIRPORT_ID").alias("origin_airport_id"))
        .agg(F.min(F.struct(
            F.col("DISPLAY_AIRPORT_NAME").alias("display_airport_name"),
            F.col("ORIGIN_CITY_NAME").alias("origin_city_name"),
            F.col("NAME").alias("name"),
        )).alias("l"))
    )
    positions = airport_coords.where(F.col("ORIGIN_AIRPORT_ID").isNotNull()).select(
        F.col("ORIGIN_AIRPORT_ID").alias("origin_airport_id"),
        nan_to_null(F.col("LATITUDE").cast("double")).alias("latitude"),
        nan_to_null(F.col("LONGITUDE").cast("double")).alias("longitude"),
    )
    coords = positions.groupBy("origin_airport_id").agg(
        F.min_by(F.struct("latitude", "longitude"), fill_order_key("latitude", "longitude")).alias("c"))
    return listed.join(coords, "origin_airport_id", "left").select(
        F.col("origin_airport_id").cast("int").alias("origin_airport_id"),
        "l.display_airport_name",
        "l.origin_city_name",
        "l.name",
        F.col("c.latitude").try_cast("decimal(10,8)").alias("latitude"),
        F.col("c.longitude").try_cast("decimal(11,8)").alias("longitude"),
    )


def map_station_weather(station_weather: DataFrame, airport_list: DataFrame) -> DataFrame:
    """Daily weather per airport: one row per (airport, date).

    A station's observations go to every listed airport naming it as its
    station. Dates are read in either of the feed's formats; unreadable ones
    are dropped. Competing observations for one airport and day are resolved
    to one of them, whole.
    """
    stations = airport_list.where(F.col("ORIGIN_AIRPORT_ID").isNotNull() & F.col("NAME").isNotNull()) \
        .select(F.col("ORIGIN_AIRPORT_ID").cast("int").alias("origin_airport_id"), F.col("NAME")).distinct()
    obs = station_weather.select(
        "NAME",
        parse_mixed_date("DATE").alias("weather_date"),
        *[nan_to_null(F.col(c.upper()).cast("double")).alias(c) for c in WEATHER_VALUES],
    ).where(F.col("weather_date").isNotNull())
    paired = obs.join(checked_broadcast(stations), "NAME", "inner")
    return paired.groupBy("origin_airport_id", "weather_date").agg(
        F.min_by(F.struct(*WEATHER_VALUES), fill_order_key(*WEATHER_VALUES)).alias("w")
    ).select("origin_airport_id", "weather_date", *[F.col(f"w.{c}").alias(c) for c in WEATHER_VALUES])


def keep_known_keys(raw: DataFrame, airlines: DataFrame, airports: DataFrame) -> DataFrame:
    """On-time records whose carrier, origin and destination all exist.

    Semi joins against broadcast key sets: each record is kept or dropped
    where it is read, never duplicated or shuffled.
    """
    carriers = checked_broadcast(airlines.select(F.col("op_unique_carrier").alias("OP_UNIQUE_CARRIER")))
    ids = airports.select("origin_airport_id")
    origins = checked_broadcast(ids.select(F.col("origin_airport_id").alias("ORIGIN_AIRPORT_ID")))
    dests = checked_broadcast(ids.select(F.col("origin_airport_id").alias("DEST_AIRPORT_ID")))
    keyed = raw.where(
        F.col("OP_UNIQUE_CARRIER").isNotNull()
        & F.col("ORIGIN_AIRPORT_ID").isNotNull()
        & F.col("DEST_AIRPORT_ID").isNotNull()
    )
    return (keyed.join(carriers, "OP_UNIQUE_CARRIER", "left_semi")
            .join(origins, "ORIGIN_AIRPORT_ID", "left_semi")
            .join(dests, "DEST_AIRPORT_ID", "left_semi"))


def attach_weather(f: DataFrame, weather: DataFrame) -> DataFrame:
    """Add the origin's weather on the flight date; NULLs when there is none.

    ``weather`` must be unique per (origin_airport_id, weather_date), so the
    row count of ``f`` is unchanged.
    """
    w = checked_broadcast(weather.select(
        F.col("origin_airport_id").alias("_w_airport"), F.col("weather_date").alias("_w_date"),
        *WEATHER_VALUES))
    joined = f.join(
        w, (f["origin_airport_id"] == w["_w_airport"]) & (f["flight_date"] == w["_w_date"]), "left")
    return joined.drop("_w_airport", "_w_date")


def ingest_flights(
    raw: DataFrame,
    airlines: DataFrame,
    airports: DataFrame,
    weather: DataFrame | None,
    year: int = 2019,
    with_id: bool = True,
) -> DataFrame:
    """Clean raw on-time records into the flights fact.

    Keeps records with known carrier, origin and destination (repeated
    records stay, each its own row), lower-cases the columns, drops the
    export's empty trailing column, turns the two flags into integers and NaN
    into NULL, builds ``flight_date`` from ``year`` and the record's month and
    day, attaches the origin-day weather (all NULL without a weather table)
    and assigns a surrogate ``flight_id``: unique, not dense. A column that the
    records lack takes its default; a missing value in a column that they have
    stays NULL.

    ``with_id=False`` leaves out the id, which keeps the plan deterministic so
    that filters on the fact push down into the scan; reports use that form.
    """
    known = keep_known_keys(raw, airlines, airports)
    given = {c.lower() for c in raw.columns}
    typed = []
    for name, dtype in FLIGHT_COLUMNS:
        if name in ("flight_id", "flight_date") or name in WEATHER_VALUES:
            continue
        present = name in given or name in REQUIRED
        source = F.col(name.upper()) if present else F.lit(0 if name in ZERO_IF_ABSENT else None)
        if dtype == "double":
            source = nan_to_null(source.cast("double"))
        elif name in ("dep_del15", "cancelled"):
            source = nan_to_null(source.cast("double")).cast("int")
        typed.append(source.cast(dtype).alias(name))
    facts = known.select(*typed).withColumn(
        "flight_date", flight_date(year, "month", "day_of_month"))
    if weather is not None:
        facts = attach_weather(facts, weather)
    else:
        facts = facts.select("*", *[F.lit(None).cast("double").alias(c) for c in WEATHER_VALUES])
    names = [n for n, _ in FLIGHT_COLUMNS if n != "flight_id"]
    facts = facts.select(*names)
    if with_id:
        facts = facts.select(F.monotonically_increasing_id().alias("flight_id"), *names)
    return facts


def slice_facts(flights: DataFrame, airports: DataFrame, city: str, months=None) -> DataFrame:
    """Drill-through: flights departing from any airport of ``city`` in ``months``.

    The city's airport ids are a small semi-join side, so the fact is
    filtered where it is read; a month list prunes month partitions.
    """
    ids = airports.where(F.col("origin_airport_id").isNotNull() & (F.col("origin_city_name") == F.lit(city))) \
        .select("origin_airport_id")
    out = flights
    if months is not None:
        out = out.where(F.col("month").isin([int(m) for m in months]))
    return out.join(checked_broadcast(ids), "origin_airport_id", "left_semi").select(*flights.columns)


def _read_sql(name: str) -> str:
    from pathlib import Path
    return (Path(__file__).with_name(name)).read_text()


# Reference SQL (DuckDB dialect) of the cleaned star over the raw feeds,
# registered as views under the feed names: the common table expressions
# ``airlines``, ``airports``, ``airport_weather`` and ``flights``. Report SQL
# is written as ``WITH <this>, ... SELECT``; tests compare each report with it.
FLIGHTS_CTE_SQL = _read_sql("flights_cte.sql")


def with_star_sql(body: str) -> str:
    """Prefix a report's SQL with the star-schema common table expressions."""
    return "WITH " + FLIGHTS_CTE_SQL.strip() + "\n" + body


def reason_values_sql() -> str:
    """The reason dimension as a SQL ``VALUES`` list."""
    return ", ".join("('{}', '{}')".format(code, text.replace("'", "''")) for code, text in REASONS)
