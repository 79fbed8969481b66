"""Tables behind the dashboard visuals, built from the shared measures.

Each function is one pass over the flights fact: a partial aggregation by
the visual's keys, followed by work on the small aggregated table (ranking,
unpivoting, correlations, top-1 picks). Dimension joins broadcast the
dimension; nothing of fact size is windowed or collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightops.functions import measures as M
from flightops.functions.scalars import div0, month_name, pearson, percent
from flightops.operators.star import checked_broadcast, reason_values_sql, with_star_sql


_CAUSE_MINUTES = [f"{cause.lower()}_minutes" for cause, _ in M.CAUSE_COLUMNS]


def _named(flights: DataFrame, airlines: DataFrame) -> DataFrame:
    names = checked_broadcast(airlines.select("op_unique_carrier", "carrier_name"))
    return flights.join(names, "op_unique_carrier", "inner")


def _origin_named(flights: DataFrame, airports: DataFrame) -> DataFrame:
    dims = checked_broadcast(airports.select(
        "origin_airport_id", "display_airport_name", F.col("origin_city_name").alias("airport_city")))
    return flights.join(dims, "origin_airport_id", "inner")


def measures(flights: DataFrame, names, by=(), where=None) -> DataFrame:
    """Evaluate named measures (see :mod:`flightops.functions.measures`) under a grouping and filter."""
    f = flights if where is None else flights.where(where)
    return f.groupBy(*by).agg(*M.measure_columns(names))


def monthly_performance(flights: DataFrame) -> DataFrame:
    """On-time performance and delay rate of operated flights per month."""
    return measures(flights, ["otp", "delay_rate"], ["month"]).orderBy("month")


def otp_by_airline(flights: DataFrame, airlines: DataFrame) -> DataFrame:
    """Airline names ranked by on-time performance of operated flights."""
    return measures(_named(flights, airlines), ["total_flights", "otp"], ["carrier_name"]).orderBy(
        F.desc("otp"), F.asc("carrier_name"))


def minutes_by_cause(flights: DataFrame, reasons: DataFrame) -> DataFrame:
    """Delay minutes per cause with share and description; five rows."""
    sums = flights.agg(*[F.coalesce(F.sum(c), F.lit(0.0)).alias(code) for code, c in M.CAUSE_COLUMNS])
    long = sums.unpivot([], [code for code, _ in M.CAUSE_COLUMNS], "reason_code", "minutes")
    total = F.sum("minutes").over(Window.partitionBy())
    desc = checked_broadcast(reasons.select("reason_code", "reason_description"))
    return long.select("reason_code", "minutes", div0("minutes", total).alias("share")).join(
        desc, "reason_code", "left").select("reason_code", "reason_description", "minutes", "share")


def airport_map(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Each origin airport's position with its flight count and on-time performance."""
    g = measures(flights, ["total_flights", "otp"], ["origin_airport_id"])
    dims = checked_broadcast(airports.select("origin_airport_id", "display_airport_name", "latitude", "longitude"))
    return g.join(dims, "origin_airport_id", "left").select(
        "origin_airport_id", "display_airport_name", "latitude", "longitude", "total_flights", "otp")


def airport_kpis(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Airport page cards: mean delay, delayed operated flights, worst airport name by delay rate.

    Per-name partial counts are computed in one pass; the global cards are
    sums over that small table.
    """
    per_name = _origin_named(flights, airports).groupBy("display_airport_name").agg(
        M.delayed_flights().alias("delayed"), M.operated_flights().alias("operated"),
        F.sum("dep_delay_new").alias("delay_sum"), F.count("dep_delay_new").alias("delay_n"))
    rated = per_name.withColumn("rate", div0("delayed", "operated"))
    return rated.agg(
        F.try_divide(F.sum("delay_sum"), F.sum("delay_n")).alias("avg_dep_delay"),
        F.coalesce(F.sum("delayed"), F.lit(0)).cast("bigint").alias("delayed_flights"),
        F.min_by("display_airport_name", F.struct(-F.col("rate"), F.col("display_airport_name")))
        .alias("worst_airport"),
        F.max("rate").alias("worst_airport_delay_rate"),
    )


def airport_bottlenecks(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Per origin airport name and city: flights, delay rate, mean delay and weather minutes."""
    g = measures(_origin_named(flights, airports),
                 ["total_flights", "delay_rate", "avg_dep_delay", "weather_minutes"],
                 ["display_airport_name", "airport_city"])
    return g.select(F.col("display_airport_name").alias("airport_name"), F.col("airport_city").alias("city"),
                    "total_flights", "delay_rate", "avg_dep_delay", "weather_minutes")


def volume_vs_delay(flights: DataFrame) -> DataFrame:
    """Per origin airport: volume, mean delay and delay rate, with volume correlations across airports.

    The correlations are window aggregates over the per-airport table, whose
    size is the number of airports, not of flights.
    """
    g = measures(flights, ["total_flights", "avg_dep_delay", "delay_rate"], ["origin_airport_id"])
    everything = Window.partitionBy()
    x = F.col("total_flights").cast("double")
    sxx1, syy1, sxy1 = (F.regr_sxx("avg_dep_delay", x).over(everything),
                        F.regr_syy("avg_dep_delay", x).over(everything),
                        F.regr_sxy("avg_dep_delay", x).over(everything))
    sxx2, syy2, sxy2 = (F.regr_sxx("delay_rate", x).over(everything),
                        F.regr_syy("delay_rate", x).over(everything),
                        F.regr_sxy("delay_rate", x).over(everything))
    return g.select(
        "origin_airport_id", "total_flights", "avg_dep_delay", "delay_rate",
        F.when((sxx1 > 0) & (syy1 > 0), F.try_divide(sxy1, F.sqrt(sxx1 * syy1))).alias("volume_delay_corr"),
        F.when((sxx2 > 0) & (syy2 > 0), F.try_divide(sxy2, F.sqrt(sxx2 * syy2))).alias("volume_rate_corr"),
    )


def inbound_vs_outbound(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Per airport: mean departure delay leaving it against mean arrival delay arriving at it.

    Each flight is exploded into its two roles and aggregated once by airport.
    """
    roles = flights.select(F.explode(F.array(
        F.struct(F.col("origin_airport_id").alias("airport_id"), F.lit(True).alias("outbound"),
                 F.col("dep_delay_new").alias("delay")),
        F.struct(F.col("dest_airport_id").alias("airport_id"), F.lit(False).alias("outbound"),
                 F.col("arr_delay_new").alias("delay")),
    )).alias("r")).select("r.*")
    g = roles.groupBy("airport_id").agg(
        F.count_if("outbound").alias("outbound_flights"),
        F.count_if(~F.col("outbound")).alias("inbound_flights"),
        F.avg(F.when(F.col("outbound"), F.col("delay"))).alias("avg_outbound_dep_delay"),
        F.avg(F.when(~F.col("outbound"), F.col("delay"))).alias("avg_inbound_arr_delay"),
    )
    names = checked_broadcast(airports.select(F.col("origin_airport_id").alias("airport_id"),
                                              "display_airport_name"))
    return g.join(names, "airport_id", "left").select(
        "airport_id", "display_airport_name", "outbound_flights", "inbound_flights",
        "avg_outbound_dep_delay", "avg_inbound_arr_delay")


def best_worst_airline(flights: DataFrame, airlines: DataFrame) -> DataFrame:
    """The airline names with the highest and lowest on-time performance."""
    ranked = otp_by_airline(flights, airlines)
    picks = ranked.agg(
        F.min_by(F.struct("carrier_name", "otp"), F.struct(-F.col("otp"), F.col("carrier_name"))).alias("best"),
        F.min_by(F.struct("carrier_name", "otp"), F.struct(F.col("otp"), F.col("carrier_name"))).alias("worst"),
    )
    both = picks.select(F.explode(F.array(
        F.struct(F.lit("best").alias("role"), F.col("best.carrier_name").alias("carrier_name"),
                 F.col("best.otp").alias("otp")),
        F.struct(F.lit("worst").alias("role"), F.col("worst.carrier_name").alias("carrier_name"),
                 F.col("worst.otp").alias("otp")),
    )).alias("r")).select("r.*")
    return both.where(F.col("carrier_name").isNotNull())


def distinct_aircraft(aircraft: DataFrame) -> DataFrame:
    """One row per tail number; repeated register rows are copies of one aircraft."""
    return aircraft.where(F.col("TAIL_NUM").isNotNull()).groupBy(F.col("TAIL_NUM").alias("tail_num")).agg(
        F.min(F.when(~F.isnan("PLANE_AGE"), F.col("PLANE_AGE"))).alias("plane_age"),
        F.min("NUMBER_OF_SEATS").alias("number_of_seats"))


def fleet_age_vs_delay(flights: DataFrame, airlines: DataFrame, aircraft: DataFrame) -> DataFrame:
    """Mean age of the aircraft flown, per airline name and overall, against mean departure delay."""
    planes = checked_broadcast(distinct_aircraft(aircraft).select("tail_num", "plane_age"))
    aged = _named(flights, airlines).join(planes, "tail_num", "left")
    g = aged.rollup("carrier_name").agg(
        F.grouping_id().alias("gid"),
        F.count("plane_age").alias("aged_flights"),
        F.avg("plane_age").alias("avg_plane_age"),
        F.avg("dep_delay_new").alias("avg_dep_delay"),
    )
    return g.select("carrier_name", (F.col("gid") == 1).alias("is_overall"), "aged_flights",
                    "avg_plane_age", "avg_dep_delay")


def airline_matrix(flights: DataFrame, airlines: DataFrame) -> DataFrame:
    """Per airline name: flights, OTP, mean delay, carrier and late-aircraft minutes."""
    return measures(_named(flights, airlines),
                    ["total_flights", "otp", "avg_dep_delay", "carrier_minutes", "late_aircraft_minutes"],
                    ["carrier_name"]).orderBy("carrier_name")


def top_airline_weekday_otp(flights: DataFrame, airlines: DataFrame, k: int = 5) -> DataFrame:
    """OTP by weekday for the k airline names with the best overall OTP.

    One pass groups by (airline, weekday); the overall ranking is computed
    from that small table.
    """
    g = _named(flights, airlines).groupBy("carrier_name", "day_of_week").agg(
        M.on_time_flights().alias("on_time"), M.operated_flights().alias("operated"))
    overall = g.groupBy("carrier_name").agg(div0(F.sum("on_time"), F.sum("operated")).alias("overall"))
    ranked = overall.select("carrier_name", F.row_number().over(
        Window.orderBy(F.desc("overall"), F.asc("carrier_name"))).cast("int").alias("overall_rank")) \
        .where(F.col("overall_rank") <= k)
    return g.join(ranked, "carrier_name", "inner").select(
        "carrier_name", "overall_rank", "day_of_week", div0("on_time", "operated").alias("otp")
    ).orderBy("overall_rank", "day_of_week")


def delay_cause_kpis(flights: DataFrame) -> DataFrame:
    """Cause page cards: the cause with most minutes, mean carrier and weather minutes."""
    sums = flights.agg(
        *[F.coalesce(F.sum(c), F.lit(0.0)).alias(code) for code, c in M.CAUSE_COLUMNS],
        F.avg("carrier_delay").alias("avg_carrier_delay"),
        F.avg("weather_delay").alias("avg_weather_delay"))
    best = F.array_min(F.array(*[F.struct((-F.col(code)).alias("neg"), F.lit(code).alias("code"))
                                 for code, _ in M.CAUSE_COLUMNS]))
    return sums.select(
        F.when(best["neg"] < 0, best["code"]).alias("largest_cause"),
        "avg_carrier_delay", "avg_weather_delay")


def cause_share_by_airline(flights: DataFrame, airlines: DataFrame) -> DataFrame:
    """Each airline name's split of delay minutes over the five causes (five rows per airline)."""
    codes = [code for code, _ in M.CAUSE_COLUMNS]
    g = _named(flights, airlines).groupBy("carrier_name").agg(
        *[F.coalesce(F.sum(c), F.lit(0.0)).alias(code) for code, c in M.CAUSE_COLUMNS])
    long = g.unpivot(["carrier_name"], codes, "reason_code", "minutes")
    total = F.sum("minutes").over(Window.partitionBy("carrier_name"))
    return long.select("carrier_name", "reason_code", "minutes", div0("minutes", total).alias("share"))


def weather_delay_curve(flights: DataFrame) -> DataFrame:
    """Weather delay minutes per distinct precipitation and per distinct snowfall value."""
    pairs = flights.select(F.explode(F.array(
        F.struct(F.lit("prcp").alias("measure_by"), F.col("prcp").alias("value")),
        F.struct(F.lit("snow").alias("measure_by"), F.col("snow").alias("value")),
    )).alias("p"), "weather_delay").select("p.*", "weather_delay").where(F.col("value").isNotNull())
    g = pairs.groupBy("measure_by", "value").agg(
        F.count(F.lit(1)).alias("flights"),
        F.coalesce(F.sum("weather_delay"), F.lit(0.0)).alias("weather_minutes"))
    return g.select("measure_by", "value", "flights", "weather_minutes",
                    (F.col("weather_minutes") / F.col("flights")).alias("avg_weather_delay"))


def weekday_block_grid(flights: DataFrame) -> DataFrame:
    """Delay rate of operated flights for every weekday and departure block."""
    g = measures(flights, ["total_flights", "delay_rate"], ["day_of_week", "dep_time_blk"])
    return g.select("day_of_week", "dep_time_blk", F.col("total_flights").alias("flights"), "delay_rate")


def cancellation_kpis(flights: DataFrame) -> DataFrame:
    """Cancellation page cards: rate, count and the most frequent code."""
    per_code = flights.groupBy("cancellation_code").agg(
        F.count(F.lit(1)).alias("n"),
        F.coalesce(F.sum("cancelled"), F.lit(0)).alias("cancelled"),
        F.count_if(F.col("cancelled") == 1).alias("cancelled_rows"))
    coded = F.col("cancellation_code").isNotNull() & (F.col("cancelled_rows") > 0)
    top = F.min_by(F.struct("cancellation_code", "cancelled_rows"),
                   F.when(coded, F.struct(-F.col("cancelled_rows"), F.col("cancellation_code"))))
    out = per_code.agg(
        F.coalesce(F.sum("cancelled"), F.lit(0)).cast("bigint").alias("cancelled_flights"),
        F.coalesce(F.sum("n"), F.lit(0)).alias("rows"),
        top.alias("top"))
    return out.select(
        div0("cancelled_flights", "rows").alias("cancellation_rate"),
        "cancelled_flights",
        F.col("top.cancellation_code").alias("top_code"),
        F.coalesce(F.col("top.cancelled_rows"), F.lit(0)).cast("bigint").alias("top_code_count"))


def cancellations_by_code(flights: DataFrame, reasons: DataFrame) -> DataFrame:
    """Cancelled flights per code A to D, with the code's description; four rows."""
    counts = flights.where((F.col("cancelled") == 1) & F.col("cancellation_code").isNotNull()).groupBy(
        "cancellation_code").agg(F.count(F.lit(1)).alias("cancellations"))
    codes = reasons.where(F.col("reason_code").startswith("CANCEL_")).select(
        F.substring("reason_code", 8, 100).alias("cancellation_code"), "reason_description")
    return codes.join(counts, "cancellation_code", "left").select(
        "cancellation_code", "reason_description",
        F.coalesce("cancellations", F.lit(0)).cast("bigint").alias("cancellations")).orderBy("cancellation_code")


def daily_cancellations(flights: DataFrame) -> DataFrame:
    """Per flight date: flights, cancelled flights, mean origin wind speed and precipitation."""
    return flights.groupBy("flight_date").agg(
        F.count(F.lit(1)).alias("flights"),
        F.coalesce(F.sum("cancelled"), F.lit(0)).cast("bigint").alias("cancelled_flights"),
        F.avg("awnd").alias("avg_awnd"), F.avg("prcp").alias("avg_prcp"),
    ).orderBy("flight_date")


def cancellation_by_airline(flights: DataFrame, airlines: DataFrame) -> DataFrame:
    """Cancellation rate per airline name."""
    g = measures(_named(flights, airlines), ["total_flights", "cancelled_flights", "cancellation_rate"],
                 ["carrier_name"])
    return g.orderBy(F.desc("cancellation_rate"), F.asc("carrier_name"))


def weather_sensitivity(flights: DataFrame, step_inches: float = 0.5) -> DataFrame:
    """Least-squares extra departure delay per ``step_inches`` of origin precipitation."""
    g = flights.agg(
        F.regr_count("dep_delay_new", "prcp").alias("pairs"),
        F.regr_sxx("dep_delay_new", "prcp").alias("sxx"),
        F.regr_sxy("dep_delay_new", "prcp").alias("sxy"))
    slope = F.when((F.col("pairs") >= 2) & (F.col("sxx") > 0), F.col("sxy") / F.col("sxx"))
    return g.select("pairs", slope.alias("slope"), (slope * F.lit(step_inches)).alias("minutes_per_half_inch"))


def late_day_buildup(flights: DataFrame, base_block: str = "0600-0659") -> DataFrame:
    """Each block's delay rate minus the early-morning block's rate."""
    g = flights.groupBy("dep_time_blk").agg(percent(F.sum("dep_del15"), F.count(F.lit(1))).alias("delay_rate"))
    base = F.max(F.when(F.col("dep_time_blk") == base_block, F.col("delay_rate"))).over(Window.partitionBy())
    has_base = F.max((F.col("dep_time_blk") == base_block).cast("int")).over(Window.partitionBy())
    return g.select("dep_time_blk", "delay_rate",
                    F.when(has_base == 1, F.col("delay_rate") - base).alias("excess_over_0600")).orderBy(
        F.asc_nulls_last("dep_time_blk"))


def measures_by_airline_month(flights: DataFrame, airlines: DataFrame) -> DataFrame:
    """The twenty dashboard measures for every airline name and month."""
    return measures(_named(flights, airlines), list(M.MEASURES), ["carrier_name", "month"]).orderBy("carrier_name", "month")


def cross_filter_cube(flights: DataFrame, airlines: DataFrame) -> DataFrame:
    """The twenty measures for every selection of airline name, origin airport and month; NULL marks an open one.

    Flights are first summed up per airline, airport and month, so that only these sums are multiplied by
    the eight kinds of selection. Ratios and means are taken last, from each selection's own sums.
    """
    keys = ["carrier_name", "origin_airport_id", "month"]
    means = {"avg_dep_delay": "dep_delay_new", "avg_arr_delay": "arr_delay_new"}
    sums = ["total_flights", "cancelled_flights", "delayed_flights", "on_time_flights", *_CAUSE_MINUTES]
    fine = _named(flights, airlines).groupBy(*keys).agg(
        *M.measure_columns(sums), M.operated_flights().alias("_operated"),
        *[f(c).alias(f"_{name}_{part}") for name, c in means.items() for part, f in (("sum", F.sum), ("n", F.count))])
    cube = fine.cube(*keys).agg(*[F.sum(c).alias(c) for c in fine.columns if c not in keys])
    total = sum((F.coalesce(c, F.lit(0.0)) for c in _CAUSE_MINUTES), F.lit(0.0))
    derived = {
        "cancellation_rate": div0("cancelled_flights", "total_flights"),
        "delay_rate": div0("delayed_flights", "_operated"),
        "otp": div0("on_time_flights", "_operated"),
        **{name: F.try_divide(f"_{name}_sum", f"_{name}_n") for name in means},
        "total_delay_minutes": total,
        **{c.replace("_minutes", "_share"): div0(F.coalesce(c, F.lit(0.0)), total) for c in _CAUSE_MINUTES},
    }
    return cube.select(*keys, *[derived.get(name, F.col(name)).alias(name) for name in M.MEASURES])


def calendar_dimension(flights: DataFrame) -> DataFrame:
    """Date dimension from the first to the last flight date, with the day's flight count.

    The day range comes from one global min/max; daily counts from a partial
    aggregation; both tables have one row per day.
    """
    daily = flights.groupBy("flight_date").agg(F.count(F.lit(1)).alias("flights"))
    span = daily.agg(F.min("flight_date").alias("lo"), F.max("flight_date").alias("hi")).where(
        F.col("lo").isNotNull())
    days = span.select(F.explode(F.sequence("lo", "hi")).alias("calendar_date"))
    d = F.col("calendar_date")
    return days.join(daily.withColumnRenamed("flight_date", "calendar_date"), "calendar_date", "left").select(
        d, F.year(d).alias("year"), F.quarter(d).alias("quarter"), F.month(d).alias("month"),
        month_name(F.month(d)).alias("month_name"), F.dayofmonth(d).alias("day_of_month"),
        (F.weekday(d) + 1).alias("day_of_week"),
        F.coalesce("flights", F.lit(0)).cast("bigint").alias("flights"),
    ).orderBy("calendar_date")


def route_delay_trend(flights: DataFrame) -> DataFrame:
    """Per origin-destination route and month: flights, delay rate of operated flights and mean delay.

    One grouped aggregation on (origin, dest, month); a hub's routes spread
    over many keys, so no key holds a hub's whole traffic.
    """
    return measures(flights, ["total_flights", "delay_rate", "avg_dep_delay"],
                    ["origin", "dest", "month"]).orderBy("origin", "dest", "month")


# Lower band edges of the weather page's bands: precipitation and snowfall
# in inches, wind speed in miles per hour. A band runs from its edge to the
# next one; the last band is open above.
WEATHER_BANDS = {
    "prcp": [0.0, 0.01, 0.1, 0.5, 1.0],
    "snow": [0.0, 0.1, 1.0, 3.0],
    "awnd": [0.0, 5.0, 10.0, 15.0, 20.0],
}


def _band_edges(value, edges):
    """(lower, upper) edge of the band holding ``value``; lower NULL below the first edge."""
    lower = F.lit(None).cast("double")
    upper = F.lit(edges[0])
    for i, e in enumerate(edges):
        nxt = F.lit(edges[i + 1]) if i + 1 < len(edges) else F.lit(None).cast("double")
        lower = F.when(value >= e, F.lit(e)).otherwise(lower)
        upper = F.when(value >= e, nxt).otherwise(upper)
    return lower, upper


def weather_delay_by_band(flights: DataFrame, bands: dict[str, list[float]] = WEATHER_BANDS) -> DataFrame:
    """Per weather measure and band: flights, delay rate of operated flights and weather-caused minutes.

    Each flight contributes one row per measure it has a value for (an
    ``explode`` of at most three structs); one grouped aggregation follows.
    weather_minutes sums non-NULL weather_delay (0 when none);
    avg_weather_delay divides it by the band's flights.
    """
    parts = []
    for measure, edges in bands.items():
        lower, upper = _band_edges(F.col(measure), edges)
        parts.append(F.when(F.col(measure).isNotNull(), F.struct(
            F.lit(measure).alias("measure_by"), lower.alias("band_from"), upper.alias("band_to"))))
    rows = flights.select(F.explode(F.filter(F.array(*parts), lambda x: x.isNotNull())).alias("b"),
                          "cancelled", "dep_del15", "weather_delay").select("b.*", "cancelled", "dep_del15",
                                                                            "weather_delay")
    g = rows.groupBy("measure_by", "band_from", "band_to").agg(
        M.total_flights().alias("flights"), M.delay_rate().alias("delay_rate"),
        F.coalesce(F.sum("weather_delay"), F.lit(0.0)).alias("weather_minutes"))
    return g.select("*", (F.col("weather_minutes") / F.col("flights")).alias("avg_weather_delay")).orderBy(
        "measure_by", F.asc_nulls_first("band_from"))


def departure_buffer_plan(flights: DataFrame, airports: DataFrame, goal_pct: int = 80) -> DataFrame:
    """Minutes of padding that each origin and departure block needs so that more than the goal leaves on time.

    Flights are first counted per delay value, so that the exact percentile is read from a small table,
    however busy an airport is. A flight is on time when it leaves less than 15 minutes late.
    """
    known = flights.where((F.coalesce(F.col("cancelled"), F.lit(0)) == 0) & F.col("dep_delay_new").isNotNull())
    keys = ["origin_airport_id", "dep_time_blk"]
    counts = known.groupBy(*keys, "dep_delay_new").agg(F.count(F.lit(1)).alias("n"))
    group = Window.partitionBy(*keys)
    so_far = F.sum("n").over(group.orderBy("dep_delay_new").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ranked = counts.select("*", so_far.alias("so_far"), F.sum("n").over(group).alias("flights"))
    enough = F.col("so_far") * 100 > F.col("flights") * goal_pct
    g = ranked.groupBy(*keys).agg(
        F.max("flights").alias("flights"),
        (F.coalesce(F.sum(F.when(F.col("dep_delay_new") < 15, F.col("n"))), F.lit(0)) / F.max("flights")).alias("on_time_share"),
        F.greatest(F.floor(F.min(F.when(enough, F.col("dep_delay_new"))) - 15) + 1, F.lit(0)).cast("int").alias("buffer_minutes"))
    names = checked_broadcast(airports.select("origin_airport_id", "display_airport_name"))
    return g.join(names, "origin_airport_id", "left").select(
        "origin_airport_id", "display_airport_name", "dep_time_blk", "flights", "on_time_share", "buffer_minutes")


def distance_group_delay(flights: DataFrame, airlines: DataFrame) -> DataFrame:
    """Per airline name and distance group: flights, delay rate of operated flights and mean delay."""
    return measures(_named(flights, airlines), ["total_flights", "delay_rate", "avg_dep_delay"],
                    ["carrier_name", "distance_group"]).orderBy("carrier_name", "distance_group")


def cancellation_by_weather_band(flights: DataFrame, bands: dict[str, list[float]] = WEATHER_BANDS) -> DataFrame:
    """Per weather measure and band (as in :func:`weather_delay_by_band`): flights, cancellations and rate."""
    parts = []
    for measure, edges in bands.items():
        lower, upper = _band_edges(F.col(measure), edges)
        parts.append(F.when(F.col(measure).isNotNull(), F.struct(
            F.lit(measure).alias("measure_by"), lower.alias("band_from"), upper.alias("band_to"))))
    rows = flights.select(F.explode(F.filter(F.array(*parts), lambda x: x.isNotNull())).alias("b"),
                          "cancelled").select("b.*", "cancelled")
    g = rows.groupBy("measure_by", "band_from", "band_to").agg(
        M.total_flights().alias("flights"), M.cancelled_flights().alias("cancelled_flights"),
        M.cancellation_rate().alias("cancellation_rate"))
    return g.orderBy("measure_by", F.asc_nulls_first("band_from"))


# --- reference SQL ---------------------------------------------------------------
# DuckDB statements over the raw feeds (registered as views under their feed
# names) that state what the dashboard datasets above return; tests compare
# each dataset with its statement.

_OPERATED = "coalesce(cancelled, 0) = 0"
_OTP_SQL = (f"coalesce(count(*) FILTER (WHERE {_OPERATED} AND coalesce(dep_del15, 0) = 0) * 1.0"
            f" / nullif(count(*) FILTER (WHERE {_OPERATED}), 0), 0.0)")
_DELAY_RATE_SQL = (f"coalesce(count(*) FILTER (WHERE {_OPERATED} AND dep_del15 = 1) * 1.0"
                   f" / nullif(count(*) FILTER (WHERE {_OPERATED}), 0), 0.0)")

MONTHLY_PERFORMANCE_SQL = with_star_sql(f"""
SELECT month, {_OTP_SQL} AS otp, {_DELAY_RATE_SQL} AS delay_rate
FROM flights GROUP BY month ORDER BY month
""")

OTP_BY_AIRLINE_SQL = with_star_sql(f"""
SELECT carrier_name, count(*) AS total_flights, {_OTP_SQL} AS otp
FROM flights JOIN airlines USING (op_unique_carrier)
GROUP BY carrier_name ORDER BY otp DESC, carrier_name
""")

CANCELLATION_BY_AIRLINE_SQL = with_star_sql("""
SELECT carrier_name, count(*) AS total_flights, CAST(sum(coalesce(cancelled, 0)) AS BIGINT) AS cancelled_flights,
       sum(coalesce(cancelled, 0)) * 1.0 / count(*) AS cancellation_rate
FROM flights JOIN airlines USING (op_unique_carrier)
GROUP BY carrier_name ORDER BY cancellation_rate DESC, carrier_name
""")

AIRPORT_MAP_SQL = with_star_sql(f"""
SELECT f.origin_airport_id, a.display_airport_name, a.latitude, a.longitude, f.total_flights, f.otp
FROM (SELECT origin_airport_id, count(*) AS total_flights, {_OTP_SQL} AS otp
      FROM flights GROUP BY origin_airport_id) f
LEFT JOIN airports a USING (origin_airport_id)
""")

AIRPORT_BOTTLENECKS_SQL = with_star_sql(f"""
SELECT a.display_airport_name AS airport_name, a.origin_city_name AS city, count(*) AS total_flights,
       {_DELAY_RATE_SQL} AS delay_rate, avg(dep_delay_new) AS avg_dep_delay, sum(weather_delay) AS weather_minutes
FROM flights f JOIN airports a USING (origin_airport_id)
GROUP BY a.display_airport_name, a.origin_city_name
""")

AIRLINE_MATRIX_SQL = with_star_sql(f"""
SELECT carrier_name, count(*) AS total_flights, {_OTP_SQL} AS otp, avg(dep_delay_new) AS avg_dep_delay,
       sum(carrier_delay) AS carrier_minutes, sum(late_aircraft_delay) AS late_aircraft_minutes
FROM flights JOIN airlines USING (op_unique_carrier)
GROUP BY carrier_name ORDER BY carrier_name
""")

DAILY_CANCELLATIONS_SQL = with_star_sql("""
SELECT flight_date, count(*) AS flights, CAST(sum(coalesce(cancelled, 0)) AS BIGINT) AS cancelled_flights,
       avg(awnd) AS avg_awnd, avg(prcp) AS avg_prcp
FROM flights GROUP BY flight_date ORDER BY flight_date
""")

WEEKDAY_BLOCK_GRID_SQL = with_star_sql(f"""
SELECT day_of_week, dep_time_blk, count(*) AS flights, {_DELAY_RATE_SQL} AS delay_rate
FROM flights GROUP BY day_of_week, dep_time_blk
""")

INBOUND_VS_OUTBOUND_SQL = with_star_sql("""
, roles AS (
  SELECT origin_airport_id AS airport_id, 1 AS outbound, 0 AS inbound, dep_delay_new AS dep, NULL::DOUBLE AS arr
  FROM flights
  UNION ALL
  SELECT dest_airport_id, 0, 1, NULL::DOUBLE, arr_delay_new FROM flights
)
SELECT r.airport_id, a.display_airport_name, CAST(sum(outbound) AS BIGINT) AS outbound_flights,
       CAST(sum(inbound) AS BIGINT) AS inbound_flights, avg(dep) AS avg_outbound_dep_delay,
       avg(arr) AS avg_inbound_arr_delay
FROM roles r LEFT JOIN airports a ON a.origin_airport_id = r.airport_id
GROUP BY r.airport_id, a.display_airport_name
""")

CANCELLATIONS_BY_CODE_SQL = with_star_sql(f"""
, reasons(reason_code, reason_description) AS (VALUES {reason_values_sql()})
, codes(cancellation_code) AS (VALUES ('A'), ('B'), ('C'), ('D'))
SELECT c.cancellation_code, r.reason_description,
       (SELECT count(*) FROM flights f WHERE f.cancelled = 1 AND f.cancellation_code = c.cancellation_code)
         AS cancellations
FROM codes c JOIN reasons r ON r.reason_code = 'CANCEL_' || c.cancellation_code
""")

MINUTES_BY_CAUSE_SQL = with_star_sql(f"""
, reasons(reason_code, reason_description) AS (VALUES {reason_values_sql()})
, totals AS (
  SELECT coalesce(sum(carrier_delay), 0) AS carrier, coalesce(sum(weather_delay), 0) AS weather,
         coalesce(sum(nas_delay), 0) AS nas, coalesce(sum(security_delay), 0) AS security,
         coalesce(sum(late_aircraft_delay), 0) AS late_aircraft
  FROM flights
)
, causes AS (
  SELECT 'CARRIER' AS reason_code, carrier AS minutes FROM totals
  UNION ALL SELECT 'WEATHER', weather FROM totals
  UNION ALL SELECT 'NAS', nas FROM totals
  UNION ALL SELECT 'SECURITY', security FROM totals
  UNION ALL SELECT 'LATE_AIRCRAFT', late_aircraft FROM totals
)
SELECT c.reason_code, r.reason_description, CAST(c.minutes AS DOUBLE) AS minutes,
       coalesce(c.minutes / nullif(sum(c.minutes) OVER (), 0), 0.0) AS share
FROM causes c JOIN reasons r USING (reason_code)
""")

CALENDAR_DIMENSION_SQL = with_star_sql("""
, days AS (
  SELECT CAST(d AS DATE) AS calendar_date
  FROM (SELECT min(flight_date) AS lo, max(flight_date) AS hi FROM flights) b,
       generate_series(CAST(b.lo AS TIMESTAMP), CAST(b.hi AS TIMESTAMP), INTERVAL 1 DAY) g(d)
  WHERE b.lo IS NOT NULL
)
, daily AS (SELECT flight_date, count(*) AS n FROM flights GROUP BY flight_date)
SELECT calendar_date, year(calendar_date) AS year, quarter(calendar_date) AS quarter,
       month(calendar_date) AS month, monthname(calendar_date) AS month_name,
       day(calendar_date) AS day_of_month, isodow(calendar_date) AS day_of_week,
       coalesce(daily.n, 0) AS flights
FROM days LEFT JOIN daily ON daily.flight_date = days.calendar_date
ORDER BY calendar_date
""")

CANCELLATION_KPIS_SQL = with_star_sql("""
, top AS (
  SELECT cancellation_code, count(*) AS n FROM flights
  WHERE cancelled = 1 AND cancellation_code IS NOT NULL
  GROUP BY cancellation_code ORDER BY n DESC, cancellation_code LIMIT 1
)
SELECT coalesce(sum(coalesce(cancelled, 0)) * 1.0 / nullif(count(*), 0), 0.0) AS cancellation_rate,
       CAST(coalesce(sum(coalesce(cancelled, 0)), 0) AS BIGINT) AS cancelled_flights,
       (SELECT cancellation_code FROM top) AS top_code,
       coalesce((SELECT n FROM top), 0) AS top_code_count
FROM flights
""")

CAUSE_SHARE_BY_AIRLINE_SQL = with_star_sql("""
, sums AS (
  SELECT carrier_name, coalesce(sum(carrier_delay), 0) AS c, coalesce(sum(weather_delay), 0) AS w,
         coalesce(sum(nas_delay), 0) AS n, coalesce(sum(security_delay), 0) AS s,
         coalesce(sum(late_aircraft_delay), 0) AS l
  FROM flights JOIN airlines USING (op_unique_carrier) GROUP BY carrier_name
)
, causes AS (
  SELECT carrier_name, 'CARRIER' AS reason_code, c AS minutes, c + w + n + s + l AS total FROM sums
  UNION ALL SELECT carrier_name, 'WEATHER', w, c + w + n + s + l FROM sums
  UNION ALL SELECT carrier_name, 'NAS', n, c + w + n + s + l FROM sums
  UNION ALL SELECT carrier_name, 'SECURITY', s, c + w + n + s + l FROM sums
  UNION ALL SELECT carrier_name, 'LATE_AIRCRAFT', l, c + w + n + s + l FROM sums
)
SELECT carrier_name, reason_code, CAST(minutes AS DOUBLE) AS minutes,
       coalesce(minutes / nullif(total, 0), 0.0) AS share
FROM causes
""")

WEATHER_DELAY_CURVE_SQL = with_star_sql("""
, curve AS (
  SELECT 'prcp' AS measure_by, prcp AS value, weather_delay FROM flights WHERE prcp IS NOT NULL
  UNION ALL
  SELECT 'snow', snow, weather_delay FROM flights WHERE snow IS NOT NULL
)
SELECT measure_by, value, count(*) AS flights, coalesce(sum(weather_delay), 0.0) AS weather_minutes,
       coalesce(sum(weather_delay), 0.0) / count(*) AS avg_weather_delay
FROM curve GROUP BY measure_by, value
""")

LATE_DAY_BUILDUP_SQL = with_star_sql("""
, blocks AS (
  SELECT dep_time_blk, sum(dep_del15) * 100.0 / count(*) AS delay_rate FROM flights GROUP BY dep_time_blk
)
SELECT dep_time_blk, delay_rate,
       delay_rate - (SELECT delay_rate FROM blocks WHERE dep_time_blk = '0600-0659') AS excess_over_0600
FROM blocks
""")

WEATHER_SENSITIVITY_SQL = with_star_sql("""
, used AS (SELECT prcp, dep_delay_new FROM flights WHERE prcp IS NOT NULL AND dep_delay_new IS NOT NULL)
, fit AS (
  SELECT count(*) AS pairs,
         CASE WHEN count(*) >= 2 AND var_pop(prcp) > 0 THEN covar_pop(dep_delay_new, prcp) / var_pop(prcp) END
           AS slope
  FROM used
)
SELECT pairs, slope, slope * 0.5 AS minutes_per_half_inch FROM fit
""")

BEST_WORST_AIRLINE_SQL = with_star_sql(f"""
, ranked AS (
  SELECT carrier_name, {_OTP_SQL} AS otp FROM flights JOIN airlines USING (op_unique_carrier)
  GROUP BY carrier_name
)
SELECT * FROM (SELECT 'best' AS role, carrier_name, otp FROM ranked ORDER BY otp DESC, carrier_name LIMIT 1)
UNION ALL
SELECT * FROM (SELECT 'worst', carrier_name, otp FROM ranked ORDER BY otp ASC, carrier_name LIMIT 1)
""")

AIRPORT_KPIS_SQL = with_star_sql(f"""
, worst AS (
  SELECT a.display_airport_name, {_DELAY_RATE_SQL} AS delay_rate
  FROM flights f JOIN airports a USING (origin_airport_id)
  GROUP BY a.display_airport_name ORDER BY delay_rate DESC, a.display_airport_name LIMIT 1
)
SELECT avg(dep_delay_new) AS avg_dep_delay,
       count(*) FILTER (WHERE {_OPERATED} AND dep_del15 = 1) AS delayed_flights,
       (SELECT display_airport_name FROM worst) AS worst_airport,
       (SELECT delay_rate FROM worst) AS worst_airport_delay_rate
FROM flights
""")

FLEET_AGE_VS_DELAY_SQL = with_star_sql("""
, planes AS (SELECT DISTINCT TAIL_NUM, PLANE_AGE FROM aircraft)
, aged AS (
  SELECT l.carrier_name, f.dep_delay_new,
         CASE WHEN isnan(p.PLANE_AGE) THEN NULL ELSE p.PLANE_AGE END AS age
  FROM flights f JOIN airlines l USING (op_unique_carrier)
  LEFT JOIN planes p ON p.TAIL_NUM = f.tail_num
)
SELECT carrier_name, false AS is_overall, count(age) AS aged_flights, avg(age) AS avg_plane_age,
       avg(dep_delay_new) AS avg_dep_delay
FROM aged GROUP BY carrier_name
UNION ALL
SELECT NULL, true, count(age), avg(age), avg(dep_delay_new) FROM aged
""")

TOP_AIRLINE_WEEKDAY_OTP_SQL = with_star_sql(f"""
, named AS (SELECT * FROM flights JOIN airlines USING (op_unique_carrier))
, top AS (
  SELECT carrier_name, row_number() OVER (ORDER BY {_OTP_SQL} DESC, carrier_name) AS overall_rank
  FROM named GROUP BY carrier_name ORDER BY overall_rank LIMIT 5
)
SELECT n.carrier_name, CAST(t.overall_rank AS INTEGER) AS overall_rank, n.day_of_week, {_OTP_SQL} AS otp
FROM named n JOIN top t USING (carrier_name)
GROUP BY n.carrier_name, t.overall_rank, n.day_of_week
""")

DELAY_CAUSE_KPIS_SQL = with_star_sql("""
, sums AS (
  SELECT 'CARRIER' AS code, sum(carrier_delay) AS s FROM flights
  UNION ALL SELECT 'WEATHER', sum(weather_delay) FROM flights
  UNION ALL SELECT 'NAS', sum(nas_delay) FROM flights
  UNION ALL SELECT 'SECURITY', sum(security_delay) FROM flights
  UNION ALL SELECT 'LATE_AIRCRAFT', sum(late_aircraft_delay) FROM flights
)
SELECT (SELECT code FROM sums WHERE s > 0 ORDER BY s DESC, code LIMIT 1) AS largest_cause,
       avg(carrier_delay) AS avg_carrier_delay, avg(weather_delay) AS avg_weather_delay
FROM flights
""")

VOLUME_VS_DELAY_SQL = with_star_sql(f"""
, per_airport AS (
  SELECT origin_airport_id, count(*) AS total_flights, avg(dep_delay_new) AS avg_dep_delay,
         {_DELAY_RATE_SQL} AS delay_rate
  FROM flights GROUP BY origin_airport_id
)
, corr AS (
  SELECT CASE WHEN count(avg_dep_delay) >= 2
                   AND var_pop(total_flights) FILTER (WHERE avg_dep_delay IS NOT NULL) > 0
                   AND var_pop(avg_dep_delay) > 0
              THEN covar_pop(total_flights, avg_dep_delay)
                   / sqrt(var_pop(total_flights) FILTER (WHERE avg_dep_delay IS NOT NULL) * var_pop(avg_dep_delay))
         END AS volume_delay_corr,
         CASE WHEN count(*) >= 2 AND var_pop(total_flights) > 0 AND var_pop(delay_rate) > 0
              THEN covar_pop(total_flights, delay_rate) / sqrt(var_pop(total_flights) * var_pop(delay_rate))
         END AS volume_rate_corr
  FROM per_airport
)
SELECT p.*, c.volume_delay_corr, c.volume_rate_corr FROM per_airport p, corr c
""")


def _all_measures_sql(keys: str, grouping: str) -> str:
    """All twenty measures by ``keys`` under a ``GROUP BY`` clause."""
    return with_star_sql(f"""
, m AS (
  SELECT {keys}, count(*) AS total_flights,
         CAST(sum(coalesce(cancelled, 0)) AS BIGINT) AS cancelled_flights,
         count(*) FILTER (WHERE {_OPERATED}) AS operated,
         count(*) FILTER (WHERE {_OPERATED} AND dep_del15 = 1) AS delayed_flights,
         count(*) FILTER (WHERE {_OPERATED} AND coalesce(dep_del15, 0) = 0) AS on_time_flights,
         avg(dep_delay_new) AS avg_dep_delay, avg(arr_delay_new) AS avg_arr_delay,
         sum(carrier_delay) AS carrier_minutes, sum(weather_delay) AS weather_minutes,
         sum(nas_delay) AS nas_minutes, sum(security_delay) AS security_minutes,
         sum(late_aircraft_delay) AS late_aircraft_minutes
  FROM flights JOIN airlines USING (op_unique_carrier)
  GROUP BY {grouping}
)
, t AS (
  SELECT *, coalesce(carrier_minutes, 0) + coalesce(weather_minutes, 0) + coalesce(nas_minutes, 0)
            + coalesce(security_minutes, 0) + coalesce(late_aircraft_minutes, 0) AS total_delay_minutes
  FROM m
)
SELECT {keys}, total_flights, cancelled_flights,
       coalesce(cancelled_flights * 1.0 / nullif(total_flights, 0), 0.0) AS cancellation_rate,
       delayed_flights, coalesce(delayed_flights * 1.0 / nullif(operated, 0), 0.0) AS delay_rate,
       on_time_flights, coalesce(on_time_flights * 1.0 / nullif(operated, 0), 0.0) AS otp,
       avg_dep_delay, avg_arr_delay, carrier_minutes, weather_minutes, nas_minutes, security_minutes,
       late_aircraft_minutes, CAST(total_delay_minutes AS DOUBLE) AS total_delay_minutes,
       coalesce(coalesce(carrier_minutes, 0) / nullif(total_delay_minutes, 0), 0.0) AS carrier_share,
       coalesce(coalesce(weather_minutes, 0) / nullif(total_delay_minutes, 0), 0.0) AS weather_share,
       coalesce(coalesce(nas_minutes, 0) / nullif(total_delay_minutes, 0), 0.0) AS nas_share,
       coalesce(coalesce(security_minutes, 0) / nullif(total_delay_minutes, 0), 0.0) AS security_share,
       coalesce(coalesce(late_aircraft_minutes, 0) / nullif(total_delay_minutes, 0), 0.0) AS late_aircraft_share
FROM t
""")


MEASURES_BY_AIRLINE_MONTH_SQL = _all_measures_sql("carrier_name, month", "carrier_name, month")

CROSS_FILTER_CUBE_SQL = _all_measures_sql("carrier_name, origin_airport_id, month", "CUBE (carrier_name, origin_airport_id, month)")

ROUTE_DELAY_TREND_SQL = with_star_sql(f"""
SELECT origin, dest, month, count(*) AS total_flights, {_DELAY_RATE_SQL} AS delay_rate,
       avg(dep_delay_new) AS avg_dep_delay
FROM flights GROUP BY origin, dest, month ORDER BY origin, dest, month
""")

WEATHER_DELAY_BY_BAND_SQL = with_star_sql(f"""
, banded AS (
  SELECT 'prcp' AS measure_by,
         CASE WHEN prcp >= 1.0 THEN 1.0 WHEN prcp >= 0.5 THEN 0.5 WHEN prcp >= 0.1 THEN 0.1
              WHEN prcp >= 0.01 THEN 0.01 WHEN prcp >= 0.0 THEN 0.0 END AS band_from,
         CASE WHEN prcp >= 1.0 THEN NULL WHEN prcp >= 0.5 THEN 1.0 WHEN prcp >= 0.1 THEN 0.5
              WHEN prcp >= 0.01 THEN 0.1 WHEN prcp >= 0.0 THEN 0.01 ELSE 0.0 END AS band_to,
         cancelled, dep_del15, weather_delay
  FROM flights WHERE prcp IS NOT NULL
  UNION ALL
  SELECT 'snow',
         CASE WHEN snow >= 3.0 THEN 3.0 WHEN snow >= 1.0 THEN 1.0 WHEN snow >= 0.1 THEN 0.1
              WHEN snow >= 0.0 THEN 0.0 END,
         CASE WHEN snow >= 3.0 THEN NULL WHEN snow >= 1.0 THEN 3.0 WHEN snow >= 0.1 THEN 1.0
              WHEN snow >= 0.0 THEN 0.1 ELSE 0.0 END,
         cancelled, dep_del15, weather_delay
  FROM flights WHERE snow IS NOT NULL
  UNION ALL
  SELECT 'awnd',
         CASE WHEN awnd >= 20.0 THEN 20.0 WHEN awnd >= 15.0 THEN 15.0 WHEN awnd >= 10.0 THEN 10.0
              WHEN awnd >= 5.0 THEN 5.0 WHEN awnd >= 0.0 THEN 0.0 END,
         CASE WHEN awnd >= 20.0 THEN NULL WHEN awnd >= 15.0 THEN 20.0 WHEN awnd >= 10.0 THEN 15.0
              WHEN awnd >= 5.0 THEN 10.0 WHEN awnd >= 0.0 THEN 5.0 ELSE 0.0 END,
         cancelled, dep_del15, weather_delay
  FROM flights WHERE awnd IS NOT NULL
)
SELECT measure_by, band_from, band_to, count(*) AS flights, {_DELAY_RATE_SQL} AS delay_rate,
       coalesce(sum(weather_delay), 0.0) AS weather_minutes,
       coalesce(sum(weather_delay), 0.0) / count(*) AS avg_weather_delay
FROM banded GROUP BY measure_by, band_from, band_to
""")

DISTANCE_GROUP_DELAY_SQL = with_star_sql(f"""
SELECT carrier_name, distance_group, count(*) AS total_flights, {_DELAY_RATE_SQL} AS delay_rate,
       avg(dep_delay_new) AS avg_dep_delay
FROM flights JOIN airlines USING (op_unique_carrier)
GROUP BY carrier_name, distance_group ORDER BY carrier_name, distance_group NULLS FIRST
""")

CANCELLATION_BY_WEATHER_BAND_SQL = WEATHER_DELAY_BY_BAND_SQL[:WEATHER_DELAY_BY_BAND_SQL.rindex("SELECT measure_by")] + """
SELECT measure_by, band_from, band_to, count(*) AS flights,
       CAST(sum(coalesce(cancelled, 0)) AS BIGINT) AS cancelled_flights,
       sum(coalesce(cancelled, 0)) * 1.0 / count(*) AS cancellation_rate
FROM banded GROUP BY measure_by, band_from, band_to
"""

# The smallest delay that more than 80 percent of the flights stay within, less the 14 minutes allowed.
DEPARTURE_BUFFER_PLAN_SQL = with_star_sql("""
, known AS (
  SELECT *, rank() OVER w AS below, count(*) OVER (PARTITION BY origin_airport_id, dep_time_blk) AS n
  FROM flights WHERE coalesce(cancelled, 0) = 0 AND dep_delay_new IS NOT NULL
  WINDOW w AS (PARTITION BY origin_airport_id, dep_time_blk ORDER BY dep_delay_new DESC)
)
SELECT k.origin_airport_id, a.display_airport_name, dep_time_blk, count(*) AS flights,
       count(*) FILTER (WHERE dep_delay_new < 15) * 1.0 / count(*) AS on_time_share,
       CAST(greatest(0, floor(min(dep_delay_new) FILTER (WHERE (n - below + 1) * 100 > n * 80) - 15) + 1) AS INTEGER)
         AS buffer_minutes
FROM known k LEFT JOIN airports a ON k.origin_airport_id = a.origin_airport_id
GROUP BY k.origin_airport_id, a.display_airport_name, dep_time_blk
""")
