"""The twenty dashboard measures as aggregate ``Column`` expressions.

Each function returns an aggregate expression over the flights fact, so any
set of them can be evaluated under any grouping in one ``groupBy().agg()``
(one partial plus one final aggregation, no extra shuffle per measure).

Conventions, which follow the BI model rather than SQL:

* *operated* means ``cancelled`` is 0 or NULL;
* an on-time flight is an operated one whose delay flag is 0 or NULL;
* a ratio whose denominator is 0 is 0, never NULL or an error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from flightops.functions.scalars import div0

# Delay cause codes and the fact columns that carry their minutes, in the
# dashboard's order.
CAUSE_COLUMNS = [
    ("CARRIER", "carrier_delay"),
    ("WEATHER", "weather_delay"),
    ("NAS", "nas_delay"),
    ("SECURITY", "security_delay"),
    ("LATE_AIRCRAFT", "late_aircraft_delay"),
]


def operated() -> Column:
    return F.coalesce(F.col("cancelled"), F.lit(0)) == 0


def total_flights() -> Column:
    return F.count(F.lit(1))


def cancelled_flights() -> Column:
    return F.coalesce(F.sum("cancelled"), F.lit(0)).cast("bigint")


def cancellation_rate() -> Column:
    return div0(cancelled_flights(), total_flights())


def operated_flights() -> Column:
    return F.count_if(operated())


def delayed_flights() -> Column:
    return F.count_if((F.col("dep_del15") == 1) & operated())


def delay_rate() -> Column:
    return div0(delayed_flights(), operated_flights())


def on_time_flights() -> Column:
    return F.count_if((F.coalesce(F.col("dep_del15"), F.lit(0)) == 0) & operated())


def otp() -> Column:
    return div0(on_time_flights(), operated_flights())


def avg_departure_delay() -> Column:
    return F.avg("dep_delay_new")


def avg_arrival_delay() -> Column:
    return F.avg("arr_delay_new")


def cause_minutes(column: str) -> Column:
    """Sum of one cause column; NULL when every value is NULL."""
    return F.sum(column)


def carrier_minutes() -> Column:
    return cause_minutes("carrier_delay")


def weather_minutes() -> Column:
    return cause_minutes("weather_delay")


def nas_minutes() -> Column:
    return cause_minutes("nas_delay")


def security_minutes() -> Column:
    return cause_minutes("security_delay")


def late_aircraft_minutes() -> Column:
    return cause_minutes("late_aircraft_delay")


def total_delay_minutes() -> Column:
    """The five cause sums added, a missing sum counting as 0."""
    total = F.lit(0.0)
    for _, column in CAUSE_COLUMNS:
        total = total + F.coalesce(cause_minutes(column), F.lit(0.0))
    return total


def cause_share(column: str) -> Column:
    return div0(F.coalesce(cause_minutes(column), F.lit(0.0)), total_delay_minutes())


MEASURES = {
    "total_flights": total_flights,
    "cancelled_flights": cancelled_flights,
    "cancellation_rate": cancellation_rate,
    "delayed_flights": delayed_flights,
    "delay_rate": delay_rate,
    "on_time_flights": on_time_flights,
    "otp": otp,
    "avg_dep_delay": avg_departure_delay,
    "avg_arr_delay": avg_arrival_delay,
    "carrier_minutes": carrier_minutes,
    "weather_minutes": weather_minutes,
    "nas_minutes": nas_minutes,
    "security_minutes": security_minutes,
    "late_aircraft_minutes": late_aircraft_minutes,
    "total_delay_minutes": total_delay_minutes,
    "carrier_share": lambda: cause_share("carrier_delay"),
    "weather_share": lambda: cause_share("weather_delay"),
    "nas_share": lambda: cause_share("nas_delay"),
    "security_share": lambda: cause_share("security_delay"),
    "late_aircraft_share": lambda: cause_share("late_aircraft_delay"),
}


def measure_columns(names) -> list[Column]:
    """Aggregate expressions for the named measures, aliased by name."""
    return [MEASURES[n]().alias(n) for n in names]
