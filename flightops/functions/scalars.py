"""Scalar column helpers shared by every report.

All of them return native Spark ``Column`` expressions, so they stay inside
whole-stage code generation; none of them is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Scheduled departure time blocks: an early-morning block, then hourly blocks.
# Their text order is their time order.
TIME_BLOCKS = ["0001-0559"] + [f"{h:02d}00-{h:02d}59" for h in range(6, 24)]

# Date formats that appear in the station weather feed.
WEATHER_DATE_FORMATS = ("yyyy-M-d", "M/d/yyyy")


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """NaN read as missing: NULL instead of NaN, other values unchanged."""
    c = col_(c)
    return F.when(~F.isnan(c), c)


def parse_mixed_date(c: str | Column, formats=WEATHER_DATE_FORMATS) -> Column:
    """Parse a date whose text format varies by row; NULL when no format fits."""
    c = col_(c)
    return F.coalesce(*[F.try_to_date(c, fmt) for fmt in formats])


def flight_date(year: int | Column, month: str | Column, day: str | Column) -> Column:
    """Date from its parts; an impossible combination yields NULL."""
    y = year if isinstance(year, Column) else F.lit(year)
    midnight = F.try_make_timestamp_ntz(y, col_(month), col_(day), F.lit(0), F.lit(0), F.lit(0))
    return midnight.cast("date")


def prefixed_key(prefix: str, c: str | Column) -> Column:
    """``prefix`` followed by the value as text; NULL stays NULL."""
    return F.concat(F.lit(prefix), col_(c).cast("string"))


def round_half_up(c: str | Column, places: int) -> Column:
    """Round a double half away from zero at ``places`` decimals.

    Halves are judged by the number as written in decimal, so 1.005 gives 1.01.
    """
    return F.round(col_(c), places)


def percent(num: str | Column, den: str | Column) -> Column:
    """num * 100 / den as a double; NULL when den is 0 or NULL."""
    return F.try_divide(col_(num).cast("double") * F.lit(100.0), col_(den).cast("double"))


def div0(num: str | Column, den: str | Column) -> Column:
    """Ratio that is 0 when the denominator is 0, NULL or absent."""
    return F.coalesce(F.try_divide(col_(num).cast("double"), col_(den).cast("double")), F.lit(0.0))


def month_name(month: str | Column) -> Column:
    """Full English month name of a month number 1..12."""
    return F.date_format(flight_date(2000, month, F.lit(1)), "MMMM")


def flight_status(cancelled: str | Column = "cancelled", dep_del15: str | Column = "dep_del15") -> Column:
    """'Cancelled', else 'Delayed (>15m)' when flagged, else 'On-Time'.

    A NULL delay flag reads as on time, as the workbook's status label does.
    """
    return (
        F.when(col_(cancelled) == 1, F.lit("Cancelled"))
        .when(col_(dep_del15) == 1, F.lit("Delayed (>15m)"))
        .otherwise(F.lit("On-Time"))
    )


def fill_order_key(*cols: str | Column) -> Column:
    """A NULL-free sort key over ``cols`` that prefers rows with fewer NULLs.

    Used with ``min_by`` to pick one whole row out of competing rows in a way
    that does not depend on how an engine orders NULL struct fields: the key
    counts the NULLs, then compares the values with NULL replaced by a
    sentinel below every real value.
    """
    cs = [col_(c) for c in cols]
    nulls = sum((F.when(c.isNull(), 1).otherwise(0) for c in cs), F.lit(0))
    filled = []
    for i, c in enumerate(cs):
        filled.append(F.coalesce(c.cast("double"), F.lit(-1.0e308)).alias(f"k{i}"))
    return F.struct(nulls.alias("nulls"), *filled)


def pearson(x: str | Column, y: str | Column) -> Column:
    """Pearson correlation over rows where both are present.

    NULL (never an error) with fewer than two pairs or a constant side.
    """
    x, y = col_(x), col_(y)
    sxx = F.regr_sxx(y, x)
    syy = F.regr_syy(y, x)
    sxy = F.regr_sxy(y, x)
    return F.when((sxx > 0) & (syy > 0), F.try_divide(sxy, F.sqrt(sxx * syy)))
