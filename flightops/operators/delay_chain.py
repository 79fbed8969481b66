"""How delay travels along an aircraft's day, from the records of complete aircraft days.

Legs of one aircraft and day follow each other by scheduled departure. An aircraft has at most one leg per
minute of the day, so a day is a small group however much data there is, and days spread evenly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightops.functions.scalars import nan_to_null
from flightops.operators.star import checked_broadcast

DAY = ["TAIL_NUM", "MONTH", "DAY_OF_MONTH", "_alone"]
OWN_CAUSES = ["carrier", "weather", "nas", "security"]
CAUSES = OWN_CAUSES + ["unexplained"]


def _legs(rotation: DataFrame) -> DataFrame:
    """The distinct legs, each with its aircraft-day; a leg without a tail number has a day of its own."""
    alone = F.when(F.col("TAIL_NUM").isNull(), F.xxhash64(*rotation.columns))
    return rotation.distinct().withColumn("_alone", alone)


def _minutes(name: str):
    """Delay minutes with NaN as NULL and negative values as 0."""
    value = nan_to_null(F.col(name))
    return F.when(value.isNotNull(), F.greatest(value, F.lit(0.0)))


def linked_legs(rotation: DataFrame) -> DataFrame:
    """Every leg with its number of the day, departure delay, and the minutes inherited from the leg before.

    A leg is linked when it has a previous leg that day and both that leg's arrival delay and its own
    departure delay are known. It inherits the smaller of the two; other legs have NULL.
    """
    legs = _legs(rotation).select(
        "OP_UNIQUE_CARRIER", "CRS_DEP_TIME", "OP_CARRIER_FL_NUM", *DAY,
        _minutes("DEP_DELAY_NEW").alias("departure_delay"), _minutes("ARR_DELAY_NEW").alias("arrival_delay"))
    order = Window.partitionBy(*DAY).orderBy("CRS_DEP_TIME", "OP_CARRIER_FL_NUM")
    before = F.lag("arrival_delay").over(order)
    return legs.select(
        "*", F.row_number().over(order).alias("leg"),
        F.when(before.isNotNull() & F.col("departure_delay").isNotNull(),
               F.least(before, "departure_delay")).alias("inherited"))


def _named(legs: DataFrame, airlines: DataFrame) -> DataFrame:
    names = airlines.select(F.col("op_unique_carrier").alias("OP_UNIQUE_CARRIER"), "carrier_name")
    return legs.join(checked_broadcast(names), "OP_UNIQUE_CARRIER")


def late_aircraft_chain(rotation: DataFrame, airlines: DataFrame) -> DataFrame:
    """Per airline name, the share of linked legs' departure delay that came in with the aircraft."""
    linked = _named(linked_legs(rotation).where("inherited IS NOT NULL"), airlines)
    g = linked.groupBy("carrier_name").agg(
        F.count(F.lit(1)).alias("linked_legs"), F.sum("departure_delay").alias("departure_delay_minutes"),
        F.sum("inherited").alias("inherited_minutes"))
    share = F.coalesce(F.try_divide("inherited_minutes", "departure_delay_minutes"), F.lit(0.0))
    return g.withColumn("inherited_share", share).orderBy("carrier_name")


def recovery_buffer_savings(rotation: DataFrame, airlines: DataFrame, buffer: float = 45.0,
                            after_leg: int = 3) -> DataFrame:
    """What ``buffer`` spare minutes after an aircraft's leg ``after_leg`` would save, per airline name.

    The next leg saves what it inherits, up to the buffer. Each later leg saves no more than the leg before
    it did and than it inherits itself, so a leg's saving is the least inherited delay since the buffer.
    """
    late = F.col("leg") > after_leg
    since = Window.partitionBy(*DAY).orderBy("leg").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    legs = linked_legs(rotation).withColumn("inherited", F.coalesce("inherited", F.lit(0.0)))
    saved = F.least(F.lit(float(buffer)), F.min(F.when(late, F.col("inherited"))).over(since))
    later = _named(legs.withColumn("saved", saved).where(late), airlines)
    return later.groupBy("carrier_name").agg(
        F.count(F.lit(1)).alias("legs"), F.sum("inherited").alias("inherited_minutes"),
        F.sum("saved").alias("saved_minutes"), F.count_if(F.col("departure_delay") >= 15).alias("delayed_before"),
        F.count_if(F.col("departure_delay") - F.col("saved") >= 15).alias("delayed_after")).orderBy("carrier_name")


def root_delay_causes(rotation: DataFrame, airlines: DataFrame) -> DataFrame:
    """Late-aircraft minutes traced back along each aircraft's day to what started them, per airline name and cause.

    A leg's late-aircraft minutes are split like the root minutes of the leg before: that leg's own minutes
    plus what it traced back itself. Where there is nothing to split by, they are unexplained, and later
    legs inherit that like any other cause. A fold over the legs of each day carries the root minutes on.
    """
    cause = lambda name: F.coalesce(_minutes(f"{name.upper()}_DELAY"), F.lit(0.0))
    leg = F.struct("CRS_DEP_TIME", "OP_CARRIER_FL_NUM", "OP_UNIQUE_CARRIER",
                   F.array(*map(cause, OWN_CAUSES), F.lit(0.0)).alias("own"), cause("late_aircraft").alias("late"))
    days = _legs(rotation).groupBy(*DAY).agg(F.sort_array(F.collect_list(leg)).alias("legs"))

    def follow(traced, leg):
        root = F.when(F.size(traced) > 0, F.element_at(traced, -1)["root"])
        total = F.aggregate(F.coalesce(root, F.array(F.lit(0.0))), F.lit(0.0), lambda x, y: x + y)
        unexplained = F.array(*[F.lit(0.0)] * len(OWN_CAUSES), leg["late"])
        split = F.when(total > 0, F.transform(root, lambda x: x / total * leg["late"])).otherwise(unexplained)
        now = F.struct(leg["OP_UNIQUE_CARRIER"].alias("carrier"), leg["own"].alias("own"), split.alias("traced"),
                       F.zip_with(leg["own"], split, lambda x, y: x + y).alias("root"))
        return F.concat(traced, F.array(now))

    none = F.array().cast("array<struct<carrier:string,own:array<double>,traced:array<double>,root:array<double>>>")
    legs = days.select(F.explode(F.aggregate("legs", none, follow)).alias("l")).select(
        F.col("l.carrier").alias("OP_UNIQUE_CARRIER"), "l.own", "l.traced")
    sums = [F.sum(F.col(part)[i]).alias(f"{part}_{i}") for part in ("own", "traced") for i in range(len(CAUSES))]
    g = _named(legs, airlines).groupBy("carrier_name").agg(*sums)
    rows = F.explode(F.array(*[F.struct(F.lit(c).alias("cause"), F.col(f"own_{i}").alias("own_minutes"),
                                        F.col(f"traced_{i}").alias("traced_minutes")) for i, c in enumerate(CAUSES)]))
    return g.select("carrier_name", rows.alias("r")).select("carrier_name", "r.*").withColumn(
        "root_minutes", F.col("own_minutes") + F.col("traced_minutes")).orderBy("carrier_name", "cause")


# Reference SQL (DuckDB, over the raw feeds as views) of the inherited delay per airline.
LATE_AIRCRAFT_CHAIN_SQL = """
WITH airlines AS (
  SELECT OP_UNIQUE_CARRIER, min(CARRIER_NAME) AS carrier_name FROM carrier_decode
  WHERE OP_UNIQUE_CARRIER IS NOT NULL AND CARRIER_NAME IS NOT NULL GROUP BY OP_UNIQUE_CARRIER
),
legs AS (
  SELECT OP_UNIQUE_CARRIER, CASE WHEN DEP_DELAY_NEW >= 0 THEN DEP_DELAY_NEW WHEN DEP_DELAY_NEW < 0 THEN 0 END AS dep,
         lag(CASE WHEN ARR_DELAY_NEW >= 0 THEN ARR_DELAY_NEW WHEN ARR_DELAY_NEW < 0 THEN 0 END) OVER (PARTITION BY TAIL_NUM, MONTH, DAY_OF_MONTH ORDER BY CRS_DEP_TIME) AS arr
  FROM (SELECT DISTINCT * FROM rotation_reporting)
)
SELECT carrier_name, count(*) AS linked_legs, sum(dep) AS departure_delay_minutes,
       sum(least(dep, arr)) AS inherited_minutes, coalesce(sum(least(dep, arr)) / nullif(sum(dep), 0), 0) AS inherited_share
FROM legs JOIN airlines USING (OP_UNIQUE_CARRIER) WHERE dep IS NOT NULL AND arr IS NOT NULL
GROUP BY carrier_name ORDER BY carrier_name
"""
