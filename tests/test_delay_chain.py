"""Delay along an aircraft's day: worked examples, laws, and reference SQL."""

import os
import random
from collections import defaultdict

import pytest

from flightops.operators import delay_chain as dc

SCHEMA = ("TAIL_NUM string, MONTH int, DAY_OF_MONTH int, CRS_DEP_TIME int, OP_CARRIER_FL_NUM long, OP_UNIQUE_CARRIER string, "
          "DEP_DELAY_NEW double, ARR_DELAY_NEW double, CARRIER_DELAY double, WEATHER_DELAY double, NAS_DELAY double, "
          "SECURITY_DELAY double, LATE_AIRCRAFT_DELAY double")


@pytest.fixture(scope="module")
def airlines(spark):
    return spark.createDataFrame([("A", "Air"), ("B", "Blue"), ("C", "Blue")], "op_unique_carrier string, carrier_name string")


def leg(time, dep, arr, causes=(None,) * 5, tail="N1", carrier="A"):
    return tail, 1, 1, time, 7, carrier, dep, arr, *causes


def test_inherited_minutes_are_the_smaller_delay(spark, airlines):
    rows = [leg(600, 0.0, 40.0), leg(900, 25.0, 10.0), leg(900, 25.0, 10.0), leg(1000, None, 5.0), leg(1100, 50.0, float("nan"), carrier="?"),
            leg(1200, 9.0, 0.0), leg(700, 30.0, 9.0, tail=None), leg(800, 30.0, 9.0, tail=None)]
    found = dc.late_aircraft_chain(spark.createDataFrame(rows, SCHEMA), airlines).collect()
    assert [tuple(r) for r in found] == [("Air", 1, 25.0, 25.0, 1.0)]


def test_a_buffer_saves_no_more_than_what_is_left_of_it(spark, airlines):
    rows = [leg(100 * i, d, d) for i, d in enumerate([0.0, 0.0, 60.0, 60.0, 30.0, 50.0, 50.0])]
    table = spark.createDataFrame(rows, SCHEMA)
    row = dc.recovery_buffer_savings(table, airlines).first()
    # Legs 4 to 7 inherit 60, 30, 30 and 50 minutes, and save 45, 30, 30 and 30.
    assert tuple(row) == ("Air", 4, 170.0, 135.0, 4, 3)
    saved = [dc.recovery_buffer_savings(table, airlines, buffer=b).first().saved_minutes for b in (0, 10, 45, 90)]
    assert saved == sorted(saved) and saved[0] == 0


def test_late_aircraft_minutes_go_back_to_their_causes(spark, airlines):
    rows = [leg(600, 0.0, 0.0, (10.0, 30.0, None, None, None)), leg(700, 0.0, 0.0, (None, None, None, None, 20.0)),
            leg(600, 0.0, 0.0, (None, None, -5.0, None, 8.0), tail="N2"), leg(800, 0.0, 0.0, (None, None, 8.0, None, 4.0), tail="N2")]
    found = {r.cause: tuple(r)[2:] for r in dc.root_delay_causes(spark.createDataFrame(rows, SCHEMA), airlines).collect()}
    assert found == {"carrier": (10, 5, 15), "weather": (30, 15, 45), "nas": (8, 0, 8), "security": (0, 0, 0), "unexplained": (0, 12, 12)}


def test_root_minutes_match_a_plain_walk_over_each_day(spark, airlines):
    draw = random.Random(4)
    rows = [leg(t, 0.0, 0.0, tuple(draw.choice([None, 0.0, 7.0, 20.0]) for _ in range(5)), f"N{draw.randrange(30)}", draw.choice("ABC?"))
            for t in draw.sample(range(2400), 300)]
    want, days, names = defaultdict(float), defaultdict(list), {"A": "Air", "B": "Blue", "C": "Blue"}
    for r in sorted(rows, key=lambda r: r[3]):
        days[r[0]].append(r)
    for legs in days.values():
        root = [0.0] * 5
        for r in legs:
            own, late = [x or 0.0 for x in r[8:12]] + [0.0], r[12] or 0.0
            traced = [x / sum(root) * late for x in root] if sum(root) else [0.0] * 4 + [late]
            root = [x + y for x, y in zip(own, traced)]
            for cause, minutes in zip(dc.CAUSES, root):
                want[names.get(r[5]), cause] += minutes
    found = {(r.carrier_name, r.cause): r.root_minutes for r in dc.root_delay_causes(spark.createDataFrame(rows, SCHEMA), airlines).collect()}
    assert found == pytest.approx({k: v for k, v in want.items() if k[0]})


def test_no_legs(spark, airlines):
    none = spark.createDataFrame([], SCHEMA)
    assert [f(none, airlines).count() for f in (dc.late_aircraft_chain, dc.recovery_buffer_savings, dc.root_delay_causes)] == [0, 0, 0]
