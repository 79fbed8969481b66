"""Peers, lasting bottlenecks, merged routes and cross-filtered measures: reference SQL, worked examples and laws."""

import datetime

import pytest
from compare import assert_same_rows
from pyspark.sql import functions as F

from flightops.operators import comparisons as C
from flightops.operators import dashboards as D
from flightops.plans import dashboard_jobs as J
from flightops.plans import publishing_jobs

FLIGHTS = ("op_unique_carrier string, origin_airport_id int, dest_airport_id int, flight_date date, month int, tail_num string, "
           "dep_del15 int, cancelled int")


@pytest.mark.parametrize("job,sql", [
    (J.airline_vs_peers, C.AIRLINE_VS_PEERS_SQL), (J.missed_goal_spells, C.MISSED_GOAL_SPELLS_SQL),
    (J.route_consolidation, C.ROUTE_CONSOLIDATION_SQL), (publishing_jobs.cross_filter_cube, D.CROSS_FILTER_CUBE_SQL),
], ids=["airline_vs_peers", "missed_goal_spells", "route_consolidation", "cross_filter_cube"])
def test_matches_sql(spark, mid_dir, job, sql):
    assert_same_rows(job(spark, mid_dir), mid_dir, sql)


def flight(carrier="A", origin=1, day=1, tail="N1", late=0, cancelled=0):
    date = day and datetime.date(2019, 3, 1) + datetime.timedelta(day - 1)
    return carrier, origin, 2, date, 3, tail, late, cancelled


@pytest.fixture(scope="module")
def airlines(spark):
    return spark.createDataFrame([("A", "Air"), ("A2", "Air"), ("B", "Blue")], "op_unique_carrier string, carrier_name string")


def test_peers_are_other_airlines_of_airport_and_day(spark, airlines):
    rows = [flight("A", late=1), flight("A2", late=None), flight("B", late=1), *[flight("B")] * 3]
    rows += [flight("A", day=2, late=1), flight("A", day=None), flight("B", day=None), flight("B", day=2, cancelled=1)]  # without peers
    found = {tuple(r) for r in C.airline_vs_peers(spark.createDataFrame(rows, FLIGHTS), airlines).collect()}
    assert found == {("Air", 2, 0.5, 0.25), ("Blue", 4, 0.25, 0.5)}


def test_spells_end_at_good_days_and_at_days_without_flights(spark):
    good, exact = [flight(day=3)], [flight(day=1, late=1), *[flight(day=1)] * 4]
    rows = [*exact, flight(day=2, cancelled=1), *good, flight(day=4, late=1), flight(day=6, late=1), flight(origin=5, day=7, late=1), flight(day=None, late=1)]
    airports = spark.createDataFrame([(1, "One"), (5, "Five")], "origin_airport_id int, display_airport_name string")
    found = {(r.origin_airport_id, r.first_date.day, r.last_date.day, r.days, r.flights, r.delayed_flights, r.cancelled_flights)
             for r in C.missed_goal_spells(spark.createDataFrame(rows, FLIGHTS), airports).collect()}
    assert found == {(1, 1, 2, 2, 6, 1, 1), (1, 4, 4, 1, 1, 1, 0), (1, 6, 6, 1, 1, 1, 0), (5, 7, 7, 1, 1, 1, 0)}


def test_seats_of_a_route_fit_into_fewer_flights(spark):
    planes = [("N1", 50), ("N1", 50), ("N2", 180), ("N3", None), ("N4", 0)]
    aircraft = spark.createDataFrame([(t, s, 5.0) for t, s in planes], "TAIL_NUM string, NUMBER_OF_SEATS long, PLANE_AGE double")
    rows = [flight(tail="N1", late=1), flight(tail="N1"), flight(tail="N2", late=None), flight(tail="N2", cancelled=1), flight(tail="?"), flight(tail=None)]
    rows += [flight(origin=7, tail="N3"), flight(origin=8, tail="N4"), flight(origin=8, tail="N4")]
    found = {r.origin_airport_id: tuple(r)[3:] for r in C.route_consolidation(spark.createDataFrame(rows, FLIGHTS), aircraft).collect()}
    assert found == {1: (3, 1 / 3, 280, 180, 2, 1), 7: (1, 0.0, None, None, 1, 0), 8: (2, 0.0, 0, 0, 2, 0)}


def test_selections_add_up_and_replace_earlier_ones(spark, small_dir, scratch):
    base = f"{scratch}/selections"
    first = publishing_jobs.cross_filter_cube(spark, small_dir, base)
    cube = publishing_jobs.cross_filter_cube(spark, small_dir, base)
    assert first.count() == cube.count() == cube.select("carrier_name", "origin_airport_id", "month").distinct().count()
    whole = cube.where("carrier_name IS NULL AND origin_airport_id IS NULL AND month IS NULL").first()
    for key in ("carrier_name", "origin_airport_id", "month"):
        others = " AND ".join(f"{k} IS NULL" for k in ("carrier_name", "origin_airport_id", "month") if k != key)
        assert cube.where(f"{key} IS NOT NULL AND {others}").agg(F.sum("total_flights")).first()[0] == whole.total_flights
