"""The model trained on flights, its inputs, and the offers made from its scores."""

import datetime

from compare import assert_same_rows

from flightops.operators import dashboards
from flightops.plans import dashboard_jobs


def test_buffers_leave_more_than_the_goal_on_time(spark, mid_dir):
    assert_same_rows(dashboard_jobs.departure_buffer_plan(spark, mid_dir), mid_dir, dashboards.DEPARTURE_BUFFER_PLAN_SQL)
    rows = [(1, "x", 0, d) for d in (0.0, 0.0, 0.0, 20.0, 50.0)] + [(2, "x", None, d) for d in (14.0, 14.0)] + [(2, "x", 1, 99.0)]
    flights = spark.createDataFrame(rows, "origin_airport_id int, dep_time_blk string, cancelled int, dep_delay_new double")
    names = spark.createDataFrame([(1, "One")], "origin_airport_id int, display_airport_name string")
    found = {r.origin_airport_id: (r.flights, r.on_time_share, r.buffer_minutes) for r in dashboards.departure_buffer_plan(flights, names).collect()}
    assert found == {1: (5, 0.6, 36), 2: (2, 1.0, 0)}
