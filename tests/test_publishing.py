"""Versioned tables: switched over together, readable after a failure, replaced month by month."""

import os

import pytest
from pyspark.sql import functions as F

from flightops.operators import star
from flightops.plans import dashboard_jobs, publishing_jobs
from flightops.plans.star_inputs import star_from_feeds
from flightops.sources import feeds, versions


def test_frames_keep_what_they_read_and_failures_change_nothing(spark, scratch):
    path = os.path.join(scratch, "artifact")
    feeds.write_artifact(spark.range(3), path)
    before = feeds.read_artifact(spark, path, "id long")
    feeds.write_artifact(spark.range(5), path)
    with pytest.raises(Exception):
        feeds.write_artifact(spark.range(9).select(F.raise_error(F.lit("broken")).alias("id")), path)
    assert before.count() == 3 and feeds.read_artifact(spark, path, "id long").count() == 5


@pytest.fixture(scope="module")
def loaded(spark, small_dir, scratch):
    base = os.path.join(scratch, "star")
    publishing_jobs.write_star(spark, base, star_from_feeds(spark, small_dir, with_id=True))
    return base


def test_single_months_are_replaced(spark, small_dir, loaded, capsys):
    before = publishing_jobs.loaded_star(spark, loaded).flights
    raw = feeds.read_feed(spark, small_dir, "ontime_reporting")
    corrected = raw.withColumn("DISTANCE", F.lit(1.0))
    counts = publishing_jobs.refresh_flight_months(spark, small_dir, corrected, [2, 3], loaded).collect()
    assert all(r.rows_before == r.rows_after and r.replaced == (r.month in (2, 3)) for r in counts) and len(counts) == 12
    after = publishing_jobs.loaded_star(spark, loaded).flights
    others = ~F.col("month").isin(2, 3)
    assert after.where(others).exceptAll(before.where(others)).count() == 0
    assert after.where(~others).select("distance").distinct().collect() == [(1.0,)]
    assert after.select("flight_id").distinct().count() == after.count() == before.count()
    broken = raw.withColumn("MONTH", F.when(F.col("DISTANCE") > 0, F.raise_error(F.lit("broken"))).otherwise(F.col("MONTH")).cast("int"))
    with pytest.raises(Exception, match="broken"):
        publishing_jobs.refresh_flight_months(spark, small_dir, broken, [2], loaded)
    assert publishing_jobs.loaded_star(spark, loaded).flights.exceptAll(after).count() == 0
    capsys.readouterr()
    after.where("month = 2").explain()
    assert "PartitionFilters: [isnotnull(month" in capsys.readouterr().out


def test_dashboard_is_published_whole_or_not_at_all(spark, small_dir, monkeypatch):
    counts = {r.dataset: r.row_count for r in publishing_jobs.publish_dashboard(spark, small_dir).collect()}
    base = publishing_jobs.dashboard_base(spark, small_dir)
    assert len(counts) == 21
    for name in ("monthly_performance", "cancellations_by_code", "airport_bottlenecks"):
        written = versions.read_current(spark, base, name)
        want = getattr(dashboard_jobs, name)(spark, small_dir)
        assert written.count() == counts[name] == want.count()
        rounded = lambda df: df.select(*[F.round(c, 9).alias(c) if t == "double" else c for c, t in df.dtypes])
        assert rounded(written).exceptAll(rounded(want)).count() == 0
    state = versions.current(spark, base)
    monkeypatch.setitem(publishing_jobs.PAGES[5], "cancellation_kpis", lambda s, planes: s.flights.select(F.raise_error(F.lit("broken")).alias("x")))
    with pytest.raises(Exception, match="broken"):
        publishing_jobs.publish_dashboard(spark, small_dir)
    assert versions.current(spark, base) == state


def test_csv_text_survives_and_misfits_are_set_aside(spark, tmp_path):
    """Made-up files, one with its columns in another order."""
    (tmp_path / "csv").mkdir()
    (tmp_path / "csv" / "a.csv").write_text('AIRLINE_ID,OP_UNIQUE_CARRIER,CARRIER_NAME\n1,AA," Air ""One"", Inc.\nSecond line "\n,NA,é\\n\ntwelve,BB,Bad id\n3,"",\n')
    (tmp_path / "csv" / "b.csv").write_text("CARRIER_NAME,AIRLINE_ID,OP_UNIQUE_CARRIER\n NULL ,4,null\nToo few\n")
    feeds.land_csv_feed(spark, str(tmp_path / "csv"), "carrier_decode", str(tmp_path / "landing"))
    rows = feeds.read_landed_feed(spark, str(tmp_path / "landing"), "carrier_decode").collect()
    assert {tuple(r) for r in rows} == {(1, "AA", ' Air "One", Inc.\nSecond line '), (None, "NA", "é\\n"), (3, None, None), (4, "null", " NULL ")}
    aside = feeds.lines_set_aside(spark, str(tmp_path / "landing"), "carrier_decode").collect()
    assert sorted(r.set_aside.strip() for r in aside) == ["Too few", "twelve,BB,Bad id"]


def test_flights_columns_of_the_loaded_star(spark, loaded):
    found = publishing_jobs.loaded_star(spark, loaded).flights.dtypes
    assert found == star.FLIGHT_COLUMNS
