"""Feed checks and row counts compared with their reference SQL, and what the loading jobs write."""

import os

import pytest
from compare import assert_same_rows
from pyspark.sql import functions as F

from flightops.functions.scalars import flight_date
from flightops.operators import star
from flightops.plans import dashboard_jobs, ingest_jobs, publishing_jobs, report_jobs
from flightops.plans.star_inputs import star_from_feeds
from flightops.sources import versions
from flightops.sources.feeds import read_feed, read_jdbc


def test_feed_checks_match_sql(spark, mid_dir):
    assert_same_rows(ingest_jobs.validate_raw_feeds(spark, mid_dir), mid_dir, ingest_jobs.VALIDATE_RAW_FEEDS_SQL,
                     ordered=True)


def test_feed_checks_on_odd_rows(spark):
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd-rows copy of the feeds beside the scale folders")
    assert_same_rows(ingest_jobs.validate_raw_feeds(spark, odd), odd, ingest_jobs.VALIDATE_RAW_FEEDS_SQL,
                     ordered=True)


@pytest.mark.parametrize("job,sql", [
    (ingest_jobs.load_star_schema, ingest_jobs.LOAD_STAR_SCHEMA_SQL),
    (ingest_jobs.write_fact_layout, ingest_jobs.WRITE_FACT_LAYOUT_SQL),
    (ingest_jobs.export_report_pack, ingest_jobs.EXPORT_REPORT_PACK_SQL),
], ids=["load_star_schema", "write_fact_layout", "export_report_pack"])
def test_published_row_counts(spark, mid_dir, job, sql):
    assert_same_rows(job(spark, mid_dir), mid_dir, sql)


def test_fact_layout_round_trip(spark, mid_dir, capsys):
    counts = ingest_jobs.write_fact_layout(spark, mid_dir)
    back = publishing_jobs.loaded_flights(spark, publishing_jobs.star_base(spark, mid_dir))
    facts = star_from_feeds(spark, mid_dir, with_id=True).flights
    cols = [c for c in facts.columns if c != "flight_id"]
    assert back.count() == facts.count() == counts.agg({"row_count": "sum"}).first()[0]
    assert back.select(*cols).exceptAll(facts.select(*cols)).count() == 0
    assert back.select("flight_id").distinct().count() == back.count()
    # A month filter reads only that month's folder.
    capsys.readouterr()
    back.where("month = 3").explain()
    assert "PartitionFilters: [isnotnull(month" in capsys.readouterr().out


def test_report_pack_holds_the_reports(spark, mid_dir):
    ingest_jobs.export_report_pack(spark, mid_dir)
    base = ingest_jobs.report_pack_base(spark, mid_dir)
    for name in ("kpi_summary", "airline_leaderboard", "airline_otp_total", "airport_delay_table", "monthly_trend", "flight_detail"):
        written, want = versions.read_current(spark, base, name), getattr(report_jobs, name)(spark, mid_dir)
        comparable = lambda df: df.select(*[F.round(c, 6).alias(c) if t == "double" else c for c, t in df.dtypes if c != "flight_id"])
        assert written.columns == want.columns and written.count() == want.count()
        assert comparable(written).exceptAll(comparable(want)).count() == 0


def test_report_sql_reads_loaded_tables(spark, small_dir, capsys):
    route = ingest_jobs.run_report_sql(spark, small_dir, template="delayed_routes", args={"min_volume": 1, "k": 5})
    assert route.count() == 5
    text = "SELECT count(*) AS n FROM flights WHERE month = :month"
    found = ingest_jobs.run_report_sql(spark, small_dir, text, args={"month": 3})
    assert found.first().n == star_from_feeds(spark, small_dir).flights.where("month = 3").count() > 0
    capsys.readouterr()
    found.explain()
    assert "PartitionFilters: [isnotnull(month" in capsys.readouterr().out
    with pytest.raises(ValueError):
        ingest_jobs.run_report_sql(spark, small_dir, " ")


def test_halves_are_rounded_up_in_report_sql(spark):
    """Made-up flights: 201 minutes over 200 flights are 1.005, and one cancellation in 32 is 3.125 percent."""
    flights = spark.range(200).selectExpr("'AA' AS op_unique_carrier", "0 AS dep_del15", "0 AS cancelled", "IF(id = 0, 2D, 1D) AS dep_delay_new")
    airlines = spark.sql("SELECT 'AA' AS op_unique_carrier, 'One' AS carrier_name")
    row = ingest_jobs.run_sql(spark, {"flights": flights, "airlines": airlines}, template="airline_otp_ranking").first()
    assert (row.total_flights, row.otp_pct, row.avg_dep_delay) == (200, 100.0, 1.01)


def test_empty_flights_can_be_loaded(spark, small_dir, tmp_path):
    tables = star_from_feeds(spark, small_dir, with_id=True)
    publishing_jobs.write_flights(spark, str(tmp_path), tables.flights.where("false"))
    assert publishing_jobs.loaded_flights(spark, str(tmp_path)).count() == 0


def test_star_is_copied_to_a_database(spark, small_dir):
    url = "jdbc:derby:memory:copied;create=true"
    counts = {r.table_name: r.row_count for r in ingest_jobs.export_star_to_database(spark, small_dir, url).collect()}
    loaded = ingest_jobs.star_tables(publishing_jobs.star_loaded_once(spark, small_dir))
    assert counts == {name: table.count() for name, table in loaded.items()}
    back = read_jdbc(spark, url, "star_flights").select("flight_id", "origin", "dep_delay_new", "flight_date")
    assert back.exceptAll(loaded["flights"].select(*back.columns)).count() == 0


def test_drill_through_reads_the_chosen_months_only(spark, small_dir, capsys):
    s = star_from_feeds(spark, small_dir)
    city = s.flights.join(s.airports.drop("origin_city_name"), "origin_airport_id").join(
        s.airports.select("origin_airport_id", F.col("origin_city_name").alias("city")), "origin_airport_id").where("month = 2").first().city
    ids = [r[0] for r in s.airports.where(F.col("origin_city_name") == city).select("origin_airport_id").collect()]
    found = dashboard_jobs.airport_drill_through(spark, small_dir, city, [2, 5])
    want = s.flights.where(F.col("month").isin(2, 5) & F.col("origin_airport_id").isin(ids))
    assert found.count() == want.count() > 0
    assert found.drop("flight_id").exceptAll(want).count() == 0
    capsys.readouterr()
    found.explain()
    assert "PartitionFilters: [month" in capsys.readouterr().out
    assert dashboard_jobs.airport_drill_through(spark, small_dir, "Nowhere").count() == 0


def test_impossible_dates_are_null(spark):
    rows = spark.createDataFrame([(2, 28), (2, 29), (13, 1), (None, 1), (12, 0)], "m int, d int")
    assert [str(r[0]) for r in rows.select(flight_date(2019, "m", "d")).collect()] == ["2019-02-28", "None", "None", "None", "None"]


def test_absent_columns_take_their_defaults(spark, small_dir):
    s, raw = star_from_feeds(spark, small_dir), read_feed(spark, small_dir, "ontime_reporting")
    found = star.ingest_flights(raw.drop("CARRIER_DELAY", "CANCELLED", "DEP_TIME", "UNNAMED_32"), s.airlines, s.airports, None)
    assert found.dtypes == star.FLIGHT_COLUMNS
    assert [tuple(r) for r in found.select("carrier_delay", "cancelled", "dep_time").distinct().collect()] == [(0.0, 0, None)]
    assert found.where("weather_delay IS NULL").count() == s.flights.where("weather_delay IS NULL").count() > 0
    with pytest.raises(Exception, match="MONTH"):
        star.ingest_flights(raw.drop("MONTH"), s.airlines, s.airports, None)
