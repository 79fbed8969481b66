import pytest

from compare import assert_same_rows
from flightops.operators import reports as R
from flightops.plans import report_jobs as J

CASES = [
    (J.airline_delay_summary, R.AIRLINE_DELAY_SUMMARY_SQL, True),
    (J.top_delay_airports, R.TOP_DELAY_AIRPORTS_SQL, True),
    (J.precipitation_impact, R.PRECIPITATION_IMPACT_SQL, True),
    (J.time_block_profile, R.TIME_BLOCK_PROFILE_SQL, True),
    (J.busy_delay_airports, R.BUSY_DELAY_AIRPORTS_SQL, True),
    (J.airline_otp_ranking, R.AIRLINE_OTP_RANKING_SQL, True),
    (J.cancellation_reasons, R.CANCELLATION_REASONS_SQL, True),
    (J.delayed_routes, R.DELAYED_ROUTES_SQL, True),
    (J.airline_otp_table, R.AIRLINE_OTP_TABLE_SQL, True),
    (J.airline_otp_total, R.AIRLINE_OTP_TOTAL_SQL, False),
    (J.airport_delay_table, R.AIRPORT_DELAY_TABLE_SQL, True),
    (J.monthly_trend, R.MONTHLY_TREND_SQL, True),
    (J.typical_concurrency, R.TYPICAL_CONCURRENCY_SQL, False),
    (J.kpi_summary, R.KPI_SUMMARY_SQL, False),
    (J.weather_coverage, R.WEATHER_COVERAGE_SQL, False),
    (J.airline_leaderboard, R.AIRLINE_LEADERBOARD_SQL, True),
    (J.flight_status_breakdown, R.FLIGHT_STATUS_BREAKDOWN_SQL, True),
    (J.build_airlines, R.BUILD_AIRLINES_SQL, False),
    (J.build_airports, R.BUILD_AIRPORTS_SQL, False),
    (J.map_station_weather, R.MAP_STATION_WEATHER_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, mid_dir, job, sql, ordered):
    assert_same_rows(job(spark, mid_dir), mid_dir, sql, ordered=ordered)
