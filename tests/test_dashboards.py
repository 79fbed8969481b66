"""Dashboard datasets compared with their reference SQL in DuckDB."""

import pytest

from compare import assert_same_rows
from flightops.operators import dashboards as D
from flightops.plans import dashboard_jobs as J

CASES = [
    (J.monthly_performance, D.MONTHLY_PERFORMANCE_SQL, True),
    (J.otp_by_airline, D.OTP_BY_AIRLINE_SQL, True),
    (J.cancellation_by_airline, D.CANCELLATION_BY_AIRLINE_SQL, True),
    (J.airport_map, D.AIRPORT_MAP_SQL, False),
    (J.airport_bottlenecks, D.AIRPORT_BOTTLENECKS_SQL, False),
    (J.airline_matrix, D.AIRLINE_MATRIX_SQL, True),
    (J.daily_cancellations, D.DAILY_CANCELLATIONS_SQL, True),
    (J.weekday_block_grid, D.WEEKDAY_BLOCK_GRID_SQL, False),
    (J.inbound_vs_outbound, D.INBOUND_VS_OUTBOUND_SQL, False),
    (J.cancellations_by_code, D.CANCELLATIONS_BY_CODE_SQL, False),
    (J.minutes_by_cause, D.MINUTES_BY_CAUSE_SQL, False),
    (J.calendar_dimension, D.CALENDAR_DIMENSION_SQL, True),
    (J.cancellation_kpis, D.CANCELLATION_KPIS_SQL, False),
    (J.cause_share_by_airline, D.CAUSE_SHARE_BY_AIRLINE_SQL, False),
    (J.weather_delay_curve, D.WEATHER_DELAY_CURVE_SQL, False),
    (J.late_day_buildup, D.LATE_DAY_BUILDUP_SQL, False),
    (J.weather_sensitivity, D.WEATHER_SENSITIVITY_SQL, False),
    (J.best_worst_airline, D.BEST_WORST_AIRLINE_SQL, False),
    (J.airport_kpis, D.AIRPORT_KPIS_SQL, False),
    (J.fleet_age_vs_delay, D.FLEET_AGE_VS_DELAY_SQL, False),
    (J.top_airline_weekday_otp, D.TOP_AIRLINE_WEEKDAY_OTP_SQL, False),
    (J.delay_cause_kpis, D.DELAY_CAUSE_KPIS_SQL, False),
    (J.volume_vs_delay, D.VOLUME_VS_DELAY_SQL, False),
    (J.measures_by_airline_month, D.MEASURES_BY_AIRLINE_MONTH_SQL, False),
    (J.route_delay_trend, D.ROUTE_DELAY_TREND_SQL, True),
    (J.weather_delay_by_band, D.WEATHER_DELAY_BY_BAND_SQL, False),
    (J.distance_group_delay, D.DISTANCE_GROUP_DELAY_SQL, False),
    (J.cancellation_by_weather_band, D.CANCELLATION_BY_WEATHER_BAND_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_dashboard_matches_sql(spark, mid_dir, job, sql, ordered):
    assert_same_rows(job(spark, mid_dir), mid_dir, sql, ordered=ordered)
