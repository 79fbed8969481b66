"""Model-table profiling and rate operators compared with their reference SQL in DuckDB."""

import os

import pytest

from compare import assert_same_rows
from flightops.operators import model_table as mt
from flightops.plans import model_jobs as J

CASES = [
    (J.class_distribution, mt.CLASS_DISTRIBUTION_SQL, True),
    (J.rate_by_carrier, mt.RATE_BY_CARRIER_SQL, True),
    (J.rate_by_block, mt.RATE_BY_BLOCK_SQL, True),
    (J.historical_rates, mt.HISTORICAL_RATES_SQL, False),
    (J.balanced_weights, mt.BALANCED_WEIGHTS_SQL, True),
    (J.category_vocabulary, mt.CATEGORY_VOCABULARY_SQL, False),
    (J.correlation_matrix, mt.CORRELATION_MATRIX_SQL, False),
    (J.encode_model_features, mt.ENCODE_MODEL_FEATURES_SQL, False),
    (J.profile_columns, mt.PROFILE_COLUMNS_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_model_table_matches_sql(spark, mid_dir, job, sql, ordered):
    assert_same_rows(job(spark, mid_dir), mid_dir, sql, ordered=ordered)


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_model_table_on_odd_rows(spark, job, sql, ordered):
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd-rows copy of the feeds beside the scale folders")
    assert_same_rows(job(spark, odd), odd, sql, ordered=ordered)
