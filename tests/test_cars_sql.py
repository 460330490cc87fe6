"""Car jobs against independent DuckDB statements of their results."""

import pytest

from tabulo.plans import cars, streams
from tests.compare import assert_same

CASES = [
    (cars.car_runs_row_count, cars.ROW_COUNT_SQL),
    (cars.car_runs_dedupe, cars.DEDUPE_SQL),
    (cars.car_runs_sample_exact, cars.SAMPLE_EXACT_SQL),
    (cars.car_runs_holdout_complement, cars.HOLDOUT_COMPLEMENT_SQL),
    (cars.car_runs_select_filter, cars.SELECT_FILTER_SQL),
    (cars.car_runs_late_arrivals, cars.LATE_ARRIVALS_SQL),
    (cars.car_runs_describe, cars.DESCRIBE_SQL),
    (cars.car_model_describe, cars.MODEL_DESCRIBE_SQL),
    (cars.car_mpg_trend_by_model, cars.TREND_BY_MODEL_SQL),
    (cars.car_corr_matrix, cars.CORR_MATRIX_SQL),
    (cars.car_scratch_heatmap, cars.SCRATCH_HEATMAP_SQL),
    (cars.car_runs_ingest_validate, cars.INGEST_VALIDATE_SQL),
    (cars.car_runs_merge_new, cars.DISTINCT_RUNS_SQL),
    (cars.car_runs_jdbc_write, cars.JDBC_WRITE_SQL),
    (cars.car_runs_scan, cars.SCAN_SQL),
    (cars.car_lab_mileage_profile, cars.LAB_PROFILE_SQL),
    (streams.car_runs_stream_dedupe, cars.DISTINCT_RUNS_SQL),
    (streams.model_mileage_stream, cars.MODEL_MILEAGE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, duck, sf001, job, sql):
    assert_same(job(spark, sf001), duck, sql)
