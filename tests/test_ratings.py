import datetime as dt

import pytest

from tenurelens.plans import ratings as jobs
from tests.oracle import assert_same

CASES = [
    (jobs.normalize_keys_job, jobs.NORMALIZE_KEYS_SQL),
    (jobs.filter_department_job, jobs.FILTER_DEPARTMENT_SQL),
    (jobs.yearly_ratings_mean_job, jobs.YEARLY_RATINGS_MEAN_SQL),
    (jobs.yearly_ratings_first_job, jobs.YEARLY_RATINGS_FIRST_SQL),
    (jobs.department_stats_job, jobs.DEPARTMENT_STATS_SQL),
    (jobs.cumulative_rating_job, jobs.CUMULATIVE_RATING_SQL),
    (jobs.split_by_year_job, jobs.SPLIT_BY_YEAR_SQL),
    (jobs.eligible_series_job, jobs.ELIGIBLE_SERIES_SQL),
    (jobs.fit_trend_job, jobs.FIT_TREND_SQL),
    (jobs.predict_holdout_job, jobs.PREDICT_HOLDOUT_SQL),
    (jobs.holdout_error_job, jobs.HOLDOUT_ERROR_SQL),
    (jobs.department_forecast_job, jobs.DEPARTMENT_FORECAST_SQL),
    (jobs.forecast_all_departments_job, jobs.FORECAST_ALL_DEPARTMENTS_SQL),
    (jobs.campus_comparison_report_job, jobs.CAMPUS_COMPARISON_REPORT_SQL),
    (jobs.pack_series_job, jobs.PACK_SERIES_SQL),
    (jobs.series_snapshot_build_job, jobs.SERIES_SNAPSHOT_BUILD_SQL),
    (jobs.forecast_backtest_job, jobs.FORECAST_BACKTEST_SQL),
    (jobs.unpack_series_job, jobs.UNPACK_SERIES_SQL),
    (jobs.store_ratings_once_job, jobs.STORE_RATINGS_ONCE_SQL),
    (jobs.append_valid_reviews_job, jobs.APPEND_VALID_REVIEWS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("job,sql", CASES[:14], ids=[c[0].__name__ for c in CASES[:14]])
def test_matches_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_same(job(spark, odd_dir), odd_dir, sql)


def test_forecast_refuses_past_target(spark, sf0001):
    from tenurelens.sources.tables import read_table

    rows = read_table(spark, sf0001, "review_rows")
    with pytest.raises(ValueError):
        jobs.department_forecast(rows, "physics", 2012, 2016, today=dt.date(2016, 6, 1))


def test_unknown_department_gives_no_rows(spark, sf0001):
    from tenurelens.sources.tables import read_table

    rows = read_table(spark, sf0001, "review_rows")
    out = jobs.department_forecast(rows, "no such department", 2012, 2017, today=dt.date(2016, 6, 1))
    assert out.count() == 0
