"""Rating jobs over the stored reviews: yearly ratings, statistics, series, forecasts.

Each ``*_job(spark, tables_dir)`` reads the ``review_rows`` table of a folder
and returns the result DataFrame; the constants named ``*_SQL`` state the
same results in plain SQL over the same tables.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenurelens.operators import forecasting as fc
from tenurelens.operators import ratings as rt
from tenurelens.session import new_output_dir
from tenurelens.sources import sinks
from tenurelens.sources.tables import read_table

# The stored pages and reviews were collected during 2016: forecasts are
# judged from the end of that year.
COLLECTION_DATE = _dt.date(2016, 12, 31)
DEFAULT_CUTOFF = 2012
DEFAULT_TARGET = 2017


def _reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(
        spark, tables_dir, "review_rows", ["review_id", "campus", "name", "dept", "year", "seq", "rating"]
    )


# --- building blocks -----------------------------------------------------


def department_series(review_rows: DataFrame, dept: str | None = None, cutoff: int = DEFAULT_CUTOFF) -> DataFrame:
    """Normalised reviews to the split yearly series of each (campus, dept).

    The department filter is applied to the raw rows, so Catalyst pushes it
    into the scan; the two aggregates then shuffle only partial rows.
    """
    reviews = rt.normalize_keys(review_rows).drop("known_campus")
    if dept is not None:
        reviews = reviews.filter(F.col("dept") == F.lit(dept.lower()))
    stats = rt.department_stats(rt.yearly_ratings(reviews, how="mean"))
    return fc.split_by_year(fc.cumulative_rating(stats), cutoff)


def department_forecast(
    review_rows: DataFrame,
    dept: str | None,
    cutoff: int = DEFAULT_CUTOFF,
    year: int | None = None,
    today: _dt.date | None = None,
    campus: str | None = None,
) -> DataFrame:
    """Forecast the cumulative rating of ``dept`` (every department for None) at ``year``.

    ``year`` must be later than ``today``'s year (the clock's by default) and is the year
    after it if not given. ``campus`` only has to be a known one: all campuses are compared.
    """
    rt.check_campus(campus)
    year = fc.target_year(year, today)
    return fc.forecast(department_series(review_rows, dept, cutoff), year)


# --- jobs ----------------------------------------------------------------


def normalize_keys_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Campus and department spellings brought to one form, with the known-campus flag."""
    df = read_table(spark, tables_dir, "review_rows", ["review_id", "campus", "dept"])
    return rt.normalize_keys(df).select("review_id", "campus", "dept", "known_campus")


def filter_department_job(spark: SparkSession, tables_dir: str, dept: str = "Mathematics") -> DataFrame:
    """One department's reviews across all campuses."""
    df = read_table(spark, tables_dir, "review_rows", ["review_id", "campus", "name", "dept", "year", "rating"])
    return rt.filter_department(df, dept).select("review_id", "campus", "name", "year", "rating")


def yearly_ratings_mean_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean rating per person, campus, department and year."""
    return rt.person_year_ratings(_reviews(spark, tables_dir), how="mean").select(
        "year", "campus", "name", "dept", "avg_rating"
    )


def yearly_ratings_first_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First-fetched rating per person, campus, department and year."""
    return rt.person_year_ratings(_reviews(spark, tables_dir), how="first").select(
        "year", "campus", "name", "dept", "first_rating"
    )


def department_stats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean and population spread of person ratings per campus, department and year."""
    yearly = rt.person_year_ratings(_reviews(spark, tables_dir), how="mean")
    return rt.department_stats(yearly).select("campus", "dept", "year", "mean_rating", "std_rating", "n_people")


def pack_series_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Year-ordered parallel arrays per campus and department."""
    stats = rt.department_stats(rt.person_year_ratings(_reviews(spark, tables_dir)))
    return rt.pack_series(stats).withColumn("n_years", F.size("years").cast("int"))


def cumulative_rating_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running total of the yearly department means within each series."""
    stats = rt.department_stats(rt.person_year_ratings(_reviews(spark, tables_dir)))
    return fc.cumulative_rating(stats).select("campus", "dept", "year", "mean_rating", "cumulative_rating")


def split_by_year_job(spark: SparkSession, tables_dir: str, cutoff: int = DEFAULT_CUTOFF) -> DataFrame:
    """Training and holdout years around the cutoff."""
    return department_series(_reviews(spark, tables_dir), None, cutoff).select(
        "campus", "dept", "year", "cumulative_rating", "is_train"
    )


def eligible_series_job(spark: SparkSession, tables_dir: str, cutoff: int = DEFAULT_CUTOFF) -> DataFrame:
    """Series with at least two training and two holdout years."""
    return fc.eligible_series(department_series(_reviews(spark, tables_dir), None, cutoff))


def fit_trend_job(spark: SparkSession, tables_dir: str, cutoff: int = DEFAULT_CUTOFF) -> DataFrame:
    """Least-squares trend of each eligible series on its training years."""
    return fc.fit_trend(department_series(_reviews(spark, tables_dir), None, cutoff))


def predict_holdout_job(spark: SparkSession, tables_dir: str, cutoff: int = DEFAULT_CUTOFF) -> DataFrame:
    """Holdout years scored with the training trend, with the error band."""
    return fc.predict_holdout(department_series(_reviews(spark, tables_dir), None, cutoff))


def holdout_error_job(spark: SparkSession, tables_dir: str, cutoff: int = DEFAULT_CUTOFF) -> DataFrame:
    """Mean squared holdout error of each eligible series."""
    return fc.holdout_error(department_series(_reviews(spark, tables_dir), None, cutoff)).select(
        "campus", "dept", "n_test", "mse"
    )


def department_forecast_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Physics forecast at every campus for 2017, trained up to 2012."""
    return department_forecast(
        _reviews(spark, tables_dir), "physics", DEFAULT_CUTOFF, DEFAULT_TARGET, today=COLLECTION_DATE
    )


def department_forecast_dated_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Physics forecast at every campus for the year after mid-2017, whatever the clock says."""
    return department_forecast(
        _reviews(spark, tables_dir), "physics", DEFAULT_CUTOFF, today=_dt.date(2017, 6, 30), campus="San Aldo"
    )


def forecast_all_departments_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every department's forecast at every campus in one pass."""
    return department_forecast(
        _reviews(spark, tables_dir), None, DEFAULT_CUTOFF, DEFAULT_TARGET, today=COLLECTION_DATE
    )


def forecast_backtest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Error of the forecasts by how many years ahead they look, over all series and cutoff years."""
    stats = rt.department_stats(rt.person_year_ratings(_reviews(spark, tables_dir)))
    return fc.backtest(fc.cumulative_rating(stats))


def campus_comparison_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The physics campus comparison: band, rank and department-wide extents."""
    forecasts = department_forecast(
        _reviews(spark, tables_dir), "physics", DEFAULT_CUTOFF, DEFAULT_TARGET, today=COLLECTION_DATE
    )
    return fc.compare_campuses(forecasts)


def _snapshot_build(review_rows: DataFrame):
    def build() -> DataFrame:
        stats = rt.department_stats(rt.person_year_ratings(review_rows))
        return rt.pack_series(stats)

    return build


def series_snapshot_build_job(
    spark: SparkSession, tables_dir: str, refresh: bool = False, target: str | None = None
) -> DataFrame:
    """The packed series snapshot (partitioned by department) stored at ``target``, a new folder by default.

    A stored snapshot is read as it is unless a refresh is asked for.
    """
    target = target or new_output_dir(spark, "series-snapshot")
    return sinks.series_snapshot(spark, target, _snapshot_build(_reviews(spark, tables_dir)), refresh=refresh)


def unpack_series_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored snapshot unpacked to one row per campus, department and year."""
    return rt.unpack_series(series_snapshot_build_job(spark, tables_dir))


def store_ratings_once_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Create the yearly ratings table if absent and return its contents."""
    target = new_output_dir(spark, "yearly-ratings")
    yearly = yearly_ratings_mean_job(spark, tables_dir)
    sinks.create_table_once(yearly, target)
    return spark.read.parquet(target).select("year", "campus", "name", "dept", "avg_rating")


def review_checks() -> list:
    """Storage limits of the yearly ratings table, checked in this order."""
    return [
        ("year", F.col("year").isNull()),
        ("rating", F.col("rating").isNull() | (F.col("rating") < 1) | (F.col("rating") > 5)),
        ("campus", F.char_length("campus") > 15),
        ("name", F.char_length("name") > 90),
        ("dept", F.char_length("dept") > 50),
    ]


def append_valid_reviews_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append stored reviews to a target, returning refused rows with a reason."""
    target = new_output_dir(spark, "reviews")
    rejects = sinks.append_valid_rows(read_table(spark, tables_dir, "review_rows"), target, review_checks())
    return rejects.select("review_id", "reason")


# --- reference SQL -------------------------------------------------------

_PERSON_YEAR_MEAN_SQL = """
SELECT year, replace(lower(campus), ' ', '_') AS campus, name, lower(dept) AS dept,
       avg(rating) AS avg_rating
FROM review_rows
WHERE year IS NOT NULL AND rating IS NOT NULL
GROUP BY 1, 2, 3, 4
"""

YEARLY_RATINGS_MEAN_SQL = _PERSON_YEAR_MEAN_SQL

YEARLY_RATINGS_FIRST_SQL = """
SELECT year, campus, name, dept, rating AS first_rating FROM (
  SELECT year, replace(lower(campus), ' ', '_') AS campus, name, lower(dept) AS dept, rating,
         row_number() OVER (PARTITION BY year, replace(lower(campus), ' ', '_'), name, lower(dept)
                            ORDER BY seq, review_id) AS rn
  FROM review_rows
  WHERE year IS NOT NULL AND rating IS NOT NULL)
WHERE rn = 1
"""

DEPARTMENT_STATS_SQL = f"""
SELECT campus, dept, year, avg(avg_rating) AS mean_rating,
       stddev_pop(avg_rating) AS std_rating, count(*) AS n_people
FROM ({_PERSON_YEAR_MEAN_SQL}) GROUP BY 1, 2, 3
"""

CUMULATIVE_RATING_SQL = f"""
SELECT campus, dept, year, mean_rating,
       sum(mean_rating) OVER (PARTITION BY campus, dept ORDER BY year
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_rating
FROM ({DEPARTMENT_STATS_SQL})
"""

SPLIT_BY_YEAR_SQL = f"""
SELECT campus, dept, year, cumulative_rating, year <= {DEFAULT_CUTOFF} AS is_train
FROM ({CUMULATIVE_RATING_SQL})
"""

_FIT_SQL = f"""
SELECT campus, dept,
       count(*) FILTER (WHERE is_train) AS n_train,
       count(*) FILTER (WHERE NOT is_train) AS n_test,
       regr_slope(cumulative_rating, year) FILTER (WHERE is_train) AS slope,
       regr_intercept(cumulative_rating, year) FILTER (WHERE is_train) AS intercept
FROM ({SPLIT_BY_YEAR_SQL}) GROUP BY 1, 2
HAVING count(*) FILTER (WHERE is_train) >= 2 AND count(*) FILTER (WHERE NOT is_train) >= 2
"""

ELIGIBLE_SERIES_SQL = f"SELECT campus, dept, n_train, n_test FROM ({_FIT_SQL})"

FIT_TREND_SQL = f"SELECT campus, dept, slope, intercept FROM ({_FIT_SQL})"

PREDICT_HOLDOUT_SQL = f"""
WITH scored AS (
  SELECT s.campus, s.dept, s.year, s.cumulative_rating AS actual,
         f.intercept + f.slope * s.year AS predicted
  FROM ({SPLIT_BY_YEAR_SQL}) s JOIN ({_FIT_SQL}) f USING (campus, dept)
  WHERE NOT s.is_train),
banded AS (
  SELECT *, actual - predicted AS residual,
         avg((actual - predicted) * (actual - predicted)) OVER (PARTITION BY campus, dept) AS mse
  FROM scored)
SELECT campus, dept, year, actual, predicted, residual, predicted - mse AS lower, predicted + mse AS upper
FROM banded
"""

HOLDOUT_ERROR_SQL = f"""
SELECT s.campus, s.dept, count(*) AS n_test,
       avg((s.cumulative_rating - f.intercept - f.slope * s.year)
           * (s.cumulative_rating - f.intercept - f.slope * s.year)) AS mse
FROM ({SPLIT_BY_YEAR_SQL}) s JOIN ({_FIT_SQL}) f USING (campus, dept)
WHERE NOT s.is_train
GROUP BY 1, 2
"""

FORECAST_ALL_DEPARTMENTS_SQL = f"""
SELECT campus, dept, CAST({DEFAULT_TARGET} AS INTEGER) AS year,
       intercept + slope * {DEFAULT_TARGET} AS forecast, mse
FROM ({HOLDOUT_ERROR_SQL}) JOIN ({_FIT_SQL}) USING (campus, dept)
"""

DEPARTMENT_FORECAST_SQL = f"SELECT * FROM ({FORECAST_ALL_DEPARTMENTS_SQL}) WHERE dept = 'physics'"

DEPARTMENT_FORECAST_DATED_SQL = f"""
SELECT campus, dept, CAST(2018 AS INTEGER) AS year, intercept + slope * 2018 AS forecast, mse
FROM ({HOLDOUT_ERROR_SQL}) JOIN ({_FIT_SQL}) USING (campus, dept) WHERE dept = 'physics'
"""

FORECAST_BACKTEST_SQL = f"""
WITH s AS (SELECT campus, dept, year, cumulative_rating AS y FROM ({CUMULATIVE_RATING_SQL})),
fits AS (
  SELECT c.campus, c.dept, c.year AS cutoff, regr_slope(t.y, t.year) AS slope, regr_intercept(t.y, t.year) AS intercept
  FROM s c JOIN s t ON t.campus = c.campus AND t.dept = c.dept AND t.year <= c.year
  GROUP BY ALL HAVING count(*) >= 2),
missed AS (
  SELECT s.year - f.cutoff AS horizon, s.y - f.intercept - f.slope * s.year AS e
  FROM fits f JOIN s ON s.campus = f.campus AND s.dept = f.dept AND s.year > f.cutoff)
SELECT horizon, count(*) AS n_forecasts, avg(e * e) AS mse, avg(abs(e)) AS mae FROM missed GROUP BY horizon
"""

CAMPUS_COMPARISON_REPORT_SQL = f"""
SELECT campus, dept, forecast, mse, forecast + mse AS upper,
       CAST(rank() OVER (PARTITION BY dept ORDER BY forecast DESC) AS INTEGER) AS rank,
       min(forecast) OVER (PARTITION BY dept) AS min_forecast,
       max(forecast) OVER (PARTITION BY dept) AS max_forecast,
       max(mse) OVER (PARTITION BY dept) AS max_mse
FROM ({DEPARTMENT_FORECAST_SQL})
"""

NORMALIZE_KEYS_SQL = """
SELECT review_id, replace(lower(campus), ' ', '_') AS campus, lower(dept) AS dept,
       coalesce(replace(lower(campus), ' ', '_') IN ('north_ridge', 'bayshore', 'san_aldo',
         'lake_vista', 'mesa_alta', 'pine_hollow', 'riverbend', 'east_field', 'coral_point',
         'west_march'), false) AS known_campus
FROM review_rows
"""

FILTER_DEPARTMENT_SQL = """
SELECT review_id, campus, name, year, rating FROM review_rows WHERE lower(dept) = 'mathematics'
"""

PACK_SERIES_SQL = f"""
SELECT campus, dept,
       list(year ORDER BY year) AS years,
       list(mean_rating ORDER BY year) AS ratings,
       list(std_rating ORDER BY year) AS stds,
       CAST(count(*) AS INTEGER) AS n_years
FROM ({DEPARTMENT_STATS_SQL}) GROUP BY 1, 2
"""

SERIES_SNAPSHOT_BUILD_SQL = f"SELECT campus, dept, years, ratings, stds FROM ({PACK_SERIES_SQL})"

UNPACK_SERIES_SQL = f"SELECT campus, dept, year, mean_rating, std_rating FROM ({DEPARTMENT_STATS_SQL})"

STORE_RATINGS_ONCE_SQL = YEARLY_RATINGS_MEAN_SQL

APPEND_VALID_REVIEWS_SQL = """
SELECT review_id, CASE
    WHEN year IS NULL THEN 'year'
    WHEN rating IS NULL OR rating < 1 OR rating > 5 THEN 'rating'
    WHEN length(campus) > 15 THEN 'campus'
    WHEN length(name) > 90 THEN 'name'
    WHEN length(dept) > 50 THEN 'dept' END AS reason
FROM review_rows
WHERE year IS NULL OR rating IS NULL OR rating < 1 OR rating > 5
   OR length(campus) > 15 OR length(name) > 90 OR length(dept) > 50
"""
