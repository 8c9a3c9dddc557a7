"""Reviews to yearly ratings, department statistics and packed series.

Every aggregation here is a hash aggregate with a map-side partial step, so
a hot teacher id or department costs one partial row per task, not one task
holding all of its reviews.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenurelens.functions.text import campus_key

# The campuses of the payroll data, as campus keys (lower case, underscores).
KNOWN_CAMPUSES = (
    "north_ridge",
    "bayshore",
    "san_aldo",
    "lake_vista",
    "mesa_alta",
    "pine_hollow",
    "riverbend",
    "east_field",
    "coral_point",
    "west_march",
)

PERSON_YEAR = ["year", "campus", "name", "dept"]


def normalize_keys(df: DataFrame, campuses: Sequence[str] = KNOWN_CAMPUSES) -> DataFrame:
    """Campus as a campus key, dept lower-cased (nothing trimmed), plus ``known_campus``."""
    return (
        df.withColumn("campus", campus_key("campus"))
        .withColumn("dept", F.lower("dept"))
        .withColumn("known_campus", F.coalesce(F.col("campus").isin(list(campuses)), F.lit(False)))
    )


def check_campus(campus: str | None, campuses: Sequence[str] = KNOWN_CAMPUSES) -> None:
    """Refuse a campus, in any spelling, that isn't a known one; None is no campus at all."""
    if campus is not None and campus.lower().replace(" ", "_") not in campuses:
        raise ValueError(f"unknown campus {campus!r}; known are {', '.join(campuses)}")


def filter_department(df: DataFrame, dept: str | None) -> DataFrame:
    """Rows of one department, compared lower-cased; ``None`` keeps every department.

    Untrimmed: ``'physics '`` is not ``'physics'``. NULL dept never matches.
    """
    if dept is None:
        return df
    return df.filter(F.lower("dept") == F.lit(dept.lower()))


def usable_reviews(reviews: DataFrame) -> DataFrame:
    """Reviews that carry both a year and a rating."""
    return reviews.filter(F.col("year").isNotNull() & F.col("rating").isNotNull())


def yearly_ratings(reviews: DataFrame, how: str = "mean") -> DataFrame:
    """One rating per (year, campus, name, dept).

    ``how="mean"`` averages the year's reviews, repeats included.
    ``how="first"`` keeps the year's first-fetched review: smallest ``seq``,
    then smallest ``review_id`` when the input has one. Reviews without a
    year or a rating are ignored.
    """
    kept = usable_reviews(reviews)
    if how == "mean":
        value = F.avg("rating").alias("avg_rating")
    elif how == "first":
        order = [F.col("seq")]
        if "review_id" in reviews.columns:
            order.append(F.col("review_id"))
        value = F.min_by("rating", F.struct(*order)).alias("first_rating")
    else:
        raise ValueError(f"how must be 'mean' or 'first', not {how!r}")
    return kept.groupBy(*PERSON_YEAR).agg(value)


def department_stats(yearly: DataFrame, value: str = "avg_rating") -> DataFrame:
    """Per (campus, dept, year): unweighted mean and population spread of person values.

    Each person counts once whatever their number of reviews; a single
    person gives a spread of 0.
    """
    return yearly.groupBy("campus", "dept", "year").agg(
        F.avg(value).alias("mean_rating"),
        F.stddev_pop(value).alias("std_rating"),
        F.count(value).alias("n_people"),
    )


def pack_series(stats: DataFrame) -> DataFrame:
    """One row per (campus, dept) holding year-ordered parallel arrays.

    A series has one element per year present, so the collected list is
    bounded by the calendar, not by the number of reviews.
    """
    points = F.array_sort(F.collect_list(F.struct("year", "mean_rating", "std_rating")))
    return (
        stats.groupBy("campus", "dept")
        .agg(points.alias("points"))
        .select(
            "campus",
            "dept",
            F.transform("points", lambda p: p["year"]).alias("years"),
            F.transform("points", lambda p: p["mean_rating"]).alias("ratings"),
            F.transform("points", lambda p: p["std_rating"]).alias("stds"),
        )
    )


def unpack_series(series: DataFrame) -> DataFrame:
    """Inverse of :func:`pack_series`: one row per campus, dept and array position."""
    zipped = F.arrays_zip(
        F.col("years").alias("year"),
        F.col("ratings").alias("mean_rating"),
        F.col("stds").alias("std_rating"),
    )
    return series.select("campus", "dept", F.inline(zipped))


def person_year_ratings(review_rows: DataFrame, how: str = "mean") -> DataFrame:
    """Stored reviews, keys normalised, reduced to yearly person ratings."""
    return yearly_ratings(normalize_keys(review_rows).drop("known_campus"), how=how)
