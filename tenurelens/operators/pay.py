"""Pay next to teaching ratings: do better-rated teachers earn more?

A person-year's pay is the sum of their payroll lines that year (several
appointment lines add up; exact repeated lines count once). It is joined to
the person-year's mean rating on the searchable display name, the campus
key and the year, after both sides are reduced to one row per person-year.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenurelens.functions.text import campus_key
from tenurelens.operators import ratings as rt
from tenurelens.operators import roster as ro


def person_year_pay(payroll: DataFrame) -> DataFrame:
    """``name_key, campus, year, gross`` per searchable person and year."""
    lines = payroll.dropDuplicates().filter(F.col("year").isNotNull() & F.col("gross").isNotNull())
    keyed = ro.drop_masked_names(ro.person_key(lines)).select(
        F.lower(ro.display_name("first_name", "last_name")).alias("name_key"),
        campus_key("campus").alias("campus"),
        "year",
        "gross",
    )
    return keyed.filter(F.col("name_key").isNotNull()).groupBy("name_key", "campus", "year").agg(
        F.sum("gross").alias("gross")
    )


def person_year_rating(review_rows: DataFrame) -> DataFrame:
    """``name_key, campus, year, rating``: the mean of a person's reviews that year, all departments."""
    reviews = rt.usable_reviews(rt.normalize_keys(review_rows))
    return reviews.groupBy(F.lower("name").alias("name_key"), "campus", "year").agg(
        F.avg("rating").alias("rating")
    )


def rating_pay_correlation(payroll: DataFrame, review_rows: DataFrame) -> DataFrame:
    """Per campus: matched person-years, mean pay and rating, and their Pearson correlation."""
    pairs = person_year_pay(payroll).join(person_year_rating(review_rows), ["name_key", "campus", "year"])
    return pairs.groupBy("campus").agg(
        F.count("*").alias("n_pairs"),
        F.avg("gross").alias("mean_gross"),
        F.avg("rating").alias("mean_rating"),
        F.corr("rating", "gross").alias("rating_pay_corr"),
    )
