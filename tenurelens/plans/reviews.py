"""Teaching-review jobs: profile search, page extraction, review history.

The stored search, profile and review pages stand in for the live site: a
person's search page leads to one profile page, whose first-page reviews
and JSON "load more" pages together give the review history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenurelens.operators import pages
from tenurelens.operators import reviews as rv
from tenurelens.operators import roster as ro
from tenurelens.session import new_output_dir
from tenurelens.sources import sinks
from tenurelens.sources.tables import read_table


def _people(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ro.roster_names(read_table(spark, tables_dir, "payroll", ro.PERSON))


def _profile_inputs(spark: SparkSession, tables_dir: str):
    profile_pages = read_table(spark, tables_dir, "profile_pages")
    review_pages = read_table(spark, tables_dir, "review_pages")
    return profile_pages, review_pages


def _matched(spark: SparkSession, tables_dir: str):
    profile_pages, review_pages = _profile_inputs(spark, tables_dir)
    parsed = pages.parse_profile_pages(profile_pages)
    profiles = rv.extract_profiles(parsed, profile_pages)
    search_pages = read_table(spark, tables_dir, "search_pages")
    matched = rv.match_profiles(_people(spark, tables_dir), search_pages, profile_pages, profiles)
    return matched


def extract_links_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every link of every stored search page, in document order."""
    return pages.page_links(read_table(spark, tables_dir, "search_pages", ["page_id", "html"]))


def pick_profile_link_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each search page's profile link: the third one pointing to a ratings profile."""
    search_pages = read_table(spark, tables_dir, "search_pages")
    picked = rv.pick_profile_link(pages.page_links(search_pages))
    return picked.join(search_pages.select("page_id", "name"), "page_id").select("page_id", "name", "href")


def extract_profiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Teacher id, overall grade and department of each stored profile page."""
    profile_pages = read_table(spark, tables_dir, "profile_pages")
    return rv.extract_profiles(pages.parse_profile_pages(profile_pages), profile_pages)


def extract_html_reviews_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First-page (year, rating) reviews of each stored profile page."""
    profile_pages = read_table(spark, tables_dir, "profile_pages")
    parsed = pages.store_walked(pages.parse_profile_pages(profile_pages))
    return rv.extract_html_reviews(parsed, rv.extract_profiles(parsed, profile_pages))


def extract_json_reviews_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviews held in the stored JSON review pages."""
    return rv.extract_json_reviews(rv.parse_review_pages(read_table(spark, tables_dir, "review_pages")))


def trim_review_pages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Review pages kept before each profile's first empty page, with their entry counts."""
    kept = rv.trim_review_pages(rv.parse_review_pages(read_table(spark, tables_dir, "review_pages")))
    return kept.groupBy("tid", "page").agg(F.sum(F.size("ratings")).cast("bigint").alias("n_ratings"))


def combine_reviews_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each teacher id's first-page and paged reviews in one numbered list."""
    _, combined = rv.profile_reviews(*_profile_inputs(spark, tables_dir))
    return combined


def profile_yearly_ratings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly review count, mean and first rating of each teacher profile."""
    _, combined = rv.profile_reviews(*_profile_inputs(spark, tables_dir))
    return rv.profile_yearly_ratings(combined)


def match_profiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each searchable person's profile, department and grade, matched by name only."""
    return _matched(spark, tables_dir)


def match_coverage_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per campus, people with and without a profile."""
    return rv.match_coverage(_matched(spark, tables_dir))


def namesake_profiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profiles shared by namesakes on several campuses."""
    return rv.namesake_profiles(_matched(spark, tables_dir))


def rating_requests_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fetch list of profile searches and review pages."""
    profile_pages = read_table(spark, tables_dir, "profile_pages")
    profiles = rv.extract_profiles(pages.parse_profile_pages(profile_pages), profile_pages)
    return rv.rating_requests(_people(spark, tables_dir), profiles)


def build_rating_history(
    payroll: DataFrame,
    search_pages: DataFrame,
    profile_pages: DataFrame,
    review_pages: DataFrame,
    how: str = "mean",
) -> tuple[DataFrame, DataFrame]:
    """Payroll names and stored pages to (yearly ratings, matched/unmatched counts).

    The people-to-profile match (one row per person) feeds both results, so
    it is stored once: the HTML walk over the search pages then runs once,
    not once per result written.
    """
    people = ro.roster_names(payroll.select(*ro.PERSON))
    profiles, combined = rv.profile_reviews(profile_pages, review_pages)
    matched = pages.store_walked(rv.match_profiles(people, search_pages, profile_pages, profiles), "matched")
    return rv.rating_history(matched, combined, how=how), rv.match_coverage(matched)


def _history_job(spark: SparkSession, tables_dir: str, how: str) -> DataFrame:
    payroll = read_table(spark, tables_dir, "payroll", ro.PERSON)
    search_pages = read_table(spark, tables_dir, "search_pages")
    profile_pages, review_pages = _profile_inputs(spark, tables_dir)
    ratings, coverage = build_rating_history(payroll, search_pages, profile_pages, review_pages, how=how)
    target = new_output_dir(spark, f"yearly-ratings-{how}")
    sinks.create_table_once(ratings, target)
    sinks.replace_table(coverage, target + "-coverage")
    value = "avg_rating" if how == "mean" else "first_rating"
    return spark.read.parquet(target).select("year", "campus", "name", "dept", value)


def rating_pipeline(
    payroll: DataFrame,
    search_pages: DataFrame,
    profile_pages: DataFrame,
    review_pages: DataFrame,
    dept: str | None,
    year: int | None = None,
    cutoff: int = 2012,
    today=None,
    campus: str | None = None,
) -> DataFrame:
    """Payroll and stored pages to a forecast per campus for one department (all for None).

    Chains the rating history (names, profile match, reviews, yearly means)
    into department statistics, the running sum, the train/holdout split,
    the eligibility check, the trend and the forecast. ``year`` defaults to
    the year after ``today`` and must be later than it. ``campus`` only has to be a
    known one: all campuses are compared.
    """
    from tenurelens.operators import forecasting as fc
    from tenurelens.operators import ratings as rt

    rt.check_campus(campus)
    target = fc.target_year(year, today)
    yearly, _ = build_rating_history(payroll, search_pages, profile_pages, review_pages, how="mean")
    yearly = rt.filter_department(yearly, dept)
    stats = rt.department_stats(yearly)
    return fc.forecast(fc.split_by_year(fc.cumulative_rating(stats), cutoff), target)


def rating_pipeline_forecast_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every department's 2017 forecast per campus, built from payroll names and stored pages."""
    from tenurelens.plans.ratings import COLLECTION_DATE, DEFAULT_CUTOFF, DEFAULT_TARGET

    profile_pages, review_pages = _profile_inputs(spark, tables_dir)
    return rating_pipeline(
        read_table(spark, tables_dir, "payroll", ro.PERSON),
        read_table(spark, tables_dir, "search_pages"),
        profile_pages,
        review_pages,
        dept=None,
        year=DEFAULT_TARGET,
        cutoff=DEFAULT_CUTOFF,
        today=COLLECTION_DATE,
    )


def rating_history_build_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly mean teaching ratings from payroll names and stored pages, stored once."""
    return _history_job(spark, tables_dir, "mean")


def rating_history_first_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly first-fetched ratings from payroll names and stored pages, stored once."""
    return _history_job(spark, tables_dir, "first")


# --- reference SQL -------------------------------------------------------

_VALID_PAGES_SQL = """
SELECT tid, page, body FROM review_pages
WHERE json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.ratings') = 'ARRAY'
"""

EXTRACT_JSON_REVIEWS_SQL = f"""
WITH e AS (
  SELECT tid, page, body, unnest(range(CAST(json_array_length(body, '$.ratings') AS BIGINT))) AS i
  FROM ({_VALID_PAGES_SQL}))
SELECT tid, page, CAST(i AS INTEGER) AS pos,
       TRY_CAST(right(json_extract_string(body, '$.ratings[' || i || '].rDate'), 4) AS INTEGER) AS year,
       TRY_CAST(json_extract_string(body, '$.ratings[' || i || '].rOverall') AS DOUBLE) AS rating
FROM e
"""

TRIM_REVIEW_PAGES_SQL = f"""
WITH v AS (
  SELECT tid, page, CAST(json_array_length(body, '$.ratings') AS BIGINT) AS n
  FROM ({_VALID_PAGES_SQL}) WHERE page BETWEEN 2 AND 40),
s AS (SELECT tid, min(page) FILTER (WHERE n = 0) AS stop FROM v GROUP BY tid)
SELECT v.tid, v.page, CAST(sum(v.n) AS BIGINT) AS n_ratings
FROM v JOIN s USING (tid)
WHERE s.stop IS NULL OR v.page < s.stop
GROUP BY v.tid, v.page
"""
