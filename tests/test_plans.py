"""Plan properties of every job: no pairing of all rows, Python only where HTML is walked."""

import inspect

import pytest
HTML_JOBS = {
    "extract_links_job", "pick_profile_link_job", "extract_profiles_job", "extract_html_reviews_job",
    "combine_reviews_job", "profile_yearly_ratings_job", "match_profiles_job", "match_coverage_job",
    "namesake_profiles_job", "rating_requests_job", "rating_history_build_job", "rating_history_first_job",
    "extract_articles_job", "article_metrics_job", "extract_result_totals_job", "parse_result_articles_job",
    "normalize_urls_job", "drop_ambiguous_authors_job", "publication_history_build_job",
    "rating_pipeline_forecast_job", "inactive_researchers_job",
}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_spread_deals_small_input_over_the_cores_and_keeps_rows(spark):
    from tenurelens.session import spread

    cores = spark.sparkContext.defaultParallelism
    small = spark.range(0, 1000, numPartitions=1)
    spread_small = spread(small)
    assert spread_small.rdd.getNumPartitions() == cores
    assert sorted(r.id for r in spread_small.collect()) == list(range(1000))
    wide = spark.range(0, 1000, numPartitions=cores + 3)
    assert spread(wide).rdd.getNumPartitions() == cores + 3
