import pytest

from tenurelens.plans import articles as aj
from tenurelens.plans import fetch_log as fj
from tenurelens.plans import reviews as rj
from tests.oracle import assert_same

CASES = [
    (aj.top_results_job, aj.TOP_RESULTS_SQL),
    (aj.attach_citations_job, aj.ATTACH_CITATIONS_SQL),
    (aj.distinct_authors_job, aj.DISTINCT_AUTHORS_SQL),
    (aj.match_articles_job, aj.MATCH_ARTICLES_SQL),
    (aj.yearly_publications_job, aj.YEARLY_PUBLICATIONS_SQL),
    (aj.pending_authors_job, aj.PENDING_AUTHORS_SQL),
    (aj.last_loaded_author_job, aj.LAST_LOADED_AUTHOR_SQL),
    (aj.export_papers_csv_job, aj.EXPORT_PAPERS_CSV_SQL),
    (fj.flag_empty_streaks_job, fj.FLAG_EMPTY_STREAKS_SQL),
    (fj.run_outcomes_job, fj.RUN_OUTCOMES_SQL),
    (fj.halted_runs_stream_job, fj.HALTED_RUNS_STREAM_SQL),
    (rj.extract_json_reviews_job, rj.EXTRACT_JSON_REVIEWS_SQL),
    (rj.trim_review_pages_job, rj.TRIM_REVIEW_PAGES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_matches_sql(spark, request, which, job, sql):
    tables_dir = request.getfixturevalue(which)
    assert_same(job(spark, tables_dir), tables_dir, sql)


def test_only_plain_numbers_are_numbers(spark):
    from tenurelens.functions.text import try_double

    texts = ["4.5", " 3 ", "-1e1", ".5", "NaN", "5d", "5f", "Infinity", "", "x", None]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    found = [r.n for r in df.select("i", try_double("t").alias("n")).orderBy("i").collect()]
    assert found == [4.5, 3.0, -10.0, 0.5] + [None] * 7
