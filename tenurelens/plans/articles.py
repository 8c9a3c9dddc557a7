"""Article jobs: result-page extraction, the stored corpus and publication history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenurelens.operators import articles as ar
from tenurelens.operators import pages
from tenurelens.operators import publications as pb
from tenurelens.session import materialize, new_output_dir
from tenurelens.sources import schemas, sinks
from tenurelens.sources.tables import read_table
from tenurelens.sources.versions import VersionedTable


def _parsed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pages.parse_result_pages(read_table(spark, tables_dir, "result_pages", ["query_id", "html"]))


def extract_articles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every titled article entry of the stored result pages."""
    return ar.extract_articles(_parsed(spark, tables_dir))


def article_metrics_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Citation and version counts, cluster id and links of each extracted article."""
    return ar.article_metrics(_parsed(spark, tables_dir))


def extract_result_totals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The reported total number of results of each stored result page."""
    return ar.result_totals(_parsed(spark, tables_dir))


def parse_result_articles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complete eleven-attribute article records from the stored result pages."""
    return ar.parse_result_articles(_parsed(spark, tables_dir))


def normalize_urls_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Result-page links made absolute, without their page-size argument."""
    return ar.page_urls(read_table(spark, tables_dir, "result_pages", ["query_id", "html"]))


def drop_ambiguous_authors_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored hits of every search whose total does not mark the name as too common."""
    papers = read_table(spark, tables_dir, "papers", ["query_id", "pos", "title", "year"])
    return ar.drop_ambiguous_authors(papers, ar.result_totals(_parsed(spark, tables_dir)))


def top_results_job(spark: SparkSession, tables_dir: str, count: int = 50) -> DataFrame:
    """The first page of hits of each search (at most twenty)."""
    papers = read_table(spark, tables_dir, "papers", ["query_id", "pos", "title"])
    return ar.top_results(papers, count)


def attach_citations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stored article with the citation text behind its import link."""
    papers = read_table(spark, tables_dir, "papers", ["query_id", "pos", "url_citation"])
    exports = read_table(spark, tables_dir, "citation_exports")
    return ar.attach_citations(papers, exports).select("query_id", "pos", "citation_data")


def export_papers_csv_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the eleven attributes as '|'-separated text and read the file back."""
    papers = read_table(spark, tables_dir, "papers", schemas.ARTICLE_ATTRIBUTES)
    target = new_output_dir(spark, "papers-csv")
    sinks.export_csv(papers, target, schemas.ARTICLE_ATTRIBUTES, sep="|")
    return sinks.read_exported_csv(spark, target, schemas.ARTICLE_ATTRIBUTES, sep="|")


def distinct_authors_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each rated person once per campus and department."""
    return pb.distinct_authors(read_table(spark, tables_dir, "review_rows", ["name", "campus", "dept"]))


def match_articles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored articles by a rated person that mention the person's department."""
    authors = pb.distinct_authors(read_table(spark, tables_dir, "review_rows", ["name", "campus", "dept"]))
    papers = read_table(spark, tables_dir, "papers", ["query_id", "pos", "title", "excerpt", "authors"])
    return pb.match_articles(authors, papers)


def yearly_publications_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored articles and citations per searched person and year."""
    papers = read_table(spark, tables_dir, "papers", ["query_id", "year", "num_citations"])
    searches = read_table(spark, tables_dir, "result_pages", ["query_id", "name", "dept"])
    hits = papers.join(searches, "query_id")
    return pb.yearly_publications(hits, ["name", "dept"])


def pending_authors_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rated people whose article search is not stored yet."""
    authors = pb.distinct_authors(read_table(spark, tables_dir, "review_rows", ["name", "campus", "dept"]))
    return pb.pending_authors(authors, read_table(spark, tables_dir, "result_pages", ["name", "dept"]))


def last_loaded_author_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The greatest stored searched name, the load's high-water mark."""
    return pb.last_loaded_author(read_table(spark, tables_dir, "result_pages", ["name"]))


def publication_checks() -> list:
    """Storage limits of the yearly publications table, checked in this order."""
    return [
        ("year", F.col("year").isNull()),
        ("campus", F.char_length("campus") > 15),
        ("name", F.char_length("name") > 90),
        ("dept", F.char_length("dept") > 50),
    ]


def stored_publications(table: VersionedTable) -> DataFrame:
    """All accepted yearly rows of a publications table, with the number of the load that stored them."""
    return table.read(schemas.PUBLICATION_ROWS, "rows").where("reason is null").drop("reason")


def build_publication_history(review_rows: DataFrame, result_pages: DataFrame, target: str) -> VersionedTable:
    """Store yearly publications of every rated person without rows in the table at ``target``.

    People already stored are skipped, so a stopped load goes on where it was. Searches
    reporting more than 10,000 results are left out, and only the first twenty hits of a
    search count. A load's rows, those refused with a ``reason``, and the report on every
    person it looked at become visible in one step at its end.

    The returned table holds this load last: ``rows`` and ``report`` in its last folder.
    """
    spark = review_rows.sparkSession
    table = VersionedTable(spark, target)
    stored = stored_publications(table).select(*pb.AUTHOR_KEYS).distinct()
    authors = pb.distinct_authors(review_rows).join(stored, pb.AUTHOR_KEYS, "left_anti")
    authors = materialize(authors, "authors")
    parsed = pages.store_walked(pages.parse_result_pages(result_pages.select("query_id", "html")))
    articles, totals = ar.parse_result_articles(parsed), ar.result_totals(parsed)
    counted = ar.top_results(ar.drop_ambiguous_authors(articles, totals)).select("query_id", "year", "num_citations")
    searches = result_pages.select("query_id", "name", "dept")
    hits = authors.join(searches, ["name", "dept"]).join(counted, "query_id")
    yearly = pb.yearly_publications(hits, pb.AUTHOR_KEYS).withColumns(
        {"reason": sinks.reject_reason(publication_checks()), "load": F.lit(table.next_version)}
    )

    def write(folder: str) -> None:
        yearly.select(*schemas.PUBLICATION_ROWS.fieldNames()).write.parquet(f"{folder}/rows")
        rows = spark.read.schema(schemas.PUBLICATION_ROWS).parquet(f"{folder}/rows")
        outcomes = pb.load_outcomes(authors, searches, articles.select("query_id"), totals, rows)
        pb.with_blocked(outcomes).select(*schemas.LOAD_REPORT.fieldNames()).write.parquet(f"{folder}/report")

    return table.commit(write)


def _publication_load(spark: SparkSession, tables_dir: str) -> VersionedTable:
    return build_publication_history(
        read_table(spark, tables_dir, "review_rows", ["name", "campus", "dept"]),
        read_table(spark, tables_dir, "result_pages"),
        new_output_dir(spark, "yearly-publications"),
    )


def publication_history_build_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load yearly publication counts of all rated people into a new table and return its rows."""
    return stored_publications(_publication_load(spark, tables_dir)).drop("load")


def publication_load_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What a load of all rated people did with each of them, and from whom on it counts as blocked."""
    return _publication_load(spark, tables_dir).read(schemas.LOAD_REPORT, "report")


# --- reference SQL -------------------------------------------------------

TOP_RESULTS_SQL = """
SELECT query_id, pos, title FROM (
  SELECT query_id, pos, title, row_number() OVER (PARTITION BY query_id ORDER BY pos) AS rn FROM papers)
WHERE rn <= 20
"""

ATTACH_CITATIONS_SQL = """
SELECT p.query_id, p.pos, coalesce(e.citation_data, '') AS citation_data
FROM papers p LEFT JOIN (SELECT url_citation, min(citation_data) AS citation_data
                         FROM citation_exports GROUP BY url_citation) e
  ON p.url_citation = e.url_citation
"""

DISTINCT_AUTHORS_SQL = """
SELECT DISTINCT name, replace(lower(campus), ' ', '_') AS campus, lower(dept) AS dept FROM review_rows
"""

MATCH_ARTICLES_SQL = f"""
WITH a AS ({DISTINCT_AUTHORS_SQL}),
p AS (SELECT DISTINCT query_id, pos, lower(title) || ' ' || lower(excerpt) AS text,
             lower(regexp_replace(unnest(authors), '^\\s+|\\s+$', '', 'g')) AS author_key
      FROM papers)
SELECT a.name, a.campus, a.dept, p.query_id, p.pos
FROM a JOIN p ON lower(regexp_replace(a.name, '^\\s+|\\s+$', '', 'g')) = p.author_key
WHERE a.dept IS NOT NULL
  AND regexp_matches(p.text, '(^|[^\\p{{L}}\\p{{N}}])\\Q' || a.dept || '\\E([^\\p{{L}}\\p{{N}}]|$)')
"""

YEARLY_PUBLICATIONS_SQL = """
WITH h AS (SELECT r.name, r.dept, p.year, coalesce(p.num_citations, 0) AS c
           FROM papers p JOIN result_pages r USING (query_id)),
t AS (SELECT name, dept, sum(c) AS total FROM h GROUP BY ALL),
y AS (SELECT name, dept, year, count(*) AS n_pub, sum(c) AS n_citations FROM h
      WHERE year IS NOT NULL GROUP BY ALL)
SELECT y.name, y.dept, y.year, CAST(y.n_pub AS BIGINT) AS n_pub,
       CAST(CASE WHEN t.total <> 0 THEN y.n_citations END AS BIGINT) AS n_citations
FROM y JOIN t ON y.name = t.name AND y.dept = t.dept
"""

PENDING_AUTHORS_SQL = f"""
SELECT * FROM ({DISTINCT_AUTHORS_SQL}) a
WHERE NOT EXISTS (SELECT 1 FROM result_pages r WHERE r.name = a.name AND r.dept = a.dept)
"""

LAST_LOADED_AUTHOR_SQL = """
SELECT name, count(*) AS n_searches FROM result_pages
WHERE name = (SELECT max(name COLLATE "C") FROM result_pages) GROUP BY name
"""

EXPORT_PAPERS_CSV_SQL = """
SELECT nullif(title, '') AS title, nullif(url, '') AS url, CAST(year AS VARCHAR) AS year,
       CAST(num_citations AS VARCHAR) AS num_citations, CAST(num_versions AS VARCHAR) AS num_versions,
       nullif(cluster_id, '') AS cluster_id, nullif(url_pdf, '') AS url_pdf,
       nullif(url_citations, '') AS url_citations, nullif(url_versions, '') AS url_versions,
       nullif(url_citation, '') AS url_citation, nullif(excerpt, '') AS excerpt
FROM papers
"""
