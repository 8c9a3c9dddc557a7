"""Declared schemas of the stored tables.

Tables are always read with these schemas: no inference pass over the files,
and a column that changes type fails the scan instead of the arithmetic.
"""

from __future__ import annotations

from pyspark.sql import types as T

PAYROLL = T.StructType(
    [
        T.StructField("year", T.IntegerType()),
        T.StructField("campus", T.StringType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("base", T.DoubleType()),
        T.StructField("overtime", T.DoubleType()),
        T.StructField("extra", T.DoubleType()),
        T.StructField("gross", T.DoubleType()),
    ]
)

SEARCH_PAGES = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("html", T.StringType()),
    ]
)

PROFILE_PAGES = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("url", T.StringType()),
        T.StructField("html", T.StringType()),
    ]
)

REVIEW_PAGES = T.StructType(
    [
        T.StructField("tid", T.StringType()),
        T.StructField("page", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)

REVIEW_ROWS = T.StructType(
    [
        T.StructField("review_id", T.LongType()),
        T.StructField("tid", T.StringType()),
        T.StructField("campus", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("dept", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("seq", T.LongType()),
        T.StructField("rating", T.DoubleType()),
    ]
)

RESULT_PAGES = T.StructType(
    [
        T.StructField("query_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("dept", T.StringType()),
        T.StructField("html", T.StringType()),
    ]
)

# The eleven article attributes, in export order.
ARTICLE_ATTRIBUTES = [
    "title",
    "url",
    "year",
    "num_citations",
    "num_versions",
    "cluster_id",
    "url_pdf",
    "url_citations",
    "url_versions",
    "url_citation",
    "excerpt",
]

PAPERS = T.StructType(
    [
        T.StructField("query_id", T.LongType()),
        T.StructField("pos", T.IntegerType()),
        T.StructField("title", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("num_citations", T.LongType()),
        T.StructField("num_versions", T.LongType()),
        T.StructField("cluster_id", T.StringType()),
        T.StructField("url_pdf", T.StringType()),
        T.StructField("url_citations", T.StringType()),
        T.StructField("url_versions", T.StringType()),
        T.StructField("url_citation", T.StringType()),
        T.StructField("excerpt", T.StringType()),
        T.StructField("authors", T.ArrayType(T.StringType())),
        T.StructField("venue", T.StringType()),
        T.StructField("is_patent", T.BooleanType()),
    ]
)

CITATION_EXPORTS = T.StructType(
    [
        T.StructField("url_citation", T.StringType()),
        T.StructField("citation_data", T.StringType()),
    ]
)

SEARCH_REQUESTS = T.StructType(
    [
        T.StructField("query_id", T.LongType()),
        T.StructField("words", T.StringType()),
        T.StructField("words_some", T.StringType()),
        T.StructField("words_none", T.StringType()),
        T.StructField("phrase", T.StringType()),
        T.StructField("title_only", T.BooleanType()),
        T.StructField("author", T.StringType()),
        T.StructField("venue", T.StringType()),
        T.StructField("year_start", T.IntegerType()),
        T.StructField("year_end", T.IntegerType()),
        T.StructField("include_patents", T.BooleanType()),
        T.StructField("include_citations", T.BooleanType()),
        T.StructField("cluster_id", T.StringType()),
        T.StructField("page_size", T.IntegerType()),
    ]
)

FETCH_LOG = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("seq", T.LongType()),
        T.StructField("n_articles", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampType()),
    ]
)

# What a publication load stores: yearly rows, refused ones with a reason, and a line on each person.
PUBLICATION_ROWS = T.StructType(
    [
        T.StructField("year", T.IntegerType()),
        T.StructField("campus", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("dept", T.StringType()),
        T.StructField("n_pub", T.LongType()),
        T.StructField("n_citations", T.LongType()),
        T.StructField("reason", T.StringType()),
        T.StructField("load", T.IntegerType()),
    ]
)

LOAD_REPORT = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("campus", T.StringType()),
        T.StructField("dept", T.StringType()),
        T.StructField("outcome", T.StringType()),
        T.StructField("n_rows", T.LongType()),
        T.StructField("blocked", T.BooleanType()),
    ]
)

TABLES: dict[str, T.StructType] = {
    "payroll": PAYROLL,
    "search_pages": SEARCH_PAGES,
    "profile_pages": PROFILE_PAGES,
    "review_pages": REVIEW_PAGES,
    "review_rows": REVIEW_ROWS,
    "result_pages": RESULT_PAGES,
    "papers": PAPERS,
    "citation_exports": CITATION_EXPORTS,
    "search_requests": SEARCH_REQUESTS,
    "fetch_log": FETCH_LOG,
}
