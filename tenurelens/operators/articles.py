"""Stored article result pages to article records, totals and citation text.

The HTML is walked once per page (``pages.parse_result_pages``); titles,
years, counts, cluster ids and URLs are then read with Spark expressions
over the extracted texts and link lists.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tenurelens.functions.text import strip_ws, try_long
from tenurelens.operators import pages

PAPERS_SITE = "http://papers.example"
MAX_PAGE = 20
AMBIGUOUS_TOTAL = 10000

# First 19xx or 20xx standing as a whole word.
YEAR_PATTERN = r"\b((?:19|20)\d{2})\b"


def _ws_tokens(c: Column) -> Column:
    return F.split(strip_ws(c), r"(?U)\s+")


def result_totals(parsed: DataFrame) -> DataFrame:
    """Reported total of each page: second token of the banner, commas removed; 0 if unreadable."""
    second = F.try_element_at(_ws_tokens(F.col("banner_text")), F.lit(2))
    number = try_long(F.replace(second, F.lit(","), F.lit("")))
    return parsed.select("query_id", F.coalesce(number, F.lit(0)).cast("bigint").alias("num_results"))


def _entries(parsed: DataFrame) -> DataFrame:
    return parsed.select("query_id", F.explode("entries").alias("e"))


def _kept_entries(parsed: DataFrame) -> DataFrame:
    """Entries with a non-empty title after stripping; positions of dropped ones stay unused."""
    entries = _entries(parsed).withColumn("title", strip_ws("e.title"))
    return entries.filter(F.col("title").isNotNull() & (F.char_length("title") > 0))


def article_fields(site: str = PAPERS_SITE) -> list[Column]:
    """Title, URLs, year and excerpt of an exploded entry ``e``."""
    url = F.when(F.col("e.linked"), pages.absolute_url("e.href", site))
    year = F.nullif(F.regexp_extract("e.byline", YEAR_PATTERN, 1), F.lit("")).cast("int")
    return [
        F.col("e.pos").alias("pos"),
        F.col("title"),
        url.alias("url"),
        F.when(url.endswith(".pdf"), url).alias("url_pdf"),
        year.alias("year"),
        F.replace("e.excerpt", F.lit("\n"), F.lit("")).alias("excerpt"),
    ]


def _last(links: Column, predicate) -> Column:
    return F.try_element_at(F.filter(links, predicate), F.lit(-1))


def metric_fields(site: str = PAPERS_SITE) -> list[Column]:
    """Counts, cluster id and related URLs from an entry's ``gs_fl`` links.

    A later matching link overwrites an earlier one. Counts are 0 without a
    matching link and NULL when the token is not an integer.
    """
    links = F.col("e.links")
    cites = _last(links, lambda l: l["href"].startswith("/scholar?cites"))
    cited_by = _last(
        links, lambda l: l["href"].startswith("/scholar?cites") & l["text"].startswith("Cited by")
    )
    cluster = _last(links, lambda l: l["href"].startswith("/scholar?cluster"))
    all_versions = _last(
        links, lambda l: l["href"].startswith("/scholar?cluster") & l["text"].startswith("All ")
    )
    export = _last(links, lambda l: l["text"].startswith("Import"))
    url_citations = pages.normalize_url(cites["href"], site, drop="num")
    n_cites = F.when(
        cited_by.isNotNull(), try_long(F.try_element_at(_ws_tokens(cited_by["text"]), F.lit(-1)))
    ).otherwise(F.when(cited_by.isNull(), F.lit(0)))
    n_versions = F.when(
        all_versions.isNotNull(), try_long(F.try_element_at(_ws_tokens(all_versions["text"]), F.lit(2)))
    ).otherwise(F.when(all_versions.isNull(), F.lit(0)))
    return [
        n_cites.cast("bigint").alias("num_citations"),
        n_versions.cast("bigint").alias("num_versions"),
        pages.query_arg(url_citations, "cites").alias("cluster_id"),
        url_citations.alias("url_citations"),
        pages.normalize_url(cluster["href"], site, drop="num").alias("url_versions"),
        pages.absolute_url(export["href"], site).alias("url_citation"),
    ]


def extract_articles(parsed: DataFrame, site: str = PAPERS_SITE) -> DataFrame:
    """``query_id, pos, title, url, url_pdf, year, excerpt`` of each titled entry."""
    return _kept_entries(parsed).select("query_id", *article_fields(site)).select(
        "query_id", "pos", "title", "url", "url_pdf", "year", "excerpt"
    )


def article_metrics(parsed: DataFrame, site: str = PAPERS_SITE) -> DataFrame:
    """Counts, cluster id and URLs of each titled entry."""
    return _kept_entries(parsed).select("query_id", F.col("e.pos").alias("pos"), *metric_fields(site))


def parse_result_articles(parsed: DataFrame, site: str = PAPERS_SITE) -> DataFrame:
    """Complete article records with all eleven attributes, from one projection."""
    return _kept_entries(parsed).select(
        "query_id", *article_fields(site), *metric_fields(site)
    ).select(
        "query_id",
        "pos",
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
    )


def page_urls(result_pages: DataFrame, site: str = PAPERS_SITE, drop: str = "num") -> DataFrame:
    """Every link of every result page made absolute, without the ``drop`` argument."""
    links = pages.page_links(result_pages, id_col="query_id")
    return links.select(
        F.col("page_id").alias("query_id"), "pos", pages.normalize_url("href", site, drop=drop).alias("url")
    )


def drop_ambiguous_authors(articles: DataFrame, totals: DataFrame, limit: int = AMBIGUOUS_TOTAL) -> DataFrame:
    """Drop every hit of a search whose reported total exceeds ``limit`` (exactly ``limit`` stays)."""
    ambiguous = totals.filter(F.col("num_results") > limit).select("query_id")
    return articles.join(ambiguous, "query_id", "left_anti")


def top_results(articles: DataFrame, count: int = MAX_PAGE, order: str = "pos") -> DataFrame:
    """The first ``count`` hits of each search, never more than twenty.

    The ``row_number`` filter becomes a per-partition group limit, so only
    the kept rows of each search reach the final window.
    """
    n = min(int(count), MAX_PAGE)
    w = Window.partitionBy("query_id").orderBy(order)
    return articles.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") <= n).drop("_rank")


def attach_citations(articles: DataFrame, exports: DataFrame) -> DataFrame:
    """Add the stored citation text of each article's import link, ``""`` when there is none.

    Exact repeats collapse; several texts for one link resolve to the
    smallest. Exports are first reduced to one row per link, so the join
    never multiplies articles. Articles without a link match nothing; a second
    key deals them over all tasks instead of the one that gets NULL.
    """
    texts = exports.groupBy("url_citation").agg(F.min("citation_data").alias("citation_data"))
    dealt = F.when(F.col("url_citation").isNull(), F.xxhash64("query_id", "pos")).otherwise(F.lit(0))
    return (
        articles.withColumn("_dealt", dealt)
        .join(texts.withColumn("_dealt", F.lit(0).cast("bigint")), ["url_citation", "_dealt"], "left")
        .drop("_dealt")
        .withColumn("citation_data", F.coalesce("citation_data", F.lit("")))
    )
