"""Stored HTML pages to typed rows, one Arrow-batched Python pass per page table.

Only the page id and the HTML cross into Python (select before the
``mapInArrow`` so the scan reads nothing else); the walker returns raw
texts and every field rule is applied afterwards as Spark expressions.
"""

from __future__ import annotations

import functools

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenurelens.functions import markup
from tenurelens.functions.text import col_of, strip_ws
from tenurelens.session import materialize, small_batches, spread

# The walker travels to Python workers by value, so executors need not have
# this package installed.
cloudpickle.register_pickle_by_value(markup)

LINKS_SCHEMA = "page_id bigint, pos int, href string, text string"
PROFILE_SCHEMA = (
    "page_id bigint, grade_text string, title_text string, "
    "reviews array<struct<pos: int, date_text: string, score_text: string>>"
)
RESULT_SCHEMA = (
    "query_id bigint, banner_text string, entries array<struct<pos: int, title: string, "
    "href: string, linked: boolean, byline: string, excerpt: string, "
    "links: array<struct<href: string, text: string>>>>"
)


def store_walked(df: DataFrame, label: str = "stage") -> DataFrame:
    """Store what a walk over pages gives, with few pages at a time in a Python worker.

    Whole pages are large rows; a worker would else hold thousands of them.
    """
    with small_batches(df.sparkSession, markup.PAGES_AT_ONCE):
        return materialize(df, label)


def page_links(pages: DataFrame, id_col: str = "page_id") -> DataFrame:
    """Every link with an ``href`` of every page: ``page_id, pos, href, text``.

    ``pos`` numbers a page's links in document order; the text keeps inner
    white space and loses it at both ends.
    """
    raw = spread(pages.select(F.col(id_col).cast("bigint").alias("page_id"), "html")).mapInArrow(
        markup.links_batches, LINKS_SCHEMA
    )
    return raw.withColumn("text", strip_ws("text"))


def parse_profile_pages(profile_pages: DataFrame) -> DataFrame:
    """One pass over profile pages giving grade, title text and date/score pairs."""
    return spread(profile_pages.select("page_id", "html")).mapInArrow(markup.profile_batches, PROFILE_SCHEMA)


def parse_result_pages(result_pages: DataFrame, layout: str = "120726") -> DataFrame:
    """One pass over article result pages giving the banner text and the entries.

    ``layout`` names the result-page layout (a key of ``markup.RESULT_LAYOUTS``);
    the current one is the default.
    """
    if layout not in markup.RESULT_LAYOUTS:
        raise ValueError(f"layout must be one of {list(markup.RESULT_LAYOUTS)}, not {layout!r}")
    reader = functools.partial(markup.result_batches, layout=layout)
    return spread(result_pages.select("query_id", "html")).mapInArrow(reader, RESULT_SCHEMA)


def absolute_url(href: Column | str, site: str) -> Column:
    """``http://`` and ``https://`` links as they are; others get ``site`` in front."""
    h = col_of(href)
    return (
        F.when(h.startswith("http://") | h.startswith("https://"), h)
        .when(h.startswith("/"), F.concat(F.lit(site), h))
        .otherwise(F.concat(F.lit(site + "/"), h))
    )


def drop_query_arg(url: Column | str, name: str) -> Column:
    """Remove every query argument called ``name``, keeping the others in order.

    When no argument remains the ``?`` goes too.
    """
    u = col_of(url)
    has_query = u.contains("?")
    base = F.substring_index(u, "?", 1)
    query = F.substr(u, F.instr(u, "?") + 1)
    kept = F.filter(F.split(query, "&"), lambda a: F.substring_index(a, "=", 1) != F.lit(name))
    rebuilt = F.when(F.size(kept) > 0, F.concat(base, F.lit("?"), F.array_join(kept, "&"))).otherwise(base)
    return F.when(has_query, rebuilt).otherwise(u)


def normalize_url(href: Column | str, site: str, drop: str | None = "num") -> Column:
    """Absolute URL with the ``drop`` query argument removed (``None`` keeps all)."""
    url = absolute_url(href, site)
    return drop_query_arg(url, drop) if drop else url


def query_arg(url: Column | str, name: str) -> Column:
    """Value of the last ``name=`` query argument, or NULL."""
    u = col_of(url)
    query = F.when(u.contains("?"), F.substr(u, F.instr(u, "?") + 1))
    prefix = name + "="
    matching = F.filter(F.split(query, "&"), lambda a: a.startswith(prefix))
    return F.substr(F.try_element_at(matching, F.lit(-1)), F.lit(len(prefix) + 1))
