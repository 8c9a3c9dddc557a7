"""Hand-computed cases and render-then-extract round trips for the page jobs.

All page contents below are made up for the tests.
"""

import html as html_lib
import json
import re

from pyspark.sql import functions as F

from tenurelens.operators import articles as ar
from tenurelens.operators import pages
from tenurelens.sources import schemas
from tenurelens.sources.tables import read_table

PROFILE_HTML = """<html><body>
<div class="grade">3.8</div>
<div class="result-title">
  Professor in the Mathematics department <br>at Example University</div>
<div class="date"> 03/14/2013 </div><span class="score good">5.0</span><span class="score">1.0</span>
<div class="date">01/02/2013</div><span class="score poor">2.0</span>
</body></html>"""

REVIEW_BODIES = [
    (2, '{"ratings":[{"rDate":"01/01/2013","rOverall":"2.0"},{"rDate":"06/07/2012","rOverall":4}]}'),
    (3, '{"ratings":[]}'),
    (4, '{"ratings":[{"rDate":"01/01/2011","rOverall":1}]}'),
    (2, "<html>Service unavailable</html>"),
]

RESULT_HTML = """<div id="gs_ab_md">About 1,230 results (<b>0.04</b> sec)</div>
<div class="gs_r"><div class="gs_ri">
  <h3 class="gs_rt"><a href="https://lab.example/a.pdf"><b>Cold</b> atoms </a></h3>
  <div class="gs_a">S Lee - Journal 12013, 2011 - reprinted 2014</div>
  <div class="gs_rs">A physics study</div>
  <div class="gs_fl"><a href="/scholar?cites=18000000000000000001&amp;num=20&amp;hl=en">Cited by 12</a>
    <a href="/scholar?cluster=18000000000000000001&amp;num=20">All 3 versions</a>
    <a href="/export?id=1">Import into BibTeX</a></div>
</div></div>
<div class="gs_r"><div class="gs_ri"><h3 class="gs_rt"><span>[CITATION]</span> Warm ions</h3></div></div>
<div class="gs_r"><div class="gs_ri"><h3 class="gs_rt"> </h3></div></div>"""


def _profile_tables(spark):
    profile_pages = spark.createDataFrame(
        [(1, "http://ratings.example/ShowRatings.jsp?tid=42", PROFILE_HTML),
         (2, "http://ratings.example/ShowRatings.jsp?tid=42", PROFILE_HTML)],
        schemas.PROFILE_PAGES,
    )
    review_pages = spark.createDataFrame([("42", p, b) for p, b in REVIEW_BODIES], schemas.REVIEW_PAGES)
    return profile_pages, review_pages


def test_articles_golden(spark):
    df = spark.createDataFrame([(7, "Lee", "physics", RESULT_HTML)], schemas.RESULT_PAGES)
    parsed = pages.parse_result_pages(df)
    assert ar.result_totals(parsed).collect()[0].num_results == 1230
    arts = {r.pos: r for r in ar.parse_result_articles(parsed).collect()}
    assert sorted(arts) == [0, 1]
    cold, warm = arts[0], arts[1]
    assert cold.title == "Cold atoms" and cold.year == 2011
    assert (cold.num_citations, cold.num_versions) == (12, 3)
    assert cold.cluster_id == "18000000000000000001"
    assert cold.url == cold.url_pdf == "https://lab.example/a.pdf"
    assert cold.url_citations == "http://papers.example/scholar?cites=18000000000000000001&hl=en"
    assert cold.url_versions == "http://papers.example/scholar?cluster=18000000000000000001"
    assert cold.url_citation == "http://papers.example/export?id=1"
    assert warm.title == "Warm ions" and (warm.num_citations, warm.num_versions) == (0, 0)
    assert warm.url is None and warm.year is None and warm.cluster_id is None and warm.excerpt is None


def test_small_total_banner_reads_zero(spark):
    df = spark.createDataFrame([(1, "n", "d", '<div id="gs_ab_md">7 results</div>')], schemas.RESULT_PAGES)
    assert ar.result_totals(pages.parse_result_pages(df)).collect()[0].num_results == 0


def test_ambiguous_and_top_results(spark):
    papers = spark.createDataFrame([(1, i) for i in range(25)] + [(2, 0)], "query_id bigint, pos int")
    totals = spark.createDataFrame([(1, 10000), (2, 10001)], "query_id bigint, num_results bigint")
    kept = ar.drop_ambiguous_authors(papers, totals)
    assert {r.query_id for r in kept.collect()} == {1}
    top = ar.top_results(kept, 50).collect()
    assert sorted(r.pos for r in top) == list(range(20))


def _render_entry(row):
    """An article entry in the result-page layout, built from a stored corpus row."""
    title = html_lib.escape(row["title"] or "")
    if row["url"] is not None:
        head = f'<h3 class="gs_rt"><a href="{html_lib.escape(row["url"])}">{title}</a></h3>'
    else:
        head = f'<h3 class="gs_rt"><span class="gs_ctc">[CITATION]</span> {title}</h3>'
    year = f", {row['year']}" if row["year"] is not None else ""
    byline = f'<div class="gs_a">{html_lib.escape(", ".join(row["authors"]))} - Venue{year} - example.org</div>'
    excerpt = f'<div class="gs_rs">{html_lib.escape(row["excerpt"])}</div>'
    links = []
    if row["cluster_id"] is not None:
        cid = row["cluster_id"]
        links.append(f'<a href="/scholar?cites={cid}&amp;num=20&amp;hl=en">Cited by {row["num_citations"] or 0}</a>')
        links.append(f'<a href="/scholar?cluster={cid}&amp;num=20">All {row["num_versions"]} versions</a>')
    return f'<div class="gs_r"><div class="gs_ri">{head}{byline}{excerpt}<div class="gs_fl">{" ".join(links)}</div></div></div>'


def test_rendered_result_pages_give_back_their_rows(spark, sf0001):
    corpus = read_table(spark, sf0001, "papers").filter(F.col("url").isNull() | ~F.col("url").contains("&"))
    rows = [r.asDict() for r in corpus.orderBy("query_id", "pos").collect()]
    by_query = {}
    for r in rows:
        by_query.setdefault(r["query_id"], []).append(r)
    pages_rows, expected = [], set()
    for q, items in by_query.items():
        body = "".join(_render_entry(r) for r in items)
        pages_rows.append((q, "n", "d", f'<div id="gs_ab_md">About {len(items)} results</div>{body}'))
        for i, r in enumerate(items):
            title = (r["title"] or "").strip()
            if not title:
                continue
            cited = (r["num_citations"] or 0) if r["cluster_id"] is not None else 0
            versions = r["num_versions"] if r["cluster_id"] is not None else 0
            expected.add((q, i, title, r["url"], r["year"], cited, versions, r["cluster_id"], r["excerpt"].replace("\n", "")))
    df = spark.createDataFrame(pages_rows, schemas.RESULT_PAGES)
    got = {
        (r.query_id, r.pos, r.title, r.url, r.year, r.num_citations, r.num_versions, r.cluster_id, r.excerpt)
        for r in ar.parse_result_articles(pages.parse_result_pages(df)).collect()
    }
    assert got == expected


def test_older_layout_through_spark(spark):
    html = ('<div class="gs_r"><div class="gs_rt"><h3><a href="/p.pdf">Base</a></h3></div>'
            '<font><span class="gs_fl"><a href="/scholar?cluster=9&amp;num=10">All 4 versions</a></span></font></div>')
    df = spark.createDataFrame([(1, "n", "d", html)], schemas.RESULT_PAGES)
    row = ar.parse_result_articles(pages.parse_result_pages(df, layout="base")).collect()[0]
    assert (row.title, row.url, row.url_pdf, row.num_versions) == ("Base", "http://papers.example/p.pdf", "http://papers.example/p.pdf", 4)
    assert row.url_versions == "http://papers.example/scholar?cluster=9"
