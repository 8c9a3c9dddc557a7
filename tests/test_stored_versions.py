"""Versioned tables, resumed loads and the load report. All rows are made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import types as T
from tenurelens.plans import articles, ratings
from tenurelens.session import new_output_dir
from tenurelens.sources import schemas

NUMBERS = T.StructType([T.StructField("n", T.IntegerType())])


def _numbers(spark, *values):
    return lambda folder: spark.createDataFrame([(v,) for v in values], NUMBERS).write.parquet(folder)


def _stored(table):
    return sorted(r["n"] for r in table.read(NUMBERS).collect())


def _page(hits, total="About 30 results"):
    entries = "".join(
        f'<div class="gs_r"><div class="gs_ri"><h3 class="gs_rt"><a href="http://x/{i}">T{i}</a></h3>'
        f'<div class="gs_a">A Bee - V, {year} - x</div></div></div>'
        for i, year in enumerate(hits)
    )
    return f'<html><body><div id="gs_ab_md">{total}</div>{entries}</body></html>'


def test_load_report_and_resumed_load(spark):
    people = [("Ann", "a", "art"), ("Bob", "a", "art"), ("Cat", "a", "art"), ("Dan", "a", "art"), ("Eve", "a", "art"),
              ("Fay", "c" * 16, "art"), ("Gus", "a", "art")]
    pages = [(1, "Ann", "art", _page([2001, 2001, 2003])), (2, "Bob", "art", _page([2001], "About 10,001 results")),
             (3, "Cat", "art", _page(["n.d."])), (4, "Dan", "art", _page([])), (5, "Dan", "art", _page([])),
             (7, "Fay", "art", _page([2001])), (8, "Gus", "art", _page([]))]
    reviews = spark.createDataFrame(people, "name string, campus string, dept string")
    result_pages = spark.createDataFrame(pages, "query_id bigint, name string, dept string, html string")
    target = new_output_dir(spark, "publications")
    some = articles.build_publication_history(reviews.where("name > 'B'"), result_pages, target)
    assert articles.stored_publications(some).count() == 0
    table = articles.build_publication_history(reviews, result_pages, target)
    want = [(2001, "Ann", 2, 2), (2003, "Ann", 1, 2)]
    found = lambda t: sorted((r.year, r.name, r.n_pub, r.load) for r in articles.stored_publications(t).collect())
    assert found(table) == want
    report = {r["name"]: (r["outcome"], r["n_rows"]) for r in table.read(schemas.LOAD_REPORT, "report").collect()}
    assert report == {
        "Ann": ("loaded", 2), "Bob": ("too_common", 0), "Cat": ("undated", 0), "Dan": ("empty", 0),
        "Eve": ("not_searched", 0), "Fay": ("refused", 0), "Gus": ("empty", 0),
    }
    assert found(articles.build_publication_history(reviews, result_pages, target)) == want
    refused = table.read(schemas.PUBLICATION_ROWS, "rows").where("reason is not null")
    assert {(r["name"], r["reason"]) for r in refused.collect()} == {("Fay", "campus")}


def test_target_year_and_campus_are_checked(spark, sf0001):
    reviews = ratings._reviews(spark, sf0001)
    today = dt.date(2017, 6, 30)
    with pytest.raises(ValueError, match="2017"):
        ratings.department_forecast(reviews, "physics", year=2017, today=today)
    with pytest.raises(ValueError, match="atlantis"):
        ratings.department_forecast(reviews, "physics", today=today, campus="atlantis")
    ratings.department_forecast(reviews, "physics", year=2018, today=today, campus="SAN ALDO")
