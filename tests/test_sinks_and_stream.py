import os
from tenurelens.plans import ratings as rj
from tenurelens.session import new_output_dir
from tenurelens.sources import sinks
from tenurelens.sources.tables import read_table


def test_snapshot_is_reused_until_refresh(spark, sf0001):
    path = new_output_dir(spark, "snapshot-test")
    reviews = read_table(spark, sf0001, "review_rows")
    first = sinks.series_snapshot(spark, path, rj._snapshot_build(reviews))
    n = first.count()

    def empty():
        return rj._snapshot_build(reviews)().limit(0)

    again = sinks.series_snapshot(spark, path, empty)
    assert again.count() == n
    assert again.columns == ["campus", "dept", "years", "ratings", "stds"]
    rebuilt = sinks.series_snapshot(spark, path, empty, refresh=True)
    assert rebuilt.count() == 0


def test_create_once_leaves_existing_table(spark):
    path = new_output_dir(spark, "once-test")
    a = spark.createDataFrame([(1,)], "x int")
    b = spark.createDataFrame([(2,), (3,)], "x int")
    assert sinks.create_table_once(a, path) is True
    assert sinks.create_table_once(b, path) is False
    assert [r.x for r in spark.read.parquet(path).collect()] == [1]
    empty_path = new_output_dir(spark, "once-empty")
    assert sinks.create_table_once(a.limit(0), empty_path) is True
    assert spark.read.parquet(empty_path).count() == 0


def test_append_reports_rejects_and_loads_the_rest(spark):
    path = new_output_dir(spark, "append-test")
    rows = [(1, 2010, 3.0, "a", "n", "d"), (2, None, 3.0, "a", "n", "d"), (3, 2011, 7.0, "a", "n", "d"),
            (4, 2011, 2.0, "x" * 16, "n", "d")]
    df = spark.createDataFrame(rows, "review_id bigint, year int, rating double, campus string, name string, dept string")
    rejects = {(r.review_id, r.reason) for r in sinks.append_valid_rows(df, path, rj.review_checks()).collect()}
    assert rejects == {(2, "year"), (3, "rating"), (4, "campus")}
    sinks.append_valid_rows(df, path, rj.review_checks())
    assert sorted(r.review_id for r in spark.read.parquet(path).collect()) == [1, 1]
