"""Fetch-log jobs: empty streaks, run summaries and the halted-runs stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tenurelens.operators import fetch_log as fl
from tenurelens.session import new_output_dir
from tenurelens.sources.tables import read_table
from tenurelens.streaming import halted_runs as hr


def flag_empty_streaks_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consecutive empty searches of each load run and where the run counts as blocked."""
    return fl.flag_empty_streaks(read_table(spark, tables_dir, "fetch_log"))


def run_outcomes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per load run: requests, empty results, articles, timing and whether it was blocked."""
    return fl.run_outcomes(read_table(spark, tables_dir, "fetch_log"))


def halted_runs_stream_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the halted-runs monitor over the fetch log until caught up and return its report."""
    store = new_output_dir(spark, "halted-runs")
    query = hr.start_halted_runs_stream(
        spark, tables_dir, store, store + "-checkpoint", file_glob="fetch_log.parquet"
    )
    query.awaitTermination()
    return hr.halted_runs_report(spark, store)


# --- reference SQL -------------------------------------------------------

FLAG_EMPTY_STREAKS_SQL = """
WITH d AS (SELECT DISTINCT run_id, seq, n_articles FROM fetch_log),
g AS (SELECT *, sum(CASE WHEN n_articles > 0 THEN 1 ELSE 0 END)
                  OVER (PARTITION BY run_id ORDER BY seq ROWS UNBOUNDED PRECEDING) AS grp FROM d),
s AS (SELECT *, CASE WHEN n_articles > 0 THEN 0
                     ELSE row_number() OVER (PARTITION BY run_id, grp ORDER BY seq)
                          - CASE WHEN grp > 0 THEN 1 ELSE 0 END END AS streak FROM g)
SELECT run_id, seq, CAST(streak AS BIGINT) AS streak,
       bool_or(streak >= 2) OVER (PARTITION BY run_id ORDER BY seq ROWS UNBOUNDED PRECEDING) AS halted
FROM s
"""

HALTED_RUNS_STREAM_SQL = f"""
SELECT run_id, min(seq) AS halt_seq FROM ({FLAG_EMPTY_STREAKS_SQL}) WHERE streak >= 2 GROUP BY run_id
"""

RUN_OUTCOMES_SQL = f"""
WITH d AS (SELECT DISTINCT run_id, seq, n_articles, fetched_at FROM fetch_log)
SELECT d.run_id, count(*) AS n_requests, count(*) FILTER (WHERE n_articles = 0) AS n_empty,
       CAST(sum(n_articles) AS BIGINT) AS n_articles, min(fetched_at) AS first_at, max(fetched_at) AS last_at,
       coalesce(bool_or(h.run_id IS NOT NULL), false) AS halted
FROM d LEFT JOIN ({HALTED_RUNS_STREAM_SQL}) h ON d.run_id = h.run_id
GROUP BY d.run_id
"""
