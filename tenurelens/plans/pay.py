"""Pay jobs: payroll pay set next to teaching ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tenurelens.operators import pay
from tenurelens.sources.tables import read_table


def rating_pay_correlation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per campus, how teaching ratings and gross pay of the same person-years move together."""
    payroll = read_table(spark, tables_dir, "payroll")
    reviews = read_table(spark, tables_dir, "review_rows", ["campus", "name", "dept", "year", "rating"])
    return pay.rating_pay_correlation(payroll, reviews)


# --- reference SQL -------------------------------------------------------

_STRIP = "regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"
_FIRST = "split_part(" + _STRIP.format(c="f") + ", ' ', 1)"
_LAST = _STRIP.format(c="l")


def _cap(expr: str) -> str:
    return f"(upper(substr({expr}, 1, 1)) || lower(substr({expr}, 2)))"


RATING_PAY_CORRELATION_SQL = f"""
WITH lines AS (SELECT DISTINCT * FROM payroll WHERE year IS NOT NULL AND gross IS NOT NULL),
keyed AS (
  SELECT upper(regexp_replace(first_name, '\\s+$', '')) AS f, upper(regexp_replace(last_name, '\\s+$', '')) AS l,
         replace(lower(upper(regexp_replace(campus, '\\s+$', ''))), ' ', '_') AS campus, year, gross
  FROM lines),
named AS (
  SELECT CASE WHEN length({_STRIP.format(c='f')}) > 0 AND length({_LAST}) > 0
              THEN lower({_cap(_FIRST)} || ' ' || {_cap(_LAST)}) END AS name_key, campus, year, gross
  FROM keyed
  WHERE NOT (coalesce(contains(f, '**'), false) OR coalesce(contains(f, '--'), false)
          OR coalesce(contains(l, '**'), false) OR coalesce(contains(l, '--'), false))),
pay AS (SELECT name_key, campus, year, sum(gross) AS gross FROM named WHERE name_key IS NOT NULL GROUP BY ALL),
rated AS (
  SELECT lower(name) AS name_key, replace(lower(campus), ' ', '_') AS campus, year, avg(rating) AS rating
  FROM review_rows WHERE year IS NOT NULL AND rating IS NOT NULL GROUP BY ALL)
SELECT campus, count(*) AS n_pairs, avg(gross) AS mean_gross, avg(rating) AS mean_rating,
       corr(rating, gross) AS rating_pay_corr
FROM pay JOIN rated USING (name_key, campus, year) GROUP BY campus
"""
