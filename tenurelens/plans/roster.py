"""Payroll jobs: load with quarantine, roster, cohorts and searchable names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenurelens.functions.text import try_double, try_int
from tenurelens.operators import roster as ro
from tenurelens.session import materialize, new_output_dir
from tenurelens.sources import schemas, sinks, text_lines
from tenurelens.sources.tables import read_table

PAYROLL_COLUMNS = [f.name for f in schemas.PAYROLL.fields]


def _payroll(spark: SparkSession, tables_dir: str, columns=None) -> DataFrame:
    return read_table(spark, tables_dir, "payroll", columns)


def load_payroll(payroll: DataFrame, target: str, quarantine: str) -> DataFrame:
    """Store accepted payroll lines (replacing an earlier table) and quarantine the rest.

    Both writes read the source and apply the same deterministic checks, so
    every input row lands in exactly one of them; re-reading the source is
    cheaper than writing and re-reading a tagged copy. Returns the stored
    payroll table.
    """
    tagged = payroll.withColumn("reason", sinks.reject_reason(ro.payroll_checks()))
    sinks.replace_table(tagged.filter(F.col("reason").isNull()).drop("reason"), target)
    sinks.replace_table(tagged.filter(F.col("reason").isNotNull()), quarantine)
    return payroll.sparkSession.read.parquet(target).select(*PAYROLL_COLUMNS)


def payroll_load_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the payroll lines into one typed table, keeping repeats; refuse over-long or missing values."""
    target = new_output_dir(spark, "payroll")
    quarantine = new_output_dir(spark, "payroll-quarantine")
    return load_payroll(_payroll(spark, tables_dir), target, quarantine)


def load_payroll_files(spark: SparkSession, paths: str | list[str], target: str, quarantine: str) -> DataFrame:
    """Load payroll text files, one line per payroll row below a header line.

    Fields are bound by position. Lines with too many or too few of them, and lines
    that break the table's limits, go to ``quarantine`` with their raw text and the
    reason; the others replace the payroll table at ``target``. Repeated lines are
    kept, empty fields are null, and a field that should be a number but isn't is null
    too. Returns the lines of both tables, with ``reason`` null for accepted ones.
    """
    lines = text_lines.read_lines(spark, paths)
    n_fields = text_lines.field_count(F.col("line"))
    wanted = len(PAYROLL_COLUMNS)
    shape = F.when(n_fields > wanted, "too_many_fields").when(n_fields < wanted, "too_few_fields")
    fields = F.when(shape.isNull(), text_lines.split_fields(F.col("line"), PAYROLL_COLUMNS))
    typed = {"int": try_int, "double": try_double, "string": lambda c: c}
    columns = [typed[f.dataType.simpleString()](F.col("fields")[f.name]).alias(f.name) for f in schemas.PAYROLL.fields]
    rows = lines.select("file", "line", shape.alias("shape"), fields.alias("fields")).select("file", "line", "shape", *columns)
    rows = rows.withColumn("reason", F.coalesce("shape", sinks.reject_reason(ro.payroll_checks()))).drop("shape")
    # Stored before they are told apart: a filter would parse every line again.
    rows = materialize(rows, "payroll-lines")
    sinks.replace_table(rows.where("reason is null").select(*PAYROLL_COLUMNS), target)
    sinks.replace_table(rows.where("reason is not null"), quarantine)
    accepted = spark.read.schema(schemas.PAYROLL).parquet(target).withColumn("reason", F.lit(None).cast("string"))
    return accepted.unionByName(spark.read.schema(rows.schema).parquet(quarantine).drop("file", "line"))


def payroll_quarantine_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payroll lines the load refuses, each with the first rule it breaks."""
    payroll = _payroll(spark, tables_dir)
    tagged = payroll.withColumn("reason", sinks.reject_reason(ro.payroll_checks()))
    return tagged.filter(F.col("reason").isNotNull())


def distinct_roster_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct person of the payroll once per campus."""
    return ro.distinct_roster(_payroll(spark, tables_dir, ro.PERSON))


def cohort_over_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """People with more payroll rows than each threshold."""
    counts = ro.payroll_counts(_payroll(spark, tables_dir, ro.PERSON))
    return ro.cohorts(counts, sides=("over",)).drop("side")


def cohort_under_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """People with fewer payroll rows than each threshold."""
    counts = ro.payroll_counts(_payroll(spark, tables_dir, ro.PERSON))
    return ro.cohorts(counts, sides=("under",)).drop("side")


def cohort_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many people are over, under and exactly at each threshold."""
    return ro.cohort_summary(ro.payroll_counts(_payroll(spark, tables_dir, ro.PERSON)))


def build_roster_cohorts(payroll: DataFrame, roster_target: str, cohorts_target: str) -> DataFrame:
    """Store the roster and every cohort, replacing earlier versions.

    The cohorts are one table partitioned by ``side`` and ``threshold``, so
    each ``side=<s>/threshold=<n>`` folder is the cohort table for that pair
    and all ten are written by a single job from a single count.
    """
    counts = ro.payroll_counts(payroll.select(*ro.PERSON))
    spark = payroll.sparkSession
    sinks.replace_table(ro.distinct_roster(payroll.select(*ro.PERSON)), roster_target)
    sinks.replace_table(ro.cohorts(counts), cohorts_target, partition_by=["side", "threshold"])
    stored = spark.read.parquet(cohorts_target)
    return stored.select(F.col("threshold").cast("int"), "side", *ro.PERSON, "occurrences")


def roster_cohorts_build_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build and store the roster and the over/under cohorts of every threshold."""
    return build_roster_cohorts(
        _payroll(spark, tables_dir, ro.PERSON),
        new_output_dir(spark, "roster"),
        new_output_dir(spark, "cohorts"),
    )


def drop_masked_names_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The roster without masked or placeholder names."""
    return ro.drop_masked_names(ro.distinct_roster(_payroll(spark, tables_dir, ro.PERSON)))


def normalize_names_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each roster person with the display name used to search for profiles."""
    return ro.normalize_names(ro.distinct_roster(_payroll(spark, tables_dir, ro.PERSON)))


def roster_names_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The distinct searchable people by display name and campus key."""
    return ro.roster_names(_payroll(spark, tables_dir, ro.PERSON))


# --- reference SQL -------------------------------------------------------

_KEY_SQL = """
SELECT upper(regexp_replace(last_name, '\\s+$', '')) AS last_name,
       upper(regexp_replace(first_name, '\\s+$', '')) AS first_name,
       upper(regexp_replace(campus, '\\s+$', '')) AS campus
FROM payroll
"""

DISTINCT_ROSTER_SQL = f"SELECT DISTINCT * FROM ({_KEY_SQL})"

_COUNTS_SQL = f"SELECT last_name, first_name, campus, count(*) AS occurrences FROM ({_KEY_SQL}) GROUP BY ALL"

_THRESHOLDS_SQL = "SELECT CAST(unnest([3, 4, 5, 8, 10]) AS INTEGER) AS threshold"

COHORT_OVER_SQL = f"""
SELECT t.threshold, c.last_name, c.first_name, c.campus, c.occurrences
FROM ({_COUNTS_SQL}) c, ({_THRESHOLDS_SQL}) t WHERE c.occurrences > t.threshold
"""

COHORT_UNDER_SQL = f"""
SELECT t.threshold, c.last_name, c.first_name, c.campus, c.occurrences
FROM ({_COUNTS_SQL}) c, ({_THRESHOLDS_SQL}) t WHERE c.occurrences < t.threshold
"""

COHORT_SUMMARY_SQL = f"""
SELECT t.threshold,
       count(*) FILTER (WHERE c.occurrences > t.threshold) AS n_over,
       count(*) FILTER (WHERE c.occurrences < t.threshold) AS n_under,
       count(*) FILTER (WHERE c.occurrences = t.threshold) AS n_equal
FROM ({_COUNTS_SQL}) c, ({_THRESHOLDS_SQL}) t GROUP BY t.threshold
"""

ROSTER_COHORTS_BUILD_SQL = f"""
SELECT threshold, 'over' AS side, last_name, first_name, campus, occurrences FROM ({COHORT_OVER_SQL})
UNION ALL
SELECT threshold, 'under' AS side, last_name, first_name, campus, occurrences FROM ({COHORT_UNDER_SQL})
"""

DROP_MASKED_NAMES_SQL = f"""
SELECT * FROM ({DISTINCT_ROSTER_SQL})
WHERE NOT (coalesce(contains(first_name, '**'), false) OR coalesce(contains(first_name, '--'), false)
        OR coalesce(contains(last_name, '**'), false) OR coalesce(contains(last_name, '--'), false))
"""

_STRIP = "regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"


def _cap(expr: str) -> str:
    return f"(upper(substr({expr}, 1, 1)) || lower(substr({expr}, 2)))"


_FIRST = f"split_part({_STRIP.format(c='first_name')}, ' ', 1)"
_LAST = _STRIP.format(c="last_name")

NORMALIZE_NAMES_SQL = f"""
SELECT last_name, first_name, campus,
       CASE WHEN length({_STRIP.format(c='first_name')}) > 0 AND length({_LAST}) > 0
            THEN {_cap(_FIRST)} || ' ' || {_cap(_LAST)} END AS name
FROM ({DISTINCT_ROSTER_SQL})
"""

ROSTER_NAMES_SQL = f"""
SELECT DISTINCT name, replace(lower(campus), ' ', '_') AS campus
FROM (SELECT n.* FROM ({NORMALIZE_NAMES_SQL}) n
      JOIN ({DROP_MASKED_NAMES_SQL}) m
        ON n.last_name IS NOT DISTINCT FROM m.last_name
       AND n.first_name IS NOT DISTINCT FROM m.first_name
       AND n.campus IS NOT DISTINCT FROM m.campus)
WHERE name IS NOT NULL
"""

NAMED_LINES_SQL = f"""
SELECT {_cap(_FIRST)} || ' ' || {_cap(_LAST)} AS name, campus, year, gross
FROM (SELECT upper(regexp_replace(last_name, '\\s+$', '')) AS last_name,
             upper(regexp_replace(first_name, '\\s+$', '')) AS first_name,
             replace(lower(upper(regexp_replace(campus, '\\s+$', ''))), ' ', '_') AS campus, year, gross
      FROM payroll)
WHERE year IS NOT NULL AND length({_STRIP.format(c='first_name')}) > 0 AND length({_LAST}) > 0
  AND NOT regexp_matches(last_name, '\\*\\*|--') AND NOT regexp_matches(first_name, '\\*\\*|--')
"""

PAYROLL_QUARANTINE_SQL = """
SELECT *, CASE
    WHEN year IS NULL THEN 'year_null'
    WHEN campus IS NULL THEN 'campus_null'
    WHEN last_name IS NULL THEN 'last_name_null'
    WHEN length(campus) > 15 THEN 'campus_long'
    WHEN length(last_name) > 40 THEN 'last_name_long'
    WHEN length(first_name) > 50 THEN 'first_name_long'
    WHEN length(title) > 50 THEN 'title_long'
    WHEN base IS NULL THEN 'base_null'
    WHEN gross IS NULL THEN 'gross_null' END AS reason
FROM payroll
WHERE year IS NULL OR campus IS NULL OR last_name IS NULL OR length(campus) > 15
   OR length(last_name) > 40 OR length(first_name) > 50 OR length(title) > 50
   OR base IS NULL OR gross IS NULL
"""

PAYROLL_LOAD_SQL = """
SELECT * FROM payroll
WHERE NOT (year IS NULL OR campus IS NULL OR last_name IS NULL OR coalesce(length(campus) > 15, false)
   OR coalesce(length(last_name) > 40, false) OR coalesce(length(first_name) > 50, false)
   OR coalesce(length(title) > 50, false) OR base IS NULL OR gross IS NULL)
"""
