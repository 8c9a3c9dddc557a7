"""Payroll lines to the roster, service cohorts and searchable display names."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenurelens.functions.text import campus_key, capitalize, col_of, strip_ws

PERSON = ["last_name", "first_name", "campus"]

# Payroll-row thresholds of the service cohorts.
COHORT_THRESHOLDS = (3, 4, 5, 8, 10)

# Texts that mark a masked or placeholder name part.
MASK_MARKERS = ("**", "--")


def _rstrip_ws(c: Column | str) -> Column:
    return F.regexp_replace(col_of(c), r"(?U)\s+$", "")


def person_key(df: DataFrame) -> DataFrame:
    """Person columns upper-cased with trailing white space removed.

    Payroll files spell one person with varying case and trailing spaces;
    leading and inner spaces still count. NULL parts stay NULL and group
    together.
    """
    return df.select(*[F.upper(_rstrip_ws(c)).alias(c) for c in PERSON], *[c for c in df.columns if c not in PERSON])


def distinct_roster(payroll: DataFrame) -> DataFrame:
    """One row per person and campus."""
    return person_key(payroll.select(*PERSON)).distinct()


def payroll_counts(payroll: DataFrame) -> DataFrame:
    """Payroll rows per person and campus (repeats and several lines a year all count)."""
    return person_key(payroll.select(*PERSON)).groupBy(*PERSON).agg(F.count("*").alias("occurrences"))


def cohorts(
    counts: DataFrame,
    thresholds: Sequence[int] = COHORT_THRESHOLDS,
    sides: Sequence[str] = ("over", "under"),
    keep: Sequence[str] = PERSON,
) -> DataFrame:
    """Every (threshold, side) cohort from one counting pass.

    ``over`` holds people with more rows than the threshold, ``under`` those
    with fewer; exactly the threshold is in neither. The thresholds are a
    literal array exploded next to each count, so each person row yields at
    most ``len(thresholds)`` rows without a join. ``keep`` names the columns
    that describe a row beside its ``occurrences``.
    """
    exploded = counts.withColumn("threshold", F.explode(F.array(*[F.lit(int(t)) for t in thresholds])))
    side = (
        F.when(F.col("occurrences") > F.col("threshold"), F.lit("over"))
        .when(F.col("occurrences") < F.col("threshold"), F.lit("under"))
    )
    return (
        exploded.withColumn("side", side)
        .filter(F.col("side").isin(list(sides)))
        .select(F.col("threshold").cast("int"), "side", *keep, "occurrences")
    )


def cohort_summary(counts: DataFrame, thresholds: Sequence[int] = COHORT_THRESHOLDS) -> DataFrame:
    """Per threshold, the number of people over, under and exactly at it."""
    exploded = counts.withColumn("threshold", F.explode(F.array(*[F.lit(int(t)) for t in thresholds])))
    return exploded.groupBy(F.col("threshold").cast("int").alias("threshold")).agg(
        F.count_if(F.col("occurrences") > F.col("threshold")).alias("n_over"),
        F.count_if(F.col("occurrences") < F.col("threshold")).alias("n_under"),
        F.count_if(F.col("occurrences") == F.col("threshold")).alias("n_equal"),
    )


def drop_masked_names(roster: DataFrame, markers: Sequence[str] = MASK_MARKERS) -> DataFrame:
    """Drop rows whose first or last name holds a mask marker.

    A single hyphen stays; a NULL part is not a mask.
    """
    masked = F.lit(False)
    for part in ("first_name", "last_name"):
        for marker in markers:
            masked = masked | F.coalesce(F.col(part).contains(marker), F.lit(False))
    return roster.filter(~masked)


def display_name(first_name: Column | str, last_name: Column | str) -> Column:
    """``First Last`` as searched: the first token of the first name, then the whole last name.

    Each part is stripped and capitalised (``Ana De la cruz``); an empty or
    NULL part gives NULL.
    """
    first = F.substring_index(strip_ws(first_name), " ", 1)
    last = strip_ws(last_name)
    usable = (F.char_length(strip_ws(first_name)) > 0) & (F.char_length(last) > 0)
    return F.when(usable, F.concat(capitalize(first), F.lit(" "), capitalize(last)))


def normalize_names(roster: DataFrame) -> DataFrame:
    """Add the display ``name`` used to search for teacher profiles."""
    return roster.withColumn("name", display_name("first_name", "last_name"))


def roster_names(payroll: DataFrame) -> DataFrame:
    """Distinct searchable people by display name and campus key.

    People differing only in a middle name or in case become one row.
    """
    named = normalize_names(drop_masked_names(distinct_roster(payroll)))
    return (
        named.filter(F.col("name").isNotNull())
        .select("name", campus_key("campus").alias("campus"))
        .distinct()
    )


def payroll_checks() -> list[tuple[str, Column]]:
    """Column limits of the payroll table, in the order they are checked."""
    return [
        ("year_null", F.col("year").isNull()),
        ("campus_null", F.col("campus").isNull()),
        ("last_name_null", F.col("last_name").isNull()),
        ("campus_long", F.char_length("campus") > 15),
        ("last_name_long", F.char_length("last_name") > 40),
        ("first_name_long", F.char_length("first_name") > 50),
        ("title_long", F.char_length("title") > 50),
        ("base_null", F.col("base").isNull()),
        ("gross_null", F.col("gross").isNull()),
    ]
