import pytest
from pyspark.sql import functions as F

from tenurelens.operators import roster as ro
from tenurelens.plans import roster as jobs
from tests.oracle import assert_same

CASES = [
    (jobs.distinct_roster_job, jobs.DISTINCT_ROSTER_SQL),
    (jobs.cohort_over_job, jobs.COHORT_OVER_SQL),
    (jobs.cohort_under_job, jobs.COHORT_UNDER_SQL),
    (jobs.cohort_summary_job, jobs.COHORT_SUMMARY_SQL),
    (jobs.roster_cohorts_build_job, jobs.ROSTER_COHORTS_BUILD_SQL),
    (jobs.drop_masked_names_job, jobs.DROP_MASKED_NAMES_SQL),
    (jobs.normalize_names_job, jobs.NORMALIZE_NAMES_SQL),
    (jobs.roster_names_job, jobs.ROSTER_NAMES_SQL),
    (jobs.payroll_quarantine_job, jobs.PAYROLL_QUARANTINE_SQL),
    (jobs.payroll_load_job, jobs.PAYROLL_LOAD_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_matches_sql(spark, request, which, job, sql):
    tables_dir = request.getfixturevalue(which)
    assert_same(job(spark, tables_dir), tables_dir, sql)


def test_cohort_sides_partition_the_roster(spark, sf001):
    roster = jobs.distinct_roster_job(spark, sf001).count()
    for row in jobs.cohort_summary_job(spark, sf001).collect():
        assert row.n_over + row.n_under + row.n_equal == roster


def test_load_and_quarantine_cover_the_input(spark, odd_dir):
    total = jobs._payroll(spark, odd_dir).count()
    loaded = jobs.payroll_load_job(spark, odd_dir).count()
    refused = jobs.payroll_quarantine_job(spark, odd_dir).count()
    assert loaded + refused == total


def test_names_golden(spark):
    rows = [
        ("DE LA CRUZ", "ANA MARIA", "SAN ALDO"),
        ("O'NEIL-ROSS", "KIM", "BAYSHORE"),
        ("LEE", "SAM", "LAKE VISTA"),
        ("Lee ", "SAM", "LAKE VISTA"),
        ("*****", "*****", "BAYSHORE"),
        ("PARK", "--", "BAYSHORE"),
        ("PARK", "", "BAYSHORE"),
        ("ROSS-LEE", None, "BAYSHORE"),
    ]
    payroll = spark.createDataFrame(rows, "last_name string, first_name string, campus string")
    roster = ro.distinct_roster(payroll)
    assert roster.count() == 7
    kept = ro.drop_masked_names(roster)
    assert kept.count() == 5
    names = {(r.last_name, r.name) for r in ro.normalize_names(kept).collect()}
    assert ("DE LA CRUZ", "Ana De la cruz") in names
    assert ("O'NEIL-ROSS", "Kim O'neil-ross") in names
    assert ("PARK", None) in names
    assert ("ROSS-LEE", None) in names
    people = {(r.name, r.campus) for r in ro.roster_names(payroll).collect()}
    assert people == {
        ("Ana De la cruz", "san_aldo"),
        ("Kim O'neil-ross", "bayshore"),
        ("Sam Lee", "lake_vista"),
    }


def test_cohort_golden(spark):
    rows = [("DE LA CRUZ", "ANA", "SAN ALDO")] * 4 + [("LEE", "SAM", "LAKE VISTA")] * 11 + [("KIM", "O", "X")] * 3
    counts = ro.payroll_counts(spark.createDataFrame(rows, "last_name string, first_name string, campus string"))
    got = {(r.threshold, r.side, r.last_name) for r in ro.cohorts(counts).collect()}
    assert (3, "over", "DE LA CRUZ") in got
    assert (5, "under", "DE LA CRUZ") in got
    assert not any(t == 3 and name == "KIM" for t, _, name in got)
    assert {t for t, side, name in got if name == "LEE" and side == "over"} == {3, 4, 5, 8, 10}


def test_payroll_csv_round_trip(spark, sf0001, tmp_path):
    payroll = jobs._payroll(spark, sf0001).filter(F.col("year").isNotNull())
    out = str(tmp_path / "csv")
    payroll.write.option("header", "true").csv(out)
    back = spark.read.schema(payroll.schema).option("header", "true").csv(out)
    from tenurelens.sources.tables import read_payroll_csv

    loaded = read_payroll_csv(spark, out).drop("_corrupt_record")
    assert loaded.exceptAll(back).count() == 0 and back.exceptAll(loaded).count() == 0
    assert loaded.count() == payroll.count()
