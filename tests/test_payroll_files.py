"""Payroll text files: quoting, line breaks, damaged lines. All lines are made up for the tests."""

import csv
import io
import random

import pytest

from tenurelens.plans import roster
from tenurelens.session import new_output_dir
from tenurelens.sources import text_lines


def _line(fields):
    out = io.StringIO()
    csv.writer(out, lineterminator="").writerow(fields)
    return out.getvalue()


@pytest.mark.parametrize("block", ["50", "128m"])
def test_lines_survive_any_cut_of_the_file(spark, tmp_path, block):
    draw = random.Random(1)
    texts = ["plain", "a,b", 'say "hi"', "two\nlines", '"\n"\n', " padded ", "é\r\nü", "," * 9, "\n" * 70]
    files = {}
    for name in ("one.csv", "two.csv"):
        files[name] = [_line([draw.choice(texts) for _ in range(draw.randrange(1, 5))]) for _ in range(60)]
        (tmp_path / name).write_bytes("\n".join(["a,b,c", *files[name], ""]).encode())
    before = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", block)
        spark.conf.set("spark.sql.files.openCostInBytes", "0")
        rows = text_lines.read_lines(spark, str(tmp_path)).withColumn("n", text_lines.field_count("line"))
        found = sorted((r["file"].rsplit("/", 1)[1], r["line"], r["n"]) for r in rows.collect())
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    want = [(name, line, len(next(csv.reader(io.StringIO(line, newline=""))))) for name in files for line in files[name]]
    assert found == sorted(want)


def test_load_keeps_good_lines_and_sets_the_others_aside(spark, tmp_path):
    good = ["2010", "SAN ALDO", "DE LA CRUZ", "ANA, B", 'PROF "EMERITUS"\nOF LAW', "1.0E7", "", "0.1", "5"]
    lines = [good, good, [*good, "x"], good[:-1], ["", *good[1:]], [*good[:5], "5d", *good[6:]]]
    text = "header\r\n" + "\r\n".join(_line(f) for f in lines) + "\r\n\r\n"
    (tmp_path / "campus.csv").write_bytes(text.encode())
    target, quarantine = new_output_dir(spark, "payroll"), new_output_dir(spark, "quarantine")
    loaded = roster.load_payroll_files(spark, str(tmp_path), target, quarantine)
    accepted = (2010, "SAN ALDO", "DE LA CRUZ", "ANA, B", 'PROF "EMERITUS"\nOF LAW', 1e7, None, 0.1, 5.0)
    assert [tuple(r) for r in loaded.where("reason is null").drop("reason").collect()] == [accepted, accepted]
    assert [tuple(r) for r in spark.read.parquet(target).collect()] == [accepted, accepted]
    refused = {r["line"]: r["reason"] for r in spark.read.parquet(quarantine).collect()}
    reasons = ["too_many_fields", "too_few_fields", "year_null", "base_null"]
    assert refused == {_line(f): reason for f, reason in zip(lines[2:], reasons)}
    again = roster.load_payroll_files(spark, str(tmp_path), target, quarantine)
    assert again.count() == len(lines)


def test_a_line_is_parsed_once_for_all_its_fields(spark):
    lines = spark.range(3).selectExpr("concat(id, ',,x') AS line")
    fields = lines.select(text_lines.split_fields(lines["line"], ["a", "b", "c"]).alias("f")).select("f.*")
    assert [tuple(r) for r in fields.collect()] == [("0", None, "x"), ("1", None, "x"), ("2", None, "x")]
    assert fields._jdf.queryExecution().optimizedPlan().toString().count("from_csv(") == 1
