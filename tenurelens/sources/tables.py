"""Readers for stored tables and the payroll CSV files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tenurelens.session import table_path
from tenurelens.sources import schemas


def scan_table(
    spark: SparkSession,
    source: str,
    schema: T.StructType,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Read a stored Parquet table with its declared schema.

    ``columns`` keeps only the wanted columns, so the scan's ReadSchema holds
    just those; every kept column is cast to its declared type.
    """
    df = spark.read.schema(schema).parquet(source)
    wanted = list(columns) if columns else [f.name for f in schema.fields]
    types = {f.name: f.dataType for f in schema.fields}
    return df.select(*[F.col(c).cast(types[c]).alias(c) for c in wanted])


def read_table(
    spark: SparkSession,
    tables_dir: str,
    name: str,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Read one of the known tables from a folder of ``<name>.parquet`` tables."""
    return scan_table(spark, table_path(tables_dir, name), schemas.TABLES[name], columns)


def read_payroll_csv(
    spark: SparkSession,
    paths: Sequence[str] | str,
    honour_quotes: bool = True,
) -> DataFrame:
    """Load campus payroll CSV files into one typed payroll table.

    Columns bind by position, the first line of every file is a header, and
    repeated lines are kept. Quoted fields keep their commas; with
    ``honour_quotes=False`` a quoted comma splits the field instead, as a
    loader that declares no quote character would. Lines that do not fit
    the schema land in ``_corrupt_record`` for the quarantine.
    """
    schema = T.StructType(
        schemas.PAYROLL.fields + [T.StructField("_corrupt_record", T.StringType())]
    )
    reader = (
        spark.read.schema(schema)
        .option("header", "true")
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", "_corrupt_record")
        .option("multiLine", "false")
    )
    if not honour_quotes:
        reader = reader.option("quote", "")
    return reader.csv(list(paths) if not isinstance(paths, str) else paths)
