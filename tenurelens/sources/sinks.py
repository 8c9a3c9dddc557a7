"""Storage sinks: replace, create once, append with a reject report, snapshot.

Every sink is one Spark write job, so a lost executor only reruns its tasks
and the output commit stays atomic per job.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tenurelens.sources.versions import VersionedTable


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a committed table (its ``_SUCCESS`` marker)."""
    jvm = spark.sparkContext._jvm
    hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
    marker = jvm.org.apache.hadoop.fs.Path(path.rstrip("/") + "/_SUCCESS")
    return bool(marker.getFileSystem(hadoop_conf).exists(marker))


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when anything exists at ``path``."""
    jvm = spark.sparkContext._jvm
    hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
    target = jvm.org.apache.hadoop.fs.Path(path)
    return bool(target.getFileSystem(hadoop_conf).exists(target))


def replace_table(
    df: DataFrame,
    target: str,
    partition_by: Sequence[str] | None = None,
    fmt: str = "parquet",
) -> None:
    """Store ``df`` at ``target``, dropping any earlier version."""
    writer = df.write.mode("overwrite").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(target)


def create_table_once(df: DataFrame, target: str, fmt: str = "parquet") -> bool:
    """Store ``df`` only when ``target`` is absent; an existing table is left untouched.

    Creation does not depend on the rows: an empty result still creates the
    table. Returns True when this call created it.
    """
    spark = df.sparkSession
    if table_exists(spark, target):
        return False
    df.write.mode("ignore").format(fmt).save(target)
    return True


def reject_reason(checks: Sequence[tuple[str, Column]]) -> Column:
    """The first failing check's reason, NULL when every check passes.

    ``checks`` pairs a reason with a predicate that is true for a bad row;
    a NULL predicate counts as passing.
    """
    reason = F.lit(None).cast("string")
    for name, failing in reversed(list(checks)):
        reason = F.when(F.coalesce(failing, F.lit(False)), F.lit(name)).otherwise(reason)
    return reason


def append_valid_rows(
    df: DataFrame,
    target: str,
    checks: Sequence[tuple[str, Column]],
    fmt: str = "parquet",
) -> DataFrame:
    """Append the rows passing every check to ``target`` (created if absent).

    Returns the refused rows with a ``reason`` column holding the first
    failing check; they are reported, and the other rows still load.
    """
    tagged = df.withColumn("reason", reject_reason(checks))
    accepted = tagged.filter(F.col("reason").isNull()).drop("reason")
    accepted.write.mode("append").format(fmt).save(target)
    return tagged.filter(F.col("reason").isNotNull())


def series_snapshot(
    spark: SparkSession,
    path: str,
    build: Callable[[], DataFrame],
    refresh: bool = False,
    partition_by: str = "dept",
) -> DataFrame:
    """Read the stored snapshot, building and storing it when missing or on refresh.

    A refresh makes a new version and switches to it in one step: readers of the old one
    go on undisturbed, and a refresh that stops half-way changes nothing. The snapshot is
    partitioned by ``partition_by``, so reading one department opens only its folder.
    """
    table = VersionedTable(spark, path)
    built = build()
    if refresh or not table.version:
        table = table.commit(lambda folder: replace_table(built, folder, partition_by=[partition_by]), replace=True)
    return table.read(built.schema)


def export_csv(
    df: DataFrame,
    path: str,
    columns: Sequence[str],
    sep: str = "|",
    header: bool = False,
    null_value: str = "",
    compression: str = "none",
) -> None:
    """Write the given columns, in order, as separator-delimited text.

    A field holding the separator, a double quote or a line break is quoted
    with inner quotes doubled; NULL becomes ``null_value``. ``compression``
    is a codec such as ``gzip``; readers tell it from the file names.
    """
    (
        df.select(*[F.col(c).cast("string").alias(c) for c in columns])
        .write.mode("overwrite")
        .option("sep", sep)
        .option("header", str(header).lower())
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", null_value)
        .option("emptyValue", "")
        .option("quoteAll", "false")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("compression", compression)
        .csv(path)
    )


def read_exported_csv(
    spark: SparkSession,
    path: str,
    columns: Sequence[str],
    sep: str = "|",
    header: bool = False,
    null_value: str = "",
) -> DataFrame:
    """Read back a file written by :func:`export_csv`, all columns as text."""
    schema = ", ".join(f"`{c}` string" for c in columns)
    return (
        spark.read.schema(schema)
        .option("sep", sep)
        .option("header", str(header).lower())
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", "true")
        .option("nullValue", null_value)
        .option("emptyValue", "")
        .option("mode", "FAILFAST")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )
