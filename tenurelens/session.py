"""Spark session construction and the shared working folder.

Jobs that store tables (sinks, snapshots, stream checkpoints) write below
the folder named by ``spark.checkpoint.dir``. On a cluster that setting must
name shared storage; it is read from the session and never replaced. Only a
local session without the setting gets a fresh private folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from contextlib import contextmanager

from pyspark.sql import SparkSession, Window
from pyspark.sql import functions as F

_CHECKPOINT_KEY = "spark.checkpoint.dir"
_BATCH_KEY = "spark.sql.execution.arrow.maxRecordsPerBatch"
_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def build_session(
    app_name: str = "tenurelens",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are tuned for.

    AQE stays on so shuffle partitions coalesce and skewed join partitions
    split at run time; the session time zone is UTC so timestamps compare
    the same on every executor.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_work_dir(spark)
    return spark


def _configured_dir(spark: SparkSession) -> str | None:
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    value = sc.getConf().get(_CHECKPOINT_KEY)
    if value:
        return value
    try:
        value = spark.conf.get(_CHECKPOINT_KEY, None)
    except Exception:
        value = None
    return value or None


def ensure_work_dir(spark: SparkSession) -> str:
    """Return the shared working folder, creating a private one only locally.

    A cluster session without ``spark.checkpoint.dir`` is refused: a folder on
    the driver's disk is invisible to executors and lost with the machine.
    """
    existing = _configured_dir(spark)
    if existing:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(existing)
        return existing.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "(for example an HDFS or object-store folder) before running jobs "
            "that store tables"
        )
    folder = tempfile.mkdtemp(prefix="tenurelens-")
    spark.sparkContext.setCheckpointDir(folder)
    spark.conf.set(_CHECKPOINT_KEY, folder)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


@contextmanager
def small_batches(spark: SparkSession, rows: int):
    """Hand at most ``rows`` rows at a time to Python passes that are computed inside this block."""
    before = spark.conf.get(_BATCH_KEY)
    spark.conf.set(_BATCH_KEY, str(min(rows, int(before)) if int(before) > 0 else rows))
    try:
        yield
    finally:
        spark.conf.set(_BATCH_KEY, before)


def write_once(df, path: str) -> None:
    """Write ``df`` as a Parquet table and drop the shuffle files of that write at its end.

    Spark otherwise keeps them until the driver happens to collect its garbage,
    so a job of many steps would hold the shuffles of all of them at once.
    """
    spark = df.sparkSession
    before = spark.conf.get(_CLEANUP_KEY, "false")
    spark.conf.set(_CLEANUP_KEY, "true")
    try:
        df.write.mode("overwrite").parquet(path)
    finally:
        spark.conf.set(_CLEANUP_KEY, before)


def materialize(df, label: str = "stage"):
    """Compute ``df`` once into a Parquet table in the shared folder and read it back.

    Used where one expensive intermediate (parsed pages, a search index)
    feeds several branches of a plan: without it every branch would run the
    scan and the Python pass again. A written table is computed exactly once
    (an RDD checkpoint would compute it a second time to save it) and
    survives lost executors.
    """
    spark = df.sparkSession
    path = new_output_dir(spark, label)
    write_once(df, path)
    return spark.read.parquet(path)


def number_rows(df, order, name: str):
    """Store the rows and number them 1, 2, ... in the given order, without gathering them in one task.

    A distributed sort leaves the order over its partitions; only the row count of each
    partition is put together.
    """
    within = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)
    rows = materialize(df.orderBy(*order).withColumns({"_part": F.spark_partition_id(), "_within": within}), "numbered")
    before = F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    parts = rows.groupBy("_part").agg(F.count("*").alias("_n")).select("_part", F.coalesce(before, F.lit(0)).alias("_first"))
    numbered = rows.join(F.broadcast(parts), "_part").withColumn(name, F.col("_first") + F.col("_within") + 1)
    return numbered.drop("_part", "_within", "_first")


def spread(df):
    """Give a costly per-row pass at least one task per core.

    A small stored table (a few row groups) scans as fewer partitions than
    there are cores, which would leave a heavy pass over it (the HTML walk,
    the candidate checks of a search) on one worker; such input is dealt
    round-robin over the cores first. A scan over many files already has
    more partitions than cores and is left as it is, so large inputs pay no
    extra shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


_made_dirs: set[str] = set()


def new_output_dir(spark: SparkSession, label: str) -> str:
    """A folder path, unique to this call, below the shared working folder."""
    base = ensure_work_dir(spark)
    path = f"{base}/{label}-{uuid.uuid4().hex[:12]}"
    _made_dirs.add(path)
    return path


def intermediates() -> frozenset[str]:
    """The folders that jobs of this process have stored tables in and not released yet."""
    return frozenset(_made_dirs)


def release(spark: SparkSession, paths) -> None:
    """Delete stored intermediates once no DataFrame reads them any more.

    Only folders that this process made itself are accepted.
    """
    for path in list(paths):
        if path not in _made_dirs:
            raise ValueError(f"not an intermediate of this process: {path}")
        target = spark._jvm.org.apache.hadoop.fs.Path(path)
        target.getFileSystem(spark._jsc.hadoopConfiguration()).delete(target, True)
        _made_dirs.discard(path)


def table_path(tables_dir: str, name: str) -> str:
    """Location of one stored table inside a folder of Parquet tables."""
    return os.path.join(tables_dir, f"{name}.parquet")
