"""Continuous report of publication-load runs halted by two empty searches in a row.

The fetch log is read as a file stream. Each micro-batch is handled by
``foreachBatch`` with plain batch jobs:

1. its rows are stored under ``log/batch=<id>/bucket=<b>``, the bucket being
   a hash of the run id (overwritten on replay, so a batch re-run after a
   failure is not counted twice);
2. the halt point of every run touched by the batch is recomputed from all
   stored rows of those runs, in ``seq`` order, so late and repeated rows
   land where they belong; only the touched buckets' folders are read;
3. those runs' current state is stored under ``state/batch=<id>``.

The report is the latest state of each run that is halted. The checkpoint
records which files and batches were done, so a stopped query restarts
without losing or re-reading rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenurelens.operators import fetch_log as fl
from tenurelens.sources import schemas, sinks


# Folders the stored log is split into by a hash of the run id. A batch
# re-reads only the folders of the runs it touched; each batch writes at most
# one file per folder and task, so more folders pay off only when a batch
# touches few runs. A store keeps the count it was started with.
LOG_BUCKETS = 64


def _process_batch(store: str, length: int, buckets: int = LOG_BUCKETS):
    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = batch.select("run_id", "seq", "n_articles", "fetched_at").withColumn(
            "bucket", F.pmod(F.xxhash64("run_id"), F.lit(buckets)).cast("int")
        )
        batch_path = f"{store}/log/batch={batch_id}"
        sinks.replace_table(rows, batch_path, partition_by=["bucket"])
        stored = spark.read.parquet(batch_path)
        touched = stored.select("run_id").distinct()
        # At most ``buckets`` small integers: the folders this batch touched.
        touched_buckets = [r.bucket for r in stored.select("bucket").distinct().collect()]
        history = (
            spark.read.schema(_log_schema())
            .parquet(f"{store}/log")
            .filter(F.col("bucket").isin(touched_buckets))
            .join(touched, "run_id", "left_semi")
        )
        flagged = fl.flag_empty_streaks(history, length)
        state = flagged.groupBy("run_id").agg(
            F.min(F.when(F.col("streak") >= length, F.col("seq"))).alias("halt_seq")
        )
        sinks.replace_table(state, f"{store}/state/batch={batch_id}")

    return process


def _log_schema():
    from pyspark.sql import types as T

    return T.StructType(
        schemas.FETCH_LOG.fields
        + [T.StructField("batch", T.LongType()), T.StructField("bucket", T.IntegerType())]
    )


def start_halted_runs_stream(
    spark: SparkSession,
    source_dir: str,
    store: str,
    checkpoint: str,
    file_glob: str = "*.parquet",
    files_per_trigger: int | None = None,
    available_now: bool = True,
    length: int = fl.HALT_STREAK,
    log_buckets: int = LOG_BUCKETS,
):
    """Start the monitor over the Parquet files of ``source_dir`` and return the query.

    ``source_dir`` may be a glob such as ``/logs/day=*``; ``file_glob``
    filters file names. ``log_buckets`` counts for a new store only; a later
    start goes on with the count stored there.
    """
    settings = f"{store}/settings"
    sinks.create_table_once(spark.range(1).select(F.lit(log_buckets).alias("log_buckets")), settings)
    log_buckets = spark.read.parquet(settings).first()["log_buckets"]
    reader = spark.readStream.schema(schemas.FETCH_LOG).option("pathGlobFilter", file_glob)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    stream = reader.parquet(source_dir)
    writer = stream.writeStream.foreachBatch(_process_batch(store, length, log_buckets)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def halted_runs_report(spark: SparkSession, store: str) -> DataFrame:
    """The latest state of every run, keeping the halted ones: ``run_id, halt_seq``."""
    from pyspark.sql import types as T

    schema = T.StructType(
        [T.StructField("run_id", T.LongType()), T.StructField("halt_seq", T.LongType()), T.StructField("batch", T.LongType())]
    )
    if not sinks.path_exists(spark, f"{store}/state"):
        return spark.createDataFrame([], "run_id bigint, halt_seq bigint")
    states = spark.read.schema(schema).parquet(f"{store}/state")
    latest = states.groupBy("run_id").agg(F.max_by("halt_seq", "batch").alias("halt_seq"))
    return latest.filter(F.col("halt_seq").isNotNull())
