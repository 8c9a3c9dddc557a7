"""Prepare a text corpus for training: filter, deduplicate, decontaminate and encode.

Each stage takes the documents that the stage before it kept, and every stage
but the last returns them with the columns they came with:

1. ``language``       - drops texts in which no language can be told
2. ``quality``        - drops texts that the trained classifier rejects
3. ``near_copies``    - keeps one document of each group of near copies
4. ``decontaminate``  - drops documents that hold a benchmark passage
5. ``encode``         - turns the texts into token ids, and these back into text

Null and empty texts go in the first stage. Every row is judged by itself, also
where ``doc_id`` repeats or is null.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenurelens.llm import bpe, decontamination, folds, language_id, near_copies, quality
from tenurelens.session import intermediates, materialize, new_output_dir, release, table_path, write_once

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

#: Near copies share this part of their shingles of COPY_WORDS words.
COPY_SIMILARITY = (80, 100)
COPY_WORDS = 5

#: Rows and bytes of one batch between Spark and Python, whichever is reached
#: first. Whole texts are large rows, so Spark's default of 10,000 rows would
#: hold tens of megabytes several times over.
BATCH_ROWS = 1000
BATCH_BYTES = 4 << 20


def _bound_batches(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


def _unused(docs: DataFrame, name: str) -> str:
    """A column name that the documents don't have yet."""
    taken = {c.lower() for c in docs.columns}
    while name in taken:
        name += "_"
    return name


def _number_rows(docs: DataFrame) -> tuple[DataFrame, str]:
    """Store the rows with a key of their own, by which decisions are joined back; also returns its name."""
    key = _unused(docs, "row_key")
    return materialize(docs.withColumn(key, F.monotonically_increasing_id()), "numbered"), key


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters, the only ones whose language can't be told."""
    _bound_batches(spark)
    prototypes = language_id.language_prototypes(docs)
    predicted = language_id.predicted_language(F.col("text"), prototypes)
    has_letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return docs.where(predicted["lang_pred"] != language_id.UNDETERMINED) if prototypes else docs.where(has_letters)


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose quality score is below the classifier's threshold."""
    _bound_batches(spark)
    labels = spark.read.parquet(table_path(sf_dir, "labels"))
    # The statistics are stored beside the texts, so no text is read twice or shuffled.
    name = _unused(docs, "statistics")
    docs = materialize(docs.withColumn(name, quality.statistics_of(F.col("text"))), "text-statistics")
    model = quality.fit_quality(folds.with_labels(docs.select("doc_id", F.col(name).alias("statistics")), labels, "quality"))
    return docs.where(quality.quality_score(F.col(name), model) >= quality.KEEP_FROM).drop(name)


def keep_one_of_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    _bound_batches(spark)
    docs, key = _number_rows(docs)
    groups = near_copies.near_copies(docs.select(F.col(key).alias("doc_id"), "text"), COPY_WORDS, COPY_SIMILARITY)
    kept = (
        groups.select(F.col("doc_id").alias(key), "component_id")
        .join(docs.select(key, "doc_id"), key)
        .groupBy("component_id")
        .agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", key))[key].alias(key))
    )
    return docs.join(kept.select(key), key, "left_semi").drop(key)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which a benchmark item was found."""
    _bound_batches(spark)
    benchmark = spark.read.parquet(table_path(sf_dir, "benchmark"))
    docs, key = _number_rows(docs)
    leaks = decontamination.find_leaks(docs.select(F.col(key).alias("doc_id"), "text"), benchmark)
    return docs.join(leaks.select(F.col("doc_id").alias(key)), key, "left_anti").drop(key)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of the remaining documents and the text they stand for: ``doc_id, n_tokens, ids, decoded``."""
    _bound_batches(spark)
    encoded = bpe.encode_documents(docs, bpe.tokenizer_definition())
    return encoded.select("doc_id", F.size("ids").cast("bigint").alias("n_tokens"), "ids", "decoded")


STAGES: list[tuple[str, Stage]] = [
    ("language", keep_known_languages),
    ("quality", keep_good_texts),
    ("near_copies", keep_one_of_copies),
    ("decontaminate", drop_benchmark_leaks),
    ("encode", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the stored documents; each stage's result is written and read again.

    What a stage stored on its way, and the result before it, are deleted once its own result is written.
    """
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    before = intermediates()
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        path = new_output_dir(spark, name)
        write_once(result, path)
        docs = spark.read.parquet(path)
        release(spark, intermediates() - before - {path})
    return docs
