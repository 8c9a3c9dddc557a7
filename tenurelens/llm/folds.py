"""Deterministic folds of rows, and labels joined to what they label."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def in_fold(key: str, folds: int, fold: int) -> Column:
    """Whether the key's decimal text falls into ``fold`` of ``folds`` by its CRC-32.

    A null key is in no fold.
    """
    return F.coalesce(F.crc32(F.col(key).cast("string")) % folds == fold, F.lit(False))


def with_labels(features: DataFrame, labels: DataFrame, label: str) -> DataFrame:
    """Features of the rows that have a label, as ``label double``.

    Labels are reduced to one row per ``doc_id`` first; a document labelled
    more than once counts with the mean of its labels.
    """
    known = (
        labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull())
        .groupBy("doc_id")
        .agg(F.avg(F.col(label).cast("double")).alias("label"))
    )
    return features.join(known, "doc_id")
