"""Document quality from text statistics.

A Gaussian kernel over about twenty statistics of a text (symbol shares, word
repetition, line repetition and so on) is approximated with random Fourier
features. A ridge regression on those features is solved from its normal
equations, which every task sums over its own rows, so fitting reads each
labelled row once and keeps one small matrix per task. Isotonic calibration on
labelled rows that the regression didn't see turns its output into a score.

Whole texts are read. Null and empty texts have statistics too (all zero) and
are scored like any other text.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tenurelens.llm.calibration import Calibration, fit_calibration
from tenurelens.llm.folds import in_fold, with_labels
from tenurelens.session import materialize, table_path

FEATURES = 256
RIDGE = 1.0
KEEP_FROM = 0.3

_BYTES = np.arange(256)
_GROUPS = np.stack(
    [
        (_BYTES >= 65) & (_BYTES <= 90),
        (_BYTES >= 97) & (_BYTES <= 122),
        (_BYTES >= 48) & (_BYTES <= 57),
        (_BYTES == 32) | ((_BYTES >= 9) & (_BYTES <= 13)),
        np.isin(_BYTES, list(b".,;:'\"-()")),
        np.isin(_BYTES, list(b"!?")),
        np.isin(_BYTES, list(b"#$%&*+=@^~<>\\_`")),
        np.isin(_BYTES, list(b"|/[]{}")),
        _BYTES >= 128,
    ]
).astype(float)


def text_statistics(text: str) -> list[float]:
    """The statistics of one text, in fixed order; all zero for a text without words."""
    words = text.split()
    if not words:
        return [0.0] * (len(_GROUPS) + 11)
    counts = np.bincount(np.frombuffer(text.encode("utf-8", "replace"), dtype=np.uint8), minlength=256)
    size, n = counts.sum(), len(words)
    shares = counts[counts > 0] / size
    kinds = Counter(words)
    lines = [line for line in text.split("\n") if line]
    lengths = np.fromiter(map(len, words), dtype=np.int64, count=n)
    return [
        *np.sqrt(_GROUPS @ counts / size).tolist(),
        float(np.log1p(size)),
        float(np.log1p(n)),
        float(-(shares * np.log2(shares)).sum()),
        float(lengths.mean()),
        float(np.log1p(lengths.max())),
        float((lengths > 20).mean()),
        len(kinds) / n,
        len(kinds) / n**0.5,
        max(kinds.values()) / n,
        sum(map(eq, words, words[1:])) / n,
        len(set(lines)) / max(len(lines), 1),
    ]


def statistics_of(text: Column) -> Column:
    """``text_statistics`` of a text column as an array of doubles."""

    def statistics(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            rows = [text_statistics(t or "") for t in batch.to_pylist()]
            yield pa.array(rows, pa.list_(pa.float64()))

    return F.arrow_udf(statistics, "array<double>")(text.cast("string"))


@dataclass
class QualityModel:
    """Everything needed to score statistics; a few hundred kilobytes at most."""

    centre: np.ndarray
    scale: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    calibration: Calibration

    def fourier(self, statistics: np.ndarray) -> np.ndarray:
        """Random Fourier features of standardised statistics, with a constant last."""
        standard = np.clip((statistics - self.centre) / self.scale, -6, 6)
        waves = np.cos(standard @ self.directions + self.phases) * (2 / len(self.phases)) ** 0.5
        return np.hstack([waves, np.ones((len(waves), 1))])

    def raw(self, statistics: np.ndarray) -> np.ndarray:
        return np.clip(self.fourier(statistics) @ self.weights, -1, 2)


def _normal_equations(labelled: DataFrame, model: QualityModel) -> tuple[np.ndarray, np.ndarray]:
    """``X'X`` and ``X'y`` over all rows ``statistics, label``.

    Each task sends its own sums, one row per matrix row; Spark adds them up by
    matrix row, and the driver gets one fixed-size matrix.
    """

    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = 0.0
        for batch in batches:
            if len(batch):
                x = model.fourier(np.stack(batch["statistics"].to_numpy()))
                total = total + x.T @ np.hstack([x, batch["label"].to_numpy()[:, None]])
        if np.ndim(total):
            yield pd.DataFrame({"at": np.arange(len(total)), "sums": total.tolist()})

    def add(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"at": [key[0]], "sums": [np.sum(np.stack(rows["sums"].to_numpy()), axis=0).tolist()]})

    schema = "at int, sums array<double>"
    rows = labelled.mapInPandas(sums, schema).groupBy("at").applyInPandas(add, schema).orderBy("at").collect()
    table = np.array([r["sums"] for r in rows])
    return table[:, :-1], table[:, -1]


def fit_quality(
    labelled: DataFrame, features: int = FEATURES, ridge: float = RIDGE, width: float = 3.0, seed: int = 7
) -> QualityModel | None:
    """Fit the classifier on rows ``doc_id, statistics, label`` (label from 0 to 1).

    A quarter of the rows only calibrates. ``width`` is the kernel's width in
    standard deviations of a statistic. Gives None if no row is left to fit on.
    """
    calibrates = in_fold("doc_id", 4, 1)
    fitting = labelled.where(~calibrates).select("statistics", "label")
    spread = (
        fitting.select(F.posexplode("statistics").alias("at", "value"))
        .groupBy("at")
        .agg(F.avg("value").alias("centre"), F.stddev_pop("value").alias("scale"))
        .orderBy("at")
        .collect()
    )
    if not spread:
        return None
    random = np.random.default_rng(seed)
    scale = np.array([r["scale"] for r in spread])
    model = QualityModel(
        centre=np.array([r["centre"] for r in spread]),
        scale=np.where(scale > 1e-9, scale, 1.0),
        directions=random.normal(size=(len(spread), features)) / width,
        phases=random.uniform(0, 2 * np.pi, features),
        weights=np.zeros(features + 1),
        calibration=Calibration([0.0], [0.5]),
    )
    squares, products = _normal_equations(fitting, model)
    penalty = np.eye(len(squares)) * ridge
    penalty[-1, -1] = 1e-6
    model.weights = np.linalg.solve(squares + penalty, products)
    held = labelled.where(calibrates)
    rows = held if held.head(1) else labelled
    model.calibration = fit_calibration(
        rows.select(_scored(F.col("statistics"), model, calibrated=False).alias("raw"), "label"), -1.0, 2.0
    )
    return model


def _scored(statistics: Column, model: QualityModel, calibrated: bool = True) -> Column:
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            table = batch.flatten().to_numpy(zero_copy_only=False).reshape(len(batch), -1)
            raw = model.raw(table) if len(batch) else np.zeros(0)
            yield pa.array(model.calibration.apply(raw) if calibrated else raw, pa.float64())

    return F.arrow_udf(score, "double")(statistics)


def quality_score(statistics: Column, model: QualityModel | None) -> Column:
    """The score of a text from its statistics, 0 to 1; 0.5 for all texts without a model."""
    return _scored(statistics, model) if model else F.lit(0.5)


def score_quality(docs: DataFrame, labels: DataFrame, learn: Column) -> DataFrame:
    """Score all documents after learning from the labelled ones where ``learn`` holds.

    ``labels`` holds ``doc_id, quality``. Returns ``doc_id, score``, one row per
    input row. The texts are read once; their statistics are stored.
    """
    features = materialize(docs.select("doc_id", statistics_of(F.col("text")).alias("statistics")), "text-statistics")
    model = fit_quality(with_labels(features.where(learn), labels, "quality"))
    return features.select("doc_id", quality_score(F.col("statistics"), model).alias("score"))


def quality_scores_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document's quality; a fifth of the documents is never learned from."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    labels = spark.read.parquet(table_path(tables_dir, "labels"))
    held_out = in_fold("doc_id", 5, 0)
    return score_quality(docs, labels, ~held_out).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= KEEP_FROM).cast("int").alias("predicted"),
    )
