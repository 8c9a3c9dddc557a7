"""Isotonic calibration of scores from binned label means.

The labelled scores are summed into a fixed number of equal-width bins by
Spark, so the curve is fitted on the driver from at most ``BINS`` rows,
however many labels there are.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BINS = 512


def monotone_means(means: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Pool adjacent violators: the non-decreasing means closest to the given ones."""
    blocks: list[list[float]] = []
    for mean, weight in zip(means, weights):
        blocks.append([float(mean), float(weight), 1])
        while len(blocks) > 1 and blocks[-2][0] >= blocks[-1][0]:
            m2, w2, n2 = blocks.pop()
            m1, w1, n1 = blocks.pop()
            blocks.append([(m1 * w1 + m2 * w2) / (w1 + w2), w1 + w2, n1 + n2])
    return np.repeat([b[0] for b in blocks], [b[2] for b in blocks])


class Calibration:
    """A non-decreasing map from raw scores to the share of positive labels."""

    def __init__(self, points: list[float], values: list[float]):
        self.points = points
        self.values = values

    def apply(self, raw: np.ndarray) -> np.ndarray:
        return np.interp(raw, self.points, self.values)


def bin_of(score: Column, low: float, high: float) -> Column:
    """The number of the equal-width bin that holds ``score``; ends take what lies beyond."""
    width = (high - low) / BINS or 1.0
    return F.least(F.greatest(F.floor((score - low) / width), F.lit(0)), F.lit(BINS - 1)).cast("int")


def fit_calibration(scored: DataFrame, low: float, high: float, prior: float = 0.5) -> Calibration:
    """Fit the curve from rows ``raw double, label double``.

    Scores lie between ``low`` and ``high``. Two pseudo-labels at the overall
    mean are spread into every block, so an end block of few labels doesn't
    claim certainty. Without any label the curve is the constant ``prior``.
    """
    rows = (
        scored.where("raw is not null and label is not null")
        .groupBy(bin_of(F.col("raw"), low, high).alias("bin"))
        .agg(F.avg("raw").alias("raw"), F.avg("label").alias("mean"), F.count("*").alias("n"))
        .orderBy("bin")
        .collect()
    )
    if not rows:
        return Calibration([0.0], [prior])
    weights = np.array([r["n"] for r in rows], dtype=float)
    means = np.array([r["mean"] for r in rows])
    fitted = monotone_means(means, weights)
    overall = float((means * weights).sum() / weights.sum())
    for level in np.unique(fitted):
        block = fitted == level
        fitted[block] = (level * weights[block].sum() + 2 * overall) / (weights[block].sum() + 2)
    return Calibration([float(r["raw"]) for r in rows], [float(v) for v in np.clip(monotone_means(fitted, weights), 0, 1)])
