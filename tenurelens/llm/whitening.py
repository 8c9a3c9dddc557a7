"""Whitening of vectors: uncorrelated components of variance one.

Centred vectors are the rows of a distributed block matrix. Its transpose times
itself is the scatter matrix, which is as small as the vectors are long; its
eigenvectors, scaled by their eigenvalues' roots, make the whitening matrix, and
the block matrix times that gives every row's components.

Vectors that are null, empty or hold null or non-finite entries take no part, nor
do vectors of another length than most have.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import DenseMatrix
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenurelens.session import materialize

COMPONENTS = 16
#: Rows of one block; a task multiplies a few blocks at a time.
BLOCK_ROWS = 4096
BLOCK_COLUMNS = 1024
#: Components with a smaller share of the largest variance than this are only rounding.
LEAST_SHARE = 1e-12


@dataclass(frozen=True)
class Whitening:
    """A fitted whitening: centre, variances of all components in falling order, and the projection."""

    n: int
    sums: np.ndarray
    variances: np.ndarray
    projection: np.ndarray

    @property
    def centre(self) -> np.ndarray:
        return self.sums / self.n

    @property
    def explained(self) -> np.ndarray:
        """Each kept component's share of the whole variance."""
        return self.variances[: self.projection.shape[1]] / self.variances.sum()


def usable(vector: str = "vector") -> Column:
    """Whether a vector has entries and all of them are finite numbers."""
    finite = lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))
    return F.coalesce((F.size(vector) > 0) & F.forall(F.col(vector).cast("array<double>"), finite), F.lit(False))


def common_length(rows: DataFrame, vector: str = "vector") -> int | None:
    """The length that most usable vectors have, the smallest of several; None without any."""
    found = rows.where(usable(vector)).groupBy(F.size(vector).alias("length")).count()
    most = found.orderBy(F.desc("count"), "length").first()
    return most["length"] if most else None


def with_row_numbers(rows: DataFrame, number: str = "row_number") -> tuple[DataFrame, int]:
    """Store the rows with numbers from 0 on without gaps; also returns how many there are."""
    within = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)
    stored = materialize(rows.withColumns({"_part": F.spark_partition_id(), "_within": within}), "numbered-rows")
    # One count per partition, so this is as small as the list of the write's tasks.
    starts, total = [], 0
    for part, count in stored.groupBy("_part").count().orderBy("_part").collect():
        starts.append((part, total))
        total += count
    first = rows.sparkSession.createDataFrame(starts, "_part int, _first bigint")
    numbered = stored.join(F.broadcast(first), "_part").withColumn(number, F.col("_first") + F.col("_within"))
    return numbered.drop("_part", "_within", "_first"), total


def _blocks(numbered: DataFrame, centre: np.ndarray, n: int) -> BlockMatrix:
    """The centred vectors as a block matrix."""
    middle = F.array(*[F.lit(float(v)) for v in centre])
    centred = F.zip_with(F.col("vector").cast("array<double>"), middle, lambda v, m: v - m)
    rows = numbered.select(F.col("row_number").alias("index"), array_to_vector(centred).alias("vector"))
    rows = MLUtils.convertVectorColumnsFromML(rows, "vector")
    return IndexedRowMatrix(rows, n, len(centre)).toBlockMatrix(BLOCK_ROWS, BLOCK_COLUMNS)


def _scatter(blocks: BlockMatrix) -> np.ndarray:
    """The matrix's transpose times itself.

    The rows are the dimension summed over, so it is split: each task multiplies
    some blocks of rows and only the small products are added up. Python's
    ``multiply`` has no argument for that split; the method below it does.
    """
    splits = max(1, blocks.numRows() // (4 * BLOCK_ROWS))
    product = blocks.transpose()._java_matrix_wrapper.call("multiply", blocks._java_matrix_wrapper._java_model, splits)
    return BlockMatrix(product, BLOCK_COLUMNS, BLOCK_COLUMNS).toLocalMatrix().toArray()


def covariance(vectors: DataFrame, length: int) -> tuple[int, np.ndarray, np.ndarray]:
    """Number, sums and covariance (divided by the number) of vectors of one length."""
    numbered, n = with_row_numbers(vectors.select("vector"))
    sums = numbered.select([F.sum(F.col("vector")[i]).alias(f"s{i}") for i in range(length)]).first()
    sums = np.array([float(s) for s in sums])
    return n, sums, _scatter(_blocks(numbered, sums / n, n)) / n


def fit_whitening(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Fit on the ``vector`` column; every row weighs the same. None without usable vectors.

    Fewer components come out where the vectors are shorter or vary in fewer directions.
    """
    length = common_length(vectors)
    if length is None:
        return None
    n, sums, covariances = covariance(vectors.where(usable() & (F.size("vector") == length)), length)
    variances, directions = np.linalg.eigh((covariances + covariances.T) / 2)
    variances, directions = np.maximum(variances[::-1], 0.0), directions[:, ::-1]
    kept = int((variances[:components] > LEAST_SHARE * variances[0]).sum())
    # Either sign would do; the largest entry is made positive so that refits agree.
    largest = directions[np.abs(directions).argmax(axis=0), np.arange(length)]
    directions = directions * np.where(largest < 0, -1.0, 1.0)
    return Whitening(n, sums, variances, directions[:, :kept] / np.sqrt(variances[:kept]))


def whiten(rows: DataFrame, model: Whitening) -> DataFrame:
    """The usable rows with their components as ``whitened array<double>``."""
    kept = rows.where(usable() & (F.size("vector") == len(model.sums)))
    numbered, n = with_row_numbers(kept)
    if not n or not model.projection.shape[1]:
        return numbered.drop("row_number").withColumn("whitened", F.array().cast("array<double>"))
    spark = rows.sparkSession
    length, components = model.projection.shape
    matrix = [
        ((i, 0), DenseMatrix(len(part), components, part.ravel(order="F")))
        for i, part in enumerate(np.split(model.projection, range(BLOCK_COLUMNS, length, BLOCK_COLUMNS)))
    ]
    right = BlockMatrix(spark.sparkContext.parallelize(matrix, 1), BLOCK_COLUMNS, components, length, components)
    projected = _blocks(numbered, model.centre, n).multiply(right).toIndexedRowMatrix()
    # The rows stay in Spark's own format this way; ``rows`` would turn each into a Python object.
    found = callMLlibFunc("getIndexedRows", projected._java_matrix_wrapper._java_model)
    found = found.select(F.col("index").alias("row_number"), vector_to_array("vector").alias("whitened"))
    return numbered.join(found, "row_number").drop("row_number")


def identity_error(whitened: DataFrame, components: int) -> float:
    """How far the covariance of the ``whitened`` column is from the identity, at its worst entry."""
    if not components:
        return 0.0
    found = covariance(whitened.select(F.col("whitened").alias("vector")), components)[2]
    return float(np.abs(found - np.eye(components)).max())
