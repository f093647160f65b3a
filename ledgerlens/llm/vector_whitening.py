"""Whitening of vectors with distributed block matrices.

Vectors are whole numbers on a grid, so their sums are exact in any order. The distinct ones,
centred and indexed, form a block matrix; its transpose times itself gives the scatter matrix, which
is small. The eigenvectors of that, scaled, are the whitening matrix, and multiplying all centred
rows by it projects them.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.mllib.linalg import Matrices
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from ledgerlens.llm.storage import stored

GRID_STEPS = 64
GRID_ORIGIN = 1_000_000
COMPONENTS = 16
ROWS_PER_BLOCK = 1024
#: Blocks that one task multiplies; their products are then added up.
BLOCKS_PER_TASK = 16
#: Larger entries have no place on the grid: sums over them could exceed a long.
LARGEST_ENTRY = 1e6


def on_grid(vectors: DataFrame, column: str = "embedding") -> DataFrame:
    """Add ``x``, each entry in steps of 1/64, shifted so that usual entries are positive. Rows whose
    vector is null, or holds null, non-finite or huge entries, are left out."""
    usable = F.forall(column, lambda c: F.coalesce(F.abs(c.cast("double")) <= LARGEST_ENTRY, F.lit(False)))
    step = F.transform(column, lambda c: F.floor(GRID_STEPS * c.cast("double")) + GRID_ORIGIN)
    return vectors.filter(F.col(column).isNotNull() & usable).withColumn("x", step)


def _numbered(df: DataFrame, name: str) -> DataFrame:
    """``df``, stored once, with a gapless ``index`` from 0."""
    part = F.spark_partition_id().cast("long")
    rows = stored(df.withColumns({"_part": part, "_row": F.monotonically_increasing_id().bitwiseAND(
        F.lit((1 << 33) - 1))}), name)
    parts = rows.groupBy("_part").agg(F.count("*").alias("_rows"))
    before = F.sum("_rows").over(W.orderBy("_part").rowsBetween(W.unboundedPreceding, -1))
    parts = parts.select("_part", F.coalesce(before, F.lit(0)).alias("_before"))
    return rows.join(F.broadcast(parts), "_part").withColumn(
        "index", F.col("_before") + F.col("_row")).drop("_part", "_row", "_before")


def _centred(rows: DataFrame, n: int, sums: list[int]) -> BlockMatrix:
    """The rows of ``x`` minus the mean, as blocks. Whole numbers are subtracted before dividing."""
    offset = F.zip_with("x", F.array(*map(F.lit, sums)), lambda x, s: (x * n - s).cast("double") / n)
    indexed = MLUtils.convertVectorColumnsFromML(
        rows.select("index", array_to_vector(offset).alias("vector")), "vector")
    return IndexedRowMatrix(indexed, 0, len(sums)).toBlockMatrix(ROWS_PER_BLOCK, len(sums))


def _scatter(blocks: BlockMatrix) -> np.ndarray:
    """The transpose of ``blocks`` times itself.

    All products add up to one block, and Spark would gather them in one task. Its multiplication can
    split the shared dimension among tasks; PySpark doesn't pass that argument on.
    """
    splits = -(-blocks.numRowBlocks // BLOCKS_PER_TASK)
    product = blocks.transpose()._java_matrix_wrapper.call(
        "multiply", blocks._java_matrix_wrapper._java_model, splits)
    return BlockMatrix(product, blocks.colsPerBlock, blocks.colsPerBlock).toLocalMatrix().toArray()


def _times(spark: SparkSession, blocks: BlockMatrix, matrix: np.ndarray) -> BlockMatrix:
    """``blocks`` times a small matrix."""
    one = ((0, 0), Matrices.dense(*matrix.shape, matrix.ravel("F").tolist()))
    return blocks.multiply(BlockMatrix(spark.sparkContext.parallelize([one], 1), *matrix.shape))


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Project every vector (``vec_id`` and ``x``, an array of longs) on the leading principal
    components of the distinct vectors, each scaled to variance 1.

    Returns one row per vector and ``component`` (from 1, by falling variance): ``n`` distinct
    vectors, ``deviation`` (sum over dimensions of ``(n * x - S) ** 2`` for the column sums ``S``, a
    whole decimal), the ``whitened`` coordinate, the component's share ``explained`` of all variance,
    and ``identity_error``, the largest entry of the whitened distinct vectors' covariance minus the
    identity. Repeated rows and ids have rows each. Vectors shorter than the longest are left out. A
    component without variance has null coordinates and explains 0. An empty table gives an empty one.
    """
    spark = vectors.sparkSession
    rows = _numbered(vectors.select("vec_id", "x"), "grid_vectors")
    size = rows.agg(F.max(F.size("x"))).first()[0] or 0
    rows = rows.filter(F.size("x") == size)
    fit = _numbered(rows.select("x").distinct(), "distinct_vectors")
    # One row per dimension comes to the driver, as do matrices of dimensions by dimensions.
    entries = fit.select(F.posexplode("x")).groupBy("pos").agg(F.sum("col").alias("s"), F.count("*").alias("n"))
    found = entries.orderBy("pos").collect()
    schema = ("vec_id {}, component int, n long, deviation decimal(38,0), whitened double, "
              "explained double, identity_error double").format(vectors.schema["vec_id"].dataType.simpleString())
    if not found:
        return spark.createDataFrame([], schema)
    n, sums = found[0]["n"], [r["s"] for r in found]

    centred = _centred(fit, n, sums)
    covariance = _scatter(centred) / n
    variance, axes = np.linalg.eigh(covariance)
    variance, axes = variance[::-1][:components], axes[:, ::-1][:, :components]
    varies = variance > variance[0] * size * np.finfo(float).eps
    explained = np.where(varies, variance / max(np.trace(covariance), np.finfo(float).tiny), 0.0)
    whitening, error = axes[:, varies] / np.sqrt(variance[varies]), 0.0
    coordinates = F.array_repeat(F.lit(None).cast("double"), int((~varies).sum()))
    if varies.any():
        fitted = _scatter(_times(spark, centred, whitening)) / n
        error = float(np.abs(fitted - np.eye(len(fitted))).max())
        projected = _times(spark, _centred(rows, n, sums), whitening).toIndexedRowMatrix().rows.map(
            lambda r: (r.index, r.vector.toArray().tolist()))
        rows = rows.join(spark.createDataFrame(projected, "index long, projected array<double>"), "index")
        coordinates = F.concat("projected", coordinates)
    apart = F.zip_with("x", F.array(*map(F.lit, sums)), lambda x, s: (x * n - s).cast("decimal(19,0)"))
    deviation = F.aggregate(apart, F.lit(0).cast("decimal(38,0)"),
                            lambda total, d: (total + d * d).cast("decimal(38,0)"))
    return rows.select("vec_id", deviation.alias("deviation"), F.posexplode(coordinates).alias("pos", "whitened")).select(
        "vec_id", (F.col("pos") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        F.array(*map(F.lit, explained.tolist()))[F.col("pos")].alias("explained"),
        F.lit(error).alias("identity_error"))
