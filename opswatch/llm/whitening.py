"""Whitening of embeddings on MLlib's distributed block matrices.

The centred rows form a BlockMatrix.  Its transpose times itself is the
scatter matrix, which is small and decomposed on the driver; the blocks times
the whitening matrix are the result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from itertools import groupby

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.mllib.linalg import DenseMatrix
from pyspark.mllib.linalg.distributed import BlockMatrix
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from opswatch.llm.common import saved

COMPONENTS = 32
# Rows in a block, and blocks whose products one task adds up.
BLOCK_ROWS, BLOCKS_PER_TASK = 1_024, 32
WHITENED = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"


def numbered(rows: DataFrame) -> DataFrame:
    """The rows with ``index``, computed once.

    Rows are counted from 0 within a partition of the input, and every
    partition begins a new block, so blocks need no shuffle.
    """
    marked = saved(rows.withColumn("mark", F.monotonically_increasing_id()))
    part, before = F.shiftright("mark", 33), Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each partition of the input.
    sizes = marked.groupBy(part.alias("part")).agg((F.ceil(F.count("*") / BLOCK_ROWS) * BLOCK_ROWS).alias("places"))
    starts = sizes.select("part", F.coalesce(F.sum("places").over(before), F.lit(0)).alias("start"))
    place = F.col("start") + F.col("mark") - F.shiftleft("part", 33)
    return marked.join(F.broadcast(starts), part == F.col("part")).withColumn("index", place).drop("mark", "part", "start")


def blocks(rows: DataFrame, values: Column, width: int) -> RDD:
    """The arrays ``values`` of numbered rows as (block number, matrix); places without a row hold zeros."""

    def fill(part: Iterator[Row]) -> Iterator[tuple[int, DenseMatrix]]:
        for number, members in groupby(part, lambda row: row["index"] // BLOCK_ROWS):
            block = np.zeros((BLOCK_ROWS, width), order="F")
            for row in members:
                block[row["index"] % BLOCK_ROWS] = row["values"]
            yield number, DenseMatrix(BLOCK_ROWS, width, block.ravel("F"))

    return rows.select("index", values.alias("values")).rdd.mapPartitions(fill)


def scatter(parts: RDD, count: int, width: int) -> np.ndarray:
    """The transpose of all rows times the rows, added up in many tasks."""
    tall = BlockMatrix(parts.map(lambda part: ((part[0], 0), part[1])), BLOCK_ROWS, width, count * BLOCK_ROWS, width)
    tall.persist(StorageLevel.MEMORY_AND_DISK)
    # Python's multiply() cannot split the inner dimension, which here has all the rows; the JVM method can.
    product = tall.transpose()._java_matrix_wrapper.call("multiply", tall._java_matrix_wrapper._java_model, 1 + count // BLOCKS_PER_TASK)
    return BlockMatrix(product, width, width).toLocalMatrix().toArray()


def projected(parts: RDD, count: int, matrix: np.ndarray) -> DataFrame:
    """All rows times a matrix: index, whitened.

    MLlib deals the blocks of a product to tasks as a square grid.  So the
    blocks of rows are laid out as a square, and the matrix repeats along a
    diagonal: each block meets it once, and the work spreads evenly.
    """
    side, (width, columns) = math.isqrt(count - 1) + 1, matrix.shape
    square = BlockMatrix(parts.map(lambda part: (divmod(part[0], side), part[1])), BLOCK_ROWS, width, side * BLOCK_ROWS, side * width)
    factor = DenseMatrix(width, columns, matrix.ravel("F"))
    diagonal = parts.context.parallelize(range(side), 1 + count // BLOCKS_PER_TASK).map(lambda i: ((i, i), factor))
    product = square.multiply(BlockMatrix(diagonal, width, columns, side * width, side * columns))

    def rows(part: tuple[tuple[int, int], DenseMatrix]) -> Iterator[tuple[int, list[float]]]:
        (i, j), block = part
        return enumerate(block.toArray().tolist(), (i * side + j) * BLOCK_ROWS)

    return SparkSession.active().createDataFrame(product.blocks.flatMap(rows), "index long, whitened array<double>", verifySchema=False)


def totals(rows: DataFrame, column: str, width: int) -> list:
    """The sum of an array column at each place."""
    sums = rows.select(F.posexplode(column).alias("place", "value")).groupBy("place").agg(F.sum("value").alias("total"))
    by_place = {row["place"]: row["total"] for row in sums.collect()}
    return [by_place[i] for i in range(width)]


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Principal components of all vectors, each scaled to a variance of one and free of correlation.

    ``vectors`` has vec_id and vector, an array of whole numbers below 2^40 in
    size.  Returns one row for each vector and component, up to ``components``
    of them, by falling variance: vec_id, component (from 1), n (vectors),
    deviation (the vector's exact squared distance from the mean, times n^2;
    null where a long cannot hold it), whitened, explained (the component's
    share of all variance) and identity_error (how far the covariance of the
    result is from the identity, at most).

    Components without any variance have a null ``whitened`` value.  Null and
    empty vectors, and those with a null in them, are left out.  Each length
    of vectors is whitened on its own.  Repeated rows count as often as they
    occur, and further columns are ignored.
    """
    usable = vectors.where(F.forall("vector", lambda x: x.isNotNull()) & (F.size("vector") > 0)).select("vec_id", "vector")
    lengths = sorted(row[0] for row in usable.select(F.size("vector")).distinct().collect())
    parts = [whiten_length(usable.where(F.size("vector") == length), length, min(length, components)) for length in lengths]
    return reduce(DataFrame.union, parts) if parts else vectors.sparkSession.createDataFrame([], WHITENED)


def whiten_length(vectors: DataFrame, length: int, components: int) -> DataFrame:
    rows = numbered(vectors)
    n, last = rows.agg(F.count("*"), F.max("index")).first()
    count = last // BLOCK_ROWS + 1
    sums = F.lit(totals(rows, "vector", length))
    # n times the distance from the mean is a whole number, so centring loses nothing.
    distance = F.zip_with("vector", sums, lambda x, total: x * n - total)
    squares = F.aggregate(distance, F.lit(0).cast("decimal(38,0)"), lambda total, d: (total + d.cast("decimal(19,0)") * d).cast("decimal(38,0)"))
    centred = blocks(rows, F.transform(distance, lambda d: d / F.lit(float(n))), length)

    variance, directions = np.linalg.eigh(scatter(centred, count, length) / n)
    variance, directions = np.maximum(variance[::-1], 0), directions[:, ::-1]
    varied = variance[:components] > variance[0] * length * np.finfo(float).eps
    scale = np.where(varied, 1 / np.sqrt(np.where(varied, variance[:components], 1)), 0)
    result = saved(rows.select("index").join(projected(centred, count, directions[:, :components] * scale), "index"))

    means = F.lit([total / n for total in totals(result, "whitened", components)])
    again = numbered(result.select("whitened"))
    places = again.agg(F.max("index")).first()[0] // BLOCK_ROWS + 1
    covariance = scatter(blocks(again, F.zip_with("whitened", means, lambda x, mean: x - mean), components), places, components) / n
    error = float(np.abs(covariance - np.diag(varied)).max())
    explained = F.lit([float(v / variance.sum()) if variance.sum() else 0.0 for v in variance[:components]])
    return (
        rows.select("index", "vec_id", squares.try_cast("long").alias("deviation"))
        .join(result, "index")
        .select("vec_id", "deviation", F.posexplode("whitened").alias("place", "value"))
        .select(
            "vec_id",
            (F.col("place") + 1).alias("component"),
            F.lit(n).cast("long").alias("n"),
            "deviation",
            F.when(F.get(F.lit(varied.tolist()), F.col("place")), F.col("value")).alias("whitened"),
            F.get(explained, F.col("place")).alias("explained"),
            F.lit(error).alias("identity_error"),
        )
    )
