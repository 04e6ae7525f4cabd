"""Whitening of embeddings: uncorrelated components of variance one, by distributed block matrices.

Centred vectors become the rows of a BlockMatrix. Multiplied by its own transpose it gives
the scatter, a small matrix whose eigenvectors the driver finds; multiplied by these, scaled,
it gives the whitened vectors.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import Matrices
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tidewater.llm.shared import stored, table

BLOCK = 1024
#: Row blocks that one task multiplies before their products are added up.
BLOCKS_PER_TASK = 32
#: Entries are counted in steps of 1/1024 and moved up, so that sums over them are exact.
STEPS, SHIFT = 1024, 100_000
#: Components with less than this part of the largest variance are noise and can't be scaled to one.
LEAST_VARIANCE = 1e-10
WHITENED = "vec_id long, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"


def gram(m: BlockMatrix) -> np.ndarray:
    """The transpose of ``m`` times ``m``, which has few columns.

    The product is a single block. Python's ``multiply`` would send all rows to its one
    task, so the rows are split here as the method behind it allows.
    """
    splits = -(-m.numRowBlocks // BLOCKS_PER_TASK)
    product = m.transpose()._java_matrix_wrapper.call("multiply", m._java_matrix_wrapper._java_model, splits)
    return BlockMatrix(product, m.colsPerBlock, m.colsPerBlock).toLocalMatrix().toArray()


def whole_steps(vectors: DataFrame) -> DataFrame:
    """vec_id and ``x``, the entries as whole numbers of steps, of all vectors that can be used."""
    usable = F.forall("embedding", lambda c: c.isNotNull() & (F.abs(c.cast("double")) < 2.0 ** 40))  # not NaN, which is above all
    rows = vectors.where(F.coalesce(usable, F.lit(False)))
    common = rows.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), F.desc("n")).first()
    return (rows.where(F.size("embedding") == (common["n"] if common else 0))
            .select(F.col("vec_id").cast("long"), F.transform("embedding", lambda c: F.floor(c.cast("double") * STEPS) + SHIFT).alias("x")))


def whiten(vectors: DataFrame, components: int = 8) -> DataFrame:
    """The first ``components`` whitened components of every vector, fitted on all of them.

    ``vectors`` has vec_id and embedding, an array of numbers. Vectors take no part if they
    are null, hold a null, non-finite or huge (2^40) entry, or differ in length from most
    others. Repeated rows count as often as they occur; further columns are left out. Returns
    per vector and component (from 1, by falling variance): n (vectors), deviation (sum
    over dimensions of (n x - sum)^2, exact), whitened, explained (the component's part of the
    whole variance) and identity_error (largest entry of the whitened components' covariance,
    less the identity). A component without variance is left out, so equal vectors, a single
    one or none give no rows.
    """
    spark = vectors.sparkSession
    rows = stored(whole_steps(vectors).withColumn("row", F.monotonically_increasing_id()).withColumn("task", F.shiftright("row", 33)), "whole-steps")
    # Two numbers per dimension and one row per task; both stay small however many vectors there are.
    sums = [r["s"] for r in rows.select(F.posexplode("x").alias("i", "x")).groupBy("i").agg(F.sum("x").alias("s")).orderBy("i").collect()]
    tasks = rows.groupBy("task").agg(F.min("row").alias("first"), F.count("*").alias("size"))
    before = F.coalesce(F.sum("size").over(W.partitionBy(F.lit(0)).orderBy("task").rowsBetween(W.unboundedPreceding, -1)), F.lit(0))
    n = rows.count()
    if not sums:
        return spark.createDataFrame([], WHITENED)
    total = F.array(*map(F.lit, sums))
    numbered = rows.join(tasks.select("task", (before - F.col("first")).alias("shift")), "task").select("vec_id", "x", (F.col("row") + F.col("shift")).alias("index"))

    centred = numbered.select("index", array_to_vector(F.zip_with("x", total, lambda x, s: x - s / F.lit(float(n)))).alias("vector"))
    matrix = IndexedRowMatrix(MLUtils.convertVectorColumnsFromML(centred, "vector"), n, len(sums)).toBlockMatrix(BLOCK, BLOCK)
    variances, directions = np.linalg.eigh(gram(matrix) / n)
    found = [i for i in np.argsort(-variances)[:components] if variances[i] > LEAST_VARIANCE * variances.max()]
    if not found or variances.max() <= 0:
        return spark.createDataFrame([], WHITENED)
    scaled = directions[:, found] / np.sqrt(variances[found])
    blocks = [((i // BLOCK, 0), Matrices.dense(*part.shape, part.ravel("F"))) for i in range(0, len(sums), BLOCK) if len(part := scaled[i:i + BLOCK])]
    white = matrix.multiply(BlockMatrix(spark.sparkContext.parallelize(blocks, len(blocks)), BLOCK, BLOCK, len(sums), len(found)))
    error = float(np.abs(gram(white) / n - np.eye(len(found))).max())

    # The rows as a DataFrame, without a Python object for each.
    projected = callMLlibFunc("getIndexedRows", white.toIndexedRowMatrix()._java_matrix_wrapper._java_model)
    explained = F.array(*(F.lit(float(variances[i] / variances.sum())) for i in found))
    deviation = F.aggregate(F.zip_with("x", total, lambda x, s: (x * F.lit(n) - s).cast("decimal(19,0)")), F.lit(0).cast("decimal(38,0)"),
                            lambda a, d: (a + d * d).cast("decimal(38,0)"))
    return (numbered.select("index", "vec_id", deviation.alias("deviation")).join(projected, "index")
            .select("vec_id", "deviation", F.posexplode(vector_to_array("vector")).alias("i", "whitened"))
            .select("vec_id", (F.col("i") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
                    explained[F.col("i")].alias("explained"), F.lit(error).alias("identity_error")))


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The first eight whitened components of all embeddings. A deviation beyond 64 bits is null."""
    return whiten(table(spark, root, "embeddings")).withColumn("deviation", F.expr("try_cast(deviation as long)"))
