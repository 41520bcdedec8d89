"""Whitening of embeddings with distributed block matrices.

The centred vectors are laid out as an MLlib ``BlockMatrix``. Multiplying it by
its own transpose gives the scatter matrix, whose eigenvectors are found on the
driver (it has one row and column per dimension, however many vectors there
are). A second multiplication projects all vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import Matrices, MatrixUDT
from pyspark.mllib.linalg.distributed import BlockMatrix
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import LongType, StructField, StructType

from supportlens.llm.shared import Workspace, broadcast_if_small

ROWS_PER_BLOCK = 1024
#: So many blocks of rows are multiplied by one task; the small products are added up afterwards.
BLOCKS_PER_TASK = 16
#: Vectors that make up more than one row in so many reach their rows by broadcast, as no single task could take them.
COMMON = 1000

_BLOCK = StructType([StructField("place", StructType([StructField("row", LongType()), StructField("column", LongType())])),
                     StructField("matrix", MatrixUDT())])


def _numbered(df: DataFrame, work: Workspace, name: str) -> DataFrame:
    """``df``, written to the shared folder, with a ``block`` of at most ROWS_PER_BLOCK rows and a ``place`` in it."""
    part = F.spark_partition_id()
    place = F.monotonically_increasing_id() - F.shiftleft(part.cast("bigint"), 33)
    rows = work.keep(df.select("*", part.alias("part"), place.alias("place")), name)
    sizes = sorted((r["part"], r["count"]) for r in rows.groupBy("part").count().collect())  # one row per partition
    starts = np.cumsum([0, *[-(-n // ROWS_PER_BLOCK) for _, n in sizes]]).tolist()
    offsets = rows.sparkSession.createDataFrame([(p, s) for (p, _), s in zip(sizes, starts)], "part int, start bigint")
    block = F.col("start") + F.floor(F.col("place") / ROWS_PER_BLOCK)
    return rows.join(F.broadcast(offsets), "part").select(*df.columns, block.alias("block"), (F.col("place") % ROWS_PER_BLOCK).alias("place"))


def _centred_block(means: np.ndarray):
    def build(rows: pa.Table) -> pa.Table:
        values = np.zeros((ROWS_PER_BLOCK, len(means)))
        x = rows["x"].combine_chunks().flatten().to_numpy().reshape(-1, len(means))
        values[rows["place"].to_numpy()] = x - means
        matrix = {"type": 1, "numRows": len(values), "numCols": len(means), "values": values.ravel(), "isTransposed": True}
        return pa.Table.from_pylist([{"place": {"row": rows["block"][0].as_py(), "column": 0}, "matrix": matrix}], to_arrow_schema(_BLOCK))

    return build


def _block_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(block, place, whitened) of the blocks of a matrix."""
    for batch in batches:
        for place, matrix in zip(batch.column(0), batch.column(1)):
            shape = matrix["numRows"].as_py(), matrix["numCols"].as_py()
            values = matrix["values"].values.to_numpy().reshape(shape, order="C" if matrix["isTransposed"].as_py() else "F")
            offsets = np.arange(0, values.size + 1, shape[1], dtype=np.int32)
            yield pa.RecordBatch.from_arrays([
                pa.array(np.full(shape[0], place[0].as_py())), pa.array(np.arange(shape[0])),
                pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.ravel()))], ["block", "place", "whitened"])


def _scatter(blocks: BlockMatrix) -> np.ndarray:
    """The product of the transposed matrix and the matrix itself, summed over groups of row blocks."""
    splits = max(1, blocks.numRowBlocks // BLOCKS_PER_TASK)
    # The Python method has no parameter for the splits; without them one task would multiply all rows.
    product = blocks.transpose()._java_matrix_wrapper.call("multiply", blocks._java_matrix_wrapper._java_model, splits)
    return BlockMatrix(product, blocks.colsPerBlock, blocks.colsPerBlock).toLocalMatrix().toArray()


def _deviation(n: int, sums: list[int]) -> Column:
    """Squared distance from the mean, times n squared, in whole numbers; null where it leaves the range of a long."""
    terms = F.transform("x", lambda v, i: F.try_subtract(F.try_multiply(F.lit(n).cast("bigint"), v), F.get(F.lit(sums).cast("array<bigint>"), i)))
    return F.aggregate(terms, F.lit(0).cast("bigint"), lambda total, t: F.try_add(total, F.try_multiply(t, t)))


def whitened_vectors(vectors: DataFrame, components: int = 16, steps: int = 64, id_col: str = "vec_id",
                     vector_col: str = "embedding") -> DataFrame:
    """Every vector projected on the main components of all vectors, each scaled to variance 1.

    Entries are rounded down to whole ``steps`` of 1, so that equal vectors are
    found and sums are exact. The mean and the components are those of the
    distinct vectors, so copies have no extra weight; covariances are divided
    by their number ``n``. Components come by falling variance, with either sign;
    those without variance beyond rounding error are left out.

    Rows whose vector is null or has a null, infinite or NaN entry are not
    returned. Shorter vectors are filled up with zeros to the length of the longest.
    Repeated rows and ids are returned as often as they come; other columns are not read. An
    empty table, or one with a single distinct vector, gives no rows.

    Returns ``id_col``, n, deviation (the sum over dimensions of (n * x - sum) squared), whitened and explained
    (one entry per component: coordinate, and share of the total variance) and identity_error (the largest
    difference between the covariance of the whitened distinct vectors and the identity).
    """
    spark, work = vectors.sparkSession, Workspace(vectors.sparkSession, "whitening")
    finite = F.forall(vector_col, lambda c: F.coalesce(F.abs(c.cast("double")) < float("inf"), F.lit(False)))
    x = F.transform(vector_col, lambda c: F.floor(c.cast("double") * steps))
    rows = work.keep(vectors.where(finite).select(F.col(id_col).alias("id"), x.alias("x")), "rows")
    lengths = rows.agg(F.min(F.size("x")), F.max(F.size("x")), F.count("*")).first()
    shortest, width, total = lengths[0] or 0, lengths[1] or 0, lengths[2]
    kind = vectors.schema[id_col].dataType.simpleString()
    nothing = spark.createDataFrame([], f"`{id_col}` {kind}, n bigint, deviation bigint, whitened array<double>, explained array<double>, identity_error double")
    if not width:
        return nothing
    if shortest < width:
        rows = rows.withColumn("x", F.transform(F.sequence(F.lit(0), F.lit(width - 1)), lambda i: F.coalesce(F.get("x", i), F.lit(0).cast("bigint"))))

    distinct = _numbered(rows.groupBy("x").agg(F.count("*").alias("times")), work, "distinct")
    n, *sums = distinct.agg(F.count("*"), *[F.sum(F.get("x", F.lit(i))) for i in range(width)]).first()
    built = distinct.select("block", "place", "x").groupBy("block").applyInArrow(_centred_block(np.array(sums) / n), _BLOCK)
    built = callMLlibFunc("createBlockMatrix", work.keep(built, "blocks"), ROWS_PER_BLOCK, width, 0, 0)  # 0: sizes follow from the blocks
    blocks = BlockMatrix(built, ROWS_PER_BLOCK, width)

    variances, directions = np.linalg.eigh(_scatter(blocks) / n)
    variances, directions = variances[::-1], directions[:, ::-1]
    spread = float(variances.clip(0).sum())
    found = int((variances[:components] > spread * width * 1e-14).sum())
    if not found:
        return nothing
    whitening = directions[:, :found] / np.sqrt(variances[:found])
    local = Matrices.dense(width, found, whitening.ravel(order="F").tolist())
    projected = blocks.multiply(BlockMatrix(spark.sparkContext.parallelize([((0, 0), local)], 1), width, found))
    error = float(np.abs(_scatter(projected) / n - np.eye(found)).max())
    coordinates = callMLlibFunc("getMatrixBlocks", projected._java_matrix_wrapper._java_model)
    coordinates = coordinates.mapInArrow(_block_rows, "block bigint, place bigint, whitened array<double>")
    known = distinct.join(coordinates, ["block", "place"]).select("x", "times", _deviation(n, sums).alias("deviation"), "whitened")
    known = work.keep(known, "known")

    common = known.where(F.col("times") * COMMON > total)
    others = rows.join(F.broadcast(common.select("x")), "x", "left_anti")
    matched = rows.join(F.broadcast(common), "x").unionByName(
        others.join(broadcast_if_small(known.where(F.col("times") * COMMON <= total), 8 * (width + found) + 64), "x"))
    return matched.select(
        F.col("id").alias(id_col), F.lit(n).cast("bigint").alias("n"), "deviation", "whitened",
        F.lit((variances[:found] / spread).tolist()).alias("explained"), F.lit(error).alias("identity_error"))
