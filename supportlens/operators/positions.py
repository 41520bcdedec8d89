"""Dense 1-based positions in a total order, without a single-partition window."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from supportlens.session import checkpoint_root


def with_position(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Add ``name`` = 1, 2, ... following ``order`` (which must be a total order).

    The rows are range-partitioned and sorted; each row is tagged with its
    partition and its running number inside it, and the tagged rows are
    checkpointed to the shared checkpoint folder so that every later read sees
    the same partitioning. The offset of each partition comes from a table with
    one row per partition, which is broadcast (its size is the partition
    count). No task ever holds more than one range of the rows.
    """
    checkpoint_root(df.sparkSession)
    tagged = (
        df.orderBy(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_mono", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    local = F.col("_mono") - F.shiftleft(F.col("_part").cast("long"), 33)
    return (
        tagged.join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.col("_offset") + local + 1).cast("long"))
        .drop("_part", "_mono", "_offset")
    )


def small_position(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Positions for a result already bounded by an option (a top-k of at most ``k`` rows)."""
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)))
