"""Helpers of the corpus operators: the shared work folder, bounded broadcasts, native lower-casing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from supportlens.session import scratch_folder

#: A side of a join is broadcast only if its counted rows fit in this many bytes.
BROADCAST_BYTES = 32 << 20
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


class Workspace:
    """Tables written to the cluster's shared folder, so that a lost executor costs no earlier step."""

    def __init__(self, spark: SparkSession, purpose: str):
        self.spark = spark
        self.folder = scratch_folder(spark, purpose)
        self.written: set[str] = set()

    def keep(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` once and return it as read back from the shared folder."""
        path = f"{self.folder}/{name}"
        df.write.parquet(path)
        self.written.add(name)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, *names: str) -> None:
        """Delete tables that ``keep`` wrote here and that no later step reads."""
        for name in names:
            self.written.remove(name)
            path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.folder}/{name}")
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)


def broadcast_if_small(df: DataFrame, row_bytes: int = 64) -> DataFrame:
    """Mark a written table for broadcasting if its row count proves it small; else leave it as it is."""
    return F.broadcast(df) if df.count() * row_bytes <= BROADCAST_BYTES else df


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other character unchanged."""
    only_ascii = F.length(text) == F.octet_length(text)
    return F.when(only_ascii, F.lower(text)).otherwise(F.translate(text, _UPPER, _UPPER.lower()))


def fresh_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, with underscores added until no column of ``df`` has that name in any case."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted
