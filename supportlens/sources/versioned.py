"""Versioned table folders: a new version becomes visible only once it is completely written.

Each write goes to ``data/v=N`` below the folder and, after it succeeded,
appends ``N`` to the small ``committed`` table. Readers take the newest
committed version, so the previous version stays readable while a new one is
being written, and a write that failed half way is never read (the next write
of the same number replaces it).
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_COMMITTED = T.StructType([T.StructField("v", T.LongType())])


def latest_version(spark: SparkSession, folder: str) -> int | None:
    try:
        row = spark.read.schema(_COMMITTED).parquet(f"{folder.rstrip('/')}/committed").agg(F.max("v").alias("v")).first()
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err):
            return None
        raise
    return row["v"] if row else None


def write_version(df: DataFrame, folder: str, fmt: str = "parquet", options: dict | None = None) -> str:
    """Write ``df`` as the next version below ``folder``; returns the version's data path."""
    spark = df.sparkSession
    version = (latest_version(spark, folder) or 0) + 1
    path = f"{folder.rstrip('/')}/data/v={version}"
    df.write.format(fmt).options(**(options or {})).mode("overwrite").save(path)
    spark.createDataFrame([(version,)], _COMMITTED).write.mode("append").parquet(f"{folder.rstrip('/')}/committed")
    return path


def read_latest(spark: SparkSession, folder: str, schema: T.StructType, fmt: str = "parquet", options: dict | None = None) -> DataFrame:
    """The newest committed version below ``folder``."""
    version = latest_version(spark, folder)
    if version is None:
        raise FileNotFoundError(f"no committed version below {folder}")
    return spark.read.format(fmt).options(**(options or {})).schema(schema).load(f"{folder.rstrip('/')}/data/v={version}")
