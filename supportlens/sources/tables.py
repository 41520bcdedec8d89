"""Reading the tables of a data folder with their fixed schemas."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from supportlens import schemas
from supportlens.session import checkpoint_root


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, missing_ok: bool = False) -> DataFrame:
    """Read table ``name`` below ``root`` with its fixed schema.

    With ``missing_ok`` an absent table is an empty one, as for a meeting log
    that has not been written yet.
    """
    checkpoint_root(spark)  # queries below may cut lineage; resolve the checkpoint folder up front
    schema = schemas.TABLES[name]
    try:
        return spark.read.schema(schema).parquet(table_path(root, name))
    except AnalysisException as err:
        if missing_ok and "PATH_NOT_FOUND" in str(err):
            return spark.createDataFrame([], schema)
        raise


def read_tickets_raw(spark: SparkSession, root: str) -> DataFrame:
    """The ticket export as stored, with every column (extra ones included) as text."""
    checkpoint_root(spark)
    return spark.read.parquet(table_path(root, "tickets"))
