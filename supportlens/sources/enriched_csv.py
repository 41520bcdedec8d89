"""The enriched table as a CSV folder with a header, for interchange.

Writes are versioned (see :mod:`supportlens.sources.versioned`), so the previous
output stays readable until a new one is complete. Values with commas, quotes
or line breaks are quoted, quotes are doubled, white space is never trimmed and
null is an empty cell.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from supportlens.sources.versioned import read_latest, write_version

_CSV_OPTIONS = {
    "header": "true", "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false", "multiLine": "true", "lineSep": "\n",
}


def write_enriched_csv(df: DataFrame, folder: str) -> str:
    """Write ``df`` (every column as text) as a new version below ``folder``; returns its path."""
    text = df.select([
        (F.date_format(F.col(c), "yyyy-MM-dd HH:mm:ss") if isinstance(df.schema[c].dataType, (T.TimestampType, T.TimestampNTZType))
         else F.col(c).cast("string")).alias(c)
        for c in df.columns])
    return write_version(text, folder, "csv", _CSV_OPTIONS)


def read_enriched_csv(spark: SparkSession, folder: str, columns: list[str]) -> DataFrame:
    """The newest complete version below ``folder`` as text, empty cells as null."""
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    return read_latest(spark, folder, schema, "csv", _CSV_OPTIONS)
