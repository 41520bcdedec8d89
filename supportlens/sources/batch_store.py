"""Tables that grow together: the rows a run adds to several tables become visible at one moment.

Each run writes its rows to ``<table>/batch=<id>`` below the store and then
appends the id to the small ``committed`` table. Readers take only committed
batches, so nobody ever sees a call without its links, or a log row without its
call, and what a failed run left behind is never read. Earlier files are never
touched.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from supportlens.sources.sinks import append_rows, read_or_empty

_COMMITTED = T.StructType([T.StructField("batch", T.StringType())])


class BatchStore:
    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")

    def read(self, table: str, schema: T.StructType) -> DataFrame:
        """The committed rows of ``table``."""
        rows = read_or_empty(self.spark, f"{self.folder}/{table}", T.StructType([*schema.fields, *_COMMITTED.fields]))
        committed = read_or_empty(self.spark, f"{self.folder}/committed", _COMMITTED)
        return rows.join(F.broadcast(committed), "batch", "left_semi").select(*schema.names)

    def commit(self, tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
        """Add rows to several tables at once; returns them as stored."""
        batch, stored = uuid.uuid4().hex, {}
        for name, rows in tables.items():
            path = f"{self.folder}/{name}/batch={batch}"
            rows.write.parquet(path)
            stored[name] = self.spark.read.schema(rows.schema).parquet(path)
        append_rows(self.spark.createDataFrame([(batch,)], _COMMITTED), f"{self.folder}/committed")
        return stored
