"""Reading CSV files whose cells hold line breaks with many tasks per file.

A line break ends a record only outside quotes. Whether a place is inside
quotes depends on everything before it, but just on whether the number of
quotes there is odd. So one pass counts the quotes of each part of a file, and
a second one knows how its part begins. Records that cross from one part into
the next are put together at the end.

Cells with quotes, commas or line breaks must be quoted and their quotes
doubled, as spreadsheets, pandas and Spark write them.
"""

from __future__ import annotations

import csv
import io
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

_OPTIONS = {"escape": '"', "multiLine": "true", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
_RECORDS = "file string, start bigint, n bigint, record string, whole boolean"


def _assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join lines (value, file, start, inside) to records; ``whole`` is false for those that cross the edges of a part.

    ``n`` counts the records that begin in a part, from 1; 0 is the rest of one that began before it.
    """
    part, inside, n, held = None, False, 0, []

    def rows(texts: pa.Array, numbers: np.ndarray, whole: np.ndarray) -> pa.RecordBatch:
        size = len(texts)
        return pa.RecordBatch.from_arrays([pa.array([part[0]] * size, pa.string()), pa.array([part[1]] * size, pa.int64()), pa.array(numbers, pa.int64()),
                                           texts.cast(pa.string()), pa.array(whole, pa.bool_())], ["file", "start", "n", "record", "whole"])

    def rest() -> Iterator[pa.RecordBatch]:
        if held:
            yield rows(pa.array(["\n".join(held)]), np.array([n]), np.array([n > 0 and not inside]))

    for batch in batches:
        files, starts = batch.column(1), batch.column(2)
        edges = [0, *(np.flatnonzero(np.diff(starts.to_numpy()) | (np.diff(files.dictionary_encode().indices.to_numpy()) != 0)) + 1).tolist(), len(starts)]
        for a, b in zip(edges[:-1], edges[1:]):
            if a == b:
                continue
            if (files[a].as_py(), starts[a].as_py()) != part:
                yield from rest()
                part, inside, n, held = (files[a].as_py(), starts[a].as_py()), batch.column(3)[a].as_py(), 0, []
            lines = batch.column(0).slice(a, b - a)
            quotes = np.cumsum(pc.count_substring(lines, '"').to_numpy()) + inside
            begins = np.flatnonzero(np.concatenate([[inside], quotes[:-1] % 2]) == 0)
            inside = bool(quotes[-1] % 2)
            if not len(begins):
                held += lines.to_pylist()
                continue
            held += lines.slice(0, begins[0]).to_pylist()
            if held:
                yield rows(pa.array(["\n".join(held)]), np.array([n]), np.array([n > 0]))
            # All records of these lines but the last, which may go on in the next batch.
            offsets = pa.array(begins.astype(np.int32))
            done = pc.binary_join(pa.ListArray.from_arrays(offsets, lines), "\n")
            yield rows(done, n + 1 + np.arange(len(done)), np.ones(len(done), bool))
            n, held = n + len(begins), lines.slice(begins[-1]).to_pylist()
    yield from rest()


def csv_records(spark: SparkSession, path: str) -> DataFrame:
    """The records of the CSV files below ``path`` as text, with ``file``, ``start`` and ``n``, which give their order."""
    lines = spark.read.option("lineSep", "\n").text(path).select(
        "value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"))
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    parts = lines.groupBy("file", "start").agg(F.sum(quotes).alias("quotes"))
    before = F.sum("quotes").over(Window.partitionBy("file").orderBy("start").rowsBetween(Window.unboundedPreceding, -1))
    parts = parts.select("file", "start", (F.coalesce(before, F.lit(0)) % 2 == 1).alias("inside"))
    # One row per part of a file; a broadcast join leaves the lines in their order.
    known = lines.join(F.broadcast(parts), ["file", "start"]).select("value", "file", "start", "inside")
    records = known.mapInArrow(_assemble, _RECORDS).checkpoint(eager=True)

    place = F.struct("start", "n")
    crossing = records.where(~F.col("whole")).withColumn("first", F.count_if(F.col("n") > 0).over(Window.partitionBy("file").orderBy("start", "n")))
    joined = crossing.groupBy("file", "first").agg(F.min(place).alias("at"), F.array_sort(F.collect_list(F.struct("start", "n", "record"))).alias("parts"))
    text = F.array_join(F.transform("parts", lambda p: p["record"]), "\n")
    return records.where("whole").select("file", "start", "n", "record").unionByName(
        joined.select("file", "at.start", "at.n", text.alias("record")))


def read_csv(spark: SparkSession, path: str) -> DataFrame:
    """The CSV files below ``path`` as text columns named by their first line, and ``_place`` for the order of the rows.

    All files need the same header. Empty cells are null, empty lines are
    skipped, and all other white space and line breaks stay.
    """
    records = csv_records(spark, path)
    text = F.regexp_replace("record", "\r$", "")
    text = F.when((F.col("start") == 0) & (F.col("n") == 1), F.regexp_replace(text, "^\\uFEFF", "")).otherwise(text)
    records = records.withColumn("record", text)
    header = records.where("start = 0 and n = 1").orderBy("file").select("record").first()
    if header is None:
        raise ValueError(f"no CSV header below {path}")
    names = next(csv.reader(io.StringIO(header["record"], newline="")))
    schema = ", ".join(f"c{i} string" for i in range(len(names)))
    rows = records.where("not (start = 0 and n = 1) and record != ''").select(
        F.from_csv("record", schema, _OPTIONS).alias("row"), F.struct("file", "start", "n").alias("_place"))
    return rows.select(*[F.col(f"row.c{i}").alias(name or f"_c{i}") for i, name in enumerate(names)], "_place")
