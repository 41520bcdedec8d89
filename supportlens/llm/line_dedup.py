"""Removing lines that repeat across documents, with DataFrame functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from supportlens.llm.shared import Workspace, ascii_lower, broadcast_if_small, fresh_name

_SPACE = " \t\n\x0b\x0c\r"


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def _print(line: Column, min_chars: int) -> Column:
    """Two independent hashes (96 bits) of a line's key; null for keys under ``min_chars``."""
    key = ascii_lower(F.trim(line, F.lit(_SPACE)))
    return F.when(F.length(key) >= min_chars, F.struct(F.xxhash64(key).alias("a"), F.hash(key).alias("b")))


def _without(lines: Column, dropped: Column) -> Column:
    """The text of ``lines`` without those at the sorted places ``dropped``."""
    before = F.concat(F.array(F.lit(-1)), dropped)
    # One character per line up to the last dropped one, so that each line finds its own at once.
    marks = F.array_join(F.zip_with(before, dropped, lambda a, b: F.concat(F.repeat(F.lit("."), b - a - 1), F.lit("x"))), "")

    def rest(x: Column) -> Column:
        return F.array_join(F.filter(x["lines"], lambda _, at: F.coalesce(F.get(x["marks"], at) != "x", F.lit(True))), "\n")

    # One element, so that lines and marks are worked out once for all lines.
    return F.element_at(F.transform(F.array(F.struct(lines.alias("lines"), F.split(marks, "").alias("marks"))), rest), 1)


def without_repeated_lines(docs: DataFrame, into: str, min_chars: int = 20, min_docs: int = 3, id_col: str = "doc_id",
                           text_col: str = "text") -> DataFrame:
    """``docs`` with a struct column ``into``: ``text`` without repeated lines, ``n_lines`` and ``n_dropped``.

    Texts are split at line feeds; null or empty texts have one empty line. A
    line's key is the line without white space at its ends and with A-Z
    lower-cased. Keys of at least ``min_chars`` characters found in at least
    ``min_docs`` documents lose all their lines except in the document with the
    largest id. Other lines stay, in order. Rows with equal ids (nulls included)
    count as one document.
    """
    work = Workspace(docs.sparkSession, "line-dedup")
    prints = F.transform(_lines(F.col(text_col)), lambda x: _print(x, min_chars))
    lines = docs.select(F.col(id_col).alias("owner"), F.xxhash64(text_col).alias("text"), prints.alias("prints"))
    # Every text has a line. The outer form keeps Spark from working out all hashes once more to look for empty lists.
    lines = lines.select("owner", "text", F.posexplode_outer("prints").alias("at", "p"))
    lines = work.keep(lines.where("p is not null").select("owner", "text", "at", "p.a", "p.b"), "lines")
    often = lines.groupBy("a", "b").agg(F.count("*").alias("n")).where(F.col("n") >= min_docs).select("a", "b")
    shared = work.keep(lines.join(broadcast_if_small(work.keep(often, "often")), ["a", "b"], "left_semi"), "shared")
    # Null ids are smallest, so a null keeper means that no document has an id.
    keepers = shared.select("a", "b", "owner").distinct().groupBy("a", "b").agg(F.count("*").alias("n"), F.max("owner").alias("keeper"))
    keepers = work.keep(keepers.where(F.col("n") >= min_docs).drop("n"), "keepers")
    surplus = shared.join(broadcast_if_small(keepers), ["a", "b"]).where(~F.col("owner").eqNullSafe(F.col("keeper")))
    drop, found, same = (fresh_name(docs, name) for name in ("line_drops", "line_found", "line_text"))
    # Rows that repeat an id may have other texts, whose lines stand elsewhere.
    lists = surplus.groupBy(F.col("owner").alias(found), F.col("text").alias(same)).agg(F.array_sort(F.collect_set("at")).alias(drop))
    joined = docs.join(lists, F.col(id_col).eqNullSafe(F.col(found)) & (F.xxhash64(text_col) == F.col(same)), "left")

    n_dropped = F.coalesce(F.size(drop), F.lit(0))
    result = joined.withColumn(into, F.struct(
        F.when(n_dropped > 0, _without(_lines(F.col(text_col)), F.col(drop))).otherwise(F.coalesce(text_col, F.lit(""))).alias("text"),
        F.size(_lines(F.col(text_col))).cast("bigint").alias("n_lines"), n_dropped.cast("bigint").alias("n_dropped")))
    return result.select(*[F.col(f"`{c}`") for c in docs.columns], into)
