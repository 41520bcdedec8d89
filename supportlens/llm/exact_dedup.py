"""Exact de-duplication by an exchange of Golomb-coded fingerprints.

Each partition sends the sorted fingerprints of its texts, Golomb-Rice coded, to
the owners of the fingerprint ranges. An owner sees which fingerprints occur
more than once and answers with one bitmap per message. Only texts whose
fingerprint was marked (the suspects) are compared byte by byte.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from supportlens.llm.shared import Workspace, ascii_lower, broadcast_if_small, fresh_name

#: Two different texts share a fingerprint with a chance of 2 ** -48; they only become suspects.
FINGERPRINT_BITS = 48
#: A partition sends a message set whenever it holds this many fingerprints.
MESSAGE_ROWS = 1 << 20

_MESSAGE = "sender string, owner int, n int, rice_bits int, unary binary, remainders binary, repeated binary"


def golomb_encode(gaps: np.ndarray) -> tuple[int, bytes, bytes]:
    """Rice parameter, unary quotients and fixed-width remainders of non-negative ``gaps``."""
    mean = float(gaps.mean()) if len(gaps) else 0.0
    bits = max(0, int(np.log2(mean * 0.69))) if mean > 2 else 0
    quotients = (gaps >> np.uint64(bits)).astype(np.int64)
    unary = np.zeros(int(quotients.sum()) + len(gaps), np.uint8)
    unary[np.cumsum(quotients + 1) - 1] = 1
    shifts = np.arange(bits, dtype=np.uint64)
    remainders = ((gaps[:, None] >> shifts) & np.uint64(1)).astype(np.uint8)
    return bits, np.packbits(unary).tobytes(), np.packbits(remainders).tobytes()


def golomb_decode(n: int, bits: int, unary: bytes, remainders: bytes) -> np.ndarray:
    """The gaps that :func:`golomb_encode` was given."""
    stops = np.flatnonzero(np.unpackbits(np.frombuffer(unary, np.uint8)))[:n]
    quotients = np.diff(stops, prepend=-1) - 1
    flags = np.unpackbits(np.frombuffer(remainders, np.uint8))[:n * bits].reshape(n, bits)
    rest = (flags.astype(np.uint64) << np.arange(bits, dtype=np.uint64)).sum(axis=1, dtype=np.uint64)
    return (quotients.astype(np.uint64) << np.uint64(bits)) + rest


def _send(owners: int):
    """Messages of one partition: one per owner that has any of its fingerprints."""
    width = (1 << FINGERPRINT_BITS) // owners + 1

    def messages(prints: np.ndarray, sender: str) -> pa.RecordBatch:
        values, counts = np.unique(prints.astype(np.uint64), return_counts=True)
        owner = (values // np.uint64(width)).astype(np.int64)
        cuts = np.flatnonzero(np.diff(owner, prepend=-1, append=owners + 1))
        rows = []
        for a, b in zip(cuts[:-1], cuts[1:]):
            base = np.uint64(int(owner[a]) * width)
            gaps = np.diff(values[a:b], prepend=base)
            rows.append((sender, int(owner[a]), int(b - a), *golomb_encode(gaps), np.packbits(counts[a:b] > 1).tobytes()))
        names = [f.split()[0] for f in _MESSAGE.split(", ")]
        kinds = [pa.string(), pa.int32(), pa.int32(), pa.int32(), pa.binary(), pa.binary(), pa.binary()]
        return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds)], names)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, held, rows, sent = TaskContext.get().partitionId(), [], 0, 0
        for batch in batches:
            held.append(batch.column(0).to_numpy(zero_copy_only=False))
            rows += len(held[-1])
            if rows >= MESSAGE_ROWS:
                yield messages(np.concatenate(held), f"{part}-{sent}")
                held, rows, sent = [], 0, sent + 1
        if rows:
            yield messages(np.concatenate(held), f"{part}-{sent}")

    return send


def _values(row: dict) -> np.ndarray:
    """Fingerprints of a message, relative to its owner's range."""
    return np.cumsum(golomb_decode(row["n"], row["rice_bits"], row["unary"], row["remainders"]), dtype=np.uint64)


def _answer(table: pa.Table) -> pa.Table:
    """An owner's answers: per message, a bitmap of the fingerprints that occur more than once anywhere."""
    rows = table.to_pylist()
    values = [_values(r) for r in rows]
    repeated = [np.unpackbits(np.frombuffer(r["repeated"], np.uint8))[:r["n"]] for r in rows]
    _, index, counts = np.unique(np.concatenate(values), return_inverse=True, return_counts=True)
    twice = counts > 1
    twice[index[np.concatenate(repeated) == 1]] = True
    marks = np.split(twice[index], np.cumsum([len(v) for v in values])[:-1])
    return pa.table({"sender": table["sender"], "owner": table["owner"],
                     "duplicates": pa.array([np.packbits(m).tobytes() for m in marks], pa.binary())})


def _suspects(owners: int):
    """The marked fingerprints of messages that came back with their bitmaps."""
    width = (1 << FINGERPRINT_BITS) // owners + 1

    def suspects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                marks = np.unpackbits(np.frombuffer(row["duplicates"], np.uint8))[:row["n"]].astype(bool)
                if marks.any():
                    found = _values(row)[marks] + np.uint64(row["owner"] * width)
                    yield pa.RecordBatch.from_arrays([pa.array(found.astype(np.int64))], ["fingerprint"])

    return suspects


def repeated_fingerprints(prints: DataFrame, work: Workspace) -> DataFrame:
    """The values of the one bigint column of ``prints`` that occur in more than one row, once each."""
    owners = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sent = work.keep(prints.mapInArrow(_send(owners), _MESSAGE), "messages")
    answers = sent.groupBy("owner").applyInArrow(_answer, "sender string, owner int, duplicates binary")
    return sent.join(answers, ["sender", "owner"]).mapInArrow(_suspects(owners), "fingerprint bigint").distinct()


@F.arrow_udf(BinaryType())
def _text_sha256(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for texts in batches:
        lowered = pc.ascii_lower(pc.fill_null(texts, "")).cast(pa.binary())
        yield pa.array([hashlib.sha256(t.as_buffer()).digest() for t in lowered], pa.binary())


def duplicate_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For every row of ``docs``, the group of equal texts it belongs to.

    Texts are equal when identical after lower-casing A-Z; null counts as
    empty. Of each group the row with the largest id stays (null ids are
    smallest; of rows that also share their id, one stays). Returns doc_id,
    keep_id, group_size, kept and text_sha256; other columns are not read. An
    empty table gives an empty report.
    """
    work = Workspace(docs.sparkSession, "exact-dedup")
    rows = docs.select(F.col(id_col).alias("doc_id"), _text_sha256(F.col(text_col)).alias("sha"))
    rows = work.keep(rows.withColumn("row", F.monotonically_increasing_id()), "rows")
    fingerprint = F.conv(F.substring(F.hex("sha"), 1, FINGERPRINT_BITS // 4), 16, 10).cast("bigint")
    rows = rows.withColumn("fingerprint", fingerprint)

    marked = work.keep(repeated_fingerprints(rows.select("fingerprint"), work), "marked")
    suspects = work.keep(rows.join(broadcast_if_small(marked), "fingerprint", "left_semi"), "suspects")
    ids = suspects.select(F.col("doc_id").alias("suspect_id"))
    texts = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    texts = texts.join(broadcast_if_small(ids), F.col("doc_id").eqNullSafe(F.col("suspect_id")), "left_semi")
    # Grouping by the text itself compares bytes; copies within a partition are combined before they are sent.
    same = texts.groupBy(ascii_lower(F.col("text")).alias("text")).agg(F.count("*").alias("group_size"))
    same = same.where("group_size > 1").select(F.unhex(F.sha2("text", 256)).alias("sha"), "group_size")
    keepers = suspects.groupBy("sha").agg(F.max(F.struct("doc_id", "row")).alias("keep"))
    groups = work.keep(same.join(keepers, "sha"), "groups")

    joined = rows.join(broadcast_if_small(groups, 128), "sha", "left")
    single = F.col("group_size").isNull()
    return joined.select(
        "doc_id",
        F.when(single, F.col("doc_id")).otherwise(F.col("keep.doc_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("bigint").alias("group_size"),
        (single | (F.col("row") == F.col("keep.row"))).alias("kept"),
        F.lower(F.hex("sha")).alias("text_sha256"),
    )


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row per text, chosen as in :func:`duplicate_report`; columns are unchanged."""
    report = Workspace(docs.sparkSession, "exact-dedup").keep(
        duplicate_report(docs, id_col, text_col).where("group_size > 1"), "report")
    other_id, other_sha = fresh_name(docs, "dropped_id"), fresh_name(docs, "dropped_sha")
    key = [F.col("doc_id").alias(other_id), F.col("text_sha256").alias(other_sha)]
    per_id = report.groupBy("doc_id", "text_sha256").agg(F.max("kept").alias("kept"), F.count("*").alias("n"))
    gone = per_id.where("not kept").select(*key)
    digest = F.sha2(ascii_lower(F.coalesce(F.col(text_col), F.lit(""))), 256)
    # Not a join key: the digest is computed only for rows whose id matches.
    same_row = F.col(id_col).eqNullSafe(F.col(other_id)) & F.startswith(digest, F.col(other_sha))
    kept = docs.join(broadcast_if_small(gone, 160), same_row, "left_anti")
    again = per_id.where("kept and n > 1").select(*key)
    if again.isEmpty():
        return kept
    # Rows delivered more than once under one id: keep one of each.
    return kept.join(again, same_row, "left_anti").unionByName(
        kept.join(again, same_row, "left_semi").withColumn(other_sha, digest)
        .dropDuplicates([id_col, other_sha]).drop(other_sha))
