"""Near-duplicate groups by MinHash bands and odd sketches.

Similar documents agree in at least one band of their MinHash signatures, which
puts them into a common bucket. There, odd sketches of their samples pick the
pairs that are confirmed on the full sets (see :mod:`supportlens.llm.bucket_links`).
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, LongType, StructField, StructType

from supportlens.llm.bucket_links import grouped_rows, link_sets, odd_sketch, set_key, texts_of_keys, texts_of_pairs
from supportlens.llm.shared import Workspace, broadcast_if_small
from supportlens.llm.words import mix, shingle_sets, text_slices

#: Two sets of similarity s agree in no band with a chance of (1 - s ** ROWS) ** BANDS: 4 in a million at 0.85, 3 in 100,000 at 0.8.
BANDS, ROWS = 32, 7

_FACTORS = (mix(np.arange(1, BANDS * ROWS + 1, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)


def band_hashes(sets: list[np.ndarray]) -> np.ndarray:
    """One hash per set (none is empty) and band, made of the smallest values of the set under the band's hash functions."""
    values = np.concatenate(sets).astype(np.uint32)
    starts = np.cumsum([0, *[len(s) for s in sets[:-1]]])
    bands = np.empty((len(sets), BANDS), np.uint64)
    for band in range(BANDS):
        mixed = np.full(len(sets), band + 1, np.uint64)
        for factor in _FACTORS[band * ROWS:(band + 1) * ROWS]:
            mixed = mix(mixed * np.uint64(0x9E3779B97F4A7C15) + np.minimum.reduceat(values * factor, starts))
        bands[:, band] = mixed
    return bands.view(np.int64)


def _describe(n: int, schema: StructType):
    """Per document its set's size and key, and with the first document of each set in a partition its bands and sketch."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            done = 0
            for texts in text_slices(batch.column(1)):
                if not len(texts):
                    continue
                sets = shingle_sets(texts, n)
                keys = [set_key(s) for s in sets]
                fresh = [i for i, (s, k) in enumerate(zip(sets, keys)) if len(s) and k not in seen and not seen.add(k)]
                bands, sketches = [None] * len(sets), [None] * len(sets)
                for i, hashes in zip(fresh, band_hashes([sets[i] for i in fresh]) if fresh else ()):
                    bands[i], sketches[i] = hashes, odd_sketch(sets[i]).tobytes()
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(done, len(texts)), pa.array([len(s) for s in sets], pa.int32()), pa.array(keys, pa.int64()),
                     pa.array(bands, pa.list_(pa.int64())), pa.array(sketches, pa.binary())], schema.names)
                done += len(texts)

    return describe


def similar_sets(probe: np.ndarray, others: list[np.ndarray], percent: int) -> np.ndarray:
    """Which of ``others`` are similar to ``probe``."""
    common = np.array([len(np.intersect1d(probe, other, assume_unique=True)) for other in others])
    return 100 * common >= percent * (len(probe) + np.array([len(other) for other in others]) - common)


def _confirm(n: int, percent: int):
    """The similar ones among (a, b, text_a, text_b): set keys and texts that should have these sets."""

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            sets: dict[int, np.ndarray] = {}
            for keys, texts in ((a, batch.column(2)), (b, batch.column(3))):
                coded = texts.dictionary_encode()  # a text that stands in many pairs is read once
                for part in text_slices(coded.dictionary):
                    sets |= {set_key(s): s for s in (shingle_sets(part, n) if len(part) else ())}
            similar = []
            for i, (one, two) in enumerate(zip(a, b)):
                # Ids that repeat with other texts bring those along; their keys differ.
                if one in sets and two in sets and similar_sets(sets[one], [sets[two]], percent)[0]:
                    similar.append(i)
            yield batch.take(pa.array(similar, pa.int64())).select(["a", "b"])

    return confirm


def near_duplicates(docs: DataFrame, n: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For every row of ``docs`` the size of its n-gram set, its group, and whether it is the row that stays.

    A set holds the distinct runs of ``n`` words; words are what white space
    separates, after lower-casing A-Z. Shorter texts have their whole word
    sequence as the only one; null texts and those without words have an empty
    set and no links. Two documents link when 100 * intersection >= percent *
    union. ``component_id`` is the smallest id reachable by links, a row's own
    included (null ids are never smallest), and ``kept`` marks that id. Rows
    that repeat an id with the same text stay together. Returns doc_id,
    n_shingles, component_id and kept; an empty table gives no rows.
    """
    work = Workspace(docs.sparkSession, "minhash")
    schema = StructType([StructField("doc_id", docs.schema[id_col].dataType), StructField("n_shingles", IntegerType()), StructField("key", LongType()),
                         StructField("bands", ArrayType(LongType())), StructField("sketch", BinaryType())])
    described = work.keep(docs.select(F.col(id_col).alias("doc_id"), text_col).mapInArrow(_describe(n, schema), schema), "described")
    rows = described.select("doc_id", "n_shingles", "key")

    members = described.where("bands is not null").select("key", F.explode("bands").alias("bucket"))
    shared = members.groupBy("bucket").agg(F.min("key").alias("low"), F.max("key").alias("high")).where("low != high").select("bucket")
    shared = work.keep(shared, "shared")
    members = work.keep(members.join(broadcast_if_small(shared, 16), "bucket", "left_semi").distinct(), "members")
    sets = described.where("bands is not null").groupBy("key").agg(F.first("n_shingles").alias("size"), F.first("sketch").alias("sketch"))

    def texts_of(keys: DataFrame, name: str) -> DataFrame:
        return texts_of_keys(keys, rows, docs, id_col, text_col, name, work)

    def confirm(pairs: DataFrame) -> DataFrame:
        return texts_of_pairs(pairs, texts_of, work).mapInArrow(_confirm(n, percent), "a bigint, b bigint")

    links = link_sets(members, sets, n, percent, confirm, texts_of, partial(similar_sets, percent=percent), work)
    result = grouped_rows(rows, links, work)
    return result.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
