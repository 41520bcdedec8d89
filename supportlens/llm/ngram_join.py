"""Near-duplicate groups by an exact prefix-tree join on word n-gram sets.

All sets are kept in one global order, frequent n-grams last. Two similar sets
share an n-gram among their first ones (their prefixes), so the first level of
the tree is spread over the cluster by prefix n-gram. Who is compared with whom
below it is picked by sketches (see :mod:`supportlens.llm.bucket_links`), so that
large groups never give all their pairs. The picked ones are decided in
local tries, where sets with a common beginning share the overlap counted so
far and subtrees whose remaining lengths can't reach the overlap needed are skipped.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType, LongType, StructField, StructType

from supportlens.llm.bucket_links import grouped_rows, link_sets, odd_sketch, set_key, texts_of_keys, texts_of_pairs
from supportlens.llm.exact_dedup import FINGERPRINT_BITS, repeated_fingerprints
from supportlens.llm.shared import Workspace, broadcast_if_small, fresh_name
from supportlens.llm.words import shingle_sets, text_slices

#: N-grams found in this many sets of one partition are reported as frequent ...
FREQUENT_IN_PARTITION = 6
#: ... and so many of the most frequent ones come last in the order. This changes the work, never the result.
ORDERED_LAST = 100_000


def least_overlap(a, b, percent: int):
    """Smallest intersection of sets of sizes a and b with 100 * intersection >= percent * union."""
    return -(-(percent * (a + b)) // (100 + percent))


def _describe(n: int, schema: StructType):
    """Per document its set's size and key; then the partition's frequent n-grams, as rows with ``gram``."""
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        counts: Counter = Counter()
        kind = pa.null()
        for batch in batches:
            kind, done = batch.schema.field(0).type, 0
            for texts in text_slices(batch.column(1)):
                if not len(texts):
                    continue
                sets = shingle_sets(texts, n)
                keys = [set_key(s) for s in sets]
                fresh = [s for s, k in zip(sets, keys) if k not in seen and not seen.add(k)]
                grams, times = np.unique(np.concatenate(fresh) if fresh else np.zeros(0, np.uint64), return_counts=True)
                often = times > 1
                counts.update(dict(zip(grams[often].tolist(), times[often].tolist())))
                if len(counts) > 4 * ORDERED_LAST:
                    counts = Counter(dict(counts.most_common(ORDERED_LAST)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(done, len(texts)), pa.array([len(s) for s in sets], pa.int32()), pa.array(keys, pa.int64()),
                     pa.nulls(len(sets), pa.int64()), pa.array([odd_sketch(s).tobytes() if len(s) else None for s in sets], pa.binary())], schema.names)
                done += len(texts)
        found = [(g, c) for g, c in counts.items() if c >= FREQUENT_IN_PARTITION]
        if found:
            yield pa.RecordBatch.from_arrays(
                [pa.nulls(len(found), kind), pa.nulls(len(found), pa.int32()), pa.array([c for _, c in found], pa.int64()),
                 pa.array(np.array([g for g, _ in found], np.uint64).view(np.int64)), pa.nulls(len(found), pa.binary())],
                schema.names)

    return describe


def _in_order(grams: np.ndarray, last: np.ndarray) -> np.ndarray:
    """A sorted set in the global order: those in ``last`` (sorted) follow all others."""
    if not len(last):
        return grams
    late = last[np.minimum(np.searchsorted(last, grams), len(last) - 1)] == grams
    return np.concatenate([grams[~late], grams[late]])


def _prefixes(n: int, percent: int, last: np.ndarray):
    """(gram, key) for the first n-grams of each distinct set of a partition."""

    def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            for texts in text_slices(batch.column(0)):
                rows = []
                for grams in shingle_sets(texts, n):
                    if len(grams) and (key := set_key(grams)) not in seen:
                        seen.add(key)
                        first = len(grams) - -(-percent * len(grams) // 100) + 1
                        rows.append((_in_order(grams, last)[:first], key))
                if rows:
                    lengths = np.array([len(r[0]) for r in rows])
                    yield pa.RecordBatch.from_arrays([
                        pa.array(np.concatenate([r[0] for r in rows]).view(np.int64)),
                        pa.array(np.repeat(np.array([r[1] for r in rows], np.int64), lengths))], ["gram", "key"])

    return prefixes


def trie_matches(probe: np.ndarray, others: list[np.ndarray], percent: int) -> np.ndarray:
    """Which of ``others`` are similar to ``probe``; all sets are in the same global order.

    ``others`` form a trie whose edges hold runs of n-grams. A run is looked up
    in the probe once for all sets below it, and a subtree is left as soon as
    neither its remaining lengths nor the probe's can give the overlap needed.
    """
    order = sorted(range(len(others)), key=lambda i: others[i].tobytes())
    sets = [others[i] for i in order]
    needed = [least_overlap(len(probe), len(s), percent) for s in sets]
    lookup = np.sort(probe)
    similar = np.zeros(len(others), bool)
    stack = [(0, len(sets), 0, 0)] if sets else []
    while stack:
        lo, hi, depth, overlap = stack.pop()
        # Sorted sets: what the first and the last share at this depth, all between them share.
        first, final = sets[lo][depth:], sets[hi - 1][depth:]
        length = min(len(first), len(final))
        differ = np.flatnonzero(first[:length] != final[:length])
        shared = int(differ[0]) if len(differ) else length
        if shared:
            run = first[:shared]
            overlap += int((lookup[np.minimum(np.searchsorted(lookup, run), len(lookup) - 1)] == run).sum())
            depth += shared
        if all(overlap + min(len(sets[i]) - depth, len(probe) - overlap) < needed[i] for i in range(lo, hi)):
            continue
        while lo < hi and len(sets[lo]) == depth:
            similar[order[lo]] = overlap >= needed[lo]
            lo += 1
        while lo < hi:
            end = lo + 1
            while end < hi and sets[end][depth] == sets[lo][depth]:
                end += 1
            stack.append((lo, end, depth, overlap))
            lo = end
    return similar


def _decide(n: int, percent: int, last: np.ndarray):
    """The similar ones among pairs (a, b, text_a, text_b) of set keys and texts that should have these sets."""

    def sets_of(keys: list[int], texts: pa.Array) -> list[np.ndarray | None]:
        sets = [s for part in text_slices(texts) if len(part) for s in shingle_sets(part, n)]
        # Ids that repeat with other texts bring those along; their keys differ.
        return [_in_order(s, last) if set_key(s) == k else None for k, s in zip(keys, sets)]

    def decide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            by_text: dict[tuple[int, str], list[int]] = {}
            for i, pair in enumerate(zip(a, batch.column(2).dictionary_encode().indices.to_pylist())):
                by_text.setdefault(pair, []).append(i)
            firsts = [rows[0] for rows in by_text.values()]
            probes = sets_of([a[i] for i in firsts], batch.column(2).take(pa.array(firsts, pa.int64())))
            others = sets_of(b, batch.column(3))
            found = []
            for probe, rows in zip(probes, by_text.values()):
                rows = [i for i in rows if probe is not None and others[i] is not None]
                if rows:
                    found += [rows[i] for i in np.flatnonzero(trie_matches(probe, [others[i] for i in rows], percent))]
            yield pa.RecordBatch.from_arrays([pa.array([a[i] for i in found], pa.int64()), pa.array([b[i] for i in found], pa.int64())], ["a", "b"])

    return decide


def similarity_groups(docs: DataFrame, n: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For every row of ``docs`` the size of its n-gram set and the group that similarity links put it in.

    A set holds the distinct runs of ``n`` words; words are what white space
    separates, after lower-casing A-Z. Shorter texts have their whole word
    sequence as the only one; null texts and those without words have an empty
    set and no links. Two documents link when 100 * intersection >= percent *
    union. ``component_id`` is the smallest id reachable by links, a row's own
    included (null ids are never smallest). Returns doc_id, n_shingles and
    component_id; an empty table gives no rows.
    """
    work = Workspace(docs.sparkSession, "ngram-join")
    id_type = docs.schema[id_col].dataType
    schema = StructType([StructField("doc_id", id_type), StructField("n_shingles", IntegerType()), StructField("key", LongType()),
                         StructField("gram", LongType()), StructField("sketch", BinaryType())])
    described = work.keep(docs.select(F.col(id_col).alias("doc_id"), text_col).mapInArrow(_describe(n, schema), schema), "described")
    rows = described.where("gram is null").select("doc_id", "n_shingles", "key")
    frequent = described.where("gram is not null").groupBy("gram").agg(F.sum("key").alias("times"))
    top = frequent.orderBy(F.desc("times"), "gram").limit(ORDERED_LAST).select("gram").toArrow()["gram"].to_numpy()
    last = np.sort(top.astype(np.int64).view(np.uint64))

    texts = docs.select(text_col)
    prefixes = work.keep(texts.mapInArrow(_prefixes(n, percent, last), "gram bigint, key bigint"), "prefixes")
    # Most n-grams stand in one set only. The compact fingerprint exchange finds the others before any row is shuffled.
    short = F.shiftrightunsigned("gram", 64 - FINGERPRINT_BITS)
    marked = work.keep(repeated_fingerprints(prefixes.select(short.alias("fingerprint")), work), "marked")
    again = prefixes.withColumn("fingerprint", short).join(broadcast_if_small(marked, 16), "fingerprint", "left_semi").drop("fingerprint")
    again = work.keep(again, "again")
    work.drop("messages", "marked", "prefixes")
    several = again.groupBy("gram").agg(F.min("key").alias("low"), F.max("key").alias("high")).where("low != high")
    shared = work.keep(again.join(several.select("gram"), "gram", "left_semi"), "shared")
    work.drop("again")
    sets = described.where("gram is null and n_shingles > 0").groupBy("key").agg(
        F.first("n_shingles").alias("size"), F.first("sketch").alias("sketch"))

    def texts_of(keys: DataFrame, name: str) -> DataFrame:
        return texts_of_keys(keys, rows, docs, id_col, text_col, name, work)

    def confirm(pairs: DataFrame) -> DataFrame:
        return texts_of_pairs(pairs, texts_of, work).mapInArrow(_decide(n, percent, last), "a bigint, b bigint")

    members = shared.select(F.col("gram").alias("bucket"), "key").distinct()
    links = link_sets(members, sets, n, percent, confirm, texts_of, partial(trie_matches, percent=percent), work, partial(_in_order, last=last))
    return grouped_rows(rows, links, work)


def drop_near_duplicates(docs: DataFrame, n: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one document of each group: the one with the smallest id. Columns are unchanged.

    Rows whose id is null stay.
    """
    work = Workspace(docs.sparkSession, "near-duplicates")
    gone = fresh_name(docs, "dropped_id")
    report = similarity_groups(docs, n, percent, id_col, text_col)
    dropped = work.keep(report.where("doc_id != component_id").select(F.col("doc_id").alias(gone)).distinct(), "dropped")
    return docs.join(broadcast_if_small(dropped), F.col(id_col) == F.col(gone), "left_anti")
