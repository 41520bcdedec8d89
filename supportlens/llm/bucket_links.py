"""Linking similar sets that meet in common buckets, without forming all pairs of a bucket.

Odd sketches tell who is worth a closer look: a bitmap holds, for each of its
places, whether an odd number of a set's samples fell on it, so the bits in
which two bitmaps differ count the samples that only one set has.

Links are wanted only as far as they connect groups. So each member of a bucket
first brings forward one partner: the bucket's first member, or its best other one.
What passes is confirmed on the whole texts by the operator at hand. Sketches can
still allow links between the groups that this gives, and a bucket of two such groups
has as many of them as the product of their sizes. So each bucket only tells which
members hang together by them. Every such cluster is then put together once, with its
texts, and gives just the links that connect its groups.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from supportlens.llm.components import connected_components
from supportlens.llm.shared import Workspace, broadcast_if_small
from supportlens.llm.words import shingle_sets, text_slices

#: The smallest hashes of a set are its samples; shorter texts are sampled whole.
SAMPLES = 512
SKETCH_BITS = 1024
#: Samples may share this many standard deviations less than expected before a pair is ruled out.
DEVIATIONS = 5
#: A task compares about so many rows at a time. Larger buckets are cut into blocks, and each two blocks meet once.
CELL_ROWS = 20_000
#: A task compares texts of about so many bytes. Larger clusters are cut into blocks as well.
CELL_BYTES = 32 << 20
#: Candidates for a link are looked at nearest first, so many at a time; each further lot is four times as large.
FIRST_LOT = 8

#: Which of some sets are similar to the first one.
Matcher = Callable[[np.ndarray, list[np.ndarray]], np.ndarray]


def set_key(grams: np.ndarray) -> int:
    return int.from_bytes(hashlib.blake2b(grams.tobytes(), digest_size=8).digest(), "little", signed=True)


def odd_sketch(grams: np.ndarray) -> np.ndarray:
    """For each place, whether an odd number of samples of the sorted set ``grams`` falls on it, as 64-bit words."""
    places = (grams[:SAMPLES] & np.uint64(SKETCH_BITS - 1)).astype(np.int64)
    return np.packbits((np.bincount(places, minlength=SKETCH_BITS) & 1).astype(np.uint8)).view(np.uint64)


def most_differences(size_a: np.ndarray, size_b: np.ndarray, percent: int) -> np.ndarray:
    """In how many samples two sets of these sizes may differ and still be similar.

    Exact for sets that are sampled whole, and -1 for sizes too far apart. Otherwise the shared samples follow
    chance, and ``DEVIATIONS`` standard deviations are allowed for.
    """
    needed = -(-(percent * (size_a + size_b)) // (100 + percent))
    samples = np.minimum(size_a, SAMPLES) + np.minimum(size_b, SAMPLES)
    larger = np.maximum(size_a, size_b)
    share = np.minimum(needed / np.maximum(larger, 1), 1.0)
    sampled = np.minimum(larger, SAMPLES)
    spread = np.where(larger > SAMPLES, DEVIATIONS * np.sqrt(sampled * share * (1 - share)) + 1, 0)
    most = np.floor(samples - 2 * (sampled * share - spread) + 1e-6).astype(np.int64)
    return np.where(needed <= np.minimum(size_a, size_b), most, -1)


def _possible(sizes: np.ndarray, sketches: np.ndarray, groups: np.ndarray, percent: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For some members at a time: their numbers, the bits in which they differ from each member, and whether that allows similarity.

    Only members of different groups count, and those of the largest group look for no partner of their own.
    """
    _, index, counts = np.unique(groups, return_inverse=True, return_counts=True)
    looking = np.flatnonzero(index != np.argmax(counts))
    step = max(1, (1 << 20) // (len(sizes) * sketches.shape[1]))
    for at in range(0, len(looking), step):
        rows = looking[at:at + step]
        odd = np.bitwise_count(sketches[rows, None] ^ sketches[None]).sum(axis=2, dtype=np.int64)
        yield rows, odd, (odd <= most_differences(sizes[rows, None], sizes[None], percent)) & (groups[rows, None] != groups[None])


def best_partners(sizes: np.ndarray, sketches: np.ndarray, groups: np.ndarray, percent: int) -> np.ndarray:
    """Pairs of each member of a bucket and its best partner from another group, if sketches allow any."""
    found = [np.zeros((0, 2), np.int64)]
    for rows, odd, fits in _possible(sizes, sketches, groups, percent):
        distance = np.where(fits, odd / (sizes[rows, None] + sizes[None]), np.inf)
        best = np.argmin(distance, axis=1)
        good = np.isfinite(distance[np.arange(len(rows)), best])
        found.append(np.stack([rows[good], best[good]], axis=1))
    return np.concatenate(found)


def connecting_pairs(sizes: np.ndarray, sketches: np.ndarray, groups: np.ndarray, percent: int,
                     sets: list[np.ndarray] | None = None, similar: Matcher | None = None) -> np.ndarray:
    """The fewest pairs that connect what all links between members of different groups would connect.

    With ``sets`` and ``similar`` links are the similar pairs, and the groups are connected to begin with.
    Without them links are all pairs that sketches allow, and no member is connected to begin with.
    """
    parts = np.arange(len(sizes)) if similar is None else np.unique(groups, return_inverse=True)[1]
    found = []
    for rows, odd, fits in _possible(sizes, sketches, groups, percent):
        for at in np.flatnonzero(fits.any(axis=1)):
            row, others = rows[at], np.flatnonzero(fits[at])
            others, lot = others[np.argsort(odd[at, others], kind="stable")], FIRST_LOT
            while len(others := others[parts[others] != parts[row]]):
                linked = others if similar is None else others[:lot][similar(sets[row], [sets[i] for i in others[:lot]])]
                joined, first = np.unique(parts[linked], return_index=True)
                found += [(row, other) for other in linked[first]]
                parts[np.isin(parts, joined)] = parts[row]
                others, lot = others[lot:], 4 * lot
    return np.array(found, np.int64).reshape(-1, 2)


def _meet(percent: int, first: bool):
    """From rows (bucket, key, size, sketch, group) of many buckets pairs (a, b), no more than two for each row.

    In the ``first`` turn they say who should be compared with whom, the best by ``rank``. Later they connect
    the members between whose groups links are possible.
    """

    def meet(table: pa.Table) -> pa.Table:
        order = np.lexsort([table["key"].to_numpy(), table["bucket"].to_numpy()])
        table = table.take(pa.array(order)).combine_chunks()
        bucket, key, group = (table[c].to_numpy() for c in ("bucket", "key", "group"))
        sizes = table["size"].to_numpy().astype(np.int64)
        sketches = np.frombuffer(b"".join(table["sketch"].to_pylist()), np.uint64).reshape(len(key), -1)
        starts = np.flatnonzero(np.diff(bucket, prepend=bucket[0] - 1))
        ends = np.append(starts[1:], len(bucket))
        # Everyone in the first turn, and in each the members of pairs, is compared with the first of the bucket.
        hub, length = np.repeat(starts, ends - starts), np.repeat(ends - starts, ends - starts)
        odd = np.bitwise_count(sketches ^ sketches[hub]).sum(axis=1, dtype=np.int64)
        near = odd <= most_differences(sizes, sizes[hub], percent)
        linked = np.flatnonzero(near & (group != group[hub]) & ((length == 2) | first))
        pairs = [np.stack([linked, hub[linked]], axis=1)]
        open_runs = ends - starts > 2
        if first:
            group = np.where(near, key[hub], key)
            open_runs &= np.logical_or.reduceat(~near, starts)
        partners = best_partners if first else connecting_pairs
        for lo, hi in zip(starts[open_runs], ends[open_runs]):
            pairs.append(partners(sizes[lo:hi], sketches[lo:hi], group[lo:hi], percent) + lo)
        a, b = np.concatenate(pairs).T
        odd = np.bitwise_count(sketches[a] ^ sketches[b]).sum(axis=1, dtype=np.int64)
        rank = np.where(np.arange(len(a)) < len(linked), 0.0, 1 + odd / (sizes[a] + sizes[b]))
        return pa.table({"a": key[a], "b": key[b], "rank": rank})

    return meet


def _connect(n: int, percent: int, arrange: Callable[[np.ndarray], np.ndarray], similar: Matcher):
    """Links (a, b) that connect the groups of one cluster, from its rows (key, group, text)."""

    def connect(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        keys, groups, found = table["key"].to_numpy(), table["group"].to_numpy(), {}
        texts = pa.concat_arrays(table["text"].chunks)
        sets = [s for part in text_slices(texts) if len(part) for s in shingle_sets(part, n)]
        for i, grams in enumerate(sets):
            if set_key(grams) == keys[i]:  # ids that repeat with other texts bring those along
                found[keys[i]] = i
        rows = np.array(list(found.values()), np.int64)
        if len(rows) < 2:
            return pa.table({"a": pa.array([], pa.int64()), "b": pa.array([], pa.int64())})
        sizes = np.array([len(sets[i]) for i in rows], np.int64)
        sketches = np.stack([odd_sketch(sets[i]) for i in rows])
        a, b = connecting_pairs(sizes, sketches, groups[rows], percent, [arrange(sets[i]) for i in rows], similar).T
        return pa.table({"a": keys[rows[a]], "b": keys[rows[b]]})

    return connect


def _in_blocks(rows: DataFrame, name: str, blocks: Column) -> DataFrame:
    """``rows`` with the groups ``name`` cut into so many ``blocks``, each two of which meet in a group of their own."""
    own = F.pmod(F.xxhash64("key"), blocks)
    dealt = rows.withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), blocks - 1)))
    return dealt.withColumn(name, F.when(blocks <= 1, F.col(name)).otherwise(
        F.xxhash64(name, F.least(own, "other"), F.greatest(own, "other"))))


def link_sets(members: DataFrame, sets: DataFrame, n: int, percent: int, confirm: Callable[[DataFrame], DataFrame],
              texts_of: Callable[[DataFrame, str], DataFrame], similar: Matcher, work: Workspace,
              arrange: Callable[[np.ndarray], np.ndarray] = np.asarray) -> DataFrame:
    """Links (a, b) that connect all similar sets that share a bucket.

    ``members`` has distinct rows (bucket, key), ``sets`` each key's ``size`` and
    ``sketch``. ``confirm(pairs)`` returns the similar ones among distinct pairs of keys,
    ``texts_of(keys, name)`` their texts, and ``similar`` decides on sets that were put in order by ``arrange``.
    """
    # Near copies meet in many buckets with the same members. One of those is enough.
    content = F.sum(F.xxhash64("key").cast("decimal(38,0)"))
    contents = members.groupBy("bucket").agg(F.count("*").alias("n"), content.alias("content"), F.min("key").alias("low"))
    needed = contents.where("n > 1").groupBy("n", "content", "low").agg(F.min("bucket").alias("bucket")).select("bucket", "n")
    needed = work.keep(needed, "needed")
    members = work.keep(members.join(broadcast_if_small(needed, 24), "bucket").join(sets, "key"), "sketched")

    def met(rows: DataFrame, first: bool) -> DataFrame:
        cells = 1 + rows.count() // CELL_ROWS
        dealt = _in_blocks(rows, "bucket", F.ceil(F.col("n") / CELL_ROWS))
        return dealt.groupBy(F.pmod("bucket", F.lit(cells)).alias("cell")).applyInArrow(_meet(percent, first), "a bigint, b bigint, rank double")

    best = met(members.withColumn("group", F.col("key")), True).groupBy("a").agg(F.min_by("b", F.struct("rank", "b")).alias("b"))
    found = work.keep(confirm(best.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()), "found")
    work.drop("pairs", "pairs-ids", "pairs-texts")

    groups = connected_components(found, work, "groups").withColumnRenamed("node", "key").withColumnRenamed("component", "group")
    placed = members.join(groups, "key", "left").withColumn("group", F.coalesce("group", "key"))
    placed = work.keep(placed, "placed")
    mixed = placed.groupBy("bucket").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low != high")
    ties = work.keep(met(placed.join(mixed.select("bucket"), "bucket", "left_semi"), False).select("a", "b").distinct(), "ties")
    work.drop("needed", "sketched", "placed")

    clusters = connected_components(ties, work, "clusters").select(F.col("node").alias("key"), F.col("component").alias("cluster"))
    texts = texts_of(clusters.select("key"), "clusters").join(clusters, "key").join(groups, "key", "left")
    texts = work.keep(texts.select("cluster", "key", F.coalesce("group", "key").alias("group"), "text"), "clustered")
    work.drop("clusters-ids", "clusters-texts")
    weights = texts.groupBy("cluster").agg(F.ceil(F.sum(F.octet_length("text")) / CELL_BYTES).alias("blocks"))
    dealt = _in_blocks(texts.join(weights, "cluster"), "cluster", F.greatest("blocks", F.lit(1)))
    links = dealt.select("cluster", "key", "group", "text").groupBy("cluster").applyInArrow(_connect(n, percent, arrange, similar), "a bigint, b bigint")
    return work.keep(found.union(links), "links")


def texts_of_keys(keys: DataFrame, rows: DataFrame, docs: DataFrame, id_col: str, text_col: str, name: str, work: Workspace) -> DataFrame:
    """(key, text) for distinct set ``keys``, from a document of each that ``rows`` (doc_id, key) names.

    Ids that repeat with other texts bring those along; their keys differ.
    """
    ids = work.keep(rows.join(keys, "key").groupBy("key").agg(F.min("doc_id").alias("wanted_id")), f"{name}-ids")
    texts = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text")).join(
        broadcast_if_small(ids), F.col("doc_id").eqNullSafe(F.col("wanted_id")))
    return work.keep(texts.select("key", "text"), f"{name}-texts")


def texts_of_pairs(pairs: DataFrame, texts_of: Callable[[DataFrame, str], DataFrame], work: Workspace) -> DataFrame:
    """``pairs`` (a, b) of set keys with a text of each."""
    pairs = work.keep(pairs, "pairs")
    texts = texts_of(pairs.select(F.col("a").alias("key")).union(pairs.select("b")).distinct(), "pairs")
    both = pairs.join(texts.select(F.col("key").alias("b"), F.col("text").alias("text_b")), "b").join(
        texts.select(F.col("key").alias("a"), F.col("text").alias("text_a")), "a")
    return both.select("a", "b", "text_a", "text_b")


def grouped_rows(rows: DataFrame, found: DataFrame, work: Workspace) -> DataFrame:
    """(doc_id, n_shingles, component_id) of ``rows`` (doc_id, n_shingles, key), whose sets are linked by ``found`` (a, b)."""
    groups = connected_components(found, work, "all").withColumnRenamed("node", "key")
    smallest = rows.where("n_shingles > 0").join(groups, "key").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    linked = work.keep(groups.join(smallest, "component").select("key", "component_id"), "linked")
    # Sets without links to others are left to their copies.
    copies = rows.where("n_shingles > 0").groupBy("key").agg(F.min("doc_id").alias("copy_id"), F.count("*").alias("n")).where("n > 1")
    named = copies.select("key", "copy_id").join(linked, "key", "full").select("key", F.coalesce("component_id", "copy_id").alias("component_id"))
    named = work.keep(named, "named")
    own = F.when(F.col("n_shingles") > 0, F.col("component_id"))
    return rows.join(broadcast_if_small(named, 48), "key", "left").select(
        "doc_id", F.col("n_shingles").cast("bigint").alias("n_shingles"), F.coalesce(own, F.col("doc_id")).alias("component_id"))
