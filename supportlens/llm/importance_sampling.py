"""Drawing documents that resemble a target collection, by importance of hashed word n-grams.

Texts are scanned by an Aho-Corasick automaton over the most frequent words,
each between two delimiters. A match brings the word's CRC and length; those of
neighbouring words are composed into the CRC of their n-gram, which names its
bucket, without building the n-gram. Words that the automaton doesn't match
get their CRC from their bytes, so the dictionary decides how fast a text is
read, never what is counted.
"""

from __future__ import annotations

import itertools
import math
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from supportlens.llm.shared import Workspace
from supportlens.llm.words import ALPHANUMERIC, split_words, text_slices
from supportlens.operators.positions import with_position

#: Words in the dictionary, the most frequent ones of all texts.
DICTIONARY_WORDS = 10_000
#: Words are proposed for the dictionary where they stand this often in a few megabytes of text.
FREQUENT_IN_SLICE = 4
#: Longer words (in bytes) that are not in the dictionary are hashed one by one.
LONG_WORD = 64

_BYTES = np.arange(256)
#: Bytes that form no word become the delimiter; A-Z are lower-cased.
_NORMAL = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, np.where(ALPHANUMERIC, _BYTES, 32)).astype(np.uint8).tobytes()


def _zero_byte_tables(doublings: int) -> list[np.ndarray]:
    """Lookup tables that carry a CRC over 1, 2, 4, ... zero bytes: one table per byte of the CRC."""
    one = np.array([[zlib.crc32(b"\0", value << (8 * byte)) ^ zlib.crc32(b"\0") for value in range(256)] for byte in range(4)], np.uint32)
    tables = [one]
    while len(tables) < doublings:
        tables.append(np.stack([_carry(tables[-1], part) for part in tables[-1]]))
    return tables


def _carry(table: np.ndarray, crcs: np.ndarray) -> np.ndarray:
    return table[0][crcs & 255] ^ table[1][(crcs >> 8) & 255] ^ table[2][(crcs >> 16) & 255] ^ table[3][crcs >> 24]


_CRC_BYTES = np.array([zlib.crc32(bytes([b])) ^ zlib.crc32(b"\0") for b in range(256)], np.uint32)
_TABLES = _zero_byte_tables(32)


def crc_of_joined(first: np.ndarray, second: np.ndarray, second_bytes: np.ndarray) -> np.ndarray:
    """The CRC-32 of strings put together from two parts with known CRCs."""
    first, left, step = first.copy(), second_bytes.copy(), 0
    while left.any():
        odd = (left & 1).astype(bool)
        first[odd] = _carry(_TABLES[step], first[odd])
        left, step = left >> 1, step + 1
    return first ^ second


def _crcs(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The CRC-32 of many short pieces of ``data`` at once, and of long ones one by one."""
    order = np.argsort(-sizes, kind="stable")
    starts, sizes = starts[order], sizes[order]
    crcs = np.full(len(starts), 0xFFFFFFFF, np.uint32)
    n_long = int((sizes > LONG_WORD).sum())
    for step in range(int(sizes[n_long]) if n_long < len(sizes) else 0):
        end = int(np.searchsorted(-sizes, -step))  # pieces that have a byte at this step
        now = crcs[n_long:end]
        crcs[n_long:end] = _CRC_BYTES[(now ^ data[starts[n_long:end] + step]) & 255] ^ (now >> 8)
    crcs = ~crcs
    for i in range(n_long):
        crcs[i] = zlib.crc32(data[starts[i]:starts[i] + sizes[i]])
    result = np.empty_like(crcs)
    result[order] = crcs
    return result


class Dictionary:
    """Frequent words (as UTF-8) with their payloads. The automaton is built once in each worker."""

    def __init__(self, words: list[bytes]):
        self.words = words
        self.automaton = None

    def __getstate__(self):
        return {"words": self.words, "automaton": None}

    def _build(self) -> None:
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for i, word in enumerate(self.words):
            self.automaton.add_word(f" {word.decode('latin-1')} ", i)
        self.automaton.make_automaton()
        self.crcs = np.array([zlib.crc32(w) for w in self.words], np.uint32)
        self.sizes = np.array([len(w) for w in self.words], np.int64)

    def scan(self, text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """CRC, length and start of each word of ``text``, which has a delimiter before and after every word."""
        if self.automaton is None:
            self._build()
        # One character per byte, so that places in the automaton's text are places in the bytes.
        matches = itertools.chain.from_iterable(self.automaton.iter(text.decode("latin-1"))) if self.words else ()
        ends, index = np.array(list(matches), np.int64).reshape(-1, 2).T
        data = np.frombuffer(text, np.uint8)
        borders = np.flatnonzero(np.diff(data != 32)) + 1
        starts, sizes = borders[::2], borders[1::2] - borders[::2]
        crcs, known = np.zeros(len(starts), np.uint32), np.zeros(len(starts), bool)
        at = np.searchsorted(starts, ends - self.sizes[index])
        crcs[at], known[at] = self.crcs[index], True
        crcs[~known] = _crcs(data, starts[~known], sizes[~known])
        return crcs, sizes, starts


class Features(NamedTuple):
    """Buckets of the features of several texts, the text each belongs to, and the number of words per text."""

    buckets: np.ndarray
    text: np.ndarray
    n_words: np.ndarray


def text_features(texts: pa.Array, dictionary: Dictionary, longest: int, buckets: int) -> Features:
    """All runs of 1 to ``longest`` words of ``texts`` (no nulls), hashed into ``buckets``."""
    coded = [t.translate(_NORMAL) for t in texts.cast(pa.binary()).to_pylist()]
    begins = np.cumsum([0, *[len(t) + 1 for t in coded]])[:-1]
    crcs, sizes, starts = dictionary.scan(b" " + b" ".join(coded) + b" ")
    text = np.searchsorted(begins, starts - 1, side="right") - 1
    space = np.full(len(crcs), zlib.crc32(b" "), np.uint32)
    spaced = crc_of_joined(space, crcs, sizes) if longest > 1 else crcs
    found, owners, run = [crcs % buckets], [text], crcs
    for n in range(1, longest):
        run = crc_of_joined(run[:-1], spaced[n:], sizes[n:] + 1)
        whole = text[n:] == text[:len(text) - n]
        found.append(run[whole] % buckets)
        owners.append(text[n:][whole])
    return Features(np.concatenate(found).astype(np.int64), np.concatenate(owners), np.bincount(text, minlength=len(texts)))


def _frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in text_slices(batch.column(0)):
            counts = split_words(texts, ALPHANUMERIC).values.value_counts()
            counts = counts.filter(pc.greater_equal(counts.field("counts"), FREQUENT_IN_SLICE))
            yield pa.RecordBatch.from_arrays([counts.field("values"), counts.field("counts")], ["word", "n"])


def frequent_words(texts: DataFrame, limit: int = DICTIONARY_WORDS) -> Dictionary:
    """The most frequent words of the one column of ``texts``, as a dictionary to scan with."""
    counted = texts.mapInArrow(_frequent, "word binary, n bigint").groupBy("word").agg(F.sum("n").alias("n"))
    return Dictionary([bytes(r["word"]) for r in counted.orderBy(F.desc("n"), "word").limit(limit).collect()])


def bucket_counts(texts: DataFrame, dictionary: Dictionary, longest: int, buckets: int) -> np.ndarray:
    """How many features of the one column of ``texts`` fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for part in text_slices(batch.column(0), 1 << 20):
                if len(part):
                    total += np.bincount(text_features(part, dictionary, longest, buckets).buckets, minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    result = np.zeros(buckets, np.int64)
    for row in texts.mapInArrow(count, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        result[row["bucket"]] = row["n"]
    return result


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Per bucket, a thousand times the log of how much likelier the target uses it, with one added to each count; rounded down."""
    buckets, all_corpus, all_target = len(corpus), int(corpus.sum()), int(target.sum())
    return np.array([math.floor(1000 * math.log((t + 1) * (all_corpus + buckets) / ((s + 1) * (all_target + buckets))))
                     for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def _weigher(gains: np.ndarray, dictionary: Dictionary, longest: int):
    kind = pa.struct([("n_words", pa.int64()), ("n_features", pa.int64()), ("weight", pa.int64())])

    def weigh(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            parts = []
            for texts in text_slices(batch, 1 << 20):
                if len(texts):
                    found = text_features(texts, dictionary, longest, len(gains))
                    order = np.argsort(found.text, kind="stable")
                    sums = np.concatenate([[0], np.cumsum(gains[found.buckets[order]])])
                    ends = np.concatenate([[0], np.cumsum(np.bincount(found.text, minlength=len(texts)))])
                    parts.append(pa.StructArray.from_arrays([pa.array(found.n_words.astype(np.int64)), pa.array(np.diff(ends)),
                                                             pa.array(np.diff(sums[ends]))], fields=list(kind)))
            yield pa.concat_arrays(parts) if parts else pa.array([], kind)

    return F.arrow_udf(weigh, "n_words bigint, n_features bigint, weight bigint")


def random_bonus(key: Column, seed: int) -> Column:
    """A Gumbel variate in thousandths, rounded down. Ranking by weight plus bonus draws without replacement in proportion to exp(weight / 1000)."""
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256), 1, 8)
    uniform = (F.conv(digits, 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(uniform)))


def importance_sample(docs: DataFrame, target: DataFrame, percent: int = 10, longest: int = 2, buckets: int = 10_000, least_words: int = 20,
                      seed: int = 2024, id_col: str = "doc_id", text_col: str = "text", target_text_col: str = "text") -> DataFrame:
    """Draw ``percent`` % of the documents, those that resemble ``target`` with the higher chance.

    Words are runs of letters, digits and non-ASCII characters after
    lower-casing A-Z; features are all runs of 1 to ``longest`` words, joined by
    one space and hashed by CRC-32. Only documents of at least ``least_words``
    words take part. Null and empty texts have no features and weight 0; so does
    every document's bucket gain if both tables are empty. Ties go to the smaller id;
    rows that repeat an id get the same bonus and are ranked next to each other, null ids first.

    Returns ``id_col``, n_features, weight, score and rank (null if not drawn)
    for every row; other columns are not read.
    """
    work = Workspace(docs.sparkSession, "importance-sample")
    texts, wanted = docs.select(text_col), target.select(target_text_col)
    dictionary = frequent_words(texts)
    gains = bucket_gains(bucket_counts(texts, dictionary, longest, buckets), bucket_counts(wanted, dictionary, longest, buckets))
    weighed = docs.select(F.col(id_col).alias("id"), _weigher(gains, dictionary, longest)(F.col(text_col)).alias("w"))
    score = F.col("w.weight") + random_bonus(F.col("id"), seed)
    scored = work.keep(weighed.select("id", "w.n_words", "w.n_features", "w.weight", score.alias("score")), "scored")

    eligible = scored.where(F.col("n_words") >= least_words)
    drawn = percent * eligible.count() // 100
    ranked = with_position(eligible, [F.desc("score"), F.asc("id"), F.asc("weight")], "rank")
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
    rest = scored.where(F.col("n_words") < least_words).withColumn("rank", F.lit(None).cast("bigint"))
    return ranked.unionByName(rest).select(F.col("id").alias(id_col), "n_features", "weight", "score", "rank")
