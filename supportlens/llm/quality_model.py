"""A quality classifier: a factorisation machine over hashed words and structure statistics.

Pairwise interactions have low rank, so a text is scored in linear time: for each
factor, half of (sum of v x) squared minus the sum of (v x) squared.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from supportlens.llm.words import NON_SPACE, split_words, text_slices, word_hashes

WORD_BITS = 15
BINS = 12
#: At most so many labelled documents are used for fitting; scoring always covers all documents.
TRAINING_ROWS = 6_000

_BYTES = np.arange(256)
_UPPER = (_BYTES >= 65) & (_BYTES <= 90)
_LOWER = (_BYTES >= 97) & (_BYTES <= 122)
_DIGIT = (_BYTES >= 48) & (_BYTES <= 57)
_BREAK = _BYTES == 10
_SENTENCE = np.isin(_BYTES, [33, 44, 46, 63])
_SYMBOL = (_BYTES > 32) & (_BYTES < 127) & ~(_UPPER | _LOWER | _DIGIT | _SENTENCE)


class Features(NamedTuple):
    """Hashed words of several texts in a row with their values, and one row of statistics per text."""

    words: np.ndarray
    values: np.ndarray
    offsets: np.ndarray
    statistics: np.ndarray


class Model(NamedTuple):
    """Bin edges of the statistics, then bias, weights and factors of words and bins."""

    edges: np.ndarray
    bias: float
    weights: np.ndarray
    factors: np.ndarray


def text_features(texts: pa.Array) -> Features:
    """Features of texts without nulls. Word values are counts scaled to length 1 per text."""
    split = split_words(texts, NON_SPACE)
    sizes = np.diff(split.offsets)
    n = len(sizes)
    text_of = np.repeat(np.arange(n), sizes)
    hashed = word_hashes(split.values)
    keys, counts = np.unique((text_of << WORD_BITS) | (hashed >> np.uint64(64 - WORD_BITS)).astype(np.int64), return_counts=True)
    offsets = np.searchsorted(keys, np.arange(n + 1) << WORD_BITS)
    owner = keys >> WORD_BITS
    norms = np.sqrt(np.bincount(owner, weights=counts.astype(float) ** 2, minlength=n))

    raw = texts.cast(pa.binary())
    bounds = np.frombuffer(raw.buffers()[1], np.int32)[raw.offset:raw.offset + n + 1].astype(np.int64) if n else np.zeros(1, np.int64)
    data = np.frombuffer(raw.buffers()[2] or b"", np.uint8)[bounds[0]:bounds[-1]]
    bounds = bounds - bounds[0]
    length = np.maximum(np.diff(bounds), 1)

    def share(kind: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(kind[data]), bounds)) / length

    def per_word(flags: np.ndarray) -> np.ndarray:
        return np.bincount(text_of, weights=flags, minlength=n) / np.maximum(sizes, 1)

    again = np.zeros(len(hashed), bool)
    again[1:] = (hashed[1:] == hashed[:-1]) & (text_of[1:] == text_of[:-1])
    statistics = np.stack([
        np.log1p(sizes), length / np.maximum(sizes, 1), share(_UPPER), share(_DIGIT), share(_SENTENCE), share(_SYMBOL),
        share(_BREAK), per_word(again), np.diff(offsets) / np.maximum(np.sqrt(sizes), 1),
        np.sqrt(np.bincount(owner, weights=counts.astype(float) ** 2, minlength=n)) / np.maximum(sizes, 1),
    ], axis=1) if n else np.zeros((0, 10))
    return Features((keys & ((1 << WORD_BITS) - 1)).astype(np.int32), (counts / norms[owner]).astype(np.float32), offsets, statistics)


def _inputs(features: Features, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Feature numbers, values and text numbers: the words, then one bin per statistic."""
    n, kinds = features.statistics.shape
    bins = np.stack([np.searchsorted(edges[k], features.statistics[:, k]) for k in range(kinds)], axis=1)
    bins = (1 << WORD_BITS) + np.arange(kinds) * BINS + bins
    return (np.concatenate([features.words, bins.ravel()]),
            np.concatenate([features.values, np.full(bins.size, 1 / np.sqrt(kinds), np.float32)]),
            np.concatenate([np.repeat(np.arange(n), np.diff(features.offsets)), np.repeat(np.arange(n), kinds)]))


def _raw_score(model: Model, columns: np.ndarray, values: np.ndarray, rows: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Log-odds per text and the sums of v x per factor, by the sum-of-squares identity."""
    sums = np.empty((model.factors.shape[1], n))
    score = model.bias + np.bincount(rows, weights=model.weights[columns] * values, minlength=n)
    for f in range(len(sums)):
        part = model.factors[columns, f] * values
        sums[f] = np.bincount(rows, weights=part, minlength=n)
        score += 0.5 * (sums[f] ** 2 - np.bincount(rows, weights=part * part, minlength=n))
    return score, sums


def score_texts(model: Model, texts: pa.Array) -> np.ndarray:
    """Probability of good quality per text."""
    features = text_features(texts)
    score, _ = _raw_score(model, *_inputs(features, model.edges), len(features.statistics))
    return 1 / (1 + np.exp(-np.clip(score, -30, 30)))


def fit(texts: pa.Array, labels: np.ndarray, factors: int = 4, steps: int = 300, batch: int = 128, rate: float = 0.02,
        decay: float = 1e-4, seed: int = 1) -> Model:
    """Fit by Adam on mini-batches of the logistic loss, in at least ``steps`` steps and 4 passes.

    Without rows, every text scores 0.5.
    """
    random = np.random.default_rng(seed)
    parts = [text_features(part) for part in text_slices(texts)] if len(texts) else []
    kinds = 10
    width = (1 << WORD_BITS) + kinds * BINS
    statistics = np.concatenate([p.statistics for p in parts]) if parts else np.zeros((1, kinds))
    edges = np.quantile(statistics, np.linspace(0, 1, BINS + 1)[1:-1], axis=0).T
    if not parts:
        return Model(edges, 0.0, np.zeros(width), np.zeros((width, factors)))
    sizes = np.concatenate([np.diff(p.offsets) for p in parts])
    whole = Features(np.concatenate([p.words for p in parts]), np.concatenate([p.values for p in parts]),
                     np.concatenate([[0], np.cumsum(sizes)]), statistics)
    columns, values, rows = _inputs(whole, edges)
    order = np.argsort(rows, kind="stable")
    columns, values, starts = columns[order], values[order], np.searchsorted(rows[order], np.arange(len(labels) + 1))

    table = np.concatenate([np.zeros((width, 1)), random.normal(0, 0.05, (width, factors))], axis=1)
    bias = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    mean, square = np.zeros_like(table), np.zeros_like(table)
    step = 0
    for _ in range(max(4, -(-steps * batch // len(labels)))):
        shuffled = random.permutation(len(labels))
        for at in range(0, len(labels), batch):
            chosen = shuffled[at:at + batch]
            counts = starts[chosen + 1] - starts[chosen]
            index = np.repeat(starts[chosen] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
            used, column = np.unique(columns[index], return_inverse=True)
            value, row = values[index], np.repeat(np.arange(len(chosen)), counts)
            model = Model(edges, bias, table[used, 0], table[used, 1:])
            score, sums = _raw_score(model, column, value, row, len(chosen))
            error = (1 / (1 + np.exp(-np.clip(score, -30, 30))) - labels[chosen]) / len(chosen)
            slope = np.empty((len(used), factors + 1))
            weighted = error[row] * value
            slope[:, 0] = np.bincount(column, weights=weighted, minlength=len(used))
            own = np.bincount(column, weights=weighted * value, minlength=len(used))
            for f in range(factors):
                slope[:, f + 1] = np.bincount(column, weights=weighted * sums[f][row], minlength=len(used)) - own * table[used, f + 1]
            slope += decay * table[used]
            step += 1
            mean[used] = 0.9 * mean[used] + 0.1 * slope
            square[used] = 0.999 * square[used] + 0.001 * slope ** 2
            table[used] -= rate * (mean[used] / (1 - 0.9 ** step)) / (np.sqrt(square[used] / (1 - 0.999 ** step)) + 1e-8)
            bias -= rate * error.sum()
    return Model(edges, bias, table[:, 0].copy(), table[:, 1:].copy())


def is_held_out(doc_id: Column) -> Column:
    """One document in five, by the CRC-32 of its id, is never learnt from. A null id is not held out."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def train_quality_model(docs: DataFrame, labels: DataFrame, max_rows: int = TRAINING_ROWS, id_col: str = "doc_id",
                        text_col: str = "text", label_col: str = "quality") -> Model:
    """Fit on at most ``max_rows`` labelled documents that are not held out, chosen by a hash of their id."""
    usable = labels.where(~is_held_out(F.col(id_col)) & F.col(label_col).isNotNull()).select(
        F.col(id_col).alias("label_id"), F.col(label_col).cast("double").alias("label"))
    chosen = usable.orderBy(F.xxhash64("label_id"), "label_id", "label").limit(max_rows)
    joined = docs.join(F.broadcast(chosen), F.col(id_col) == F.col("label_id"))
    rows = joined.select("label_id", "label", F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    rows = rows.toArrow().sort_by([("label_id", "ascending"), ("label", "ascending"), ("text", "ascending")])
    return fit(rows["text"].combine_chunks(), rows["label"].to_numpy())


def quality_score(model: Model, text: Column) -> Column:
    """Score from 0 to 1, higher for better texts; only the text is read. Null counts as empty."""

    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(np.concatenate([score_texts(model, part) for part in text_slices(texts)]), pa.float64())

    return F.arrow_udf(score, DoubleType()).asNondeterministic()(text)


def drop_low_quality(docs: DataFrame, model: Model, least: float = 0.3, text_col: str = "text") -> DataFrame:
    """``docs`` without the documents that score below ``least``; columns are unchanged."""
    return docs.where(quality_score(model, F.col(text_col)) >= least)
