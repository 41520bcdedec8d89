"""Benchmark decontamination with suffix arrays over the training texts.

Every shard of documents gets a suffix array over its words. Every suffix of
every benchmark item is binary-searched in it, one word deeper at a time, which
gives all places where a window of the item occurs and, for every place in the
texts, the longest verbatim match that starts there.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supportlens.llm.shared import Workspace, fresh_name
from supportlens.llm.words import ALPHANUMERIC, split_words, text_slices

#: Texts are searched in slices of this many bytes; the suffix array and its helpers take about fifteen times as much.
SLICE_BYTES = 1 << 20
#: Benchmark text is sent to the executors in blocks of about this many characters.
BLOCK_CHARS = 16 << 20

_RESULT = ("struct<n_words: bigint, n_hit: bigint, hit_words: binary, items: array<string>, "
           "longest: int, longest_at: bigint, longest_item: string>")


class Items(NamedTuple):
    """A block of benchmark items as word codes (1, 2, ...), one suffix per word."""

    ids: np.ndarray
    vocabulary: pa.Array
    codes: np.ndarray
    ends: np.ndarray
    owner: np.ndarray
    window: np.ndarray


def index_items(ids: list[str], texts: list[str], window: int) -> Items:
    """Codes, item end, item and window length of each suffix; 0 where no whole window starts."""
    words = split_words(pc.fill_null(pa.array(texts, pa.string()), ""), ALPHANUMERIC)
    encoded = words.values.dictionary_encode()
    lengths = np.diff(words.offsets)
    owner = np.repeat(np.arange(len(ids)), lengths)
    ends = words.offsets[1:][owner]
    at = np.arange(len(owner))
    need = np.minimum(lengths, window)[owner]
    return Items(np.array(ids, dtype=object), encoded.dictionary,
                 encoded.indices.to_numpy(zero_copy_only=False).astype(np.int64) + 1, ends, owner,
                 np.where(at + need <= ends, need, 0))


def suffix_array(codes: np.ndarray, depth: int) -> np.ndarray:
    """Start positions of the non-zero suffixes of ``codes``, ordered by their first ``depth`` words.

    Prefix doubling: each pass orders only the suffixes that are still tied.
    Zero marks a word that no search looks for, so what follows it doesn't matter.
    """
    starts = np.flatnonzero(codes)
    order = starts[np.argsort(codes[starts], kind="stable")]
    rank = np.zeros(2 * len(codes) + 1, np.int64)
    slots = np.arange(len(order))
    key, known = codes[order], 1
    while len(slots):
        new = np.diff(key, prepend=-1) != 0
        first = slots[np.flatnonzero(new)[np.cumsum(new) - 1]]
        rank[order[slots]] = first + 1
        tied = ~(new & np.append(new[1:], True))
        slots = slots[tied]
        if known >= depth or not len(slots):
            break
        at = order[slots]
        key = rank[at] * (len(codes) + 1) + rank[np.minimum(at + known, len(codes))]
        sort = np.argsort(key, kind="stable")
        order[slots], key, known = at[sort], key[sort], 2 * known
    return order


def _narrow(codes: np.ndarray, order: np.ndarray, lo: np.ndarray, hi: np.ndarray, depth: int, want: np.ndarray,
            right: bool) -> np.ndarray:
    """First slot in each [lo, hi) whose word at ``depth`` is not below (``right``: is above) the wanted one."""
    lo, hi = lo.copy(), hi.copy()
    for _ in range(int(np.max(hi - lo, initial=0)).bit_length()):
        mid = (lo + hi) >> 1
        word = codes[order[np.minimum(mid, len(order) - 1)] + depth]
        below = ((word <= want) if right else (word < want)) & (lo < hi)
        lo, hi = np.where(below, mid + 1, lo), np.where(below, hi, mid)
    return lo


def _places(order: np.ndarray, lo: np.ndarray, hi: np.ndarray, suffixes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All places in the distinct slot ranges [lo, hi), each with the first suffix that has its range."""
    slots, first = np.unique(lo, return_index=True)
    count = (hi - lo)[first]
    within = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    return order[np.repeat(slots, count) + within], np.repeat(suffixes[first], count)


def search(codes: np.ndarray, items: Items) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Occurrences of windows, then the longest match that starts at each place and the first item suffix that has it.

    The first array has rows (start, length, suffix): each distinct window is
    listed with the first item suffix that has it; the second maps every suffix
    with a window that occurs to that first suffix.
    """
    depth = int((items.ends - np.arange(len(items.ends))).max(initial=1))
    codes = np.append(codes, np.zeros(depth + 1, codes.dtype))
    order = suffix_array(codes, depth)
    live = np.arange(len(items.codes))
    lo, hi = np.zeros(len(live), np.int64), np.full(len(live), len(order))
    longest, source = np.zeros(len(codes), np.int64), np.zeros(len(codes), np.int64)
    same = np.full(len(live), -1)
    found = []
    known = 0
    while len(live) and len(order):
        # -1 is no word of any text, so an item matches nothing beyond its end.
        want = np.where(live + known < items.ends[live], items.codes[np.minimum(live + known, len(items.codes) - 1)], -1)
        left = _narrow(codes, order, lo, hi, known, want, right=False)
        right = _narrow(codes, order, left, hi, known, want, right=True)
        # Places that this word rules out have their longest match now, unless another suffix goes on with them.
        shrunk = (right - left < hi - lo) & (known > 0)
        at, suffix = _places(order, lo[shrunk], hi[shrunk], live[shrunk])
        longest[at], source[at] = known, suffix
        there = right > left
        live, lo, hi, known = live[there], left[there], right[there], known + 1
        whole = items.window[live] == known
        if whole.any():
            _, first, index = np.unique(lo[whole], return_index=True, return_inverse=True)
            same[live[whole]] = live[whole][first][index]
            starts, suffix = _places(order, lo[whole], hi[whole], live[whole])
            found.append(np.stack([starts, np.full(len(starts), known), suffix]))
    return np.concatenate(found, axis=1) if found else np.zeros((3, 0), np.int64), same, longest, source


def match_shard(texts: pa.Array, earlier: list[dict | None], items: Items) -> list[dict]:
    """One result per text; ``earlier`` has those of the blocks of items searched before."""
    words = split_words(texts, ALPHANUMERIC)
    sizes = np.diff(words.offsets)
    codes = pc.fill_null(pc.index_in(words.values, value_set=items.vocabulary), -1).to_numpy(zero_copy_only=False) + 1
    # One 0 after each text keeps matches from running into the next one.
    shifted = words.offsets + np.arange(len(words.offsets))
    text_of = np.repeat(np.arange(len(sizes)), sizes)
    spaced = np.zeros(int(shifted[-1]) + 1, np.int64)
    spaced[np.arange(len(codes)) + text_of] = codes
    (starts, lengths, suffixes), same, longest, source = search(spaced, items)

    change = np.bincount(starts, minlength=len(spaced) + 1) - np.bincount(starts + lengths, minlength=len(spaced) + 1)
    hit = np.cumsum(change) > 0
    item_sets: dict[int, set[str]] = {}
    if len(starts):
        having = np.flatnonzero(same >= 0)
        by_first: dict[int, set[str]] = {}
        for first, owner in np.unique(np.stack([same[having], items.owner[having]], axis=1), axis=0):
            by_first.setdefault(int(first), set()).add(items.ids[owner])
        owners = np.searchsorted(shifted, starts, side="right") - 1
        for text, suffix in np.unique(np.stack([owners, suffixes], axis=1), axis=0):
            item_sets.setdefault(int(text), set()).update(by_first[int(suffix)])

    results = []
    for i, before in enumerate(earlier):
        marks = hit[shifted[i]:shifted[i] + sizes[i]]
        ids = item_sets.get(i, set())
        reach = longest[shifted[i]:shifted[i + 1]]
        at = int(np.argmax(reach))
        length = int(reach[at])
        at, item = (at, items.ids[items.owner[source[shifted[i] + at]]]) if length else (None, None)
        if before:
            if before["hit_words"]:
                marks = marks | np.unpackbits(np.frombuffer(before["hit_words"], np.uint8))[:sizes[i]].astype(bool)
            ids = ids | set(before["items"])
            other = before["longest"], before["longest_at"], before["longest_item"]
            if other[0] and (-other[0], *other[1:]) < (-length, at, item):
                length, at, item = other
        n_hit = int(marks.sum())
        results.append({"n_words": int(sizes[i]), "n_hit": n_hit, "hit_words": np.packbits(marks).tobytes() if n_hit else b"",
                        "items": sorted(ids), "longest": length, "longest_at": at, "longest_item": item})
    return results


def _matcher(items: Items):
    kind = pa.struct([("n_words", pa.int64()), ("n_hit", pa.int64()), ("hit_words", pa.binary()),
                      ("items", pa.list_(pa.string())), ("longest", pa.int32()), ("longest_at", pa.int64()),
                      ("longest_item", pa.string())])

    def match(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, earlier in batches:
            before, results = earlier.to_pylist(), []
            for part in text_slices(texts, SLICE_BYTES):
                results += match_shard(part, before[len(results):len(results) + len(part)], items)
            yield pa.array(results, kind)

    return F.arrow_udf(match, _RESULT).asNondeterministic()  # so that Spark never evaluates it twice for one row


def with_benchmark_matches(docs: DataFrame, benchmark: DataFrame, into: str, window: int = 13, text_col: str = "text",
                           item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """``docs`` with a struct column ``into`` that says what each text shares with ``benchmark``.

    Words are runs of letters, digits and non-ASCII characters after lower-casing
    A-Z. A window is ``window`` consecutive words of an item; an item of fewer
    words is one window. ``n_hit`` counts the words inside any occurrence of a
    window, ``items`` lists the ids of the items whose windows occur (as strings;
    a null id is an empty string), and ``longest``, ``longest_at`` and
    ``longest_item`` give the text's longest run of words that some item has too,
    the first such run and the first such item if there are several. Null texts
    have no words; an empty benchmark hits nothing.

    The benchmark reaches the executors in blocks of bounded size; each further
    block adds to the results of those before it. Between two blocks the rows are
    written to the shared folder, so that nothing holds more than one block.
    """
    chars = F.coalesce(F.length(item_text_col), F.lit(0))
    items = benchmark.select(F.coalesce(F.col(item_col).cast("string"), F.lit("")).alias("id"),
                             F.coalesce(F.col(item_text_col), F.lit("")).alias("text"), chars.alias("chars"))
    blocks = 1 + (items.agg(F.sum("chars")).first()[0] or 0) // BLOCK_CHARS
    items = items.withColumn("block", F.pmod(F.xxhash64("id", "text"), F.lit(blocks)))
    result = docs.withColumn(into, F.lit(None).cast(_RESULT))
    work = Workspace(docs.sparkSession, "benchmark-matches") if blocks > 1 else None
    for block in range(blocks):
        if block:
            result = work.keep(result, f"block_{block}")
            work.drop(*work.written - {f"block_{block}"})
        rows = items.where(F.col("block") == block).orderBy("id", "text").collect()
        index = index_items([r["id"] for r in rows], [r["text"] for r in rows], window)
        result = result.withColumn(into, _matcher(index)(F.col(text_col), F.col(into)))
    return result


def is_contaminated(match: str) -> F.Column:
    """At least one word in twenty, and at least one, lies inside a benchmark window."""
    return (F.col(f"{match}.n_hit") > 0) & (20 * F.col(f"{match}.n_hit") >= F.col(f"{match}.n_words"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = 13, text_col: str = "text") -> DataFrame:
    """``docs`` without the documents that :func:`is_contaminated` marks; columns are unchanged."""
    into = fresh_name(docs, "benchmark_match")
    return with_benchmark_matches(docs, benchmark, into, window, text_col).where(~is_contaminated(into)).drop(into)
