"""Token counts of whole texts, from encoders that run in batches on the executors and return lengths only."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from supportlens.llm.words import NON_SPACE, split_words, text_slices

#: Texts are encoded in batches of about this many bytes, whatever their number.
BATCH_BYTES = 16 << 20
#: A task remembers the lengths of this many distinct pieces.
REMEMBERED = 1 << 20


def count_tokens(encoder, texts: pa.Array, known: dict[bytes, int]) -> np.ndarray:
    """Tokens per text. ``encoder`` must drop white space, which makes every white space a safe place to cut.

    Texts are cut there into pieces, and each distinct piece is encoded once; ``known`` remembers its length.
    """
    pieces = split_words(texts, NON_SPACE, lower=False)
    encoded = pieces.values.dictionary_encode()
    distinct = encoded.dictionary.to_pylist()
    new = [piece for piece in distinct if piece not in known]
    if len(known) + len(new) > REMEMBERED:
        known.clear()
        new = distinct
    for at in range(0, len(new), 10_000):
        some = new[at:at + 10_000]
        known.update(zip(some, map(len, encoder.encode_batch_fast([p.decode() for p in some], add_special_tokens=False))))
    lengths = np.fromiter(map(known.__getitem__, distinct), np.int64, len(distinct))
    total = np.zeros(len(pieces.values) + 1, np.int64)
    if len(distinct):
        np.cumsum(lengths[encoded.indices.to_numpy(zero_copy_only=False)], out=total[1:])
    return np.diff(total[pieces.offsets])


def token_count(text: Column, tokenizer_file: str) -> Column:
    """The number of tokens of ``text`` under a tokenizer in the JSON format of the ``tokenizers`` library.

    No begin, end or other special tokens are added, nothing is truncated, and
    special strings inside a text count as the library's default has it. Null
    counts as empty. The file is read on the driver only; executors get its
    content. Tokenizers that keep white space are refused, since their texts
    can't be cut safely at white space.
    """
    content = Path(tokenizer_file).read_text(encoding="utf-8")

    def load():
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark already runs one task per core
        from tokenizers import Tokenizer

        return Tokenizer.from_str(content)

    if len(load().encode(" \t\n a  b ", add_special_tokens=False)) != len(load().encode("a b", add_special_tokens=False)):
        raise ValueError(f"{tokenizer_file}: its tokens depend on white space")

    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder, known = load(), {}
        for texts in batches:
            yield pa.array(np.concatenate([count_tokens(encoder, part, known) for part in text_slices(texts, BATCH_BYTES)]), pa.int64())

    return F.arrow_udf(count, LongType()).asNondeterministic()(text)
