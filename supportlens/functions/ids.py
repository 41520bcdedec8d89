"""Stable record ids: the same input key gives the same id on every run."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from supportlens.functions.text import _col


def stable_id(prefix: str, key) -> Column:
    """``prefix-`` and the SHA-256 of the key: unique per key and repeatable across reruns."""
    return F.concat(F.lit(f"{prefix}-"), F.sha2(_col(key).cast("string"), 256))
