"""Time-to-close text to whole seconds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from supportlens.functions.text import WHITESPACE_CLASS, _col

# One duration part: an integer with an optional sign and optional surrounding white space.
_PART = rf"{WHITESPACE_CLASS}*[+-]?[0-9]+{WHITESPACE_CLASS}*"
_SHAPE = rf"^{_PART}(?::{_PART}){{1,2}}$"


def ttc_seconds_expr(c) -> Column:
    """Seconds of an ``H:M:S`` or ``M:S`` duration; null when invalid or not positive.

    Each part is an integer with an optional sign and surrounding white space and
    no range check; three parts are hours, minutes, seconds and two parts are
    minutes, seconds. Other shapes, overflow and totals of zero or less are null.
    The text is checked and split once, as the optimizer copies the expression
    into filters and every place that uses it.
    """
    text = _col(c)
    parts = F.split(F.regexp_replace(text, rf"{WHITESPACE_CLASS}+", ""), ":", -1)
    total = F.aggregate(parts, F.lit(0).cast("long"), lambda sum_, part: F.try_add(F.try_multiply(sum_, F.lit(60)), part.try_cast("long")),
                        lambda seconds: F.when(seconds > 0, seconds))
    return F.when(text.rlike(_SHAPE), total)


def with_ttc_seconds(df, src: str = "ttc", out: str = "ttc_seconds"):
    """Add ``out`` = :func:`ttc_seconds_expr` of ``src``."""
    return df.withColumn(out, ttc_seconds_expr(src))
