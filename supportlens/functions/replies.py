"""Model replies: fence stripping, the one-JSON-object gate and field extraction."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from supportlens.functions.text import _col, py_strip


def clean_reply(c) -> Column:
    """Strip, drop one leading code fence (optionally tagged ``json``) and one trailing fence, strip."""
    s = py_strip(_col(c))
    s = F.regexp_replace(s, r"\A```(?:json)?\n?", "")
    s = F.regexp_replace(s, r"\n?```\z", "")
    return py_strip(s)


#: Follows the reply when it is parsed; it is read as the second value only if the reply is exactly one.
_END = "end of the reply"


def reply_json(cleaned) -> Column:
    """The cleaned reply and an end mark, parsed together as one array (null when not JSON).

    The parser stops after the first complete value, so a reply that closes the
    array itself loses the end mark.
    """
    return F.try_parse_json(F.concat(F.lit("["), _col(cleaned), F.lit(f',"{_END}"]')))


def reply_is_object(v, cleaned) -> Column:
    """True when the wrapped reply holds exactly one JSON value and the text opens with ``{``.

    A single JSON value whose text starts with a brace is an object.
    """
    v = _col(v)
    return F.coalesce(
        _col(cleaned).startswith("{") & (F.array_size(F.try_variant_get(v, "$", "array<variant>")) == 2)
        & (F.try_variant_get(v, "$[1]", "string") == _END),
        F.lit(False),
    )


def with_parsed_reply(df, reply_col: str = "reply"):
    """Add ``_cleaned``, ``_json`` and ``_is_object`` in staged projections.

    The reply is cleaned and parsed once per row; later field reads use the
    parsed value instead of parsing again.
    """
    staged = df.withColumn("_cleaned", clean_reply(reply_col))
    staged = staged.withColumn("_json", reply_json("_cleaned"))
    return staged.withColumn("_is_object", reply_is_object("_json", "_cleaned"))


def reply_field(v, name: str) -> Column:
    """A top-level field of the reply object as text (JSON strings unquoted, null when missing)."""
    return F.try_variant_get(_col(v), f"$[0].{name}", "string")


def parse_error_reason(cleaned) -> Column:
    """``PARSE_ERROR: `` and the first 300 characters of the cleaned reply."""
    return F.concat(F.lit("PARSE_ERROR: "), F.substring(_col(cleaned), 1, 300))
