"""Text rules shared by every job: NA tokens, Unicode-aware stripping, numeric id order."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cell values that a CSV export reader treats as missing (exact match, case and spaces count).
# The label text 'Null' is not one of them and stays a real value.
NA_TOKENS = [
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
]

# The characters Python's str.strip() removes: ASCII white space, the four information
# separators, NEL, NBSP and the Unicode space separators. Valid in Java and RE2 regexes.
WHITESPACE_CLASS = (
    r"[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)
# The same characters as text, for trimming without a regex.
WHITESPACE = "\t\n\x0b\f\r\x1c\x1d\x1e\x1f \x85\xa0\u1680" + "".join(map(chr, range(0x2000, 0x200B))) + "\u2028\u2029\u202f\u205f\u3000"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def na_to_null(c) -> Column:
    """Null when the cell is exactly one of the NA tokens, else the cell unchanged."""
    c = _col(c)
    return F.when(c.isin(NA_TOKENS), F.lit(None).cast("string")).otherwise(c)


def py_strip(c) -> Column:
    """Remove surrounding Unicode white space, like Python's ``str.strip()``."""
    return F.btrim(_col(c), F.lit(WHITESPACE))


def is_blank(c) -> Column:
    """True when the value is null or only white space."""
    c = _col(c)
    return c.isNull() | (py_strip(c) == "")


def digits_order(c) -> list[Column]:
    """Sort keys that order digit strings as numbers (any length), other text after them.

    Numeric ids compare by length once leading zeros are dropped, then as text,
    which is exact for any number of digits; equal numbers fall back to the raw text.
    """
    c = _col(c)
    numeric = c.rlike(r"^[0-9]+$")
    trimmed = F.regexp_replace(c, r"^0+", "")
    return [
        F.when(numeric, F.lit(0)).otherwise(F.lit(1)),
        F.when(numeric, F.length(trimmed)).otherwise(F.lit(0)),
        F.when(numeric, trimmed).otherwise(F.lit("")),
        c,
    ]
