"""Creation dates, calendar weeks and meeting times from titles."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from supportlens.functions.text import WHITESPACE_CLASS, _col, py_strip

# Day-first export shapes: d/M/yyyy, d/M/yyyy H:mm, d/M/yyyy H:mm:ss.
_DAY_FIRST = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})(?: ([0-9]{1,2}):([0-9]{2})(?::([0-9]{2}))?)?$"
# Year-first shapes: yyyy-MM-dd, yyyy-MM-dd HH:mm, yyyy-MM-dd HH:mm:ss.
_YEAR_FIRST = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})(?: ([0-9]{2}):([0-9]{2})(?::([0-9]{2}))?)?$"
# Meeting time inside a document title: yyyy/MM/dd, white space, HH:mm.
_TITLE_TIME = rf"([0-9]{{4}})/([0-9]{{2}})/([0-9]{{2}}){WHITESPACE_CLASS}+([0-9]{{2}}):([0-9]{{2}})"

_MONTHS = "Jan Feb Mar Apr May Jun Jul Aug Sep Oct Nov Dec".split()


def _parse_created(s: Column) -> Column:
    """Parse a stripped creation date of one of the accepted shapes (null otherwise).

    One shape check per family and a single split into numeric fields keep the
    expression small; impossible dates and times give null.
    """
    day_first, year_first = s.rlike(_DAY_FIRST), s.rlike(_YEAR_FIRST)
    parts = F.split(s, "[/ :-]", -1)

    def part(i):
        return F.get(parts, i).cast("int")

    year = F.when(day_first, part(2)).otherwise(part(0))
    day = F.when(day_first, part(0)).otherwise(part(2))
    whole = F.coalesce(part(5), F.lit(0)) < 60  # a 60th second would roll over into the next minute
    return F.when((day_first | year_first) & whole, F.try_make_timestamp_ntz(
        year, part(1), day, F.coalesce(part(3), F.lit(0)), F.coalesce(part(4), F.lit(0)),
        F.coalesce(part(5), F.lit(0)).cast("decimal(16,6)")))


def created_ts_expr(c) -> Column:
    """Wall-clock creation time of a ticket, read day first; null when unreadable or impossible."""
    return _parse_created(py_strip(_col(c)))


def week_start(ts) -> Column:
    """The Monday on or before the timestamp's date."""
    d = F.to_date(_col(ts))
    return F.date_sub(d, F.pmod(F.dayofweek(d) + 5, F.lit(7)))


def title_time_expr(name) -> Column:
    """The first ``yyyy/MM/dd HH:mm`` in a title as a timestamp; null when absent or invalid."""
    n = _col(name)
    found = F.regexp_extract(n, _TITLE_TIME, 0)
    return F.when(
        found != "",
        F.try_make_timestamp_ntz(
            F.regexp_extract(n, _TITLE_TIME, 1).cast("int"),
            F.regexp_extract(n, _TITLE_TIME, 2).cast("int"),
            F.regexp_extract(n, _TITLE_TIME, 3).cast("int"),
            F.regexp_extract(n, _TITLE_TIME, 4).cast("int"),
            F.regexp_extract(n, _TITLE_TIME, 5).cast("int"),
            F.lit(0).cast("decimal(16,6)"),
        ),
    )


def english_date(d, with_year: bool = True) -> Column:
    """``dd MMM yyyy`` (or ``dd MMM``) with English month abbreviations, whatever the locale."""
    d = _col(d)
    month = F.element_at(F.array(*[F.lit(m) for m in _MONTHS]), F.month(d))
    parts = [F.lpad(F.dayofmonth(d).cast("string"), 2, "0"), F.lit(" "), month]
    if with_year:
        parts += [F.lit(" "), F.lpad(F.year(d).cast("string"), 4, "0")]
    return F.when(d.isNotNull(), F.concat(*parts))


def ntz_literal(value) -> Column:
    """A zone-less timestamp literal of a naive ``datetime``, whatever the session or machine zone."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def with_created_ts(df, src: str = "created", out: str = "created_ts"):
    """Add ``out`` = :func:`created_ts_expr` of ``src``, stripping the text only once."""
    staged = df.withColumn("_created_s", py_strip(F.col(src)))
    return staged.withColumn(out, _parse_created(F.col("_created_s"))).drop("_created_s")
