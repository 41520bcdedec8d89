"""Meeting times, the calendar interval join and the choice of each meeting's event."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from supportlens.functions import title_time_expr

_EPOCH = "1970-01-01 00:00:00"


def meeting_time(docs: DataFrame) -> DataFrame:
    """The date and time in each title, else the modified time."""
    titled = title_time_expr("name")
    return docs.select("doc_id", F.coalesce(titled, F.col("modified_time")).alias("meeting_time"), titled.isNotNull().alias("from_title"))


_MINUTE = 60_000_000
# Blocks of 1, 2, 4, ... minutes; the largest is longer than any calendar.
_LEVELS = 32


def _micros(ts: Column) -> Column:
    # Microseconds since 1970-01-01 of a zone-less wall-clock time, independent of the session zone.
    return F.timestamp_diff("MICROSECOND", F.lit(_EPOCH).cast("timestamp_ntz"), ts)


def _first(df: DataFrame, keys: list[str], cap: int) -> DataFrame:
    """The first ``cap`` events per key; Spark applies the limit in each partition before the shuffle."""
    order = Window.partitionBy(*keys).orderBy("start_time", "event_id")
    return df.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= cap).drop("rank")


def _whole_blocks(start: Column, end: Column) -> Column:
    """The fewest aligned blocks of 1, 2, 4, ... minutes that make up the minutes from ``start`` to before ``end``."""

    def at(level: Column) -> Column:
        size = F.pow(F.lit(2.0), level)
        low, high = F.ceil(start / size), F.floor(end / size)
        left = F.when((low % 2 != 0) & (low < high), low)
        right = F.when((high % 2 != 0) & (low + F.abs(low % 2) < high), high - 1)
        return F.transform(F.array_compact(F.array(left, right)), lambda block: F.struct(level.alias("level"), block.alias("block")))

    return F.flatten(F.transform(F.sequence(F.lit(0), F.lit(_LEVELS - 1)), at))


def calendar_candidates(times: DataFrame, events: DataFrame, window_minutes: int = 120, cap: int = 10,
                        calendar_id: str = "primary") -> DataFrame:
    """Events overlapping ``[t - w, t + w]`` of each meeting time, the first ``cap`` by start.

    No list of all pairs is made. Such an event either runs when the window
    opens or starts inside it. The minutes that an event runs through are cut
    into a few aligned blocks, however long it is, and each block keeps its first
    ``cap`` events: a meeting looks up the blocks around its window's opening.
    Of the events that start at the same time also only the first ``cap`` can
    count. So a meeting meets a bounded number of events, in busy hours too.
    """
    reach = F.make_dt_interval(mins=F.lit(int(window_minutes)))
    width = max(2 * int(window_minutes), 60) * _MINUTE
    live = events.where((F.col("calendar_id") == calendar_id) & (F.col("status") != "cancelled")).select(
        "event_id", "start_time", F.coalesce("end_time", "start_time").alias("_end"))
    live = live.withColumn("_s", _micros(F.col("start_time")) / _MINUTE).withColumn("_e", _micros(F.col("_end")) / _MINUTE)
    meetings = times.select("doc_id", (F.col("meeting_time") - reach).alias("_opens"), (F.col("meeting_time") + reach).alias("_closes"))
    minute = F.floor(_micros(F.col("_opens")) / _MINUTE)

    running = live.select("event_id", "start_time", F.explode(_whole_blocks(F.ceil("_s"), F.floor("_e"))).alias("_at"))
    running = _first(running.select("event_id", "start_time", "_at.level", "_at.block"), ["level", "block"], cap)
    around = F.transform(F.sequence(F.lit(0), F.lit(_LEVELS - 1)), lambda level: F.struct(level.alias("level"), F.floor(minute / F.pow(F.lit(2.0), level)).alias("block")))
    through = meetings.withColumn("_at", F.explode(around)).select("doc_id", "_opens", "_closes", "_at.level", "_at.block").join(running, ["level", "block"])

    # Events that begin or end within the minute in which the window opens.
    edges = F.array_distinct(F.array_compact(F.array(*[F.when(F.col(c) != F.floor(c), F.floor(c)) for c in ("_s", "_e")])))
    partly = live.withColumn("_minute", F.explode(edges)).join(meetings.withColumn("_minute", minute), "_minute").where(
        (F.col("start_time") <= F.col("_opens")) & (F.col("_end") > F.col("_opens")))

    # An end before the start is a mistake in the calendar, but still an end.
    begun = live.withColumn("_early_end", F.when(F.col("_end") < F.col("start_time"), F.col("_end"))).withColumn(
        "_bucket", F.floor(_micros(F.col("start_time")) / width))
    begun = _first(begun, ["_bucket", "start_time", "_early_end"], cap)
    buckets = F.sequence(F.floor(_micros(F.col("_opens")) / width), F.floor(_micros(F.col("_closes")) / width))
    inside = meetings.withColumn("_bucket", F.explode(buckets)).join(begun, "_bucket").where(
        (F.col("start_time") > F.col("_opens")) & F.coalesce(F.col("_early_end") > F.col("_opens"), F.lit(True)))

    pairs = [df.where(F.col("start_time") < F.col("_closes")).select("doc_id", "event_id", "start_time") for df in (through, partly, inside)]
    rank = F.row_number().over(Window.partitionBy("doc_id").orderBy("start_time", "event_id"))
    return pairs[0].union(pairs[1]).union(pairs[2]).withColumn("rank", rank).where(F.col("rank") <= cap).select(
        "doc_id", F.col("rank").cast("int").alias("rank"), "event_id", "start_time")


def best_calendar_event(docs: DataFrame, candidates: DataFrame, events: DataFrame) -> DataFrame:
    """Per document: the best-ranked candidate with a video entry point, else the first, else none."""
    video = F.coalesce(F.exists("entry_points", lambda e: e["entry_point_type"] == "video"), F.lit(False))
    flagged = candidates.join(events.select("event_id", video.alias("_video")), "event_id")
    pick = flagged.groupBy("doc_id").agg(F.min(F.struct((~F.col("_video")).alias("_nv"), F.col("rank"), F.col("event_id"))).alias("_p"))
    choice = F.when(F.col("_p").isNull(), "none").when(~F.col("_p._nv"), "video").otherwise("first")
    return docs.select("doc_id").join(pick, "doc_id", "left").select("doc_id", F.col("_p.event_id").alias("event_id"), choice.alias("choice"))


def kept_attendees(attendees: Column) -> Column:
    """The attendee list without the calendar owner (a null ``is_self`` is kept)."""
    return F.filter(attendees, lambda a: ~F.coalesce(a["is_self"], F.lit(False)))


def attendee_name(a: Column) -> Column:
    return F.coalesce(a["display_name"], F.substring_index(F.coalesce(a["email"], F.lit("")), "@", 1))


def meeting_attendees(best: DataFrame, events: DataFrame) -> DataFrame:
    """Kept attendees of each meeting's chosen event, in list order."""
    chosen = best.where(F.col("event_id").isNotNull()).join(events.select("event_id", "attendees"), "event_id")
    return chosen.select("doc_id", F.posexplode(kept_attendees(F.col("attendees"))).alias("_pos", "_a")).select(
        "doc_id", (F.col("_pos") + 1).cast("int").alias("position"),
        F.coalesce(F.col("_a.email"), F.lit("")).alias("email"), attendee_name(F.col("_a")).alias("name"))


def chosen_attendee_lists(best: DataFrame, events: DataFrame) -> DataFrame:
    """Per document with an event: e-mails and names of the kept attendees, as arrays in list order."""
    chosen = best.where(F.col("event_id").isNotNull()).join(events.select("event_id", "attendees"), "event_id")
    kept = kept_attendees(F.col("attendees"))
    return chosen.select(
        "doc_id",
        F.transform(kept, lambda a: F.coalesce(a["email"], F.lit(""))).alias("emails"),
        F.transform(kept, attendee_name).alias("names"),
    )
