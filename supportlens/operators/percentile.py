"""Speed percentiles of time to close: exact by histogram, approximate by sketch."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Width of the first-level duration buckets used to spread the cumulative count (one hour).
BUCKET_SECONDS = 3600
# Cut points of the approximate percentile: every 0.25 percentage points.
APPROX_STEPS = 400


def duration_counts(population: DataFrame, seconds_col: str = "ttc_seconds") -> DataFrame:
    """``_v, _cnt``: how many rows have each valid duration (a partial aggregate)."""
    v = F.col(seconds_col)
    return population.where(v.isNotNull()).groupBy(v.alias("_v")).agg(F.count(F.lit(1)).alias("_cnt"))


def duration_cdf(population: DataFrame, seconds_col: str = "ttc_seconds", counts: DataFrame | None = None) -> DataFrame:
    """One row per distinct valid duration with ``_le`` (tickets at most that long) and ``_n``.

    Durations are first counted (a partial aggregate, so a duration shared by
    many tickets is combined map-side), then grouped into hour buckets. A
    running sum inside each bucket plus the total of all earlier buckets gives
    the cumulative count. Only the bucket totals (one row per hour of duration)
    go through a single ordered window. Needs the session's checkpoint folder.
    """
    base = counts if counts is not None else duration_counts(population, seconds_col)
    hist = base.withColumn("_bucket", F.floor(F.col("_v") / BUCKET_SECONDS))
    # The per-duration counts (one row per distinct duration) are fixed once, so
    # the two uses below read them instead of scanning the tickets twice.
    hist = hist.checkpoint(eager=True)
    totals = hist.groupBy("_bucket").agg(F.sum("_cnt").alias("_bcnt"))
    earlier = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "_bucket",
        F.coalesce(F.sum("_bcnt").over(earlier), F.lit(0)).alias("_before"),
        F.sum("_bcnt").over(Window.partitionBy()).alias("_n"),
    )
    within = Window.partitionBy("_bucket").orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    return (
        hist.withColumn("_run", F.sum("_cnt").over(within))
        .join(offsets, "_bucket")
        .select("_v", (F.col("_before") + F.col("_run")).alias("_le"), "_n")
    )


def percentile_score(le, n):
    """``(le / n) * 100`` in double precision, rounded to one decimal half to even."""
    x = (F.col(le).cast("double") / F.col(n).cast("double")) * 100.0
    return F.rint(x * 10.0) / 10.0


def attach_speed_percentile(df: DataFrame, population: DataFrame | None, seconds_col: str = "ttc_seconds",
                            out: str = "speed_percentile_score", counts: DataFrame | None = None) -> DataFrame:
    """Add the exact speed percentile of each row's duration, ranked over ``population``.

    Scores have one decimal, so at most 1,001 ranges of durations share one. They
    are found first, and each row then looks up its own by bisection,
    so the rows are neither shuffled nor joined. Instead of the population,
    ``counts`` (``_v, _cnt``) may be given, e.g. summed from per-batch duration
    counts kept by a stream. A duration that the population lacks has the score
    of the next shorter one.
    """
    scores = duration_cdf(population, seconds_col, counts).groupBy(percentile_score("_le", "_n").alias("score")).agg(F.min("_v").alias("least"))
    ranges = scores.orderBy("least").toArrow()
    least = F.lit(ranges["least"].to_pylist()).cast("array<bigint>")
    score = F.lit(ranges["score"].to_pylist()).cast("array<double>")
    jumps = F.lit([1 << i for i in reversed(range(len(ranges).bit_length()))]).cast("array<int>")

    def score_of(seconds):
        place = F.aggregate(jumps, F.lit(0), lambda at, jump: F.when(F.get(least, at + jump - 1) <= seconds, at + jump).otherwise(at))
        return F.get(score, place - 1)

    # As an element the duration is worked out once for a row, not in each step of the search.
    return df.withColumn(out, F.get(F.transform(F.array(F.col(seconds_col).cast("long")), score_of), F.lit(0)))


def speed_percentile(secs: DataFrame) -> DataFrame:
    """``ticket_id, ttc_seconds, speed_percentile_score`` ranked over the same tickets."""
    return attach_speed_percentile(secs.select("ticket_id", "ttc_seconds"), secs).select(
        "ticket_id", "ttc_seconds", "speed_percentile_score")


def approx_speed_percentile(secs: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Speed percentile within 0.14 percentage points of the exact one, with no join back.

    One aggregate builds a quantile sketch of all durations (merged from
    per-partition sketches) and reads 401 cut points from it; the cut points are
    a scalar subquery, and each ticket counts those at or below its duration.
    With cut points every 0.25 points and rank error 1/accuracy the estimate
    (the middle of the bracketing cut points) is off by at most 0.125 + 0.01
    points. Equal durations get equal scores and longer ones never lower.
    """
    v = F.col("ttc_seconds")
    fractions = [i / APPROX_STEPS for i in range(APPROX_STEPS + 1)]
    cuts = secs.where(v.isNotNull()).agg(F.array_sort(F.percentile_approx(v, fractions, accuracy)).alias("_cuts")).scalar()
    k = F.size(F.filter(F.col("_cuts"), lambda c: c <= v))
    lo = (k - 1) / APPROX_STEPS
    hi = F.least(k / APPROX_STEPS, F.lit(1.0))
    score = F.when(v.isNull(), F.lit(None)).when(k == 0, F.lit(0.0)).otherwise((lo + hi) / 2 * 100.0)
    return (
        secs.select("ticket_id", "ttc_seconds").withColumn("_cuts", cuts)
        .select("ticket_id", "ttc_seconds", score.cast("double").alias("speed_percentile_score"))
    )


def approx_ttc_quantiles(timed: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median and 90th percentile of time to close per week, from per-week quantile sketches.

    The sketches merge map-side, so a week holding a large share of tickets
    does not gather its rows in one task; rank error is at most n / accuracy.
    """
    q = F.percentile_approx(F.col("ttc_seconds"), [0.5, 0.9], accuracy)
    return (
        timed.where(F.col("week").isNotNull() & F.col("ttc_seconds").isNotNull())
        .groupBy("week").agg(F.count(F.lit(1)).alias("timed_tickets"), q.alias("_q"))
        .select("week", "timed_tickets",
                (F.col("_q")[0] / 3600.0).alias("p50_hours"), (F.col("_q")[1] / 3600.0).alias("p90_hours"))
    )
