"""Support analytics over the enriched ticket view: KPIs, gauges, weekly series, customers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from supportlens.functions import english_date, py_strip
from supportlens.operators.positions import with_position
from supportlens.operators.tickets import feature_flag_expr

# Band thresholds of the dashboard gauges and customer bands.
SENTIMENT_GOOD, SENTIMENT_WARNING = 66.0, 33.0
HOURS_GOOD, HOURS_WARNING = 2.0, 4.0
CUSTOMER_POSITIVE, CUSTOMER_NEUTRAL = 1.5, 0.8
SPEED_FAST, SPEED_AVERAGE = 33.0, 66.0

# Label columns and their values, in chart order.
PRODUCT_QUALITY_LABELS = {"high": "High", "medium": "Medium", "low": "Low", "null_label": "Null"}
EXPERIENCE_LABELS = {"high": "High", "medium": "Medium", "low": "Low"}
SENTIMENT_LABELS = {"positive": "positive", "neutral": "neutral", "negative": "negative"}
LABEL_DIMENSIONS = ["product_quality_score", "sentiment_score", "client_experience_quality_score"]


def _headline_counts() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("total_tickets"),
        F.count_if(F.col("feature_request")).alias("feature_requests"),
        F.count_if(F.col("product_quality_score") == "Low").alias("low_product_quality"),
        F.count_if(F.col("client_experience_quality_score") == "Low").alias("low_experience"),
    ]


def run_summary(labels: DataFrame) -> DataFrame:
    return labels.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(feature_flag_expr()).alias("feature_requests"),
    )


def label_distribution(labels: DataFrame) -> DataFrame:
    """Count of each label value per label column, most frequent first.

    The three columns are unpivoted and counted in one aggregate; the ranking
    window runs over the counted labels, whose number is the number of
    distinct label values.
    """
    stacked = labels.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("dimension"), F.col(c).alias("label")) for c in LABEL_DIMENSIONS
    ])).alias("d")).select("d.dimension", "d.label").where(F.col("label").isNotNull())
    counts = stacked.groupBy("dimension", "label").agg(F.count(F.lit(1)).alias("tickets"))
    w = Window.partitionBy("dimension").orderBy(F.col("tickets").desc(), F.col("label").asc())
    return counts.withColumn("position", F.row_number().over(w).cast("int"))


def kpi_totals(view: DataFrame) -> DataFrame:
    return view.agg(*_headline_counts())


def sentiment_index(view: DataFrame) -> DataFrame:
    mean = F.coalesce(F.sum("sentiment_num") / F.count("sentiment_num"), F.lit(1.0))
    idx = mean / 2.0 * 100.0
    return view.agg(idx.alias("sentiment_index"), F.count("sentiment_num").alias("rated_tickets")).select(
        "sentiment_index",
        F.when(F.col("sentiment_index") >= SENTIMENT_GOOD, "good").when(F.col("sentiment_index") >= SENTIMENT_WARNING, "warning").otherwise("bad").alias("band"),
        "rated_tickets",
    )


def avg_time_to_close(view: DataFrame) -> DataFrame:
    hours = F.coalesce(F.avg("ttc_seconds") / 3600.0, F.lit(0.0))
    return view.agg(hours.alias("avg_hours"), F.count("ttc_seconds").alias("timed_tickets")).select(
        "avg_hours",
        F.when(F.col("avg_hours") < HOURS_GOOD, "good").when(F.col("avg_hours") < HOURS_WARNING, "warning").otherwise("bad").alias("band"),
        "timed_tickets",
    )


def weekly_kpis(view: DataFrame) -> DataFrame:
    return view.where(F.col("week").isNotNull()).groupBy("week").agg(*_headline_counts())


def weekly_label_counts(view: DataFrame, label_col: str, labels: dict[str, str]) -> DataFrame:
    """Per week, the count of each listed label (exact match) among rows with a non-null label."""
    counts = [F.count_if(F.col(label_col) == value).alias(name) for name, value in labels.items()]
    return (
        view.where(F.col("week").isNotNull() & F.col(label_col).isNotNull())
        .groupBy("week").agg(*counts)
        .select("week", english_date("week", with_year=False).alias("week_label"), *labels.keys())
    )


def weekly_product_quality(view: DataFrame) -> DataFrame:
    return weekly_label_counts(view, "product_quality_score", PRODUCT_QUALITY_LABELS)


def weekly_experience_quality(view: DataFrame) -> DataFrame:
    return weekly_label_counts(view, "client_experience_quality_score", EXPERIENCE_LABELS)


def weekly_sentiment(view: DataFrame) -> DataFrame:
    return weekly_label_counts(view, "sentiment_score", SENTIMENT_LABELS)


def sentiment_band(avg: Column) -> Column:
    return F.when(avg >= CUSTOMER_POSITIVE, "Positive").when(avg >= CUSTOMER_NEUTRAL, "Neutral").when(avg.isNotNull(), "Negative")


def speed_band(avg: Column) -> Column:
    return F.when(avg < SPEED_FAST, "Fast").when(avg < SPEED_AVERAGE, "Average").when(avg.isNotNull(), "Slow")


def _tenths(c: str) -> Column:
    return F.rint(F.col(c) * 10.0).cast("long")


def _mean_percentile() -> Column:
    # Scores are exact tenths: summing them as integers makes the mean independent of row order.
    return F.sum(_tenths("speed_percentile_score")) / (F.count("speed_percentile_score") * 10.0)


def customer_sentiment(view: DataFrame) -> DataFrame:
    rated = view.where(F.col("customer").isNotNull() & F.col("sentiment_num").isNotNull())
    return rated.groupBy("customer").agg(
        F.count(F.lit(1)).alias("tickets"),
        (F.sum("sentiment_num") / F.count(F.lit(1))).alias("avg_sentiment"),
        F.count_if(F.col("sentiment_num") == 2).alias("positive"),
        F.count_if(F.col("sentiment_num") == 1).alias("neutral"),
        F.count_if(F.col("sentiment_num") == 0).alias("negative"),
    ).withColumn("label", sentiment_band(F.col("avg_sentiment")))


def customer_weekly_sentiment(view: DataFrame) -> DataFrame:
    """Per customer and creation week: rated tickets, mean sentiment and its band, for account trend lines."""
    rated = view.where(F.col("customer").isNotNull() & F.col("week").isNotNull() & F.col("sentiment_num").isNotNull())
    return rated.groupBy("customer", "week").agg(
        F.count(F.lit(1)).alias("rated_tickets"), (F.sum("sentiment_num") / F.count(F.lit(1))).alias("avg_sentiment"),
    ).withColumn("label", sentiment_band(F.col("avg_sentiment")))


def customer_speed(view: DataFrame) -> DataFrame:
    # Tickets without a percentile are left out by the aggregates: as a filter, the ranking would be worked out again below the join.
    timed = view.where(F.col("customer").isNotNull()).groupBy("customer").agg(
        F.count("speed_percentile_score").alias("tickets"), _mean_percentile().alias("avg_percentile"))
    return timed.where(F.col("tickets") > 0).withColumn("speed", speed_band(F.col("avg_percentile")))


def customer_scorecard(view: DataFrame) -> DataFrame:
    named = view.where(F.col("customer").isNotNull())
    return named.groupBy("customer").agg(
        F.count(F.lit(1)).alias("tickets"),
        F.count_if(F.col("feature_request")).alias("feature_requests"),
        F.count_if(F.col("product_quality_score") == "Low").alias("low_product_quality"),
        F.count_if(F.col("client_experience_quality_score") == "Low").alias("low_experience"),
        (F.sum("sentiment_num") / F.count("sentiment_num")).alias("avg_sentiment"),
        _mean_percentile().alias("avg_percentile"),
        F.count_if(F.col("week").isNull()).alias("undated"),
    ).select(
        "customer", "tickets", "feature_requests", "low_product_quality", "low_experience",
        "avg_sentiment", sentiment_band(F.col("avg_sentiment")).alias("sentiment_label"),
        "avg_percentile", speed_band(F.col("avg_percentile")).alias("speed"), "undated",
    )


def feature_requests(view: DataFrame, contains: str | None = None, page: int | None = None, page_size: int = 20) -> DataFrame:
    """Flagged tickets oldest first (undated last), with the list length on every row.

    With ``page`` (from 1) only that page of ``page_size`` rows is returned;
    ``requests`` still counts the whole list.
    """
    rows = view.where(F.col("feature_request"))
    if contains is not None:
        q = F.lit(contains.lower())
        rows = rows.where(F.lower("ticket_name").contains(q) | F.coalesce(F.lower("feature_request_description").contains(q), F.lit(False)))
    rows = rows.select("ticket_id", "ticket_name", "created_ts", english_date("created_ts").alias("date"), "feature_request_description")
    ranked = with_position(rows, [F.col("created_ts").asc_nulls_last(), F.col("ticket_id").asc()])
    total = rows.agg(F.count(F.lit(1))).scalar()
    out = ranked.withColumn("requests", total).select(
        "ticket_id", "ticket_name", "date", "feature_request_description", "position", "requests")
    if page is not None:
        out = out.where((F.col("position") > (page - 1) * page_size) & (F.col("position") <= page * page_size))
    return out


def company_meeting_coverage(view: DataFrame, meeting_log: DataFrame) -> DataFrame:
    """Per customer: ticket volume and low-experience tickets next to logged meetings."""
    tickets = view.where(F.col("customer").isNotNull()).groupBy("customer").agg(
        F.count(F.lit(1)).alias("tickets"),
        F.count_if(F.col("client_experience_quality_score") == "Low").alias("low_experience"),
    )
    meetings = meeting_log.select(py_strip("company").alias("customer"), "date").where(F.col("customer").isNotNull()).groupBy("customer").agg(
        F.count(F.lit(1)).alias("meetings"), F.max("date").alias("last_meeting"))
    return tickets.join(meetings, "customer", "left").select(
        "customer", "tickets", "low_experience", F.coalesce("meetings", F.lit(0)).alias("meetings"), "last_meeting")


