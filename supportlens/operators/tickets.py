"""Per-ticket derivations and the analytics view every report reads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from supportlens.functions import py_strip, week_start, with_created_ts, with_ttc_seconds
from supportlens.operators.percentile import attach_speed_percentile

# Flag texts that count as a feature request once lower-cased (no trimming).
TRUE_FLAGS = ["true", "1", "yes"]
# Sentiment labels and their numbers (case matters).
SENTIMENT_NUMBERS = {"positive": 2, "neutral": 1, "negative": 0}


def ttc_seconds(scan: DataFrame) -> DataFrame:
    return with_ttc_seconds(scan.select("ticket_id", "ttc")).select("ticket_id", "ttc_seconds")


def ticket_weeks(scan: DataFrame) -> DataFrame:
    return with_created_ts(scan.select("ticket_id", "created")).select("ticket_id", "created_ts").withColumn("week", week_start("created_ts"))


def customer_expr(company="company", contact="contact") -> Column:
    """The stripped company; else the stripped contact text before its first ``(``; else null.

    Blank values and ``nan`` in any case count as missing. A contact that is
    only ``(address)`` names the empty-string customer, a real customer.
    """
    comp = py_strip(F.col(company))
    cont = py_strip(F.col(contact))
    comp_ok = comp.isNotNull() & (comp != "") & (F.lower(comp) != "nan")
    cont_ok = cont.isNotNull() & (cont != "") & (F.lower(cont) != "nan")
    return F.when(comp_ok, comp).when(cont_ok, py_strip(F.substring_index(cont, "(", 1)))


def ticket_customer(scan: DataFrame) -> DataFrame:
    return scan.select("ticket_id", customer_expr().alias("customer"))


def feature_flag_expr(c="feature_request_flag") -> Column:
    return F.coalesce(F.lower(F.col(c)).isin(TRUE_FLAGS), F.lit(False))


def sentiment_num_expr(c="sentiment_score") -> Column:
    col = F.col(c)
    out = None
    for label, number in SENTIMENT_NUMBERS.items():
        out = (F.when(col == label, F.lit(number)) if out is None else out.when(col == label, F.lit(number)))
    return out.cast("long")


def label_normalize(labels: DataFrame) -> DataFrame:
    return labels.select("ticket_id", feature_flag_expr().alias("feature_request"), sentiment_num_expr().alias("sentiment_num"))


def transcript_filter(scan: DataFrame) -> DataFrame:
    clean = py_strip("transcript")
    return scan.select("ticket_id", clean.alias("transcript_clean")).where(
        F.col("transcript_clean").isNotNull() & (F.col("transcript_clean") != ""))


def enriched_tickets(scan: DataFrame, labels: DataFrame, with_percentile: bool = True) -> DataFrame:
    """Each labelled ticket with its current labels, fresh percentile, week, flags and customer.

    The ticket table and the label table meet in one join on ticket_id (both
    are already hash-partitioned on it by their de-duplication); the percentile
    comes from the small per-duration table, ranked over all tickets. Reports
    that do not read the percentile pass ``with_percentile=False`` and skip
    the ranking pass over the tickets (the column is then null).
    """
    population = with_ttc_seconds(scan.select("ttc")).select("ttc_seconds")
    joined = with_ttc_seconds(with_created_ts(scan.join(labels, "ticket_id")))
    base = joined.select(
        "ticket_id", "ticket_name", "created_ts",
        customer_expr().alias("customer"),
        "ttc_seconds",
        feature_flag_expr().alias("feature_request"),
        "feature_request_description", "product_quality_score", "client_experience_quality_score", "sentiment_score",
        sentiment_num_expr().alias("sentiment_num"),
    ).withColumn("week", week_start("created_ts"))
    if with_percentile:
        with_pct = attach_speed_percentile(base, population)
    else:
        with_pct = base.withColumn("speed_percentile_score", F.lit(None).cast("double"))
    return with_pct.select(
        "ticket_id", "ticket_name", "created_ts", "week", "customer", "ttc_seconds", "speed_percentile_score",
        "feature_request", "feature_request_description", "product_quality_score", "client_experience_quality_score",
        "sentiment_score", "sentiment_num",
    )


def ticket_data_issues(tickets: DataFrame, scan: DataFrame) -> DataFrame:
    """Every ticket with a problem that keeps it out of some figure, one row per issue.

    Repeated exports are counted from the raw export with a partial aggregate;
    the other checks are per-row expressions over the de-duplicated tickets.
    """
    clean = py_strip("transcript")
    checks = with_created_ts(with_ttc_seconds(scan)).select(
        "ticket_id", "ttc", "created",
        F.col("ttc_seconds").isNull().alias("invalid_ttc"),
        F.col("created_ts").isNull().alias("undated"),
        (clean.isNull() | (clean == "")).alias("blank_transcript"),
        customer_expr().isNull().alias("no_customer"),
    )
    per_row = checks.select(
        "ticket_id",
        F.explode(F.array(
            F.when(F.col("invalid_ttc"), F.struct(F.lit("invalid_ttc").alias("issue"), F.col("ttc").alias("raw_value"))),
            F.when(F.col("undated"), F.struct(F.lit("undated").alias("issue"), F.col("created").alias("raw_value"))),
            F.when(F.col("blank_transcript"), F.struct(F.lit("blank_transcript").alias("issue"), F.lit(None).cast("string").alias("raw_value"))),
            F.when(F.col("no_customer"), F.struct(F.lit("no_customer").alias("issue"), F.lit(None).cast("string").alias("raw_value"))),
        )).alias("i"),
    ).where(F.col("i").isNotNull()).select("ticket_id", "i.issue", "i.raw_value")
    repeated = (
        tickets.groupBy(F.col("ticket_id").cast("string").alias("ticket_id")).agg(F.count(F.lit(1)).alias("_rows"))
        .where(F.col("_rows") > 1)
        .select("ticket_id", F.lit("repeated_export").alias("issue"), F.col("_rows").cast("string").alias("raw_value"))
    )
    return per_row.unionByName(repeated)
