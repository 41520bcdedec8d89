"""Everything the support dashboard shows, as one feed of panel rows.

Each row is ``panel, position, data``: the panel name, the row's position in
the panel (1 for single-row panels) and the row itself as JSON. The panels are
the reports of :mod:`supportlens.operators.reports` over one shared analytics
view, which is persisted once so the panels do not recompute it; no panel is
gathered into a single row or task.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supportlens.operators import follow_up as fu
from supportlens.operators import rankings, reports
from supportlens.plans.ticket_queries import view
from supportlens.sources.tables import read_table


def _panel(name: str, df: DataFrame, position: str | None = None, order: list | None = None) -> DataFrame:
    data = F.to_json(F.struct(*[F.col(c) for c in df.columns]))
    if position is not None:
        pos = F.col(position).cast("long")
    elif order is not None:
        from pyspark.sql import Window
        pos = F.row_number().over(Window.orderBy(*order)).cast("long")
    else:
        pos = F.lit(1).cast("long")
    return df.select(F.lit(name).alias("panel"), pos.alias("position"), data.alias("data"))


def dashboard_panels(v: DataFrame, meeting_log: DataFrame, n: int = 3) -> DataFrame:
    speed = reports.customer_speed(v)
    sentiment = reports.customer_sentiment(v)
    weekly_order = [F.col("week").asc()]
    panels = [
        _panel("kpi_totals", reports.kpi_totals(v)),
        _panel("sentiment_index", reports.sentiment_index(v)),
        _panel("avg_time_to_close", reports.avg_time_to_close(v)),
        _panel("weekly_kpis", reports.weekly_kpis(v), order=weekly_order),
        _panel("weekly_product_quality", reports.weekly_product_quality(v), order=weekly_order),
        _panel("weekly_experience_quality", reports.weekly_experience_quality(v), order=weekly_order),
        _panel("weekly_sentiment", reports.weekly_sentiment(v), order=weekly_order),
        _panel("sentiment_ranking", rankings.sentiment_ranking(sentiment, n).withColumn(
            "_p", F.when(F.col("tier") == "top", F.col("position")).otherwise(F.col("position") + n)), "_p"),
        _panel("speed_ranking", rankings.speed_ranking(speed, n).withColumn(
            "_p", F.when(F.col("tier") == "top", F.col("position")).otherwise(F.col("position") + n)), "_p"),
        _panel("feature_requests", reports.feature_requests(v), "position"),
        _panel("meeting_log", fu.meeting_log_view(meeting_log), "position"),
        _panel("meeting_counts", meeting_log.agg(F.count(F.lit(1)).alias("meetings_logged"))),
    ]
    out = panels[0]
    for p in panels[1:]:
        out = out.unionByName(p)
    return out


def _readable_log(log: DataFrame) -> DataFrame:
    """``log``, or an empty one if its files can't be read: the other panels don't depend on it."""
    try:
        log.count()  # reads the files' footers only
    except Exception as err:
        if "FAILED_READ_FILE" not in str(err) and "CANNOT_READ_FILE_FOOTER" not in str(err):
            raise
        return log.sparkSession.createDataFrame([], log.schema)
    return log


def support_dashboard(spark: SparkSession, root: str) -> DataFrame:
    """All support analytics for one view: KPIs, gauges, weekly series, rankings, requests and meetings."""
    v = view(spark, root).persist(StorageLevel.MEMORY_AND_DISK)
    return dashboard_panels(v, _readable_log(read_table(spark, root, "meeting_log", missing_ok=True)))
