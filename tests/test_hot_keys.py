"""Results stay exact when one key holds a third of all rows, and aggregates combine before the shuffle."""

import datetime as dt

from pyspark.sql import functions as F

from supportlens import schemas
from supportlens.operators import percentile, reports
from supportlens.sources.labels import current_labels


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_hot_duration_and_hot_customer(spark):
    n = 3000
    rows = [(str(i), 3600 if i % 3 == 0 else 60 + i, "Big Co" if i % 3 == 0 else f"c{i % 50}", (i % 3), 10.0 * (i % 10)) for i in range(n)]
    df = spark.createDataFrame(rows, "ticket_id string, ttc_seconds long, customer string, sentiment_num long, speed_percentile_score double")
    pct = {r["ticket_id"]: r["speed_percentile_score"] for r in percentile.speed_percentile(df).collect()}
    values = [r[1] for r in rows]
    le = sum(1 for v in values if v <= 3600)
    assert pct["0"] == round(le / n * 100, 1)
    speed = reports.customer_speed(df)
    big = speed.where(F.col("customer") == "Big Co").first()
    assert big["tickets"] == n // 3
    assert "partial_count" in _plan(speed) or "partial_sum" in _plan(speed)


def test_ticket_labelled_very_often(spark):
    t0 = dt.datetime(2024, 1, 1)
    rows = [("hot", t0 + dt.timedelta(minutes=i), None, None, "High" if i % 2 else "Low", None, None, "Medium", None) for i in range(2000)]
    rows += [(f"t{i}", t0, None, None, "Low", None, None, "High", None) for i in range(1000)]
    labels = current_labels(spark.createDataFrame(rows, schemas.TICKET_LABELS))
    hot = labels.where(F.col("ticket_id") == "hot").first()
    assert hot["labeled_at"] == t0 + dt.timedelta(minutes=1999) and hot["product_quality_score"] == "High"
    assert "partial_max_by" in _plan(labels)
