"""Label rows written by earlier enrichment runs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supportlens import schemas
from supportlens.functions import na_to_null


def latest_per_key(df: DataFrame, key: str | list[str], order_cols: list[str], value_cols: list[str]) -> DataFrame:
    """The row with the greatest ``order_cols`` per key, as a partial aggregate.

    ``max_by`` combines map-side, so a key holding a large share of the rows is
    reduced before the shuffle instead of landing whole in one task.
    """
    keys = [key] if isinstance(key, str) else list(key)
    order = F.struct(*[F.col(c) for c in order_cols]) if len(order_cols) > 1 else F.col(order_cols[0])
    payload = F.struct(*[F.col(c) for c in value_cols])
    return (
        df.groupBy(*keys).agg(F.max_by(payload, order).alias("_row"))
        .select(*keys, *[F.col(f"_row.{c}").alias(c) for c in value_cols])
    )


def current_labels(ticket_labels: DataFrame) -> DataFrame:
    """The latest label row per ticket, NA-token cells as null (as after a CSV round trip)."""
    value_cols = ["labeled_at"] + schemas.LABEL_FIELDS
    latest = latest_per_key(ticket_labels, "ticket_id", ["labeled_at"], value_cols)
    return latest.select("ticket_id", "labeled_at", *[na_to_null(F.col(c)).alias(c) for c in schemas.LABEL_FIELDS])


def labels_after_runs(earlier: DataFrame, stored: DataFrame) -> DataFrame:
    """The current label row per ticket: that of its last run in ``stored``, else the latest of ``earlier``.

    ``stored`` has the number of the run in ``run``. Later runs win whatever
    their ``labeled_at``, and their labels stay as the model gave them.
    """
    columns = ["labeled_at"] + schemas.LABEL_FIELDS
    rows = current_labels(earlier).withColumn("run", F.lit(0)).unionByName(stored.select("ticket_id", *columns, "run"))
    return latest_per_key(rows, "ticket_id", ["run", "labeled_at"], columns)
