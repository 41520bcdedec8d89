"""The ticket export and the product catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supportlens import schemas
from supportlens.functions import na_to_null
from supportlens.operators.positions import with_position
from supportlens.sources.csv_files import read_csv


def read_ticket_csv(spark: SparkSession, path: str, headers: dict[str, str] | None = None, row_index: bool = False) -> DataFrame:
    """Read a CSV ticket export: all text, multi-line quoted transcripts, export headers renamed.

    ``headers`` maps the export's column names to those of the ticket table;
    other columns keep their names. With ``row_index`` a 0-based ``_row_index``
    gives each row's position in the export (files in name order).
    """
    mapping = headers or schemas.TICKET_CSV_HEADERS
    raw = read_csv(spark, path)
    renamed = raw.select([F.col(f"`{c}`").alias(mapping.get(c, c)) for c in raw.columns])
    if not row_index:
        return renamed.drop("_place")
    ranked = with_position(renamed, [F.col("_place")], "_row_index")
    return ranked.withColumn("_row_index", F.col("_row_index") - 1).drop("_place")


def read_product_csv(spark: SparkSession, path: str, name: str = "product_name", category: str = "category") -> DataFrame:
    """Read a CSV product catalogue, whose two columns may have other names; ``pos`` is the row's position in the file.

    A file without the category column gives products without a category.
    """
    raw = read_csv(spark, path)
    if name not in raw.columns:
        raise ValueError(f"product file lacks the column {name!r}")
    kind = F.col(f"`{category}`") if category in raw.columns else F.lit(None).cast("string")
    return with_position(raw.select("_place", F.col(f"`{name}`").alias("product_name"), kind.alias("category")), [F.col("_place")], "pos").drop("_place")


def ticket_scan(tickets: DataFrame) -> DataFrame:
    """The working ticket table: one row per ticket_id, NA tokens as null, extra columns kept.

    Repeated export rows of a ticket are identical, so keeping any one of them is
    exact; the de-duplication aggregates map-side first, so a ticket exported
    very often costs no more than one row per partition in the shuffle.
    """
    missing = [c for c in schemas.TICKET_REQUIRED if c not in tickets.columns]
    if missing:
        raise ValueError(f"ticket export lacks required columns: {missing}")
    cols = [F.col("ticket_id").cast("string").alias("ticket_id")]
    cols += [na_to_null(F.col(f"`{c}`").cast("string")).alias(c) for c in tickets.columns if c != "ticket_id"]
    for c in schemas.TICKET_COLUMNS:
        if c not in tickets.columns:
            cols.append(F.lit(None).cast("string").alias(c))
    ordered = schemas.TICKET_COLUMNS + [c for c in tickets.columns if c not in schemas.TICKET_COLUMNS]
    return tickets.select(cols).dropDuplicates(["ticket_id"]).select(*[F.col(f"`{c}`") for c in ordered])


def product_catalogue(products: DataFrame) -> DataFrame:
    """Named catalogue products in file order; repeated names stay; NA categories become null."""
    name = na_to_null(F.col("product_name"))
    return (
        products.select(F.col("pos").cast("long").alias("pos"), name.alias("product_name"), na_to_null(F.col("category")).alias("category"))
        .where(F.col("product_name").isNotNull())
    )
