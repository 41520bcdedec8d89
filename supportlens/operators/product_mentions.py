"""Which tickets name which catalogue products, found in one pass over the transcripts."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supportlens.functions import py_strip


def _in_word(char: str) -> bool:
    return unicodedata.category(char)[0] == "L" or unicodedata.category(char) == "Nd"


def names_in(automaton: ahocorasick.Automaton, text: str) -> list[int]:
    """Numbers of the names that ``text`` has as whole words. Names may overlap or be part of each other."""
    found = set()
    for end, (number, length) in automaton.iter(text):
        start = end - length + 1
        if number not in found and not (start and _in_word(text[start - 1])) and not (end + 1 < len(text) and _in_word(text[end + 1])):
            found.add(number)
    return sorted(found)


def product_mentions(scan: DataFrame, products: DataFrame) -> DataFrame:
    """``ticket_id, pos``: each product named in a ticket's transcript, once per ticket.

    ``products`` has one row per distinct lower-cased ``name`` with its ``pos``.
    The names become one automaton that every task gets, so the work per ticket
    grows with its text and not with the catalogue (which is small enough to
    stand in every prompt).
    """
    names = [(r["name"], r["pos"]) for r in products.select("name", "pos").collect()]

    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automaton = ahocorasick.Automaton()
        for name, pos in names:
            automaton.add_word(name, (pos, len(name)))
        if names:
            automaton.make_automaton()
        for texts in batches:
            yield pa.array([names_in(automaton, t) if t and names else [] for t in texts.to_pylist()], pa.list_(pa.int64()))

    found = F.arrow_udf(find, "array<bigint>")(F.lower("transcript"))
    return scan.select("ticket_id", F.explode(found).alias("pos"))


def product_issues(scan: DataFrame, catalogue: DataFrame, view: DataFrame, customers: DataFrame) -> DataFrame:
    """Per product: tickets naming it, their customers, and those with low product quality or a feature request.

    Names that differ only in case or surrounding white space are one product,
    shown as its first row has it. Products that no ticket names have zeros.
    """
    named = catalogue.select("pos", py_strip("product_name").alias("product_name"), "category").where(F.col("product_name") != "")
    first = named.groupBy(F.lower("product_name").alias("name")).agg(F.min_by(F.struct("pos", "product_name", "category"), "pos").alias("_p"))
    products = first.select("name", "_p.*").checkpoint(eager=True)
    rated = view.select("ticket_id", F.coalesce(F.col("product_quality_score") == "Low", F.lit(False)).alias("_low"), F.col("feature_request").alias("_asks"))
    tickets = customers.join(rated, "ticket_id", "left")
    per_product = product_mentions(scan, products).join(tickets, "ticket_id")
    # First per customer, so that a product named by very many tickets is summed in parts.
    per_customer = per_product.groupBy("pos", "customer").agg(
        F.count("*").alias("_n"), F.count_if("_low").alias("_low"), F.count_if("_asks").alias("_asks"))
    counts = per_customer.groupBy("pos").agg(
        F.sum("_n").alias("tickets"), F.count("customer").alias("customers"), F.sum("_low").alias("low_product_quality"), F.sum("_asks").alias("feature_requests"))
    numbers = ["tickets", "customers", "low_product_quality", "feature_requests"]
    return products.join(counts, "pos", "left").select("product_name", "category", *[F.coalesce(c, F.lit(0)).alias(c) for c in numbers])
