"""Grouping feature requests that ask for much the same thing in other words."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from supportlens.operators.tickets import feature_flag_expr

#: Two requests are alike when they share at least this many hundredths of all their words.
ALIKE_PERCENT = 50


def request_words(text: Column) -> Column:
    """The sorted distinct runs of letters and digits of the lower-cased text."""
    return F.array_sort(F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{Nd}]+"), 0)))


def grouped(links: DataFrame, nodes: DataFrame) -> DataFrame:
    """``node, group`` for every row of ``nodes`` (node): the smallest node that a chain of ``links`` (a, b) reaches.

    Each round every node takes the smallest group around it, then the group of
    that group, so the length of the known chains doubles. Rounds are
    checkpointed, and the loop ends when no group changes.
    """
    both = links.select("a", "b").union(links.select("b", "a")).distinct().checkpoint(eager=True)
    groups = nodes.select("node", F.col("node").alias("group")).checkpoint(eager=True)
    while True:
        near = both.join(groups.select(F.col("node").alias("b"), "group"), "b").groupBy(F.col("a").alias("node")).agg(F.min("group").alias("_near"))
        closer = groups.join(near, "node", "left").select("node", F.col("group").alias("_old"), F.least("group", "_near").alias("_to"))
        further = closer.select(F.col("node").alias("_to"), F.col("_to").alias("_further"))
        # What a group's first member has found holds for the whole group.
        step = closer.join(further, "_to").select("node", "_old", F.least("_to", "_further").alias("group")).checkpoint(eager=True)
        groups = step.select("node", "group")
        if step.where("group != _old").isEmpty():
            return groups


def alike_word_sets(sets: DataFrame, percent: int = ALIKE_PERCENT) -> DataFrame:
    """Pairs (a, b) of rows of ``sets`` (id, words: distinct and not empty) that share at least ``percent`` % of all their words.

    Words are put in one order, rare ones first. Alike sets share one of the
    first words that each can't do without, so only sets that meet at such a word
    are compared, and very common words bring nobody together.
    """
    each = sets.select("id", F.explode("words").alias("word"))
    ordered = each.join(each.groupBy("word").agg(F.count("*").alias("times")), "word").groupBy("id").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("times", "word"))), lambda w: w["word"]).alias("words"))
    ordered = ordered.withColumn("n", F.size("words")).checkpoint(eager=True)
    first = ordered.select("id", "words", "n", F.posexplode(F.expr(f"slice(words, 1, n - cast(ceil(n * {percent} / 100.0) as int) + 1)")).alias("at", "word"))
    a, b = (first.select("word", *[F.col(c).alias(f"{c}_{side}") for c in ("id", "words", "n", "at")]) for side in "ab")
    near = a.join(b, "word").where("id_a < id_b").where(f"100 * least(n_a, n_b) >= {percent} * greatest(n_a, n_b)")
    # A pair is compared at the first word it shares, where enough of both must be left.
    near = near.where(f"{100 + percent} * least(n_a - at_a, n_b - at_b) >= {percent} * (n_a + n_b)").where(
        "size(array_intersect(slice(words_a, 1, at_a), slice(words_b, 1, at_b))) = 0")
    shared = F.size(F.array_intersect("words_a", "words_b"))
    return near.where(100 * shared >= percent * (F.col("n_a") + F.col("n_b") - shared)).select(F.col("id_a").alias("a"), F.col("id_b").alias("b"))


def feature_request_groups(labels: DataFrame, customers: DataFrame, weeks: DataFrame) -> DataFrame:
    """Groups of requests linked by chains of alike wording, with their tickets, customers and first date.

    Requests with the same words count as one until the end, so a wish that very
    many tickets repeat is compared once. Case, punctuation, word order and
    repeated words don't matter.
    """
    text = F.col("feature_request_description")
    requests = labels.where(feature_flag_expr()).select("ticket_id", text.alias("description"), request_words(text).alias("words")).where(F.size("words") > 0)
    requests = requests.checkpoint(eager=True)
    sets = requests.groupBy("words").agg(F.min("ticket_id").alias("id")).checkpoint(eager=True)
    groups = grouped(alike_word_sets(sets), sets.select(F.col("id").alias("node"))).select(F.col("node").alias("id"), F.col("group").alias("group_id"))
    named = requests.join(sets.join(groups, "id").select("words", "group_id"), "words").join(customers, "ticket_id", "left").join(
        weeks.select("ticket_id", "created_ts"), "ticket_id", "left")
    # First per customer, so that a very common wish is summed in parts.
    parts = named.groupBy("group_id", "customer").agg(
        F.count("*").alias("_n"), F.min("created_ts").alias("_first"), F.max(F.when(F.col("ticket_id") == F.col("group_id"), F.col("description"))).alias("_text"))
    return parts.groupBy("group_id").agg(
        F.max("_text").alias("description"), F.sum("_n").alias("tickets"), F.count("customer").alias("customers"), F.min("_first").alias("first_created"))
