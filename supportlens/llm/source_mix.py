"""Mixing sources to target weights by Pareto order sampling.

A source's target divided by its size is the number of copies that each of its
documents should get on average. The whole part is given to every document; the
rest is drawn: documents are ranked by random odds over inclusion odds and taken
in that order until the words still missing are filled.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from supportlens.llm.shared import Workspace, broadcast_if_small, fresh_name
from supportlens.llm.words import NON_SPACE, split_words, text_slices

#: Ranks are first summed in this many steps per source; only the step with the cut is then ordered row by row.
RANK_STEPS = 1 << 16
_UNIFORM_STEPS = float(1 << 52)


@F.arrow_udf(LongType())
def _word_count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for texts in batches:
        yield pa.array(np.concatenate([np.diff(split_words(part, NON_SPACE, lower=False).offsets)
                                       for part in text_slices(texts)]), pa.int64())


def source_targets(sizes: DataFrame, weights: Sequence[float], max_copies: float) -> DataFrame:
    """The words each source should give, from one row (source, source_size) per source.

    Sources in code point order, null last, take ``weights`` in turn and share
    all words by weight. No source gives more than ``max_copies`` times its
    size; what is above that is shared again among the others. Both are done at
    once: every target is the lower of the source's limit and weight x level,
    with the one level at which the targets add up to all words.
    """
    # One row per source, so these windows order a list of sources, not documents.
    turn = F.row_number().over(Window.orderBy(F.col("source").isNull(), "source")) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn % len(weights) + 1).cast("int"))
    limited = sizes.withColumn("weight", weight).withColumn("most", max_copies * F.col("source_size"))
    by_level = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").isNull(), "source")
    everything = Window.partitionBy()
    above = by_level.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    before = by_level.rowsBetween(Window.unboundedPreceding, -1)
    total = F.sum("source_size").over(everything)
    # The level if this source and all with a higher limit stayed below their limits.
    level = (total - F.coalesce(F.sum("most").over(before), F.lit(0.0))) / F.sum("weight").over(above)
    levels = limited.withColumn("level", level)
    # It rises while sources at their limit are left out, and falls after that: the highest one is right.
    target = F.least("most", F.col("weight") * F.max("level").over(everything))
    return levels.withColumn("target", target).select("source", "source_size", "target")


def _liking(preference: Column | None) -> Column:
    """Positive preference; null and negative ones count as next to none."""
    return F.lit(1.0) if preference is None else F.greatest(F.coalesce(preference.cast("double"), F.lit(0.0)), F.lit(1e-6))


def _random(seed: int, id_col: str, source_col: str, text_col: str) -> Column:
    """A number in (0, 1) that depends only on the document and the seed."""
    mixed = F.xxhash64(F.lit(seed), F.col(id_col), F.col(source_col), F.col(text_col))
    return (F.shiftrightunsigned(mixed, 12) + 0.5) / F.lit(_UNIFORM_STEPS)


def _rank(random: Column, chance: Column) -> Column:
    """Random odds over inclusion odds, brought into (0, 1) in the same order."""
    odds = random / (1 - random) * (1 - chance) / chance
    return odds / (1 + odds)


def _chance(preference: Column) -> Column:
    """Inclusion probability: the source's fraction of a copy, tilted by the document's preference."""
    return F.greatest(F.lit(1e-9), F.least(F.lit(1 - 1e-9), F.col("part") * preference / F.col("mean_preference")))


def plan_mix(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), max_copies: float = 3.0, seed: int = 7,
             id_col: str = "doc_id", source_col: str = "source", text_col: str = "text",
             preference: Column | None = None) -> tuple[DataFrame, DataFrame]:
    """Sizes of all documents, and per source its target and which documents it takes.

    A document's copies follow from its source's row: ``whole`` copies, one
    more if its rank is at most ``cut``, and one more if it is the source's
    ``filler``, the single document that best fills the gap left at the cut.
    """
    work = Workspace(docs.sparkSession, "source-mix")
    sized = work.keep(docs.select(
        F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"), _word_count(F.col(text_col)).alias("size"),
        _random(seed, id_col, source_col, text_col).alias("random"), _liking(preference).alias("preference")), "sizes")
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"),
                                          F.sum(F.col("size") * F.col("preference")).alias("liked"))
    targets = source_targets(sources.drop("liked"), weights, max_copies).withColumnRenamed("source", "of")
    copies = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    targets = sources.select("source", "liked").join(targets, F.col("source").eqNullSafe(F.col("of"))).select(
        "source", "source_size", "target", F.floor(copies + 1e-9).cast("int").alias("whole"),
        F.when(F.col("liked") > 0, F.col("liked") / F.col("source_size")).otherwise(1.0).alias("mean_preference"),
        F.greatest(copies - F.floor(copies + 1e-9), F.lit(0.0)).alias("part"))
    targets = work.keep(targets.withColumn("missing", F.greatest(F.lit(0.0), F.col("target") - F.col("whole") * F.col("source_size"))), "targets")

    ranked = with_source(sized, targets, "source").withColumn("rank", _rank(F.col("random"), _chance(F.col("preference"))))
    ranked = ranked.where("size > 0").select("source", "size", "random", "rank", "missing",
                                             F.floor(F.col("rank") * RANK_STEPS).alias("step"))
    steps = ranked.groupBy("source", "missing", "step").agg(F.sum("size").alias("words"))
    upto = F.sum("words").over(Window.partitionBy("source").orderBy("step"))
    steps = steps.withColumn("before", upto - F.col("words")).where("before <= missing and before + words > missing")
    cut_step = work.keep(steps.select(F.col("source").alias("of"), F.col("step").alias("at"), "before"), "steps")
    in_step = ranked.join(broadcast_if_small(cut_step), F.col("source").eqNullSafe(F.col("of")) & (F.col("step") == F.col("at")))
    row_sum = F.col("before") + F.sum("size").over(Window.partitionBy("source").orderBy("rank"))
    fitting = in_step.withColumn("upto", row_sum).groupBy("source").agg(
        F.max(F.when(F.col("upto") <= F.col("missing"), F.col("rank"))).alias("last"),
        F.max(F.when(F.col("upto") <= F.col("missing"), F.col("upto"))).alias("filled"),
        F.first("before").alias("before"), F.first("at").alias("at"))
    cuts = fitting.select(F.col("source").alias("of"), F.coalesce("last", F.col("at") / RANK_STEPS - 1e-16).alias("cut"),
                          F.coalesce("filled", "before").alias("filled"))
    # A source without a cut takes all that is missing from whole copies, or nothing.
    cuts = work.keep(targets.join(cuts, F.col("source").eqNullSafe(F.col("of")), "left").select(
        *targets.columns, F.coalesce("cut", F.lit(-1.0)).alias("cut"),
        (F.col("missing") - F.coalesce("filled", "missing")).alias("gap")), "cuts")
    rest = with_source(sized, cuts, "source").where("size > 0 and gap > 0 and size < 2 * gap")
    rest = rest.where(_rank(F.col("random"), _chance(F.col("preference"))) > F.col("cut"))
    fillers = rest.groupBy(F.col("source").alias("of")).agg(
        F.min_by("random", F.struct(F.abs(F.col("size") - F.col("gap")), "random")).alias("filler"))
    plan = cuts.join(fillers, F.col("source").eqNullSafe(F.col("of")), "left").drop("of", "gap", "missing")
    return sized, work.keep(plan, "plan")


def with_source(docs: DataFrame, per_source: DataFrame, source_col: str) -> DataFrame:
    """``docs`` with the columns of their source's row in the written table ``per_source``."""
    of = fresh_name(docs, "of_source")
    side = broadcast_if_small(per_source.withColumnRenamed("source", of), 160)
    return docs.join(side, F.col(source_col).eqNullSafe(F.col(of))).drop(of)


def copies_taken(random: Column, preference: Column) -> Column:
    """How often the mix takes a document that carries its source's columns."""
    drawn = (F.col("part") > 0) & (_rank(random, _chance(preference)) <= F.col("cut"))
    return F.col("whole") + drawn.cast("int") + F.coalesce((random == F.col("filler")).cast("int"), F.lit(0))


def mix_report(docs: DataFrame, **options) -> DataFrame:
    """Per document its size in words, its source's size and target, and the words the mix takes from it.

    Null texts have no words and are never drawn; a null source is a source of
    its own. Rows that repeat in id, source and text are taken equally often. An
    empty table gives an empty report. Options are those of :func:`plan_mix`.
    """
    sized, plan = plan_mix(docs, **options)
    taken = F.col("size") * copies_taken(F.col("random"), F.col("preference"))
    return with_source(sized, plan, "source").select("doc_id", "source", "size", "source_size", "target",
                                                     taken.cast("bigint").alias("taken"))


def mix_sources(docs: DataFrame, copy_col: str = "copy", seed: int = 7, id_col: str = "doc_id", source_col: str = "source",
                text_col: str = "text", preference: Column | None = None, **options) -> DataFrame:
    """The mix itself: each document as often as it is taken, numbered from 1 in ``copy_col``.

    Copies are decided from the source's row alone, so texts are not shuffled.
    """
    _, plan = plan_mix(docs, seed=seed, id_col=id_col, source_col=source_col, text_col=text_col, preference=preference, **options)
    # The documents travel in one struct, so that their columns can't clash with those of the plan.
    packed = docs.select(F.struct("*").alias("doc"), F.col(source_col).alias("source"), _liking(preference).alias("preference"),
                         _random(seed, id_col, source_col, text_col).alias("random"))
    copies = F.when(F.length(F.coalesce(F.col(f"doc.{text_col}"), F.lit(""))) > 0, copies_taken(F.col("random"), F.col("preference")))
    taken = with_source(packed, plan, "source").withColumn("copies", copies).where("copies > 0")
    return taken.select("doc.*", F.explode(F.sequence(F.lit(1), "copies")).alias(fresh_name(docs, copy_col)))
