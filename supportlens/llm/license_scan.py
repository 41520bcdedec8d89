"""Finding licence phrases and notices by diagonal voting, with DataFrame functions only.

All rolling word pairs of the texts are joined to their positions in known
phrases and notices. A passage that follows a template keeps the difference
between its own and the template's position, its diagonal; so pairs vote for
diagonals, neighbouring diagonals are merged, and the spans are verified by how
much of the template they hold. Licences of one family have nearly the same
notice, so of overlapping spans the one with the most votes stays.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


class Template(NamedTuple):
    """A text that stands for ``label``. A ``phrase`` counts only where it stands whole and unbroken."""

    label: str
    text: str
    phrase: bool = False


PHRASES = (
    Template("gpl", "gnu general public license", True),
    Template("apache", "apache license", True),
    Template("cc-by", "cc by", True),
    Template("mit", "mit license", True),
)
_GNU_NAMES = (("gpl", "general"), ("lgpl", "lesser general"), ("lgpl", "library general"), ("agpl", "affero general"))
_CC_TERMS = {"nc": ("noncommercial", "non commercial"), "sa": ("sharealike", "share alike"),
             "nd": ("noderivatives", "noderivs", "no derivatives", "no derivative works")}
_CC_LICENSES = (("nc",), ("sa",), ("nd",), ("nc", "sa"), ("nc", "nd"))
#: Openings of common licence notices, as their authors publish them for use in files.
NOTICES = (
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
                    "documentation files to deal in the software without restriction"),
    Template("apache", "licensed under the apache license version 2 0 you may not use this file except in compliance with the license"),
    *(Template(label, f"this {work} is free software you can redistribute it and or modify it under the terms of the gnu {name} public "
                      "license as published by the free software foundation")
      for work in ("program", "library") for label, name in _GNU_NAMES),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the "
                    "following conditions are met"),
    Template("mpl", "this source code form is subject to the terms of the mozilla public license"),
    Template("cc-by", "this work is licensed under a creative commons attribution"),
    *(Template("-".join(("cc-by", *terms)), " ".join(("this work is licensed under a creative commons attribution", *spelling)))
      for terms in _CC_LICENSES for spelling in product(*(_CC_TERMS[term] for term in terms))),
    *(Template("-".join(("cc-by", *terms)), " ".join(("licensed under cc by", *terms))) for terms in _CC_LICENSES),
    Template("all-rights-reserved", "all rights reserved no part of this publication may be reproduced"),
)

_SEPARATORS = r"[\x00-/:-`{-\x7F]+"


def _pairs_of(templates: Sequence[Template]) -> list[tuple]:
    rows = []
    for number, template in enumerate(templates):
        words = template.text.split()
        rows += [(words[i], words[i + 1], number, i, len(words) - 1, template.label, template.phrase) for i in range(len(words) - 1)]
    return rows


def _without_overlaps(notices: Column) -> Column:
    """The notices by place, without those that share words with one of more votes (or of as many and a higher score)."""
    ranked = F.array_sort(F.transform(notices, lambda n: F.struct(
        (-n["votes"]).alias("votes"), (-n["score"]).alias("score"), n["first_word"].alias("first_word"), n["last_word"].alias("last_word"),
        n["label"].alias("label"))))

    def add(kept: Column, n: Column) -> Column:
        taken = F.exists(kept, lambda k: (k["first_word"] < n["last_word"]) & (n["first_word"] < k["last_word"]))
        notice = F.struct(n["first_word"].alias("first_word"), n["last_word"].alias("last_word"), n["label"].alias("label"), (-n["score"]).alias("score"))
        return F.when(taken, kept).otherwise(F.concat(kept, F.array(notice)))

    none = F.array().cast("array<struct<first_word:int,last_word:int,label:string,score:double>>")
    return F.array_sort(F.aggregate(ranked, none, add))


def scan_licenses(docs: DataFrame, templates: Sequence[Template] = PHRASES + NOTICES, drift: int = 3, share: float = 0.6, least: int = 4,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs`` with the licence templates its whole text holds.

    Words are runs of letters, digits and non-ASCII characters of the lower-cased
    text; null texts have none. ``phrases`` has (label, word) for each place where
    a phrase stands; ``notices`` has (label, first_word, last_word, score) for each
    passage that holds at least ``share`` of a notice's word pairs and ``least`` of them, in order, with
    up to ``drift`` words inserted or left out at a time; of passages that overlap,
    only the one with the most word pairs counts. Repeated rows are scanned
    each on their own; an empty table gives no rows.
    """
    spark = docs.sparkSession
    known = spark.createDataFrame(_pairs_of(templates), "w1 string, w2 string, template int, at int, pairs int, label string, phrase boolean")
    known = known.select(F.xxhash64("w1", "w2").alias("pair"), "template", "at", "pairs", "label", "phrase")
    # The last pair of every text is a mark that joins a template of its own: it carries the number of words.
    mark = spark.createDataFrame([(0, -1, 0, 0, "", False)], known.schema)
    known = F.broadcast(known.unionByName(mark))  # as long as the templates, whatever the documents

    words = F.filter(F.split(F.lower(F.coalesce(F.col(text_col), F.lit(""))), _SEPARATORS), lambda w: w != "")
    split = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("doc_id"), words.alias("words"))
    rolling = F.expr("transform(words, (w, i) -> if(i + 1 < size(words), xxhash64(w, words[i + 1]), 1L))")
    marked = F.when(F.size("words") > 0, F.concat(rolling, F.array(F.lit(0).cast("bigint")))).otherwise(F.array(F.lit(0).cast("bigint")))
    pairs = split.select("row", "doc_id", F.posexplode(marked).alias("word", "pair"))
    votes = pairs.join(known, "pair").groupBy("row", "template", (F.col("word") - F.col("at")).alias("diagonal")).agg(
        F.first("doc_id").alias("doc_id"), F.count("*").alias("votes"), F.min("word").alias("first"), F.max("word").alias("last"),
        F.first("pairs").alias("pairs"), F.first("label").alias("label"), F.first("phrase").alias("phrase"))

    # Whole phrases need every pair on one diagonal; single stray votes of notices are dropped early.
    votes = votes.where("template = -1 or (phrase and votes = pairs) or (not phrase and votes > 1)")
    order = Window.partitionBy("row", "template").orderBy("diagonal")
    apart = F.col("phrase") | (F.col("diagonal") - F.lag("diagonal").over(order) > drift)
    passages = votes.withColumn("passage", F.sum(F.coalesce(apart, F.lit(False)).cast("int")).over(order))
    passages = passages.groupBy("row", "template", "passage").agg(
        F.first("doc_id").alias("doc_id"), F.sum("votes").alias("votes"), F.min("first").alias("first"), F.max("last").alias("last"),
        F.first("pairs").alias("pairs"), F.first("label").alias("label"), F.first("phrase").alias("phrase"))
    held = F.least(F.lit(1.0), F.col("votes") / F.col("pairs"))
    # A span much longer than its template is a chance meeting of common word pairs.
    whole = ~F.col("phrase") & (F.col("template") >= 0) & (held >= share) & (F.col("votes") >= least) & (F.col("last") - F.col("first") < 2 * F.col("pairs"))
    return passages.groupBy("row").agg(
        F.first("doc_id").alias("doc_id"),
        F.max(F.when(F.col("template") == -1, F.col("first"))).cast("bigint").alias("n_words"),
        F.array_sort(F.collect_list(F.when(F.col("phrase"), F.struct(F.col("first").alias("word"), "label")))).alias("phrases"),
        F.collect_list(F.when(whole, F.struct(
            "votes", held.alias("score"), F.col("first").alias("first_word"), (F.col("last") + 1).alias("last_word"), "label"))).alias("notices"),
    ).withColumn("notices", _without_overlaps(F.col("notices"))).drop("row")
