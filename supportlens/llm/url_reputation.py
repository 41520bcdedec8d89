"""Filtering URLs by rules and by the reputation of their hosts.

Pages that a rule decides are labelled outcomes. Every other page is judged by
its host: the host's share of blocked pages is shrunk towards that of its
registered domain, which is shrunk towards its suffix, and that towards all pages.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from supportlens.llm.shared import Workspace, ascii_lower, broadcast_if_small

#: Suffixes of two labels under which names are registered; elsewhere the last label is the suffix.
TWO_LABEL_SUFFIXES = ("ac.uk", "co.uk", "gov.uk", "org.uk", "com.au", "net.au", "org.au", "co.jp", "ne.jp", "or.jp",
                      "co.nz", "co.kr", "co.in", "com.br", "com.cn", "com.mx", "com.tr", "co.za")


class Rule(NamedTuple):
    """``verdict`` for the pages of ``host`` and its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str


def split_url(url: Column) -> tuple[Column, Column]:
    """Lower-cased host and path; both empty for a null url or one without ``://``."""
    pattern = "://([^/?#]*)([^?#]*)"
    url = F.coalesce(url, F.lit(""))
    return ascii_lower(F.regexp_extract(url, pattern, 1)), F.regexp_extract(url, pattern, 2)


def longest_rule(rules: Sequence[Rule], host: Column, path: Column) -> tuple[Column, Column]:
    """Text and verdict of the longest rule that fits, else null. Meant for lists of up to some hundred rules."""
    text, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r.host + r.path), r)):  # later ones are asked first
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        text = F.when(fits, F.lit(rule.host + rule.path)).otherwise(text)
        verdict = F.when(fits, F.lit(rule.verdict)).otherwise(verdict)
    return text, verdict


def _levels(host: Column) -> tuple[Column, Column]:
    """Registered domain and suffix of a host."""
    suffix = F.when(F.substring_index(host, ".", -2).isin(*TWO_LABEL_SUFFIXES), F.substring_index(host, ".", -2)).otherwise(
        F.substring_index(host, ".", -1))
    labels = F.size(F.split(suffix, "\\.")) + 1
    parts = F.split(host, "\\.")
    return F.array_join(F.slice(parts, F.greatest(F.lit(1), F.size(parts) - labels + 1), labels), "."), suffix


def _strength(groups: DataFrame) -> Column:
    """Pages' worth of prior from (n, bad) per group, by the method of moments: the more groups differ, the less."""
    n, bad = F.sum("n"), F.sum("bad")
    mean = F.try_divide(bad, n)
    spread = F.sum(F.try_divide(F.col("bad") * F.col("bad"), "n")) - F.try_divide(bad * bad, n)
    free = F.count("*") - 1
    within = mean * (1 - mean)
    between = F.try_divide(spread - free * within, n - F.try_divide(F.sum(F.col("n") * F.col("n")), n) - free)
    share = F.try_divide(between, within)
    # One group, or groups without any difference, say nothing about the strength.
    return F.when(share.isNull(), F.lit(1.0)).otherwise(1 / F.least(F.lit(0.99), F.greatest(F.lit(0.001), share)) - 1)


def host_reputation(outcomes: DataFrame, work: Workspace) -> DataFrame:
    """Posterior of each host's share of bad pages, from rows (host, n, bad) with counts of labelled pages.

    Each level's prior is the level above with a strength estimated from how much
    its members differ. Returns host, labelled, mean and deviation of the posterior.
    """
    domain, suffix = _levels(F.col("host"))
    hosts = work.keep(outcomes.select("host", domain.alias("domain"), suffix.alias("suffix"), "n", "bad"), "hosts")
    level = hosts.agg(((F.sum("bad") + 0.5) / (F.sum("n") + 1)).alias("mean")).first()["mean"]
    prior = F.lit(0.5 if level is None else level)
    scored = hosts
    for name in ("suffix", "domain", "host"):
        groups = hosts.groupBy(name).agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
        strength = float(groups.where("n > 0").agg(_strength(groups)).first()[0])
        side = groups.select(F.col(name).alias("of"), F.col("n").alias(f"{name}_n"), F.col("bad").alias(f"{name}_bad"))
        scored = scored.join(side, F.col(name) == F.col("of")).drop("of")
        alpha = prior * strength + F.col(f"{name}_bad")
        beta = (1 - prior) * strength + F.col(f"{name}_n") - F.col(f"{name}_bad")
        prior = alpha / (alpha + beta)
    deviation = F.sqrt(alpha * beta / ((alpha + beta) * (alpha + beta) * (alpha + beta + 1)))
    return scored.select("host", F.col("n").alias("labelled"), prior.alias("bad_share"), deviation.alias("deviation"))


def judge_urls(pages: DataFrame, rules: Sequence[Rule], limit: float = 0.5, deviations: float = 1.0, id_col: str = "page_id",
               url_col: str = "url") -> DataFrame:
    """Host, path, deciding rule and verdict (allow or block) of every page.

    A rule decides where one fits, the longest first. Elsewhere a page is
    blocked when its host's share of bad pages is above ``limit`` even
    ``deviations`` posterior standard deviations below its mean. Null urls and
    those without ``://`` have an empty host and are judged like any host.
    Repeated rows are judged alike; other columns are not read.
    """
    work = Workspace(pages.sparkSession, "url-reputation")
    host, path = split_url(F.col(url_col))
    split = pages.select(F.col(id_col).alias("page_id"), host.alias("host"), path.alias("path"))
    rule, verdict = longest_rule(rules, F.col("host"), F.col("path"))
    ruled = work.keep(split.withColumn("rule", rule).withColumn("ruled", verdict), "ruled")
    outcomes = ruled.groupBy("host").agg(F.count("ruled").alias("n"), F.count_if(F.col("ruled") == "block").alias("bad"))
    reputation = work.keep(host_reputation(outcomes, work), "reputation").withColumnRenamed("host", "of")
    bound = F.col("bad_share") - deviations * F.col("deviation")
    joined = ruled.join(broadcast_if_small(reputation, 128), F.col("host") == F.col("of"), "left")
    return joined.select(
        "page_id", "host", "path", "rule",
        F.coalesce("ruled", F.when(bound > limit, F.lit("block")).otherwise(F.lit("allow"))).alias("verdict"),
        "bad_share", "labelled")
