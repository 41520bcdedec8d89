"""Finding secrets by their form and by randomness tests, with DataFrame functions only.

Assignments, access keys and long hexadecimal strings are found by pattern. Other
long strings are tested for randomness in the alphabet of their encoding; how many
may be accepted is decided over all candidates, so that false finds stay rare.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from supportlens.llm.shared import Workspace


class Kind(NamedTuple):
    """Matches of ``pattern`` whose ``group`` has at least ``least`` characters."""

    name: str
    pattern: str
    group: int = 0
    least: int = 0


#: In the order in which spans with the same start are listed.
KINDS = (
    Kind("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Kind("access", r"AKIA[A-Z0-9]{16,}"),
    Kind("hex", r"[0-9a-f]{24,}"),
)
CANDIDATE = Kind("random", r"[A-Za-z0-9+/_-]{20,}")

_BASE16 = "0123456789abcdef"
_BASE36 = "0123456789abcdefghijklmnopqrstuvwxyz"
_BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
_BASE64 = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"
#: Chance that two characters of ordinary text are equal; in a uniform alphabet it is one in its size.
TEXT_COINCIDENCE = 0.09
#: The same for words of one case with digits, which are told from base 36 by their digits as well.
WORD_COINCIDENCE = 0.065
#: Chance that a letter of ordinary text is one of A to F (0.32 in English, 0.39 in Spanish).
TEXT_HEX_LETTER = 0.4
#: Chance that a letter follows a digit, or a digit a letter, in ordinary strings such as summerphotos2024.
TEXT_DIGIT_TURN = 0.1
#: A test rejects randomness beyond this many standard deviations.
REJECTED = 3.0
#: P-values are counted in steps of a tenth of a power of ten, down to 1e-40.
STEPS = 400
#: Matches whose places are counted together.
BLOCK = 256


def spans_of(text: Column, kind: Kind) -> Column:
    """(start, end, value) of a kind's leftmost non-overlapping matches, in characters.

    Splitting gives what lies between the matches, so lengths add up to positions.
    """
    found = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))
    tested = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(kind.group)) if kind.group else found
    matches = F.arrays_zip(F.split(text, kind.pattern, -1), found, tested).cast("array<struct<gap:string,value:string,tested:string>>")
    none = F.array().cast("array<struct<start:int,end:int,value:string>>")

    def add(done: Column, match: Column) -> Column:
        start = done["at"] + F.length(match["gap"])
        end = start + F.length(match["value"])
        span = F.array(F.struct(start.alias("start"), end.alias("end"), match["value"].alias("value")))
        spans = F.when(F.length(match["tested"]) >= kind.least, F.concat(done["spans"], span)).otherwise(done["spans"])
        return F.struct(end.alias("at"), spans.alias("spans"))

    def follow(done: Column, part: Column) -> Column:
        moved = F.transform(part["spans"], lambda s: F.struct(
            (s["start"] + done["at"]).alias("start"), (s["end"] + done["at"]).alias("end"), s["value"].alias("value")))
        return F.struct((done["at"] + part["at"]).alias("at"), F.concat(done["spans"], F.array(moved)).alias("spans"))

    def placed(matches: Column) -> Column:
        # Appending copies a list, so places are counted from the start of a block first and the blocks are then put in a row.
        blocks = F.transform(F.sequence(F.lit(0), F.floor((F.size(matches) - 1) / BLOCK).cast("int")), lambda number: F.aggregate(
            F.slice(matches, number * BLOCK + 1, F.lit(BLOCK)), F.struct(F.lit(0).alias("at"), none.alias("spans")), add))
        no_blocks = F.array().cast("array<array<struct<start:int,end:int,value:string>>>")
        return F.flatten(F.aggregate(blocks, F.struct(F.lit(0).alias("at"), no_blocks.alias("spans")), follow, lambda done: done["spans"]))

    # The text after the last match has no match beside it and adds a null end, which nothing reads. One element, so that
    # the text is searched once for all blocks.
    spans = F.element_at(F.transform(F.array(matches), placed), 1)
    return F.when(text.rlike(kind.pattern), spans).otherwise(none)


def _tail(z: Column) -> Column:
    """Minus the decimal logarithm of the normal tail beyond ``z`` (0.3 at the middle and below)."""
    z = F.greatest(z, F.lit(0.0))
    return (0.717 * z + 0.416 * z * z + 0.6931) / 2.302585


def evidence(value: Column) -> Column:
    """How unlikely an ordinary string of this length would look as random as ``value``, as -log10 p.

    The encoding is inferred from the characters: hexadecimal, base 32, letters
    of one case with digits (base 36) or base 64, each with at least one digit.
    Null where none fits; 0 where the chi-squared test of uniformity, the runs
    test or the serial correlation rejects a random string in it. Otherwise
    hexadecimal strings are measured by how rarely all letters of ordinary text
    are among A to F, the others by how rarely it repeats characters so little,
    and base 36 also by how often letters and digits take turns.
    """
    plain = F.translate(value, "-_", "+/")
    has_digit = value.rlike("[0-9]")
    alphabet = (F.when(has_digit & value.rlike("^([0-9a-f]+|[0-9A-F]+)$"), F.lit(_BASE16))
                .when(has_digit & value.rlike("^[A-Z2-7]+$"), F.lit(_BASE32))
                .when(has_digit & value.rlike("^([0-9a-z]+|[0-9A-Z]+)$"), F.lit(_BASE36))
                .when(has_digit & value.rlike("[a-z]") & value.rlike("[A-Z]"), F.lit(_BASE64)))
    plain = F.when(alphabet.isin(_BASE16, _BASE36), F.lower(plain)).otherwise(plain)
    codes = F.transform(F.filter(F.split(plain, ""), lambda c: c != ""), lambda c: F.instr(alphabet, c) - 1)

    def changes(bits: Column) -> Column:
        return F.aggregate(F.zip_with(bits, F.slice(bits, 2, F.size(bits)), lambda a, b: F.coalesce((a != b).cast("int"), F.lit(0))),
                           F.lit(0), lambda total, one: total + one)

    def tests(x: Column) -> Column:
        n, size, codes = x["n"], x["size"], x["codes"]
        free = size - 1
        squares = F.aggregate(F.array_distinct(codes), F.lit(0.0), lambda total, code: total + F.pow(
            F.size(F.filter(codes, lambda other: other == code)).cast("double"), F.lit(2.0)))
        chi = size * squares / n - n
        uniform = (F.pow(chi / free, F.lit(1 / 3)) - (1 - 2 / (9 * free))) / F.sqrt(2 / (9 * free))
        upper = F.transform(codes, lambda code: (2 * code >= size).cast("int"))
        high = F.aggregate(upper, F.lit(0), lambda total, one: total + one).cast("double")
        both = 2 * high * (n - high)
        runs = (changes(upper) - both / n) / F.sqrt(F.greatest(F.lit(0.01), both * (both - n) / (n * n * (n - 1))))
        middle, variance = (size - 1) / 2, (size * size - 1) / 12
        products = F.zip_with(codes, F.slice(codes, 2, F.size(codes)), lambda a, b: F.coalesce((a - middle) * (b - middle), F.lit(0.0)))
        serial = F.aggregate(products, F.lit(0.0), lambda total, one: total + one) / (variance * F.sqrt(n))

        def few_repeats(coincidence: float) -> Column:
            excess = n * (size * coincidence - 1)
            return _tail((free + excess - chi) / F.sqrt(2 * (free + 2 * excess)))

        hex_letters = -math.log10(TEXT_HEX_LETTER) * F.size(F.filter(codes, lambda code: code >= 10))
        # The Chernoff bound of so many turns, joined with the repeats by Fisher's method.
        turns = F.greatest(F.lit(TEXT_DIGIT_TURN), changes(F.transform(codes, lambda code: code < 10)) / (n - 1))
        rest = F.greatest(F.lit(1e-9), 1 - turns)
        joint = few_repeats(WORD_COINCIDENCE) + (n - 1) * (turns * F.log10(turns / TEXT_DIGIT_TURN) + rest * F.log10(rest / (1 - TEXT_DIGIT_TURN)))
        found = (F.when(size == 16, hex_letters).when(size == 36, joint - F.log10(1 + math.log(10) * joint))
                 .otherwise(few_repeats(TEXT_COINCIDENCE)))
        return F.when((uniform < REJECTED) & (F.abs(runs) < REJECTED) & (F.abs(serial) < REJECTED), found).otherwise(0.0)

    # One element, so that the codes are worked out once for all tests.
    inputs = F.array(F.struct(F.length(value).cast("double").alias("n"), F.length(alphabet).cast("double").alias("size"), codes.alias("codes")))
    return F.when(alphabet.isNotNull(), F.element_at(F.transform(inputs, tests), 1))


def accepted_evidence(candidates: DataFrame, false_share: float) -> float:
    """The least evidence at which at most ``false_share`` of the accepted strings are expected to be false.

    Counts of the tested candidates' evidence in fixed steps stand for the sorted
    list of p-values in the Benjamini-Hochberg rule; strings without evidence
    were not tested and don't count. Longer strings can give stronger
    evidence, so short ones pass only where few ordinary strings were tested.
    """
    step = F.least(F.lit(STEPS), F.floor(10 * F.col("evidence"))).cast("int")
    counts = candidates.where("evidence is not null").groupBy(step.alias("step")).agg(F.count("*").alias("n"))
    # At most STEPS + 1 rows, whatever the number of candidates.
    beyond = F.sum("n").over(Window.orderBy(F.desc("step")))
    everything = F.sum("n").over(Window.partitionBy())
    expected = everything * F.pow(F.lit(10.0), -F.col("step") / 10)
    fits = counts.select("step", (expected <= false_share * beyond).alias("fits")).where("fits and step > 3")
    least = fits.agg(F.min("step")).first()[0]
    return float("inf") if least is None else least / 10


def scan_secrets(docs: DataFrame, false_share: float = 0.01, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs`` with the secrets in its whole text, as doc_id and ``spans``.

    ``spans`` has (start, place, kind, end), by start and then in the order of
    ``KINDS``; positions count characters and the end is exclusive. Besides
    those kinds, ``random`` marks strings that no pattern found and that pass the
    randomness tests. Null texts are empty and have no spans.
    """
    work = Workspace(docs.sparkSession, "secret-scan")
    text = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    matched = text.select("doc_id", *[spans_of(F.col("text"), kind).alias(kind.name) for kind in (*KINDS, CANDIDATE)])

    def labelled(place: int, kind: Kind) -> Column:
        return F.transform(kind.name, lambda s: F.struct(s["start"].alias("start"), F.lit(place).alias("place"),
                                                         F.lit(kind.name).alias("kind"), s["end"].alias("end")))

    placed = F.concat(*[labelled(place, kind) for place, kind in enumerate(KINDS)])
    known = matched.select("doc_id", placed.alias("known"), CANDIDATE.name)
    new = F.filter(CANDIDATE.name, lambda s: ~F.exists("known", lambda k: (k["start"] < s["end"]) & (s["start"] < k["end"])))
    tested = F.transform(new, lambda s: F.struct(s["start"].alias("start"), F.lit(len(KINDS)).alias("place"), F.lit(CANDIDATE.name).alias("kind"),
                                                 s["end"].alias("end"), evidence(s["value"]).alias("evidence")))
    found = work.keep(known.select("doc_id", "known", tested.alias("tested")), "found")
    least = accepted_evidence(found.select(F.explode("tested").alias("t")).select("t.evidence"), false_share)
    passed = F.transform(F.filter("tested", lambda s: s["evidence"] >= least),
                         lambda s: F.struct(s["start"].alias("start"), s["place"].alias("place"), s["kind"].alias("kind"), s["end"].alias("end")))
    return found.select("doc_id", F.array_sort(F.concat("known", passed)).alias("spans"))
