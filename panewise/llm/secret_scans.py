"""Finds credentials in texts, by known shapes and by entropy.

Three shapes are always reported: values assigned to a name such as
``password`` or ``api_key`` (``assign``), cloud access keys (``access``) and
long lower-case hexadecimal runs (``hex``). Beyond those, any long run of key
characters that mixes letters and digits is a candidate: a window slides over
it, character counts are updated by the one character that enters and the one
that leaves, and the candidate is reported (``entropy``) if the Shannon entropy
of a window reaches the limit of the candidate's character class. Parts between
separators that hold digits and letters of one case only are also held to the
limit of their own, smaller alphabet. An allow-list takes harmless parts such as
UUIDs and placeholders out of a candidate before the test; it hides neither what
is joined to them nor the known shapes.

Null or empty text has no spans. Positions are code points, the end exclusive.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panewise.llm.common import let, whole_text

KINDS = ("assign", "access", "hex", "entropy")

ASSIGN = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = "AKIA([A-Z0-9]+)"
HEX = "([0-9a-f]{24,})"
# Pattern, group whose length counts, and its least length; an access key has 20 characters with its prefix.
SHAPES = {"assign": (ASSIGN, 2, 6), "access": (ACCESS, 1, 16), "hex": (HEX, 1, 24)}

WINDOW = 20
CANDIDATE = r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])(?=[0-9+/_-]*[A-Za-z])([A-Za-z0-9+/_-]{20,})"
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_-"
# Bits per character that a window of a random string of the class usually exceeds. Strings of digits and
# letters of one case have fewer symbols to draw from; 99 in 100 random ones of 20 characters reach their limit.
HEX_BITS, BASE32_BITS, ONE_CASE_BITS, MIXED_BITS = 3.0, 3.3, 3.4, 3.7
ONE_CASE = r"(?<![A-Za-z0-9+])([a-z0-9]{20,}|[A-Z0-9]{20,})(?![A-Za-z0-9+])"

# Harmless parts of a candidate, up to the next separator; what stands beside them is still tested.
HARMLESS = "|".join((
    "wJalrXUtnFEMI/K7MDENG/bPxRfiCYEXAMPLEKEY",  # the sample key of a cloud provider's manual
    r"(?<![A-Za-z0-9+])[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}(?![A-Za-z0-9+])",  # UUIDs
    r"(?<![A-Za-z0-9+])[A-Za-z0-9+]*(?i:example|placeholder|xxxx|0123456789|abcdefgh)[A-Za-z0-9+]*",
))
# Slugs and paths of plain words with a number. The possessive repeat keeps Java's matcher from recursing for every word.
SLUG = r"^[-_/]?[a-z]+(?:[-_/][a-z]+)++[-_/]?[0-9]+[-_/]?$"

PLACEHOLDER = "[SECRET]"

_SPANS = "array<struct<start:int,end:int,rank:int>>"


def _spans(text: Column, pattern: str, group: int, rank: int, accept) -> Column:
    """Spans of the matches whose ``group`` is accepted, from the lengths of matches and of the texts between them."""
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))

    def located(matches: Column) -> Column:
        gaps = F.split(text, pattern, -1)
        parts = F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
        sizes = F.zip_with(F.zip_with(matches, parts, lambda m, g: F.struct(F.length(m).alias("size"), accept(g).alias("ok"))),
                           F.slice(gaps, F.lit(1), F.size(matches)),
                           lambda m, gap: F.struct(m["size"].alias("size"), m["ok"].alias("ok"), F.length(gap).alias("gap")))
        empty = F.array().cast(_SPANS)

        def add(state: Column, m: Column) -> Column:
            start = state["at"] + m["gap"]
            span = F.struct(start.alias("start"), (start + m["size"]).alias("end"), F.lit(rank).alias("rank"))
            return F.struct((start + m["size"]).alias("at"),
                            F.when(m["ok"], F.concat(state["out"], F.array(span))).otherwise(state["out"]).alias("out"))

        return F.aggregate(sizes, F.struct(F.lit(0).alias("at"), empty.alias("out")), add, lambda state: state["out"])

    return F.when(text.rlike(pattern), let(whole, located)).otherwise(F.array().cast(_SPANS))


def window_entropy(value: Column) -> Column:
    """The highest Shannon entropy, in bits, of any window of 20 characters of ``value``."""
    # n * log2(n) for every count that a window can hold
    weight = F.array(*(F.lit(n * math.log2(n) if n else 0.0) for n in range(WINDOW + 2)))
    codes = F.transform(F.split(value, ""), lambda c: F.instr(F.lit(ALPHABET), c))

    def slide(symbols: Column) -> Column:
        start = F.struct(F.array_repeat(F.lit(0), len(ALPHABET) + 1).alias("counts"), F.lit(0.0).alias("sum"), F.lit(0.0).alias("best"))

        def step(state: Column, i: Column) -> Column:
            new, old = F.get(symbols, i), F.get(symbols, i - WINDOW)
            counts, moved = state["counts"], F.coalesce(old != new, F.lit(True))
            up, down = F.get(counts, new), F.get(counts, old)
            grown = state["sum"] + F.when(moved, F.get(weight, up + 1) - F.get(weight, up)
                                          + F.coalesce(F.get(weight, down - 1) - F.get(weight, down), F.lit(0.0))).otherwise(0.0)
            updated = F.transform(counts, lambda n, s: n + F.when(moved & (s == new), 1).otherwise(0)
                                  - F.when(moved & F.coalesce(s == old, F.lit(False)), 1).otherwise(0))
            bits = F.when(i >= WINDOW - 1, F.lit(math.log2(WINDOW)) - grown / WINDOW).otherwise(0.0)
            return F.struct(updated.alias("counts"), grown.alias("sum"), F.greatest(state["best"], bits).alias("best"))

        return F.aggregate(F.sequence(F.lit(0), F.size(symbols) - 1), start, step, lambda state: state["best"])

    return let(codes, slide)


def _one_case_random(part: Column) -> Column:
    """Whether a part of digits and letters of one case reaches the limit of its alphabet."""
    limit = (F.when(part.rlike("^([0-9a-f]+|[0-9A-F]+)$"), HEX_BITS)
             .when(part.rlike("^([2-7a-z]+|[2-7A-Z]+)$"), BASE32_BITS).otherwise(ONE_CASE_BITS))
    return F.when(part.rlike("[0-9]") & part.rlike("[A-Za-z]"), window_entropy(part) >= limit).otherwise(False)


def _random_looking(value: Column) -> Column:
    """Whether anything in a candidate looks random, apart from its harmless parts."""
    def random(rest: Column) -> Column:
        parts = F.regexp_extract_all(rest, F.lit(ONE_CASE), F.lit(1))
        return F.when(F.exists(parts, _one_case_random), F.lit(True)).otherwise(window_entropy(rest) >= MIXED_BITS)

    tested = lambda rest: (F.length(rest) >= WINDOW) & rest.rlike("[0-9]") & rest.rlike("[A-Za-z]") & ~rest.rlike(SLUG)
    return F.exists(F.filter(F.split(value, HARMLESS, -1), tested), random)


def secret_spans(text: Column) -> Column:
    """All spans of a text, ordered by start and then kind; ``rank`` is the kind's place in ``KINDS``."""
    shapes = F.concat(*(_spans(text, pattern, group, rank, lambda g, least=least: F.length(g) >= least)
                        for rank, (pattern, group, least) in enumerate(SHAPES.values())))
    found = _spans(text, CANDIDATE, 1, KINDS.index("entropy"), _random_looking)
    # A candidate inside a known shape is reported once, as that shape.
    return let(shapes, lambda base: F.array_sort(F.transform(
        F.concat(base, F.filter(found, lambda s: ~F.exists(base, lambda b: (b["start"] <= s["start"]) & (s["end"] <= b["end"])))),
        lambda s: F.struct(s["start"].alias("start"), s["rank"].alias("rank"), s["end"].alias("end")))))


def scan_secrets(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (``doc_id, text``): ``doc_id`` and ``spans`` (start, rank of kind, end)."""
    return docs.select("doc_id", secret_spans(whole_text()).alias("spans"))


def redacted(text: Column) -> Column:
    """The text with every span replaced by a placeholder, overlapping spans by one; null stays null."""
    def cut(spans: Column) -> Column:
        def step(state: Column, s: Column) -> Column:
            # ``rest`` is the text from code point ``at`` on.
            skipped = F.greatest(s["end"] - state["at"], F.lit(0))
            fresh = s["start"] >= state["at"]
            return F.struct(
                F.greatest(s["end"], state["at"]).alias("at"),
                F.when(skipped > 0, state["rest"].substr(skipped + 1, F.length(state["rest"]))).otherwise(state["rest"]).alias("rest"),
                F.when(fresh, F.concat(state["out"], F.array(F.concat(
                    state["rest"].substr(F.lit(1), s["start"] - state["at"]), F.lit(PLACEHOLDER))))).otherwise(state["out"]).alias("out"))

        start = F.struct(F.lit(0).alias("at"), text.alias("rest"), F.array().cast("array<string>").alias("out"))
        return F.when(F.size(spans) == 0, text).otherwise(F.aggregate(
            spans, start, step, lambda state: F.concat(F.array_join(state["out"], ""), state["rest"])))

    return F.when(text.isNotNull(), let(secret_spans(text), cut))
