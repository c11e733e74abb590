"""Quality rules whose cutoffs follow the data.

Each document gets counts of words, symbols, repeated lines and repeated word
runs. Instead of one fixed cutoff for the whole corpus, every (language,
source) pair gets its own: quantile sketches of the symbol and repeated-line
rates are built per pair with map-side partial aggregation. They count rates in
bins, so they merge exactly and every run finds the same cutoffs. A document is
rejected when a rate lies far above its pair's usual range. That range is taken
from the lowest quarter of the rates alone, so junk cannot widen it unless it
makes up three quarters of a source. A few documents say little about what is
usual, so a pair's cutoff is a mean of its own and its language's, in which its
own weighs more with every document; languages lean on the whole corpus alike.

Null or empty text has no words and is rejected; null language or source
values form groups of their own.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panewise.llm.common import SPACE_CLASS, WORD_PATTERN, let, saved, whole_text

RUN_WORDS = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

# The cutoff of the wider group weighs as much as so many documents of a group's own.
PRIOR_DOCUMENTS = 5
# A rate is out of range beyond the lower quartile, plus so many times its distance from the
# 5 % quantile, plus the slack. For bell-shaped rates this is eight standard deviations above the median.
LOWEST, LOW = 0.05, 0.25
FENCE_RANGES = 9.0
SYMBOL_SLACK = 0.15
LINE_SLACK = 0.3

METRICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
SLACKS = {"symbol_rate": SYMBOL_SLACK, "dup_line_rate": LINE_SLACK}
# The sketch counts rates in bins, each one per cent wider than the one below; rates of zero have their own.
BIN_RATIO, ZERO_BIN = 1.01, -1_000_000


def _repeat_words(words: Column) -> Column:
    """Words inside runs of eight words that occur twice or more, the first occurrence included."""
    n = F.size(words)

    def covered(hashes: Column) -> Column:
        order = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("at"))))

        def repeated(s: Column) -> Column:
            same = lambda x, i: (F.get(s, i)["h"] == x["h"])
            marked = F.transform(
                s, lambda x, i: F.when(F.coalesce((i > 0) & same(x, i - 1), F.lit(False))
                                       | F.coalesce(same(x, i + 1), F.lit(False)), x["at"]))
            return F.array_sort(F.filter(marked, lambda at: at.isNotNull()))

        return let(let(order, repeated), lambda at: F.aggregate(
            F.transform(at, lambda x, i: F.least(F.lit(RUN_WORDS), F.coalesce(F.get(at, i + 1) - x, F.lit(RUN_WORDS)))),
            F.lit(0), lambda total, x: total + x))

    def count(hashes: Column) -> Column:
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0)).otherwise(covered(hashes))

    runs = F.transform(F.sequence(F.lit(1), n - RUN_WORDS + 1), lambda i: F.xxhash64(F.slice(words, i, RUN_WORDS)))
    return F.when(n <= RUN_WORDS, F.lit(0)).otherwise(let(runs, count))


def _counts(text: Column) -> Column:
    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(f"[^{SPACE_CLASS}]"))
    return let(F.regexp_extract_all(text, F.lit(WORD_PATTERN), F.lit(0)), lambda words: F.struct(
        F.size(words).cast("long").alias("n_words"),
        F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        let(lines, lambda x: F.struct(F.size(x).alias("n"), (F.size(x) - F.size(F.array_distinct(x))).alias("dup"))).alias("lines"),
        _repeat_words(words).cast("long").alias("n_repeat_words"),
    ))


def measure(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id, lang, source``, the counts in ``METRICS`` and ``base_failed``."""
    counted = docs.select("doc_id", "lang", "source", _counts(whole_text()).alias("c"))
    return counted.select(
        "doc_id", "lang", "source", "c.n_words", "c.word_chars", "c.n_symbols",
        F.col("c.lines.dup").cast("long").alias("n_dup_lines"), "c.n_repeat_words",
        ((F.col("c.n_words") < MIN_WORDS)
         | (100 * F.col("c.n_repeat_words") > MAX_REPEAT_PERCENT * F.col("c.n_words"))).alias("base_failed"),
        (F.col("c.n_symbols") / F.greatest(F.col("c.n_words"), F.lit(1))).alias("symbol_rate"),
        (F.col("c.lines.dup") / F.greatest(F.col("c.lines.n"), F.lit(1))).alias("dup_line_rate"),
    )


def _bin(rate: Column) -> Column:
    return F.when(rate > 0, F.ceil(F.log(rate) / math.log(BIN_RATIO))).otherwise(ZERO_BIN).cast("int")


def _cuts(bins: DataFrame, *groups: str) -> DataFrame:
    """Per group: its documents ``n`` and the cutoff of each rate, from the merged bins."""
    merged = bins.groupBy(*groups, "rate", "bin").agg(F.sum("n").alias("n"))
    ordered = Window.partitionBy(*groups, "rate").orderBy("bin")
    shares = merged.withColumn("running", F.sum("n").over(ordered)).withColumn("total", F.sum("n").over(Window.partitionBy(*groups, "rate")))
    value = lambda q: F.min(F.when(F.col("running") >= q * F.col("total"), F.when(
        F.col("bin") == ZERO_BIN, 0.0).otherwise(F.pow(F.lit(BIN_RATIO), "bin"))))
    fences = shares.groupBy(*groups, "rate").agg(value(LOWEST).alias("lowest"), value(LOW).alias("low"), F.max("total").alias("total"))
    cut = F.col("low") + FENCE_RANGES * (F.col("low") - F.col("lowest"))
    return fences.groupBy(*groups).agg(F.max("total").alias("n"), *(
        F.max(F.when(F.col("rate") == name, cut + slack)).alias(name) for name, slack in SLACKS.items()))


def _blended(own: Column, n: Column, wider: Column) -> Column:
    return (own * n + wider * PRIOR_DOCUMENTS) / (n + PRIOR_DOCUMENTS)


def thresholds(measured: DataFrame) -> DataFrame:
    """One row per (language, source): the largest symbol and repeated-line rates that pass there."""
    rates = F.explode(F.array(*(F.struct(F.lit(name).alias("rate"), _bin(F.col(name)).alias("bin")) for name in SLACKS)))
    bins = saved(measured.select("lang", "source", rates.alias("r")).groupBy(
        "lang", "source", F.col("r.rate").alias("rate"), F.col("r.bin").alias("bin")).agg(F.count(F.lit(1)).alias("n")))
    renamed = lambda cuts, of: cuts.select(*(F.col(c).alias(f"{of}{c}") for c in cuts.columns))
    joined = _cuts(bins, "lang", "source").join(
        renamed(_cuts(bins, "lang"), "of_"), F.col("lang").eqNullSafe(F.col("of_lang"))).join(F.broadcast(renamed(_cuts(bins), "all_")))

    def cut(rate: str) -> Column:
        return _blended(F.col(rate), F.col("n"), _blended(F.col(f"of_{rate}"), F.col("of_n"), F.col(f"all_{rate}")))

    return saved(joined.select("lang", "source", cut("symbol_rate").alias("symbol_cut"), cut("dup_line_rate").alias("dup_line_cut")))


def quality_verdicts(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, the counts, ``base_failed``, ``kept`` and the cutoffs applied.

    ``docs`` needs ``doc_id, text, lang, source``; other columns are ignored.
    """
    measured = saved(measure(docs))
    cuts = thresholds(measured).select(F.col("lang").alias("cut_lang"), F.col("source").alias("cut_source"),
                                       "symbol_cut", "dup_line_cut")
    rows = measured.join(cuts, F.col("lang").eqNullSafe(F.col("cut_lang"))
                         & F.col("source").eqNullSafe(F.col("cut_source")), "left")
    kept = (~F.col("base_failed") & (F.col("symbol_rate") <= F.col("symbol_cut"))
            & (F.col("dup_line_rate") <= F.col("dup_line_cut")))
    return rows.select("doc_id", *METRICS, "base_failed", kept.alias("kept"),
                       "symbol_rate", "dup_line_rate", "symbol_cut", "dup_line_cut")
