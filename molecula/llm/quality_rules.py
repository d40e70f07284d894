"""Quality rules whose cutoffs are proven on labelled documents.

A rule rejects a document when a share computed from its text exceeds a
cutoff. Labelled good documents say how often a cutoff rejects wrongly. For
each stratum and rule the strictest cutoff is taken whose exact binomial
(Clopper-Pearson) upper bound on that rate stays below the allowed risk, with
the confidence divided by the number of all cutoffs tried. A stratum with too
few labelled documents to prove any cutoff gets none and rejects nothing.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from molecula.operators.reuse import materialize

WHITE = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[^#*$%&|<>]+"

# rule: (share, cutoffs from lax to strict)
STEPS = [x / 100 for x in (90, 80, 70, 60, 50, 40, 30, 25, 20, 15, 10, 7, 5, 3, 2, 1)]
RULES: dict[str, tuple[Column | str, list[float]]] = {
    "symbols": ("n_symbols / n_words", [5 * s for s in STEPS]),
    "repeated_words": ("n_repeat_words / n_words", STEPS),
    "repeated_lines": ("n_dup_lines / n_lines", STEPS),
    "word_length": ("word_chars / n_words", [40 * s for s in STEPS]),
}
STATS = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words"]


def _repeated_words(words: Column) -> Column:
    """Words in windows of three that occur at least twice in `words`."""
    windows = F.transform(F.sequence(F.lit(0), F.size(words) - 3),
                          lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)))
    placed = F.sort_array(F.transform(windows, lambda w, i: F.struct(w.alias("w"), i.alias("i"))))

    def repeats(all_placed: Column) -> Column:
        same = lambda w, i: F.get(all_placed, i)["w"].eqNullSafe(w["w"])
        kept = F.filter(all_placed, lambda w, i: same(w, i - 1) | same(w, i + 1))
        at = F.sort_array(F.transform(kept, lambda w: w["i"]))
        start = F.struct(F.lit(0).alias("total"), F.lit(-3).alias("last"))
        return F.aggregate(at, start, lambda a, i: F.struct(
            (a["total"] + F.least(F.lit(3), i - a["last"])).alias("total"), i.alias("last")), lambda a: a["total"])

    once = lambda value, then: F.get(F.transform(F.array(value), then), F.lit(0))
    return F.when(F.size(words) < 4, 0).otherwise(
        once(windows, lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), 0).otherwise(once(placed, repeats))))


def text_stats(text: Column) -> Column:
    """Counts over a text as a struct of STATS; a null or empty text has none.

    n_words: runs without white space; word_chars: their characters;
    n_symbols: characters of #*$%&|<>; n_lines: lines with a word;
    n_dup_lines: those equal to an earlier one; n_repeat_words: words in
    three-word windows that occur at least twice.
    """
    text = F.coalesce(text, F.lit(""))
    trimmed = F.btrim(text, F.lit(" \t\n\v\f\r"))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, WHITE, -1))
    lines = F.filter(F.split(text, "\n", -1), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    counted = F.transform(F.array(F.struct(words.alias("words"), lines.alias("lines"))), lambda x: F.struct(
        F.size(x["words"]).cast("long").alias("n_words"),
        F.length(F.array_join(x["words"], "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace(text, SYMBOLS, "")).cast("long").alias("n_symbols"),
        F.size(x["lines"]).cast("long").alias("n_lines"),
        (F.size(x["lines"]) - F.size(F.array_distinct(x["lines"]))).cast("long").alias("n_dup_lines"),
        _repeated_words(x["words"]).cast("long").alias("n_repeat_words")))
    return F.get(counted, F.lit(0))


def base_failed() -> Column:
    """Fewer than 50 words, or over half of them in repeated windows."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def binomial_tail(rejected: Column, n: Column, rate: float) -> Column:
    """P(X <= rejected) for X ~ Binomial(n, rate), summed term by term.

    Null where `rejected` exceeds the mean, since the probability is then far
    above any level of interest.
    """
    odds = math.log(rate / (1 - rate))
    start = F.struct((n * math.log(1 - rate)).alias("log"), F.exp(n * math.log(1 - rate)).alias("sum"))

    def add(a: Column, i: Column) -> Column:
        log = a["log"] + F.log(n - i + 1) - F.log(i.cast("double")) + odds
        return F.struct(log.alias("log"), (a["sum"] + F.exp(log)).alias("sum"))

    terms = F.when(rejected > 0, F.sequence(F.lit(1).cast("long"), rejected)).otherwise(F.array().cast("array<bigint>"))
    return F.when(rejected <= n * rate, F.aggregate(terms, start, add, lambda a: a["sum"]))


def prove_cutoffs(stats: DataFrame, labels: DataFrame, risk: float = 0.02, confidence: float = 0.95) -> DataFrame:
    """The strictest proven cutoff per stratum and rule.

    stats: doc_id, stratum and STATS; labels: doc_id and quality, 1 for good
    documents. Documents that fail the base rules are left out. `risk` is the
    share of a stratum's good documents that all rules together may reject; it
    and the error allowed by `confidence` are divided among the rules and the
    cutoffs tried. Labels are first counted per document, and a document with
    contradicting labels counts as not good. Rows that share a doc_id are one
    trial, not several.

    Returns stratum, rule, cutoff. No rows where nothing is proven.
    """
    good = (labels.where("doc_id is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
            .where("quality = 1").select("doc_id"))
    tried = F.array(*(F.struct(F.lit(rule).alias("rule"), F.expr(share).alias("share"), F.array(*map(F.lit, cutoffs)).alias("cutoffs"))
                      for rule, (share, cutoffs) in RULES.items()))
    trials = (stats.where(~base_failed()).join(good, "doc_id", "left_semi")
              .groupBy("doc_id").agg(F.min(F.struct("stratum", *STATS)).alias("trial")).select("trial.*"))
    counts = (trials.select("stratum", F.inline(tried))
              .select("stratum", "rule", "share", F.explode("cutoffs").alias("cutoff"))
              .groupBy("stratum", "rule", "cutoff")
              .agg(F.count("*").alias("n"), F.count(F.when(F.col("share") > F.col("cutoff"), 1)).alias("rejected")))
    tests = F.sum(F.lit(1)).over(Window.partitionBy())
    level = (1 - confidence) / tests
    return (counts.withColumn("level", level)
            .where(binomial_tail(F.col("rejected"), F.col("n"), risk / len(RULES)) <= F.col("level"))
            .groupBy("stratum", "rule").agg(F.min("cutoff").alias("cutoff")))


def _rejected(cutoffs: Column) -> Column:
    """Whether any rule's share exceeds its cutoff in the map `cutoffs`."""
    return reduce(Column.__or__, (F.coalesce(F.expr(share) > cutoffs[rule], F.lit(False))
                                  for rule, (share, _) in RULES.items()))


def _cutoff_maps(cutoffs: DataFrame) -> DataFrame:
    return cutoffs.groupBy("stratum").agg(F.map_from_entries(F.collect_list(F.struct("rule", "cutoff"))).alias("cutoffs"))


def judge_documents(docs: DataFrame, labels: DataFrame, stratum: str = "lang", risk: float = 0.02) -> DataFrame:
    """Counts over every document and whether it is kept.

    docs: doc_id, text and the column named by `stratum`; a null stratum is
    one of its own. Rows that repeat a document are judged alike.

    Returns one row per input row: doc_id, the counts of `text_stats`,
    base_failed and kept (false if base_failed or a proven cutoff rejects it);
    n_lines stands last.
    """
    stats = materialize(docs.select(F.col("doc_id").cast("long"), F.col(stratum).cast("string").alias("stratum"),
                                    text_stats(F.col("text")).alias("stats")).select("doc_id", "stratum", "stats.*"))
    maps = _cutoff_maps(prove_cutoffs(stats, labels, risk)).withColumnRenamed("stratum", "of")
    return (stats.join(maps, F.col("stratum").eqNullSafe(F.col("of")), "left")
            .select("doc_id", *(c for c in STATS if c != "n_lines"), base_failed().alias("base_failed"),
                    (~base_failed() & ~_rejected(F.col("cutoffs"))).alias("kept"), "n_lines"))


def keep_good(docs: DataFrame, labels: DataFrame, stratum: str = "lang", risk: float = 0.02) -> DataFrame:
    """The rows of `docs` that `judge_documents` keeps, with all their columns.

    Texts are read twice, to prove the cutoffs and to apply them, and not moved.
    """
    # `inline` keeps Spark from moving filters below the counts, which would count every text once per condition.
    stats = docs.select(F.col("doc_id").cast("long"), F.col(stratum).cast("string").alias("stratum"),
                        F.inline(F.array(text_stats(F.col("text")))))
    maps = materialize(_cutoff_maps(prove_cutoffs(stats, labels, risk)))
    row = docs.select(F.struct("*").alias("row"))
    judged = (row.select("row", F.col(f"row.`{stratum}`").cast("string").alias("stratum"),
                         F.inline(F.array(text_stats(F.col("row.text")))))
              .join(maps.withColumnRenamed("stratum", "of"), F.col("stratum").eqNullSafe(F.col("of")), "left"))
    return judged.where(~base_failed() & ~_rejected(F.col("cutoffs"))).select("row.*")
