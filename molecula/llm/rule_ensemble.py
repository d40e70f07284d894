"""A quality classifier made of few readable rules.

Small decision trees are grown over text statistics. Every path through a tree
is a conjunction of comparisons, a rule. Logistic regression with a lasso
penalty weighs the rules and sets most weights to zero; the rest are compiled
into one Spark column expression, which scores documents without Python.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from molecula.operators.reuse import materialize

STATS = ["words", "word_length", "distinct", "repeated", "capitals", "symbols", "stops", "digits", "lines", "repeated_lines"]


@dataclass(frozen=True)
class Rule:
    """Comparisons (statistic, whether above, value) that all hold, and their weight."""

    tests: tuple[tuple[str, bool, float], ...]
    weight: float = 0.0

    def column(self) -> Column:
        return reduce(Column.__and__, (F.col(s) > v if above else F.col(s) <= v for s, above, v in self.tests))


def text_statistics(text: Column) -> Column:
    """Numbers that describe a text, as a struct of STATS; all are 0 for a null or empty text."""
    text = F.coalesce(text, F.lit(""))
    without = lambda kept: F.length(F.regexp_replace(text, kept, "")).cast("double")
    words = F.filter(F.split(text, r"[\x20\x09-\x0D]+", -1), lambda w: w != "")
    lines = F.filter(F.split(text, "\n", -1), lambda x: x != "")

    def shares(x: Column) -> Column:
        w, n = x["words"], F.greatest(F.size(x["words"]), F.lit(1)).cast("double")
        m = F.greatest(F.size(x["lines"]), F.lit(1)).cast("double")
        again = F.size(F.filter(w, lambda v, i: v.eqNullSafe(F.get(w, i - 1))))
        values = [F.size(w).cast("double"), F.length(text) / n, F.size(F.array_distinct(w)) / n, again / n,
                  without(r"[^\p{Lu}]+") / n, without(r"[\p{L}\p{N}\s.,;:'\"!?()-]+") / n, without(r"[^!?]+") / n,
                  without(r"[^0-9]+") / n, F.size(x["lines"]) / n, 1 - F.size(F.array_distinct(x["lines"])) / m]
        return F.struct(*(v.cast("double").alias(s) for s, v in zip(STATS, values)))

    return F.get(F.transform(F.array(F.struct(words.alias("words"), lines.alias("lines"))), shares), F.lit(0))


_TEST = re.compile(r"^( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)$")


def tree_rules(description: str) -> list[Rule]:
    """The conjunction of every node but the roots, read from the text form of Spark's trees."""
    rules, path = {}, []
    for line in description.splitlines():
        if not (test := _TEST.match(line)):
            if "Tree" in line:
                path = []
            continue
        depth, own = len(test[1]), (STATS[int(test[2])], test[3] == ">", float(test[4]))
        path = [(d, t) for d, t in path if d < depth] + [(depth, own)]
        rules[Rule(tuple(t for _, t in path))] = None
    return list(rules)


def fit_rules(examples: DataFrame, trees: int = 12, depth: int = 3, penalty: float = 0.002, seed: int = 7) -> tuple[float, list[Rule]]:
    """Intercept and weighted rules from rows of STATS and label (0.0 or 1.0).

    Without examples of both labels there are no rules, and the intercept
    gives every document 0.5.
    """
    if examples.select("label").distinct().count() < 2:
        return 0.0, []
    rows = VectorAssembler(inputCols=STATS, outputCol="features").transform(examples)
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=seed, minInstancesPerNode=5,
                                    featureSubsetStrategy="0.5").fit(rows)
    rules = tree_rules(forest.toDebugString)
    if not rules:
        return 0.0, []
    held = [r.column().cast("double").alias(f"r{i}") for i, r in enumerate(rules)]
    rows = VectorAssembler(inputCols=[f"r{i}" for i in range(len(rules))], outputCol="features").transform(
        examples.select("label", *held))
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=penalty, maxIter=60).fit(rows)
    return float(lasso.intercept), [Rule(r.tests, float(w)) for r, w in zip(rules, lasso.coefficients) if w]


def rule_score(intercept: float, rules: list[Rule]) -> Column:
    """The ensemble over columns of STATS: a score from 0 to 1."""
    total = reduce(Column.__add__, (F.when(r.column(), r.weight).otherwise(0.0) for r in rules), F.lit(intercept))
    return 1 / (1 + F.exp(-total))


def score_quality(docs: DataFrame, labels: DataFrame, most: int = 50_000) -> DataFrame:
    """Scores every document for quality with rules learned from labels.

    labels: doc_id and quality (1 good, 0 bad). A document is held out from
    learning if crc32 of its doc_id as text leaves 1 modulo 3. Learning uses
    about `most` labelled documents at most, chosen by hash of doc_id, so its
    cost does not grow with the corpus; null labels and ids are not used.
    Only the text decides a score, so repeated rows score alike.

    Returns one row per input row: doc_id, held_out, score (0 to 1, higher:
    label 1 likelier), predicted (1 if score >= 0.5).
    """
    stats = materialize(docs.select(F.col("doc_id").cast("long"), text_statistics(F.col("text")).alias("stats"))
                        .select("doc_id", "stats.*"))
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    known = (labels.select(F.col("doc_id").cast("long"), F.col("quality").cast("double").alias("label"))
             .where("doc_id is not null and label in (0, 1)").where(~held_out))
    share = min(1.0, most / max(1, known.count()))
    examples = materialize(known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(share * (1 << 20)))
                           .join(stats, "doc_id").select("label", *STATS))
    score = rule_score(*fit_rules(examples))
    return (stats.select("doc_id", held_out.alias("held_out"), score.alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))
