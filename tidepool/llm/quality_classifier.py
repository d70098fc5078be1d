"""Quality scores from a sparse rule ensemble over text statistics.

Every path from the root of a small tree is a rule: a conjunction of thresholds. A lasso
logistic regression chooses the rules that matter, a second one, practically without a penalty,
weighs them, and the result is compiled into one column expression.

Trees and lasso see both labels with equal total weight, so that a rare label gets rules of
its own. The final weights come from the rows as they are, so that scores are probabilities.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.llm.quality_rules import Condition, Rule, fits


@dataclass(frozen=True)
class RuleEnsemble:
    """Weighted rules and an intercept, in log odds of label 1."""

    rules: tuple[tuple[Rule, float], ...]
    intercept: float

    def score(self) -> Column:
        """The probability of label 1, from the statistics' columns."""
        odds = sum((F.when(fits(rule), F.lit(weight)).otherwise(0.0) for rule, weight in self.rules), F.lit(self.intercept))
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-odds))


def tree_rules(node, statistics: list[str], path: Rule = ()) -> list[Rule]:
    """The conjunctions on all paths from a tree's root, those that end at inner nodes included."""
    own = [path] if path else []
    if node.subtreeDepth() == 0:
        return own
    split = node.split()
    name, threshold = statistics[split.featureIndex()], split.threshold()
    return (own + tree_rules(node.leftChild(), statistics, (*path, Condition(name, threshold, False)))
            + tree_rules(node.rightChild(), statistics, (*path, Condition(name, threshold, True))))


def _fitted(rows: DataFrame, rules: list[Rule], **settings) -> RuleEnsemble:
    """A logistic regression of ``_label`` on the rules, without those of weight 0."""
    names = [f"_rule_{i}" for i in range(len(rules))]
    told = rows.select("_label", *([settings["weightCol"]] if "weightCol" in settings else []),
                       *(fits(r).cast("double").alias(k) for k, r in zip(names, rules)))
    fitted = LogisticRegression(labelCol="_label", featuresCol="_all", **settings).fit(
        VectorAssembler(inputCols=names, outputCol="_all").transform(told).drop(*names))
    weights = [float(w) for w in fitted.coefficients.toArray()]
    return RuleEnsemble(tuple((r, w) for r, w in zip(rules, weights) if w), float(fitted.intercept))


def learn_rule_ensemble(labelled: DataFrame, statistics: list[str], label: str, trees: int = 10, depth: int = 3,
                        penalty: float = 0.002, seed: int = 7) -> RuleEnsemble:
    """Learn from all rows with a label of 0 or 1. Without both labels the score is one share for all rows."""
    rows = labelled.where(F.col(label).isin(0, 1)).select(
        *(F.col(s).cast("double").alias(s) for s in statistics), F.col(label).cast("double").alias("_label")).persist()
    try:
        n, good = rows.agg(F.count("*"), F.coalesce(F.sum("_label"), F.lit(0.0))).first()
        if good in (0, n):
            return RuleEnsemble((), 0.0 if not n else 10.0 if good else -10.0)
        # Trees place their thresholds by a sample of the rows, in which a rare label would be missing: repeat its rows.
        copies = {0.0: max(1, good // (n - good)), 1.0: max(1, (n - good) // good)}
        total = {0.0: n - good, 1.0: good}

        def by_label(value) -> Column:
            return F.when(F.col("_label") == 1, F.lit(value(1.0))).otherwise(F.lit(value(0.0)))

        even = rows.withColumn("_weight", by_label(lambda k: n / (2 * total[k] * copies[k]))).withColumn(
            "_copy", F.explode(F.sequence(F.lit(1), by_label(lambda k: int(copies[k])))))
        forest = RandomForestClassifier(labelCol="_label", featuresCol="_all", weightCol="_weight", numTrees=trees, maxDepth=depth,
                                        seed=seed).fit(VectorAssembler(inputCols=statistics, outputCol="_all").transform(even))
        rules = list(dict.fromkeys(r for t in forest.trees for r in tree_rules(t._call_java("rootNode"), statistics)))
        weighted = rows.withColumn("_weight", by_label(lambda k: n / (2 * total[k])))
        chosen = _fitted(weighted, rules, elasticNetParam=1.0, regParam=penalty, standardization=False, weightCol="_weight", maxIter=50)
        if not chosen.rules:
            return RuleEnsemble((), math.log(good / (n - good)))
        # As little as a hundredth of a row: it only keeps the weights finite where the rules separate the labels.
        return _fitted(rows, [r for r, _ in chosen.rules], regParam=0.01 / n, maxIter=100)
    finally:
        rows.unpersist()
