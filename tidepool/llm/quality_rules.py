"""Learned decision lists: ordered threshold rules that mark documents to drop.

Sequential covering: a rule is grown condition by condition on one part of the labelled
rows, pruned on the other part, and what it covers is set aside before the next rule.
Each step reads the rows as one small table of counts by statistic and bin, so learning
uses all labelled rows and the driver sees only those counts.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Condition:
    """``statistic`` <= ``threshold``, or > if ``above``."""

    statistic: str
    threshold: float
    above: bool

    def column(self) -> Column:
        value = F.col(self.statistic)
        return value > self.threshold if self.above else value <= self.threshold


Rule = tuple[Condition, ...]


def fits(rule: Rule) -> Column:
    return reduce(lambda a, b: a & b, (c.column() for c in rule), F.lit(True))


def _gain(bad: float, good: float, all_bad: float, all_good: float) -> float:
    """How much purer the covered rows are than before, times the bad rows covered."""
    if not bad:
        return 0.0
    return bad * (math.log2(bad / (bad + good)) - math.log2(all_bad / (all_bad + all_good)))


def _bin(statistic: str, cuts: list[float]) -> Column:
    """How many of the cuts lie below the value."""
    return F.size(F.filter(F.array(*map(F.lit, cuts)), lambda cut: cut < F.col(statistic)))


def _cuts(rows: DataFrame, statistics: list[str], bins: int) -> dict[str, list[float]]:
    """Thresholds to try: the quantiles, least and greatest values of the bad rows, and those of the others.

    So a kind of junk is told apart however rare it is among all rows.
    """
    shares = [i / bins for i in range(bins + 1)]
    asked = [F.percentile_approx(F.when(F.col("bad") == bad, F.col(s)), shares, 10_000) for s in statistics for bad in (0, 1)]
    at = rows.agg(*asked).first()
    return {s: sorted({*(at[2 * i] or []), *(at[2 * i + 1] or [])}) for i, s in enumerate(statistics)}


def _grow(rows: DataFrame, statistics: list[str], bins: int, longest: int) -> Rule:
    """Add the best condition among the rows covered so far, with thresholds placed anew among them each time."""
    rule: Rule = ()
    while len(rule) < longest:
        covered = rows.where(fits(rule))
        cuts = _cuts(covered, statistics, bins)
        pairs = F.explode(F.array(*(F.struct(F.lit(s).alias("statistic"), _bin(s, cuts[s]).alias("bin")) for s in statistics)))
        table = covered.select(pairs.alias("p"), "bad").groupBy("p.statistic", "p.bin").agg(
            F.count("*").alias("n"), F.sum("bad").alias("bad")).collect()
        own = [r for r in table if r["statistic"] == statistics[0]]
        n, bad = sum(r["n"] for r in own), sum(r["bad"] for r in own)
        if not bad or bad == n:
            break
        best, choice = 0.0, None
        for s in statistics:
            for i, cut in enumerate(cuts[s]):  # bin i holds the values over i cuts: up to and with cut i
                low_n = sum(r["n"] for r in table if r["statistic"] == s and r["bin"] <= i)
                low_bad = sum(r["bad"] for r in table if r["statistic"] == s and r["bin"] <= i)
                for above, b, k in ((False, low_bad, low_n), (True, bad - low_bad, n - low_n)):
                    if (gain := _gain(b, k - b, bad, n - bad)) > best + 1e-9:
                        best, choice = gain, Condition(s, cut, above)
        if choice is None:
            break
        rule = (*rule, choice)
    return rule


def _prune(rows: DataFrame, rule: Rule) -> tuple[Rule, int, int]:
    """The beginning of the rule that does best on ``rows``, and the bad and good rows it covers."""
    heads = [rule[: k + 1] for k in range(len(rule))]
    sums = rows.agg(*(F.coalesce(F.sum(F.when(fits(h), F.col("bad") if bad else 1 - F.col("bad"))), F.lit(0))
                      for h in heads for bad in (True, False))).first()
    counts = [(h, sums[2 * i], sums[2 * i + 1]) for i, h in enumerate(heads)]
    return max(counts, key=lambda x: ((x[1] - x[2]) / max(x[1] + x[2], 1), x[1]))


def learn_decision_list(labelled: DataFrame, statistics: list[str], label: str, key: str, max_rules: int = 8,
                        max_conditions: int = 3, bins: int = 32, least_precision: float = 0.8) -> list[Rule]:
    """Ordered rules for rows whose ``label`` is 0.

    A third of the rows (by a hash of ``key``) prunes and judges; a rule that is right on less
    than ``least_precision`` of the rows it covers there ends the list. Rows without a label are
    left out; no rows, or one label only, give an empty list.
    """
    rows = labelled.where(F.col(label).isNotNull()).select(
        *(F.col(s).cast("double").alias(s) for s in statistics), (F.col(label) == 0).cast("long").alias("bad"),
        (F.pmod(F.xxhash64(F.col(key)), F.lit(3)) == 0).alias("judge")).persist()
    try:
        rules: list[Rule] = []
        left = rows
        while len(rules) < max_rules:
            rule = _grow(left.where(~F.col("judge")), statistics, bins, max_conditions)
            if not rule:
                break
            rule, bad, good = _prune(left.where("judge"), rule)
            if not bad or bad < least_precision * (bad + good):
                break
            rules.append(rule)
            left = left.where(~fits(rule))
        return rules
    finally:
        rows.unpersist()


def first_rule(rules: list[Rule]) -> Column:
    """The number of the first rule that a row fits, from 1; null if it fits none."""
    return F.coalesce(F.lit(None).cast("int"), *(F.when(fits(r), F.lit(i)) for i, r in enumerate(rules, 1)))
