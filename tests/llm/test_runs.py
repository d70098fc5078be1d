"""Repeated stretches against a search of every period at every place."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from tidepool.llm.runs import runs_of, strongest_run, with_runs


def every_run(words: list, least_length: int, least_times: int) -> list[tuple[int, int, int]]:
    found = []
    for period in range(1, len(words) // least_times + 1):
        at = 0
        while at + period < len(words):
            end = at
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - at + period
            if end > at and length >= max(least_length, least_times * period) and not any(
                    words[at : at + length - p] == words[at + p : at + length] for p in range(1, period)):
                found.append((at, length, period))
            at = end + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def repetitive(rng: random.Random, size: int, kinds: int) -> list[int]:
    words: list[int] = []
    while len(words) < size:
        words += [rng.randrange(kinds) for _ in range(rng.randint(1, 7))] * rng.choice([1, 1, 2, 4, 6])
    return words


def test_runs_equal_those_of_a_full_search():
    rng = random.Random(8)
    for _ in range(600):
        words = repetitive(rng, rng.randint(1, 70), rng.choice([1, 2, 3, 9]))
        for least_length, least_times in ((1, 2), (6, 3), (24, 3), (10, 4)):
            assert runs_of(np.array(words), least_length, least_times) == every_run(words, least_length, least_times), words


def test_texts_keep_one_period_of_each_run(spark):
    rng = random.Random(9)
    texts = [None, "", " \n", "a", "a " * 23, "a " * 24, "x y\tz\n" * 8 + "x end", "é中 " * 30, "so " * 40_000]
    texts += [" ".join(map(str, repetitive(rng, 120, 4))) for _ in range(60)]
    docs = spark.createDataFrame([(i, t, "mine", "gone") for i, t in enumerate(texts)], "id long, text string, period string, Runs string")
    got = with_runs(docs.repartition(3))
    assert got.columns == ["id", "text", "period", "runs", "collapsed"]
    for row in got.withColumn("best", strongest_run(F.col("runs"))).collect():
        words = (texts[row.id] or "").split()
        if len(words) > 1000:
            assert [tuple(r) for r in row.runs] == [(0, len(words), 1)] and row.collapsed == words[0]
            continue
        runs = every_run(words, 24, 3)
        repeated = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert [tuple(r) for r in row.runs] == runs
        assert row.collapsed == " ".join(w for i, w in enumerate(words) if i not in repeated)
        assert (row.best and tuple(row.best)) == max(runs, key=lambda r: r[1] / r[2], default=None)
    assert with_runs(docs.limit(0)).collect() == []
