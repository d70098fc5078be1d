"""Stretches of a text that repeat themselves: the same few words three times or more in a row.

A text's suffixes are sorted, and neighbours are united in the order of the words they have in
common, most first. Each class keeps its positions in order. When a union makes two positions
neighbours whose distance is at most half of what they have in common, that distance is a
period, and the stretch ends where they stop agreeing. No position lies between them that
agrees as far, so it is the smallest period, and each run is found at its first word only.
"""

from __future__ import annotations

import sys
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.llm.words import WordHashes, run_hashes
from tidepool.session import ship_with_tasks

ship_with_tasks(sys.modules[__name__])

RUNS = "array<struct<start: long, length: long, period: long>>"


def suffix_order(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions by the order of the suffixes that start there, and how much each shares with the next one.

    Ranks of windows of 1, 2, 4, ... words are made from those of half the size, until all differ.
    """
    n, size, ranks = len(codes), 1, []
    rank = np.unique(codes, return_inverse=True)[1] + 1
    while True:
        ranks.append(np.append(rank, 0).astype(np.int32))
        if rank.max() == n:
            break
        after = np.zeros(n, np.int64)
        after[: max(n - size, 0)] = rank[size:]
        rank = np.unique(rank * np.int64(n + 1) + after, return_inverse=True)[1] + 1
        size *= 2
    order = np.empty(n, np.int64)
    order[rank - 1] = np.arange(n)
    left, right, common = order[:-1], order[1:], np.zeros(n - 1, np.int64)
    for level in reversed(range(len(ranks))):
        common += (ranks[level][left + common] == ranks[level][right + common]).astype(np.int64) << level
    return order, common


def newly_adjacent(large: list[int], small: list[int]) -> Iterator[tuple[int, int]]:
    """Neighbours in the union of two ordered lists that come from different lists."""
    for i, here in enumerate(small):
        at = bisect_left(large, here)
        if at and (i == 0 or small[i - 1] < large[at - 1]):
            yield large[at - 1], here
        if at < len(large) and (i + 1 == len(small) or small[i + 1] > large[at]):
            yield here, large[at]


def runs_of(codes: np.ndarray, least_length: int, least_times: int) -> list[tuple[int, int, int]]:
    """(start, length, period) of all runs, in order. ``codes`` has a number for each word."""
    if len(codes) < max(2, least_length):
        return []
    order, common = suffix_order(codes)
    parent, classes, found = list(range(len(order))), {}, []

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = i = parent[parent[i]]
        return i

    # A run of this length has at least this much in common with itself one period later.
    edges = np.flatnonzero(common >= shared_words(least_length, least_times))
    edges = edges[np.argsort(-common[edges], kind="stable")]
    for edge, agree in zip(edges.tolist(), common[edges].tolist()):
        a, b = root(edge), root(edge + 1)
        large, small = (classes.pop(x, None) or [int(order[x])] for x in (a, b))
        if len(large) < len(small):
            large, small = small, large
        for p, q in newly_adjacent(large, small):
            period = q - p
            if (least_times - 1) * period <= agree and agree + period >= least_length and (p == 0 or codes[p - 1] != codes[q - 1]):
                found.append((p, agree + period, period))
        if 64 * len(small) < len(large) or len(small) == 1:
            for p in small:
                insort(large, p)
        else:
            large += small
            large.sort()
        parent[b] = a
        classes[a] = large
    return sorted(found, key=lambda run: (run[0], run[2]))


def shared_words(least_length: int, least_times: int) -> int:
    """The least that a run's text has in common with itself one period later."""
    return max(1, -(-least_length * (least_times - 1) // least_times))


def collapsed(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words joined by a space, without those that a run repeats."""
    if runs:
        keep = np.ones(len(words), bool)
        for start, length, period in runs:
            keep[start + period : start + length] = False
        words = [words[i] for i in np.flatnonzero(keep)]
    return b" ".join(words)


def with_runs(docs: DataFrame, text: str = "text", least_length: int = 24, least_times: int = 3) -> DataFrame:
    """Add the ``runs`` of each whole text and the text ``collapsed`` to one period of each.

    Words are what spaces, tabs and line breaks part. A run is a stretch of at least
    ``least_length`` words that repeats its first ``period`` words at least ``least_times`` times
    (the last one may be cut off) and can't be extended. ``start`` counts words from 0; runs are in order of start
    and period, and may overlap. A null text has no runs and an empty collapsed text. Columns of
    these two names are replaced.

    A text is worked on in one task. Only texts in which some stretch of words occurs twice,
    as it must within a run, are sorted.
    """
    window = shared_words(least_length, least_times)

    @F.arrow_udf(f"runs {RUNS}, collapsed string")
    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        hashes = WordHashes()
        for texts in batches:
            ends, found, left = [0], [], []
            for value in texts:
                words, runs = (value.as_py() or b"").split(), []
                if len(words) >= least_length:
                    windows = np.sort(run_hashes(hashes.of(words), window))
                    if (windows[1:] == windows[:-1]).any():
                        numbers: dict[bytes, int] = {}
                        runs = runs_of(np.array([numbers.setdefault(w, len(numbers)) for w in words]), least_length, least_times)
                found += runs
                ends.append(len(found))
                left.append(collapsed(words, runs))
            columns = np.array(found, np.int64).reshape(-1, 3)
            run = pa.StructArray.from_arrays([pa.array(columns[:, i]) for i in range(3)], ["start", "length", "period"])
            yield pa.StructArray.from_arrays(
                [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), run), pa.array(left, pa.binary()).cast(pa.string())], ["runs", "collapsed"])

    kept = [c for c in docs.columns if c.lower() not in ("runs", "collapsed")]
    return docs.withColumn("_found", find(F.col(text).cast("binary"))).select(*(F.col(f"`{c}`") for c in kept), "_found.runs", "_found.collapsed")


def strongest_run(runs: Column) -> Column:
    """The run of greatest length by period, compared exactly; the first in order among equals, null without runs."""
    better = lambda run, best: run["length"] * best["period"] > best["length"] * run["period"]
    return F.aggregate(runs, F.get(runs, F.lit(0)), lambda best, run: F.when(better(run, best), run).otherwise(best))
