"""Tables held by key: merging, replays, restarts, null keys, deletes, and what a batch reads."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidepool.streaming.offsets import is_taken, with_taken
from tidepool.streaming.state import RunningKeyedTotals
from tidepool.sinks.tables import KeyedTable, finished_batches

CHANGES = "k string, at int, name string, gone boolean"


def latest_rows(path, every=3):
    row = F.struct("at", "name", "gone")
    return KeyedTable(path, ["k"], {"at": F.max("at"), "name": F.max_by("name", row), "gone": F.max_by("gone", row)}, every)


def alive(spark, table):
    return sorted(((r.k, r.name) for r in table.rows(spark).where("not gone").collect()), key=str)


def test_rows_are_inserted_replaced_and_deleted(spark, tmp_path):
    table = latest_rows(str(tmp_path / "t"))
    assert table.rows(spark) is None
    steps = [[("a", 1, "one", False), (None, 1, "nobody", False)], [("a", 3, "three", False), ("b", 2, "two", False)], [],
             [("b", 4, None, True)], [("a", 2, "older", False), ("b", 3, "older", False)], [(None, 5, "somebody", False), ("c", 6, "six", False)]]
    expected = [[("a", "one"), (None, "nobody")], [("a", "three"), ("b", "two"), (None, "nobody")], None,
                [("a", "three"), (None, "nobody")], None, [("a", "three"), ("c", "six"), (None, "somebody")]]
    for i, (rows, after) in enumerate(zip(steps, expected)):
        table = latest_rows(str(tmp_path / "t")) if i % 2 else table  # every second batch follows a restart
        for _ in range(2):  # each batch runs twice
            table.write(spark.createDataFrame(rows, CHANGES), i)
        last = after or last
        assert alive(spark, table) == sorted(last, key=str)
    assert table.before(spark, 1).count() == 2 and table.before(spark, 0) is None


def test_old_changes_are_not_read_again(spark, tmp_path):
    table = KeyedTable(str(tmp_path / "t"), ["k"], {"n": F.sum("n")}, every=4)
    for i in range(11):
        table.write(spark.createDataFrame([("a", 1), (f"b{i}", 1)], "k string, n bigint"), i)
        files = {os.path.relpath(f.removeprefix("file://"), tmp_path).split("/")[2] for f in table.rows(spark).inputFiles()}
        assert len(files) <= 4
    assert {r.k: r.n for r in table.rows(spark).collect()} == {"a": 11} | {f"b{i}": 1 for i in range(11)}
    # What snapshots have replaced is gone, but for what the last one was made from.
    assert finished_batches(spark, table.changes_dir) == [4, 5, 6, 7, 8, 9, 10]


def test_a_running_total_reads_what_the_last_batches_left(spark, tmp_path):
    job = RunningKeyedTotals(str(tmp_path / "s"), "k", ["i"], "total", "v", {"first": "name"})
    rows = [(i, "hot" if i % 3 else None, float(i), f"n{i}") for i in range(60)]
    for b in range(12):
        job(spark.createDataFrame(rows[5 * b : 5 * b + 5], "i int, k string, v double, name string"), b)
    sums, firsts = {}, {}
    for r in job.emitted(spark).orderBy("i").collect():
        sums[r.k] = sums.get(r.k, 0) + r.v
        assert (r.total, r.first) == (sums[r.k], firsts.setdefault(r.k, r.name))


@pytest.mark.parametrize("seed", range(5))
def test_taken_offsets_are_few_ranges(seed):
    rng, ranges, seen = np.random.default_rng(seed), np.zeros((0, 2), np.int64), set()
    for _ in range(12):
        offsets = np.unique(rng.integers(0, 80, rng.integers(0, 15)))
        taken = is_taken(offsets, ranges)
        assert taken.tolist() == [int(o) in seen for o in offsets]
        ranges = with_taken(offsets[~taken], ranges)
        seen |= set(offsets.tolist())
        assert {x for a, b in ranges.tolist() for x in range(a, b + 1)} == seen
        assert (ranges[1:, 0] > ranges[:-1, 1] + 1).all()
