"""Ordered scans against brute-force folds over small made-up rows."""

import random

import pytest
from pyspark.sql import functions as F

from tidepool.operators.ordering import keyed_previous, keyed_running_sum, prefix_max, range_bucketed


def _rows(n, seed, hot_share=0.4):
    rnd = random.Random(seed)
    out = []
    for i in range(n):
        key = "hot" if rnd.random() < hot_share else rnd.choice(["a", "b", "c", None])
        value = None if rnd.random() < 0.1 else rnd.randint(-50, 100)
        out.append((i * 3 + rnd.randint(0, 2), key, value))
    rnd.shuffle(out)
    return out


@pytest.mark.parametrize("buckets", [1, 3, 7])
@pytest.mark.parametrize("inclusive", [False, True])
def test_prefix_max_matches_fold(spark, buckets, inclusive):
    data = _rows(300, buckets)
    df = spark.createDataFrame(data, "pos bigint, key string, value int")
    got = {r.pos: r.m for r in prefix_max(df, "value", ["pos"], "m", inclusive, buckets).collect()}
    best = None
    for pos, _, value in sorted(data):
        if inclusive and value is not None:
            best = value if best is None else max(best, value)
        assert got[pos] == best
        if not inclusive and value is not None:
            best = value if best is None else max(best, value)


def test_prefix_max_of_struct_gives_latest_tie(spark):
    df = spark.createDataFrame([(1, 1, "x"), (2, 1, "y"), (3, 2, "y"), (4, 2, "x")], "seq bigint, n bigint, url string")
    out = prefix_max(df, F.struct("n", "seq", "url"), ["seq"], "best", inclusive=True, num_buckets=2)
    got = [(r.seq, r.best.url, r.best.n) for r in out.orderBy("seq").collect()]
    assert got == [(1, "x", 1), (2, "y", 1), (3, "y", 2), (4, "x", 2)]


@pytest.mark.parametrize("buckets", [1, 4])
def test_keyed_running_sum_matches_fold(spark, buckets):
    data = _rows(400, 10 + buckets)
    df = spark.createDataFrame(data, "pos bigint, key string, value int")
    ranged = range_bucketed(df, ["pos"], buckets, bucket_col="b")
    out = keyed_running_sum(ranged, ["key"], ["pos"], "value", "total", F.col("b"), first_of={"first_pos": "pos"})
    got = {r.pos: (r.total, r.first_pos) for r in out.collect()}
    assert len(got) == len(data)
    totals, firsts = {}, {}
    for pos, key, value in sorted(data):
        firsts.setdefault(key, pos)
        if value is not None:
            totals[key] = totals.get(key, 0) + value
        assert got[pos] == (totals.get(key, 0), firsts[key])


def test_range_buckets_follow_the_order(spark):
    df = spark.range(0, 1000).withColumnRenamed("id", "pos")
    tagged = range_bucketed(df, ["pos"], 5, bucket_col="b")
    spans = tagged.groupBy("b").agg(F.min("pos").alias("lo"), F.max("pos").alias("hi"), F.count("*").alias("n"))
    ordered = sorted((r.b, r.lo, r.hi, r.n) for r in spans.collect())
    assert len(ordered) == 5
    for (_, _, hi, _), (_, lo, _, _) in zip(ordered, ordered[1:]):
        assert hi < lo
    assert max(r[3] for r in ordered) < 400


def test_keyed_previous_matches_lag(spark):
    rnd = random.Random(3)
    data = [(i, rnd.choice(["u", "v", "hot", "hot"]), rnd.randint(0, 200)) for i in range(300)]
    df = spark.createDataFrame(data, "line_no bigint, id string, t bigint")
    out = keyed_previous(df, ["id"], ["t", "line_no"], ["line_no", "t"], "t", lookback=2, bucket_size=7)
    got = {r.line_no: (r.prev_line_no, r.prev_t) for r in out.collect()}
    assert len(got) == len(data)
    by_key = {}
    for line_no, key, t in data:
        by_key.setdefault(key, []).append((t, line_no))
    for events in by_key.values():
        events.sort()
        for i, (t, line_no) in enumerate(events):
            expected = (None, None)
            if i and t - events[i - 1][0] <= 2:
                expected = (events[i - 1][1], events[i - 1][0])
            assert got[line_no] == expected


def test_prefix_max_reuses_given_buckets(spark):
    data = _rows(200, 99)
    df = spark.createDataFrame(data, "pos bigint, key string, value int")
    ranged = range_bucketed(df, ["pos"], 5, bucket_col="b")
    reused = {r.pos: r.m for r in prefix_max(ranged, "value", ["pos"], "m", bucket_col="b").collect()}
    fresh = {r.pos: r.m for r in prefix_max(df, "value", ["pos"], "m", num_buckets=3).collect()}
    assert reused == fresh
