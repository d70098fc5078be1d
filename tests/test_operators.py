"""Golden cases for windows, lateness, count windows, patterns, joins, leader and CDC."""

import datetime
import json

from pyspark.sql import functions as F

from tidepool.operators.aggregates import count_window_pairs, truncating_div
from tidepool.operators.cdc import changes_of, current_state, normalize
from tidepool.operators.windows import late_flag, sliding, tumbling, with_watermark
from tidepool.plans.logins import consecutive_failures, on_time_logins
from tidepool.plans.orders import join_orders_details, wide_orders
from tidepool.plans.views import running_leader

T0 = datetime.datetime(2024, 3, 1)


def test_late_rows_are_those_whose_window_closed(spark):
    # Arrival order is the list order: (event ms, value); 5 s windows, 2 s delay.
    rows = [(1000, 1), (8000, 10), (2000, 100), (3000, 1000), (5500, 10000)]
    df = spark.createDataFrame([(i, t, v) for i, (t, v) in enumerate(rows)], "seq bigint, ts bigint, v bigint")
    tagged = tumbling(with_watermark(df, "ts", ["seq"], 2000), "ts", 5000).withColumn("late", late_flag())
    sums = {r.window_start_ms: r.s for r in tagged.where(~F.col("late")).groupBy("window_start_ms")
            .agg(F.sum("v").alias("s")).collect()}
    late = sorted(r.ts for r in tagged.where("late").collect())
    assert sums == {0: 1, 5000: 10010}
    assert late == [2000, 3000]


def test_window_edges(spark):
    df = spark.createDataFrame([(4999,), (5000,), (7000,)], "ts bigint")
    starts = {r.ts: r.window_start_ms for r in tumbling(df, "ts", 5000).collect()}
    assert starts == {4999: 0, 5000: 5000, 7000: 5000}
    slid = sorted((r.ts, r.window_start_ms) for r in sliding(df.where("ts = 7000"), "ts", 10000, 5000).collect())
    assert slid == [(7000, 0), (7000, 5000)]


def test_count_window_pairs_integer_and_double_means(spark):
    rows = [(1, 2), (1, 3), (2, 4), (2, 4), (3, 2), (4, 1), (3, 2), (4, 1), (5, -2), (5, -3), (5, 9)]
    df = spark.createDataFrame([(str(k), v, i) for i, (k, v) in enumerate(rows)], "item string, price int, seq bigint")
    pairs = count_window_pairs(df, "item", ["seq"], "price", 2, num_buckets=3)
    out = pairs.select("item", "group_no", (F.col("group_sum") / 2.0).alias("avg"),
                       truncating_div(F.col("group_sum"), 2).alias("iavg"))
    got = sorted((r.item, r.group_no, r.avg, r.iavg) for r in out.collect())
    assert got == [("1", 1, 2.5, 2), ("2", 1, 4.0, 4), ("3", 1, 2.0, 2), ("4", 1, 1.0, 1), ("5", 1, -2.5, -2)]


def _logins(spark, rows):
    lines = [f"{i},1.1.1.1,{s},{t}" for i, s, t in rows]
    return spark.createDataFrame(list(enumerate(lines)), "line_no bigint, line string")


def test_consecutive_failures_cases(spark):
    base = 1641957800
    sample = [("001", "success", base + 49), ("001", "failure", base + 49), ("002", "failure", base + 50),
              ("002", "failure", base + 51), ("002", "failure", base + 60), ("002", "success", base + 87),
              ("003", "success", base + 44), ("003", "success", base + 52)]
    got = [(r.id, r.first_date - base, r.second_date - base)
           for r in consecutive_failures(on_time_logins(_logins(spark, sample))).collect()]
    assert got == [("002", 50, 51)]
    broken = [("a", "failure", 100), ("a", "success", 101), ("a", "failure", 102)]
    assert consecutive_failures(on_time_logins(_logins(spark, broken))).count() == 0
    three = [("b", "failure", 100), ("b", "failure", 101), ("b", "failure", 102)]
    assert consecutive_failures(on_time_logins(_logins(spark, three))).count() == 2
    apart = [("c", "failure", 100), ("c", "failure", 103)]
    assert consecutive_failures(on_time_logins(_logins(spark, apart))).count() == 0


def test_logins_behind_the_watermark_are_dropped(spark):
    rows = [("d", "failure", 100), ("d", "failure", 101), ("e", "failure", 120), ("d", "failure", 102)]
    kept = sorted(r.date for r in on_time_logins(_logins(spark, rows)).collect())
    assert kept == [100, 101, 120]


def test_running_leader_ties_go_to_latest(spark):
    df = spark.createDataFrame([(1, "1"), (2, "2"), (3, "2"), (4, "1"), (5, None)], "seq bigint, url string")
    got = [(r.seq, r.leader_url, r.leader_views) for r in running_leader(df, num_buckets=2).orderBy("seq").collect()]
    assert got == [(1, "1", 1), (2, "2", 1), (3, "2", 2), (4, "1", 2)]


def test_interval_join_bounds_are_inclusive(spark):
    orders = spark.createDataFrame([(1, "u", "o1", T0), (2, "u", "o2", T0)],
                                   "order_offset bigint, uid string, order_id string, order_ts timestamp")
    lines = spark.createDataFrame(
        [(10, T0 + datetime.timedelta(seconds=600), "o1", "g", "n", 2.0, 3),
         (11, T0 + datetime.timedelta(seconds=601), "o2", "g", "n", 2.0, 3)],
        "detail_offset bigint, detail_ts timestamp, order_id string, goods_id string, name string, price double, num int")
    pairs = {r.order_offset: r.detail_offset for r in join_orders_details(orders, lines).collect()}
    assert pairs == {1: 10, 2: None}
    wide = {r.order_id: r.num for r in wide_orders(join_orders_details(orders, lines)).collect()}
    assert wide == {"o1": 3, "o2": None}


def _change(offset, op, before, after, pos, table="goods"):
    value = None if op is None else json.dumps({
        "before": before, "after": after, "op": op, "ts_ms": 1,
        "source": {"db": "shopdb", "table": table, "file": "mysql-bin.000001", "pos": pos, "row": 0}})
    key = json.dumps({"goods_id": (after or before or {}).get("goods_id", "g9")})
    return (offset, f"binlog_src.shopdb.{table}", key, value)


def test_cdc_normalise_and_apply(spark):
    g1 = {"goods_id": "g1", "name": "a", "price": 1, "stock": 2, "descr": None}
    g1b = dict(g1, price=5)
    g2 = {"goods_id": "g2", "name": "b", "price": 3, "stock": 4, "descr": "x"}
    rows = [_change(0, "r", None, g1, 10), _change(1, "r", None, g2, 20), _change(2, "u", g1, g1b, 30),
            _change(3, "d", g2, None, 40), _change(4, None, None, None, 0), _change(2, "u", g1, g1b, 30)]
    df = spark.createDataFrame(rows, "msg_offset bigint, topic string, msg_key string, value string")
    log = {r.msg_offset: r for r in normalize(df).collect()}
    assert sorted(log) == [0, 1, 2, 3]
    assert log[3].op == "DELETE" and log[3].after == "{}" and json.loads(log[3].before) == g2
    assert log[0].op == "READ" and log[0].before == "{}" and json.loads(log[0].after) == g1
    columns = {"goods_id": "string", "name": "string", "price": "int", "stock": "int", "descr": "string"}
    state = [tuple(r) for r in current_state(changes_of(df, "goods", "goods_id", "string"), "goods_id", columns).collect()]
    assert state == [("g1", "a", 5, 2, None)]
