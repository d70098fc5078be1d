"""Hand-computed cases of the usage, session, search, history and accumulator jobs, on made-up rows."""

import datetime
import json

from tidepool.functions.urls import decoded_value, register_url_parameters
from tidepool.operators.accumulators import TopTwo, accumulate
from tidepool.plans import changes, views


def stored(rows, schema, spark, folder, name):
    spark.createDataFrame(rows, schema).write.parquet(str(folder / f"{name}.parquet"))


def test_visits_end_after_more_than_the_gap(spark, tmp_path):
    gap = 1_800_000
    rows = [(1, "a", "/in", 0), (2, "a", None, gap), (3, "a", "/new", 2 * gap + 1), (4, "a", "/x", None), (5, "b", "/b", 5),
            (6, "a", "/tie", 2 * gap + 1)]
    stored(rows, "seq long, user_name string, url string, ts long", spark, tmp_path, "page_views")
    assert sorted(tuple(r) for r in views.view_sessions(spark, str(tmp_path)).collect()) == [
        ("a", 0, gap, 2, "/in", None), ("a", 2 * gap + 1, 2 * gap + 1, 2, "/new", "/tie"), ("b", 5, 5, 1, "/b", "/b")]


def test_search_terms_decode_strictly_and_count_a_search_once(spark, tmp_path):
    urls = ["/search?q=Red+shoe&q=red", "/search?p=1&q=red%20hat", "/search?q=100%+red%20x", "/search?q=%FF+red", "/search", "/find?q=red", None,
            "/search?q=%C3%89t%C3%A9"]
    stored([(i, "u", u, 0) for i, u in enumerate(urls)], "seq long, user_name string, url string, ts long", spark, tmp_path, "page_views")
    got = {r.term: (r.searches, r.users) for r in views.search_term_counts(spark, str(tmp_path)).collect()}
    assert got == {"red": (3, 1), "shoe": (1, 1), "hat": (1, 1), "100%": (1, 1), "red%20x": (1, 1), "%ff": (1, 1), "été": (1, 1)}


def test_url_parameters_in_sql(spark):
    name = register_url_parameters(spark)
    spark.createDataFrame([("/a?x=1&y=2=3&z",), ("/b",), (None,), ("/c?",)], "url string").createOrReplaceTempView("some_urls")
    rows = spark.sql(f"SELECT url, p.name, p.value FROM some_urls, LATERAL {name}(url) p").collect()
    assert [(r.name, r.value) for r in rows] == [("x", "1"), ("y", "2=3"), ("z", None)]


def test_null_value_decodes_to_null(spark):
    df = spark.createDataFrame([(None,), ("a%2Bb+c",)], "v string")
    assert [r[0] for r in df.select(decoded_value(df.v)).collect()] == [None, "a+b c"]


def test_versions_count_on_across_deletions_and_log_slots(spark, tmp_path):
    def change(offset, op, pos, price):
        image = None if op == "d" else {"goods_id": "g", "name": "n", "price": price, "stock": None, "descr": None}
        value = {"before": {"goods_id": "g"} if op == "d" else None, "after": image, "op": op,
                 "source": {"table": "goods", "db": "shopdb", "file": "f1", "pos": pos, "row": 0, "ts_ms": pos}}
        return offset, "binlog_src.shopdb.goods", '{"goods_id":"g"}', json.dumps(value)

    far = 1 << 25
    rows = [change(1, "c", 10, 5), change(2, "u", 20, 6), change(3, "d", far, None), change(4, "c", 2 * far, 7), change(4, "c", 2 * far, 7),
            change(5, "c", 2 * far, 7), (6, "binlog_src.shopdb.goods", '{"goods_id":"g"}', None)]
    stored(rows, "msg_offset long, topic string, msg_key string, value string", spark, tmp_path, "change_msgs")
    got = changes.goods_history(spark, str(tmp_path)).orderBy("version").collect()
    at = [r.valid_to and (r.valid_to - got[0].valid_from) / datetime.timedelta(milliseconds=1) for r in got]
    assert [(r.version, r.price) for r in got] == [(1, 5), (2, 6), (3, 7)]
    assert at == [10, far - 10, None]


def test_accumulator_merges_states_of_many_tasks(spark):
    rows = [("a", 3), ("a", 9), ("a", 9), ("b", 1), (None, 4), (None, None), ("c", None)] + [("a", i % 7) for i in range(50)]
    df = spark.createDataFrame(rows, "k string, v int").repartition(5)
    got = accumulate(df, ["k"], ["v"], TopTwo("int"), "best", most_held=2).collect()
    assert {r.k: tuple(r.best) for r in got} == {"a": (9, 9), "b": (1, None), None: (4, None), "c": (None, None)}
