"""Jobs without an exact SQL statement: estimates, formats, placement and laws."""

import json
import math

from pyspark.sql import functions as F

from helpers import duckdb_over
from tidepool.plans import changes, orders, sales, traffic, views


def test_hash_values_read_back_to_totals(spark, sf001):
    totals = {r.domain: r.traffic for r in traffic.domain_totals(traffic.traffic(spark, sf001)).collect()}
    fields = traffic.traffic_totals_hash(spark, sf001).collect()
    assert {r.hash for r in fields} == {"access"}
    assert {r.field: float(r.value) for r in fields} == totals
    for r in fields:
        magnitude = abs(float(r.value))
        assert ("E" in r.value) == (not (1e-3 <= magnitude < 1e7) and magnitude != 0.0)


def test_routing_places_rows_in_their_partition(spark, sf001):
    routed = traffic.traffic_partition_routing(spark, sf001)
    assert routed.rdd.getNumPartitions() == 3
    wrong = routed.where(F.col("partition") != F.spark_partition_id()).count()
    assert wrong == 0


def test_change_log_images_parse_to_the_envelope(spark, sf001):
    log = {r.msg_offset: r for r in changes.cdc_change_log(spark, sf001).collect()}
    raw = duckdb_over(sf001).execute(
        "SELECT DISTINCT msg_offset, topic, value FROM change_msgs WHERE value IS NOT NULL").fetchall()
    names = {"r": "READ", "c": "CREATE", "u": "UPDATE", "d": "DELETE"}
    assert len(log) == len(raw)
    for offset, topic, value in raw:
        env = json.loads(value)
        row = log[offset]
        assert (row.db, row.table) == tuple(topic.split(".")[1:3])
        assert json.loads(row.before) == (env.get("before") or {})
        assert json.loads(row.after) == (env.get("after") or {})
        assert row.op == names[env["op"]]


def test_published_orders_parse_to_wide_rows(spark, sf001):
    wide = {r.order_id: r for r in orders.order_wide_upsert(spark, sf001).collect()}
    records = orders.order_json_publish(spark, sf001).collect()
    assert len(records) == len(wide)
    for rec in records:
        assert rec.topic == "order_wide"
        body = json.loads(rec.value)
        assert set(body) == {"uid", "order_id", "add_time", "name", "goods_id", "price", "num"}
        row = wide[body["order_id"]]
        assert body["add_time"] == row.add_time.strftime("%Y-%m-%d %H:%M:%S")
        assert (body["name"], body["price"], body["num"]) == (row.name, row.price, row.num)


def test_every_kept_sale_is_on_time_or_late(spark, sf001):
    on_time = sales.sale_window_sums_on_time(spark, sf001).agg(F.sum("sales")).first()[0]
    late = sales.sale_late_rows(spark, sf001).count()
    kept = sales.sales(spark, sf001).where("item IS NOT NULL AND price IS NOT NULL AND biz_time IS NOT NULL").count()
    assert on_time + late == kept


def test_orders_without_details_are_the_unmatched_join_rows(spark, sf001):
    unmatched = {r.order_offset for r in orders.order_detail_interval_join(spark, sf001)
                 .where("detail_offset IS NULL").collect()}
    assert {r.order_offset for r in orders.orders_without_details(spark, sf001).collect()} == unmatched


def test_watermark_never_decreases(spark, sf001):
    marks = [r.watermark for r in views.view_watermark_trace(spark, sf001).orderBy("seq").collect()]
    seen = [m for m in marks if m is not None]
    assert seen == sorted(seen)
