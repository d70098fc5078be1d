"""Jobs joining the orders topic with the order-lines topic."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions.time import cut_to_seconds, window_start_ms
from tidepool.operators.joins import interval_join
from tidepool.operators.parsing import parse_order_details, parse_orders
from tidepool.sinks.topics import as_topic_records
from tidepool.tables import load

JOIN_RANGE = timedelta(minutes=10)
DETAIL_COLUMNS = ("detail_offset", "name", "goods_id", "price", "num")


def placed_orders(msgs: DataFrame, once: bool = True) -> DataFrame:
    """Parsed orders with ``order_ts``: ``add_time`` cut to whole seconds."""
    return parse_orders(msgs, once).withColumn("order_ts", F.timestamp_millis(cut_to_seconds(F.col("add_time_ms"))))


def order_lines(msgs: DataFrame, *columns: str, once: bool = True) -> DataFrame:
    """Parsed order lines that name an order; others can't match any."""
    return parse_order_details(msgs, columns, F.col("order_id").isNotNull(), once)


def orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return placed_orders(load(spark, data_dir, "order_msgs"))


def details(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return order_lines(load(spark, data_dir, "order_detail_msgs"), *columns)


def join_orders_details(placed: DataFrame, lines: DataFrame, how: str = "left") -> DataFrame:
    """Every (order, line) pair within ten minutes either side, and with ``left`` the unmatched orders.

    Columns: ``order_offset, detail_offset, uid, order_id, order_ts,
    detail_ts, name, goods_id, price, num``.
    """
    joined = interval_join(placed, lines, "order_id", "order_ts", "detail_ts", JOIN_RANGE, JOIN_RANGE, how)
    return joined.select(
        "l.order_offset", "r.detail_offset", "l.uid", "l.order_id", "l.order_ts", "r.detail_ts",
        "r.name", "r.goods_id", "r.price", "r.num")


def order_detail_interval_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left interval join of orders to their lines (±10 minutes, bounds inclusive)."""
    return joined_rows(join_orders_details(orders(spark, data_dir), details(spark, data_dir)))


def joined_rows(pairs: DataFrame) -> DataFrame:
    """The published columns of :func:`join_orders_details`."""
    return pairs.select("order_offset", "detail_offset", "uid", "order_id",
                        F.col("order_ts").alias("add_time"), "name", "goods_id", "price", "num")


def wide_orders(pairs: DataFrame) -> DataFrame:
    """One row per ``order_id``: the candidate with the latest matching line.

    Unmatched candidates rank lowest; ties go to the later line offset, then
    the later order offset.  The choice is a ``max_by`` aggregate, combined
    map-side, so an order id with many candidates stays cheap.
    """
    rank = F.struct(F.col("detail_offset").isNotNull(), "detail_ts", "detail_offset", "order_offset")
    row = F.struct("uid", "order_ts", "name", "goods_id", "price", "num")
    best = pairs.groupBy("order_id").agg(F.max_by(row, rank).alias("w"))
    return best.select("w.uid", "order_id", F.col("w.order_ts").alias("add_time"),
                       "w.name", "w.goods_id", "w.price", "w.num")


def order_wide_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The wide order table keyed by ``order_id`` after all upserts."""
    return wide_orders(join_orders_details(orders(spark, data_dir), details(spark, data_dir)))


def orders_without_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders with no line arriving within ten minutes of the order time."""
    placed = orders(spark, data_dir)
    lines = details(spark, data_dir, "order_id", "detail_ts")
    unmatched = interval_join(placed, lines, "order_id", "order_ts", "detail_ts", JOIN_RANGE, JOIN_RANGE, "left_anti")
    return unmatched.select("order_offset", "uid", "order_id", F.col("order_ts").alias("add_time"))


def order_revenue_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per minute of order time: orders, orders with a line, and line revenue."""
    pairs = join_orders_details(orders(spark, data_dir), details(spark, data_dir))
    per_order = pairs.groupBy("order_offset", "order_ts").agg(
        F.max(F.col("detail_offset").isNotNull().cast("int")).alias("matched"),
        F.sum(F.col("price") * F.col("num")).alias("revenue"))
    minute = per_order.groupBy(window_start_ms(F.unix_millis("order_ts"), 60_000).alias("start_ms")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("matched").cast("bigint").alias("matched_orders"),
        F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("revenue"))
    return minute.select(F.timestamp_millis("start_ms").alias("window_start"), "orders", "matched_orders", "revenue")


ORDER_TOPIC = "order_wide"


def goods_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every two goods that share an order: how many orders hold both, and how many hold each.

    Pairs are formed within orders only and counted before they are shuffled.
    """
    named = F.col("order_id").isNotNull() & F.col("goods_id").isNotNull()
    held = parse_order_details(load(spark, data_dir, "order_detail_msgs"), ("order_id", "goods_id"), named)
    same_order = (F.col("a.order_id") == F.col("b.order_id")) & (F.col("a.goods_id") < F.col("b.goods_id"))
    pairs = held.alias("a").join(held.alias("b"), same_order).groupBy(
        F.col("a.goods_id").alias("goods_a"), F.col("b.goods_id").alias("goods_b")).agg(F.count(F.lit(1)).alias("orders"))
    totals = held.groupBy("goods_id").agg(F.count(F.lit(1)).alias("n"))
    return (pairs.join(totals.select(F.col("goods_id").alias("goods_a"), F.col("n").alias("orders_a")), "goods_a")
            .join(totals.select(F.col("goods_id").alias("goods_b"), F.col("n").alias("orders_b")), "goods_b")
            .select("goods_a", "goods_b", "orders", "orders_a", "orders_b"))


def order_json_publish(spark: SparkSession, data_dir: str, topic: str = ORDER_TOPIC) -> DataFrame:
    """The wide orders as keyless JSON records for ``topic`` (add_time as UTC text)."""
    wide = order_wide_upsert(spark, data_dir)
    return as_topic_records(
        wide, topic, "uid", "order_id",
        F.date_format("add_time", "yyyy-MM-dd HH:mm:ss").alias("add_time"),
        "name", "goods_id", "price", "num")


# Orders and lines restated in DuckDB SQL over tables named order_msgs and order_detail_msgs.
PARSED_ORDERS_SQL = r"""
SELECT msg_offset AS order_offset, value->>'$.uid' AS uid, value->>'$.order_id' AS order_id,
       make_timestamp((add_time // 1000) * 1000 * 1000) AS order_ts
FROM (SELECT msg_offset, value,
             CASE WHEN json_type(value, '$.add_time') IN ('BIGINT', 'UBIGINT')
                       THEN TRY_CAST(value->>'$.add_time' AS BIGINT)
                  WHEN json_type(value, '$.add_time') = 'VARCHAR' AND regexp_full_match(value->>'$.add_time', '[0-9]+')
                       THEN TRY_CAST(value->>'$.add_time' AS BIGINT) END AS add_time
      FROM (SELECT DISTINCT msg_offset, value FROM order_msgs WHERE value IS NOT NULL) m
      WHERE TRY(json_valid(value)) AND TRY(json_type(value)) = 'OBJECT') o
WHERE value->>'$.order_id' IS NOT NULL AND add_time IS NOT NULL
"""

PARSED_DETAILS_SQL = r"""
SELECT msg_offset AS detail_offset, arrival_ts AS detail_ts, value->>'$.order_id' AS order_id,
       value->>'$.goods_id' AS goods_id, value->>'$.name' AS name,
       CASE WHEN json_type(value, '$.prince') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN TRY_CAST(value->>'$.prince' AS DOUBLE) END AS price,
       CASE WHEN json_type(value, '$.num') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(value->>'$.num' AS INTEGER) END AS num
FROM (SELECT DISTINCT msg_offset, arrival_ts, value FROM order_detail_msgs WHERE value IS NOT NULL) m
WHERE TRY(json_valid(value)) AND TRY(json_type(value)) = 'OBJECT'
"""

_PAIRS_SQL = (
    "SELECT o.order_offset, d.detail_offset, o.uid, o.order_id, o.order_ts, d.detail_ts, d.name, d.goods_id, "
    "d.price, d.num FROM (" + PARSED_ORDERS_SQL + ") o LEFT JOIN (" + PARSED_DETAILS_SQL + ") d "
    "ON o.order_id = d.order_id AND d.detail_ts BETWEEN o.order_ts - INTERVAL 10 MINUTE "
    "AND o.order_ts + INTERVAL 10 MINUTE")

ORDER_DETAIL_INTERVAL_JOIN_SQL = (
    "SELECT order_offset, detail_offset, uid, order_id, order_ts AS add_time, name, goods_id, price, num FROM ("
    + _PAIRS_SQL + ") p")

ORDER_WIDE_UPSERT_SQL = (
    "SELECT uid, order_id, order_ts AS add_time, name, goods_id, price, num FROM ("
    "SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY detail_offset IS NOT NULL DESC, "
    "detail_ts DESC NULLS LAST, detail_offset DESC NULLS LAST, order_offset DESC) AS rk FROM ("
    + _PAIRS_SQL + ") p) r WHERE rk = 1")

ORDERS_WITHOUT_DETAILS_SQL = (
    "SELECT order_offset, uid, order_id, order_ts AS add_time FROM (" + _PAIRS_SQL + ") p "
    "WHERE detail_offset IS NULL")

ORDER_REVENUE_PER_MINUTE_SQL = (
    "SELECT time_bucket(INTERVAL 1 MINUTE, order_ts) AS window_start, count(*) AS orders, "
    "sum(matched) AS matched_orders, coalesce(sum(revenue), 0.0) AS revenue FROM ("
    "SELECT order_offset, order_ts, max(CASE WHEN detail_offset IS NULL THEN 0 ELSE 1 END) AS matched, "
    "sum(price * num) AS revenue FROM (" + _PAIRS_SQL + ") p GROUP BY order_offset, order_ts) o GROUP BY 1")

GOODS_BOUGHT_TOGETHER_SQL = """
WITH h AS (SELECT DISTINCT value->>'$.order_id' AS o, value->>'$.goods_id' AS g FROM order_detail_msgs
           WHERE TRY(json_valid(value)) AND TRY(json_type(value)) = 'OBJECT'
             AND value->>'$.order_id' IS NOT NULL AND value->>'$.goods_id' IS NOT NULL),
n AS (SELECT g, count(*) AS n FROM h GROUP BY g)
SELECT a.g AS goods_a, b.g AS goods_b, count(*) AS orders, any_value(x.n) AS orders_a, any_value(y.n) AS orders_b
FROM h a JOIN h b ON a.o = b.o AND a.g < b.g JOIN n x ON x.g = a.g JOIN n y ON y.g = b.g GROUP BY 1, 2
"""
