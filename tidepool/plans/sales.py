"""Jobs over the sales topic: windowed totals with lateness, count windows, top items."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions.time import cut_to_seconds, register_minute_label
from tidepool.operators.aggregates import count_window_pairs, truncating_div
from tidepool.operators.parsing import parse_sales
from tidepool.operators.windows import late_flag, top_n, tumbling, with_watermark
from tidepool.tables import load

ARRIVAL_ORDER = ("arrival_ts", "msg_offset")


def sales(spark: SparkSession, data_dir: str, where=None) -> DataFrame:
    """Parsed sales: ``msg_offset, arrival_ts, item, price, biz_time``, optionally filtered by ``where``."""
    return parse_sales(load(spark, data_dir, "sale_msgs"), where)


def has_time() -> Column:
    return F.col("biz_time").isNotNull()


def priced_item() -> Column:
    return F.col("item").isNotNull() & F.col("price").isNotNull()


def complete() -> Column:
    return priced_item() & has_time()


def _arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrival times of the raw topic, the sample for arrival-order buckets."""
    return load(spark, data_dir, "sale_msgs").select(*ARRIVAL_ORDER)


def tag_sales_lateness(sold: DataFrame, event_ms: str, size_ms: int, delay_ms: int,
                       boundary_source: DataFrame | None = None) -> DataFrame:
    """Add tumbling window bounds, each row's watermark and its ``late`` flag."""
    marked = with_watermark(sold, event_ms, ARRIVAL_ORDER, delay_ms, boundary_source=boundary_source)
    windowed = tumbling(marked, event_ms, size_ms)
    return windowed.withColumn("late", late_flag("watermark", "window_end_ms"))


def windowed_item_sales(sold: DataFrame, size_ms: int, delay_ms: int,
                        boundary_source: DataFrame | None = None) -> DataFrame:
    """On-time sales per (item, window) with the first-arriving row's ``biz_time``.

    ``sold`` must hold rows with a ``biz_time`` (filter while decoding).
    Event time is ``biz_time`` cut to whole seconds; rows whose window had
    closed when they arrived are left out.
    """
    timed = sold.withColumn("event_ms", cut_to_seconds(F.col("biz_time")))
    tagged = tag_sales_lateness(timed, "event_ms", size_ms, delay_ms, boundary_source).where(~F.col("late"))
    first = F.min_by("biz_time", F.struct(*ARRIVAL_ORDER))
    return tagged.groupBy("item", "window_start_ms").agg(
        F.sum("price").alias("price"), first.alias("first_biz_time"))


def minute_item_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagship: on-time sale total per item per 60 s event-time window (5 s delay)."""
    totals = windowed_item_sales(sales(spark, data_dir, has_time()), 60_000, 5_000, _arrivals(spark, data_dir))
    return totals.select("item", F.col("price").cast("bigint").alias("price"),
                         F.timestamp_millis("window_start_ms").alias("window_start"))


def minute_item_sales_correction(spark: SparkSession, data_dir: str) -> DataFrame:
    """The minutes of :func:`minute_item_sales` that lost late sales: the streamed and the complete total.

    Writing ``price`` over the stored total of each item and minute brings the table up to date;
    doing so again changes nothing.
    """
    timed = sales(spark, data_dir, has_time()).withColumn("event_ms", cut_to_seconds(F.col("biz_time")))
    tagged = tag_sales_lateness(timed, "event_ms", 60_000, 5_000, _arrivals(spark, data_dir))
    totals = tagged.groupBy("item", "window_start_ms").agg(
        F.sum(F.when(~F.col("late"), F.col("price"))).alias("streamed_price"), F.sum("price").alias("price"),
        F.count_if("late").alias("late_sales"))
    return totals.where(F.col("late_sales") > 0).select(
        "item", F.timestamp_millis("window_start_ms").alias("window_start"), "streamed_price", "price", "late_sales")


def ten_second_item_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per item and 10 s window: on-time total and the first sale's minute label."""
    spark_fn = register_minute_label(spark)
    totals = windowed_item_sales(sales(spark, data_dir, has_time()), 10_000, 5_000, _arrivals(spark, data_dir))
    return totals.select(
        "item", F.col("price").cast("bigint").alias("price"),
        F.call_function(spark_fn, F.col("first_biz_time").cast("string")).alias("biz_time"),
        F.timestamp_millis("window_start_ms").alias("window_start"))


def sale_minute_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sale's ``biz_time`` passed through the SQL-registered minute-label function."""
    name = register_minute_label(spark)
    sold = sales(spark, data_dir, has_time())
    return sold.select("msg_offset", F.call_function(name, F.col("biz_time").cast("string")).alias("minute_label"))


def _five_second_tagged(spark: SparkSession, data_dir: str) -> DataFrame:
    sold = sales(spark, data_dir, complete())
    return tag_sales_lateness(sold, "biz_time", 5_000, 2_000, _arrivals(spark, data_dir))


def sale_window_sums_on_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per item and 5 s window: sum and count of sales that arrived before the window closed."""
    on_time = _five_second_tagged(spark, data_dir).where(~F.col("late"))
    sums = on_time.groupBy("item", "window_start_ms", "window_end_ms").agg(
        F.sum("price").alias("price_sum"), F.count(F.lit(1)).alias("sales"))
    return sums.select("item", F.timestamp_millis("window_start_ms").alias("window_start"),
                       F.timestamp_millis("window_end_ms").alias("window_end"),
                       F.col("price_sum").cast("bigint").alias("price_sum"), "sales")


def sale_late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Side output of the 5 s job: sales that arrived after their window closed."""
    late = _five_second_tagged(spark, data_dir).where(F.col("late"))
    return late.select("msg_offset", "item", "price", "biz_time",
                       F.timestamp_millis("window_start_ms").alias("window_start"))


def _pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    sold = sales(spark, data_dir, priced_item())
    return count_window_pairs(sold.select("item", "price", *ARRIVAL_ORDER), "item", ARRIVAL_ORDER, "price", 2,
                              boundary_source=_arrivals(spark, data_dir))


def sale_count_window_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per item, the mean price (double) of each consecutive pair of sales in arrival order."""
    return _pairs(spark, data_dir).select(
        "item", F.col("group_no").cast("bigint").alias("pair_no"),
        (F.col("group_sum") / F.lit(2.0)).alias("avg_price"))


def sale_count_window_avg_int(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per item, the integer mean (truncated toward zero) of each consecutive pair of sales."""
    return _pairs(spark, data_dir).select(
        "item", F.col("group_no").cast("bigint").alias("pair_no"),
        truncating_div(F.col("group_sum").cast("bigint"), 2).alias("avg_price"))


def hourly_top_items_by_sales(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """The ``n`` items with the highest sale total in each hour (ties by item)."""
    sold = sales(spark, data_dir, complete())
    timed = tumbling(sold.withColumn("event_ms", cut_to_seconds(F.col("biz_time"))), "event_ms", 3_600_000)
    totals = timed.groupBy("window_start_ms", "item").agg(F.sum("price").cast("bigint").alias("price"))
    ranked = top_n(totals, ["window_start_ms"], [F.col("price").desc(), F.col("item").asc()], n)
    return ranked.select(F.timestamp_millis("window_start_ms").alias("window_start"), "rank", "item", "price")


# Sales restated in DuckDB SQL over a table named sale_msgs: one row per message.
PARSED_SALES_SQL = r"""
SELECT msg_offset, arrival_ts, value->>'$.item' AS item,
       CASE WHEN json_type(value, '$.price') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                 THEN TRY_CAST(trunc(TRY_CAST(value->>'$.price' AS DOUBLE)) AS INTEGER)
            WHEN json_type(value, '$.price') = 'VARCHAR' AND regexp_full_match(value->>'$.price', '[0-9]+')
                 THEN TRY_CAST(value->>'$.price' AS INTEGER) END AS price,
       CASE WHEN json_type(value, '$.biz_time') IN ('BIGINT', 'UBIGINT')
                 THEN TRY_CAST(value->>'$.biz_time' AS BIGINT)
            WHEN json_type(value, '$.biz_time') = 'VARCHAR' AND regexp_full_match(value->>'$.biz_time', '[0-9]+')
                 THEN TRY_CAST(value->>'$.biz_time' AS BIGINT) END AS biz_time
FROM (SELECT DISTINCT msg_offset, arrival_ts, value FROM sale_msgs WHERE value IS NOT NULL) m
WHERE TRY(json_valid(value)) AND TRY(json_type(value)) = 'OBJECT'
"""


def _on_time_sql(size_ms: int, delay_ms: int, cut: bool) -> str:
    ev = "(biz_time // 1000) * 1000" if cut else "biz_time"
    return f"""
WITH t AS (SELECT *, {ev} AS ev FROM ({PARSED_SALES_SQL}) s WHERE biz_time IS NOT NULL),
w AS (SELECT *, max(ev) OVER (ORDER BY arrival_ts, msg_offset
                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - {delay_ms} AS wm,
             ev - (ev % {size_ms}) AS ws FROM t)
SELECT *, coalesce(ws + {size_ms} - 1 <= wm, false) AS late FROM w
"""


MINUTE_ITEM_SALES_SQL = (
    "SELECT item, sum(price) AS price, make_timestamp(ws * 1000) AS window_start FROM ("
    + _on_time_sql(60_000, 5_000, True) + ") x WHERE NOT late GROUP BY item, ws")

MINUTE_ITEM_SALES_CORRECTION_SQL = (
    "SELECT item, make_timestamp(ws * 1000) AS window_start, sum(price) FILTER (NOT late) AS streamed_price, "
    "sum(price) AS price, count(*) FILTER (late) AS late_sales FROM ("
    + _on_time_sql(60_000, 5_000, True) + ") x GROUP BY item, ws HAVING count(*) FILTER (late) > 0")

TEN_SECOND_ITEM_SALES_SQL = (
    "SELECT item, sum(price) AS price, "
    "strftime(make_timestamp(first(biz_time ORDER BY arrival_ts, msg_offset) * 1000), '%Y-%m-%d %H:%M') AS biz_time, "
    "make_timestamp(ws * 1000) AS window_start FROM ("
    + _on_time_sql(10_000, 5_000, True) + ") x WHERE NOT late GROUP BY item, ws")

SALE_MINUTE_LABELS_SQL = (
    "SELECT msg_offset, strftime(make_timestamp(biz_time * 1000), '%Y-%m-%d %H:%M') AS minute_label FROM ("
    + PARSED_SALES_SQL + ") s WHERE biz_time IS NOT NULL")

_FIVE_SECOND_SQL = _on_time_sql(5_000, 2_000, False).replace(
    "WHERE biz_time IS NOT NULL", "WHERE biz_time IS NOT NULL AND item IS NOT NULL AND price IS NOT NULL")

SALE_WINDOW_SUMS_ON_TIME_SQL = (
    "SELECT item, make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 5000) * 1000) AS window_end, "
    "sum(price) AS price_sum, count(*) AS sales FROM (" + _FIVE_SECOND_SQL + ") x WHERE NOT late GROUP BY item, ws")

SALE_LATE_ROWS_SQL = (
    "SELECT msg_offset, item, price, biz_time, make_timestamp(ws * 1000) AS window_start FROM ("
    + _FIVE_SECOND_SQL + ") x WHERE late")

_PAIRS_SQL = (
    "SELECT item, (rn - 1) // 2 + 1 AS pair_no, sum(price) AS s FROM ("
    "SELECT item, price, row_number() OVER (PARTITION BY item ORDER BY arrival_ts, msg_offset) AS rn FROM ("
    + PARSED_SALES_SQL + ") p WHERE item IS NOT NULL AND price IS NOT NULL) r "
    "GROUP BY item, pair_no HAVING count(*) = 2")

SALE_COUNT_WINDOW_AVG_SQL = "SELECT item, pair_no, s / 2.0 AS avg_price FROM (" + _PAIRS_SQL + ") q"

SALE_COUNT_WINDOW_AVG_INT_SQL = (
    "SELECT item, pair_no, CAST(trunc(s / 2.0) AS BIGINT) AS avg_price FROM (" + _PAIRS_SQL + ") q")

HOURLY_TOP_ITEMS_BY_SALES_SQL = (
    "SELECT make_timestamp(ws * 1000) AS window_start, CAST(rk AS INTEGER) AS rank, item, price FROM ("
    "SELECT ws, item, price, row_number() OVER (PARTITION BY ws ORDER BY price DESC, item) AS rk FROM ("
    "SELECT ev - ev % 3600000 AS ws, item, sum(price) AS price FROM ("
    "SELECT item, price, (biz_time // 1000) * 1000 AS ev FROM (" + PARSED_SALES_SQL + ") s "
    "WHERE item IS NOT NULL AND price IS NOT NULL AND biz_time IS NOT NULL) t GROUP BY 1, 2) g) r "
    "WHERE rk <= 3")
