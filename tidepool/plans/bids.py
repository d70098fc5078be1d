"""Jobs over the bids topic: strict typed scan and ten-minute totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions.time import window_start_ms
from tidepool.operators.accumulators import Accumulator, TopTwo, accumulate
from tidepool.operators.parsing import parse_bids_strict
from tidepool.tables import load


def bid_strict_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bids as ``msg_offset, bidtime, price decimal(10,2), item``; any malformed message fails the job."""
    return parse_bids_strict(load(spark, data_dir, "bid_msgs"))


def bid_window_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact decimal bid total and bid count per item per ten-minute window of bid time."""
    bids = parse_bids_strict(load(spark, data_dir, "bid_msgs"), F.col("bidtime").isNotNull())
    start = window_start_ms(F.unix_micros("bidtime"), 600_000_000).alias("start_us")
    grouped = bids.groupBy("item", start).agg(
        F.sum("price").cast("decimal(20,2)").alias("price_total"), F.count(F.lit(1)).alias("bids"))
    return grouped.select("item", F.timestamp_micros("start_us").alias("window_start"),
                          F.timestamp_micros(F.col("start_us") + F.lit(600_000_000)).alias("window_end"),
                          "price_total", "bids")


def bid_top_two(spark: SparkSession, data_dir: str, accumulator: Accumulator | None = None) -> DataFrame:
    """Highest and second-highest bid per item in ten-minute windows of bid time.

    Another ``accumulator`` over prices may take the place of the built-in one; its result must be a
    struct, whose fields ``top`` and ``second`` are reported.
    """
    priced = F.col("bidtime").isNotNull() & F.col("price").isNotNull()
    bids = parse_bids_strict(load(spark, data_dir, "bid_msgs"), priced)
    timed = bids.withColumn("start_us", window_start_ms(F.unix_micros("bidtime"), 600_000_000))
    best = accumulate(timed, ["item", "start_us"], ["price"], accumulator or TopTwo("decimal(10,2)"), "best")
    return best.select("item", F.timestamp_micros("start_us").alias("window_start"),
                       F.col("best.top").alias("top_price"), F.col("best.second").alias("second_price"))


# Bids restated in DuckDB SQL over a table named bid_msgs.
STRICT_BIDS_SQL = """
SELECT DISTINCT msg_offset, strptime(value->>'$.bidtime', '%Y-%m-%d %H:%M:%S') AS bidtime,
       CAST(value->>'$.price' AS DECIMAL(10, 2)) AS price, value->>'$.item' AS item
FROM bid_msgs WHERE value IS NOT NULL
"""

BID_WINDOW_TOTALS_SQL = (
    "SELECT item, make_timestamp((epoch_us(bidtime) // 600000000) * 600000000) AS window_start, "
    "make_timestamp((epoch_us(bidtime) // 600000000) * 600000000 + 600000000) AS window_end, "
    "sum(price) AS price_total, count(*) AS bids FROM (" + STRICT_BIDS_SQL + ") b "
    "WHERE bidtime IS NOT NULL GROUP BY 1, 2, 3")

BID_TOP_TWO_SQL = (
    "SELECT item, make_timestamp(w) AS window_start, p[1] AS top_price, p[2] AS second_price FROM ("
    "SELECT item, (epoch_us(bidtime) // 600000000) * 600000000 AS w, list(price ORDER BY price DESC) AS p "
    "FROM (" + STRICT_BIDS_SQL + ") b WHERE bidtime IS NOT NULL AND price IS NOT NULL GROUP BY 1, 2) g")
