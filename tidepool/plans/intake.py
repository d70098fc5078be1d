"""What arrives on the message topics: landing it, and a report of gaps and unusable messages."""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions import json as J
from tidepool.functions.time import stamp_ingestion
from tidepool.tables import load

TOPICS = ("app_event_msgs", "sale_msgs", "bid_msgs", "order_msgs", "order_detail_msgs")


def deliveries(spark: SparkSession, data_dir: str, topics: tuple[str, ...] = TOPICS) -> DataFrame:
    """Every delivery on the topics as ``topic, msg_offset, arrival_ts, value``."""
    return reduce(DataFrame.unionByName, (
        load(spark, data_dir, t).select(F.lit(t).alias("topic"), "msg_offset", "arrival_ts", "value") for t in topics))


def usable(value: Column) -> Column:
    """Whether a message is one complete JSON object; false for null."""
    return J.is_object(J.parse(value))


def land_topics(spark: SparkSession, data_dir: str, out_dir: str, topics: tuple[str, ...] = TOPICS) -> None:
    """Write each message once to ``out_dir/raw``, with the time it was taken in, and malformed ones to ``out_dir/malformed``.

    Both are replaced topic by topic, so running it again neither loses nor repeats messages.
    """
    once = deliveries(spark, data_dir, topics).groupBy("topic", "msg_offset").agg(F.min(F.struct("value"))["value"].alias("value"))
    replace = {"mode": "overwrite", "partitionBy": "topic", "partitionOverwriteMode": "dynamic"}
    stamp_ingestion(once).write.parquet(os.path.join(out_dir, "raw"), **replace)
    malformed = once.where(F.col("value").isNotNull()).withColumn("_ok", usable(F.col("value"))).where("not _ok").drop("_ok")
    malformed.write.parquet(os.path.join(out_dir, "malformed"), **replace)


def topic_intake_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliveries, messages, and null and malformed messages per topic and hour of arrival, silent hours included."""
    hour = F.date_trunc("hour", "arrival_ts").alias("hour_start")
    state = F.when(F.col("value").isNull(), "null").when(usable(F.col("value")), "usable").otherwise("malformed")
    messages = deliveries(spark, data_dir).select("topic", "msg_offset", hour, state.alias("state")).groupBy(
        "topic", "hour_start", "msg_offset", "state").agg(F.count("*").alias("copies"))
    counts = messages.groupBy("topic", "hour_start").agg(
        F.sum("copies").alias("deliveries"), F.count("*").alias("messages"), F.count_if(F.col("state") == "null").alias("null_values"),
        F.count_if(F.col("state") == "malformed").alias("malformed"))
    hours = counts.groupBy("topic").agg(F.min("hour_start").alias("first"), F.max("hour_start").alias("last")).select(
        "topic", F.explode(F.sequence("first", "last", F.expr("INTERVAL 1 HOUR"))).alias("hour_start"))
    numbers = ("deliveries", "messages", "null_values", "malformed")
    return hours.join(counts, ["topic", "hour_start"], "left").select(
        "topic", "hour_start", *[F.coalesce(n, F.lit(0)).alias(n) for n in numbers])


TOPIC_INTAKE_HOURLY_SQL = f"""
WITH d AS ({" UNION ALL ".join(f"SELECT '{t}' AS topic, msg_offset, arrival_ts, value FROM {t}" for t in TOPICS)}),
h AS (SELECT topic, date_trunc('hour', arrival_ts) AS hour_start, count(*) AS deliveries, count(DISTINCT msg_offset) AS messages,
             count(DISTINCT CASE WHEN value IS NULL THEN msg_offset END) AS null_values,
             count(DISTINCT CASE WHEN value IS NOT NULL AND NOT (json_valid(value) AND regexp_matches(value, '^[ \\t\\r\\n]*\\{{'))
                                 THEN msg_offset END) AS malformed
      FROM d GROUP BY 1, 2),
s AS (SELECT topic, unnest(generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR)) AS hour_start FROM h GROUP BY 1)
SELECT topic, hour_start, coalesce(deliveries, 0), coalesce(messages, 0), coalesce(null_values, 0), coalesce(malformed, 0)
FROM s LEFT JOIN h USING (topic, hour_start)
"""
