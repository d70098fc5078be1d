"""Jobs over the sensor feed: typed table, relational append, processing-time windows."""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.operators.parsing import parse_sensors, rejected_sensor_lines
from tidepool.operators.udfs import WindowFunction, process_windows
from tidepool.session import bucket_count, fresh_dir, ship_with_tasks
from tidepool.sources.jdbc import append, read_partitioned
from tidepool.tables import load

ship_with_tasks(sys.modules[__name__])

SENSOR_SCHEMA = "id string, timestamp bigint, temperature double"


def sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_sensors(load(spark, data_dir, "sensor_lines"))


def sensor_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of the feed that could not be parsed, reported rather than lost."""
    return rejected_sensor_lines(load(spark, data_dir, "sensor_lines"))


def sensor_table_scan(spark: SparkSession, data_dir: str, view: str = "sensor") -> DataFrame:
    """Register the parsed feed as SQL table ``view`` and select all of it."""
    sensors(spark, data_dir).select("line_no", "id", "timestamp", "temperature").createOrReplaceTempView(view)
    return spark.sql(f"SELECT line_no, id, timestamp, temperature FROM {view}")


def sensor_rows_append(spark: SparkSession, data_dir: str, url: str | None = None,
                       table: str = "SENSOR_READINGS", batch_size: int = 2) -> DataFrame:
    """Insert every reading into a relational table in small batches, then read it back.

    Without ``url`` the table is a folder of files below the shared folder.
    """
    rows = sensors(spark, data_dir).select("line_no", "id", "timestamp", "temperature")
    if not url:
        path = fresh_dir(spark, "sensor-readings")
        rows.write.mode("append").parquet(path)
        return spark.read.schema(rows.schema).parquet(path)
    append(rows, url, table, batch_size=batch_size, column_types="id VARCHAR(32672)")
    return read_partitioned(spark, url, table, "line_no", bucket_count(spark)).select("line_no", "id", "timestamp", "temperature")


def sensor_proc_window_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum and count of readings per sensor per 5 s of arrival time."""
    grouped = sensors(spark, data_dir).groupBy("id", F.window("arrival_ts", "5 seconds").alias("w"))
    return grouped.agg(F.sum("temperature").alias("temperature_sum"), F.count(F.lit(1)).alias("readings")).select(
        "id", F.col("w.start").alias("window_start"), "temperature_sum", "readings")


def sensor_proc_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings per sensor per 10 s of arrival time."""
    grouped = sensors(spark, data_dir).groupBy("id", F.window("arrival_ts", "10 seconds").alias("w"))
    return grouped.agg(F.count(F.lit(1)).alias("readings")).select(
        "id", F.col("w.start").alias("window_start"), "readings")


def global_proc_window_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and sum of all readings per 5 s of arrival time, over all sensors."""
    grouped = sensors(spark, data_dir).groupBy(F.window("arrival_ts", "5 seconds").alias("w"))
    return grouped.agg(F.count(F.lit(1)).alias("readings"), F.sum("temperature").alias("temperature_sum")).select(
        F.col("w.start").alias("window_start"), "readings", "temperature_sum")


def sensor_window_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highest reading over all sensors per 5 s of arrival time."""
    grouped = sensors(spark, data_dir).groupBy(F.window("arrival_ts", "5 seconds").alias("w"))
    return grouped.agg(F.max("temperature").alias("max_temperature")).select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "max_temperature")


LEVEL_SCHEMA = "id string, window_start timestamp, readings bigint, mean_temperature double, largest_step double"


def level_over_time(key: tuple, parts: Iterator[pd.DataFrame]) -> Iterator[tuple]:
    """A window's mean over time, the temperature changing in a straight line from reading to reading."""
    before, first, n, area, step, low, high = None, None, 0, 0.0, None, float("inf"), float("-inf")
    for part in parts:
        for at, temperature in zip(part["timestamp"], part["temperature"]):
            if before is None:
                first = at
            else:
                area += (at - before[0]) * (temperature + before[1]) / 2
                step = max(step or 0.0, abs(temperature - before[1]))
            before, n, low, high = (at, temperature), n + 1, min(low, temperature), max(high, temperature)
    mean = min(max(area / (before[0] - first), low), high) if n > 1 else before[1]
    yield key[0], key[1], n, mean, step


def sensor_hourly_levels(spark: SparkSession, data_dir: str, function: WindowFunction = level_over_time,
                         schema: str = LEVEL_SCHEMA) -> DataFrame:
    """Hourly temperature per sensor that doesn't favour times with many readings.

    ``function(key, parts)`` works out a window's rows of ``schema``: it gets the sensor with the
    window's start and end, and the readings (``id, timestamp, temperature, at``) in time order, part by part.
    Of readings resent for one time, the last line counts.
    """
    once = sensors(spark, data_dir).groupBy("id", "timestamp").agg(F.max_by("temperature", "line_no").alias("temperature"))
    return process_windows(once.withColumn("at", F.timestamp_seconds("timestamp")), ["id"], "at", "1 hour", function, schema)


# Accepted sensor readings restated in DuckDB SQL over a table named sensor_lines.
PARSED_SENSORS_SQL = r"""
WITH p AS (
  SELECT line_no, arrival_ts,
         CASE WHEN line = '' THEN ['']
              WHEN regexp_replace(line, ',+$', '') = '' THEN []::VARCHAR[]
              ELSE string_split(regexp_replace(line, ',+$', ''), ',') END AS parts
  FROM sensor_lines),
k AS (
  SELECT line_no, arrival_ts,
         regexp_replace(parts[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS id,
         regexp_replace(parts[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS ts_text,
         TRY_CAST(regexp_replace(parts[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) AS temperature
  FROM p WHERE len(parts) = 3)
SELECT line_no, arrival_ts, id, CAST(ts_text AS BIGINT) AS timestamp, temperature FROM k
WHERE regexp_full_match(ts_text, '[+-]?[0-9]+') AND temperature IS NOT NULL AND isfinite(temperature)
"""

SENSOR_TABLE_SQL = "SELECT line_no, id, timestamp, temperature FROM (" + PARSED_SENSORS_SQL + ") s"


def _window_sql(seconds: int) -> str:
    return f"make_timestamp((epoch_us(arrival_ts) // {seconds * 1_000_000}) * {seconds * 1_000_000})"


SENSOR_PROC_WINDOW_SUMS_SQL = (
    f"SELECT id, {_window_sql(5)} AS window_start, sum(temperature) AS temperature_sum, count(*) AS readings "
    "FROM (" + PARSED_SENSORS_SQL + ") s GROUP BY 1, 2")

SENSOR_PROC_WINDOW_COUNTS_SQL = (
    f"SELECT id, {_window_sql(10)} AS window_start, count(*) AS readings "
    "FROM (" + PARSED_SENSORS_SQL + ") s GROUP BY 1, 2")

GLOBAL_PROC_WINDOW_SUMS_SQL = (
    f"SELECT {_window_sql(5)} AS window_start, count(*) AS readings, sum(temperature) AS temperature_sum "
    "FROM (" + PARSED_SENSORS_SQL + ") s GROUP BY 1")

SENSOR_WINDOW_MAX_SQL = (
    f"SELECT {_window_sql(5)} AS window_start, {_window_sql(5)} + INTERVAL 5 SECOND AS window_end, "
    "max(temperature) AS max_temperature FROM (" + PARSED_SENSORS_SQL + ") s GROUP BY 1")

SENSOR_REJECTS_SQL = (
    "SELECT line_no, line FROM sensor_lines WHERE line_no NOT IN (SELECT line_no FROM ("
    + PARSED_SENSORS_SQL + ") s)")

SENSOR_HOURLY_LEVELS_SQL = (
    "WITH r AS (SELECT id, timestamp AS ts, arg_max(temperature, line_no) AS t FROM (" + PARSED_SENSORS_SQL + ") s GROUP BY 1, 2), "
    "h AS (SELECT *, make_timestamp(ts // 3600 * 3600000000) AS window_start FROM r), "
    "p AS (SELECT *, lag(ts) OVER w AS ts0, lag(t) OVER w AS t0 FROM h WINDOW w AS (PARTITION BY id, window_start ORDER BY ts)) "
    "SELECT id, window_start, count(*) AS readings, "
    "coalesce(sum((ts - ts0) * (t + t0) / 2) / (max(ts) - min(ts)), max(t)) AS mean_temperature, max(abs(t - t0)) AS largest_step "
    "FROM p GROUP BY 1, 2")
