"""Jobs over the access log: parsing, running and final totals per domain, routing."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions.numbers import double_text
from tidepool.operators.ordering import keyed_running_sum, range_bucketed
from tidepool.operators.parsing import parse_traffic
from tidepool.session import fresh_dir
from tidepool.sinks.keyed import jdbc_upsert
from tidepool.sinks.kv import write_hash_fields
from tidepool.sinks.tables import KeyedTable
from tidepool.tables import load


def traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_traffic(load(spark, data_dir, "traffic_lines"))


def traffic_log_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed access records from lines with exactly three fields."""
    return traffic(spark, data_dir)


def running_totals(parsed: DataFrame, num_buckets: int | None = None,
                   boundary_source: DataFrame | None = None) -> DataFrame:
    """Per domain, the traffic total after every kept line in ``line_no`` order.

    Also carries ``first_time``, the day of the domain's first kept line.
    """
    ranged = range_bucketed(parsed, ["line_no"], num_buckets, bucket_col="_line_bucket",
                            boundary_source=boundary_source)
    totals = keyed_running_sum(ranged, ["domain"], ["line_no"], "traffic", "traffic_total",
                               F.col("_line_bucket"), first_of={"first_time": "time"})
    return totals.select("line_no", "domain", "first_time", "traffic_total")


def traffic_running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running traffic total per domain after every kept log line."""
    return running_totals(traffic(spark, data_dir),
                          boundary_source=load(spark, data_dir, "traffic_lines").select("line_no"))


def domain_totals(parsed: DataFrame) -> DataFrame:
    """Final total traffic per domain: the last value of its running total."""
    return parsed.groupBy("domain").agg(F.sum("traffic").alias("traffic"))


def traffic_totals_upsert(spark: SparkSession, data_dir: str, url: str | None = None,
                          table: str = "DOMAIN_TRAFFIC") -> DataFrame:
    """Upsert each domain's total into a table keyed by domain, then read the table back.

    With ``url`` this is a relational table, else one below the shared folder.
    """
    totals = domain_totals(traffic(spark, data_dir))
    if url:
        jdbc_upsert(totals, url, table, ["domain"], column_types="domain VARCHAR(32672)")
        return spark.read.jdbc(url, table).select("domain", "traffic")
    stored = KeyedTable(fresh_dir(spark, "domain-traffic"), ["domain"], {"traffic": F.max("traffic")})
    stored.write(totals, 0)
    return stored.rows(spark)


ACCESS_HASH = "access"


def hash_records(totals: DataFrame, hash_name: str = ACCESS_HASH) -> DataFrame:
    """``hash, field, value`` rows: each domain's total written as text."""
    return totals.select(F.lit(hash_name).alias("hash"), F.col("domain").alias("field"),
                         double_text(F.col("traffic")).alias("value"))


def traffic_totals_hash(spark: SparkSession, data_dir: str, client_factory: Callable[[], object] | None = None) -> DataFrame:
    """The fields of hash ``access``: domain to total traffic as text.

    With ``client_factory`` (see :func:`tidepool.sinks.kv.write_hash_fields`) they are also
    written to its key-value store.
    """
    records = hash_records(domain_totals(traffic(spark, data_dir)))
    if client_factory:
        write_hash_fields(records, client_factory)
    return records


def route_partitions(parsed: DataFrame, first: str, second: str) -> DataFrame:
    """Place rows in exactly three partitions: ``first`` to 0, ``second`` to 1, others to 2."""
    target = (F.when(F.col("domain") == F.lit(first), F.lit(0))
              .when(F.col("domain") == F.lit(second), F.lit(1)).otherwise(F.lit(2)))
    return parsed.withColumn("partition", target).repartitionById(3, F.col("partition"))


ROUTED_DOMAINS = ("cdn-a.example", "cdn-b.example")


def traffic_partition_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed records routed to partition 0, 1 or 2 by domain."""
    routed = route_partitions(traffic(spark, data_dir), *ROUTED_DOMAINS)
    return routed.select("line_no", "domain", "traffic", F.col("partition").cast("int"))


def daily_domain_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total traffic and number of lines per (day, domain)."""
    return traffic(spark, data_dir).groupBy("time", "domain").agg(
        F.sum("traffic").alias("traffic"), F.count(F.lit(1)).alias("lines"))


# Kept access-log lines restated in DuckDB SQL over a table named traffic_lines.
PARSED_TRAFFIC_SQL = r"""
WITH p AS (
  SELECT line_no,
         CASE WHEN line = '' THEN ['']
              WHEN regexp_replace(line, ',+$', '') = '' THEN []::VARCHAR[]
              ELSE string_split(regexp_replace(line, ',+$', ''), ',') END AS parts
  FROM traffic_lines),
k AS (
  SELECT line_no,
         regexp_replace(parts[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS f1,
         regexp_replace(parts[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS f2,
         regexp_replace(parts[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS f3
  FROM p WHERE len(parts) = 3)
SELECT line_no, CAST(f1 AS BIGINT) AS time, f2 AS domain, CAST(f3 AS DOUBLE) AS traffic FROM k
"""

TRAFFIC_RUNNING_TOTALS_SQL = (
    "SELECT line_no, domain, first_value(time) OVER (PARTITION BY domain ORDER BY line_no) AS first_time, "
    "sum(traffic) OVER (PARTITION BY domain ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) "
    "AS traffic_total FROM (" + PARSED_TRAFFIC_SQL + ") t")

TRAFFIC_TOTALS_SQL = "SELECT domain, sum(traffic) AS traffic FROM (" + PARSED_TRAFFIC_SQL + ") t GROUP BY domain"

TRAFFIC_PARTITION_ROUTING_SQL = (
    "SELECT line_no, domain, traffic, CASE WHEN domain = 'cdn-a.example' THEN 0 "
    "WHEN domain = 'cdn-b.example' THEN 1 ELSE 2 END AS partition FROM (" + PARSED_TRAFFIC_SQL + ") t")

DAILY_DOMAIN_TRAFFIC_SQL = (
    "SELECT time, domain, sum(traffic) AS traffic, count(*) AS lines FROM ("
    + PARSED_TRAFFIC_SQL + ") t GROUP BY time, domain")
