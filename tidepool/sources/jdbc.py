"""Relational tables over JDBC, read in parallel ranges and written in batches."""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_partitioned(spark: SparkSession, url: str, table: str, column: str, num_partitions: int,
                     lower: int | None = None, upper: int | None = None,
                     properties: dict | None = None) -> DataFrame:
    """Read ``table`` over one connection per partition, split into ranges of ``column``.

    Bounds default to the column's minimum and maximum, fetched with one
    small aggregate query pushed to the database.  Rows outside the bounds
    land in the first or last partition, so nothing is lost.
    """
    props = dict(properties or {})
    if lower is None or upper is None:
        bounds = (spark.read.jdbc(url, table, properties=props)
                  .agg(F.min(column).alias("lo"), F.max(column).alias("hi")).first())
        lower = bounds["lo"] if lower is None else lower
        upper = bounds["hi"] if upper is None else upper
    if lower is None or upper is None:
        return spark.read.jdbc(url, table, properties=props)
    if upper <= lower:
        upper = lower + 1
    return spark.read.jdbc(url, table, column=column, lowerBound=int(lower), upperBound=int(upper),
                           numPartitions=num_partitions, properties=props)


def append(rows: DataFrame, url: str, table: str, batch_size: int = 1000,
           column_types: str | None = None, properties: dict | None = None) -> None:
    """Insert ``rows`` into ``table`` (created when missing) in batches of ``batch_size``.

    Plain inserts: a batch replayed after a failure may be inserted twice.
    """
    writer = rows.write.mode("append").option("batchsize", str(batch_size))
    if column_types:
        writer = writer.option("createTableColumnTypes", column_types)
    writer.jdbc(url, table, properties=dict(properties or {}))


@contextmanager
def connection(spark: SparkSession, url: str, properties: dict | None = None):
    """A JDBC connection opened in the driver's JVM, for statements Spark cannot issue."""
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in (properties or {}).items():
        props.setProperty(k, str(v))
    conn = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        yield conn
    finally:
        conn.close()
