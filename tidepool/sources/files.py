"""Text, CSV and topic sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of the text files at ``path``: ``line``."""
    return spark.read.text(path).select(F.col("value").alias("line"))


def csv_table(spark: SparkSession, path: str, schema: str, view: str) -> DataFrame:
    """Register headerless CSV files at ``path`` with a declared schema as SQL table ``view``.

    Lines that do not fit the schema become nulls (permissive mode) and can
    be counted by the caller; returns ``SELECT *`` of the view.
    """
    spark.read.schema(schema).option("header", "false").option("mode", "PERMISSIVE").csv(path) \
        .createOrReplaceTempView(view)
    return spark.sql(f"SELECT * FROM {view}")


def text_stream(spark: SparkSession, path: str, files_per_trigger: int = 1) -> DataFrame:
    """Lines of text files arriving in folder ``path`` as an unbounded, replayable stream."""
    return (spark.readStream.option("maxFilesPerTrigger", files_per_trigger).text(path)
            .select(F.col("value").alias("line")))


def topic_values(spark: SparkSession, bootstrap_servers: str, topic: str, starting: str = "earliest",
                 options: dict | None = None) -> DataFrame:
    """A Kafka topic as a stream of ``msg_offset, topic_partition, arrival_ts, value`` (text).

    ``starting`` is ``earliest`` or ``latest``; the query's checkpoint
    records committed offsets, so a restart resumes after them.  Needs the
    Spark Kafka connector on the classpath.
    """
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic)
              .option("startingOffsets", starting))
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load().select(
        F.col("offset").alias("msg_offset"), F.col("partition").alias("topic_partition"),
        F.col("timestamp").alias("arrival_ts"), F.col("value").cast("string").alias("value"))
