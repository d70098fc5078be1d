"""Publishing rows as keyless JSON records to a message topic."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def json_record(*cols: Column | str) -> Column:
    """A JSON object of ``cols``; null values are written as JSON null."""
    return F.to_json(F.struct(*cols), {"ignoreNullFields": "false"})


def as_topic_records(rows: DataFrame, topic: str, *cols: Column | str) -> DataFrame:
    """``topic, value`` records, one per row, with no key."""
    return rows.select(F.lit(topic).alias("topic"), json_record(*cols).alias("value"))


def publish(records: DataFrame, bootstrap_servers: str) -> None:
    """Write ``topic, value`` records to Kafka, acknowledged by all in-sync replicas.

    Needs the Spark Kafka connector on the classpath.
    """
    (records.select("topic", "value").write.format("kafka")
     .option("kafka.bootstrap.servers", bootstrap_servers)
     .option("kafka.acks", "all")
     .save())


def publish_stream(records: DataFrame, bootstrap_servers: str, checkpoint: str):
    """Streaming form of :func:`publish`; the checkpoint makes restarts resume."""
    return (records.select("topic", "value").writeStream.format("kafka")
            .option("kafka.bootstrap.servers", bootstrap_servers)
            .option("kafka.acks", "all")
            .option("checkpointLocation", checkpoint)
            .start())
