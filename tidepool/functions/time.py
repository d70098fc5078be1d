"""Time helpers: epoch arithmetic, aligned windows and labels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def cut_to_seconds(ms: Column) -> Column:
    """Epoch milliseconds cut to whole seconds (integer division), still in ms."""
    ms = ms.cast("bigint")
    return F.when(ms >= 0, ms - F.pmod(ms, F.lit(1000))).otherwise(ms + F.pmod(-ms, F.lit(1000)))


def window_start_ms(ms: Column, size_ms: int, offset_ms: int = 0) -> Column:
    """Start of the epoch-aligned window ``[start, start + size)`` holding ``ms``."""
    return ms - F.pmod(ms - F.lit(offset_ms), F.lit(size_ms))


def stamp_ingestion(df: DataFrame, name: str = "ingested_at") -> DataFrame:
    """Add the time rows were taken in (one value per query or micro-batch)."""
    return df.withColumn(name, F.current_timestamp())


def minute_label(epoch_ms_text: Column) -> Column:
    """``yyyy-MM-dd HH:mm`` of an epoch-millisecond text in the session zone.

    Seconds and milliseconds are dropped, never rounded; text that is not an
    integer gives null.
    """
    ms = F.when(epoch_ms_text.rlike(r"\A[+-]?[0-9]+\z"), epoch_ms_text.try_cast("bigint"))
    return F.date_format(F.timestamp_millis(ms), "yyyy-MM-dd HH:mm")


MINUTE_LABEL_SQL = (
    "CREATE OR REPLACE TEMPORARY FUNCTION {name}(ms_text STRING) RETURNS STRING "
    "RETURN date_format(timestamp_millis(CASE WHEN ms_text RLIKE '^[+-]?[0-9]+$' "
    "THEN try_cast(ms_text AS BIGINT) END), 'yyyy-MM-dd HH:mm')"
)


def register_minute_label(spark: SparkSession, name: str = "minute_label") -> str:
    """Register the minute-label function under ``name`` so SQL can call it.

    It is a SQL function, so Catalyst inlines it and it runs in generated
    code rather than in a Python worker.
    """
    spark.sql(MINUTE_LABEL_SQL.format(name=name))
    return name
