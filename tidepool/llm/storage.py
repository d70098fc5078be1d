"""Intermediate tables in the shared folder, which outlive the executors that wrote them."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tidepool.session import fresh_dir


def saved(rows: DataFrame, name: str) -> DataFrame:
    """Write ``rows`` to a new folder below ``spark.checkpoint.dir`` and read them back."""
    path = fresh_dir(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
