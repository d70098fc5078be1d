"""Loading the shop's tables from a folder of Parquet files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def use_utc(spark: SparkSession) -> None:
    """Interpret and format times in UTC, the zone of every time in the shop's data."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<data_dir>/<name>.parquet`` (in a UTC session)."""
    use_utc(spark)
    return spark.read.parquet(table_path(data_dir, name))
