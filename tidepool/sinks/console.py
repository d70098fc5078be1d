"""Printing results, for inspection."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled(df: DataFrame, label: str | None) -> DataFrame:
    """Prefix every row with ``label`` (as the first column) when given."""
    return df if label is None else df.select(F.lit(label).alias("label"), "*")


def show(df: DataFrame, label: str | None = None, rows: int = 20) -> None:
    """Print the first ``rows`` rows of a bounded result."""
    labelled(df, label).show(rows, truncate=False)


def start_console(df: DataFrame, label: str | None = None, output_mode: str = "append", checkpoint: str | None = None):
    """Print every micro-batch of a stream."""
    writer = labelled(df, label).writeStream.format("console").outputMode(output_mode).option("truncate", "false")
    if checkpoint:
        writer = writer.option("checkpointLocation", checkpoint)
    return writer.start()
