"""Replayable file sources: a table cut into files in arrival order and read back as a stream."""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.operators.ordering import range_bucketed


def write_replay_files(df: DataFrame, order_by: Sequence[str], num_files: int, path: str) -> list[str]:
    """Cut ``df`` into ``num_files`` consecutive ranges of ``order_by`` and write one folder each.

    Folder ``part-00000`` holds the earliest rows, each folder in a single
    file, so a stream reading one file per trigger replays the table in
    arrival order.  Returns the folders in order.
    """
    tagged = range_bucketed(df, order_by, num_files, bucket_col="_replay_part")
    folders = []
    for i in range(num_files):
        folder = os.path.join(path, f"part-{i:05d}")
        part = tagged.where(F.col("_replay_part") == i).drop("_replay_part")
        part.coalesce(1).write.mode("errorifexists").parquet(folder)
        folders.append(folder)
    return folders


def file_stream(spark: SparkSession, path: str, schema, files_per_trigger: int = 1) -> DataFrame:
    """Stream the Parquet files under ``path`` (recursively), ``files_per_trigger`` per micro-batch."""
    return (spark.readStream.schema(schema)
            .option("maxFilesPerTrigger", files_per_trigger)
            .option("recursiveFileLookup", "true")
            .option("pathGlobFilter", "*.parquet")
            .parquet(path))
