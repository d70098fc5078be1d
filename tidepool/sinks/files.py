"""Text-file sinks: bucketed archives and rolling part files.

Spark's file writers roll part files by row count.  Lines that are to roll by
size are numbered by file first.  In archives, with a folder for each minute, a
row limit from the average line size keeps files small.  Streaming writes finish
their files with the micro-batch, so the trigger interval bounds a file's age and a
restart neither loses nor repeats lines.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.session import bucket_count, ship_with_tasks

ship_with_tasks(sys.modules[__name__])

ROLL_BYTES = 4 * 1024 * 1024
ESCAPE = "\x1b"


def one_line(value: Column) -> Column:
    """``value`` as a single line: a line feed becomes escape and ``n``, an escape becomes escape and ``x``."""
    return F.replace(F.replace(value, F.lit(ESCAPE), F.lit(ESCAPE + "x")), F.lit("\n"), F.lit(ESCAPE + "n"))


def from_one_line(line: Column) -> Column:
    """What :func:`one_line` was given."""
    return F.replace(F.replace(line, F.lit(ESCAPE + "n"), F.lit("\n")), F.lit(ESCAPE + "x"), F.lit(ESCAPE))


def rows_per_file(avg_line_bytes: float, roll_bytes: int = ROLL_BYTES) -> int:
    """Row limit that keeps part files near ``roll_bytes``."""
    return max(1, int(roll_bytes // max(1.0, avg_line_bytes + 1)))


def write_bucketed_text(rows: DataFrame, path: str, bucket_col: str = "bucket", value_col: str = "value",
                        spread_by: tuple[str, ...] = (), boundary_source: DataFrame | None = None,
                        avg_line_bytes: float = 512.0, roll_bytes: int = ROLL_BYTES) -> None:
    """Write ``value_col`` as UTF-8 lines under ``path/<bucket_col>=<bucket>/``.

    With ``spread_by`` (an order the buckets follow, such as arrival time)
    rows are cut into similar-sized ranges of that order and each range goes
    to its own writer: a bucket folder gets few files, and a bucket holding a
    large share of the rows is still split over several writers.  Range
    boundaries come from ``boundary_source`` when given (see
    :func:`tidepool.operators.ordering.range_bucketed`).  Without it rows are
    hashed on the bucket.  Part files roll at roughly ``roll_bytes``.
    """
    from tidepool.operators.ordering import range_bucketed
    writers = bucket_count(rows.sparkSession)
    if spread_by:
        ranged = range_bucketed(rows, spread_by, writers, "_writer", boundary_source=boundary_source)
        placed = ranged.repartitionById(writers, F.col("_writer"))
    else:
        placed = rows.repartition(writers, bucket_col)
    (placed.sortWithinPartitions(bucket_col)
     .select(bucket_col, one_line(F.col(value_col)).alias("value"))
     .write.mode("errorifexists").option("lineSep", "\n")
     .option("maxRecordsPerFile", rows_per_file(avg_line_bytes, roll_bytes))
     .partitionBy(bucket_col)
     .text(path))


def read_bucketed_text(spark: SparkSession, path: str, bucket_col: str = "bucket") -> DataFrame:
    """Read an archive written by :func:`write_bucketed_text` as ``bucket, value`` rows."""
    df = (spark.read.schema(f"value string, {bucket_col} string")
          .option("basePath", path).option("lineSep", "\n").text(path))
    return df.select(bucket_col, from_one_line(F.col("value")).alias("value"))


def in_files(lines: DataFrame, roll_bytes: int = 1024 * 1024) -> DataFrame:
    """``value`` and the number ``file`` of the file, among those of its task, that each line belongs in.

    A task's next file begins with the first line after each multiple of ``roll_bytes``.  Write the result with ``partitionBy("file")``.
    """
    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        written = 0
        for batch in batches:
            sizes = pc.fill_null(pc.binary_length(batch.column(0)), 0).to_numpy(zero_copy_only=False).astype(np.int64) + 1
            ends = written + np.cumsum(sizes)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array((ends - sizes) // roll_bytes)], ["value", "file"])
            written = int(ends[-1]) if len(ends) else written

    return lines.select("value").mapInArrow(number, "value string, file long")


def write_lines(lines: DataFrame, path: str, line_col: str = "line", roll_bytes: int = 1024 * 1024) -> None:
    """Write one text line per row into part files that exceed ``roll_bytes`` by less than a line."""
    (in_files(lines.select(one_line(F.col(line_col)).alias("value")), roll_bytes)
     .write.mode("errorifexists").option("lineSep", "\n").partitionBy("file").text(path))


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.text(path, lineSep="\n").select(from_one_line(F.col("value")).alias("line"))
