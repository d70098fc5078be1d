"""Event-time windows, watermarks and lateness.

The watermark a row meets is fixed per row, independent of how input is cut
into micro-batches: the greatest event time among rows that arrived earlier,
minus the allowed delay (and an optional extra millisecond).  A row is late
when its window has closed, i.e. ``window_end - 1 ms <= watermark``; a row
behind the watermark whose window is still open is on time.  Late rows are
tagged, never silently dropped, so a job can route them to a second output.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidepool.functions.time import window_start_ms
from tidepool.operators.ordering import prefix_max


def with_watermark(df: DataFrame, event_ms: str, order_by: Sequence[str], delay_ms: int,
                   out: str = "watermark", minus_ms: int = 0, num_buckets: int | None = None,
                   boundary_source: DataFrame | None = None) -> DataFrame:
    """Add the watermark each row met on arrival (null for the first row)."""
    scanned = prefix_max(df, event_ms, order_by, "_max_before", inclusive=False, num_buckets=num_buckets,
                         boundary_source=boundary_source)
    return scanned.withColumn(out, F.col("_max_before") - F.lit(delay_ms + minus_ms)).drop("_max_before")


def tumbling(df: DataFrame, event_ms: str, size_ms: int) -> DataFrame:
    """Add ``window_start_ms`` and ``window_end_ms`` of the epoch-aligned tumbling window."""
    start = window_start_ms(F.col(event_ms), size_ms)
    return df.withColumn("window_start_ms", start).withColumn("window_end_ms", start + F.lit(size_ms))


def sliding(df: DataFrame, event_ms: str, size_ms: int, slide_ms: int) -> DataFrame:
    """One row per (row, window) for epoch-aligned windows of ``size_ms`` every ``slide_ms``."""
    if size_ms % slide_ms:
        raise ValueError("size must be a multiple of slide")
    last = window_start_ms(F.col(event_ms), slide_ms)
    starts = F.sequence(last - F.lit(size_ms - slide_ms), last, F.lit(slide_ms).cast("bigint"))
    out = df.withColumn("window_start_ms", F.explode(starts))
    return out.withColumn("window_end_ms", F.col("window_start_ms") + F.lit(size_ms))


def late_flag(watermark: str | Column = "watermark", window_end_ms: str | Column = "window_end_ms") -> Column:
    """True when the window had closed for the row's watermark."""
    wm = F.col(watermark) if isinstance(watermark, str) else watermark
    end = F.col(window_end_ms) if isinstance(window_end_ms, str) else window_end_ms
    return F.coalesce(end - F.lit(1) <= wm, F.lit(False))


def top_n(df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column], n: int,
          rank_col: str = "rank") -> DataFrame:
    """Keep the first ``n`` rows of each group in ``order_by`` with a 1-based rank.

    ``order_by`` should be total within a group so ranks are deterministic;
    Spark plans the filter on ``row_number`` as a per-group limit before the
    final window.
    """
    w = Window.partitionBy(*group_by).orderBy(*order_by)
    ranked = df.withColumn(rank_col, F.row_number().over(w))
    return ranked.where(F.col(rank_col) <= n).withColumn(rank_col, F.col(rank_col).cast("int"))
