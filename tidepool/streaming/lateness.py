"""Event-time windows over a stream with per-row watermarks and a late-row output.

Spark's own watermark advances once per micro-batch, so a row that arrives
just after a window should have closed may still be counted.  The jobs here
give every row the watermark it would meet arriving alone: the greatest
event time of all earlier rows minus the delay.  Each micro-batch

1. reads the high-water mark that the batch before it left,
2. scans its own rows in arrival order, seeded with that mark,
3. merges its aggregates into what is kept by key and window, and stores its late rows,
4. stores its new high-water mark.

All of it is stored by batch id and overwritten on replay, so a batch that
runs twice after a failure leaves the same result as one that ran once.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.operators.ordering import prefix_max
from tidepool.operators.windows import late_flag, sliding, tumbling
from tidepool.sinks.tables import KeyedTable, carried, stored_batches, write_batch


class LateAwareWindows:
    """``foreachBatch`` handler: a table of tumbling (or sliding) windows, with per-row lateness.

    ``aggregate`` turns a batch's rows (with ``late`` and the window bounds) into one row per key
    and ``window_start_ms``; ``merges`` says how to merge such rows of several batches.
    """

    def __init__(self, state_dir: str, event_ms: str, order_by: Sequence[str], size_ms: int, delay_ms: int,
                 aggregate: Callable[[DataFrame], DataFrame], keys: Sequence[str], merges: Mapping[str, Column],
                 slide_ms: int | None = None, minus_ms: int = 0):
        self.state_dir = state_dir
        self.event_ms = event_ms
        self.order_by = list(order_by)
        self.size_ms = size_ms
        self.behind_ms = delay_ms + minus_ms
        self.aggregate = aggregate
        self.slide_ms = slide_ms
        self.table = KeyedTable(os.path.join(state_dir, "table"), [*keys, "window_start_ms"], merges)

    @property
    def marks_dir(self) -> str:
        return os.path.join(self.state_dir, "marks")

    @property
    def late_dir(self) -> str:
        return os.path.join(self.state_dir, "late")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        marks = carried(spark, self.marks_dir, batch_id)
        prior = None if marks is None else marks.first()["mark"]
        rows = batch.where(F.col(self.event_ms).isNotNull())
        scanned = prefix_max(rows, self.event_ms, self.order_by, "_seen_before")
        seen = F.greatest(F.col("_seen_before"), F.lit(prior).cast("bigint")) if prior is not None \
            else F.col("_seen_before")
        marked = scanned.withColumn("watermark", seen - F.lit(self.behind_ms)).drop("_seen_before")
        windowed = (sliding(marked, self.event_ms, self.size_ms, self.slide_ms) if self.slide_ms
                    else tumbling(marked, self.event_ms, self.size_ms))
        tagged = windowed.withColumn("late", late_flag()).persist()
        try:
            high = rows.agg(F.max(self.event_ms).alias("m")).first()["m"]
            mark = high if prior is None else (prior if high is None else max(prior, high))
            self.keep(self.aggregate(tagged), batch_id, None if mark is None else mark - self.behind_ms)
            write_batch(tagged.where(F.col("late")).drop("late"), self.late_dir, batch_id)
            write_batch(spark.createDataFrame([(mark,)], "mark bigint"), self.marks_dir, batch_id)
        finally:
            tagged.unpersist()

    def keep(self, windows: DataFrame, batch_id: int, watermark: int | None) -> None:
        """Merge a batch's ``windows`` into the table; ``watermark`` is the one that the next row will meet."""
        self.table.write(windows, batch_id)

    def late_rows(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(self.late_dir)


class ClosingWindows(LateAwareWindows):
    """As :class:`LateAwareWindows`, but each window is emitted once, when no row can enter it any more.

    Only open windows are kept from batch to batch.  ``outputs`` maps names to functions of the
    windows that a batch closes, all keys of a window together; each result is stored under its name.
    """

    def __init__(self, *args, outputs: Mapping[str, Callable[[DataFrame], DataFrame]], **options):
        super().__init__(*args, **options)
        self.outputs = dict(outputs)

    @property
    def open_dir(self) -> str:
        return os.path.join(self.state_dir, "open")

    def keep(self, windows: DataFrame, batch_id: int, watermark: int | None) -> None:
        still_open = carried(windows.sparkSession, self.open_dir, batch_id)
        both = windows if still_open is None else windows.unionByName(still_open)
        self._emit(self.table.merged(both), batch_id, late_flag(F.lit(watermark).cast("bigint"), F.col("window_start_ms") + self.size_ms))

    def flush(self, spark: SparkSession) -> None:
        """Emit the windows still open, once the input has ended.  If it goes on after all, the next batch takes this back."""
        batch_id = max(stored_batches(spark, self.marks_dir), default=-1) + 1
        still_open = carried(spark, self.open_dir, batch_id)
        if still_open is not None:
            self._emit(still_open, batch_id, F.lit(True))

    def _emit(self, windows: DataFrame, batch_id: int, closed: Column) -> None:
        windows = windows.persist()
        try:
            for name, of in self.outputs.items():
                write_batch(of(windows.where(closed)), os.path.join(self.state_dir, name), batch_id)
            write_batch(windows.where(~closed), self.open_dir, batch_id)
        finally:
            windows.unpersist()

    def emitted(self, spark: SparkSession, name: str) -> DataFrame:
        return spark.read.parquet(os.path.join(self.state_dir, name)).drop("batch_id")
