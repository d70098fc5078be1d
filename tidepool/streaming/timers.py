"""Keyed timers on a stream: an arrival record per row, and a timer record once its time has come.

Processing time is replayed from the recorded arrival time: a timer fires once an arrival at or
after its time has been seen.  Timers wait from batch to batch, and a timer is unique per key and
time, so registering it again while it waits gives one firing.  An arrival that lags behind its own
timer's time has it fire at once; none is left out, however late.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.sinks.tables import carried, stored_batches, write_batch


class ArrivalTimers:
    """``foreachBatch`` handler for rows with ``key`` and ``at``, the arrival time in whole milliseconds."""

    def __init__(self, state_dir: str, key: str, delay_ms: int = 10_000):
        self.state_dir, self.key, self.delay_ms = state_dir, key, delay_ms

    def _dir(self, name: str) -> str:
        return os.path.join(self.state_dir, name)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = batch.select(self.key, "at").where(F.col("at").isNotNull())
        marks = carried(spark, self._dir("marks"), batch_id)
        seen = rows.agg(F.max(F.unix_millis("at"))).first()[0]
        mark = max((m for m in (seen, marks and marks.first()["mark"]) if m is not None), default=None)
        self._fire(rows, batch_id, F.unix_millis("at") <= F.lit(mark).cast("bigint"))
        write_batch(spark.createDataFrame([(mark,)], "mark bigint"), self._dir("marks"), batch_id)

    def flush(self, spark: SparkSession) -> None:
        """Fire the timers that still wait, once the input has ended."""
        nothing = spark.createDataFrame([], self.records(spark).select(self.key, "at").schema)
        self._fire(nothing, max(stored_batches(spark, self._dir("marks")), default=-1) + 1, F.lit(True))

    def _fire(self, arrivals: DataFrame, batch_id: int, due) -> None:
        timers = arrivals.select(self.key, F.timestamp_millis(F.unix_millis("at") + self.delay_ms).alias("at"))
        waiting = carried(arrivals.sparkSession, self._dir("waiting"), batch_id)
        timers = (timers if waiting is None else timers.unionByName(waiting)).distinct().persist()
        try:
            fired = timers.where(due).select(self.key, F.lit("timer").alias("kind"), "at")
            write_batch(arrivals.select(self.key, F.lit("arrival").alias("kind"), "at").unionByName(fired), self._dir("records"), batch_id)
            write_batch(timers.where(~due), self._dir("waiting"), batch_id)
        finally:
            timers.unpersist()

    def records(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(self._dir("records")).drop("batch_id")
