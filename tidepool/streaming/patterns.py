"""Consecutive failed logins detected on a stream.

A login is accepted when its time is later than the greatest time of all
earlier lines minus the delay; an accepted event can therefore still be
followed by an event with an earlier time, but never by one at or before
``max_seen - delay``.  Each micro-batch

1. accepts its lines against the stored high-water mark (per-row, in line order),
2. adds them to the buffer of events not yet released,
3. releases buffered events whose time is at or before ``max_seen - delay``
   (their neighbours can no longer change), in time order per account,
4. pairs each released event with the account's previous released event,
   carried from the batch before, and stores matches, buffer, last events and
   mark under its batch id.

A batch reads only what the batch before it stored: the mark, the buffer, and
of each account the last event that a later one can still pair with.

:meth:`ConsecutiveFailures.flush` releases what is left once the input has
ended.  Replaying a batch rewrites the same outputs.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.operators.ordering import keyed_previous, prefix_max
from tidepool.operators.parsing import parse_logins
from tidepool.sinks.keyed import latest_per_key
from tidepool.sinks.tables import carried, stored_batches, write_batch

EVENT_COLUMNS = ["line_no", "id", "state", "date"]
MATCHES_SCHEMA = "id string, first_date bigint, second_date bigint, first_line_no bigint, second_line_no bigint"


class ConsecutiveFailures:
    """``foreachBatch`` handler for two adjacent failures of an account less than ``within`` seconds apart."""

    def __init__(self, state_dir: str, delay: int = 5, within: int = 3, bucket_seconds: int = 3600):
        self.state_dir = state_dir
        self.delay = delay
        self.within = within
        self.bucket_seconds = bucket_seconds

    def _dir(self, name: str) -> str:
        return os.path.join(self.state_dir, name)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        logins = parse_logins(batch).select(*EVENT_COLUMNS)
        marks = carried(spark, self._dir("marks"), batch_id)
        prior = None if marks is None else marks.first()["mark"]
        scanned = prefix_max(logins, "date", ["line_no"], "_seen")
        seen = F.col("_seen") if prior is None else F.greatest(F.col("_seen"), F.lit(prior).cast("bigint"))
        accepted = scanned.where(~F.coalesce(F.col("date") <= seen - F.lit(self.delay), F.lit(False)))
        high = logins.agg(F.max("date").alias("m")).first()["m"]
        mark = prior if high is None else (high if prior is None else max(prior, high))
        self._step(spark, accepted.select(*EVENT_COLUMNS), batch_id, None if mark is None else mark - self.delay)
        write_batch(spark.createDataFrame([(mark,)], "mark bigint"), self._dir("marks"), batch_id)

    def flush(self, spark: SparkSession) -> None:
        """Release every buffered event, once the input has ended."""
        self._step(spark, None, max(stored_batches(spark, self._dir("marks")), default=-1) + 1, None)

    def _step(self, spark: SparkSession, accepted: DataFrame | None, batch_id: int, release_upto) -> None:
        kept = carried(spark, self._dir("buffer"), batch_id)
        pool = accepted
        if kept is not None:
            pool = kept if pool is None else pool.unionByName(kept)
        if pool is None:
            return
        pool = pool.persist()
        try:
            if release_upto is None:
                released = pool
                remaining = pool.where(F.lit(False))
            else:
                released = pool.where(F.col("date") <= F.lit(release_upto))
                remaining = pool.where(F.col("date") > F.lit(release_upto))
            self._pair(spark, released, batch_id, release_upto)
            write_batch(remaining, self._dir("buffer"), batch_id)
        finally:
            pool.unpersist()

    def _pair(self, spark: SparkSession, released: DataFrame, batch_id: int, release_upto) -> None:
        previous = carried(spark, self._dir("last"), batch_id)
        rows = released.withColumn("_context", F.lit(False))
        if previous is not None:
            rows = rows.unionByName(previous.select(*EVENT_COLUMNS).withColumn("_context", F.lit(True)))
        paired = keyed_previous(rows, ["id"], ["date", "line_no"], ["date", "line_no", "state"], "date",
                                lookback=self.within - 1, bucket_size=self.bucket_seconds, prefix="_prev_")
        matches = paired.where(~F.col("_context") & (F.col("state") == F.lit("failure"))
                               & (F.col("_prev_state") == F.lit("failure")))
        write_batch(matches.select("id", F.col("_prev_date").alias("first_date"), F.col("date").alias("second_date"),
                                   F.col("_prev_line_no").alias("first_line_no"),
                                   F.col("line_no").alias("second_line_no")), self._dir("matches"), batch_id)
        if release_upto is not None:
            near = rows.select(*EVENT_COLUMNS).where(F.col("date") > release_upto - self.within)
            newest = latest_per_key(near, ["id"], F.struct("date", "line_no"))
            write_batch(newest.select(*EVENT_COLUMNS), self._dir("last"), batch_id)

    def matches(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(MATCHES_SCHEMA).parquet(self._dir("matches"))
