"""Order-dependent jobs whose keyed state is carried across micro-batches.

A batch reads one row per key of what earlier batches left (see
:class:`~tidepool.sinks.tables.KeyedTable`), never their rows.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.operators.aggregates import count_window_pairs
from tidepool.operators.ordering import keyed_running_sum, prefix_max, range_bucketed
from tidepool.sinks.files import in_files
from tidepool.sinks.tables import KeyedTable, carried, write_batch


def with_earlier(rows: DataFrame, table: KeyedTable, batch_id: int, types: dict[str, str]) -> DataFrame:
    """Add the columns ``types`` of the row that ``table`` had for each row's key before this batch (null if none)."""
    before = table.before(rows.sparkSession, batch_id)
    if before is None:
        return rows.withColumns({name: F.lit(None).cast(kind) for name, kind in types.items()})
    same = [rows[k].eqNullSafe(before[k]) for k in table.keys]
    return rows.join(before, same, "left").select(*[rows[c] for c in rows.columns], *[before[name] for name in types])


class RunningKeyedTotals:
    """``foreachBatch`` handler: each row with its key's running total so far, across batches.

    Totals before the batch come from a table with one row per key; inside the batch a keyed
    running sum (split over order buckets) adds to them.  ``value=None`` counts rows.
    ``first_of`` maps output names to columns whose value at the key's first row ever is attached.
    Emitted rows and totals are stored by batch id, so a replay overwrites.
    """

    def __init__(self, state_dir: str, key: str, order_by: Sequence[str], out: str = "count",
                 value: str | None = None, first_of: dict[str, str] | None = None):
        self.key = key
        self.order_by = list(order_by)
        self.out = out
        self.value = value
        self.first_of = dict(first_of or {})
        self.emitted_dir = os.path.join(state_dir, "emitted")
        firsts = {f"_first_{i}": F.min(f"_first_{i}") for i in range(len(self.first_of))}
        self.totals = KeyedTable(os.path.join(state_dir, "totals"), [key], {"_total": F.sum("_total")} | firsts)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        value = F.lit(1) if self.value is None else F.col(self.value)
        ranged = range_bucketed(batch, self.order_by, bucket_col="_order_bucket")
        running = keyed_running_sum(ranged, [self.key], self.order_by, value, "_in_batch", F.col("_order_bucket"),
                                    first_of={f"_now_{i}": c for i, c in enumerate(self.first_of.values())})
        own = batch.groupBy(self.key).agg(F.sum(value).alias("_total"), *[
            F.min(F.struct(*self.order_by, F.col(c).alias("v"))).alias(f"_first_{i}") for i, c in enumerate(self.first_of.values())])
        types = {name: kind for name, kind in own.dtypes if name != self.key}
        joined = with_earlier(running, self.totals, batch_id, types)
        total = F.coalesce(F.col("_total"), F.lit(0)) + F.col("_in_batch")
        firsts = {name: F.coalesce(F.col(f"_first_{i}.v"), F.col(f"_now_{i}")) for i, name in enumerate(self.first_of)}
        emitted = joined.withColumns({self.out: total.cast("bigint") if self.value is None else total} | firsts)
        write_batch(emitted.drop("_in_batch", "_order_bucket", *types, *[f"_now_{i}" for i in range(len(firsts))]), self.emitted_dir, batch_id)
        self.totals.write(own, batch_id)

    def emitted(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(self.emitted_dir).drop("batch_id")


class RunningPairs:
    """``foreachBatch`` handler: sums of every two consecutive rows of a key, pairs spanning batches.

    A key's row without a partner waits for the next batch, and its number of pairs so far is
    kept.  The batch itself is paired by the scan that the batch jobs use, so that a hot key is
    spread over many tasks.  Results: ``key, group_no, group_sum``.
    """

    def __init__(self, state_dir: str, key: str, order_by: Sequence[str], value: str):
        self.key, self.order_by, self.value = key, list(order_by), value
        self.waiting_dir = os.path.join(state_dir, "waiting")
        self.pairs_dir = os.path.join(state_dir, "pairs")
        self.counts = KeyedTable(os.path.join(state_dir, "counts"), [key], {"_pairs": F.sum("_pairs")})

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(self.key, self.value, *self.order_by)
        waiting = carried(batch.sparkSession, self.waiting_dir, batch_id)
        if waiting is not None:
            rows = rows.unionByName(waiting)
        rows = rows.persist()
        try:
            pairs = count_window_pairs(rows, self.key, self.order_by, self.value)
            numbered = with_earlier(pairs, self.counts, batch_id, {"_pairs": "bigint"})
            write_batch(numbered.select(self.key, (F.col("group_no") + F.coalesce("_pairs", F.lit(0))).alias("group_no"), "group_sum"),
                        self.pairs_dir, batch_id)
            last = F.max_by(F.struct(self.value, *self.order_by), F.struct(*self.order_by))
            by_key = rows.groupBy(self.key).agg(F.count("*").alias("n"), last.alias("last"))
            write_batch(by_key.where("n % 2 = 1").select(self.key, "last.*"), self.waiting_dir, batch_id)
            self.counts.write(by_key.select(self.key, F.floor(F.col("n") / 2).alias("_pairs")), batch_id)
        finally:
            rows.unpersist()

    def pairs(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(self.pairs_dir).drop("batch_id")


class RunningLeader:
    """``foreachBatch`` handler: after every row, the most frequent key so far and its count.

    Each batch starts from the counts by key and the leader that earlier batches left; a keyed
    running count and a running maximum of ``(count, order, key)`` continue them, so ties go to
    the key that reached the count last.  Lines ``(key,count)`` are written as text under the
    batch id, in files of about ``roll_bytes``.
    """

    def __init__(self, state_dir: str, key: str, order_col: str, roll_bytes: int = 1024 * 1024):
        self.state_dir = state_dir
        self.key = key
        self.order_col = order_col
        self.roll_bytes = roll_bytes
        self.totals = KeyedTable(self._dir("totals"), [key], {"_total": F.sum("_total")})

    def _dir(self, name: str) -> str:
        return os.path.join(self.state_dir, name)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = batch.where(F.col(self.key).isNotNull()).select(self.order_col, self.key)
        ranged = range_bucketed(rows, [self.order_col], bucket_col="_order_bucket")
        running = keyed_running_sum(ranged, [self.key], [self.order_col], F.lit(1), "_in_batch",
                                    F.col("_order_bucket")).drop("_order_bucket")
        counted = with_earlier(running, self.totals, batch_id, {"_total": "bigint"}).withColumn(
            "n", (F.coalesce("_total", F.lit(0)) + F.col("_in_batch")).cast("bigint"))
        place = F.struct("n", self.order_col, self.key)
        best = prefix_max(counted, place, [self.order_col], "_best", inclusive=True)
        leaders = carried(spark, self._dir("leaders"), batch_id)
        leader = F.max("_best")
        if leaders is not None and (prior := leaders.first()["leader"]) is not None:
            kind = counted.select(place.alias("p")).schema["p"].dataType
            before = F.struct(*[F.lit(prior[f.name]).cast(f.dataType).alias(f.name) for f in kind.fields])
            best = best.withColumn("_best", F.greatest("_best", before))
            leader = F.coalesce(leader, before)
        lines = best.select(F.concat(F.lit("("), F.col(f"_best.{self.key}"), F.lit(","),
                                     F.col("_best.n").cast("string"), F.lit(")")).alias("value"))
        (in_files(lines, self.roll_bytes).withColumn("batch_id", F.lit(batch_id))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id", "file").text(self._dir("lines")))
        self.totals.write(rows.groupBy(self.key).agg(F.count("*").alias("_total")), batch_id)
        write_batch(best.agg(leader.alias("leader")), self._dir("leaders"), batch_id)

    def lines(self, spark: SparkSession) -> DataFrame:
        return spark.read.text(self._dir("lines")).select(F.col("value").alias("line"))
