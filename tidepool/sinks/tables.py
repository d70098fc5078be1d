"""Tables held by key that micro-batches change.

Each batch stores what it changes in a folder of its own, so a batch that runs again after a
failure replaces its own changes and nothing else.  A row of the table is the merge of all
changes of its key: sums add up, and for rows that replace each other the latest wins.  Every
few batches the merged table is stored whole.  A batch then reads that snapshot and the few
changes since, however many batches there were before.
"""

from __future__ import annotations

import os
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_if_present(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None before anything was written there."""
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write ``df`` as partition ``batch_id`` of ``path``, replacing that partition only."""
    (df.withColumn("batch_id", F.lit(batch_id))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_id").parquet(path))


def batch_dir(path: str, batch_id: int) -> str:
    return os.path.join(path, f"batch_id={batch_id}")


def carried(spark: SparkSession, path: str, batch_id: int) -> DataFrame | None:
    """What the batch before ``batch_id`` stored below ``path``; None if it stored no rows."""
    return read_if_present(spark, batch_dir(path, batch_id - 1))


def _file_system(spark: SparkSession, path: str):
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop


def stored_batches(spark: SparkSession, path: str) -> list[int]:
    """Ids of the batches with a folder below ``path``, in order."""
    files, folder = _file_system(spark, path)
    if not files.exists(folder):
        return []
    names = [status.getPath().getName() for status in files.listStatus(folder)]
    return sorted(int(name.partition("=")[2]) for name in names if name.startswith("batch_id="))


def finished_batches(spark: SparkSession, path: str) -> list[int]:
    """Ids of the batches that :class:`KeyedTable` has stored completely below ``path``, in order."""
    files, _ = _file_system(spark, path)
    done = lambda i: files.exists(_file_system(spark, os.path.join(batch_dir(path, i), "_SUCCESS"))[1])
    return [i for i in stored_batches(spark, path) if done(i)]


class KeyedTable:
    """One row per key, null keys included, changed by micro-batches in the order of their ids.

    ``merges`` maps each other column to the aggregate that merges its values, such as
    ``F.sum("n")``.  To replace rows, give them an order and merge by ``F.max_by``; to delete
    them, keep a mark among the values and leave marked rows out when reading, so that an older
    change that is delivered again doesn't bring them back.
    """

    def __init__(self, path: str, keys: Sequence[str], merges: Mapping[str, Column], every: int = 8):
        self.path = path
        self.keys = list(keys)
        self.merges = dict(merges)
        self.every = every
        self._made: set[str] = set()

    @property
    def changes_dir(self) -> str:
        return os.path.join(self.path, "changes")

    @property
    def snapshots_dir(self) -> str:
        return os.path.join(self.path, "snapshots")

    def write(self, changes: DataFrame, batch_id: int) -> None:
        """Merge ``changes`` (any number of rows per key) into the table as batch ``batch_id``."""
        spark = changes.sparkSession
        self._store(self.merged(changes), batch_dir(self.changes_dir, batch_id))
        base, since = self._parts(spark, batch_id, batch_id + 1)
        if len(since) >= self.every:
            self._store(self._read(spark, base, since), batch_dir(self.snapshots_dir, batch_id + 1))
            self._drop_own(spark, base)

    def before(self, spark: SparkSession, batch_id: int) -> DataFrame | None:
        """The table as the batches before ``batch_id`` left it; None without any."""
        return self._read(spark, *self._parts(spark, batch_id, batch_id))

    def rows(self, spark: SparkSession) -> DataFrame | None:
        """The table now; None before the first batch."""
        last = finished_batches(spark, self.changes_dir)
        return self.before(spark, last[-1] + 1) if last else None

    def merged(self, rows: DataFrame) -> DataFrame:
        """One row per key."""
        return rows.groupBy(*self.keys).agg(*[merge.alias(name) for name, merge in self.merges.items()])

    def _parts(self, spark: SparkSession, newest_base: int, upto: int) -> tuple[int, list[int]]:
        """The last snapshot not after ``newest_base``, and the changes since it of batches before ``upto``."""
        base = max((i for i in finished_batches(spark, self.snapshots_dir) if i <= newest_base), default=0)
        return base, [i for i in finished_batches(spark, self.changes_dir) if base <= i < upto]

    def _read(self, spark: SparkSession, base: int, since: list[int]) -> DataFrame | None:
        paths = [batch_dir(self.snapshots_dir, base)] if base else []
        parts = [spark.read.parquet(p) for p in [*paths, *(batch_dir(self.changes_dir, i) for i in since)]]
        if len(parts) < 2:
            return parts[0] if parts else None
        return self.merged(reduce(DataFrame.unionByName, parts))

    def _store(self, rows: DataFrame, path: str) -> None:
        rows.write.mode("overwrite").parquet(path)
        self._made.add(path)

    def _drop_own(self, spark: SparkSession, base: int) -> None:
        """Delete what snapshot ``base`` replaced, as far as this object wrote it; readers may still use ``base``."""
        for path in [p for p in self._made if int(p.rpartition("=")[2]) < base]:
            files, folder = _file_system(spark, path)
            files.delete(folder, True)
            self._made.remove(path)
