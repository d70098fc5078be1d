"""Keyed upserts into relational tables.

Spark's JDBC writer only appends or overwrites.  An upsert is done in two
steps: the batch is written in parallel to a staging table, then one
``MERGE`` statement replaces the stored row of every key in the batch and
inserts the new keys.  The stored value is replaced, never added to, so
writing the same batch twice leaves the table unchanged.  Keys that are null
match each other.  Each batch must hold at most one row per key;
:func:`latest_per_key` reduces it first.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.sources.jdbc import append, connection


def latest_per_key(batch: DataFrame, keys: Sequence[str], order: Column) -> DataFrame:
    """The row with the greatest ``order`` for each key (a map-side-combined aggregate)."""
    others = [c for c in batch.columns if c not in keys]
    best = batch.groupBy(*keys).agg(F.max_by(F.struct(*others), order).alias("_latest"))
    return best.select(*keys, *[F.col(f"_latest.{c}").alias(c) for c in others])


def _quote(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'


def merge_statement(target: str, staging: str, keys: Sequence[str], columns: Sequence[str], deleted: str | None = None) -> str:
    """Standard SQL ``MERGE`` replacing matched rows and inserting the rest.

    Rows of ``staging`` whose column ``deleted`` is true remove the stored row instead.
    """
    on = " AND ".join(f"(t.{_quote(k)} = s.{_quote(k)} OR (t.{_quote(k)} IS NULL AND s.{_quote(k)} IS NULL))" for k in keys)
    values = [c for c in columns if c not in keys]
    update = ", ".join(f"{_quote(c)} = s.{_quote(c)}" for c in values)
    cols = ", ".join(_quote(c) for c in columns)
    src = ", ".join(f"s.{_quote(c)}" for c in columns)
    matched = f" WHEN MATCHED THEN UPDATE SET {update}" if update else ""
    gone = f" WHEN MATCHED AND s.{_quote(deleted)} THEN DELETE" if deleted else ""
    new = f"NOT MATCHED AND NOT s.{_quote(deleted)}" if deleted else "NOT MATCHED"
    return (f"MERGE INTO {target} t USING {staging} s ON {on}{gone}{matched}"
            f" WHEN {new} THEN INSERT ({cols}) VALUES ({src})")


def jdbc_upsert(batch: DataFrame, url: str, table: str, keys: Sequence[str],
                column_types: str | None = None, properties: dict | None = None, deleted: str | None = None) -> None:
    """Upsert ``batch`` (one row per key) into ``table`` keyed by ``keys``.

    ``deleted`` names a boolean column, never null, that marks keys to remove; it isn't stored.

    ``column_types`` gives database types for the key columns (for example
    ``"domain VARCHAR(512)"``), since text keys must be comparable.
    """
    spark = batch.sparkSession
    staging = f"STAGE_{uuid.uuid4().hex[:16].upper()}"
    stored = batch.drop(deleted) if deleted else batch
    append(stored.limit(0), url, table, column_types=column_types, properties=properties)
    append(batch, url, staging, column_types=column_types, properties=properties)
    with connection(spark, url, properties) as conn:
        st = conn.createStatement()
        try:
            st.executeUpdate(merge_statement(table, staging, keys, stored.columns, deleted))
            st.executeUpdate(f"DROP TABLE {staging}")
        finally:
            st.close()
