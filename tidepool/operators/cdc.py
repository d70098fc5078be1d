"""Change-data capture: normalising change envelopes and applying them to keyed state.

A change envelope carries ``before`` and ``after`` row images, ``op``
(``r`` snapshot read, ``c`` create, ``u`` update, ``d`` delete) and a
``source`` block whose binlog position ``(file, pos, row)`` orders the
changes of a table.  Null values are tombstones that follow deletes.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidepool.functions import json as J
from tidepool.operators.parsing import one_per_offset, rows_where

# Operation codes of the change envelope and the names they are reported under.
OPERATION_NAMES = {"r": "READ", "c": "CREATE", "u": "UPDATE", "d": "DELETE"}


def envelopes(msgs: DataFrame) -> DataFrame:
    """One row per non-tombstone message: ``msg_offset, topic, msg_key, value, _v`` (variant)."""
    live = one_per_offset(msgs).where(F.col("value").isNotNull())
    return live.withColumn("_v", J.parse("value"))


def normalize(msgs: DataFrame) -> DataFrame:
    """``msg_offset, db, table, before, after, op`` for every change message.

    ``db`` and ``table`` are the second and third dot-separated parts of the
    topic; absent or null images become ``{}``; null fields inside images
    are kept.
    """
    env = envelopes(msgs)
    parts = F.split(F.col("topic"), r"\.", -1)
    op_code = J.text(F.col("_v"), "op")
    op_name = F.lit(None).cast("string")
    for code, name in reversed(list(OPERATION_NAMES.items())):
        op_name = F.when(op_code == F.lit(code), F.lit(name)).otherwise(op_name)
    return env.select(
        "msg_offset",
        F.try_element_at(parts, F.lit(2)).alias("db"),
        F.try_element_at(parts, F.lit(3)).alias("table"),
        J.object_text(F.col("_v"), "before").alias("before"),
        J.object_text(F.col("_v"), "after").alias("after"),
        op_name.alias("op"),
    )


def _kept_envelopes(msgs: DataFrame, columns, keep) -> DataFrame:
    """Decoded ``columns`` of the envelopes to ``keep``, redeliveries dropped; others aren't shuffled."""
    staged = msgs.where(F.col("value").isNotNull()).select(
        "msg_offset", "msg_key", "value", J.parse("value").alias("_v"))
    v = F.col("_v")
    decoded = staged.select("msg_offset", *columns(v), keep(v).alias("_keep"))
    return rows_where(decoded, F.col("_keep"), *decoded.drop("_keep").columns).distinct()


def captured(msgs: DataFrame, databases: Sequence[str], tables: Sequence[str]) -> DataFrame:
    """Envelopes of the listed databases and ``db.table`` names, passed through unchanged."""
    def keep(v):
        db = J.value_at(v, "source.db", "string")
        table = J.value_at(v, "source.table", "string")
        return F.coalesce(db.isin(*databases) & F.concat(db, F.lit("."), table).isin(*tables), F.lit(False))
    return _kept_envelopes(msgs, lambda v: [F.col("value")], keep)


def changes_of(msgs: DataFrame, table: str, key: str, key_type: str) -> DataFrame:
    """The changes of one table: key, operation, after image (JSON text), binlog position and time in ms."""
    def columns(v):
        key_value = F.coalesce(
            J.value_at(v, f"after.{key}", key_type),
            J.value_at(v, f"before.{key}", key_type),
            F.try_variant_get(F.try_parse_json(F.col("msg_key")), f"$.{key}", key_type),
        )
        return [key_value.alias(key), J.text(v, "op").alias("op"), F.to_json(J.field(v, "after")).alias("after"),
                J.value_at(v, "source.ts_ms", "bigint").alias("changed_ms"),
                F.struct(J.value_at(v, "source.file", "string").alias("file"),
                         J.value_at(v, "source.pos", "bigint").alias("pos"),
                         J.value_at(v, "source.row", "bigint").alias("row"),
                         F.col("msg_offset").alias("offset")).alias("position")]

    def keep(v):
        return F.coalesce(J.value_at(v, "source.table", "string") == F.lit(table), F.lit(False))

    return _kept_envelopes(msgs, columns, keep).drop("msg_offset")


def current_state(changes: DataFrame, key: str, columns: Mapping[str, str]) -> DataFrame:
    """Rows left after applying ``changes`` in binlog order: the last change per key decides.

    ``r``, ``c`` and ``u`` leave the after image (JSON text); ``d`` removes the row.
    Applying a change twice gives the same result.  ``columns`` maps the
    image fields to their types.
    """
    last = changes.groupBy(key).agg(F.max_by(F.struct("op", "after"), "position").alias("_last"))
    return row_images(last.select(key, "_last.*"), key, columns)


def row_images(last: DataFrame, key: str, columns: Mapping[str, str]) -> DataFrame:
    """The rows that each key's last change (``op`` and ``after``) leaves."""
    alive = last.where(F.col("op") != F.lit("d")).select(key, F.try_parse_json("after").alias("_image"))
    return alive.select(*_image_columns(key, columns))


def _image_columns(key: str, columns: Mapping[str, str]) -> list[Column]:
    """``columns`` read from the row image in ``_image``; the key is a column of its own."""
    return [(F.col(key) if name == key else F.try_variant_get("_image", f"$.{name}", dtype)).cast(dtype).alias(name)
            for name, dtype in columns.items()]


def versions(changes: DataFrame, key: str, columns: Mapping[str, str], slot_bytes: int = 1 << 24) -> DataFrame:
    """Every version of each row: ``version`` (from 1), ``valid_from``, ``valid_to`` and its ``columns``.

    A version ends at the key's next change, a deletion included; the newest of a row that still
    exists has no end.  Changes at one binlog position are one change.  The log is cut into slots of
    ``slot_bytes`` and versions are counted slot by slot, so a row that changes very often is spread
    over many tasks; only one summary per key and slot is looked at across slots.
    """
    place = F.struct("position.file", "position.pos", "position.row")
    once = changes.groupBy(key, place.alias("at")).agg(
        F.min_by(F.struct("op", "after", "changed_ms"), "position.offset").alias("_change"))
    slotted = once.select(
        key, "at", "_change.*", F.struct("at.file", F.floor(F.col("at.pos") / slot_bytes).alias("part")).alias("_slot"))
    is_version = F.coalesce(F.col("op") != F.lit("d"), F.lit(True))

    in_slot = Window.partitionBy(key, "_slot").orderBy("at")
    counted = slotted.withColumn("_number", F.count_if(is_version).over(in_slot)).withColumn(
        "_next", F.lead(F.struct("changed_ms")).over(in_slot)).where(is_version)

    summaries = slotted.groupBy(key, "_slot").agg(
        F.count_if(is_version).alias("n"), F.min_by(F.struct("changed_ms"), "at").alias("first"))
    of_key = Window.partitionBy(key).orderBy("_slot")
    around = summaries.select(
        F.col(key).alias("_key"), F.col("_slot").alias("_key_slot"),
        F.coalesce(F.sum("n").over(of_key.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_before"),
        F.lead("first").over(of_key).alias("_next_slot"))
    joined = counted.join(around, F.col(key).eqNullSafe(F.col("_key")) & F.col("_slot").eqNullSafe(F.col("_key_slot")))
    return joined.withColumn("_image", F.try_parse_json("after")).select(
        (F.col("_before") + F.col("_number")).alias("version"),
        F.timestamp_millis("changed_ms").alias("valid_from"),
        F.timestamp_millis(F.coalesce("_next", "_next_slot")["changed_ms"]).alias("valid_to"),
        *_image_columns(key, columns))
