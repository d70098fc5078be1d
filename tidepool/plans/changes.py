"""Jobs over the change-data topic of the shop database."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidepool.operators.cdc import captured, changes_of, current_state, normalize, versions
from tidepool.tables import load

GOODS_COLUMNS = {"goods_id": "string", "name": "string", "price": "int", "stock": "int", "descr": "string"}
MEMBERS_COLUMNS = {"member_id": "bigint", "level": "int", "city": "string", "nick": "string"}


def change_msgs(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "change_msgs")


def cdc_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change records as database, table, before and after images, and operation name."""
    return normalize(change_msgs(spark, data_dir))


def cdc_envelope_stream(spark: SparkSession, data_dir: str, databases: tuple[str, ...] = ("shopdb",),
                        tables: tuple[str, ...] = ("shopdb.goods",)) -> DataFrame:
    """Unchanged envelopes of the captured databases and tables."""
    return captured(change_msgs(spark, data_dir), databases, tables)


def goods_current_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current rows of the goods table after applying its change log."""
    changes = changes_of(change_msgs(spark, data_dir), "goods", "goods_id", "string")
    return current_state(changes, "goods_id", GOODS_COLUMNS)


def members_current_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current rows of the members table after applying its change log."""
    changes = changes_of(change_msgs(spark, data_dir), "members", "member_id", "bigint")
    return current_state(changes, "member_id", MEMBERS_COLUMNS)


def goods_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each goods row with the time it was valid, for looking up past prices and stock."""
    changes = changes_of(change_msgs(spark, data_dir), "goods", "goods_id", "string")
    return versions(changes, "goods_id", GOODS_COLUMNS).select(
        "goods_id", "version", "valid_from", "valid_to", "name", "price", "stock", "descr")


# Change-log results restated in DuckDB SQL over a table named change_msgs.
def _current_state_sql(table: str, key: str, key_type: str, columns: dict[str, str]) -> str:
    picks = ", ".join(f"TRY_CAST(after->>'$.{c}' AS {t}) AS {c}" for c, t in columns.items() if c != key)
    return f"""
WITH e AS (SELECT DISTINCT msg_offset, msg_key, value FROM change_msgs WHERE value IS NOT NULL),
g AS (SELECT TRY_CAST(coalesce(value->>'$.after.{key}', value->>'$.before.{key}', msg_key->>'$.{key}')
                      AS {key_type}) AS {key},
             value->>'$.op' AS op, value->'$.after' AS after, value->>'$.source.file' AS f,
             TRY_CAST(value->>'$.source.pos' AS BIGINT) AS pos, TRY_CAST(value->>'$.source.row' AS BIGINT) AS rw,
             msg_offset
      FROM e WHERE value->>'$.source.table' = '{table}'),
l AS (SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY f DESC NULLS LAST, pos DESC NULLS LAST,
                                   rw DESC NULLS LAST, msg_offset DESC) AS rk FROM g)
SELECT {key}, {picks} FROM l WHERE rk = 1 AND op <> 'd'
"""


GOODS_CURRENT_STATE_SQL = _current_state_sql(
    "goods", "goods_id", "VARCHAR", {"goods_id": "VARCHAR", "name": "VARCHAR", "price": "INTEGER",
                                     "stock": "INTEGER", "descr": "VARCHAR"})

MEMBERS_CURRENT_STATE_SQL = _current_state_sql(
    "members", "member_id", "BIGINT", {"member_id": "BIGINT", "level": "INTEGER", "city": "VARCHAR",
                                       "nick": "VARCHAR"})

CDC_ENVELOPE_STREAM_SQL = """
SELECT DISTINCT msg_offset, value FROM change_msgs
WHERE value IS NOT NULL AND value->>'$.source.db' IN ('shopdb')
  AND (value->>'$.source.db' || '.' || (value->>'$.source.table')) IN ('shopdb.goods')
"""

GOODS_HISTORY_SQL = """
WITH e AS (SELECT DISTINCT msg_offset, value FROM change_msgs WHERE value IS NOT NULL),
g AS (SELECT coalesce(value->>'$.after.goods_id', value->>'$.before.goods_id') AS goods_id, value->>'$.op' AS op,
             value->'$.after' AS after, value->>'$.source.file' AS f, CAST(value->>'$.source.pos' AS BIGINT) AS pos,
             CAST(value->>'$.source.row' AS BIGINT) AS rw, CAST(value->>'$.source.ts_ms' AS BIGINT) AS ms, msg_offset
      FROM e WHERE value->>'$.source.table' = 'goods'),
o AS (SELECT * FROM g QUALIFY row_number() OVER (PARTITION BY goods_id, f, pos, rw ORDER BY msg_offset) = 1),
v AS (SELECT *, count(*) FILTER (op <> 'd') OVER w AS version, lead(ms) OVER w AS next_ms
      FROM o WINDOW w AS (PARTITION BY goods_id ORDER BY f, pos, rw))
SELECT goods_id, version, make_timestamp(ms * 1000) AS valid_from, make_timestamp(next_ms * 1000) AS valid_to,
       after->>'$.name' AS name, TRY_CAST(after->>'$.price' AS INTEGER) AS price,
       TRY_CAST(after->>'$.stock' AS INTEGER) AS stock, after->>'$.descr' AS descr
FROM v WHERE op <> 'd'
"""
