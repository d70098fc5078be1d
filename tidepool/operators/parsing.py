"""Decoding raw topic messages and log lines into typed rows.

Topic tables hold one row per delivery; a redelivered message repeats with
the same ``msg_offset``.  Decoders project to the few columns a job needs
first and drop redeliveries afterwards, so the de-duplication shuffle moves
narrow rows instead of raw message text.

Each message is parsed once into a variant.  Rows are then emitted by a
generator that gives none for a message that is invalid or not asked for.  A
filter in its place would be pushed beneath the parse by the optimizer and parse
the message again for every field it tests; a generator stays where it is, so
only wanted rows reach the de-duplication shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.functions import json as J
from tidepool.functions.text import field_at, is_integer_text, java_split, java_trim


def one_per_offset(df: DataFrame) -> DataFrame:
    """Keep one row per message.

    Redelivered copies share ``msg_offset`` and are identical, so after any
    row-wise projection they stay identical and grouping on all columns
    keeps exactly one.  The grouping runs as a hash aggregate combined
    map-side, and the optimizer cannot prune its columns differently in
    different branches of a plan, which lets branches share its shuffle.
    """
    return df.distinct()


def rows_where(decoded: DataFrame, keep: Column, *columns: str) -> DataFrame:
    """``columns`` of the decoded rows for which ``keep`` is true, without a filter (see above)."""
    return decoded.select(F.inline(F.when(keep, F.array(F.struct(*columns)))))


# ---------------------------------------------------------------- app events

APP_EVENT_COLUMNS = [
    "msg_offset", "device", "device_type", "os", "event", "net", "channel", "uid", "nu", "ip", "time",
    "version", "product_name", "product_category",
]


def decode_app_events(msgs: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed app events of every delivery, with ``_ok`` marking valid messages (no de-duplication).

    A message is invalid when its value is null, empty or not a JSON object,
    or when ``time`` or ``nu`` is present, not null, and neither a JSON
    integer nor a digit string.  ``nu`` defaults to 0.  Text fields are kept
    exactly as sent.  ``keep`` names extra input columns to carry along.
    """
    staged = msgs.select("msg_offset", *keep, "value", J.parse("value").alias("_v"))
    v = F.col("_v")
    time_value, time_ok = J.integer_or_digits(v, F.col("value"), "time", "bigint")
    nu_value, nu_ok = J.integer_or_digits(v, F.col("value"), "nu", "int")
    typed = staged.select(
        "msg_offset", *keep,
        J.text(v, "device").alias("device"),
        J.text(v, "deviceType").alias("device_type"),
        J.text(v, "os").alias("os"),
        J.text(v, "event").alias("event"),
        J.text(v, "net").alias("net"),
        J.text(v, "channel").alias("channel"),
        J.text(v, "uid").alias("uid"),
        F.coalesce(nu_value, F.lit(0)).alias("nu"),
        J.text(v, "ip").alias("ip"),
        time_value.alias("time"),
        J.text(v, "version").alias("version"),
        J.value_at(v, "product.name", "string").alias("product_name"),
        J.value_at(v, "product.category", "string").alias("product_category"),
        (J.is_object(v) & time_ok & nu_ok).alias("_ok"),
    )
    return typed


def parse_app_events(msgs: DataFrame, keep: tuple[str, ...] = (), columns: tuple[str, ...] | None = None,
                     where=None) -> DataFrame:
    """Typed app events, one row per valid message (see :func:`decode_app_events`).

    ``columns`` narrows the result (``msg_offset`` is always kept) before
    redeliveries are dropped, so the de-duplication shuffle carries only
    what the job needs; ``where`` (a column over the decoded fields) is
    applied before it as well.
    """
    decoded = decode_app_events(msgs, keep)
    wanted = list(dict.fromkeys(["msg_offset", *keep, *(c for c in (columns or APP_EVENT_COLUMNS))]))
    return rows_where(decoded, F.col("_ok") if where is None else F.col("_ok") & where, *wanted).distinct()


def startup_events(events: DataFrame) -> DataFrame:
    """Events whose ``event`` is exactly ``startup`` (null never matches)."""
    return events.where(F.col("event").eqNullSafe(F.lit("startup")))


# --------------------------------------------------------------------- sales

def parse_sales(msgs: DataFrame, where=None) -> DataFrame:
    """Sales as ``msg_offset, arrival_ts, item, price, biz_time``.

    ``price`` is a JSON number truncated toward zero or a digit string;
    ``biz_time`` a JSON integer or digit string; anything else is null.
    Values that are null, empty or not JSON objects are dropped.  ``where``
    (a column over ``item``, ``price`` and ``biz_time``) is evaluated beside
    the fields, before redeliveries are dropped.
    """
    staged = msgs.select("msg_offset", "arrival_ts", "value", J.parse("value").alias("_v"))
    v = F.col("_v")
    biz_time, _ = J.integer_or_digits(v, F.col("value"), "biz_time", "bigint")
    fields = staged.select(
        "msg_offset", "arrival_ts",
        J.text(v, "item").alias("item"),
        J.truncated_int_or_digits(v, "price", "int").alias("price"),
        biz_time.alias("biz_time"),
        J.is_object(v).alias("_ok"),
    )
    ok = F.col("_ok") if where is None else F.col("_ok") & where
    return rows_where(fields, ok, "msg_offset", "arrival_ts", "item", "price", "biz_time").distinct()


# -------------------------------------------------------------------- orders

def decode_orders(msgs: DataFrame) -> DataFrame:
    """Typed orders of every delivery with ``_ok`` (a JSON object with an id and a time)."""
    staged = msgs.select("msg_offset", "value", J.parse("value").alias("_v"))
    v = F.col("_v")
    add_time, _ = J.integer_or_digits(v, F.col("value"), "add_time", "bigint")
    order_id = J.text(v, "order_id")
    typed = staged.select(
        "msg_offset",
        J.text(v, "uid").alias("uid"),
        order_id.alias("order_id"),
        add_time.alias("add_time_ms"),
        (J.is_object(v) & order_id.isNotNull() & add_time.isNotNull()).alias("_ok"),
    )
    return typed.withColumnRenamed("msg_offset", "order_offset")


def parse_orders(msgs: DataFrame, once: bool = True) -> DataFrame:
    """Orders as ``order_offset, uid, order_id, add_time_ms``; rows lacking id or time are dropped.

    ``once=False`` keeps redelivered copies, for streams that drop them later.
    """
    decoded = decode_orders(msgs)
    rows = rows_where(decoded, F.col("_ok"), *decoded.drop("_ok").columns)
    return rows.distinct() if once else rows


def decode_order_details(msgs: DataFrame) -> DataFrame:
    """Typed order lines of every delivery with ``_ok`` (a JSON object).

    ``price`` comes from the ``prince`` field (the unit price); mistyped
    numbers are null.  The detail's only time is its arrival time.
    """
    staged = msgs.select("msg_offset", "arrival_ts", "value", J.parse("value").alias("_v"))
    v = F.col("_v")
    typed = staged.select(
        "msg_offset",
        F.col("arrival_ts").alias("detail_ts"),
        J.text(v, "order_id").alias("order_id"),
        J.text(v, "goods_id").alias("goods_id"),
        J.text(v, "name").alias("name"),
        J.number(v, "prince", "double").alias("price"),
        J.integer(v, F.col("value"), "num", "int").alias("num"),
        J.is_object(v).alias("_ok"),
    )
    return typed.withColumnRenamed("msg_offset", "detail_offset")


def parse_order_details(msgs: DataFrame, columns: tuple[str, ...] = (), where=None, once: bool = True) -> DataFrame:
    """Order lines as ``detail_offset, detail_ts, order_id, goods_id, name, price, num``.

    ``columns`` narrows the result and ``where`` (a column over the decoded
    fields) its rows, both before redeliveries are dropped, unless ``once`` is false.

    ``price`` comes from the ``prince`` field (the unit price); mistyped
    numbers are null.  The detail's only time is its arrival time.
    """
    decoded = decode_order_details(msgs)
    ok = F.col("_ok") if where is None else F.col("_ok") & where
    rows = rows_where(decoded, ok, *(columns or decoded.drop("_ok").columns))
    return rows.distinct() if once else rows


# ---------------------------------------------------------------------- bids

BID_SCHEMA = "bidtime timestamp, price decimal(10,2), item string"


def parse_bids_strict(msgs: DataFrame, where=None) -> DataFrame:
    """Bids read with a fixed schema, failing the job on any malformed message.

    A value that is not a JSON object, or a present field that cannot be
    read as its declared type, raises instead of producing a row.  A null
    value is a tombstone carrying no record and is skipped.  ``where`` (a
    column over the bid fields) is applied after redeliveries are dropped.
    """
    options = {"mode": "FAILFAST", "timestampFormat": "yyyy-MM-dd HH:mm:ss"}
    staged = msgs.where(F.col("value").isNotNull()).select(
        "msg_offset", "value", J.parse("value").alias("_raw"))
    raw = F.col("_raw")
    parsed = F.from_json(F.col("value"), BID_SCHEMA, options)
    not_object = ~J.is_object(raw)
    mistyped = F.lit(False)
    for name in ("bidtime", "price", "item"):
        mistyped = mistyped | (J.is_present(raw, name) & parsed[name].isNull())
    offset_text = F.col("msg_offset").cast("string")
    checked = (
        F.when(not_object, F.raise_error(F.concat(F.lit("malformed bid message at offset "), offset_text)))
        .when(mistyped, F.raise_error(F.concat(F.lit("mistyped bid field at offset "), offset_text)))
        .otherwise(parsed)
    )
    typed = staged.select("msg_offset", checked.alias("_b"))
    fields = typed.select("msg_offset", "_b.bidtime", "_b.price", "_b.item")
    if where is None:
        return one_per_offset(fields)
    return rows_where(fields, where, *fields.columns).distinct()


# --------------------------------------------------------------- text lines

def parse_traffic(lines: DataFrame) -> DataFrame:
    """Access-log lines ``yyyyMMdd,domain,traffic`` as ``line_no, time, domain, traffic``.

    Only lines with exactly three fields (after dropping trailing empty
    fields) are kept; fields are trimmed.  A kept line whose day or traffic
    is not a number fails the job.
    """
    parts = java_split(F.col("line"), ",")
    staged = lines.select("line_no", parts.alias("_p"))
    time_text = java_trim(field_at(F.col("_p"), 1))
    domain = java_trim(field_at(F.col("_p"), 2))
    traffic_text = java_trim(field_at(F.col("_p"), 3))
    time_value = F.when(is_integer_text(time_text), time_text.try_cast("bigint"))
    traffic_value = F.nullif(traffic_text.try_cast("double"), F.lit(float("nan")))
    fail = F.raise_error(F.concat(F.lit("unparseable traffic line "), F.col("line_no").cast("string")))
    fields = staged.select("line_no", F.size("_p").alias("_n"), time_value.alias("time"), domain.alias("domain"),
                           traffic_value.alias("traffic"))
    # The check decides whether a line gives a row, so it holds for every line, whichever columns are asked for.
    broken = F.col("time").isNull() | F.col("traffic").isNull()
    return rows_where(fields, F.when(F.col("_n") == 3, F.when(broken, fail.cast("boolean")).otherwise(True)),
                      "line_no", "time", "domain", "traffic")


def split_sensor_lines(lines: DataFrame) -> DataFrame:
    """Sensor lines ``id,epoch_seconds,temperature`` with an ``accepted`` flag.

    Accepted lines have exactly three fields, an integer timestamp and a
    finite temperature.  Rejected lines keep ``line_no`` and ``line`` so
    they can be reported rather than silently lost.
    """
    parts = java_split(F.col("line"), ",")
    trimmed = [java_trim(field_at(F.col("_p"), i)) for i in (1, 2, 3)]
    staged = lines.select("line_no", "arrival_ts", "line", parts.alias("_p"))
    ts = F.when(is_integer_text(trimmed[1]), trimmed[1].try_cast("bigint"))
    temp = trimmed[2].try_cast("double")
    finite = temp.isNotNull() & ~F.isnan(temp) & (F.abs(temp) != F.lit(float("inf")))
    accepted = (F.size("_p") == 3) & ts.isNotNull() & finite
    return staged.select(
        "line_no", "arrival_ts", "line",
        trimmed[0].alias("id"), ts.alias("timestamp"), temp.alias("temperature"),
        F.coalesce(accepted, F.lit(False)).alias("accepted"),
    )


def parse_sensors(lines: DataFrame) -> DataFrame:
    """Accepted sensor readings: ``line_no, arrival_ts, id, timestamp, temperature``."""
    return rows_where(split_sensor_lines(lines), F.col("accepted"), "line_no", "arrival_ts", "id", "timestamp", "temperature")


def rejected_sensor_lines(lines: DataFrame) -> DataFrame:
    """Sensor lines that could not be parsed: ``line_no, line``."""
    return rows_where(split_sensor_lines(lines), ~F.col("accepted"), "line_no", "line")


def parse_logins(lines: DataFrame) -> DataFrame:
    """Login lines ``id,ip,state,epoch_seconds`` as ``line_no, id, ip, state, date``.

    Lines with fewer than four fields, or whose fourth field (trimmed) is
    not an integer, are dropped.  ``id`` and ``state`` are kept as written.
    """
    parts = java_split(F.col("line"), ",")
    staged = lines.select("line_no", parts.alias("_p"))
    date_text = java_trim(field_at(F.col("_p"), 4))
    date = F.when(is_integer_text(date_text), date_text.try_cast("bigint"))
    fields = staged.select(
        "line_no",
        field_at(F.col("_p"), 1).alias("id"),
        field_at(F.col("_p"), 2).alias("ip"),
        field_at(F.col("_p"), 3).alias("state"),
        date.alias("date"),
    )
    return rows_where(fields, F.col("date").isNotNull(), *fields.columns)


def tokens(lines: DataFrame, sep: str, keep_position: bool = False) -> DataFrame:
    """One row per token of every line, split with :func:`java_split`.

    With ``keep_position`` a 1-based ``pos`` column gives the token's place
    among the line's tokens.
    """
    parts = java_split(F.col("line"), sep)
    if keep_position:
        return lines.select("line_no", F.posexplode(parts).alias("pos", "word")).withColumn(
            "pos", (F.col("pos") + 1).cast("int"))
    return lines.select("line_no", F.explode(parts).alias("word"))

