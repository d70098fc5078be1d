"""Streaming jobs: each ``start_*`` function starts a query on a replayable source.

Every query takes a ``work_dir`` holding its checkpoint and the tables it
writes; starting it again on the same ``work_dir`` resumes after the last
committed micro-batch.  ``available_now`` processes what is in the source
and stops (the form used for replays and tests); otherwise the query runs
on a processing-time trigger.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidepool.functions.time import cut_to_seconds
from tidepool.operators.aggregates import truncating_div
from tidepool.operators.cdc import changes_of, row_images, versions
from tidepool.operators.parsing import parse_app_events, parse_sales, tokens
from tidepool.operators.windows import top_n
from tidepool.plans.words import NN_MARKER
from tidepool.sinks.files import one_line, rows_per_file
from tidepool.sinks.tables import KeyedTable, write_batch
from tidepool.streaming.lateness import ClosingWindows, LateAwareWindows
from tidepool.streaming.offsets import once_per_offset
from tidepool.streaming.replay import file_stream
from tidepool.streaming.state import RunningKeyedTotals, RunningLeader, RunningPairs, with_earlier
from tidepool.streaming.timers import ArrivalTimers

SALE_MSGS_SCHEMA = "msg_offset bigint, arrival_ts timestamp, value string"
APP_MSGS_SCHEMA = "msg_offset bigint, topic_partition int, arrival_ts timestamp, value string"
LINES_SCHEMA = "line_no bigint, line string"
CHANGE_MSGS_SCHEMA = "msg_offset bigint, topic string, msg_key string, value string"
ARRIVAL_ORDER = ("arrival_ts", "msg_offset")


def _start(df: DataFrame, work_dir: str, available_now: bool, trigger_interval: str, handler=None,
           output_mode: str = "append", fmt: str | None = None, path: str | None = None,
           partition_by: tuple[str, ...] = (), options: dict | None = None) -> StreamingQuery:
    writer = df.writeStream.outputMode(output_mode).option("checkpointLocation", os.path.join(work_dir, "checkpoint"))
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger_interval)
    if handler is not None:
        writer = writer.foreachBatch(handler)
    else:
        writer = writer.format(fmt)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer = writer.option("path", path)
    return writer.start()


# ----------------------------------------------------------- sales windows

def item_window_job(work_dir: str, size_ms: int = 60_000, delay_ms: int = 5_000) -> LateAwareWindows:
    """Sale totals per (item, window), on time and late; event time is biz_time cut to seconds."""
    def totals(sold: DataFrame) -> DataFrame:
        on_time = ~F.col("late")
        first = F.struct(*ARRIVAL_ORDER, "biz_time")
        return sold.groupBy("item", "window_start_ms").agg(
            F.sum(F.when(on_time, F.col("price"))).alias("on_time_price"), F.sum("price").alias("price"),
            F.count_if(~on_time).alias("late_sales"), F.min(F.when(on_time, first)).alias("first"))

    return LateAwareWindows(os.path.join(work_dir, "state"), "event_ms", ARRIVAL_ORDER, size_ms, delay_ms, totals, ["item"], {
        "on_time_price": F.sum("on_time_price"), "price": F.sum("price"), "late_sales": F.sum("late_sales"), "first": F.min("first")})


def start_item_window_sales(spark: SparkSession, source_dir: str, work_dir: str, size_ms: int = 60_000,
                            delay_ms: int = 5_000, files_per_trigger: int = 1, available_now: bool = True,
                            trigger_interval: str = "5 seconds") -> tuple[StreamingQuery, LateAwareWindows]:
    """Stream the sales topic into on-time totals per item and window (the flagship at 60 s / 5 s)."""
    job = item_window_job(work_dir, size_ms, delay_ms)

    def handle(batch: DataFrame, batch_id: int) -> None:
        sold = parse_sales(batch).where(F.col("biz_time").isNotNull())
        job(sold.withColumn("event_ms", cut_to_seconds(F.col("biz_time"))), batch_id)

    raw = once_per_offset(file_stream(spark, source_dir, SALE_MSGS_SCHEMA, files_per_trigger))
    return _start(raw, work_dir, available_now, trigger_interval, handler=handle), job


def item_window_table(spark: SparkSession, job: LateAwareWindows) -> DataFrame:
    """The on-time totals kept by ``item`` and ``window_start``, with the minute of the first sale as ``biz_time``."""
    return job.table.rows(spark).where(F.col("first").isNotNull()).select(
        "item", F.col("on_time_price").alias("price"),
        F.date_format(F.timestamp_millis("first.biz_time"), "yyyy-MM-dd HH:mm").alias("biz_time"),
        F.timestamp_millis("window_start_ms").alias("window_start"))


def corrected_item_windows(spark: SparkSession, job: LateAwareWindows) -> DataFrame:
    """The windows that lost late sales, with the on-time (``streamed_price``) and the complete total."""
    return job.table.rows(spark).where(F.col("late_sales") > 0).select(
        "item", F.timestamp_millis("window_start_ms").alias("window_start"), F.col("on_time_price").alias("streamed_price"),
        "price", "late_sales")


def start_five_second_sales(spark: SparkSession, source_dir: str, work_dir: str, files_per_trigger: int = 1,
                            available_now: bool = True, trigger_interval: str = "5 seconds"
                            ) -> tuple[StreamingQuery, LateAwareWindows]:
    """Stream sales into 5 s on-time sums (2 s delay) with late rows as a second output."""
    def sums(sold: DataFrame) -> DataFrame:
        return sold.where(~F.col("late")).groupBy("item", "window_start_ms").agg(
            F.sum("price").alias("price_sum"), F.count("*").alias("sales"))

    job = LateAwareWindows(os.path.join(work_dir, "state"), "biz_time", ARRIVAL_ORDER, 5_000, 2_000, sums, ["item"],
                           {"price_sum": F.sum("price_sum"), "sales": F.sum("sales")})

    def handle(batch: DataFrame, batch_id: int) -> None:
        sold = parse_sales(batch).where(
            F.col("item").isNotNull() & F.col("price").isNotNull() & F.col("biz_time").isNotNull())
        job(sold, batch_id)

    raw = once_per_offset(file_stream(spark, source_dir, SALE_MSGS_SCHEMA, files_per_trigger))
    return _start(raw, work_dir, available_now, trigger_interval, handler=handle), job


def five_second_tables(spark: SparkSession, job: LateAwareWindows) -> tuple[DataFrame, DataFrame]:
    """``(on_time_sums, late_rows)`` from everything the 5 s job wrote."""
    on_time = job.table.rows(spark).select(
        "item", F.timestamp_millis("window_start_ms").alias("window_start"),
        F.timestamp_millis(F.col("window_start_ms") + 5_000).alias("window_end"), "price_sum", "sales")
    late = job.late_rows(spark).select("msg_offset", "item", "price", "biz_time",
                                       F.timestamp_millis("window_start_ms").alias("window_start"))
    return on_time, late


# ------------------------------------------------------------ count windows

def start_sale_pairs(spark: SparkSession, source_dir: str, work_dir: str, files_per_trigger: int = 1,
                     available_now: bool = True, trigger_interval: str = "5 seconds") -> tuple[StreamingQuery, RunningPairs]:
    """Stream the sums of every two consecutive sales of an item."""
    job = RunningPairs(os.path.join(work_dir, "state"), "item", ARRIVAL_ORDER, "price")

    def handle(batch: DataFrame, batch_id: int) -> None:
        job(parse_sales(batch, F.col("item").isNotNull() & F.col("price").isNotNull()), batch_id)

    raw = once_per_offset(file_stream(spark, source_dir, SALE_MSGS_SCHEMA, files_per_trigger))
    return _start(raw, work_dir, available_now, trigger_interval, handler=handle), job


def pair_averages(spark: SparkSession, job: RunningPairs) -> tuple[DataFrame, DataFrame]:
    """``(double_means, integer_means)`` of the pairs found by :func:`start_sale_pairs`."""
    pairs = job.pairs(spark).withColumnRenamed("group_no", "pair_no")
    double = pairs.select("item", "pair_no", (F.col("group_sum") / F.lit(2.0)).alias("avg_price"))
    integer = pairs.select("item", "pair_no", truncating_div(F.col("group_sum"), 2).alias("avg_price"))
    return double, integer


# --------------------------------------------------------------- word counts

def start_running_word_count(spark: SparkSession, source_dir: str, work_dir: str, files_per_trigger: int = 1,
                             available_now: bool = True, trigger_interval: str = "5 seconds"
                             ) -> tuple[StreamingQuery, RunningKeyedTotals]:
    """Stream lines into one row per comma token with the word's count so far."""
    job = RunningKeyedTotals(os.path.join(work_dir, "state"), "word", ["line_no", "pos"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        job(tokens(batch, ",", keep_position=True).where(F.col("word") != F.lit("")), batch_id)

    lines = file_stream(spark, source_dir, LINES_SCHEMA, files_per_trigger)
    return _start(lines, work_dir, available_now, trigger_interval, handler=handle), job


def counts_table(work_dir: str, keys: Sequence[str], count: str = "count") -> KeyedTable:
    """The table in which a stream keeps how often each ``keys`` occurred."""
    return KeyedTable(os.path.join(work_dir, "counts"), keys, {count: F.sum(count)})


def start_checkpointed_word_count(spark: SparkSession, source_dir: str, work_dir: str, files_per_trigger: int = 1,
                                  available_now: bool = True, trigger_interval: str = "5 seconds"
                                  ) -> tuple[StreamingQuery, KeyedTable]:
    """Restartable lower-case word count; lines with ``NN`` go to the side output ``work_dir/fault_lines``.

    Returns the query and the table of words and counts.  Start it again on the same ``work_dir``.
    """
    table = counts_table(work_dir, ["word"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        faulty = F.coalesce(F.col("line").contains(NN_MARKER), F.lit(False))
        clean = batch.where(~faulty).select("line_no", F.lower("line").alias("line"))
        table.write(tokens(clean, ",").groupBy("word").agg(F.count("*").alias("count")), batch_id)
        write_batch(batch.where(faulty), os.path.join(work_dir, "fault_lines"), batch_id)

    lines = file_stream(spark, source_dir, LINES_SCHEMA, files_per_trigger)
    return _start(lines, work_dir, available_now, trigger_interval, handler=handle), table


# ---------------------------------------------------------------- archives

def start_app_event_archive(spark: SparkSession, source_dir: str, work_dir: str, files_per_trigger: int = 1,
                            available_now: bool = True, trigger_interval: str = "30 seconds") -> StreamingQuery:
    """Archive raw app event values as text lines in one folder per arrival minute.

    The file sink commits part files at each micro-batch through its
    metadata log, so a restart neither loses nor repeats lines; the trigger
    interval bounds file age.
    """
    raw = once_per_offset(file_stream(spark, source_dir, APP_MSGS_SCHEMA, files_per_trigger))
    rows = raw.where(F.col("value").isNotNull()).select(
        F.date_format("arrival_ts", "yyyy-MM-dd--HH-mm").alias("bucket"), one_line(F.col("value")).alias("value"))
    return _start(rows, work_dir, available_now, trigger_interval, fmt="text", options={"lineSep": "\n", "maxRecordsPerFile": rows_per_file(512)},
                  path=os.path.join(work_dir, "archive"), partition_by=("bucket",))


def start_app_topic_read(spark: SparkSession, source_dir: str, work_dir: str, files_per_trigger: int = 1,
                         available_now: bool = True, trigger_interval: str = "5 seconds") -> StreamingQuery:
    """Read the app topic once per message into ``work_dir/messages``, resuming after a restart."""
    raw = once_per_offset(file_stream(spark, source_dir, APP_MSGS_SCHEMA, files_per_trigger))
    return _start(raw.select("msg_offset", "topic_partition", "arrival_ts", "value"), work_dir, available_now,
                  trigger_interval, fmt="parquet", path=os.path.join(work_dir, "messages"))


# ---------------------------------------------------------------------- CDC

def start_cdc_envelopes(spark: SparkSession, source_dir: str, work_dir: str,
                        databases: tuple[str, ...] = ("shopdb",), tables: tuple[str, ...] = ("shopdb.goods",),
                        files_per_trigger: int = 1, available_now: bool = True,
                        trigger_interval: str = "3 seconds") -> StreamingQuery:
    """Pass captured change envelopes through, checkpointing every ``trigger_interval``."""
    raw = file_stream(spark, source_dir, CHANGE_MSGS_SCHEMA, files_per_trigger)
    v = F.try_parse_json(F.col("value"))
    db = F.try_variant_get(v, "$.source.db", "string")
    table = F.try_variant_get(v, "$.source.table", "string")
    kept = raw.where(F.col("value").isNotNull() & db.isin(*databases)
                     & F.concat(db, F.lit("."), table).isin(*tables)).select("msg_offset", "value")
    return _start(once_per_offset(kept), work_dir, available_now, trigger_interval,
                  fmt="parquet", path=os.path.join(work_dir, "envelopes"))


def start_cdc_apply(spark: SparkSession, source_dir: str, work_dir: str, table: str, key: str, key_type: str,
                    files_per_trigger: int = 1, available_now: bool = True,
                    trigger_interval: str = "3 seconds") -> tuple[StreamingQuery, KeyedTable]:
    """Merge a table's changes into a copy with one row per key: the last change in binlog order wins.

    Deleted rows keep their position, so that an older change delivered later doesn't bring them
    back; :func:`cdc_table` leaves them out.
    """
    copy = KeyedTable(os.path.join(work_dir, "copy"), [key], {"change": F.max_by("change", "position"), "position": F.max("position")})

    def handle(batch: DataFrame, batch_id: int) -> None:
        copy.write(changes_of(batch, table, key, key_type).select(key, F.struct("op", "after").alias("change"), "position"), batch_id)

    raw = file_stream(spark, source_dir, CHANGE_MSGS_SCHEMA, files_per_trigger)
    return _start(raw, work_dir, available_now, trigger_interval, handler=handle), copy


def cdc_table(spark: SparkSession, copy: KeyedTable, columns: dict[str, str]) -> DataFrame:
    """The rows that the changes merged by :func:`start_cdc_apply` leave, as ``columns`` with their types."""
    return row_images(copy.rows(spark).select(*copy.keys, "change.*"), copy.keys[0], columns)


def start_row_history(spark: SparkSession, source_dir: str, work_dir: str, table: str, key: str, columns: dict[str, str],
                      files_per_trigger: int = 1, available_now: bool = True,
                      trigger_interval: str = "3 seconds") -> tuple[StreamingQuery, KeyedTable]:
    """Keep every version of a table's rows with the time it was valid, in a table that each batch adds to.

    A batch appends its versions and closes the former version of each row that it changes.  Changes
    must come in binlog order, copies of earlier ones aside, which are dropped.
    """
    history = KeyedTable(os.path.join(work_dir, "history"), [key, "version"], {
        "valid_from": F.min("valid_from"), "valid_to": F.min("valid_to")} | {c: F.max(c) for c in columns if c != key})
    heads = KeyedTable(os.path.join(work_dir, "heads"), [key], {"_at": F.max("_at"), "_versions": F.sum("_versions")})
    place = F.struct("position.file", "position.pos", "position.row")

    def handle(batch: DataFrame, batch_id: int) -> None:
        changes = changes_of(batch, table, key, columns[key])
        kind = changes.select(place.alias("p")).schema["p"].dataType.simpleString()
        new = with_earlier(changes, heads, batch_id, {"_at": kind, "_versions": "bigint"}).where(
            F.col("_at").isNull() | (place > F.col("_at"))).persist()
        try:
            first = new.groupBy(key).agg(F.min_by("changed_ms", place).alias("changed_ms"), F.max("_versions").alias("version"))
            closed = first.where("version > 0").select(key, "version", F.timestamp_millis("changed_ms").alias("valid_to"))
            added = versions(new.drop("_at", "_versions"), key, columns)
            numbered = with_earlier(added, heads, batch_id, {"_versions": "bigint"}).withColumn(
                "version", F.col("version") + F.coalesce("_versions", F.lit(0))).drop("_versions")
            history.write(numbered.unionByName(closed, allowMissingColumns=True), batch_id)
            counts = added.groupBy(F.col(key).alias("_key")).agg(F.count("*").alias("_versions"))
            last = new.groupBy(key).agg(F.max(place).alias("_at")).join(counts, F.col(key).eqNullSafe(F.col("_key")), "left")
            heads.write(last.select(key, "_at", F.coalesce("_versions", F.lit(0)).alias("_versions")), batch_id)
        finally:
            new.unpersist()

    raw = file_stream(spark, source_dir, CHANGE_MSGS_SCHEMA, files_per_trigger)
    return _start(raw, work_dir, available_now, trigger_interval, handler=handle), history


# ------------------------------------------------------- app event counts

def start_startup_counts(spark: SparkSession, source_dir: str, work_dir: str, keys: Sequence[str] = ("os", "nu"),
                         files_per_trigger: int = 1, available_now: bool = True,
                         trigger_interval: str = "5 seconds") -> tuple[StreamingQuery, KeyedTable]:
    """Keep the number of start-up events per ``keys``, as ``startup_events`` in the table returned."""
    table = counts_table(work_dir, keys, "startup_events")

    def handle(batch: DataFrame, batch_id: int) -> None:
        started = parse_app_events(batch, columns=keys, where=F.col("event").eqNullSafe(F.lit("startup")))
        table.write(started.groupBy(*keys).agg(F.count("*").alias("startup_events")), batch_id)

    raw = once_per_offset(file_stream(spark, source_dir, APP_MSGS_SCHEMA, files_per_trigger))
    return _start(raw, work_dir, available_now, trigger_interval, handler=handle), table


def start_message_repeat_counts(spark: SparkSession, source_dir: str, work_dir: str, files_per_trigger: int = 1,
                                available_now: bool = True, trigger_interval: str = "5 seconds") -> tuple[StreamingQuery, KeyedTable]:
    """Keep the number of messages per raw value, as ``messages`` in the table returned."""
    table = counts_table(work_dir, ["value"], "messages")

    def handle(batch: DataFrame, batch_id: int) -> None:
        table.write(batch.where(F.col("value").isNotNull()).groupBy("value").agg(F.count("*").alias("messages")), batch_id)

    raw = once_per_offset(file_stream(spark, source_dir, APP_MSGS_SCHEMA, files_per_trigger))
    return _start(raw, work_dir, available_now, trigger_interval, handler=handle), table


# ------------------------------------------------------------ click stream

VIEWS_SCHEMA = "seq bigint, user_name string, url string, ts bigint, arrival_ts timestamp"


def start_leader_lines(spark: SparkSession, source_dir: str, work_dir: str, files_per_trigger: int = 1,
                       available_now: bool = True, trigger_interval: str = "10 minutes"
                       ) -> tuple[StreamingQuery, RunningLeader]:
    """Stream views into rolling text lines ``(url,count)`` of the running URL leader.

    Part files are finished at each micro-batch (the trigger interval bounds
    their age) and roll by row count within a batch.
    """
    job = RunningLeader(os.path.join(work_dir, "state"), "url", "seq")
    views = file_stream(spark, source_dir, VIEWS_SCHEMA, files_per_trigger)
    return _start(views, work_dir, available_now, trigger_interval, handler=job), job


# ------------------------------------------------------------------ orders

ORDER_MSGS_SCHEMA = "msg_offset bigint, arrival_ts timestamp, value string"


def wide_table(work_dir: str) -> KeyedTable:
    """One row per order id: the order with its latest matching line, or without one until a line matches."""
    rank = F.struct(F.col("detail_offset").isNotNull(), "detail_ts", "detail_offset", "order_offset")
    columns = ("uid", "order_ts", "detail_ts", "detail_offset", "order_offset", "name", "goods_id", "price", "num")
    return KeyedTable(os.path.join(work_dir, "wide"), ["order_id"], {c: F.max_by(c, rank) for c in columns})


def start_order_detail_join(spark: SparkSession, orders_dir: str, details_dir: str, work_dir: str,
                            files_per_trigger: int = 1, available_now: bool = True,
                            trigger_interval: str = "5 seconds") -> tuple[StreamingQuery, KeyedTable]:
    """Interval join of the orders stream to the order-lines stream, however late either side arrives.

    Orders and lines wait in keyed state, so a batch looks only at the order ids that it holds.
    Every pair is written once, below ``work_dir/pairs``, and every order once without a line;
    :func:`order_join_table` reads them.  The table returned keeps one row per order id and takes
    each batch's pairs as upserts.
    """
    from tidepool.plans.orders import order_lines, placed_orders
    from tidepool.streaming.matching import ORDER_COLUMNS, match_orders

    wide = wide_table(work_dir)

    def handle(pairs: DataFrame, batch_id: int) -> None:
        pairs = pairs.persist()
        try:
            write_batch(pairs, os.path.join(work_dir, "pairs"), batch_id)
            wide.write(pairs, batch_id)
        finally:
            pairs.unpersist()

    both = placed_orders(file_stream(spark, orders_dir, ORDER_MSGS_SCHEMA, files_per_trigger), once=False).unionByName(
        order_lines(file_stream(spark, details_dir, ORDER_MSGS_SCHEMA, files_per_trigger), once=False), allowMissingColumns=True)
    return _start(match_orders(both.select(*ORDER_COLUMNS)), work_dir, available_now, trigger_interval, handler=handle), wide


def order_join_table(spark: SparkSession, work_dir: str) -> DataFrame:
    """The left interval join as far as both streams have been read."""
    from tidepool.plans.orders import joined_rows
    found = spark.read.parquet(os.path.join(work_dir, "pairs")).drop("batch_id")
    matched = found.where(F.col("detail_offset").isNotNull())
    waiting = found.where(F.col("detail_offset").isNull()).join(matched, "order_offset", "left_anti")
    return joined_rows(matched.unionByName(waiting))


def order_wide_table(spark: SparkSession, wide: KeyedTable) -> DataFrame:
    """The wide order table as far as both streams have been read."""
    return wide.rows(spark).select("uid", "order_id", F.col("order_ts").alias("add_time"), "name", "goods_id", "price", "num")


def start_sliding_url_counts(spark: SparkSession, source_dir: str, work_dir: str, size_ms: int = 10_000,
                             slide_ms: int = 5_000, best: int = 3, files_per_trigger: int = 1, available_now: bool = True,
                             trigger_interval: str = "5 seconds") -> tuple[StreamingQuery, ClosingWindows]:
    """Views per URL in sliding windows, and the ``best`` URLs of each, emitted once when a window closes.

    Read them with :func:`closed_url_windows`.  After the input has ended, ``job.flush(spark)``
    closes the windows that are left.
    """
    def views_by_url(views: DataFrame) -> DataFrame:
        return views.where(~F.col("late")).groupBy("url", "window_start_ms").agg(F.count("*").alias("views"))

    job = ClosingWindows(
        os.path.join(work_dir, "state"), "ts", ["seq"], size_ms, 0, views_by_url, ["url"], {"views": F.sum("views")},
        slide_ms=slide_ms, minus_ms=1,
        outputs={"counts": lambda closed: closed, "best": lambda closed: top_n(closed, ["window_start_ms"], [F.desc("views"), F.asc("url")], best)})

    def handle(batch: DataFrame, batch_id: int) -> None:
        job(batch.where(F.col("ts").isNotNull() & F.col("url").isNotNull()).select("seq", "url", "ts"), batch_id)

    views = file_stream(spark, source_dir, VIEWS_SCHEMA, files_per_trigger)
    return _start(views, work_dir, available_now, trigger_interval, handler=handle), job


def closed_url_windows(spark: SparkSession, job: ClosingWindows) -> tuple[DataFrame, DataFrame]:
    """``(views per url, best urls with their rank)`` of the windows closed so far; bounds in epoch ms."""
    bounds = [F.col("window_start_ms").alias("window_start"), (F.col("window_start_ms") + F.lit(job.size_ms)).alias("window_end")]
    return (job.emitted(spark, "counts").select("url", "views", *bounds),
            job.emitted(spark, "best").select(*bounds, "rank", "url", "views"))


# ----------------------------------------------------------------- traffic

def start_traffic_running_totals(spark: SparkSession, source_dir: str, work_dir: str, files_per_trigger: int = 1,
                                 available_now: bool = True, trigger_interval: str = "5 seconds",
                                 upsert_url: str | None = None) -> tuple[StreamingQuery, RunningKeyedTotals]:
    """Stream the access log into a running total per domain after every kept line.

    With ``upsert_url`` each micro-batch also upserts every touched domain's
    latest running total into table ``DOMAIN_TRAFFIC`` keyed by domain; the
    stored value is replaced, so a replayed batch leaves the table unchanged.
    """
    from tidepool.operators.parsing import parse_traffic
    from tidepool.sinks.keyed import jdbc_upsert, latest_per_key
    job = RunningKeyedTotals(os.path.join(work_dir, "state"), "domain", ["line_no"], out="traffic_total",
                             value="traffic", first_of={"first_time": "time"})

    def handle(batch: DataFrame, batch_id: int) -> None:
        job(parse_traffic(batch), batch_id)
        if upsert_url:
            emitted = spark.read.parquet(job.emitted_dir).where(F.col("batch_id") == batch_id)
            latest = latest_per_key(emitted.select("domain", "line_no", "traffic_total"), ["domain"],
                                    F.col("line_no")).select("domain", F.col("traffic_total").alias("traffic"))
            jdbc_upsert(latest, upsert_url, "DOMAIN_TRAFFIC", ["domain"], column_types="domain VARCHAR(32672)")

    lines = file_stream(spark, source_dir, LINES_SCHEMA, files_per_trigger)
    return _start(lines, work_dir, available_now, trigger_interval, handler=handle), job


# ----------------------------------------------------------------- sensors

SENSOR_LINES_SCHEMA = "line_no bigint, arrival_ts timestamp, line string"


def start_sensor_windows(spark: SparkSession, source_dir: str, work_dir: str, size: str = "5 seconds",
                         keyed: bool = True, files_per_trigger: int = 1, available_now: bool = True,
                         trigger_interval: str = "5 seconds") -> StreamingQuery:
    """Arrival-time windows of sensor readings: count, sum and maximum per window (and sensor).

    Each batch writes what it adds to every window, so readings from a file
    that lags behind still count.  :func:`sensor_window_table` adds them up.
    """
    from tidepool.operators.parsing import parse_sensors
    keys = [F.window("arrival_ts", size).alias("w")] + ([F.col("id")] if keyed else [])

    def handle(batch: DataFrame, batch_id: int) -> None:
        windows = parse_sensors(batch).groupBy(*keys).agg(
            F.count(F.lit(1)).alias("readings"), F.sum("temperature").alias("temperature_sum"),
            F.max("temperature").alias("max_temperature"))
        write_batch(windows.select(*(["id"] if keyed else []), F.col("w.start").alias("window_start"),
                                   F.col("w.end").alias("window_end"), "readings", "temperature_sum", "max_temperature"),
                    os.path.join(work_dir, "windows"), batch_id)

    lines = file_stream(spark, source_dir, SENSOR_LINES_SCHEMA, files_per_trigger)
    return _start(lines, work_dir, available_now, trigger_interval, handler=handle)


def sensor_window_table(spark: SparkSession, work_dir: str) -> DataFrame:
    """One row per window (and sensor) from everything :func:`start_sensor_windows` wrote."""
    parts = spark.read.parquet(os.path.join(work_dir, "windows"))
    keys = [c for c in ("id", "window_start", "window_end") if c in parts.columns]
    return parts.groupBy(*keys).agg(F.sum("readings").alias("readings"), F.sum("temperature_sum").alias("temperature_sum"),
                                    F.max("max_temperature").alias("max_temperature"))


def start_sensor_append(spark: SparkSession, source_dir: str, work_dir: str, url: str,
                        table: str = "SENSOR_READINGS", batch_size: int = 2, files_per_trigger: int = 1,
                        available_now: bool = True, trigger_interval: str = "4 seconds") -> StreamingQuery:
    """Append parsed readings to a relational table, inserting ``batch_size`` rows per statement batch."""
    from tidepool.operators.parsing import parse_sensors
    from tidepool.sources.jdbc import append

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = parse_sensors(batch).select("line_no", "id", "timestamp", "temperature")
        append(rows, url, table, batch_size=batch_size, column_types="id VARCHAR(32672)")

    lines = file_stream(spark, source_dir, SENSOR_LINES_SCHEMA, files_per_trigger)
    return _start(lines, work_dir, available_now, trigger_interval, handler=handle)


def start_view_timers(spark: SparkSession, source_dir: str, work_dir: str, delay_ms: int = 10_000,
                      files_per_trigger: int = 1, available_now: bool = True,
                      trigger_interval: str = "1 second") -> tuple[StreamingQuery, ArrivalTimers]:
    """Per user, an arrival record per view and a timer record ``delay_ms`` after each arrival."""
    job = ArrivalTimers(os.path.join(work_dir, "state"), "user_name", delay_ms)
    views = file_stream(spark, source_dir, VIEWS_SCHEMA, files_per_trigger)
    stamped = views.select("user_name", F.date_trunc("millisecond", "arrival_ts").alias("at"))
    return _start(stamped, work_dir, available_now, trigger_interval, handler=job), job


# ------------------------------------------------------------------ logins

def start_consecutive_failures(spark: SparkSession, source_dir: str, work_dir: str, files_per_trigger: int = 1,
                               available_now: bool = True, trigger_interval: str = "5 seconds"):
    """Stream the login log into matches of two adjacent failures within three seconds.

    Returns ``(query, job)``; after the input ends, ``job.flush(spark)`` releases the events
    still buffered.
    """
    from tidepool.streaming.patterns import ConsecutiveFailures
    job = ConsecutiveFailures(os.path.join(work_dir, "state"))
    lines = file_stream(spark, source_dir, LINES_SCHEMA, files_per_trigger)
    return _start(lines, work_dir, available_now, trigger_interval, handler=job), job
