"""Streams replayed from files in arrival order equal the batch jobs, also across restarts."""

import os
import shutil

import pytest

from helpers import same_rows
from tidepool.plans import changes, sales, words
from tidepool.streaming import jobs
from tidepool.streaming.replay import write_replay_files
from tidepool.tables import load

PARTS = 4


@pytest.fixture(scope="module")
def replays(spark, sf001, tmp_path_factory):
    """The sf0.01 topic tables cut into files in arrival order."""
    root = tmp_path_factory.mktemp("replays")
    out = {}
    for name, order in [("sale_msgs", ["arrival_ts", "msg_offset"]), ("word_lines", ["line_no"]),
                        ("change_msgs", ["msg_offset"]), ("app_event_msgs", ["arrival_ts", "msg_offset"])]:
        out[name] = write_replay_files(load(spark, sf001, name), order, PARTS, str(root / name))
    return out


def _source(tmp_path, folders, upto):
    src = tmp_path / "source"
    src.mkdir(exist_ok=True)
    for folder in folders[:upto]:
        target = src / os.path.basename(folder)
        if not target.exists():
            shutil.copytree(folder, target)
    return str(src) + "/part-*"


def test_minute_sales_stream_survives_restart(spark, sf001, replays, tmp_path):
    work = str(tmp_path / "work")
    for upto in (2, PARTS):
        query, job = jobs.start_item_window_sales(spark, _source(tmp_path, replays["sale_msgs"], upto), work)
        query.awaitTermination(300)
    table = jobs.item_window_table(spark, job).select("item", "price", "window_start")
    assert same_rows(table.collect(), sales.minute_item_sales(spark, sf001).collect())
    assert same_rows(jobs.corrected_item_windows(spark, job).collect(), sales.minute_item_sales_correction(spark, sf001).collect())


def test_ten_second_sales_stream(spark, sf001, replays, tmp_path):
    query, job = jobs.start_item_window_sales(spark, _source(tmp_path, replays["sale_msgs"], PARTS),
                                              str(tmp_path / "work"), size_ms=10_000)
    query.awaitTermination(300)
    assert same_rows(jobs.item_window_table(spark, job).collect(), sales.ten_second_item_sales(spark, sf001).collect())


def test_replayed_batch_changes_nothing(spark, sf001, replays, tmp_path):
    query, job = jobs.start_five_second_sales(spark, _source(tmp_path, replays["sale_msgs"], PARTS),
                                              str(tmp_path / "work"))
    query.awaitTermination(300)
    last = spark.read.parquet(replays["sale_msgs"][-1])
    parsed = sales.parse_sales(last).where("item IS NOT NULL AND price IS NOT NULL AND biz_time IS NOT NULL")
    job(parsed, PARTS - 1)
    on_time, late = jobs.five_second_tables(spark, job)
    assert same_rows(on_time.collect(), sales.sale_window_sums_on_time(spark, sf001).collect())
    assert same_rows(late.collect(), sales.sale_late_rows(spark, sf001).collect())


def test_pairs_span_batches(spark, sf001, replays, tmp_path):
    for upto in (3, PARTS):
        query, job = jobs.start_sale_pairs(spark, _source(tmp_path, replays["sale_msgs"], upto), str(tmp_path / "work"))
        query.awaitTermination(300)
    double, integer = jobs.pair_averages(spark, job)
    assert same_rows(double.collect(), sales.sale_count_window_avg(spark, sf001).collect())
    assert same_rows(integer.collect(), sales.sale_count_window_avg_int(spark, sf001).collect())


def test_running_word_count_stream(spark, sf001, replays, tmp_path):
    query, job = jobs.start_running_word_count(spark, _source(tmp_path, replays["word_lines"], PARTS),
                                               str(tmp_path / "work"))
    query.awaitTermination(300)
    got = job.emitted(spark).select("line_no", "pos", "word", "count")
    assert same_rows(got.collect(), words.running_word_count(spark, sf001).collect())


def test_checkpointed_word_count_restarts(spark, sf001, replays, tmp_path):
    work = str(tmp_path / "work")
    for upto in (1, 3, PARTS):
        query, table = jobs.start_checkpointed_word_count(spark, _source(tmp_path, replays["word_lines"], upto), work)
        query.awaitTermination(300)
    assert same_rows(table.rows(spark).collect(), words.checkpointed_word_count(spark, sf001).collect())
    faults = spark.read.parquet(os.path.join(work, "fault_lines"))
    expected = words.fault_lines(words.word_lines(spark, sf001))
    assert same_rows(faults.select("line_no", "line").collect(), expected.collect())


def test_cdc_apply_stream(spark, sf001, replays, tmp_path):
    for upto in (2, PARTS):
        query, copy = jobs.start_cdc_apply(spark, _source(tmp_path, replays["change_msgs"], upto), str(tmp_path / "work"),
                                           "goods", "goods_id", "string")
        query.awaitTermination(300)
    got = jobs.cdc_table(spark, copy, changes.GOODS_COLUMNS)
    assert same_rows(got.collect(), changes.goods_current_state(spark, sf001).collect())


def test_history_closes_former_versions(spark, sf001, replays, tmp_path):
    for upto in (1, 3, PARTS):
        query, history = jobs.start_row_history(spark, _source(tmp_path, replays["change_msgs"], upto), str(tmp_path / "work"),
                                                "goods", "goods_id", changes.GOODS_COLUMNS)
        query.awaitTermination(300)
    expected = changes.goods_history(spark, sf001)
    assert same_rows(history.rows(spark).select(*expected.columns).collect(), expected.collect())


@pytest.fixture(scope="module")
def view_replays(spark, sf001, tmp_path_factory):
    root = tmp_path_factory.mktemp("view_replays")
    return write_replay_files(load(spark, sf001, "page_views"), ["seq"], PARTS, str(root / "page_views"))


def test_leader_lines_stream(spark, sf001, view_replays, tmp_path):
    from tidepool.plans.views import leader_lines, url_running_leader
    work = str(tmp_path / "work")
    for upto in (2, PARTS):
        query, job = jobs.start_leader_lines(spark, _source(tmp_path, view_replays, upto), work)
        query.awaitTermination(300)
    expected = leader_lines(url_running_leader(spark, sf001))
    assert same_rows(job.lines(spark).collect(), expected.collect())


def test_order_detail_stream_join(spark, sf001, tmp_path):
    from tidepool.plans.orders import order_detail_interval_join, order_wide_upsert
    o_parts = write_replay_files(load(spark, sf001, "order_msgs"), ["arrival_ts", "msg_offset"], PARTS, str(tmp_path / "o"))
    l_parts = write_replay_files(load(spark, sf001, "order_detail_msgs"), ["arrival_ts", "msg_offset"], PARTS, str(tmp_path / "l"))
    work = str(tmp_path / "work")
    (tmp_path / "orders").mkdir()
    (tmp_path / "lines").mkdir()
    # The second start finds the earlier half of the orders, a day behind what the first has read.
    for orders_now, lines_now in ((o_parts[2:], l_parts[:2]), (o_parts[:2], l_parts[2:])):
        sources = [_source(tmp_path / "orders", orders_now, PARTS), _source(tmp_path / "lines", lines_now, PARTS)]
        query, wide = jobs.start_order_detail_join(spark, *sources, work)
        query.awaitTermination(300)
    assert same_rows(jobs.order_join_table(spark, work).collect(), order_detail_interval_join(spark, sf001).collect())
    assert same_rows(jobs.order_wide_table(spark, wide).collect(), order_wide_upsert(spark, sf001).collect())


def test_sliding_url_counts_stream(spark, sf001, view_replays, tmp_path):
    from tidepool.plans.views import url_top_n, url_view_counts_sliding
    emitted = []
    for upto in (2, PARTS):
        query, job = jobs.start_sliding_url_counts(spark, _source(tmp_path, view_replays, upto), str(tmp_path / "w"))
        query.awaitTermination(300)
        emitted.append(jobs.closed_url_windows(spark, job)[0].count())
    job.flush(spark)
    counts, best = (rows.collect() for rows in jobs.closed_url_windows(spark, job))
    assert 0 < emitted[0] < emitted[1] < len(counts) == len({(r.url, r.window_start) for r in counts})
    assert same_rows(counts, url_view_counts_sliding(spark, sf001).collect())
    assert same_rows(best, url_top_n(spark, sf001).collect())


def test_traffic_running_totals_stream_and_upsert(spark, sf001, tmp_path):
    import uuid
    from tidepool.plans.traffic import traffic_running_totals, traffic_totals_upsert
    parts = write_replay_files(load(spark, sf001, "traffic_lines"), ["line_no"], PARTS, str(tmp_path / "traffic"))
    url = f"jdbc:derby:memory:s{uuid.uuid4().hex[:10]};create=true"
    work = str(tmp_path / "w")
    for upto in (2, PARTS):
        query, job = jobs.start_traffic_running_totals(spark, _source(tmp_path, parts, upto), work, upsert_url=url)
        query.awaitTermination(300)
    got = job.emitted(spark).select("line_no", "domain", "first_time", "traffic_total")
    assert same_rows(got.collect(), traffic_running_totals(spark, sf001).collect())
    stored = spark.read.jdbc(url, "DOMAIN_TRAFFIC").select("domain", "traffic")
    assert same_rows(stored.collect(), traffic_totals_upsert(spark, sf001).collect())


def test_sensor_window_streams(spark, sf001, tmp_path):
    from tidepool.plans import sensors as S
    lines = load(spark, sf001, "sensor_lines")
    parts = write_replay_files(lines, ["arrival_ts", "line_no"], PARTS, str(tmp_path / "s"))
    # The earliest readings come last.
    jobs.start_sensor_windows(spark, _source(tmp_path, parts[1:], PARTS), str(tmp_path / "k5")).awaitTermination(300)
    src = _source(tmp_path, parts, PARTS)
    jobs.start_sensor_windows(spark, src, str(tmp_path / "k5")).awaitTermination(300)
    jobs.start_sensor_windows(spark, src, str(tmp_path / "g5"), keyed=False).awaitTermination(300)
    jobs.start_sensor_windows(spark, src, str(tmp_path / "k10"), size="10 seconds").awaitTermination(300)
    k5 = jobs.sensor_window_table(spark, str(tmp_path / "k5"))
    g5 = jobs.sensor_window_table(spark, str(tmp_path / "g5"))
    k10 = jobs.sensor_window_table(spark, str(tmp_path / "k10"))
    assert same_rows(k5.select("id", "window_start", "temperature_sum", "readings").collect(),
                     S.sensor_proc_window_sums(spark, sf001).collect())
    assert same_rows(g5.select("window_start", "readings", "temperature_sum").collect(),
                     S.global_proc_window_sums(spark, sf001).collect())
    assert same_rows(g5.select("window_start", "window_end", "max_temperature").collect(),
                     S.sensor_window_max(spark, sf001).collect())
    assert same_rows(k10.select("id", "window_start", "readings").collect(),
                     S.sensor_proc_window_counts(spark, sf001).collect())


def test_sensor_append_stream(spark, sf001, tmp_path):
    import uuid
    from tidepool.plans.sensors import sensor_table_scan
    parts = write_replay_files(load(spark, sf001, "sensor_lines"), ["arrival_ts", "line_no"], PARTS,
                               str(tmp_path / "s"))
    url = f"jdbc:derby:memory:a{uuid.uuid4().hex[:10]};create=true"
    jobs.start_sensor_append(spark, _source(tmp_path, parts, PARTS), str(tmp_path / "w"), url).awaitTermination(300)
    stored = spark.read.jdbc(url, "SENSOR_READINGS")
    assert same_rows(stored.collect(), sensor_table_scan(spark, sf001).collect())


def test_view_timers_stream(spark, sf001, tmp_path):
    from tidepool.plans.views import view_timers
    parts = write_replay_files(load(spark, sf001, "page_views"), ["arrival_ts", "seq"], PARTS, str(tmp_path / "v"))
    # The second start finds the earliest arrivals, many hours behind the others.
    for upto in (parts[1:3], parts):
        query, job = jobs.start_view_timers(spark, _source(tmp_path, upto, PARTS), str(tmp_path / "w"))
        query.awaitTermination(600)
    waiting = job.records(spark).where("kind = 'timer'").count()
    job.flush(spark)
    expected = view_timers(spark, sf001).collect()
    assert waiting < sum(r.kind == "timer" for r in expected)
    assert same_rows(job.records(spark).collect(), expected)


def test_consecutive_failures_stream(spark, sf001, tmp_path):
    from tidepool.plans.logins import consecutive_login_failures
    parts = write_replay_files(load(spark, sf001, "login_lines"), ["line_no"], PARTS, str(tmp_path / "logins"))
    work = str(tmp_path / "w")
    for upto in (2, PARTS):
        query, job = jobs.start_consecutive_failures(spark, _source(tmp_path, parts, upto), work)
        query.awaitTermination(300)
    job.flush(spark)
    assert same_rows(job.matches(spark).collect(), consecutive_login_failures(spark, sf001).collect())


def test_consecutive_failures_waits_for_disorder(spark, tmp_path):
    from tidepool.plans.logins import consecutive_failures, on_time_logins
    from tidepool.streaming.patterns import ConsecutiveFailures
    # Made-up login lines; the third arrives late but falls between the first two.
    batches = [[(1, "a,1.1.1.1,failure,100"), (2, "a,1.1.1.1,failure,104"), (3, "b,1.1.1.1,failure,101")],
               [(4, "a,1.1.1.1,failure,102"), (5, "b,1.1.1.1,success,103"), (6, "a,1.1.1.1,failure,90")],
               [(7, "b,1.1.1.1,failure,110"), (8, "b,1.1.1.1,failure,111")]]
    job = ConsecutiveFailures(str(tmp_path / "state"))
    for i, rows in enumerate(batches):
        job(spark.createDataFrame(rows, "line_no bigint, line string"), i)
    job.flush(spark)
    everything = spark.createDataFrame([r for rows in batches for r in rows], "line_no bigint, line string")
    expected = consecutive_failures(on_time_logins(everything)).collect()
    got = job.matches(spark).collect()
    assert same_rows(got, expected)
    assert sorted((r.first_date, r.second_date) for r in got) == [(100, 102), (102, 104), (110, 111)]


@pytest.mark.parametrize("parts", [2, 7])
def test_flagship_is_independent_of_batch_cuts(spark, sf001, tmp_path, parts):
    folders = write_replay_files(load(spark, sf001, "sale_msgs"), ["arrival_ts", "msg_offset"], parts,
                                 str(tmp_path / "sales"))
    query, job = jobs.start_item_window_sales(spark, _source(tmp_path, folders, parts), str(tmp_path / "work"))
    query.awaitTermination(300)
    table = jobs.item_window_table(spark, job).select("item", "price", "window_start")
    assert same_rows(table.collect(), sales.minute_item_sales(spark, sf001).collect())


def test_a_lagging_partition_loses_no_message(spark, tmp_path):
    """Made-up topic: one partition is two hours behind the other, and some messages come twice."""
    import datetime

    from tidepool.streaming.jobs import APP_MSGS_SCHEMA
    from tidepool.streaming.offsets import once_per_offset

    start = datetime.datetime(2024, 3, 1, 12)
    for batch in range(4):
        ahead, behind = start + datetime.timedelta(minutes=batch), start - datetime.timedelta(hours=2, minutes=-batch)
        rows = [(batch * 2, 0, ahead, "a"), (batch * 2 + 1, 1, behind, "b"), (0, 0, start, "a")]
        spark.createDataFrame(rows, APP_MSGS_SCHEMA).coalesce(1).write.mode("append").parquet(str(tmp_path / "in"))
    stream = spark.readStream.schema(APP_MSGS_SCHEMA).option("maxFilesPerTrigger", 1).parquet(str(tmp_path / "in"))
    query = once_per_offset(stream).writeStream.format("parquet").option("checkpointLocation", str(tmp_path / "state")).trigger(
        availableNow=True).start(str(tmp_path / "out"))
    query.awaitTermination()
    assert sorted(r.msg_offset for r in spark.read.parquet(str(tmp_path / "out")).collect()) == list(range(8))
    state = spark.read.format("statestore").load(str(tmp_path / "state")).select("value.groupState.taken").collect()
    assert [r.taken for r in state] == [[0, 7]]
