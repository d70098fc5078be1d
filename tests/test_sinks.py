"""Sinks: keyed upserts, hash fields, archives and rolling text files, read back."""

import json
import uuid

from pyspark.sql import functions as F

from tidepool.sinks.files import read_bucketed_text, read_lines, write_bucketed_text, write_lines
from tidepool.sinks.keyed import jdbc_upsert, latest_per_key
from tidepool.sinks.kv import write_hash_fields
from tidepool.sources.jdbc import append, read_partitioned


def _url():
    return f"jdbc:derby:memory:t{uuid.uuid4().hex[:10]};create=true"


def test_upsert_replaces_and_replay_changes_nothing(spark):
    url = _url()
    first = spark.createDataFrame([("a.com", 2999.0), ("b.com", 1000.0)], "domain string, traffic double")
    second = spark.createDataFrame([("b.com", 3311.0), ("v.com", 3331.0)], "domain string, traffic double")
    for batch in (first, second, second):
        jdbc_upsert(batch, url, "T", ["domain"], column_types="domain VARCHAR(100)")
    got = sorted(tuple(r) for r in spark.read.jdbc(url, "T").collect())
    assert got == [("a.com", 2999.0), ("b.com", 3311.0), ("v.com", 3331.0)]


def test_upsert_matches_null_keys_and_deletes(spark):
    url = _url()
    batches = [[(1, 1.0, False), (None, 2.0, False)], [(None, 3.0, False), (1, None, True), (2, None, True)]]
    for rows in (batches[0], batches[1], batches[1]):
        jdbc_upsert(spark.createDataFrame(rows, "k int, v double, gone boolean"), url, "T", ["k"], deleted="gone")
    assert [tuple(r) for r in spark.read.jdbc(url, "T").collect()] == [(None, 3.0)]


def test_latest_per_key(spark):
    df = spark.createDataFrame([("a", 1, 10.0), ("a", 3, 30.0), ("b", 2, 5.0)], "k string, seq int, v double")
    got = sorted(tuple(r) for r in latest_per_key(df, ["k"], F.col("seq")).collect())
    assert got == [("a", 3, 30.0), ("b", 2, 5.0)]


def test_hash_fields_overwrite(spark, tmp_path):
    log_path = str(tmp_path / "hset.log")

    class FakeHashClient:
        """A stand-in for a key-value client that appends each call to a file (made up for the test)."""

        def hset(self, name, mapping):
            with open(log_path, "a", encoding="utf-8") as f:
                f.write(json.dumps([name, mapping]) + "\n")

    records = spark.createDataFrame([("access", "a.com", "7861.0"), ("access", "b.com", "3311.0")],
                                    "hash string, field string, value string")
    write_hash_fields(records, FakeHashClient)
    write_hash_fields(records, FakeHashClient)
    store: dict = {}
    with open(log_path, encoding="utf-8") as f:
        for line in f:
            name, mapping = json.loads(line)
            store.setdefault(name, {}).update(mapping)
    assert store == {"access": {"a.com": "7861.0", "b.com": "3311.0"}}


def test_bucketed_archive_round_trip(spark, tmp_path):
    rows = [("2024-03-01--00-01", 1, '{"a":1}'), ("2024-03-01--00-01", 2, ""), ("2024-03-01--00-02", 3, "plain")]
    df = spark.createDataFrame(rows, "bucket string, msg_offset bigint, value string")
    path = str(tmp_path / "archive")
    write_bucketed_text(df, path, spread_by=("msg_offset",), avg_line_bytes=1, roll_bytes=2)
    hashed = str(tmp_path / "hashed")
    write_bucketed_text(df, hashed)
    assert sorted(tuple(r) for r in read_bucketed_text(spark, hashed).collect()) == sorted((b, v) for b, _, v in rows)
    back = sorted(tuple(r) for r in read_bucketed_text(spark, path).collect())
    assert back == sorted((b, v) for b, _, v in rows)


def test_rolling_lines_round_trip(spark, tmp_path):
    df = spark.createDataFrame([("é" * (i * 37 % 90),) for i in range(200)], "line string").repartition(2)
    path = str(tmp_path / "lines")
    write_lines(df, path, roll_bytes=1000)
    sizes = [file.stat().st_size for file in (tmp_path / "lines").rglob("part-*.txt")]
    assert max(sizes) < 1000 + 2 * 90 + 1 and sum(size < 1000 - 2 * 90 for size in sizes) <= 2
    assert sorted(r.line for r in read_lines(spark, path).collect()) == sorted(r.line for r in df.collect())


def test_partitioned_jdbc_read_keeps_edge_rows(spark):
    url = _url()
    df = spark.createDataFrame([(i, f"p{i}") for i in range(1, 41)], "range_id bigint, province string")
    append(df, url, "R")
    back = read_partitioned(spark, url, "R", "range_id", 4, lower=5, upper=30)
    assert back.rdd.getNumPartitions() == 4
    assert sorted(r.range_id for r in back.collect()) == list(range(1, 41))


def test_values_with_line_breaks_come_back_whole(spark, tmp_path):
    # Made-up values with every kind of break, and with the escape character itself.
    values = ["plain", "two\nlines", "ends\r", "\r\n", "\x1bn", "\x1b\nx", "", "\u2028"]
    rows = spark.createDataFrame([("b", v) for v in values], "bucket string, value string")
    write_bucketed_text(rows, str(tmp_path / "archive"))
    assert sorted(r.value for r in read_bucketed_text(spark, str(tmp_path / "archive")).collect()) == sorted(values)
    write_lines(rows, str(tmp_path / "lines"), "value")
    assert sorted(r.line for r in read_lines(spark, str(tmp_path / "lines")).collect()) == sorted(values)
