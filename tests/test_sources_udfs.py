"""Text and CSV sources, user-function forms and the fail-fast guard."""

import datetime

import pandas as pd
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tidepool.functions.time import register_minute_label
from tidepool.plans.words import guard_lines
from tidepool.sources.files import csv_table, read_text_lines, text_stream


def test_text_and_csv_sources(spark, tmp_path):
    (tmp_path / "wc.txt").write_text("data,data,xl,data\nxl,data,data\n", encoding="utf-8")
    lines = read_text_lines(spark, str(tmp_path / "wc.txt"))
    words = lines.select(F.explode(F.split("line", ",")).alias("w")).groupBy("w").count()
    assert {r.w: r["count"] for r in words.collect()} == {"data": 5, "xl": 2}
    (tmp_path / "sensor.txt").write_text("sensor_1,1547718199,35.8\nsensor_1,1547718201,39\n", encoding="utf-8")
    table = csv_table(spark, str(tmp_path / "sensor.txt"), "id string, timestamp bigint, temperature double", "s")
    assert sorted(tuple(r) for r in table.collect()) == [("sensor_1", 1547718199, 35.8), ("sensor_1", 1547718201, 39.0)]
    assert spark.sql("SELECT count(*) AS n FROM s").first().n == 2


def test_text_stream(spark, tmp_path):
    folder = tmp_path / "in"
    folder.mkdir()
    (folder / "a.txt").write_text("x,y\nNN\n", encoding="utf-8")
    query = text_stream(spark, str(folder)).writeStream.format("memory").queryName("lines_q") \
        .trigger(availableNow=True).option("checkpointLocation", str(tmp_path / "cp")).start()
    query.awaitTermination(120)
    assert sorted(r.line for r in spark.sql("SELECT line FROM lines_q").collect()) == ["NN", "x,y"]


def test_guard_fails_on_marker(spark):
    ok = spark.createDataFrame([(1, "A,B")], "line_no bigint, line string")
    assert guard_lines(ok).first().line == "a,b"
    bad = spark.createDataFrame([(1, "a"), (2, "xNNx")], "line_no bigint, line string")
    with pytest.raises(PySparkException):
        guard_lines(bad).collect()


def test_minute_label_is_sql_callable(spark):
    name = register_minute_label(spark, "minute_label_test")
    row = spark.sql(f"SELECT {name}('1650199652270') AS a, {name}('x') AS b, {name}(NULL) AS c").first()
    assert (row.a, row.b, row.c) == ("2022-04-17 12:47", None, None)
