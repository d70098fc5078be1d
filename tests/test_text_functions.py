"""Splitting, trimming and number formatting."""

from pyspark.sql import functions as F

from tidepool.functions.numbers import java_double_text
from tidepool.functions.text import java_split, java_trim


def test_split_drops_trailing_empty_fields(spark):
    df = spark.createDataFrame([("a,,b,,",), (",,",), ("",), (",a",), ("a",), ("a b",)], "line string")
    got = {r.line: r.parts for r in df.select("line", java_split(F.col("line"), ",").alias("parts")).collect()}
    assert got["a,,b,,"] == ["a", "", "b"]
    assert got[",,"] == []
    assert got[""] == [""]
    assert got[",a"] == ["", "a"]
    assert got["a"] == ["a"]
    assert got["a b"] == ["a b"]


def test_split_on_space_keeps_inner_empties(spark):
    df = spark.createDataFrame([("a  b ",), ("   ",), ("\tx y",)], "line string")
    got = [r.parts for r in df.select(java_split(F.col("line"), " ").alias("parts")).orderBy("line").collect()]
    assert sorted(map(tuple, got)) == sorted([("\tx", "y"), (), ("a", "", "b")])


def test_trim_removes_tabs_and_control_characters(spark):
    df = spark.createDataFrame([(" \t a b\t\n",), ("x",), (" y",)], "s string")
    got = [r.t for r in df.select(java_trim(F.col("s")).alias("t")).collect()]
    assert got == ["a b", "x", " y"]


def test_double_text_matches_plain_and_exponent_forms():
    cases = {7861.0: "7861.0", 2311.5: "2311.5", 1e7: "1.0E7", 23456789.5: "2.34567895E7",
             0.001: "0.001", 0.0001: "1.0E-4", 9999999.0: "9999999.0", 0.0: "0.0", -12.25: "-12.25",
             1.7976931348623157e308: "1.7976931348623157E308"}
    for value, text in cases.items():
        assert java_double_text(value) == text
        assert float(text) == value


def test_double_text_column(spark):
    from tidepool.functions.numbers import double_text
    df = spark.createDataFrame([(7861.0,), (1e7,), (None,)], "x double")
    assert [r.t for r in df.select(double_text(F.col("x")).alias("t")).collect()] == ["7861.0", "1.0E7", None]


def _split_rule(line: str, sep: str) -> list[str]:
    """The log splitting rule in plain Python: cut at every separator, drop trailing empty fields."""
    if line == "":
        return [""]
    parts = line.split(sep)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def test_split_matches_rule_on_generated_lines(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    @settings(max_examples=5, deadline=None)
    @given(st.lists(st.text(alphabet=[",", " ", "\t", "a", "b", "é"], max_size=12), min_size=1, max_size=60))
    def check(lines):
        df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "i int, line string")
        for sep in (",", " "):
            got = {r.i: r.parts for r in df.select("i", java_split(F.col("line"), sep).alias("parts")).collect()}
            assert all(got[i] == _split_rule(s, sep) for i, s in enumerate(lines))

    check()
