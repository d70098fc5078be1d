"""Decoding messages and log lines, including broken input."""

import datetime

from pyspark.sql import functions as F

from tidepool.operators.parsing import (
    parse_app_events,
    parse_logins,
    parse_sales,
    parse_traffic,
    split_sensor_lines,
    tokens,
)

T0 = datetime.datetime(2024, 3, 1)


def msgs(spark, values):
    rows = [(i, 0, T0, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "msg_offset bigint, topic_partition int, arrival_ts timestamp, value string")


def test_app_events_keep_valid_and_drop_broken(spark):
    values = [
        '{"os":"IOS","nu":1,"event":"startup","time":"1727137221498"}',
        "{oops",
        "",
        "{}",
        None,
        "[1,2]",
        '{"time":"17x"}',
        '{"time":1.5}',
        '{"nu":"1","time":12}',
        '{"nu":"abc"}',
        '{"nu":null,"time":null,"os":"Android ","product":{"name":"n","category":"c"}}',
        "plain text",
    ]
    out = {r.msg_offset: r for r in parse_app_events(msgs(spark, values)).collect()}
    assert sorted(out) == [0, 3, 8, 10]
    assert out[0].time == 1727137221498 and out[0].nu == 1 and out[0].os == "IOS" and out[0].product_name is None
    assert out[3].nu == 0 and out[3].time is None and out[3].event is None
    assert out[8].nu == 1 and out[8].time == 12
    assert out[10].os == "Android " and out[10].product_category == "c" and out[10].nu == 0


def test_app_events_redeliveries_count_once(spark):
    df = msgs(spark, ['{"event":"startup"}'])
    out = parse_app_events(df.unionByName(df))
    assert out.count() == 1


def test_sales_prices_and_times(spark):
    rows = [(1, T0, '{"item":"I1","price":917,"biz_time":1649076083575}'),
            (2, T0, '{"item":"I1","price":"917","biz_time":"1649076083575"}'),
            (3, T0, '{"item":"I1","price":9.9,"biz_time":null}'),
            (4, T0, '{"item":"I1","price":"9.5","biz_time":"x"}'),
            (5, T0, '{"price":-7.9}'),
            (6, T0, "{broken")]
    df = spark.createDataFrame(rows, "msg_offset bigint, arrival_ts timestamp, value string")
    out = {r.msg_offset: (r.item, r.price, r.biz_time) for r in parse_sales(df).collect()}
    assert out == {1: ("I1", 917, 1649076083575), 2: ("I1", 917, 1649076083575), 3: ("I1", 9, None),
                   4: ("I1", None, None), 5: (None, -7, None)}


def test_traffic_keeps_three_field_lines(spark):
    lines = ["20240301, a.com ,\t2999 ", "20240301,b.com,1.234E3,,", "20240301,c.com", "", "x,y,z,w",
             "20240302,A.COM,12.5"]
    df = spark.createDataFrame(list(enumerate(lines)), "line_no bigint, line string")
    out = [tuple(r) for r in parse_traffic(df).orderBy("line_no").collect()]
    assert out == [(0, 20240301, "a.com", 2999.0), (1, 20240301, "b.com", 1234.0), (5, 20240302, "A.COM", 12.5)]


def test_sensor_lines_split_into_accepted_and_rejected(spark):
    lines = ["sensor_1,1547718199,35.8", "sensor_1, 1547718201, 39", "sensor_2,1547718202,n/a",
             "sensor_3,1547718203", "", "sensor_4,12x,1.0", "sensor_5,1,NaN", "sensor_6,1,2.5,,"]
    df = spark.createDataFrame([(i, T0, s) for i, s in enumerate(lines)], "line_no bigint, arrival_ts timestamp, line string")
    out = {r.line_no: (r.id, r.timestamp, r.temperature, r.accepted) for r in split_sensor_lines(df).collect()}
    assert out[0] == ("sensor_1", 1547718199, 35.8, True)
    assert out[1] == ("sensor_1", 1547718201, 39.0, True)
    assert out[7] == ("sensor_6", 1, 2.5, True)
    assert [k for k, v in out.items() if not v[3]] == [2, 3, 4, 5, 6]


def test_login_lines(spark):
    lines = ["001,1.1.1.1,failure,1641957849", "002, 1.1.1.1, failure, 1641957850 ", "003,x,success",
             "004,x,failure,12s", ""]
    df = spark.createDataFrame(list(enumerate(lines)), "line_no bigint, line string")
    out = {r.line_no: (r.id, r.state, r.date) for r in parse_logins(df).collect()}
    assert out == {0: ("001", "failure", 1641957849), 1: ("002", " failure", 1641957850)}


def test_tokens_keep_positions(spark):
    df = spark.createDataFrame([(1, "a,,b,,"), (2, ",,"), (3, "")], "line_no bigint, line string")
    out = [tuple(r) for r in tokens(df, ",", keep_position=True).orderBy("line_no", "pos").collect()]
    assert out == [(1, 1, "a"), (1, 2, ""), (1, 3, "b"), (3, 1, "")]
    assert tokens(df, ",").where(F.col("word") != "").count() == 2


def test_strict_bids_fail_on_malformed_and_skip_tombstones(spark):
    import pytest

    from tidepool.operators.parsing import parse_bids_strict
    good = [(1, T0, '{"bidtime":"2024-03-01 05:00:47","price":716.40,"item":"lot-a"}'), (2, T0, None),
            (3, T0, '{"bidtime":"2024-03-01 05:00:48","price":null}')]
    df = spark.createDataFrame(good, "msg_offset bigint, arrival_ts timestamp, value string")
    rows = {r.msg_offset: (str(r.price), r.item) for r in parse_bids_strict(df).collect()}
    assert rows == {1: ("716.40", "lot-a"), 3: ("None", None)}
    for broken in ('{"bidtime":"yesterday","price":1.0}', '{"price":"abc"}', "[1]", "{trunc"):
        bad = spark.createDataFrame([(9, T0, broken)], "msg_offset bigint, arrival_ts timestamp, value string")
        with pytest.raises(Exception, match="(?i)malformed|mistyped"):
            parse_bids_strict(bad).collect()


def test_traffic_line_with_bad_number_fails(spark):
    import pytest
    df = spark.createDataFrame([(1, "20240301,a.com,12x")], "line_no bigint, line string")
    with pytest.raises(Exception, match="unparseable traffic line"):
        parse_traffic(df).collect()
