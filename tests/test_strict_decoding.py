"""Messages and lines that look almost right. All of them are made up for the tests."""

from __future__ import annotations

import datetime

import pytest
from tidepool.operators.parsing import parse_app_events, parse_bids_strict, parse_sales, parse_traffic

NOW = datetime.datetime(2024, 3, 1)


def messages(spark, *values):
    return spark.createDataFrame([(i, NOW, v) for i, v in enumerate(values)], "msg_offset long, arrival_ts timestamp, value string")


def test_only_single_json_objects_are_events(spark):
    msgs = messages(spark, '{"nu":1}', '{"nu":1} trailing', '{"nu":1}{"x":2}', '{"nu":1},{"x":2}', '[{"nu":1}]', "", None, ' {"nu":0}\n', '{"nu":1}] x', '{"nu":1},0] x')
    assert sorted(r.msg_offset for r in parse_app_events(msgs).collect()) == [0, 7]


def test_integers_are_written_as_integers(spark):
    msgs = messages(spark, '{"nu":1.0}', '{"time":5e0}', '{"nu":"1\\n"}', '{"nu":"1"}', '{"product":{"nu":1.0},"nu":1}')
    assert sorted(r.msg_offset for r in parse_app_events(msgs).collect()) == [3, 4]
    sale = parse_sales(messages(spark, '{"item":"a","price":5.0,"biz_time":5.0}')).first()
    assert (sale.price, sale.biz_time) == (5, None)


def test_a_bid_followed_by_other_text_fails(spark):
    with pytest.raises(Exception, match="malformed bid"):
        parse_bids_strict(messages(spark, '{"price":1.5} junk')).collect()


@pytest.mark.parametrize("line", ["20240301,a.com,nan", "20240301,a.com,x", "soon,a.com,1"])
def test_bad_traffic_fails_even_when_rows_are_only_counted(spark, line):
    lines = spark.createDataFrame([(1, line)], "line_no long, line string")
    with pytest.raises(Exception, match="unparseable traffic line"):
        parse_traffic(lines).count()
