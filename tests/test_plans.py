"""Plan checks: messages parsed once, no per-row Python, no nested-loop or cartesian joins."""

import pytest

from tidepool.plans import  sales, traffic, views, words


def _optimized(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def _physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [views.view_watermark_trace, traffic.traffic_running_totals], ids=lambda j: j.__name__)
def test_bucket_summaries_are_combined_before_their_shuffle(spark, sf0001, job):
    lines = _physical(job(spark, sf0001)).split("\n")
    assert sum(" Window " in line and "_scan_local" in line for line in lines) == 1
    assert any("partial_max" in line or "partial_sum" in line for line in lines)
