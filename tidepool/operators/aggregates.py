"""Keyed aggregates that depend on arrival order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.operators.ordering import keyed_running_sum, range_bucketed


def count_window_pairs(df: DataFrame, key: str, order_by: Sequence[str], value: str,
                       size: int = 2, num_buckets: int | None = None,
                       boundary_source: DataFrame | None = None) -> DataFrame:
    """Cut each key's rows, in ``order_by`` order, into consecutive groups of ``size``.

    Returns one row per complete group: ``key``, ``group_no`` (1-based),
    ``group_sum`` and ``group_rows``; an incomplete last group emits nothing.
    A row's place within its key is a keyed running count split over range
    buckets of the order, so a hot key does not land in one task.
    """
    ranged = range_bucketed(df, order_by, num_buckets, bucket_col="_order_bucket",
                            boundary_source=boundary_source)
    numbered = keyed_running_sum(ranged, [key], order_by, F.lit(1), "_row_no", F.col("_order_bucket"))
    grouped = numbered.withColumn("group_no", F.floor((F.col("_row_no") - 1) / size) + 1)
    sums = grouped.groupBy(key, "group_no").agg(
        F.sum(value).alias("group_sum"), F.count(F.lit(1)).alias("group_rows"))
    return sums.where(F.col("group_rows") == size)


def truncating_div(numerator: Column, denominator: int) -> Column:
    """Integer division with the fraction truncated toward zero (-5 / 2 gives -2)."""
    q = F.abs(numerator) - F.pmod(F.abs(numerator), F.lit(denominator))
    return F.signum(numerator).cast("bigint") * (q / F.lit(denominator)).cast("bigint")
