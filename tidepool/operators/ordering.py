"""Scans along an explicit order, kept parallel at any scale.

A DataFrame has no order, so stream semantics such as "the greatest event
time seen before this row" or "the running total of this key so far" are
restated as scans over explicit order columns.  A window without
``partitionBy`` would run in one task, and a window partitioned by a hot
key puts that key's rows into one task, so both scans here work in two
phases:

1. split the order into contiguous buckets and scan inside each bucket
   (one window partition per bucket, or per key and bucket);
2. reduce each bucket to one row (an aggregate that is combined before its
   shuffle), scan that small table of bucket summaries, and add each
   bucket's prefix back to its rows.

The summary table has one row per bucket (global scans, broadcast: its
size is the bucket count) or one row per key and bucket (keyed scans,
joined back on the key and bucket, so no join key holds more than one
bucket of rows).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidepool.session import bucket_count

_BUCKET = "_scan_bucket"


def _numeric(df: DataFrame, name: str) -> Column:
    dtype = dict(df.dtypes)[name]
    if dtype.startswith("timestamp"):
        return F.unix_micros(F.col(name).cast("timestamp"))
    return F.col(name)


def _search(value: Column, bounds: list, lo: int, hi: int) -> Column:
    """Number of ``bounds[lo:hi]`` that are <= value, plus ``lo``: a balanced tree of comparisons."""
    if lo >= hi:
        return F.lit(lo)
    mid = (lo + hi) // 2
    return F.when(value < F.lit(bounds[mid]), _search(value, bounds, lo, mid)).otherwise(
        _search(value, bounds, mid + 1, hi))


def order_boundaries(df: DataFrame, column: str, num_buckets: int) -> list:
    """Approximate quantiles of ``column`` cutting it into ``num_buckets`` similar-sized ranges.

    One aggregate pass; the result holds at most ``num_buckets - 1`` values.
    """
    if num_buckets <= 1:
        return []
    fractions = [i / num_buckets for i in range(1, num_buckets)]
    row = df.select(F.percentile_approx(_numeric(df, column), fractions, 10_000).alias("q")).first()
    values = row["q"] if row is not None else None
    return sorted({v for v in (values or []) if v is not None})


def range_bucketed(df: DataFrame, order_by: Sequence[str], num_buckets: int | None = None,
                   bucket_col: str = _BUCKET, boundary_source: DataFrame | None = None) -> DataFrame:
    """Tag each row with the number of its range of the leading order column.

    Ranges follow the order: every row of bucket ``i`` sorts before every
    row of bucket ``i + 1``, and rows with equal leading values share a
    bucket.  Boundaries are sampled once and written into the plan as
    literals, so every branch of the plan, and every retry of a task, puts a
    row in the same bucket.  ``boundary_source`` (for example the raw table
    ``df`` was decoded from) supplies the sample for the boundaries: reading
    one raw column is far cheaper than decoding ``df`` twice, and balance
    only needs the two to be distributed alike.
    """
    n = bucket_count(df.sparkSession, num_buckets)
    bounds = order_boundaries(df if boundary_source is None else boundary_source, order_by[0], n)
    return df.withColumn(bucket_col, _search(_numeric(df, order_by[0]), bounds, 0, len(bounds)))


def prefix_max(df: DataFrame, value: str | Column, order_by: Sequence[str], out: str,
               inclusive: bool = False, num_buckets: int | None = None,
               boundary_source: DataFrame | None = None, bucket_col: str | None = None) -> DataFrame:
    """Add ``out``: the greatest ``value`` over rows before each row in ``order_by``.

    ``order_by`` must be a total order (unique per row).  With
    ``inclusive`` the row itself counts.  Null values are ignored; a row with
    no earlier non-null value gets null.  ``value`` may be a struct, which
    gives an arg-max (its first field decides, later fields break ties).
    ``bucket_col`` reuses range buckets the rows already carry (numbers that
    never decrease along ``order_by``) instead of sampling new ones.
    """
    value_col = F.col(value) if isinstance(value, str) else value
    valued = df.withColumn("_scan_value", value_col)
    if bucket_col is not None:
        tagged = valued.withColumn(_BUCKET, F.col(bucket_col))
    else:
        tagged = range_bucketed(valued, order_by, num_buckets, boundary_source=boundary_source)
    last = Window.currentRow if inclusive else -1
    in_bucket = Window.partitionBy(_BUCKET).orderBy(*order_by).rowsBetween(Window.unboundedPreceding, last)
    local = tagged.withColumn("_scan_local", F.max("_scan_value").over(in_bucket))
    # One row per bucket, then the maximum over all earlier buckets: a table
    # of at most num_buckets rows.
    summaries = tagged.groupBy(_BUCKET).agg(F.max("_scan_value").alias("_scan_bucket_max"))
    earlier = Window.orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    prior = summaries.select(_BUCKET, F.max("_scan_bucket_max").over(earlier).alias("_scan_prior"))
    joined = local.join(F.broadcast(prior), _BUCKET, "left")
    return joined.withColumn(out, F.greatest("_scan_local", "_scan_prior")).drop(
        _BUCKET, "_scan_value", "_scan_local", "_scan_prior")


def keyed_running_sum(df: DataFrame, keys: Sequence[str], order_by: Sequence[str], value: str | Column,
                      out: str, bucket: Column, first_of: dict[str, str] | None = None) -> DataFrame:
    """Add ``out``: per key, the sum of ``value`` over rows up to and including each row.

    ``bucket`` must not decrease along ``order_by`` (for example
    ``line_no div 1_000_000`` or a :func:`range_bucketed` column).  Each
    window partition holds one key's rows of one bucket, so a key with a
    third of all rows is still spread over many tasks.  Keys compare
    null-safely; null values add nothing.  ``first_of`` maps output names to columns whose value at
    the key's first row (in order) is attached to every row of the key.
    """
    first_of = dict(first_of or {})
    value_col = F.col(value) if isinstance(value, str) else value
    tagged = df.withColumn(_BUCKET, bucket).withColumn("_scan_value", value_col)
    in_bucket = (Window.partitionBy(*keys, _BUCKET).orderBy(*order_by)
                 .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = tagged.withColumn("_scan_local", F.sum("_scan_value").over(in_bucket))
    first_in_bucket = [F.min_by(src, F.struct(*order_by)).alias(f"_scan_first_{i}")
                       for i, src in enumerate(first_of.values())]
    totals = tagged.groupBy(*keys, _BUCKET).agg(F.sum("_scan_value").alias("_scan_total"), *first_in_bucket)
    earlier = Window.partitionBy(*keys).orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    whole_key = Window.partitionBy(*keys).orderBy(_BUCKET).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing)
    prior = totals.select(*[F.col(k).alias(f"_scan_key_{i}") for i, k in enumerate(keys)],
                          F.col(_BUCKET).alias("_scan_prior_bucket"),
                          F.sum("_scan_total").over(earlier).alias("_scan_prior"),
                          *[F.first(f"_scan_first_{i}").over(whole_key).alias(name)
                            for i, name in enumerate(first_of)])
    cond = [local[k].eqNullSafe(prior[f"_scan_key_{i}"]) for i, k in enumerate(keys)]
    cond.append(local[_BUCKET] == prior["_scan_prior_bucket"])
    joined = local.join(prior, cond, "inner")
    result = joined.withColumn(out, F.coalesce(F.col("_scan_prior"), F.lit(0)) + F.coalesce(F.col("_scan_local"), F.lit(0)))
    return result.drop(_BUCKET, "_scan_value", "_scan_local", "_scan_prior",
                       "_scan_prior_bucket", *[f"_scan_key_{i}" for i in range(len(keys))])


def keyed_previous(df: DataFrame, keys: Sequence[str], order_by: Sequence[str], columns: Sequence[str],
                   time_col: str, lookback: int, bucket_size: int, prefix: str = "prev_") -> DataFrame:
    """Add the previous row's ``columns`` per key, when it lies within ``lookback``.

    Rows are ordered by ``order_by`` within a key, and ``order_by`` must start
    with the integer ``time_col``.  The previous row is reported only when
    ``time_col`` differs by at most ``lookback``; otherwise the ``prefix``
    columns are null.  To keep hot keys parallel, rows are split into
    ``bucket_size`` buckets of ``time_col``; each bucket also receives the rows
    from the last ``lookback`` units of the bucket before it as context, which
    is all a row can pair with.
    """
    if lookback >= bucket_size:
        raise ValueError("bucket_size must exceed lookback")
    home_bucket = F.floor(F.col(time_col) / F.lit(bucket_size))
    home = df.withColumn(_BUCKET, home_bucket).withColumn("_scan_home", F.lit(True))
    next_start = (home_bucket + 1) * F.lit(bucket_size)
    context = (df.where(F.col(time_col) >= next_start - F.lit(lookback))
               .withColumn(_BUCKET, home_bucket + 1).withColumn("_scan_home", F.lit(False)))
    both = home.unionByName(context)
    w = Window.partitionBy(*keys, _BUCKET).orderBy(*order_by)
    prev_time = F.lag(time_col).over(w)
    within = prev_time.isNotNull() & (F.col(time_col) - prev_time <= F.lit(lookback))
    out = both
    for c in columns:
        out = out.withColumn(prefix + c, F.when(within, F.lag(c).over(w)))
    return out.where("_scan_home").drop(_BUCKET, "_scan_home")
