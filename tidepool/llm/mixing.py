"""Mixing sources to target weights by repeating documents a Poisson number of times."""

from __future__ import annotations

import math
import sys

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.session import ship_with_tasks

ship_with_tasks(sys.modules[__name__])


def tempered_weights(docs: DataFrame, source: str, exponent: float) -> DataFrame:
    """Target weights in proportion to each source's row count to the power ``exponent``.

    1 keeps the sources as they are, 0 makes them equal. One row per source, null included.
    """
    return docs.groupBy(source).count().select(source, F.pow("count", F.lit(exponent)).alias("weight"))


def poisson_distribution(rate: Column) -> Column:
    """P(N <= k) for k = 0, 1, ... of a Poisson number with mean ``rate``, as an array.

    It ends where what is left is too small for a double. Terms are built in
    logarithms, so that a large rate doesn't underflow.
    """
    def sums(mean: float) -> np.ndarray:
        k = np.arange(math.ceil(mean + 16 * math.sqrt(mean) + 32) + 1)
        return np.cumsum(np.exp(k * math.log(mean) - mean - np.cumsum(np.log(np.maximum(k, 1)))))

    @F.pandas_udf("array<double>")
    def table(means):
        return pd.Series([sums(mean) for mean in means], dtype=object)

    return table(rate)


def mix_sources(docs: DataFrame, weights: DataFrame, source: str = "source", key: tuple[str, ...] = ("doc_id", "text"),
                size: float = 1.0, seed: int = 17) -> DataFrame:
    """Repeat each document so that the sources' shares meet ``weights``, in random order.

    ``weights`` has columns ``source`` and ``weight`` (any positive scale; a source that
    is missing there, or has weight 0, is left out). The result has about ``size`` times as
    many rows as ``docs``. A document of a source with mean repetition rate r appears a
    Poisson(r) number of times, decided by a hash of ``key`` and ``seed``: a rerun gives the
    same rows. Rows equal in ``key`` are repeated equally often. All columns are kept.
    The last step deals the copies out by a hash and sorts them by it: a global shuffle.
    """
    counts = docs.groupBy(source).count().withColumnRenamed("count", "_rows")
    named = weights.select(F.col(source).alias("_source"), F.col("weight").cast("double").alias("_weight"))
    total = named.join(counts, F.col("_source").eqNullSafe(F.col(source))).agg(F.sum("_weight"), F.sum("_rows")).first()
    if not total or not total[0]:
        return docs.limit(0)
    all_rows = docs.count()
    rates = (
        counts.join(named, F.col(source).eqNullSafe(F.col("_source")))
        .select("_source", (F.lit(size * all_rows / total[0]) * F.col("_weight") / F.col("_rows")).alias("_rate"))
        .where("_rate > 0").select("_source", poisson_distribution(F.col("_rate")).alias("_distribution"))
    )
    columns = [F.col(f"`{k}`") for k in key]
    number = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 12)
    uniform = (number + F.lit(0.5)) / F.lit(2.0 ** 52)
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        docs.join(rates, F.col(source).eqNullSafe(F.col("_source")))
        .withColumn("_uniform", uniform)
        .withColumn("_copies", F.size(F.filter("_distribution", lambda p: p <= F.col("_uniform"))))
        .where("_copies > 0")
        .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
        .withColumn("_order", F.xxhash64(F.lit(seed + 1), "_copy", *columns))
        .repartition(partitions, "_order").sortWithinPartitions("_order")
        .select(*[F.col(f"`{c}`") for c in docs.columns])
    )
