"""Connected components of links held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.llm.storage import saved


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest id reachable from each id: columns ``id`` and ``component``.

    ``links`` has long columns ``a`` and ``b``; ids that no link names are left out. In each round
    an id takes the smallest label among its neighbours and then that label's own label, so the
    number of rounds grows with the logarithm of a component's length. Each round is written to
    the shared folder. Labels are found by grouped minima, which are combined before the shuffle.
    """
    both = saved(links.where("a != b").select("a", "b").unionByName(links.where("a != b").select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(), "links")
    labels = saved(both.groupBy("a").agg(F.min("b").alias("b")).select(F.col("a").alias("id"), F.least("a", "b").alias("component")), "labels")
    while True:
        of = labels.select(F.col("id").alias("b"), F.col("component").alias("near"))
        lower = both.join(of, "b").groupBy(F.col("a").alias("id")).agg(F.min("near").alias("near"))
        hooked = labels.join(lower, "id").select("id", F.col("component").alias("old"), F.least("component", "near").alias("near"))
        step = labels.select(F.col("id").alias("near"), F.col("component").alias("far"))
        new = saved(hooked.join(step, "near").select("id", "old", F.least("near", "far").alias("component")), "labels")
        labels = new.select("id", "component")
        if new.where("old != component").isEmpty():
            return labels
