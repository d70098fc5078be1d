"""Placing rows in shards by descending a weighted tree of regions, racks and shards.

At each level every child draws a number from the row's key and its own name; the
smallest draw over weight wins. A child's draw depends on nothing but its name, so
changing a weight moves rows only into or out of the subtrees that hold it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Node:
    """A region or rack with ``children``, or a shard with a number and a weight."""

    name: str
    children: tuple["Node", ...] = ()
    shard: int | None = None
    own_weight: float = 1.0

    @property
    def weight(self) -> float:
        return sum(c.weight for c in self.children) if self.children else self.own_weight


def regular_tree(regions: int, racks: int, shards: int) -> Node:
    """A tree of equal shards, numbered from 0: ``shards`` in each of ``racks`` in each region."""
    number = iter(range(regions * racks * shards))
    return Node("root", tuple(
        Node(f"region-{r}", tuple(
            Node(f"region-{r}/rack-{k}", tuple(Node(f"shard-{n}", shard=n) for _, n in zip(range(shards), number)))
            for k in range(racks)))
        for r in range(regions)))


def with_shard(tree: Node, number: int, weight: float = 1.0) -> Node:
    """The tree with one more shard, in a region and rack of its own.

    No weight of an existing subtree changes, so rows move into the new shard only.
    """
    shard = Node(f"shard-{number}", shard=number, own_weight=weight)
    rack = Node(f"region-of-{number}/rack-0", (shard,))
    return Node(tree.name, (*tree.children, Node(f"region-of-{number}", (rack,))))


def with_shards(rows: DataFrame, tree: Node, keys: list[str], column: str = "shard") -> DataFrame:
    """Add each row's shard number, decided by ``keys`` and the tree. A null key is a key like any other.

    One level is descended after the other: ``column`` holds the number of the node reached so far.
    """

    def draw(child: Node, number: int) -> Column:
        hashed = F.shiftrightunsigned(F.xxhash64(F.lit(child.name), *(F.col(f"`{k}`") for k in keys)), 12)
        uniform = (hashed + F.lit(0.5)) / F.lit(2.0 ** 52)  # 52 bits and a half are exact in a double
        return F.struct((-F.log(uniform) / F.lit(child.weight)).alias("draw"), F.lit(number).alias("node"))

    level, rows = [tree], rows.withColumn(column, F.lit(0))
    while any(node.children for node in level):
        below: list[Node] = []
        choice = F.lit(None).cast("int")
        for at, node in enumerate(level):
            children = [c for c in node.children if c.weight > 0] or [node]
            draws = [draw(c, len(below) + i) for i, c in enumerate(children)]
            best = F.least(*draws)["node"] if len(draws) > 1 else F.lit(len(below))
            choice = F.when(F.col(column) == at, best).otherwise(choice)
            below += children
        level, rows = below, rows.withColumn(column, choice)
    return rows.withColumn(column, F.get(F.array(*(F.lit(n.shard) for n in level)), F.col(column)))


def with_slots(rows: DataFrame, shard: str, order: list[Column], bucket_rows: int = 1_000_000) -> DataFrame:
    """Number each shard's rows from 0 without a gap, as column ``slot`` (long).

    Rows are dealt by a hash of ``order`` into buckets of about ``bucket_rows`` within
    their shard; a bucket is numbered on its own and starts where the one before ends.
    So no task holds a whole shard, and the numbering table has one row per bucket.
    """
    spark = rows.sparkSession
    buckets = max(int(spark.conf.get("spark.sql.shuffle.partitions")), rows.count() // bucket_rows + 1)
    dealt = rows.withColumn("_bucket", F.pmod(F.xxhash64(*order), F.lit(buckets)))
    starts = (
        dealt.groupBy(shard, "_bucket").count()
        .withColumn("_start", F.sum("count").over(
            Window.partitionBy(shard).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)))
        .select(shard, "_bucket", F.coalesce("_start", F.lit(0)).alias("_start"))
    )
    place = F.row_number().over(Window.partitionBy(shard, "_bucket").orderBy(*order))
    return (
        dealt.withColumn("_place", place).join(starts, [shard, "_bucket"])
        .withColumn("slot", F.col("_start") + F.col("_place") - 1)
        .drop("_bucket", "_place", "_start")
    )
