"""Shards, mixtures and benchmark search: their laws, on small tables."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from tidepool.llm.benchmarks import contained_items, without_items
from tidepool.llm.mixing import mix_sources, poisson_distribution, tempered_weights
from tidepool.llm.sharding import regular_tree, with_shard, with_shards, with_slots

TREE = regular_tree(3, 2, 4)


def test_shards_are_even_and_grow_only_into_the_new_one(spark):
    bigger, biggest = with_shard(TREE, 24), with_shard(with_shard(TREE, 24), 25)
    rows = spark.range(60_000)
    for name, tree in (("a", TREE), ("b", bigger), ("c", biggest)):
        rows = with_shards(rows, tree, ["id"], name)
    counts = {r["a"]: r["count"] for r in rows.groupBy("a").count().collect()}
    assert sorted(counts) == list(range(24))
    assert all(abs(n - 2500) < 6 * math.sqrt(2500) for n in counts.values())
    assert {r.b for r in rows.where("a != b").select("b").distinct().collect()} == {24}
    assert {r.c for r in rows.where("b != c").select("c").distinct().collect()} == {25}
    assert abs(rows.where("b = 24").count() - 2400) < 300


def test_slots_have_no_gaps(spark):
    rows = spark.createDataFrame([(None, "x")] * 5 + [(i % 50, "x") for i in range(300)], "doc_id long, count string")
    placed = with_slots(with_shards(rows, TREE, ["doc_id"]), "shard", [F.col("doc_id")], bucket_rows=10)
    found = placed.groupBy("shard").agg(F.sort_array(F.collect_list("slot")).alias("slots")).collect()
    assert sum(len(r.slots) for r in found) == 305
    assert all(r.slots == list(range(len(r.slots))) for r in found)
    assert with_slots(rows.limit(0).withColumn("shard", F.lit(1)), "shard", [F.col("doc_id")]).count() == 0


def test_poisson_distribution(spark):
    got = spark.createDataFrame([(0.3,), (40.0,)], "rate double").select("rate", poisson_distribution(F.col("rate")).alias("p")).collect()
    for r in got:
        terms = [math.exp(k * math.log(r.rate) - r.rate - math.lgamma(k + 1)) for k in range(len(r.p))]
        assert all(abs(p - sum(terms[: k + 1])) < 1e-9 for k, p in enumerate(r.p))


def test_mixture_meets_the_weights_and_is_the_same_again(spark):
    docs = spark.range(20_000).select(
        F.col("id").alias("doc_id"), F.lit("t").alias("text"), F.when(F.col("id") < 15_000, "big").when(F.col("id") < 19_000, "small").alias("source"),
        F.lit(1).alias("weight"))
    weights = spark.createDataFrame([("big", 1.0), ("small", 2.0), (None, 1.0), ("absent", 5.0)], "source string, weight double")
    got = mix_sources(docs, weights)
    assert got.columns == docs.columns
    counts = {r["source"]: r["count"] for r in got.groupBy("source").count().collect()}
    assert abs(counts["big"] - 5000) < 400 and abs(counts["small"] - 10_000) < 600 and abs(counts[None] - 5000) < 600
    assert got.exceptAll(mix_sources(docs.repartition(7), weights)).isEmpty()
    assert mix_sources(docs.limit(0), weights).count() == 0
    assert tempered_weights(docs, "source", 0.0).select("weight").distinct().count() == 1


def test_benchmark_items_are_found_from_four_fifths_on(spark):
    item = [f"q{i}" for i in range(34)]  # 30 shingles, all different
    filler = " ".join(f"f{i}" for i in range(3000))
    docs = [
        (1, f"{filler} {' '.join(item)} {filler}"), (2, " ".join(item[:28])), (3, " ".join(item[:27])), (4, " ".join(item).upper()),
        (5, None), (6, ""), (7, filler), (8, " ".join(item)), (8, " ".join(item)), (None, " ".join(item)), (9, "q0 q1 q2"),
    ]
    docs = spark.createDataFrame(docs, "doc_id long, text string").withColumn("value", F.lit(1))
    items = spark.createDataFrame([(1, " ".join(item)), (2, None), (3, "too short"), (4, "")], "item_id long, text string")
    found = contained_items(docs, items).collect()
    assert sorted((r.doc_id or 0, r.item_id, r.n_shared) for r in found) == [(0, 1, 30), (1, 1, 30), (2, 1, 24), (4, 1, 30), (8, 1, 30)]
    left = without_items(docs, items)
    assert left.columns == docs.columns
    assert sorted(r.doc_id for r in left.collect()) == [3, 5, 6, 7, 9]
    assert contained_items(docs.limit(0), items).count() == 0 and without_items(docs, items.limit(0)).count() == 11


def test_a_tiny_source_can_be_repeated_very_often(spark):
    docs = spark.createDataFrame([(i, "t", "big") for i in range(50)] + [(99, "t", "tiny")], "doc_id long, text string, source string")
    weights = spark.createDataFrame([("tiny", 1.0)], "source string, weight double")
    n = mix_sources(docs, weights, size=4000).count()
    assert abs(n - 51 * 4000) < 6 * math.sqrt(51 * 4000)
