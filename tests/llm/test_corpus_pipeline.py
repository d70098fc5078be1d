"""The whole pipeline over a small made-up collection whose survivors are known."""

from __future__ import annotations

import random

import corpus_pipeline
from pyspark.sql import functions as F

SCHEMA = "doc_id long, text string, lang string, source string, n_words string"


def test_junk_copies_and_leaks_go_and_columns_stay(spark, tmp_path):
    rng = random.Random(12)
    prose = lambda n: " ".join(rng.choice("abcdefgh") * rng.randint(1, 4) + str(rng.randrange(900)) for _ in range(n))
    good = {i: prose(120) for i in range(300)}
    junk = {i: "### BUY $$$ NOW ||| " * rng.randint(20, 40) + prose(5) for i in range(300, 400)}
    leak, item = prose(60), prose(30)
    docs = good | junk | {400: good[7] + " end", 401: leak + " " + item}
    stored = lambda rows, schema, name: spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / f"{name}.parquet"))
    stored([(i, t, "en", "web", "mine") for i, t in docs.items()], SCHEMA, "documents")
    stored([(i, int(i in good), 0) for i in range(400)], "doc_id long, quality int, toxic int", "labels")
    stored([("i", item)], "item_id string, text string", "benchmark")
    rows = spark.read.parquet(str(tmp_path / "documents.parquet"))
    for name, stage in corpus_pipeline.STAGES[:3]:
        rows = stage(spark, rows, str(tmp_path))
        assert rows.columns == ["doc_id", "text", "lang", "source", "n_words"], name
    assert {r.doc_id for r in rows.collect()} == set(good)
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in result.collect()} <= set(good) and result.where("n_words != 'mine'").isEmpty()
    shards = result.groupBy("shard").agg(F.count("*").alias("n"), F.countDistinct("slot").alias("slots"), F.max("slot").alias("last")).collect()
    assert all(r.n == r.slots == r["last"] + 1 for r in shards)


def test_copies_are_judged_by_id_and_text(spark):
    text = " ".join(map(str, range(40)))
    rows = [(3, text, "", "", ""), (3, text, "", "", ""), (3, "another text of the same id", "", "", ""), (None, text, "", "", ""),
            (None, "alone here", "", "", ""), (5, text, "", "", ""), (5, "not a copy at all", "", "", ""), (6, None, "", "", "")]
    got = corpus_pipeline.keep_one_of_near_copies(spark, spark.createDataFrame(rows, SCHEMA), "").collect()
    assert sorted((str(r.doc_id), r.text and r.text[:7]) for r in got) == [
        ("3", "0 1 2 3"), ("3", "another"), ("5", "not a c"), ("6", None), ("None", "alone h")]
