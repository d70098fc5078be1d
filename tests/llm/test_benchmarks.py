"""Benchmark items in documents, against a search of every item in every document."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from tidepool.llm.benchmarks import contained_items, item_shingles, item_sketches, without_items

DOCS, ITEMS = "doc_id long, text string, shingles string, value int", "item_id string, text string, hashes string"


def contained(docs: list[tuple], items: list[tuple], share: float = 0.8) -> dict:
    def runs(words, n):
        return {tuple(words[i : i + n]) for i in range(len(words) - n + 1)}

    out = {}
    for item, text, *_ in items:
        words = (text or "").lower().split()
        if words:
            n = min(5, len(words))
            own = runs(words, n)
            for doc, body, *_ in docs:
                if (shared := len(own & runs((body or "").lower().split(), n))) >= share * len(own):
                    out[doc, item] = (shared, len(own))
    return out


def test_pairs_equal_those_of_a_full_search(spark):
    rng = random.Random(11)
    word = lambda: f"w{rng.randrange(60)}"
    items = [(f"i{k}", " ".join(word() for _ in range(rng.choice([1, 2, 3, 4, 5, 6, 15, 40]))), "x") for k in range(40)]
    items += [("none", None, "x"), ("blank", " \n", "x"), ("again", items[0][1], "x"), items[3]]
    docs = [(0, None, "x", 1), (1, "", "x", 1), (2, items[6][1].upper(), "x", 1)]
    for d in range(3, 60):
        parts = [word() for _ in range(rng.randint(0, 60))]
        for _, text, _ in rng.sample(items[:40], 3):
            copied = text.split()
            if rng.random() < 0.5:
                copied[rng.randrange(len(copied))] = "other"
            at = rng.randint(0, len(parts))
            parts[at:at] = copied
        docs.append((d, " ".join(parts), "x", 1))
    got = contained_items(spark.createDataFrame([*docs, docs[5]], DOCS), spark.createDataFrame(items, ITEMS)).collect()
    expected = contained(docs, items)
    assert len(got) == len(expected) and {(r.doc_id, r.item_id): (r.n_shared, r.n_shingles) for r in got} == expected
    assert any(n == 1 for _, n in expected.values())


def test_a_shared_opening_makes_no_candidates(spark):
    # Made-up items and documents that begin with the same instruction and go on differently.
    opening = "read the text below and choose the best of the four given answers "
    items = spark.createDataFrame([(f"i{k}", opening + " ".join(f"q{k}x{w}" for w in range(12)), "") for k in range(300)], ITEMS)
    sketches = item_sketches(item_shingles(items, "item_id", "text", 5), "item_id", 0.8)
    shared = item_shingles(spark.createDataFrame([("o", opening, "")], ITEMS), "item_id", "text", 5).select(F.explode("hashes").alias("value"))
    assert sketches.join(shared, "value").isEmpty()


def test_documents_with_an_item_go_and_empty_tables_work(spark):
    docs = spark.createDataFrame([(1, "it holds Secret words here", "mine", 1), (2, "secret other words", "mine", 2), (None, "secret words", "mine", 3)], DOCS)
    items = spark.createDataFrame([("two", "secret words", "")], ITEMS)
    assert [tuple(r) for r in without_items(docs, items).collect()] == [(2, "secret other words", "mine", 2)]
    assert without_items(docs, items.limit(0)).count() == 3 and without_items(docs.limit(0), items).count() == 0
