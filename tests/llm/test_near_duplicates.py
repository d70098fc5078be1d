"""Near-duplicate groups against all pairs, and the parts they are built from."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tidepool.llm.components import connected_components
from tidepool.llm.near_duplicates import ShingleSets, joining_links, near_duplicates, signatures

SCHEMA = "doc_id long, text string, n_shingles string"


def plain_groups(rows: list[tuple], per_cent: int) -> dict:
    """Component of each document by comparing all pairs."""
    sets = {}
    for doc, text, _ in rows:
        words = (text or "").encode().lower().split()
        sets[doc] = {tuple(words[i : i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set())
    group = {doc: doc for doc in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= per_cent * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {d: low if g == high else g for d, g in group.items()}
    return {doc: (len(sets[doc]), group[doc], group[doc] == doc) for doc in sets}


def made_up_copies(seed: int) -> list[tuple]:
    """Invented texts in families of copies that differ in none to several words, and odd rows."""
    rng = random.Random(seed)
    rows = [(900, None, ""), (901, "", ""), (902, " \n", ""), (903, "Two words", ""), (904, "two  WORDS", "")]
    doc = 0
    for _ in range(12):
        base = rng.choices([f"w{i}" for i in range(500)], k=rng.randint(80, 200))
        for _ in range(rng.randint(1, 9)):
            copy = list(base)
            for _ in range(rng.randint(0, 4)):
                copy[rng.randrange(len(copy))] = "changed"
            doc += 1
            rows.append((doc * 37 % 811, " ".join(copy), ""))
    return rows


@pytest.mark.parametrize(("seed", "task_shingles"), [(1, 3_000_000), (2, 400)])
def test_groups_match_all_pairs(spark, seed, task_shingles):
    rows = made_up_copies(seed)
    got = near_duplicates(spark.createDataFrame(rows, SCHEMA), per_cent=85, task_shingles=task_shingles).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == plain_groups(rows, 85)


def test_repeated_rows_missing_ids_and_empty_tables(spark):
    text = " ".join(map(str, range(40)))
    rows = [(3, text, ""), (3, text, ""), (None, text, ""), (None, "alone here", "")]
    got = near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((str(r.doc_id), str(r.component_id), r.kept) for r in got) == [
        ("3", "3", True), ("3", "3", True), ("None", "3", False), ("None", "None", True)]
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_signatures_agree_as_often_as_sets_do():
    rng = np.random.default_rng(3)
    common = rng.integers(0, 2**63, 40_000).astype(np.uint64)
    a, b = np.unique(common[:30_000]), np.unique(common[10_000:])
    one, two = signatures([a, b], 2000)
    assert abs((one == two).mean() - 0.5) < 0.05


@pytest.mark.parametrize("per_cent", [50, 80, 85, 100])
def test_alike_sets_are_found_without_comparing_all(per_cent):
    rng = np.random.default_rng(per_cent)
    sets = [np.arange(5, dtype=np.uint64)] * 2
    for _ in range(25):
        base = rng.integers(0, 400, rng.integers(1, 60))
        sets += [np.unique(np.r_[base[rng.integers(0, 4) :], rng.integers(0, 400, rng.integers(1, 6))]).astype(np.uint64) for _ in range(5)]

    def alike(a, b):
        shared = len(np.intersect1d(a, b))
        return 100 * shared >= per_cent * (len(a) + len(b) - shared)

    index = ShingleSets(sets[:80], per_cent)
    for own in sets:  # also those that the index doesn't hold
        assert index.alike(own).tolist() == [j for j, other in enumerate(sets[:80]) if alike(own, other)]
    group = list(range(len(sets)))
    for a, b in [(a, b) for a in range(len(sets)) for b in range(a) if alike(sets[a], sets[b])]:
        group = [group[b] if g == group[a] else g for g in group]
    links = joining_links(sets, per_cent)
    assert all(alike(sets[a], sets[b]) for a, b in links)
    assert all(group[a] == group[b] for a, b in links) and len(links) == len(sets) - len(set(group))


def test_texts_that_share_a_template_are_no_candidates():
    template = np.arange(300)
    sets = [np.r_[template, 1000 + 100 * i + np.arange(100)].astype(np.uint64) for i in range(500)]  # 60 % alike
    index = ShingleSets(sets, 80)
    assert all(index.candidates(own).tolist() == [i] for i, own in enumerate(sets))
    assert joining_links(sets, 80) == []


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(0, 60)] + [(100, 101), (7, 7)], "a long, b long")
    got = {r.id: r.component for r in connected_components(links).collect()}
    assert got == {**{i: 0 for i in range(61)}, 100: 100, 101: 100}
