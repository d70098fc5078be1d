"""Passage and line removal against plain versions that compare everything with everything."""

from __future__ import annotations

import random
import re
from collections import defaultdict

import pytest

from tidepool.llm import lines, passages

SCHEMA = "doc_id long, text string, n_words int"


def made_up_documents(seed: int, n: int = 60) -> list[tuple]:
    """Invented texts that share passages and lines; with odd white space, nulls and repeated rows."""
    rng = random.Random(seed)
    shared = [" ".join(rng.choices("abcdefgh", k=rng.randint(4, 40))) for _ in range(6)]
    rows = []
    for i in range(n):
        parts = [rng.choice(shared) if rng.random() < 0.4 else " ".join(rng.choices("abcdefghij é ñ Ab".split(), k=rng.randint(0, 30)))
                 for _ in range(rng.randint(0, 6))]
        rows.append((i * 7 % n, rng.choice(["\n", " ", " \n\t", "\x0b", "\x1c", " "]).join(parts), 0))
    return [*rows, (n, None, 0), (n + 1, "", 0), (n + 2, " \n ", 0), (n + 3, rows[0][1], 0), (n + 4, "x " * 3000, 0)]


def brute_passages(rows: list[tuple], size: int) -> dict:
    seen, out = set(), {}
    for doc, text, _ in sorted(rows, key=lambda r: r[0]):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        gone = set()
        for i in range(len(words) - size + 1):
            window = tuple(words[i : i + size])
            if window in seen:
                gone.update(range(i, i + size))
            seen.add(window)
        out[doc] = (len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone))
    return out


def brute_lines(rows: list[tuple], least_chars: int, least_docs: int) -> dict:
    def key(line):
        line = line.strip(" \t\n\x0b\f\r")
        return re.sub("[A-Z]", lambda m: m[0].lower(), line)

    docs = defaultdict(set)
    for doc, text, _ in rows:
        for line in (text or "").split("\n"):
            docs[key(line)].add(doc)
    out = {}
    for doc, text, _ in rows:
        own = (text or "").split("\n")
        kept = [x for x in own if len(key(x)) < least_chars or len(docs[key(x)]) < least_docs or max(docs[key(x)]) == doc]
        out[doc] = (len(own), len(own) - len(kept), "\n".join(kept))
    return out


@pytest.mark.parametrize(("seed", "size", "block_bytes"), [(1, 5, 300), (2, 20, 2000), (3, 8, 10**7)])
def test_passages_match_a_plain_search(spark, seed, size, block_bytes):
    rows = made_up_documents(seed)
    got = passages.without_repeats(spark.createDataFrame(rows, SCHEMA).repartition(5), size=size, block_bytes=block_bytes, part_windows=200)
    assert {r.doc_id: (r.n_words, r.n_removed, r.text) for r in got.collect()} == brute_passages(rows, size)


@pytest.mark.parametrize(("seed", "block_bytes"), [(4, 300), (5, 10**7)])
def test_lines_match_a_plain_count(spark, seed, block_bytes):
    rows = made_up_documents(seed)
    got = lines.without_shared_lines(spark.createDataFrame(rows, SCHEMA).repartition(5), block_bytes=block_bytes, shard_bytes=1000)
    assert {r.doc_id: (r.n_lines, r.n_dropped, r.text) for r in got.collect()} == brute_lines(rows, 20, 3)


def test_rows_that_share_an_id_or_lack_one(spark):
    text = " ".join(map(str, range(30)))
    rows = [(1, text, 0), (1, text, 0), (None, text, 0), (None, None, 0)]
    got = passages.without_repeats(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.doc_id is None, r.n_words, r.n_removed) for r in got) == [(False, 30, 0), (False, 30, 30), (True, 0, 0), (True, 30, 30)]
    got = lines.without_shared_lines(spark.createDataFrame([*rows, (2, text, 0)], SCHEMA)).collect()
    assert sorted((r.doc_id or 9, r.n_dropped) for r in got) == [(1, 1), (1, 1), (2, 1), (9, 0), (9, 0)]


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert passages.without_repeats(empty).count() == 0
    assert lines.without_shared_lines(empty).count() == 0
