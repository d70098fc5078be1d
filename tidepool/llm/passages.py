"""Removing passages that occur earlier in the collection, by relative Lempel-Ziv parsing.

Each block of documents is a reference block: the hashes of its word windows are indexed. A
document is parsed from left to right against all of them. A factor starts where the next
``size`` words occur earlier and goes on for as long as they do; other words stand for
themselves. Windows that reach over the end of a factor are looked up like all others, so a
repeat that the parse cuts in two is found as well.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tidepool.llm.blocks import BLOCK_BYTES, ask_all, in_blocks
from tidepool.llm.words import FIRST, WordHashes, run_hashes
from tidepool.session import ship_with_tasks

ship_with_tasks(sys.modules[__name__])

PART_WINDOWS = 1_500_000
RESULT = "doc_id long, n_words long, n_removed long, factors array<struct<start:int,length:int>>, text string"


def packed(keys: np.ndarray, checks: np.ndarray) -> bytes:
    """Rising 64-bit keys as steps of as few bytes as the largest needs, then 16 more bits for each."""
    steps = np.diff(keys)
    wide = (int(steps.max()).bit_length() + 7) // 8 if len(steps) else 0
    planes = steps.view(np.uint8).reshape(-1, 8)[:, :wide].T
    return b"".join((len(keys).to_bytes(4, "little"), bytes([wide]), keys[:1].tobytes(), planes.tobytes(), checks.tobytes()))


def unpacked(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    n, wide = int.from_bytes(data[:4], "little"), data[4]
    steps = np.zeros((n, 8), np.uint8)
    steps[0] = np.frombuffer(data, np.uint8, 8, 5)
    end = 13 + (n - 1) * wide
    steps[1:, :wide] = np.frombuffer(data, np.uint8, end - 13, 13).reshape(wide, n - 1).T
    return np.cumsum(steps.view(np.uint64).ravel(), dtype=np.uint64), np.frombuffer(data, np.uint16, n, end)


def firsts(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct keys in rising order, the first position of each, and each position's distinct key."""
    order = np.argsort(keys)
    ordered = keys[order]
    new = np.ones(len(keys), bool)
    new[1:] = ordered[1:] != ordered[:-1]
    starts = np.flatnonzero(new)
    which = np.empty(len(keys), np.int64)
    which[order] = np.cumsum(new) - 1
    first = np.minimum.reduceat(order, starts) if len(starts) else order
    return ordered[starts], first, which


class Windows:
    """The word windows of a block's documents, in order of id, then text; ids that are missing come last."""

    def __init__(self, block: pa.Table, size: int):
        ids, texts = block.column("doc").to_pylist(), block.column("text").to_pylist()
        order = sorted(range(len(ids)), key=lambda i: (ids[i] is None, ids[i] or 0, texts[i] or b""))
        self.ids, self.size = [ids[i] for i in order], size
        self.words = [(texts[i] or b"").split() for i in order]
        memory = WordHashes()
        hashes = np.concatenate([memory.of(w) for w in self.words])
        lengths = np.array([len(w) for w in self.words])
        self.counts = np.maximum(lengths - size + 1, 0)
        whole = np.repeat(np.cumsum(lengths), lengths) - np.arange(len(hashes)) >= size  # within one document
        whole = whole[: max(len(hashes) - size + 1, 0)]
        self.keys, self.first, self.which = firsts(run_hashes(hashes, size)[whole])
        self.checks = (run_hashes(hashes, size, FIRST)[whole][self.first] >> np.uint64(48)).astype(np.uint16)

    def by_part(self, parts: int) -> np.ndarray:
        """Where each part's keys begin: a part is a range of the hash space."""
        part = ((self.keys >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
        return np.searchsorted(part, np.arange(parts + 1, dtype=np.uint64))


def parse(found: np.ndarray, size: int) -> list[tuple[int, int]]:
    """The factors (start, length) of a document, from whether each window occurs earlier; overlaps are joined."""
    at = np.flatnonzero(found)
    if not len(at):
        return []
    breaks = np.flatnonzero(np.diff(at) > size)
    starts, ends = at[np.r_[0, breaks + 1]], at[np.r_[breaks, len(at) - 1]] + size
    return list(zip(starts.tolist(), (ends - starts).tolist()))


def without_repeats(docs: DataFrame, doc: str = "doc_id", text: str = "text", size: int = 20,
                    block_bytes: int = BLOCK_BYTES, part_windows: int = PART_WINDOWS) -> DataFrame:
    """Remove every word in a window of ``size`` words that also starts earlier in the collection.

    Earlier means in a document of smaller id, or before in the same one. Words are split at ASCII
    white space and compared unchanged; all windows are judged on the texts as given. One row per
    row of ``docs``: ``doc_id``, ``n_words``, ``n_removed``, the removed ``factors`` (first word and
    length) and the kept ``text``, words joined by one space. A null text has no words. Rows that
    share an id are taken in order of their text, so a repeated row is removed as a whole (from
    ``size`` words on); rows without an id come last. Windows are compared by 80 bits of hash.
    """
    blocks = in_blocks(docs, doc, text, block_bytes)
    parts = max(1, blocks.text_bytes // 6 // part_windows)

    def ask(block: pa.Table) -> pa.Table:
        own = Windows(block, size)
        ends = own.by_part(parts)
        rows = [(p, packed(own.keys[a:b], own.checks[a:b])) for p, (a, b) in enumerate(zip(ends, ends[1:])) if b > a]
        number = block.column("_block")[0].as_py()
        return pa.table({"part": pa.array([r[0] for r in rows], pa.int32()), "block": pa.array([number] * len(rows), pa.int32()),
                         "asked": pa.array([r[1] for r in rows], pa.binary())})

    def answer(part: pa.Table) -> pa.Table:
        part = part.sort_by("block")
        lists = [unpacked(x.as_py()) for x in part.column("asked")]
        checks = np.concatenate([c for _, c in lists])
        _, first, which = firsts(np.concatenate([k for k, _ in lists]))
        source = first[which]
        seen = (source < np.arange(len(source))) & (checks[source] == checks)
        ends = np.cumsum([0] + [len(c) for _, c in lists])
        replies = [np.packbits(seen[a:b]).tobytes() for a, b in zip(ends, ends[1:])]
        return pa.table({"part": part.column("part"), "block": part.column("block"), "reply": pa.array(replies, pa.binary())})

    def take(block: pa.Table, replies: pa.Table) -> pa.Table:
        own = Windows(block, size) if block.num_rows else None
        if own is None:
            return pa.table({k: [] for k in ("doc_id", "n_words", "n_removed", "factors", "text")}, TYPES)
        ends, seen = own.by_part(parts), np.zeros(len(own.keys), bool)
        for p, reply in zip(replies.column("part").to_pylist(), replies.column("reply").to_pylist()):
            a, b = ends[p], ends[p + 1]
            seen[a:b] = np.unpackbits(np.frombuffer(reply, np.uint8), count=b - a).astype(bool)
        found = np.ones(len(own.which), bool)
        found[own.first] = seen
        factors, texts, at = [], [], 0
        for words, n in zip(own.words, own.counts):
            own_factors = parse(found[at : at + n], size)
            at, kept, end = at + n, [], 0
            for start, length in own_factors:
                kept += words[end:start]
                end = start + length
            factors.append(own_factors)
            texts.append(b" ".join(kept + words[end:]).decode())
        return pa.table({
            "doc_id": own.ids, "n_words": [len(w) for w in own.words], "n_removed": [sum(n for _, n in f) for f in factors],
            "factors": [[{"start": s, "length": n} for s, n in f] for f in factors], "text": texts}, TYPES)

    return ask_all(blocks, ask, answer, take, RESULT)


TYPES = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()),
                   ("factors", pa.list_(pa.struct([("start", pa.int32()), ("length", pa.int32())]))), ("text", pa.string())])
