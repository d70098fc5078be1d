"""Removing lines that many documents share.

The distinct lines' hashes are sharded. Each shard builds a minimal perfect hash over its own,
which gives every line a slot in three plain arrays: a fingerprint, the number of documents
and the last document that holds it. Blocks of documents probe these arrays with their lines.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from tidepool.llm.blocks import BLOCK_BYTES, ask_all, in_blocks
from tidepool.llm.words import mixed
from tidepool.session import ship_with_tasks

ship_with_tasks(sys.modules[__name__])

ASKED = np.dtype([("key", np.uint64), ("check", np.uint64), ("docs", np.int64), ("last", np.int64)])
NO_ID = np.iinfo(np.int64).max  # stands for a missing id, which comes after all others
KEPT = np.iinfo(np.int64).min  # answers that a line isn't shared by enough documents
SHARD_BYTES = 64_000_000
TYPES = pa.schema([("doc_id", pa.int64()), ("n_lines", pa.int64()), ("n_dropped", pa.int64()), ("text", pa.string())])


class PerfectHash:
    """A minimal perfect hash: distinct keys to the slots 0, 1, ..., each used once.

    Keys that have a position of a bit array to themselves get a slot there, by its rank; the
    others go on to a next, smaller array. It takes about four bits a key.
    """

    def __init__(self, keys: np.ndarray):
        self.levels: list[tuple[int, np.ndarray, np.ndarray]] = []
        base = 0
        while len(keys):
            width = -(-max(len(keys) * 3 // 2, 64) // 64) * 64
            at = self._position(keys, len(self.levels), width)
            alone = np.bincount(at, minlength=width) == 1
            bits = np.packbits(alone, bitorder="little").view(np.uint64)
            ones = np.bitwise_count(bits).astype(np.int64)
            self.levels.append((width, bits, base + np.cumsum(ones) - ones))
            base += int(ones.sum())
            keys = keys[~alone[at]]
        self.size = base

    @staticmethod
    def _position(keys: np.ndarray, level: int, width: int) -> np.ndarray:
        return (mixed(keys + np.uint64(level * 0x632BE59BD9B4E019 % 2**64)) % np.uint64(width)).astype(np.int64)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Each key's slot. A key it wasn't built from gets any slot, or -1."""
        out, left = np.full(len(keys), -1), np.arange(len(keys))
        for level, (width, bits, ranks) in enumerate(self.levels):
            at = self._position(keys[left], level, width)
            word, bit = bits[at >> 6], (at & 63).astype(np.uint64)
            hit = (word >> bit) & np.uint64(1) == 1
            below = np.bitwise_count(word & ((np.uint64(1) << bit) - np.uint64(1)))
            out[left[hit]] = (ranks[at >> 6] + below)[hit]
            left = left[~hit]
        return out


class LineIndex:
    """Fingerprint, number of documents and last document of each distinct line of a shard."""

    def __init__(self, lines: np.ndarray):
        keys = np.unique(lines["key"])
        self.hash = PerfectHash(keys)
        slots = self.hash.slots(lines["key"])
        self.checks = np.zeros(len(keys), np.uint64)
        self.docs, self.last = np.zeros(len(keys), np.int64), np.full(len(keys), KEPT)
        self.checks[slots] = lines["check"]
        np.add.at(self.docs, slots, lines["docs"])
        np.maximum.at(self.last, slots, lines["last"])

    def holder(self, lines: np.ndarray, least_docs: int) -> np.ndarray:
        """The last document of each line in ``least_docs`` documents or more; ``KEPT`` for others."""
        if not self.hash.size:
            return np.full(len(lines), KEPT)
        slots = self.hash.slots(lines["key"])
        shared = (slots >= 0) & (self.checks[slots] == lines["check"]) & (self.docs[slots] >= least_docs)
        return np.where(shared, self.last[slots], KEPT)


def line_key(line: bytes, least: int) -> tuple[int, int] | None:
    """128 bits of hash of a line as it is compared; None if it has fewer than ``least`` characters."""
    line = line.strip().lower()
    if len(line) < least or len(line) < 4 * least and len(line.decode()) < least:
        return None
    return divmod(xxhash.xxh3_128_intdigest(line), 2**64)


def without_shared_lines(docs: DataFrame, doc: str = "doc_id", text: str = "text", least_chars: int = 20,
                         least_docs: int = 3, block_bytes: int = BLOCK_BYTES, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """Drop lines that ``least_docs`` documents or more hold, except in the one of largest id.

    Lines end at a line feed. They are compared without ASCII white space at their ends and with
    A-Z in lower case; shorter ones than ``least_chars`` characters stay. One row per row of
    ``docs``: ``doc_id``, ``n_lines`` (before), ``n_dropped`` and the kept ``text``. A null or empty
    text is one empty line. Rows that share an id count as one document; rows without an id count
    as one that comes after all others.
    """
    blocks = in_blocks(docs, doc, text, block_bytes)
    shards = max(1, blocks.text_bytes // shard_bytes)

    def block_lines(block: pa.Table) -> tuple[list, list]:
        ids = [NO_ID if i is None else i for i in block.column("doc").to_pylist()]
        return ids, [(t or b"").split(b"\n") for t in block.column("text").to_pylist()]

    def ask(block: pa.Table) -> pa.Table:
        held: dict[tuple[int, int], set[int]] = {}
        for own, lines in zip(*block_lines(block)):
            for line in lines:
                if (key := line_key(line, least_chars)) is not None:
                    held.setdefault(key, set()).add(own)
        rows = np.array([(*k, len(own), max(own)) for k, own in held.items()], ASKED)
        shard = rows["key"] % np.uint64(shards)
        found = np.unique(shard)
        return pa.table({"part": pa.array(found.astype(np.int32)), "block": pa.array([block.column("_block")[0].as_py()] * len(found), pa.int32()),
                         "asked": pa.array([rows[shard == s].tobytes() for s in found], pa.binary())})

    def answer(part: pa.Table) -> pa.Table:
        lists = [np.frombuffer(x.as_py(), ASKED) for x in part.column("asked")]
        index = LineIndex(np.concatenate(lists))
        replies = []
        for lines in lists:
            holder = index.holder(lines, least_docs)
            shared = lines[holder != KEPT].copy()
            shared["last"] = holder[holder != KEPT]
            replies.append(shared.tobytes())
        return pa.table({"part": part.column("part"), "block": part.column("block"), "reply": pa.array(replies, pa.binary())})

    def take(block: pa.Table, replies: pa.Table) -> pa.Table:
        last = {(k, c): holder for x in replies.column("reply") for k, c, _, holder in np.frombuffer(x.as_py(), ASKED).tolist()}
        ids, texts = block_lines(block)
        kept = [[x for x in lines if (key := line_key(x, least_chars)) is None or last.get(key, own) == own]
                for own, lines in zip(ids, texts)]
        return pa.table({"doc_id": block.column("doc").to_pylist(), "n_lines": [len(x) for x in texts],
                         "n_dropped": [len(x) - len(k) for x, k in zip(texts, kept)],
                         "text": [b"\n".join(k).decode() for k in kept]}, TYPES)

    return ask_all(blocks, ask, answer, take, "doc_id long, n_lines long, n_dropped long, text string")
