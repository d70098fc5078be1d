"""Asking the whole collection about what each block of documents holds.

Documents are cut into blocks by ranges of their id. A block sends short lists of hashes,
one for each part of the hash space; a part answers every block's list in place; the block
takes the answers to its texts. Neither texts nor single hashes travel as rows of their own,
and both block and part have a bounded size however large the collection is.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_BYTES = 6_000_000


@dataclass(frozen=True)
class Blocks:
    """``rows`` has the document id, the text as UTF-8 bytes and ``_block``, which rises with the id."""

    rows: DataFrame
    text_bytes: int


def in_blocks(docs: DataFrame, doc: str, text: str, block_bytes: int = BLOCK_BYTES) -> Blocks:
    """Cut ``docs`` into id ranges of about ``block_bytes`` of text. Rows without an id form the last block."""
    rows = docs.select(F.col(doc).cast("long").alias("doc"), F.col(text).cast("binary").alias("text"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = max(1, -(-size // block_bytes))
    cuts = []
    if n > 1:
        cuts = rows.agg(F.percentile_approx("doc", [i / n for i in range(1, n)], max(10_000, 20 * n))).first()[0] or []
    splits = [float("-inf"), *sorted({float(c) for c in cuts}), float("inf")]
    if len(splits) < 3:
        splits.insert(1, 0.0)
    cut = Bucketizer(splits=splits, inputCol="_id", outputCol="_range", handleInvalid="keep")
    blocked = cut.transform(rows.withColumn("_id", F.col("doc").cast("double"))).select(
        "doc", "text", F.col("_range").cast("int").alias("_block"))
    return Blocks(blocked, size)


def ask_all(blocks: Blocks, ask: Callable, answer: Callable, take: Callable, result: str) -> DataFrame:
    """Run the three steps on pyarrow tables.

    ``ask(block)`` gives rows (part int, block int, asked binary); ``answer(part)`` turns all of a
    part's rows into (part int, block int, reply binary); ``take(block, replies)`` gives ``result``.
    """
    asked = blocks.rows.groupBy("_block").applyInArrow(ask, "part int, block int, asked binary")
    replies = asked.groupBy("part").applyInArrow(answer, "part int, block int, reply binary")
    return blocks.rows.groupBy("_block").cogroup(replies.groupBy("block")).applyInArrow(take, result)
