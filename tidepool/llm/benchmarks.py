"""Finding benchmark items inside documents: MinHash containment search by item size.

An item's sketch holds a few hashes of its five-word shingles: first those that the fewest items
share, then the smallest. Items are partitioned by size, and a partition's sketches are just long
enough that a document with the asked share of an item must contain one of its sketch values: of n
shingles at most n - ceil(share * n) may be missing, so one more than that are kept. Candidates
found by a shared value are verified on the shingles' words.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.llm.statistics import lower_ascii, words_of
from tidepool.llm.storage import saved


def _text_of(*words: Column) -> Column:
    return F.concat_ws(" ", *words)


def _shingles(words: Column, size: int, join, shorter: Iterable[int] = ()) -> Column:
    """The distinct runs of ``size`` neighbouring words, and those of the ``shorter`` sizes."""

    def runs(n: int) -> Column:
        parts = F.transform(words, lambda w, i: join(w, *(F.get(words, i + k) for k in range(1, n))))
        return F.slice(parts, 1, F.greatest(F.size(words) - (n - 1), F.lit(0)))

    return F.array_distinct(F.concat(*map(runs, (size, *shorter))))


def item_shingles(items: DataFrame, item: str, text: str, size: int) -> DataFrame:
    """One row per item with a word: its shingles as ``hashes`` and as text; a short item is one shingle."""
    words = items.select(F.col(item), words_of(lower_ascii(F.col(text))).alias("_words")).where(F.size("_words") > 0)

    def of(join) -> Column:
        choice = _shingles(F.col("_words"), size, join)
        for n in range(1, size):
            choice = F.when(F.size("_words") == n, _shingles(F.col("_words"), n, join)).otherwise(choice)
        return choice

    return words.select(item, F.size("_words").alias("n_words"), of(F.xxhash64).alias("hashes"), of(_text_of).alias("shingles"))


def item_sketches(shingled: DataFrame, item: str, share: float) -> DataFrame:
    """One row per item and sketch value.

    Size partitions are powers of two of the shingle count; all sketches of a partition have the
    length that its largest possible member needs. Any that many shingles would do: those that
    many items share, such as an instruction, are taken last, as they find documents without the item.
    """
    largest = F.pow(F.lit(2.0), F.ceil(F.log2(F.size("hashes").cast("double"))))
    kept = (largest - F.ceil(F.lit(share) * largest) + 1).cast("int")
    single = shingled.select(item, kept.alias("_kept"), F.explode("hashes").alias("value")).distinct()
    ranked = single.join(single.groupBy("value").agg(F.count("*").alias("_items")), "value").groupBy(item, "_kept").agg(
        F.sort_array(F.collect_list(F.struct("_items", "value"))).alias("_order"))
    return ranked.select(item, F.explode(F.slice("_order", F.lit(1), F.col("_kept"))["value"]).alias("value"))


def contained_items(docs: DataFrame, items: DataFrame, doc: str = "doc_id", item: str = "item_id", text: str = "text",
                    share: float = 0.8, size: int = 5) -> DataFrame:
    """Pairs of a document and an item of which it has at least ``share`` of the shingles.

    Columns: ``doc``, ``_text_hash`` (with ``doc`` it tells rows of one id apart), ``item``,
    ``n_shared`` and ``n_shingles`` (of the item). A-Z count as lower case. An item of fewer than
    ``size`` words is found where its words follow each other. A null text or one without a word
    contains nothing and isn't searched for; repeated rows give one pair. The item side is as small
    as the benchmark; whether it is sent to every task is left to the size that Spark measures.
    """
    whole = saved(item_shingles(items, item, text, size), "items")
    sketches = saved(item_sketches(whole, item, share), "sketches")
    short = sorted(r["n_words"] for r in whole.where(F.col("n_words") < size).select("n_words").distinct().collect())
    keyed = docs.select(F.col(doc), F.xxhash64(F.col(text)).alias("_text_hash"), F.col(text).alias("_text"))
    hashes = keyed.select(doc, "_text_hash", words_of(lower_ascii(F.col("_text"))).alias("_words")).select(
        doc, "_text_hash", F.explode(_shingles(F.col("_words"), size, F.xxhash64, short)).alias("value"))
    candidates = hashes.join(sketches, "value").select(F.col(doc).alias("_doc"), F.col("_text_hash").alias("_hash"), item).distinct()
    # Written first, so that Spark knows how few they are before it joins the texts with them.
    found = saved(candidates.groupBy("_doc", "_hash").agg(F.collect_set(item).alias("_items")), "candidates")
    texts = keyed.join(found, F.col(doc).eqNullSafe(F.col("_doc")) & (F.col("_text_hash") == F.col("_hash")))
    return (
        texts.withColumn("_words", words_of(lower_ascii(F.col("_text"))))
        .select(doc, "_text_hash", "_items", _shingles(F.col("_words"), size, _text_of, short).alias("_own"))
        .withColumn(item, F.explode("_items")).join(whole.select(item, "shingles").distinct(), item)
        .select(doc, "_text_hash", item, F.size(F.array_intersect("shingles", "_own")).alias("n_shared"),
                F.size("shingles").alias("n_shingles"))
        .where(F.col("n_shared") >= F.lit(share) * F.col("n_shingles"))
        .distinct()
    )


def without_items(docs: DataFrame, items: DataFrame, doc: str = "doc_id", text: str = "text", **how) -> DataFrame:
    """The documents that contain no benchmark item, with all their columns."""
    found = contained_items(docs, items, doc=doc, text=text, **how).select(
        F.col(doc).alias("_doc"), F.col("_text_hash").alias("_hash")).distinct()
    return docs.join(found, F.col(doc).eqNullSafe(F.col("_doc")) & (F.xxhash64(F.col(text)) == F.col("_hash")), "left_anti")
