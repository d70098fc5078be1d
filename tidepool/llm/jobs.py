"""Named jobs over a folder of tables: each applies one operator to a whole table.

Jobs that learn keep a third of the documents out, by a checksum of their id, to measure with.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm import (
    benchmarks,
    language,
    lines,
    mixing,
    near_duplicates,
    passages,
    quality_classifier,
    quality_rules,
    sharding,
    statistics,
    token_counts,
    urls,
    whitening,
)
from tidepool.llm.storage import saved
from tidepool.tables import load

URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
SHARDS = sharding.regular_tree(regions=3, racks=2, shards=4)
TEMPER = 0.7


def held_out(doc: str = "doc_id") -> Column:
    """Whether a document is kept out of learning. A document without an id is."""
    return F.coalesce(F.pmod(F.crc32(F.col(doc).cast("string")), F.lit(3)) == 1, F.lit(True))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page's url, by rule or by its words."""
    pages = load(spark, data_dir, "pages")
    words = urls.lexicon(pages)
    told = pages.select("page_id", "url", urls.speaks_of_unwanted(F.col("html"), F.col("url"), words).alias("told"))
    worded = saved(urls.with_url_words(told, words), "url-words")
    model = urls.learn_urls(worded.withColumn("unwanted", urls.names_unwanted(F.col("url_words")) | F.col("told")))
    return urls.with_verdicts(worded, URL_RULES, model).select("page_id", "host", "path", "rule", "verdict", "unwanted_score")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document's text."""
    docs = load(spark, data_dir, "documents").withColumn("held_out", held_out())
    model = language.learn_languages(docs.where("not held_out"))
    return language.with_language(docs.select("doc_id", "held_out", "text"), model).select(
        "doc_id", "held_out", "lang_pred", F.col("lang_score").alias("score"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages of 20 words that occur earlier."""
    return passages.without_repeats(load(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"), "factors")


def shared_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without lines that three or more hold."""
    return lines.without_shared_lines(load(spark, data_dir, "documents")).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def _labelled(rows: DataFrame, labels: DataFrame) -> DataFrame:
    return rows.where("not held_out").join(labels.select("doc_id", "quality"), "doc_id")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is of good quality, by a learned rule ensemble."""
    docs = load(spark, data_dir, "documents").select("doc_id", "text", held_out().alias("held_out"))
    counted = saved(statistics.with_shares(docs).drop("text"), "statistics")
    model = quality_classifier.learn_rule_ensemble(_labelled(counted, load(spark, data_dir, "labels")), statistics.SHARES, "quality")
    return counted.select("doc_id", "held_out", model.score().alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents pass fixed limits and a learned decision list."""
    docs = load(spark, data_dir, "documents").select("doc_id", "text", held_out().alias("held_out"))
    counted = saved(statistics.with_shares(docs).drop("text"), "statistics")
    rules = quality_rules.learn_decision_list(_labelled(counted, load(spark, data_dir, "labels")), statistics.SHARES, "quality", "doc_id")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return counted.select("doc_id", *statistics.BASE_COUNTS, failed.alias("base_failed"), quality_rules.first_rule(rules).alias("rule")).select(
        "doc_id", *statistics.BASE_COUNTS, "base_failed", (~F.col("base_failed") & F.col("rule").isNull()).alias("kept"), "rule")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in 24 shards, and its shard once there is one more."""
    rows = load(spark, data_dir, "documents").select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("long").alias("size"), F.crc32("text").alias("text_crc32"))
    placed = sharding.with_shards(rows.withColumn("law", F.lit("key")), SHARDS, ["doc_id"])
    grown = sharding.with_shards(placed, sharding.with_shard(SHARDS, 24), ["doc_id"], "grown_shard")
    slotted = sharding.with_slots(grown, "shard", [F.col("doc_id"), F.col("text_crc32")])
    return slotted.select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of a document and a benchmark item that it contains."""
    return benchmarks.contained_items(load(spark, data_dir, "documents"), load(spark, data_dir, "benchmark")).drop("_text_hash")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's group of near copies."""
    return near_duplicates.near_duplicates(load(spark, data_dir, "documents"), per_cent=85)


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents repeated so that large sources weigh less, in random order."""
    docs = load(spark, data_dir, "documents")
    return mixing.mix_sources(docs, mixing.tempered_weights(docs, "source", TEMPER))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many tokens every document has, and which ones exceed a context of 2,048.

    Reads ``word_bpe_49k.json`` in the folder that the environment variable ``TOKENIZER_DIR`` names.
    """
    docs = load(spark, data_dir, "documents").select("doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    counted = token_counts.with_token_counts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > 2048).alias("over_limit"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The embeddings along their eight widest axes, in standard deviations, one row per axis.

    Entries count in steps of 1/1024. ``deviation`` is the squared distance from the mean, times
    ``n`` squared; null where that exceeds a long. No row comes back if all vectors are equal.
    """
    vector = whitening.whole_numbers(F.col("embedding"), 1024, 100_000)
    rows = saved(load(spark, data_dir, "embeddings").select("vec_id", vector.alias("vector")).where("vector is not null"), "vectors")
    model = whitening.learn_whitening(rows, "vector", 8)
    if model is None or not model.explained:
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")
    white = saved(whitening.with_whitened(rows, "vector", model), "whitened")
    error = whitening.identity_error(white, "whitened", len(model.explained))
    off = F.zip_with("vector", F.lit(model.sums).cast("array<long>"), lambda x, total: x * model.n - total)
    deviation = F.aggregate(off, F.lit(0).cast("long"), lambda held, x: F.try_add(held, F.try_multiply(x, x)))
    return white.select("vec_id", deviation.alias("deviation"), F.posexplode("whitened").alias("axis", "whitened")).select(
        "vec_id", (F.col("axis") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
        F.get(F.lit(model.explained), F.col("axis")).alias("explained"), F.lit(error).alias("identity_error"))
