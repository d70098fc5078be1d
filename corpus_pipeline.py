"""From raw documents to a sharded training mixture, one written stage after the other.

``run(spark, data_dir)`` applies ``STAGES`` to the ``documents`` in ``data_dir``, with its
``labels`` and ``benchmark``. Each stage takes all that the one before kept. All but the last
return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm import benchmarks, mixing, near_duplicates, quality_classifier, sharding, statistics
from tidepool.llm.jobs import SHARDS, TEMPER, held_out
from tidepool.llm.storage import saved
from tidepool.tables import load


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the learned rule ensemble scores below one half."""
    # The row travels whole beside its statistics, so no column of its own can clash with them.
    counted = saved(statistics.with_shares(docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_row")), "_row.text"), "counted")
    labelled = counted.where(~held_out("_row.doc_id")).select("_row.doc_id", *statistics.SHARES).join(
        load(spark, data_dir, "labels").select("doc_id", "quality"), "doc_id")
    model = quality_classifier.learn_rule_ensemble(labelled, statistics.SHARES, "quality")
    return counted.where(model.score() >= 0.5).select("_row.*")


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document of smallest id of each group of near copies."""
    return near_duplicates.without_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return benchmarks.without_items(docs, load(spark, data_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat documents so that large sources weigh less, in random order."""
    return mixing.mix_sources(docs, mixing.tempered_weights(docs, "source", TEMPER))


def place_in_shards(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add each row's ``shard`` and its ``slot`` there."""
    placed = sharding.with_shards(docs, SHARDS, ["doc_id"])
    return sharding.with_slots(placed, "shard", [F.col("doc_id"), F.crc32("text")])


STAGES = [
    ("quality classifier", keep_good_quality),
    ("near-duplicate removal", keep_one_of_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixing", mix_sources),
    ("sharding", place_in_shards),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages in order; each result is written to the shared folder and read again."""
    docs = load(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
