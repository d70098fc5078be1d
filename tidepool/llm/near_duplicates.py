"""Groups of near-duplicate documents, by circulant MinHash and exact verification.

Two permutations make a whole signature: the first scatters a document's shingles over a
circle, the second ranks the places; for each further coordinate the circle is turned by one
more step. Documents that agree in a band of coordinates are candidates. Texts travel once,
to the other members of their candidate cluster, and links are confirmed on full shingle sets.
"""

from __future__ import annotations

import sys
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.llm.components import connected_components
from tidepool.llm.storage import saved
from tidepool.llm.words import WordHashes, mixed, run_hashes
from tidepool.session import ship_with_tasks

ship_with_tasks(sys.modules[__name__])

BANDS, ROWS = 30, 6
PIECE = 32_768  # shingles that are ranked at a time, so that they stay in the processor's cache
TURN = np.uint32(0x9E3779B1)
TASK_SHINGLES = 3_000_000


def shingles(text: bytes, size: int, memory: WordHashes) -> np.ndarray:
    """The distinct hashes of ``size`` neighbouring words, sorted; of all words if there are fewer; A-Z as lower case."""
    words = memory.of(text.lower().split())
    return np.unique(run_hashes(words, min(size, len(words)))) if len(words) else np.zeros(0, np.uint64)


def ranks(places: np.ndarray) -> np.ndarray:
    """The second permutation, of 32-bit places."""
    x = places ^ (places >> np.uint32(16))
    x *= np.uint32(0x7FEB352D)
    x ^= x >> np.uint32(15)
    x *= np.uint32(0x846CA68B)
    x ^= x >> np.uint32(16)
    return x


def signatures(sets: list[np.ndarray], length: int) -> np.ndarray:
    """One row of ``length`` MinHash coordinates for each set; none may be empty."""
    out = np.full((len(sets), length), 2**32 - 1, np.uint32)
    piece: list[tuple[int, np.ndarray]] = []

    def rank() -> None:
        places = (mixed(np.concatenate([s for _, s in piece])) >> np.uint64(32)).astype(np.uint32)
        starts = np.cumsum([0] + [len(s) for _, s in piece[:-1]])
        rows = [i for i, _ in piece]
        for k in range(length):
            out[rows, k] = np.minimum(out[rows, k], np.minimum.reduceat(ranks(places), starts))
            places += TURN  # turns the circle by one step
        piece.clear()

    held = 0
    for i, own in enumerate(sets):
        for at in range(0, len(own), PIECE):
            part = own[at : at + PIECE]
            if held + len(part) > PIECE:
                rank()
                held = 0
            piece.append((i, part))
            held += len(part)
    if piece:
        rank()
    return out


def described(docs: DataFrame, doc: str, text: str, size: int, bands: int, rows: int) -> DataFrame:
    """Per row of ``docs``: ``doc``, ``text_hash``, ``n_shingles``, ``set`` (128 bits of hash of the shingle set) and its ``bands``."""

    def describe(batches):
        memory = WordHashes()
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                sets = [shingles(t.as_py() or b"", size, memory) for t in part.column(1)]
                full = [i for i, s in enumerate(sets) if len(s)]
                keys: list = [None] * len(sets)
                found: list = [None] * len(sets)
                if full:
                    signed = signatures([sets[i] for i in full], bands * rows).reshape(len(full), bands, rows)
                    for i, own in zip(full, signed):
                        keys[i] = xxhash.xxh3_128_digest(sets[i].tobytes())
                        found[i] = [xxhash.xxh3_64_intdigest(band.tobytes(), k) - 2**63 for k, band in enumerate(own)]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(2), pa.array([len(s) for s in sets], pa.int64()), pa.array(keys, pa.binary()),
                     pa.array(found, pa.list_(pa.int64()))], ["doc", "text_hash", "n_shingles", "set", "bands"])

    return docs.select(F.col(f"`{doc}`").cast("long").alias("doc"), F.col(f"`{text}`").cast("binary").alias("text"),
                       F.xxhash64(F.col(f"`{text}`")).alias("text_hash")).mapInArrow(
        describe, "doc long, text_hash long, n_shingles long, set binary, bands array<long>")


class ShingleSets:
    """Sets of hashes that can be asked which of them are alike to a given one, without comparing all.

    A set that shares ``per_cent`` of all elements with another one holds at least as large a share of
    its own there. So of each set's elements, rarest first, the part that may be missing and one more are
    indexed: sets that are alike meet in one of these. Texts that only share a template don't meet,
    because their rarest elements are their own.
    """

    def __init__(self, sets: list[np.ndarray], per_cent: int):
        self.per_cent = per_cent
        self.sizes = np.array([len(s) for s in sets])
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.elements, which, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        self.rank = np.empty(len(counts), np.int64)
        self.rank[np.argsort(counts, kind="stable")] = np.arange(len(counts))
        owner = np.repeat(np.arange(len(sets)), self.sizes)
        self.ranks = self.rank[which]
        self.ranks = self.ranks[np.lexsort((self.ranks, owner))]
        rare = np.arange(len(owner)) - self.starts[owner] < self._rare(self.sizes)[owner]
        order = np.argsort(self.ranks[rare], kind="stable")
        self.holders = owner[rare][order]
        self.ends = np.searchsorted(self.ranks[rare][order], np.arange(len(counts) + 1))
        self.asked = np.zeros(len(counts), bool)

    def _rare(self, size):
        return size + (-self.per_cent * size) // 100 + 1

    def _known(self, own: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.elements, own), len(self.elements) - 1)
        return np.sort(self.rank[at[self.elements[at] == own]])

    def candidates(self, own: np.ndarray, known: np.ndarray | None = None) -> np.ndarray:
        """The sets that share one of the rarest elements of ``own``. Elements in no set are the rarest."""
        known = self._known(own) if known is None else known
        rare = known[: max(self._rare(len(own)) - (len(own) - len(known)), 0)]
        return np.unique(np.concatenate([self.holders[:0], *(self.holders[self.ends[r] : self.ends[r + 1]] for r in rare)]))

    def alike(self, own: np.ndarray, sought: Callable[[np.ndarray], np.ndarray] = lambda found: found) -> np.ndarray:
        """The sets alike to ``own``, confirmed on all elements; ``sought`` picks the candidates to confirm."""
        known = self._known(own)
        found = sought(self.candidates(own, known))
        if not len(found):
            return found
        sizes = self.sizes[found]
        starts = np.cumsum(sizes) - sizes
        self.asked[known] = True
        shared = np.add.reduceat(self.asked[self.ranks[np.repeat(self.starts[found] - starts, sizes) + np.arange(sizes.sum())]], starts, dtype=np.int64)
        self.asked[known] = False
        return found[100 * shared >= self.per_cent * (sizes + len(own) - shared)]


def joining_links(sets: list[np.ndarray], per_cent: int, pilots: int = 8) -> list[tuple[int, int]]:
    """Links (i, j) between alike sets that join all that links between them can join.

    After a few sets have asked, those of the largest group so far need not: they are joined
    already, and the others ask for themselves.
    """
    index, links = ShingleSets(sets, per_cent), []
    label, members = np.arange(len(sets)), {i: [i] for i in range(len(sets))}
    joined = np.zeros(len(sets), bool)
    for i, own in enumerate(sets):
        if len(members) == 1:
            break
        if i == pilots:
            joined = label == max(members, key=lambda group: len(members[group]))
        if joined[i]:
            continue
        for j in index.alike(own, lambda found: found[label[found] != label[i]]).tolist():
            large, small = int(label[i]), int(label[j])
            if large == small:
                continue
            links.append((i, j))
            if len(members[large]) < len(members[small]):
                large, small = small, large
            label[members[small]] = large
            members[large] += members.pop(small)
    return links


def _confirm(members: DataFrame, per_cent: int) -> DataFrame:
    """Links within each (bin, cluster) of rows (bin, cluster, doc, shingles, role).

    Rows of role 0 are linked among themselves; those of role 2 are linked with those of role 1.
    """

    def confirm(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("cluster", "ascending"), ("doc", "ascending")])
        clusters, docs, roles = (np.array(rows.column(c).to_pylist()) for c in ("cluster", "doc", "role"))
        sets = [np.frombuffer(s.as_py(), np.uint64) for s in rows.column("shingles")]
        out: list[tuple[int, int]] = []
        ends = np.r_[0, np.flatnonzero(np.diff(clusters)) + 1, len(clusters)]
        for a, b in zip(ends, ends[1:]):
            own, asked, asking = ([i for i in range(a, b) if roles[i] == role] for role in (0, 1, 2))
            if len(own) > 1:
                out += [(docs[own[i]], docs[own[j]]) for i, j in joining_links([sets[i] for i in own], per_cent)]
            if asked and asking:
                index = ShingleSets([sets[i] for i in asked], per_cent)
                out += [(docs[i], docs[asked[j]]) for i in asking for j in index.alike(sets[i]).tolist()]
        return pa.table({"a": pa.array([int(x) for x, _ in out], pa.int64()), "b": pa.array([int(x) for _, x in out], pa.int64())})

    return members.groupBy("bin").applyInArrow(confirm, "a long, b long")


def near_duplicates(docs: DataFrame, doc: str = "doc_id", text: str = "text", size: int = 5, per_cent: int = 80,
                    bands: int = BANDS, rows: int = ROWS, task_shingles: int = TASK_SHINGLES) -> DataFrame:
    """Each row's near-duplicate component: ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    Two documents are linked if 100 * shared >= ``per_cent`` * all distinct shingles of either.
    ``component_id`` is the smallest id reachable by links, ``kept`` tells whether it's the row's own.
    Copies (equal shingle sets) are one document until the end. A null text or one without a word is
    linked with nothing. Rows that share an id are one document; a row without an id belongs to the
    component of its copies that have one, else its ``component_id`` is null and it is kept.

    A candidate cluster of up to ``task_shingles`` shingles is confirmed in one task. A larger one is
    cut into pieces; pilots, and then all members outside its largest component, ask every piece.
    """
    return _grouped(docs, doc, text, size, per_cent, bands, rows, task_shingles).drop("text_hash")


def _grouped(docs: DataFrame, doc: str = "doc_id", text: str = "text", size: int = 5, per_cent: int = 80,
             bands: int = BANDS, rows: int = ROWS, task_shingles: int = TASK_SHINGLES) -> DataFrame:
    """As :func:`near_duplicates`, with each row's ``text_hash``."""
    spark = docs.sparkSession
    told = saved(described(docs, doc, text, size, bands, rows), "signatures")
    classes = saved(told.where("set is not null and doc is not null").groupBy("set").agg(
        F.min("doc").alias("doc"), F.first("bands").alias("bands"), F.first("n_shingles").alias("n_shingles")), "classes")
    bucketed = classes.select("doc", F.explode("bands").alias("bucket"))
    leaders = bucketed.groupBy("bucket").agg(F.min("doc").alias("leader"), F.max("doc").alias("last")).where("leader != last")
    candidates = connected_components(bucketed.join(leaders, "bucket").where("doc != leader").select(
        F.col("doc").alias("a"), F.col("leader").alias("b")))

    # Clusters are packed into bins by size; one that is larger than a bin gets several of its own.
    sized = classes.select("doc", "set", "n_shingles").join(candidates.withColumnRenamed("id", "doc"), "doc")
    weights = sized.groupBy("component").agg(F.sum("n_shingles").alias("n"))
    total = weights.where(F.col("n") <= task_shingles).agg(F.sum("n")).first()[0] or 0
    bins = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 4 * total // task_shingles + 1)
    placed = sized.join(weights.withColumn("pieces", F.ceil(F.col("n") / task_shingles)), "component").withColumn(
        "piece", F.pmod(F.xxhash64("doc"), F.col("pieces")))
    placed = placed.withColumn("bin", F.when(F.col("pieces") == 1, F.pmod(F.xxhash64("component"), F.lit(bins)).cast("string")).otherwise(
        F.concat_ws("/", "component", "piece")))

    def shingle(batches):
        memory = WordHashes()
        for batch in batches:
            sets = [shingles(t.as_py(), size, memory) for t in batch.column("text")]
            right = [xxhash.xxh3_128_digest(s.tobytes()) == k.as_py() for s, k in zip(sets, batch.column("set"))]
            yield pa.RecordBatch.from_arrays(
                [batch.column(c).filter(pa.array(right)) for c in ("bin", "component", "pieces", "doc")]
                + [pa.array([s.tobytes() for s, r in zip(sets, right) if r], pa.binary())], ["bin", "cluster", "pieces", "doc", "shingles"])

    texts = docs.select(F.col(doc).cast("long").alias("doc"), F.col(text).cast("binary").alias("text"))
    sets = texts.join(placed.select("doc", "set", "bin", "component", "pieces"), "doc").mapInArrow(
        shingle, "bin string, cluster long, pieces long, doc long, shingles binary")
    large = not weights.where(F.col("n") > task_shingles).isEmpty()
    if large:
        sets = saved(sets, "shingles")
    links = saved(_confirm(sets.withColumn("role", F.lit(0)), per_cent), "confirmed")
    if large:
        links = _tie_pieces(sets.where("pieces > 1"), links, per_cent, task_shingles)
    components = connected_components(links)
    named = classes.select("set", F.col("doc").alias("first")).join(
        components.withColumnRenamed("id", "first"), "first", "left").select("set", F.coalesce("component", "first").alias("found"))
    own = F.coalesce(F.col("found"), F.col("doc"))
    return told.join(named, "set", "left").select(
        F.col("doc").alias("doc_id"), "n_shingles", own.alias("component_id"), (F.col("doc").eqNullSafe(own)).alias("kept"), "text_hash")


def _tie_pieces(sets: DataFrame, links: DataFrame, per_cent: int, task_shingles: int) -> DataFrame:
    """``links`` and those between the pieces of large clusters that join what isn't joined yet.

    First one document of each piece asks all pieces, which joins a family of copies. Then every
    document outside its cluster's largest component does, so that no link is missed.
    """
    members = sets.select("cluster", "bin", "doc", "shingles")

    def ask(asking: DataFrame) -> DataFrame:
        size = F.ceil(F.sum(F.octet_length("shingles")) / (8 * task_shingles))
        batches = asking.groupBy("cluster").agg(size.alias("batches"))
        sent = asking.join(batches, "cluster").withColumn("batch", F.pmod(F.xxhash64("doc"), F.col("batches"))).join(
            members.select("cluster", F.col("bin").alias("to")).distinct(), "cluster").select(
            F.concat_ws("/", "to", "batch").alias("bin"), "cluster", "doc", "shingles", F.lit(2).alias("role"))
        asked = members.join(batches, "cluster").withColumn("batch", F.explode(F.sequence(F.lit(0), F.col("batches") - 1))).select(
            F.concat_ws("/", "bin", "batch").alias("bin"), "cluster", "doc", "shingles", F.lit(1).alias("role"))
        return _confirm(asked.unionByName(sent), per_cent)

    pilots = members.groupBy("cluster", "bin").agg(F.min_by("doc", F.xxhash64("doc")).alias("doc"))
    tied = saved(links.unionByName(ask(members.join(pilots, ["cluster", "bin", "doc"]))), "tied")
    joined = members.select("cluster", "doc").join(connected_components(tied).withColumnRenamed("id", "doc"), "doc", "left").select(
        "cluster", "doc", F.coalesce("component", "doc").alias("component"))
    largest = joined.groupBy("cluster", "component").count().groupBy("cluster").agg(
        F.max_by("component", F.struct("count", "component")).alias("largest"))
    rest = joined.join(largest, "cluster").where("component != largest").select("cluster", "doc")
    return saved(tied.unionByName(ask(members.join(rest, ["cluster", "doc"]))), "tied")


def without_near_duplicates(docs: DataFrame, doc: str = "doc_id", text: str = "text", **how) -> DataFrame:
    """One document of each group, the one of smallest id, with all its columns.

    Each row is judged by its own id and text. Documents without a word stay, and so do rows
    without an id whose group has none; of rows equal in id and text one stays.
    """
    def named(id_: Column, text_hash: Column) -> Column:
        return F.concat_ws(" ", F.coalesce(id_.cast("string"), F.lit("none")), text_hash.cast("string")).alias("_name")

    # One key for both steps, so that the texts are shuffled once.
    kept = _grouped(docs, doc, text, **how).where("kept").select(named(F.col("doc_id"), F.col("text_hash"))).distinct()
    rows = docs.select("*", named(F.col(f"`{doc}`").cast("long"), F.xxhash64(F.col(f"`{text}`"))))
    return rows.join(kept, "_name", "left_semi").dropDuplicates(["_name"]).drop("_name")
