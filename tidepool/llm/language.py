"""Language identification: known words first, character n-grams for the others.

A word seen in training adds its log frequency in each language. Any other word is backed
off: the longest of its character n-grams that are known score in its place, each shorter
length at a penalty. Both tables come from counts over all training texts.
"""

from __future__ import annotations

import math
import re
import sys
from collections import Counter, defaultdict
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.llm.storage import saved
from tidepool.session import ship_with_tasks

ship_with_tasks(sys.modules[__name__])

LETTERS = re.compile(r"[^\W\d_]+")
LONGEST = 4
BATCH_WORDS = 200_000


@dataclass(frozen=True)
class LanguageModel:
    """Log frequencies by language for words and n-grams; ``floor`` is that of what a language lacks."""

    languages: list[str]
    words: dict[str, list[float]]
    grams: dict[str, list[float]]
    floor: float

    def of_word(self, word: str) -> list[float]:
        if (known := self.words.get(word)) is not None:
            return known
        marked = f"<{word}>"
        for n in range(min(LONGEST, len(marked)), 0, -1):
            found = [g for i in range(len(marked) - n + 1) if (g := self.grams.get(marked[i : i + n])) is not None]
            if found:
                backoff = math.log(0.4) * (LONGEST - n + 1)
                return [backoff + sum(column) / len(found) for column in zip(*found)]
        return [self.floor] * len(self.languages)

    def predict(self, text: str | None, memory: dict[str, list[float]]) -> tuple[str, float]:
        """The best language and its probability; ``und`` and 0 for a text without a letter."""
        totals = [0.0] * len(self.languages)
        counts = Counter(LETTERS.findall((text or "").lower()))
        if not totals or not any(c.isalpha() for word in counts for c in word):
            return "und", 0.0
        for word, n in counts.items():
            scores = memory.get(word)
            if scores is None:
                if len(memory) >= BATCH_WORDS:
                    memory.clear()
                scores = memory[word] = self.of_word(word)
            for i, score in enumerate(scores):
                totals[i] += n * score
        best = max(range(len(totals)), key=totals.__getitem__)
        return self.languages[best], 1 / sum(math.exp(max(t - totals[best], -700)) for t in totals)


def word_counts(docs: DataFrame, language: str, text: str) -> DataFrame:
    """How often each lower-case word occurs in each language. Tasks add up their own words first."""

    def count(batches):
        held: dict[str, Counter] = defaultdict(Counter)

        def out():
            rows = [(lang, word, n) for lang, words in held.items() for word, n in words.items()]
            held.clear()
            return pa.RecordBatch.from_arrays(
                [pa.array([r[0] for r in rows], pa.string()), pa.array([r[1] for r in rows], pa.string()),
                 pa.array([r[2] for r in rows], pa.int64())], ["language", "word", "n"])

        for batch in batches:
            for lang, value in zip(batch.column(0).to_pylist(), batch.column(1)):
                held[lang].update(LETTERS.findall(value.as_py().lower()))
                if sum(map(len, held.values())) > BATCH_WORDS:
                    yield out()
        yield out()

    rows = docs.where(F.col(language).isNotNull() & F.col(text).isNotNull()).select(language, text)
    return rows.mapInArrow(count, "language string, word string, n long").groupBy("language", "word").agg(F.sum("n").alias("n"))


def _frequent(counts: DataFrame, least_share: float) -> dict[tuple[str, str], float]:
    """Log frequencies of the terms with at least ``least_share`` of a language's count: at most 1 / least_share each."""
    sums = counts.groupBy("language").agg(F.sum("n").alias("total"))
    rows = counts.join(sums, "language").select("language", "term", (F.col("n") / F.col("total")).alias("share"))
    return {(r["language"], r["term"]): math.log(r["share"]) for r in rows.where(F.col("share") >= least_share).collect()}


def _gram_counts(words: DataFrame, size: int, longer: DataFrame | None) -> DataFrame:
    """How often each n-gram of ``size`` characters occurs in the terms of ``words``, in each language.

    ``longer`` has the counts of n-grams with one character more: each of them begins with a shorter
    one, so only the n-gram that ends a term is missing. Without it, terms are cut at every place.
    """
    long_enough = words.where(F.length("term") >= size)
    if longer is None:
        starts = long_enough.select("*", F.explode(F.sequence(F.lit(1), F.length("term") + 1 - size)).alias("at"))
        found = starts.select("language", F.substr("term", "at", F.lit(size)).alias("term"), "n")
    else:
        ends = long_enough.select("language", F.right("term", F.lit(size)).alias("term"), "n")
        found = longer.select("language", F.left("term", F.lit(size)).alias("term"), "n").union(ends)
    return found.groupBy("language", "term").agg(F.sum("n").alias("n"))


def learn_languages(docs: DataFrame, language: str = "lang", text: str = "text", least_share: float = 2e-5) -> LanguageModel:
    """Learn from all rows of ``docs`` with a text and a language.

    Words and n-grams with less than ``least_share`` of their language's count are left out, so
    each language has at most 1 / least_share words and as many n-grams of each length.
    """
    counts = saved(word_counts(docs, language, text), "word-counts")
    words = _frequent(counts.withColumnRenamed("word", "term"), least_share)
    marked = counts.select("language", F.concat(F.lit("<"), "word", F.lit(">")).alias("term"), "n")
    grams, counted = {}, None
    for size in range(LONGEST, 0, -1):
        counted = saved(_gram_counts(marked, size, counted), f"grams-{size}")
        grams |= _frequent(counted, least_share)
    languages = sorted({k[0] for k in words} | {k[0] for k in grams})
    floor = math.log(least_share / 10)

    def table(found: dict[tuple[str, str], float]) -> dict[str, list[float]]:
        out: dict[str, list[float]] = {}
        for (lang, term), value in found.items():
            out.setdefault(term, [floor] * len(languages))[languages.index(lang)] = value
        return out

    return LanguageModel(languages, table(words), table(grams), floor)


def with_language(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``lang_score`` (the probability among the known languages).

    A null text, one without a letter, or a model that has learnt nothing gives ``und`` and 0.
    """
    # Plain values, which a worker can read without this package.
    shared = docs.sparkSession.sparkContext.broadcast((model.languages, model.words, model.grams, model.floor))

    @F.pandas_udf("lang_pred string, lang_score double")
    def predict(texts):
        import pandas as pd

        learnt, memory = LanguageModel(*shared.value), {}
        return pd.DataFrame([learnt.predict(t, memory) for t in texts], columns=["lang_pred", "lang_score"])

    return docs.withColumn("_language", predict(F.col(text))).select(
        *(F.col(f"`{c}`") for c in docs.columns), "_language.lang_pred", "_language.lang_score")
