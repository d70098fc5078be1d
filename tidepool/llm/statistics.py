"""Counts over a document's words, lines and characters, as plain column expressions.

Words are maximal runs of characters other than space, tab, line feed, vertical
tab, form feed and carriage return. A null text counts like an empty one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BREAKS = "\t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

BASE_COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
SHARES = ["symbol_share", "capital_share", "shout_share", "word_length", "distinct_share",
          "repeat_share", "dup_line_share", "log_words"]


def words_of(text: Column) -> Column:
    """The words of a text, unchanged and in order."""
    spaced = F.coalesce(text, F.lit(""))
    for character in BREAKS:
        spaced = F.replace(spaced, F.lit(character), F.lit(" "))
    return F.array_remove(F.split(spaced, " "), "")


def lower_ascii(text: Column) -> Column:
    """A-Z in lower case; all other characters unchanged."""
    return F.translate(text, UPPER, UPPER.lower())


def how_many(text: Column, characters: str) -> Column:
    """How many of ``characters`` a text has, each searched for as bytes."""
    rest = text
    for character in characters:
        rest = F.replace(rest, F.lit(character), F.lit(""))
    return F.length(text) - F.length(rest)


def in_capitals(word: Column) -> Column:
    return (word == F.upper(word)) & (word != F.lower(word))


def three_word_runs(words: Column) -> Column:
    """A hash of each three words that follow each other, in order."""
    n = F.size(words)
    runs = F.transform(words, lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)))
    return F.slice(runs, 1, F.greatest(n - 2, F.lit(0)))


def repeated_words(runs: Column) -> Column:
    """How many words lie in a three-word run that occurs at least twice.

    Texts whose runs all differ, most of them, need no more than a hash set.
    In the others the runs are sorted with their positions, so that equal runs
    become neighbours and no run is compared with more than two.
    """
    ordered = F.sort_array(F.transform(runs, lambda run, i: F.struct(run.alias("run"), i.alias("at"))))

    def positions(order: Column) -> Column:
        def same(i: Column, run: Column) -> Column:
            return F.coalesce(F.get(order, i)["run"] == run, F.lit(False))

        twice = F.filter(order, lambda r, i: same(i - 1, r["run"]) | same(i + 1, r["run"]))
        return F.sort_array(F.transform(twice, lambda r: r["at"]))

    def covered(at: Column) -> Column:
        steps = F.transform(at, lambda p, i: F.least(F.lit(3), F.coalesce(F.get(at, i + 1) - p, F.lit(3))))
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    # A one-element array binds a value to a name, so that it is computed once.
    found = F.transform(F.transform(F.array(ordered), positions), covered)
    return F.when(F.size(F.array_distinct(runs)) < F.size(runs), F.get(found, F.lit(0))).otherwise(0)


def with_base_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the columns of ``BASE_COUNTS`` (all long) and the word array ``_words``.

    ``n_symbols`` counts the characters ``#*$%&|<>``; ``n_dup_lines`` the lines
    with a word that equal an earlier line; ``n_repeat_words`` the words in a
    three-word run found twice or more, its first occurrence included.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(whole, "\n"), lambda x: F.btrim(x, F.lit(" " + BREAKS)) != "")
    return (
        docs.withColumn("_words", words_of(F.col(text)))
        .withColumn("n_words", F.size("_words").cast("long"))
        .withColumn("word_chars", F.length(F.array_join("_words", "")).cast("long"))
        .withColumn("n_symbols", how_many(whole, SYMBOLS).cast("long"))
        .withColumn("_lines", lines)
        .withColumn("n_dup_lines", (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"))
        .withColumn("_runs", three_word_runs(F.col("_words")))
        .withColumn("n_repeat_words", repeated_words(F.col("_runs")).cast("long"))
        .drop("_lines", "_runs")
    )


def with_shares(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``BASE_COUNTS`` and the size-free statistics of ``SHARES`` (doubles, never null)."""
    whole = F.coalesce(F.col(text), F.lit(""))
    chars = F.greatest(F.col("word_chars"), F.lit(1))
    words = F.greatest(F.col("n_words"), F.lit(1))
    return (
        with_base_counts(docs, text)
        .withColumn("symbol_share", F.col("n_symbols") / chars)
        .withColumn("capital_share", F.size(F.filter("_words", in_capitals)) / words)
        .withColumn("shout_share", how_many(whole, "!?") / chars)
        .withColumn("word_length", F.col("word_chars") / words)
        .withColumn("distinct_share", F.size(F.array_distinct("_words")) / words)
        .withColumn("repeat_share", F.col("n_repeat_words") / words)
        .withColumn("dup_line_share", F.col("n_dup_lines") / F.size(F.split(whole, "\n")))
        .withColumn("log_words", F.log1p(F.col("n_words").cast("double")))
        .drop("_words")
    )
