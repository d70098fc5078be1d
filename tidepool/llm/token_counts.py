"""Token counts of whole texts, looked up word by word in two tiers.

A text's count is the sum of its words' counts, for tokenizers that drop white space. The
lengths of the collection's frequent words are broadcast as one table of bounded size; a
worker encodes any other word itself and remembers it. No row per word is shuffled: to find
the frequent words, each task adds up its own and sends only its most frequent ones on.
"""

from __future__ import annotations

import re
import sys
from collections import Counter
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.llm.storage import saved
from tidepool.session import ship_with_tasks

ship_with_tasks(sys.modules[__name__])

LONGEST_WORD = 48
TALLIED_WORDS = 400_000
PIECE_BYTES = 1_000_000
SPACE = re.compile(rb"[ \t\n\x0b\f\r]")


class WordLengths(dict):
    """Tokens of each word. Words that it lacks are encoded, and remembered up to ``most`` words at a time."""

    def __init__(self, known: dict[bytes, int], count: Callable[[str], int], most: int = 300_000):
        super().__init__(known)
        self.known, self.count, self.most = known, count, most

    def __missing__(self, word: bytes) -> int:
        n = self.count(word.decode())
        if len(word) <= LONGEST_WORD:
            if len(self) >= len(self.known) + self.most:
                self.clear()
                self.update(self.known)
            self[word] = n
        return n


def counter(tokenizer_json: str) -> Callable[[str], int]:
    """How many tokens a text has, without those that the tokenizer adds at its ends."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False))


def words_in(text: bytes) -> Iterator[list[bytes]]:
    """The words of a text, about ``PIECE_BYTES`` of it at a time."""
    start = 0
    while start < len(text):
        found = SPACE.search(text, start + PIECE_BYTES)
        end = found.start() if found else len(text)
        yield text[start:end].split()
        start = end


def frequent_words(docs: DataFrame, text: str = "text", most: int = 50_000) -> list[bytes]:
    """The most frequent words of at most ``LONGEST_WORD`` bytes over all texts, ``most`` of them at most.

    A task that holds more than ``TALLIED_WORDS`` different words forgets the rarer half, and at
    its end sends the ``most`` most frequent ones that it met twice. So a rarer word may be missed.
    Words of similar frequency are taken together or not at all, so that no others reach the driver.
    """

    def tally(batches):
        held: Counter = Counter()
        for batch in batches:
            for value in batch.column(0):
                for words in words_in(value.as_py()):
                    held.update(words)
                if len(held) > TALLIED_WORDS:
                    held = Counter(dict(held.most_common(TALLIED_WORDS // 2)))
        top = Counter({word: n for word, n in held.items() if n > 1 and len(word) <= LONGEST_WORD}).most_common(most)
        yield pa.RecordBatch.from_arrays([pa.array([w for w, _ in top], pa.binary()), pa.array([n for _, n in top], pa.int64())], ["word", "n"])

    texts = docs.where(F.col(text).isNotNull()).select(F.col(text).cast("binary"))
    sums = texts.mapInArrow(tally, "word binary, n long").groupBy("word").agg(F.floor(16 * F.log2(F.sum("n"))).alias("level"))
    words, least, taken = saved(sums, "frequent-words"), None, 0
    for row in sorted(words.groupBy("level").count().collect(), reverse=True):
        taken += row["count"]
        if taken > most:
            break
        least = row["level"]
    return [bytes(r["word"]) for r in words.where(F.col("level") >= F.lit(least)).collect()]


def with_token_counts(docs: DataFrame, tokenizer_file: str, text: str = "text", result: str = "n_tokens",
                      most: int = 50_000) -> DataFrame:
    """Add the number of tokens of each whole text as ``result``; a null text has none.

    ``tokenizer_file`` is a tokenizer of the ``tokenizers`` library, read here and sent to the
    workers. It must drop white space and never join what white space parts; else this raises
    ``ValueError``. Special tokens written out in a text count as the library counts them.
    ``most`` bounds the broadcast table. A column named ``result`` is replaced.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    count = counter(definition)
    if count(" \n") or count("a b\t c") != count("a") + count("b") + count("c"):
        raise ValueError(f"{tokenizer_file} keeps white space, so words can't be counted on their own")
    frequent = {word: count(word.decode()) for word in frequent_words(docs, text, most)}
    shared = docs.sparkSession.sparkContext.broadcast({"definition": definition, "frequent": frequent})

    @F.arrow_udf("long")
    def tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        # The broadcast value stays in a worker from task to task, and so does what it has learnt.
        held = shared.value
        if "lengths" not in held:
            held["lengths"] = WordLengths(held["frequent"], counter(held["definition"]))
        of = held["lengths"].__getitem__
        for texts in batches:
            yield pa.array([sum(sum(map(of, words)) for words in words_in(t.as_py() or b"")) for t in texts], pa.int64())

    return docs.withColumn(result, tokens(F.col(text).cast("binary")))
