"""Token counts against the tokenizer run on whole texts."""

from __future__ import annotations

import os
import random

import pytest
from tokenizers import Tokenizer

from tidepool.llm.token_counts import WordLengths, frequent_words, with_token_counts


@pytest.fixture(scope="module")
def tokenizers() -> str:
    return os.environ["TOKENIZER_DIR"]


def odd_texts() -> list[str | None]:
    """Made-up texts: every kind of white space, marks that combine, written-out special tokens, very long words."""
    rng = random.Random(3)
    parts = ["the", "The", "DON'T", "we'll", " ", "  ", "\n", "\t", "\x1c", "\x85", "\xa0", " ", "　", "́", "é", "é", "ΣΑΣ", "İ",
             "12345", "½", "中文字", "👩‍👩‍👧", "<|endoftext|>", "<|startoftext|", "--", "...", "x" * 70, "\x00", "\r\n", "'s", "’s"]
    return [None, "", " ", "a" * 30_000, "word " * 5_000, *("".join(rng.choices(parts, k=rng.randint(1, 60))) for _ in range(400))]


def test_counts_equal_those_of_whole_texts(spark, tokenizers):
    file = os.path.join(tokenizers, "word_bpe_49k.json")
    whole = Tokenizer.from_file(file)
    texts = odd_texts()
    docs = spark.createDataFrame(list(enumerate(texts)), "id long, text string").repartition(3)
    for most in (50_000, 3):
        counted = with_token_counts(docs.selectExpr("*", "'kept' AS word", "id AS n"), file, most=most)
        assert counted.columns == ["id", "text", "word", "n", "n_tokens"]
        assert {r.id: r.n_tokens for r in counted.collect()} == {
            i: len(whole.encode(t or "", add_special_tokens=False)) for i, t in enumerate(texts)}
    assert with_token_counts(docs.limit(0), file).collect() == []


def test_frequent_words_come_from_all_texts(spark):
    docs = spark.createDataFrame([("b a",), ("a b",), ("a c " + "x" * 99 + " " + "x" * 99,), (None,)], "text string").repartition(2)
    assert sorted(frequent_words(docs.coalesce(1), most=2)) == [b"a", b"b"]
    assert frequent_words(docs.coalesce(1), most=1) == [b"a"]


def test_forgotten_words_are_counted_again():
    asked = []
    lengths = WordLengths({b"the": 1}, lambda word: asked.append(word) or len(word), most=2)
    assert [lengths[w] for w in (b"the", b"ab", b"abc", b"abcd", b"ab", b"the")] == [1, 2, 3, 4, 2, 1]
    assert asked == ["ab", "abc", "abcd", "ab"]


def test_a_tokenizer_that_keeps_white_space_is_refused(spark, tokenizers):
    with pytest.raises(ValueError, match="white space"):
        with_token_counts(spark.createDataFrame([("a",)], "text string"), os.path.join(tokenizers, "byte_bpe_50k.json"))
