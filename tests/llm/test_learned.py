"""Text statistics against plain counts, and learned operators on invented examples."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from pyspark.sql import functions as F

from tidepool.llm import jobs, language, quality_classifier, quality_rules, statistics, urls


def plain_counts(text: str | None) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    runs = Counter(zip(words, words[1:], words[2:]))
    repeated = {i + k for i in range(len(words) - 2) if runs[tuple(words[i : i + 3])] > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated))


def test_statistics_match_plain_counts(spark):
    rng = random.Random(5)
    texts = [None, "", " ", "\n\n", "a", "a a a", "a a a a", "é <b>|\x85x\n\tsame\nsame\n \nsame ", "x " * 5000]
    texts += ["".join(rng.choices(["a", "b", "c ", " ", "\n", "#", "a b ", "\r"], k=rng.randint(1, 200))) for _ in range(80)]
    got = statistics.with_shares(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [tuple(r[c] for c in statistics.BASE_COUNTS) for r in got] == [plain_counts(t) for t in texts]
    assert all(r[c] is not None for r in got for c in statistics.SHARES)


def test_learnt_n_grams_are_those_of_all_words(spark):
    """Short words, characters outside the basic plane, repeated and empty texts; a text or language that is null counts nowhere."""
    docs = [("aa", "a ab abab ABAB 1 x_y"), ("aa", "a ab"), ("bb", "ñandú 𝒳𝒴𝒵𝒳 a"), ("bb", ""), ("cc", "5"), (None, "zz"), ("aa", None)]
    model = language.learn_languages(spark.createDataFrame(docs, "lang string, text string").repartition(3))
    counts = {n: {lang: Counter() for lang in ("aa", "bb")} for n in range(1, 5)}
    for lang, text in docs:
        for word in language.LETTERS.findall((text or "").lower()) if lang else []:
            for n in counts:
                counts[n][lang].update(f"<{word}>"[i:i + n] for i in range(len(word) + 3 - n))
    want = {gram: [math.log(c[gram] / c.total()) if c[gram] else model.floor for c in by_lang.values()]
            for by_lang in counts.values() for gram in set().union(*by_lang.values())}
    assert model.languages == ["aa", "bb"] and model.grams == want


def test_only_the_longest_n_grams_cut_words_at_every_place(spark):
    words = spark.createDataFrame([("aa", "<abc>", 2), ("aa", "<a>", 1)], "language string, term string, n long")
    longest = language._gram_counts(words, 4, None)
    assert {(r.term, r.n) for r in longest.collect()} == {("<abc", 2), ("abc>", 2)}
    shorter = language._gram_counts(words, 3, longest.localCheckpoint())
    assert {(r.term, r.n) for r in shorter.collect()} == {("<ab", 2), ("abc", 2), ("bc>", 2), ("<a>", 1)}
    assert "Generate" not in shorter._jdf.queryExecution().executedPlan().toString()


def test_languages_are_told_apart(spark):
    rng = random.Random(6)
    sounds = {"aa": ["ka", "lo", "mi"], "bb": ["sch", "ung", "er"]}
    docs = [(lang, " ".join("".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(40))) for lang, parts in sounds.items() for _ in range(30)]
    model = language.learn_languages(spark.createDataFrame([*docs, (None, "x"), ("aa", None)], "lang string, text string"))
    asked = [("Kalomikalolomi", "aa"), ("UNGSCHERSCHUNGER", "bb"), (None, "und"), ("12 ½ _", "und"), ("", "und")]
    got = language.with_language(spark.createDataFrame(asked, "text string, lang string"), model).collect()
    assert all(r.lang_pred == r.lang and 0 <= r.lang_score <= 1 for r in got)
    nothing = language.learn_languages(spark.createDataFrame([], "lang string, text string"))
    assert language.with_language(spark.createDataFrame([("a",)], "text string"), nothing).first().lang_pred == "und"


def test_rules_and_ensemble_find_the_bad_corner(spark):
    rng = random.Random(7)
    points = [(i, rng.random(), rng.random()) for i in range(1500)]
    rows = spark.createDataFrame([(i, x, y, int(not (x > 0.7 and y > 0.4))) for i, x, y in points], "id long, x double, y double, label int")
    rules = quality_rules.learn_decision_list(rows, ["x", "y"], "label", "id")
    wrong = rows.where(quality_rules.first_rule(rules).isNull() != (F.col("label") == 1)).count()
    assert wrong < 100
    model = quality_classifier.learn_rule_ensemble(rows, ["x", "y"], "label")
    assert rows.where((model.score() >= 0.5) != (F.col("label") == 1)).count() < 100
    for few in (rows.limit(0), rows.where("label = 1")):
        assert quality_rules.learn_decision_list(few, ["x", "y"], "label", "id") == []
        assert 0 <= rows.select(quality_classifier.learn_rule_ensemble(few, ["x", "y"], "label").score()).first()[0] <= 1


def test_ensemble_finds_a_rare_label(spark):
    rows = spark.range(20_000).select((F.col("id") % 1000 / 1000).alias("x"), (F.col("id") % 7 / 7).alias("y")).withColumn(
        "label", (F.col("x") < 0.997).cast("int"))
    model = quality_classifier.learn_rule_ensemble(rows, ["x", "y"], "label")
    assert rows.where((model.score() >= 0.5) != (F.col("label") == 1)).count() == 0


def test_rules_find_rare_junk(spark):
    for rare in (0.99, 0.997):
        rows = spark.range(20_000).select("id", (F.col("id") % 1000 / 1000).alias("x"), (F.col("id") % 7 / 7).alias("y")).withColumn(
            "label", (F.col("x") < rare).cast("int"))
        rules = quality_rules.learn_decision_list(rows, ["x", "y"], "label", "id")
        assert rows.where(quality_rules.first_rule(rules).isNull() != (F.col("label") == 1)).count() == 0


def test_joined_words_are_split_and_the_longest_rule_wins(spark):
    words = {"cheap": -3.0, "pills": -3.0, "pill": -4.0, "s": -6.0, "heap": -5.0}
    assert urls.split_words("cheappills", words) == ["cheap", "pills"]
    assert urls.split_words("cheapzqx", words) == ["cheap", "zqx"]
    assert urls.split_words("", words) == []
    rules = {"net/": "block", "example.net/en/": "allow"}
    asked = ["http://A.Example.NET/en/1?x", "http://example.net/fr/", "http://net", "http://badexample.net/en/", "x", None, "a://b?c://d.net/"]
    rows = spark.createDataFrame([(u,) for u in asked], "url string").select(urls.host_of(F.col("url")).alias("h"), urls.path_of(F.col("url")).alias("p"))
    got = [tuple(r) for r in rows.select("h", "p", *urls.longest_rule(rules, F.col("h"), F.col("p"))).collect()]
    assert got == [("a.example.net", "/en/1", "example.net/en/", "allow"), ("example.net", "/fr/", "net/", "block"), ("net", "", None, None),
                   ("badexample.net", "/en/", "net/", "block"), ("", "", None, None), ("", "", None, None), ("b", "", None, None)]


def test_urls_with_an_unwanted_word_only_in_the_path_are_blocked(spark, tmp_path):
    # Made-up pages.
    pages = [(i, f"https://site.example.org/{'casino/poker' if i % 4 == 0 else 'garden/roses'}/{i}", "casino poker garden roses site") for i in range(40)]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(str(tmp_path / "pages.parquet"))
    got = jobs.url_verdicts(spark, str(tmp_path)).collect()
    assert {r.page_id for r in got if r.verdict == "block"} == {i for i in range(40) if i % 4 == 0}


def test_urls_without_an_unwanted_word_are_judged_by_what_like_pages_speak_of(spark, tmp_path):
    # Made-up pages. Those from 200 on have no text: only their urls' words can tell.
    bad, good = "lucky reels jackpot bonus spins".split(), "garden roses lawn herbs seeds".split()
    rng = random.Random(8)
    pages = []
    for i in range(300):
        kind = bad if i % 5 == 0 else good
        text = f"<p>{' '.join(rng.choices(kind, k=20))} {'casino poker' if kind is bad else 'no spam'}</p>" if i < 200 else None
        pages.append((i, f"https://{''.join(rng.sample(kind, 2))}.example.org/{rng.choice(kind)}/{i}", text))
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(str(tmp_path / "pages.parquet"))
    got = {r.page_id: r.verdict for r in jobs.url_verdicts(spark, str(tmp_path)).collect()}
    assert got == {i: "block" if i % 5 == 0 else "allow" for i in range(300)}


def test_visible_text_of_broken_pages():
    assert urls.visible_text("a<b>c</b><SCRIPT x>var t='<p>';</script>d<style>e").split() == ["a", "c", "d", "e"]
    assert urls.visible_text("1 < 2") == "1  < 2"
    assert not urls.visible_text("<script>" * 300_000).strip() and urls.visible_text("<" * 300_000).strip()


def test_rare_words_split_hosts_and_unwanted_words_stay_whole(spark):
    # Made-up pages of 800,000 words, in which "garden" and "roses" occur once and "poker" only in a url.
    pages = [("http://x.org/", "the of and to " * 199_000 + "p o k e r a d s " * 500), ("http://poker-room.org/gardenroses", "garden roses"),
             ("http://pokergarden.org/ads", None), (None, "")]
    rows = spark.createDataFrame(pages, "url string, html string")
    got = {r.url: r.url_words for r in urls.with_url_words(rows.select("url"), urls.lexicon(rows)).collect()}
    assert got == {"http://x.org/": ["x"], "http://poker-room.org/gardenroses": ["poker", "room", "/garden", "/roses"],
                   "http://pokergarden.org/ads": ["poker", "garden", "/ads"], None: []}
