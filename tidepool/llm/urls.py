"""URL filtering by listed rules, and by the words that hosts and paths are made of.

Hosts join words without a separator. They are split by the most probable sequence of
known words (Viterbi over word frequencies); multinomial naive Bayes then weighs the
words of host and path.
"""

from __future__ import annotations

import math
import re
import sys
from collections import Counter
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.llm.statistics import lower_ascii
from tidepool.llm.storage import saved
from tidepool.session import ship_with_tasks

ship_with_tasks(sys.modules[__name__])

LONGEST_WORD = 24
HIDDEN = re.compile(r"<(script|style)\b", re.I)
HIDDEN_ENDS = {name: re.compile(f"</{name}>", re.I) for name in ("script", "style")}
PARTS = re.compile(r"[^\W\d_]+")
# Parts with a hyphen or underscore beside them.
WRITTEN_APART = re.compile(r"(?<![^\W\d_])(?:(?<=[-_])[^\W\d_]+|[^\W\d_]+(?=[-_]))")

# Words that name unwanted sites. Urls that hold one, and those of pages that speak of several, are the examples to learn from.
UNWANTED_WORDS = ["ads", "adult", "bets", "casino", "pills", "porn", "poker", "spam", "viagra", "xxx"]


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; else empty."""
    return F.coalesce(lower_ascii(F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)", 1)), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without a ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(rules: dict[str, str], host: Column, path: Column) -> tuple[Column, Column]:
    """The longest rule ``host/path`` that fits, and its verdict; null if none does.

    A rule fits its host and all subdomains of it, where the path starts with the rule's.
    """
    ordered = sorted(rules, key=lambda r: (-len(r), r))

    def fits(rule: str) -> Column:
        name, _, rest = rule.partition("/")
        return ((host == name) | host.endswith("." + name)) & path.startswith("/" + rest)

    def first(value) -> Column:
        return F.coalesce(F.lit(None).cast("string"), *(F.when(fits(r), F.lit(value(r))) for r in ordered))

    return first(lambda r: r), first(rules.get)


def visible_text(html: str) -> str:
    """A page without its tags, scripts and styles. One that never ends hides only its tag."""
    parts, at, endless = [], 0, set()
    while (start := html.find("<", at)) >= 0:
        parts.append(html[at:start])
        hidden = HIDDEN.match(html, start)
        name = hidden and hidden[1].lower()
        if name and name not in endless:
            if end := HIDDEN_ENDS[name].search(html, start):
                at = end.end()
                continue
            endless.add(name)
        at = html.find(">", start) + 1
        if not at:
            at = start
            break
    return " ".join([*parts, html[at:]])


def lexicon(pages: DataFrame, html: str = "html", url: str = "url") -> DataFrame:
    """Every ``word`` of all pages' texts and urls with ``share``, its log frequency.

    From urls only words written apart count, such as those of ``free-bets``: a name like ``freebets``
    would otherwise be a word because it is a name. Unwanted words count once more than they occur.
    """

    def count(batches):
        held: Counter = Counter()

        def out():
            batch = pa.RecordBatch.from_arrays([pa.array(list(held), pa.string()), pa.array(list(held.values()), pa.int64())], ["word", "n"])
            held.clear()
            return batch

        for batch in batches:
            for page, address in zip(batch.column(0), batch.column(1)):
                found = PARTS.findall(visible_text(page.as_py() or "").lower())
                found += WRITTEN_APART.findall((address.as_py() or "").partition("://")[2].lower())
                held.update(w for w in found if len(w) <= LONGEST_WORD)
                if len(held) > 200_000:
                    yield out()
        yield out()

    extra = pages.sparkSession.createDataFrame([(w, 1) for w in UNWANTED_WORDS], "word string, n long")
    words = pages.select(html, url).mapInArrow(count, "word string, n long").unionAll(extra).groupBy("word").agg(F.sum("n").alias("n"))
    words = saved(words, "words")
    total = words.agg(F.sum("n")).first()[0]
    return words.select("word", F.log(F.col("n") / F.lit(float(total))).alias("share"))


def speaks_of_unwanted(html: Column, url: Column, words: DataFrame) -> Column:
    """Whether a page's visible text, without its own address, speaks of unwanted things.

    It does if it holds two different unwanted words or more, and more of them than texts
    usually do by the lexicon ``words``.
    """
    unwanted = set(UNWANTED_WORDS)
    usual = words.where(F.col("word").isin(UNWANTED_WORDS)).agg(F.sum(F.exp("share"))).first()[0]

    def speaks(page: str | None, address: str | None) -> bool:
        text = visible_text(page or "")
        found = PARTS.findall((text.replace(address, " ") if address else text).lower())
        held = [word for word in found if word in unwanted]
        return len(set(held)) > 1 and len(held) > usual * len(found)

    @F.pandas_udf("boolean")
    def judge(pages, urls):
        import pandas as pd

        return pd.Series([speaks(page, address) for page, address in zip(pages, urls)], dtype=bool)

    return judge(html, url)


def split_words(joined: str, words: dict[str, float], unknown: float = -16.0) -> list[str]:
    """The most probable split of a string without separators; unknown letters cost ``unknown`` each.

    A run of unknown letters stays one word. Of equally probable splits the one with longer last words wins.
    """
    best: list[tuple[float, int, bool]] = [(0.0, 0, True)]
    for end in range(1, len(joined) + 1):
        choice = (best[end - 1][0] + unknown, end - 1, False)
        for start in range(max(0, end - LONGEST_WORD), end):
            share = words.get(joined[start:end])
            if share is not None and best[start][0] + share > choice[0]:
                choice = (best[start][0] + share, start, True)
        best.append(choice)
    out: list[str] = []
    end, loose = len(joined), False
    while end:
        _, start, known = best[end]
        if loose and not known:
            out[-1] = joined[start:end] + out[-1]
        else:
            out.append(joined[start:end])
        end, loose = start, not known
    return out[::-1]


def url_names(host: str, path: str) -> list[str]:
    """The runs of letters of a host (without its last part) and, marked with ``/``, of a path."""
    return PARTS.findall(host.rpartition(".")[0] or host) + ["/" + name for name in PARTS.findall(path.lower())]


def names_unwanted(words: Column) -> Column:
    """Whether one of the ``url_words``, of host or path, is an unwanted word."""
    return F.arrays_overlap(words, F.array(*(F.lit(mark + w) for w in UNWANTED_WORDS for mark in ("", "/"))))


@dataclass(frozen=True)
class UrlModel:
    """The log ``odds`` of "unwanted" that each ``word`` adds, as a table, and those of a url without words."""

    odds: DataFrame
    prior: float


def split_names(names: DataFrame, words: DataFrame) -> DataFrame:
    """Each distinct ``name`` with its ``parts``: the words that it joins.

    Each name meets only those words that occur in it, so no task needs the whole lexicon.
    """

    @F.pandas_udf("array<string>")
    def split(joined, known, shares):
        import pandas as pd

        return pd.Series([[n] if n in UNWANTED_WORDS else split_words(n, dict(zip(k, s))) for n, k, s in zip(joined, known, shares)], dtype=object)

    def starting_at(i: Column) -> Column:
        return F.transform(F.sequence(F.lit(1), F.least(F.lit(LONGEST_WORD), F.length("name") - i + 1)), lambda k: F.substring("name", i, k))

    names = names.select("name").distinct()
    pieces = names.select("name", F.explode(F.array_distinct(F.flatten(
        F.transform(F.sequence(F.lit(1), F.length("name")), starting_at)))).alias("word"))
    # The outer join keeps names in which no word occurs.
    found = pieces.join(words, "word", "left").groupBy("name").agg(
        F.collect_list(F.when(F.col("share").isNotNull(), F.struct("word", "share"))).alias("known"))
    return found.select("name", split("name", "known.word", "known.share").alias("parts"))


def with_url_words(pages: DataFrame, words: DataFrame, url: str = "url") -> DataFrame:
    """Add ``host``, ``path`` and their words ``url_words``; those of the path are marked with ``/``."""

    @F.pandas_udf("array<string>")
    def names_of(hosts, paths):
        import pandas as pd

        return pd.Series([url_names(h, p) for h, p in zip(hosts, paths)], dtype=object)

    named = pages.withColumn("host", host_of(F.col(url))).withColumn("path", path_of(F.col(url)))
    named = saved(named.withColumn("_names", names_of("host", "path")).withColumn("_row", F.monotonically_increasing_id()), "url-names")
    placed = named.select("_row", F.posexplode("_names").alias("_at", "_name")).select(
        "_row", "_at", F.ltrim("_name", F.lit("/")).alias("name"), F.when(F.col("_name").startswith("/"), "/").otherwise("").alias("_mark"))
    parts = saved(split_names(placed, words), "url-name-parts")
    marked = F.transform("parts", lambda part: F.concat("_mark", part))
    joined = placed.join(parts, "name").groupBy("_row").agg(F.array_sort(F.collect_list(F.struct("_at", marked.alias("words")))).alias("_words"))
    return named.join(joined, "_row", "left").withColumn(
        "url_words", F.coalesce(F.flatten("_words.words"), F.array().cast("array<string>"))).drop("_row", "_names", "_words")


def learn_urls(examples: DataFrame, label: str = "unwanted", smoothing: float = 0.5) -> UrlModel:
    """Multinomial naive Bayes over all ``examples`` with ``url_words`` and a boolean ``label``.

    Every word counts, however rare, so the words stay in a table. With one class only, no word counts.
    """
    n = {r[label]: r["count"] for r in examples.where(F.col(label).isNotNull()).groupBy(label).count().collect()}
    counts = saved(examples.select(label, F.explode("url_words").alias("word")).groupBy("word").agg(
        F.count_if(F.col(label)).alias("bad"), F.count_if(~F.col(label)).alias("good")), "url-word-counts")
    bad, good, kinds = counts.agg(F.sum("bad"), F.sum("good"), F.count("*")).first()

    def share(count: str, total: int | None) -> Column:
        return F.log((F.col(count) + smoothing) / F.lit((total or 0) + smoothing * kinds))

    odds = counts.select("word", (share("bad", bad) - share("good", good)).alias("odds"))
    if len(n) < 2:
        return UrlModel(odds.limit(0), -10.0 if not n.get(True) else 10.0)
    return UrlModel(odds, math.log(n[True] / n[False]))


def with_verdicts(worded: DataFrame, rules: dict[str, str], model: UrlModel, least: float = 0.5) -> DataFrame:
    """Add ``rule`` (the longest that fits, or null), ``unwanted_score`` and ``verdict`` (``allow`` or ``block``).

    A rule decides where one fits; elsewhere a url is blocked at a score of ``least`` or more. A null
    or malformed url has no words and gets what the model says of none. Urls of the same words are
    scored once.
    """
    lists = worded.select(F.col("url_words").alias("_words")).distinct()
    odds = lists.select("_words", F.explode("_words").alias("word")).join(model.odds, "word").groupBy("_words").agg(F.sum("odds").alias("_odds"))
    rule, verdict = longest_rule(rules, F.col("host"), F.col("path"))
    total = F.lit(model.prior) + F.coalesce("_odds", F.lit(0.0))
    return worded.join(odds, F.col("url_words") == F.col("_words"), "left").withColumn(
        "unwanted_score", F.round(1 / (1 + F.exp(-total)), 9)).withColumn("rule", rule).withColumn(
        "verdict", F.coalesce(verdict, F.when(F.col("unwanted_score") >= least, "block").otherwise("allow"))).drop("_words", "_odds")
