"""Jobs over the click stream: sliding counts, top URLs, watermark audit, timers, leader."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.functions.time import window_start_ms
from tidepool.functions.urls import QUERY_PARAMETERS, decoded_value, register_url_parameters
from tidepool.operators.ordering import keyed_previous, keyed_running_sum, prefix_max, range_bucketed
from tidepool.operators.windows import late_flag, sliding, top_n, tumbling, with_watermark
from tidepool.sinks.files import read_lines, write_lines
from tidepool.session import fresh_dir
from tidepool.tables import load

ARRIVAL_ORDER = ("seq",)


def page_views(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "page_views")


def sliding_url_counts(views: DataFrame, size_ms: int = 10_000, slide_ms: int = 5_000) -> DataFrame:
    """Kept views per (url, sliding window), with window bounds in epoch ms.

    Each view meets the watermark ``max(ts of earlier views) - 1 ms``; a
    (view, window) pair whose window had closed is dropped.
    """
    timed = views.where(F.col("ts").isNotNull() & F.col("url").isNotNull()).select("seq", "url", "ts")
    marked = with_watermark(timed, "ts", ARRIVAL_ORDER, delay_ms=0, minus_ms=1, boundary_source=views.select("seq"))
    pairs = sliding(marked, "ts", size_ms, slide_ms).where(~late_flag("watermark", "window_end_ms"))
    return pairs.groupBy("url", "window_start_ms", "window_end_ms").agg(F.count(F.lit(1)).alias("views"))


def url_view_counts_sliding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views per URL in 10 s windows sliding every 5 s."""
    counts = sliding_url_counts(page_views(spark, data_dir))
    return counts.select("url", "views", F.col("window_start_ms").alias("window_start"),
                         F.col("window_end_ms").alias("window_end"))


def url_top_n(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """The ``n`` most viewed URLs of each sliding window (ties by URL)."""
    counts = sliding_url_counts(page_views(spark, data_dir))
    ranked = top_n(counts, ["window_start_ms"], [F.col("views").desc(), F.col("url").asc()], n)
    return ranked.select(F.col("window_start_ms").alias("window_start"), F.col("window_end_ms").alias("window_end"),
                         "rank", "url", "views")


def view_watermark_trace(spark: SparkSession, data_dir: str, delay_ms: int = 5_000) -> DataFrame:
    """Every view with the watermark it met on arrival and whether it was behind it."""
    timed = page_views(spark, data_dir).where(F.col("ts").isNotNull()).select("seq", "user_name", "url", "ts")
    marked = with_watermark(timed, "ts", ARRIVAL_ORDER, delay_ms=delay_ms, minus_ms=1,
                            boundary_source=timed.select("seq"))
    behind = F.coalesce(F.col("ts") <= F.col("watermark"), F.lit(False))
    return marked.select("seq", "user_name", "url", "ts", "watermark", behind.alias("behind"))


def view_sessions(spark: SparkSession, data_dir: str, gap_ms: int = 1_800_000) -> DataFrame:
    """Each user's visits: views with no pause longer than ``gap_ms``, with entry and exit page.

    Views of one user in the same slot of ``gap_ms`` always share a visit, so slots are summarised
    first, combined before the shuffle. Only these summaries are put in order, and a user has no more
    of them than there are slots in the time covered, however many views.
    """
    timed = page_views(spark, data_dir).where(F.col("ts").isNotNull())
    place = F.struct("ts", "seq")
    slots = timed.groupBy("user_name", window_start_ms(F.col("ts"), gap_ms).alias("slot")).agg(
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"), F.count(F.lit(1)).alias("n"),
        F.min_by("url", place).alias("first_url"), F.max_by("url", place).alias("last_url"))
    in_order = Window.partitionBy("user_name").orderBy("slot")
    begins = F.coalesce(F.col("first_ts") - F.lag("last_ts").over(in_order) > gap_ms, F.lit(True))
    numbered = slots.withColumn("begins", begins).withColumn("visit", F.count_if("begins").over(in_order))
    return numbered.groupBy("user_name", "visit").agg(
        F.min("first_ts").alias("session_start"), F.max("last_ts").alias("session_end"), F.sum("n").alias("views"),
        F.min_by("first_url", "slot").alias("entry_url"), F.max_by("last_url", "slot").alias("exit_url")).drop("visit")


def search_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Searches and users per search term, from the ``q`` parameters of viewed ``/search`` urls.

    Also registers the table function ``url_parameters``, for own questions about query strings in SQL.
    """
    register_url_parameters(spark)
    searches = page_views(spark, data_dir).where(F.col("url").startswith("/search?"))
    asked = F.filter(F.expr(QUERY_PARAMETERS), lambda p: (p["name"] == "q") & p["value"].isNotNull())
    words = F.flatten(F.transform(asked, lambda p: F.split(F.lower(decoded_value(p["value"])), " ")))
    terms = searches.select("user_name", F.explode(F.array_distinct(words)).alias("term")).where(F.col("term") != "")
    return terms.groupBy("term", "user_name").agg(F.count(F.lit(1)).alias("n")).groupBy("term").agg(
        F.sum("n").alias("searches"), F.count("user_name").alias("users"))


def tag_hourly_lateness(views: DataFrame, delay_ms: int = 600_000) -> DataFrame:
    """Views with their hourly window and a ``late`` flag (window closed on arrival)."""
    timed = views.where(F.col("ts").isNotNull()).select("seq", "ts")
    marked = with_watermark(timed, "ts", ARRIVAL_ORDER, delay_ms=delay_ms, boundary_source=views.select("seq"))
    return tumbling(marked, "ts", 3_600_000).withColumn("late", late_flag("watermark", "window_end_ms"))


def late_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """The side output of the hourly job: views that arrived after their window closed."""
    tagged = tag_hourly_lateness(page_views(spark, data_dir)).where("late")
    return tagged.select("seq", "ts", F.timestamp_millis("window_start_ms").alias("window_start"))


def view_lateness_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hour of event time: views, and views that arrived after the hour had closed."""
    tagged = tag_hourly_lateness(page_views(spark, data_dir))
    hourly = tagged.groupBy("window_start_ms").agg(
        F.count(F.lit(1)).alias("views"), F.count(F.when(F.col("late"), 1)).alias("late_views"))
    return hourly.select(F.timestamp_millis("window_start_ms").alias("window_start"), "views", "late_views")


def arrival_and_timer_rows(views: DataFrame, delay: str = "10 seconds") -> DataFrame:
    """An arrival row per view and one timer row per distinct (user, arrival + delay)."""
    stamped = views.select("user_name", F.date_trunc("millisecond", "arrival_ts").alias("at"))
    arrivals = stamped.select("user_name", F.lit("arrival").alias("kind"), "at")
    timers = (stamped.select("user_name", (F.col("at") + F.expr(f"INTERVAL {delay}")).alias("at"))
              .distinct().select("user_name", F.lit("timer").alias("kind"), "at"))
    return arrivals.unionByName(timers)


def view_timers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrival records and ten-second processing-time timer records per user."""
    return arrival_and_timer_rows(page_views(spark, data_dir))


def running_leader(views: DataFrame, num_buckets: int | None = None) -> DataFrame:
    """After each kept view (``seq`` order), the most viewed URL so far and its count.

    Per-URL running counts come from a keyed scan split over ranges of
    ``seq``; the leader is then the running maximum of ``(count, seq, url)``,
    which gives a tie to the URL that reached the count last.
    """
    kept = views.where(F.col("url").isNotNull()).select("seq", "url")
    ranged = range_bucketed(kept, ["seq"], num_buckets, bucket_col="_seq_bucket", boundary_source=views.select("seq"))
    counted = keyed_running_sum(ranged, ["url"], ["seq"], F.lit(1), "url_views", F.col("_seq_bucket"))
    best = prefix_max(counted, F.struct(F.col("url_views").cast("bigint").alias("n"), "seq", "url"),
                      ["seq"], "_leader", inclusive=True, bucket_col="_seq_bucket")
    return best.select("seq", F.col("_leader.url").alias("leader_url"), F.col("_leader.n").alias("leader_views"))


def url_running_leader(spark: SparkSession, data_dir: str) -> DataFrame:
    """The running URL leader after every view."""
    return running_leader(page_views(spark, data_dir))


def leader_lines(leaders: DataFrame) -> DataFrame:
    """Leader rows as text lines ``(url,count)``."""
    return leaders.select(F.concat(F.lit("("), F.col("leader_url"), F.lit(","),
                                   F.col("leader_views").cast("string"), F.lit(")")).alias("line"))


def leader_file_sink(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the leader stream as text lines into rolling part files and read them back."""
    target = out_dir or fresh_dir(spark, "leader_lines")
    write_lines(leader_lines(url_running_leader(spark, data_dir)), target)
    return read_lines(spark, target)


def page_transitions(spark: SparkSession, data_dir: str, gap_ms: int = 1_800_000) -> DataFrame:
    """The pages viewed right after each page in the same visit, and how often the visit ends there (null).

    A visit goes on until a pause of more than ``gap_ms``.  A user's views are looked at in spans of
    six hours that overlap by the gap, so a busy user is spread over many tasks.
    """
    kept = page_views(spark, data_dir).where(F.col("ts").isNotNull() & F.col("url").isNotNull()).select(
        "user_name", "seq", "ts", F.substring_index("url", "?", 1).alias("page"))
    followed = keyed_previous(kept, ["user_name"], ["ts", "seq"], ["page"], "ts", gap_ms, max(21_600_000, 2 * gap_ms), "from_")
    steps = followed.where(F.col("from_page").isNotNull()).groupBy("from_page", F.col("page").alias("to_page")).agg(F.count("*").alias("transitions"))
    views = kept.groupBy(F.col("page").alias("from_page")).agg(F.count("*").alias("views"))
    went_on = steps.groupBy("from_page").agg(F.sum("transitions").alias("went_on"))
    ends = views.join(went_on, "from_page", "left").select(
        "from_page", F.lit(None).cast("string").alias("to_page"), (F.col("views") - F.coalesce("went_on", F.lit(0))).alias("transitions"))
    return steps.unionByName(ends.where("transitions > 0")).join(views, "from_page").select(
        "from_page", "to_page", "transitions", (F.col("transitions") / F.col("views")).alias("share"))



# Click-stream results restated in DuckDB SQL over a table named page_views.
_SLIDING_PAIRS_SQL = """
WITH v AS (SELECT seq, url, ts,
                  max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 1 AS wm
           FROM page_views WHERE ts IS NOT NULL AND url IS NOT NULL),
p AS (SELECT url, ts - (ts % 5000) - s AS ws, wm FROM v, (VALUES (0), (5000)) AS t(s))
SELECT url, ws, ws + 10000 AS we FROM p WHERE NOT coalesce(ws + 10000 - 1 <= wm, false)
"""

URL_VIEW_COUNTS_SLIDING_SQL = (
    "SELECT url, count(*) AS views, ws AS window_start, we AS window_end FROM ("
    + _SLIDING_PAIRS_SQL + ") p GROUP BY url, ws, we")

URL_TOP_N_SQL = (
    "SELECT ws AS window_start, we AS window_end, CAST(rk AS INTEGER) AS rank, url, views FROM ("
    "SELECT *, row_number() OVER (PARTITION BY ws ORDER BY views DESC, url) AS rk FROM ("
    "SELECT url, ws, we, count(*) AS views FROM (" + _SLIDING_PAIRS_SQL + ") p GROUP BY url, ws, we) c) r "
    "WHERE rk <= 3")

VIEW_WATERMARK_TRACE_SQL = """
SELECT seq, user_name, url, ts, wm AS watermark, coalesce(ts <= wm, false) AS behind
FROM (SELECT *, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 5001 AS wm
      FROM page_views WHERE ts IS NOT NULL) v
"""

VIEW_LATENESS_BY_HOUR_SQL = """
SELECT make_timestamp(ws * 1000) AS window_start, count(*) AS views,
       count(*) FILTER (WHERE coalesce(ws + 3600000 - 1 <= wm, false)) AS late_views
FROM (SELECT ts - ts % 3600000 AS ws,
             max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 600000 AS wm
      FROM page_views WHERE ts IS NOT NULL) v
GROUP BY ws
"""

VIEW_TIMERS_SQL = """
SELECT user_name, 'arrival' AS kind, date_trunc('millisecond', arrival_ts) AS at FROM page_views
UNION ALL
SELECT DISTINCT user_name, 'timer' AS kind, date_trunc('millisecond', arrival_ts) + INTERVAL 10 SECOND AS at
FROM page_views
"""

URL_RUNNING_LEADER_SQL = """
WITH c AS (SELECT seq, url, count(*) OVER (PARTITION BY url ORDER BY seq) AS n
           FROM page_views WHERE url IS NOT NULL),
l AS (SELECT seq, max({'n': n, 'seq': seq, 'url': url}) OVER (ORDER BY seq) AS best FROM c)
SELECT seq, best.url AS leader_url, best.n AS leader_views FROM l
"""

LEADER_FILE_SINK_SQL = (
    "SELECT '(' || leader_url || ',' || CAST(leader_views AS VARCHAR) || ')' AS line FROM ("
    + URL_RUNNING_LEADER_SQL + ") l")

LATE_VIEWS_SQL = """
SELECT seq, ts, make_timestamp(ws * 1000) AS window_start
FROM (SELECT seq, ts, ts - ts % 3600000 AS ws,
             max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 600000 AS wm
      FROM page_views WHERE ts IS NOT NULL) v
WHERE coalesce(ws + 3600000 - 1 <= wm, false)
"""

VIEW_SESSIONS_SQL = """
WITH o AS (SELECT *, ts - lag(ts) OVER (PARTITION BY user_name ORDER BY ts, seq) AS pause
           FROM page_views WHERE ts IS NOT NULL),
v AS (SELECT *, count(*) FILTER (pause IS NULL OR pause > 1800000)
                OVER (PARTITION BY user_name ORDER BY ts, seq ROWS UNBOUNDED PRECEDING) AS visit FROM o)
SELECT user_name, min(ts) AS session_start, max(ts) AS session_end, count(*) AS views,
       list(url ORDER BY ts, seq)[1] AS entry_url, list(url ORDER BY ts, seq)[-1] AS exit_url
FROM v GROUP BY user_name, visit
"""

# Searches with well-formed escapes only, as DuckDB has no strict decoder of its own.
SEARCH_TERM_COUNTS_SQL = """
WITH p AS (SELECT seq, user_name, unnest(string_split(substr(url, 9), '&')) AS p
           FROM page_views WHERE starts_with(url, '/search?')),
t AS (SELECT seq, user_name, unnest(string_split(lower(url_decode(replace(substr(p, 3), '+', ' '))), ' ')) AS term
      FROM p WHERE starts_with(p, 'q='))
SELECT term, count(DISTINCT seq) AS searches, count(DISTINCT user_name) AS users FROM t WHERE term <> '' GROUP BY term
"""

PAGE_TRANSITIONS_SQL = """
WITH k AS (SELECT user_name, seq, ts, string_split(url, '?')[1] AS page FROM page_views WHERE ts IS NOT NULL AND url IS NOT NULL),
n AS (SELECT page, CASE WHEN lead(ts) OVER w - ts <= 1800000 THEN lead(page) OVER w END AS to_page
      FROM k WINDOW w AS (PARTITION BY user_name ORDER BY ts, seq))
SELECT page AS from_page, to_page, count(*) AS transitions, count(*) / sum(count(*)) OVER (PARTITION BY page) AS share
FROM n GROUP BY 1, 2
"""
