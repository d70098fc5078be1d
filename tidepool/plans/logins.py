"""Consecutive failed logins from the login log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.operators.ordering import prefix_max
from tidepool.operators.parsing import parse_logins
from tidepool.operators.patterns import adjacent_pairs
from tidepool.session import fresh_dir
from tidepool.tables import load

DELAY_SECONDS = 5
WITHIN_SECONDS = 3


def on_time_logins(lines: DataFrame, delay: int = DELAY_SECONDS) -> DataFrame:
    """Parsed logins minus those at or behind the watermark of earlier lines (``line_no`` order)."""
    parsed = parse_logins(lines)
    marked = prefix_max(parsed, "date", ["line_no"], "_max_before", boundary_source=lines.select("line_no"))
    behind = F.coalesce(F.col("date") <= F.col("_max_before") - F.lit(delay), F.lit(False))
    return marked.where(~behind).drop("_max_before")


def consecutive_failures(logins: DataFrame, within: int = WITHIN_SECONDS) -> DataFrame:
    """Two strictly adjacent failures of one account less than ``within`` seconds apart."""
    is_failure = F.col("state") == F.lit("failure")
    pairs = adjacent_pairs(logins, "id", "date", "line_no", is_failure, within, carry=["date", "line_no"])
    return pairs.select("id", F.col("_prev_date").alias("first_date"), F.col("date").alias("second_date"),
                        F.col("_prev_line_no").alias("first_line_no"), F.col("line_no").alias("second_line_no"))


def consecutive_login_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matches of two consecutive failed logins of an account within three seconds."""
    return consecutive_failures(on_time_logins(load(spark, data_dir, "login_lines")))


def consecutive_login_failures_stream(spark: SparkSession, data_dir: str, batches: int = 4) -> DataFrame:
    """The same matches, found by the stream while it takes the log in as ``batches`` micro-batches.

    The log is cut into files in line order below the shared folder; matches may span them.
    """
    from tidepool.streaming.jobs import start_consecutive_failures
    from tidepool.streaming.replay import write_replay_files

    landed, work = fresh_dir(spark, "login-files"), fresh_dir(spark, "login-failures")
    write_replay_files(load(spark, data_dir, "login_lines"), ["line_no"], batches, landed)
    query, job = start_consecutive_failures(spark, landed, work)
    query.awaitTermination()
    job.flush(spark)
    return job.matches(spark)


# Consecutive failed logins restated in DuckDB SQL over a table named login_lines.
CONSECUTIVE_LOGIN_FAILURES_SQL = r"""
WITH p AS (
  SELECT line_no,
         CASE WHEN line = '' THEN ['']
              WHEN regexp_replace(line, ',+$', '') = '' THEN []::VARCHAR[]
              ELSE string_split(regexp_replace(line, ',+$', ''), ',') END AS parts
  FROM login_lines),
q AS (SELECT line_no, parts[1] AS id, parts[3] AS state,
             regexp_replace(parts[4], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS dt
      FROM p WHERE len(parts) >= 4),
r AS (SELECT line_no, id, state, CAST(dt AS BIGINT) AS date FROM q WHERE regexp_full_match(dt, '[+-]?[0-9]+')),
w AS (SELECT *, max(date) OVER (ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mx FROM r),
k AS (SELECT * FROM w WHERE NOT coalesce(date <= mx - 5, false)),
l AS (SELECT *, lag(date) OVER s AS pd, lag(line_no) OVER s AS pl, lag(state) OVER s AS ps
      FROM k WINDOW s AS (PARTITION BY id ORDER BY date, line_no))
SELECT id, pd AS first_date, date AS second_date, pl AS first_line_no, line_no AS second_line_no
FROM l WHERE state = 'failure' AND ps = 'failure' AND date - pd < 3
"""
