"""Word counts over the text file: batch, running and fault-tolerant forms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.operators.ordering import keyed_running_sum, range_bucketed
from tidepool.operators.parsing import tokens
from tidepool.tables import load

NN_MARKER = "NN"


def word_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "word_lines")


def word_count(lines: DataFrame, sep: str, keep_empty: bool) -> DataFrame:
    """Occurrences of every distinct token; counts combine map-side, so a hot word is cheap."""
    toks = tokens(lines, sep)
    if not keep_empty:
        toks = toks.where(F.col("word") != F.lit(""))
    return toks.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def batch_word_count_comma(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts over comma-separated words, empty words ignored."""
    return word_count(word_lines(spark, data_dir), ",", keep_empty=False)


def batch_word_count_space(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts over single-space-separated words, empty words counted."""
    return word_count(word_lines(spark, data_dir), " ", keep_empty=True)


def running_word_counts(lines: DataFrame, num_buckets: int | None = None) -> DataFrame:
    """Each non-empty comma token with its word's count so far, in (line_no, pos) order."""
    toks = tokens(lines, ",", keep_position=True).where(F.col("word") != F.lit(""))
    ranged = range_bucketed(toks, ["line_no", "pos"], num_buckets, bucket_col="_line_bucket",
                            boundary_source=lines.select("line_no"))
    counted = keyed_running_sum(ranged, ["word"], ["line_no", "pos"], F.lit(1), "count", F.col("_line_bucket"))
    return counted.select("line_no", "pos", "word", F.col("count").cast("bigint"))


def running_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every word occurrence with the word's updated count."""
    return running_word_counts(word_lines(spark, data_dir))


def guard_lines(lines: DataFrame) -> DataFrame:
    """Lower-case every line, failing the job on a line that contains ``NN``.

    The fail-fast form of the fault check: the first marked line stops the
    job with an error naming its line number.
    """
    bad = F.coalesce(F.col("line").contains(NN_MARKER), F.lit(False))
    message = F.concat(F.lit("fault marker in line "), F.col("line_no").cast("string"))
    return lines.select("line_no", F.when(bad, F.raise_error(message)).otherwise(F.lower("line")).alias("line"))


def fault_lines(lines: DataFrame) -> DataFrame:
    """Lines carrying the injected-fault marker ``NN`` (case-sensitive): ``line_no, line``."""
    return lines.where(F.col("line").contains(NN_MARKER)).select("line_no", "line")


def lower_word_count(lines: DataFrame) -> DataFrame:
    """Counts of lower-cased comma tokens (empty tokens included), fault lines set aside."""
    clean = lines.where(~F.coalesce(F.col("line").contains(NN_MARKER), F.lit(False)))
    lowered = clean.select("line_no", F.lower("line").alias("line"))
    return tokens(lowered, ",").groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def checkpointed_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final counts of the restartable lower-case word count."""
    return lower_word_count(word_lines(spark, data_dir))


def drop_nn_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines passed through except those exactly equal to ``NN``."""
    lines = word_lines(spark, data_dir)
    return lines.where(~F.col("line").eqNullSafe(F.lit(NN_MARKER))).select("line_no", "line")


# Word results restated in DuckDB SQL over a table named word_lines.
def _tokens_sql(sep: str, source: str = "line") -> str:
    return f"""
SELECT line_no, unnest(parts) AS word, generate_subscripts(parts, 1) AS pos FROM (
  SELECT line_no,
         CASE WHEN {source} = '' THEN ['']
              WHEN regexp_replace({source}, '{sep}+$', '') = '' THEN []::VARCHAR[]
              ELSE string_split(regexp_replace({source}, '{sep}+$', ''), '{sep}') END AS parts
  FROM word_lines) s
"""


BATCH_WORD_COUNT_COMMA_SQL = (
    "SELECT word, count(*) AS count FROM (" + _tokens_sql(",") + ") t WHERE word <> '' GROUP BY word")

BATCH_WORD_COUNT_SPACE_SQL = "SELECT word, count(*) AS count FROM (" + _tokens_sql(" ") + ") t GROUP BY word"

RUNNING_WORD_COUNT_SQL = (
    "SELECT line_no, CAST(pos AS INTEGER) AS pos, word, "
    "count(*) OVER (PARTITION BY word ORDER BY line_no, pos ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) "
    "AS count FROM (" + _tokens_sql(",") + ") t WHERE word <> ''")

CHECKPOINTED_WORD_COUNT_SQL = (
    "SELECT word, count(*) AS count FROM (" + _tokens_sql(",", "lower(line)").replace(
        "FROM word_lines", "FROM word_lines WHERE NOT contains(line, 'NN')") + ") t GROUP BY word")

DROP_NN_LINES_SQL = "SELECT line_no, line FROM word_lines WHERE line IS DISTINCT FROM 'NN'"
