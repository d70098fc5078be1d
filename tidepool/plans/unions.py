"""Merging two differently typed streams into one stream of strings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.plans.sales import sales
from tidepool.tables import load


def co_map(texts: DataFrame, numbers: DataFrame) -> DataFrame:
    """Text lines upper-cased and numbers times ten as text, in one ``source, ref, value`` stream."""
    left = texts.select(F.lit("text").alias("source"), F.col("line_no").alias("ref"),
                        F.upper("line").alias("value"))
    right = numbers.select(F.lit("number").alias("source"), F.col("msg_offset").alias("ref"),
                           (F.col("price").cast("bigint") * F.lit(10)).cast("string").alias("value"))
    return left.unionByName(right)


def co_map_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word lines and sale prices merged into one stream of strings (duplicates kept)."""
    texts = load(spark, data_dir, "word_lines")
    numbers = sales(spark, data_dir, F.col("price").isNotNull())
    return co_map(texts, numbers)


# The merged stream restated in DuckDB SQL over tables word_lines and sale_msgs.
def _co_map_sql() -> str:
    from tidepool.plans.sales import PARSED_SALES_SQL
    return ("SELECT 'text' AS source, line_no AS ref, upper(line) AS value FROM word_lines UNION ALL "
            "SELECT 'number' AS source, msg_offset AS ref, CAST(CAST(price AS BIGINT) * 10 AS VARCHAR) AS value "
            "FROM (" + PARSED_SALES_SQL + ") s WHERE price IS NOT NULL")


CO_MAP_UNION_SQL = _co_map_sql()
