"""Reading the query strings of URLs, in SQL and as column expressions."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# The parameters in a url's query (the text after the first '?'), each cut at its first '='.
# Null for a url without a query; a parameter without '=' has a null value.
QUERY_PARAMETERS = r"""
CASE WHEN url LIKE '%?_%' THEN
  transform(split(substring(url, locate('?', url) + 1), '&'), p -> named_struct(
    'name', substring_index(p, '=', 1),
    'value', CASE WHEN locate('=', p) > 0 THEN substring(p, locate('=', p) + 1) END))
END
"""


def register_url_parameters(spark: SparkSession, name: str = "url_parameters") -> str:
    """Register a table function for SQL: one row (name, value) per query parameter of a url.

    ``SELECT seq, p.name, p.value FROM page_views, LATERAL url_parameters(url) p``
    """
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(url STRING) RETURNS TABLE(name STRING, value STRING) "
              f"RETURN SELECT name, value FROM inline({QUERY_PARAMETERS})")
    return name


def decoded_value(value: Column) -> Column:
    """A query value with ``+`` as spaces and its percent escapes as UTF-8.

    If one escape is malformed or they aren't UTF-8, all of them stay as written.
    """
    runs = F.regexp_extract_all(value, F.lit("((?:%[0-9A-Fa-f]{2})+)"), F.lit(1))
    text = F.forall(runs, lambda run: F.is_valid_utf8(F.unhex(F.replace(run, F.lit("%"), F.lit(""))).cast("string")))
    return F.when(~value.rlike("%(?![0-9A-Fa-f]{2})") & text, F.try_url_decode(value)).otherwise(
        F.translate(value, "+", " "))
