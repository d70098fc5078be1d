"""The address-range lookup table stored in and read back from a database."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidepool.session import fresh_dir
from tidepool.sources.jdbc import append, read_partitioned
from tidepool.tables import load


def jdbc_table_read(spark: SparkSession, data_dir: str, url: str | None = None, table: str = "IP_RANGES",
                    num_partitions: int = 4) -> DataFrame:
    """Store ``ip_ranges`` in a database table and read it back over parallel range queries.

    The table is split on ``range_id`` between its minimum and maximum into
    ``num_partitions`` ranges, one connection each.  Without ``url`` it is
    stored as such ranges below the shared folder and read from there.
    """
    ranges = load(spark, data_dir, "ip_ranges")
    if url:
        append(ranges, url, table)
        rows = read_partitioned(spark, url, table, "range_id", num_partitions)
    else:
        path = fresh_dir(spark, "ip-ranges")
        ranges.repartitionByRange(num_partitions, "range_id").write.parquet(path)
        rows = spark.read.schema(ranges.schema).parquet(path)
    return rows.select("range_id", "ip_from", "ip_to", "province", "city")


# The stored table read back holds exactly the rows of ip_ranges.
STORED_RANGES_SQL = "SELECT range_id, ip_from, ip_to, province, city FROM ip_ranges"
