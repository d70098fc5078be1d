"""tidepool: event-stream analytics on Spark.

Every job in this package is a function from DataFrames to a DataFrame,
written with Spark's DataFrame API so that Catalyst plans it and the same
logic runs over a bounded table or, where noted, a Structured Streaming
source.  Sub-packages:

* ``functions`` - column expressions (text splitting, JSON field typing,
  time helpers, number formatting).
* ``sources``   - readers for topic tables, text logs, CSV and JDBC.
* ``operators`` - reusable operators: parsing, ordered prefix scans,
  lateness tagging, windows, joins, change-data capture, patterns.
* ``sinks``     - keyed upserts, bucketed text archives, key-value hashes,
  JSON publishing.
* ``plans``     - named end-to-end jobs over the shop's tables.
* ``streaming`` - the streaming forms of the jobs.
"""

__all__ = ["functions", "sources", "operators", "sinks", "plans", "streaming"]
