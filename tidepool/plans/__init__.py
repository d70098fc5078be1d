"""Named jobs over the shop's tables.

Each job is a function ``(spark, data_dir) -> DataFrame`` that reads the
tables it needs from ``data_dir`` (``<name>.parquet``) and returns its
result without collecting it.  Jobs that write to a sink write into a fresh
folder below the session's shared folder and return what they read back.
"""
