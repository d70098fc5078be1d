"""Key-value hash sink: one hash field per row, overwritten on every write."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame


def write_hash_fields(records: DataFrame, client_factory: Callable[[], object], batch_size: int = 500) -> None:
    """Set ``hash[field] = value`` for every ``hash, field, value`` row.

    ``client_factory`` is called once per partition on the executor and
    must return an object with ``hset(name, mapping=...)`` (the redis-py
    interface).  Fields are overwritten, never incremented, so replays are
    harmless.
    """
    def write_partition(rows):
        client = client_factory()
        pending: dict[str, dict[str, str]] = {}
        count = 0
        for row in rows:
            pending.setdefault(row["hash"], {})[row["field"]] = row["value"]
            count += 1
            if count >= batch_size:
                for name, mapping in pending.items():
                    client.hset(name, mapping=mapping)
                pending, count = {}, 0
        for name, mapping in pending.items():
            client.hset(name, mapping=mapping)
        close = getattr(client, "close", None)
        if close:
            close()

    records.select("hash", "field", "value").foreachPartition(write_partition)
