"""Orders and their lines matched on a stream, whichever comes first and however much later the other.

Both wait in state kept by order id and time slot, as long as the join range.  An order waits in
its own slot and in both neighbours, a line in its own only, so each pair meets in one slot, and an
id with very many lines is spread over its slots.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from datetime import timedelta

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tidepool.plans.orders import JOIN_RANGE
from tidepool.session import ship_with_tasks

ship_with_tasks(sys.modules[__name__])

ORDER_COLUMNS = ["order_id", "order_offset", "uid", "order_ts", "detail_offset", "detail_ts", "name", "goods_id", "price", "num"]
PAIRS = ("order_id string, order_offset bigint, uid string, order_ts timestamp, detail_offset bigint, detail_ts timestamp, "
         "name string, goods_id string, price double, num int")
RANGE_US = JOIN_RANGE // timedelta(microseconds=1)
ORDER = ["order_offset", "uid", "order_us"]
LINE = ["detail_offset", "detail_us", "name", "goods_id", "price", "num"]
WAITING = ("order_offset array<bigint>, uid array<string>, order_us array<bigint>, detail_offset array<bigint>, "
           "detail_us array<bigint>, name array<string>, goods_id array<string>, price array<double>, num array<int>")


def _records(rows: pd.DataFrame, columns: list[str]) -> list[tuple]:
    """Rows that have the first of ``columns``, with None for what is missing and whole numbers as such."""
    some = rows.loc[rows[columns[0]].notna(), columns]
    whole = [c for c in columns if c.endswith(("_offset", "_us")) or c == "num"]
    return list(zip(*[[None if pd.isna(v) else int(v) if c in whole else v for v in some[c]] for c in columns]))


def _match(key, chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Pair a batch's orders and lines of one id and slot with each other and with those that wait."""
    order_id, slot = key
    held = [list(column) for column in state.get] if state.exists else [[] for _ in ORDER + LINE]
    orders, lines = {row[0]: row for row in zip(*held[:3])}, {row[0]: row for row in zip(*held[3:])}
    for rows in chunks:
        new_orders = {row[0]: row for row in _records(rows, ORDER) if row[0] not in orders}
        new_lines = {row[0]: row for row in _records(rows, LINE) if row[0] not in lines}
        pairs = [(o, line) for o in new_orders.values() for line in lines.values()]
        orders |= new_orders
        pairs += [(o, line) for line in new_lines.values() for o in orders.values()]
        lines |= new_lines
        # An order also appears once without a line, in its own slot.
        found = [(*o, *[None] * len(LINE)) for o in new_orders.values() if o[2] // RANGE_US == slot]
        found += [(*o, *line) for o, line in pairs if abs(o[2] - line[1]) <= RANGE_US]
        out = pd.DataFrame(found, columns=ORDER + LINE, dtype=object)
        out.insert(0, "order_id", order_id)
        yield out.assign(order_ts=pd.to_datetime(out.pop("order_us"), unit="us"), detail_ts=pd.to_datetime(out.pop("detail_us"), unit="us"))
    columns = [[row[i] for row in orders.values()] for i in range(len(ORDER))] + [[row[i] for row in lines.values()] for i in range(len(LINE))]
    state.update(tuple(columns))


def match_orders(both: DataFrame) -> DataFrame:
    """Pairs of an order and a line of its id within the join range, and each order without a line.

    ``both`` has ``ORDER_COLUMNS``: orders without an order line's columns, and lines without an order's.
    Copies of a message delivered before are ignored.
    """
    at = F.coalesce(F.unix_micros("order_ts"), F.unix_micros("detail_ts"))
    slot = F.floor(at / RANGE_US)
    slots = F.when(F.col("order_offset").isNotNull(), F.array(slot - 1, slot, slot + 1)).otherwise(F.array(slot))
    rows = both.withColumn("_slot", F.explode(slots)).select(
        "order_id", "_slot", *ORDER[:2], F.unix_micros("order_ts").alias("order_us"), "detail_offset",
        F.unix_micros("detail_ts").alias("detail_us"), *LINE[2:])
    return rows.groupBy("order_id", "_slot").applyInPandasWithState(_match, PAIRS, WAITING, "append", GroupStateTimeout.NoTimeout)
