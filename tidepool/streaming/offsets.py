"""Taking each message of a topic once, however often and however late it is delivered.

What has been taken is kept as ranges of offsets, so a stretch of offsets without a gap costs
two numbers.  Offsets are cut into blocks, each with its own state: a batch touches only the
blocks that its messages lie in, and several tasks share the work.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tidepool.session import ship_with_tasks

ship_with_tasks(sys.modules[__name__])

BLOCK = 20_000


def is_taken(offsets: np.ndarray, ranges: np.ndarray) -> np.ndarray:
    """Which offsets lie in ``ranges``: rows of first and last offset, in order."""
    at = np.searchsorted(ranges[:, 0], offsets, side="right") - 1
    return (at >= 0) & (offsets <= np.append(ranges[:, 1], -1)[at])


def with_taken(offsets: np.ndarray, ranges: np.ndarray) -> np.ndarray:
    """``ranges`` with ``offsets`` taken too; ranges that touch become one."""
    every = np.concatenate([ranges, np.stack([offsets, offsets], axis=1)])
    every = every[np.argsort(every[:, 0], kind="stable")]
    gap = np.flatnonzero(every[1:, 0] > every[:-1, 1] + 1)
    return np.stack([every[np.append(0, gap + 1), 0], every[np.append(gap, len(every) - 1), 1]], axis=1) if len(every) else every


def _first_deliveries(key, chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Pass on the messages of one block that no batch has taken yet."""
    ranges = np.array(state.get[0] if state.exists else [], np.int64).reshape(-1, 2)
    for chunk in chunks:
        offsets = chunk["msg_offset"].to_numpy(np.int64)
        new = ~is_taken(offsets, ranges) & ~chunk["msg_offset"].duplicated().to_numpy()
        ranges = with_taken(offsets[new], ranges)
        yield chunk.loc[new].drop(columns="_block")
    state.update((ranges.ravel().tolist(),))


def once_per_offset(raw: DataFrame) -> DataFrame:
    """Drop copies of a message delivered before, in this micro-batch or any earlier one.

    Messages are told apart by ``msg_offset``, which must not be null.  Nothing expires, so a
    partition that lags behind loses no message.
    """
    return raw.withColumn("_block", F.floor(F.col("msg_offset") / BLOCK)).groupBy("_block").applyInPandasWithState(
        _first_deliveries, raw.schema, "taken array<bigint>", "append", GroupStateTimeout.NoTimeout)
