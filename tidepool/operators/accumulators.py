"""Aggregation by an accumulator that users write in Python.

Each task folds its own rows first and passes on one small state per key, so a key with a third
of all rows sends no more than one state per task (or per ``most_held`` keys) to be merged.
"""

from __future__ import annotations

import pickle
import sys
from collections.abc import Sequence
from typing import Any, Protocol

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, DataType, StructType

from tidepool.session import ship_with_tasks

ship_with_tasks(sys.modules[__name__])


class Accumulator(Protocol):
    """What an aggregation needs to know. States can be any picklable values of bounded size."""

    result_type: str  # the type of result() in Spark's notation

    def start(self) -> Any: ...

    def add(self, state: Any, *values: Any) -> Any: ...

    def merge(self, one: Any, other: Any) -> Any: ...

    def result(self, state: Any) -> Any: ...


class TopTwo:
    """The highest and second-highest value; equal values both count. Nulls add nothing."""

    def __init__(self, value_type: str):
        self.result_type = f"struct<top:{value_type},second:{value_type}>"

    def start(self) -> list:
        return []

    def add(self, state: list, value) -> list:
        return state if value is None else self.merge(state, [value])

    def merge(self, one: list, other: list) -> list:
        return sorted(one + other, reverse=True)[:2]

    def result(self, state: list) -> dict:
        top, second = (*state, None, None)[:2]
        return {"top": top, "second": second}


def accumulate(rows: DataFrame, keys: Sequence[str], values: Sequence[str], accumulator: Accumulator, out: str,
               most_held: int = 50_000) -> DataFrame:
    """One row per distinct ``keys`` (null is a key like others) with the accumulator's result in ``out``.

    The result must not depend on the order of rows or on how they are split up and merged.
    """
    width = len(keys)
    chosen = rows.select(*keys, *values)
    key_fields = chosen.schema.fields[:width]
    partial_type = StructType(list(key_fields)).add("_state", BinaryType())
    result_field = DataType.fromDDL(accumulator.result_type)
    result_type = StructType(list(key_fields)).add(out, result_field)

    def fold(batches):
        held: dict[tuple, Any] = {}

        def states(key_types):
            columns = [pa.array([k[i] for k in held], t) for i, t in enumerate(key_types)]
            columns.append(pa.array([pickle.dumps(s) for s in held.values()], pa.binary()))
            held.clear()
            return pa.RecordBatch.from_arrays(columns, [f.name for f in partial_type])

        types = None
        for batch in batches:
            types = [batch.schema.field(i).type for i in range(width)]
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                key = row[:width]
                state = held[key] if key in held else accumulator.start()
                held[key] = accumulator.add(state, *row[width:])
                if len(held) >= most_held:
                    yield states(types)
        if held:
            yield states(types)

    def merge(group: pa.Table) -> pa.Table:
        total = accumulator.start()
        for state in group.column("_state"):
            total = accumulator.merge(total, pickle.loads(state.as_py()))
        first = group.slice(0, 1).drop_columns("_state")
        return first.append_column(out, pa.array([accumulator.result(total)], result_arrow))

    result_arrow = chosen.sparkSession.createDataFrame([], StructType().add(out, result_field)).toArrow().schema.field(0).type
    return chosen.mapInArrow(fold, partial_type).groupBy(*keys).applyInArrow(merge, result_type)
