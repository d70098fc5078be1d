"""Pattern detection: two adjacent events of a key that both satisfy a predicate."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.operators.ordering import keyed_previous


def adjacent_pairs(events: DataFrame, key: str, time_col: str, tie_break: str, step: Column,
                   within: int, carry: Sequence[str], bucket_size: int = 3600) -> DataFrame:
    """Pairs of strictly adjacent events of a key that both satisfy ``step``.

    Events of a key are ordered by ``time_col`` (an integer), ties by
    ``tie_break``; a pair matches when both events satisfy ``step`` and their
    times differ by less than ``within``.  Matches may overlap (three
    matching events give two pairs).  Events are never filtered before
    pairing, so a non-matching event in between breaks a pair.
    """
    flagged = events.withColumn("_step", F.coalesce(step, F.lit(False)))
    cols = list(dict.fromkeys([time_col, tie_break, "_step", *carry]))
    paired = keyed_previous(flagged, [key], [time_col, tie_break], cols, time_col,
                            lookback=within - 1, bucket_size=bucket_size, prefix="_prev_")
    return paired.where(F.col("_step") & F.coalesce(F.col("_prev__step"), F.lit(False)))
