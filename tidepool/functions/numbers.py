"""Rendering doubles as text the way the key-value store's writer did.

Values from 0.001 up to (excluding) 10^7 in magnitude print as plain
decimals with at least one fraction digit (``7861.0``); others print as a
mantissa with one digit before the point and an ``E`` exponent (``1.0E7``).
Digits are the fewest that read back to the same double.  Spark's own cast
uses a different threshold, so a small vectorised helper formats the values.
"""

from __future__ import annotations

import sys
from decimal import Decimal

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tidepool.session import ship_with_tasks

ship_with_tasks(sys.modules[__name__])


def java_double_text(x: float) -> str | None:
    """Shortest round-trip text of ``x`` in plain or ``E`` notation."""
    if x is None:
        return None
    if x != x:
        return "NaN"
    if x in (float("inf"), float("-inf")):
        return "Infinity" if x > 0 else "-Infinity"
    if x == 0.0:
        return "-0.0" if str(x).startswith("-") else "0.0"
    sign = "-" if x < 0 else ""
    digits_tuple = Decimal(repr(abs(x))).normalize().as_tuple()
    digits = "".join(map(str, digits_tuple.digits)).rstrip("0") or "0"
    # exponent of the first significant digit
    point = len(digits_tuple.digits) + digits_tuple.exponent - 1
    a = abs(x)
    if 1e-3 <= a < 1e7:
        if point >= 0:
            whole = digits[: point + 1].ljust(point + 1, "0")
            frac = digits[point + 1:] or "0"
        else:
            whole = "0"
            frac = "0" * (-point - 1) + digits
        return f"{sign}{whole}.{frac}"
    mantissa = digits[0] + "." + (digits[1:] or "0")
    return f"{sign}{mantissa}E{point}"


@F.pandas_udf(StringType())
def _double_text_udf(values: pd.Series) -> pd.Series:
    return values.map(java_double_text)


def double_text(col: Column) -> Column:
    """Column form of :func:`java_double_text` (vectorised through Arrow)."""
    col = col.cast("double")
    return F.when(col.isNotNull(), _double_text_udf(col))
