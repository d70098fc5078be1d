"""Text splitting and trimming with the semantics of the log formats.

The logs were produced for a reader that splits with a regular expression and
drops trailing empty fields, and trims every character up to U+0020.  Spark's
``split`` keeps trailing empties and ``trim`` only strips spaces, so these
helpers restate the log semantics as plain Spark expressions.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed by trimming: every code point from U+0000 to U+0020.
_CONTROL_AND_SPACE = "[\\x00-\\x20]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def java_split(line: Column | str, sep: str) -> Column:
    """Split ``line`` on the literal ``sep``, discarding trailing empty fields.

    ``a,,b,,`` gives ``[a, "", b]``; a line made only of separators gives
    ``[]``; the empty line gives ``[""]``; leading and inner empties stay.
    """
    line = _col(line)
    quoted = re.escape(sep)
    stripped = F.regexp_replace(line, rf"(?:{quoted})+\z", "")
    return (
        F.when(line == F.lit(""), F.array(F.lit("")))
        .when(stripped == F.lit(""), F.array().cast("array<string>"))
        .otherwise(F.split(stripped, quoted, -1))
    )


def java_trim(text: Column | str) -> Column:
    """Remove leading and trailing characters up to U+0020 (tabs included)."""
    pattern = rf"\A{_CONTROL_AND_SPACE}+|{_CONTROL_AND_SPACE}+\z"
    return F.regexp_replace(_col(text), pattern, "")


def field_at(parts: Column, index: int) -> Column:
    """1-based field of a split array, null when the array is shorter."""
    return F.try_element_at(parts, F.lit(index))


def is_integer_text(text: Column) -> Column:
    """True for an optionally signed run of ASCII digits."""
    return text.rlike(r"\A[+-]?[0-9]+\z")
