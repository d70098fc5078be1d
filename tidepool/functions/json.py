"""Typed access to fields of JSON messages.

Messages are parsed once into a ``VARIANT`` with ``try_parse_json``; broken
text yields null instead of failing the job.  A variant keeps the JSON type
of every leaf, which lets the jobs tell a JSON integer from a digit string
from a fractional number - distinctions that a fixed ``from_json`` schema
would blur.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Follows the message in the parsed array; a message that holds it as a value of its own would be taken for complete.
_END = "\u2404"

_INTEGER_KINDS = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def parse(value: Column | str) -> Column:
    """The message as a variant for the functions below, null when it is not JSON.

    The parser stops at the end of the first value. The message is therefore read as
    the first element of an array with an end mark behind it. Text after the message then
    adds elements, or closes the array before the mark.
    """
    value = F.col(value) if isinstance(value, str) else value
    return F.try_parse_json(F.concat(F.lit("["), value, F.lit(f',"{_END}"]')))


def is_object(v: Column) -> Column:
    """True when the message is one JSON object and nothing else (false for null)."""
    first = F.schema_of_variant(F.try_variant_get(v, "$[0]", "variant")).startswith("OBJECT")
    ended = F.try_variant_get(v, "$[1]", "string") == _END
    alone = F.try_variant_get(v, "$[2]", "variant").isNull()
    return F.coalesce(first & ended & alone, F.lit(False))


def _path(name: str) -> str:
    return "$[0]." + name


def value_at(v: Column, path: str, target: str) -> Column:
    """The value at a dotted ``path`` as ``target``; null when absent or of another kind."""
    return F.try_variant_get(v, _path(path), target)


def written_with_fraction(source: Column, name: str) -> Column:
    """True when the message text gives a top-level field as ``5.0`` or ``5e0``.

    A variant keeps such a number as the integer 5, so the text decides. Only texts in
    which the name is followed by such a number anywhere are looked at more closely.
    """
    near = source.rlike(rf'"{name}"\s*:\s*-?[0-9]+[.eE]')
    return F.coalesce(F.when(near, F.get_json_object(source, "$." + name).rlike(r"\A-?[0-9]+[.eE]")), F.lit(False))


def field(v: Column, name: str) -> Column:
    """The raw variant at ``name`` (null when absent)."""
    return F.try_variant_get(v, _path(name), "variant")


def kind(v: Column, name: str) -> Column:
    """JSON type of a field: 'BIGINT', 'STRING', 'DOUBLE', 'DECIMAL(p,s)', 'VOID' ..."""
    return F.schema_of_variant(field(v, name))


def is_present(v: Column, name: str) -> Column:
    """The field exists and is not JSON null."""
    k = kind(v, name)
    return k.isNotNull() & (k != F.lit("VOID"))


def text(v: Column, name: str) -> Column:
    """A field as text; JSON null and absent give null, strings are unquoted."""
    return F.try_variant_get(v, _path(name), "string")


def _is_integral_number(k: Column) -> Column:
    return k.isin(*_INTEGER_KINDS) | k.rlike(r"^DECIMAL\(\d+,0\)$")


def integer_or_digits(v: Column, source: Column, name: str, target: str = "bigint") -> tuple[Column, Column]:
    """A JSON integer or a string of ASCII digits, as ``target``.

    ``source`` is the message text. Returns ``(value, ok)``: ``ok`` is false when the field is present and not
    null but is neither form, so callers can reject the whole message.
    """
    k = kind(v, name)
    as_text = text(v, name)
    digits = (k == F.lit("STRING")) & as_text.rlike(r"\A[0-9]+\z")
    value = (
        F.when(_is_integral_number(k) & ~written_with_fraction(source, name), F.try_variant_get(v, _path(name), target))
        .when(digits, as_text.try_cast(target))
    )
    absent = k.isNull() | (k == F.lit("VOID"))
    ok = absent | value.isNotNull()
    return value, ok


def truncated_int_or_digits(v: Column, name: str, target: str = "int") -> Column:
    """A JSON number truncated toward zero, or a digit string; else null."""
    k = kind(v, name)
    as_text = text(v, name)
    numeric = _is_integral_number(k) | k.startswith("DECIMAL") | (k == F.lit("DOUBLE")) | (k == F.lit("FLOAT"))
    truncated = F.try_variant_get(v, _path(name), "double")
    return (
        F.when(_is_integral_number(k), F.try_variant_get(v, _path(name), target))
        .when(numeric, F.when(F.abs(truncated) < F.lit(2.0 ** 63), truncated.cast("bigint")).try_cast(target))
        .when((k == F.lit("STRING")) & as_text.rlike(r"\A[0-9]+\z"), as_text.try_cast(target))
    )


def number(v: Column, name: str, target: str = "double") -> Column:
    """A JSON number as ``target``; strings, booleans and objects give null."""
    k = kind(v, name)
    numeric = _is_integral_number(k) | k.startswith("DECIMAL") | (k == F.lit("DOUBLE")) | (k == F.lit("FLOAT"))
    return F.when(numeric, F.try_variant_get(v, _path(name), target))


def integer(v: Column, source: Column, name: str, target: str = "int") -> Column:
    """A JSON integer as ``target``; any other JSON type, ``5.0`` included, gives null."""
    k = kind(v, name)
    return F.when(_is_integral_number(k) & ~written_with_fraction(source, name), F.try_variant_get(v, _path(name), target))


def object_text(v: Column, name: str) -> Column:
    """A nested object rendered as JSON text, ``{}`` when absent or null.

    Fields whose value is null are kept in the text.
    """
    k = kind(v, name)
    return F.when(k.startswith("OBJECT"), F.to_json(field(v, name))).otherwise(F.lit("{}"))
