"""Checks and conversions for JSON values held as VARIANT.

Raw playback documents are parsed with an explicit schema whose fields are
VARIANT, which keeps each value's JSON type (a number, a string, null...)
so validation can tell ``17`` from ``"17"`` from ``"high"``.  These helpers
turn such a field into a typed column or a validity flag, all as built-in
expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 instants the documents may carry: date, 'T' or space, time,
# optional fraction, optional 'Z' or '+00:00'; no zone means UTC.
ISO_INSTANT = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|\+00:00)?\z"
# Numeric text: optional sign, digits with an optional fraction, optional exponent.
NUMERIC_TEXT = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\z"
DIGITS = r"^\d+\z"

_INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def json_type(v: Column) -> Column:
    """The JSON type name of a VARIANT value; 'VOID' for JSON null, null if absent."""
    return F.schema_of_variant(v)


def present(v: Column) -> Column:
    """The field is in the document and not JSON null."""
    return v.isNotNull() & ~F.is_variant_null(v)


def is_string(v: Column, kind: Column | None = None) -> Column:
    """The value is a JSON string (``kind``: its :func:`json_type`, if known)."""
    t = json_type(v) if kind is None else kind
    return F.coalesce(t == F.lit("STRING"), F.lit(False))


def is_number(v: Column, kind: Column | None = None) -> Column:
    """The value is a JSON number (``kind``: its :func:`json_type`, if known)."""
    t = json_type(v) if kind is None else kind
    return F.coalesce(
        t.isin(*_INTEGER_TYPES, "FLOAT", "DOUBLE") | t.startswith("DECIMAL"), F.lit(False)
    )


def as_text(v: Column) -> Column:
    """The value as text: strings as sent, other scalars in their JSON spelling."""
    return F.try_variant_get(v, "$", "string")


def _double(v: Column) -> Column:
    return F.try_variant_get(v, "$", "double")


def whole_number(v: Column, kind: Column | None = None) -> Column:
    """An ``int`` from a whole JSON number or digit-only text; null otherwise."""
    text = as_text(v)
    from_number = F.try_variant_get(v, "$", "int")
    number_ok = is_number(v, kind) & (from_number.cast("double") == _double(v))
    text_ok = is_string(v, kind) & text.rlike(DIGITS)
    return F.when(number_ok, from_number).when(text_ok, text.try_cast("int"))


def number(v: Column, kind: Column | None = None) -> Column:
    """A ``double`` from a JSON number or numeric text; null otherwise."""
    text = as_text(v)
    return F.when(is_number(v, kind), _double(v)).when(
        is_string(v, kind) & text.rlike(NUMERIC_TEXT), text.try_cast("double")
    )


def instant(v: Column, kind: Column | None = None) -> Column:
    """A timestamp from ISO-8601 text naming a real UTC instant; null otherwise.

    The text must match :data:`ISO_INSTANT`; text without a zone is read as
    UTC whatever the session zone, and impossible dates such as February 30
    give null.
    """
    text = as_text(v)
    bare = F.regexp_replace(text, r"(Z|\+00:00)$", "")
    parsed = F.concat(bare, F.lit("Z")).try_cast("timestamp")
    return F.when(is_string(v, kind) & text.rlike(ISO_INSTANT), parsed)
