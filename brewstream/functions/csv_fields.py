"""Split catalogue CSV lines into positional fields and check them, inside the JVM.

A line splits at commas.  A field wrapped in double quotes keeps its commas and
reads a doubled quote as one quote; the wrapping quotes are removed and nothing
is trimmed.  A quote that does not wrap a whole field is kept as text.  A blank
line is one empty field.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from brewstream.schemas import CATALOG_FIELDS, DECIMAL_FIELDS, INT_FIELDS

# One field after a leading comma: a quoted field that ends at a comma or the
# line end, or else a run of non-comma characters.  The possessive quantifiers keep
# the matcher's stack flat, however long the field is.
_FIELD = r',("(?:[^"]++|"")*+"(?=,|\z)|[^,]*)'
_QUOTED = r'^"(?:[^"]++|"")*+"\z'
# Integer field: optionally signed digits, no spaces; range is checked by the cast.
INTEGER_TEXT = r"^[+-]?[0-9]+\z"
# Decimal field: a decimal number with optional exponent, spaces around allowed.
DECIMAL_TEXT = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*\z"
# A JSON number exactly as JSON writes it.
JSON_NUMBER_TEXT = r"^-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"


def raw_fields(line: Column) -> Column:
    """Array of the line's fields, still quoted."""
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD), 1)


def unquote(raw: Column) -> Column:
    inner = raw.substr(F.lit(2), F.length(raw) - 2)
    return F.when(raw.rlike(_QUOTED), F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(raw)


def split_fields(line: Column) -> Column:
    """Array of the line's unquoted fields."""
    return F.transform(raw_fields(line), unquote)


def position(fields: Column, pos: int) -> Column:
    """Field at 0-based position ``pos``; null past the end."""
    return F.try_element_at(fields, F.lit(pos + 1))


def is_integer_text(text: Column) -> Column:
    return F.coalesce(text.rlike(INTEGER_TEXT) & text.try_cast("int").isNotNull(), F.lit(False))


def is_decimal_text(text: Column) -> Column:
    return F.coalesce(text.rlike(DECIMAL_TEXT), F.lit(False))


def integer_value(text: Column) -> Column:
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast("int"))


def decimal_value(text: Column) -> Column:
    return F.when(text.rlike(DECIMAL_TEXT), F.trim(text).try_cast("double"))


def field_kind(name: str) -> str:
    if name in INT_FIELDS:
        return "integer"
    if name in DECIMAL_FIELDS:
        return "decimal"
    return "text"


def field_valid(name: str, text: Column) -> Column:
    kind = field_kind(name)
    if kind == "integer":
        return is_integer_text(text)
    if kind == "decimal":
        return is_decimal_text(text)
    return F.lit(True)


def typed_value(name: str, text: Column) -> Column:
    kind = field_kind(name)
    if kind == "integer":
        return integer_value(text)
    if kind == "decimal":
        return decimal_value(text)
    return text


def json_number_text(text: Column) -> Column:
    """JSON text of the number in a field, or null when the field holds no number.

    Surrounding spaces are ignored.  Text that is already a JSON number is kept
    digit for digit; other decimal forms (``+5``, ``1.``, ``.5``, ``007``) are
    normalised through a double.  Infinite values have no JSON form and give null.
    """
    trimmed = F.trim(text)
    as_double = trimmed.try_cast("double")
    return (F.when(trimmed.rlike(JSON_NUMBER_TEXT), trimmed)
            .when(text.rlike(DECIMAL_TEXT) & ~F.isnan(as_double)
                  & (F.abs(as_double) < F.lit(float("inf"))), as_double.cast("string")))


CATALOG_POSITIONS = list(enumerate(CATALOG_FIELDS))
