"""Decode JSON record values into typed columns, entirely inside the JVM.

A value is parsed once with ``try_parse_json`` into a variant; fields are then
read from the variant.  The rules follow how the stream jobs read payloads:

* a value is an *object* when it is standard JSON text with an object at the
  top level (arrays, ``null``, empty or broken text are not);
* a *string field* is read only when the field holds a JSON string;
* an *integer field* is read from a JSON number, its fraction dropped toward
  zero, or from a JSON string holding an optionally signed digit run; other
  strings, booleans, nulls and values outside 32-bit range read as null;
* a *double field* is read from a JSON number only.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from brewstream.functions.evaluation import with_value

_NUMBER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE")
_SIGNED_DIGITS = r"^[+-]?[0-9]+\z"
_OBJECT_START = r"^[ \t\n\r]*\{"
_END = "end of value"


def parse_json_value(value: Column) -> Column:
    """The value as a variant, or null when it is not valid JSON text.

    The parser ignores what follows a complete value, so the text is parsed as the first of two
    array elements, the second of which is a marker.
    """
    marked = F.try_parse_json(F.concat(F.lit("["), value, F.lit(f',"{_END}"]')))
    return with_value(marked, lambda array: F.when(
        (F.try_variant_get(array, "$[1]", "string") == _END) & F.try_variant_get(array, "$[2]", "variant").isNull(),
        F.try_variant_get(array, "$[0]", "variant")))


def is_json_object(value: Column, parsed: Column) -> Column:
    """True when the text is a JSON object at top level; never null."""
    return F.coalesce(value.rlike(_OBJECT_START) & parsed.isNotNull(), F.lit(False))


def field(parsed: Column, name: str) -> Column:
    """A top-level field of a parsed object as a variant (null when missing)."""
    path = "$." + name if name.isidentifier() else "$['" + name.replace("'", "\\'") + "']"
    return F.try_variant_get(parsed, path, "variant")


def variant_type(v: Column) -> Column:
    """Type tag of a variant: STRING, BIGINT, DECIMAL(p,s), DOUBLE, BOOLEAN, VOID, OBJECT<...>, ..."""
    return F.schema_of_variant(v)


def string_field(parsed: Column, name: str) -> Column:
    v = field(parsed, name)
    return F.when(variant_type(v) == "STRING", F.try_variant_get(v, "$", "string"))


def is_string_field(parsed: Column, name: str) -> Column:
    return F.coalesce(variant_type(field(parsed, name)) == "STRING", F.lit(False))


def int_field(parsed: Column, name: str) -> Column:
    """Integer reading of a field, as described in the module docstring."""
    v = field(parsed, name)
    t = variant_type(v)
    text = F.try_variant_get(v, "$", "string")
    is_number = t.isin(*_NUMBER_TYPES) | t.startswith("DECIMAL")
    return (F.when(is_number, F.try_variant_get(v, "$", "int"))
            .when((t == "STRING") & text.rlike(_SIGNED_DIGITS), text.try_cast("int")))


def double_field(parsed: Column, name: str) -> Column:
    v = field(parsed, name)
    t = variant_type(v)
    return F.when(t.isin(*_NUMBER_TYPES) | t.startswith("DECIMAL"), F.try_variant_get(v, "$", "double"))


def object_fields(value: Column) -> Column:
    """The object's top-level fields as an ordered ``map<string, variant>``.

    Document order is kept, unlike a variant object whose keys are sorted.  Of a repeated name
    the last value counts.  Call it only on values already known to be objects.
    """
    def last_of_each(fields: Column) -> Column:
        names, entries = F.map_keys(fields), F.map_entries(fields)
        last = F.filter(entries, lambda e, i: F.array_position(F.reverse(names), e["key"]) == F.size(names) - i)
        return F.when(F.size(F.array_distinct(names)) == F.size(names), fields).otherwise(F.map_from_entries(last))

    return with_value(F.from_json(value, "map<string,variant>"), last_of_each)
