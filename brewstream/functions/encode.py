"""Encode records as JSON text with Spark's own writer, so every string is escaped."""

from __future__ import annotations

import json

from pyspark.sql import Column
from pyspark.sql import functions as F

from brewstream.schemas import DRINK_FIELDS, NUTRITION_FIELDS

_KEEP_NULLS = {"ignoreNullFields": "false"}


def json_object(cols: dict[str, Column]) -> Column:
    """A JSON object with the given fields in order; nulls are written as JSON null."""
    return F.to_json(F.struct(*[c.alias(name) for name, c in cols.items()]), _KEEP_NULLS)


def drink_json(df_cols: dict[str, Column] | None = None) -> Column:
    """Six-field drink object from columns named as the drink fields."""
    cols = df_cols or {name: F.col(name) for name in DRINK_FIELDS}
    return json_object(cols)


def json_text(text: Column) -> Column:
    """A text as a JSON string with its quotes."""
    as_array = F.to_json(F.array(text))  # [<value>]
    return as_array.substr(F.lit(2), F.length(as_array) - 2)


def nutrition_json() -> Column:
    """Ten-field nutrition object from columns named as the nutrition fields."""
    return json_object({name: F.col(name) for name in NUTRITION_FIELDS})


def json_with_raw_numbers(text_fields: dict[str, Column], number_texts: dict[str, Column],
                          order: list[str]) -> Column:
    """A JSON object whose strings are escaped by Spark and whose numbers are given as JSON text.

    ``number_texts`` holds ready JSON number text per field, or null for JSON null.
    """
    parts = []
    for i, name in enumerate(order):
        parts.append(F.lit(("{" if i == 0 else ",") + json.dumps(name) + ":"))
        if name in text_fields:
            parts.append(json_text(text_fields[name]))
        else:
            parts.append(F.coalesce(number_texts[name], F.lit("null")))
    parts.append(F.lit("}"))
    return F.concat(*parts)
