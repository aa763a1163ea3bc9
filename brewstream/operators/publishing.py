"""Which catalogue rows a topic doesn't hold yet."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brewstream import schemas as S
from brewstream.functions.evaluation import evaluate_once
from brewstream.operators.catalog import publish_catalog_rows
from brewstream.operators.records import with_parsed

_NUMBERS = [name for name in S.DRINK_FIELDS if name not in S.TEXT_FIELDS]
# The type of a value with a drink's six fields and no others; a type names its fields in alphabetical order.
_DRINK_TYPE = "OBJECT<" + ", ".join(
    f"{name}: " + ("(STRING|VOID)" if name in S.TEXT_FIELDS else r"(BIGINT|DOUBLE|DECIMAL\([0-9]+,[0-9]+\))") for name in sorted(S.DRINK_FIELDS)) + ">"


def held_drinks(records: DataFrame) -> DataFrame:
    """Keys and fields of the records that hold a drink's six fields and no others, each once.

    Texts must be JSON strings or null and numbers whole JSON numbers, as published drinks have them.
    """
    drinks = with_parsed(records.select("msg_key", "msg_value")).where(F.schema_of_variant("_json").rlike(f"^{_DRINK_TYPE}$"))
    read = evaluate_once(drinks.select("msg_key", "_json"), {
        name: F.try_variant_get("_json", f"$.{name}", "string" if name in S.TEXT_FIELDS else "double") for name in S.DRINK_FIELDS})
    whole = [F.when(F.col(name) == F.floor(name), F.col(name).try_cast("int")).alias(name) for name in _NUMBERS]
    return read.select("msg_key", *S.TEXT_FIELDS, *whole).dropna(subset=_NUMBERS).distinct().select("msg_key", *S.DRINK_FIELDS)


def unpublished_drinks(table: DataFrame, records: DataFrame) -> DataFrame:
    """``id``, ``msg_key`` and ``msg_value`` of each drink of the table that no record holds.

    Rows that stand for the same drink record give one row, under their lowest id.  Both sides are
    reduced to distinct drinks first and meet on all of their fields, so a popular name is no hot key.
    """
    drinks = publish_catalog_rows(table, keep=["id"]).groupBy("msg_key", "msg_value", *S.DRINK_FIELDS).agg(F.min("id").alias("id"))
    held = held_drinks(records).alias("held")
    same = [F.col(f"drink.{name}").eqNullSafe(F.col(f"held.{name}")) for name in ("msg_key", *S.DRINK_FIELDS)]
    return drinks.alias("drink").join(held, same, "left_anti").select("id", "msg_key", "msg_value")
