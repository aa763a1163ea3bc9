"""Record identity, payload decoding, readability checks and quarantine.

A record is one ``(topic_part, msg_offset)`` of a topic.  Dumps may hold a
record twice as identical rows, so ``distinct_records`` keeps one row per
record.  Filters and projections that only look at a row's own columns give
the same answer on both copies, so callers apply them *before* the
de-duplication: fewer and narrower rows reach the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brewstream.functions import json_values as J
from brewstream.functions.evaluation import evaluate_once
from brewstream.schemas import DRINK_FIELDS, NUTRITION_DOUBLE_FIELDS, NUTRITION_INT_FIELDS
from brewstream.session import KEEP_LAST_VALUE

MENU_TOPIC_CHECKS = "catalog"
DRINK_TOPIC_CHECKS = "drinks"
NUTRITION_TOPIC_CHECKS = "nutrition"


def distinct_records(df: DataFrame) -> DataFrame:
    """One row per record.

    In batch, copies of a record are identical rows, so a plain ``distinct``
    over the selected columns is a hash aggregate with map-side combine.  On a
    stream the de-duplication state holds only the record ids (topic, partition,
    offset), not the payloads.
    """
    if df.isStreaming:
        ids = [c for c in ("topic_name", "topic_part", "msg_offset") if c in df.columns]
        return df.dropDuplicates(ids)
    return df.distinct()


def with_parsed(df: DataFrame, value: str = "msg_value") -> DataFrame:
    """Add ``_json`` (the parsed variant) and ``is_object``; the value is parsed once per row."""
    df.sparkSession.conf.set(KEEP_LAST_VALUE, "true")
    parsed = J.parse_json_value(F.col(value))
    once = evaluate_once(df, {"_json": parsed})
    return once.withColumn("is_object", J.is_json_object(F.col(value), F.col("_json")))


def drink_columns(parsed: Column | None = None, is_object: Column | None = None) -> list[Column]:
    """Typed drink fields read from a parsed value; all null unless the value is an object."""
    parsed = F.col("_json") if parsed is None else parsed
    is_object = F.col("is_object") if is_object is None else is_object
    cols = []
    for name in DRINK_FIELDS:
        reader = J.string_field if name in ("product_name", "size") else J.int_field
        cols.append(F.when(is_object, reader(parsed, name)).alias(name))
    return cols


def nutrition_columns(parsed: Column | None = None, is_object: Column | None = None) -> list[Column]:
    parsed = F.col("_json") if parsed is None else parsed
    is_object = F.col("is_object") if is_object is None else is_object
    cols = [F.when(is_object, J.string_field(parsed, "product_name")).alias("product_name")]
    for name in ["total_fat_g", "saturated_fat_g", "trans_fat_g", "cholesterol_mg", "sodium_mg",
                 "total_carbs_g", "fiber_g", "sugar_g", "caffeine_mg"]:
        if name in NUTRITION_INT_FIELDS:
            cols.append(F.when(is_object, J.int_field(parsed, name)).alias(name))
        else:
            assert name in NUTRITION_DOUBLE_FIELDS
            cols.append(F.when(is_object, J.double_field(parsed, name)).alias(name))
    return cols


def decode_drinks(records: DataFrame) -> DataFrame:
    """Typed drink fields of every record; ids and ``is_object`` kept."""
    df = with_parsed(records)
    keep = [c for c in records.columns if c in ("topic_name", "topic_part", "msg_offset")]
    return df.select(*keep, "is_object", *drink_columns())


def decode_nutrition(records: DataFrame) -> DataFrame:
    df = with_parsed(records)
    keep = [c for c in records.columns if c in ("topic_name", "topic_part", "msg_offset")]
    return df.select(*keep, "is_object", *nutrition_columns())


def rejection_reason(kind: str) -> Column:
    """First reason a stream job cannot read a record, or null when it can.

    Catalogue records need integer ``milk`` and ``calories``; drink records a
    string ``product_name`` and integer ``calories``; nutrition records only
    need to be objects.
    """
    value, parsed, is_object = F.col("msg_value"), F.col("_json"), F.col("is_object")
    reason = F.when(value.isNull(), F.lit("null_value")).when(~is_object, F.lit("not_object"))
    if kind == MENU_TOPIC_CHECKS:
        reason = (reason.when(J.int_field(parsed, "milk").isNull(), F.lit("bad_milk"))
                        .when(J.int_field(parsed, "calories").isNull(), F.lit("bad_calories")))
    elif kind == DRINK_TOPIC_CHECKS:
        reason = (reason.when(~J.is_string_field(parsed, "product_name"), F.lit("bad_product_name"))
                        .when(J.int_field(parsed, "calories").isNull(), F.lit("bad_calories")))
    elif kind != NUTRITION_TOPIC_CHECKS:
        raise ValueError(f"unknown record kind {kind!r}")
    return reason


def with_readability(records: DataFrame, kind: str) -> DataFrame:
    """Add ``_json``, ``is_object`` and ``reject_reason`` (null for readable records)."""
    return with_parsed(records).withColumn("reject_reason", rejection_reason(kind))


def readable_catalog_drinks(records: DataFrame) -> DataFrame:
    """Readable catalogue-topic records with typed ``milk`` and ``calories``."""
    df = with_readability(records, MENU_TOPIC_CHECKS).where(F.col("reject_reason").isNull())
    return (df.withColumn("milk", J.int_field(F.col("_json"), "milk"))
              .withColumn("calories", J.int_field(F.col("_json"), "calories"))
              .drop("_json", "is_object", "reject_reason"))


def readable_drinks(records: DataFrame) -> DataFrame:
    """Readable drinks-topic records with ``product_name`` and ``calories``."""
    df = with_readability(records, DRINK_TOPIC_CHECKS).where(F.col("reject_reason").isNull())
    return (df.withColumn("product_name", J.string_field(F.col("_json"), "product_name"))
              .withColumn("calories", J.int_field(F.col("_json"), "calories"))
              .drop("_json", "is_object", "reject_reason"))


def readable_nutrition(records: DataFrame) -> DataFrame:
    df = with_parsed(records).where(F.col("msg_value").isNotNull() & F.col("is_object"))
    return df.drop("_json", "is_object")


def rejected_records(records: DataFrame, kind: str) -> DataFrame:
    """Records a stream job cannot read, with the first reason; the quarantine output."""
    df = with_readability(records, kind).where(F.col("reject_reason").isNotNull())
    return df.drop("_json", "is_object").withColumnRenamed("reject_reason", "reason")


def payload_fields(records: DataFrame) -> DataFrame:
    """One row per record and top-level field of its JSON object value.

    Values that are not objects give no row.  ``is_null`` tells a JSON null.
    """
    df = with_parsed(records).where(F.col("is_object"))
    fields = F.explode(J.object_fields(F.col("msg_value")))
    return (df.select(*[c for c in records.columns if c != "msg_value" and c != "msg_key" and c != "msg_ts"],
                      fields.alias("field_name", "_v"))
              .withColumn("is_null", F.is_variant_null(F.col("_v")))
              .drop("_v"))
