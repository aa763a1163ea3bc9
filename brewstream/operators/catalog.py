"""Catalogue CSV lines: field split, validation, typed rows, and the table's reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brewstream import schemas as S
from brewstream.functions import csv_fields as C
from brewstream.functions.evaluation import evaluate_once
from brewstream.functions.encode import drink_json, json_with_raw_numbers
from brewstream.functions.labels import label_position, milk_category, milk_label


def data_lines(lines: DataFrame) -> DataFrame:
    """Every line but line 1 of its file, which is a header whatever it says."""
    return lines.where(F.col("line_no") != 1)


def with_fields(lines: DataFrame) -> DataFrame:
    """Add ``_fields`` (unquoted field texts) and ``field_count``."""
    return evaluate_once(lines, {"_fields": C.split_fields(F.col("line"))}).withColumn("field_count", F.size("_fields"))


def positional_fields(lines: DataFrame) -> DataFrame:
    """The 15 positional text fields of every data line, untyped; past the end is null."""
    df = with_fields(data_lines(lines))
    return df.select("line_id", "file_name", "line_no", "field_count",
                     *[C.position(F.col("_fields"), i).alias(name) for i, name in C.CATALOG_POSITIONS])


def first_error(fields_df: DataFrame) -> DataFrame:
    """Add ``reason``, ``column_name`` and ``field_text`` of the first invalid field.

    A line with fewer than 15 fields is a ``short_row``; otherwise the lowest
    invalid position decides.  All three are null for a valid line.
    """
    checks = []
    for i, name in C.CATALOG_POSITIONS:
        kind = C.field_kind(name)
        if kind == "text":
            continue
        text = C.position(F.col("_fields"), i)
        checks.append(F.when(~C.field_valid(name, text),
                             F.struct(F.lit(f"bad_{kind}").alias("reason"), F.lit(name).alias("column_name"),
                                      text.alias("field_text"))))
    short = F.struct(F.lit("short_row").alias("reason"), F.lit(None).cast("string").alias("column_name"),
                     F.lit(None).cast("string").alias("field_text"))
    err = F.when(F.col("field_count") < len(S.CATALOG_FIELDS), short).otherwise(F.coalesce(*checks))
    return fields_df.withColumn("_err", err).select("*", "_err.*").drop("_err")


def line_errors(lines: DataFrame) -> DataFrame:
    """One row per data line the typed load refuses, with its first reason."""
    df = first_error(with_fields(data_lines(lines)))
    return (df.where(F.col("reason").isNotNull())
              .select("line_id", "file_name", "line_no", "reason", "column_name", "field_text"))


def typed_rows(fields_df: DataFrame) -> DataFrame:
    """Typed catalogue columns from ``_fields``; meant for lines already validated."""
    return fields_df.select(
        "file_name", "line_no",
        *[C.typed_value(name, C.position(F.col("_fields"), i)).alias(name) for i, name in C.CATALOG_POSITIONS])


def file_results(lines: DataFrame) -> DataFrame:
    """What validation says about each file: its data lines, how many are invalid, and the first of them with its reason.

    A file with only a header has no data lines.
    """
    is_data = F.col("line_no") != 1
    checked = first_error(with_fields(lines)).withColumn("invalid", is_data & F.col("reason").isNotNull())
    first = F.min(F.when(F.col("invalid"), F.struct("line_no", "line_id", "reason", "column_name", "field_text"))).alias("_first")
    return (checked.groupBy("file_name").agg(first, F.count_if(is_data).alias("data_lines"), F.count_if("invalid").alias("invalid_lines"))
            .select("file_name", "_first.*", "data_lines", "invalid_lines"))


def publish_catalog_rows(table: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Drink records of catalogue rows: key is the product name, null integers become 0.

    ``keep`` names extra table columns to carry along, such as the key.
    """
    keep = keep or []
    zeroed = table.select(
        *keep, "product_name", "size",
        *[F.coalesce(F.col(c), F.lit(0)).alias(c) for c in ("milk", "whip", "serv_size_m_l", "calories")])
    return zeroed.select(*keep, F.col("product_name").alias("msg_key"), drink_json().alias("msg_value"),
                         *S.DRINK_FIELDS)


def full_product_json(fields_df: DataFrame) -> DataFrame:
    """Full 15-field product object of every line with at least 15 fields.

    Name and size stay exact strings; every other field is its number as a JSON
    number, or JSON null when the text holds no number.
    """
    texts = {name: C.position(F.col("_fields"), i) for i, name in C.CATALOG_POSITIONS}
    numbers = {name: C.json_number_text(col) for name, col in texts.items() if name not in S.TEXT_FIELDS}
    value = json_with_raw_numbers({n: texts[n] for n in S.TEXT_FIELDS}, numbers, S.CATALOG_FIELDS)
    return fields_df.withColumn("msg_value", value)


def table_count(table: DataFrame) -> DataFrame:
    return table.agg(F.count(F.lit(1)).alias("row_count"))


def over_200_count(table: DataFrame, threshold: int = S.ROUTE_CALORIE_THRESHOLD) -> DataFrame:
    return table.agg(F.count(F.when(F.col("calories") > threshold, 1)).alias("row_count"))


def with_milk_label(table: DataFrame) -> DataFrame:
    return table.select("id", "milk", milk_label(F.col("milk")).alias("milk_label"))


def milk_category_counts(table: DataFrame, threshold: int = S.ROUTE_CALORIE_THRESHOLD) -> DataFrame:
    """Rows over ``threshold`` per milk label, numbered in Unicode collation order of the label."""
    counts = (table.where(F.col("calories") > threshold)
                   .groupBy(milk_label(F.col("milk")).alias("label"))
                   .agg(F.count(F.lit(1)).alias("row_count")))
    # At most three rows remain, so one window over them is cheap.
    order = Window.orderBy(label_position(F.col("label")))
    return counts.select("label", F.row_number().over(order).cast("int").alias("position"), "row_count") \
                 .orderBy("position")


def catalog_checks(table: DataFrame, threshold: int = S.ROUTE_CALORIE_THRESHOLD) -> DataFrame:
    """The three checks in one scan: total, over 200, and over 200 per milk label."""
    per_label = (table.groupBy(milk_label(F.col("milk")).alias("label"))
                      .agg(F.count(F.lit(1)).alias("_all"),
                           F.count(F.when(F.col("calories") > threshold, 1)).alias("_over")))
    # A global aggregate always yields one row, so both totals exist on empty input.
    totals = per_label.agg(F.coalesce(F.sum("_all"), F.lit(0)).cast("long").alias("_all"),
                           F.coalesce(F.sum("_over"), F.lit(0)).cast("long").alias("_over"))
    total_rows = totals.select(
        F.explode(F.array(
            F.struct(F.lit("total").alias("check_name"), F.col("_all").alias("row_count"), F.lit(1).alias("_o")),
            F.struct(F.lit("over_200").alias("check_name"), F.col("_over").alias("row_count"),
                     F.lit(2).alias("_o")))).alias("_r")).select(
        "_r.check_name", F.lit(None).cast("string").alias("label"), F.lit(None).cast("int").alias("position"),
        "_r.row_count", "_r._o")
    present = per_label.where(F.col("_over") > 0)
    order = Window.orderBy(label_position(F.col("label")))
    label_rows = present.select(F.lit("by_milk").alias("check_name"), "label",
                                F.row_number().over(order).cast("int").alias("position"),
                                F.col("_over").cast("long").alias("row_count"), F.lit(3).alias("_o"))
    return total_rows.unionByName(label_rows).orderBy("_o", "position").drop("_o")


def no_milk_calories(table: DataFrame) -> DataFrame:
    """Calories of no-milk rows as the running sum sees them after publishing.

    Publishing writes a null integer as 0, so null milk counts as no milk and
    null calories add 0.  No counted row gives no row at all.
    """
    milk = F.coalesce(F.col("milk"), F.lit(0))
    return (table.where(milk == S.NO_MILK_CODE)
                 .groupBy(F.lit(S.NO_MILK_SUM_TOPIC).alias("total_name"))
                 .agg(F.sum(F.coalesce(F.col("calories"), F.lit(0)).cast("long")).alias("total_value")))


def reconcile_categories(table: DataFrame, routed_topic_counts: DataFrame,
                         threshold: int = S.ROUTE_CALORIE_THRESHOLD) -> DataFrame:
    """Table-side category counts against topic-side routed counts, with the difference.

    ``routed_topic_counts`` has ``category`` and ``topic_count``.
    """
    table_side = (table.where(F.col("calories") > threshold)
                       .groupBy(milk_category(F.col("milk")).alias("category"))
                       .agg(F.count(F.lit(1)).alias("table_count")))
    joined = table_side.join(routed_topic_counts, "category", "full_outer")
    return joined.select(
        "category",
        F.coalesce("table_count", F.lit(0)).cast("long").alias("table_count"),
        F.coalesce("topic_count", F.lit(0)).cast("long").alias("topic_count"),
    ).withColumn("difference", F.col("topic_count") - F.col("table_count"))
