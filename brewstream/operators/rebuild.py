"""The catalogue as the topics remember it: what each key's last drink and nutrition records say."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brewstream import schemas as S
from brewstream.operators import records as R


def _checked(records: DataFrame) -> DataFrame:
    """Records with their parsed value and why they can't restore anything; a null value is a deletion and can."""
    reason = F.when(F.col("msg_key").isNull(), "null_key").when(F.col("msg_value").isNotNull() & ~F.col("is_object"), "not_object")
    return R.with_parsed(records).withColumn("reason", reason)


def unusable_records(records: DataFrame) -> DataFrame:
    """Records without a key or with a value that is neither null nor a JSON object, and which of both."""
    return R.distinct_records(_checked(records).where("reason is not null").select(*S.ENVELOPE_COLUMNS, "reason"))


def _last_state(records: DataFrame, fields: list[Column]) -> DataFrame:
    """Per key, the fields of its last usable record; ``exists`` is false where that record deletes the key.

    Every partition keeps one row a key before the shuffle, so neither copies nor hot keys weigh there.
    """
    typed = _checked(records).where("reason is null").select("msg_key", "msg_ts", *S.RECORD_ID, F.col("is_object").alias("exists"), *fields)
    last = F.max(F.struct(*[c for c in typed.columns if c != "msg_key"])).alias("last")
    return typed.groupBy("msg_key").agg(last).select("msg_key", "last.*").drop("msg_ts", *S.RECORD_ID)


def rebuilt_products(drinks: DataFrame, nutrition: DataFrame) -> DataFrame:
    """Catalogue columns of every key whose last drink record isn't a deletion, without ids.

    Nutrition fields come from the key's last nutrition record and are null without one.  The
    product is named by the key, whatever its payloads say.
    """
    last_drink = _last_state(drinks, R.drink_columns()[1:]).where("exists").drop("exists")
    last_nutrition = _last_state(nutrition, R.nutrition_columns()[1:]).drop("exists")
    return last_drink.join(last_nutrition, "msg_key", "left").withColumnRenamed("msg_key", "product_name").select(*S.CATALOG_FIELDS)
