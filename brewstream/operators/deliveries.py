"""Pairs of drink and nutrition records by when a consumer received them: lost to lateness, and the table's history.

A feed has the record columns and, for each delivery, ``arrival_no`` and ``batch_id``.  A record that
is delivered again counts as it arrived first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brewstream import schemas as S
from brewstream.operators import joins
from brewstream.operators import records as R
from brewstream.operators.numbering import with_maximum_before

ALLOWANCE_MS = 10 * 60 * 1000


def _first_delivery(rows: DataFrame, prefix: str, *columns: str) -> DataFrame:
    """The readable records of one side, shaped for the join, with ``<prefix>_arrival`` and ``<prefix>_batch``."""
    record = [F.col("topic_part").alias(f"{prefix}_part"), F.col("msg_offset").alias(f"{prefix}_offset"),
              F.col("msg_key"), F.col("msg_ts").alias(f"{prefix}_ts"), *columns]
    return rows.groupBy(*record).agg(F.min("arrival_no").alias(f"{prefix}_arrival"), F.min("batch_id").alias(f"{prefix}_batch"))


def delivered_sides(feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    drinks = R.readable_drinks(feed.where(F.col("topic_name") == S.DRINKS_TOPIC))
    nutrition = R.readable_nutrition(feed.where(F.col("topic_name") == S.NUTRITION_TOPIC))
    return _first_delivery(drinks, "drink", "product_name"), _first_delivery(nutrition, "nutrition")


def late_pairs(feed: DataFrame, allowance_ms: int = ALLOWANCE_MS, window_ms: int = S.JOIN_WINDOW_MS) -> DataFrame:
    """Every pair, and whether a join that waits only ``allowance_ms`` still finds it when its second record arrives.

    The join's clock is the latest record time that it has seen, and a record's window closes when
    the clock has passed its time by the window and the allowance.  A pair is dropped because its
    second record ``arrived_late`` itself or because the first one had been given up
    (``partner_expired``); ``delay_ms`` says by how much.
    """
    drinks, nutrition = delivered_sides(feed)
    arrivals = (drinks.select(F.col("drink_arrival").alias("arrival"), F.col("drink_ts").alias("at"))
                .union(nutrition.select("nutrition_arrival", "nutrition_ts")))
    clock = with_maximum_before(arrivals, ["arrival"], "at", "clock").select("arrival", "clock")
    pairs = joins.interval_join(drinks, nutrition, window_ms).withColumn("arrival", F.greatest("drink_arrival", "nutrition_arrival"))
    drink_is_second = F.col("arrival") == F.col("drink_arrival")

    def past(ts):
        return F.unix_millis("clock") - F.unix_millis(ts) - window_ms - allowance_ms

    second = past(F.when(drink_is_second, F.col("drink_ts")).otherwise(F.col("nutrition_ts")))
    first = past(F.when(drink_is_second, F.col("nutrition_ts")).otherwise(F.col("drink_ts")))
    reason = F.when(second > 0, "arrived_late").when(first > 0, "partner_expired")
    return pairs.join(clock, "arrival").select(
        "drink_part", "drink_offset", "nutrition_part", "nutrition_offset", "msg_key", "drink_ts", "nutrition_ts",
        F.when(reason.isNull(), "kept").otherwise("dropped").alias("status"), reason.alias("reason"),
        F.when(second > 0, second).when(first > 0, first).alias("delay_ms"))


def latest_history(feed: DataFrame) -> DataFrame:
    """Every record that the latest-per-product table has held, from the batch that brought it to the one that replaced it.

    A pair exists from the batch of its second record on.  Payloads are fetched only for the pairs
    that were the latest after some batch.
    """
    pairs = joins.interval_join(*delivered_sides(feed)).withColumn("from_batch", F.greatest("drink_batch", "nutrition_batch"))
    best = F.max(F.struct(*joins.pair_order(), "drink_ts", "nutrition_ts")).alias("best")
    batches = Window.partitionBy("product_name").orderBy("from_batch")  # a row for each batch at most
    so_far = pairs.groupBy("product_name", "from_batch").agg(best).withColumn("best", F.max("best").over(batches))
    changed = (so_far.withColumn("before", F.lag("best").over(batches)).where("before is null or best != before")
               .select("product_name", "from_batch", F.lead("from_batch").over(batches).alias("to_batch"), "best.*").drop("later_ts", "earlier_ts"))
    records = lambda topic: feed.where(F.col("topic_name") == topic)
    merged = joins.merge_pairs(joins.with_payloads(changed, records(S.DRINKS_TOPIC), records(S.NUTRITION_TOPIC)))
    return merged.select("product_name", "from_batch", "to_batch", "merged_value", "drink_part", "drink_offset", "nutrition_part", "nutrition_offset")


def history_as_of(history: DataFrame, batch_id: int) -> DataFrame:
    """The latest-per-product table as it stood after a delivery batch."""
    return history.where((F.col("from_batch") <= batch_id) & (F.col("to_batch").isNull() | (F.col("to_batch") > batch_id)))
