"""Interval join of drink and nutrition records, record merge and latest pair per product.

The join pairs records with equal keys whose times lie at most ``window``
apart.  Joining on the key alone would compare every drink of a hot key with
every nutrition record of it, and put the whole key in one task.  Instead both
sides carry a time bucket four windows wide: a nutrition record sits in one
bucket, a drink is copied into each that its interval touches (1.5 on average), and the
join is on ``(key, bucket)`` followed by the exact time test.  Each pair is
found exactly once, work grows with the pairs that exist, and a hot key is
spread over as many tasks as it has buckets.  The same plan runs as a
stream-stream join, where the time-range condition lets Spark expire state.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brewstream import schemas as S
from brewstream.functions import json_values as J
from brewstream.functions.evaluation import with_value
from brewstream.operators import records as R

_BUCKET_WINDOWS = 4


def _interval(window_ms: int) -> Column:
    return F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(window_ms / 1000.0).cast("decimal(18,6)"))


def _bucket(ts: Column, window_ms: int) -> Column:
    return F.floor(F.unix_micros(ts) / F.lit(_BUCKET_WINDOWS * window_ms * 1000)).cast("long")


def drink_side(records: DataFrame, with_value: bool = False) -> DataFrame:
    """Readable drinks, one row per record, shaped for the join."""
    cols = [F.col("topic_part").alias("drink_part"), F.col("msg_offset").alias("drink_offset"),
            "msg_key", F.col("msg_ts").alias("drink_ts"), "product_name"]
    if with_value:
        cols.append(F.col("msg_value").alias("drink_value"))
    if records.isStreaming:
        return _stream_side(R.readable_drinks(records), cols, "drink")
    return R.distinct_records(R.readable_drinks(records).select(*cols))


def nutrition_side(records: DataFrame, with_value: bool = False) -> DataFrame:
    cols = [F.col("topic_part").alias("nutrition_part"), F.col("msg_offset").alias("nutrition_offset"),
            "msg_key", F.col("msg_ts").alias("nutrition_ts")]
    if with_value:
        cols.append(F.col("msg_value").alias("nutrition_value"))
    if records.isStreaming:
        return _stream_side(R.readable_nutrition(records), cols, "nutrition")
    return R.distinct_records(R.readable_nutrition(records).select(*cols))


def _stream_side(df: DataFrame, cols: list, prefix: str) -> DataFrame:
    out = df.select(*cols)
    return out.dropDuplicates([f"{prefix}_part", f"{prefix}_offset"])


def interval_join(drinks: DataFrame, nutrition: DataFrame, window_ms: int = S.JOIN_WINDOW_MS) -> DataFrame:
    """Every pair of a drink and a nutrition record with equal non-null key and times at most
    ``window_ms`` apart, bounds included.

    ``drinks`` and ``nutrition`` are shaped by ``drink_side`` and ``nutrition_side``.  Both are
    shuffled: JSON records take up to a tenth of their size in files, so a topic that looks small
    enough to send to every task may not fit into Spark's driver.
    """
    interval = _interval(window_ms)
    touched = F.sequence(_bucket(F.col("drink_ts") - interval, window_ms), _bucket(F.col("drink_ts") + interval, window_ms))
    d = drinks.withColumn("_bucket", F.explode(touched)).withColumnRenamed("msg_key", "_dkey")
    n = nutrition.withColumn("_nbucket", _bucket(F.col("nutrition_ts"), window_ms))
    cond = ((F.col("_dkey") == F.col("msg_key")) & (F.col("_bucket") == F.col("_nbucket"))
            & (F.col("nutrition_ts") >= F.col("drink_ts") - interval)
            & (F.col("nutrition_ts") <= F.col("drink_ts") + interval))
    return d.join(n.hint("merge"), cond, "inner").drop("_dkey", "_bucket", "_nbucket")


def pair_order() -> list[Column]:
    """The order that picks the latest pair: later time, earlier time, drink id, nutrition id."""
    return [
        F.greatest("drink_ts", "nutrition_ts").alias("later_ts"),
        F.least("drink_ts", "nutrition_ts").alias("earlier_ts"),
        F.col("drink_part"), F.col("drink_offset"), F.col("nutrition_part"), F.col("nutrition_offset"),
    ]


def join_id(product_name: Column, later_ts: Column) -> Column:
    """``<product_name>_<epoch milliseconds of the later record time>``."""
    return F.concat(product_name, F.lit("_"), F.unix_millis(later_ts).cast("string"))


def join_id_millis(jid: Column) -> Column:
    """The epoch milliseconds of a join id: its last ``_``-separated token as a long.

    Reading the last token keeps names that contain underscores intact; an id
    without a number reads as null.
    """
    return F.substring_index(jid, "_", -1).try_cast("long")


def merged_value(drink_value: Column, nutrition_value: Column, jid: Column) -> Column:
    """Drink fields in the drink's order, then ``join_id``, then nutrition fields but
    ``product_name``; a nutrition field replaces a drink field of the same name in place.
    Values are copied as they are, unknown fields included.
    """
    def merged(d: Column, n: Column) -> Column:
        base = F.transform_values(
            F.map_filter(d, lambda k, v: k != "join_id"),
            lambda k, v: F.when((k != "product_name") & F.map_contains_key(n, k), n[k]).otherwise(v))
        stamp = F.when(F.map_contains_key(n, "join_id"), n["join_id"]).otherwise(jid.cast("variant"))
        extra = F.map_filter(n, lambda k, v: (k != "product_name") & (k != "join_id") & ~F.map_contains_key(d, k))
        return F.to_json(F.map_concat(base, F.create_map(F.lit("join_id"), stamp), extra))

    return with_value(J.object_fields(drink_value), lambda d: with_value(J.object_fields(nutrition_value), lambda n: merged(d, n)))


def merge_pairs(pairs: DataFrame) -> DataFrame:
    """Merge each pair (with ``drink_value`` and ``nutrition_value``) into one record."""
    later = F.greatest("drink_ts", "nutrition_ts")
    return (pairs.withColumn("join_id", join_id(F.col("product_name"), later))
                 .withColumn("merged_value", merged_value(F.col("drink_value"), F.col("nutrition_value"),
                                                          F.col("join_id"))))


def latest_pairs(pairs: DataFrame, group_col: str = "product_name") -> DataFrame:
    """Per ``group_col``, the pair that comes last in ``pair_order``.

    A ``max`` over one struct of the order columns, with the times and, where there is one, the
    merged record: every partition keeps only its own maximum per group before the shuffle, so a
    hot product costs one row per partition.
    """
    carried = [c for c in ("msg_key", "drink_ts", "nutrition_ts", "join_id", "merged_value") if c in pairs.columns]
    best = F.max(F.struct(*pair_order(), *carried)).alias("_best")
    return pairs.groupBy(group_col).agg(best).select(group_col, "_best.*").drop("later_ts", "earlier_ts")


def with_payloads(pairs: DataFrame, drinks: DataFrame, nutrition: DataFrame) -> DataFrame:
    """Pairs with the JSON texts of their two records, fetched by record id.

    A topic may hold a record twice, as equal rows; each pair comes back once.  The topics are
    shuffled, as in ``interval_join``.
    """
    d = drinks.select(F.col("topic_part").alias("drink_part"), F.col("msg_offset").alias("drink_offset"), F.col("msg_value").alias("drink_value"))
    n = nutrition.select(F.col("topic_part").alias("nutrition_part"), F.col("msg_offset").alias("nutrition_offset"),
                         F.col("msg_value").alias("nutrition_value"))
    found = pairs.join(d.hint("merge"), ["drink_part", "drink_offset"]).join(n.hint("merge"), ["nutrition_part", "nutrition_offset"])
    return found.dropDuplicates(pairs.columns)


def pairs_per_key(pairs: DataFrame) -> DataFrame:
    return (pairs.groupBy("msg_key")
                 .agg(F.count(F.lit(1)).alias("pair_count"),
                      F.count_distinct("drink_part", "drink_offset").alias("drink_count"),
                      F.count_distinct("nutrition_part", "nutrition_offset").alias("nutrition_count")))


def unmatched(drinks: DataFrame, nutrition: DataFrame, window_ms: int = S.JOIN_WINDOW_MS) -> DataFrame:
    """Readable records of either topic that the interval join leaves without a partner, and why.

    ``reason`` is ``null_key``, ``no_such_key`` (the other topic has no record with the key) or
    ``outside_window``, which comes with the distance to the nearest record of that key.  The
    nearest record is looked for within the hour, then in a summary of the key's other hours,
    so that a hot key is spread over as many tasks as it has hours.
    """
    columns = ["topic_name", *S.RECORD_ID, "msg_key", "msg_ts"]
    both = (drinks.select(*columns, F.lit("drink").alias("side"))
                  .unionByName(nutrition.select(*columns, F.lit("nutrition").alias("side"))).distinct()
                  .withColumn("at", F.unix_micros("msg_ts")).withColumn("hour", F.date_trunc("hour", "msg_ts")))
    sides = ("drink", "nutrition")
    time_of = {s: F.when(F.col("side") == s, F.col("at")) for s in sides}
    hours = both.groupBy("msg_key", "hour").agg(*[F.min(time_of[s]).alias(f"first_{s}") for s in sides],
                                                *[F.max(time_of[s]).alias(f"last_{s}") for s in sides])
    per_key = Window.partitionBy("msg_key")
    earlier = per_key.orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    later = per_key.orderBy(F.desc("hour")).rowsBetween(Window.unboundedPreceding, -1)
    hours = hours.select("msg_key", "hour", *[F.max(f"last_{s}").over(earlier).alias(f"before_{s}") for s in sides],
                         *[F.min(f"first_{s}").over(later).alias(f"after_{s}") for s in sides])
    per_hour = Window.partitionBy("msg_key", "hour")
    up, down = per_hour.orderBy("at"), per_hour.orderBy(F.desc("at"))  # both frames include records of the same time

    def gap(other: str) -> Column:
        before = F.greatest(F.max(time_of[other]).over(up), F.col(f"before_{other}"))
        after = F.least(F.min(time_of[other]).over(down), F.col(f"after_{other}"))
        return F.least(F.col("at") - before, after - F.col("at"))

    nearest = F.when(F.col("side") == "drink", gap("nutrition")).otherwise(gap("drink"))
    reason = (F.when(F.col("msg_key").isNull(), "null_key").when(F.col("gap").isNull(), "no_such_key")
               .when(F.col("gap") > window_ms * 1000, "outside_window"))
    return (both.join(hours, ["msg_key", "hour"], "left").withColumn("gap", nearest).withColumn("reason", reason)
                .where("reason is not null")
                .select("topic_name", *S.RECORD_ID, "msg_key", "reason",
                        F.when(F.col("reason") == "outside_window", F.floor(F.col("gap") / 1000)).alias("nearest_gap_ms")))
