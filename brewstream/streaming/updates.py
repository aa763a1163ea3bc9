"""Update handling of the latest-per-product table: coalescing and processing-time order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brewstream.functions import json_values as J
from brewstream.functions.evaluation import with_value
from brewstream.operators import joins


def coalesced_latest(pairs: DataFrame, interval: str = "30 seconds") -> DataFrame:
    """At most one update per product per commit interval.

    An update is a pair, and it falls in the interval of its drink record's time; the latest pair of an
    interval is emitted.  On a stream whose drink times have a watermark this is an append-mode
    aggregate behind the join: each product is emitted once for an interval, when that closes.
    """
    carried = [c for c in ("drink_ts", "nutrition_ts", "join_id", "merged_value") if c in pairs.columns]
    best = F.max(F.struct(*joins.pair_order(), *carried)).alias("_best")
    return (pairs.groupBy("product_name", F.window("drink_ts", interval).alias("interval")).agg(best)
            .select("product_name", F.col("interval.start").alias("interval_start"), F.col("interval.end").alias("interval_end"), "_best.*")
            .drop("later_ts", "earlier_ts"))


def stamp_processing_time(pairs: DataFrame) -> DataFrame:
    """Stamp each pair with the processing time of its micro-batch (epoch milliseconds)."""
    return pairs.withColumn("processed_ms", F.unix_millis(F.current_timestamp()))


def wall_clock_latest(stamped: DataFrame) -> DataFrame:
    """Per product, the merged record with the larger processing-time stamp; a tie goes to the newer record.

    Newer means the larger drink, then nutrition, record id.
    """
    best = F.max(F.struct("processed_ms", "drink_part", "drink_offset", "nutrition_part", "nutrition_offset", "msg_value")).alias("_best")
    return stamped.groupBy("product_name").agg(best).select("product_name", "_best.*")


def with_wall_clock_id(latest: DataFrame) -> DataFrame:
    """The record with the processing-time stamp in its join id instead of the record time."""
    stamped = F.concat(F.col("product_name"), F.lit("_"), F.col("processed_ms").cast("string"))
    value = with_value(J.object_fields(F.col("msg_value")), lambda fields: F.to_json(
        F.transform_values(fields, lambda name, v: F.when(name == "join_id", F.col("join_id").cast("variant")).otherwise(v))))
    return latest.withColumn("join_id", stamped).withColumn("merged_value", value)
