"""Between the columns of Spark's Kafka source and sink and the record columns of this library."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def from_kafka(rows: DataFrame) -> DataFrame:
    """Records from rows of the Kafka source, batch or stream; keys and values are read as UTF-8 text."""
    return rows.select(
        F.col("topic").alias("topic_name"), F.col("partition").alias("topic_part"), F.col("offset").alias("msg_offset"),
        F.col("timestamp").alias("msg_ts"), F.col("key").cast("string").alias("msg_key"), F.col("value").cast("string").alias("msg_value"))


def to_kafka(records: DataFrame) -> DataFrame:
    """Rows for the Kafka sink, which chooses partition, offset and time itself; null keys and values stay null."""
    return records.select(F.col("topic_name").alias("topic"), F.col("msg_key").cast("binary").alias("key"),
                          F.col("msg_value").cast("binary").alias("value"))


def delivered_rows(records: DataFrame) -> DataFrame:
    """The rows in which the Kafka source delivers these records: keys and values are UTF-8 bytes, everything else is as it is."""
    return records.select(
        F.col("msg_key").cast("binary").alias("key"), F.col("msg_value").cast("binary").alias("value"), F.col("topic_name").alias("topic"),
        F.col("topic_part").alias("partition"), F.col("msg_offset").alias("offset"), F.col("msg_ts").alias("timestamp"))
