"""File-backed topics: Parquet folders holding the record envelope.

A topic store is one folder with a ``topic_name=<name>`` sub-folder per topic,
written by Spark's own Parquet writer.  Reading one topic prunes the other
partitions; writing several topics at once is a single job partitioned by
``topic_name``, so one scan of the input feeds all of them.  Where a
broker and the connector exist, ``sources.kafka`` maps to and from their columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brewstream.schemas import ENVELOPE_COLUMNS, ENVELOPE_SCHEMA


def read_topics(spark: SparkSession, store: str, topics: list[str] | None = None) -> DataFrame:
    """Batch read of some or all topics of a store, with the envelope columns."""
    df = spark.read.schema(ENVELOPE_SCHEMA).parquet(store)
    if topics:
        df = df.where(F.col("topic_name").isin(topics))
    return df.select(*ENVELOPE_COLUMNS)


def stream_topics(spark: SparkSession, store: str, topics: list[str] | None = None,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of some or all topics of a store, from the earliest record."""
    reader = spark.readStream.schema(ENVELOPE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    df = reader.parquet(store)
    if topics:
        df = df.where(F.col("topic_name").isin(topics))
    return df.select(*ENVELOPE_COLUMNS)


def append_records(df: DataFrame, store: str) -> None:
    """Append envelope rows to their ``topic_name`` topics in one write."""
    df.select(*ENVELOPE_COLUMNS).write.mode("append").partitionBy("topic_name").parquet(store)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, asked through the cluster's Hadoop file system client."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def next_offset(spark: SparkSession, store: str, topic: str) -> int:
    """First free offset of a topic: one past its largest offset, 0 when empty or absent.

    The maximum comes from one topic partition of the store, so it does not
    scan the other topics.
    """
    if not path_exists(spark, f"{store.rstrip('/')}/topic_name={topic}"):
        return 0
    row = read_topics(spark, store, [topic]).agg(F.max("msg_offset")).first()
    return 0 if row[0] is None else int(row[0]) + 1


def as_new_records(df: DataFrame, topic: str, key: Column, value: Column, offset: Column,
                   partitions: int = 1) -> DataFrame:
    """Wrap rows as fresh records of ``topic``; their time is now.

    ``offset`` must be unique per row; deriving it from a row's own identity
    (``first_offset + id``) makes a retried append write the same records.
    ``topic_part`` spreads keys over ``partitions`` topic partitions by hash, as
    a keyed producer does.
    """
    part = F.lit(0) if partitions <= 1 else F.pmod(F.xxhash64(key), F.lit(partitions)).cast("int")
    return df.select(
        F.lit(topic).alias("topic_name"),
        part.alias("topic_part"),
        offset.cast("long").alias("msg_offset"),
        F.current_timestamp().alias("msg_ts"),
        key.cast("string").alias("msg_key"),
        value.cast("string").alias("msg_value"),
    )
