"""Records written again: mended ones, those of the two topics that the enrichment job joins, and a broker's raw rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brewstream import schemas as S
from brewstream.functions.encode import drink_json, nutrition_json
from brewstream.operators.publishing import unpublished_drinks
from brewstream.operators.records import distinct_records
from brewstream.operators.repair import repaired_names
from brewstream.session import work_dir
from brewstream.sources.kafka import delivered_rows, from_kafka
from brewstream.sources.tables import read_table, read_topic_dump
from brewstream.sources.topics import append_records, as_new_records, next_offset, path_exists, read_topics

# The field that follows the product name in each topic's values.
FIELD_AFTER_NAME = {"menu_topic": "size", "drink_topic": "size", "nutrition_topic": "total_fat_g"}


def append_repaired(repaired: DataFrame, records: DataFrame, store: str) -> None:
    """Append mended records to their topics as new ones.

    Each is written at its own offset past the topic's last one, so that a repeated attempt writes the same records.
    """
    ends = records.groupBy("topic_name").agg((F.max("msg_offset") + 1).alias("end"))  # one row a topic
    append_records(repaired.join(F.broadcast(ends), "topic_name").withColumn("msg_offset", F.col("end") + F.col("msg_offset"))
                   .withColumn("msg_ts", F.current_timestamp()), store)


def repair_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mend records whose JSON an unescaped product name broke, and publish them again.

    Rows name the broken record, the name found in it and the mended value.
    """
    repaired, records = None, None
    for table, field in FIELD_AFTER_NAME.items():
        topic = read_topic_dump(spark, tables_dir, table)
        mended = repaired_names(topic, field)
        repaired, records = (mended, topic) if repaired is None else (repaired.union(mended), records.union(topic))
    repaired = distinct_records(repaired)
    append_repaired(repaired, records, f"{work_dir(spark, 'repair-rejects')}/topics")
    return repaired.select("topic_name", "topic_part", "msg_offset", "msg_key", "product_name", "msg_value")


def publish_pairs_job(table: DataFrame, store: str, pace_ms: int = 0) -> dict[str, int]:
    """Append a drink and a nutrition record of every table row, both of one time; first offset of each topic.

    A row's records lie at the first free offset plus its id, and ``pace_ms`` after those of the id
    before.  A rerun appends the same records again.
    """
    spark = table.sparkSession
    zeroed = table.select("id", *S.TEXT_FIELDS, *[F.coalesce(F.col(c), F.lit(0)).alias(c) for c in S.CATALOG_FIELDS if c not in S.TEXT_FIELDS])
    first = {topic: next_offset(spark, store, topic) for topic in (S.DRINKS_TOPIC, S.NUTRITION_TOPIC)}
    both = F.array(*[F.struct(F.lit(topic).alias("topic_name"), F.lit(first[topic]).alias("first"), value.alias("msg_value"))
                     for topic, value in ((S.DRINKS_TOPIC, drink_json()), (S.NUTRITION_TOPIC, nutrition_json()))])
    records = zeroed.select("id", F.col("product_name").alias("msg_key"), F.inline(both))
    append_records(records.select("topic_name", F.lit(0).alias("topic_part"), (F.col("first") + F.col("id")).alias("msg_offset"),
                                  F.timestamp_millis(F.unix_millis(F.current_timestamp()) + F.col("id") * pace_ms).alias("msg_ts"),
                                  "msg_key", "msg_value"), store)
    return first


def publish_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish every catalogue row as the two records that the enrichment job joins."""
    store = f"{work_dir(spark, 'publish-pairs')}/topics"
    first = publish_pairs_job(read_table(spark, tables_dir, "drink_catalog"), store)
    begin = F.when(F.col("topic_name") == S.DRINKS_TOPIC, first[S.DRINKS_TOPIC]).otherwise(first[S.NUTRITION_TOPIC])
    return read_topics(spark, store).select((F.col("msg_offset") - begin).alias("id"), "topic_name", "msg_ts", "msg_key", "msg_value")


def publish_changes_job(table: DataFrame, records: DataFrame, store: str) -> DataFrame:
    """Append the table's drinks that neither ``records`` nor the store's catalogue topic holds; returns the new ones.

    A drink's record lies past the last offset of both plus its row's id.  A second run appends nothing.
    """
    spark = table.sparkSession
    if path_exists(spark, f"{store}/topic_name={S.CATALOG_TOPIC}"):
        records = records.union(read_topics(spark, store, [S.CATALOG_TOPIC]))
    first = records.agg(F.coalesce(F.max("msg_offset") + 1, F.lit(0))).first()[0]
    append_records(as_new_records(unpublished_drinks(table, records), S.CATALOG_TOPIC, F.col("msg_key"), F.col("msg_value"),
                                  F.col("id") + first), store)
    return read_topics(spark, store, [S.CATALOG_TOPIC]).where(F.col("msg_offset") >= first).select(
        (F.col("msg_offset") - first).alias("id"), "msg_key", "msg_value")


def publish_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish only the catalogue rows whose drink record the catalogue topic doesn't hold yet."""
    return publish_changes_job(read_table(spark, tables_dir, "drink_catalog"), read_topic_dump(spark, tables_dir, "menu_topic"),
                               f"{work_dir(spark, 'publish-changes')}/topics")


def broker_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All topic records as a broker's raw rows, which have been read back into records once."""
    topics = [read_topic_dump(spark, tables_dir, table) for table in FIELD_AFTER_NAME]
    records = distinct_records(topics[0].union(topics[1]).union(topics[2]))
    return delivered_rows(from_kafka(delivered_rows(records)))
