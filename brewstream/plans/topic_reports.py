"""Reports over the three topic dumps: counts, heads, union, decoding, quarantine, census."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brewstream.operators import records as R
from brewstream.operators import spellings
from brewstream.operators.feeds import record_line
from brewstream.schemas import CATALOG_TOPIC, DRINKS_TOPIC, NUTRITION_TOPIC
from brewstream.sources.tables import read_topic_dump

TOPIC_TABLES = ["menu_topic", "drink_topic", "nutrition_topic"]
RECORD_KEY = ["topic_name", "topic_part", "msg_offset"]


def all_topics(spark: SparkSession, tables_dir: str, names: list[str] | None = None) -> DataFrame:
    """The dumps read as one feed tagged by ``topic_name`` (a union, no shuffle)."""
    frames = [read_topic_dump(spark, tables_dir, n) for n in (names or TOPIC_TABLES)]
    return reduce(DataFrame.unionByName, frames)


def topic_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct records per topic, as a consumer draining it from the earliest offset counts them."""
    ids = all_topics(spark, tables_dir).select(*RECORD_KEY)
    return ids.groupBy("topic_name").agg(F.count_distinct("topic_part", "msg_offset").alias("record_count"))


def topic_preview(spark: SparkSession, tables_dir: str, head: int = 5) -> DataFrame:
    """The first ``head`` records of each topic by record time, partition and offset.

    The rank filter lets Spark keep only the top rows of each input partition
    before the shuffle, so a whole topic never lands in one task.  Copies of a
    record share its rank and are removed after the limit.
    """
    order = Window.partitionBy("topic_name").orderBy("msg_ts", "topic_part", "msg_offset")
    ranked = all_topics(spark, tables_dir).withColumn("_rank", F.dense_rank().over(order))
    top = ranked.where(F.col("_rank") <= head).distinct()
    return top.select("topic_name", F.col("_rank").cast("int").alias("preview_rank"),
                      "topic_part", "msg_offset", "msg_ts", "msg_key", "msg_value")


def topic_union(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.distinct_records(all_topics(spark, tables_dir))


def decode_drinks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed drink fields of every distinct catalogue-topic and drinks-topic record."""
    records = all_topics(spark, tables_dir, ["menu_topic", "drink_topic"]).select(*RECORD_KEY, "msg_value")
    return R.distinct_records(R.decode_drinks(records))


def decode_nutrition(spark: SparkSession, tables_dir: str) -> DataFrame:
    records = read_topic_dump(spark, tables_dir, "nutrition_topic").select("topic_part", "msg_offset", "msg_value")
    return R.distinct_records(R.decode_nutrition(records))


def bad_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine report: every record a stream job cannot read, with the first reason."""
    kinds = {"menu_topic": R.MENU_TOPIC_CHECKS, "drink_topic": R.DRINK_TOPIC_CHECKS,
             "nutrition_topic": R.NUTRITION_TOPIC_CHECKS}
    frames = [R.rejected_records(read_topic_dump(spark, tables_dir, t).drop("msg_ts"), kind)
              for t, kind in kinds.items()]
    rejected = reduce(DataFrame.unionByName, frames)
    return R.distinct_records(rejected.select(*RECORD_KEY, "reason", "msg_key", "msg_value"))


def payload_field_census(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top-level JSON fields per topic, with how many records carry each and how many hold null."""
    records = R.distinct_records(all_topics(spark, tables_dir).select(*RECORD_KEY, "msg_value"))
    fields = R.payload_fields(records)
    return (fields.groupBy("topic_name", "field_name")
                  .agg(F.count(F.lit(1)).alias("record_count"),
                       F.count(F.when(F.col("is_null"), 1)).alias("null_count")))


def raw_input_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Console line of every distinct drinks-info and nutrition-info record."""
    records = R.distinct_records(all_topics(spark, tables_dir, ["drink_topic", "nutrition_topic"])
                                 .select(*RECORD_KEY, "msg_key", "msg_value"))
    return records.select(*RECORD_KEY, record_line(F.col("topic_name"), F.col("msg_key"),
                                                   F.col("msg_value")).alias("line"))


def key_spellings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Record keys that name one product in different spellings, which the exact-key join keeps apart."""
    columns = {CATALOG_TOPIC: "menu_count", DRINKS_TOPIC: "drink_count", NUTRITION_TOPIC: "nutrition_count"}
    return spellings.key_spellings(all_topics(spark, tables_dir), columns)


# Oracle SQL (DuckDB) over the tables registered as views under their names.
TOPIC_COUNT_SQL = """
SELECT topic_name, COUNT(DISTINCT (topic_part, msg_offset))::BIGINT AS record_count
FROM (SELECT * FROM menu_topic UNION ALL SELECT * FROM drink_topic UNION ALL SELECT * FROM nutrition_topic)
GROUP BY topic_name
"""

TOPIC_UNION_SQL = """
SELECT DISTINCT topic_name, topic_part, msg_offset, msg_ts, msg_key, msg_value
FROM (SELECT * FROM menu_topic UNION ALL SELECT * FROM drink_topic UNION ALL SELECT * FROM nutrition_topic)
"""

TOPIC_PREVIEW_SQL = """
WITH r AS (SELECT DISTINCT topic_name, topic_part, msg_offset, msg_ts, msg_key, msg_value
           FROM (SELECT * FROM menu_topic UNION ALL SELECT * FROM drink_topic
                 UNION ALL SELECT * FROM nutrition_topic)),
k AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY topic_name ORDER BY msg_ts, topic_part, msg_offset) AS rn FROM r)
SELECT topic_name, rn::INT AS preview_rank, topic_part, msg_offset, msg_ts, msg_key, msg_value FROM k WHERE rn <= 5
"""

RAW_INPUT_FEED_SQL = """
SELECT DISTINCT topic_name, topic_part, msg_offset,
       'Topic: ' || topic_name || ', Key: ' || COALESCE(msg_key, 'null') || ', Value: ' || COALESCE(msg_value, 'null')
         AS line
FROM (SELECT * FROM drink_topic UNION ALL SELECT * FROM nutrition_topic)
"""
