"""Load the catalogue CSV exports into the table and publish table or CSV rows as records.

Each job writes under a fresh run folder inside the shared checkpoint folder:
``catalog`` (the table), ``topics`` (a topic store), ``file-results`` (what was
found in each file) and ``rejects`` (lines that were refused).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brewstream import schemas as S
from brewstream.operators import catalog as C
from brewstream.operators import records as R
from brewstream.operators import joins, routing, totals
from brewstream.operators.numbering import with_row_numbers
from brewstream.operators.rebuild import rebuilt_products, unusable_records
from brewstream.plans.republishing import publish_pairs_job
from brewstream.session import work_dir
from brewstream.sources.catalog_table import clear_table, read_catalog, replace_table
from brewstream.sources.csv_files import read_csv_records
from brewstream.sources.tables import read_table, read_topic_dump
from brewstream.sources.topics import append_records, as_new_records, next_offset, read_topics


@dataclass
class RunPaths:
    root: str

    @property
    def catalog(self) -> str:
        return f"{self.root}/catalog"

    @property
    def topics(self) -> str:
        return f"{self.root}/topics"

    @property
    def results(self) -> str:
        return f"{self.root}/file-results"

    @property
    def rejects(self) -> str:
        return f"{self.root}/rejects"


def new_run(spark: SparkSession, name: str) -> RunPaths:
    return RunPaths(work_dir(spark, name))


def load_catalog_rows(lines: DataFrame, results_path: str) -> DataFrame:
    """Validate every data line, drop files with an invalid line, type and number the rest.

    The result of each file is written to ``results_path`` first, so that only the lines of
    good files are read again.  Ids run 1..n by file name, then line number.  The numbered
    rows are checkpointed, so typing is complete before the table is touched.
    """
    C.file_results(lines).write.parquet(results_path)
    bad = lines.sparkSession.read.parquet(results_path).where("invalid_lines > 0").select("file_name")
    loaded = C.typed_rows(C.with_fields(C.data_lines(lines).join(bad, "file_name", "left_anti")))
    return with_row_numbers(loaded, ["file_name", "line_no"]).select(*S.CATALOG_SCHEMA.fieldNames())


def load_catalog_job(spark: SparkSession, lines: DataFrame, paths: RunPaths) -> DataFrame:
    rows = load_catalog_rows(lines, paths.results)
    replace_table(rows, paths.catalog)
    return read_catalog(spark, paths.catalog)


def load_csv_folder(spark: SparkSession, folder: str, paths: RunPaths) -> DataFrame:
    """Replace the catalogue table with the rows of all valid CSV files of a folder; one result row a file.

    A file's first record is a header, whatever it says.  ``first_bad`` is the number of its first
    invalid data record; such a file loads nothing.
    """
    records = read_csv_records(spark, folder)
    lines = records.select(F.lit(None).cast("long").alias("line_id"), "file_name", F.col("record_no").alias("line_no"), F.col("record").alias("line"))
    load_catalog_job(spark, lines, paths)
    return spark.read.parquet(paths.results).select(
        "file_name", F.col("data_lines").alias("record_count"), F.col("invalid_lines").alias("bad_count"),
        (F.col("line_no") - 1).alias("first_bad"), F.when(F.col("invalid_lines") == 0, F.col("data_lines")).otherwise(0).alias("loaded_count"))


def load_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the CSV exports into a fresh catalogue table and return its rows."""
    return load_catalog_job(spark, read_table(spark, tables_dir, "menu_csv"), new_run(spark, "load-catalog"))


def publish_table_job(spark: SparkSession, table: DataFrame, store: str,
                      topic: str = S.CATALOG_TOPIC) -> int:
    """Append one drink record per table row to ``topic``; returns the first offset used.

    Offsets are the first free offset plus ``id - 1``, so each row's record is
    identified by its table key.  A rerun appends the records again at new offsets.
    """
    first = next_offset(spark, store, topic)
    rows = C.publish_catalog_rows(table, keep=["id"])
    records = as_new_records(rows, topic, F.col("msg_key"), F.col("msg_value"), F.lit(first) + F.col("id") - 1)
    append_records(records, store)
    return first


def published_fields(records: DataFrame) -> DataFrame:
    """Decode published drink records back into the six drink columns."""
    parsed = R.with_parsed(records)
    return parsed.select("msg_offset", "msg_key", "msg_value", *R.drink_columns())


def publish_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish every catalogue row as a keyed drink record and return the records with their fields."""
    paths = new_run(spark, "publish-catalog")
    table = read_table(spark, tables_dir, "drink_catalog")
    publish_table_job(spark, table, paths.topics)
    out = published_fields(read_topics(spark, paths.topics, [S.CATALOG_TOPIC]))
    return out.select("msg_key", "msg_value", *S.DRINK_FIELDS)


def publish_csv_job(spark: SparkSession, lines: DataFrame, paths: RunPaths,
                    topic: str = S.CATALOG_TOPIC) -> int:
    """Append one unkeyed full-product record per data line with at least 15 fields.

    Shorter lines are written to the rejects folder.  Offsets are the first
    free offset plus the line id, so a record names its source line.
    """
    fields = C.with_fields(C.data_lines(lines))
    short = fields.where(F.col("field_count") < len(S.CATALOG_FIELDS))
    short.select("line_id", "file_name", "line_no", "field_count", "line").write.mode("overwrite") \
         .parquet(paths.rejects)
    good = C.full_product_json(fields.where(F.col("field_count") >= len(S.CATALOG_FIELDS)))
    first = next_offset(spark, paths.topics, topic)
    records = as_new_records(good, topic, F.lit(None).cast("string"), F.col("msg_value"),
                             F.lit(first) + F.col("line_id"))
    append_records(records, paths.topics)
    return first


def publish_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the CSV data lines as full-product records; returns them with their line ids."""
    paths = new_run(spark, "publish-csv")
    first = publish_csv_job(spark, read_table(spark, tables_dir, "menu_csv"), paths)
    out = read_topics(spark, paths.topics, [S.CATALOG_TOPIC])
    return out.select((F.col("msg_offset") - F.lit(first)).alias("line_id"), "msg_key", "msg_value")


def load_and_publish(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the CSV exports into the table, then publish every loaded row as a drink record."""
    paths = new_run(spark, "load-and-publish")
    table = load_catalog_job(spark, read_table(spark, tables_dir, "menu_csv"), paths)
    first = publish_table_job(spark, table, paths.topics)
    out = read_topics(spark, paths.topics, [S.CATALOG_TOPIC])
    return out.select((F.col("msg_offset") - F.lit(first) + 1).alias("id"), "msg_key", "msg_value")


def catalog_flow_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load, publish, route, and report the two running totals the routing step reaches."""
    paths = new_run(spark, "catalog-flow")
    table = load_catalog_job(spark, read_table(spark, tables_dir, "menu_csv"), paths)
    publish_table_job(spark, table, paths.topics)
    published = read_topics(spark, paths.topics, [S.CATALOG_TOPIC])
    drinks = R.readable_catalog_drinks(published)
    routed = routing.route_by_milk(drinks)
    append_records(routed.select(*S.ENVELOPE_COLUMNS), paths.topics)
    return totals.running_totals(totals.total_contributions(drinks))


def enrich_published(spark: SparkSession, store: str) -> None:
    """Split a store's drinks by calories, join them with its nutrition records and write each product's latest pair.

    A product's merged record has the offset of its drink record.
    """
    drinks, nutrition = (read_topics(spark, store, [topic]) for topic in (S.DRINKS_TOPIC, S.NUTRITION_TOPIC))
    append_records(routing.split_by_calories(R.readable_drinks(drinks)), store)
    latest = joins.latest_pairs(joins.interval_join(joins.drink_side(drinks), joins.nutrition_side(nutrition)))
    merged = joins.merge_pairs(joins.with_payloads(latest, drinks, nutrition))
    append_records(as_new_records(merged, S.COMPLETE_INFO_TOPIC, F.col("product_name"), F.col("merged_value"), F.col("drink_offset")), store)


def catalog_flow_complete_info(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the CSV exports, publish each row as two records, split and join them, and report each product's complete record.

    Rows are published a second apart: at one time, every row of a popular product would pair with all others of it.
    """
    paths = new_run(spark, "complete-info")
    table = load_catalog_job(spark, read_table(spark, tables_dir, "menu_csv"), paths)
    first = publish_pairs_job(table, paths.topics, pace_ms=1000)[S.DRINKS_TOPIC]
    enrich_published(spark, paths.topics)
    sides = {S.HIGH_CALORIE_TOPIC: "high_count", S.LOW_CALORIE_TOPIC: "low_count"}
    counts = read_topics(spark, paths.topics, list(sides)).groupBy("msg_key").agg(
        *[F.count_if(F.col("topic_name") == topic).alias(name) for topic, name in sides.items()])
    complete = R.with_parsed(read_topics(spark, paths.topics, [S.COMPLETE_INFO_TOPIC])).select(
        "msg_key", (F.col("msg_offset") - first).alias("id"), *R.drink_columns(), *R.nutrition_columns()[1:])
    return complete.join(counts, "msg_key").select("product_name", "id", *S.CATALOG_FIELDS[1:], *sides.values())


def rebuild_catalog_job(drinks: DataFrame, nutrition: DataFrame, paths: RunPaths) -> DataFrame:
    """Replace the catalogue table with the products that the two topics still hold; records of no use go to the rejects."""
    spark = drinks.sparkSession
    unusable_records(drinks.union(nutrition)).write.parquet(paths.rejects)
    replace_table(with_row_numbers(rebuilt_products(drinks, nutrition), ["product_name"]), paths.catalog)
    return read_catalog(spark, paths.catalog)


def rebuild_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Restore the catalogue table from the drink and nutrition topics."""
    return rebuild_catalog_job(read_topic_dump(spark, tables_dir, "drink_topic"), read_topic_dump(spark, tables_dir, "nutrition_topic"),
                               new_run(spark, "rebuild-catalog"))


def clear_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Take the catalogue's rows into a table of its own and empty it; the columns stay."""
    paths = new_run(spark, "clear-catalog")
    replace_table(read_table(spark, tables_dir, "drink_catalog"), paths.catalog)
    clear_table(spark, paths.catalog)
    return read_catalog(spark, paths.catalog)
