"""Read the Parquet snapshots a job starts from.

Every table lives at ``<base_dir>/<name>.parquet``.  Reads are lazy, so column
pruning and filters reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from brewstream.schemas import ENVELOPE_COLUMNS, ENVELOPE_SCHEMA


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Batch read of one snapshot table."""
    return spark.read.parquet(table_path(base_dir, name))


def read_topic_dump(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Batch read of a topic dump with the record envelope columns."""
    return spark.read.schema(ENVELOPE_SCHEMA).parquet(table_path(base_dir, name)).select(*ENVELOPE_COLUMNS)


def stream_topic_dump(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of a topic dump, from the earliest record.

    ``path`` may be a folder of Parquet files or a single file.  A single file is
    read through a one-file glob, because the file stream source only lists
    folders and globs.
    """
    reader = spark.readStream.schema(ENVELOPE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if path.endswith(".parquet"):
        path = path[:-1] + "[t]"
    return reader.parquet(path).select(*ENVELOPE_COLUMNS)
