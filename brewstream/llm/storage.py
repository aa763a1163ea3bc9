"""Intermediate tables in the session's shared working folder."""

from __future__ import annotations

from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame

from brewstream.session import work_dir

_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()  # of the tables that ``stored`` has returned


def stored(df: DataFrame, name: str) -> DataFrame:
    """The rows written as Parquet to the shared working folder and read back.

    Later steps start from the files, so a lost executor costs no recomputation of what
    came before, and a table that is used several times is computed once.  The shuffle files
    of the step go as soon as it has ended, which keeps the disk for the steps to come.
    """
    spark = df.sparkSession
    path = work_dir(spark, name)
    before = spark.conf.get(_CLEANUP)
    spark.conf.set(_CLEANUP, "true")
    try:
        df.write.option("compression", "zstd").parquet(path)
    finally:
        spark.conf.set(_CLEANUP, before)
    table = spark.read.schema(df.schema).parquet(path)
    _folders[table] = path
    return table


def discard(*tables: DataFrame) -> None:
    """Remove the files of tables that ``stored`` has returned and that no later step reads."""
    for table in tables:
        spark = table.sparkSession
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(_folders.pop(table))
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
