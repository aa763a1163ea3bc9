"""The typed catalogue table: replace, clear and read, as Parquet at a path or over JDBC.

A path-based table is what a Spark job shares across a cluster.  The JDBC
variant writes to a relational database such as the one the catalogue came
from; it needs that database's driver on the classpath.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from brewstream.schemas import CATALOG_SCHEMA


def complete_versions(spark: SparkSession, path: str) -> list[int]:
    """Numbers of a table's complete versions: those whose write has left its success marker."""
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/version=*/_SUCCESS")
    found = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern) or []
    return sorted(int(f.getPath().getParent().getName().removeprefix("version=")) for f in found)


def replace_table(rows: DataFrame, path: str) -> None:
    """Replace the table's contents with ``rows``.

    They are written as a new version, which readers take up once it is complete.  A write
    that fails leaves the table as it was; earlier versions stay in their folders.
    """
    version = max(complete_versions(rows.sparkSession, path), default=0) + 1
    rows.select(*CATALOG_SCHEMA.fieldNames()).write.mode("overwrite").parquet(f"{path}/version={version}")


def clear_table(spark: SparkSession, path: str) -> None:
    """Empty the table; its columns, names and types stay."""
    replace_table(spark.createDataFrame([], CATALOG_SCHEMA), path)


def read_catalog(spark: SparkSession, path: str) -> DataFrame:
    """The rows of the newest complete version."""
    versions = complete_versions(spark, path)
    if not versions:
        raise FileNotFoundError(f"no catalogue table at {path}")
    return spark.read.schema(CATALOG_SCHEMA).parquet(f"{path}/version={versions[-1]}")


def replace_table_jdbc(rows: DataFrame, url: str, table: str, properties: dict[str, str]) -> None:
    """Replace a database table's rows, keeping the table itself (truncate, then insert in batches)."""
    (rows.select(*CATALOG_SCHEMA.fieldNames()).write.mode("overwrite")
         .option("truncate", "true").option("batchsize", "10000")
         .jdbc(url, table, properties=properties))


def clear_table_jdbc(spark: SparkSession, url: str, table: str, properties: dict[str, str]) -> None:
    replace_table_jdbc(spark.createDataFrame([], CATALOG_SCHEMA), url, table, properties)


def read_catalog_jdbc(spark: SparkSession, url: str, table: str, properties: dict[str, str],
                      partitions: int = 8) -> DataFrame:
    """Partitioned read on the ``id`` key, so the scan runs in ``partitions`` parallel queries."""
    bounds = spark.read.jdbc(url, f"(SELECT MIN(id) AS lo, MAX(id) AS hi FROM {table}) b",
                             properties=properties).first()
    if bounds is None or bounds["lo"] is None:
        return spark.read.jdbc(url, table, properties=properties)
    return spark.read.jdbc(url, table, column="id", lowerBound=int(bounds["lo"]),
                           upperBound=int(bounds["hi"]) + 1, numPartitions=partitions, properties=properties)
