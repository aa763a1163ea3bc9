"""Sink helpers shared by the streaming jobs."""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from brewstream.sources.catalog_table import complete_versions
from brewstream.sources.topics import path_exists


_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


@contextmanager
def state_partitions_by_cores(spark: SparkSession) -> Iterator[None]:
    """Start new queries with at most two state partitions a core.

    Every batch opens and commits all partitions of every state, however few records it has, so
    more of them only add to its time.  A query that resumes keeps the number in its checkpoint.
    """
    before = spark.conf.get(_SHUFFLE_PARTITIONS)
    spark.conf.set(_SHUFFLE_PARTITIONS, str(min(int(before), 2 * spark.sparkContext.defaultParallelism)))
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_PARTITIONS, before)


def start_file_sink(df: DataFrame, path: str, checkpoint: str, partition_by: list[str] | None = None,
                    trigger: dict | None = None, name: str | None = None) -> StreamingQuery:
    """Append a stream to Parquet files; exactly once through the sink's metadata log."""
    writer = (df.writeStream.format("parquet").outputMode("append")
                .option("path", path).option("checkpointLocation", checkpoint))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if name:
        writer = writer.queryName(name)
    with state_partitions_by_cores(df.sparkSession):
        return writer.trigger(**(trigger or {"availableNow": True})).start()


def batch_writer(path: str, transform=None, partition_by: list[str] | None = None):
    """A ``foreachBatch`` function writing each batch to ``<path>/batch_id=<id>`` with overwrite.

    Rewriting a batch's own folder makes a retried batch idempotent.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        out = transform(batch, batch_id) if transform else batch
        writer = out.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(f"{path}/batch_id={batch_id}")
    return write


def start_update_sink(df: DataFrame, path: str, checkpoint: str, transform=None,
                      partition_by: list[str] | None = None, trigger: dict | None = None,
                      name: str | None = None) -> StreamingQuery:
    """Write each micro-batch's updated rows (update mode) into its own batch folder."""
    writer = (df.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
                .foreachBatch(batch_writer(path, transform, partition_by)))
    if name:
        writer = writer.queryName(name)
    with state_partitions_by_cores(df.sparkSession):
        return writer.trigger(**(trigger or {"availableNow": True})).start()


def read_changelog(spark: SparkSession, path: str, columns: str) -> DataFrame:
    """All updates written by ``start_update_sink``, with their ``batch_id``.

    ``columns`` is the schema of the updates; a job that has written none has an empty changelog.
    """
    schema = f"{columns}, batch_id int"
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", path).parquet(path)


def latest_updates(changelog: DataFrame, key_cols: list[str]) -> DataFrame:
    """The last update per key: the row from the highest batch id."""
    w = Window.partitionBy(*key_cols).orderBy(F.col("batch_id").desc())
    return changelog.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def compact_changelog(spark: SparkSession, path: str, columns: str, key_cols: list[str], batch_id: int) -> None:
    """Write the table as it stood after a batch beside its changelog, for readers to start from."""
    table_as_of(spark, path, columns, key_cols, batch_id).write.mode("overwrite").parquet(f"{path}-snapshots/version={batch_id}")


def table_as_of(spark: SparkSession, path: str, columns: str, key_cols: list[str], batch_id: int) -> DataFrame:
    """The last update of each key up to and with a batch.

    Reads the newest complete snapshot up to then, if there is one, and only the updates after it.
    """
    updates = read_changelog(spark, path, columns).where(F.col("batch_id") <= batch_id)
    snapshots = [n for n in complete_versions(spark, f"{path}-snapshots") if n <= batch_id]
    if snapshots:
        snapshot = spark.read.schema(updates.schema).parquet(f"{path}-snapshots/version={snapshots[-1]}")
        updates = snapshot.unionByName(updates.where(F.col("batch_id") > snapshots[-1]))
    return latest_updates(updates, key_cols)


def files_per_batch(spark: SparkSession, path: str, schema: str, batches: int) -> int:
    """How many of a folder's files a stream has to take at once to replay it in at most ``batches`` batches."""
    return max(1, math.ceil(len(spark.read.schema(schema).parquet(path).inputFiles()) / batches))


def drain_new_records(records: DataFrame, position: str) -> DataFrame:
    """What a stream holds beyond the last drain of the same reader, with the batch that read it.

    ``position`` is the reader's own folder: it keeps how far the reader has come and what it has read.
    """
    drained, write = [], batch_writer(f"{position}/records")

    def keep(batch: DataFrame, batch_id: int) -> None:
        write(batch, batch_id)
        drained.append(batch_id)

    run_to_completion(records.writeStream.option("checkpointLocation", f"{position}/checkpoint").foreachBatch(keep)
                      .trigger(availableNow=True).start())
    columns = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in records.schema)
    return read_changelog(records.sparkSession, f"{position}/records", columns).where(F.col("batch_id").isin(drained))


def run_to_completion(*queries: StreamingQuery) -> None:
    for q in queries:
        q.awaitTermination()
        if q.exception():
            raise q.exception()
