"""Row numbers and running maxima in a global order, without a single-partition window.

The rows are range-partitioned and sorted on the order columns.  Each row gets
``monotonically_increasing_id()``, whose upper bits are its partition and lower
bits its place in the partition.  The result is checkpointed to the shared
checkpoint folder, so all passes below see the same partitions even if an
executor is lost.  What a partition needs to know of those before it is one row
for each partition, a bounded size, which is broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from brewstream.session import checkpoint_dir

_PARTITION_SHIFT = 33


def _in_order(df: DataFrame, order_cols: list[str]) -> DataFrame:
    """The sorted rows with their partition ``_part`` and place ``_mono``."""
    checkpoint_dir(df.sparkSession)
    tagged = df.orderBy(*order_cols).withColumn("_mono", F.monotonically_increasing_id()).checkpoint(eager=True)
    return tagged.withColumn("_part", F.shiftright(F.col("_mono"), _PARTITION_SHIFT))


def _partitions_before() -> WindowSpec:
    """A window over one row for each partition: a bounded, tiny input."""
    return Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)


def with_row_numbers(df: DataFrame, order_cols: list[str], id_col: str = "id", start: int = 1) -> DataFrame:
    """``df`` with ``id_col`` numbering rows ``start, start+1, ...`` in ``order_cols`` order."""
    tagged = _in_order(df, order_cols)
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(_partitions_before()), F.lit(0)).alias("_base"))
    local = F.col("_mono") - F.shiftleft(F.col("_part"), _PARTITION_SHIFT)
    return (tagged.join(F.broadcast(offsets), "_part")
                  .withColumn(id_col, (F.col("_base") + local + F.lit(start)).cast("long"))
                  .drop("_mono", "_part", "_base"))


def with_maximum_before(df: DataFrame, order_cols: list[str], value_col: str, max_col: str) -> DataFrame:
    """``df`` with the largest ``value_col`` of all rows before each row in ``order_cols`` order; null for the first."""
    tagged = _in_order(df, order_cols)
    largest = tagged.groupBy("_part").agg(F.max(value_col).alias("_largest"))
    carried = largest.select("_part", F.max("_largest").over(_partitions_before()).alias("_carried"))
    rows_before = Window.partitionBy("_part").orderBy("_mono").rowsBetween(Window.unboundedPreceding, -1)
    return (tagged.withColumn(max_col, F.max(value_col).over(rows_before)).join(F.broadcast(carried), "_part")
                  .withColumn(max_col, F.greatest(max_col, "_carried")).drop("_mono", "_part", "_carried"))
