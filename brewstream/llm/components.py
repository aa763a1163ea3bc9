"""Connected components of a graph given as links between integer ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brewstream.llm.storage import stored


def _large_star(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the least node around it."""
    both = links.union(links.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    least = both.groupBy("src").agg(F.least("src", F.min("dst")).alias("least"))
    return (both.where("dst > src").join(least, "src")
            .select(F.col("dst").alias("src"), F.col("least").alias("dst")).distinct())


def _small_star(links: DataFrame) -> DataFrame:
    """Link the smaller neighbours of a node, and the node itself, to the least of them."""
    least = links.groupBy("src").agg(F.min("dst").alias("least"))
    moved = links.join(least, "src").where("dst > least").select(F.col("dst").alias("src"), F.col("least").alias("dst"))
    return moved.union(least.select("src", F.col("least").alias("dst"))).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every linked node, as ``(id, component)``: the least id it reaches.

    ``links`` has two long columns; direction, repeats and self links don't matter.  Both
    steps only regroup links by node, so no component is ever gathered in one place; the
    number of repetitions grows with the logarithm of the longest path.
    """
    a, b = links.columns
    links = stored(links.where(F.col(a) != F.col(b))
                    .select(F.greatest(a, b).alias("src"), F.least(a, b).alias("dst")).distinct(), "links")
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)"))).first()
        if state == before or state[0] == 0:
            return links.select(F.col("src").alias("id"), F.col("dst").alias("component")).union(
                links.select(F.col("dst").alias("id"), F.col("dst").alias("component")).distinct())
        before = state
        links = stored(_small_star(_large_star(links)), "links")
