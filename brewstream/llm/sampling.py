"""Bounded, repeatable samples of labelled rows for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_STEPS = 1_000_000


def at_most(rows: DataFrame, limit: int, key: str, groups: str | None = None) -> DataFrame:
    """About ``limit`` rows, or all if there are fewer; with ``groups``, of each value of that column.

    The choice depends only on the hash of ``key``, so a task that runs again takes the same rows.
    """
    pick = F.pmod(F.xxhash64(F.lit("sample"), key), F.lit(_STEPS))
    if groups is None:
        return rows.where(pick * max(rows.count(), 1) < limit * _STEPS)
    sizes = {r[0]: r[1] for r in rows.where(F.col(groups).isNotNull()).groupBy(groups).count().collect()}
    chosen = F.lit(False)
    for value, size in sizes.items():
        chosen = chosen | ((F.col(groups) == value) & (pick * size < limit * _STEPS))
    return rows.where(chosen)
