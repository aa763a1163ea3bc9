"""Evaluate an expensive expression exactly once per row."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def evaluate_once(df: DataFrame, cols: dict[str, Column]) -> DataFrame:
    """Add ``cols``, each computed a single time per row.

    Catalyst substitutes a projected expression into every filter and
    projection that refers to it.  For cheap expressions that is free; for
    parsing a JSON value or splitting a CSV line it repeats the work once per
    use.  Computing the columns inside a one-element generator keeps one
    evaluation: a filter on a generator's output cannot be pushed below it.

    The columns are computed in a projection of their own before the generator.  Spark takes a
    generator's output to be as large as its input, so a parsed value that only appears there makes
    what is later selected beside it look tiny, and whole topics would be broadcast.
    """
    computed = df.select("*", F.struct(*[c.alias(name) for name, c in cols.items()]).alias("_computed"))
    return computed.select("*", F.inline(F.array("_computed"))).drop("_computed")


def with_value(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, where ``value`` is computed once however often ``use`` names it."""
    return F.element_at(F.transform(F.array(value), use), 1)
