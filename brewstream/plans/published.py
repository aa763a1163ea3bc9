"""Drink records as the routing job reads them after the catalogue table is published."""

from __future__ import annotations

from pyspark.sql import DataFrame

from brewstream.operators import catalog as C
from brewstream.operators import records as R


def published_drinks(table: DataFrame) -> DataFrame:
    """Publish rows as JSON drink records, then decode them as the stream job does.

    Returns readable records with typed ``milk`` and ``calories`` and their
    ``msg_key``/``msg_value``.  The JSON round trip is kept on purpose: it is
    what turns null integers into 0.
    """
    published = C.publish_catalog_rows(table).select("msg_key", "msg_value")
    return R.readable_catalog_drinks(published)


__all__ = ["published_drinks"]
