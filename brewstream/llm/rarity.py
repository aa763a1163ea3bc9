"""A rare-first order of hashed tokens, from counts over a whole corpus.

Set-similarity joins compare sets by their rarest tokens.  The counts are kept for
``BUCKETS`` ranges of the hash, so the table has the same size for every corpus; tokens that
share a range with a frequent one merely come later in the order, which costs some speed and
never a result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUCKET_BITS = 19
BUCKETS = 1 << BUCKET_BITS
_SHIFT = np.uint64(64 - BUCKET_BITS)
_REST = np.uint64((1 << (64 - BUCKET_BITS)) - 1)


def rarity_order(texts: DataFrame, hashes: Callable[[pa.Array], Iterator[np.ndarray]]) -> Broadcast:
    """Count all hashes of a one-column text frame and broadcast the rank of each hash range."""

    def count(batches):
        totals = np.zeros(BUCKETS, dtype=np.int64)
        for batch in batches:
            for found in hashes(batch.column(0)):
                totals += np.bincount((found >> _SHIFT).astype(np.int64), minlength=BUCKETS)
        seen = np.flatnonzero(totals)
        yield pa.record_batch([pa.array(seen, pa.int32()), pa.array(totals[seen], pa.int64())], names=["bucket", "n"])

    counts = (texts.mapInArrow(count, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
              .toArrow().to_pandas())  # at most BUCKETS rows
    totals = np.zeros(BUCKETS, dtype=np.int64)
    totals[counts["bucket"].to_numpy(dtype=np.int64)] = counts["n"]
    ranks = np.empty(BUCKETS, dtype=np.uint32)
    ranks[np.argsort(totals, kind="stable")] = np.arange(BUCKETS, dtype=np.uint32)
    return texts.sparkSession.sparkContext.broadcast(ranks)


def rare_first(hashes: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """Rename each hash, one to one, so that the numeric order of the names is rare-first."""
    return (ranks[(hashes >> _SHIFT).astype(np.int64)].astype(np.uint64) << _SHIFT) | (hashes & _REST)
