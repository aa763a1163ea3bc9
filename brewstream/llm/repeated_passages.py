"""Passages that occur in several documents, found with a sparse suffix array.

Of the suffixes of all texts, only those that begin at a minimiser are kept: the position
with the least hash of ``SEED`` words in some window of ``WINDOW`` positions.  The choice
depends on content alone, so every copy of a passage keeps the same suffixes, one at least in
its first ``WINDOW`` positions.

1. The kept suffixes are sorted over all partitions and each is compared with its neighbours.
   A suffix is ordered by the hash of its first words, as many as a passage is sure to have
   after that point: all that matters is that equal beginnings stand together.
2. Suffixes with an equal neighbour in another document are extended left and right: the runs
   of ``least_words`` words around them are sorted and compared in the same way.
3. Runs that another document has too are joined into passages.

Documents and positions are the last sort keys, so equal suffixes spread over as many tasks as
they fill, and a passage in a million documents costs a million rows, not pairs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from brewstream.llm.storage import discard, stored
from brewstream.llm.word_hashes import WordBlock, word_blocks

SEED, WINDOW = 8, 30


def _minimisers(block: WordBlock) -> np.ndarray:
    """Sorted word positions of the minimisers of all rows of a block."""
    seeds, bounds = block.shingles(SEED)
    if len(seeds) < WINDOW:
        return np.zeros(0, dtype=np.int64)
    lowest = np.lib.stride_tricks.sliding_window_view(seeds, WINDOW).argmin(axis=1) + np.arange(len(seeds) - WINDOW + 1)
    row = np.repeat(np.arange(block.rows), np.diff(bounds))
    found = np.unique(lowest[row[:len(lowest)] == row[WINDOW - 1:]])
    return found - bounds[row[found]] + block.row_starts[row[found]]


def _runs(block: WordBlock, size: int, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the runs of ``size`` words that begin at the given words, and which of them fit in their row."""
    row = np.searchsorted(block.row_starts, at, side="right") - 1
    fits = at + size <= block.row_starts[row + 1]
    hashes, bounds = block.shingles(size)
    at, row = at[fits], row[fits]
    return hashes[bounds[row] + at - block.row_starts[row]], fits


def _neighbours(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted rows ``(run, doc, ...)`` whose run has several documents, with the least as ``first_doc``.

    A partition sees only its part of its first and last run.  It passes on all rows of these, and
    their least and greatest document in rows with nulls in the columns after ``doc``.  What is
    held back between batches is a run of one document so far.
    """
    edge = going_on = held = None  # the first run, the last one with its first document, and its rows

    def marks(rows: pa.RecordBatch, run: int, docs: tuple[int, int]) -> pa.RecordBatch:
        empty = [pa.nulls(2, f.type) for f in list(rows.schema)[2:]]
        return pa.record_batch([pa.array([run] * 2), pa.array(docs), *empty, pa.array(docs)], names=[*rows.schema.names, "first_doc"])

    for batch in batches:
        rows = batch if held is None else pa.Table.from_batches([held, batch]).combine_chunks().to_batches()[0]
        if not rows.num_rows:
            continue
        run, doc = rows.column(0).to_numpy(), rows.column(1).to_numpy()
        starts = np.concatenate(([0], np.flatnonzero(run[1:] != run[:-1]) + 1))
        ends = np.append(starts[1:], len(run))
        first, last = doc[starts], doc[ends - 1]
        if going_on and going_on[0] == run[0]:
            first[0] = going_on[1]
        edge = run[0] if edge is None else edge
        if run[0] == edge:
            yield marks(rows, run[0], (first[0], last[0]))
        whole = len(run) if first[-1] < last[-1] else starts[-1]
        found = np.flatnonzero(np.repeat((first < last) | (run[starts] == edge), ends - starts)[:whole])
        yield pa.record_batch([*rows.take(pa.array(found)).columns, pa.array(np.repeat(first, ends - starts)[found])],
                              names=[*rows.schema.names, "first_doc"])
        held, going_on = (rows.slice(whole) if whole < len(run) else None), (run[-1], first[-1])
        end = marks(rows, run[-1], (first[-1], last[-1]))
    if edge is not None:
        yield end
        if held is not None:
            yield pa.record_batch([*held.columns, held.column(1)], names=[*held.schema.names, "first_doc"])


def _in_several(rows: DataFrame, name: str) -> DataFrame:
    """Rows ``(run, doc, position, ...)`` whose run another document has too, with the least such document as ``first_doc``."""
    position = rows.columns[2]
    by_run = ["run", "doc", position]
    compared = stored(rows.repartitionByRange(*by_run).sortWithinPartitions(*by_run).mapInArrow(
        _neighbours, ", ".join(f"{c} {t}" for c, t in [*rows.dtypes, ("first_doc", "long")])), name)
    cut = compared.where(F.col(position).isNull()).groupBy("run").agg(F.min("doc").alias("least"), F.max("doc").alias("greatest"))
    return (compared.where(F.col(position).isNotNull()).join(F.broadcast(cut), "run", "left")  # two runs a partition
            .where("least is null or least < greatest").withColumn("first_doc", F.coalesce("least", "first_doc")).drop("least", "greatest"))


def repeated_passages(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                      least_words: int = 50) -> DataFrame:
    """Each maximal passage made of runs of ``least_words`` words that other documents have too.

    Returns ``id_column``, ``start`` and ``end`` in characters, and ``first_doc``, the least id
    of the documents that share its runs; where that is the row's own id, this is the copy to
    keep.  Words are runs of non-space characters, A-Z in lower case.  Repeats inside one
    document don't count.  Null texts, shorter texts and rows without an id have no passages;
    rows that share an id are one document.
    """
    if least_words < SEED + WINDOW:
        raise ValueError(f"least_words must be {SEED + WINDOW} or more")
    after = least_words - WINDOW + 1
    texts = documents.select(F.col(id_column).cast("long").alias("doc"), F.col(text_column).alias("text")).where(
        "doc is not null and text is not null")

    def suffixes(batches):
        for batch in batches:
            for block in word_blocks(batch.column("text")):
                at = _minimisers(block)
                runs, fits = _runs(block, after, at)
                row = np.searchsorted(block.row_starts, at[fits], side="right") - 1
                yield pa.record_batch([
                    pa.array(runs.view(np.int64)), batch.column("doc").take(pa.array(row + block.first_row)),
                    pa.array((at[fits] - block.row_starts[row]).astype(np.int32))], names=["run", "doc", "word"])

    def extended(batches):
        for batch in batches:
            for block in word_blocks(batch.column("text")):
                found = batch.column("words").slice(block.first_row, block.rows)
                row = np.repeat(np.arange(block.rows), found.value_lengths().to_numpy())
                seeds = found.flatten().to_numpy() + block.row_starts[row]
                near = np.zeros(len(block.hashes) + 1, dtype=np.int64)  # +1 where a stretch of run starts opens, -1 after it
                np.add.at(near, np.maximum(seeds - WINDOW + 1, block.row_starts[row]), 1)
                np.add.at(near, seeds + 1, -1)
                at = np.flatnonzero(np.cumsum(near)[:-1])
                runs, fits = _runs(block, least_words, at)
                at = at[fits]
                row = np.searchsorted(block.row_starts, at, side="right") - 1
                solid = ~np.isin(block.data, (9, 10, 11, 12, 13, 32))
                characters = np.concatenate(([0], np.cumsum((block.data & 0xC0) != 0x80)))
                stops = np.flatnonzero(solid & np.concatenate((~solid[1:], [True]))[:len(solid)]) + 1
                stops = np.union1d(stops, block.byte_starts[1:][np.diff(block.byte_starts) > 0])
                last = stops[np.searchsorted(stops, block.starts[at + least_words - 1], side="right")]
                base = characters[block.byte_starts[row]]
                yield pa.record_batch([
                    pa.array(runs.view(np.int64)), batch.column("doc").take(pa.array(row + block.first_row)),
                    pa.array((characters[block.starts[at]] - base).astype(np.int32)),
                    pa.array((characters[last] - base).astype(np.int32))], names=["run", "doc", "start", "end"])

    kept = stored(texts.mapInArrow(suffixes, "run long, doc long, word int"), "suffixes")
    seeds = _in_several(kept, "equal-suffixes").groupBy("doc").agg(F.collect_set("word").alias("words"))
    discard(kept)
    runs = stored(texts.join(seeds, "doc").mapInArrow(extended, "run long, doc long, start int, end int"), "runs")
    shared = _in_several(runs, "equal-runs")
    discard(runs)
    by_start = Window.partitionBy("doc").orderBy("start", "end")
    apart = F.coalesce(F.col("start") > F.max("end").over(by_start.rowsBetween(Window.unboundedPreceding, -1)), F.lit(True))
    return (shared.withColumn("opens", apart.cast("int"))
            .withColumn("passage", F.sum("opens").over(by_start.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy("doc", "passage").agg(F.min("start").alias("start"), F.max("end").alias("end"), F.min("first_doc").alias("first_doc"))
            .select(F.col("doc").alias(id_column), "start", "end", "first_doc"))
