"""Records of CSV files whose quoted fields may hold line breaks, also within one large file in parallel.

A line alone doesn't tell whether it begins a record or continues a quoted field.  So the files
are read in two passes over the same blocks:

1. each block says, for both states it may begin in, which state it ends in and how many records
   begin in it; these short rows, strung together in file order, tell every block how it begins;
2. each block then cuts its own lines into records, and only those that cross a border between
   blocks are put together from their pieces.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brewstream.session import checkpoint_dir

BETWEEN, QUOTED = 0, 1  # states at the start of a line: a record begins, or a quoted field goes on
_INSIDE = re.compile(r'(?:[^"]++|"")*+')
_OPENS = re.compile(r'(?:(?>"(?:[^"]++|"")*+"[^,]*+|[^",][^,]*+|),)*+"(?:[^"]++|"")*+\Z')


def state_after(line: str, state: int) -> int:
    """The state in which a line leaves the next one.

    A quote opens a quoted field only at the start of a field, and a single quote closes it.
    """
    if '"' not in line:
        return state
    start = 0
    if state == QUOTED:
        start = _INSIDE.match(line).end()
        if start == len(line):
            return QUOTED
        start = line.find(",", start) + 1
        if not start:
            return BETWEEN
    return QUOTED if _OPENS.match(line, start) else BETWEEN


def _blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[tuple[str, int], Iterator[str]]]:
    """Each block of a task with its lines; the lines have to be used up before the next block."""
    rows = (row for batch in batches for row in zip(*[column.to_pylist() for column in batch.columns], strict=True))
    row = next(rows, None)

    def lines() -> Iterator[str]:
        nonlocal row
        while row is not None and row[:2] == block:
            yield row[2]
            row = next(rows, None)

    while row is not None:
        block = row[:2]
        yield block, lines()


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [[] for _ in schema]
    return pa.record_batch([pa.array(column, field.type) for column, field in zip(columns, schema, strict=True)], schema=schema)


_SUMMARY = pa.schema([("file", pa.string()), ("block", pa.int64()), ("leaves", pa.list_(pa.int32())), ("begun", pa.list_(pa.int64()))])
_ENTRY = pa.schema([("file", pa.string()), ("block", pa.int64()), ("state", pa.int32()), ("before", pa.int64())])
_PIECE = pa.schema([("file", pa.string()), ("record_no", pa.int64()), ("piece", pa.int64()), ("text", pa.string())])


def _summaries(batches):
    for block, lines in _blocks(batches):
        leaves, begun = [BETWEEN, QUOTED], [0, 0]
        for line in lines:
            for first in (BETWEEN, QUOTED):
                begun[first] += leaves[first] == BETWEEN
            after = {state: state_after(line, state) for state in set(leaves)}
            leaves = [after[state] for state in leaves]
        yield _batch([(*block, leaves, begun)], _SUMMARY)


def _entries(batches):
    """How each block begins; a row without a block names the record that a file leaves open."""
    now, state, before, rows = None, BETWEEN, 0, []
    for batch in batches:
        for row in batch.to_pylist():
            if row["file"] != now:
                if state == QUOTED:
                    rows.append((now, None, QUOTED, before))
                now, state, before = row["file"], BETWEEN, 0
            rows.append((now, row["block"], state, before))
            before += row["begun"][state]
            state = row["leaves"][state]
        yield _batch(rows, _ENTRY)
        rows = []
    if state == QUOTED:
        yield _batch([(now, None, QUOTED, before)], _ENTRY)


def _pieces(entries: Broadcast, batch_rows: int = 5_000):
    """Records, whole or, where a border between blocks cuts them, as one piece for each block."""

    def cut(batches):
        rows = []
        for block, lines in _blocks(batches):
            state, number = entries.value.get(block, (BETWEEN, 0))
            crossing, held = state == QUOTED, []
            for line in lines:
                if state == BETWEEN:
                    number += 1
                held.append(line)
                state = state_after(line, state)
                if state == BETWEEN:
                    rows.append((block[0], number, block[1] if crossing else None, "\n".join(held)))
                    crossing, held = False, []
                    if len(rows) >= batch_rows:
                        yield _batch(rows, _PIECE)
                        rows = []
            if held:
                rows.append((block[0], number, block[1], "\n".join(held)))
        yield _batch(rows, _PIECE)

    return cut


def read_csv_records(spark: SparkSession, folder: str) -> DataFrame:
    """All records of the CSV files in a folder: ``file_name``, ``record_no`` from 1 and ``record``.

    Lines end with a line feed, which is part of a record only inside a quoted field; a blank line
    is a record.  If a quote is never closed, everything after it belongs to its record, which comes
    back null.  Tasks get the state of every block
    but the first of its file, a few bytes for each 128 MB of input.
    """
    lines = spark.read.option("lineSep", "\n").text(folder).select(
        F.col("_metadata.file_name").alias("file"), F.col("_metadata.file_block_start").alias("block"), F.col("value"))
    checkpoint_dir(spark)
    found = (lines.mapInArrow(_summaries, "file string, block long, leaves array<int>, begun array<long>")
             .repartition("file").sortWithinPartitions("file", "block")
             .mapInArrow(_entries, "file string, block long, state int, before long")).checkpoint()
    entries = spark.sparkContext.broadcast({(row["file"], row["block"]): (row["state"], row["before"])
                                            for row in found.where("block > 0").toArrow().to_pylist()})
    never_closed = found.where("block is null").select("file", F.col("before").alias("record_no"))
    pieces = lines.mapInArrow(_pieces(entries), "file string, record_no long, piece long, text string")
    crossing = pieces.where("piece is not null").join(never_closed, ["file", "record_no"], "left_anti")
    joined = crossing.groupBy("file", "record_no").agg(F.array_sort(F.collect_list(F.struct("piece", "text"))).alias("parts")).select(
        "file", "record_no", F.array_join(F.col("parts.text"), "\n").alias("text"))
    records = (pieces.where("piece is null").drop("piece").unionByName(joined)
               .unionByName(never_closed.withColumn("text", F.lit(None).cast("string"))))
    name = F.url_decode(F.replace("file", F.lit("+"), F.lit("%2B")))  # Spark gives names as they stand in an address
    return records.select(name.alias("file_name"), "record_no", F.col("text").alias("record"))
