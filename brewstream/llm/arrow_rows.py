"""Arrow batches read and written as plain tuples, for work that goes through sorted rows one by one."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa

_BATCH_CHARS = 4 << 20
_KINDS = {"long": pa.int64(), "int": pa.int32(), "string": pa.string(), "boolean": pa.bool_(), "array<int>": pa.list_(pa.int32())}


def read_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*[column.to_pylist() for column in batch.columns], strict=True)


def write_rows(rows: Iterable[tuple], schema: str) -> Iterator[pa.RecordBatch]:
    """Batches of a few MB, so that a task holds little text at once."""
    fields = pa.schema([(name, _KINDS[kind]) for name, kind in (x.split() for x in schema.split(", "))])

    def batch() -> pa.RecordBatch:
        return pa.record_batch([pa.array(x, f.type) for x, f in zip(zip(*held, strict=True), fields, strict=True)], schema=fields)

    held, size = [], 0
    for row in rows:
        held.append(row)
        size += 100 + sum(len(x) for x in row if isinstance(x, str))
        if size > _BATCH_CHARS:
            yield batch()
            held, size = [], 0
    if held:
        yield batch()
