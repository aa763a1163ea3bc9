"""The corpus operations over whole tables: which rows are held out, thresholds and rules, against plain Python."""

import math
import os
import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest

from brewstream.llm import queries
from tests.llm.texts import words_of


@pytest.fixture(params=["sf0.001", "odd"])
def folder(data_root, request):
    return os.path.join(data_root, request.param)


def _documents(folder):
    return pq.read_table(f"{folder}/documents.parquet").to_pylist()


@pytest.mark.parametrize(("query", "parts", "remainder", "threshold"), [
    (queries.document_languages, 3, 1, None), (queries.document_quality, 4, 2, 0.7), (queries.document_toxicity, 5, 0, 0.5)])
def test_held_out_rows_and_thresholds(spark, folder, query, parts, remainder, threshold):
    rows = query(spark, folder).collect()
    assert Counter((r.doc_id, r.held_out) for r in rows) == Counter(
        (d["doc_id"], zlib.crc32(str(d["doc_id"]).encode()) % parts == remainder) for d in _documents(folder))
    assert all(0 <= r.score <= 1 and not math.isnan(r.score) for r in rows)
    if threshold:
        assert all(r.predicted == (r.score >= threshold) for r in rows)


def _repeated_words(words):
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    return len({i + j for i, w in enumerate(windows) if often[w] > 1 for j in range(3)})


def test_documents_that_are_short_or_repeat_themselves_fail(spark, folder):
    rows = {r.doc_id: r for r in queries.document_quality_rules(spark, folder).collect()}
    documents = _documents(folder)
    assert len(rows) == len(documents)
    for d in documents:
        words = words_of(d["text"] or "")
        r = rows[d["doc_id"]]
        assert (r.n_words, r.n_repeat_words) == (len(words), _repeated_words(words))
        assert r.base_failed == (len(words) < 50 or 100 * _repeated_words(words) > 50 * len(words))
        assert not (r.base_failed and r.kept)
    assert any(r.kept for r in rows.values()) and any(r.base_failed for r in rows.values())
