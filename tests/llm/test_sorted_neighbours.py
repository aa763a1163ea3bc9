"""Comparison of neighbours in sorted runs, whatever the partitions and batches."""

import random

import pytest
from pyspark.sql import functions as F

from brewstream.llm.repeated_passages import _in_several


@pytest.mark.parametrize(("partitions", "batch"), [(1, 10000), (3, 7), (40, 3), (8, 1)])
def test_runs_of_several_documents_are_found_across_borders(spark, partitions, batch):
    rng = random.Random(partitions)
    rows = [(run, rng.randrange(docs), word) for run, docs, count in ((1, 1, 90), (2, 300, 400), (3, 1, 1), (4, 2, 2), (9, 2, 200)) for word in range(count)]
    rows += [(run, rng.randrange(4), 0) for run in range(-60, 0) for _ in range(rng.randrange(1, 4))]
    documents = {}
    for run, doc, _ in rows:
        documents.setdefault(run, set()).add(doc)
    expected = sorted((*row, min(documents[row[0]])) for row in rows if len(documents[row[0]]) > 1)
    before = {key: spark.conf.get(key) for key in ("spark.sql.shuffle.partitions", "spark.sql.execution.arrow.maxRecordsPerBatch", "spark.sql.adaptive.enabled")}
    try:
        for key, value in zip(before, (str(partitions), str(batch), "false")):
            spark.conf.set(key, value)
        found = _in_several(spark.createDataFrame(rows, "run long, doc long, word int"), "runs").collect()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert sorted(tuple(r) for r in found) == expected


def test_no_rows(spark):
    assert _in_several(spark.range(0).select(F.col("id").alias("run"), F.col("id").alias("doc"), F.col("id").alias("word")), "runs").count() == 0
