"""Toxicity scores from logistic regression trained with FTRL-proximal.

Features are the distinct words, word pairs and skip-grams (two words with one between) of a
text, hashed into ``FEATURES`` weights.  FTRL gives each weight its own learning rate, and its
L1 term leaves all but the telling ones at zero, so the model that every task receives is a
short list.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brewstream.llm.sampling import at_most
from brewstream.llm.word_hashes import WordBlock, mixed, word_blocks

FEATURES = 1 << 20
_SHIFT = np.uint64(64 - 20)


def _features(block: WordBlock) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Feature numbers and their rows, for words, pairs and skip-grams in turn."""
    words, rows = block.hashes, block.row_of
    yield (words >> _SHIFT).astype(np.int32), rows
    for gap in (1, 2):
        if len(words) > gap:
            inside = rows[gap:] == rows[:-gap]
            joined = mixed(words[:-gap] * np.uint64(2 * gap + 1) + words[gap:])
            yield (joined[inside] >> _SHIFT).astype(np.int32), rows[gap:][inside]


@dataclass
class SparseModel:
    weights: dict[int, float]
    bias: float


def ftrl(rows: list[np.ndarray], labels: np.ndarray, passes: int = 5, alpha: float = 1.0, beta: float = 1.0,
         l1: float = 8.0, l2: float = 0.0) -> SparseModel:
    """Fit on the distinct feature numbers of each row, in a repeatable random order."""
    z, n = np.zeros(FEATURES + 1), np.zeros(FEATURES + 1)  # the last is the bias, which has no L1 term
    penalty = np.full(FEATURES + 1, l1)
    penalty[FEATURES] = 0
    rows = [np.append(row, FEATURES) for row in rows]

    def weights(at):
        return np.where(np.abs(z[at]) <= penalty[at], 0, (np.sign(z[at]) * penalty[at] - z[at]) / ((beta + np.sqrt(n[at])) / alpha + l2))

    for k in np.random.default_rng(0).permuted(np.tile(np.arange(len(rows)), (passes, 1)), axis=1).ravel():
        at = rows[k]
        w = weights(at)
        slope = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - labels[k]
        rate = (np.sqrt(n[at] + slope * slope) - np.sqrt(n[at])) / alpha
        z[at] += slope - rate * w
        n[at] += slope * slope
    final = weights(np.arange(FEATURES + 1))
    return SparseModel({int(i): float(final[i]) for i in np.flatnonzero(final[:-1])}, float(final[-1]))


def fit_toxicity(labelled: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                 label_column: str = "toxic", documents: int = 20_000) -> SparseModel:
    """Learn from the whole texts of about ``documents`` labelled rows at most.

    Only their feature numbers reach the fitting process.  Rows without a text or label are
    left out; without any row the model gives every text the score 0.5.
    """
    rows = labelled.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"), F.col(label_column).cast("int").alias("label"))
    rows = at_most(rows.where("text is not null and label is not null"), documents, "id").select("id", "label", "text")

    def extract(batches):
        for batch in batches:
            found = []
            for block in word_blocks(batch.column("text")):
                numbers, owners = (np.concatenate(x) for x in zip(*_features(block), strict=True))
                codes = np.unique(owners.astype(np.int64) << 32 | numbers)
                found += np.split((codes & 0xFFFFFFFF).astype(np.int32), np.searchsorted(codes >> 32, np.arange(1, block.rows)))
            yield pa.record_batch([batch.column("id"), batch.column("label"), pa.array(found, pa.list_(pa.int32()))],
                                  names=["id", "label", "features"])

    sample = rows.mapInArrow(extract, "id long, label int, features array<int>").toArrow().to_pandas().sort_values("id")
    return ftrl(list(sample["features"]), sample["label"].to_numpy())


def toxicity_of(documents: DataFrame, text: Column, model: SparseModel) -> Column:
    """The probability that a text is toxic; null and empty texts get that of a text without features."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def score(texts: pa.Array) -> pa.Array:
        model, scores = shared.value, np.zeros(len(texts))
        table = np.zeros(FEATURES, dtype=np.float32)
        table[list(model.weights)] = list(model.weights.values())
        for block in word_blocks(texts):
            for numbers, rows in _features(block):
                hits = np.flatnonzero(table[numbers])
                codes = np.unique(rows[hits].astype(np.int64) << 32 | numbers[hits])
                np.add.at(scores, (codes >> 32) + block.first_row, table[codes & 0xFFFFFFFF])
        return pa.array(1 / (1 + np.exp(-np.clip(scores + model.bias, -35, 35))))

    return F.arrow_udf(score, "double")(text)
