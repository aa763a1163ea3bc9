"""Benchmark decontamination: find documents that hold benchmark items, also in other words.

1. Word weights (inverse frequencies) come from the whole corpus, so common words count little.
2. Distributed randomised SVDs of the benchmark's TF-IDF passages give latent spaces, one for
   every ``rank`` passages, so that each passage lies wholly in its space.
3. Every window of every document is projected into them and compared with all passages by cosine.
4. Pairs above ``similarity`` are checked word by word: the longest common subsequence must
   cover most of the passage, or a good part of it together with the words of its answer,
   which is taken to be the last sentence.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brewstream.llm.word_hashes import WordBlock, word_blocks

FEATURE_BITS = 18
HALF = 16           # words; a window is two halves, and one begins at each half
LEAST_WEIGHT = 0.3  # of any word, so that 15 common words in a row still reach a cosine of 0.25 among rare ones
PASSAGE_WORDS = 64  # longer items are cut into passages of at most this many words
STEP = 1024         # windows that are projected at once, few enough for the processor's cache
_SHIFT = np.uint64(64 - FEATURE_BITS)
_SENTENCE = re.compile(r"(?<=[.!?:])\s+|\n+")


def _features(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> _SHIFT).astype(np.int64)


def word_weights(texts: DataFrame) -> np.ndarray:
    """Squashed inverse frequency of each hashed word in a one-column text frame, from ``LEAST_WEIGHT`` to 1."""

    def count(batches):
        totals = np.zeros(1 << FEATURE_BITS, dtype=np.int64)
        for batch in batches:
            for block in word_blocks(batch.column(0)):
                totals += np.bincount(_features(block.hashes), minlength=len(totals))
        seen = np.flatnonzero(totals)
        yield pa.record_batch([pa.array(seen, pa.int32()), pa.array(totals[seen])], names=["word", "n"])

    counts = texts.mapInArrow(count, "word int, n long").groupBy("word").agg(F.sum("n").alias("n")).toArrow().to_pandas()
    totals = np.zeros(1 << FEATURE_BITS)
    totals[counts["word"].to_numpy(dtype=np.int64)] = counts["n"]
    windows = totals.sum() / (2 * HALF)
    weights = np.log(np.maximum((1 + windows) / (1 + totals), 1))
    return np.maximum(weights / max(weights.max(), 1e-9), LEAST_WEIGHT).astype(np.float32)


@dataclass
class Space:
    """A latent space and the passages that span it."""

    first: int              # passage
    rows: np.ndarray        # row of the projection for each hashed word; 0 for those that no passage has
    projection: np.ndarray
    vectors: np.ndarray     # unit-length TF-IDF passages in the latent space


@dataclass
class Passages:
    """Benchmark passages and the latent spaces that they span."""

    items: np.ndarray
    words: list[np.ndarray]    # hashes
    answers: list[np.ndarray]  # distinct hashes of the last sentence
    weights: np.ndarray        # of all hashed words, and 0 for no word
    spaces: list[Space]


def _passages(items: DataFrame) -> tuple[list[int], list[np.ndarray], list[np.ndarray]]:
    """The benchmark is the stated query set: its passages reach the driver, the corpus never does."""
    ids, words, answers = [], [], []
    for item, text in items.collect():
        last = [x for x in _SENTENCE.split(text) if x.strip()][-1:] or [""]
        (whole,) = word_blocks(pa.array([text]))
        (answer,) = word_blocks(pa.array(last))
        for part in np.array_split(whole.hashes, max(1, -(-len(whole.hashes) // PASSAGE_WORDS))):
            if len(part):
                ids.append(item)
                words.append(part)
                answers.append(np.intersect1d(answer.hashes, part))
    return ids, words, answers


def latent_space(spark, words: list[np.ndarray], weights: np.ndarray, rank: int, rounds: int = 2) -> tuple[np.ndarray, np.ndarray]:
    """Hashed words of the passages and their right singular vectors, from a randomised range search.

    Each round sends the current basis to the passages' partitions and sums what they return,
    a row of the matrix for each word that a partition's passages have.
    """
    words = [_features(w) for w in words]
    vocabulary = np.unique(np.concatenate(words))
    partitions = min(16, len(words))
    rows = spark.createDataFrame([(w.tolist(),) for w in words], "words array<long>").repartition(partitions)

    def multiplied(basis: np.ndarray) -> np.ndarray:
        shared = spark.sparkContext.broadcast((vocabulary, weights[vocabulary], basis))

        def multiply(batches):
            vocabulary, weight, basis = shared.value
            total, present = np.zeros_like(basis), np.zeros(len(basis), dtype=bool)
            for batch in batches:
                for row in batch.column(0).to_pylist():
                    at, times = np.unique(np.searchsorted(vocabulary, row), return_counts=True)
                    values = times * weight[at]
                    values = values / max(np.linalg.norm(values), 1e-9)
                    total[at] += np.outer(values, values @ basis[at])
                    present[at] = True
            found = np.flatnonzero(present)
            yield pa.record_batch([pa.array([found.tobytes()], pa.binary()), pa.array([total[found].tobytes()], pa.binary())], names=["words", "part"])

        product = np.zeros_like(basis)
        for found, part in rows.mapInArrow(multiply, "words binary, part binary").collect():
            product[np.frombuffer(found, dtype=np.int64)] += np.frombuffer(part).reshape(-1, basis.shape[1])
        shared.destroy()
        return product

    basis = np.random.default_rng(0).standard_normal((len(vocabulary), min(rank + 8, len(vocabulary))))
    for _ in range(rounds):
        basis = np.linalg.qr(multiplied(basis))[0]
    values, turn = np.linalg.eigh(basis.T @ multiplied(basis))
    return vocabulary, (basis @ turn[:, np.argsort(-values)[:min(rank, len(words))]]).astype(np.float32)


def index_benchmark(documents: DataFrame, benchmark: DataFrame, text_column: str = "text", item_column: str = "item_id",
                    item_text_column: str = "text", rank: int = 128) -> Passages | None:
    """Passages of all items with words, or None if there are none; word weights come from the documents."""
    ids, words, answers = _passages(benchmark.select(item_column, F.lower(item_text_column)).where(
        F.col(item_column).isNotNull() & F.col(item_text_column).isNotNull()))
    if not ids:
        return None
    weights = word_weights(documents.select(F.lower(text_column)))
    spaces = []
    for part in np.array_split(np.arange(len(words)), -(-len(words) // rank)):
        spaces.append(_space(documents.sparkSession, int(part[0]), words[part[0]:part[-1] + 1], weights, rank))
    return Passages(np.array(ids), words, answers, np.append(weights, np.float32(0)), spaces)


def _space(spark, first: int, words: list[np.ndarray], weights: np.ndarray, rank: int) -> Space:
    vocabulary, vectors = latent_space(spark, words, weights, rank)
    rows = np.zeros((1 << FEATURE_BITS) + 1, dtype=np.int32)
    rows[vocabulary] = np.arange(1, len(vocabulary) + 1)
    projection = np.vstack([np.zeros((1, vectors.shape[1]), dtype=np.float32), vectors * weights[vocabulary][:, None]])
    units = np.array([projection[rows[_features(w)]].sum(axis=0) / max(np.linalg.norm(weights[_features(w)]), 1e-9) for w in words])
    return Space(first, rows, projection, units.astype(np.float32))


def common_subsequence(a: np.ndarray, b: np.ndarray) -> int:
    """Length of the longest common subsequence, with one bit for each element of ``a``."""
    places: dict[int, int] = {}
    for i, x in enumerate(a.tolist()):
        places[x] = places.get(x, 0) | 1 << i
    every = (1 << len(a)) - 1
    state = every
    for x in b.tolist():
        match = state & places.get(x, 0)
        state = (state + match | state - match) & every
    return len(a) - state.bit_count()


def _candidates(block: WordBlock, index: Passages, similarity: float) -> Iterator[tuple[int, int, int, float]]:
    """Row, first word, passage and cosine of all window and passage pairs that reach ``similarity``."""
    halves = -(-block.counts // HALF)
    row = np.repeat(np.arange(block.rows), halves)
    number = np.arange(len(row)) - np.repeat(np.cumsum(halves) - halves, halves)
    first = block.row_starts[row] + number * HALF
    features = np.append(_features(block.hashes), 1 << FEATURE_BITS)  # the last stands for no word
    for begin in range(0, len(row), STEP):
        part = slice(begin, begin + STEP + 1)  # with the second half of the last window
        places = first[part, None] + np.arange(HALF)
        words = features[np.where(places < block.row_starts[row[part] + 1][:, None], places, -1)]
        more = np.flatnonzero(row[part][1:] == row[part][:-1])
        sizes = (index.weights[words] ** 2).sum(axis=1)
        sizes[more] += sizes[more + 1]
        lengths = np.sqrt(np.maximum(sizes, 1e-9))[:STEP]
        for space in index.spaces:
            known = space.rows[words]
            vectors = space.projection[known[:, 0]]
            for i in range(1, HALF):
                vectors += space.projection[known[:, i]]
            vectors[more] += vectors[more + 1]
            products = (vectors @ space.vectors.T)[:STEP]
            window, passage = np.divmod(np.flatnonzero(products >= similarity * lengths[:len(products), None]), len(space.vectors))
            yield from zip(row[begin + window].tolist(), first[begin + window].tolist(), (space.first + passage).tolist(),
                           (products[window, passage] / lengths[window]).tolist(), strict=True)


def contaminated(documents: DataFrame, index: Passages | None, id_column: str = "doc_id", text_column: str = "text",
                 similarity: float = 0.25, copied: float = 0.8, reworded: float = 0.6, answered: float = 0.8) -> DataFrame:
    """Documents that hold a benchmark item: id, ``item_id``, ``cosine``, ``common_share`` and ``answer_share``.

    A pair is reported once, by its best passage, if the common subsequence covers ``copied``
    of the passage, or ``reworded`` of it and the text around has ``answered`` of the words of
    its answer.  Null and empty texts, rows without an id and an empty benchmark give no rows.
    """
    schema = "id long, item_id long, cosine double, common_share double, answer_share double"
    shared = documents.sparkSession.sparkContext.broadcast(index)
    least = min(copied, reworded)

    def search(batches):
        index = shared.value
        words_of = [words.tolist() for words in index.words] if index else []
        for batch in batches if index else ():
            found = []
            for block in word_blocks(batch.column("text")):
                window, present = None, set()
                for row, first, passage, cosine in _candidates(block, index, similarity):
                    begin, end = block.row_starts[row], block.row_starts[row + 1]
                    if window != first:
                        window, present = first, set(block.hashes[max(begin, first - PASSAGE_WORDS):min(end, first + 2 * HALF + PASSAGE_WORDS)].tolist())
                    words, answer = index.words[passage], index.answers[passage]
                    if sum(map(present.__contains__, words_of[passage])) < least * len(words):
                        continue  # too few words in common, in whatever order
                    around = block.hashes[max(begin, first - len(words)):min(end, first + 2 * HALF + len(words))]
                    common = common_subsequence(words, around) / len(words)
                    if common < least:
                        continue
                    told = np.isin(answer, around).mean() if len(answer) else 0.0
                    if common >= copied or common >= reworded and told >= answered:
                        found.append((batch.column("id")[row + block.first_row].as_py(), int(index.items[passage]),
                                      cosine, float(common), float(told)))
            if found:
                yield pa.record_batch([pa.array(x) for x in zip(*found, strict=True)], names=["id", "item_id", "cosine", "common_share", "answer_share"])

    rows = documents.select(F.col(id_column).cast("long").alias("id"), F.lower(text_column).alias("text")).where("id is not null")
    best = F.max(F.struct("common_share", "answer_share", "cosine")).alias("best")
    return rows.mapInArrow(search, schema).groupBy("id", "item_id").agg(best).select(
        F.col("id").alias(id_column), "item_id", "best.cosine", "best.common_share", "best.answer_share")
