"""Language identification: multinomial naive Bayes over hashed character n-grams.

Letters are put in lower case and everything else counts as a space.  Each two- and
three-character run that holds a letter falls into one of ``BUCKETS`` hash ranges.  The
matrix of log-probabilities, one row a language, is broadcast; texts are scored a block at a
time by summing its entries.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brewstream.llm.sampling import at_most
from brewstream.llm.word_hashes import byte_blocks

BUCKETS = 1 << 16
SIZES = (2, 3)
UNDETERMINED = "und"
_SPACE = 32


@cache
def _folded() -> np.ndarray:
    """For each code point, its lower-case letter, or a space where it is no letter."""
    return np.array([ord(chr(i).lower()[0]) if chr(i).isalpha() else _SPACE for i in range(0x110000)], dtype=np.uint32)


def _letters(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Folded characters of runs of rows, and where each row begins and the last ends."""
    for _, data, starts in byte_blocks(texts):
        first_bytes = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
        points = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), dtype=np.uint32)
        yield _folded()[points], first_bytes[starts]


def _buckets(letters: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """The bucket of the n-gram at each character; ``BUCKETS`` where there is none."""
    out = np.full(len(letters), BUCKETS, dtype=np.int64)
    count = len(letters) - size + 1
    if count <= 0:
        return out
    value, letter = np.full(count, size, dtype=np.uint32), np.zeros(count, dtype=bool)
    for j in range(size):
        part = letters[j:count + j]
        value = (value ^ part) * np.uint32(0x9E3779B1)
        value ^= value >> np.uint32(15)
        letter |= part != _SPACE
    out[:count] = np.where(letter, (value * np.uint32(0x85EBCA77)) >> np.uint32(16), BUCKETS)
    for j in range(1, size):  # those that would run into the next row
        ends = starts[1:] - j
        out[ends[ends >= starts[:-1]]] = BUCKETS
    return out


@dataclass
class LanguageModel:
    languages: list[str]
    log_probs: np.ndarray  # sizes x languages x (buckets and a zero)
    log_priors: np.ndarray


def fit_languages(labelled: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                  lang_column: str = "lang", per_language: int = 5000) -> LanguageModel:
    """Learn from whole texts with a language, about ``per_language`` documents of each at most."""
    rows = labelled.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"), F.col(lang_column).alias("lang"))
    rows = at_most(rows.where("text is not null and lang is not null"), per_language, "id", "lang").select("lang", "text")

    def count(batches):
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            langs, at = np.array(batch.column("lang").to_pylist(), dtype=object), 0
            for letters, starts in _letters(batch.column("text")):
                owners = langs[at:at + len(starts) - 1]
                at += len(owners)
                for lang in set(owners):
                    mine = np.repeat(owners == lang, np.diff(starts))
                    table = totals.setdefault(lang, np.zeros((len(SIZES), BUCKETS + 1), dtype=np.int64))
                    for k, size in enumerate(SIZES):
                        table[k] += np.bincount(_buckets(letters, starts, size)[mine], minlength=BUCKETS + 1)
        for lang, table in totals.items():
            cells = np.flatnonzero(table)
            yield pa.record_batch([pa.array([lang] * len(cells), pa.string()), pa.array(cells, pa.int32()),
                                   pa.array(table.ravel()[cells], pa.int64())], names=["lang", "cell", "n"])

    counts = rows.mapInArrow(count, "lang string, cell int, n long").groupBy("lang", "cell").agg(F.sum("n").alias("n")).toArrow().to_pandas()
    documents = {r[0]: r[1] for r in rows.groupBy("lang").count().collect()}
    languages = sorted(documents)
    table = np.zeros((len(SIZES), len(languages), BUCKETS + 1), dtype=np.float64)
    for k, lang in enumerate(languages):
        mine = counts[counts["lang"] == lang]
        table[mine["cell"] // (BUCKETS + 1), k, mine["cell"] % (BUCKETS + 1)] = mine["n"]
    table = table[:, :, :BUCKETS] + 0.5
    log_probs = np.zeros((len(SIZES), len(languages), BUCKETS + 1), dtype=np.float32)
    log_probs[:, :, :BUCKETS] = np.log(table / table.sum(axis=2, keepdims=True))
    priors = np.array([documents[x] for x in languages], dtype=np.float64)
    return LanguageModel(languages, log_probs, np.log(priors / priors.sum()) if languages else priors)


def language_of(documents: DataFrame, text: Column, model: LanguageModel) -> Column:
    """The language of each text as a struct of ``lang`` and ``score``, its posterior probability.

    A null text, a text without a letter and every text under a model without languages give
    ``und`` with score 0.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def score(texts: pa.Array) -> pa.Array:
        model, langs, scores = shared.value, [], []
        for letters, starts in _letters(texts):
            rows = len(starts) - 1
            sums = np.zeros((rows, len(model.languages)))
            full = np.flatnonzero(np.diff(starts))
            if len(full):
                for k, size in enumerate(SIZES):
                    buckets = _buckets(letters, starts, size)
                    for j in range(len(model.languages)):
                        sums[full, j] += np.add.reduceat(model.log_probs[k, j][buckets], starts[full], dtype=np.float64)
            known = np.zeros(rows, dtype=bool)
            if len(full) and model.languages:
                known[full] = np.add.reduceat(letters != _SPACE, starts[full], dtype=np.int64) > 0
                sums += model.log_priors
                odds = np.exp(sums - sums.max(axis=1, keepdims=True))
                best, share = odds.argmax(axis=1), 1 / odds.sum(axis=1)
            langs += [model.languages[best[r]] if known[r] else UNDETERMINED for r in range(rows)]
            scores += [float(share[r]) if known[r] else 0.0 for r in range(rows)]
        return pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(scores, pa.float64())], names=["lang", "score"])

    return F.arrow_udf(score, "lang string, score double")(text)
