"""Document quality from positive and unlabelled examples.

Trusted documents are positive; ordinary web documents are unlabelled, good and bad mixed.
The classifier minimises the non-negative unbiased risk: bad documents are the unlabelled
ones less the share of good ones among them, the class prior, and where that estimate falls
below zero the step is taken back instead of followed.

A text is described by ``FIGURES``.  Each figure is cut into bins at quantiles of the
unlabelled sample and every bin has a weight, so the model is additive and can bend.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brewstream.llm.sampling import at_most
from brewstream.llm.word_hashes import WordBlock, word_blocks

FIGURES = ("words", "word_length", "capitals", "digits", "symbols", "exclamations", "lines", "new_words", "new_runs")
BINS = 12
_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>{}[]~^=_\\/@+"))


def _distinct(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return np.array([len(np.unique(values[a:b])) for a, b in zip(bounds[:-1], bounds[1:], strict=True)])


def _figures(block: WordBlock) -> np.ndarray:
    """One row of figures for each text; shares of an empty text are zero."""
    words, runs_bounds = block.counts, block.shingles(3)

    def total(chosen: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate(([0], np.cumsum(chosen)))[block.byte_starts])

    data = block.data
    letters = np.maximum(total((data > 32) & ((data & 0xC0) != 0x80)), 1)
    some = np.maximum(words, 1)
    runs, bounds = runs_bounds
    return np.column_stack([
        np.log1p(words), letters / some, total((data >= 65) & (data <= 90)) / letters, total((data >= 48) & (data <= 57)) / letters,
        total(_SYMBOLS[data]) / letters, total((data == 33) | (data == 63)) / letters, total(data == 10) / some,
        _distinct(block.hashes, block.row_starts) / some ** 0.8, _distinct(runs, bounds) / np.maximum(np.diff(bounds), 1),
    ])


@dataclass
class QualityModel:
    cuts: np.ndarray     # figures x (bins - 1)
    weights: np.ndarray  # figures x bins
    bias: float
    class_prior: float

    def logits(self, figures: np.ndarray) -> np.ndarray:
        return self.bias + sum(self.weights[k][np.searchsorted(self.cuts[k], figures[:, k])] for k in range(len(self.cuts)))


def _descend(bins: np.ndarray, good: np.ndarray, prior: float | None, steps: int, rate: float, decay: float) -> tuple[np.ndarray, float]:
    """Adam on the non-negative risk; without a prior, on the plain loss of good against unlabelled."""
    figures = bins.shape[1]
    codes = bins + np.arange(figures) * BINS
    w = np.zeros(figures * BINS + 1)
    first, second = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, steps + 1):
        logits = w[-1] + w[codes].sum(axis=1)
        p = 1 / (1 + np.exp(-np.clip(logits, -35, 35)))
        pull = np.zeros(len(p))
        if prior is None:
            pull[good] = (p[good] - 1) / good.sum()
            pull[~good] = p[~good] / (~good).sum()
        else:
            loss = np.logaddexp(0, logits)
            bad = np.where(good, -prior / good.sum(), 1 / (~good).sum())  # weights of the estimated risk of bad documents
            if (loss * bad).sum() >= 0:
                pull = p * bad
                pull[good] += prior * (p[good] - 1) / good.sum()
            else:
                pull = -p * bad
        slope = np.append(np.bincount(codes.ravel(), np.repeat(pull, figures), figures * BINS), pull.sum()) + decay * w
        slope[-1] -= decay * w[-1]
        first, second = 0.9 * first + 0.1 * slope, 0.999 * second + 0.001 * slope ** 2
        w -= rate * first / (1 - 0.9 ** step) / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-8)
    return w[:-1].reshape(figures, BINS), float(w[-1])


def estimated_prior(bins: np.ndarray, good: np.ndarray) -> float:
    """Share of good documents among the unlabelled ones.

    Above the median score of the trusted documents there are hardly any bad ones, so the
    unlabelled documents exceed it as much more rarely as good ones are rare among them.
    Each half of the sample is judged by a classifier fitted on the other half; on its own
    half it would tell the two kinds apart where there is no difference.
    """
    shares = []
    for half in (0, 1):
        own = np.arange(len(good)) % 2 == half
        if not good[own].any() or good[own].all() or not good[~own].any() or good[~own].all():
            return 0.5
        weights, bias = _descend(bins[~own], good[~own], None, 300, 0.05, 1e-2)
        scores = bias + sum(weights[k][bins[own, k]] for k in range(bins.shape[1]))
        middle = np.median(scores[good[own]])
        tail = lambda x: (x > middle).mean() + (x == middle).mean() / 2
        shares.append(tail(scores[~good[own]]) / tail(scores[good[own]]))
    return float(np.clip(np.mean(shares), 0.05, 0.98))


def fit_quality(documents: DataFrame, trusted: Column, text_column: str = "text", id_column: str = "doc_id",
                class_prior: float | None = None, per_class: int = 20_000) -> QualityModel:
    """Learn from about ``per_class`` trusted and as many other documents at most, on whole texts.

    The class prior is estimated unless it is given.  Without documents of both kinds there
    is nothing to learn, and every text gets the score 0.5.
    """
    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"),
                            F.coalesce(trusted, F.lit(False)).alias("good")).where("text is not null")
    rows = at_most(rows, per_class, "id", "good")

    def measure(batches):
        for batch in batches:
            table = np.concatenate([_figures(b) for b in word_blocks(batch.column("text"))] or [np.zeros((0, len(FIGURES)))])
            yield pa.record_batch([batch.column("id"), batch.column("good"), *[pa.array(x) for x in table.T.astype(np.float64)]],
                                  names=["id", "good", *FIGURES])

    schema = "id long, good boolean, " + ", ".join(f"{name} double" for name in FIGURES)
    sample = rows.mapInArrow(measure, schema).toArrow().to_pandas().sort_values("id")
    good, table = sample["good"].to_numpy(dtype=bool), sample[list(FIGURES)].to_numpy()
    if not good.any() or good.all():
        return QualityModel(np.zeros((len(FIGURES), BINS - 1)), np.zeros((len(FIGURES), BINS)), 0.0, 0.5)
    cuts = np.quantile(table[~good], np.linspace(0, 1, BINS + 1)[1:-1], axis=0).T
    bins = np.column_stack([np.searchsorted(cuts[k], table[:, k]) for k in range(len(FIGURES))])
    if class_prior is None:
        class_prior = estimated_prior(bins, good)
    return QualityModel(cuts, *_descend(bins, good, class_prior, 600, 0.05, 1e-4), class_prior)


def quality_of(documents: DataFrame, text: Column, model: QualityModel) -> Column:
    """The probability that a text is good; a null text counts as an empty one."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def score(texts: pa.Array) -> pa.Array:
        logits = [shared.value.logits(_figures(block)) for block in word_blocks(texts)]
        return pa.array(1 / (1 + np.exp(-np.clip(np.concatenate(logits or [np.zeros(0)]), -35, 35))))

    return F.arrow_udf(score, "double")(text)
