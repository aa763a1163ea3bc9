"""Held-out accuracy of the trained models and the search for benchmark items, on invented texts."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from brewstream.llm.decontamination import common_subsequence, contaminated, index_benchmark, latent_space
from brewstream.llm.language_id import fit_languages, language_of
from brewstream.llm.quality_classifier import fit_quality, quality_of
from brewstream.llm.toxicity import fit_toxicity, toxicity_of
from tests.llm.texts import changed, sentence, table

SYLLABLES = {"en": "the th ing er and on wh".split(), "de": "sch ein ung der ö ß ver".split(), "fr": "eau é ent ou ç la qu".split()}
ODD = [(-1, None), (-2, ""), (-3, "12 !? 3"), (-4, " \n")]


def _speech(rng, lang, words):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randrange(1, 4))) for _ in range(words))


def test_languages_of_unseen_texts(spark):
    rng = random.Random(1)
    rows = [(i, _speech(rng, lang, rng.randrange(5, 80))) for i, lang in enumerate(list(SYLLABLES) * 60)]
    langs = F.when(F.col("doc_id") >= 0, F.element_at(F.array(*map(F.lit, SYLLABLES)), (F.col("doc_id") % 3 + 1).cast("int")))
    documents = table(spark, rows + ODD).withColumn("lang", langs)
    model = fit_languages(documents.where("doc_id % 2 = 0"))
    got = documents.select("doc_id", "lang", language_of(documents, F.col("text"), model).alias("found")).collect()
    assert all(r.found.lang == r.lang and r.found.score > 0.9 for r in got if r.doc_id >= 0)
    assert {(r.found.lang, r.found.score) for r in got if r.doc_id < 0} == {("und", 0.0)}
    nothing = fit_languages(documents.where("false"))
    assert documents.select(language_of(documents, F.col("text"), nothing)["lang"].alias("x")).distinct().collect() == [("und",)]


def _area(scores, labels):
    """Chance that a positive example scores above a negative one."""
    good = [s for s, x in zip(scores, labels) if x]
    bad = [s for s, x in zip(scores, labels) if not x]
    return sum((g > b) + (g == b) / 2 for g in good for b in bad) / (len(good) * len(bad))


def test_quality_learned_from_trusted_and_unlabelled_texts(spark):
    rng = random.Random(4)
    good = lambda: _speech(rng, "en", rng.randrange(60, 200)).capitalize() + "."
    bad = lambda: " ".join(rng.choices(["BUY", "now!!!", "$$$", "click", "FREE", "77"], k=rng.randrange(5, 200)))
    rows = [(i, good() if i % 3 else bad()) for i in range(600)]
    documents = table(spark, rows + ODD)
    trusted = (F.col("doc_id") % 3 > 0) & (F.col("doc_id") % 5 == 0)
    model = fit_quality(documents.where("doc_id < 400"), trusted)
    assert 0.4 < model.class_prior < 0.8
    got = documents.select("doc_id", quality_of(documents, F.col("text"), model).alias("score")).collect()
    unseen = [r for r in got if r.doc_id >= 400]
    assert _area([r.score for r in unseen], [r.doc_id % 3 > 0 for r in unseen]) > 0.98
    assert all(0 <= r.score <= 1 for r in got) and len(got) == 604
    nothing = fit_quality(documents.where("false"), trusted)
    assert documents.select(quality_of(documents, F.col("text"), nothing).alias("x")).distinct().collect() == [(0.5,)]


def test_toxicity_of_unseen_texts(spark):
    rng = random.Random(6)
    # The rude phrases are made up: w1 and w2 are harmless apart, not as a pair or around one word.
    rude = ["w1 w2", "w1 so w2", "grunk"]
    text = lambda i: f"{sentence(rng, 30)} {rng.choice(rude) if i % 4 == 0 else 'w2 and then w1'} {sentence(rng, 30)}"
    documents = table(spark, [(i, text(i)) for i in range(1200)] + ODD).withColumn("toxic", (F.col("doc_id") % 4 == 0).cast("int"))
    model = fit_toxicity(documents.where("doc_id between 0 and 899"))
    assert 0 < len(model.weights) < 2000
    got = documents.select("doc_id", "toxic", toxicity_of(documents, F.col("text"), model).alias("score")).collect()
    unseen = [r for r in got if r.doc_id >= 900]
    assert _area([r.score for r in unseen], [r.toxic for r in unseen]) > 0.95
    assert len({r.score for r in got if r.doc_id in (-1, -2, -4)}) == 1
    nothing = fit_toxicity(documents.where("false"))
    assert documents.select(toxicity_of(documents, F.col("text"), nothing).alias("x")).distinct().collect() == [(0.5,)]


@pytest.mark.parametrize(("a", "b", "length"), [("abcbdab", "bdcaba", 4), ("abc", "", 0), ("aaa", "aa", 2), ("abc", "xaybzc", 3)])
def test_common_subsequence(a, b, length):
    import numpy as np

    assert common_subsequence(np.array(list(map(ord, a)), dtype=int), np.array(list(map(ord, b)), dtype=int)) == length


def test_benchmark_items_found_also_when_reworded(spark):
    rng = random.Random(9)
    fresh = lambda n: " ".join(f"v{rng.randrange(4000)}" for _ in range(n))
    items = [(i, f"{fresh(rng.randrange(15, 40))}. {fresh(4)}") for i in range(30)]
    benchmark = spark.createDataFrame([*items, (98, None), (99, ""), (None, "x")], "item_id long, text string")
    rows = [(i, fresh(300)) for i in range(100, 300)] + ODD
    for i, text in items:
        rows += [(i, f"{fresh(90)} {text.upper()} {fresh(70)}"), (i + 50, f"{fresh(40)} {changed(rng, text, 2)} {fresh(200)}")]
    documents = table(spark, rows)
    got = contaminated(documents, index_benchmark(documents, benchmark)).collect()
    assert {(r.doc_id, r.item_id) for r in got} == {(i + shift, i) for i, _ in items for shift in (0, 50)}
    assert all(0 <= r.common_share <= 1 for r in got)
    assert contaminated(documents, index_benchmark(documents, benchmark.where("false"))).count() == 0
    nothing = documents.where("false")
    assert contaminated(nothing, index_benchmark(nothing, benchmark)).count() == 0


def test_copies_of_a_large_benchmark_are_all_found(spark):
    rng = random.Random(4)
    fresh = lambda n: " ".join(f"v{rng.randrange(4000)}" for _ in range(n))
    items = [(i, fresh(rng.randrange(25, 60))) for i in range(1000)]
    documents = table(spark, [(i, f"{fresh(50)} {text} {fresh(50)}") for i, text in items])
    got = contaminated(documents, index_benchmark(documents, spark.createDataFrame(items, "item_id long, text string"))).collect()
    assert {i for i, _ in items} <= {r.doc_id for r in got if r.doc_id == r.item_id and r.common_share == 1}


@pytest.mark.parametrize("every", [1, 3])
def test_short_item_found_in_each_of_many_documents(spark, every):
    rng = random.Random(5)
    fresh = lambda n: " ".join(f"v{rng.randrange(4000)}" for _ in range(n))
    item = fresh(16)
    documents = table(spark, [(i, f"{fresh(40)} {item if i % every == 0 else ''} {fresh(40)}") for i in range(600)])
    got = contaminated(documents, index_benchmark(documents, spark.createDataFrame([(1, item)], "item_id long, text string"))).collect()
    assert {r.doc_id for r in got} == set(range(0, 600, every))


def test_partitions_return_only_the_words_of_their_passages(spark, monkeypatch):
    passages = [np.arange(40 * i, 40 * i + 40, dtype=np.uint64) << np.uint64(46) for i in range(32)]  # no word in common
    frame, returned = type(spark.range(1)), []

    def collect(df, original=frame.collect):
        rows = original(df)
        returned.append(sum(len(value) for row in rows for value in row))
        return rows

    monkeypatch.setattr(frame, "collect", collect)
    vocabulary, vectors = latent_space(spark, passages, np.ones(1 << 18, dtype=np.float32), rank=32)
    assert len(vocabulary) == 32 * 40 and np.allclose(vectors.T @ vectors, np.eye(32), atol=1e-5)
    matrix = 8 * len(vocabulary) * 40
    assert matrix < max(returned) < 1.1 * matrix
