"""Similarity joins and passage search against plain comparisons of all pairs."""

import random
from itertools import combinations

import pytest

from brewstream.llm.line_dedup import drop_repeated_lines
from brewstream.llm.ngram_join import ngram_components
from brewstream.llm.repeated_passages import repeated_passages
from tests.llm.texts import changed, components, lower, sentence, table, words_of


def _shingles(text, size):
    words = tuple(words_of(lower(text)))
    if len(words) < size:
        return {words} if words else set()
    return {words[i:i + size] for i in range(len(words) - size + 1)}


def _near_copies(rng):
    """Groups of near copies around the threshold, chains of them, and odd rows."""
    texts = [None, "", " \n\t", "one", "One", "two words", "two words", "w1 w2 w3 w4", "w1 w2 w3 w4 w5"]
    for _ in range(12):
        base = sentence(rng, rng.choice([8, 30, 90, 200]))
        texts += [base, base.upper() if rng.random() < 0.3 else base]
        for _ in range(rng.randrange(6)):
            base = changed(rng, base, rng.randrange(1, 4))
            texts.append(base)
    base = sentence(rng, 60)
    texts += [changed(rng, base, 1) for _ in range(40)]
    rng.shuffle(texts)
    return [(7 * i - 50, t) for i, t in enumerate(texts)]


@pytest.mark.parametrize(("size", "threshold", "share"), [(4, "0.85", (85, 100)), (5, "0.8", (80, 100))])
def test_ngram_components_equal_all_pairs(spark, size, threshold, share):
    rows = _near_copies(random.Random(size))
    sets = {i: _shingles(t, size) for i, t in rows}
    links = [(a, b) for a, b in combinations(sets, 2)
             if sets[a] and sets[b] and share[1] * len(sets[a] & sets[b]) >= share[0] * len(sets[a] | sets[b])]
    expected = {i: (len(sets[i]), group) for i, group in components(sets, links).items()}
    got = ngram_components(table(spark, rows), size=size, threshold=threshold).collect()
    assert len(got) == len(rows)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == expected


def test_ngram_components_of_odd_tables(spark):
    assert ngram_components(table(spark, [])).count() == 0
    got = ngram_components(table(spark, [(None, "a b c d e f"), (3, "a b c d e f"), (3, "a b c d e f"), (9, "A b c d e f")]))
    assert sorted((r.doc_id or 0, r.n_shingles) for r in got.collect()) == [(0, 2), (3, 2), (3, 2), (9, 2)]
    assert {r.component_id for r in got.where("doc_id is not null").collect()} == {3}


def _without_repeats(rows):
    """Each line against all earlier ones."""
    seen, result = [], {}
    for i, text in sorted(rows):
        kept = []
        for line in (text or "").split("\n"):
            words = set(words_of(lower(line)))
            if not words or not any(5 * len(words & s) >= 4 * len(words | s) for s in seen):
                kept.append(line)
            if words:
                seen.append(words)
        result[i] = None if text is None else "\n".join(kept)
    return result


def test_line_dedup_equals_all_pairs(spark):
    rng = random.Random(5)
    pool = [sentence(rng, rng.choice([1, 3, 5, 9, 20, 80])) for _ in range(60)] + ["", "  ", "terms apply", "Terms apply"]
    hot = sentence(rng, 12)
    rows = [(-4, None), (-3, ""), (-2, "\n\n"), (-1, hot)]
    for i in range(70):
        lines = [changed(rng, x, rng.randrange(3)) if x.strip() else x for x in rng.choices(pool, k=rng.randrange(1, 9))]
        rows.append((i, "\n".join([*lines, changed(rng, hot, rng.randrange(1, 3))])))
    got = drop_repeated_lines(table(spark, rows)).collect()
    assert {r.doc_id: r.text for r in got} == _without_repeats(rows)
    lines = lambda t: 0 if t is None else t.count("\n") + 1
    before = dict(rows)
    assert all(lines(before[r.doc_id]) - lines(r.text) in (r.removed_lines, r.removed_lines - 1) for r in got)


def test_line_dedup_of_odd_tables(spark):
    assert drop_repeated_lines(table(spark, [])).count() == 0
    got = drop_repeated_lines(table(spark, [(None, "a b\na b"), (1, "a b\na b"), (1, "a b\na b"), (2, "b a")]))
    assert got.columns == ["doc_id", "text", "id", "doc", "n", "same", "removed_lines"]
    assert sorted(((r.doc_id or 0), r.text) for r in got.collect()) == [(0, "a b\na b"), (1, "a b"), (1, "a b"), (2, "")]


def _shared_characters(rows, size):
    """Characters of each text that lie in a run of words that another text has too."""
    where = {}
    for i, text in rows:
        words = words_of(lower(text))
        for k in range(len(words) - size + 1):
            where.setdefault(tuple(words[k:k + size]), set()).add(i)
    result = {}
    for i, text in rows:
        words, at, spans = words_of(text), 0, []
        for w in words:
            at = text.index(w, at)
            spans.append((at, at + len(w)))
            at += len(w)
        covered = set()
        for k in range(len(words) - size + 1):
            if len(where[tuple(words_of(lower(" ".join(words[k:k + size]))))]) > 1:
                covered |= set(range(spans[k][0], spans[k + size - 1][1]))
        if covered:
            result[i] = covered
    return result


def test_repeated_passages_equal_all_runs(spark):
    rng = random.Random(8)
    passages = [sentence(rng, n) for n in (49, 50, 51, 70, 200)]
    rows = [(0, None), (1, ""), (2, "é " * 60), (3, "ü  é\n" + "é " * 55), (4, passages[3]), (5, passages[3].upper())]
    for i in range(6, 40):
        rows.append((i, "\n".join([sentence(rng, rng.randrange(1, 90)) + "ß ", rng.choice(passages), " ñ" + sentence(rng, 30)])))
    got = {}
    for r in repeated_passages(table(spark, rows)).collect():
        got.setdefault(r.doc_id, set()).update(range(r.start, r.end))
    assert got == _shared_characters(rows, 50)


def test_repeated_passages_of_odd_tables(spark):
    assert repeated_passages(table(spark, [])).count() == 0
    text = sentence(random.Random(1), 60)
    assert repeated_passages(table(spark, [(1, text), (1, text), (None, text)])).count() == 0
    with pytest.raises(ValueError, match="least_words"):
        repeated_passages(table(spark, []), least_words=20)
