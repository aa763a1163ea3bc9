"""Small invented corpora for the tests: random words, with copies and odd rows."""

import random
import re

SPACES = r"[\x20\x09-\x0D]+"
DOCUMENT = "doc_id long, text string, id string, doc string, n int, same string"  # with names that operators use themselves


def words_of(text):
    return [w for w in re.split(SPACES, text or "") if w]


def lower(text):
    """A-Z only, as the operators do."""
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def sentence(rng, count, vocabulary=3000):
    return " ".join(f"w{int(rng.paretovariate(0.6)) % vocabulary}" for _ in range(count))


def changed(rng, text, edits):
    """The text with some words replaced by new ones; line feeds stay."""
    parts = re.split(r"([ \n])", text)
    for _ in range(edits):
        parts[2 * rng.randrange(len(parts) // 2 + 1)] = f"new{rng.randrange(10**6)}"
    return "".join(parts)


def table(spark, rows):
    return spark.createDataFrame([(i, t, "x", "y", 1, "z") for i, t in rows], DOCUMENT)


def components(ids, links):
    """Least id that each id reaches."""
    root = {i: i for i in ids}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {i: find(i) for i in ids}
