"""SimHash groups and k-means clusters against plain comparisons of everything with everything."""

import hashlib
import math
import random
from itertools import combinations

import numpy as np
import xxhash

from brewstream.llm.centroid_clusters import cluster_vectors
from brewstream.llm.queries import vector_clusters
from brewstream.llm.simhash_groups import near_pairs, simhash_groups
from tests.llm.texts import changed, components, lower, sentence, table, words_of


def _close(values):
    return components(list(values), [(a, b) for a, b in combinations(values, 2) if (values[a] ^ values[b]).bit_count() <= 2])


def _fingerprint(text, size):
    words = words_of(lower(text))
    runs = [" ".join(words[i:i + size]) for i in range(max(len(words) - size + 1, min(len(words), 1)))]
    hashes = [xxhash.xxh64_intdigest(run.encode(), 42) for run in runs]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_simhash_groups_equal_all_pairs(spark):
    rng = random.Random(6)
    texts = [None, "", " \n", "one", "One", "two words", "two\x0b\x0cwords ", "Ünïcode 🙂 text here too", "word " * 300_000]
    for _ in range(25):
        base = sentence(rng, rng.choice([5, 60, 400]))
        texts += [base, base, *[changed(rng, base, 1) for _ in range(5)]]
    rows = [(3 * i - 20, text) for i, text in enumerate(texts)]
    prints = {i: _fingerprint(text, 3) for i, text in rows}
    groups = _close(prints)
    got = simhash_groups(table(spark, [*rows, rows[7], (None, "one")]), size=3).collect()
    assert len(got) == len(rows) + 2
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in got if r.doc_id is not None} == {
        i: (f"{prints[i]:016x}", groups[i]) for i in prints}
    assert [r.component_id for r in got if r.doc_id is None] == [None]
    assert simhash_groups(table(spark, [])).count() == 0


def test_crowded_halves_lose_no_link(spark):
    rng = random.Random(1)
    for side in (0, 32):  # most fingerprints share the other half
        base, values = rng.getrandbits(64), set()
        while len(values) < 2500:
            value = base if rng.random() < 0.95 else rng.getrandbits(64)
            for _ in range(rng.randrange(6)):
                value ^= 1 << (side + rng.randrange(32))
            values.add(value ^ (1 << rng.randrange(64) if rng.random() < 0.3 else 0))
        values = dict(enumerate(values))
        nodes = spark.createDataFrame([(i, v - (v >> 63 << 64)) for i, v in values.items()], "node long, fingerprint long")
        links = [(r.a, r.b) for r in near_pairs(nodes).collect()]
        assert all((values[a] ^ values[b]).bit_count() <= 2 for a, b in links)
        assert components(list(values), links) == _close(values)


VECTORS = "vec_id long, embedding array<double>, cluster string, id int"  # with names that the operator uses itself


def _clusters(rows, k, rounds):
    points = np.array([[math.floor(1024 * x) for x in vector] for _, vector in rows])
    first = sorted(range(len(rows)), key=lambda i: hashlib.sha256(f"3:{rows[i][0]}".encode()).hexdigest())[:k]
    centroids = points[first]
    for step in range(rounds + 1):
        apart = ((points[:, None] - centroids[None]) ** 2).sum(-1)
        nearest = apart.argmin(1)
        if step < rounds:
            for c in set(nearest.tolist()):
                centroids[c] = points[nearest == c].sum(0) // (nearest == c).sum()
    return {row[0]: (int(c), int(d)) for row, c, d in zip(rows, nearest, apart.min(1), strict=True)}, centroids.tolist()


def test_clusters_equal_comparisons_with_all_centroids(spark):
    rng = random.Random(8)
    middles = [[rng.uniform(-2, 2) for _ in range(5)] for _ in range(9)]
    rows = [(i, [x + rng.gauss(0, 0.4) for x in rng.choice(middles)]) for i in range(600)]
    rows += [(1000 + i, [rng.randrange(-2, 3) / 1024 for _ in range(5)]) for i in range(200)]  # many ties and equal vectors
    unusable = [(7000, None), (7001, [1.0]), (7002, [1.0, 2.0, None, 0.0, 0.0]), (7003, [float("nan")] * 5), (7004, [float("inf")] * 5),
                (7005, [1e300] * 5), (None, [0.0] * 5)]
    vectors = spark.createDataFrame([(i, v, "x", 1) for i, v in rows + unusable], VECTORS)
    for k, rounds in ((1, 2), (8, 10), (40, 6), (5, 0)):
        members, centroids = cluster_vectors(vectors, k, rounds, size=5)
        expected, places = _clusters(rows, k, rounds)
        assert {r.vec_id: (r.cluster, r.distance) for r in members.collect()} == expected
        assert [r.centroid for r in centroids.orderBy("cluster").collect()] == places


def test_few_or_no_vectors(spark):
    two = spark.createDataFrame([(1, [0.5], "x", 1), (2, [0.5], "x", 1)], VECTORS)
    assert sorted(tuple(r) for r in cluster_vectors(two, size=1)[0].collect()) == [(1, 0, 0), (2, 0, 0)]
    assert [x.count() for x in cluster_vectors(two, size=3)] == [0, 0]


def test_inertia_adds_up_and_centroids_are_named(spark, small_dir):
    rows = vector_clusters(spark, small_dir).collect()
    table_rows = spark.read.parquet(f"{small_dir}/embeddings.parquet").collect()
    expected, places = _clusters([(r.vec_id, r.embedding) for r in table_rows], 8, 10)
    assert {r.vec_id: (r.cluster, r.distance) for r in rows} == expected
    for r in rows:
        assert r.inertia == sum(d for _, d in expected.values())
        assert r.cluster_inertia == sum(d for c, d in expected.values() if c == r.cluster)
        assert r.centroid_sha256 == hashlib.sha256(",".join(map(str, places[r.cluster])).encode()).hexdigest()
