"""Near-duplicate documents: an exact Jaccard join on sets of word n-grams.

Two documents link when the Jaccard similarity of their sets of distinct word n-grams reaches
the threshold.  Two sets that similar share one of their rarest n-grams, so:

1. n-grams are counted over the whole corpus, and each set is ordered rare-first;
2. the first ``size - ceil(threshold * size) + 1`` n-grams of each set, its prefix, are joined;
3. length, positional and suffix filters drop pairs that cannot reach the threshold;
4. each pair that remains is verified once, on the whole texts.

Documents with equal text are one node.  A group of near copies would put all of its pairs
into step 2, so it runs twice: first each document meets only the least document under each
shared n-gram, and the links found there form groups; then every pair whose documents are
still in different groups is joined.  No link between groups is lost and none inside a group
is looked for, because the result, the connected component, doesn't depend on it.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brewstream.llm.components import connected_components
from brewstream.llm.rarity import rare_first, rarity_order
from brewstream.llm.storage import stored
from brewstream.llm.word_hashes import word_blocks

PROFILE = 64  # parts of the hash space that the suffix filter counts


def _needed(total: int | np.ndarray, threshold: Fraction) -> int | np.ndarray:
    """Least overlap at which two sets with ``total`` elements together reach the threshold."""
    up, down = threshold.numerator, threshold.numerator + threshold.denominator
    return -(-total * up // down)


def _needed_column(total, threshold: Fraction):
    """``_needed`` in whole numbers as a column expression."""
    up, down = threshold.numerator, threshold.numerator + threshold.denominator
    return F.expr(f"({total}) * {up}L + {down - 1}L").cast("long") / F.lit(down)


def _signatures(texts: DataFrame, size: int, threshold: Fraction) -> DataFrame:
    """Set size, rare-first prefix and profile of each row of ``(id, same, text)``."""
    ranks = rarity_order(texts.select("text"), lambda column: (b.shingles(size)[0] for b in word_blocks(column)))

    def sign(batches):
        for batch in batches:
            counts, prefixes, profiles = [], [], []
            for block in word_blocks(batch.column("text")):
                runs, bounds = block.shingles(size)
                runs = rare_first(runs, ranks.value)
                for a, b in zip(bounds[:-1], bounds[1:], strict=True):
                    grams = np.unique(runs[a:b])
                    n = len(grams)
                    keep = n - -(-n * threshold.numerator // threshold.denominator) + 1 if n else 0
                    counts.append(n)
                    prefixes.append(grams[:keep].view(np.int64))
                    parts = np.bincount((grams % np.uint64(PROFILE)).astype(np.int64), minlength=PROFILE)
                    profiles.append(np.minimum(parts, 32767).astype(np.int16))
            yield pa.record_batch([
                batch.column("id"), batch.column("same"), pa.array(counts, pa.int32()),
                _lists(prefixes, pa.int64()), _lists(profiles, pa.int16()),
            ], names=["id", "same", "n", "prefix", "profile"])

    return texts.mapInArrow(sign, "id long, same long, n int, prefix array<long>, profile array<short>")


def _lists(arrays: list[np.ndarray], kind: pa.DataType) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, arrays)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(arrays) if arrays else [], kind))


def _verified(pairs: DataFrame, texts: DataFrame, size: int, threshold: Fraction) -> DataFrame:
    """The pairs ``(a, b)`` of document ids whose n-gram sets reach the threshold."""

    def sets(column):
        for block in word_blocks(column):
            runs, bounds = block.shingles(size)
            for a, b in zip(bounds[:-1], bounds[1:], strict=True):
                yield np.unique(runs[a:b])

    def verify(batches):
        for batch in batches:
            similar = []
            for x, y in zip(sets(batch.column("text_a")), sets(batch.column("text_b")), strict=True):
                both = len(np.intersect1d(x, y, assume_unique=True))
                similar.append(both >= _needed(len(x) + len(y), threshold))
            yield batch.select(["a", "b"]).filter(pa.array(similar, pa.bool_()))

    left = texts.select(F.col("id").alias("a"), F.col("text").alias("text_a"))
    right = texts.select(F.col("id").alias("b"), F.col("text").alias("text_b"))
    return pairs.select("a", "b").join(left, "a").join(right, "b").mapInArrow(verify, "a long, b long")


def ngram_components(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                     size: int = 5, threshold: str = "0.8") -> DataFrame:
    """The near-duplicate group of every document: ``(id_column, n_shingles, component_id)``.

    ``component_id`` is the least id that the document reaches over links, its own included.
    Words are runs of non-space characters with A-Z in lower case.  A text with fewer than
    ``size`` words is one n-gram; a null text, or one without words, has none and links with
    nothing.  Rows without an id get no group; repeated rows are returned as often as they
    occur.  ``threshold`` is a decimal text, so that comparisons are exact.
    """
    limit = Fraction(threshold)
    texts = documents.select(F.col(id_column).cast("long").alias("id"), F.xxhash64(text_column).alias("same"),
                             F.col(text_column).alias("text"))
    signed = stored(_signatures(texts, size, limit), "signatures")
    copies = signed.where("n > 0 and id is not null").groupBy("same").agg(F.min("id").alias("doc"))
    nodes = signed.select("id", "n", "prefix", "profile").join(copies.select(F.col("doc").alias("id")), "id", "left_semi")
    grams = nodes.select("id", "n", F.posexplode("prefix").alias("place", "gram"))
    least = grams.groupBy("gram").agg(F.min("id").alias("least"), F.max("id").alias("most")).where("least < most")
    shared = stored(grams.join(least.select("gram", "least"), "gram"), "shared-grams")
    profiles = nodes.select("id", "profile")

    def possible(pairs: DataFrame) -> DataFrame:
        """Distinct pairs that pass the length, positional and suffix filters."""
        need = _needed_column("na + nb", limit)
        pairs = (pairs.where(F.least("na", "nb") >= F.floor(need))
                 .where(F.least(F.expr("na - pa"), F.expr("nb - pb")) >= F.floor(need))
                 .select("a", "b", "na", "nb").distinct())
        apart = F.aggregate(F.zip_with("x", "y", lambda x, y: F.abs(x.cast("int") - y)), F.lit(0), lambda s, d: s + d)
        return (pairs.join(profiles.select(F.col("id").alias("a"), F.col("profile").alias("x")), "a")
                .join(profiles.select(F.col("id").alias("b"), F.col("profile").alias("y")), "b")
                .where(apart <= F.expr("na + nb") - 2 * F.floor(need)).select("a", "b").distinct())

    one = shared.select("gram", F.col("id").alias("b"), F.col("n").alias("nb"), F.col("place").alias("pb"), "least")
    heads = shared.where("id = least").select("gram", F.col("id").alias("a"), F.col("n").alias("na"), F.col("place").alias("pa"))
    first = stored(_verified(possible(one.where("b > least").join(heads, "gram")), texts, size, limit), "links")
    groups = connected_components(first)

    grouped = (shared.drop("least").join(groups, "id", "left")
               .select("gram", "id", "n", "place", F.coalesce("component", "id").alias("group")))
    open_grams = grouped.groupBy("gram").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low < high")
    rest = stored(grouped.join(open_grams.select("gram"), "gram", "left_semi"), "open-grams")
    side = lambda s: rest.select("gram", F.col("id").alias(s), F.col("n").alias(f"n{s}"), F.col("place").alias(f"p{s}"),
                                 F.col("group").alias(f"g{s}"))
    across = side("a").join(side("b"), "gram").where("ga < gb")
    second = _verified(stored(possible(across), "pairs"), texts, size, limit)
    groups = connected_components(first.union(second))

    members = signed.select("id", "same", "n").join(copies, "same", "left").join(
        groups.withColumnRenamed("id", "doc"), "doc", "left")
    return members.select(F.col("id").alias(id_column), F.col("n").cast("long").alias("n_shingles"),
                          F.when(F.col("n") > 0, F.coalesce("component", "doc")).otherwise(F.col("id")).alias("component_id"))
