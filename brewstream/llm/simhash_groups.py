"""Near-duplicate documents by SimHash fingerprints that differ in at most two of 64 bits.

A fingerprint is cut into two halves of 32 bits.  Of two fingerprints within two bits of each
other, one half is equal or each half differs by a single bit.  So every distinct fingerprint
is indexed under each half as it is and under each half with one bit left out, an equality join
on these signatures meets all such pairs, and the bits of each pair are counted.

A group of near copies can crowd a signature with fingerprints, whose pairs would grow with the
square of the group.  Where that costs more, bits of the other half are left out as well, until
all fingerprints under one signature lie within two bits of each other: at most four do, and
they are linked without any comparison.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from brewstream.llm.components import connected_components
from brewstream.llm.storage import stored

HALF = 32
SLOTS = HALF + 1     # of each half: without bit 0 to 31, and whole
_HASHED_AT_ONCE = 1 << 16
_FOLDED = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t\n\v\f\r", b"abcdefghijklmnopqrstuvwxyz     ")


def word_runs(text: bytes, size: int) -> Iterator[list[bytes]]:
    """All runs of ``size`` words, joined by single spaces with A-Z in lower case, some at a time.

    A shorter text is one run; one without words has none.
    """
    data = np.frombuffer(text.translate(_FOLDED), dtype=np.uint8)
    solid = data != ord(" ")
    after_word = np.concatenate(([False], solid[:-1]))
    text = data[solid | after_word].tobytes().rstrip(b" ")
    if not text:
        return
    gaps = np.flatnonzero(np.frombuffer(text, dtype=np.uint8) == ord(" "))
    starts, ends = np.concatenate(([0], gaps + 1)), np.concatenate((gaps, [len(text)]))
    skip = min(size, len(starts)) - 1
    starts, ends = starts[:len(starts) - skip], ends[skip:]
    for i in range(0, len(starts), _HASHED_AT_ONCE):
        yield [text[a:b] for a, b in zip(starts[i:i + _HASHED_AT_ONCE].tolist(), ends[i:i + _HASHED_AT_ONCE].tolist(), strict=True)]


def simhash(text: bytes | None, size: int = 5) -> int:
    """The 64 bits that are set in more than half of the hashes of the text's word runs, as a signed number."""
    ones, total = np.zeros(64, dtype=np.int64), 0
    for runs in word_runs(text or b"", size):
        hashes = np.frombuffer(b"".join([xxh64_digest(run, 42) for run in runs]), dtype=np.uint8).reshape(-1, 8)
        ones += np.unpackbits(hashes, axis=1).sum(axis=0, dtype=np.int64)
        total += len(runs)
    return int.from_bytes(np.packbits(2 * ones > total).tobytes(), "big", signed=True)


def _fingerprints(documents: DataFrame, size: int) -> DataFrame:
    def sign(batches):
        for batch in batches:
            texts = batch.column("text").cast(pa.binary())
            yield pa.record_batch([batch.column("id"), pa.array([simhash(t.as_py(), size) for t in texts], pa.int64())],
                                  names=["id", "fingerprint"])

    return documents.mapInArrow(sign, "id long, fingerprint long")


def near_pairs(nodes: DataFrame) -> DataFrame:
    """Links ``(a, b)`` that connect all nodes whose fingerprints differ in at most two bits.

    ``nodes`` has ``node`` and distinct values of ``fingerprint``, both long.
    """
    halves = ["shiftrightunsigned(fingerprint, 32)", "fingerprint & 4294967295L"]
    slots = nodes.select("*", F.explode(F.sequence(F.lit(0), F.lit(2 * SLOTS - 1))).alias("slot"))
    signed = slots.selectExpr(
        "node", "fingerprint", f"slot % {SLOTS} AS bit",
        f"IF(slot < {SLOTS}, {halves[0]}, {halves[1]}) AS half", f"IF(slot < {SLOTS}, {halves[1]}, {halves[0]}) AS other", "slot",
    ).selectExpr("node", "fingerprint", "other", f"bit = {HALF} AS whole",
                 f"IF(bit = {HALF}, 0L, shiftrightunsigned(half, bit) & 1L) AS value",
                 f"shiftleft(slot + 0L, 32) | IF(bit = {HALF}, half, half & ~shiftleft(1L, bit)) AS signature")
    # Few signatures meet another one.  They are written first, so that the join knows their size and sends them to the others.
    met = stored(signed.groupBy("signature", "whole").agg(F.count("*").alias("n"), F.sum("value").alias("ones")).selectExpr(
        "signature", "IF(whole, n * (n - 1) / 2, ones * (n - ones)) AS pairs", f"n * IF(whole, {HALF * (HALF - 1) // 2}, {HALF}) AS variants",
    ).where("pairs > 0").selectExpr("signature", "pairs > variants AS crowded"), "met-signatures")
    shared = stored(signed.join(met, "signature"), "signatures")

    few = shared.where("not crowded")
    a = few.selectExpr("signature", "whole", "node AS a", "fingerprint AS x", "value AS u")
    b = few.selectExpr("signature", "node AS b", "fingerprint AS y", "value AS v")
    compared = (a.join(b, "signature").where("IF(whole, x < y, u < v)")
                .where(F.bit_count(F.col("x").bitwiseXOR(F.col("y"))) <= 2).select("a", "b"))

    # A whole half leaves two bits of the other one open, a half without one bit a single one.
    open_bits = F.expr(f"""IF(whole, flatten(transform(sequence(1, {HALF - 1}), i -> transform(sequence(0, i - 1), j -> shiftleft(1L, i) | shiftleft(1L, j)))),
                              transform(sequence(0, {HALF - 1}), i -> shiftleft(1L, i)))""")
    close = (shared.where("crowded").select("signature", "node", "other", F.explode(open_bits).alias("open"))
             .groupBy("signature", "open", F.expr("other & ~open").alias("rest"))
             .agg(F.collect_set("node").alias("close")).where("size(close) > 1"))  # four at most
    linked = close.select(F.array_min("close").alias("a"), F.explode("close").alias("b")).where("a < b")
    return compared.union(linked).distinct()


def simhash_groups(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", size: int = 5) -> DataFrame:
    """Fingerprint and near-duplicate group of every document: ``(id_column, fingerprint, component_id)``.

    ``fingerprint`` has 16 hexadecimal digits; ``component_id`` is the least id that the document
    reaches over links, its own included.  Runs have ``size`` words, repeats count each time, and a
    shorter text is one run.  Null and empty texts, and those without words, have fingerprint zero
    and link like any other.  Texts are read whole, however long.  Repeated rows come back as often
    as they occur, rows without an id get no group, and an empty table gives no rows.
    """
    texts = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    signed = stored(_fingerprints(texts, size), "fingerprints")
    same = stored(signed.groupBy("fingerprint").agg(F.min("id").alias("node"), F.count("*").alias("copies")), "distinct-fingerprints")
    groups = connected_components(near_pairs(same.where("node is not null").select("node", "fingerprint")))
    of_fingerprint = same.join(groups.withColumnRenamed("id", "node"), "node", "left").select(
        "fingerprint", "copies", F.coalesce("component", "node").alias("component_id"))
    # Fewer than 1,000 fingerprints can each belong to over a thousandth of all documents.
    frequent = F.col("copies") * 1000 > signed.count()
    hot = F.broadcast(of_fingerprint.where(frequent).drop("copies"))
    members = signed.join(hot, "fingerprint").unionByName(
        signed.join(hot.select("fingerprint"), "fingerprint", "left_anti").join(of_fingerprint.where(~frequent).drop("copies"), "fingerprint"))
    return members.select(F.col("id").alias(id_column), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                          F.when(F.col("id").isNotNull(), F.col("component_id")).alias("component_id"))
