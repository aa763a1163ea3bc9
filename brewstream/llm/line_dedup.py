"""Removal of lines that repeat, exactly or nearly, an earlier line of the corpus.

A line's set is its distinct words, A-Z in lower case.  A line goes when the Jaccard
similarity of its set with that of any earlier line reaches the threshold; lines are ordered
by document id, then by place in the text.  The join is exact:

1. words are counted over the corpus and each set is ordered rare-first;
2. lines with equal sets are one entry, held by the earliest of them;
3. entries are joined on the first words of their sets, their prefixes, and pairs must pass
   the length, positional and suffix filters;
4. pairs that remain are verified on their whole sets.

Variants of one line would put all of their pairs into step 3.  So each set first gets
``SAMPLES`` keys, each of two words that its hashes pick, and an entry meets the earliest one
with an equal key.  Similar sets pick the same words more often than not.  Step 3 then looks
for earlier lines only for what this hasn't removed, and variants cost a few pairs each.
"""

from __future__ import annotations

from fractions import Fraction
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brewstream.llm.rarity import rare_first, rarity_order
from brewstream.llm.storage import discard, stored
from brewstream.llm.word_hashes import WordBlock, mixed, word_blocks

WHITE_SPACE = " \t\n\v\f\r"
SAMPLES = 3
BLOCKS = 4   # ranges of words that are joined one after the other, which bounds the shuffled data


def _line_sets(block: WordBlock, ranks: np.ndarray | None = None) -> tuple[np.ndarray, ...]:
    """Row, number in the row, first token and size of each line with words, and all sorted tokens."""
    breaks = np.flatnonzero(block.data == 10)
    row = block.row_of
    passed = np.searchsorted(breaks, block.starts)
    line = passed - np.searchsorted(breaks, block.byte_starts[:-1])[row]
    tokens = block.hashes if ranks is None else rare_first(block.hashes, ranks)
    group = passed + row  # rises by one or more from each line to the next
    order = np.lexsort((tokens, group))
    tokens, group = tokens[order], group[order]
    new = np.ones(len(tokens), dtype=bool)
    new[1:] = (tokens[1:] != tokens[:-1]) | (group[1:] != group[:-1])
    tokens, group, order = tokens[new], group[new], order[new]
    heads = np.flatnonzero(np.concatenate(([True], group[1:] != group[:-1]))) if len(group) else np.zeros(0, np.int64)
    return row[order][heads], line[order][heads], heads, np.diff(np.append(heads, len(tokens))), tokens


def _sketches(spread: np.ndarray, heads: np.ndarray) -> list[np.ndarray]:
    """Four times 64 bits for each set; every word flips one of them."""
    bit, part = np.uint64(1) << (spread >> np.uint64(58)), spread >> np.uint64(40) & np.uint64(3)
    return [np.bitwise_xor.reduceat(np.where(part == k, bit, np.uint64(0)), heads) for k in range(4)]


def _sampled(spread: np.ndarray, heads: np.ndarray) -> np.ndarray:
    """Keys of each set, a row each: two words with the least value under two more hashes."""
    steps = mixed(np.arange(1, 2 * SAMPLES + 1, dtype=np.uint64)) | np.uint64(1)
    least = [np.minimum.reduceat(spread * step, heads) for step in steps]
    return np.column_stack([mixed(a) + b for a, b in zip(least[::2], least[1::2], strict=True)])


def _signatures(texts: DataFrame, threshold: Fraction) -> DataFrame:
    """One row for each line with words: its document, number, set size, rare-first prefix and sketches."""
    ranks = rarity_order(texts.select("text"), lambda column: (b.hashes for b in word_blocks(column)))

    def sign(batches):
        for batch in batches:
            ids = batch.column("doc")
            for block in word_blocks(batch.column("text")):
                row, line, heads, n, tokens = _line_sets(block, ranks.value)
                if not len(heads):
                    continue
                spread = mixed(tokens)
                keep = n - -(-n * threshold.numerator // threshold.denominator) + 1
                place = np.arange(len(tokens)) - np.repeat(heads, n)
                yield pa.record_batch([
                    ids.take(pa.array(row + block.first_row)), pa.array(line, pa.int32()), pa.array(n, pa.int32()),
                    pa.array(np.add.reduceat(spread, heads).view(np.int64)),
                    pa.StructArray.from_arrays([pa.array(x.view(np.int64)) for x in _sketches(spread, heads)], names=list("abcd")),
                    pa.FixedSizeListArray.from_arrays(pa.array(_sampled(spread, heads).ravel().view(np.int64)), SAMPLES).cast(pa.list_(pa.int64())),
                    pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(keep))), pa.int32()),
                                             pa.array(tokens[place < np.repeat(keep, n)].view(np.int64))),
                ], names=["doc", "line", "n", "same", "sketch", "samples", "prefix"])

    return texts.mapInArrow(sign, "doc long, line int, n int, same long, sketch struct<a:long,b:long,c:long,d:long>, samples array<long>, prefix array<long>")


def _needed(total: Column, threshold: Fraction) -> Column:
    """Least overlap at which two sets with ``total`` words together reach the threshold."""
    up, down = threshold.numerator, threshold.numerator + threshold.denominator
    return F.floor((total * up + down - 1) / down)


def _close(x: str, y: str, threshold: Fraction) -> Column:
    """The length and suffix filters for two aliased entries.

    Each word flips one bit of a sketch, so the bits in which two sketches differ are at most
    the words that only one of the lines has.
    """
    total = F.col(f"{x}.n") + F.col(f"{y}.n")
    need = _needed(total, threshold)
    apart = reduce(Column.__add__, [F.bit_count(F.col(f"{x}.sketch.{k}").bitwiseXOR(F.col(f"{y}.sketch.{k}"))) for k in "abcd"])
    return (F.least(f"{x}.n", f"{y}.n") >= need) & (apart <= total - 2 * need)


def _line(side: str) -> Column:
    return F.struct(f"{side}.doc", f"{side}.line")


def _with_partners(entries: DataFrame, threshold: Fraction) -> DataFrame:
    """Entries large enough to be similar to a set of other words: one more word must not part them."""
    return entries.where(F.col("n") * threshold.denominator >= (F.col("n") + 1) * threshold.numerator)


def _pairs_by_sample(entries: DataFrame, threshold: Fraction) -> DataFrame:
    """Each entry with the earliest one that has an equal key, if both pass the filters.

    The keys are taken in turn, so that only one copy of the entries is shuffled at a time.
    """

    def meet(number: int) -> DataFrame:
        keys = _with_partners(entries, threshold).select("doc", "line", "n", "sketch", F.col("samples")[number].alias("key"))
        first = (keys.groupBy("key").agg(F.min(F.struct("doc", "line", "n", "sketch")).alias("first"), F.count("*").alias("lines"))
                 .where("lines > 1").select("key", "first.*"))
        pairs = first.alias("a").join(keys.alias("b"), "key").where((_line("a") < _line("b")) & _close("a", "b", threshold))
        return stored(pairs.select(_line("a").alias("a"), _line("b").alias("b")), "line-pairs")

    met = [meet(k) for k in range(SAMPLES)]
    found = stored(reduce(DataFrame.union, met).distinct(), "line-pairs")
    discard(*met)
    return found


def _pairs_by_word(entries: DataFrame, threshold: Fraction, block: int) -> DataFrame:
    """Pairs of an earlier line a and a later line b, still open, that share a prefix word of this block.

    The shorter set of a pair has a shorter prefix: its overlap with one of its own size or
    more must be larger than with a smaller one.
    """
    words = _with_partners(entries, threshold).select("doc", "line", "n", "sketch", "open", F.posexplode("prefix").alias("place", "word")).where(
        F.pmod("word", F.lit(BLOCKS)) == block)
    short = words.where(F.col("n") - F.col("place") >= _needed(2 * F.col("n"), threshold))
    need = _needed(F.col("s.n") + F.col("l.n"), threshold)
    s_first = _line("s") < _line("l")
    pairs = (short.alias("s").join(words.alias("l"), "word")
             .where((F.col("s.n") < F.col("l.n")) | (F.col("s.n") == F.col("l.n")) & s_first)
             .where(F.when(s_first, F.col("l.open")).otherwise(F.col("s.open")))
             .where(F.least(F.col("s.n") - F.col("s.place"), F.col("l.n") - F.col("l.place")) >= need)
             .where(_close("s", "l", threshold)))
    return pairs.select(F.least(_line("s"), _line("l")).alias("a"), F.greatest(_line("s"), _line("l")).alias("b")).distinct()


def _repeats(pairs: DataFrame, texts: DataFrame, threshold: Fraction) -> DataFrame:
    """The later lines ``(doc, line)`` of the pairs whose whole sets reach the threshold."""

    def sets(batches):
        for batch in batches:
            ids, wanted = batch.column("doc"), batch.column("wanted")
            for block in word_blocks(batch.column("text")):
                row, line, heads, n, tokens = _line_sets(block)
                lists = pa.ListArray.from_arrays(pa.array(np.append(heads, len(tokens)), pa.int32()),
                                                 pa.array(tokens.view(np.int64)))
                asked = wanted.slice(block.first_row, block.rows)
                asked_row = np.repeat(np.arange(block.rows), asked.value_lengths().to_numpy())
                code = lambda r, k: r.astype(np.int64) << 32 | k
                chosen = np.flatnonzero(np.isin(code(row, line), code(asked_row, asked.flatten().to_numpy())))
                yield pa.record_batch([ids.take(pa.array(row[chosen] + block.first_row)),
                                       pa.array(line[chosen], pa.int32()), lists.take(pa.array(chosen))],
                                      names=["doc", "line", "words"])

    asked = (pairs.select("a.*").union(pairs.select("b.*")).groupBy("doc").agg(F.collect_set("line").alias("wanted")))
    words = stored(texts.join(asked, "doc").mapInArrow(sets, "doc long, line int, words array<long>").distinct(), "line-words")
    side = lambda s: words.select(F.struct("doc", "line").alias(s), F.col("words").alias(f"words_{s}"))
    both = F.size(F.array_intersect("words_a", "words_b"))
    either = F.size("words_a") + F.size("words_b") - both
    found = stored(pairs.join(side("a"), "a").join(side("b"), "b")
                   .where(both * threshold.denominator >= either * threshold.numerator).select("b.*").distinct(), "repeats")
    discard(words, pairs)
    return found


def _without(texts: pd.Series, kept: pd.Series) -> pd.DataFrame:
    rows = []
    for text, numbers in zip(texts, kept, strict=True):
        if text is None:
            rows.append((None, 0))
            continue
        lines, numbers = text.split("\n"), set(() if numbers is None else numbers)
        left = [x for i, x in enumerate(lines) if i in numbers or not x.strip(WHITE_SPACE)]
        rows.append((text if len(left) == len(lines) else "\n".join(left), len(lines) - len(left)))
    return pd.DataFrame(rows, columns=["text", "removed"])


def drop_repeated_lines(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                        threshold: str = "0.8", removed_column: str = "removed_lines") -> DataFrame:
    """All documents without the lines that repeat an earlier one, and how many each has lost.

    Lines are split at line feeds.  Lines without words stay, as do null texts and texts of
    rows without an id.  Rows that share an id count as one document and keep the same lines.
    ``threshold`` is a decimal text, so that comparisons are exact.
    """
    limit = Fraction(threshold)
    texts = documents.select(F.col(id_column).cast("long").alias("doc"), F.col(text_column).alias("text")).where("doc is not null")
    first = F.min(F.struct("doc", "line", "n", "sketch", "samples", "prefix"))
    entries = stored(_signatures(texts, limit).groupBy("same").agg(first.alias("first")).select("first.*"), "line-entries")
    removed = _repeats(_pairs_by_sample(entries, limit), texts, limit)
    marked = stored(entries.drop("samples").join(removed.withColumn("gone", F.lit(True)), ["doc", "line"], "left")
                    .withColumn("open", F.col("gone").isNull()).drop("gone"), "open-entries")
    discard(entries)
    blocks = [stored(_pairs_by_word(marked, limit, k), "line-pairs") for k in range(BLOCKS)]
    pairs = stored(reduce(DataFrame.union, blocks).distinct(), "line-pairs")
    removed = removed.union(_repeats(pairs, texts, limit))
    kept = stored(marked.select("doc", "line").join(removed, ["doc", "line"], "left_anti")
                  .groupBy("doc").agg(F.collect_list("line").alias("numbers")), "kept-lines")
    discard(marked, *blocks)
    result = _cleaned(F.col(f"d.{text_column}"), F.col("k.numbers"), F.col(f"d.{id_column}"))
    columns = [F.col(f"d.`{c}`") for c in documents.columns]
    joined = (documents.alias("d").join(kept.alias("k"), F.col(f"d.{id_column}").cast("long") == F.col("k.doc"), "left")
              .select(*columns, result.alias("cleaned lines")))
    return joined.select(*[F.col("`cleaned lines`.text").alias(c) if c == text_column else F.col(f"`{c}`") for c in documents.columns],
                         F.col("`cleaned lines`.removed").alias(removed_column))


def _cleaned(text: Column, numbers: Column, document: Column) -> Column:
    """Rows without an id have taken no part and stay whole."""
    return F.when(document.isNull(), F.struct(text.alias("text"), F.lit(0).alias("removed"))).otherwise(
        F.pandas_udf(_without, "text string, removed int")(text, numbers))
