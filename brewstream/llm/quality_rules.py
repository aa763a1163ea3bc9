"""Quality rules for documents: a table of thresholds compiled into one Spark projection.

Every figure is a built-in expression over the whole text, so the rules run inside the JVM.
A word is a run of characters other than space, tab, line feed, vertical tab, form feed and
carriage return.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
MARKS = SYMBOLS + "!?{}[]~^=_\\/@+"

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the of and to in a is that for it as was with be by on not are from this at or an "
    "der die das und den von zu mit im ein eine ist für auf des dem nicht "
    "le la les et des une un du que qui dans est pour aux pas "
    "el los las de y en se del por con para una al"
).split()


class Rule(NamedTuple):
    """``measure`` is a key of ``MEASURES``; a document passes with a value from ``least`` to ``most``."""

    measure: str
    least: float | None = None
    most: float | None = None


RULES = (
    Rule("words", least=50),
    Rule("repeated_word_share", most=0.5),
    Rule("characters_per_word", least=2, most=15),
    Rule("symbols_per_word", most=0.1),
    Rule("marks_per_word", most=0.5),
    Rule("stop_word_share", least=0.05),
    Rule("repeated_line_share", most=0.3),
    Rule("words_per_line", least=3),
)

# Shares are fractions of two counts, compared by multiplication: no division, no rounding.
MEASURES = {
    "words": ("n_words", None),
    "repeated_word_share": ("n_repeat_words", "n_words"),
    "characters_per_word": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "marks_per_word": ("n_marks", "n_words"),
    "stop_word_share": ("n_stop_words", "n_words"),
    "repeated_line_share": ("n_dup_lines", "n_lines"),
    "words_per_line": ("n_words", "n_lines"),
}


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once a row, however often the body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _without(text: Column, characters: str) -> Column:
    return F.translate(text, characters, "")


def _repeated_words(words: Column) -> Column:
    """Words inside three-word runs that occur twice or more, each word counted once.

    Runs are sorted by hash to find equal neighbours; the starts of those are then sorted,
    and each covers the words up to the next start, three at most.
    """
    def same(runs: Column, at: Column, run: Column) -> Column:
        return F.coalesce(F.get(runs, at)["run"] == run["run"], F.lit(False))

    runs = F.transform(F.slice(words, F.lit(1), F.greatest(F.size(words) - 2, F.lit(0))), lambda w, i: F.struct(
        F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)).alias("run"), i.alias("at")))
    starts = _let(F.sort_array(runs), lambda s: F.transform(
        F.filter(s, lambda r, i: same(s, i - 1, r) | same(s, i + 1, r)), lambda r: r["at"]))
    covered = _let(F.sort_array(starts), lambda s: F.transform(
        s, lambda at, i: F.least(F.lit(3), F.coalesce(F.get(s, i + 1) - at, F.lit(3)))))
    return F.aggregate(covered, F.lit(0), lambda total, n: total + n)


COUNTS = ("n_words", "n_repeat_words", "n_stop_words", "n_lines", "n_dup_lines", "word_chars", "n_symbols", "n_marks")


def text_counts(text: Column) -> Column:
    """A struct of ``COUNTS``, each a long; a null text counts as an empty one."""
    text = F.coalesce(text, F.lit(""))
    trimmed = F.btrim(text, F.lit(WHITE_SPACE))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, "[\\x20\\x09-\\x0D]+"))
    lines = F.filter(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(WHITE_SPACE)) != "")
    counts = F.struct(
        _let(words, lambda w: F.array(
            F.size(w), _repeated_words(w), F.size(F.filter(w, lambda x: F.lower(x).isin(STOP_WORDS))))).alias("by_word"),
        _let(lines, lambda x: F.array(F.size(x), F.size(x) - F.size(F.array_distinct(x)))).alias("by_line"),
        F.array(F.length(_without(text, WHITE_SPACE)), *[F.length(text) - F.length(_without(text, x)) for x in (SYMBOLS, MARKS)])
        .alias("by_character"))
    return _let(counts, lambda c: _let(F.concat(c["by_word"], c["by_line"], c["by_character"]), lambda values: F.struct(
        *[F.get(values, F.lit(i)).cast("long").alias(name) for i, name in enumerate(COUNTS)])))


def passes(counts: Column, rule: Rule) -> Column:
    """Whether the counts of a document satisfy one rule; a share of nothing passes."""
    top, base = MEASURES[rule.measure]
    base = F.lit(1) if base is None else counts[base]
    bounds = [counts[top] >= base * rule.least] * (rule.least is not None) + [counts[top] <= base * rule.most] * (rule.most is not None)
    return reduce(Column.__and__, bounds, F.lit(True))


def apply_quality_rules(documents: DataFrame, text_column: str = "text", rules: tuple[Rule, ...] = RULES,
                        result: str = "quality") -> DataFrame:
    """All rows with one more column: a struct of the counts, ``failed`` measures and ``kept``.

    ``kept`` is true when no rule fails.  An existing column named ``result`` is replaced.
    """
    failed = lambda c: F.array_compact(F.array(*[F.when(~passes(c, rule), F.lit(rule.measure)) for rule in rules]))
    return documents.withColumn(result, _let(text_counts(F.col(text_column)), lambda c: F.struct(
        *[c[name].alias(name) for name in COUNTS], failed(c).alias("failed"), (F.size(failed(c)) == 0).alias("kept"))))
