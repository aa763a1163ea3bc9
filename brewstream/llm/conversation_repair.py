"""The cheapest edits that give a conversation its proper form: an optional system turn, then user and assistant in turn.

What the rest of a conversation costs depends only on the role before it, so the cheapest edits
follow from cost vectors, one entry for each such role, computed from the last turn back to the
first.  A conversation may hold a large share of all rows.  It is cut into chunks that are
solved at the same time:

1. each chunk starts from a speculative vector, that of a conversation's end;
2. it is solved again if the chunk after it turns out to begin with another vector, until no
   vectors differ by more than a constant, which changes no decision;
3. conversations that are still open after a few passes, because the roles in them never decide
   between two ways, have the chunks' full cost tables strung together, one small row a chunk.

With its vectors known, a chunk is walked forward from every role that may come before it; the
walks are strung together in the same way, and the right one gives the edits.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brewstream.llm.arrow_rows import read_rows, write_rows
from brewstream.llm.storage import stored
from brewstream.operators.numbering import with_row_numbers

DELETE, INSERT, REROLE, TRUNCATED = 3, 2, 2, 1  # costs; keeping a turn is free
CHUNK_ROWS = 1 << 14
PASSES = 3
SPACES = " \t\n\x0b\f\r"

# What came last: nothing, system, user or assistant.  Only one role may be added after each.
NOTHING, SYSTEM, USER, ASSISTANT = STATES = range(4)
ROLES = "sua"  # first letters of the roles that lead to the last three states
_NEXT = (USER, USER, ASSISTANT, USER)
_END = (0, 2 * INSERT, INSERT, 0)
_FAR = 10**6
FAULTS = (None, "truncated", "blank", "duplicate")  # the last two can't stay
_PROPER = {(SYSTEM, USER), (USER, ASSISTANT), (ASSISTANT, USER)}

_CHUNKS = "conv_id long, chunk long, first long, turns string, end array<int>, begin array<int>"
_EDITS = "conv_id long, id long, steps string, fault int, misplaced boolean"
_REPAIRS = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
            "repaired_sha256 string")


def _turn(letter: str) -> tuple[int, int]:
    """Role (a state, or 0 for any other role) and fault of a turn, from its letter in a chunk."""
    return divmod(ord(letter) - ord("a"), len(FAULTS))


def _after_keeping(state: int, role: int) -> int | None:
    """The state that a kept turn leads to, or None where its role can't stand."""
    return role if role and (role == _NEXT[state] or (state, role) == (NOTHING, SYSTEM)) else None


@cache
def _costs(letter: str, after: tuple[int, ...]) -> tuple[int, ...]:
    """Cost of a turn and all that follows for each state before it, given what follows it."""
    role, fault = _turn(letter)
    if FAULTS[fault] in ("blank", "duplicate"):
        return tuple(DELETE + cost for cost in after)
    costs = []
    for state in STATES:
        kept = _after_keeping(state, role)
        stays = [after[_NEXT[state]] + REROLE] + ([after[kept]] if kept else [])
        costs.append(min(DELETE + after[state], min(stays) + TRUNCATED * (fault == 1)))
    for _ in range(2):  # at most two turns are inserted in one place
        costs = [min(cost, INSERT + costs[_NEXT[state]]) for state, cost in enumerate(costs)]
    return tuple(costs)


@cache
def _level(costs: tuple[int, ...]) -> tuple[int, ...]:
    """The same vector with least entry 0; vectors that differ by a constant become equal."""
    return tuple(min(cost - min(costs), _FAR) for cost in costs)


def _vectors(turns: str, end: Iterable[int]) -> list[tuple[int, ...]]:
    """Levelled cost vectors before each turn, and after the last."""
    vectors = [_level(tuple(end))]
    for letter in reversed(turns):
        vectors.append(_level(_costs(letter, vectors[-1])))
    return vectors[::-1]


@cache
def _edit(letter: str, after: tuple[int, ...], state: int) -> tuple[str, int]:
    """The cheapest edits at a turn, first in the alphabet among equals, and the state after it.

    Each edit is its letter (Delete, Insert, Keep, Rerole) and the state it leads to.
    """
    role, fault = _turn(letter)
    costs = _costs(letter, after)
    if DELETE + after[state] == costs[state]:
        return f"D{state}", state
    following = _NEXT[state]
    if INSERT + costs[following] == costs[state]:
        steps, last = _edit(letter, after, following)
        return f"I{following}{steps}", last
    kept = _after_keeping(state, role)
    if kept and after[kept] + TRUNCATED * (fault == 1) == costs[state]:
        return f"K{kept}", kept
    return f"R{following}", following


def _walk(turns: str, vectors: list[tuple[int, ...]], state: int) -> Iterator[tuple[str, int]]:
    for letter, after in zip(turns, vectors[1:], strict=True):
        steps, state = _edit(letter, after, state)
        yield steps, state


def _solved(chunks: Iterable[tuple]) -> Iterator[tuple]:
    """Chunks with the vector they begin with, from the one wanted at their end."""
    for conversation, chunk, first, turns, end, begin, wanted in chunks:
        if begin is None or end != wanted:
            end, begin = wanted, list(_vectors(turns, wanted)[0])
        yield conversation, chunk, first, turns, end, begin


def _cost_tables(chunks: Iterable[tuple]) -> Iterator[tuple]:
    """Cost through a whole chunk from each state before it to each state after it."""
    for conversation, chunk, turns in chunks:
        table = []
        for target in STATES:
            costs, total = tuple(0 if s == target else _FAR for s in STATES), 0
            for letter in reversed(turns):
                costs = _costs(letter, costs)
                total += min(costs)
                costs = _level(costs)
            table += [_FAR if cost == _FAR else cost + total for cost in costs]
        yield conversation, chunk, table


def _strung_back(tables: Iterable[tuple]) -> Iterator[tuple]:
    """The vector at the end of each chunk; a conversation's chunks come last first."""
    now, vector = None, _END
    for conversation, chunk, table in tables:
        if conversation != now:
            now, vector = conversation, _END
        yield conversation, chunk, list(vector)
        vector = _level(tuple(min(vector[t] + table[len(STATES) * t + s] for t in STATES) for s in STATES))


def _exits(chunks: Iterable[tuple]) -> Iterator[tuple]:
    """State after a chunk for each state before it, and the last turn."""
    for conversation, chunk, turns, end in chunks:
        vectors = _vectors(turns, end)
        yield conversation, chunk, [list(_walk(turns, vectors, state))[-1][1] for state in STATES], turns[-1]


def _strung_on(exits: Iterable[tuple]) -> Iterator[tuple]:
    """State and last turn before each chunk; a conversation's chunks come in order."""
    now, state, before = None, NOTHING, None
    for conversation, chunk, leads_to, last in exits:
        if conversation != now:
            now, state, before = conversation, NOTHING, None
        yield conversation, chunk, state, before
        state, before = leads_to[state], last


def _edits(chunks: Iterable[tuple]) -> Iterator[tuple]:
    """The edits at each turn, and those after a conversation's last turn."""
    for conversation, first, turns, end, state, before, is_last in chunks:
        role = _turn(before)[0] if before else None
        for i, (steps, state) in enumerate(_walk(turns, _vectors(turns, end), state)):
            previous, (role, fault) = role, _turn(turns[i])
            yield conversation, first + i, steps, fault, previous is not None and (previous, role) not in _PROPER
        steps = ""
        while is_last and _END[state]:
            state = _NEXT[state]
            steps += f"I{state}"
        if steps:
            yield conversation, None, steps, 0, False


def _mapped(df: DataFrame, work, schema: str) -> DataFrame:
    return df.mapInArrow(lambda batches: write_rows(work(read_rows(batches)), schema), schema)


def _end_vectors(chunks: DataFrame, passes: int) -> DataFrame:
    """Chunks with the right vector at their end, up to a constant."""
    end = F.array(*[F.lit(cost) for cost in _END])
    empty = F.lit(None).cast("array<int>")
    solved = stored(_mapped(chunks.select("*", empty.alias("end"), empty.alias("begin"), end.alias("wanted")), _solved, _CHUNKS), "chunks")
    for _ in range(passes):
        following = solved.select("conv_id", (F.col("chunk") - 1).alias("chunk"), F.col("begin").alias("wanted"))
        checked = solved.join(following, ["conv_id", "chunk"], "left").select(*solved.columns, F.coalesce("wanted", end).alias("wanted"))
        if checked.where("wanted != end").isEmpty():
            return solved
        solved = stored(_mapped(checked, _solved, _CHUNKS), "chunks")
    tables = _mapped(solved.select("conv_id", "chunk", "turns"), _cost_tables, "conv_id long, chunk long, costs array<int>")
    ends = _mapped(tables.repartition("conv_id").sortWithinPartitions("conv_id", F.desc("chunk")), _strung_back,
                   "conv_id long, chunk long, end array<int>")
    return solved.drop("end").join(ends, ["conv_id", "chunk"])


def repaired_turns(conversations: DataFrame, chunk_rows: int = CHUNK_ROWS, passes: int = PASSES) -> DataFrame:
    """The edits of all conversations in order: ``conv_id, id, step, edit, turn, role, text, fault, misplaced``.

    Rows are taken by ``turn``, nulls first, then role and text.  ``edit`` is Keep, Rerole or
    Delete by its first letter, or I for an inserted turn without text; the repaired conversation
    is the rows that aren't D, by ``id`` (null for turns added at the end) and ``step``.
    ``fault`` is the first that holds: blank (no text), duplicate (role and text occur earlier)
    or truncated (the last visible character ends no sentence).  Blank and duplicate turns go.
    ``misplaced`` marks turns whose role can't follow the one before, as the table has them.

    Null roles and texts count as empty, a null ``turn`` as one before all others; repeated rows are
    duplicates.  Rows without ``conv_id`` are left out, as are other columns.
    """
    rows = conversations.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"), F.monotonically_increasing_id().alias("tie"))
    turns = with_row_numbers(rows, ["conv_id", "turn", "role", "text", "tie"]).drop("tie")

    visible = F.rtrim("text", F.lit(SPACES))
    brief = turns.select("conv_id", "id", "role", F.sha2("text", 256).alias("content"), visible.alias("visible")).select(
        "conv_id", "id", "role", "content", F.when(F.col("visible") == "", 2).when(
            ~F.substring("visible", -1, 1).isin(".", "!", "?"), 1).otherwise(0).alias("fault"))
    said = ["conv_id", "role", "content"]
    repeated = brief.groupBy(*said).agg(F.min("id").alias("earliest"), F.count("*").alias("n")).where("n > 1").drop("n")
    fault = F.when((F.col("fault") != 2) & (F.col("id") > F.col("earliest")), 3).otherwise(F.col("fault"))
    letter = F.char(ord("a") + len(FAULTS) * F.instr(F.lit(ROLES), F.substring("role", 1, 1)) * (F.col("role") != "").cast("int") + fault)
    place = F.transform(F.array_sort(F.collect_list(F.struct("id", "letter"))), lambda x: x["letter"])
    chunks = (brief.join(repeated, said, "left").select("conv_id", "id", letter.alias("letter"))
              .groupBy("conv_id", F.floor(F.col("id") / chunk_rows).alias("chunk"))  # chunk_rows rows at most
              .agg(F.min("id").alias("first"), F.array_join(place, "").alias("turns")))

    solved = _end_vectors(chunks, passes)
    exits = _mapped(solved.select("conv_id", "chunk", "turns", "end"), _exits, "conv_id long, chunk long, leads_to array<int>, last string")
    entries = _mapped(exits.repartition("conv_id").sortWithinPartitions("conv_id", "chunk"), _strung_on,
                      "conv_id long, chunk long, state int, before string")
    last = solved.groupBy("conv_id").agg(F.max("chunk").alias("last"))
    edits = _mapped(solved.join(entries, ["conv_id", "chunk"]).join(last, "conv_id").select(
        "conv_id", "first", "turns", "end", "state", "before", F.col("chunk") == F.col("last")), _edits, _EDITS)

    steps = (turns.join(edits, ["conv_id", "id"], "full_outer")
             .select("*", F.explode(F.expr("sequence(0, int(length(steps) div 2 - 1))")).alias("step"))
             .withColumn("edit", F.expr("substring(steps, 2 * step + 1, 1)")))
    own = F.col("edit") != "I"
    new_role = F.expr(f"IF(substring(steps, 2 * step + 2, 1) = '{USER}', 'user', 'assistant')")
    return steps.select(
        "conv_id", "id", "step", "edit", F.when(own, F.col("turn")).alias("turn"),
        F.when(F.col("edit").isin("K", "D"), F.col("role")).otherwise(new_role).alias("role"),
        F.when(own, F.col("text")).otherwise("").alias("text"),
        F.when(own, F.element_at(F.array(*[F.lit(x) for x in FAULTS]), F.col("fault") + 1)).alias("fault"),
        (own & F.col("misplaced")).alias("misplaced"))


def _summaries(steps: Iterable[tuple]) -> Iterator[tuple]:
    now, found = None, None

    def closed() -> tuple:
        gaps = found["last"] - found["first"] + 1 - found["turns"] if found["turns"] else 0
        return (now, gaps, *[found[name] for name in ("blank", "duplicate", "truncated", "misplaced", "cost")],
                "".join(found["audit"]), found["digest"].hexdigest())

    for conversation, edit, turn, role, text, fault, misplaced in steps:
        if conversation != now:
            if found:
                yield closed()
            now = conversation
            found = dict.fromkeys(("blank", "duplicate", "truncated", "misplaced", "cost", "turns"), 0)
            found |= {"first": None, "last": None, "audit": [], "digest": hashlib.sha256(), "text": False}
        if turn is not None and turn != found["last"]:
            found["first"] = turn if found["first"] is None else found["first"]
            found["last"], found["turns"] = turn, found["turns"] + 1
        if fault:
            found[fault] += 1
        found["misplaced"] += misplaced
        found["cost"] += {"K": 0, "R": REROLE, "D": DELETE, "I": INSERT}[edit] + TRUNCATED * (fault == "truncated" and edit != "D")
        found["audit"].append(edit)
        if edit != "D":
            found["digest"].update(f"{chr(10) * found['text']}{role}:{text}".encode())
            found["text"] = True
    if found:
        yield closed()


def repair_summaries(steps: DataFrame) -> DataFrame:
    """What was wrong with each conversation and what its repair did, from the rows of ``repaired_turns``.

    ``gaps`` counts the missing turn numbers, ``illegal`` the misplaced turns, ``audit`` names the
    edits in order, and ``repaired_sha256`` covers the repaired turns as lines ``role:text``.  The
    digest of a conversation has to go through its text in order, so one task streams it.
    """
    ordered = steps.repartition("conv_id").sortWithinPartitions("conv_id", F.asc_nulls_last("id"), "step")
    return _mapped(ordered.select("conv_id", "edit", "turn", "role", "text", "fault", "misplaced"), _summaries, _REPAIRS)
