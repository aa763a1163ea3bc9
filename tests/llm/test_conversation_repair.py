"""Conversation repair against a search of all edits in plain Python."""

import hashlib
import random
import re

import pytest

from brewstream.llm.conversation_repair import repair_summaries, repaired_turns

FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
ROWS = "conv_id long, turn int, role string, text string, id string, edit int"  # with names that the operator uses itself


def _added(last):
    return "assistant" if last == "u" else "user"


def _with_inserts(best):
    for _ in FOLLOWS:
        for last in FOLLOWS:
            cost, audit, turns = best[_added(last)[0]]
            best[last] = min(best[last], (cost + 2, "I" + audit, ((_added(last), ""), *turns)))
    return best


def _repaired(rows):
    """Cost, audit and turns of the cheapest repair, with all that is wrong with the rows."""
    rows = sorted(((t, role or "", text or "") for t, role, text in rows), key=lambda r: (r[0] is not None, r[0] or 0, *r[1:]))
    seen, faults = set(), []
    for _, *said in rows:
        visible = re.sub(r"[\x20\x09-\x0D]+\Z", "", said[1])
        faults.append("blank" if not visible else "duplicate" if tuple(said) in seen else "truncated" if visible[-1] not in ".!?" else None)
        seen.add(tuple(said))
    never = (10**9, "", ())
    best = _with_inserts({"": (0, "", ()), "a": (0, "", ()), "s": never, "u": never})
    for (_, role, text), fault in reversed(list(zip(rows, faults, strict=True))):
        before = {}
        for last in FOLLOWS:
            def option(price, letter, then, *turn):
                cost, audit, turns = best[then]
                return cost + price + (fault == "truncated" and letter != "D"), letter + audit, (*turn, *turns)
            options = [option(3, "D", last)]
            if fault not in ("blank", "duplicate"):
                options.append(option(2, "R", _added(last)[0], (_added(last), text)))
                if role and role[0] in FOLLOWS[last]:
                    options.append(option(0, "K", role[0], (role, text)))
            before[last] = min(options)
        best = _with_inserts(before)
    numbers = {t for t, *_ in rows if t is not None}
    first = [role[:1] for _, role, _ in rows]
    cost, audit, turns = best[""]
    return (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, *map(faults.count, ("blank", "duplicate", "truncated")),
            sum(a + b not in ("su", "ua", "au") for a, b in zip(first, first[1:])), cost, audit,
            hashlib.sha256("\n".join(f"{role}:{text}" for role, text in turns).encode()).hexdigest())


def _conversations():
    """Made-up conversations, from proper ones to those whose roles never decide between two ways."""
    rng = random.Random(4)
    rows = [(-1, 0, "user", "Hi. " * 50_000), (-1, 1, "assistant", None), (-2, None, None, None), (-3, 5, "system", "Only this.")]
    for c in range(12):
        roles = [["tool"], ["user", "assistant"], ["tool", "user", "system", "", None]][c % 3]
        for i in range(rng.choice([1, 5, 40, 200])):
            text = f"d{i}." if c % 4 == 0 else rng.choice(["Hi.", f"a{i}.", f"b{i}", f"c{i}! ", "", " \n", None])
            rows.append((c, rng.choice([i, i, i + 3, None]), rng.choice(roles), text))
    return rows


@pytest.mark.parametrize(("chunk_rows", "passes"), [(7, 3), (7, 0), (1 << 14, 3)])
def test_repairs_equal_a_search_of_all_edits(spark, chunk_rows, passes):
    rows = _conversations()
    table = spark.createDataFrame([(*r, "x", 1) for r in [*rows, (None, 1, "user", "nobody")]], ROWS)
    got = repair_summaries(repaired_turns(table, chunk_rows, passes)).collect()
    assert {r.conv_id: tuple(r)[1:] for r in got} == {c: _repaired([r[1:] for r in rows if r[0] == c]) for c in {r[0] for r in rows}}


def test_repaired_turns_of_small_tables(spark):
    # A made-up chat that misses a reply and ends in a copy.
    rows = [(1, 0, "user", "A?"), (1, 1, "user", "B?"), (1, 2, "assistant", "C."), (1, 3, "assistant", "C.")]
    got = repaired_turns(spark.createDataFrame([(*r, "x", 1) for r in rows], ROWS)).orderBy("id", "step").collect()
    assert [(r.edit, r.role, r.text, r.fault) for r in got] == [
        ("K", "user", "A?", None), ("I", "assistant", "", None), ("K", "user", "B?", None), ("K", "assistant", "C.", None),
        ("D", "assistant", "C.", "duplicate")]
    assert repair_summaries(repaired_turns(spark.createDataFrame([], ROWS))).count() == 0
