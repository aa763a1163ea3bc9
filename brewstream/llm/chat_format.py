"""Training examples from conversations: one for each assistant turn.

The example of an assistant turn is the conversation up to and including it, and only that
reply is trainable.  So every example holds all turns before its reply again, and the output of a
conversation grows with the square of its length.  Examples are written one after another, so a
task holds a few of them at a time.

A turn is written ``<|im_start|>role<|im_sep|>text<|im_end|>``.  In roles and texts a backslash
is doubled and control strings, this template's and those of other common ones, get a
backslash after their first character, which ``unescaped`` takes away again.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brewstream.llm.arrow_rows import read_rows, write_rows

START, MIDDLE, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
_CONTROL = re.compile(r"\\|<\||</?s>|\[/?INST\]|<</?SYS>>")
_ESCAPED = re.compile(r"\\(.)", re.DOTALL)
_TURN = re.compile(f"{re.escape(START)}(.*?){re.escape(MIDDLE)}(.*?){re.escape(END)}", re.DOTALL)
_EXAMPLES = "conv_id long, example int, text string, loss_start long, loss_end long"
_DIGESTS = ("conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
            "formatted_chars long, n_examples long")


def escaped(text: str) -> str:
    return _CONTROL.sub(lambda m: m[0][0] + "\\" + m[0][1:], text)


def unescaped(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


def _examples(turns: Iterable[tuple]) -> Iterator[tuple]:
    """Whole examples from turns that are sorted by conversation."""
    now, example, text, open_turns = None, 0, "", False
    for conversation, role, said in turns:
        if conversation != now:
            if open_turns:
                yield now, example, text, None, None
            now, example, text = conversation, 0, ""
        text += START + escaped(role) + MIDDLE
        begin = len(text)
        text += escaped(said)
        end = len(text)
        text += END
        open_turns = role != "assistant"
        if not open_turns:
            yield now, example, text, begin, end
            example += 1
    if open_turns:
        yield now, example, text, None, None


def chat_examples(conversations: DataFrame) -> DataFrame:
    """Examples from rows with ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.

    ``text`` is the conversation up to and including a reply, which lies from ``loss_start`` to
    ``loss_end``, in characters.  Where turns follow the last reply, a last row without a loss span
    holds the whole conversation, so the output has every turn.  A conversation's examples come
    together, numbered by ``example`` from 0.
    Null roles and texts count as empty; rows with equal ``turn`` are ordered by role, then
    text, and repeated rows are turns of their own.  An empty table gives no examples.
    """
    turns = conversations.select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn"), F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"))
    return (turns.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
            .select("conv_id", "role", "text")
            .mapInArrow(lambda batches: write_rows(_examples(read_rows(batches)), _EXAMPLES), _EXAMPLES))


def _digests(examples: Iterable[tuple]) -> Iterator[tuple]:
    now, state = object(), None

    def closed():
        return (now, state["turns"], state["all"].hexdigest(), state["loss_chars"], state["loss"].hexdigest(),
                state["chars"], state["examples"])

    for conversation, text, begin, end in examples:
        if conversation != now:
            if state:
                yield closed()
            now = conversation
            state = {"turns": 0, "all": hashlib.sha256(), "loss": hashlib.sha256(), "loss_chars": 0, "chars": 0, "examples": 0}
        for turn in _TURN.finditer(text, state["chars"]):  # those before are the context, read with the example before
            state["turns"] += 1
            state["all"].update(f"{unescaped(turn[1])}\n{unescaped(turn[2])}\n".encode())
        state["chars"] = len(text)
        if begin is not None:
            reply = unescaped(text[begin:end])
            state["loss"].update(reply.encode())
            state["loss_chars"] += len(reply)
            state["examples"] += 1
    if state:
        yield closed()


def conversation_digests(examples: DataFrame) -> DataFrame:
    """What the examples say when read back, a row for each conversation.

    They come in the order in which ``chat_examples`` returns them, so they are read as they are
    made; examples read from files have to be partitioned by ``conv_id`` and sorted by ``example`` first.
    ``turns_sha256`` covers role, line feed, text and line feed of every turn, ``loss_sha256``
    the replies under the loss spans, all without escapes; ``formatted_chars`` is the length
    of the formatted conversation.
    """
    return (examples.select("conv_id", "text", "loss_start", "loss_end")
            .mapInArrow(lambda batches: write_rows(_digests(read_rows(batches)), _DIGESTS), _DIGESTS))
