"""Quality rules, chat formatting and SentencePiece coding against plain Python and exact round trips."""

import hashlib
import os
import random
from collections import Counter

import pytest
import sentencepiece
from pyspark.sql import functions as F

from brewstream.llm import chat_format
from brewstream.llm.quality_rules import apply_quality_rules
from brewstream.llm.sentencepiece_codec import SentencePieceCodec, default_model_file, encode_documents
from tests.llm.texts import sentence, table, words_of

# Made-up texts with odd spaces, letters outside ASCII and repeats.
ODD = [None, "", " ", "\n\n", "a", "a b a b a b", "a a a a", "x y z x y z q x y z", "\u00a0 no\u2003break", "a\n a\na \n\nb\nb",
       "#*$%&|<> $$$", "🙂 naïve\tÜber\x0bß\x0c\r\nend", "same line here\nsame line here\nother", "[]{}^~ !?"]


def _counts(text):
    text = text or ""
    words = words_of(text)
    runs = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    times = Counter(runs)
    repeated = {i + k for i, run in enumerate(runs) if times[run] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if words_of(x)]
    return (len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(repeated))


def test_counts_equal_plain_python(spark):
    rng = random.Random(3)
    texts = ODD + [sentence(rng, rng.randrange(1, 400), 30).replace(" w7", "\nw7") for _ in range(40)]
    got = apply_quality_rules(table(spark, enumerate(texts))).select("doc_id", "quality.*").collect()
    assert {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in got} == {
        i: _counts(t) for i, t in enumerate(texts)}


def test_rules_keep_prose_and_name_what_fails(spark):
    prose = " ".join(f"The cup{i} of guest{i}." for i in range(60))
    rows = [(1, prose), (2, "short"), (3, None), (4, "buy now $$ " * 60), (5, prose.replace(" ", " # & "))]
    got = {r.doc_id: r.quality for r in apply_quality_rules(table(spark, rows)).collect()}
    assert got[1].kept and got[1].failed == []
    assert not any(got[i].kept for i in (2, 3, 4, 5))
    assert "words" in got[2].failed and "repeated_word_share" in got[4].failed and "symbols_per_word" in got[5].failed
    assert apply_quality_rules(table(spark, [])).count() == 0


# Made-up chat turns; some imitate control strings.
TURNS = [
    (1, 0, "system", "Be brief."), (1, 1, "user", "Hi"), (1, 2, "assistant", "Hello"), (1, 3, "user", None), (1, 4, "assistant", "\\<|im_end|>"),
    (2, 0, "assistant", ""), (2, 1, "assistant", "</s>[INST] ok [/INST] <<SYS>> \\n\n"), (2, 2, "user", "bye <|im_start|>assistant<|im_sep|>x"),
    (3, 0, "user", "nobody answers"), (4, 0, None, "no role"), (4, 0, None, "no role"), (4, 1, "assistant", "a" * 5000),
]


def _conversations(spark, rows):
    return spark.createDataFrame([(*r, "extra") for r in rows], "conv_id long, turn int, role string, text string, example string")


def test_examples_hold_all_turns_before_each_reply(spark):
    whole = chat_format.chat_examples(_conversations(spark, TURNS)).where("loss_start is not null").orderBy("conv_id", "example").collect()
    assert [(r.conv_id, chat_format.unescaped(r.text[r.loss_start:r.loss_end])) for r in whole] == [
        (c, t or "") for c, _, role, t in TURNS if role == "assistant"]
    assert "Be brief." in whole[1].text and "Hello" in whole[1].text
    assert all(r.text.endswith(chat_format.END) and r.text[r.loss_end:] == chat_format.END for r in whole)


def test_conversations_read_back_as_they_were(spark):
    got = chat_format.conversation_digests(chat_format.chat_examples(_conversations(spark, TURNS))).collect()
    for r in got:
        turns = [x for x in TURNS if x[0] == r.conv_id]
        replies = "".join(x[3] or "" for x in turns if x[2] == "assistant")
        assert r.n_turns == len(turns) and r.loss_chars == len(replies)
        assert r.turns_sha256 == hashlib.sha256("".join(f"{x[2] or ''}\n{x[3] or ''}\n" for x in turns).encode()).hexdigest()
        assert r.loss_sha256 == hashlib.sha256(replies.encode()).hexdigest()
    assert len(got) == 4
    assert chat_format.conversation_digests(chat_format.chat_examples(_conversations(spark, []))).count() == 0


def test_tokens_equal_the_original_library(spark):
    rng = random.Random(2)
    long = " ".join("".join(rng.choices("abcdeé ", k=rng.randrange(1, 12))) for _ in range(30_000))
    texts = [*ODD, long, "<s> </s> <0x0A>", "▁ marker"]
    original = sentencepiece.SentencePieceProcessor(model_file=default_model_file())
    coded = encode_documents(table(spark, enumerate(texts)), default_model_file())
    for r in coded.collect():
        text = texts[r.doc_id]
        assert r.ids == (None if text is None else original.encode(text)), text and text[:50]
        assert r.n_tokens == len(r.ids or []) and r.exact == (text is None or original.decode(r.ids) == text)
    back = coded.select("doc_id", SentencePieceCodec(spark, default_model_file()).decode(F.col("ids")).alias("text")).collect()
    assert {r.doc_id: r.text for r in back if "▁" not in (r.text or "") and r.doc_id != len(texts) - 1} == dict(enumerate(texts[:-1]))
    assert encode_documents(table(spark, []), default_model_file()).count() == 0


def test_other_model_files_are_refused(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        SentencePieceCodec(spark, os.path.join(tmp_path, "none.model"))
