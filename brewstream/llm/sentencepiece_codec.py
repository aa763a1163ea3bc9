"""SentencePiece encoding and decoding on the ``tokenizers`` library.

The model file is a protobuf message.  Its pieces, scores and normaliser settings are read
here and rebuilt as a ``Tokenizer``: character normalisation, the ``▁`` marker for spaces,
unigram scores or the merges that BPE scores imply, and byte fallback.  ``differences``
compares the result with the ``sentencepiece`` library itself.
"""

from __future__ import annotations

import os
import struct
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Regex, Tokenizer, decoders, models, normalizers, pre_tokenizers

SPACE = "▁"
_NORMAL, _UNKNOWN, _BYTE = 1, 2, 6  # kinds of pieces
_UNIGRAM, _BPE = 1, 2               # kinds of models
_PIECE_CHARS = 1 << 16
_BATCH_CHARS = 1 << 17

# Texts on which spaces, bytes, control strings and repeats are easy to get wrong.
PROBES = ["", " ", "a", " a", "a  b", "  two  spaces  ", "line\nfeed\ttab\r\n", "<s>text</s> <unk> <0x41>", "naïve Ünïcode ß",
          "日本語 and 한국어", "🙂🙂 👩‍👩‍👧", "aaaaaaaaaaaaaaaa", "1234567890 3.14", "é   ​", "x" * 300, "       deep indent"]


def default_model_file() -> str:
    """The 32,000-piece model in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Number and value of each field of a protobuf message; lengths and plain numbers are varints."""
    at = 0

    def varint() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = message[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(message):
        key = varint()
        if key & 7 == 0:
            yield key >> 3, varint()
            continue
        size = {1: 8, 5: 4}.get(key & 7) or varint()
        yield key >> 3, message[at:at + size]
        at += size


def _merges(pieces: dict[str, float]) -> list[tuple[str, str]]:
    """All ways to join two pieces into a third, in the order of the third's score."""
    ranked = sorted((p for p in pieces if len(p) > 1), key=lambda p: -pieces[p])
    return [(p[:k], p[k:]) for p in ranked for k in range(1, len(p)) if p[:k] in pieces and p[k:] in pieces]


def tokenizer_definition(model: bytes) -> str:
    """The ``tokenizers`` definition, as JSON, that encodes and decodes like a SentencePiece model."""
    parts = list(_fields(model))
    trainer = dict(_fields(next((x for k, x in parts if k == 2), b"")))
    rules = dict(_fields(next((x for k, x in parts if k == 3), b"")))
    table = [(p[1].decode(), struct.unpack("<f", p.get(2, b"\0\0\0\0"))[0], p.get(3, _NORMAL))
             for p in (dict(_fields(x)) for k, x in parts if k == 1)]
    unknown = next(i for i, p in enumerate(table) if p[2] == _UNKNOWN)
    fallback = bool(trainer.get(35, 0))
    normal = {p: score for p, score, kind in table if kind == _NORMAL}
    if trainer.get(3, _UNIGRAM) == _BPE:
        vocabulary = {p: i for i, (p, _, _) in enumerate(table)}
        core = models.BPE(vocab=vocabulary, merges=_merges(normal), unk_token=table[unknown][0], fuse_unk=True, byte_fallback=fallback)
    elif trainer.get(3, _UNIGRAM) == _UNIGRAM:
        core = models.Unigram([(p, score) for p, score, _ in table], unk_id=unknown, byte_fallback=fallback)
    else:
        raise ValueError("only unigram and BPE models are supported")
    tokenizer = Tokenizer(core)
    steps = [normalizers.Precompiled(rules[2])] if rules.get(2) else []
    if rules.get(4, 1):  # remove extra white space
        steps += [normalizers.Replace(Regex(" {2,}"), " "), normalizers.Strip()]
    if rules.get(3, 1):  # a space before the text
        steps.append(normalizers.Prepend(SPACE))
    tokenizer.normalizer = normalizers.Sequence([*steps, normalizers.Replace(" ", SPACE)])
    if not any(SPACE in p.lstrip(SPACE) for p in normal):  # no piece spans two words: they can be encoded, and cached, one by one
        tokenizer.pre_tokenizer = pre_tokenizers.Split(Regex(f"{SPACE}+[^{SPACE}]*"), "isolated")
    tokenizer.decoder = decoders.Sequence([
        decoders.Replace(SPACE, " "), decoders.ByteFallback(), decoders.Fuse(), *[decoders.Strip(" ", 1, 0)] * bool(rules.get(3, 1))])
    return tokenizer.to_str()


def differences(definition: str, model: bytes, texts: list[str]) -> list[str]:
    """Those of the texts that the rebuilt tokenizer encodes or decodes unlike the original."""
    original, rebuilt = sentencepiece.SentencePieceProcessor(model_proto=model), Tokenizer.from_str(definition)
    ids = [x.ids for x in rebuilt.encode_batch(texts, add_special_tokens=False)]
    return [t for t, own, theirs in zip(texts, ids, original.encode(texts), strict=True)
            if own != theirs or rebuilt.decode(own, skip_special_tokens=False) != original.decode(theirs)]


@cache
def _tokenizer(definition: str, threads: int) -> Tokenizer:
    os.environ.setdefault("RAYON_NUM_THREADS", str(threads))  # read once, when the library starts its threads
    os.environ["TOKENIZERS_PARALLELISM"] = "true"
    return Tokenizer.from_str(definition)


def _pieces(text: str, cuts: bool) -> Iterator[str]:
    """A long text cut before words; the marker that opens each piece stands for the space at the cut."""
    start = 0
    while cuts and len(text) - start > _PIECE_CHARS:
        at = text.find(" ", start + _PIECE_CHARS)
        while at > 0 and text[at - 1] == " ":
            at = text.find(" ", at + 1)
        if at < 0:
            break
        yield text[start:at]
        start = at + 1
    yield text[start:]


class SentencePieceCodec:
    """Encodes and decodes text columns with one model."""

    def __init__(self, spark: SparkSession, model_file: str, threads: int = 2):
        """Read a model from a path on the driver and check it against the original on ``PROBES``."""
        with open(model_file, "rb") as file:
            model = file.read()
        definition = tokenizer_definition(model)
        if wrong := differences(definition, model, PROBES):
            raise ValueError(f"the rebuilt tokenizer differs from {model_file} on {wrong}")
        self._shared = spark.sparkContext.broadcast(definition)
        self._threads = threads

    def encode(self, text: Column) -> Column:
        """A struct of the text's ``ids`` and ``exact``: whether decoding them gives the text back.

        A null text gives null ids and is exact; an empty one gives no ids.  A text with the
        marker character itself isn't exact, because decoding makes it a space.
        """
        shared, threads = self._shared, self._threads

        def run(texts: pa.Array) -> pa.Array:
            tokenizer = _tokenizer(shared.value, threads)
            cuts = '"Split"' in shared.value
            ids, exact, held, size = [], [], [], 0

            def flush():
                parts = [list(_pieces(t or "", cuts)) for t in held]
                found = iter(tokenizer.encode_batch_fast([p for x in parts for p in x], add_special_tokens=False))
                whole = [[i for _ in x for i in next(found).ids] for x in parts]
                back = tokenizer.decode_batch(whole, skip_special_tokens=False)
                ids.append(pa.array([None if t is None else x for t, x in zip(held, whole, strict=True)], pa.list_(pa.int32())))
                exact.extend(t is None or t == b for t, b in zip(held, back, strict=True))

            for value in texts:
                text = value.as_py()
                held.append(text)
                size += len(text or "")
                if size > _BATCH_CHARS:
                    flush()
                    held, size = [], 0
            flush()
            return pa.StructArray.from_arrays([pa.concat_arrays(ids), pa.array(exact, pa.bool_())], names=["ids", "exact"])

        return F.arrow_udf(run, "ids array<int>, exact boolean")(text)

    def decode(self, ids: Column) -> Column:
        """The text of each array of ids; null stays null."""
        shared, threads = self._shared, self._threads

        def run(rows: pa.Array) -> pa.Array:
            rows = rows.to_pylist()
            texts = _tokenizer(shared.value, threads).decode_batch([x or [] for x in rows], skip_special_tokens=False)
            return pa.array([None if x is None else t for x, t in zip(rows, texts, strict=True)], pa.string())

        return F.arrow_udf(run, "string")(ids)


def encode_documents(documents: DataFrame, model_file: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Ids, their number and the round-trip check of every document."""
    codec = SentencePieceCodec(documents.sparkSession, model_file)
    coded = documents.select(F.col(id_column), codec.encode(F.col(text_column)).alias("coded"))
    return coded.select(id_column, F.col("coded.ids").alias("ids"), F.coalesce(F.size("coded.ids"), F.lit(0)).alias("n_tokens"),
                        F.col("coded.exact").alias("exact"))
