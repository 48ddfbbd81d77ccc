"""SentencePiece encoding and decoding with a table of last tokens.

For merge-type (BPE) models the encoding of every prefix of a text ends in one certain
token. The encoder walks the text once: an Aho-Corasick automaton names the pieces that
end at each character, and the one piece that is compatible with the last token of the
prefix before it is stored. Reading the table from the end backwards gives the ids.
Two tokens are compatible when merging their joined text gives back just these two.

Defined results: a null text has null ids, an empty text has none, and null ids decode to
null. Texts are encoded whole, without begin or end ids. Other columns pass through.
"""

from __future__ import annotations

import codecs
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellscope.session import ensure_importable

SPACE = "▁"
#: Bounds of the per-process memos; a full memo starts afresh.
MAX_WORDS = 250_000
MAX_PAIRS = 400_000
MAX_MEMO_CHARS = 64
#: Rows whose ids are handed on at once.
ROWS = 500

codecs.register_error("piece_bytes", lambda err: ("�", err.start + 1))


class PieceCodec:
    """Encoder and decoder of one merge-type model with identity normalisation."""

    def __init__(self, model: bytes):
        import ahocorasick
        from sentencepiece import SentencePieceProcessor

        sp = SentencePieceProcessor(model_proto=model)
        self.pieces = [sp.id_to_piece(i) for i in range(sp.vocab_size())]
        self.byte_ids: dict[int, int] = {}
        self.silent = {i for i in range(len(self.pieces)) if sp.is_control(i)}
        self.unknown = sp.unk_id()
        self.ids: dict[str, int] = {}
        self.score: dict[str, float] = {}
        self.automaton = ahocorasick.Automaton()
        for i, piece in enumerate(self.pieces):
            if sp.is_byte(i):
                self.byte_ids[int(piece[3:5], 16)] = i
            elif i not in self.silent and i != self.unknown and not sp.is_unused(i):
                self.ids[piece] = i
                self.score[piece] = sp.get_score(i)
                self.automaton.add_word(piece, (i, len(piece)))
        self.automaton.make_automaton()
        if any(SPACE in piece.lstrip(SPACE) for piece in self.ids):
            raise ValueError("pieces with a space mark after other characters are not supported")
        # No piece spans a character before a space mark, nor a line feed that no piece holds:
        # the parts between can be encoded one by one.
        feed = "" if any("\n" in piece for piece in self.ids) else "\n"
        self.parts = re.compile(f"{SPACE}*[^{SPACE}{feed}]+|{SPACE}+" + (f"|{feed}" if feed else "")).findall
        self.value_of_byte = {i: b for b, i in self.byte_ids.items()}
        self.plain = [p.replace(SPACE, " ") for p in self.pieces]
        for i in self.silent:
            self.plain[i] = ""
        self.plain[self.unknown] = " ⁇ "
        self.words: dict[str, bytes] = {}
        self.pairs: dict[int, bool] = {}
        self.size = len(self.pieces)

    def merged(self, text: str) -> list[str]:
        """Plain merging, best score first and leftmost among equals; for short texts."""
        parts = list(text)
        while True:
            best, at = None, -1
            for k in range(len(parts) - 1):
                score = self.score.get(parts[k] + parts[k + 1])
                if score is not None and (best is None or score > best):
                    best, at = score, k
            if best is None:
                return parts
            parts[at : at + 2] = [parts[at] + parts[at + 1]]

    def compatible(self, left: int, right: int) -> bool:
        """Whether ``right`` can follow ``left``; -1 stands for the start or a character without a piece."""
        own = [self.pieces[i] for i in (left, right) if i >= 0]
        if len(self.pairs) >= MAX_PAIRS:
            self.pairs.clear()
        fits = self.pairs[left * self.size + right] = self.merged("".join(own)) == own
        return fits

    def encode_part(self, text: str) -> bytes:
        """Ids of one part as packed 32-bit integers."""
        # last[n] is the last token of the first n characters.
        last = [-1] * (len(text) + 1)
        size, known = self.size, self.pairs.get
        for end, (piece, length) in self.automaton.iter(text):
            if last[end + 1] < 0:
                left = last[end + 1 - length]
                fits = known(left * size + piece)
                if fits or fits is None and self.compatible(left, piece):
                    last[end + 1] = piece
        ids: list[int] = []
        at = len(text)
        while at:
            piece = last[at]
            if piece >= 0:
                ids.append(piece)
                at -= len(self.pieces[piece])
            else:
                at -= 1
                raw = text[at].encode("utf-8", "replace")
                ids.extend([self.byte_ids.get(b, self.unknown) for b in reversed(raw)])
        ids.reverse()
        return array("i", ids).tobytes()

    def encode(self, text: str) -> np.ndarray:
        """Ids of a whole text."""
        parts = self.parts(SPACE + text.replace(" ", SPACE)) if text else []
        own: dict[str, bytes] = {}
        for part in set(parts).difference(self.words):
            own[part] = self.encode_part(part)
        known = self.words
        if own:
            if len(known) + len(own) > MAX_WORDS:
                self.words = known = {part: known[part] for part in set(parts).intersection(known)}
            known.update(own)
        ids = np.frombuffer(b"".join(map(known.__getitem__, parts)), np.int32)
        for part in own:
            if len(part) > MAX_MEMO_CHARS:
                del known[part]
        return ids

    def decode(self, ids: list[int]) -> str:
        """Text of ids; bytes that form no character become replacement characters."""
        plain = self.plain
        if self.value_of_byte.keys().isdisjoint(ids):
            text = "".join([plain[i] for i in ids])
        else:
            out: list[str] = []
            run = bytearray()
            for i in ids:
                value = self.value_of_byte.get(i)
                if value is not None:
                    run.append(value)
                    continue
                if run:
                    out.append(run.decode("utf-8", "piece_bytes"))
                    run.clear()
                out.append(plain[i])
            out.append(run.decode("utf-8", "piece_bytes"))
            text = "".join(out)
        first = next((i for i in ids if i not in self.silent), None)
        return text[1:] if first is not None and self.pieces[first].startswith(SPACE) else text


@lru_cache(maxsize=2)
def codec_of(model: bytes) -> PieceCodec:
    return PieceCodec(model)


def read_model(path: str) -> bytes:
    """The model file's bytes, which travel to the executors with the task."""
    with open(path, "rb") as file:
        return file.read()


def _column(values: list) -> pd.Series:
    return pd.Series(values, dtype=object)


def encoded(text: Column, model: bytes) -> Column:
    """Token ids of a text column."""

    @F.pandas_udf("array<int>")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        codec = codec_of(model)
        for texts in batches:
            for at in range(0, len(texts), ROWS):
                yield _column([None if t is None else codec.encode(t) for t in texts.iloc[at : at + ROWS]])

    return encode(text)


def decoded(ids: Column, model: bytes) -> Column:
    """Text of a column of token ids."""

    @F.pandas_udf("string")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        codec = codec_of(model)
        for rows in batches:
            yield _column([None if r is None else codec.decode(r.tolist()) for r in rows])

    return decode(ids)


def round_trip(text: Column, model: bytes) -> Column:
    """Token ids of a text column and the text decoded from them, in one pass over the data."""

    @F.pandas_udf("token_ids array<int>, decoded string")
    def both(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        codec = codec_of(model)
        for texts in batches:
            for at in range(0, len(texts), ROWS):
                ids = [None if t is None else codec.encode(t) for t in texts.iloc[at : at + ROWS]]
                yield pd.DataFrame({"token_ids": _column(ids), "decoded": _column([None if r is None else codec.decode(r.tolist()) for r in ids])})

    return both(text)


def with_token_ids(docs: DataFrame, model: bytes, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """``docs`` with a column of token ids; a column of that name is replaced."""
    ensure_importable(docs.sparkSession)
    return docs.withColumn(ids, encoded(F.col(text), model))


def with_decoded_text(docs: DataFrame, model: bytes, ids: str = "token_ids", text: str = "decoded") -> DataFrame:
    """``docs`` with a column of decoded text; a column of that name is replaced."""
    ensure_importable(docs.sparkSession)
    return docs.withColumn(text, decoded(F.col(ids), model))
