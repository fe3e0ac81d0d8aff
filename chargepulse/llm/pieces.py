"""SentencePiece encoding and decoding of whole documents.

Byte-pair merges are not replayed.  For every prefix of a word exactly one token
can stand last, so a table of last tokens is filled from left to right: an
automaton finds the vocabulary's pieces that end at each character, and a piece
fits if it stays apart from the last token of the text before it.  Whether two
tokens stay apart depends on these two alone and is remembered.  Going backwards
through the table then yields the ids.

No piece reaches from a letter over a blank, so words are encoded on their own,
and the ids of frequent words are kept.
"""

from __future__ import annotations

import re
from array import array
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from sentencepiece import sentencepiece_model_pb2

CACHE = 500_000
BATCH_BYTES = 8 << 20
BLANK = "▁"
MANY = 1 << 24
LOWEST = float("-inf")


class PieceEncoder(dict):
    """Ids of words as little-endian unsigned 32-bit integers, by word.

    A key is the text after a blank, or ``BLANK`` and the text after a line break.  ``model`` holds the bytes of a BPE model with
    byte fallback and no normalisation of its own; others raise ``ValueError``.
    """

    def __init__(self, model: bytes) -> None:
        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        spec = proto.normalizer_spec
        if (
            proto.trainer_spec.model_type != 2
            or not proto.trainer_spec.byte_fallback
            or spec.precompiled_charsmap
            or spec.remove_extra_whitespaces
            or not spec.add_dummy_prefix
            or any(BLANK in p.piece.lstrip(BLANK) for p in proto.pieces)
        ):
            raise ValueError("only BPE models with byte fallback and without normalisation are supported")
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.ends = tuple(np.array([i], "<u4").tobytes() for i in (self.library.bos_id(), self.library.eos_id()))
        self.score = {p.piece: p.score for p in proto.pieces if p.type == 1}
        self.piece = [p.piece for p in proto.pieces]
        self.length = [len(p) for p in self.piece]
        self.bytes = [self.library.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.line_break = array("I", [self.bytes[10]]).tobytes()
        self.apart: dict[int, bool] = {}
        self.matches = ahocorasick.Automaton()
        for i, p in enumerate(proto.pieces):
            if p.type == 1:
                self.matches.add_word(p.piece, (len(p.piece), i))
        self.matches.make_automaton()

    def merged(self, text: str) -> list[str]:
        """The pieces of a short text, by merging the best pair again and again."""
        parts, score = list(text), self.score.get
        while True:
            found = [score(a + b, LOWEST) for a, b in zip(parts, parts[1:], strict=False)]
            best = max(found, default=LOWEST)
            if best == LOWEST:
                return parts
            i = found.index(best)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]

    def _stay_apart(self, left: int, right: int) -> bool:
        """``left`` is -1 at the start of a text."""
        pair = [self.piece[i] for i in (left, right) if i >= 0]
        out = self.apart[left * MANY + right] = self.merged("".join(pair)) == pair
        return out

    def ids(self, text: str) -> bytes:
        """Ids of a text whose blanks are written as ``BLANK``."""
        last = [-1] * (len(text) + 1)  # -1: a character outside the vocabulary, or the start
        apart = self.apart.get
        for end, (length, i) in self.matches.iter(text):  # of pieces with one end the longest comes first
            if last[end + 1] < 0:
                left = last[end + 1 - length]
                fits = apart(left * MANY + i)
                if self._stay_apart(left, i) if fits is None else fits:
                    last[end + 1] = i
        out, at = [], len(text)
        while at:
            i = last[at]
            if i < 0:
                out.extend(self.bytes[b] for b in reversed(text[at - 1].encode()))
                at -= 1
            else:
                out.append(i)
                at -= self.length[i]
        return array("I", out[::-1]).tobytes()

    def __missing__(self, word: str) -> bytes:
        first, *rest = word.split("\n")
        if rest:  # a line break is no part of any piece
            return self[first] + b"".join(self.line_break + (self[BLANK + w] if w else b"") for w in rest)
        out = self[word] = self.ids(word[1:] if word[:1] == BLANK else BLANK + word)
        return out

    def encode(self, text: str | None) -> bytes:
        """Ids of a whole text between the begin and end ids."""
        if not text:
            return b"".join(self.ends)
        if len(self) > CACHE:
            self.clear()
        text = text.replace(BLANK, " ")
        if "  " in text or text[0] == " " or text[-1] == " ":
            words = re.findall(" +[^ ]*", " " + text)
            ids = (self[w[1:]] if w[1:2] != " " else self.ids(w.replace(" ", BLANK)) for w in words)
        else:
            ids = map(self.__getitem__, text.split(" "))
        return self.ends[0] + b"".join(ids) + self.ends[1]

    def decode(self, ids: bytes) -> str:
        return self.library.decode(np.frombuffer(ids, "<u4").tolist())


@lru_cache(maxsize=1)
def _encoder(model: bytes) -> PieceEncoder:
    """One encoder for all tasks of a Python process."""
    return PieceEncoder(model)


def encode_documents(docs: DataFrame, model: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id``, ``n_tokens``, ``ids`` and ``decoded`` of every document.

    ``ids`` are what the sentencepiece library returns with begin and end ids, as
    little-endian unsigned 32-bit integers; ``decoded`` is its text for them.
    Null texts are encoded as empty ones.  Repeated rows each get a row.
    """

    def run(batches):
        encoder = _encoder(model)
        for batch in batches:
            rows, size, start = [], 0, 0
            for i, text in enumerate(batch.column(1)):
                ids = encoder.encode(text.as_py())
                rows.append((len(ids) // 4, ids, encoder.decode(ids)))
                size += 2 * len(ids)
                if size > BATCH_BYTES or i + 1 == len(batch):
                    yield pa.record_batch([batch.column(0)[start : i + 1], *(pa.array(c, t) for c, t in zip(zip(*rows, strict=True), kinds, strict=True))], names)
                    rows, size, start = [], 0, i + 1

    names, kinds = [id_col, "n_tokens", "ids", "decoded"], (pa.int64(), pa.binary(), pa.string())
    return docs.select(id_col, text_col).mapInArrow(run, f"`{id_col}` {docs.schema[id_col].dataType.simpleString()}, n_tokens long, ids binary, decoded string")
