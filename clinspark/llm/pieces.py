"""SentencePiece encoding by streaming Viterbi, and decoding.

The text is cut into pieces from left to right. Only a window as long as the
longest piece is kept open: as soon as the paths back from all its boundaries
meet in one boundary, the pieces before it are final and leave the window.

For unigram models the best path has the highest sum of piece scores. For BPE
models a path survives if each two neighbouring pieces are what merging their
joint text gives, which leaves the same pieces as merging the whole text.

No piece crosses from a character to a following blank, or between Latin letters
and other characters, so all paths meet at both ends of each word, and words already
seen come from a bounded memory.
"""

from __future__ import annotations

import math
import os
import re
from array import array
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

BLANK = "▁"
MEMORY = 120_000  # words that a Python worker remembers, twice
REMEMBERED = 64  # longest word kept in memory, in characters
HEAD = 5  # first characters of a word whose boundaries are remembered
_LATIN = "a-zA-ZÀ-ɏ"
_WORDS = re.compile(f" *[{_LATIN}]+| *[^{_LATIN} ]+| +")
_CROSSING = re.compile(f"[^ ] |[{_LATIN}][^{_LATIN} ]|[^{_LATIN} ][{_LATIN}]")


@dataclass(frozen=True)
class PieceModel:
    """The parts of a ``.model`` file that encoding and decoding need."""

    scores: dict[str, float]
    ids: dict[str, int]
    surfaces: list[bytes]
    byte_ids: list[int]  # by byte value; empty without byte fallback
    unknown: int
    bpe: bool
    prefix: bool


def read_model(path: str | None = None) -> PieceModel:
    """Read a SentencePiece model that leaves texts unnormalised.

    ``path`` is the file, or by default ``piece_bpe_32k.model`` in the folder
    that the environment variable ``TOKENIZER_DIR`` names.
    """
    from sentencepiece import sentencepiece_model_pb2 as pb

    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    proto = pb.ModelProto()
    with open(path, "rb") as file:
        proto.ParseFromString(file.read())
    kinds, spec = pb.ModelProto.SentencePiece, proto.normalizer_spec
    if spec.precompiled_charsmap or spec.remove_extra_whitespaces or proto.trainer_spec.model_type not in (1, 2):
        raise ValueError("only unigram and BPE models without normalisation are supported")
    if any(p.type in (kinds.USER_DEFINED, kinds.UNUSED) for p in proto.pieces):
        raise ValueError("user-defined and unused pieces are not supported")
    normal = {p.piece.replace(BLANK, " "): i for i, p in enumerate(proto.pieces) if p.type == kinds.NORMAL}
    if any(map(_CROSSING.search, normal)):
        raise ValueError("pieces that cross from a word to the next are not supported")
    surfaces = [
        bytes([int(p.piece[1:-1], 16)]) if p.type == kinds.BYTE else p.piece.replace(BLANK, " ").encode() if p.type == kinds.NORMAL else b""
        for p in proto.pieces
    ]
    byte_ids = [i for i, p in enumerate(proto.pieces) if p.type == kinds.BYTE]
    unknown = next(i for i, p in enumerate(proto.pieces) if p.type == kinds.UNKNOWN)
    surfaces[unknown] = proto.trainer_spec.unk_surface.encode()
    return PieceModel(
        {p: proto.pieces[i].score for p, i in normal.items()},
        normal,
        surfaces,
        sorted(byte_ids, key=lambda i: surfaces[i]),
        unknown,
        proto.trainer_spec.model_type == 2,
        spec.add_dummy_prefix,
    )


class PieceEncoder:
    """Encodes texts one after another; words met again are looked up.

    Pieces are handled by number; a character without a piece has ``NONE``.
    """

    NONE = -1

    def __init__(self, model: PieceModel):
        self.model = model
        self.ids = model.ids
        self.longest = max(map(len, model.ids), default=1)
        self.lowest = min(model.scores.values(), default=0.0) - 10.0
        self.recent: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.heads: dict[str, tuple[list[int], list[int], list[float]]] = {}
        self.pairs: dict[int, bool] = {}
        if model.bpe:
            # What a piece is merged from, and when: earlier merges have higher scores.
            self.halves: dict[int, tuple[int, int]] = {}
            self.when = {i: -model.scores[p] if len(p) > 1 else -math.inf for p, i in model.ids.items()}
            merged = {p: self._merge(p) for p in model.ids}
            self.ids = {p: i for p, i in model.ids.items() if merged[p] is not None}
            self.halves = {i: merged[p] for p, i in self.ids.items()}
            self.names = {i: p for p, i in self.ids.items()}
        # Every ending of a piece; ``NONE`` where it is no piece itself.
        self.ends = {p[k:]: self.NONE for p in self.ids for k in range(len(p))} | self.ids

    def encode(self, text: str | None) -> np.ndarray:
        """Piece ids of a text as int32; none for a null or empty text."""
        if not text:
            return np.zeros(0, np.int32)
        text = text.replace(BLANK, " ")
        words = _WORDS.findall(" " + text if self.model.prefix else text)
        found = list(map(self.recent.get, words))
        if None in found:
            for i, ids in enumerate(found):
                if ids is None:
                    found[i] = self._word(words[i])
        ids = np.frombuffer(b"".join(found), np.int32)
        if not self.model.byte_ids:  # neighbouring unknowns count once
            ids = ids[np.concatenate(([True], (ids[1:] != self.model.unknown) | (ids[:-1] != self.model.unknown)))]
        return ids

    def _word(self, word: str) -> bytes:
        ids = self.recent.get(word) or self.older.get(word)
        if ids is None:
            ids = array("i", self._stream(word)).tobytes()
        if len(word) <= REMEMBERED:
            if len(self.recent) >= MEMORY:
                self.older, self.recent = self.recent, {}
            self.recent[word] = ids
        return ids

    def _stream(self, text: str) -> Iterator[int]:
        """Stream the ids of ``text``, holding no more than an open window."""
        # By boundary of the window: the best path's last piece, its start and score.
        last, back, total = self._head(text[:HEAD])
        done, size, longest = 0, 4 * self.longest, self.longest
        while done + size < len(text):
            window = text[done : done + size]
            self._extend(window, last, back, total)
            to = self._meeting(back, longest)
            if to:
                yield from self._path(window, last, back, to)
                last, back, total = last[to:], [max(0, b - to) for b in back[to:]], total[to:]
                done += to
            size = max(4 * longest if to else 2 * size, len(last) + longest)
        window = text[done:]
        self._extend(window, last, back, total)
        yield from self._path(window, last, back, len(window))

    def _head(self, head: str) -> tuple[list[int], list[int], list[float]]:
        """The boundaries of a word's first characters, which many words share."""
        known = self.heads.get(head)
        if known is None:
            known = [self.NONE], [0], [0.0]
            self._extend(head, *known)
            if len(self.heads) >= MEMORY // 4:
                self.heads.clear()
            self.heads[head] = known
        last, back, total = known
        return last[:], back[:], total[:]

    def _extend(self, text: str, last: list[int], back: list[int], total: list[float]) -> None:
        """Find the best path to each boundary of ``text`` that has none yet."""
        get, scores, pairs = self.ends.get, self.model.scores, self.pairs
        if self.model.bpe:  # only one piece fits the path before it
            for end in range(len(last), len(text) + 1):
                best, start, at = self.NONE, end - 1, end
                while at:
                    at -= 1
                    i = get(text[at:end])
                    if i is None:  # no piece ends like this
                        break
                    if i >= 0:
                        before = last[at]
                        if before >= 0:
                            fits = pairs.get(before << 32 | i)
                            if not (self._fits(before, i) if fits is None else fits):
                                continue
                        best, start = i, at
                        break
                last.append(best)
                back.append(start)
            return
        for end in range(len(last), len(text) + 1):
            best, start, score, at = self.NONE, end - 1, total[-1] + self.lowest, end  # a character without a piece
            while at:
                at -= 1
                piece = text[at:end]
                i = get(piece)
                if i is None:
                    break
                if i >= 0 and total[at] + scores[piece] >= score:
                    best, start, score = i, at, total[at] + scores[piece]
            last.append(best)
            back.append(start)
            total.append(score)

    def _path(self, text: str, last: list[int], back: list[int], at: int) -> list[int]:
        """Ids of the best path from the window's start to boundary ``at``."""
        path: list[int] = []
        while at > 0:
            if last[at] >= 0:
                path.append(last[at])
            elif self.model.byte_ids:
                path += [self.model.byte_ids[b] for b in reversed(text[back[at] : at].encode("utf-8", "replace"))]
            else:
                path.append(self.model.unknown)
            at = back[at]
        return path[::-1]

    @staticmethod
    def _meeting(back: list[int], longest: int) -> int:
        """The last boundary that the paths to all open boundaries share."""
        open_ = set(range(len(back) - longest, len(back)))
        while len(open_) > 1:
            at = max(open_)
            open_.remove(at)
            open_.add(back[at])
        return open_.pop()

    def _fits(self, a: int, b: int) -> bool:
        """Whether merging the joint text of two pieces gives these two again.

        It does unless a merge across their border comes before those that
        made the parts on either side of it.
        """
        x, y, until, tie = a, b, math.inf, False
        if self.names[a].isspace() or self.names[b].isspace():  # runs of blanks share one score
            fits = self._merge(self.names[a] + self.names[b], (a, b)) is not None
        else:
            while True:
                joint = self.ids.get(self.names[x] + self.names[y])
                if joint is not None and (self.when[joint] < until or tie and self.when[joint] == until):
                    fits = False
                    break
                if self.when[x] > self.when[y]:
                    until, tie, x = self.when[x], False, self.halves[x][1]
                elif self.when[y] > -math.inf:
                    until, tie, y = self.when[y], True, self.halves[y][0]
                else:
                    fits = True
                    break
        if len(self.pairs) >= 2 * MEMORY:
            self.pairs.clear()
        self.pairs[a << 32 | b] = fits
        return fits

    def _merge(self, text: str, to: tuple[int, int] | None = None) -> tuple[int, int] | None:
        """Merge neighbours, the highest score and then the leftmost first.

        Returns the last two parts, by id, if ``text`` ends as one piece or as
        the two pieces ``to``; else None.
        """
        ids, scores, parts = self.model.ids, self.model.scores, list(text)
        if len(parts) == 1:
            return (ids[text], ids[text])
        while len(parts) > (2 if to is None else 1):
            joints = [(-scores[j], i) for i, j in enumerate(map(str.__add__, parts, parts[1:])) if j in scores]
            if not joints:
                break
            i = min(joints)[1]
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        if len(parts) != 2:
            return None
        pair = (ids.get(parts[0], self.NONE), ids.get(parts[1], self.NONE))
        return pair if to is None or pair == to else None


def decode_ids(model: PieceModel, ids: list[int]) -> str:
    """The text of piece ids; bytes that are no UTF-8 become U+FFFD."""
    text = b"".join(map(model.surfaces.__getitem__, ids)).decode("utf-8", "replace")
    return text[1:] if model.prefix and text[:1] == " " else text


def encode_pieces(spark: SparkSession, model: PieceModel, text: str = "text") -> Column:
    """Piece ids of a text column as ``array<int>``; empty for null and empty texts."""
    return encode_checked(spark, model, text)["ids"]


def encode_checked(spark: SparkSession, model: PieceModel, text: str = "text") -> Column:
    """Struct ``ids, round_trip``: piece ids, and whether they decode to the
    text. A null text counts as an empty one."""
    shared = spark.sparkContext.broadcast(PieceEncoder(model))  # a worker keeps its words from task to task

    @F.arrow_udf("ids array<int>, round_trip boolean")
    def encode(texts: pa.Array) -> pa.Array:
        # One text at a time is a Python object; the ids stay flat.
        encoder, ids, same = shared.value, [np.zeros(0, np.int32)], []
        for text in (t.as_py() for t in texts):
            ids.append(encoder.encode(text))
            same.append(decode_ids(encoder.model, ids[-1].tolist()) == (text or ""))
        ends = np.cumsum([len(x) for x in ids], dtype=np.int32)
        lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids)))
        return pa.StructArray.from_arrays([lists, pa.array(same, pa.bool_())], ["ids", "round_trip"])

    return encode.asNondeterministic()(text)


def decode_pieces(spark: SparkSession, model: PieceModel, ids: str = "ids") -> Column:
    """The texts of a column of piece ids; null for null."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("string")
    def decode(column: pd.Series) -> pd.Series:
        return pd.Series([None if x is None else decode_ids(shared.value, x.tolist()) for x in column], dtype=object)

    return decode.asNondeterministic()(ids)
