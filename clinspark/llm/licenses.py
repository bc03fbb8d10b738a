"""License notices in documents, found by MinHash over overlapping windows.

Every notice becomes word shingles, and its windows of 1, 2, 4 or 8 shingles are
indexed by minimum hashes, two to a band. Windows of the same lengths slide over
the document word by word and are looked up. A changed word breaks five
shingles, so a notice of which four fifths are left nearly always has an intact
window, which is retrieved for certain; with eight bands, a window that shares
only three quarters of its shingles still is with a probability above 0.99.
Exact shingle containment then decides, and the words that tell a license from
its relatives, such as its version, must agree. The notices known are those of
:mod:`clinspark.llm.notices`; SPDX lines may name any license.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinspark.llm.decontamination import normalised
from clinspark.llm.notices import NOTICES, TELLING

SHINGLE = 5  # words; a shorter notice is one shingle
CONTAINED = 0.8  # share of a notice's shingles that a document must hold
BANDS = 8  # of two minimum hashes each
WINDOWS = (1, 2, 4, 8)  # shingles; a notice takes the longest that fits
_BLOCK = 1 << 16  # words handled at once
_BITS = 20

# The line that names a file's license as an SPDX expression.
_SPDX_KEY = re.compile(rb"(?<![^ ])spdx license identifier(?![^ ])")
_SPDX = re.compile(rb"SPDX-License-Identifier:[ \t]*(\(*[\w.+-]+\)*(?:[ \t]+(?:AND|OR|WITH)[ \t]+\(*[\w.+-]+\)*)*)", re.IGNORECASE)


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse, modulo 2**64."""
    base = 0x9E3779B97F4A7C15
    with np.errstate(over="ignore"):
        return tuple(np.cumprod(np.full(size, b, np.uint64)) for b in (base, pow(base, -1, 2**64)))


def word_hashes(flat: bytes) -> np.ndarray:
    """A 64-bit hash of each blank-separated word, in one pass over the bytes."""
    codes = np.frombuffer(flat, np.uint8)
    edges = np.flatnonzero(np.diff(np.concatenate(([False], codes != 32, [False])).astype(np.int8)))
    start, end = edges[::2], edges[1::2]
    power, inverse = _powers(max(1 << 17, 1 << len(flat).bit_length()))
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum((codes.astype(np.uint64) + np.uint64(1)) * power[: len(codes)])))
    return _mixed((sums[end] - sums[start]) * inverse[start])


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _shingles(words: np.ndarray, size: int) -> np.ndarray:
    count = len(words) - size + 1
    total = words[:count].copy()
    for i in range(1, size):
        total = total * np.uint64(0xA0761D6478BD642F) + words[i : i + count]
    return _mixed(total)


def _bands(shingles: np.ndarray, windows: list[int]) -> dict[int, np.ndarray]:
    """Band keys by window length: bands x windows that start at each shingle.

    A window of one shingle needs one band, since all its minima say the same.
    """
    rng = np.random.default_rng(21)
    factors = rng.integers(1, 2**63, 2 * BANDS, dtype=np.uint64) | np.uint64(1)
    keys: dict[int, list[np.ndarray]] = {w: [] for w in windows if w <= len(shingles)}
    for a, b in zip(factors[::2], factors[1::2], strict=True):
        low, other, held = shingles * a, shingles * b, 1
        while True:
            if held in keys and (held > 1 or not keys[held]):
                keys[held].append((low ^ (other >> np.uint64(17))) * np.uint64(0xD6E8FEB86659FD93))
            if held >= max(keys, default=0):
                break
            low, other = np.minimum(low[:-held], low[held:]), np.minimum(other[:-held], other[held:])
            held *= 2
    return {w: np.stack(k) for w, k in keys.items()}


class NoticeIndex:
    """Band keys of all notices, by shingle length and window length."""

    def __init__(self, notices: Iterable[tuple[str, str]]):
        self.notices = []
        self.index: dict[tuple[int, int], dict[int, set[tuple[int, int]]]] = {}
        for name, text in notices:
            words = normalised(text).split()
            if not words:
                continue
            size = min(SHINGLE, len(words))
            parts: dict[tuple[bytes, ...], tuple[int, int]] = {}  # first and last place of each shingle
            for i in range(len(words) - size + 1):
                shingle = tuple(words[i : i + size])
                parts[shingle] = (parts.get(shingle, (i, i))[0], i)
            shingles = _shingles(word_hashes(b" ".join(words)), size)
            window = max(w for w in WINDOWS if w <= len(shingles))
            keys = _bands(shingles, [window])[window]
            for at in range(keys.shape[1]):
                for key in keys[:, at].tolist():
                    self.index.setdefault((size, window), {}).setdefault(key, set()).add((len(self.notices), at))
            self.notices.append((name, len(words), size, parts, _telling(name, words)))
        self.seen, self.keys = {}, {}
        for form, keys in self.index.items():  # a small table that most windows fail
            self.seen[form] = np.zeros(1 << _BITS, bool)
            self.keys[form] = np.sort(np.array(list(keys), np.uint64))
            self.seen[form][self.keys[form] >> np.uint64(64 - _BITS)] = True

    def scan(self, text: str | None) -> list[tuple[str, int, int, float]]:
        """Notices in a text: license, first word, end, share of shingles held."""
        flat = normalised(text)
        words, hashes, found, tried = None, word_hashes(flat), {}, set()
        for size in {size for size, _ in self.index}:
            windows = [w for s, w in self.index if s == size]
            reach = size + max(windows) - 1
            for first in range(0, len(hashes) - size + 1, _BLOCK):
                shingles = _shingles(hashes[first : first + _BLOCK + reach - 1], size)
                for window, keys in _bands(shingles, windows).items():
                    index, known = self.index[size, window], self.keys[size, window]
                    bands, places = np.nonzero(self.seen[size, window][keys >> np.uint64(64 - _BITS)])
                    maybe = keys[bands, places]
                    held = known[np.minimum(np.searchsorted(known, maybe), len(known) - 1)] == maybe
                    for key, at in zip(maybe[held].tolist(), places[held].tolist(), strict=True):
                        for notice, offset in index[key]:
                            near = first + at - offset
                            if (notice, near) in tried:
                                continue
                            tried.add((notice, near))
                            words = words or flat.split()
                            span = self._contained(words, notice, near)
                            if span:
                                key = (self.notices[notice][0], span[0])
                                found[key] = max(span, found.get(key, span), key=lambda s: (s[2], s[1]))
        return _apart(sorted([*_spdx(text, flat), *((a, b, name, share) for (name, a), (_, b, share) in found.items())]))

    def _contained(self, words: list[bytes], notice: int, near: int) -> tuple[int, int, float] | None:
        """Where the notice lies around word ``near``, if enough of it does."""
        _, length, size, parts, (needed, foreign) = self.notices[notice]
        slack = length // 4
        held, places = set(), []
        for i in range(max(0, near - slack), min(len(words) - size + 1, near + length - size + 1 + slack)):
            shingle = tuple(words[i : i + size])
            if shingle in parts:
                held.add(shingle)
                places.append(i)
        share = len(held) / len(parts)
        if share < CONTAINED:
            return None
        start, end = places[0], places[-1] + size
        # Changed words at either end belong to the notice, too.
        before = parts[tuple(words[start : start + size])][0]
        after = length - size - parts[tuple(words[end - size : end])][1]
        whole = words[max(0, start - before) : end + after]
        rest = iter(whole)
        if not all(w in rest for w in needed) or not foreign.isdisjoint(whole):
            return None
        return start, end, share


def _telling(name: str, words: list[bytes]) -> tuple[list[bytes], frozenset[bytes]]:
    """Words of a notice that must be there, in order, and words of its relatives that must not."""
    numbers = re.findall(r"\d+", name)
    known = {w.encode() for w in (*TELLING, *numbers, *(f"v{n}" for n in numbers))}
    return [w for w in words if w in known], frozenset(w.encode() for w in TELLING) - set(words)


def _spdx(text: str | None, flat: bytes) -> Iterable[tuple[int, int, str, float]]:
    """Lines that name a license by its SPDX expression."""
    raw = None
    for key in _SPDX_KEY.finditer(flat):
        raw = raw or text.encode("utf-8", "replace")
        line = _SPDX.match(raw, key.start())
        if line:
            start = len(flat[: line.start()].split())
            yield start, start + len(flat[line.start() : line.end()].split()), " ".join(line[1].decode().split()), 1.0


def _apart(found: list[tuple[int, int, str, float]]) -> list[tuple[str, int, int, float]]:
    """Of overlapping notices, the one that matches more words, then more fully."""
    kept: list[tuple[int, int, str, float]] = []
    for x in found:
        if kept and x[0] < kept[-1][1]:
            if (x[1] - x[0], x[3]) > (kept[-1][1] - kept[-1][0], kept[-1][3]):
                kept[-1] = x
        else:
            kept.append(x)
    return [(name, a, b, share) for a, b, name, share in kept]


def find_licenses(docs: DataFrame, notices: Iterable[tuple[str, str]] = NOTICES) -> DataFrame:
    """License notices in each row of ``docs`` (``doc_id``, ``text``).

    Returns ``doc_id, notices``: an array of ``license, start, end, share`` by
    place, counted in words, that is empty for null, empty and clean texts.
    Overlapping notices give way to the longest.
    """
    shared = docs.sparkSession.sparkContext.broadcast(NoticeIndex(notices))

    @F.pandas_udf("array<struct<license: string, start: bigint, end: bigint, share: double>>")
    def scan(texts: pd.Series) -> pd.Series:
        names = ("license", "start", "end", "share")
        return pd.Series([[dict(zip(names, x, strict=True)) for x in shared.value.scan(t)] for t in texts], dtype=object)

    return docs.select("doc_id", scan.asNondeterministic()("text").alias("notices"))
