"""Benchmark decontamination with a generalised suffix automaton.

The test items, as lower-case words, become one automaton. A document streams
through it and the longest match that ends at each word is tracked. A match of
``window`` words, or of a whole shorter item, is contamination: every word in
it is hit, and the items that hold the matched words are named.

The automaton is broadcast, so its size is bounded: items are taken in blocks
of at most ``block_words`` words (one longer item is a block of its own), and
the documents are matched with each block.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WINDOW = 10
BLOCK_WORDS = 200_000
COVERAGE = 0.8  # share of a short item, in a row, that is cut out of a text

# Words are runs of digits, letters a-z and anything beyond ASCII, after
# A-Z became a-z. The table turns every other byte into a blank.
_WORD = bytes(range(0x30, 0x3A)) + bytes(range(0x61, 0x7B)) + bytes(range(0x80, 0x100))
_TABLE = bytes(b if b in _WORD else 0x20 for b in bytes(range(256)).lower())
_RUN = re.compile(rb"[^ ]+")


def normalised(text: str | None) -> bytes:
    """The text's UTF-8 bytes with lower-case words and blanks between them; offsets stay."""
    return text.encode("utf-8", "replace").translate(_TABLE) if text else b""


class ItemAutomaton:
    """Suffix automaton over all items of a block, with their windows marked.

    An item's windows have ``window`` words, or ``coverage`` of the item if that
    is less.
    """

    def __init__(self, items: Iterable[tuple[str | None, list[bytes]]], window: int, coverage: float = 1.0):
        self.window = window
        self.vocabulary: dict[bytes, int] = {}
        self.next: list[dict[int, int]] = [{}]
        self.link = [-1]
        self.length = [0]
        held = []
        for name, words in items:
            ids = [self.vocabulary.setdefault(w, len(self.vocabulary)) for w in words]
            last = 0
            for x in ids:
                last = self._extend(last, x)
            held.append((name, ids))
        sizes = [min(window, math.ceil(coverage * len(ids) - 1e-9)) for _, ids in held]
        self.least = min([window, *filter(None, sizes)])
        # By state of a window: the items that hold it, by its length.
        self.marks: dict[int, dict[int, set[str]]] = {}
        for (name, ids), size in zip(held, sizes, strict=True):
            state = 0
            for i, x in enumerate(ids, 1):
                state = self.next[state][x]
                if i >= size:
                    self.marks.setdefault(self._suffix(state, size), {}).setdefault(size, set()).update([name] if name is not None else [])

    def _extend(self, last: int, x: int) -> int:
        nxt, link, length = self.next, self.link, self.length
        if x in nxt[last]:
            return self._split(last, x)
        new = len(nxt)
        nxt.append({})
        link.append(0)
        length.append(length[last] + 1)
        p = last
        while p >= 0 and x not in nxt[p]:
            nxt[p][x] = new
            p = link[p]
        if p >= 0:
            link[new] = self._split(p, x)
        return new

    def _split(self, p: int, x: int) -> int:
        """The state of exactly the longest word sequence of ``p`` followed by ``x``."""
        nxt, link, length = self.next, self.link, self.length
        q = nxt[p][x]
        if length[q] == length[p] + 1:
            return q
        copy = len(nxt)
        nxt.append(dict(nxt[q]))
        link.append(link[q])
        length.append(length[p] + 1)
        link[q] = copy
        while p >= 0 and nxt[p].get(x) == q:
            nxt[p][x] = copy
            p = link[p]
        return copy

    def _suffix(self, state: int, size: int) -> int:
        """The state of the last ``size`` words of ``state``."""
        while self.length[self.link[state]] >= size:
            state = self.link[state]
        return state

    def match(self, ids: list[int]) -> Iterator[tuple[int, int, set[str]]]:
        """Word ranges ``start, end`` of windows in ``ids``, with their items."""
        state = size = 0
        for end, x in enumerate(ids, 1):
            while state and x not in self.next[state]:
                state = self.link[state]
                size = self.length[state]
            if x in self.next[state]:
                state = self.next[state][x]
                size += 1
            if size < self.least:
                continue
            at = state
            while at > 0:
                for length, names in self.marks.get(at, {}).items():
                    if length <= size:
                        yield end - length, end, names
                at = self.link[at]

    def scan(self, words: list[bytes]) -> tuple[np.ndarray, set[str]]:
        """Which words are hit, and the items found."""
        ids = np.fromiter(map(self.vocabulary.get, words, [-1] * len(words)), np.int64, len(words))
        hit, items = np.zeros(len(words) + 1, np.int64), set()
        # Only runs of words that the items know can hold a window.
        edges = np.flatnonzero(np.diff(np.concatenate(([False], ids >= 0, [False])).astype(np.int8)))
        for a, b in zip(edges[::2].tolist(), edges[1::2].tolist(), strict=True):
            if b - a >= self.least:
                for start, end, names in self.match(ids[a:b].tolist()):
                    hit[a + start] += 1
                    hit[a + end] -= 1
                    items |= names
        return np.cumsum(hit[:-1]) > 0, items


def automata(items: DataFrame, window: int = WINDOW, block_words: int = BLOCK_WORDS, coverage: float = 1.0) -> Iterator[ItemAutomaton]:
    """Build the items' automata block by block; at least one, if empty."""
    block: list[tuple[str | None, list[bytes]]] = []
    held = 0
    for name, text in items.select(F.col("item_id").cast("string"), "text").toLocalIterator():
        words = normalised(text).split()
        if block and held + len(words) > block_words:
            yield ItemAutomaton(block, window, coverage)
            block, held = [], 0
        block.append((name, words))
        held += len(words)
    yield ItemAutomaton(block, window, coverage)


def contamination(docs: DataFrame, items: DataFrame, window: int = WINDOW, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Contamination of each document (``doc_id``, ``text``) with ``items``
    (``item_id``, ``text``).

    Returns ``doc_id, n_words, n_hit, items`` (sorted ids of the items found,
    as strings). Null and empty texts have no words. Items without words match
    nothing; an item with a null id marks words but isn't named. Every row of
    ``docs`` gives a row, repeated ones too.
    """
    scans = [_scanner(docs, a) for a in automata(items, window, block_words)]
    docs = docs.select("doc_id", "text")
    if len(scans) == 1:
        hits = docs.select("doc_id", scans[0]("text").alias("found")).select("doc_id", "found.*")
    else:
        hits = _merged(_numbered(docs), scans, "doc_id")
    return hits.select("doc_id", "n_words", _covered("ranges").alias("n_hit"), F.array_sort("items").alias("items"))


def _covered(ranges: str):
    """Words inside any of the ranges, each ``[start, end)``."""
    return F.expr(
        f"aggregate(array_sort({ranges}), named_struct('n', 0L, 'to', 0L), (s, r) -> named_struct("
        "'n', s.n + greatest(r.end - greatest(r.start, s.to), 0L), 'to', greatest(s.to, r.end)), s -> s.n)"
    )


def _scanner(docs: DataFrame, automaton: ItemAutomaton):
    """A column function: the number of words in a text, the ranges hit and their items."""
    shared = docs.sparkSession.sparkContext.broadcast(automaton)

    @F.pandas_udf("n_words bigint, ranges array<struct<start: bigint, end: bigint>>, items array<string>")
    def scan(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            words = normalised(text).split()
            hit, items = shared.value.scan(words)
            rows.append((len(words), [{"start": a, "end": b} for a, b in _runs(hit)], sorted(items)))
        return pd.DataFrame(rows, columns=["n_words", "ranges", "items"])

    return scan.asNondeterministic()  # so that the plan calls it once a row


def _runs(hit: np.ndarray) -> list[tuple[int, int]]:
    edges = np.flatnonzero(np.diff(np.concatenate(([False], hit, [False])).astype(np.int8))).tolist()
    return list(zip(edges[::2], edges[1::2], strict=True))


def remove_contamination(
    docs: DataFrame, items: DataFrame, window: int = WINDOW, block_words: int = BLOCK_WORDS, coverage: float = COVERAGE
) -> DataFrame:
    """Cut contaminated spans out of ``text``; each leaves a line break.

    A span is contaminated if it repeats ``window`` words of an item in a row,
    or at least the share ``coverage`` of the item's words.
    Documents that held nothing but such spans go; all others stay, those
    without a hit unchanged. ``n_chars``, where there is one, follows the text.
    Every block of items is matched with the text as it was, so that the result
    doesn't depend on how the items fall into blocks.
    """
    scans = [_scanner(docs, a) for a in automata(items, window, block_words, coverage)]
    if len(scans) == 1:
        found = docs.withColumn("_found", scans[0]("text")).withColumn("_ranges", F.col("_found.ranges"))
    else:
        rows = _numbered(docs)
        found = rows.join(_merged(rows, scans).select("_row", F.col("ranges").alias("_ranges")), "_row")
    return _cut(found).select(*docs.columns)


def _numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with a number for each row in ``_row``, which the checkpoint fixes."""
    return docs.withColumn("_row", F.monotonically_increasing_id()).checkpoint()


def _merged(rows: DataFrame, scans: list, *keep: str) -> DataFrame:
    """What all scans find in each of the numbered rows, beside its columns ``keep``."""
    hits = [rows.select("_row", *keep, scan("text").alias("found")).select("_row", *keep, "found.*") for scan in scans]
    return reduce(DataFrame.union, hits).groupBy("_row").agg(
        *(F.first(c).alias(c) for c in keep),
        F.first("n_words").alias("n_words"),
        F.flatten(F.collect_list("ranges")).alias("ranges"),
        F.array_distinct(F.flatten(F.collect_list("items"))).alias("items"),
    )


def _cut(found: DataFrame) -> DataFrame:
    """Cut the word ranges ``_ranges``, which may overlap, out of ``text``."""

    @F.pandas_udf("text string, emptied boolean")
    def cut(texts: pd.Series, starts: pd.Series, ends: pd.Series) -> pd.DataFrame:
        rows = []
        for text, start, end in zip(texts, starts, ends, strict=True):
            emptied = False
            if len(start):
                raw, at, kept = text.encode("utf-8", "replace"), 0, []
                spans = [m.span() for m in _RUN.finditer(normalised(text))]
                hit = np.zeros(len(spans), bool)
                for a, b in zip(start, end, strict=True):
                    hit[a:b] = True
                for a, b in _runs(hit):
                    kept.append(raw[at : spans[a][0]])
                    at = spans[b - 1][1]
                text, emptied = b"\n".join([*kept, raw[at:]]).decode("utf-8"), bool(hit.all())
            rows.append((text, emptied))
        return pd.DataFrame(rows, columns=["text", "emptied"])

    cut = cut.asNondeterministic()  # so that the plan calls it once a row
    cut_docs = found.withColumn("_cut", cut("text", F.col("_ranges.start"), F.col("_ranges.end"))).where(~F.col("_cut.emptied"))
    changed = {"text": F.col("_cut.text")}
    if "n_chars" in found.columns:
        same = F.col("_cut.text").eqNullSafe(F.col("text"))
        changed["n_chars"] = F.when(same, F.col("n_chars")).otherwise(F.char_length("_cut.text").cast(found.schema["n_chars"].dataType))
    return cut_docs.withColumns(changed)
