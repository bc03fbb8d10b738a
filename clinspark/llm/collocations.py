"""Collocations: phrases whose words come together more often than apart.

Each word opens one window of up to four words, ended early where its piece of
text ends. Only these longest windows are counted; every shorter phrase is the
beginning of windows, so one ROLLUP over the window's columns sums them to the
counts of all phrases, and no separate lists of pairs and triples are made.

Most windows are unique and would only be moved about. Two passes therefore count
hashed phrases first, and a window ends where the phrase that it would spell falls
into a bucket under the least count: neither that phrase nor a longer one can reach
it. Buckets shared by several phrases keep windows longer than needed, which costs
time but changes no count.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LENGTH = 4  # words of the longest phrase
COLUMNS = [f"w{i}" for i in range(1, LENGTH + 1)]
BUCKETS = 1 << 26  # for hashed phrases, one bit each once counted
BLOCK = 1 << 16  # buckets that are added up together
CHUNK = 1 << 21  # bytes of text handled at once, about
_ROWS = 1 << 18  # rows of an Arrow batch
_COUNTED = pa.schema({"block": pa.int64(), "places": pa.binary(), "n": pa.binary()})

# ASCII capitals become small letters; tabs are blanks; marks and breaks end a piece.
_PLAIN = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t.,;:!?\n\v\f\r", b"abcdefghijklmnopqrstuvwxyz " + b"\n" * 10)


class _Words(defaultdict):
    """Numbers for the words of a chunk; 0 is the end of a piece."""

    def __init__(self) -> None:
        super().__init__(None, {b"\n": 0})

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, np.ndarray, list[bytes]]]:
    """The texts of each language, some at a time: numbers of their words in
    order, 0 between pieces, and the words by number."""
    waiting: dict[str, list[bytes]] = defaultdict(list)
    size: dict[str, int] = defaultdict(int)

    def numbered(lang: str) -> tuple[str, np.ndarray, list[bytes]]:
        text = b"\n".join([b"", *waiting.pop(lang), b""]).translate(_PLAIN)
        size[lang] = 0
        words = _Words()
        blank = words[b""]
        ids = np.fromiter(map(words.__getitem__, text.replace(b"\n", b" \n ").split(b" ")), np.int64)
        return lang, ids[ids != blank], list(words)

    for batch in batches:
        texts = pc.cast(batch.column("text"), pa.binary())
        for lang, text in zip(batch.column("lang").to_pylist(), texts, strict=True):
            if text.is_valid:
                waiting[lang].append(text.as_py())
                size[lang] += len(waiting[lang][-1])
                if size[lang] > CHUNK:
                    yield numbered(lang)
    for lang in list(waiting):
        yield numbered(lang)


def _buckets(lang: str, ids: np.ndarray, words: list[bytes], buckets: int) -> list[np.ndarray]:
    """The bucket of the phrase of 1, 2, ... words that starts at each word; -1 if
    it leaves the piece."""
    start = zlib.crc32(lang.encode())
    hashes = np.array([zlib.crc32(w, start) | zlib.adler32(w) << 32 for w in words], np.uint64)[ids]
    whole, mixed, found = ids > 0, hashes, []
    for size in range(1, LENGTH + 1):
        spread = (mixed ^ mixed >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)
        found.append(np.where(whole, (spread >> np.uint64(32)).astype(np.int64) % buckets, -1))
        mixed = mixed * np.uint64(0x9E3779B97F4A7C15) + _later(hashes, size)
        whole = whole & _later(ids > 0, size)
    return found


def _later(values: np.ndarray, by: int) -> np.ndarray:
    """What stands ``by`` places further on; zeros behind the end."""
    return np.concatenate([values[by:], np.zeros(min(by, len(values)), values.dtype)])


def _frequent(found: list[np.ndarray], bits: np.ndarray, sizes: int) -> list[np.ndarray]:
    """Where a phrase of 1 to ``sizes`` words may be frequent: its bucket is, and
    both phrases that are one word shorter may be."""
    maybe = [np.ones(len(found[0]), bool)]
    for bucket in found[:sizes]:
        bit = (bucket >= 0) & (bits[bucket >> 3] >> (bucket & 7).astype(np.uint8) & 1).astype(bool)
        maybe.append(bit & maybe[-1] & (_later(maybe[-1], 1) if len(maybe) > 1 else True))
    return maybe[1:]


def _frequent_buckets(docs: DataFrame, least: int, buckets: int) -> np.ndarray:
    """Bits of the buckets whose phrases occur ``least`` times or more together."""
    context = docs.sparkSession.sparkContext
    bits = np.zeros(-(-buckets // BLOCK) * BLOCK // 8, np.uint8)
    # Longer phrases are counted where all pairs in them may be frequent.
    for sizes in ((1, 2), (3, 4)):
        known = context.broadcast(bits) if sizes[0] > 1 else None

        def count(batches: Iterator[pa.RecordBatch], sizes=sizes, known=known) -> Iterator[pa.RecordBatch]:
            # More than ``least`` makes no difference, so a byte holds a task's count.
            counts = np.zeros(buckets, np.uint8)
            for lang, ids, words in _chunks(batches):
                found = _buckets(lang, ids, words, buckets)
                if known is not None:
                    pairs = _frequent(found, known.value, 2)[1]
                    for size in sizes:
                        pairs = pairs & _later(pairs, 1)
                        found[size - 1][~pairs] = -1
                own, n = np.unique(np.concatenate([found[size - 1] for size in sizes]), return_counts=True)
                own, n = own[own >= 0], n[own >= 0]
                counts[own] = np.minimum(counts[own] + n, least)
            filled = np.flatnonzero(counts)
            ends = np.searchsorted(filled, np.arange(0, buckets + BLOCK, BLOCK))
            for block, (at, end) in enumerate(zip(ends, ends[1:], strict=False)):
                if end > at:
                    part = filled[at:end]
                    row = {"block": [block], "places": [(part % BLOCK).astype(np.uint16).tobytes()], "n": [counts[part].tobytes()]}
                    yield pa.RecordBatch.from_pydict(row, _COUNTED)

        def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums: dict[int, np.ndarray] = {}
            for batch in batches:
                for row in batch.to_pylist():
                    own = sums.setdefault(row["block"], np.zeros(BLOCK, np.uint8))
                    places = np.frombuffer(row["places"], np.uint16)
                    own[places] = np.minimum(own[places] + np.frombuffer(row["n"], np.uint8), least)
            for block, own in sums.items():
                yield pa.record_batch({"block": pa.array([block]), "bits": pa.array([np.packbits(own >= least, bitorder="little").tobytes()])})

        counted = docs.mapInArrow(count, "block bigint, places binary, n binary").repartition("block")
        bits = bits.copy()
        # One bit per bucket, whatever the size of the corpus.
        for row in counted.mapInArrow(total, "block bigint, bits binary").collect():
            at = row.block * BLOCK // 8
            bits[at : at + BLOCK // 8] |= np.frombuffer(row.bits, np.uint8)
    return bits


def phrase_counts(docs: DataFrame, least: int, buckets: int = BUCKETS) -> DataFrame:
    """Occurrences of words and of phrases that occur ``least`` times or more.

    ``docs`` has ``lang`` and ``text``. Returns ``lang, phrase, f``. The empty
    phrase holds the number of all words of its language.
    """
    if not 0 < least < 128:
        raise ValueError("the least count must be from 1 to 127")
    docs = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    frequent = docs.sparkSession.sparkContext.broadcast(_frequent_buckets(docs, least, buckets))

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = frequent.value
        for lang, ids, words in _chunks(batches):
            # Rare words all open the empty window, which still counts them.
            maybe = _frequent(_buckets(lang, ids, words, buckets), bits, LENGTH)
            columns = [np.where(on, _later(ids, i), 0) for i, on in enumerate(maybe)]
            # Equal windows of the chunk become one row; two columns share a key.
            keys = [columns[i] << 32 | columns[i + 1] for i in (2, 0)]
            order = np.lexsort(keys)
            order = order[ids[order] > 0]
            if not len(order):
                continue
            first = np.flatnonzero(np.concatenate([[True], np.any([k[order][1:] != k[order][:-1] for k in keys], axis=0)]))
            n = np.diff(np.append(first, len(order)))
            named = pa.array([b"", *words[1:]], pa.binary()).cast(pa.string())
            spelled = [named.take(pa.array(column[order[first]])) for column in columns]
            table = pa.table({"lang": pa.array([lang] * len(n), pa.string()), "window": pc.binary_join_element_wise(*spelled, " "), "n": pa.array(n)})
            yield from table.to_batches(_ROWS)

    found = docs.mapInArrow(windows, "lang string, window string, n bigint").groupBy("lang", "window").agg(F.sum("n").alias("n"))
    word = F.split("window", " ")
    sums = found.select("lang", "n", *(word[i].alias(c) for i, c in enumerate(COLUMNS))).rollup("lang", *COLUMNS)
    sums = sums.agg(F.grouping_id().alias("level"), F.sum("n").alias("f"))
    # A prefix that reaches into the padding is no phrase of its own.
    size = (F.lit(LENGTH) - F.bit_count("level")).cast("int")
    real = F.when(size == 0, F.col("lang").isNotNull()).otherwise((F.get(F.array(*COLUMNS), size - 1) != "") & (F.col("f") >= least))
    return sums.where(real).select("lang", F.array_join(F.slice(F.array(*COLUMNS), 1, size), " ").alias("phrase"), "f")


def collocations(docs: DataFrame, least: int = 30, cover: int = 80, top: int = 2000, buckets: int = BUCKETS) -> DataFrame:
    """The strongest phrases of two to four words in each language.

    ``docs`` has ``lang`` (null: ``und``) and ``text`` (null: empty). A phrase with
    ``least`` or more occurrences is cut in two where that gives the lowest score,
    ``floor(2,000,000 a / (l + r))`` for ``a`` occurrences of the phrase and ``l``
    and ``r`` of its parts. A phrase goes if a longer one holds it and has at
    least ``cover`` percent of its occurrences.

    Returns ``lang, rank, phrase, a, l, r, n, score``, at most ``top`` rows per
    language; ``n`` counts all its words. No words give no rows.
    """
    counts = phrase_counts(docs, least, buckets).checkpoint()
    totals = counts.where("phrase = ''").select("lang", F.col("f").alias("n"))
    parts = counts.where("phrase != ''").select("lang", F.col("phrase").alias("part"), F.col("f").alias("part_f"))
    words = F.split("phrase", " ")
    phrases = counts.select("lang", "phrase", F.col("f").alias("a"), words.alias("words")).where("size(words) > 1")

    halves = F.expr(
        "flatten(transform(sequence(1, size(words) - 1), k -> array(struct(k as k, 0 as side, array_join(slice(words, 1, k), ' ') as part),"
        " struct(k as k, 1 as side, array_join(slice(words, k + 1, size(words) - k), ' ') as part))))"
    )
    cuts = phrases.select("lang", "phrase", "a", F.inline(halves)).join(parts, ["lang", "part"])
    # At most three cuts a phrase. Decimals hold products beyond 64 bits.
    cuts = cuts.groupBy("lang", "phrase").agg(F.max("a").alias("a"), F.array_sort(F.collect_list(F.struct("k", "side", "part_f"))).alias("p"))
    score = "(cast(2000000 as decimal(7, 0)) * cast(a as decimal(19, 0))) div (cast(p[2 * i].part_f as decimal(19, 0)) + p[2 * i + 1].part_f)"
    lowest = f"array_min(transform(sequence(0, size(p) div 2 - 1), i -> struct({score} as score, i as i, p[2 * i].part_f as l, p[2 * i + 1].part_f as r)))"
    scored = cuts.select("lang", "phrase", "a", F.expr(lowest).alias("s"))

    inner = F.expr(
        "flatten(transform(sequence(2, size(words) - 1), k -> transform(sequence(1, size(words) - k + 1), i -> array_join(slice(words, i, k), ' '))))"
    )
    longer = phrases.where("size(words) > 2").select("lang", "a", F.explode(inner).alias("phrase"))
    covered = longer.groupBy("lang", "phrase").agg(F.max("a").alias("longest"))
    kept = scored.join(covered, ["lang", "phrase"], "left").where(F.coalesce(100 * F.col("longest") < cover * F.col("a"), F.lit(True)))
    kept = kept.select("lang", "phrase", "a", "s.l", "s.r", "s.score")

    # The best of each slice first, so that no task orders a whole language.
    order = [F.desc("score"), F.desc("a"), "phrase"]
    slices = kept.withColumn("slice", F.pmod(F.xxhash64("phrase"), F.lit(64)))
    best = slices.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "slice").orderBy(*order))).where(F.col("rank") <= top)
    ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).where(F.col("rank") <= top)
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
