"""Spelling variants: words of a corpus that lie one edit apart.

The vocabulary is an acceptor; composed with a transducer that makes exactly one
edit, and with the acceptor again, it accepts the pairs of near words. The
composition is cut by the place of the edit: a partition holds the pairs whose
edit lies in one stretch of the shorter word. Its words share all letters outside
the stretch, so one initial state stands for the shared beginning, and one
acceptor of the stretches, minimised, is composed and enumerated per partition.

Partitions with many words are cut at the middle of their stretch until they are
small. A stretch of one letter holds a few hundred words at most.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEAST_LENGTH = 5
LEAST_COUNT = 3
DOMINANCE = 2  # a word's form is at least this many times as frequent
CROWD = 2000  # words of a partition that is cut further
LONGEST = 64  # letters of a stretch that is enumerated
UNIT = 20_000  # words handled by one task call, about

State = tuple[bool, tuple[tuple[str, int], ...]]


class Acceptor:
    """The minimal acyclic automaton of a set of strings: states with equal
    futures are one."""

    def __init__(self, strings: set[str]) -> None:
        self.states: list[State] = []
        self._known: dict[State, int] = {}
        self._common: dict[tuple[int, int], list[str]] = {}
        self.start = self._build(sorted(strings), 0)

    def _build(self, strings: list[str], depth: int) -> int:
        # Sorted strings with a common beginning lie together.
        if len(strings) == 1:
            state = self._state((True, ()))
            for letter in reversed(strings[0][depth:]):
                state = self._state((False, ((letter, state),)))
            return state
        final = len(strings[0]) == depth
        arcs, at = [], int(final)
        while at < len(strings):
            letter, end = strings[at][depth], at + 1
            while end < len(strings) and strings[end][depth] == letter:
                end += 1
            arcs.append((letter, self._build(strings[at:end], depth + 1)))
            at = end
        return self._state((final, tuple(arcs)))

    def _state(self, state: State) -> int:
        found = self._known.get(state)
        if found is None:
            found = self._known[state] = len(self.states)
            self.states.append(state)
        return found

    def common(self, a: int, b: int) -> list[str]:
        """Strings accepted from both states."""
        a, b = min(a, b), max(a, b)
        found = self._common.get((a, b))
        if found is None:
            (end_a, arcs_a), (end_b, arcs_b) = self.states[a], self.states[b]
            other = dict(arcs_b)
            found = [""] if end_a and end_b else []
            for letter, target in arcs_a:
                if letter in other:
                    found += [letter + s for s in self.common(target, other[letter])]
            self._common[a, b] = found
        return found

    def one_edit(self) -> Iterator[tuple[str, str]]:
        """Pairs ``(a, b)`` where one letter of ``a`` is replaced, ``a < b``, or
        one is put into ``a``. The edit counts as lying at the first difference."""
        walk = [(self.start, "")]
        while walk:
            state, read = walk.pop()
            arcs = self.states[state][1]
            for i, (letter, target) in enumerate(arcs):
                for later, other in arcs[i + 1 :]:
                    for rest in self.common(target, other):
                        yield read + letter + rest, read + later + rest
                for rest in self.common(state, target):
                    if rest[:1] != letter:
                        yield read + rest, read + letter + rest
                walk.append((target, read + letter))


def _near_words(words: list[str], counts: list[int], length: int, low: int, high: int) -> dict[str, list]:
    """Near words within one partition: per word their number and the best one."""
    # The partition's key is a hash, so the shared letters are compared as well.
    shared = defaultdict(dict)
    for word, n in zip(words, counts, strict=True):
        end = high + len(word) - length
        shared[word[:low], word[end:]][word[low:end]] = (word, n)
    found: dict[str, list] = {}
    for stretches in shared.values():
        if len(stretches) == 1:
            continue
        for a, b in Acceptor(set(stretches)).one_edit():
            (word_a, n_a), (word_b, n_b) = stretches[a], stretches[b]
            # Longer words are replaced among themselves in their own partition,
            # and a difference behind the stretch belongs to the next one.
            if len(word_a) != length or (len(a) < len(b) and low + _first_difference(a, b) >= high):
                continue
            for word, near, n in ((word_a, word_b, n_b), (word_b, word_a, n_a)):
                own = found.setdefault(word, [0, 0, ""])
                own[0] += 1
                if n > own[1] or (n == own[1] and near < own[2]):
                    own[1:] = n, near
    return found


def _first_difference(a: str, b: str) -> int:
    return next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))


def near_words(vocabulary: DataFrame, crowd: int = CROWD) -> DataFrame:
    """Per word of ``vocabulary`` (``word``, distinct, and ``n``) that has near
    words: ``word, n_near, near, near_n``, the last two of the near word with the
    largest ``n`` (of equal ones, the smallest)."""
    # A word is the shorter one of its own length's pairs and the longer one of
    # those below. Differences of a pair lie at 0 to ``length``.
    size = F.char_length("word")
    ready = None
    open_ = vocabulary.select(
        "word", "n", F.explode(F.array(size, size - 1)).alias("length"), F.lit(0).alias("low")
    ).withColumn("high", F.col("length") + 1)
    while True:
        middle = F.expr("low + (high - low) div 2")
        halves = F.array(F.struct("low", middle.alias("high")), F.struct(middle.alias("low"), "high"))
        cut = open_.withColumn("half", F.explode(halves)).select("word", "n", "length", "half.*")
        tail = F.expr("substring(word, high + char_length(word) - length + 1)")
        keyed = cut.withColumn("place", F.xxhash64("length", "low", "high", F.expr("left(word, low)"), tail))
        shorter = F.count_if(F.char_length("word") == F.col("length"))
        crowds = keyed.groupBy("place").agg(F.count("*").alias("words"), shorter.alias("shorter")).where("words > 1 AND shorter > 0").drop("shorter")
        keyed = keyed.join(crowds, "place").checkpoint()
        stretch = F.col("high") - F.col("low")
        full = (stretch > LONGEST) | ((F.col("words") > crowd) & (stretch > 1))
        done = keyed.where(~full)
        ready = done if ready is None else ready.unionByName(done)
        open_ = keyed.where(full).drop("place", "words")
        if open_.isEmpty():
            break
    units = F.lit(1 + ready.count() // UNIT)

    def compose(table: pa.Table) -> pa.Table:
        table = table.sort_by("place")
        columns = [table[c].to_pylist() for c in ("place", "word", "n", "length", "low", "high")]
        place, words, counts, length, low, high = columns
        out: list[tuple] = []
        start = 0
        for end in range(1, len(place) + 1):
            if end == len(place) or place[end] != place[start]:
                found = _near_words(words[start:end], counts[start:end], length[start], low[start], high[start])
                out += [(w, *best) for w, best in found.items()]
                start = end
        types = {"word": pa.string(), "n_near": pa.int64(), "near_n": pa.int64(), "near": pa.string()}
        return pa.table({k: pa.array([r[i] for r in out], t) for i, (k, t) in enumerate(types.items())})

    parts = ready.groupBy(F.pmod("place", units).alias("unit")).applyInArrow(compose, "word string, n_near bigint, near_n bigint, near string")
    best = F.min(F.struct((-F.col("near_n")).alias("m"), "near")).alias("b")
    return parts.groupBy("word").agg(F.sum("n_near").alias("n_near"), best).select("word", "n_near", "b.near", (-F.col("b.m")).alias("near_n"))


def variant_roots(forms: DataFrame) -> DataFrame:
    """Follow ``word -> form`` to the last form: ``word, root``. Each step goes
    twice as far as the one before."""
    links = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        further = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = links.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved"))
        moved = moved.checkpoint()
        if moved.where("moved").isEmpty():
            return moved.select("word", "root")
        links = moved.select("word", "root")


def spelling_variants(vocabulary: DataFrame) -> DataFrame:
    """Give each word of ``vocabulary`` (``word``, distinct, and ``n``) its usual form.

    Returns ``word, n, n_near, form, form_n, root``. Near words differ by one
    letter inserted, deleted or replaced. The form is the near word with the
    largest ``n`` if that is at least ``DOMINANCE`` times the word's own, else
    null; the root is where forms lead. An empty vocabulary gives no rows.
    """
    words = vocabulary.select("word", "n").checkpoint()
    formed = F.col("near_n") >= DOMINANCE * F.col("n")
    near = words.join(near_words(words), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(formed, F.col("near")).alias("form"), F.when(formed, F.col("near_n")).alias("form_n"),
    ).checkpoint()
    roots = variant_roots(near.where("form IS NOT NULL"))
    return near.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))


def letter_runs(docs: DataFrame) -> DataFrame:
    """Every run of Latin letters in the texts, with A to Z in lower case: ``doc_id, word``."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    runs = docs.select("doc_id", F.explode(F.regexp_extract_all("text", F.lit("[A-Za-zÀ-ÿ]+"), F.lit(0))).alias("run"))
    return runs.select("doc_id", F.translate("run", upper, upper.lower()).alias("word"))


def vocabulary(tokens: DataFrame, least_length: int = LEAST_LENGTH, least_count: int = LEAST_COUNT) -> DataFrame:
    """Count the strings in column ``word`` that are long and frequent enough."""
    return (
        tokens.where(F.char_length("word") >= least_length).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least_count)
    )
