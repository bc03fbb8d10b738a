"""Language identification with a bidirectional gated recurrent network.

The network reads the bytes of a word from both ends and labels every position
with a language. A text's probabilities are the mean over all its positions.
Training is backpropagation through time in numpy, on a bounded sample of words
from labelled documents.

Words are read one by one, so each distinct word is labelled once and counted
as often as it occurs; a Python worker remembers a bounded number of them.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HIDDEN = 12
LONGEST = 32  # bytes read at once; longer words are cut
SAMPLE_DOCS = 1500  # documents per language to learn from, about
SAMPLE_WORDS = 100  # words from each, spread over the whole text
STEPS = 900
BATCH = 256
MEMORY = 400_000  # words that a Python worker remembers
UNKNOWN = "und"


def words_of(text: str) -> list[bytes]:
    """Lower-case words as UTF-8; long ones in parts."""
    words = text.lower().encode("utf-8", "replace").split()
    if max(map(len, words), default=0) > LONGEST:
        words = [w[i : i + LONGEST] for w in words for i in range(0, len(w), LONGEST)]
    return words


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


class ByteTagger:
    """Two gated recurrent layers over bytes, one per direction, and a softmax."""

    def __init__(self, languages: list[str], hidden: int = HIDDEN, seed: int = 3):
        rng = np.random.default_rng(seed)
        self.languages, self.hidden = languages, hidden
        draw = lambda *shape: (rng.normal(size=shape) / np.sqrt(hidden)).astype(np.float32)
        self.weights = {f"{n}{d}": draw(k, 3 * hidden) for d in (0, 1) for n, k in (("byte", 256), ("state", hidden))}
        self.weights |= {"out": draw(2 * hidden, len(languages)), "bias": np.zeros(len(languages), np.float32)}

    def _read(self, x: np.ndarray, way: int, keep: list | None = None) -> np.ndarray:
        """States after each position; ``x`` is positions x words."""
        n, (byte, state) = self.hidden, (self.weights[f"byte{way}"], self.weights[f"state{way}"])
        h = np.zeros((x.shape[1], n), byte.dtype)
        states = np.empty((*x.shape, n), byte.dtype)
        for t in range(len(x))[:: -1 if way else 1]:
            into, own = byte[x[t]], h @ state
            gates = _sigmoid(into[:, : 2 * n] + own[:, : 2 * n])
            reset, stay = gates[:, :n], gates[:, n:]
            new = np.tanh(into[:, 2 * n :] + reset * own[:, 2 * n :])
            if keep is not None:
                keep.append((t, h, reset, stay, new, own[:, 2 * n :]))
            h = new + stay * (h - new)
            states[t] = h
        return states

    def positions(self, x: np.ndarray, keep: tuple[list, list] | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Language probabilities of every position, and the states they come from."""
        states = np.concatenate([self._read(x, way, keep and keep[way]) for way in (0, 1)], axis=2)
        scores = states @ self.weights["out"] + self.weights["bias"]
        scores = np.exp(scores - scores.max(2, keepdims=True))
        return scores / scores.sum(2, keepdims=True), states

    def gradients(self, x: np.ndarray, y: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean loss over all positions of words of one length, and its gradients."""
        keep: tuple[list, list] = ([], [])
        p, states = self.positions(x, keep)
        loss = -np.log(p[:, np.arange(len(y)), y] + 1e-12).mean()
        error = p
        error[:, np.arange(len(y)), y] -= 1
        error /= x.size
        grad = {k: np.zeros_like(v) for k, v in self.weights.items()}
        grad["out"] = np.tensordot(states, error, ((0, 1), (0, 1)))
        grad["bias"] = error.sum((0, 1))
        back, n = error @ self.weights["out"].T, self.hidden
        for way in (0, 1):
            state, later = self.weights[f"state{way}"], 0.0
            for t, h, reset, stay, new, own in reversed(keep[way]):
                dh = back[t, :, way * n : (way + 1) * n] + later
                dnew = dh * (1 - stay) * (1 - new**2)
                dstay = dh * (h - new) * stay * (1 - stay)
                dreset = dnew * own * reset * (1 - reset)
                into = np.concatenate([dreset, dstay, dnew], axis=1)
                np.add.at(grad[f"byte{way}"], x[t], into)
                into = np.concatenate([dreset, dstay, dnew * reset], axis=1)
                grad[f"state{way}"] += h.T @ into
                later = dh * stay + into @ state.T
        return float(loss), grad

    def train(self, words: list[bytes], labels: np.ndarray, steps: int = STEPS, rate: float = 0.01, seed: int = 5) -> None:
        """Adam steps over batches of words of equal length."""
        rng, sizes = np.random.default_rng(seed), np.array([len(w) for w in words])
        by_size = {n: np.flatnonzero(sizes == n) for n in np.unique(sizes)}
        bytes_ = {n: np.frombuffer(b"".join(words[i] for i in rows), np.uint8).reshape(len(rows), n).T for n, rows in by_size.items()}
        share = np.array([n * len(by_size[n]) for n in by_size], float)
        first, second = ({k: np.zeros_like(v) for k, v in self.weights.items()} for _ in range(2))
        for step in range(1, steps + 1):
            n = rng.choice(list(by_size), p=share / share.sum())
            pick = rng.integers(0, len(by_size[n]), BATCH)
            _, grad = self.gradients(bytes_[n][:, pick], labels[by_size[n][pick]])
            pace = rate * min(1.0, 2 * (1 - step / (steps + 1)))
            for k, g in grad.items():
                first[k] += 0.1 * (g - first[k])
                second[k] += 0.01 * (g * g - second[k])
                self.weights[k] -= (pace * first[k] / (1 - 0.9**step) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-8)).astype(self.weights[k].dtype)

    def word_sums(self, words: list[bytes]) -> np.ndarray:
        """Per word: the sum of its positions' probabilities."""
        sums, sizes = np.empty((len(words), len(self.languages)), np.float32), np.array([len(w) for w in words])
        for n in np.unique(sizes):
            rows = np.flatnonzero(sizes == n)
            for part in np.split(rows, range(2048, len(rows), 2048)):
                x = np.frombuffer(b"".join(words[i] for i in part), np.uint8).reshape(len(part), n).T
                sums[part] = self.positions(x)[0].sum(0)
        return sums


class LanguageModel:
    """A trained network with the words it has labelled so far."""

    def __init__(self, network: ByteTagger):
        self.network = network
        self.places: dict[bytes, int] = {}
        self.sums = np.zeros((0, len(network.languages)), np.float32)

    def predict(self, texts: list[str | None]) -> list[tuple[str, float]]:
        """Language and its probability for each text."""
        found = []
        if not self.network.languages:
            return [(UNKNOWN, 0.0)] * len(texts)
        for at in range(0, len(texts), 256):
            part = [words_of(t) if t and any(map(str.isalpha, t)) else [] for t in texts[at : at + 256]]
            if len(self.places) > MEMORY:
                self.places, self.sums = {}, self.sums[:0]
            new = list(dict.fromkeys(w for words in part for w in words if w not in self.places))
            self.places.update(zip(new, range(len(self.places), len(self.places) + len(new)), strict=True))
            if new:
                self.sums = np.concatenate([self.sums, self.network.word_sums(new)])
            for words in part:
                if not words:
                    found.append((UNKNOWN, 0.0))
                    continue
                total = self.sums[list(map(self.places.__getitem__, words))].sum(0, dtype=np.float64)
                best = int(total.argmax())
                found.append((self.network.languages[best], float(total[best] / total.sum())))
        return found


def fit_language(docs: DataFrame) -> LanguageModel:
    """Learn from the rows of ``docs`` (``doc_id``, ``text``, ``lang``) with a
    language and a text. About ``SAMPLE_DOCS`` documents of each language take
    part, chosen by a hash of their id. Without any, all texts are ``und``."""
    labelled = docs.where("lang IS NOT NULL AND text IS NOT NULL").select("doc_id", "text", "lang")
    counts = {r.lang: r["count"] for r in labelled.groupBy("lang").count().collect()}
    languages = sorted(counts)
    network = ByteTagger(languages)
    if not languages:
        return LanguageModel(network)
    share = docs.sparkSession.createDataFrame([(k, SAMPLE_DOCS / n) for k, n in counts.items()], "lang string, share double")
    place = F.pmod(F.xxhash64("doc_id", F.lit(17)), F.lit(1_000_000)) / 1_000_000
    sample = labelled.join(F.broadcast(share), "lang").where(place < F.col("share"))

    @F.pandas_udf("array<binary>")
    def spread(texts: pd.Series) -> pd.Series:
        cut = (words_of(t) for t in texts)
        return pd.Series([w[zlib.crc32(b"".join(w[:3])) % max(1, len(w) // SAMPLE_WORDS) :: max(1, len(w) // SAMPLE_WORDS)] for w in cut], dtype=object)

    rows = sample.select("lang", spread("text").alias("words")).collect()
    pairs = sorted((bytes(w), languages.index(r.lang)) for r in rows for w in r.words)
    if len(languages) > 1 and pairs:
        network.train([w for w, _ in pairs], np.array([k for _, k in pairs]))
    return LanguageModel(network)


def language_column(docs: DataFrame, model: LanguageModel, text: str = "text") -> Column:
    """Struct ``lang_pred, score`` for a text column of ``docs``. Null texts and
    texts without a letter are ``und`` with score 0."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame(shared.value.predict(texts.to_list()), columns=["lang_pred", "score"])

    return predict.asNondeterministic()(text)
