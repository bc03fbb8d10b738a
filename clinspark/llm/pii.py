"""Personal data by weak supervision, in SQL functions only.

Patterns propose candidate spans. Four labelers vote on each: the format, a
gazetteer of known prefixes and endings, the words in front of it, and the
characters around it. Expectation-maximisation over the counts of vote patterns
estimates how reliable each labeler is, and a logistic span classifier is
trained on the resulting probabilities. Only those counts, at most a few
hundred rows, reach the driver.

Spans that pass the full format check of a base kind are personal data by
definition; the classifier decides on all other candidates.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Possessive repeats and the look-behind keep long runs linear; \G lets a match
# follow the one before it.
_WORD, _HOST = "[A-Za-z0-9._%+-]", "[A-Za-z0-9-]"


@dataclass(frozen=True)
class Kind:
    """One sort of span: its pattern, a cheap test that a text may hold one, and
    SQL conditions on ``m`` (the match), ``l`` (text before) and ``r`` (after)."""

    name: str
    base: bool
    pattern: str
    hint: str
    valid: str
    known: str
    context: str


_DIGITS = "regexp_replace(m, '[^0-9]', '')"
_PART = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9])"
KINDS = (
    Kind(
        "email", True, rf"(?:\G|(?<!{_WORD})){_WORD}++@{_HOST}++(?:\.{_HOST}++)++", "@", "true",
        r"m rlike '(?i)\.(com|org|net|edu|gov|info|io|eu|de|fr|es|it|uk|us)$'", "e-?mail|mail|contact|write|reply",
    ),
    Kind(
        "ip", True, r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", r"[0-9]\.[0-9]", rf"m rlike '^{_PART}([.]{_PART}){{3}}$'",
        r"NOT m rlike '^(0|10|127|255|22[4-9]|23[0-9]|169[.]254|192[.]168)[.]'", r"\bip\b|host|server|address|login|from",
    ),
    Kind(
        "card", True, "[0-9](?:[ -]?[0-9])++", "(?:[0-9][ -]?){13}[0-9]", f"length({_DIGITS}) BETWEEN 14 AND 19 AND luhn_check({_DIGITS})",
        "m rlike '^(3[0-9]|4|5[1-5]|2[2-7]|6)'", "card|visa|master|credit|debit|pay",
    ),
    Kind(
        "phone", True, r"\+[0-9][ ().0-9-]+[0-9]", r"\+[0-9]", f"length({_DIGITS}) BETWEEN 10 AND 15",
        "m rlike '^[+](1|7|2[07]|3[0-9]|4[0-9]|5[1-8]|6[0-6]|8[1-6]|9[0-8])'", "phone|tel|call|fax|mobile|whatsapp",
    ),
    Kind(
        "phone_local", False, r"(?<![0-9+).-] ?)(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9-])", "[0-9]{3}[ .-][0-9]{4}", "true",
        "m rlike '^[(]?[2-9]'", "phone|tel|call|fax|mobile|whatsapp",
    ),
    Kind(
        "national_id", False, "(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", "[0-9]{3}-[0-9]{2}-[0-9]{4}", "true",
        "NOT m rlike '^(000|666|9)|-00-|-0000$'", r"\bssn\b|social security|national id",
    ),
)
VOTERS = 4
_NEGATIVE = "version|order|invoice|isbn|serial|section|figure|build|article"


def _literal(pattern: str) -> str:
    return "'" + pattern.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _candidates(kind: Kind, text: str) -> str:
    """SQL for one kind's candidates in a text, with places and votes.

    Matches and the gaps between them alternate, so adding up their lengths
    gives each match's place in code points.
    """
    pattern = _literal(kind.pattern)
    hint = f"contains({text}, '@')" if kind.hint == "@" else f"{text} rlike {_literal(kind.hint)}"
    valid, known = (c.replace("(m,", "(x.m,").replace("m rlike", "x.m rlike") for c in (kind.valid, kind.known))
    keep = valid if kind.base else "true"
    context = f"CASE WHEN lower(x.l) rlike {_literal(kind.context)} THEN 1 WHEN lower(x.l) rlike '{_NEGATIVE}' THEN -1 ELSE 0 END"
    edge = "CASE WHEN x.l rlike '[A-Za-z0-9_/]$' OR x.r rlike '^[A-Za-z0-9_/]' THEN -1 ELSE 1 END"
    votes = f"array({'1' if kind.base else '0'}, CASE WHEN {known} THEN 1 ELSE -1 END, {context}, {edge})"
    span = f"named_struct('start', s.at + x.n, 'end', s.at + x.n + char_length(x.m), 'kind', '{kind.name}', 'votes', {votes})"
    none = "cast(array() as array<struct<start: bigint, end: bigint, kind: string, votes: array<int>>>)"
    gaps = f"split({text}, {pattern}, -1)"
    parts = (
        f"transform(regexp_extract_all({text}, {pattern}, 0), (m, i) -> named_struct("
        f"'m', m, 'n', cast(char_length(g[i]) as bigint), 'l', right(g[i], 40), 'r', left(g[i + 1], 1)))"
    )
    # ``g`` is bound once by a one-element transform.
    parts = f"transform(array({gaps}), g -> {parts})[0]"
    walk = (
        f"aggregate({parts}, named_struct('at', 0L, 'found', {none}), (s, x) -> named_struct("
        f"'at', s.at + x.n + char_length(x.m), 'found', CASE WHEN {keep} THEN array_append(s.found, {span}) ELSE s.found END), s -> s.found)"
    )
    return f"CASE WHEN {hint} THEN {walk} ELSE {none} END"


def candidate_spans(text: str = "text") -> Column:
    """All candidates in a text, by start and then by kind as listed in
    ``KINDS``: array of ``start, end, kind, votes`` (end exclusive, code points).
    Null and empty texts have none."""
    order = " ".join(f"WHEN '{k.name}' THEN {i}" for i, k in enumerate(KINDS))
    joined = f"concat({', '.join(_candidates(k, f'coalesce({text}, "")') for k in KINDS)})"
    return F.expr(
        f"array_sort({joined}, (a, b) -> CASE WHEN a.start != b.start THEN cast(sign(a.start - b.start) as int)"
        f" ELSE (CASE a.kind {order} END) - (CASE b.kind {order} END) END)"
    )


@dataclass(frozen=True)
class SpanModel:
    """Log-odds that a candidate is personal data: by kind, and by labeler and vote."""

    kinds: dict[str, float]
    votes: dict[tuple[int, int], float]


def fit_spans(spans: DataFrame) -> SpanModel:
    """Estimate the labelers and train the classifier from a column ``spans``."""
    counts = spans.select(F.explode("spans").alias("s")).groupBy("s.kind", "s.votes").count().collect()
    rows = sorted((r.kind, tuple(r.votes), r["count"]) for r in counts)
    return _classifier(rows, _truth(rows))


def _truth(rows: list[tuple[str, tuple[int, ...], int]], rounds: int = 50) -> list[float]:
    """Probability that the candidates of each vote pattern are real, by
    expectation-maximisation with votes independent given the truth."""
    truth = [1 / (1 + math.exp(-sum(votes))) for _, votes, _ in rows]
    for _ in range(rounds):
        # Smoothed so that an unseen vote never decides alone.
        tally = {(j, v, real): 1.0 for j, v, real in product(range(VOTERS), (-1, 0, 1), (0, 1))}
        total, share = [3.0, 3.0], {k.name: [1.0, 1.0] for k in KINDS}
        for (kind, votes, n), p in zip(rows, truth, strict=True):
            for real, weight in ((1, n * p), (0, n * (1 - p))):
                total[real] += weight
                share[kind][real] += weight
                for j, v in enumerate(votes):
                    tally[j, v, real] += weight
        truth = []
        for kind, votes, _ in rows:
            odds = math.log(share[kind][1] / share[kind][0])
            odds += sum(math.log(tally[j, v, 1] / total[1] * total[0] / tally[j, v, 0]) for j, v in enumerate(votes))
            truth.append(1 / (1 + math.exp(-max(-30.0, min(30.0, odds)))))
    return truth


def _classifier(rows: list[tuple[str, tuple[int, ...], int]], truth: list[float], steps: int = 400) -> SpanModel:
    """Logistic regression on kind and votes, fitted to the probabilities ``truth``."""
    weights = {k.name: 0.0 for k in KINDS} | {(j, v): 0.0 for j, v in product(range(VOTERS), (-1, 0, 1))}
    whole = sum(n for *_, n in rows) or 1
    for _ in range(steps):
        slope = {k: -1e-3 * w for k, w in weights.items()}
        for (kind, votes, n), p in zip(rows, truth, strict=True):
            own = [kind, *enumerate(votes)]
            miss = (p - 1 / (1 + math.exp(-sum(weights[k] for k in own)))) * n / whole
            for k in own:
                slope[k] += miss
        weights = {k: w + slope[k] for k, w in weights.items()}
    return SpanModel({k: w for k, w in weights.items() if isinstance(k, str)}, {k: w for k, w in weights.items() if isinstance(k, tuple)})


def accepted_spans(spans: str, model: SpanModel) -> Column:
    """The candidates that are of a base kind or that the classifier takes for real."""
    base = ", ".join(f"'{k.name}'" for k in KINDS if k.base)
    kinds = " ".join(f"WHEN '{k}' THEN {w!r}D" for k, w in model.kinds.items())
    votes = " + ".join(
        f"CASE s.votes[{j}] " + " ".join(f"WHEN {v} THEN {model.votes[j, v]!r}D" for v in (-1, 0, 1)) + " END" for j in range(VOTERS)
    )
    return F.expr(f"filter({spans}, s -> s.kind IN ({base}) OR (CASE s.kind {kinds} END) + {votes} > 0)")


def find_pii(docs: DataFrame) -> DataFrame:
    """Personal data of each row of ``docs`` (``doc_id``, ``text``): ``doc_id, spans``."""
    spans = docs.select("doc_id", candidate_spans().alias("spans")).checkpoint()
    return spans.select("doc_id", accepted_spans("spans", fit_spans(spans)).alias("spans"))


def redact_pii(docs: DataFrame) -> DataFrame:
    """Put ``[EMAIL]`` and the like in place of personal data in ``text``.

    Overlapping spans become one, named for the first. Texts without personal
    data, null ones too, stay as they are; ``n_chars``, where there is one,
    follows the text. Rows and columns stay.
    """
    model = fit_spans(docs.select(candidate_spans().alias("spans")))
    found = docs.withColumn("_found", candidate_spans()).withColumn("_spans", accepted_spans("_found", model))
    parts = (
        "aggregate(_spans, named_struct('at', 0L, 'out', cast(array() as array<string>)), (s, x) -> named_struct("
        "'at', greatest(s.at, x.end), 'out', CASE WHEN x.start < s.at THEN s.out ELSE concat(s.out, array("
        "substring(text, cast(s.at + 1 as int), cast(x.start - s.at as int)), concat('[', upper(x.kind), ']'))) END),"
        " s -> concat(array_join(s.out, ''), substring(text, cast(s.at + 1 as int))))"
    )
    text = F.expr(f"CASE WHEN size(_spans) > 0 THEN {parts} ELSE text END")
    changed = {"text": text}
    if "n_chars" in docs.columns:
        kind = docs.schema["n_chars"].dataType
        changed["n_chars"] = F.when(F.size("_spans") > 0, F.char_length(text).cast(kind)).otherwise(F.col("n_chars"))
    return found.withColumns(changed).select(*docs.columns)
