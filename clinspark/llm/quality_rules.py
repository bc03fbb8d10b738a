"""Quality rules as a ledger of measurements and failure bits, in SQL functions only.

Every text is measured once, and every rule is evaluated once on those
measurements; bit ``i`` of ``failed`` is set if the text breaks ``RULES[i]``. A
policy is a named version with the bits that it enforces. Trying another policy,
or asking what one rule costs, reads the ledger's numbers and never the texts.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BLANKS = r"\x20\x09-\x0D"

# Name and SQL of each measurement; ``words``, ``lines`` (those with a word) and
# ``repeats`` (windows found twice or more) are columns of the step before.
MEASURES = {
    "n_words": "size(words)",
    "word_chars": "char_length(array_join(words, ''))",
    "n_symbols": "regexp_count(text, '[#*$%&|<>]')",
    "n_lines": "size(lines)",
    "n_dup_lines": "size(lines) - size(array_distinct(lines))",
    # A window covers three words; of overlapping ones each word counts once.
    "n_repeat_words": "aggregate(repeats, named_struct('n', 0L, 'end', 0), (s, i) -> named_struct("
    "'n', s.n + i + 3 - greatest(s.end, i), 'end', i + 3), s -> s.n)",
    "n_letters": r"char_length(regexp_replace(text, '\\P{L}+', ''))",
    "n_capitals": r"regexp_count(text, '\\p{Lu}')",
    "n_marks": "regexp_count(text, '[!?]')",
}


@dataclass(frozen=True)
class Rule:
    """A condition on the measurements that marks a text as failing."""

    name: str
    fails: str


# The place of a rule is its bit; new rules go to the end.
RULES = (
    Rule("few_words", "n_words < 50"),
    Rule("repeated_passages", "100 * n_repeat_words > 50 * n_words"),
    Rule("short_words", "word_chars < 2 * n_words"),
    Rule("long_words", "word_chars > 15 * n_words"),
    Rule("many_symbols", "10 * n_symbols > n_words"),
    Rule("repeated_lines", "2 * n_dup_lines > n_lines"),
    Rule("few_letters", "10 * n_letters < 6 * word_chars"),
    Rule("shouting", "2 * n_capitals > n_letters"),
    Rule("many_exclamations", "5 * n_marks > n_words"),
)
BASE = ("few_words", "repeated_passages")


@dataclass(frozen=True)
class Policy:
    """A version of the rules in force."""

    version: str
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        names = [r.name for r in RULES]
        return sum(1 << names.index(r) for r in self.rules)


POLICIES = (
    Policy("base", BASE),
    Policy("full", tuple(r.name for r in RULES)),
)


def rule_ledger(docs: DataFrame) -> DataFrame:
    """Measure every row of ``docs`` (``doc_id``, ``text``): ``doc_id``, one
    bigint column per name in ``MEASURES``, and ``failed``, the rules' bits.

    Words are runs without blanks; null and blank texts have none. A line counts
    if it has a word. Repeated rows stay repeated; other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    split = docs.select(
        "doc_id",
        text.alias("text"),
        F.filter(F.split(text, f"[{_BLANKS}]+"), lambda w: w != "").alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{_BLANKS}]")).alias("lines"),
    )
    # Equal windows are neighbours once sorted; the places of those that have an
    # equal neighbour come back in text order.
    windows = "transform(slice(words, 1, greatest(size(words) - 2, 0)), (w, i) -> struct(w as a, words[i + 1] as b, words[i + 2] as c, i as i))"
    equal = "coalesce(x.a = get(s, i {0} 1).a AND x.b = get(s, i {0} 1).b AND x.c = get(s, i {0} 1).c, false)"
    repeats = (
        f"sort_array(transform(array(sort_array({windows})), s -> transform(filter(s, (x, i) -> "
        f"{equal.format('-')} OR {equal.format('+')}), x -> x.i))[0])"
    )
    measured = split.withColumn("repeats", F.expr(repeats)).select(
        "doc_id", *(F.expr(sql).cast("bigint").alias(name) for name, sql in MEASURES.items())
    )
    bits = " + ".join(f"if({rule.fails}, {1 << i}L, 0L)" for i, rule in enumerate(RULES))
    return measured.withColumn("failed", F.expr(bits))


def breaks(policy: Policy, failed: str = "failed") -> Column:
    """True if a text breaks a rule that ``policy`` enforces."""
    return F.col(failed).bitwiseAND(F.lit(policy.mask)) != 0


def apply_policies(ledger: DataFrame, policies: tuple[Policy, ...] = POLICIES) -> DataFrame:
    """Add ``kept``: the verdict of each policy by its version."""
    verdicts = [x for p in policies for x in (F.lit(p.version), ~breaks(p))]
    return ledger.withColumn("kept", F.create_map(*verdicts))


def ablations(ledger: DataFrame, policies: tuple[Policy, ...] = POLICIES) -> DataFrame:
    """What each rule does within each policy: ``version, rule, n_failed`` (texts
    that break it) and ``n_alone`` (texts that would stay without it).

    Texts are counted per set of failure bits first, so what follows works on
    at most ``2 ** len(RULES)`` rows.
    """
    counts = ledger.groupBy("failed").agg(F.count("*").alias("n"))
    cases = [
        F.struct(F.lit(p.version).alias("version"), F.lit(r.name).alias("rule"), F.lit(1 << i).cast("bigint").alias("bit"), F.lit(p.mask).cast("bigint").alias("mask"))
        for p in policies
        for i, r in enumerate(RULES)
        if r.name in p.rules
    ]
    hit = counts.select("n", "failed", F.inline(F.array(*cases)))
    own = F.col("failed").bitwiseAND(F.col("mask"))
    return hit.groupBy("version", "rule").agg(
        F.coalesce(F.sum(F.when(own.bitwiseAND(F.col("bit")) != 0, F.col("n"))), F.lit(0)).alias("n_failed"),
        F.coalesce(F.sum(F.when(own == F.col("bit"), F.col("n"))), F.lit(0)).alias("n_alone"),
    )
