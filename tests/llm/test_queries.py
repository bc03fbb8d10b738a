"""What the queries over documents return, column by column, on the small tables
with nulls and repeated rows."""

from __future__ import annotations

import os

import pytest

from clinspark.llm import queries
from tests.llm.test_collocations import plain_collocations
from tests.llm.test_quality_rules import plain_measures


@pytest.fixture(scope="module")
def documents(spark, odd_dir):
    return spark.read.parquet(os.path.join(odd_dir, "documents.parquet")).select("doc_id", "lang", "text").collect()


def test_quality_rules(spark, odd_dir, documents):
    want = []
    for r in documents:
        m = plain_measures(r.text)
        base = m["n_words"] < 50 or 100 * m["n_repeat_words"] > 50 * m["n_words"]
        want.append((r.doc_id, *(m[k] for k in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")), base))
    rows = queries.quality_rules(spark, odd_dir).collect()
    assert sorted(tuple(r)[:7] for r in rows) == sorted(want)
    assert all(r.kept == (r.failed == 0) and not (r.kept and r.base_failed) for r in rows)


def test_phrase_collocations(spark, odd_dir, documents):
    rows = [tuple(r) for r in queries.phrase_collocations(spark, odd_dir).collect()]
    assert rows and sorted(rows) == sorted(plain_collocations([(r.lang, r.text) for r in documents]))
