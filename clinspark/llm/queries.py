"""The operators of this package applied to the tables of a folder.

Every query takes ``(spark, base_dir)`` and covers its whole table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clinspark.llm.collocations import collocations
from clinspark.llm.decontamination import contamination
from clinspark.llm.embedding_dedup import link_vectors
from clinspark.llm.language_id import fit_language, language_column
from clinspark.llm.licenses import find_licenses
from clinspark.llm.pieces import encode_checked, read_model
from clinspark.llm.pii import KINDS, find_pii
from clinspark.llm.quality import fit_quality, quality_score
from clinspark.llm.quality_rules import POLICIES, breaks, rule_ledger
from clinspark.llm.sharding import shard_rows
from clinspark.llm.simhash import simhash_groups
from clinspark.llm.warc import read_warc, write_warc
from clinspark.sources import work_path


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def held_out(doc_id: str = "doc_id") -> Column:
    """A fixed fifth of the documents, which no model learns from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def benchmark_contamination(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words of each document that repeat ten-word passages of test items."""
    found = contamination(_table(spark, base_dir, "documents"), _table(spark, base_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        F.col("items").alias("item_ids"),
    )


def simhash_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint of each document and the smallest id among its near copies."""
    return simhash_groups(_table(spark, base_dir, "documents")).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Personal data in each document: counts per kind, and every span's place."""
    found = find_pii(_table(spark, base_dir, "documents"))
    base = [k.name for k in KINDS if k.base]
    line = "array_join(transform({}, s -> concat(s.kind, ':', s.start, ':', s.end)), ',')"
    only = "filter(spans, s -> s.kind IN ({}))"
    return found.select(
        "doc_id",
        *(F.expr(f"cast(size({only.format(repr(k))}) as bigint)").alias(f"n_{k}") for k in base),
        F.sha2(F.expr(line.format(only.format(", ".join(map(repr, base))))), 256).alias("base_sha256"),
        F.expr(line.format("spans")).alias("spans"),
    )


def quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality of each document, learned from the labelled ones outside the held-out fifth."""
    docs = _table(spark, base_dir, "documents")
    model = fit_quality(docs.where(~held_out()), _table(spark, base_dir, "labels"))
    scored = docs.select("doc_id", held_out().alias("held_out"), quality_score(docs, model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def piece_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """SentencePiece ids of each document, and whether they decode to its text."""
    docs = _table(spark, base_dir, "documents").select("doc_id", encode_checked(spark, read_model()).alias("p"))
    return docs.select("doc_id", F.size("p.ids").cast("long").alias("n_ids"), "p.ids", "p.round_trip")


def page_archives(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write every page to WARC archives, then read each record back."""
    folder = work_path(spark, "warc", uuid.uuid4().hex)
    write_warc(_table(spark, base_dir, "pages"), folder)
    page = lambda field: F.regexp_extract(F.col("fields")[field], "^<urn:page:(-?[0-9]+)>$", 1).try_cast("long")
    return read_warc(spark, folder).where("fields IS NOT NULL").select(
        page("warc-record-id").alias("page_id"),
        F.col("fields")["payload-length"].cast("long").alias("payload_bytes"),
        F.regexp_replace(F.col("fields")["warc-payload-digest"], "^sha1:", "").alias("payload_digest"),
        F.col("fields")["warc-type"].alias("record_type"),
        page("warc-refers-to").alias("refers_to"),
    )


def vector_links(spark: SparkSession, base_dir: str) -> DataFrame:
    """Links between vectors of one label with a cosine of 0.98 or more."""
    return link_vectors(_table(spark, base_dir, "embeddings")).withColumn("kept", F.col("vec_id") == F.col("component_id"))


def languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language of each document, learned from those outside the held-out fifth."""
    docs = _table(spark, base_dir, "documents")
    model = fit_language(docs.where(~held_out()))
    return docs.select("doc_id", held_out().alias("held_out"), language_column(docs, model).alias("p")).select("doc_id", "held_out", "p.*")


def license_notices(spark: SparkSession, base_dir: str) -> DataFrame:
    """License notices in each document, with their places in words."""
    found = find_licenses(_table(spark, base_dir, "documents"))
    return found.select("doc_id", F.size("notices").cast("long").alias("n_notices"), "notices")


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Deal all documents out to 40 shards with counts at most one apart."""
    placed = shard_rows(_table(spark, base_dir, "documents"), 40)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def quality_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Measurements of each document, the rules it breaks, and the verdict of the
    full policy."""
    base, full = POLICIES
    return rule_ledger(_table(spark, base_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        breaks(base).alias("base_failed"), (~breaks(full)).alias("kept"), "failed",
    )


def phrase_collocations(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 2000 strongest phrases of two to four words in each language."""
    return collocations(_table(spark, base_dir, "documents"))
