"""Corpus jobs: each applies one operator to its whole table.

Every job is ``job(spark, root)`` over a folder of parquet tables.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.llm import (
    collocations,
    exact_dedup,
    mixing,
    neighbours,
    packing,
    phrase_index,
    quality,
    secret_scan,
    sharding,
    simhash,
    toxicity,
    url_filter,
    whitening,
)
from tabwright.llm.sampling import bounded_sample
from tabwright.sources.tables import read_table
from tabwright.storage import store

TOXIC_FROM = 0.3


def document_copies(spark: SparkSession, root: str) -> DataFrame:
    """Which document of each group of equal texts stays."""
    return exact_dedup.copy_groups(read_table(spark, root, "documents"))


DOCUMENT_COPIES_SQL = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       row_number() OVER (same ORDER BY doc_id DESC NULLS LAST) = 1 AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same AS (PARTITION BY coalesce(text, ''))
"""


def document_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a mix of all sources takes, weighted 1, 2, 3 in turn."""
    docs = read_table(spark, root, "documents")
    rows = store(mixing.measured(docs).select("doc_id", "source", "mix_size", "mix_hash"), "mix_rows")
    return mixing.with_times(rows, mixing.mix_plan(rows)).select(
        "doc_id",
        F.col("mix_size").alias("size"),
        F.col("mix_source_size").alias("source_size"),
        F.col("mix_target").alias("target"),
        (F.col("mix_size") * F.col("mix_times")).alias("taken"),
        "source",
    )


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents in sixteen shards of nearly equal bytes."""
    docs = read_table(spark, root, "documents").select(
        # Measured before the rows move, so that no text has to.
        "doc_id", "text", sharding.text_size("text").alias("size"), sharding.text_crc("text").alias("text_crc32")
    )
    return sharding.into_shards(docs).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def document_packing(spark: SparkSession, root: str) -> DataFrame:
    """Where every document's tokens go in sequences of 2048.

    The vocabulary file lies in the folder that TOKENIZER_DIR names.
    """
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = packing.token_pieces(read_table(spark, root, "documents"), vocabulary)
    return packing.pack(store(pieces, "token_pieces"))


def document_near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Components of documents whose fingerprints of four-word shingles link at four bits or fewer."""
    found = simhash.near_components(read_table(spark, root, "documents"), shingle=4, max_bits=4)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def held_out() -> Column:
    """Documents that no toxicity model learns from."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 4 == 2


def toxicity_model(spark: SparkSession, root: str) -> toxicity.Model:
    """The model of the labelled documents that are not held out."""
    labels = read_table(spark, root, "labels").filter("toxic is not null").filter(~held_out())
    labels = labels.groupBy("doc_id").agg(F.max("toxic").alias("label"))
    # Chosen before the texts are read, so that only these are.
    labels = store(bounded_sample(labels, F.xxhash64("doc_id"), toxicity.FIT_ROWS), "toxicity_labels")
    return toxicity.fit(read_table(spark, root, "documents").join(labels, "doc_id"))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """How likely each document is toxic, and whether it counts as such."""
    scored = toxicity.with_scores(read_table(spark, root, "documents").select("doc_id", "text"), toxicity_model(spark, root))
    return scored.select(
        "doc_id",
        held_out().alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= TOXIC_FROM).cast("int").alias("predicted"),
    )


# What the crawl allows and blocks; a rule fits subdomains too.
URL_RULES = [
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
]


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Which pages the crawl may keep, by rule or by what the rules teach."""
    judged = url_filter.judge(read_table(spark, root, "pages").select("page_id", "url"), URL_RULES)
    return judged.select("page_id", *[F.col(f"url_{c}").alias(c) for c in ("host", "path", "rule", "verdict")])


def vector_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    return neighbours.nearest(read_table(spark, root, "embeddings"), F.col("vec_id") % 100 == 0, k=10)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """How good each document is by weak labels, and whether it is kept."""
    scored = quality.with_quality(read_table(spark, root, "documents").select("doc_id", "text"))
    return scored.select(
        "doc_id", F.col("quality_votes").alias("votes"), F.col("quality_score").alias("score"), (F.col("quality_score") >= 0.5).alias("kept")
    )


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Where each document holds secrets: counts by pattern, a digest of these spans, and all spans."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    found = secret_scan.with_secrets(docs, secret_scan.fit(docs)).select("doc_id", "secrets")
    told = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    of_kind = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id",
        *[of_kind(k) for k in ("assign", "access", "hex")],
        F.sha2(told(F.filter("secrets", lambda s: s["kind"] != "model")), 256).alias("base_sha256"),
        told(F.col("secrets")).alias("spans"),
    )


def document_leaks(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document stands in the benchmark, in passages of ten words."""
    index = phrase_index.build(read_table(spark, root, "documents"))
    found = phrase_index.find(index, read_table(spark, root, "benchmark"), size=10, near=15)
    return phrase_index.overlap(index, found).select(
        F.col("key").alias("doc_id"),
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        F.size("near_items").cast("long").alias("n_near_items"),
    )


def document_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The phrases of each language whose words keep together most."""
    return collocations.collocations(read_table(spark, root, "documents"))


def whitened_vectors(spark: SparkSession, root: str) -> DataFrame:
    """All vectors along their eight main components, each with variance one."""
    return whitening.whitened(read_table(spark, root, "embeddings"))
