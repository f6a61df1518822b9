"""From raw documents to packed training sequences, stage by stage.

Toxic documents go first; then exact copies and near copies, of which one
each stays; the rest is mixed to the sources' target weights and packed.
Every stage reads what the one before has written, so a failed run can go
on from there. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.llm import exact_dedup, mixing, packing, queries, simhash, toxicity
from tabwright.sources.tables import read_table
from tabwright.storage import store


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model does not reject; it learns from the table ``labels``."""
    model = queries.toxicity_model(spark, sf_dir)
    scored = toxicity.with_scores(docs.select(F.struct("*").alias("document"), "text"), model)
    return scored.filter(F.col("toxicity") < queries.TOXIC_FROM).select("document.*")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each component of near copies."""
    return simhash.drop_near_copies(docs, shingle=4, max_bits=4)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as often as the mix takes it, so some come twice or thrice and some not at all."""
    return mixing.mixed(docs, weights=(1, 2, 3), max_epochs=3.0)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every piece of every document in sequences of 2048 tokens."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack(store(packing.token_pieces(docs, vocabulary), "token_pieces"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written and read again."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
