"""The corpus jobs over the test tables."""

from __future__ import annotations

import duckdb
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tabwright.llm import queries


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_document_copies_match_their_sql(spark, request, folder):
    root = request.getfixturevalue(folder)
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{root}/documents.parquet')")
    order = lambda rows: sorted((tuple(r) for r in rows), key=str)
    assert order(queries.document_copies(spark, root).collect()) == order(con.execute(queries.DOCUMENT_COPIES_SQL).fetchall())


def test_toxicity_of_documents_it_did_not_learn_from(spark, sf001):
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    held = queries.document_toxicity(spark, sf001).filter("held_out").join(labels, "doc_id").filter("toxic is not null").collect()
    assert sum(r.predicted == r.toxic for r in held) >= 0.9 * len(held) > 0


def test_quality_agrees_with_labels_it_never_saw(spark, sf001):
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    rated = queries.document_quality(spark, sf001).join(labels, "doc_id").filter("quality is not null").collect()
    assert sum(r.kept == bool(r.quality) for r in rated) >= 0.95 * len(rated) > 0


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_every_stage_keeps_the_columns_but_the_last(spark, request, folder):
    root = request.getfixturevalue(folder)
    docs = first = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, root).cache()
        assert out.columns == first.columns and 0 < out.count()
        assert name == "mixing" or out.count() <= docs.count()
        docs = out
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, root)
    assert packed.groupBy("sequence_id").agg(F.sum("length").alias("n")).filter("n > 2048").count() == 0
