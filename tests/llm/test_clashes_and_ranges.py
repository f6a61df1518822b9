"""Operators keep columns that are named like their own, and tasks stay bounded where very many texts are empty."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import functions as F

from tabwright.llm import mixing, sharding, simhash

CLASHING = ("shard", "slot", "mix_size", "mix_hash", "near_key", "near_text", "text_hash")


def _docs(spark, texts):
    rows = spark.createDataFrame([(i, "ab"[i % 2], t) for i, t in enumerate(texts)], "doc_id long, source string, text string")
    return rows.withColumns({c: F.concat(F.lit(f"{c} "), "doc_id") for c in CLASHING})


def test_shards_of_mostly_empty_texts(spark):
    texts = ["", None] * 200 + [f"text {i} " * (i % 9 + 1) for i in range(200)]
    docs = _docs(spark, texts)
    found = sharding.into_shards(docs, shards=4, range_rows=25).collect()
    assert len(found) == len(texts) and all(r.input_shard == f"shard {r.doc_id}" for r in found)
    slots, sizes = defaultdict(list), defaultdict(int)
    for r in found:
        slots[r.shard].append(r.slot)
        sizes[r.shard] += len(r.text or "") + 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(sizes.values()) - min(sizes.values()) <= 2 * max(len(t or "") + 1 for t in texts)
    whole = sharding.into_shards(docs, shards=4).select("doc_id", "shard", "slot")
    assert sorted(map(tuple, whole.collect())) == sorted((r.doc_id, r.shard, r.slot) for r in found)


def test_filters_keep_clashing_columns(spark):
    docs = _docs(spark, ["one two three four five six"] * 2 + [f"{i} tells of {i * 7} other {i * i} things" for i in range(20)])
    for result in (mixing.mixed(docs, weights=(1, 1)), simhash.drop_near_copies(docs)):
        assert result.columns == docs.columns
        rows = result.collect()
        assert rows and all(r[c] == f"{c} {r.doc_id}" for r in rows for c in CLASHING)


def test_empty_tables_stay_empty(spark):
    docs = _docs(spark, ["x"]).limit(0)
    for result in (sharding.into_shards(docs), mixing.mixed(docs), simhash.drop_near_copies(docs)):
        assert result.count() == 0
