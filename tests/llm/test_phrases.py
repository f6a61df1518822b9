"""The phrase index and phrase mining against direct counts over whole texts."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from math import inf

import pytest

from tabwright.llm import collocations, phrase_index, words
from tabwright.sources.tables import read_table

DOCS = "doc_id long, text string, lang string, block string"
TESTS = "item_id long, text string"


def words_of(text):
    return re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def overlaps(docs, items, size):
    """For each document, in order: words, words hit, and the items with a window in it."""
    windows = {(i, tuple(w[k : k + size])) for i, t in items if i is not None for w in [words_of(t)] if w for k in range(max(1, len(w) - size + 1))}
    out = []
    for key, text in docs:
        own, places = words_of(text), defaultdict(list)
        for length in {len(w) for _, w in windows}:
            for k in range(len(own) - length + 1):
                places[tuple(own[k : k + length])].append(k)
        hit = {k + j for _, w in windows for k in places.get(w, []) for j in range(len(w))}
        out.append((key, len(own), len(hit), sorted({str(i) for i, w in windows if w in places}), []))
    return sorted(out, key=str)


def found(spark, docs, items, size, near=0):
    docs = docs if hasattr(docs, "schema") else spark.createDataFrame([(k, t, "en", "x") for k, t in docs], DOCS)
    items = items if hasattr(items, "schema") else spark.createDataFrame(items, TESTS)
    index = phrase_index.build(docs)
    rows = phrase_index.overlap(index, phrase_index.find(index, items, size, near)).collect()
    return sorted(((r["key"], r["n_words"], r["n_hit"], r["items"], [] if not near else r["near_items"]) for r in rows), key=str)


ROWS = [
    (1, "The cat sat on the mat. The CAT sat on the mat again"),
    (2, "on the mat the cat"),
    (2, "on the mat the cat"),
    (3, None),
    (4, ""),
    (None, "caté sat on the-mat"),
    (5, "the the the the the"),
    (6, "mat"),
    (7, "a b x c d"),
]
ITEMS = [(1, "cat sat on the mat"), (1, "cat sat on the mat"), (2, "mat!"), (3, None), (4, "..."), (None, "cat"), (5, "the the the"), (6, "d a b c"), (10, "unheard words")]


@pytest.mark.parametrize("size", [1, 3])
def test_phrase_index_finds_every_window(spark, size):
    assert found(spark, ROWS, ITEMS, size) == overlaps(ROWS, ITEMS, size)


def test_phrase_index_finds_scattered_windows(spark):
    got = {r[0]: r[4] for r in found(spark, ROWS[-1:], ITEMS, 4, near=5)}
    assert got == {7: ["6"]}
    assert found(spark, ROWS[-1:], ITEMS, 4, near=4)[0][4] == []


def test_phrase_index_over_blocks_and_candidate_slices(spark, monkeypatch):
    monkeypatch.setattr(phrase_index, "_AT_ONCE", 7)
    assert found(spark, ROWS, ITEMS, 2) == overlaps(ROWS, ITEMS, 2)


def test_phrase_index_on_tables(spark, odd):
    docs, items = read_table(spark, odd, "documents").limit(300).cache(), read_table(spark, odd, "benchmark")
    want = overlaps([tuple(r) for r in docs.select("doc_id", "text").collect()], [tuple(r) for r in items.select("item_id", "text").collect()], 10)
    assert found(spark, docs, items, 10) == want
    assert any(w[2] for w in want)


def test_phrase_index_of_nothing(spark):
    assert found(spark, [], ITEMS, 3) == []
    assert found(spark, ROWS[:1], [], 3) == [(1, 13, 0, [], [])]


def test_long_text_is_a_block_of_its_own(spark):
    long = "word " * 400_000 + "cat sat on the mat"
    rows = [*ROWS[:2], (9, long + " " + long)]
    got = {r[0]: r[1:4] for r in found(spark, rows, ITEMS[:1], 5)}
    assert got[9] == (800_010, 10, ["1"]) and got[1][1] == 10


def phrases(docs, longest, least, covered, most):
    """The contract of ``collocations`` by counting all phrases directly."""
    f, total = Counter(), Counter()
    for lang, text in docs:
        lang, lower = lang if lang is not None else "und", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lower):
            own = re.findall("[^ \t]+", piece)
            total[lang] += len(own)
            f.update((lang, *own[i : i + k]) for k in range(1, longest + 1) for i in range(len(own) - k + 1))
    out = {}
    frequent = {p: a for p, a in f.items() if len(p) > 2 and a >= least}
    for (lang, *own), a in frequent.items():
        cuts = [(2_000_000 * a // (f[(lang, *own[:k])] + f[(lang, *own[k:])]), k) for k in range(1, len(own))]
        score, k = min(cuts)
        out[(lang, *own)] = (a, f[(lang, *own[:k])], f[(lang, *own[k:])], total[lang], score)
    for (lang, *own), b in frequent.items():
        for k in range(2, len(own)):
            for i in range(len(own) - k + 1):
                part = (lang, *own[i : i + k])
                if 100 * b >= covered * frequent.get(part, inf):
                    out.pop(part, None)
    ranked = []
    for lang in {p[0] for p in out}:
        own = sorted(((-v[4], -v[0], " ".join(p[1:]).encode(), v) for p, v in out.items() if p[0] == lang))[:most]
        ranked += [(lang, i + 1, p.decode(), *v) for i, (_, _, p, v) in enumerate(own)]
    return sorted(ranked)


def mined(docs, **limits):
    return sorted(tuple(r) for r in collocations.collocations(docs, **limits).collect())


TEXTS = [
    ("en", "New York is not York. New York, new  york\tcity: new york city hall"),
    ("en", "new york city hall! new york city hall\nnew york"),
    (None, "new york new york"),
    ("de", "aa aa aa aa aa; aa aa"),
    ("de", "été Été été Été"),
    ("de", None),
    ("en", ""),
    ("en", "new york city hall! new york city hall\nnew york"),
]


@pytest.mark.parametrize("limits", [dict(least=1, covered=80, most=2000), dict(least=2, covered=100, most=3)])
def test_collocations_count_every_phrase(spark, limits):
    docs = spark.createDataFrame([(i, t, lang, "x") for i, (lang, t) in enumerate(TEXTS)], DOCS)
    assert mined(docs, **limits) == phrases(TEXTS, 4, **limits)


def test_collocations_on_tables(spark, odd):
    docs = read_table(spark, odd, "documents").cache()
    rows = [(r["lang"], r["text"]) for r in docs.select("lang", "text").collect()]
    assert mined(docs) == phrases(rows, 4, 30, 80, 2000)


def test_collocations_over_small_blocks(spark, monkeypatch):
    docs = spark.createDataFrame([(i, t, lang, "x") for i, (lang, t) in enumerate(TEXTS)], DOCS)
    monkeypatch.setattr(words, "BLOCK", 50)
    assert mined(docs.repartition(3), least=2) == phrases(TEXTS, 4, 2, 80, 2000)


@pytest.mark.parametrize("held", ["words array<struct<lang:string,word:string,n:int>>", "names array<long>"])
def test_only_places_are_shuffled_for_the_next_length(spark, held):
    """Blocks also hold their words or names, which the next length does not need."""
    relation = spark.createDataFrame([], f"block long, codes array<int>, {held}")
    found = spark.createDataFrame([], "own long, name long")
    plan = collocations._keep_frequent(relation, found, joined=True)._jdf.queryExecution().optimizedPlan().toString()
    taken = re.search(r"work\((.*?)\)", plan)[1]
    assert re.findall(r"(\w+)#", taken) == ["block", "codes", "block", "own", "name"]


def test_counting_sends_few_bytes_for_each_phrase(spark, monkeypatch):
    """Most phrases are rare, and all of them are sent to be counted."""
    draw = random.Random(7)
    # Made-up words, a few of them frequent.
    own = [f"w{int(draw.paretovariate(0.5)) % 3000}" for _ in range(60_000)]
    sent, count = [], collocations._frequent
    monkeypatch.setattr(collocations, "_frequent", lambda rows, *more: sent.append(rows) or count(rows, *more))
    collocations.frequent_phrases(spark.createDataFrame([(1, " ".join(own), "en", "x")], DOCS), longest=2, least=2)
    for length, rows in enumerate(sent, 1):
        size = sum(len(v) if isinstance(v, (bytes, bytearray, str)) else 8 for r in rows.collect() for v in r)
        assert size < 9 * len(set(zip(*(own[i:] for i in range(length)))))


def test_collocations_of_nothing(spark):
    docs = spark.createDataFrame([], DOCS)
    assert mined(docs) == []
    assert mined(spark.createDataFrame([(1, "a b", "en", "x")], DOCS)) == []


def test_blocks_hold_every_row_once(spark):
    import pyarrow as pa

    texts = ["a" * n for n in (0, 3, 9, 2, 2, 0, 50, 1)] + [None]
    batch = pa.RecordBatch.from_arrays([pa.array(texts)], ["text"])
    blocks = [b["text"].to_pylist() for b in words.in_blocks(iter([batch]), "text", most=10)]
    assert [t for b in blocks for t in b] == texts
    assert all(len(b) == 1 or sum(len(t or "") for t in b) <= 10 for b in blocks)
