"""Passages of a test set in a corpus, by a positional inverted index.

The index holds, for each block of documents and each word, where the word
stands. It is written once and searched by any test set. Test texts are cut
into windows of consecutive words. A search starts from the rarest word of
a window: its places, less its offset in the window, are where the window
may begin. They are intersected with those of the next rarest word, and so
on, so frequent words are only looked up where all rarer ones agree. Blocks
are searched apart from each other, so a word or passage that very many
documents hold is spread over as many tasks as the documents are.

A window is also found nearby: where all its words, in any order and with
others between them, stand within a stretch of ``near`` words.

Defined cases: a null text has no words; a text of fewer words than a
window is one window; test texts without words or key match nothing;
repeated documents are each found, repeated test texts count once; a very
long text is a block of its own, held by one task; an empty table, of
documents or of test texts, gives no matches. Only the columns named are
read, so others may have any name.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from tabwright.llm.words import bytes_in, in_blocks, split_words
from tabwright.storage import store

# Digits, a-z and all that is not ASCII; words are lower-cased first.
_LETTERS = bytes_in((0x30, 0x39), (0x61, 0x7A), (0x80, 0xFF))
_WORD = "([^\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+)"
# Candidate places that a task checks at once.
_AT_ONCE = 1 << 20
# The word under which the index keeps where documents begin.
_START = ""


@dataclass
class Index:
    """``postings``: (block, term, n, places); ``texts``: (block, start, key, n_words), one row per document."""

    postings: DataFrame
    texts: DataFrame


def build(docs: DataFrame, text: str = "text", key: str = "doc_id") -> Index:
    """Index all words of all documents."""
    kind = docs.schema[key].dataType
    of_text = pa.struct([("key", to_arrow_type(kind)), ("start", pa.int32()), ("n_words", pa.int32())])

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for i, b in enumerate(in_blocks(batches, "text")):
            words, owner, _ = split_words(b["text"], _LETTERS)
            coded = words.dictionary_encode()
            codes = coded.indices.to_numpy()
            # One place is left free before each document, so that no phrase runs from one into the next.
            order, n = np.argsort(codes, kind="stable"), np.bincount(codes, minlength=len(coded.dictionary))
            places = (np.arange(len(codes)) + owner + 1)[order].astype(np.int32)
            sizes = np.bincount(owner, minlength=b.num_rows)
            starts = (np.cumsum(sizes) - sizes + np.arange(b.num_rows)).astype(np.int32)
            texts = pa.StructArray.from_arrays([b["key"].cast(of_text[0].type), pa.array(starts), pa.array(sizes, pa.int32())], fields=list(of_text))
            rows = len(n) + 1
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.full(rows, TaskContext.get().partitionId() << 32 | i)),
                    pa.concat_arrays([pa.array([_START]), coded.dictionary]),
                    pa.array(np.append(len(starts), n), pa.int32()),
                    pa.ListArray.from_arrays(np.cumsum([0, len(starts), *n]).astype(np.int32), np.concatenate([starts, places])),
                    pa.ListArray.from_arrays(np.append(0, np.full(rows, len(starts))).astype(np.int32), texts),
                ],
                names=["block", "term", "n", "places", "texts"],
            )

    schema = f"block long, term string, n int, places array<int>, texts array<struct<key:{kind.simpleString()},start:int,n_words:int>>"
    stored = store(docs.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInArrow(work, schema), "phrase_index")
    texts = stored.filter(F.col("term") == _START).select("block", F.inline("texts"))
    return Index(stored.drop("texts"), texts.select("block", "start", "key", "n_words"))


def windows(items: DataFrame, size: int, text: str = "text", key: str = "item_id") -> DataFrame:
    """(item, at, words): every run of ``size`` words of every test text; ``at`` counts from 0."""
    upper = "".join(map(chr, range(65, 91)))
    words = F.regexp_extract_all(F.translate(F.col(text), upper, upper.lower()), F.lit(_WORD), F.lit(1))
    split = items.filter(F.col(key).isNotNull()).select(F.col(key).alias("item"), words.alias("all")).filter(F.size("all") > 0).distinct()
    firsts = F.sequence(F.lit(0), F.greatest(F.size("all") - size, F.lit(0)))
    return split.select("item", "all", F.explode(firsts).alias("at")).select("item", "at", F.slice("all", F.col("at") + 1, size).alias("words"))


def _from_rarest(asked: DataFrame, postings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """A code for each word asked for, and the windows whose words all occur: codes and offsets, the rarest first."""
    terms = asked.select(F.explode("words").alias("term")).distinct()
    counts = store(postings.groupBy("term").agg(F.sum("n").alias("n")).join(terms, "term").withColumn("code", F.monotonically_increasing_id() + 1), "term_counts")
    each = asked.select("item", "at", F.size("words").alias("size"), "words", F.posexplode("words").alias("offset", "term")).join(counts, "term")
    found = each.groupBy("item", "at", "words", "size").agg(F.sort_array(F.collect_list(F.struct("n", "code", "offset"))).alias("w"))
    found = found.filter(F.size("w") == F.col("size"))
    return counts.select("term", "code"), found.select("item", "at", "size", F.col("w.code").alias("codes"), F.col("w.offset").alias("offsets"))


class _Places:
    """Where the words of one block stand, as one sorted array of word and place."""

    def __init__(self, codes: np.ndarray, places: list[np.ndarray]):
        self.words = np.sort(codes)
        own = np.repeat(self.code(codes), [len(p) for p in places])
        self.keys = np.sort(own << 32 | np.concatenate(places))

    def code(self, words: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.words, words)

    def span(self, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return np.searchsorted(self.keys, word << 32), np.searchsorted(self.keys, word + 1 << 32)

    def next(self, word: np.ndarray, place: np.ndarray) -> np.ndarray:
        """The first place of the word from ``place`` on; a far one if there is none."""
        at = np.searchsorted(self.keys, word << 32 | np.maximum(place, 0))
        found = self.keys[np.minimum(at, len(self.keys) - 1)]
        return np.where((at < len(self.keys)) & (found >> 32 == word), found & 0xFFFFFFFF, 1 << 40)


def _phrases(held: _Places, words: np.ndarray, offsets: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Which windows stand word by word from ``start`` on."""
    left = np.arange(len(start))
    for word, offset in zip(words.T[1:], offsets.T[1:]):
        place = start[left] + offset[left]
        left = left[held.next(word[left], place) == place]
    return left


def _nearby(held: _Places, words: np.ndarray, place: np.ndarray, near: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Which windows have all words within ``near`` places around ``place``, and the first and last of the closest such stretch."""
    left = np.arange(len(place))
    for word in words.T[1:]:
        left = left[held.next(word[left], place[left] - near + 1) < place[left] + near]
    first, last = np.zeros(len(left), np.int64), np.full(len(left), 1 << 40)
    for back in range(near if len(left) else 0):
        found = np.stack([held.next(word[left], place[left] - back) for word in words.T])
        low, high = found.min(axis=0), found.max(axis=0)
        closer = high - low < np.minimum(near, last - first)
        first, last = np.where(closer, low, first), np.where(closer, high, last)
    some = last < 1 << 40
    return left[some], first[some], last[some]


def _search_block(held: _Places, starts: np.ndarray, asked: pd.DataFrame, near: int) -> Iterator[pd.DataFrame]:
    """All matches of the windows in one block, a bounded number of candidates at a time."""
    here = set(held.words.tolist())
    asked = asked[[here.issuperset(c.tolist()) for c in asked["codes"]]]
    if asked.empty:
        return
    width = max(map(len, asked["codes"]))
    # Shorter windows repeat their rarest word.
    table = lambda c: np.stack([np.append(x, np.full(width - len(x), x[0])) for x in asked[c]]).astype(np.int64)
    words, offsets = held.code(table("codes")), table("offsets")
    low, high = held.span(words[:, 0])
    ends = np.cumsum(high - low)
    for begin in range(0, int(ends[-1]), _AT_ONCE):
        number = np.arange(begin, min(begin + _AT_ONCE, ends[-1]))
        row = np.searchsorted(ends, number, side="right")
        place = held.keys[high[row] - (ends[row] - number)] & 0xFFFFFFFF
        start = place - offsets[row, 0]
        exact = _phrases(held, words[row], offsets[row], start)
        found = [(exact, start[exact], start[exact] + asked["size"].to_numpy()[row[exact]] - 1, True)]
        if near:
            rest = np.setdiff1d(np.arange(len(row)), exact)
            some, first, last = _nearby(held, words[row[rest]], place[rest], near)
            within = np.searchsorted(starts, first, side="right") == np.searchsorted(starts, last, side="right")
            found.append((rest[some[within]], first[within], last[within], False))
        for some, first, last, whole in found:
            of = asked.iloc[row[some]]
            yield pd.DataFrame({"item": of["item"].to_numpy(), "at": of["at"].to_numpy(), "first": first, "last": last, "exact": whole})


def _merge(found: pd.DataFrame, starts: np.ndarray) -> pd.DataFrame:
    """Windows that follow each other in a test text and a document alike become one match."""
    found = found.drop_duplicates().assign(start=starts[np.searchsorted(starts, found.drop_duplicates()["first"], side="right") - 1])
    found["line"] = np.where(found["exact"], found["first"] - found["at"], found["first"])
    found = found.sort_values(["exact", "item", "start", "line", "at"], kind="stable").reset_index(drop=True)
    same = (found[["exact", "item", "start", "line"]] == found[["exact", "item", "start", "line"]].shift()).all(axis=1)
    # Short test texts have one window each, so neighbours overlap or touch by one word's step.
    run = (~(same & (found["at"] == found["at"].shift() + 1))).cumsum()
    out = found.groupby(run).agg(start=("start", "first"), item=("item", "first"), exact=("exact", "first"), at=("at", "first"), first=("first", "min"), last=("last", "max"))
    out = out.sort_values(["exact", "first", "last"], ascending=[False, True, False])
    covered = np.maximum.accumulate(np.append(-1, out["last"].to_numpy()))[:-1]
    out["new_words"] = np.where(out["exact"], np.maximum(out["last"] - np.maximum(covered, out["first"] - 1), 0), 0)
    return out


def find(index: Index, items: DataFrame, size: int = 10, near: int = 0, text: str = "text", key: str = "item_id") -> DataFrame:
    """Every match of the test texts: (block, start, item, exact, at, first, last, new_words).

    (block, start) names the document in ``index.texts``. Exact matches run
    over all windows that follow each other, from word ``at`` of the test
    text; ``first`` and ``last`` are the document's words, from 0. Of the
    words of exact matches, ``new_words`` are in no earlier match of the
    document, so their sum is the number of words hit. With ``near``,
    windows whose words stand within so many words are found as well.
    """
    terms, asked = _from_rarest(windows(items, size, text, key), index.postings)
    asked = store(asked, "test_windows")
    terms = terms.unionByName(items.sparkSession.range(1).select(F.lit(_START).alias("term"), F.col("id").alias("code")))
    lists = store(index.postings.join(terms, "term").select("block", "code", "places"), "test_postings")
    asked = asked.join(lists.select(F.col("block").alias("in_block"), F.col("code").alias("rarest")), F.col("codes")[0] == F.col("rarest")).drop("rarest")

    def search(held: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        names = ["block", "start", "item", "exact", "at", "first", "last", "new_words"]
        if asked.empty:
            return pd.DataFrame(columns=names)
        starts = held["places"][held["code"] == 0].iloc[0]
        found = list(_search_block(_Places(held["code"].to_numpy(), held["places"].to_list()), starts, asked, near))
        found = pd.concat(found) if found else pd.DataFrame()
        if found.empty:
            return pd.DataFrame(columns=names)
        out = _merge(found, starts).assign(block=held["block"].iloc[0])
        out[["first", "last"]] = out[["first", "last"]].sub(out["start"] + 1, axis=0)
        return out[names]

    kind = items.schema[key].dataType.simpleString()
    schema = f"block long, start int, item {kind}, exact boolean, at int, first int, last int, new_words int"
    return lists.groupBy("block").cogroup(asked.groupBy("in_block")).applyInPandas(search, schema)


def overlap(index: Index, found: DataFrame) -> DataFrame:
    """One row per document: (key, n_words, n_hit, items, near_items); the items' keys are sorted as texts."""
    ids = lambda kind: F.array_sort(F.collect_set(F.when(kind, F.col("item").cast("string"))))
    each = found.groupBy("block", "start").agg(F.sum("new_words").alias("n_hit"), ids(F.col("exact")).alias("items"), ids(~F.col("exact")).alias("near_items"))
    none = F.array().cast("array<string>")
    return index.texts.join(each, ["block", "start"], "left").select(
        "key",
        F.col("n_words").cast("long"),
        F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", none).alias("items"),
        F.coalesce("near_items", none).alias("near_items"),
    )
