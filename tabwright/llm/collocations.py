"""Phrases whose words keep together, by set-oriented mining.

Occurrences are kept as relations sorted by piece of text and position.
The relation of k-word phrases comes from that of their first and last
k - 1 words, merge-joined where one follows the other in the same piece.
Its groups are counted, and only occurrences of frequent groups stay for the
next length, since no phrase is more frequent than its parts.

A relation is stored in blocks of text, each in order, so the merge-join
needs no shuffle. For counting, phrases are dealt into buckets, and a block
sends each bucket one row with all its phrases there and their counts. The
bucket answers with one row that names the frequent ones. Phrases in a row are
sorted, so they compress to a few bytes each, and a phrase that makes up much
of the corpus is sent once a block. Frequent phrases are numbered without
large gaps; names are exact whatever the size of the corpus. There are more
buckets the more blocks there are, so a bucket's size does not grow.

Defined cases: a null text is empty, a null language is ``und``; repeated
rows count each time; a very long text is a block of its own; a corpus
without frequent phrases, or an empty one, gives an empty table. Only the
columns named are read, so others may have any name.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabwright.llm.words import bytes_in, in_blocks, split_words
from tabwright.storage import store

_BREAKS = bytes_in((0x0A, 0x0D)) | np.isin(np.arange(256), list(b".,;:!?"))
_INSIDE = ~_BREAKS & ~np.isin(np.arange(256), list(b" \t"))
# A phrase's number in the corpus holds the task's number, its block's number and the phrase's number there.
_BLOCK_BITS, _PHRASE_BITS = 12, 26
_COUNTED = "own long, name binary, found array<struct<name:int,{},f:long>>"


def _packed(values: np.ndarray | bytes) -> bytes:
    """Compressed bytes, or 32-bit numbers: all their first bytes, then all second ones and so on."""
    data = values if isinstance(values, bytes) else values.astype(np.int32).view(np.uint8).reshape(-1, 4).T.tobytes()
    return len(data).to_bytes(4, "little") + pa.compress(data, "zstd", asbytes=True)


def _bytes(packed: bytes) -> bytes:
    return pa.decompress(packed[4:], int.from_bytes(packed[:4], "little"), "zstd", asbytes=True)


def _numbers(packed: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(_bytes(packed), np.uint8).reshape(4, -1).T).view(np.int32).ravel()


def _strings(data: bytes, sizes: np.ndarray) -> pa.Array:
    return pa.StringArray.from_buffers(len(sizes), pa.py_buffer(np.append(0, np.cumsum(sizes)).astype(np.int32)), pa.py_buffer(data))


def _hashes(keys: pa.Array) -> np.ndarray:
    """32 bits for each word, the same in every task."""
    return (pd.util.hash_array(keys.to_numpy(zero_copy_only=False), categorize=False) >> np.uint64(32)).astype(np.int64)


def _occurrences(docs: DataFrame, text: str, lang: str) -> DataFrame:
    """The words of each block in order, as ``codes`` with 0 between pieces; which words these are, by hash; and words by language.

    A word is kept with its language after a space, which no word holds.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for i, b in enumerate(in_blocks(batches, "text")):
            words, owner, pieces = split_words(b["text"], _INSIDE, _BREAKS)
            coded, langs = words.dictionary_encode(), b["lang"].dictionary_encode()
            of_lang = langs.indices.to_numpy()[owner].astype(np.int64)
            found, codes, n = np.unique(of_lang * max(1, len(coded.dictionary)) + coded.indices.to_numpy(), return_inverse=True, return_counts=True)
            if i >> _BLOCK_BITS or len(found) >> _PHRASE_BITS:
                raise OverflowError("a task holds too many blocks, or a block too many words; read smaller partitions")
            which = np.divmod(found, max(1, len(coded.dictionary)))
            keys = pc.binary_join_element_wise(coded.dictionary.take(pa.array(which[1])), langs.dictionary.take(pa.array(which[0])), " ")
            order = np.argsort(_hashes(keys), kind="stable")
            place = np.empty(len(order), np.int32)
            place[order] = np.arange(1, len(order) + 1)
            keys, gaps = keys.take(pa.array(order)), np.flatnonzero(np.diff(pieces)) + 1
            yield pa.RecordBatch.from_pylist(
                [
                    {
                        "block": TaskContext.get().partitionId() << _BLOCK_BITS | i,
                        "codes": _packed(np.insert(place[codes], gaps, 0)),
                        "words": _packed("".join(keys.to_pylist()).encode()),
                        "sizes": _packed(pc.binary_length(keys).to_numpy()),
                        "n": _packed(n[order]),
                        "totals": [{"lang": k, "n": int(n)} for k, n in zip(langs.dictionary.to_pylist(), np.bincount(of_lang, minlength=len(langs.dictionary))) if n],
                    }
                ],
                pa.schema([("block", pa.int64()), *((c, pa.binary()) for c in ("codes", "words", "sizes", "n")), ("totals", pa.list_(pa.struct([("lang", pa.string()), ("n", pa.int64())])))]),
            )

    rows = docs.select(F.col(text).alias("text"), F.coalesce(F.col(lang), F.lit("und")).alias("lang"))
    return rows.mapInArrow(work, "block long, codes binary, words binary, sizes binary, n binary, totals array<struct<lang:string,n:long>>")


def _adjacent(codes: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Where a phrase follows another in one block, the distinct pairs by bucket and in order, their buckets, and which pair stands where."""
    at = np.flatnonzero((codes[:-1] > 0) & (codes[1:] > 0))
    pairs, which = np.unique(codes[at].astype(np.int64) << 32 | codes[at + 1], return_inverse=True)
    bucket = ((pairs >> 32) + (pairs & 0xFFFFFFFF)) % buckets
    order = np.argsort(bucket, kind="stable")
    place = np.empty(len(order), np.int32)
    place[order] = np.arange(len(order))
    return at, pairs[order], bucket[order], place[which]


def _dealt(block: int, bucket: np.ndarray, columns: dict[str, Callable[[slice], bytes]]) -> pa.RecordBatch:
    """One row for each bucket that a block has phrases for; ``own`` is the first one's number."""
    starts = np.flatnonzero(np.diff(bucket, prepend=-1))
    parts = [slice(*ends) for ends in zip(starts, np.append(starts[1:], len(bucket)))]
    rows = [pa.array(bucket[starts].astype(np.int32)), pa.array((block << _PHRASE_BITS) + starts + 1)]
    return pa.RecordBatch.from_arrays([*rows, *(pa.array([pack(p) for p in parts], pa.binary()) for pack in columns.values())], ["bucket", "own", *columns])


def _words(blocks: DataFrame, buckets: int) -> DataFrame:
    """The words of each block and their counts, by bucket."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for b in batches for r in b.to_pylist()):
            data, sizes, n = _bytes(row["words"]), _numbers(row["sizes"]), _numbers(row["n"])
            ends = np.append(0, np.cumsum(sizes))
            text = lambda p: _packed(data[ends[p.start] : ends[p.stop]])
            yield _dealt(row["block"], _hashes(_strings(data, sizes)) * buckets >> 32, {"words": text, "sizes": lambda p: _packed(sizes[p]), "n": lambda p: _packed(n[p])})

    return blocks.select("block", "words", "sizes", "n").mapInArrow(work, "bucket int, own long, words binary, sizes binary, n binary")


def _pairs(relation: DataFrame, buckets: int) -> DataFrame:
    """The merge-join of a relation with itself, counted within each block, by bucket."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for b in batches for r in b.to_pylist()):
            _, pairs, bucket, which = _adjacent(_numbers(row["codes"]), buckets)
            first, last, n = pairs >> 32, pairs & 0xFFFFFFFF, np.bincount(which, minlength=len(pairs))
            steps = lambda p: _packed(np.diff(first[p], prepend=0))
            # The bucket and the first phrase tell the remainder of the last one.
            yield _dealt(row["block"], bucket, {"first": steps, "last": lambda p: _packed(last[p] // buckets), "n": lambda p: _packed(n[p])})

    return relation.select("block", "codes").mapInArrow(work, "bucket int, own long, first binary, last binary, n binary")


def _distinct_words(rows: pa.Table, bucket: int, buckets: int) -> tuple[np.ndarray, list[pa.Array]]:
    each = [_strings(_bytes(w), _numbers(s)) for w, s in zip(rows["words"].to_pylist(), rows["sizes"].to_pylist())]
    coded = pa.concat_arrays(each).dictionary_encode()
    return coded.indices.to_numpy(), [coded.dictionary]


def _distinct_pairs(rows: pa.Table, bucket: int, buckets: int) -> tuple[np.ndarray, list[pa.Array]]:
    first = np.concatenate([np.cumsum(_numbers(p), dtype=np.int64) for p in rows["first"].to_pylist()])
    last = np.concatenate([_numbers(p) for p in rows["last"].to_pylist()]) * np.int64(buckets) + (bucket - first) % buckets
    pairs, which = np.unique(first << 32 | last, return_inverse=True)
    return which, [pa.array((pairs >> 32).astype(np.int32)), pa.array((pairs & 0xFFFFFFFF).astype(np.int32))]


def _frequent(dealt: DataFrame, distinct: Callable, parts: str, least: int, buckets: int) -> DataFrame:
    """Phrases that occur ``least`` times in all.

    ``found`` has the name, the parts and the count of each, once. ``name``
    tells each block the names of its phrases, from number ``own`` on: steps
    from one frequent phrase to the next, 0 for the others.
    """
    schema = _COUNTED.format(parts)
    fields = [p.split(":")[0] for p in parts.split(",")]

    def work(rows: pa.Table) -> pa.Table:
        bucket = rows["bucket"][0].as_py()
        which, columns = distinct(rows, bucket, buckets)
        counts = [_numbers(n) for n in rows["n"].to_pylist()]
        f = np.bincount(which, np.concatenate(counts), len(columns[0])).astype(np.int64)
        kept = np.flatnonzero(f >= least)
        if len(kept) * buckets >> 31:
            raise OverflowError("too many frequent phrases; ask for more frequent ones")
        names = np.zeros(len(f), np.int64)
        names[kept] = np.arange(len(kept)) * buckets + bucket + 1
        steps = []
        for own in np.split(names[which], np.cumsum([len(n) for n in counts])[:-1]):
            own[own > 0] = np.diff(own[own > 0], prepend=0)
            steps.append(_packed(own))
        found = pa.StructArray.from_arrays([pa.array(names[kept].astype(np.int32)), *(c.take(pa.array(kept)) for c in columns), pa.array(f[kept])], ["name", *fields, "f"])
        once = pa.ListArray.from_arrays(pa.array([0] + [len(found)] * len(steps), pa.int32()), found)
        return pa.table({"own": rows["own"], "name": pa.array(steps, pa.binary()), "found": once})

    return dealt.groupBy("bucket").applyInArrow(work, schema)


def _keep_frequent(relation: DataFrame, frequent: DataFrame, joined: bool, buckets: int = 1) -> DataFrame:
    """The relation of the next length: places that hold frequent phrases, by their names."""

    def work(left: pa.Table, right: pa.Table) -> pa.Table:
        codes = _numbers(left["codes"][0].as_py())
        if joined:
            at, _, _, which = _adjacent(codes, buckets)
            codes = np.zeros(len(codes), np.int32)
            codes[at] = which + 1
        names = np.zeros(int(codes.max(initial=0)) + 1, np.int32)
        for own, steps in zip(right["own"].to_pylist(), right["name"].to_pylist()):
            own, steps = own & (1 << _PHRASE_BITS) - 1, _numbers(steps)
            names[own : own + len(steps)][steps != 0] = np.cumsum(steps[steps != 0])
        codes = names[codes]
        # Of places without a phrase that follow each other one is enough.
        codes = codes[(codes > 0) | (np.append(1, codes[:-1]) > 0)]
        return pa.table({"block": left["block"], "codes": pa.array([_packed(codes)], pa.binary())})

    block = F.shiftright("own", _PHRASE_BITS)
    # Words stay behind: all that the next length needs of this one is what stands where.
    return relation.select("block", "codes").groupBy("block").cogroup(frequent.select(block.alias("block"), "own", "name").groupBy("block")).applyInArrow(work, "block long, codes binary")


def frequent_phrases(docs: DataFrame, longest: int = 4, least: int = 30, text: str = "text", lang: str = "lang") -> tuple[DataFrame, DataFrame]:
    """(lang, words, f) of all phrases that occur ``least`` times, and (lang, n), the words of each language."""
    relation = store(_occurrences(docs, text, lang), "occurrences", large_rows=True)
    totals = store(relation.select(F.inline("totals")).groupBy("lang").agg(F.sum("n").alias("n")), "totals")
    buckets = 16 + relation.count() // 4
    found = store(_frequent(_words(relation, buckets), _distinct_words, "word:string", least, buckets), "frequent_words", large_rows=True)
    word = F.split("word", " ", 2)
    groups = [found.select(F.inline("found")).select("name", word[1].alias("lang"), F.array(word[0]).alias("words"), "f")]
    for length in range(2, longest + 1):
        relation = store(_keep_frequent(relation, found, length > 2, buckets), f"relation_{length - 1}", large_rows=True)
        found = store(_frequent(_pairs(relation, buckets), _distinct_pairs, "first:int,last:int", least, buckets), f"frequent_{length}", large_rows=True)
        of = lambda end, *columns: groups[-1].select(F.col("name").alias(end), *columns)
        named = found.select(F.inline("found"))
        named = named.join(of("first", "lang", "words"), "first").join(of("last", F.col("words").alias("more")), "last")
        groups.append(store(named.select("name", "lang", F.concat("words", F.slice("more", -1, 1)).alias("words"), "f"), f"phrases_{length}"))
    whole = groups[0]
    for g in groups[1:]:
        whole = whole.unionByName(g)
    return whole.drop("name"), totals


def _part(start: Column | int, length: Column | int) -> Column:
    return F.slice("words", start, length)


def scored(phrases: DataFrame, covered: int = 80) -> DataFrame:
    """(lang, words, a, l, r, score) of phrases of two words and more that no longer one covers.

    The score compares a phrase's count ``a`` with those of its two parts,
    cut where they fit least. A longer phrase covers those in it that it
    makes up ``covered`` percent of. Products are decimals, so all is exact.
    """
    whole = lambda c: F.col(c).cast("decimal(38,0)")
    part = lambda name: phrases.select("lang", F.col("words").alias(f"{name}_words"), F.col("f").alias(name))
    candidates = phrases.filter(F.size("words") > 1).withColumnRenamed("f", "a")
    cuts = candidates.select("lang", "words", "a", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k"))
    cuts = cuts.withColumns({"l_words": _part(1, F.col("k")), "r_words": _part(F.col("k") + 1, F.size("words") - F.col("k"))})
    cuts = cuts.join(part("l"), ["lang", "l_words"]).join(part("r"), ["lang", "r_words"])
    cuts = cuts.withColumn("score", F.expr("cast(2000000 * cast(a as decimal(25,0)) div (cast(l as decimal(25,0)) + r) as long)"))
    best = cuts.groupBy("lang", "words", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    longer = candidates.filter(F.size("words") > 2).select("lang", "words", "a", F.explode(F.sequence(F.lit(2), F.size("words") - 1)).alias("size"))
    longer = longer.select("lang", "words", "a", "size", F.explode(F.sequence(F.lit(1), F.size("words") - F.col("size") + 1)).alias("at"))
    longer = longer.groupBy("lang", _part(F.col("at"), F.col("size")).alias("words")).agg(F.max("a").alias("longer"))
    kept = best.join(longer, ["lang", "words"], "left").filter(F.col("longer").isNull() | (whole("longer") * 100 < whole("a") * covered))
    return kept.select("lang", "words", "a", "cut.l", "cut.r", "cut.score")


def collocations(docs: DataFrame, most: int = 2000, longest: int = 4, least: int = 30, covered: int = 80, text: str = "text", lang: str = "lang") -> DataFrame:
    """The ``most`` best phrases of each language: (lang, rank, phrase, a, l, r, n, score)."""
    phrases, totals = frequent_phrases(docs, longest, least, text, lang)
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = scored(phrases, covered).withColumn("phrase", F.array_join("words", " ")).withColumn("rank", F.row_number().over(best))
    return ranked.filter(F.col("rank") <= most).join(totals, "lang").select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")
