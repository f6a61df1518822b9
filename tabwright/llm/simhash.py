"""Near-duplicates by SimHash, found with vantage-point trees.

A fingerprint has 64 bits. Each is set if more than half of the hashes of
the text's word shingles have it set. Two documents are linked when their
fingerprints differ in few bits, and links join them into components.

Random fingerprints lie some 32 bits apart, all about equally far from
any vantage point, so one tree over all 64 bits could exclude little. The
bits are therefore cut into slices: of two fingerprints that differ in at
most four bits, one of three slices differs in at most 1, 1 or 0. Each
slice has a tree of its own with that radius. A tree divides by the
Hamming distance to vantage points. Every fingerprint lives in one leaf,
its shard, and asks all leaves that its radius reaches: by the triangle
inequality a branch is left out when no fingerprint in it can be near
enough. Within a leaf all 64 bits are compared.

The trees are built from a bounded sample. They only decide where
fingerprints meet, so the links are exact for any sample.

Defined cases: words are split at ASCII white space and A-Z are lowered; a
text with fewer words than a shingle has one shingle of all its words; a
null text or one without words has fingerprint zero and is linked like any
other; an empty table gives an empty table.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabwright.llm.clashes import whole_row
from tabwright.llm.components import connected_components
from tabwright.llm.sampling import bounded_sample
from tabwright.storage import store

# Fingerprints for building trees, and about how many of them share a leaf.
# The sample is a fiftieth of all fingerprints, so that leaves stay small, but within these two numbers.
SAMPLE, MOST_SAMPLED, LEAF = 20_000, 500_000, 32
_CELLS = 4_000_000


def fingerprint(text: str | None, shingle: int, seed: int = 42) -> int:
    """The text's fingerprint, unsigned; hashes are added up a block at a time."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    whole = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]).tolist()
    starts, ends = [0, *ends[:-1]], ends[min(shingle, len(words)) - 1 :]
    digest, ones = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for at in range(0, len(ends), 1 << 14):
        some = zip(starts[at : at + (1 << 14)], ends[at : at + (1 << 14)])
        hashes = np.array([digest(whole[a : b - 1], seed) for a, b in some], ">u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(ends)).tobytes(), "big")


def _text_hash(text: str) -> Column:
    return F.xxhash64(F.coalesce(F.col(text), F.lit("")))


def fingerprints(docs: DataFrame, shingle: int = 4, text: str = "text", key: str = "doc_id") -> DataFrame:
    """(key, text_hash, fingerprint as a signed long) of every row."""

    def work(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, shingle) for t in texts], np.uint64).view(np.int64))

    return docs.select(key, _text_hash(text).alias("text_hash"), F.pandas_udf(work, "long")(F.col(text)).alias("fingerprint"))


@dataclass
class Slice:
    """Some of the bits, the distance within which near pairs meet there, and its tree.

    A tree is a leaf's number or (vantage point, distance, near side, far side).
    """

    shift: int
    bits: int
    radius: int
    tree: int | tuple = 0

    def of(self, prints: np.ndarray) -> np.ndarray:
        return prints >> np.uint64(self.shift) & np.uint64((1 << self.bits) - 1)

    def leaves(self, prints: np.ndarray, radius: int) -> Iterator[tuple[int, np.ndarray]]:
        """The leaves that a ball around each fingerprint reaches, with the fingerprints' positions."""
        values, todo = self.of(prints), [(self.tree, np.arange(len(prints)))]
        while todo:
            node, at = todo.pop()
            if not len(at):
                continue
            if isinstance(node, int):
                yield node, at
                continue
            point, border, near, far = node
            away = np.bitwise_count(values[at] ^ point).astype(int)
            todo += [(near, at[away - radius <= border]), (far, at[away + radius > border])]


def slices(max_bits: int) -> list[Slice]:
    """Slices whose radii, each plus one, add up to ``max_bits + 1``; the wider radius gets more bits."""
    radii = [1] * ((max_bits + 1) // 2) + [0] * ((max_bits + 1) % 2)
    edges = np.rint(np.cumsum([0] + [r + 2 for r in radii]) * 64 / sum(r + 2 for r in radii)).astype(int).tolist()
    return [Slice(a, b - a, r) for a, b, r in zip(edges, edges[1:], radii)]


def plant(part: Slice, sample: np.ndarray, leaf: int = LEAF) -> int:
    """Build the slice's tree from a sample of fingerprints; returns its number of leaves."""
    pick, made = np.random.default_rng(part.shift), 0

    def grow(values: np.ndarray) -> int | tuple:
        nonlocal made
        if len(values) > leaf:
            point = values[pick.integers(len(values))]
            away = np.bitwise_count(values ^ point).astype(int)
            border = int(np.median(away))
            border -= border == away.max()
            if (away <= border).any():
                return point, border, grow(values[away <= border]), grow(values[away > border])
        made += 1
        return made - 1

    part.tree = grow(part.of(sample))
    return made


def _linked(prints: np.ndarray, home: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join the fingerprints of one leaf as all near pairs with one at home would.

    Pairs are compared in blocks; those already joined are dropped at once,
    so a large group of near copies never becomes a list of its pairs.
    """
    top, base = np.arange(len(prints)), np.flatnonzero(home)
    step = max(1, _CELLS // max(1, len(base)))
    for start in range(0, len(prints), step):
        near = np.bitwise_count(prints[start : start + step, None] ^ prints[base]) <= max_bits
        a, b = np.nonzero(near)
        a, b = a + start, base[b]
        while True:
            x, y = top[a], top[b]
            apart = x != y
            if not apart.any():
                break
            a, b, x, y = a[apart], b[apart], x[apart], y[apart]
            np.minimum.at(top, np.maximum(x, y), np.minimum(x, y))
            while (top[top] != top).any():
                top = top[top]
    moved = np.flatnonzero(top != np.arange(len(prints)))
    return prints[moved], prints[top[moved]]


def near_links(prints: DataFrame, max_bits: int = 4, sample: int = SAMPLE, askers: int = 2_000_000) -> DataFrame:
    """Links (a, b) between distinct fingerprints that connect all pairs within ``max_bits``.

    ``prints`` has distinct longs in ``fingerprint``. Those that ask in one
    leaf are dealt to several tasks when there are very many; the leaf's
    own go to each.
    """
    total = prints.count()
    sample = max(sample, min(total // 50, MOST_SAMPLED))
    some = bounded_sample(prints, F.xxhash64("fingerprint"), sample).toPandas()["fingerprint"].to_numpy(np.int64).view(np.uint64)
    parts = slices(max_bits)
    leaves = min(plant(p, some) for p in parts)
    shares = 1 + total // (askers * leaves)

    def route(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in filter(len, batches):
            own = b["fingerprint"].to_numpy(np.int64).view(np.uint64)
            turn = (own % np.uint64(shares)).astype(int)
            for i, part in enumerate(parts):
                at_home = np.empty(len(own), int)
                for leaf, at in part.leaves(own, 0):
                    at_home[at] = leaf
                # One table for each tree: a table for each leaf would have a few rows only.
                reached, at = map(np.concatenate, zip(*[(np.full(len(at), leaf), at) for leaf, at in part.leaves(own, part.radius)]))
                home = at_home[at] == reached
                for share in range(shares):
                    here = home | (turn[at] == share)
                    yield pd.DataFrame({"leaf": (i << 40) + (reached[here] << 16) + share, "fingerprint": own[at[here]].view(np.int64), "home": home[here]})

    def compare(shard: pd.DataFrame) -> pd.DataFrame:
        a, b = _linked(shard["fingerprint"].to_numpy(np.int64).view(np.uint64), shard["home"].to_numpy(bool), max_bits)
        return pd.DataFrame({"a": a.view(np.int64), "b": b.view(np.int64)})

    # One fingerprint becomes some thirty rows, so tasks get few of them.
    spread = prints.select("fingerprint").repartition(1 + total // 20_000, "fingerprint")
    shards = spread.mapInPandas(route, "leaf long, fingerprint long, home boolean")
    return shards.groupBy("leaf").applyInPandas(compare, "a long, b long")


def near_components(docs: DataFrame, shingle: int = 4, max_bits: int = 4, text: str = "text", key: str = "doc_id") -> DataFrame:
    """(key, text_hash, fingerprint, component, component_id) of every row.

    ``component`` is one of its fingerprints, ``component_id`` its smallest key.
    """
    rows = store(fingerprints(docs, shingle, text, key), "fingerprints")
    prints = store(rows.groupBy("fingerprint").agg(F.min(key).alias("smallest")), "distinct_fingerprints")
    joined = store(connected_components(near_links(prints, max_bits)), "components").withColumnRenamed("node", "fingerprint")
    named = prints.join(joined, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    smallest = named.groupBy("component").agg(F.min("smallest").alias("component_id"))
    named = store(named.select("fingerprint", "component").join(smallest, "component"), "component_ids")
    return rows.join(named, "fingerprint").select(*rows.columns, "component", "component_id")


def drop_near_copies(docs: DataFrame, shingle: int = 4, max_bits: int = 4, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``docs`` with one document of each component: that with the smallest key.

    A document is known by its key and text; rows equal in both stay or go
    together, so exact copies are dropped before. Columns may have any name.
    """
    found = store(near_components(docs, shingle, max_bits, text, key), "near_copies")
    document = F.struct(F.col(key).alias("near_key"), F.col("text_hash").alias("near_text"))
    stays = found.groupBy("component").agg(F.min(document).alias("stays"))
    goes = found.join(stays, "component").filter(document != F.col("stays")).select(document.alias("goes")).select("goes.*")
    own = docs.select(whole_row(docs).alias("near_document"), F.col(key).alias("own_key"), _text_hash(text).alias("own_text"))
    same = F.col("own_key").eqNullSafe(F.col("near_key")) & (F.col("own_text") == F.col("near_text"))
    return own.join(store(goes.distinct(), "near_copies_out"), same, "left_anti").select("near_document.*")
