"""Nearest neighbours by multi-index hashing.

A rotation learned from a bounded sample turns each vector into a binary
code of one bit per rotated axis. Codes are cut into substrings, and each
substring has an index. Codes within a Hamming radius of a query agree with
it, in at least one substring, up to the radius divided by the number of
substrings; looking up those values finds every such code. What is found
is ranked by exact distance. The radius is the one that held nearly all
true neighbours within the sample, and grows for a query that finds too few.

Vectors are indexed in blocks, and queries visit them in blocks of the same
size, so neither side is ever held whole.

Defined cases: vectors that are null, zero, of another length than most, or
that hold null or non-finite numbers take no part; rows equal in id and
vector count once; equal distances go by the smaller id; a query gets all
candidates when there are fewer than asked for; an empty table gives an
empty table.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabwright.llm.sampling import bounded_sample
from tabwright.storage import store

# Vectors that the rotation and the radius are learned from, at most.
SAMPLE = 10_000
SUBSTRINGS = 4


@dataclass
class Codes:
    """Centre and rotation; the bit of an axis is the sign of the rotated vector there."""

    centre: np.ndarray
    axes: np.ndarray
    radius: int = 0

    def of(self, vectors: np.ndarray) -> np.ndarray:
        """Codes as rows of 16-bit substrings."""
        bits = np.packbits((vectors - self.centre) @ self.axes > 0, axis=1)
        return np.pad(bits, ((0, 0), (0, 2 * SUBSTRINGS - bits.shape[1]))).view(np.uint16)


def _apart(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count(a ^ b).sum(axis=-1, dtype=np.int64)


def _distances(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    return np.sqrt(((vectors - query) ** 2).sum(axis=1))


def learn_codes(vectors: np.ndarray, k: int = 10, held: float = 0.98, queries: int = 200) -> Codes:
    """Principal axes, turned until the vectors lie close to their signs; the radius holds ``held`` of true neighbours."""
    vectors = np.unique(vectors, axis=0)
    centre = vectors.mean(axis=0)
    _, found = np.linalg.eigh(np.cov((vectors - centre).T, ddof=0).reshape(vectors.shape[1], -1))
    main = found[:, ::-1][:, : 16 * SUBSTRINGS]
    seen, turn = (vectors - centre) @ main, np.linalg.qr(np.random.default_rng(0).normal(size=(main.shape[1],) * 2))[0]
    for _ in range(40):
        u, _, v = np.linalg.svd(np.where(seen @ turn > 0, 1.0, -1.0).T @ seen)
        turn = (u @ v).T
    codes = Codes(centre, main @ turn)
    coded, near = codes.of(vectors), []
    for i in np.random.default_rng(1).permutation(len(vectors))[:queries]:
        best = np.argsort(_distances(vectors, vectors[i]))[1 : k + 1]
        near.extend(_apart(coded[best], coded[i]))
    codes.radius = int(np.quantile(near, held)) if near else 0
    return codes


class Index:
    """One block of vectors with an index per substring."""

    def __init__(self, codes: Codes, ids: np.ndarray, vectors: np.ndarray):
        self.codes, self.ids, self.vectors, self.coded = codes, ids, vectors, codes.of(vectors)
        self.tables = []
        for part in self.coded.T:
            order = np.argsort(part, kind="stable")
            values, starts = np.unique(part[order], return_index=True)
            self.tables.append((order, values, np.append(starts, len(part))))

    def within(self, code: np.ndarray, radius: int) -> np.ndarray:
        """Positions of all codes within ``radius``."""
        found = np.zeros(len(self.ids), bool)
        for (order, values, starts), own in zip(self.tables, code):
            hits = np.flatnonzero(np.bitwise_count(values ^ own) <= radius // SUBSTRINGS)
            sizes = starts[hits + 1] - starts[hits]
            inside = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            found[order[np.repeat(starts[hits], sizes) + inside]] = True
        some = np.flatnonzero(found)
        return some[_apart(self.coded[some], code) <= radius]

    def nearest(self, own_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        code, radius = self.codes.of(query[None])[0], self.codes.radius
        while True:
            some = self.within(code, radius)
            away = _distances(self.vectors[some], query)
            other = (self.ids[some] != own_id) | (away > 0)
            if other.sum() >= k or radius >= 16 * SUBSTRINGS:
                break
            radius += SUBSTRINGS
        some, away = some[other], away[other]
        if len(some) > k:
            close = away <= np.partition(away, k - 1)[k - 1]
            some, away = some[close], away[close]
        best = np.lexsort((self.ids[some], away))[:k]
        return self.ids[some[best]], away[best]


def usable(vector: str) -> Column:
    odd = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    return F.col(vector).isNotNull() & ~F.exists(vector, odd) & F.exists(vector, lambda x: x != 0)


def in_blocks(rows: DataFrame, block: int) -> tuple[DataFrame, DataFrame]:
    """All vectors and all queries, once for each pair of a block of vectors and one of queries; both hold about ``block`` rows at most."""
    blocks, parts = rows.count() // block + 1, rows.filter("asks").count() // block + 1
    own = lambda n: F.pmod(F.xxhash64("id", "v"), F.lit(n))
    each = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    placed = rows.select(own(blocks).alias("block"), each(parts).alias("part"), "id", "v")
    asking = rows.filter("asks").select(each(blocks).alias("block"), own(parts).alias("part"), "id", F.xxhash64("v").alias("query"), "v")
    return placed, asking


def nearest(vectors: DataFrame, is_query: Column, k: int = 10, key: str = "vec_id", vector: str = "embedding", block: int = 8192, sample: int = SAMPLE) -> DataFrame:
    """(query_id, rank, vec_id, score) of the ``k`` nearest rows of each row that ``is_query`` holds for."""
    rows = vectors.filter(F.coalesce(usable(vector), F.lit(False)) & F.col(key).isNotNull())
    rows = rows.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("v"), is_query.alias("asks")).distinct()
    usual = rows.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    rows = store(rows.filter(F.size("v") == (usual["n"] if usual else 0)), "vectors")
    empty = "query_id long, rank int, vec_id long, score double"
    if usual is None:
        return rows.sparkSession.createDataFrame([], empty)
    some = bounded_sample(rows, F.xxhash64("id", "v"), sample).select("v").toPandas()["v"]
    codes = learn_codes(np.stack(some.to_list()), k)

    def search(index: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        if index.empty or queries.empty:
            return pd.DataFrame({"query_id": [], "query": [], "vec_id": [], "score": []}).astype("int64").astype({"score": float})
        own, found = Index(codes, index["id"].to_numpy(), np.stack(index["v"].to_list())), []
        for one, name, query in zip(queries["id"], queries["query"], queries["v"]):
            ids, away = own.nearest(one, np.asarray(query), k)
            found.append(pd.DataFrame({"query_id": one, "query": name, "vec_id": ids, "score": away}))
        return pd.concat(found)

    placed, asking = in_blocks(rows, block)
    found = placed.groupBy("block", "part").cogroup(asking.groupBy("block", "part")).applyInPandas(search, "query_id long, query long, vec_id long, score double")
    best = Window.partitionBy("query_id", "query").orderBy("score", "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
