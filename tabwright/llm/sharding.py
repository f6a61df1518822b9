"""Even shards by histogram sort.

Documents are sorted by a key made of their text's CRC-32 and a hash of
their id, so equal texts lie next to each other and a large group of
copies can still be cut. The splitters between shards are found without
sorting: candidate keys are laid into the interval that must hold each
splitter, all tasks count the exact bytes and rows below every candidate,
and the interval between the two nearest candidates is searched next,
until it holds less than the tolerance or a single row. Then the rows move
once, each to its range.

Slots are numbered in ranges of bounded rows: a second search cuts the
sorted documents by rows alone, so that very many empty texts, which weigh
a byte each, don't fall to one task. The counts of the last histogram say
where each range begins.

Defined cases: a null text has size 1 and CRC 0; rows equal in text and id
have one key and stay together; an empty table gives an empty table; a
column named like one that is added is renamed (see ``clashes``).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabwright.llm.clashes import make_room
from tabwright.storage import store

_KEY, _SIZE, _RANGE = "shard_key", "shard_size", "shard_range"
_CANDIDATES = 63
_KEY_END = (1 << 63) - 1


def text_size(text: str) -> Column:
    """UTF-8 bytes of the text and one for its end."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long")


def text_crc(text: str) -> Column:
    return F.crc32(F.coalesce(F.col(text), F.lit("")).cast("binary"))


def _counts_below(keys: DataFrame, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Exact bytes and rows with a key below each of the sorted candidates."""

    def histogram(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        size, rows = np.zeros(len(at) + 1, np.int64), np.zeros(len(at) + 1, np.int64)
        for b in batches:
            place = np.searchsorted(at, b[_KEY].to_numpy(), side="right")
            np.add.at(size, place, b[_SIZE].to_numpy())
            rows += np.bincount(place, minlength=len(at) + 1)
        some = np.flatnonzero(rows)
        yield pd.DataFrame({"place": some, "size": size[some], "n": rows[some]})

    parts = keys.select(_KEY, _SIZE).mapInPandas(histogram, "place long, size long, n long")
    size, rows = np.zeros(len(at) + 1, np.int64), np.zeros(len(at) + 1, np.int64)
    for place, s, n in parts.groupBy("place").agg(F.sum("size"), F.sum("n")).collect():
        size[place], rows[place] = s, n
    return np.cumsum(size)[:-1], np.cumsum(rows)[:-1]


def find_splitters(keys: DataFrame, ranges: int, tolerance: float = 0.001) -> tuple[np.ndarray, np.ndarray]:
    """``ranges - 1`` keys that cut the bytes evenly, and the rows below each.

    ``tolerance`` is a part of one range's bytes. Only counts at the
    candidates reach the driver.
    """
    total = keys.agg(F.sum(_SIZE)).first()[0] or 0
    goal = total * np.arange(1, ranges) / ranges
    low, high = np.zeros(ranges - 1, np.int64), np.full(ranges - 1, _KEY_END)
    low_size, low_rows = np.zeros(ranges - 1, np.int64), np.zeros(ranges - 1, np.int64)
    high_size, high_rows = np.full(ranges - 1, total), np.full(ranges - 1, keys.count())
    while True:
        wide = (high - low > 1) & (high_size - low_size > tolerance * total / ranges) & (high_rows - low_rows > 1)
        if not wide.any():
            break
        step = np.maximum((high - low) // (_CANDIDATES + 1), 1)
        at = np.unique((low[wide, None] + step[wide, None] * np.arange(1, _CANDIDATES + 1)).clip(max=high[wide, None] - 1))
        size, rows = _counts_below(keys, at)
        for i in np.flatnonzero(wide):
            under = np.searchsorted(size, goal[i], side="right") - 1
            if under >= 0 and at[under] > low[i]:
                low[i], low_size[i], low_rows[i] = at[under], size[under], rows[under]
            if under + 1 < len(at) and at[under + 1] < high[i]:
                high[i], high_size[i], high_rows[i] = at[under + 1], size[under + 1], rows[under + 1]
    nearer = goal - low_size <= high_size - goal
    return np.where(nearer, low, high), np.where(nearer, low_rows, high_rows)


def into_shards(
    docs: DataFrame, shards: int = 16, text: str = "text", key: str = "doc_id", range_rows: int = 1_000_000
) -> DataFrame:
    """``docs`` with ``shard`` and ``slot``, the place in it from 0."""
    docs = make_room(docs, "shard", "slot")
    order = F.shiftleft(text_crc(text), 31).bitwiseOR(F.xxhash64(key).bitwiseAND(F.lit((1 << 31) - 1)))
    rows = docs.withColumns({_KEY: order, _SIZE: text_size(text)})
    keys = store(rows.select(_KEY, _SIZE), "shard_keys")
    at, below = find_splitters(keys, shards)
    by_rows = keys.withColumn(_SIZE, F.lit(1).cast("long"))
    row_at, row_below = find_splitters(by_rows, -(-keys.count() // range_rows) or 1)
    borders, first = np.unique(np.concatenate([at, row_at]), return_index=True)
    begins = np.concatenate([[0], np.concatenate([below, row_below])[first]])
    shard_of = np.concatenate([[0], np.searchsorted(at, borders, side="right")])
    begins -= np.concatenate([[0], below])[shard_of]

    @F.pandas_udf("long")
    def range_of(k: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(borders, k.to_numpy(), side="right"))

    of_range = lambda values: F.element_at(F.array(*[F.lit(int(v)) for v in values]), (F.col(_RANGE) + 1).cast("int"))
    place = F.row_number().over(Window.partitionBy(_RANGE).orderBy(_KEY, key))
    return rows.withColumn(_RANGE, range_of(_KEY)).select(
        *docs.columns, of_range(shard_of).cast("int").alias("shard"), (of_range(begins) + place - 1).cast("long").alias("slot")
    )
