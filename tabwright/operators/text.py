"""Corpus operators over text columns: palindromes, anagram groups, keyword postings."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabwright.functions.text import TERM_PATTERN, terms
from tabwright.storage import write_version


def _terms(df: DataFrame, c: str, lower: bool = True) -> DataFrame:
    col = F.lower(F.col(c)) if lower else F.col(c)
    return df.select(F.explode(F.regexp_extract_all(col, F.lit(TERM_PATTERN), 0)).alias("term"))


def text_palindromes(df: DataFrame, c: str, min_length: int = 1) -> DataFrame:
    """Terms (lower-cased letter and digit runs) equal to their reverse, with how often they occur."""
    found = _terms(df, c).filter(F.char_length("term") >= min_length)
    return found.filter(F.col("term") == F.reverse("term")).groupBy("term").agg(F.count(F.lit(1)).alias("count"))


def text_anagram_groups(df: DataFrame, c: str) -> DataFrame:
    """Distinct terms grouped by their multiset of characters (letter case kept)."""
    vocab = _terms(df, c, lower=False).distinct()
    sig = F.array_join(F.array_sort(F.split(F.col("term"), "")), "")
    return vocab.groupBy(sig.alias("signature")).agg(
        F.array_sort(F.collect_list("term")).alias("terms"), F.count(F.lit(1)).alias("n_terms")
    )


def text_postings(df: DataFrame, id_col: str, c: str) -> DataFrame:
    """``(term, id, count)``: how often each lower-cased term occurs in each row's text."""
    found = df.select(
        F.col(id_col), F.explode(F.regexp_extract_all(F.lower(F.col(c)), F.lit(TERM_PATTERN), 0)).alias("term")
    )
    return found.groupBy("term", id_col).agg(F.count(F.lit(1)).alias("count"))


def _places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each row of ``(id, terms)`` and each of its terms, where the term stands in it."""
    for b in batches:
        words, row = pc.list_flatten(b["terms"]).dictionary_encode(), pc.list_parent_indices(b["terms"]).to_numpy()
        place = np.arange(len(row)) - np.searchsorted(row, row)
        pair = row * max(1, len(words.dictionary)) + words.indices.to_numpy()
        order = np.argsort(pair, kind="stable")
        first = np.flatnonzero(np.diff(pair[order], prepend=-1))
        lists = pa.ListArray.from_arrays(np.append(first, len(row)).astype(np.int32), place[order].astype(np.int32))
        one = pa.array(order[first])
        yield pa.RecordBatch.from_arrays([words.dictionary.take(words.indices.take(one)), b["id"].take(pa.array(row[order[first]])), lists], ["term", "id", "places"])


def text_index(df: DataFrame, id_col: str, c: str) -> DataFrame:
    """Store where each lower-cased term stands in each row's text: ``(term, id, places)``.

    Rows are written in the order of their terms, so that a lookup skips all
    parts of the files that hold other terms. A term that very many rows
    share is spread over tasks and files. Rows of ``df`` with the same id
    have rows of their own; a search takes them together.
    """
    rows = df.select(F.col(id_col).alias("id"), terms(c).alias("terms"))
    lists = rows.mapInArrow(_places, f"term string, id {rows.schema['id'].dataType.simpleString()}, places array<int>")
    return write_version(lists.repartitionByRange("term", "id").sortWithinPartitions("term", "id"), "text_index")


def text_search(index: DataFrame, searches: Sequence[str]) -> DataFrame:
    """``(search, id, n_phrase)``: rows holding all terms of a search, and how often they stand together in order.

    Only the index rows of the terms asked for are read. Searches without
    terms find nothing; a search given twice counts once.
    """
    spark = index.sparkSession
    asked = spark.createDataFrame([(s,) for s in dict.fromkeys(searches) if s is not None], "search string")
    asked = asked.select("search", F.posexplode(terms("search")).alias("offset", "term"))
    wanted = sorted({r["term"] for r in asked.select("term").distinct().collect()})
    found = index.filter(F.col("term").isin(wanted)).join(F.broadcast(asked), "term")
    starts = F.transform("places", lambda p: p - F.col("offset"))
    lists = found.groupBy("search", "id", "term", "offset").agg(F.flatten(F.collect_list(starts)).alias("starts"))
    needed = asked.groupBy("search").agg(F.countDistinct("term").alias("needed"))
    held = lists.groupBy("search", "id").agg(F.countDistinct("term").alias("held"), F.collect_list("starts").alias("starts"))
    together = F.aggregate(F.slice("starts", 2, F.greatest(F.size("starts") - 1, F.lit(0))), F.col("starts")[0], lambda both, s: F.array_intersect(both, s))
    held = held.join(F.broadcast(needed), "search").filter("held = needed")
    return held.select("search", "id", F.size(together).cast("long").alias("n_phrase"))
