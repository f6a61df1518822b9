"""Keyword search in the article table ``documents``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.operators.text import text_index, text_search
from tabwright.sources.tables import read_table


def article_text_search(spark: SparkSession, root: str, searches: Sequence[str] = ("in the", "it was", "dans la")) -> DataFrame:
    """Articles that hold every word of a search, and how often the words stand together in order."""
    index = text_index(read_table(spark, root, "documents"), "doc_id", "text")
    return text_search(index, searches).withColumnRenamed("id", "doc_id").select("search", F.col("doc_id"), "n_phrase")


# By the default searches, each of two words.
ARTICLE_TEXT_SEARCH_SQL = r"""
WITH words AS (
  SELECT doc_id, regexp_extract_all(lower(text), '[\p{L}\p{Nd}]+') AS w FROM documents),
searches(search, a, b) AS (VALUES ('in the', 'in', 'the'), ('it was', 'it', 'was'), ('dans la', 'dans', 'la'))
SELECT search, doc_id,
       len(list_filter(range(1, len(w)), lambda i: w[i] = a AND w[i + 1] = b)) AS n_phrase
FROM words, searches
WHERE list_contains(w, a) AND list_contains(w, b)
"""
