"""Exact deduplication in two passes around a Bloom filter.

The first pass counts bit patterns: every text sets three bits of one
64-bit word, all chosen by its hash, and patterns set by one text only
are forgotten. What is left is a Bloom filter of the texts that may occur
again. It has at most ``words`` rows, so it can be broadcast whatever the
corpus holds. The second pass asks the filter about every row. Rows it
rules out are unique and pass straight through; only the others are
shuffled, and an exact comparison of their SHA-256 decides.

Defined cases: a null text counts as empty; of equal texts the row with
the largest id stays (a null id is the smallest); of rows equal in text
and id one stays; an empty table gives an empty table. Other columns are
carried along, whatever their names.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabwright.storage import store

# 2^20 words of 64 bits: at most a few dozen MB as a broadcast table.
FILTER_WORDS = 1 << 20

_HASH, _WORD, _AGAIN, _SHA = "__hash", "__word", "__again", "__sha256"


def _word(words: int) -> Column:
    return F.pmod(F.col(_HASH), F.lit(words))


def _bits() -> Column:
    """Three of 64 bits, from the high end of the hash."""
    one = F.lit(1).cast("long")
    places = [F.shiftrightunsigned(F.col(_HASH), s).bitwiseAND(F.lit(63)).cast("int") for s in (58, 52, 46)]
    return reduce(Column.bitwiseOR, [F.call_function("shiftleft", one, p) for p in places])


def repeat_filter(hashes: DataFrame, words: int = FILTER_WORDS) -> DataFrame:
    """The Bloom filter of hashes that may occur more than once: (word, bits set again)."""
    patterns = hashes.groupBy(_word(words).alias(_WORD), _bits().alias("bits")).agg(F.count(F.lit(1)).alias("n"))
    return patterns.filter("n > 1").groupBy(_WORD).agg(F.bit_or("bits").alias(_AGAIN))


def split_repeats(rows: DataFrame, words: int = FILTER_WORDS) -> tuple[DataFrame, DataFrame]:
    """Rows certain to be unique, and rows that may have an equal; ``rows`` carries the hash."""
    again = F.broadcast(repeat_filter(rows.select(_HASH), words))
    asked = rows.withColumn(_WORD, _word(words)).join(again, _WORD, "left")
    maybe = F.coalesce(F.col(_AGAIN).bitwiseAND(_bits()) == _bits(), F.lit(False))
    return asked.filter(~maybe).select(*rows.columns), asked.filter(maybe).select(*rows.columns)


def copy_groups(docs: DataFrame, text: str = "text", key: str = "doc_id", words: int = FILTER_WORDS) -> DataFrame:
    """What becomes of every row: (key, keep_id, group_size, kept, text_sha256).

    Texts are read once; what follows works on their digests.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    digests = store(
        docs.select(
            F.col(key).alias("id"), F.xxhash64(whole).alias(_HASH), F.sha2(whole.cast("binary"), 256).alias(_SHA)
        ),
        "text_digests",
    )
    alone, maybe = split_repeats(digests, words)
    rows = maybe.groupBy(_SHA, "id").agg(F.count(F.lit(1)).alias("n"))
    # Stored, so that the join below deals out both sides anew and a large group can be split among tasks.
    groups = store(rows.groupBy(_SHA).agg(F.max("id").alias("keep_id"), F.sum("n").alias("group_size")), "copy_groups")
    decided = (
        rows.join(groups, _SHA)
        .withColumn("turn", F.explode(F.sequence(F.lit(1).cast("long"), "n")))
        .select("id", "keep_id", "group_size", (F.col("id").eqNullSafe(F.col("keep_id")) & (F.col("turn") == 1)).alias("kept"), _SHA)
    )
    unique = alone.select("id", F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"), _SHA)
    return unique.unionByName(decided).select(F.col("id").alias(key), "keep_id", "group_size", "kept", F.col(_SHA).alias("text_sha256"))


def drop_copies(docs: DataFrame, text: str = "text", key: str = "doc_id", words: int = FILTER_WORDS) -> DataFrame:
    """``docs`` with one row of each group of equal texts.

    Copies collapse inside each task first, so a group that holds a third
    of the corpus sends one row per task.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    alone, maybe = split_repeats(docs.withColumn(_HASH, F.xxhash64(whole)), words)
    kept = (
        maybe.groupBy(F.sha2(whole.cast("binary"), 256).alias(_SHA))
        .agg(F.max_by(F.struct(*[F.col(f"`{c}`") for c in docs.columns]), F.struct(key)).alias("row"))
        .select("row.*")
    )
    return alone.select(*docs.columns).unionByName(kept)
