"""Bounded samples for fitting models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def bounded_sample(rows: DataFrame, place: Column, most: int) -> DataFrame:
    """About ``most`` rows, or all if there are fewer, chosen by the hash ``place``.

    Tasks choose on their own, so no single one sees the whole table. Rows
    that share a hash are chosen together; twice ``most`` is the limit.
    """
    share = -(-rows.count() // most) or 1
    return rows.filter(F.pmod(place, F.lit(share)) == 0).limit(2 * most)
