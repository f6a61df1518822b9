"""Ranks, shares, row positions and per-key sequence operators.

Windows are partitioned by key when the keys are many; when there are
no keys, or a few large ones, the work goes through ``positions``
(range-partitioned numbering) or the chunked scans of
``tabwright.operators.sequences``, so no single task holds a whole
group.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabwright.operators.ordering import positions
from tabwright.operators.sequences import (
    Scan,
    chunked_scan,
    default_chunk,
    max_gain,
    max_run_sum,
    record_breaks,
    seq_guarded_balance,
)

__all__ = [
    "window_rank", "window_share", "window_row_index", "seq_running_sum", "seq_max_gain",
    "seq_max_run_sum", "seq_record_breaks", "seq_zeros_last", "seq_pivot_split",
    "seq_capacity_admit", "seq_guarded_balance",
]


def _order(cols: Sequence[str], ascending: bool | Sequence[bool]) -> list[Column]:
    asc = [ascending] * len(cols) if isinstance(ascending, bool) else list(ascending)
    return [F.col(c).asc_nulls_first() if a else F.col(c).desc_nulls_last() for c, a in zip(cols, asc)]


def window_rank(
    df: DataFrame,
    order_by: Sequence[str],
    keys: Sequence[str] = (),
    top: int | None = None,
    ascending: bool | Sequence[bool] = True,
    name: str = "rank",
) -> DataFrame:
    """Rank with gaps after ties, per key or over the whole table.

    Per key this is ``rank()`` (with ``top``, a ``WindowGroupLimit``).
    Without keys a window would run in one task, so rows are numbered by
    the range-partitioned ``positions`` and a tie group's rank is its
    smallest number.
    """
    order = _order(order_by, ascending)
    if keys:
        out = df.withColumn(name, F.rank().over(Window.partitionBy(*keys).orderBy(*order)))
        return out.filter(F.col(name) <= top) if top is not None else out
    tagged = df.withColumn("__tb", F.monotonically_increasing_id())
    placed = positions(tagged, [*order, F.col("__tb").asc()], name="__pos")
    firsts = placed.groupBy(*order_by).agg(F.min("__pos").alias("__first")).select(
        *[F.col(c).alias(f"__r_{c}") for c in order_by], "__first"
    )
    cond = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"__r_{c}")) for c in order_by])
    out = placed.join(firsts, cond).select(*df.columns, F.col("__first").alias(name))
    return out.filter(F.col(name) <= top) if top is not None else out


def window_share(df: DataFrame, keys: Sequence[str], c: str, name: str = "share") -> DataFrame:
    """Each row's percentage of its group's total; rows with a NULL key are dropped.

    The group totals are a partial aggregate joined back, not a window,
    so a large group is summed map-side.
    """
    totals = df.dropna(subset=list(keys)).groupBy(*keys).agg(F.sum(c).alias("__total"))
    share = F.lit(100.0) * F.try_divide(F.col(c).cast("double"), F.col("__total").cast("double"))
    return df.join(totals, list(keys)).withColumn(name, share).drop("__total")


def window_row_index(df: DataFrame, order_by: Sequence[str | Column], keys: Sequence[str] = (), name: str = "index") -> DataFrame:
    """Zero-based position in ``order_by`` (a total order) within each key."""
    return positions(df, order_by, partition_by=keys, name=name, start=0)


def _chunk(df: DataFrame, order_by: Sequence[str], chunk: Column | None) -> Column:
    return chunk if chunk is not None else default_chunk(df, order_by[0])


def seq_running_sum(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], c: str, chunk: Column | None = None, name: str = "running_sum"
) -> DataFrame:
    """Prefix sum of ``c`` per key, the current row included."""
    order = [F.col(o).asc() for o in order_by]
    return chunked_scan(df, keys, order, _chunk(df, order_by, chunk), [Scan(name, "sum", c, inclusive=True)])


def seq_max_gain(df: DataFrame, keys: Sequence[str], order_by: Sequence[str], c: str, chunk: Column | None = None) -> DataFrame:
    """Per key, the best rise from an earlier to a later value; 0 if it never rises."""
    return max_gain(df, keys, [F.col(o).asc() for o in order_by], _chunk(df, order_by, chunk), c)


def seq_max_run_sum(df: DataFrame, keys: Sequence[str], order_by: Sequence[str], c: str, chunk: Column | None = None) -> DataFrame:
    """Per key, the largest sum of a non-empty run of consecutive values."""
    return max_run_sum(df, keys, [F.col(o).asc() for o in order_by], _chunk(df, order_by, chunk), c)


def seq_record_breaks(df: DataFrame, keys: Sequence[str], order_by: Sequence[str], c: str, chunk: Column | None = None) -> DataFrame:
    """Per key, how many rows set a strict new high or low; the first row is neither."""
    return record_breaks(df, keys, [F.col(o).asc() for o in order_by], _chunk(df, order_by, chunk), c)


def seq_zeros_last(df: DataFrame, keys: Sequence[str], order_by: Sequence[str], c: str, name: str = "position") -> DataFrame:
    """Renumber rows per key so zero values come last, order otherwise kept."""
    flagged = df.withColumn("__zero", F.coalesce(F.col(c) == 0, F.lit(False)))
    order = [F.col("__zero").asc(), *[F.col(o).asc() for o in order_by]]
    return positions(flagged, order, partition_by=keys, name=name).drop("__zero")


def seq_pivot_split(df: DataFrame, keys: Sequence[str], order_by: Sequence[str], c: str, name: str = "position") -> DataFrame:
    """Stable split per key into values below, equal to and above the key's first value."""
    first = df.groupBy(*keys).agg(F.min_by(F.col(c), F.struct(*order_by)).alias("__pivot"))
    tagged = df.join(first, list(keys)).withColumn("__part", F.signum(F.col(c) - F.col("__pivot")))
    order = [F.col("__part").asc(), *[F.col(o).asc() for o in order_by]]
    return positions(tagged, order, partition_by=keys, name=name).drop("__pivot", "__part")


def seq_capacity_admit(
    df: DataFrame, caps: DataFrame, key: str, order_by: Sequence[str], capacity: str = "capacity"
) -> DataFrame:
    """Admit requests per category in ``order_by`` until its capacity is used; slots are never freed."""
    placed = positions(df, [F.col(o).asc() for o in order_by], partition_by=[key], name="__pos")
    return placed.join(caps.select(key, capacity), key, "left").withColumn(
        "admitted", F.coalesce(F.col("__pos") <= F.col(capacity), F.lit(False))
    ).drop("__pos", capacity)
