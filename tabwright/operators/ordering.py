"""Positions, top-k and head/tail without a single-task window.

A window with no ``partitionBy`` (or with a handful of huge groups) runs
in one task. ``positions`` instead sorts with a range exchange, numbers
rows inside each sorted partition, and adds the row counts of earlier
partitions, which come from a table with one row per partition (and
group). The sort order must be total, so callers append a unique
tie-break column.

The numbered rows are checkpointed once into the shared checkpoint
folder: partition ids and row ids are not deterministic expressions, so
both branches that use them (the per-partition counts and the rows
themselves) must read the same stored numbering rather than recompute
the whole input, which would also repeat its scan and shuffle.

The counts are stored too. The planner then knows their real size and
shuffles the numbered rows again only if the counts are too many to broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabwright.storage import cut_lineage, store

_PID = "__pos_pid"
_MID = "__pos_mid"


def _as_col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def positions(
    df: DataFrame,
    order: Sequence[str | Column],
    partition_by: Sequence[str] = (),
    name: str = "position",
    start: int = 1,
    distinct: bool = False,
) -> DataFrame:
    """Add ``name`` = place of each row in ``order`` within ``partition_by``.

    ``order`` must be a total order within each group. Groups may be few
    and large: the work is spread by key range, not by group. With
    ``distinct``, equal rows count as one; ``order`` then names all columns
    but the keys. Equal rows lie in the same range and come after each other
    there, so that takes no shuffle or sort of its own.
    """
    keys = list(partition_by)
    sort_exprs = [F.col(k).asc_nulls_first() for k in keys] + [_as_col(c) for c in order]
    ranged = df.repartitionByRange(*sort_exprs)
    if distinct:
        copies = Window.partitionBy(*keys, *order).orderBy(order[-1])
        ranged = ranged.withColumn("__pos_copy", F.row_number().over(copies)).filter("__pos_copy = 1").drop("__pos_copy")
    tagged = cut_lineage(
        ranged.sortWithinPartitions(*sort_exprs).withColumns({_PID: F.spark_partition_id(), _MID: F.monotonically_increasing_id()})
    )
    per_part = tagged.groupBy(_PID, *keys).agg(
        F.count(F.lit(1)).alias("__pos_n"), F.min(_MID).alias("__pos_first")
    )
    earlier = Window.partitionBy(*keys).orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    per_part = per_part.withColumn(
        "__pos_before", F.coalesce(F.sum("__pos_n").over(earlier), F.lit(0))
    ).drop("__pos_n")
    p = store(per_part, "positions").alias("__pp")
    t = tagged.alias("__t")
    cond = [F.col(f"__t.{_PID}") == F.col(f"__pp.{_PID}")]
    cond += [F.col(f"__t.{k}").eqNullSafe(F.col(f"__pp.{k}")) for k in keys]
    joined = t.join(p, reduce(lambda a, b: a & b, cond), "inner")
    pos = F.col("__pp.__pos_before") + F.col(f"__t.{_MID}") - F.col("__pp.__pos_first") + F.lit(start)
    return joined.select(*[F.col(f"__t.{c}") for c in df.columns], pos.alias(name))


def top_k(df: DataFrame, order: Sequence[str | Column], k: int, name: str = "position") -> DataFrame:
    """First ``k`` rows of a total order, numbered from 1.

    ``orderBy().limit()`` plans a TakeOrderedAndProject: each task keeps
    its own k best rows, so only k rows per task are shuffled.
    """
    head = df.orderBy(*[_as_col(c) for c in order]).limit(k)
    w = Window.orderBy(*[_as_col(c) for c in order])
    return head.withColumn(name, F.row_number().over(w))


def head_tail(
    df: DataFrame,
    order_by: Sequence[str],
    n: int = 5,
    end: str = "both",
    ascending: bool | Sequence[bool] = True,
) -> DataFrame:
    """First ``n`` rows (``end='head'``), last ``n`` rows (``'tail'``) or both.

    ``order_by`` must be a total order. Each end is a bounded top-n
    selection, numbered from 1 at that end; nothing is collected.
    """
    asc = [ascending] * len(order_by) if isinstance(ascending, bool) else list(ascending)
    up = [F.col(c).asc_nulls_first() if a else F.col(c).desc_nulls_last() for c, a in zip(order_by, asc)]
    down = [F.col(c).desc_nulls_last() if a else F.col(c).asc_nulls_first() for c, a in zip(order_by, asc)]
    parts = []
    if end in ("head", "both"):
        parts.append(top_k(df, up, n).withColumn("end", F.lit("head")))
    if end in ("tail", "both"):
        parts.append(top_k(df, down, n).withColumn("end", F.lit("tail")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
