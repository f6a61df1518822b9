"""Projections, filters, joins, subqueries, aggregates, sorts and set operations.

Each operator is one declarative DataFrame step, so Catalyst can push
filters and column pruning into the parquet scan and plan partial
(map-side) aggregation. Scalar subqueries use ``DataFrame.scalar()``,
which plans a one-row subquery instead of joining its result to every
row. Nothing here collects rows to the driver.
"""

from __future__ import annotations

import operator as _op
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabwright.functions.dates import year_range
from tabwright.storage import store

Cols = Sequence[str | Column]

_CMP: dict[str, Callable[[Column, Column], Column]] = {
    "=": _op.eq, "==": _op.eq, "!=": _op.ne, "<>": _op.ne,
    "<": _op.lt, "<=": _op.le, ">": _op.gt, ">=": _op.ge,
}


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _lit_as(df: DataFrame, c: str | Column, value) -> Column:
    """``value`` as a literal of column ``c``'s type when ``c`` is a column name."""
    v = value if isinstance(value, Column) else F.lit(value)
    if isinstance(c, str) and c in df.columns:
        return v.cast(df.schema[c].dataType)
    return v


# ------------------------------------------------------------------ projections


def project_columns(df: DataFrame, cols: Cols) -> DataFrame:
    """Chosen and aliased columns (``'t.*'`` allowed); repeated columns are kept."""
    return df.select(*[_c(c) for c in cols])


def project_arithmetic(df: DataFrame, exprs: Mapping[str, Column]) -> DataFrame:
    """Add derived columns in one step; every expression sees the input row."""
    return df.withColumns(dict(exprs))


def project_threshold(c: str | Column, cut: float = 40, yes: str = "PASS", no: str = "FAIL") -> Column:
    """``yes`` when ``c >= cut``, otherwise ``no``; NULL gives ``no``."""
    return F.when(_c(c) >= cut, F.lit(yes)).otherwise(F.lit(no))


def project_by_kind(df: DataFrame, kind: str | Column, formulas: Mapping[str, Column], name: str = "value") -> DataFrame:
    """One value per row computed by the formula of the row's kind; other kinds give NULL."""
    k = _c(kind)
    expr = None
    for label, formula in formulas.items():
        expr = F.when(k == label, formula) if expr is None else expr.when(k == label, formula)
    return df.withColumn(name, expr if expr is not None else F.lit(None))


# ---------------------------------------------------------------------- filters


def filter_compare(df: DataFrame, c: str | Column, op: str, value) -> DataFrame:
    """Compare a column with a literal coerced to the column's type."""
    return df.filter(_CMP[op](_c(c), _lit_as(df, c, value)))


def filter_text(df: DataFrame, c: str | Column, value: str, negate: bool = False, ignore_case: bool = False) -> DataFrame:
    """Text equality (or inequality), optionally ignoring letter case."""
    col, v = _c(c), F.lit(value)
    if ignore_case:
        col, v = F.lower(col), F.lower(v)
    return df.filter(col != v if negate else col == v)


def filter_range(
    df: DataFrame, c: str | Column, lo, hi, closed: str = "both", negate: bool = False
) -> DataFrame:
    """Rows inside (or outside) a range; ``closed`` is 'both', 'left', 'right' or 'neither'."""
    col = _c(c)
    lo_v, hi_v = _lit_as(df, c, lo), _lit_as(df, c, hi)
    left = col >= lo_v if closed in ("both", "left") else col > lo_v
    right = col <= hi_v if closed in ("both", "right") else col < hi_v
    inside = left & right
    return df.filter(~inside if negate else inside)


def filter_any_of(df: DataFrame, c: str | Column, values: Sequence) -> DataFrame:
    """Rows whose value is one of ``values``."""
    return df.filter(_c(c).isin(list(values)))


def filter_boolean(df: DataFrame, predicate: Column | str) -> DataFrame:
    """Rows where a combined predicate is true (NULL drops the row)."""
    return df.filter(predicate)


def filter_like(df: DataFrame, c: str | Column, pattern: str, ignore_case: bool = False) -> DataFrame:
    """SQL wildcard match: ``%`` any run, ``_`` one character."""
    col = _c(c)
    return df.filter(col.ilike(pattern) if ignore_case else col.like(pattern))


def filter_null(df: DataFrame, c: str | Column, negate: bool = False) -> DataFrame:
    """Rows where the column is NULL, or with ``negate`` where it is not."""
    return df.filter(_c(c).isNotNull() if negate else _c(c).isNull())


def filter_year(df: DataFrame, c: str | Column, op: str, year: int) -> DataFrame:
    """Rows in (``=``) or after (``>``) a calendar year, as a range on the bare column."""
    return df.filter(year_range(c, year, op))


# ------------------------------------------------------------------------ joins


def join_inner(left: DataFrame, right: DataFrame, on) -> DataFrame:
    return left.join(right, on, "inner")


def join_chain(df: DataFrame, steps: Sequence[tuple[DataFrame, object, str]]) -> DataFrame:
    """Join through a sequence of ``(other, on, how)`` steps, e.g. via a bridge table."""
    for other, on, how in steps:
        df = df.join(other, on, how)
    return df


def join_non_key(left: DataFrame, right: DataFrame, attr: str | Sequence[str]) -> DataFrame:
    """Many-to-many join on a shared attribute; AQE splits skewed keys at run time."""
    return left.join(right, attr, "inner")


def join_left(left: DataFrame, right: DataFrame, on) -> DataFrame:
    return left.join(right, on, "left")


def join_self(df: DataFrame, key: str, parent: str, take: Sequence[str], prefix: str = "parent_") -> DataFrame:
    """Attach the parent row's ``take`` columns to each row; roots get NULL."""
    parents = df.select(F.col(key).alias("__pkey"), *[F.col(c).alias(f"{prefix}{c}") for c in take])
    return df.join(parents, F.col(parent) == F.col("__pkey"), "left").drop("__pkey")


def join_anti(left: DataFrame, right: DataFrame, on) -> DataFrame:
    """Left rows with no match on the right."""
    return left.join(right, on, "left_anti")


def join_cross(left: DataFrame, right: DataFrame) -> DataFrame:
    """Every left row with every right row."""
    return left.crossJoin(right)


def join_small(df: DataFrame, small: DataFrame, on, how: str = "inner") -> DataFrame:
    """Join to a derived side that is likely small, such as one row per group.

    The side is stored once, so the planner knows its bytes and chooses
    between a broadcast and a shuffle by them.
    """
    return df.join(store(small, "join_side"), on, how)


def join_aggregate(df: DataFrame, keys: Sequence[str], aggs: Sequence[Column]) -> DataFrame:
    """Each row with its group's aggregates (a join to the grouped table)."""
    return df.join(df.groupBy(*keys).agg(*aggs), list(keys), "inner")


def _exact_count(c: str) -> Column:
    return F.count(c).cast("decimal(20,0)")


def subquery_above_average(df: DataFrame, c: str) -> DataFrame:
    """Rows above the overall mean of ``c``."""
    # A mean is rounded; the sum is not.
    n, total = df.select(_exact_count(c)).scalar(), df.select(F.sum(c)).scalar()
    return df.filter(F.col(c) * n > total)


def subquery_at_max(df: DataFrame, c: str) -> DataFrame:
    """Rows equal to the overall maximum of ``c``, ties kept."""
    return df.filter(F.col(c) == df.select(F.max(c)).scalar())


def subquery_correlated(df: DataFrame, keys: Sequence[str], c: str, op: str = "=") -> DataFrame:
    """Rows whose ``c`` compares with their own group's mean as ``op`` asks."""
    groups = df.groupBy(*keys).agg(F.sum(c).alias("__group_sum"), _exact_count(c).alias("__group_n"))
    # The value times the count against the sum, since a mean is rounded.
    kept = df.join(groups, list(keys)).filter(_CMP[op](F.col(c) * F.col("__group_n"), F.col("__group_sum")))
    return kept.drop("__group_sum", "__group_n")


# ------------------------------------------------------------------- aggregates


def agg_count(df: DataFrame, c: str | None = None) -> DataFrame:
    """Row count, or non-NULL count of ``c``; 0 on empty input."""
    return df.agg((F.count(F.lit(1)) if c is None else F.count(c)).alias("count"))


def agg_global(df: DataFrame, c: str, funcs: Sequence[str] = ("sum", "avg", "min", "max")) -> DataFrame:
    """Whole-table aggregates of one column, named ``<func>_<c>``."""
    return df.agg(*[getattr(F, f)(c).alias(f"{f}_{c}") for f in funcs])


def agg_group_count(df: DataFrame, keys: Sequence[str | Column]) -> DataFrame:
    """Rows per group; NULL is a group."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("count"))


def agg_group(df: DataFrame, keys: Sequence[str | Column], aggs: Sequence[Column]) -> DataFrame:
    return df.groupBy(*keys).agg(*aggs)


def agg_group_expr(df: DataFrame, expr: Column, aggs: Sequence[Column]) -> DataFrame:
    """Group on a computed key such as ``year(c)``."""
    return df.groupBy(expr).agg(*aggs)


def agg_having(
    df: DataFrame, keys: Sequence[str], aggs: Sequence[Column], having: Column, drop: Sequence[str] = ()
) -> DataFrame:
    """Groups whose aggregates meet ``having``; ``drop`` removes helper aggregates after the filter."""
    return df.groupBy(*keys).agg(*aggs).filter(having).drop(*drop)


def agg_over_join(
    df: DataFrame, steps: Sequence[tuple[DataFrame, object, str]], keys: Sequence[str], aggs: Sequence[Column]
) -> DataFrame:
    """Aggregate facts by attributes of joined dimensions."""
    return join_chain(df, steps).groupBy(*keys).agg(*aggs)


def agg_parent_filter(parent: DataFrame, child: DataFrame, on: str, having: Column) -> DataFrame:
    """Whole parent rows whose children's aggregate meets ``having``.

    ``having`` is written over the child's aggregate named ``n`` (child
    rows per key), e.g. ``F.col('n') > 2``.
    """
    keep = child.groupBy(on).agg(F.count(F.lit(1)).alias("n")).filter(having).select(on)
    return parent.join(keep, on, "left_semi")


def agg_distinct(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    return df.select(*cols).distinct()


def agg_all_columns(df: DataFrame, keys: Sequence[str], funcs: Sequence[str] = ("avg", "sum", "count", "min", "max")) -> DataFrame:
    """Every numeric column aggregated with every function, named ``<col>_<func>``.

    Rows with a NULL key are dropped; the sum of an all-NULL group is 0.
    """
    numeric = [
        f.name for f in df.schema.fields
        if f.name not in keys and f.dataType.typeName() in ("integer", "long", "short", "byte", "double", "float", "decimal")
    ]
    out = []
    for c in numeric:
        for fn in funcs:
            e = getattr(F, fn)(c)
            if fn == "sum":
                e = F.coalesce(e, F.lit(0))
            out.append(e.alias(f"{c}_{fn}"))
    return df.dropna(subset=list(keys)).groupBy(*keys).agg(*out)


def agg_value_counts(df: DataFrame, c: str) -> DataFrame:
    """Frequency of each non-NULL value, most frequent first."""
    return df.filter(F.col(c).isNotNull()).groupBy(c).agg(F.count(F.lit(1)).alias("count")).orderBy(
        F.col("count").desc(), F.col(c).asc()
    )


def agg_mode(df: DataFrame, keys: Sequence[str], c: str) -> DataFrame:
    """Most frequent non-NULL value of ``c`` per group; the smallest value wins a tie.

    Counts per (group, value) are partial aggregates; the winner per group
    is a ``max_by`` over those counts, so no group's rows meet in one task.
    """
    counts = df.filter(F.col(c).isNotNull()).groupBy(*keys, c).agg(F.count(F.lit(1)).alias("__n"))
    return counts.groupBy(*keys).agg(F.min_by(F.col(c), F.struct(-F.col("__n"), F.col(c))).alias("mode"))


def agg_pair_count(df: DataFrame, keys: Sequence[str], c: str) -> DataFrame:
    """Disjoint pairs of equal values per group: the sum of ``floor(count / 2)``."""
    per_value = df.filter(F.col(c).isNotNull()).groupBy(*keys, c).agg(F.count(F.lit(1)).alias("__n"))
    return per_value.groupBy(*keys).agg(F.sum(F.floor(F.col("__n") / 2)).cast("bigint").alias("pairs"))


# ------------------------------------------------------------ sorts and sets


def sort_rows(df: DataFrame, order_by: Cols) -> DataFrame:
    """Rows in a stated order (a range-partitioned global sort)."""
    return df.orderBy(*[_c(c) for c in order_by])


def set_intersect(a: DataFrame, b: DataFrame) -> DataFrame:
    """Distinct rows present in both."""
    return a.intersect(b)


def set_union(a: DataFrame, b: DataFrame) -> DataFrame:
    """Rows of either, without repeats."""
    return a.unionByName(b).distinct()


def set_fill_missing(counts: DataFrame, expected: DataFrame, key: str, value: str = "count") -> DataFrame:
    """``counts`` plus a zero row for every expected key it lacks."""
    missing = expected.select(key).distinct().join(counts.select(key), key, "left_anti")
    filler = missing.select(key, F.lit(0).cast(counts.schema[value].dataType).alias(value))
    return counts.select(key, value).unionByName(filler)
