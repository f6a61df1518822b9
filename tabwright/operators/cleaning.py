"""Profiling, missing values, duplicates and type changes."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabwright.operators.matrix import exact_percentiles
from tabwright.operators.sequences import Scan, chunked_scan
from tabwright.plans.profile import profile


def profile_schema(df: DataFrame) -> DataFrame:
    """Per column in order: position, name, type, rows, present and missing counts."""
    return profile(df)


def profile_describe(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Count, mean, sample deviation, minimum, exact quartiles and maximum per column.

    The quartiles are found by repeated counts, so memory doesn't grow with
    the number of distinct values.
    """
    aggs = []
    for c in cols:
        v = F.col(c).cast("double")
        quartile = {q: F.lit(value).cast("double") for q, value in exact_percentiles(df, c, [25, 50, 75]).items()}
        aggs.append(
            F.struct(
                F.lit(c).alias("column_name"),
                F.count(v).alias("count"),
                F.avg(v).alias("mean"),
                F.stddev_samp(v).alias("std"),
                F.min(v).alias("min"),
                quartile[25].alias("q25"),
                quartile[50].alias("q50"),
                quartile[75].alias("q75"),
                F.max(v).alias("max"),
            )
        )
    return df.agg(F.array(*aggs).alias("__s")).select(F.inline("__s"))


def profile_nulls(df: DataFrame) -> DataFrame:
    """Missing values per column, in one pass."""
    return profile(df).select("column_name", "n_null")


def null_mask(df: DataFrame, negate: bool = False) -> DataFrame:
    """Per cell: True where missing (NULL, or NaN in float columns), or present with ``negate``."""
    out = []
    for f in df.schema.fields:
        miss = F.col(f"`{f.name}`").isNull()
        if f.dataType.typeName() in ("double", "float"):
            miss = miss | F.isnan(F.col(f"`{f.name}`"))
        out.append((~miss if negate else miss).alias(f.name))
    return df.select(*out)


def fill_constant(df: DataFrame, value, cols: Sequence[str] | None = None) -> DataFrame:
    """Missing values replaced by ``value`` cast to each column's type (strings too)."""
    cols = list(cols or df.columns)
    types = {f.name: f.dataType for f in df.schema.fields}
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(value).cast(types[c])) for c in cols})


def _fill(df: DataFrame, cols, order_by, keys, chunk, backward: bool) -> DataFrame:
    order_key = F.struct(*[F.col(c) for c in order_by])
    asc = [F.col(c).desc() if backward else F.col(c).asc() for c in order_by]
    if chunk is None:
        w = Window.partitionBy(*keys).orderBy(*asc).rowsBetween(Window.unboundedPreceding, 0)
        return df.withColumns({c: F.last(c, ignorenulls=True).over(w) for c in cols})
    scans = [Scan(f"__fill_{c}", "last", c, inclusive=True) for c in cols]
    out = chunked_scan(df, keys, asc, chunk, scans, descending=backward, order_key=order_key)
    return out.withColumns({c: F.col(f"__fill_{c}") for c in cols}).drop(*[f"__fill_{c}" for c in cols])


def fill_forward(
    df: DataFrame, cols: Sequence[str], order_by: Sequence[str], keys: Sequence[str] = (), chunk: Column | None = None
) -> DataFrame:
    """Carry the last known value forward per key; leading gaps stay.

    With ``chunk`` (a coarse bucket of the order, such as the day) the
    carry is a two-level scan, so a key with very many rows is spread.
    """
    return _fill(df, cols, order_by, keys, chunk, backward=False)


def fill_backward(
    df: DataFrame, cols: Sequence[str], order_by: Sequence[str], keys: Sequence[str] = (), chunk: Column | None = None
) -> DataFrame:
    """Carry the next known value back per key; trailing gaps stay."""
    return _fill(df, cols, order_by, keys, chunk, backward=True)


def fill_mean(df: DataFrame, c: str) -> DataFrame:
    """Missing values of ``c`` replaced with the column mean (a scalar subquery), as doubles."""
    mean = df.select(F.avg(c)).scalar()
    return df.withColumn(c, F.coalesce(F.col(c).cast("double"), mean.cast("double")))


def fill_mode(df: DataFrame, c: str) -> DataFrame:
    """Missing values of ``c`` replaced with its most frequent value (smallest on a tie)."""
    counts = df.filter(F.col(c).isNotNull()).groupBy(c).agg(F.count(F.lit(1)).alias("__n"))
    mode = counts.select(F.min_by(F.col(c), F.struct(-F.col("__n"), F.col(c)))).scalar()
    return df.withColumn(c, F.coalesce(F.col(c), mode))


def drop_missing(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Rows without a missing value in any column, or in the listed columns."""
    return df.dropna(how="any", subset=list(subset) if subset else None)


def dedup_rows(df: DataFrame) -> DataFrame:
    """Exact duplicate rows removed (partial aggregation before the shuffle)."""
    return df.dropDuplicates()


def dedup_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], ascending: bool | Sequence[bool] = True
) -> DataFrame:
    """The first row per key in ``order_by`` (deterministic, unlike ``dropDuplicates(keys)``).

    When every order column runs the same way this is a ``min_by`` (or
    ``max_by``) over a struct of the whole row, a partial aggregate, so a
    key with very many rows is reduced map-side; mixed directions use a
    per-key ``row_number``.
    """
    asc = [ascending] * len(order_by) if isinstance(ascending, bool) else list(ascending)
    others = [c for c in df.columns if c not in keys]
    if all(asc) or not any(asc):
        pick = F.min_by if all(asc) else F.max_by
        rank = F.struct(*[F.col(c) for c in order_by])
        picked = df.groupBy(*keys).agg(pick(F.struct(*[F.col(c) for c in others]), rank).alias("__row"))
        return picked.select(*keys, *[F.col(f"__row.{c}").alias(c) for c in others]).select(*df.columns)
    order = [F.col(c).asc() if a else F.col(c).desc() for c, a in zip(order_by, asc)]
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("__rn", F.row_number().over(w)).filter("__rn = 1").drop("__rn")


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Columns converted to new types; float to integer truncates toward zero."""
    return df.withColumns({c: F.col(c).cast(t) for c, t in types.items()})
