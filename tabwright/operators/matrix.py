"""Generated sequences and matrices, long-form matrix operations and statistics.

A matrix is a table of cells ``(i, j, v)`` with 0-based row ``i`` and
column ``j``, so its size is bounded by the cluster, not by one machine.
Operations on whole rows group by ``i``; reshapes are pure arithmetic on
``(i, j)`` and need no shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def gen_sequence(
    spark: SparkSession, start: float, stop: float, step: float | None = None, num: int | None = None
) -> DataFrame:
    """``value`` from ``start`` by ``step`` up to but excluding ``stop``, or ``num`` evenly
    spaced points from ``start`` to ``stop`` inclusive."""
    if num is not None:
        if num == 1:
            return spark.range(1).select(F.lit(float(start)).alias("value"))
        delta = (stop - start) / (num - 1)
        return spark.range(num).select((F.lit(float(start)) + F.col("id") * F.lit(delta)).alias("value"))
    step = 1 if step is None else step
    count = max(0, -(-(stop - start) // step)) if step > 0 else max(0, -(-(start - stop) // -step))
    return spark.range(int(count)).select((F.lit(start) + F.col("id") * F.lit(step)).alias("value"))


def gen_matrix(spark: SparkSession, rows: int, cols: int, fill: str = "zeros") -> DataFrame:
    """A ``rows`` x ``cols`` matrix of zeros, ones or the identity, as cells."""
    ids = spark.range(rows * cols)
    i, j = (F.col("id") / cols).cast("bigint"), (F.col("id") % cols)
    v = {"zeros": F.lit(0.0), "ones": F.lit(1.0), "identity": F.when(i == j, 1.0).otherwise(0.0)}[fill]
    return ids.select(i.alias("i"), j.alias("j"), v.alias("v"))


def gen_random(df: DataFrame, key: str | Sequence[str], seed: int = 42, lo: int | None = None, hi: int | None = None) -> DataFrame:
    """Add ``u``: a uniform draw in [0, 1) (or an integer in [lo, hi)) decided by the key and seed.

    The draw is a 64-bit hash of the key and seed, so it is the same
    whatever the partitioning or run, unlike ``rand(seed)``.
    """
    keys = [key] if isinstance(key, str) else list(key)
    h = F.xxhash64(*[F.col(k) for k in keys], F.lit(seed).cast("bigint"))
    u = F.shiftrightunsigned(h, 11).cast("double") / F.lit(float(1 << 53))
    if lo is not None and hi is not None:
        return df.withColumn("u", (F.lit(lo) + F.floor(u * F.lit(hi - lo))).cast("bigint"))
    return df.withColumn("u", u)


def matrix_shape(df: DataFrame) -> DataFrame:
    """Rows, columns, element count, filled cells and element type of a cell table."""
    t = df.schema["v"].dataType.simpleString()
    return df.agg(
        (F.max("i") + 1).alias("n_rows"), (F.max("j") + 1).alias("n_cols"), F.count(F.lit(1)).alias("n_filled")
    ).select("n_rows", "n_cols", (F.col("n_rows") * F.col("n_cols")).alias("n_cells"), "n_filled", F.lit(t).alias("element_type"))


def matrix_reshape(df: DataFrame, cols: int, new_cols: int) -> DataFrame:
    """Row-major reshape from ``cols`` to ``new_cols`` columns (``new_cols=1`` flattens)."""
    k = F.col("i") * F.lit(cols) + F.col("j")
    return df.select((k / new_cols).cast("bigint").alias("i"), (k % new_cols).cast("bigint").alias("j"), "v")


def matrix_transpose(df: DataFrame) -> DataFrame:
    return df.select(F.col("j").alias("i"), F.col("i").alias("j"), "v")


def matrix_diagonal_gap(df: DataFrame, keys: Sequence[str], n: int) -> DataFrame:
    """Per ``n`` x ``n`` matrix (one per key), the absolute gap between its two diagonal sums."""
    v = F.coalesce(F.col("v"), F.lit(0))
    sums = df.groupBy(*keys).agg(
        F.sum(F.when(F.col("i") == F.col("j"), v).otherwise(0)).alias("main_sum"),
        F.sum(F.when(F.col("i") + F.col("j") == n - 1, v).otherwise(0)).alias("anti_sum"),
    )
    return sums.withColumn("gap", F.abs(F.col("main_sum") - F.col("anti_sum")))


def matrix_sort_rows(df: DataFrame) -> DataFrame:
    """Each row's values in ascending order: ``(i, rank, j, v)`` with ties broken by ``j``."""
    w = Window.partitionBy("i").orderBy(F.col("v").asc(), F.col("j").asc())
    return df.filter(F.col("v").isNotNull()).select("i", (F.row_number().over(w) - 1).alias("rank"), "j", "v")


def stat_arg_extreme(df: DataFrame, c: str, pos: str, keys: Sequence[str] = ()) -> DataFrame:
    """First position (smallest ``pos``) of the maximum and of the minimum of ``c``, per key."""
    v = F.col(c)
    return df.filter(v.isNotNull()).groupBy(*keys).agg(
        F.min_by(F.col(pos), F.struct(-v, F.col(pos))).alias("argmax"),
        F.min_by(F.col(pos), F.struct(v, F.col(pos))).alias("argmin"),
    )


def stat_spread(df: DataFrame, c: str, ddof: int = 0, keys: Sequence[str] = ()) -> DataFrame:
    """Variance and standard deviation, population (``ddof=0``) or sample (``ddof=1``)."""
    var, sd = (F.var_pop, F.stddev_pop) if ddof == 0 else (F.var_samp, F.stddev_samp)
    return df.groupBy(*keys).agg(var(c).alias("variance"), sd(c).alias("std"))


def values_at(df: DataFrame, c: str, places: Sequence[int], accuracy: int = 10_000) -> dict[int, object]:
    """The values at ``places``, from 0, of the column's ascending values without NULLs.

    Values near each place are estimated from a sketch, then all rows below
    and up to them are counted. Either one of them is the value asked for, or
    the two nearest bound a range some thousand times narrower, which is
    searched next. Memory doesn't grow with the column.
    """
    v, found = F.col(c), {}
    rows = df.agg(F.count(c)).first()[0]
    spans = {p: (None, None, 0, rows) for p in places if 0 <= p < rows}
    while spans:
        near = []
        for p, (low, high, below, up_to) in spans.items():
            inside = F.lit(True)
            inside = inside if low is None else inside & (v > F.lit(low))
            inside = inside if high is None else inside & (v < F.lit(high))
            part = (p - below + 0.5) / (up_to - below)
            parts = [min(max(part + d / accuracy, 0.0), 1.0) for d in (-2, 0, 2)]
            near.append(F.percentile_approx(F.when(inside, v), parts, accuracy))
        tried = sorted({x for xs in df.agg(*near).first() for x in xs})
        counts = df.agg(*[f for x in tried for f in (F.count_if(v < F.lit(x)), F.count_if(v <= F.lit(x)))]).first()
        for p, (low, high, below, up_to) in list(spans.items()):
            for x, less, most in zip(tried, counts[::2], counts[1::2]):
                if less <= p < most:
                    found[p] = x
                    del spans[p]
                    break
                if most <= p and most > below:
                    low, below = x, most
                elif less > p and less < up_to:
                    high, up_to = x, less
            else:
                spans[p] = (low, high, below, up_to)
    return found


def exact_percentiles(df: DataFrame, c: str, qs: Sequence[float]) -> dict[float, float | None]:
    """Percentiles (0 to 100) of the whole column, linearly interpolated; None without values."""
    last = df.agg(F.count(c)).first()[0] - 1
    if last < 0:
        return dict.fromkeys(qs)
    at = {q: q / 100.0 * last for q in qs}
    found = values_at(df, c, sorted({f(p) for p in at.values() for f in (math.floor, math.ceil)}))
    ends = {q: (float(found[math.floor(p)]), float(found[math.ceil(p)])) for q, p in at.items()}
    return {q: low + (at[q] % 1) * (high - low) if high != low else low for q, (low, high) in ends.items()}


def stat_percentile(
    df: DataFrame, c: str, qs: Sequence[float] = (50.0,), keys: Sequence[str] = (), exact: bool = True,
    accuracy: int = 10000,
) -> DataFrame:
    """Linearly interpolated percentiles (``q`` in 0..100), exact or approximate.

    Exact ones of the whole column need no more memory for more values; with
    ``keys``, one task counts the distinct values of a group.
    """
    if exact and not keys:
        rows = [(float(q), value) for q, value in exact_percentiles(df, c, qs).items()]
        return df.sparkSession.createDataFrame(rows, "q double, value double")
    fn = (lambda q: F.percentile(F.col(c), q / 100.0)) if exact else (
        lambda q: F.percentile_approx(F.col(c), q / 100.0, accuracy)
    )
    out = df.groupBy(*keys).agg(F.array(*[F.struct(F.lit(q).alias("q"), fn(q).cast("double").alias("value")) for q in qs]).alias("__p"))
    return out.select(*keys, F.inline("__p"))


def stat_correlation(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pearson correlation of every pair of columns, in one aggregate pass.

    A pair counts the rows where both columns are present. NULL for a
    constant column instead of failing.
    """
    pairs = [(a, b) for a in cols for b in cols]
    aggs = []
    for a, b in pairs:
        both = F.col(a).isNotNull() & F.col(b).isNotNull()
        x, y = (F.when(both, F.col(c).cast("double")) for c in (a, b))
        aggs.append(F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y)).alias(f"{a}|{b}"))
    row = df.agg(*aggs)
    return row.select(
        F.inline(F.array(*[F.struct(F.lit(a).alias("x"), F.lit(b).alias("y"), F.col(f"`{a}|{b}`").alias("r")) for a, b in pairs]))
    )

