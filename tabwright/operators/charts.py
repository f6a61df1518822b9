"""Chart data: Spark reduces a table to the few points a chart draws."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def chart_series(df: DataFrame, x: str, y: str | None = None, agg: str = "count", max_points: int | None = None) -> DataFrame:
    """Ordered ``(x, y)`` points, ``y`` aggregated per ``x``; only the first ``max_points`` if that is given."""
    value: Column = F.count(F.lit(1)) if agg == "count" else getattr(F, agg)(y)
    points = df.groupBy(x).agg(value.alias("y")).orderBy(x)
    return points if max_points is None else points.limit(max_points)


def chart_histogram(df: DataFrame, c: str, bins: int = 5) -> DataFrame:
    """Equal-width counts from the minimum to the maximum; the last bin is closed; empty bins kept."""
    v = df.filter(F.col(c).isNotNull()).select(F.col(c).cast("double").alias("v"))
    lo = v.select(F.min("v")).scalar()
    hi = v.select(F.max("v")).scalar()
    lo_ = F.when(lo == hi, lo - 0.5).otherwise(lo)
    hi_ = F.when(lo == hi, hi + 0.5).otherwise(hi)
    width = (hi_ - lo_) / F.lit(float(bins))
    b = F.least(F.floor((F.col("v") - lo_) / width) + 1, F.lit(bins)).cast("int")
    counts = v.groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    spark: SparkSession = df.sparkSession
    grid = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    return grid.join(counts, "bin", "left").select(
        "bin",
        (lo_ + (F.col("bin") - 1) * width).alias("bin_lo"),
        (lo_ + F.col("bin") * width).alias("bin_hi"),
        F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
    )


def chart_shares(df: DataFrame, label: str, c: str | None = None) -> DataFrame:
    """Percentage of the total per label, to one decimal (row counts when ``c`` is None)."""
    value = F.count(F.lit(1)) if c is None else F.sum(c)
    per = df.groupBy(label).agg(value.cast("double").alias("__v"))
    total = per.select(F.sum("__v")).scalar()
    return per.select(label, F.round(F.lit(100.0) * F.try_divide(F.col("__v"), total), 1).alias("share"))
