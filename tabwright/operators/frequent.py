"""Frequent values of any span of days, from one small summary per day.

A day's summary keeps the counts of all values that make up more than one
part in ``slots`` of its rows, so fewer than ``slots`` of them, and the
largest count that it left out. Summaries of several days merge by
addition: a value's count over the span is at least the sum of its kept
counts, and at most that plus what the other days may have left out. A value
that makes up more than one part in ``slots`` of a span does so on some day
of it, so it is always found.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabwright.storage import store


def value_summary(df: DataFrame, day: str, value: str, slots: int = 1000) -> DataFrame:
    """One row per day: (day, left_out, kept), where ``kept`` lists values with their counts.

    Rows without a day or value don't count.
    """
    rows = df.select(F.col(day).alias("day"), F.col(value).alias("value")).dropna()
    counts = store(rows.groupBy("day", "value").agg(F.count(F.lit(1)).alias("n")), "value_counts")
    totals = counts.groupBy("day").agg(F.sum("n").alias("total"))
    frequent = F.col("n") * slots > F.col("total")
    return counts.join(totals, "day").groupBy("day").agg(
        F.coalesce(F.max(F.when(~frequent, F.col("n"))), F.lit(0)).alias("left_out"),
        F.collect_list(F.when(frequent, F.struct("value", "n"))).alias("kept"),
    )


def frequent_values(summary: DataFrame, spans: DataFrame, top: int = 10) -> DataFrame:
    """(span, rank, value, at_least, at_most): the ``top`` values of each span by their sure counts.

    ``spans`` has the columns span, first and last, both days included.
    Equal counts go by the smaller value.
    """
    days = spans.select("span", F.explode(F.sequence("first", "last")).alias("day"))
    within = days.join(summary, "day")
    missed = within.groupBy("span").agg(F.sum("left_out").alias("missed"))
    found = (
        within.select("span", "left_out", F.explode("kept").alias("k"))
        .groupBy("span", F.col("k.value").alias("value"))
        .agg(F.sum("k.n").alias("at_least"), F.sum("left_out").alias("own"))
    )
    order = Window.partitionBy("span").orderBy(F.desc("at_least"), "value")
    best = found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
    return best.join(missed, "span").select(
        "span", "rank", "value", "at_least", (F.col("at_least") + F.col("missed") - F.col("own")).alias("at_most")
    )
