"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from itertools import count

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabwright.storage import store


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every long in ``a`` or ``b``; a component is named by one of its nodes.

    Every round, each node merges into the first of its neighbours and
    itself, in an order that a new random mask gives. That leaves a part
    of the nodes whatever the graph's shape, so rounds grow with the
    logarithm of the largest component.
    """
    both = links.select("a", "b").union(links.select("b", "a")).filter("a != b").distinct()
    found, mask = None, np.random.default_rng(0)
    for turn in count():
        both = store(both, f"links_{turn}")
        if both.isEmpty():
            break
        key = F.lit(int(mask.integers(-(1 << 62), 1 << 62)))
        first = F.least(F.min(F.col("b").bitwiseXOR(key)), F.col("a").bitwiseXOR(key)).bitwiseXOR(key)
        merged = store(both.groupBy("a").agg(first.alias("into")), f"merged_{turn}")
        moved = merged.select(F.col("a").alias("component"), "into")
        if found is None:
            found = merged.select(F.col("a").alias("node"), F.col("into").alias("component"))
        else:
            found = found.join(moved, "component", "left").select("node", F.coalesce("into", "component").alias("component"))
        left, right = (merged.select(F.col("a").alias(end), F.col("into").alias(f"new_{end}")) for end in "ab")
        both = both.join(left, "a").join(right, "b").filter("new_a != new_b").select(F.col("new_a").alias("a"), F.col("new_b").alias("b")).distinct()
    if found is None:
        found = both.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return found
