"""Totals over all levels of a hierarchy that is stored as links to a parent.

Levels are not walked one by one: after each round a row knows its subtree
down to twice the depth, and its ancestor twice as far up, so the number of
rounds is the logarithm of the depth. Pairs of members and ancestors are
never listed. Links that form a loop are found first, by following all links
in doubled steps until no fewer rows are reached; the loops are cut open, and
each of their members gets the totals of the whole loop.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabwright.storage import store


def _follow(links: DataFrame, extra: list[str] = []) -> DataFrame:
    """``links`` with ``up`` moved on by the steps that the rows it names have taken."""
    ahead = links.select(F.col("node").alias("up"), F.col("up").alias("next"), *[F.col(c).alias(f"next_{c}") for c in extra])
    return links.join(ahead, "up", "left")


def loop_members(links: DataFrame) -> DataFrame:
    """The nodes of (node, up) from which links lead back to themselves; each node has one link at most."""
    reached = None
    for turn in count():
        ends = links.select("up").distinct()
        n = ends.count()
        if n in (0, reached):
            return ends.select(F.col("up").alias("node"))
        reached = n
        links = store(_follow(links).filter("next is not null").select("node", F.col("next").alias("up")), f"steps_{turn}")
    raise AssertionError


def _subtrees(rows: DataFrame) -> DataFrame:
    """(node, size, total, depth) of everything at or below each node of (node, up, value), which has no loops."""
    rows = rows.select("node", "up", F.lit(1).cast("long").alias("size"), F.col("value").alias("total"), F.lit(0).alias("depth"))
    for turn in count():
        rows = store(rows, f"subtrees_{turn}")
        if rows.filter("up is not null").isEmpty():
            return rows.drop("up")
        below = rows.filter("up is not null").groupBy(F.col("up").alias("node")).agg(
            F.sum("size").alias("more"), F.sum("total").alias("more_total"), (F.max("depth") + 2**turn).alias("deeper")
        )
        rows = _follow(rows).join(below, "node", "left").select(
            "node",
            F.col("next").alias("up"),
            (F.col("size") + F.coalesce("more", F.lit(0))).alias("size"),
            (F.col("total") + F.coalesce("more_total", F.lit(0))).cast("decimal(38,2)").alias("total"),
            F.greatest("depth", "deeper").alias("depth"),
        )
    raise AssertionError


def _around(loops: DataFrame) -> DataFrame:
    """(node, loop, away): the least node of each node's loop, and how many links lead there."""
    rows = loops.select("node", "up", F.col("node").alias("loop"), F.lit(0).cast("long").alias("away"))
    for turn in range(max(0, loops.count() - 1).bit_length()):
        nearer = F.col("next_loop") < F.col("loop")
        rows = store(
            _follow(rows, ["loop", "away"]).select(
                "node",
                F.col("next").alias("up"),
                F.least("loop", "next_loop").alias("loop"),
                F.when(nearer, F.col("next_away") + 2**turn).otherwise(F.col("away")).alias("away"),
            ),
            f"loops_{turn}",
        )
    return rows.select("node", "loop", "away")


def team_totals(df: DataFrame, key: str, parent: str, value: str) -> DataFrame:
    """(key, direct, team_size, team_total, levels) of every row with others below it.

    ``key`` is unique. A row is below another if one or more links lead
    there; none is below itself, even in a loop. Links to no row end there.
    ``levels`` is the most links that anyone below needs. A null value is 0.
    A loop is handled in one task, which reads its members in order.
    """
    rows = store(df.select(F.col(key).alias("node"), F.col(parent).alias("up"), F.coalesce(F.col(value), F.lit(0)).cast("decimal(38,2)").alias("value")), "hierarchy")
    known = rows.select(F.col("node").alias("up"))
    links = store(rows.join(known, "up", "left_semi").select("node", "up"), "links")
    looped = store(loop_members(links), "loop_members")
    # Loops are cut open at every member, which leaves the trees that hang from them.
    open_links = links.join(looped, "node", "left_anti")
    trees = _subtrees(rows.select("node", "value").join(open_links, "node", "left"))
    places = _around(links.join(looped, "node", "left_semi"))
    loop = Window.partitionBy("loop")
    ordered = loop.orderBy("away")
    reach = F.col("away") + F.col("depth")
    behind = F.max(reach).over(ordered.rowsBetween(0, Window.unboundedFollowing))
    ahead = F.max(reach).over(ordered.rowsBetween(Window.unboundedPreceding, -1)) + F.count(F.lit(1)).over(loop)
    in_loops = trees.join(places, "node").select(
        "node",
        F.sum("size").over(loop).alias("size"),
        F.sum("total").over(loop).alias("total"),
        (F.greatest(behind, ahead) - F.col("away")).alias("depth"),
    )
    direct = links.filter("node != up").groupBy(F.col("up").alias("node")).agg(F.count(F.lit(1)).alias("direct"))
    whole = trees.join(looped, "node", "left_anti").unionByName(in_loops).filter("size > 1")
    return whole.join(direct, "node").join(rows.select("node", "value"), "node").select(
        F.col("node").alias(key), "direct", (F.col("size") - 1).alias("team_size"), (F.col("total") - F.col("value")).alias("team_total"), F.col("depth").cast("int").alias("levels")
    )
