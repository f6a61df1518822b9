"""Mixing sources to target weights by capped water-filling.

Every source has a weight and a share of the whole in proportion to it,
but gives at most ``max_epochs`` times its own size. What a capped source
cannot give is shared among the others by weight, until none is above its
cap.

A target of 2.4 times a source's size takes each of its documents twice
and 40% of its words once more. The extra documents are those whose seeded
hash lies below a cut, found from exact sums: first for the documents that
are large beside what is wanted, then for the others, which make up for
what the first came out over or under.

Defined cases: a null text has size zero; null is a source of its own; a
source of size zero has target zero; rows equal in id share their hash, so
they are taken or left together; an empty table gives an empty table;
``mixed`` keeps all columns of its input, whatever their names.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabwright.llm.clashes import whole_row
from tabwright.storage import store

_HASH, _SIZE = "mix_hash", "mix_size"
# Hashes have 62 bits; their upper 12 give 4096 ranges.
_RANGE_BITS = 50
# Documents above this part of what is wanted from their source have a cut of their own.
_LARGE = 0.005


def word_count(text: str) -> Column:
    """Number of words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def water_fill(sources: DataFrame, weights: Sequence[float], max_epochs: float = 3.0) -> DataFrame:
    """Add ``target`` to a table of one row per source with its ``source_size``.

    Sources by code point, null last, weigh ``weights`` in turn. With
    sources sorted by cap per weight, the level at a source is what all
    earlier caps leave, per weight left. It rises as long as sources are
    capped and falls after, so the highest one is the water level.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), F.pmod(turn, F.lit(len(weights))) + 1)
    cap = F.col("source_size") * float(max_epochs)
    order = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    earlier, later = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    whole = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = F.sum("source_size").over(whole) - F.coalesce(F.sum("cap").over(earlier), F.lit(0.0))
    return (
        sources.withColumn("weight", weight)
        .withColumn("cap", cap)
        .withColumn("level", left / F.sum("weight").over(later))
        .withColumn("target", F.least("cap", F.max("level").over(whole) * F.col("weight")))
        .select(*sources.columns, "target")
    )


def _cuts(rows: DataFrame, wanted: DataFrame) -> DataFrame:
    """Per source the hash below which its rows add up nearest to ``wanted``: (of, cut, got).

    Sums over ranges of the hash find the range in which that sum is
    reached; only the rows of that range are then added up one by one.
    """
    place = F.shiftright(_HASH, _RANGE_BITS)
    by_range = Window.partitionBy("source").orderBy("range")
    sums = (
        rows.groupBy("source", place.alias("range")).agg(F.sum(_SIZE).alias("sum"))
        .withColumn("before", F.sum("sum").over(by_range) - F.col("sum"))
        .withColumn("last", F.lead("range").over(by_range).isNull())
    )
    reached = (
        sums.join(wanted, F.col("source").eqNullSafe(F.col("of")))
        .filter("before <= wanted and (last or wanted < before + sum)")
        .select("of", "range", "before", "wanted")
    )
    upto = F.col("before") + F.sum(_SIZE).over(Window.partitionBy("of").orderBy(_HASH))
    near = F.col("upto") - F.col("wanted") <= F.col("wanted") - F.col("upto") + F.col(_SIZE)
    within = rows.join(reached, F.col("source").eqNullSafe(F.col("of")) & (place == F.col("range"))).withColumn("upto", upto)
    return within.groupBy("of").agg(
        F.coalesce(F.max(F.when(near, F.col(_HASH) + 1)), F.shiftleft(F.min("range"), _RANGE_BITS)).alias("cut"),
        F.coalesce(F.max(F.when(near, F.col("upto"))), F.min("before")).alias("got"),
    )


def measured(docs: DataFrame, text: str = "text", key: str = "doc_id", seed: int = 0) -> DataFrame:
    """``docs`` with each document's words and seeded hash."""
    seeded = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(key)), 2)
    return docs.withColumns({_SIZE: word_count(text), _HASH: seeded})


def mix_plan(rows: DataFrame, weights: Sequence[float] = (1, 2, 3), max_epochs: float = 3.0) -> DataFrame:
    """One row per source: size, target, whole repetitions, and the cuts for one more.

    ``rows`` are measured documents with their source in column ``source``.
    """
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    targets = store(
        water_fill(rows.groupBy("source").agg(F.sum(_SIZE).alias("source_size")), weights, max_epochs)
        .withColumn("whole", F.floor(rate))
        .withColumn("rest", F.col("target") - F.col("whole") * F.col("source_size")),
        "mix_targets",
    )
    rest = targets.select(F.col("source").alias("of"), "source_size", "rest")
    sized = rows.filter(F.col(_SIZE) > 0).join(rest, F.col("source").eqNullSafe(F.col("of"))).filter("rest > 0")
    large = F.col(_SIZE) > F.col("rest") * _LARGE
    bulk = sized.filter(large).groupBy("of").agg((F.first("rest") * F.sum(_SIZE) / F.first("source_size")).alias("wanted"))
    first = store(_cuts(sized.filter(large).select(*rows.columns), bulk), "mix_large")
    missing = rest.join(first.select(F.col("of").alias("from"), "got"), F.col("of").eqNullSafe(F.col("from")), "left")
    missing = missing.select("of", (F.col("rest") - F.coalesce("got", F.lit(0))).alias("wanted")).filter("wanted > 0")
    second = _cuts(sized.filter(~large).select(*rows.columns), missing)
    for cuts, name in ((first, "large_cut"), (second, "small_cut")):
        cuts = cuts.select("of", F.col("cut").alias(name))
        targets = targets.join(cuts, F.col("source").eqNullSafe(F.col("of")), "left").drop("of")
    return store(targets, "mix_plan")


def with_times(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """Measured documents with ``mix_source_size``, ``mix_target`` and ``mix_times``, how often each is taken."""
    plan = plan.select(*[F.col(c).alias(f"plan_{c}") for c in plan.columns])
    cut = F.when(F.col(_SIZE) > F.col("plan_rest") * _LARGE, F.col("plan_large_cut")).otherwise(F.col("plan_small_cut"))
    extra = F.coalesce((F.col(_HASH) < cut) & (F.col("plan_rest") > 0), F.lit(False)).cast("long")
    return rows.join(plan, F.col("source").eqNullSafe(F.col("plan_source"))).select(
        *rows.columns,
        F.col("plan_source_size").alias("mix_source_size"),
        F.col("plan_target").alias("mix_target"),
        (F.col("plan_whole") + extra).alias("mix_times"),
    )


def mixed(docs: DataFrame, weights: Sequence[float] = (1, 2, 3), max_epochs: float = 3.0, seed: int = 0) -> DataFrame:
    """``docs`` with every document as often as the mix takes it; columns as before."""
    rows = measured(docs.select(whole_row(docs).alias("mix_document"), "doc_id", "source", "text"), seed=seed)
    plan = mix_plan(store(rows.select("source", _SIZE, _HASH), "mix_rows"), weights, max_epochs)
    taken = with_times(rows, plan).filter("mix_times > 0")
    return taken.withColumn("mix_turn", F.explode(F.sequence(F.lit(1).cast("long"), "mix_times"))).select("mix_document.*")
