"""Per-key sequence analytics over ordered rows.

Lists in the original exercises become many keyed sequences: rows
``(key, order..., value)``. Prefix sums, prefix minima and maxima and
"last known value" are associative, so they are computed in two levels
to keep a hot key from landing in one task:

1. ``chunk`` is a coarse, order-preserving bucket of the sequence (an
   hour or a day of the timestamp). Per ``(key, chunk)`` one aggregate
   row is made (partial aggregation, so a hot key is combined map-side).
2. A window over those few chunk rows per key carries the value of all
   earlier chunks.
3. A window per ``(key, chunk)`` finishes the scan inside each chunk and
   is combined with the carry.

The guarded balance is not associative (a declined withdrawal depends
on every earlier decision), but most chunks can be shown to pass whole;
only the others are replayed leg by leg, see ``seq_guarded_balance``.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from tabwright.functions.dates import minute_number
from tabwright.storage import cut_lineage


@dataclass(frozen=True)
class Scan:
    """One scan output: ``op`` of ``value`` over earlier rows of the key.

    ``op`` is 'sum', 'min', 'max' or 'last' (last non-NULL value).
    ``inclusive`` includes the current row.
    """

    name: str
    op: str
    value: str
    inclusive: bool = False


def _chunk_agg(op: str, v: Column, order_key: Column | None, descending: bool) -> Column:
    if op == "sum":
        return F.sum(v)
    if op == "min":
        return F.min(v)
    if op == "max":
        return F.max(v)
    if op == "last":
        pick = F.min_by if descending else F.max_by
        return pick(v, F.when(v.isNotNull(), order_key))
    raise ValueError(op)


def _window_agg(op: str, v: Column, w) -> Column:
    if op == "sum":
        return F.sum(v).over(w)
    if op == "min":
        return F.min(v).over(w)
    if op == "max":
        return F.max(v).over(w)
    if op == "last":
        return F.last(v, ignorenulls=True).over(w)
    raise ValueError(op)


def _combine(op: str, carry: Column, local: Column) -> Column:
    if op == "sum":
        return F.when(carry.isNull() & local.isNull(), F.lit(None)).otherwise(
            F.coalesce(carry, F.lit(0)) + F.coalesce(local, F.lit(0))
        )
    if op == "min":
        return F.least(carry, local)
    if op == "max":
        return F.greatest(carry, local)
    if op == "last":
        return F.coalesce(local, carry)
    raise ValueError(op)


def chunked_scan(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    chunk: Column,
    scans: Sequence[Scan],
    descending: bool = False,
    order_key: Column | None = None,
    seed: DataFrame | None = None,
) -> DataFrame:
    """Add one column per ``Scan``, computed per key in ``order``.

    ``chunk`` must never decrease along the ascending order. With
    ``descending=True`` the sequence is walked backwards: ``order`` is
    then the reversed order and earlier chunks are the larger ones.
    ``order_key`` (a struct growing along the ascending order) is needed
    by 'last' scans only.

    ``seed`` optionally holds a starting value per key: the key columns
    plus a column named after each seeded scan. It is joined to the
    per-(key, chunk) carries, which are small, rather than to the rows,
    so a hot key is never shuffled whole; keys absent from ``seed`` are
    dropped.
    """
    keys = list(keys)
    ch = "__chunk"
    base = df.withColumn(ch, chunk)
    totals = base.groupBy(*keys, ch).agg(
        *[_chunk_agg(s.op, F.col(s.value), order_key, descending).alias(f"__tot_{s.name}") for s in scans]
    )
    chunk_order = F.col(ch).desc() if descending else F.col(ch).asc()
    wc = Window.partitionBy(*keys).orderBy(chunk_order).rowsBetween(Window.unboundedPreceding, -1)
    carries = totals.select(
        *keys,
        ch,
        *[_window_agg(s.op, F.col(f"__tot_{s.name}"), wc).alias(f"__carry_{s.name}") for s in scans],
    )
    if seed is not None:
        seeded = [sc for sc in scans if sc.name in seed.columns]
        init = seed.select(*keys, *[F.col(sc.name).alias(f"__seed_{sc.name}") for sc in seeded])
        carries = carries.join(init, keys, "inner").select(
            *keys,
            ch,
            *[
                _combine(sc.op, F.col(f"__seed_{sc.name}"), F.col(f"__carry_{sc.name}")).alias(f"__carry_{sc.name}")
                if sc in seeded
                else F.col(f"__carry_{sc.name}")
                for sc in scans
            ],
        )
    joined = base.join(carries, [*keys, ch], "inner")
    w_incl = Window.partitionBy(*keys, ch).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    w_excl = Window.partitionBy(*keys, ch).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    out = joined
    for s in scans:
        local = _window_agg(s.op, F.col(s.value), w_incl if s.inclusive else w_excl)
        out = out.withColumn(s.name, _combine(s.op, F.col(f"__carry_{s.name}"), local))
    return out.drop(ch, *[f"__carry_{s.name}" for s in scans])


def max_gain(df: DataFrame, keys: Sequence[str], order: Sequence[Column], chunk: Column, value: str) -> DataFrame:
    """Per key, the largest ``value[later] - value[earlier]``; 0 if it never rises."""
    scanned = chunked_scan(df, keys, order, chunk, [Scan("__prev_min", "min", value)])
    gain = F.col(value) - F.col("__prev_min")
    return scanned.groupBy(*keys).agg(
        F.greatest(F.coalesce(F.max(gain), F.lit(0)), F.lit(0)).alias("max_gain")
    )


def max_run_sum(df: DataFrame, keys: Sequence[str], order: Sequence[Column], chunk: Column, value: str) -> DataFrame:
    """Per key, the largest sum of a non-empty run of consecutive values.

    With prefix sums ``p`` (and ``p = 0`` before the first row), the best
    run ending at a row is ``p - min(0, min of earlier p)``.
    """
    prefixed = chunked_scan(df, keys, order, chunk, [Scan("__p", "sum", value, inclusive=True)])
    scanned = chunked_scan(prefixed, keys, order, chunk, [Scan("__prev_min_p", "min", "__p")])
    best = F.col("__p") - F.least(F.lit(0), F.coalesce(F.col("__prev_min_p"), F.lit(0)))
    return scanned.groupBy(*keys).agg(F.max(best).alias("max_run_sum"))


def record_breaks(df: DataFrame, keys: Sequence[str], order: Sequence[Column], chunk: Column, value: str) -> DataFrame:
    """Per key, how many rows set a strict new high or a strict new low."""
    scanned = chunked_scan(
        df, keys, order, chunk, [Scan("__prev_max", "max", value), Scan("__prev_min", "min", value)]
    )
    return scanned.groupBy(*keys).agg(
        F.count_if(F.col(value) > F.col("__prev_max")).cast("int").alias("new_highs"),
        F.count_if(F.col(value) < F.col("__prev_min")).cast("int").alias("new_lows"),
    )


# ---------------------------------------------------------------- guarded balance

_CHUNK, _SUM, _START, _TOTAL = "__chunk", "__sum_here", "__start", "__total"


def chunk_doubts(summed: DataFrame, opening: DataFrame, key: str, c: str) -> DataFrame:
    """Which chunks of a key may hold a withdrawal that its balance doesn't cover.

    ``summed`` holds legs with their chunk and the sum of the chunk up to
    each leg. A chunk passes whole if the balance before it is at least
    what its withdrawals need. That balance is never below the one of an
    account whose overdraws are cut off at zero, and the latter follows
    from sums and minima alone, so no leg has to be replayed to find it.

    One row per chunk of the keys in ``opening``: its total, the balance
    before it if every leg so far counted, whether it is in ``doubt``, and
    whether it or an earlier one is (``after_doubt``).
    """
    chunks = summed.groupBy(key, _CHUNK).agg(
        F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(_TOTAL),
        F.min(_SUM).alias("lowest"),
        F.min(F.when(F.col(c) < 0, F.col(_SUM))).alias("need"),
    )
    upto = Window.partitionBy(key).orderBy(_CHUNK)
    before = upto.rowsBetween(Window.unboundedPreceding, -1)
    first = F.col("opening").cast("bigint")
    known = chunks.join(opening.select(key, F.coalesce(first, F.lit(0).cast("bigint")).alias("opening")), key)
    earlier = known.withColumn("moved", F.coalesce(F.sum(_TOTAL).over(before), F.lit(0)))
    lowest = F.min(F.col("moved") + F.col("lowest")).over(before)
    at_least = F.greatest(F.col("opening") + F.col("moved"), F.least("opening", F.lit(0)) + F.col("moved") - lowest)
    return (
        earlier.withColumn("doubt", F.coalesce(at_least + F.col("need") < 0, F.lit(False)))
        .withColumn("after_doubt", F.max("doubt").over(upto.rowsBetween(Window.unboundedPreceding, 0)))
        .select(key, _CHUNK, _TOTAL, (F.col("opening") + F.col("moved")).alias(_START), "doubt", "after_doubt")
    )


def _replay(key: str, delta: str):
    """Walk whole chunks and single legs sorted by key and order, carrying the balance across Arrow batches.

    A whole chunk gets the balance before it, a leg the one after it.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, balance = None, 0
        for batch in batches:
            accepted, balances = [], []
            for k, d, start, total in zip(*(batch.column(c).to_pylist() for c in (key, delta, _START, _TOTAL))):
                if k != current:
                    current, balance = k, start
                if total is not None:
                    accepted.append(True)
                    balances.append(balance)
                    balance += total
                    continue
                passes = not d or d > 0 or balance + d >= 0
                balance += (d or 0) if passes else 0
                accepted.append(passes)
                balances.append(balance)
            columns = [*batch.columns, pa.array(accepted, pa.bool_()), pa.array(balances, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=[*batch.schema.names, "accepted", "balance_after"])

    return run


def seq_guarded_balance(
    df: DataFrame,
    opening: DataFrame,
    keys: str,
    order_by: Sequence[str],
    c: str,
    chunk: Column | None = None,
) -> DataFrame:
    """Per key in ``order_by``: accept a withdrawal (``c < 0``) only if the balance covers it.

    ``opening`` holds ``keys`` and ``opening`` (the starting balance);
    keys absent from it are dropped. Adds ``accepted`` and
    ``balance_after``. NULL amounts change nothing.

    A declined withdrawal depends on every earlier decision, so a key has
    to be walked in order, but not leg by leg: ``chunk_doubts`` tells which
    chunks pass whole. From a key's first doubtful chunk on, one task walks
    one row for each sure chunk and the legs of the doubtful ones. All
    other legs get their balance from the one before their chunk, in
    parallel. A key that never overdraws isn't walked at all.
    """
    key = keys
    inside = Window.partitionBy(key, _CHUNK).orderBy(*order_by).rowsBetween(Window.unboundedPreceding, 0)
    summed = df.withColumn(_CHUNK, chunk if chunk is not None else default_chunk(df, order_by[0]))
    summed = cut_lineage(summed.withColumn(_SUM, F.coalesce(F.sum(c).over(inside), F.lit(0)).cast("bigint")))
    chunks = chunk_doubts(summed, opening, key, c)
    legs = summed.drop(_SUM).join(chunks.filter("doubt").select(key, _CHUNK, _START), [key, _CHUNK])
    sure = chunks.filter("after_doubt and not doubt").select(key, _CHUNK, _START, _TOTAL)
    steps = legs.unionByName(sure, allowMissingColumns=True)
    schema = StructType([*steps.schema, StructField("accepted", BooleanType()), StructField("balance_after", LongType())])
    in_order = steps.repartition(key).sortWithinPartitions(key, _CHUNK, *order_by)
    walked = cut_lineage(in_order.mapInArrow(_replay(key, c), schema))
    start = F.col("balance_after").alias(_START)
    starts = chunks.filter("not after_doubt").select(key, _CHUNK, _START).unionByName(
        walked.filter(F.col(_TOTAL).isNotNull()).select(key, _CHUNK, start)
    )
    passed = summed.join(starts, [key, _CHUNK]).select(
        *df.columns, F.lit(True).alias("accepted"), (F.col(_START) + F.col(_SUM)).alias("balance_after")
    )
    return passed.unionByName(walked.filter(F.col(_TOTAL).isNull()).select(*df.columns, "accepted", "balance_after"))


def default_chunk(df: DataFrame, first_order: str) -> Column:
    """A coarse, order-preserving bucket of the leading order column.

    Hours of a timestamp, days of a date, blocks of 4096 of a number.
    """
    t = df.schema[first_order].dataType.typeName()
    col = F.col(first_order)
    if t == "timestamp_ntz":
        return F.floor(minute_number(col) / 60)
    if t == "timestamp":
        return F.floor(F.unix_seconds(col) / 3600)
    if t == "date":
        return col
    return F.floor(col / F.lit(4096))
