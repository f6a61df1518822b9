"""Stream operators: insert rules with audit, a kept-current summary, guarded balances."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tabwright.streaming.balances import guarded_balance_changes, keep_decisions
from tabwright.streaming.epochs import EpochStore


def _start(writer, checkpoint: str) -> None:
    writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination()


def stream_ingest_rules(
    stream: DataFrame,
    rules: Callable[[DataFrame], DataFrame],
    key: Sequence[str],
    store: EpochStore,
    checkpoint: str | None = None,
) -> DataFrame:
    """Store each arriving batch after ``rules`` and one ``(key..., 'INSERT', arrived_at)`` audit row per stored row.

    Both writes are keyed by the batch id and replace an earlier partial
    attempt, so a restart neither loses nor repeats rows. Returns every
    stored row of finished batches.
    """
    spark = stream.sparkSession
    out_schema = rules(spark.createDataFrame([], stream.schema)).schema

    def handle(batch: DataFrame, epoch: int) -> None:
        store.write(rules(batch), "rows", epoch)
        stored = store.read("rows", epoch, out_schema)
        audit = stored.select(*key, F.lit("INSERT").alias("action"), F.current_timestamp().alias("arrived_at"))
        store.write(audit, "audit", epoch)
        store.commit(epoch)

    _start(stream.writeStream.foreachBatch(handle), checkpoint or store.path("_checkpoint"))
    last = store.last_epoch()
    if last is None:
        return spark.createDataFrame([], out_schema)
    return store.read_all("rows", out_schema).filter(F.col("epoch") <= last).drop("epoch")


def stream_summary(
    stream: DataFrame,
    keys: Sequence[str],
    aggs: Sequence[Column],
    store: EpochStore,
    checkpoint: str | None = None,
) -> DataFrame:
    """Keep ``groupBy(keys).agg(aggs)`` current with Spark's stateful streaming aggregation.

    The state store (checkpointed with the query) holds one aggregate
    per key; each batch emits only the keys it changed (update mode),
    which are stored under the batch id. The current summary takes, per
    key, the row of the latest batch that changed it.
    """
    spark = stream.sparkSession
    summary = stream.groupBy(*keys).agg(*aggs)
    schema: StructType = spark.createDataFrame([], stream.schema).groupBy(*keys).agg(*aggs).schema

    def handle(batch: DataFrame, epoch: int) -> None:
        store.write(batch, "changed", epoch)
        store.commit(epoch)

    _start(summary.writeStream.outputMode("update").foreachBatch(handle), checkpoint or store.path("_checkpoint"))
    last = store.last_epoch()
    if last is None:
        return spark.createDataFrame([], schema)
    rows = store.read_all("changed", schema).filter(F.col("epoch") <= last)
    newest = rows.groupBy(*keys).agg(F.max("epoch").alias("__last")).select(
        *[F.col(k).alias(f"__k_{k}") for k in keys], "__last"
    )
    cond = [F.col(k).eqNullSafe(F.col(f"__k_{k}")) for k in keys] + [F.col("epoch") == F.col("__last")]
    return rows.join(newest, cond).select(*schema.fieldNames())


def stream_guarded_balance(
    stream: DataFrame,
    opening: DataFrame,
    key: str,
    order_by: Sequence[str],
    c: str,
    store: EpochStore,
    checkpoint: str | None = None,
) -> DataFrame:
    """Guarded balances over a stream of legs, exact under late and repeated arrivals.

    Balances live in Spark's keyed state (see ``streaming.balances``), so a
    batch reads that and its own rows only. Legs are identified by ``key``
    and ``order_by``, which must be whole numbers. Returns these columns,
    the amount ``c``, ``accepted`` and ``balance_after``.
    """
    changes = guarded_balance_changes(stream, opening, key, order_by, c)
    rows = keep_decisions(changes, store, checkpoint)
    names = {"key": key, "amount": c, **{f"place{i}": o for i, o in enumerate(order_by)}}
    typed = [F.col(n).cast(stream.schema[o].dataType).alias(o) for n, o in names.items()]
    return rows.select(*typed, "accepted", "balance_after")
