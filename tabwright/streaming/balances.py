"""Guarded balances kept in Spark's keyed state between micro-batches.

A call to the state costs far more than deciding a leg, so keys share its
entries: a hash puts them into blocks, and a block keeps its legs in order of
key and place, in runs of bounded length. A batch sends only its own new or
withdrawn legs and reads the runs that they fall into. Later runs are decided
again only while the balance before them differs from the stored one. So a
late leg corrects every decision that it changes, and no stored log is read.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Generator, Iterator, Sequence
from contextlib import contextmanager
from itertools import count
from typing import Any

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.types import StructType

from tabwright.streaming.epochs import EpochStore, run_to_end

ROCKS_DB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": ROCKS_DB,
    # Rows already dealt out by block may be joined by block and key as they lie.
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
}

# Blocks that keys are hashed into; stored state depends on the number.
_BLOCKS = 8192
# Legs in a new run; a run that grows beyond twice as many is cut.
_RUN = 128


@contextmanager
def keyed_state(spark: SparkSession) -> Iterator[None]:
    """Queries started inside keep their state in RocksDB, which keyed state needs; the settings are put back after."""
    before = {name: spark.conf.get(name, None) for name in _SETTINGS}
    for name, value in _SETTINGS.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def cut(legs: list[tuple]) -> list[list[tuple]]:
    """``legs`` as one run, or as several if they are too many for one."""
    size = _RUN if len(legs) > 2 * _RUN else max(len(legs), 1)
    return [legs[i : i + size] for i in range(0, max(len(legs), 1), size)]


def columns(rows: list[tuple]) -> tuple[list, ...]:
    """``rows`` as one list per column, the form in which state holds them."""
    return tuple(list(column) for column in zip(*rows))


class GuardedBalances(StatefulProcessor):
    """Per block of keys: rows of decisions that are new or changed; withdrawn legs come with ``live`` false.

    A leg is a tuple of its key and places, stored with the balance before
    it and its amount. ``starts`` holds where each run begins, the balance
    that the key has there, and the run's number.
    """

    def __init__(self, key_type: str, places: int):
        self.leg = f"key array<{key_type}>" + "".join(f", place{i} array<bigint>" for i in range(places))

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.starts = handle.getValueState("starts", f"{self.leg}, balance array<bigint>, run array<int>")
        self.runs = handle.getMapState("runs", "run int", f"{self.leg}, balance array<bigint>, amount array<bigint>")

    def _stored(self, run: int) -> dict[tuple, tuple[int, int]]:
        return {tuple(leg): (balance, amount) for *leg, balance, amount in zip(*(self.runs.getValue((run,)) or ()))}

    def _store(self, run: int, legs: dict[tuple, tuple[int, int]]) -> None:
        if legs:
            self.runs.updateValue((run,), columns([(*leg, *decided) for leg, decided in legs.items()]))
        else:
            self.runs.removeKey((run,))

    def handleInputRows(self, key: Any, rows: Iterator[Row], timerValues: Any) -> Iterator[Row]:
        arrived: dict[tuple, int | None] = {}
        balances: dict[Any, int] = {}
        for _, *leg, amount, live, opening in rows:
            arrived[tuple(leg)] = amount if live else None
            balances[leg[0]] = opening
        first = min(arrived)
        known = list(zip(*(self.starts.get() or ())))
        runs = known or [(*first, balances[first[0]], 0)]
        begins = [run[:-2] for run in runs]
        # The run before a key's first leg is read too, as the key's opening balance may have changed.
        new: dict[int, list[tuple]] = {max(bisect_right(begins, (one,)) - 1, 0): [] for one in balances}
        for leg in arrived:
            new.setdefault(max(bisect_right(begins, leg) - 1, 0), []).append(leg)
        starts, numbers, skipped = [], count(len(runs)), False
        for i, (*begin, before, run) in enumerate(runs):
            if skipped:
                balances[begin[0]] = before
            skipped = i not in new and balances.get(begin[0], before) == before
            if skipped:
                starts.append(runs[i])
                continue
            old = self._stored(run)
            for n, legs in enumerate(cut(sorted([*old, *(leg for leg in new.get(i, ()) if leg not in old)]))):
                if n:
                    begin, run = legs[0], next(numbers)
                    before = old.get(begin, (before,))[0]
                starts.append((*begin, balances.get(begin[0], before), run))
                decided = yield from self._decide(legs, old, arrived, balances)
                if decided != old:
                    self._store(run, decided)
        if starts != known:
            self.starts.update(columns(starts))

    def _decide(self, legs: list[tuple], old: dict, arrived: dict, balances: dict) -> Generator[Row, None, dict]:
        """Rows of what changes among ``legs``; returns what to store of them and moves ``balances`` on."""
        decided = {}
        for leg in legs:
            was = old.get(leg, (None, None))
            balance, amount = balances.get(leg[0], was[0]), arrived.get(leg, was[1])
            if amount is None:
                if leg in old:
                    yield self._row(leg, was[1], False, balance, False)
                continue
            passes = amount >= 0 or balance + amount >= 0
            balances[leg[0]] = balance + amount if passes else balance
            decided[leg] = balance, amount
            if decided[leg] != was:
                yield self._row(leg, amount, passes, balances[leg[0]], True)
        return decided

    def _row(self, leg: tuple, amount: int, accepted: bool, balance: int, live: bool) -> Row:
        places = {f"place{i}": p for i, p in enumerate(leg[1:])}
        return Row(key=leg[0], **places, amount=amount, accepted=accepted, balance_after=balance, live=live)

    def close(self) -> None:
        pass


def guarded_balance_changes(
    legs: DataFrame,
    opening: DataFrame,
    key: str,
    order_by: Sequence[str],
    c: str,
    live: Column | None = None,
) -> DataFrame:
    """Decisions that each batch of the stream ``legs`` makes or changes.

    ``order_by`` are whole numbers that name a leg of the key and put it in
    its place; ``c`` is the amount, where NULL changes nothing. ``live`` is
    false for a leg to be taken back. Keys absent from ``opening`` are
    dropped. Both inputs are dealt out by block, so that the join needs no
    shuffle of its own.
    """
    places = [F.col(o).cast("bigint").alias(f"place{i}") for i, o in enumerate(order_by)]
    amount = F.coalesce(F.col(c).cast("bigint"), F.lit(0)).alias("amount")
    start = F.coalesce(F.col("opening").cast("bigint"), F.lit(0)).alias("opening")
    key_type = legs.schema[key].dataType
    block = F.pmod(F.xxhash64("key"), F.lit(_BLOCKS)).alias("block")
    moves = legs.select(F.col(key).alias("key"), *places, amount, (F.lit(True) if live is None else live).alias("live"))
    begun = opening.select(F.col(key).try_cast(key_type).alias("key"), start)
    rows = moves.select(block, "*").repartition("block").join(begun.select(block, "*").repartition("block"), ["block", "key"])
    decided = StructType.fromDDL("accepted boolean, balance_after bigint, live boolean")
    schema = StructType([*moves.drop("live").schema, *decided])
    return rows.groupBy("block").transformWithState(
        GuardedBalances(key_type.simpleString(), len(places)), schema, "Append", "None"
    )


def keep_decisions(changes: DataFrame, store: EpochStore, checkpoint: str | None = None) -> DataFrame:
    """Run the stream ``changes`` to its end and return every leg's current decision.

    Each batch's changes are stored under its id, replacing an earlier
    attempt; a leg's latest change holds.
    """

    def handle(batch: DataFrame, epoch: int) -> None:
        store.write(batch, "decisions", epoch)
        store.commit(epoch)

    with keyed_state(store.spark):
        run_to_end(changes, handle, checkpoint or store.path("_checkpoint"))
    leg = [c for c in changes.columns if c == "key" or c.startswith("place")]
    last = store.last_epoch()
    if last is None:
        return store.spark.createDataFrame([], changes.schema).drop("live")
    rows = store.read_all("decisions", changes.schema).filter(F.col("epoch") <= last)
    newest = F.max(F.struct("epoch", "live", "amount", "accepted", "balance_after")).alias("last")
    return rows.groupBy(*leg).agg(newest).filter("last.live").select(
        *leg, "last.amount", "last.accepted", "last.balance_after"
    )
