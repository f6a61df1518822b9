"""Guarded withdrawals over the transaction log read as a stream.

Whether a leg counts depends on rows of its transaction that may arrive
later (the COMMIT, a ROLLBACK, a ROLLBACK_TO), and a late leg changes later
decisions of its account. Both are kept in Spark's keyed state: a
transaction's statements, which tell the legs that begin or cease to count,
and behind them each account's balances. A batch reads the state of the
transactions and accounts that it touches, and its own rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import Any

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from tabwright.functions.dates import micros_number
from tabwright.sources.tables import read_table
from tabwright.streaming.balances import guarded_balance_changes, keep_decisions
from tabwright.streaming.epochs import EpochStore, table_stream

# Transactions with neighbouring ids share one entry of state, as each entry costs a few calls.
_BLOCK = 128


def legs_that_count(statements: dict[int, tuple]) -> set[int]:
    """Numbers of the legs of one transaction that are committed and not undone."""
    ops = {s[0] for s in statements.values()}
    if "COMMIT" not in ops or "ROLLBACK" in ops:
        return set()
    marks = [(seq, s[1]) for seq, s in statements.items() if s[0] == "SAVEPOINT" and s[1] is not None]
    undone = [(a, b) for b, s in statements.items() if s[0] == "ROLLBACK_TO" for a, name in marks if name == s[1] and a < b]
    legs = (seq for seq, s in statements.items() if s[0] == "UPDATE" and s[2] is not None and s[3] is not None)
    return {seq for seq in legs if not any(a < seq < b for a, b in undone)}


class TransactionLegs(StatefulProcessor):
    """Per block of transactions: legs that a batch makes count (``live``) or cease to count."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.statements = handle.getValueState(
            "statements",
            "txn_id array<bigint>, seq array<int>, op array<string>, sp_name array<string>, "
            "account_id array<bigint>, delta array<bigint>, at array<bigint>",
        )

    def handleInputRows(self, key: Any, rows: Iterator[Row], timerValues: Any) -> Iterator[Row]:
        known: dict[int, dict[int, tuple]] = {}
        for txn, seq, *statement in zip(*(self.statements.get() or ())):
            known.setdefault(txn, {})[seq] = tuple(statement)
        arrived: dict[int, dict[int, tuple]] = {}
        for _, txn, seq, *statement in rows:
            arrived.setdefault(txn, {})[seq] = tuple(statement)
        for txn, statements in arrived.items():
            old = known.get(txn, {})
            new = known[txn] = old | statements
            before, after = legs_that_count(old), legs_that_count(new)
            for seq in before ^ after:
                _, _, account, delta, at = new[seq]
                yield Row(txn_id=txn, seq=seq, account_id=account, delta=delta, at=at, live=seq in after)
        flat = [(txn, seq, *s) for txn, statements in known.items() for seq, s in statements.items()]
        self.statements.update(tuple(list(column) for column in zip(*flat)))

    def close(self) -> None:
        pass


def account_guarded_withdrawals_stream(
    spark: SparkSession,
    root: str,
    checkpoint: str | None = None,
    out: str | None = None,
    source_root: str | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Guarded withdrawals kept current while the log streams in; returns the current rows.

    Restarting with the same ``checkpoint`` and ``out`` resumes from the
    stored state after the last finished batch; a retried batch replaces its
    own output.
    """
    opening = read_table(spark, root, "accounts").select("account_id", F.col("balance").alias("opening"))
    log = table_stream(spark, source_root or root, "txn_log", max_files)
    statements = log.filter("txn_id is not null and seq is not null").select(
        F.floor(F.col("txn_id") / _BLOCK).alias("block"),
        "txn_id", "seq", "op", "sp_name", "account_id", "delta", micros_number("logged_at").alias("at"),
    )
    legs = statements.groupBy("block").transformWithState(
        TransactionLegs(),
        "txn_id bigint, seq int, account_id bigint, delta bigint, at bigint, live boolean",
        "Append",
        "None",
    )
    changes = guarded_balance_changes(
        legs.filter("at is not null"), opening, "account_id", ["at", "txn_id", "seq"], "delta", live=F.col("live")
    )
    rows = keep_decisions(changes, EpochStore(spark, out, "guarded_withdrawals"), checkpoint)
    return rows.select(
        F.col("place1").alias("txn_id"), F.col("place2").cast("int").alias("seq"), F.col("key").alias("account_id"),
        F.col("amount").alias("delta"), "accepted", "balance_after",
    )
