"""Bank jobs over ``accounts`` and the statement log ``txn_log``.

The log holds one row per statement of a transaction: UPDATE legs,
SAVEPOINT / ROLLBACK_TO markers and a closing COMMIT or ROLLBACK.
Redelivered rows share ``(txn_id, seq)`` and are dropped with a partial
(map-side) aggregate, so a row copied many times is reduced before any
shuffle. Transaction state is keyed by ``txn_id`` (transactions are
short); per-account work is keyed by ``account_id``, where the clearing
account 1 carries a large share of all legs, so account sequences run
as chunked scans (see ``tabwright.operators.sequences``) rather than one
window per account.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabwright.functions.dates import minute_number
from tabwright.operators.relational import join_small
from tabwright.operators.sequences import Scan, chunked_scan, max_gain, max_run_sum, seq_guarded_balance
from tabwright.sources.tables import read_table
from tabwright.storage import store, write_version

# Statement kinds a transaction log may hold.
LOG_OPS = ("UPDATE", "SAVEPOINT", "ROLLBACK_TO", "COMMIT", "ROLLBACK")


def dedup_log(log: DataFrame) -> DataFrame:
    """One row per ``(txn_id, seq)``.

    Rows sharing ``(txn_id, seq)`` are identical copies, so removing
    repeated whole rows keeps exactly one per statement. Grouping on the
    whole row needs no aggregate buffer, so it runs as a hash aggregate
    combined map-side, where keeping "any one" of the other columns would
    force a sort-based aggregate.
    """
    return log.distinct()


def _log(spark: SparkSession, root: str) -> DataFrame:
    return dedup_log(read_table(spark, root, "txn_log"))


def transaction_ends(log: DataFrame) -> DataFrame:
    """Per transaction: whether it has a COMMIT row and whether it has a ROLLBACK row."""
    return log.groupBy("txn_id").agg(
        F.max((F.col("op") == "COMMIT").cast("int")).cast("boolean").alias("has_commit"),
        F.max((F.col("op") == "ROLLBACK").cast("int")).cast("boolean").alias("has_rollback"),
    )


def undo_spans(log: DataFrame) -> DataFrame:
    """``(txn_id, a, b)``: a SAVEPOINT at ``a`` and a later ROLLBACK_TO of the same name at ``b``."""
    sp = log.filter(F.col("op") == "SAVEPOINT").select("txn_id", "sp_name", F.col("seq").alias("a"))
    rb = log.filter(F.col("op") == "ROLLBACK_TO").select("txn_id", "sp_name", F.col("seq").alias("b"))
    return sp.join(rb, ["txn_id", "sp_name"]).filter(F.col("a") < F.col("b")).select("txn_id", "a", "b")


def effective_legs(log: DataFrame) -> DataFrame:
    """UPDATE legs that count: committed, never rolled back, not undone to a savepoint.

    ``log`` must already hold each ``(txn_id, seq)`` once. Every input is
    keyed by ``txn_id``, so the joins below share one partitioning.
    """
    ends = transaction_ends(log).filter(F.col("has_commit") & ~F.col("has_rollback")).select("txn_id")
    legs = log.filter(
        (F.col("op") == "UPDATE") & F.col("account_id").isNotNull() & F.col("delta").isNotNull()
    ).join(ends, "txn_id", "left_semi")
    spans = undo_spans(log).alias("u")
    l = legs.alias("l")
    inside = (
        (F.col("l.txn_id") == F.col("u.txn_id"))
        & (F.col("u.a") < F.col("l.seq"))
        & (F.col("l.seq") < F.col("u.b"))
    )
    return l.join(spans, inside, "left_anti").select("txn_id", "seq", "account_id", "delta", "logged_at")


def _legs(spark: SparkSession, root: str) -> DataFrame:
    return effective_legs(_log(spark, root))


def _opening(spark: SparkSession, root: str) -> DataFrame:
    """Stored balance per known account, NULL read as 0."""
    return read_table(spark, root, "accounts").select(
        "account_id", F.coalesce(F.col("balance").cast("bigint"), F.lit(0)).alias("opening")
    )


def _leg_order() -> list[Column]:
    return [F.col("logged_at").asc(), F.col("txn_id").asc(), F.col("seq").asc()]


def _leg_chunk() -> Column:
    """Minute of the leg: a chunk of one account's sequence.

    Minutes bound both levels of the scans whatever the data volume: the
    carry across chunks has at most one row per minute of the log's span,
    and one chunk holds only one minute of a hot account's legs.
    """
    return minute_number("logged_at")


def account_changelog_net(spark: SparkSession, root: str) -> DataFrame:
    """Net effective change per account; accounts need not be known."""
    return _legs(spark, root).groupBy("account_id").agg(F.sum("delta").cast("bigint").alias("net_delta"))


_DEDUP_SQL = "(SELECT DISTINCT * FROM txn_log)"

_EFFECTIVE_LEGS_SQL = f"""
SELECT l.txn_id, l.seq, l.account_id, l.delta, l.logged_at FROM {_DEDUP_SQL} l
WHERE l.op = 'UPDATE' AND l.account_id IS NOT NULL AND l.delta IS NOT NULL
  AND EXISTS (SELECT 1 FROM txn_log c WHERE c.txn_id = l.txn_id AND c.op = 'COMMIT')
  AND NOT EXISTS (SELECT 1 FROM txn_log r WHERE r.txn_id = l.txn_id AND r.op = 'ROLLBACK')
  AND NOT EXISTS (SELECT 1 FROM txn_log s JOIN txn_log b
                  ON s.txn_id = b.txn_id AND s.sp_name = b.sp_name AND s.seq < b.seq
                  WHERE s.op = 'SAVEPOINT' AND b.op = 'ROLLBACK_TO'
                    AND s.txn_id = l.txn_id AND s.seq < l.seq AND l.seq < b.seq)
"""

ACCOUNT_CHANGELOG_NET_SQL = f"""
SELECT account_id, CAST(SUM(delta) AS BIGINT) AS net_delta FROM ({_EFFECTIVE_LEGS_SQL}) GROUP BY account_id
"""


def running_balance(legs: DataFrame, opening: DataFrame) -> DataFrame:
    """Unguarded balance after each leg of a known account.

    A chunked prefix sum: per (account, minute) totals are combined
    map-side, carried across minutes from the opening balance, then
    finished inside each minute. The opening balance and the known-account
    filter meet the per-minute totals, not the legs.
    """
    seed = opening.select("account_id", F.col("opening").alias("balance_after"))
    return chunked_scan(
        legs, ["account_id"], _leg_order(), _leg_chunk(),
        [Scan("balance_after", "sum", "delta", inclusive=True)], seed=seed,
    ).withColumn("balance_after", F.col("balance_after").cast("bigint"))


def account_running_balance(spark: SparkSession, root: str) -> DataFrame:
    """Balance after every effective leg per known account, without any guard."""
    run = running_balance(_legs(spark, root), _opening(spark, root))
    return run.select("txn_id", "seq", "account_id", "delta", "balance_after")


ACCOUNT_RUNNING_BALANCE_SQL = f"""
SELECT l.txn_id, l.seq, l.account_id, l.delta,
       CAST(COALESCE(a.balance, 0) + SUM(l.delta) OVER (PARTITION BY l.account_id ORDER BY l.logged_at, l.txn_id, l.seq
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS balance_after
FROM ({_EFFECTIVE_LEGS_SQL}) l JOIN accounts a ON a.account_id = l.account_id
"""



def guarded_withdrawals(legs: DataFrame, opening: DataFrame) -> DataFrame:
    """Replay legs per known account, declining a withdrawal the balance does not cover.

    ``seq_guarded_balance`` walks an account minute by minute, and leg by
    leg only in minutes that may hold an overdraw, so the clearing account
    with its large share of all legs never has them all in one task.
    """
    out = seq_guarded_balance(
        legs.select("txn_id", "seq", "account_id", "delta", "logged_at"),
        opening,
        "account_id",
        ["logged_at", "txn_id", "seq"],
        "delta",
        chunk=_leg_chunk(),
    )
    return out.select("txn_id", "seq", "account_id", "delta", "accepted", "balance_after")


def account_guarded_withdrawals(spark: SparkSession, root: str) -> DataFrame:
    """Per known account in time order: withdrawals accepted only when covered."""
    return guarded_withdrawals(_legs(spark, root), _opening(spark, root))


ACCOUNT_GUARDED_WITHDRAWALS_SQL = f"""
WITH RECURSIVE legs AS (
  SELECT l.txn_id, l.seq, l.account_id, l.delta, COALESCE(a.balance, 0) AS opening,
         ROW_NUMBER() OVER (PARTITION BY l.account_id ORDER BY l.logged_at, l.txn_id, l.seq) AS rn
  FROM ({_EFFECTIVE_LEGS_SQL}) l JOIN accounts a ON a.account_id = l.account_id),
walk AS (
  SELECT txn_id, seq, account_id, delta, rn, (delta >= 0 OR opening >= -delta) AS accepted,
         CASE WHEN delta >= 0 OR opening >= -delta THEN opening + delta ELSE opening END AS bal
  FROM legs WHERE rn = 1
  UNION ALL
  SELECT l.txn_id, l.seq, l.account_id, l.delta, l.rn, (l.delta >= 0 OR w.bal >= -l.delta),
         CASE WHEN l.delta >= 0 OR w.bal >= -l.delta THEN w.bal + l.delta ELSE w.bal END
  FROM walk w JOIN legs l ON l.account_id = w.account_id AND l.rn = w.rn + 1)
SELECT txn_id, seq, account_id, delta, accepted, CAST(bal AS BIGINT) AS balance_after FROM walk
"""


def account_max_run_sum(spark: SparkSession, root: str) -> DataFrame:
    """Per account, the largest sum over a run of consecutive effective legs."""
    out = max_run_sum(_legs(spark, root), ["account_id"], _leg_order(), _leg_chunk(), "delta")
    return out.select("account_id", F.col("max_run_sum").cast("bigint"))


ACCOUNT_MAX_RUN_SUM_SQL = f"""
WITH p AS (
  SELECT account_id, logged_at, txn_id, seq,
         SUM(delta) OVER (PARTITION BY account_id ORDER BY logged_at, txn_id, seq
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS p
  FROM ({_EFFECTIVE_LEGS_SQL})),
q AS (
  SELECT account_id, p, MIN(p) OVER (PARTITION BY account_id ORDER BY logged_at, txn_id, seq
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_min FROM p)
SELECT account_id, CAST(MAX(p - LEAST(0, COALESCE(prev_min, 0))) AS BIGINT) AS max_run_sum FROM q GROUP BY account_id
"""


def account_balance_max_gain(spark: SparkSession, root: str) -> DataFrame:
    """Per known account, the best rise of the running balance from one leg to a later one."""
    run = running_balance(_legs(spark, root), _opening(spark, root))
    out = max_gain(run, ["account_id"], _leg_order(), _leg_chunk(), "balance_after")
    return out.select("account_id", F.col("max_gain").cast("bigint"))


ACCOUNT_BALANCE_MAX_GAIN_SQL = f"""
WITH r AS (
  SELECT l.account_id, l.logged_at, l.txn_id, l.seq,
         COALESCE(a.balance, 0) + SUM(l.delta) OVER (PARTITION BY l.account_id ORDER BY l.logged_at, l.txn_id, l.seq
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS b
  FROM ({_EFFECTIVE_LEGS_SQL}) l JOIN accounts a ON a.account_id = l.account_id),
g AS (
  SELECT account_id, b - MIN(b) OVER (PARTITION BY account_id ORDER BY logged_at, txn_id, seq
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS gain FROM r)
SELECT account_id, CAST(GREATEST(COALESCE(MAX(gain), 0), 0) AS BIGINT) AS max_gain FROM g GROUP BY account_id
"""


def transfers_apply(log: DataFrame, accounts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Next balances from accepted transactions, and the rejected transactions.

    A transaction is rejected whole when any effective leg names an
    unknown account. Returns ``(next_accounts, rejected)`` where
    ``rejected`` has one row per (txn_id, unknown account_id).

    Accounts are checked once each (the distinct accounts the legs name
    against ``accounts``), and the unknown ones go back to the legs as a
    size-checked broadcast, so the legs of a hot account are never
    shuffled together.
    """
    legs = effective_legs(log)
    known = accounts.select("account_id")
    named = legs.select("account_id").distinct()
    unknown = named.join(known, "account_id", "left_anti")
    rejected = join_small(legs, unknown, "account_id", "left_semi").select("txn_id", "account_id").distinct()
    applied = legs.join(rejected.select("txn_id").distinct(), "txn_id", "left_anti")
    per_account = applied.groupBy("account_id").agg(F.sum("delta").alias("__applied"))
    nxt = accounts.join(per_account, "account_id", "left").select(
        "account_id",
        *[c for c in accounts.columns if c not in ("account_id", "balance")],
        (F.col("balance").cast("bigint") + F.coalesce(F.col("__applied"), F.lit(0))).cast("bigint").alias("balance"),
    )
    return nxt, rejected


def account_transfers_apply(spark: SparkSession, root: str) -> DataFrame:
    """Write the next accounts state and the rejected transactions; return the balances."""
    nxt, rejected = transfers_apply(_log(spark, root), read_table(spark, root, "accounts"))
    write_version(rejected, "accounts_rejected_txns")
    stored = write_version(nxt, "accounts")
    return stored.select("account_id", "balance")


ACCOUNT_TRANSFERS_APPLY_SQL = f"""
WITH legs AS ({_EFFECTIVE_LEGS_SQL}),
bad AS (SELECT DISTINCT txn_id FROM legs WHERE account_id NOT IN (SELECT account_id FROM accounts)),
ok AS (SELECT account_id, SUM(delta) AS s FROM legs WHERE txn_id NOT IN (SELECT txn_id FROM bad) GROUP BY account_id)
SELECT a.account_id, CAST(a.balance + COALESCE(ok.s, 0) AS BIGINT) AS balance
FROM accounts a LEFT JOIN ok ON ok.account_id = a.account_id
"""


def open_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Transactions with neither COMMIT nor ROLLBACK, with their pending amount."""
    log = _log(spark, root)
    is_end = F.col("op").isin("COMMIT", "ROLLBACK")
    upd = F.when(F.col("op") == "UPDATE", F.col("delta"))
    per_txn = log.groupBy("txn_id").agg(
        F.max(is_end.cast("int")).alias("__ended"),
        F.count(F.lit(1)).alias("n_rows"),
        F.coalesce(F.sum(upd), F.lit(0)).cast("bigint").alias("pending_delta"),
        F.min("logged_at").alias("first_at"),
        F.max("logged_at").alias("last_at"),
    )
    return per_txn.filter(F.col("__ended") == 0).drop("__ended")


OPEN_TRANSACTIONS_SQL = f"""
SELECT txn_id, COUNT(*) AS n_rows, CAST(COALESCE(SUM(CASE WHEN op = 'UPDATE' THEN delta END), 0) AS BIGINT) AS pending_delta,
       MIN(logged_at) AS first_at, MAX(logged_at) AS last_at
FROM {_DEDUP_SQL} t GROUP BY txn_id
HAVING COUNT(*) FILTER (WHERE op IN ('COMMIT', 'ROLLBACK')) = 0
"""


def txn_log_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Each statement of the log exactly once."""
    return _log(spark, root)


TXN_LOG_DEDUP_SQL = "SELECT DISTINCT * FROM txn_log"


def log_violations(log: DataFrame, accounts: DataFrame) -> DataFrame:
    """``(txn_id, seq, rule)`` for every rule a deduplicated log row breaks.

    Each named account is checked against ``accounts`` once; only the
    unknown ones meet the log rows, as a size-checked broadcast, so a hot
    account's rows are not shuffled together.
    """
    op = F.col("op")
    upd = op == "UPDATE"
    named = log.filter(upd & F.col("account_id").isNotNull()).select("account_id").distinct()
    unknown = named.join(accounts.select("account_id"), "account_id", "left_anti").select(
        F.col("account_id").alias("__unknown")
    )
    rows = join_small(log, unknown, F.col("account_id") == F.col("__unknown"), "left")
    ends = transaction_ends(log).filter(F.col("has_commit") & F.col("has_rollback")).select(
        "txn_id", F.lit(True).alias("__both")
    )
    rows = rows.join(ends, "txn_id", "left")
    sp = log.filter(op == "SAVEPOINT").select(
        F.col("txn_id").alias("__t"), F.col("sp_name").alias("__n"), F.col("seq").alias("__a")
    )
    rb = log.filter(op == "ROLLBACK_TO").alias("r")
    has_sp = rb.join(
        sp,
        (F.col("r.txn_id") == F.col("__t")) & (F.col("r.sp_name") == F.col("__n")) & (F.col("__a") < F.col("r.seq")),
        "left_semi",
    ).select("txn_id", "seq", F.lit(True).alias("__has_sp"))
    rows = rows.join(has_sp, ["txn_id", "seq"], "left")
    checks = [
        ("null_delta", upd & (F.col("delta").isNull() | F.col("account_id").isNull())),
        ("unknown_account", upd & F.col("__unknown").isNotNull()),
        ("unknown_op", ~op.isin(*LOG_OPS)),
        ("missing_savepoint", (op == "ROLLBACK_TO") & F.col("__has_sp").isNull()),
        ("both_ends", F.coalesce(F.col("__both"), F.lit(False))),
    ]
    broken = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]))
    return rows.select("txn_id", "seq", F.explode(broken).alias("rule"))


def txn_log_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Write broken rows apart from the clean, deduplicated log; return the broken rules."""
    log = _log(spark, root)
    bad = log_violations(log, read_table(spark, root, "accounts"))
    stored_bad = store(bad, "txn_log_rules")
    rules = stored_bad.groupBy("txn_id", "seq").agg(F.sort_array(F.collect_set("rule")).alias("rules"))
    write_version(log.join(rules, ["txn_id", "seq"]), "txn_log_quarantine")
    write_version(log.join(rules, ["txn_id", "seq"], "left_anti"), "txn_log_clean")
    return stored_bad


TXN_LOG_QUARANTINE_SQL = f"""
WITH d AS {_DEDUP_SQL}
SELECT txn_id, seq, 'null_delta' AS rule FROM d WHERE op = 'UPDATE' AND (delta IS NULL OR account_id IS NULL)
UNION ALL
SELECT txn_id, seq, 'unknown_account' FROM d WHERE op = 'UPDATE' AND account_id IS NOT NULL
  AND account_id NOT IN (SELECT account_id FROM accounts)
UNION ALL
SELECT txn_id, seq, 'unknown_op' FROM d WHERE op NOT IN ('UPDATE', 'SAVEPOINT', 'ROLLBACK_TO', 'COMMIT', 'ROLLBACK')
UNION ALL
SELECT txn_id, seq, 'missing_savepoint' FROM d r WHERE op = 'ROLLBACK_TO' AND NOT EXISTS (
  SELECT 1 FROM d s WHERE s.op = 'SAVEPOINT' AND s.txn_id = r.txn_id AND s.sp_name = r.sp_name AND s.seq < r.seq)
UNION ALL
SELECT txn_id, seq, 'both_ends' FROM d WHERE txn_id IN (
  SELECT txn_id FROM d GROUP BY txn_id
  HAVING COUNT(*) FILTER (WHERE op = 'COMMIT') > 0 AND COUNT(*) FILTER (WHERE op = 'ROLLBACK') > 0)
"""


def account_labels(spark: SparkSession, root: str) -> DataFrame:
    """``holder (id): balance`` per account; a missing holder or balance reads 'None'."""
    a = read_table(spark, root, "accounts")
    label = F.concat(
        F.coalesce(F.col("holder"), F.lit("None")),
        F.lit(" ("),
        F.col("account_id").cast("string"),
        F.lit("): "),
        F.coalesce(F.col("balance").cast("string"), F.lit("None")),
    )
    return a.select("account_id", label.alias("label"))


ACCOUNT_LABELS_SQL = """
SELECT account_id, COALESCE(holder, 'None') || ' (' || CAST(account_id AS VARCHAR) || '): '
       || COALESCE(CAST(balance AS VARCHAR), 'None') AS label FROM accounts
"""


def balance_math(spark: SparkSession, root: str) -> DataFrame:
    """Absolute value, square root, natural log and exponential scale of balances.

    Out-of-domain inputs give NULL: no root of a negative balance and no
    logarithm of a balance that is not positive.
    """
    b = F.col("balance").cast("bigint")
    return read_table(spark, root, "accounts").select(
        "account_id",
        F.abs(b).alias("abs_balance"),
        F.when(b >= 0, F.sqrt(b.cast("double"))).alias("sqrt_balance"),
        F.when(b > 0, F.log(b.cast("double"))).alias("ln_balance"),
        F.exp(b.cast("double") / F.lit(1_000_000.0)).alias("exp_scaled"),
    )


BALANCE_MATH_SQL = """
SELECT account_id, CAST(ABS(balance) AS BIGINT) AS abs_balance,
       CASE WHEN balance >= 0 THEN SQRT(balance) END AS sqrt_balance,
       CASE WHEN balance > 0 THEN LN(balance) END AS ln_balance,
       EXP(balance / 1000000.0) AS exp_scaled
FROM accounts
"""


def account_balance_reconcile(spark: SparkSession, root: str) -> DataFrame:
    """Per known account with legs: replayed end balance against opening plus net change.

    The end balance is the running balance after the account's last leg
    (a ``max_by`` over the leg order, a partial aggregate); the net change
    is the plain sum of its effective legs. ``consistent`` is False where
    the two ways disagree, which would point at a lost or doubled leg.
    """
    legs, opening = _legs(spark, root), _opening(spark, root)
    run = running_balance(legs, opening)
    end = run.groupBy("account_id").agg(
        F.max_by("balance_after", F.struct("logged_at", "txn_id", "seq")).alias("end_balance"),
        F.sum("delta").cast("bigint").alias("net_delta"),
        F.count(F.lit(1)).alias("n_legs"),
    )
    out = end.join(opening, "account_id").select(
        "account_id", "opening", "net_delta", "end_balance", "n_legs",
        ((F.col("opening") + F.col("net_delta")) == F.col("end_balance")).alias("consistent"),
    )
    return out


ACCOUNT_BALANCE_RECONCILE_SQL = f"""
WITH l AS ({_EFFECTIVE_LEGS_SQL})
SELECT a.account_id, COALESCE(a.balance, 0) AS opening, CAST(SUM(l.delta) AS BIGINT) AS net_delta,
       CAST(COALESCE(a.balance, 0) + SUM(l.delta) AS BIGINT) AS end_balance, COUNT(*) AS n_legs, TRUE AS consistent
FROM l JOIN accounts a ON a.account_id = l.account_id GROUP BY a.account_id, a.balance
"""


def account_month_statements(spark: SparkSession, root: str) -> DataFrame:
    """Opening balance, credits, debits and closing balance per known account and month with effective legs.

    Legs are added up per month first, so the running balance of a busy
    account passes over its months only.
    """
    month = F.trunc(F.to_date("logged_at"), "month").alias("month")
    delta = F.col("delta").cast("bigint")
    months = _legs(spark, root).groupBy("account_id", month).agg(
        F.count(F.lit(1)).alias("n_legs"),
        F.sum(F.greatest(delta, F.lit(0))).alias("credits"),
        F.sum(F.least(delta, F.lit(0))).alias("debits"),
    )
    upto = F.sum(F.col("credits") + F.col("debits")).over(Window.partitionBy("account_id").orderBy("month"))
    closing = F.col("opening") + F.col("upto")
    return months.withColumn("upto", upto).join(_opening(spark, root), "account_id").select(
        "account_id",
        "month",
        "n_legs",
        (closing - F.col("credits") - F.col("debits")).alias("opening"),
        "credits",
        "debits",
        closing.alias("closing"),
    )


ACCOUNT_MONTH_STATEMENTS_SQL = f"""
WITH m AS (SELECT account_id, CAST(date_trunc('month', logged_at) AS DATE) AS month, COUNT(*) AS n_legs,
                  COALESCE(SUM(delta) FILTER (delta > 0), 0) AS credits, COALESCE(SUM(delta) FILTER (delta < 0), 0) AS debits
           FROM ({_EFFECTIVE_LEGS_SQL}) GROUP BY ALL)
SELECT m.account_id, m.month, m.n_legs, COALESCE(a.balance, 0) + e.earlier AS opening, m.credits, m.debits,
       COALESCE(a.balance, 0) + e.earlier + m.credits + m.debits AS closing
FROM m JOIN accounts a ON a.account_id = m.account_id
JOIN (SELECT x.account_id, x.month, COALESCE(SUM(y.credits + y.debits), 0) AS earlier
      FROM m x LEFT JOIN m y ON y.account_id = x.account_id AND y.month < x.month GROUP BY ALL) e
  ON e.account_id = m.account_id AND e.month = m.month
"""
