"""Table changes, data-quality checks, write rules and audit rows.

Parquet tables are immutable, so every change returns the table's next
state as a DataFrame (``tabwright.storage.write_version`` stores it as a
new version). Checks return the offending rows instead of raising, so a
whole batch is checked before anything is written. Write rules are
column expressions applied to the rows a statement touches, and audit
rows are plain projections of those rows.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabwright.operators.relational import join_small


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _when_true(cond: Column | str) -> Column:
    cond = F.expr(cond) if isinstance(cond, str) else cond
    return F.coalesce(cond, F.lit(False))


# ---------------------------------------------------------------- table changes


def insert_values(df: DataFrame, rows: Sequence[Sequence], cols: Sequence[str] | None = None) -> DataFrame:
    """Append literal rows, given for ``cols`` (default: all columns in order).

    Columns not listed are NULL; values are cast to the table's types.
    """
    cols = list(cols or df.columns)
    spark = df.sparkSession
    types = {f.name: f.dataType for f in df.schema.fields}
    if not rows:
        return df
    text = [tuple(None if v is None else str(v) for v in r) for r in rows]
    literal = spark.createDataFrame(text, ", ".join(f"`{c}` string" for c in cols))
    full = literal.select(
        *[(F.col(f"`{c}`") if c in cols else F.lit(None)).cast(types[c]).alias(c) for c in df.columns]
    )
    return df.unionByName(full)


def insert_select(df: DataFrame, source: DataFrame) -> DataFrame:
    """Append a query result by position, cast to the table's types."""
    cast = source.select(
        *[F.col(f"`{s}`").cast(t.dataType).alias(t.name) for s, t in zip(source.columns, df.schema.fields)]
    )
    return df.unionByName(cast)


def update_set(df: DataFrame, values: Mapping[str, object], where: Column | str) -> DataFrame:
    """Assign constants (cast to the column type) where ``where`` is true; no match changes nothing."""
    hit = _when_true(where)
    types = {f.name: f.dataType for f in df.schema.fields}
    return df.withColumns(
        {c: F.when(hit, F.lit(v).cast(types[c])).otherwise(F.col(c)) for c, v in values.items()}
    )


def update_expr(df: DataFrame, exprs: Mapping[str, Column], where: Column | str) -> DataFrame:
    """Assign expressions of the old row, such as ``marks + 5``; all see the same old row."""
    hit = _when_true(where)
    types = {f.name: f.dataType for f in df.schema.fields}
    return df.withColumns({c: F.when(hit, e.cast(types[c])).otherwise(F.col(c)) for c, e in exprs.items()})


def delete_where(df: DataFrame, where: Column | str) -> DataFrame:
    """Remove rows where ``where`` is true; rows where it is NULL stay."""
    return df.filter(~_when_true(where))


def delete_join(df: DataFrame, other: DataFrame, on, where: Column | str | None = None) -> DataFrame:
    """Remove rows matching the (filtered) second table."""
    if where is not None:
        other = other.filter(where)
    return df.join(other, on, "left_anti")


def transfer_apply(
    df: DataFrame, transfers: DataFrame, key: str = "account_id", value: str = "balance"
) -> tuple[DataFrame, DataFrame]:
    """Apply ``(transfer_id, src, dst, amount)`` moves: both legs or neither.

    A transfer naming an account that is absent from ``df`` or has no
    value is rejected whole, so the total of ``value`` is conserved. Returns ``(next_state, rejected)``.
    """
    known = df.filter(F.col(value).isNotNull()).select(F.col(key).alias("__k"))
    legs = transfers.select(
        "transfer_id",
        F.explode(
            F.array(
                F.struct(F.col("src").alias("k"), (-F.col("amount")).alias("d")),
                F.struct(F.col("dst").alias("k"), F.col("amount").alias("d")),
            )
        ).alias("leg"),
    ).select("transfer_id", F.col("leg.k").alias("__k"), F.col("leg.d").alias("__d"))
    rejected = legs.join(known, "__k", "left_anti").select("transfer_id").distinct()
    applied = legs.join(rejected, "transfer_id", "left_anti").groupBy("__k").agg(F.sum("__d").alias("__sum"))
    t = df.schema[value].dataType
    nxt = df.join(applied, F.col(key) == F.col("__k"), "left").select(
        *[
            (F.col(value) + F.coalesce(F.col("__sum"), F.lit(0))).cast(t).alias(value) if c == value else F.col(c)
            for c in df.columns
        ]
    )
    return nxt, transfers.join(rejected, "transfer_id", "left_semi")


def changelog_net(log: DataFrame) -> DataFrame:
    """Net committed change per account from a statement log (see ``tabwright.plans.bank``)."""
    from tabwright.plans.bank import dedup_log, effective_legs

    return effective_legs(dedup_log(log)).groupBy("account_id").agg(F.sum("delta").alias("net_delta"))


def append_checked(
    df: DataFrame, batch: DataFrame, checks: Callable[[DataFrame, DataFrame], DataFrame]
) -> tuple[DataFrame, DataFrame, bool]:
    """Append the whole batch, or nothing if any check finds a violation.

    ``checks(df, batch)`` returns the violations. They are evaluated on
    the whole batch before anything is published. Returns ``(next_state,
    violations, appended)``.
    """
    violations = checks(df, batch)
    if violations.isEmpty():
        return df.unionByName(batch), violations, True
    return df, violations, False


# ------------------------------------------------------------------------ checks


def check_primary_key(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Key values held by more than one row, or with a NULL part, with their row count."""
    counts = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("rows"))
    any_null = F.lit(False)
    for c in cols:
        any_null = any_null | F.col(c).isNull()
    return counts.filter((F.col("rows") > 1) | any_null)


def check_unique(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Non-NULL values (of ``cols`` together) held by more than one row."""
    return df.dropna(subset=list(cols)).groupBy(*cols).agg(F.count(F.lit(1)).alias("rows")).filter("rows > 1")


def check_columns(
    df: DataFrame, spec: Mapping[str, Mapping[str, object]], key: Sequence[str] | None = None
) -> DataFrame:
    """``(key..., rule)`` for every column rule a row breaks (the whole row when no ``key``).

    ``spec`` maps a column to rules: ``not_null`` (True), ``max_length``
    (characters), ``precision`` (``(p, s)``: the value must fit
    ``decimal(p, s)``), ``min`` and ``max``. Rule names are
    ``<column>_<rule>``.
    """
    rules: list[tuple[str, Column]] = []
    for c, r in spec.items():
        col = F.col(c)
        if r.get("not_null"):
            rules.append((f"{c}_not_null", col.isNull()))
        if "max_length" in r:
            rules.append((f"{c}_max_length", F.char_length(col) > int(r["max_length"])))
        if "precision" in r:
            p, s = r["precision"]
            rules.append((f"{c}_precision", col.isNotNull() & col.try_cast(f"decimal({p},{s})").isNull()))
        if "min" in r:
            rules.append((f"{c}_min", col < F.lit(r["min"])))
        if "max" in r:
            rules.append((f"{c}_max", col > F.lit(r["max"])))
    broken = F.array_compact(F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(n)) for n, cond in rules]))
    keep = list(key) if key is not None else df.columns
    return df.select(*keep, F.explode(broken).alias("rule"))


def check_foreign_key(child: DataFrame, parent: DataFrame, on: str | Sequence[str], parent_on: Sequence[str] | None = None) -> DataFrame:
    """Child rows whose non-NULL reference matches no parent row.

    Each distinct reference is checked against the parent once; only the
    missing ones meet the child rows again, broadcast when a count shows
    they are few, so a key referenced by very many rows is never
    shuffled together.
    """
    on = [on] if isinstance(on, str) else list(on)
    parent_on = list(parent_on or on)
    keys = parent.select(*[F.col(p).alias(c) for p, c in zip(parent_on, on)]).distinct()
    rows = child.dropna(subset=on)
    missing = rows.select(*on).distinct().join(keys, on, "left_anti")
    return join_small(rows, missing, on, "left_semi")


# ------------------------------------------------------------------ write rules


def rule_floor(df: DataFrame, c: str, lo) -> DataFrame:
    """On insert: values below ``lo`` become ``lo``; NULL stays NULL."""
    return df.withColumn(c, F.when(F.col(c) < lo, F.lit(lo)).otherwise(F.col(c)).cast(df.schema[c].dataType))


def rule_cap(df: DataFrame, c: str, hi, touched: Column | str) -> DataFrame:
    """On update: cap values above ``hi`` in the touched rows only."""
    hit = _when_true(touched) & (F.col(c) > hi)
    return df.withColumn(c, F.when(hit, F.lit(hi)).otherwise(F.col(c)).cast(df.schema[c].dataType))


def rule_default_cap(df: DataFrame, c: str, default, hi) -> DataFrame:
    """On insert: NULL becomes ``default``, values above ``hi`` become ``hi``."""
    v = F.col(c)
    return df.withColumn(
        c, F.when(v.isNull(), F.lit(default)).when(v > hi, F.lit(hi)).otherwise(v).cast(df.schema[c].dataType)
    )


# ------------------------------------------------------------------------ audit


def _as_of(as_of) -> Column:
    if as_of is None:
        return F.current_timestamp()
    return as_of if isinstance(as_of, Column) else F.lit(as_of).cast("timestamp")


def audit_insert(batch: DataFrame, key: str, as_of=None) -> DataFrame:
    """One ``(key, 'INSERT', at)`` row per inserted row."""
    return batch.select(F.col(key).alias("key"), F.lit("INSERT").alias("action"), _as_of(as_of).alias("at"))


def audit_update(df: DataFrame, where: Column | str, key: str, as_of=None) -> DataFrame:
    """One ``(key, 'UPDATE', at)`` row per row the update matches, changed or not."""
    return df.filter(_when_true(where)).select(
        F.col(key).alias("key"), F.lit("UPDATE").alias("action"), _as_of(as_of).alias("at")
    )


def audit_delete(df: DataFrame, where: Column | str, key: str, as_of=None) -> DataFrame:
    """One ``(key, 'DELETE', at)`` row per row the delete removes."""
    return df.filter(_when_true(where)).select(
        F.col(key).alias("key"), F.lit("DELETE").alias("action"), _as_of(as_of).alias("at")
    )


class DeleteBlocked(RuntimeError):
    """A delete matched rows that may not be deleted (SQLSTATE 45000)."""

    sqlstate = "45000"


def delete_guard(df: DataFrame, where: Column | str, mode: str = "raise") -> DataFrame:
    """Refuse a delete that matches any row.

    ``mode='raise'`` raises ``DeleteBlocked`` when something matches and
    otherwise returns the unchanged table; ``mode='report'`` returns the
    rows that blocked it (empty when the delete was harmless).
    """
    blocked = df.filter(_when_true(where))
    if mode == "report":
        return blocked
    if not blocked.isEmpty():
        raise DeleteBlocked("delete refused: rows may not be deleted (SQLSTATE 45000)")
    return df
