"""Property tests: operators against brute-force definitions on generated tables.

Every table here is generated by hypothesis for the test. Keys are drawn
from a tiny alphabet so one key often holds most rows.
"""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tabwright.operators import quality, windows
from tabwright.operators.ordering import positions

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

legs = st.lists(st.tuples(st.sampled_from(["a", "a", "a", "b"]), st.integers(-50, 50)), min_size=1, max_size=40)


def _frame(spark, rows):
    data = [(k, t, d) for t, (k, d) in enumerate(rows)]
    return spark.createDataFrame(data, "k string, t int, d int").repartition(3), data


def _by_key(data):
    out: dict[str, list[int]] = {}
    for k, _, d in sorted(data, key=lambda r: r[1]):
        out.setdefault(k, []).append(d)
    return out


@SETTINGS
@given(rows=legs)
def test_running_sum_and_run_sums(spark, rows):
    df, data = _frame(spark, rows)
    chunk = F.floor(F.col("t") / 5)
    got = {(r.k, r.t): r.running_sum for r in windows.seq_running_sum(df, ["k"], ["t"], "d", chunk=chunk).collect()}
    for k, ds in _by_key(data).items():
        ts = [t for kk, t, _ in sorted(data, key=lambda r: r[1]) if kk == k]
        acc = 0
        for t, d in zip(ts, ds):
            acc += d
            assert got[(k, t)] == acc
    best = dict((r.k, r.max_run_sum) for r in windows.seq_max_run_sum(df, ["k"], ["t"], "d", chunk=chunk).collect())
    gain = dict((r.k, r.max_gain) for r in windows.seq_max_gain(df, ["k"], ["t"], "d", chunk=chunk).collect())
    for k, ds in _by_key(data).items():
        assert best[k] == max(sum(ds[i:j]) for i in range(len(ds)) for j in range(i + 1, len(ds) + 1))
        assert gain[k] == max([0] + [ds[j] - ds[i] for i in range(len(ds)) for j in range(i + 1, len(ds))])


@SETTINGS
@given(rows=legs, opening=st.integers(-20, 60))
def test_guarded_balance_replay(spark, rows, opening):
    df, data = _frame(spark, rows)
    op = spark.createDataFrame([("a", opening), ("b", opening)], "k string, opening bigint")
    got = {(r.k, r.t): (r.accepted, r.balance_after) for r in windows.seq_guarded_balance(
        df, op, "k", ["t"], "d", chunk=F.floor(F.col("t") / 4)).collect()}
    for k in ("a", "b"):
        bal = opening
        for kk, t, d in sorted(data, key=lambda r: r[1]):
            if kk != k:
                continue
            ok = d >= 0 or bal >= -d
            bal += d if ok else 0
            assert got[(k, t)] == (ok, bal)


@SETTINGS
@given(moves=st.lists(st.tuples(st.integers(1, 5), st.integers(1, 5), st.integers(0, 30)), max_size=15))
def test_transfers_conserve_the_total(spark, moves):
    acc = spark.createDataFrame([(i, 100) for i in range(1, 5)], "account_id bigint, balance bigint")
    t = spark.createDataFrame([(n, s, d, a) for n, (s, d, a) in enumerate(moves)],
                              "transfer_id int, src bigint, dst bigint, amount bigint")
    nxt, rejected = quality.transfer_apply(acc, t)
    assert nxt.agg(F.sum("balance")).first()[0] == 400
    assert {r.transfer_id for r in rejected.collect()} == {n for n, (s, d, _) in enumerate(moves) if 5 in (s, d)}


@SETTINGS
@given(values=st.lists(st.integers(0, 5), min_size=1, max_size=50), parts=st.integers(1, 7))
def test_positions_and_ranks_do_not_depend_on_partitioning(spark, values, parts):
    df = spark.createDataFrame([(i, v, "g" if i % 3 else "h") for i, v in enumerate(values)], "i int, v int, g string")
    one = {r.i: r.position for r in positions(df.coalesce(1), ["v", "i"], partition_by=["g"]).collect()}
    many = {r.i: r.position for r in positions(df.repartition(parts), ["v", "i"], partition_by=["g"]).collect()}
    assert one == many
    for g in ("g", "h"):
        members = sorted((v, i) for i, v in enumerate(values) if ("g" if i % 3 else "h") == g)
        assert [one[i] for _, i in members] == list(range(1, len(members) + 1))
    ranks = {r.i: r.rank for r in windows.window_rank(df.repartition(parts), ["v"]).collect()}
    assert ranks == {i: 1 + sum(1 for w in values if w < v) for i, v in enumerate(values)}
