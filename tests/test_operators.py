"""Operators on small tables built here, checked against plain-Python versions.

All rows below are made up for the tests; they include NULLs, repeated
rows, ties and empty groups on purpose.
"""

from __future__ import annotations

import datetime as dt
import math
import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tabwright.functions import columns as C
from tabwright.operators import charts, cleaning, matrix, quality, relational, routines, tables, text, windows
from tabwright.operators.formats import math_safe_divide, time_normalize
from tabwright.streaming.epochs import EpochStore
from tabwright.operators.sequences import chunk_doubts
from tabwright.streaming.generic import stream_guarded_balance, stream_summary

ROWS = [
    (1, "a", 10, dt.date(2023, 1, 5)),
    (2, "b", None, dt.date(2023, 6, 1)),
    (3, "a", 30, None),
    (4, None, 30, dt.date(2024, 2, 2)),
    (5, "b", 0, dt.date(2024, 12, 31)),
    (5, "b", 0, dt.date(2024, 12, 31)),
    (6, "c", -5, dt.date(2022, 3, 3)),
]
SCHEMA = "id int, g string, v int, d date"


@pytest.fixture(scope="module")
def df(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


def _key(t):
    return tuple((v is not None, v if v is not None else 0) for v in t)


def _set(df, *cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=_key)


def test_filters(df):
    assert _set(relational.filter_compare(df, "v", ">=", "10"), "id") == [(1,), (3,), (4,)]
    assert _set(relational.filter_range(df, "v", 0, 30, closed="left"), "id") == [(1,), (5,), (5,)]
    assert _set(relational.filter_range(df, "v", 0, 30, negate=True), "id") == [(6,)]
    assert _set(relational.filter_text(df, "g", "A", ignore_case=True), "id") == [(1,), (3,)]
    assert _set(relational.filter_any_of(df, "g", ["c", "x"]), "id") == [(6,)]
    assert _set(relational.filter_like(df, "g", "_"), "id") == [(1,), (2,), (3,), (5,), (5,), (6,)]
    assert _set(relational.filter_null(df, "v"), "id") == [(2,)]
    assert _set(relational.filter_year(df, "d", "=", 2024), "id") == [(4,), (5,), (5,)]
    assert _set(relational.filter_year(df, "d", ">", 2023), "id") == [(4,), (5,), (5,)]


def test_subqueries_and_aggregates(df):
    vals = [r[2] for r in ROWS if r[2] is not None]
    mean = sum(vals) / len(vals)
    assert _set(relational.subquery_above_average(df, "v"), "id") == sorted((r[0],) for r in ROWS if r[2] is not None and r[2] > mean)
    assert _set(relational.subquery_at_max(df, "v"), "id") == [(3,), (4,)]
    assert relational.agg_count(df).first()[0] == 7
    assert relational.agg_count(df, "v").first()[0] == 6
    assert relational.agg_count(df.filter("id > 99")).first()[0] == 0
    counts = dict(_set(relational.agg_group_count(df, ["g"]), "g", "count"))
    assert counts == {None: 1, "a": 2, "b": 3, "c": 1}
    modes = dict(_set(relational.agg_mode(df, ["g"], "v"), "g", "mode"))
    assert modes == {"a": 10, "b": 0, "c": -5, None: 30}
    pairs = dict(_set(relational.agg_pair_count(df, ["g"], "v"), "g", "pairs"))
    assert pairs["b"] == 1 and pairs["a"] == 0
    vc = [tuple(r) for r in relational.agg_value_counts(df, "g").collect()]
    assert vc[0] == ("b", 3) and all(g is not None for g, _ in vc)


def test_sets(spark):
    a = spark.createDataFrame([(1,), (2,), (2,), (None,)], "k int")
    b = spark.createDataFrame([(2,), (3,), (None,)], "k int")
    assert _set(relational.set_intersect(a, b), "k") == [(None,), (2,)]
    assert len(relational.set_union(a, b).collect()) == 4
    counts = spark.createDataFrame([("x", 2)], "k string, count bigint")
    expected = spark.createDataFrame([("x",), ("y",)], "k string")
    assert _set(relational.set_fill_missing(counts, expected, "k"), "k", "count") == [("x", 2), ("y", 0)]


def test_products_and_small_joins_have_no_size_limit(spark):
    big = spark.range(1_100_000)
    assert relational.join_cross(spark.range(2).withColumnRenamed("id", "j"), big).count() == 2_200_000
    assert relational.join_small(big, big, "id").count() == 1_100_000


def test_changes_and_rules(df, spark):
    nxt = quality.update_set(df, {"v": "7"}, F.col("g") == "a")
    assert _set(nxt.filter("g = 'a'"), "v") == [(7,), (7,)]
    assert quality.update_set(df, {"v": 1}, F.lit(None)).subtract(df).count() == 0
    nxt = quality.update_expr(df, {"v": F.col("v") + 5, "id": F.col("id") * 10}, F.col("id") == 1)
    assert _set(nxt.filter("id = 10"), "v") == [(15,)]
    assert quality.delete_where(df, F.col("v") > 0).count() == 4
    assert quality.insert_values(df, [(9, "z")], ["id", "g"]).filter("id = 9").first()["v"] is None
    assert _set(quality.rule_floor(df, "v", 0), "v")[:2] == [(None,), (0,)]
    capped = quality.rule_cap(df, "v", 20, F.col("id") == 3)
    assert _set(capped.filter("id in (3, 4)"), "id", "v") == [(3, 20), (4, 30)]
    assert _set(quality.rule_default_cap(df, "v", 0, 20), "v")[-1] == (20,)
    with pytest.raises(quality.DeleteBlocked):
        quality.delete_guard(df, F.col("id") == 1)
    assert quality.delete_guard(df, F.col("id") == 1, mode="report").count() == 1
    assert quality.delete_guard(df, F.col("id") == 99).count() == 7


def test_checks(df, spark):
    pk = quality.check_primary_key(df, ["id"]).collect()
    assert [(r.id, r.rows) for r in pk] == [(5, 2)]
    assert _set(quality.check_unique(df, ["g"]), "g") == [("a",), ("b",)]
    broken = quality.check_columns(df, {"g": {"not_null": True}, "v": {"min": 0, "precision": (2, 0)}}, key=["id"])
    assert _set(broken, "id", "rule") == [(4, "g_not_null"), (6, "v_min")]
    parent = spark.createDataFrame([("a",), ("b",)], "g string")
    assert _set(quality.check_foreign_key(df, parent, "g"), "id") == [(6,)]


def test_transfer_apply_conserves_total(spark):
    acc = spark.createDataFrame([(1, 100), (2, 50), (3, None)], "account_id bigint, balance bigint")
    moves = spark.createDataFrame([(1, 1, 2, 30), (2, 2, 9, 10), (3, 2, 1, 5)], "transfer_id int, src bigint, dst bigint, amount bigint")
    nxt, rejected = quality.transfer_apply(acc, moves)
    assert _set(nxt, "account_id", "balance") == [(1, 75), (2, 75), (3, None)]
    assert _set(rejected, "transfer_id") == [(2,)]


def test_append_checked(spark):
    base = spark.createDataFrame([(1,)], "k int")

    def dup(cur, batch):
        return batch.join(cur, "k", "left_semi")

    nxt, bad, ok = quality.append_checked(base, spark.createDataFrame([(2,)], "k int"), dup)
    assert ok and nxt.count() == 2 and bad.count() == 0
    nxt, bad, ok = quality.append_checked(base, spark.createDataFrame([(1,), (3,)], "k int"), dup)
    assert not ok and nxt.count() == 1 and bad.count() == 1


def test_cleaning(df, spark):
    prof = {r.column_name: (r.n_non_null, r.n_null) for r in cleaning.profile_schema(df).collect()}
    assert prof == {"id": (7, 0), "g": (6, 1), "v": (6, 1), "d": (6, 1)}
    assert _set(cleaning.fill_mean(df, "v").filter("id = 2"), "v") == [(sum([10, 30, 30, 0, 0, -5]) / 6,)]
    assert _set(cleaning.fill_mode(df, "g").filter("id = 4"), "g") == [("b",)]
    assert cleaning.dedup_rows(df).count() == 6
    assert cleaning.drop_missing(df).count() == 4
    assert cleaning.drop_missing(df, ["v"]).count() == 6
    firsts = cleaning.dedup_by_key(df.filter("g is not null"), ["g"], ["id"], ascending=False)
    assert _set(firsts, "g", "id") == [("a", 3), ("b", 5), ("c", 6)]
    seq = spark.createDataFrame(
        [("u", 1, 5), ("u", 2, None), ("u", 3, None), ("u", 4, 8), ("w", 1, None), ("w", 2, 1)], "k string, t int, x int"
    )
    fwd = cleaning.fill_forward(seq, ["x"], ["t"], ["k"])
    assert _set(fwd, "k", "t", "x") == [("u", 1, 5), ("u", 2, 5), ("u", 3, 5), ("u", 4, 8), ("w", 1, None), ("w", 2, 1)]
    back = cleaning.fill_backward(seq, ["x"], ["t"], ["k"], chunk=F.floor(F.col("t") / 2))
    assert _set(back, "k", "t", "x") == [("u", 1, 5), ("u", 2, 8), ("u", 3, 8), ("u", 4, 8), ("w", 1, 1), ("w", 2, 1)]
    desc = {r.column_name: r for r in cleaning.profile_describe(df, ["v"]).collect()}
    assert desc["v"]["count"] == 6 and desc["v"].q50 == 5.0
    assert cleaning.null_mask(df).filter("v").count() == 1


def _brute_rank(values):
    return [1 + sum(1 for w in values if w < v) for v in values]


def test_window_rank_global_matches_brute_force(spark):
    vals = [5, 3, 3, 9, 1, 3, 9, 0]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(vals)], "i int, v int").repartition(3)
    got = dict(_set(windows.window_rank(df, ["v"]), "i", "rank"))
    assert got == dict(enumerate(_brute_rank(vals)))
    top = windows.window_rank(df, ["v"], top=2)
    assert _set(top, "v") == [(0,), (1,)]
    keyed = windows.window_rank(df.withColumn("k", F.col("i") % 2), ["v"], keys=["k"])
    assert keyed.count() == len(vals)


def test_sequence_operators_match_brute_force(spark):
    legs = [("a", t, d) for t, d in enumerate([5, -3, 4, -10, 2, -1])] + [("b", t, d) for t, d in enumerate([-2, -1])]
    df = spark.createDataFrame(legs, "k string, t int, d int")
    run = {(r.k, r.t): r.running_sum for r in windows.seq_running_sum(df, ["k"], ["t"], "d").collect()}
    assert run[("a", 5)] == 5 - 3 + 4 - 10 + 2 - 1 and run[("b", 1)] == -3
    best = dict(_set(windows.seq_max_run_sum(df, ["k"], ["t"], "d"), "k", "max_run_sum"))
    assert best == {"a": 6, "b": -1}
    gain = dict(_set(windows.seq_max_gain(df, ["k"], ["t"], "d"), "k", "max_gain"))
    assert gain == {"a": 12, "b": 1}
    opening = spark.createDataFrame([("a", 0), ("b", 1)], "k string, opening bigint")
    guarded = {(r.k, r.t): (r.accepted, r.balance_after) for r in windows.seq_guarded_balance(df, opening, "k", ["t"], "d").collect()}

    def replay(start, ds):
        out, bal = [], start
        for d in ds:
            ok = d >= 0 or bal >= -d
            bal += d if ok else 0
            out.append((ok, bal))
        return out

    assert [guarded[("a", t)] for t in range(6)] == replay(0, [5, -3, 4, -10, 2, -1])
    assert [guarded[("b", t)] for t in range(2)] == replay(1, [-2, -1])


def test_zeros_last_pivot_and_capacity(spark):
    df = spark.createDataFrame([("x", 1, 0), ("x", 2, 4), ("x", 3, 0), ("x", 4, 7), ("y", 1, 3)], "k string, t int, v int")
    z = _set(windows.seq_zeros_last(df, ["k"], ["t"], "v"), "k", "position", "t")
    assert z == [("x", 1, 2), ("x", 2, 4), ("x", 3, 1), ("x", 4, 3), ("y", 1, 1)]
    p = _set(windows.seq_pivot_split(df, ["k"], ["t"], "v"), "k", "position", "t")
    assert p == [("x", 1, 1), ("x", 2, 3), ("x", 3, 2), ("x", 4, 4), ("y", 1, 1)]
    caps = spark.createDataFrame([("x", 2)], "k string, capacity int")
    adm = _set(windows.seq_capacity_admit(df, caps, "k", ["t"]), "k", "t", "admitted")
    assert adm == [("x", 1, True), ("x", 2, True), ("x", 3, False), ("x", 4, False), ("y", 1, False)]


def test_text_and_columns(spark):
    df = spark.createDataFrame([(1, "Anna saw a Racecar"), (2, "  tab\there  "), (3, None)], "id int, t string")
    pals = dict(_set(text.text_palindromes(df, "t"), "term", "count"))
    assert pals == {"anna": 1, "a": 1, "racecar": 1}
    post = _set(text.text_postings(df, "id", "t"), "term", "id", "count")
    assert ("saw", 1, 1) in post and all(r[1] != 3 for r in post)
    row = df.select(
        C.str_strip("t").alias("s"), C.str_length("t", "bytes").alias("b"), C.str_token("t", "last_length").alias("n"),
        C.str_title("t").alias("ti"), C.str_count("t", "a").alias("c"), C.str_find("t", "saw").alias("f"),
    ).collect()
    assert row[1].s == "tab\there" and row[2].s is None
    assert row[0].n == 7 and row[2].n == 0
    assert row[0].ti == "Anna Saw A Racecar" and row[0].c == 5 and row[0].f == 5
    nums = spark.createDataFrame([("10", "2"), ("x", "1"), ("3", "0")], "a string, b string")
    got = _set(math_safe_divide(nums, "a", "b"), "a", "status")
    assert got == [("10", "ok"), ("3", "zero_divisor"), ("x", "invalid")]
    clock = spark.createDataFrame([("12:05:00AM",), ("07:05:00PM",), ("25:61:00XM",)], "c string")
    assert _set(time_normalize(clock, "c"), "c", "clock24") == [
        ("07:05:00PM", "19:05:00"), ("12:05:00AM", "00:05:00"), ("25:61:00XM", None)
    ]
    m = spark.createDataFrame([(-4,), (0,), (9,)], "x int").select(
        C.math_elementwise("x", "sqrt").alias("r"), C.math_elementwise("x", "ln").alias("l")
    ).collect()
    assert m[0].r is None and m[1].l is None and m[2].r == 3.0


def test_matrix_and_stats(spark):
    cells = matrix.gen_matrix(spark, 3, 4, "identity")
    shape = matrix.matrix_shape(cells).first()
    assert (shape.n_rows, shape.n_cols, shape.n_cells) == (3, 4, 12)
    assert matrix.matrix_reshape(cells, 4, 6).agg(F.max("i")).first()[0] == 1
    assert _set(matrix.matrix_transpose(cells).filter("v = 1"), "i", "j") == [(0, 0), (1, 1), (2, 2)]
    sq = spark.createDataFrame([(0, i, j, float(i * 3 + j)) for i in range(3) for j in range(3)], "m int, i int, j int, v double")
    gap = matrix.matrix_diagonal_gap(sq, ["m"], 3).first()
    assert gap.main_sum == 0 + 4 + 8 and gap.anti_sum == 2 + 4 + 6 and gap.gap == 0
    seq = matrix.gen_sequence(spark, 0, 1, num=5).collect()
    assert [r.value for r in seq] == [0.0, 0.25, 0.5, 0.75, 1.0]
    assert matrix.gen_sequence(spark, 0, 10, step=3).count() == 4
    vals = spark.createDataFrame([(float(x),) for x in [1, 2, 3, 4, 10]], "x double")
    sp = matrix.stat_spread(vals, "x").first()
    mean = 4.0
    assert math.isclose(sp.variance, sum((x - mean) ** 2 for x in [1, 2, 3, 4, 10]) / 5)
    pct = dict(_set(matrix.stat_percentile(vals, "x", [50, 25]), "q", "value"))
    assert pct == {50.0: 3.0, 25.0: 2.0}
    r = {(x.x, x.y): x.r for x in matrix.stat_correlation(vals.withColumn("y", -F.col("x")).withColumn("z", F.lit(1.0)), ["x", "y", "z"]).collect()}
    assert math.isclose(r[("x", "y")], -1.0) and r[("x", "z")] is None
    ext = matrix.stat_arg_extreme(spark.createDataFrame([(0, 5), (1, 9), (2, 9), (3, 1)], "p int, v int"), "v", "p").first()
    assert (ext.argmax, ext.argmin) == (1, 3)
    sample = matrix.gen_random(spark.range(1000), "id", seed=7)
    again = matrix.gen_random(spark.range(1000).repartition(5), "id", seed=7)
    assert sample.select("id", "u").subtract(again.select("id", "u")).count() == 0


def test_charts(spark):
    df = spark.createDataFrame([(x,) for x in [0.0, 1.0, 2.0, 10.0, None]], "x double")
    hist = _set(charts.chart_histogram(df, "x", 5), "bin", "n")
    assert hist == [(1, 2), (2, 1), (3, 0), (4, 0), (5, 1)]
    shares = dict(_set(charts.chart_shares(spark.createDataFrame([("a",), ("a",), ("b",)], "l string"), "l"), "l", "share"))
    assert shares == {"a": 66.7, "b": 33.3}
    pts = charts.chart_series(spark.range(10).withColumn("x", F.col("id") % 4), "x", max_points=3).collect()
    assert [p.x for p in pts] == [0, 1, 2]


def test_tables_and_routines(spark, df):
    v = tables.view_create(df, "ops_view")
    assert v.count() == 7
    assert tables.view_alter_drop(spark, "ops_view", df.select("id")).columns == ["id"]
    tables.view_alter_drop(spark, "ops_view")
    assert not spark.catalog.tableExists("ops_view")
    staged = tables.table_stage(df.filter("g = 'a'"), "ops_stage")
    assert spark.table("ops_stage").count() == staged.count() == 2
    assert routines.routine_table(spark, "SELECT * FROM ops_stage WHERE v > :lo", lo=15).count() == 1
    n = routines.routine_scalar(spark, "SELECT COUNT(*) FROM ops_stage")
    assert spark.range(5).filter(F.col("id") < n).count() == 2
    assert tables.table_add_column(df, "note", "string").schema["note"].dataType.simpleString() == "string"


def test_layout_writers(spark, df):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    tables.write_sorted(df, f"{out}/sorted", ["d"], bloom=["id"], files=2)
    tables.write_partitioned(df, f"{out}/parts", "g", ["v"], files=2)
    assert spark.read.parquet(f"{out}/sorted").count() == 7
    back = spark.read.parquet(f"{out}/parts")
    assert back.filter(F.col("g").isNull()).count() == 1 and back.count() == 7


def test_stream_summary_and_guarded(spark):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rows = [("a", t, d) for t, d in enumerate([5, -3, 4, -10, 2, -1, 7, -20])] + [("b", t, -1) for t in range(4)]
    src = spark.createDataFrame(rows, "k string, t int, d int").orderBy(F.rand(3))
    src.repartition(3).write.parquet(f"{base}/legs")
    stream = spark.readStream.schema(src.schema).option("maxFilesPerTrigger", 1).parquet(f"{base}/legs")
    summary = stream_summary(stream, ["k"], [F.sum("d").alias("total"), F.count(F.lit(1)).alias("n")], EpochStore(spark, f"{base}/s", "s"))
    assert _set(summary, "k", "total", "n") == [("a", -16, 8), ("b", -4, 4)]
    opening = spark.createDataFrame([("a", 0), ("b", 2)], "k string, opening bigint")
    stream = spark.readStream.schema(src.schema).option("maxFilesPerTrigger", 1).parquet(f"{base}/legs")
    got = stream_guarded_balance(stream, opening, "k", ["t"], "d", EpochStore(spark, f"{base}/g", "g"))
    want = windows.seq_guarded_balance(spark.read.parquet(f"{base}/legs"), opening, "k", ["t"], "d")
    assert _set(got, "k", "t", "accepted", "balance_after") == _set(want, "k", "t", "accepted", "balance_after")


def test_an_early_overdraw_leaves_later_chunks_whole(spark):
    rows = [("a", 0, -100)] + [("a", t, 5 if t % 2 else -5) for t in range(1, 401)]
    legs = spark.createDataFrame(rows, "k string, t int, d int").withColumn("__chunk", F.floor(F.col("t") / 10))
    inside = Window.partitionBy("k", "__chunk").orderBy("t").rowsBetween(Window.unboundedPreceding, 0)
    opening = spark.createDataFrame([("a", 50)], "k string, opening bigint")
    chunks = chunk_doubts(legs.withColumn("__sum_here", F.sum("d").over(inside)), opening, "k", "d")
    assert [r["__chunk"] for r in chunks.filter("doubt").collect()] == [0]
    assert chunks.filter("after_doubt").count() == chunks.count() == 41
