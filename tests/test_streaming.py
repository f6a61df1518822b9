"""Streams must end in the same state as the batch jobs, across restarts.

Each test stages a raw table as several shuffled files in a scratch
folder, so the stream sees many micro-batches, late rows and copies
split across batches. It runs the stream over part of the files, stops,
adds the rest and restarts from the same checkpoint.
"""

from __future__ import annotations

import os
import random
import tempfile

from pyspark.sql import functions as F

from tabwright.plans import bank, changes
from tabwright.sources.tables import read_table
from tabwright.streaming.balances import GuardedBalances
from tabwright.streaming.bank import account_guarded_withdrawals_stream
from tabwright.streaming.changes import class_summary_stream, student_changes_stream, student_changes_stream_audit, students_audit_stream
from tabwright.streaming.marks import exam_marks_stream_ingest
from tests.oracle import rows_of_spark


def _stage(spark, root: str, name: str, parts: int):
    """Write ``name`` as ``parts`` shuffled files; return (folder, write_rest)."""
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    target = os.path.join(scratch, f"{name}.parquet")
    rows = read_table(spark, root, name).withColumn("__part", (F.rand(7) * parts).cast("int"))
    half = parts // 2

    def write(lo: int, hi: int) -> None:
        chunk = rows.filter((F.col("__part") >= lo) & (F.col("__part") < hi)).drop("__part")
        chunk.repartition(hi - lo).write.mode("append").parquet(target)

    write(0, half)
    return scratch, lambda: write(half, parts)


def _run_twice(spark, job, root, name, parts=4):
    source, rest = _stage(spark, root, name, parts)
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    kwargs = dict(source_root=source, out=f"{out}/out", checkpoint=f"{out}/cp", max_files=1)
    job(spark, root, **kwargs)
    rest()
    return job(spark, root, **kwargs)


def test_student_stream_matches_batch(spark, sf001):
    got = _run_twice(spark, student_changes_stream, sf001, "student_changes")
    want = changes.apply_summary(
        read_table(spark, sf001, "students"),
        changes.summarize_changes(changes.dedup_changes(read_table(spark, sf001, "student_changes"))),
    )
    assert rows_of_spark(got) == rows_of_spark(want)


def test_class_summary_stream_matches_batch(spark, sf001):
    got = _run_twice(spark, class_summary_stream, sf001, "student_changes")
    want = changes.class_counts(changes.student_changes_apply(spark, sf001))
    assert rows_of_spark(got) == rows_of_spark(want)


def test_guarded_stream_matches_batch(spark, sf001):
    got = _run_twice(spark, account_guarded_withdrawals_stream, sf001, "txn_log")
    want = bank.account_guarded_withdrawals(spark, sf001)
    assert rows_of_spark(got) == rows_of_spark(want)


class _State(dict):
    """Keyed state in memory: one value, or values by key."""

    get = lambda self: self.getValue(None)
    update = lambda self, value: self.updateValue(None, value)
    getValue = dict.get
    updateValue = dict.__setitem__
    removeKey = dict.pop

    getValueState = lambda self, name, *schemas: self.setdefault(name, _State())
    getMapState = lambda self, name, *schemas: self.setdefault(name, _State())


def _replayed(opening, legs):
    """Every leg's decision, from the opening balances and the legs by (key, place)."""
    balances, found = dict(opening), {}
    for (key, place), amount in sorted(legs.items()):
        accepted = amount >= 0 or balances[key] + amount >= 0
        balances[key] += amount if accepted else 0
        found[key, place] = (amount, accepted, balances[key])
    return found


def test_balances_follow_late_repeated_and_withdrawn_legs():
    rng, handle = random.Random(5), _State()
    job = GuardedBalances("bigint", 1)
    job.init(handle)
    opening, used, legs, kept = {key: key * 10 for key in range(30)}, {}, {}, {}
    for batch in range(12):
        if batch == 8:
            opening = {key: 5 for key in opening}  # keys without arrivals keep the balance they had
        rows = {}
        for _ in range(900 if batch < 2 else 5):
            key = rng.choice([7, rng.randrange(30)])  # half of the legs are of one key
            rows[key, rng.randrange(4000)] = (rng.randrange(-60, 50), True)
        for leg in rng.sample(sorted(legs), min(len(legs), 4)):
            rows[leg] = (legs[leg], rng.random() < 0.5)  # a copy, or taken back
        for leg, (amount, live) in rows.items():
            used[leg[0]] = opening[leg[0]]
            legs[leg] = amount
            if not live:
                del legs[leg]
        before = dict(kept)
        for row in job.handleInputRows((1,), iter([(1, *leg, *move, opening[leg[0]]) for leg, move in rows.items()]), None):
            leg = row.key, row.place0
            kept.pop(leg, None)
            if row.live:
                kept[leg] = (row.amount, row.accepted, row.balance_after)
                assert kept[leg] != before.get(leg)
        assert kept == _replayed(used, legs)


def test_keys_share_entries_of_balance_state():
    handle = _State()
    job = GuardedBalances("bigint", 1)
    job.init(handle)
    rows = [(1, key, place, 1, True, 0) for key in range(100) for place in range(0, 10**12, 10**11)]
    assert len(list(job.handleInputRows((1,), iter(rows), None))) == 1000
    assert sum(len(state) for state in handle.values()) < 10


def test_marks_ingest_keeps_every_row_once(spark, sf001):
    got = _run_twice(spark, exam_marks_stream_ingest, sf001, "exam_marks")
    raw = read_table(spark, sf001, "exam_marks")
    want = raw.select(
        "exam_id", "student_id", changes.insert_marks(F.col("marks")).cast("int").alias("marks"), "entered_at"
    )
    assert rows_of_spark(got) == rows_of_spark(want)


def test_single_file_table_streams_as_one_batch(spark, sf0001):
    got = exam_marks_stream_ingest(spark, sf0001)
    assert got.count() == read_table(spark, sf0001, "exam_marks").count()


def test_small_files_that_wait_share_a_batch(spark, sf0001, tmp_path):
    rows = read_table(spark, sf0001, "exam_marks")
    rows.repartition(6).write.parquet(f"{tmp_path}/exam_marks.parquet")
    got = exam_marks_stream_ingest(spark, str(tmp_path), out=f"{tmp_path}/out")
    assert got.count() == rows.count()
    assert spark.read.parquet(f"{tmp_path}/out/_commits").count() == 1


def test_student_stream_audit_matches_batch(spark, sf001):
    source, rest = _stage(spark, sf001, "student_changes", 4)
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    kwargs = dict(source_root=source, out=f"{out}/out", checkpoint=f"{out}/cp", max_files=1)
    student_changes_stream(spark, sf001, **kwargs)
    rest()
    student_changes_stream(spark, sf001, **kwargs)
    got = student_changes_stream_audit(spark, f"{out}/out")
    want = rows_of_spark(changes.students_audit_trail(spark, sf001))
    assert rows_of_spark(got) == want
    assert rows_of_spark(students_audit_stream(spark, sf001, **kwargs)) == want


def test_late_inserts_and_copies_change_the_audit_once(spark, tmp_path):
    # Made-up students and changes: (change_id, op, student_id, minute).
    students = "student_id long, first_name string, last_name string, class_no int, marks int"
    spark.createDataFrame([(1, "A", "B", 1, 5)], students).write.parquet(f"{tmp_path}/students.parquet")
    batches = [
        [(1, "UPDATE", 1, 1), (2, "UPDATE", 2, 5), (3, "INSERT", 2, 8), (4, "UPDATE", 2, 9), (5, "UPDATE", 3, 4)],
        [(2, "UPDATE", 2, 5), (6, "INSERT", 2, 3), (4, "UPDATE", 2, 9), (7, "UPDATE", 2, 2), (8, "DELETE", 1, 9)],
        [(9, "INSERT", 2, 7), (10, "INSERT", 3, 1), (5, "UPDATE", 3, 4), (6, "INSERT", 2, 3)],
    ]
    moves = []
    for rows in batches:
        feed = spark.createDataFrame(rows, "change_id long, op string, student_id long, minute int").selectExpr(
            "change_id", "op", "student_id", "'N' AS first_name", "'M' AS last_name", "1 AS class_no", "change_id::int AS marks",
            "timestamp_ntz'2024-01-01 00:00:00' + make_dt_interval(0, 0, minute) AS changed_at",
        )
        feed.coalesce(1).write.mode("append").parquet(f"{tmp_path}/student_changes.parquet")
        got = students_audit_stream(spark, str(tmp_path), checkpoint=f"{tmp_path}/cp", out=f"{tmp_path}/out")
        assert rows_of_spark(got) == rows_of_spark(changes.students_audit_trail(spark, str(tmp_path)))
        stored = spark.read.parquet(f"{tmp_path}/out/audit").filter(F.col("epoch") == len(moves))
        moves.append({(r.change_id, r.n) for r in stored.collect()})
    assert moves == [{(1, 1), (3, 1), (4, 1)}, {(6, 1), (2, 1), (3, -1)}, {(10, 1), (5, 1)}]
