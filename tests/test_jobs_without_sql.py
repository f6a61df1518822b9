"""Jobs without an SQL statement of their result, checked against plain-Python versions.

Each test collects the small sf0.01 table, computes the expected rows in
Python from the job's stated rule, and compares.
"""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from collections import defaultdict

import regex

from tabwright.plans import marks, matrix, rental, school
from tabwright.sources.tables import read_table
from tabwright.storage import current_version

_WS = r"\p{White_Space}"


def _strip(s):
    return None if s is None else regex.sub(rf"^{_WS}+|{_WS}+$", "", s)


def test_renter_contact_tidy(spark, sf001):
    got = {r.renter_id: (r.name_clean, r.phone_clean) for r in rental.renter_contact_tidy(spark, sf001).collect()}
    want = {}
    for r in read_table(spark, sf001, "renters").collect():
        name = _strip(r.name)
        if name is not None:
            name = regex.sub(r"\p{L}+", lambda m: m[0][0].upper() + m[0][1:].lower(), name)
        phone = _strip(r.phonenumber)
        if phone is not None and regex.fullmatch(r"[+-]?[0-9]+", phone):
            sign = phone[0] if phone[0] in "+-" else ""
            digits = phone[len(sign):]
            phone = sign + digits.rjust(10, "0")
        want[r.renter_id] = (name, phone)
    assert got == want


def test_renter_name_tokens(spark, sf001):
    got = {r.renter_id: (r.first_word, r.last_word, r.last_length) for r in rental.renter_name_tokens(spark, sf001).collect()}
    want = {}
    for r in read_table(spark, sf001, "renters").collect():
        if r.name is None:
            want[r.renter_id] = (None, None, None)
            continue
        words = regex.findall(r"[^\p{White_Space}]+", r.name)
        want[r.renter_id] = (words[0], words[-1], len(words[-1])) if words else (None, None, 0)
    assert got == want


def test_approx_percentiles_within_rank_error(spark, sf001):
    e = 0.01
    per_exam = defaultdict(list)
    for r in read_table(spark, sf001, "exam_marks").filter("marks IS NOT NULL").collect():
        per_exam[r.exam_id].append(r.marks)
    for v in per_exam.values():
        v.sort()
    got = marks.marks_approx_percentiles(spark, sf001).collect()
    assert {(r.exam_id, r.q) for r in got} == {(x, q) for x in per_exam for q in (50.0, 90.0)}
    for r in got:
        vals = per_exam[r.exam_id]
        n = len(vals)
        below, at_or_below = bisect_left(vals, r.value), bisect_right(vals, r.value)
        assert r.value in vals
        assert below <= (r.q / 100 + e) * n + 1e-9
        assert at_or_below >= (r.q / 100 - e) * n - 1e-9


def test_students_sample_size_and_repeatability(spark, sf001):
    f = 0.1
    n = read_table(spark, sf001, "students").count()
    kept = school.students_sample(spark, sf001, fraction=f, seed=42)
    rows = {r.student_id: r.u for r in kept.collect()}
    assert abs(len(rows) - n * f) <= 4 * math.sqrt(n * f * (1 - f))
    assert all(0.0 <= u < f for u in rows.values())
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
        again = {r.student_id: r.u for r in school.students_sample(spark, sf001, fraction=f, seed=42).collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert again == rows
    every = [r.u for r in school.students_sample(spark, sf001, fraction=1.0).collect()]
    assert len(every) == n
    assert abs(sum(every) / n - 0.5) < 0.05
    tenths = [0] * 10
    for u in every:
        tenths[int(u * 10)] += 1
    assert all(abs(c - n / 10) <= 5 * math.sqrt(n * 0.09) for c in tenths)


def _grid(spark, root):
    cells = [(r.student_id, r.exam_id, r.marks) for r in marks.exam_marks_latest(spark, root).collect()]
    students = sorted({s for s, _, _ in cells})
    exams = sorted({e for _, e, _ in cells})
    row = {s: i for i, s in enumerate(students)}
    col = {e: j for j, e in enumerate(exams)}
    return cells, row, col, len(exams)


def test_matrix_reshape_row_major(spark, sf001):
    cells, row, col, width = _grid(spark, sf001)
    want = set()
    for s, e, v in cells:
        k = row[s] * width + col[e]
        want.add((k // 4, k % 4, v, s, e))
    got = {(r.i, r.j, r.v, r.student_id, r.exam_id) for r in matrix.marks_matrix_reshape(spark, sf001).collect()}
    assert got == want


def test_matrix_diagonal_gap_per_block(spark, sf001):
    cells, row, col, _ = _grid(spark, sf001)
    sums: dict[tuple[int, int], list[int]] = {}
    for s, e, v in cells:
        r, c = row[s], col[e]
        b = (r // 4, c // 4)
        sums.setdefault(b, [0, 0])
        if r % 4 == c % 4:
            sums[b][0] += v or 0
        if r % 4 + c % 4 == 3:
            sums[b][1] += v or 0
    want = {(b[0], b[1], m, a, abs(m - a)) for b, (m, a) in sums.items()}
    got = {
        (r.block_row, r.block_col, r.main_sum, r.anti_sum, r.gap)
        for r in matrix.marks_matrix_diagonal_gap(spark, sf001).collect()
    }
    assert got == want


def test_purge_deletes_idle_renters_with_their_invoices(spark, sf001):
    audit = rental.renter_retention_purge(spark, sf001)
    assert audit.select("source", "row_id").distinct().count() == audit.count() > 0 == audit.filter("deleted_at is null").count()
    renters, invoices = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("renters", "invoices"))
    kept = {r[0] for r in invoices.filter("issue_date >= '2024-01-01' or return_date is null").select("renter_id").collect()}
    gone = {r[0] for r in renters.select("renter_id").collect()} - kept
    assert {r.row_id for r in audit.filter("source = 'renters'").collect()} == gone
    want = {r.inv_no for r in invoices.collect() if r.renter_id in gone}
    assert {r.row_id for r in audit.filter("source = 'invoices'").collect()} == want
    left = current_version(spark, "invoices")
    assert left.count() + len(want) == invoices.count() and not {r.renter_id for r in left.collect()} & gone
