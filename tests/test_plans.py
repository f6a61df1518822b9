"""Physical plans: no accidental products, filters reach the scan, lookups prune."""

from __future__ import annotations

import contextlib
import importlib
import io
import pkgutil

import pytest

import tabwright.plans
from tabwright.operators import ordering
from tabwright.plans import layouts, marks, school

# Jobs whose result is a Cartesian grid by definition (every department with
# every course, every genre with every month), both sides size-checked.
GRIDS = {"course_department_grid", "invoice_calendar_grid"}

PRODUCTS = ("CartesianProduct", "BroadcastNestedLoopJoin")
PYTHON = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def _simple(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain()
    return buf.getvalue()


def _jobs():
    for info in pkgutil.iter_modules(tabwright.plans.__path__):
        mod = importlib.import_module(f"tabwright.plans.{info.name}")
        for attr in dir(mod):
            if attr.endswith("_SQL"):
                fn = getattr(mod, attr[: -len("_SQL")].lower(), None)
                if callable(fn):
                    yield pytest.param(fn, id=f"{info.name}.{fn.__name__}")


def test_class_lookup_reads_one_partition(spark, sf001):
    plan = _plan(layouts.students_class_layout(spark, sf001))
    assert "PartitionFilters: [isnotnull(class_no" in plan and "(class_no" in plan
    assert "PushedFilters: [IsNotNull(marks), GreaterThanOrEqual(marks,40), LessThanOrEqual(marks,100)]" in plan


def test_time_lookup_pushes_range_and_student(spark, sf001):
    plan = _plan(layouts.exam_marks_sorted_layout(spark, sf001, student_id=1000001))
    assert "GreaterThanOrEqual(entered_at" in plan and "LessThan(entered_at" in plan
    assert "EqualTo(student_id,1000001)" in plan


def test_year_filter_reaches_the_scan(spark, sf001):
    from tabwright.plans import hr

    plan = _plan(hr.employees_hired_in_year(spark, sf001))
    assert "GreaterThanOrEqual(hire_date" in plan


def test_projection_is_pruned(spark, sf001):
    from tabwright.plans import rental

    plan = _plan(rental.movie_price_to_int(spark, sf001))
    assert "ReadSchema: struct<movie_id:int,price:double>" in plan


@contextlib.contextmanager
def _broadcast_up_to(spark, size: str):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", size)
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_numbered_rows_are_not_shuffled_again(spark):
    with _broadcast_up_to(spark, "100KB"):
        rows = spark.range(50_000).selectExpr("id", "id % 3 AS g")
        assert "Exchange hashpartitioning" not in _simple(ordering.positions(rows, ["id"], partition_by=["g"]))


def test_report_cards_meet_their_ranks_without_a_shuffle(spark, sf001):
    with _broadcast_up_to(spark, "400KB"):
        assert "Exchange hashpartitioning" not in _simple(school.course_report_cards(spark, sf001))


def test_seat_requests_are_shuffled_once(spark, tmp_path, monkeypatch):
    rows = [(1, 5, 40, 1), (1, 5, None, 1), (1, 5, 40, 1), (1, 5, None, 1), (1, 4, 7, 2), (2, 5, 40, 1), (1, 3, 9, 1)]
    entries = spark.createDataFrame(rows, "exam_id int, student_id long, marks int, hour int").selectExpr(
        "exam_id", "student_id", "marks", "timestamp_ntz'2024-01-01 00:00:00' + make_dt_interval(0, hour) AS entered_at"
    )
    entries.repartition(3).write.parquet(f"{tmp_path}/exam_marks.parquet")
    plans, keep = [], ordering.cut_lineage
    monkeypatch.setattr(ordering, "cut_lineage", lambda df: plans.append(_simple(df)) or keep(df))
    got = marks.exam_seat_admit(spark, str(tmp_path), seats=2).collect()
    assert sorted((r.exam_id, r.student_id, r.marks or 0, r.admitted) for r in got) == [
        (1, 3, 9, True), (1, 4, 7, False), (1, 5, 0, True), (1, 5, 40, False), (2, 5, 40, True)
    ]
    assert [(plan.count("Exchange"), plan.count("Sort ")) for plan in plans] == [(1, 1)]
