"""Timestamps without a zone give the same results whatever the session's zone is."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tabwright.functions.dates import clock12
from tabwright.functions.text import is_digits
from tabwright.plans import bank, changes, hr, rental
from tabwright.storage import current_version


@pytest.fixture(params=["UTC", "Europe/Berlin"])
def zone(spark, request):
    spark.conf.set("spark.sql.session.timeZone", request.param)
    yield request.param
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_balances_over_a_clock_change(spark, zone):
    day = dt.datetime(2024, 3, 31)
    rows = [(1, 0, 7, 10, day.replace(hour=2, minute=30)), (2, 0, 7, 100, day.replace(hour=3, minute=10)), (3, 0, 7, -115, day.replace(hour=3, minute=20))]
    legs = spark.createDataFrame(rows, "txn_id long, seq int, account_id long, delta long, logged_at timestamp_ntz")
    opening = spark.createDataFrame([(7, 5)], "account_id long, opening long")
    run = {r.txn_id: r.balance_after for r in bank.running_balance(legs, opening).collect()}
    assert run == {1: 15, 2: 115, 3: 0}
    assert all(r.accepted for r in bank.guarded_withdrawals(legs, opening).collect())


def test_clock_text(spark, zone):
    times = [dt.datetime(2024, 3, 31, 2, 30, 5), dt.datetime(2024, 1, 1, 0, 0), dt.datetime(2024, 1, 1, 12, 59, 59)]
    df = spark.createDataFrame([(t,) for t in times], "t timestamp_ntz")
    assert [r[0] for r in df.select(clock12("t")).collect()] == ["02:30:05AM", "12:00:00AM", "12:59:59PM"]


def test_text_rules_take_characters_as_they_are(spark, tmp_path):
    df = spark.createDataFrame([("12",), ("½",), ("12\n",)], "t string")
    assert [r[0] for r in df.select(is_digits("t")).collect()] == [True, False, False]
    spark.createDataFrame([(1, "a\\bc", "x")], "renter_id long, name string, address string").write.parquet(f"{tmp_path}/renters.parquet")
    assert rental.renter_name_patterns(spark, str(tmp_path), "A\\b%").count() == 1
    spark.createDataFrame([(1, "İna"), (2, "ina")], "emp_id long, emp_name string").write.parquet(f"{tmp_path}/employees.parquet")
    assert [r.emp_id for r in hr.employee_name_filters(spark, str(tmp_path), "i", "a").collect()] == [2]


def test_quarantine_and_clean_rows_give_back_the_feed(spark, odd):
    changes.student_changes_quarantine(spark, odd)
    feed = spark.read.parquet(f"{odd}/student_changes.parquet")
    apart = current_version(spark, "student_changes_quarantine").drop("rules").select(feed.columns)
    whole = apart.unionByName(current_version(spark, "student_changes_clean"))
    assert whole.exceptAll(feed).isEmpty() and feed.exceptAll(whole).isEmpty()


def test_staging_takes_inserts(spark, sf0001):
    staged = changes.class_staging_table(spark, sf0001, rows=[(-1, "made up", 5)], view="staged_test")
    before = staged.count()
    spark.sql("INSERT INTO staged_test VALUES (-2, 'made up too', 6)")
    assert spark.table("staged_test").count() == before + 1
    assert spark.table("staged_test").filter(F.col("id") == -1).count() == 1
