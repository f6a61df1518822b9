"""Where jobs write: below the session's checkpoint folder, never over an earlier version."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from tabwright.storage import append_rows, appended_rows, current_version, local_path, new_location, shared_root, store, write_version


def test_locations_follow_the_session_setting(spark):
    root = spark.conf.get("spark.checkpoint.dir")
    assert shared_root(spark) == root.rstrip("/")
    a, b = new_location(spark, "tables", "x"), new_location(spark, "tables", "x")
    assert a != b and a.startswith(root.rstrip("/") + "/tabwright/tables/x/")


def test_versions_are_new_folders(spark):
    df = spark.range(3)
    first = write_version(df, "versions_test")
    second = write_version(df.filter("id > 0"), "versions_test")
    assert first.count() == 3 and second.count() == 2
    assert set(first.inputFiles()).isdisjoint(second.inputFiles())


def test_append_rows_adds_to_a_given_table(spark):
    path = new_location(spark, "tables", "audit_test")
    append_rows(spark.range(2), "audit_test", path)
    assert append_rows(spark.range(3), "audit_test", path).count() == 5


def test_a_used_location_is_refused(spark):
    path = new_location(spark, "tables", "once")
    spark.range(1).write.parquet(path)
    with pytest.raises(Exception):
        spark.range(1).write.mode("errorifexists").parquet(path)


def test_stored_rows_are_read_back_with_their_schema(spark):
    df = spark.createDataFrame([(1, None), (None, "a")], "n long, s string")
    back = store(df, "store_test")
    assert back.schema == df.schema and sorted(back.collect(), key=str) == sorted(df.collect(), key=str)
    assert all("/scratch/store_test/" in f for f in back.inputFiles())


def test_the_last_complete_version_is_the_current_one(spark):
    assert current_version(spark, "current_test") is None
    write_version(spark.range(3), "current_test")
    write_version(spark.range(5), "current_test")
    spark.range(9).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(new_location(spark, "tables", "current_test"))
    assert current_version(spark, "current_test").count() == 5


def test_calls_without_a_path_append_to_one_table(spark):
    assert append_rows(spark.range(2), "appended_test").count() == 2
    assert append_rows(spark.range(3), "appended_test").count() == 3
    assert appended_rows(spark, "appended_test").count() == 5


def test_large_rows_are_stored_in_small_row_groups(spark):
    wide = spark.range(24, numPartitions=1).selectExpr("id", "transform(sequence(1, 500000), x -> hash(x, id)) AS places")
    back = store(wide, "large_rows_test", large_rows=True)
    groups = [pq.ParquetFile(local_path(f)).metadata for f in back.inputFiles()]
    assert max(g.row_group(i).num_rows for g in groups for i in range(g.num_row_groups)) <= 8
    assert back.selectExpr("count(*)", "sum(size(places))").first() == (24, 12_000_000)
