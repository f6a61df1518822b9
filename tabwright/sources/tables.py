"""Raw tables: one parquet dataset per table below a root folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The raw tables of the school, staff register, rental desk and bank.
RAW_TABLES = (
    "departments", "courses", "exams", "movies", "employees", "renters",
    "invoices", "students", "exam_marks", "student_changes", "accounts", "txn_log",
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """All rows and columns of a raw table; Catalyst prunes what is unused."""
    return spark.read.parquet(table_path(root, name))


def read_tables(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, root, n) for n in names]
