"""Stored layouts that make lookups skip data, and a typed catalog of the raw tables.

- exam marks are range-partitioned and sorted by ``entered_at``, so each
  file and row group covers a narrow time span and a time-range lookup
  reads only the row groups whose min/max statistics overlap it; a
  parquet bloom filter on ``student_id`` lets a student lookup skip row
  groups that cannot hold the student.
- students are written partitioned by ``class_no`` and sorted by marks
  inside each file, so a class lookup lists one folder and a marks range
  is answered from row-group statistics.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.operators.tables import write_interleaved
from tabwright.sources.tables import RAW_TABLES, read_table
from tabwright.storage import new_location


def _exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path).schema
    except AnalysisException:
        return False
    return True


def write_time_layout(marks: DataFrame, path: str, files: int | None = None) -> None:
    """Write marks range-partitioned and sorted by entry time, with a student bloom filter."""
    n = files or marks.sparkSession.sparkContext.defaultParallelism
    (
        marks.repartitionByRange(n, "entered_at")
        .sortWithinPartitions("entered_at", "student_id")
        .write.option("parquet.bloom.filter.enabled#student_id", "true")
        .parquet(path)
    )


def exam_marks_sorted_layout(
    spark: SparkSession,
    root: str,
    lo: str | dt.datetime = "2024-03-01",
    hi: str | dt.datetime = "2024-04-01",
    student_id: int | None = None,
    layout: str | None = None,
) -> DataFrame:
    """Marks with ``lo <= entered_at < hi`` (and one student if given), read from the time layout.

    The layout is written once: a ``layout`` path that already holds it
    is reused, otherwise it is written there (or to a fresh location).
    """
    marks = read_table(spark, root, "exam_marks")
    path = layout or new_location(spark, "layouts", "exam_marks_by_time")
    if not _exists(spark, path):
        write_time_layout(marks, path)
    stored = spark.read.schema(marks.schema).parquet(path)
    cond = (F.col("entered_at") >= F.lit(str(lo)).cast("timestamp_ntz")) & (
        F.col("entered_at") < F.lit(str(hi)).cast("timestamp_ntz")
    )
    if student_id is not None:
        cond = cond & (F.col("student_id") == F.lit(student_id).cast("bigint"))
    return stored.filter(cond)


EXAM_MARKS_SORTED_LAYOUT_SQL = """
SELECT * FROM exam_marks WHERE entered_at >= TIMESTAMP '2024-03-01' AND entered_at < TIMESTAMP '2024-04-01'
"""


def write_class_layout(students: DataFrame, path: str, files: int | None = None) -> None:
    """Write students partitioned by class and sorted by marks inside each file.

    The range exchange on (class_no, marks) spreads a large class over
    several tasks instead of giving each class one task.
    """
    n = files or students.sparkSession.sparkContext.defaultParallelism
    (
        students.repartitionByRange(n, "class_no", "marks")
        .sortWithinPartitions("class_no", "marks")
        .write.partitionBy("class_no")
        .parquet(path)
    )


def students_class_layout(
    spark: SparkSession,
    root: str,
    class_no: int = 6,
    lo: int = 40,
    hi: int = 100,
    layout: str | None = None,
) -> DataFrame:
    """Students of one class with ``lo <= marks <= hi``, read from the class layout.

    Only the class's partition folder is listed and read; the marks range
    is pushed to the parquet scan.
    """
    students = read_table(spark, root, "students")
    path = layout or new_location(spark, "layouts", "students_by_class")
    if not _exists(spark, path):
        write_class_layout(students, path)
    stored = spark.read.schema(students.schema).parquet(path)
    picked = stored.filter(
        (F.col("class_no") == class_no) & (F.col("marks") >= lo) & (F.col("marks") <= hi)
    )
    return picked.select(*students.columns)


STUDENTS_CLASS_LAYOUT_SQL = "SELECT * FROM students WHERE class_no = 6 AND marks BETWEEN 40 AND 100"


def _ddl(df: DataFrame) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)


def catalog_create_load(
    spark: SparkSession,
    root: str,
    namespace: str | None = None,
    tables: tuple[str, ...] = RAW_TABLES,
    location: str | None = None,
) -> DataFrame:
    """Create a namespace with one typed table per raw table, load them, add ``note`` to students.

    Tables are created with the raw tables' column names and types and
    loaded with ``INSERT INTO``; the added column is a metadata change,
    so existing files are not rewritten and old rows read NULL in it.
    Returns ``table_name, n_rows, n_columns`` read back from the catalog.
    """
    ns = namespace or "tabwright_" + new_location(spark, "catalog").rsplit("/", 1)[-1][:12]
    base = (location or new_location(spark, "catalog", ns)).rstrip("/")
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS `{ns}`")
    for name in tables:
        src = read_table(spark, root, name)
        spark.sql(f"CREATE TABLE `{ns}`.`{name}` ({_ddl(src)}) USING parquet LOCATION '{base}/{name}'")
        src.write.insertInto(f"`{ns}`.`{name}`")
    if "students" in tables:
        spark.sql(f"ALTER TABLE `{ns}`.`students` ADD COLUMNS (note STRING)")
    parts = []
    for name in tables:
        t = spark.table(f"`{ns}`.`{name}`")
        parts.append(
            t.agg(F.count(F.lit(1)).alias("n_rows")).select(
                F.lit(name).alias("table_name"), "n_rows", F.lit(len(t.columns)).alias("n_columns")
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


CATALOG_CREATE_LOAD_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, COUNT(*) AS n_rows, "
    f"(SELECT COUNT(*) FROM (DESCRIBE {t})) + {1 if t == 'students' else 0} AS n_columns FROM {t}"
    for t in RAW_TABLES
)


def invoices_two_way_layout(
    spark: SparkSession, root: str, movie_from: int = 10, movie_to: int = 12, day_from: str = "2024-03-01", day_to: str = "2024-03-07"
) -> DataFrame:
    """Invoices of some films and those of some days, both read from one layout that skips files either way."""
    invoices = read_table(spark, root, "invoices")
    path = new_location(spark, "layouts", "invoices_two_way")
    write_interleaved(invoices, path, ["movie_id", "issue_date"])
    stored = spark.read.schema(invoices.schema).parquet(path)
    lookup = lambda name, rows: rows.select(F.lit(name).alias("lookup"), *invoices.columns)
    days = F.col("issue_date").between(F.lit(day_from).cast("date"), F.lit(day_to).cast("date"))
    return lookup("movie", stored.filter(F.col("movie_id").between(movie_from, movie_to))).unionByName(lookup("day", stored.filter(days)))


INVOICES_TWO_WAY_LAYOUT_SQL = """
SELECT 'movie' AS lookup, * FROM invoices WHERE movie_id BETWEEN 10 AND 12
UNION ALL
SELECT 'day', * FROM invoices WHERE issue_date BETWEEN DATE '2024-03-01' AND DATE '2024-03-07'
"""
