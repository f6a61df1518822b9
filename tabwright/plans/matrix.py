"""The exam marks as a student-by-exam matrix, kept in long form.

A matrix here is a table of cells ``(row, column, value)``: the
student-by-exam matrix has one row per student and one column per exam,
and a cell holds the student's current mark for that exam. Nothing is
ever densified: operations on rows (sorting a row, transposing) group by
the row key, and positions of rows and columns come from the
range-partitioned ``positions`` operator, so the number of students can
grow without any step holding the matrix in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabwright.operators.ordering import positions
from tabwright.plans.marks import latest_marks
from tabwright.sources.tables import read_table


def _cells(spark: SparkSession, root: str) -> DataFrame:
    return latest_marks(read_table(spark, root, "exam_marks"))


def marks_matrix_shape(spark: SparkSession, root: str) -> DataFrame:
    """Rows (students), columns (exams), cells and filled cells of the marks matrix."""
    pairs = read_table(spark, root, "exam_marks").select("student_id", "exam_id").distinct()
    counts = pairs.agg(
        F.count_distinct("student_id").alias("n_rows"),
        F.count_distinct("exam_id").alias("n_cols"),
        F.count(F.lit(1)).alias("n_filled"),
    )
    return counts.select(
        "n_rows",
        "n_cols",
        (F.col("n_rows") * F.col("n_cols")).alias("n_cells"),
        "n_filled",
        F.lit("int").alias("element_type"),
    )


MARKS_MATRIX_SHAPE_SQL = """
SELECT COUNT(DISTINCT student_id) AS n_rows, COUNT(DISTINCT exam_id) AS n_cols,
       COUNT(DISTINCT student_id) * COUNT(DISTINCT exam_id) AS n_cells,
       (SELECT COUNT(*) FROM (SELECT DISTINCT student_id, exam_id FROM exam_marks)) AS n_filled,
       'int' AS element_type
FROM exam_marks
"""


def marks_matrix_transpose(spark: SparkSession, root: str) -> DataFrame:
    """The current marks matrix with axes swapped: i = exam, j = student."""
    return _cells(spark, root).select(
        F.col("exam_id").cast("bigint").alias("i"), F.col("student_id").alias("j"), F.col("marks").alias("v")
    )


MARKS_MATRIX_TRANSPOSE_SQL = """
SELECT CAST(exam_id AS BIGINT) AS i, student_id AS j, marks AS v FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY exam_id, student_id ORDER BY entered_at DESC, marks DESC NULLS LAST) AS rn
  FROM exam_marks) WHERE rn = 1
"""


def marks_matrix_row_sort(spark: SparkSession, root: str) -> DataFrame:
    """Each student's current marks in ascending order, with the exam each came from.

    A row has at most one cell per exam, so the window per student is
    bounded by the number of exams.
    """
    cells = _cells(spark, root).filter(F.col("marks").isNotNull())
    w = Window.partitionBy("student_id").orderBy(F.col("marks").asc(), F.col("exam_id").asc())
    return cells.select(
        "student_id", (F.row_number().over(w) - 1).cast("int").alias("rank"), "exam_id", "marks"
    )


MARKS_MATRIX_ROW_SORT_SQL = """
SELECT student_id, CAST(ROW_NUMBER() OVER (PARTITION BY student_id ORDER BY marks, exam_id) - 1 AS INTEGER) AS rank,
       exam_id, marks FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY exam_id, student_id ORDER BY entered_at DESC, marks DESC NULLS LAST) AS rn
  FROM exam_marks) WHERE rn = 1 AND marks IS NOT NULL
"""


def _indexed_cells(spark: SparkSession, root: str) -> DataFrame:
    """Current cells with 0-based row index ``r`` (student) and column index ``c`` (exam)."""
    cells = _cells(spark, root)
    rows = positions(cells.select("student_id").distinct(), ["student_id"], name="r", start=0)
    cols = positions(cells.select("exam_id").distinct(), ["exam_id"], name="c", start=0)
    return cells.join(rows, "student_id").join(cols, "exam_id")


def marks_matrix_reshape(spark: SparkSession, root: str, columns: int = 4) -> DataFrame:
    """The current marks matrix read in row-major order and laid out ``columns`` wide.

    The matrix is the student-by-exam grid in id order; cell ``(r, c)``
    has linear position ``r * n_cols + c`` and lands at ``(k div columns,
    k mod columns)``. Only filled cells are emitted, so the grid is never
    densified; a last row shorter than ``columns`` stays short.
    """
    cells = _indexed_cells(spark, root)
    width = cells.select("exam_id").distinct().count()
    k = F.col("r") * F.lit(width) + F.col("c")
    return cells.select(
        (k / F.lit(columns)).cast("bigint").alias("i"),
        (k % F.lit(columns)).cast("bigint").alias("j"),
        F.col("marks").alias("v"),
        "student_id",
        "exam_id",
    )


def marks_matrix_diagonal_gap(spark: SparkSession, root: str, size: int = 4) -> DataFrame:
    """Per square ``size`` x ``size`` block of the marks matrix, the gap between its diagonal sums.

    The student-by-exam grid in id order is cut into square blocks; per
    block the main diagonal sum, the anti-diagonal sum and their absolute
    difference. Unfilled cells and NULL marks count as 0. One row per
    block holding at least one filled cell.
    """
    cells = _indexed_cells(spark, root)
    r, c = F.col("r") % size, F.col("c") % size
    v = F.coalesce(F.col("marks"), F.lit(0)).cast("bigint")
    blocks = cells.groupBy(
        (F.col("r") / size).cast("bigint").alias("block_row"), (F.col("c") / size).cast("bigint").alias("block_col")
    ).agg(
        F.sum(F.when(r == c, v).otherwise(0)).alias("main_sum"),
        F.sum(F.when(r + c == size - 1, v).otherwise(0)).alias("anti_sum"),
    )
    return blocks.withColumn("gap", F.abs(F.col("main_sum") - F.col("anti_sum")))
