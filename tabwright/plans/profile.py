"""Column profile of a raw table: type and how many values are present or missing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.sources.tables import read_table


def profile(df: DataFrame) -> DataFrame:
    """One row per column in schema order: position, name, type, rows, present, missing.

    All counts come from one aggregate pass (partial per task), then the
    single result row is turned into one row per column.
    """
    fields = df.schema.fields
    counts = df.agg(
        F.count(F.lit(1)).alias("__n"), *[F.count(F.col(f"`{f.name}`")).alias(f"__c{i}") for i, f in enumerate(fields)]
    )
    per_col = F.array(
        *[
            F.struct(
                F.lit(i).alias("position"),
                F.lit(f.name).alias("column_name"),
                F.lit(f.dataType.simpleString()).alias("data_type"),
                F.col(f"__c{i}").alias("n_non_null"),
            )
            for i, f in enumerate(fields)
        ]
    )
    return counts.select(F.col("__n").alias("n_rows"), F.inline(per_col)).select(
        "position",
        "column_name",
        "data_type",
        "n_rows",
        "n_non_null",
        (F.col("n_rows") - F.col("n_non_null")).alias("n_null"),
    )


def table_profile(spark: SparkSession, root: str, table: str = "exam_marks") -> DataFrame:
    """Profile of one raw table."""
    return profile(read_table(spark, root, table))


TABLE_PROFILE_SQL = """
SELECT * FROM (VALUES
  (0, 'exam_id', 'int', (SELECT COUNT(*) FROM exam_marks), (SELECT COUNT(exam_id) FROM exam_marks)),
  (1, 'student_id', 'bigint', (SELECT COUNT(*) FROM exam_marks), (SELECT COUNT(student_id) FROM exam_marks)),
  (2, 'marks', 'int', (SELECT COUNT(*) FROM exam_marks), (SELECT COUNT(marks) FROM exam_marks)),
  (3, 'entered_at', 'timestamp_ntz', (SELECT COUNT(*) FROM exam_marks), (SELECT COUNT(entered_at) FROM exam_marks))
) t(position, column_name, data_type, n_rows, n_non_null)
""".strip()

TABLE_PROFILE_SQL = f"SELECT *, n_rows - n_non_null AS n_null FROM ({TABLE_PROFILE_SQL})"
