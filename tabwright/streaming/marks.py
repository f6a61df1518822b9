"""Exam marks ingested as a stream under the insert rules, with an audit row per stored row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.plans.changes import insert_marks
from tabwright.streaming.epochs import EpochStore, table_stream
from tabwright.streaming.generic import stream_ingest_rules


def stored_marks(rows: DataFrame) -> DataFrame:
    """Rows as stored: marks NULL or below 0 become 0, above 100 become 100."""
    return rows.select(
        "exam_id", "student_id", insert_marks(F.col("marks")).cast("int").alias("marks"), "entered_at"
    )


def exam_marks_stream_ingest(
    spark: SparkSession,
    root: str,
    checkpoint: str | None = None,
    out: str | None = None,
    source_root: str | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Store arriving marks once per batch with an audit row each; return the stored table.

    Repeated input rows are stored repeatedly. Each batch replaces any
    partial earlier attempt of itself, so a restart from the checkpoint
    neither loses nor duplicates rows.
    """
    store = EpochStore(spark, out, "exam_marks_ingest")
    stream = table_stream(spark, source_root or root, "exam_marks", max_files)
    return stream_ingest_rules(stream, stored_marks, ["exam_id", "student_id"], store, checkpoint)
