"""The student change feed as a stream: students state, audit and class counts.

Whether a change applies depends on its student's earliest INSERT, which
may arrive later than the change itself. So a summary of every student
(earliest INSERT, latest UPDATE) is kept between batches. A micro-batch
merges its arrivals into the summaries of the students it touches, and
writes their new rows. To the audit it adds each newly applied change
once. When an earlier INSERT arrives late, it also adds the UPDATEs that
had been refused for want of it, and takes back the later INSERT.

Arrivals are stored in buckets of student ids. A batch looks there for
redelivered copies, and for refused UPDATEs of late students. All output is
stored under the batch id and replaced if the batch is retried, so late
and redelivered rows give exactly the batch job's result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType, TimestampNTZType

from tabwright.plans.changes import (
    apply_summary,
    audit_rows,
    class_counts,
    decide_changes,
    dedup_changes,
    merge_summaries,
    summarize_changes,
)
from tabwright.sources.tables import read_table
from tabwright.streaming.epochs import EpochStore, run_to_end, table_stream

AUDIT_SCHEMA = StructType(
    [
        StructField("change_id", LongType()),
        StructField("student_id", LongType()),
        StructField("action", StringType()),
        StructField("changed_at", TimestampNTZType()),
    ]
)

# Stored audit rows are added (1) or taken back (-1).
_AUDIT_MOVES = StructType([*AUDIT_SCHEMA.fields, StructField("n", IntegerType())])

_TOUCHED = StructType([StructField("student_id", LongType())])

# Stored arrivals are split into this many buckets of student ids, so a
# batch reads only the buckets of the students it touches.
BUCKETS = 64


def _bucket(col: str = "student_id"):
    return F.pmod(F.xxhash64(F.col(col)), F.lit(BUCKETS)).cast("int")


def _latest(store: EpochStore, table: str, schema: StructType, last: int) -> DataFrame:
    """Rows of ``table`` from the latest batch that touched each student."""
    touched = store.read_all("touched", _TOUCHED).filter(F.col("epoch") <= last)
    newest = touched.groupBy("student_id").agg(F.max("epoch").alias("__last")).withColumnRenamed(
        "student_id", "__sid"
    )
    rows = store.read_all(table, schema).filter(F.col("epoch") <= last)
    cond = (F.col("student_id") == F.col("__sid")) & (F.col("epoch") == F.col("__last"))
    return rows.join(newest, cond, "left_semi").select(*schema.fieldNames())


def _audit_moves(arrived: DataFrame, stored: DataFrame, students: DataFrame, before: DataFrame, summary: DataFrame) -> DataFrame:
    """Audit rows to add or take back for a batch of changes.

    ``stored`` holds the changes of earlier batches; ``before`` and
    ``summary`` sum up the students concerned without and with this batch.
    """
    known = stored.select(F.col("change_id").alias("__known"))
    fresh = arrived.join(known, F.col("change_id").eqNullSafe(F.col("__known")), "left_anti")
    order = lambda s: F.struct(f"{s}.changed_at", f"{s}.change_id")
    moved = (
        summary.select("student_id", F.col("first_insert").alias("now"))
        .join(before.select("student_id", F.col("first_insert").alias("was")), "student_id")
        .filter(F.col("now").isNotNull() & (F.col("was").isNull() | (order("now") < order("was"))))
        .join(students, "student_id", "left_anti")
    )
    me = F.struct("changed_at", "change_id")
    waited = (
        stored.filter(F.col("op") == "UPDATE")
        .join(moved, "student_id")
        .filter((me > order("now")) & (F.col("was").isNull() | (me < order("was"))))
        .select("change_id", "student_id", F.col("op").alias("action"), "changed_at")
        .distinct()
    )
    replaced = moved.filter(F.col("was").isNotNull()).select(
        "was.change_id", "student_id", F.lit("INSERT").alias("action"), "was.changed_at"
    )
    added = audit_rows(decide_changes(students, fresh, summary)).unionByName(waited)
    return added.withColumn("n", F.lit(1)).unionByName(replaced.withColumn("n", F.lit(-1)))


def _current_audit(spark: SparkSession, store: EpochStore, last: int | None) -> DataFrame:
    """Audit rows that stand after batch ``last``."""
    if last is None:
        return spark.createDataFrame([], AUDIT_SCHEMA)
    moves = store.read_all("audit", _AUDIT_MOVES).filter(F.col("epoch") <= last)
    return moves.groupBy(*AUDIT_SCHEMA.fieldNames()).agg(F.sum("n").alias("n")).filter("n > 0").drop("n")


def _run(
    spark: SparkSession,
    root: str,
    store: EpochStore,
    checkpoint: str | None,
    source_root: str | None,
    max_files: int | None,
    with_counts: bool = False,
) -> int | None:
    students = read_table(spark, root, "students")
    raw_schema = read_table(spark, source_root or root, "student_changes").schema
    counts_schema = class_counts(students).schema

    stored_schema = StructType(list(raw_schema.fields) + [StructField("bucket", IntegerType())])

    summary_schema = summarize_changes(read_table(spark, source_root or root, "student_changes")).schema

    def handle(batch: DataFrame, epoch: int) -> None:
        store.write(dedup_changes(batch).withColumn("bucket", _bucket()), "changes", epoch, ["bucket"])
        changes = store.read_all("changes", stored_schema)
        arrived = changes.filter(F.col("epoch") == epoch)
        # At most BUCKETS numbers.
        buckets = [r[0] for r in arrived.select("bucket").distinct().collect()]
        stored = changes.filter((F.col("epoch") < epoch) & F.col("bucket").isin(buckets)).drop("epoch", "bucket")
        arrived = arrived.drop("epoch", "bucket")
        store.write(arrived.select("student_id").distinct(), "touched", epoch)
        touched = store.read("touched", epoch, _TOUCHED)
        prev = store.last_epoch(before=epoch)
        if prev is None:
            before = spark.createDataFrame([], summary_schema)
        else:
            before = _latest(store, "summary", summary_schema, prev).join(touched, "student_id", "left_semi")
        store.write(merge_summaries(before, summarize_changes(arrived)), "summary", epoch)
        summary = store.read("summary", epoch, summary_schema)
        base = students.join(touched, "student_id", "left_semi")
        store.write(apply_summary(base, summary), "students", epoch)
        store.write(_audit_moves(arrived, stored, base, before, summary), "audit", epoch)
        if with_counts:
            store.write(_next_counts(epoch), "class_summary", epoch)
        store.commit(epoch)

    def _next_counts(epoch: int) -> DataFrame:
        """Previous batch's counts plus this batch's moves: +1 new class, -1 previous class."""
        prev = store.last_epoch(before=epoch)
        touched = store.read("touched", epoch, _TOUCHED)
        now = store.read("students", epoch, students.schema).select("class_no", F.lit(1).alias("d"))
        if prev is None:
            before = students.join(touched, "student_id", "left_semi")
            prev_counts = class_counts(students)
        else:
            seen = store.read_all("touched", _TOUCHED).filter(F.col("epoch") <= prev).select("student_id").distinct()
            fresh = touched.join(seen, "student_id", "left_anti")
            before = students.join(fresh, "student_id", "left_semi").unionByName(
                _latest(store, "students", students.schema, prev).join(touched, "student_id", "left_semi")
            )
            prev_counts = store.read("class_summary", prev, counts_schema)
        moves = now.unionByName(before.select("class_no", F.lit(-1).alias("d")))
        both = prev_counts.select("class_no", F.col("total").alias("d")).unionByName(moves)
        return both.groupBy("class_no").agg(F.sum("d").cast("bigint").alias("total")).filter(F.col("total") > 0)

    stream = table_stream(spark, source_root or root, "student_changes", max_files)
    run_to_end(stream, handle, checkpoint or store.path("_checkpoint"))
    return store.last_epoch()


def current_students(spark: SparkSession, root: str, store: EpochStore, last: int | None) -> DataFrame:
    """Students as of the latest finished batch: untouched rows plus each touched student's latest row."""
    students = read_table(spark, root, "students")
    if last is None:
        return students
    touched = store.read_all("touched", _TOUCHED).filter(F.col("epoch") <= last).select("student_id").distinct()
    untouched = students.join(touched, "student_id", "left_anti")
    return untouched.unionByName(_latest(store, "students", students.schema, last))


def student_changes_stream(
    spark: SparkSession,
    root: str,
    checkpoint: str | None = None,
    out: str | None = None,
    source_root: str | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Keep students and its audit current from the change feed; return the latest state.

    ``source_root`` is where the feed arrives (default ``root``).
    Restarting with the same ``checkpoint`` and ``out`` resumes after the
    last finished batch.
    """
    store = EpochStore(spark, out, "student_changes")
    last = _run(spark, root, store, checkpoint, source_root, max_files)
    return current_students(spark, root, store, last)


def student_changes_stream_audit(spark: SparkSession, out: str) -> DataFrame:
    """Audit rows of every applied change, as of the latest finished batch stored below ``out``."""
    store = EpochStore(spark, out, "student_changes")
    return _current_audit(spark, store, store.last_epoch())


def class_summary_stream(
    spark: SparkSession,
    root: str,
    checkpoint: str | None = None,
    out: str | None = None,
    source_root: str | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Per-class student counts kept current while the change feed streams in.

    Each batch stores the counts after its changes: the previous batch's
    counts, plus one for each touched student's class now and minus one
    for its class before the batch.
    """
    store = EpochStore(spark, out, "class_summary")
    last = _run(spark, root, store, checkpoint, source_root, max_files, with_counts=True)
    students = read_table(spark, root, "students")
    if last is None:
        return class_counts(students)
    return store.read("class_summary", last, class_counts(students).schema)


def students_audit_stream(
    spark: SparkSession,
    root: str,
    checkpoint: str | None = None,
    out: str | None = None,
    source_root: str | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Audit rows of every applied change, put right when late rows change which earlier ones were applied.

    Each batch stores only the audit rows that it adds or takes back.
    """
    store = EpochStore(spark, out, "student_changes")
    return _current_audit(spark, store, _run(spark, root, store, checkpoint, source_root, max_files))
