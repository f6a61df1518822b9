"""Student change feed: validation, apply with insert/update/delete rules, audit.

Rules, in order of ``(changed_at, change_id)`` with each change_id once:
an INSERT is refused when the student already exists, an UPDATE of an
absent student does nothing, and every DELETE is refused. Because no
change ever removes a student, existence only grows, and the final
state of a student depends on just two things: its earliest INSERT and
its latest UPDATE. Both are plain min/max aggregates over the feed, so

- the feed is summarised with partial (map-side) aggregation, and a
  student with very many changes is combined before the shuffle;
- the summary has one row per student and meets ``students`` one to one;
- repeated and late-arriving rows cannot change a min or a max, which is
  what makes the streaming form in ``tabwright.streaming.changes``
  exactly-once without ordering the stream.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from tabwright.functions.dates import minute_number
from tabwright.operators.ordering import head_tail
from tabwright.operators.sequences import Scan, chunked_scan
from tabwright.operators.tables import view_create
from tabwright.operators.versions import store_version, version_changes
from tabwright.sources.tables import read_table
from tabwright.storage import append_rows, new_location, store, write_version

# Statement kinds of the change feed.
CHANGE_OPS = ("INSERT", "UPDATE", "DELETE")

_IMAGE = ("first_name", "last_name", "class_no", "marks")


def dedup_changes(changes: DataFrame) -> DataFrame:
    """Each change_id once.

    Rows with equal change_id are identical copies, so removing repeated
    whole rows keeps one per change as a buffer-free hash aggregate.
    """
    return changes.distinct()


def insert_marks(m: Column) -> Column:
    """Marks as stored by an insert: NULL or negative as 0, above 100 as 100."""
    return F.when(m.isNull() | (m < 0), F.lit(0)).when(m > 100, F.lit(100)).otherwise(m)


def update_marks(m: Column) -> Column:
    """Marks as stored by an update: above 100 as 100; NULL and negative kept."""
    return F.when(m > 100, F.lit(100)).otherwise(m)


def _image(op: str) -> Column:
    """Ordered struct of a change of kind ``op`` (NULL for other kinds)."""
    return F.when(
        F.col("op") == op, F.struct("changed_at", "change_id", *_IMAGE)
    )


def summarize_changes(changes: DataFrame) -> DataFrame:
    """Per student: earliest INSERT and latest UPDATE as ordered structs.

    Min and max ignore repeats and arrival order, so summaries of any
    split of the feed merge with ``merge_summaries``.
    """
    return changes.groupBy("student_id").agg(
        F.min(_image("INSERT")).alias("first_insert"),
        F.max(_image("UPDATE")).alias("last_update"),
    )


def merge_summaries(a: DataFrame, b: DataFrame) -> DataFrame:
    """Combine two summaries of parts of the same feed."""
    return a.unionByName(b).groupBy("student_id").agg(
        F.min("first_insert").alias("first_insert"), F.max("last_update").alias("last_update")
    )


def _order(s: str) -> Column:
    return F.struct(F.col(f"{s}.changed_at"), F.col(f"{s}.change_id"))


def apply_summary(students: DataFrame, summary: DataFrame) -> DataFrame:
    """Next students state from the current one and a change summary.

    An existing student takes its latest UPDATE, if any. A new student
    exists from its earliest INSERT, and takes its latest UPDATE only if
    that comes after the insert. Columns an insert does not carry are
    NULL.
    """
    cols = students.columns
    s = students.withColumn("__exists", F.lit(True))
    j = s.join(summary, "student_id", "full_outer")
    exists = F.coalesce(F.col("__exists"), F.lit(False))
    upd_after_ins = F.col("last_update").isNotNull() & (_order("last_update") > _order("first_insert"))
    use_upd = F.when(exists, F.col("last_update").isNotNull()).otherwise(upd_after_ins)
    new_row = ~exists & F.col("first_insert").isNotNull()

    def pick(c: str) -> Column:
        if c in _IMAGE:
            upd = F.col(f"last_update.{c}")
            ins = F.col(f"first_insert.{c}")
            if c == "marks":
                upd, ins = update_marks(upd), insert_marks(ins)
            return (
                F.when(use_upd, upd).when(new_row, ins).otherwise(F.col(c)).cast(students.schema[c].dataType).alias(c)
            )
        return F.col(c)

    return j.filter(exists | new_row).select(*[pick(c) for c in cols])


def decide_changes(students: DataFrame, changes: DataFrame, summary: DataFrame | None = None) -> DataFrame:
    """Every deduplicated change with ``applied`` and, if refused, ``reason``.

    ``summary`` defaults to the summary of ``changes`` itself; a stream
    passes the summary of everything that has arrived so far.
    """
    if summary is None:
        summary = summarize_changes(changes)
    summary = summary.select("student_id", "first_insert")
    known = students.select("student_id", F.lit(True).alias("__exists"))
    j = changes.join(summary, "student_id", "left").join(known, "student_id", "left")
    exists = F.coalesce(F.col("__exists"), F.lit(False))
    me = F.struct("changed_at", "change_id")
    ins_at = _order("first_insert")
    op = F.col("op")
    applied = (
        F.when(op == "INSERT", ~exists & (me == ins_at))
        .when(op == "UPDATE", exists | (F.col("first_insert").isNotNull() & (me > ins_at)))
        .otherwise(F.lit(False))
    )
    reason = (
        F.when(op == "INSERT", F.lit("existing_key"))
        .when(op == "UPDATE", F.lit("absent_key"))
        .when(op == "DELETE", F.lit("blocked_delete"))
        .otherwise(F.lit("unknown_op"))
    )
    return j.select(*changes.columns, applied.alias("applied"), F.when(~applied, reason).alias("reason"))


def audit_rows(decided: DataFrame) -> DataFrame:
    """One audit row per applied change: who, what action, when."""
    return decided.filter("applied").select(
        "change_id", "student_id", F.col("op").alias("action"), "changed_at"
    )


def _students(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "students")


def _changes(spark: SparkSession, root: str) -> DataFrame:
    return dedup_changes(read_table(spark, root, "student_changes"))


def student_changes_apply(spark: SparkSession, root: str, audit_path: str | None = None) -> DataFrame:
    """Apply the feed; write the next students version, audit rows and refusals."""
    students, changes = _students(spark, root), _changes(spark, root)
    decided = decide_changes(students, changes)
    append_rows(audit_rows(decided), "students_audit", audit_path)
    write_version(decided.filter(~F.col("applied")).select("change_id", "student_id", "op", "reason"), "students_refused")
    return write_version(apply_summary(students, summarize_changes(changes)), "students")


_FEED_SQL = """
WITH c AS (SELECT DISTINCT * FROM student_changes),
ins AS (SELECT student_id, MIN((changed_at, change_id)) AS k FROM c WHERE op = 'INSERT' GROUP BY student_id),
d AS (
  SELECT c.*, s.student_id IS NOT NULL AS ex, ins.k AS ins_k FROM c
  LEFT JOIN ins ON ins.student_id = c.student_id
  LEFT JOIN (SELECT student_id FROM students) s ON s.student_id = c.student_id),
applied AS (
  SELECT * FROM d WHERE (op = 'INSERT' AND NOT ex AND (changed_at, change_id) = ins_k)
                     OR (op = 'UPDATE' AND (ex OR (ins_k IS NOT NULL AND (changed_at, change_id) > ins_k))))
"""

STUDENTS_AUDIT_TRAIL_SQL = _FEED_SQL + "SELECT change_id, student_id, op AS action, changed_at FROM applied"

STUDENT_CHANGES_APPLY_SQL = _FEED_SQL + """,
last AS (SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY student_id ORDER BY changed_at DESC, change_id DESC) AS rn
                        FROM applied) WHERE rn = 1)
SELECT COALESCE(s.student_id, l.student_id) AS student_id,
       CASE WHEN l.student_id IS NOT NULL THEN l.first_name ELSE s.first_name END AS first_name,
       CASE WHEN l.student_id IS NOT NULL THEN l.last_name ELSE s.last_name END AS last_name,
       s.email, s.dob, s.admission_date, s.department_id, s.department_name,
       CASE WHEN l.student_id IS NOT NULL THEN l.class_no ELSE s.class_no END AS class_no,
       CASE WHEN l.student_id IS NULL THEN s.marks
            WHEN l.op = 'INSERT' THEN CASE WHEN l.marks IS NULL OR l.marks < 0 THEN 0 WHEN l.marks > 100 THEN 100 ELSE l.marks END
            ELSE CASE WHEN l.marks > 100 THEN 100 ELSE l.marks END END AS marks
FROM students s FULL OUTER JOIN last l ON s.student_id = l.student_id
"""


def students_audit_trail(spark: SparkSession, root: str, audit_path: str | None = None) -> DataFrame:
    """Audit rows for every applied change, appended to the stored audit table."""
    decided = decide_changes(_students(spark, root), _changes(spark, root))
    return append_rows(audit_rows(decided), "students_audit", audit_path)


def change_violations(changes: DataFrame) -> DataFrame:
    """``(change_id, rule)`` for every rule a raw feed row breaks, each pair once."""
    op = F.col("op")
    copies = changes.groupBy("change_id").agg(F.count(F.lit(1)).alias("__copies"))
    rows = changes.join(copies, "change_id")
    checks = [
        ("unknown_op", ~op.isin(*CHANGE_OPS)),
        ("missing_name", op.isin("INSERT", "UPDATE") & F.col("first_name").isNull()),
        ("marks_range", (F.col("marks") < 0) | (F.col("marks") > 100)),
        ("redelivered", F.col("__copies") > 1),
    ]
    broken = F.array_compact(F.array(*[F.when(c, F.lit(n)) for n, c in checks]))
    return rows.select("change_id", F.explode(broken).alias("rule")).distinct()


def student_changes_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Write rule-breaking feed rows apart from the clean ones; return the broken rules."""
    raw = read_table(spark, root, "student_changes")
    bad = store(change_violations(raw), "student_change_rules")
    rules = bad.groupBy("change_id").agg(F.sort_array(F.collect_set("rule")).alias("rules"))
    write_version(raw.join(rules, "change_id"), "student_changes_quarantine")
    write_version(raw.join(rules, "change_id", "left_anti"), "student_changes_clean")
    return bad


STUDENT_CHANGES_QUARANTINE_SQL = """
SELECT DISTINCT change_id, 'unknown_op' AS rule FROM student_changes WHERE op NOT IN ('INSERT', 'UPDATE', 'DELETE')
UNION SELECT change_id, 'missing_name' FROM student_changes WHERE op IN ('INSERT', 'UPDATE') AND first_name IS NULL
UNION SELECT change_id, 'marks_range' FROM student_changes WHERE marks < 0 OR marks > 100
UNION SELECT change_id, 'redelivered' FROM student_changes GROUP BY change_id HAVING COUNT(*) > 1
"""


def insert_batch_violations(students: DataFrame, batch: DataFrame) -> DataFrame:
    """``(change_id, student_id, violation)`` that block appending the batch."""
    existing = students.select("student_id").distinct().withColumn("__exists", F.lit(True))
    per_key = batch.groupBy("student_id").agg(F.count(F.lit(1)).alias("__n"))
    rows = batch.join(per_key, "student_id").join(existing, "student_id", "left")
    checks = [("existing_key", F.col("__exists").isNotNull()), ("repeated_key", F.col("__n") > 1)]
    broken = F.array_compact(F.array(*[F.when(c, F.lit(n)) for n, c in checks]))
    return rows.select("change_id", "student_id", F.explode(broken).alias("violation"))


def safe_student_insert(spark: SparkSession, root: str) -> DataFrame:
    """Append the feed's inserts to students only if the whole batch is clean.

    The checks run on the whole batch first and are stored; the appended
    table is written as a new version only when they found nothing.
    Returns the stored violations (empty when the batch was appended).
    """
    students = _students(spark, root)
    batch = _changes(spark, root).filter(F.col("op") == "INSERT")
    found = write_version(insert_batch_violations(students, batch), "students_insert_violations")
    if found.isEmpty():
        rows = batch.select(
            "student_id",
            *[
                (insert_marks(F.col(c)) if c == "marks" else F.col(c) if c in _IMAGE else F.lit(None)).cast(
                    students.schema[c].dataType
                ).alias(c)
                for c in students.columns
                if c != "student_id"
            ],
        )
        write_version(students.unionByName(rows), "students")
    return found


SAFE_STUDENT_INSERT_SQL = """
WITH b AS (SELECT DISTINCT * FROM student_changes WHERE op = 'INSERT'),
n AS (SELECT student_id, COUNT(*) AS n FROM b GROUP BY student_id)
SELECT b.change_id, b.student_id, 'existing_key' AS violation FROM b WHERE b.student_id IN (SELECT student_id FROM students)
UNION ALL
SELECT b.change_id, b.student_id, 'repeated_key' FROM b JOIN n ON n.student_id = b.student_id WHERE n.n > 1
"""


def class_counts(students: DataFrame) -> DataFrame:
    """Students per class_no, NULL being its own class."""
    return students.groupBy("class_no").agg(F.count(F.lit(1)).alias("total"))


def class_summary_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Recompute the per-class counts and store them as one new version."""
    return write_version(class_counts(_students(spark, root)), "class_summary")


CLASS_SUMMARY_REFRESH_SQL = "SELECT class_no, COUNT(*) AS total FROM students GROUP BY class_no"


STAGING_SCHEMA = StructType(
    [StructField("id", LongType()), StructField("name", StringType()), StructField("marks", IntegerType())]
)


def class_staging_table(
    spark: SparkSession,
    root: str,
    class_no: int = 6,
    rows: Sequence[tuple[int, str, int]] = (),
    view: str = "class_staging",
) -> DataFrame:
    """A session-scoped table holding literal rows plus one class's students."""
    path = new_location(spark, "staging", view)
    spark.createDataFrame(list(rows), STAGING_SCHEMA).write.parquet(path)
    # A temporary view of files takes inserts and ends with the session.
    spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW `{view}` (id LONG, name STRING, marks INT) USING parquet OPTIONS (path '{path}')")
    picked = _students(spark, root).filter(F.col("class_no") == class_no).select(
        F.col("student_id").alias("id"), F.col("first_name").alias("name"), F.col("marks").cast("int").alias("marks")
    )
    picked.write.insertInto(view)
    return spark.table(view)


CLASS_STAGING_TABLE_SQL = "SELECT student_id AS id, first_name AS name, marks FROM students WHERE class_no = 6"


def change_feed_head_tail(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """First and last ``n`` distinct changes in (changed_at, change_id) order.

    Both ends are bounded top-n selections: each task keeps n rows, so
    nothing but 2n rows per task is shuffled.
    """
    feed = _changes(spark, root).select("change_id", "op", "student_id", "changed_at")
    both = head_tail(feed, ["changed_at", "change_id"], n)
    return both.select("end", F.col("position").cast("int"), "change_id", "op", "student_id", "changed_at")


CHANGE_FEED_HEAD_TAIL_SQL = """
WITH c AS (SELECT DISTINCT change_id, op, student_id, changed_at FROM student_changes)
SELECT 'head' AS "end", CAST(ROW_NUMBER() OVER (ORDER BY changed_at, change_id) AS INTEGER) AS position, *
FROM c QUALIFY position <= 5
UNION ALL
SELECT 'tail', CAST(ROW_NUMBER() OVER (ORDER BY changed_at DESC, change_id DESC) AS INTEGER), *
FROM c QUALIFY ROW_NUMBER() OVER (ORDER BY changed_at DESC, change_id DESC) <= 5
"""


def class_size_shift(spark: SparkSession, root: str, view: str = "class_sizes_before") -> DataFrame:
    """Class sizes before and after the change feed; the earlier ones are kept in a session table."""
    students, changes = _students(spark, root), _changes(spark, root)
    view_create(store(class_counts(students), view), view)
    after = class_counts(apply_summary(students, summarize_changes(changes)))
    sizes = spark.table(view).select("class_no", F.col("total").alias("before"), F.lit(0).alias("after")).unionByName(
        after.select("class_no", F.lit(0).alias("before"), F.col("total").alias("after"))
    )
    total = sizes.groupBy("class_no").agg(F.sum("before").alias("total_before"), F.sum("after").alias("total_after"))
    return total.withColumn("change", F.col("total_after") - F.col("total_before"))


CLASS_SIZE_SHIFT_SQL = f"""
WITH a AS (SELECT class_no, COUNT(*) AS n FROM ({STUDENT_CHANGES_APPLY_SQL}) GROUP BY class_no),
b AS (SELECT class_no, COUNT(*) AS n FROM students GROUP BY class_no)
SELECT COALESCE(a.class_no, b.class_no) AS class_no, COALESCE(b.n, 0) AS total_before, COALESCE(a.n, 0) AS total_after,
       COALESCE(a.n, 0) - COALESCE(b.n, 0) AS change
FROM a FULL JOIN b ON a.class_no IS NOT DISTINCT FROM b.class_no
"""


def student_version_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of each student's row under the change feed, with its time span.

    Versions are counted and linked by chunked scans, so a student with
    very many changes is spread over tasks.
    """
    students, changes = _students(spark, root), _changes(spark, root)
    applied = store(decide_changes(students, changes).filter("applied").withColumn("one", F.lit(1)), "applied_changes")
    when, minute = F.struct("changed_at", "change_id"), minute_number("changed_at")
    order = [F.col("changed_at"), F.col("change_id")]
    counted = chunked_scan(applied, ["student_id"], order, minute, [Scan("earlier", "sum", "one")])
    linked = chunked_scan(
        counted, ["student_id"], [c.desc() for c in order], minute, [Scan("valid_to", "last", "changed_at")], descending=True, order_key=when
    )
    stored = students.select("student_id", F.lit(1).alias("stored"))
    marks = F.when(F.col("op") == "INSERT", insert_marks(F.col("marks"))).otherwise(update_marks(F.col("marks")))
    later = linked.join(stored, "student_id", "left").select(
        "student_id",
        (F.coalesce("earlier", F.lit(0)) + F.coalesce("stored", F.lit(0))).cast("int").alias("version"),
        "first_name", "last_name", "class_no", marks.alias("marks"), F.col("changed_at").alias("valid_from"), "valid_to",
    )
    first = students.join(applied.groupBy("student_id").agg(F.min("changed_at").alias("valid_to")), "student_id", "left")
    none = F.lit(None).cast("timestamp_ntz").alias("valid_from")
    return first.select("student_id", F.lit(0).alias("version"), *_IMAGE, none, "valid_to").unionByName(later)


STUDENT_VERSION_HISTORY_SQL = _FEED_SQL + """,
v AS (SELECT student_id, first_name, last_name, class_no, marks, NULL::TIMESTAMP AS valid_from, -1 AS change_id FROM students
      UNION ALL
      SELECT student_id, first_name, last_name, class_no,
             CASE WHEN marks > 100 THEN 100 WHEN op = 'INSERT' AND (marks IS NULL OR marks < 0) THEN 0 ELSE marks END, changed_at, change_id FROM applied)
SELECT student_id, row_number() OVER w - 1 AS version, first_name, last_name, class_no, marks, valid_from, lead(valid_from) OVER w AS valid_to
FROM v WINDOW w AS (PARTITION BY student_id ORDER BY valid_from NULLS FIRST, change_id)
"""


def students_versions_diff(spark: SparkSession, root: str) -> DataFrame:
    """What the change feed does to the students in all: who is added, removed or changed, and in which columns."""
    old = store_version(read_table(spark, root, "students"), "student_id")
    new = store_version(student_changes_apply(spark, root).select(*old.rows.columns[:-1]), "student_id")
    return version_changes(old, new)


_STUDENT_COLUMNS = ["first_name", "last_name", "email", "dob", "admission_date", "department_id", "department_name", "class_no", "marks"]

STUDENTS_VERSIONS_DIFF_SQL = f"""
WITH new AS ({STUDENT_CHANGES_APPLY_SQL})
SELECT * FROM (
  SELECT COALESCE(o.student_id, n.student_id) AS student_id,
         CASE WHEN o.student_id IS NULL THEN 'INSERT' WHEN n.student_id IS NULL THEN 'DELETE' ELSE 'UPDATE' END AS action,
         CASE WHEN o.student_id IS NOT NULL AND n.student_id IS NOT NULL THEN concat_ws(',',
           {", ".join(f"CASE WHEN o.{c} IS DISTINCT FROM n.{c} THEN '{c}' END" for c in _STUDENT_COLUMNS)}) END AS changed
  FROM students o FULL JOIN new n ON o.student_id = n.student_id)
WHERE changed IS NULL OR changed <> ''
"""
