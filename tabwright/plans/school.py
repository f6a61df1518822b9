"""School reports over ``students``, ``courses``, ``exams`` and ``departments``.

Per-class jobs group on ``class_no``, which has only twelve values, so
order-dependent ones (positions inside a class) use the range-spread
``positions`` operator instead of a window partitioned by class.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.functions.columns import str_contains, str_replace
from tabwright.functions.dates import age_years, weekday_name
from tabwright.functions.numeric import pass_fail, round_up_near
from tabwright.functions.text import count_literal, fold_key, full_name
from tabwright.operators.cleaning import fill_constant
from tabwright.operators.ordering import positions
from tabwright.operators.relational import join_cross, join_small
from tabwright.operators.routines import routine_table
from tabwright.operators.tables import view_alter_drop, view_create
from tabwright.plans.marks import LATEST_SQL, latest_marks
from tabwright.sources.tables import read_table
from tabwright.storage import store, write_version

SQL_KEY = r"lower(regexp_replace({c}, '^\s+|\s+$', '', 'g'))"


def _students(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "students")


def student_full_names(spark: SparkSession, root: str) -> DataFrame:
    """Each student's name built from first and last name, with email."""
    return _students(spark, root).select("student_id", full_name("first_name", "last_name").alias("name"), "email")


STUDENT_FULL_NAMES_SQL = "SELECT student_id, first_name || ' ' || last_name AS name, email FROM students"


def pass_fail_results(spark: SparkSession, root: str) -> DataFrame:
    """PASS at 40 or more, otherwise FAIL (NULL marks fail)."""
    return _students(spark, root).select("student_id", "marks", pass_fail("marks").alias("result"))


PASS_FAIL_RESULTS_SQL = """
SELECT student_id, marks, CASE WHEN marks >= 40 THEN 'PASS' ELSE 'FAIL' END AS result FROM students
"""


def marks_round_up(spark: SparkSession, root: str, step: int = 5, gap: int = 3, lo: int = 38) -> DataFrame:
    """Marks raised to the next multiple of ``step`` when close to it."""
    return _students(spark, root).select("student_id", "marks", round_up_near("marks", step, gap, lo).alias("rounded"))


MARKS_ROUND_UP_SQL = """
SELECT student_id, marks,
       CASE WHEN marks >= 38 AND 5 - ((marks % 5 + 5) % 5) < 3 THEN marks + 5 - ((marks % 5 + 5) % 5) ELSE marks END AS rounded
FROM students
"""


def marks_fill_mean(spark: SparkSession, root: str) -> DataFrame:
    """NULL marks replaced by the mean of all known marks."""
    s = _students(spark, root)
    mean = s.select(F.avg("marks")).scalar()
    return s.select("student_id", F.coalesce(F.col("marks").cast("double"), mean).alias("marks_filled"))


MARKS_FILL_MEAN_SQL = """
SELECT student_id, COALESCE(CAST(marks AS DOUBLE), (SELECT AVG(marks) FROM students)) AS marks_filled FROM students
"""


def _mode_struct(count_col: str, value_col: str):
    """Largest count wins; on a tie the smallest value (via its negation)."""
    return F.max(F.struct(F.col(count_col), (-F.col(value_col)).alias("neg")))


def class_fill_mode(spark: SparkSession, root: str) -> DataFrame:
    """NULL class numbers replaced by the most common class (smallest on ties)."""
    s = _students(spark, root)
    counts = s.filter(F.col("class_no").isNotNull()).groupBy("class_no").agg(F.count(F.lit(1)).alias("n"))
    mode = counts.agg(_mode_struct("n", "class_no").alias("m")).select((-F.col("m.neg")).cast("int")).scalar()
    return s.select("student_id", F.coalesce(F.col("class_no"), mode).cast("int").alias("class_filled"))


CLASS_FILL_MODE_SQL = """
WITH m AS (SELECT class_no FROM students WHERE class_no IS NOT NULL GROUP BY class_no ORDER BY COUNT(*) DESC, class_no LIMIT 1)
SELECT student_id, COALESCE(class_no, (SELECT class_no FROM m)) AS class_filled FROM students
"""


def class_marks_mode(spark: SparkSession, root: str) -> DataFrame:
    """Most frequent mark per class, the smallest winning ties."""
    counts = (
        _students(spark, root)
        .filter(F.col("class_no").isNotNull() & F.col("marks").isNotNull())
        .groupBy("class_no", "marks")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    best = counts.groupBy("class_no").agg(_mode_struct("n", "marks").alias("m"))
    return best.select("class_no", (-F.col("m.neg")).cast("int").alias("mode"), F.col("m.n").alias("n"))


CLASS_MARKS_MODE_SQL = """
SELECT class_no, marks AS mode, n FROM (
  SELECT class_no, marks, COUNT(*) AS n, ROW_NUMBER() OVER (PARTITION BY class_no ORDER BY COUNT(*) DESC, marks) AS rn
  FROM students WHERE class_no IS NOT NULL AND marks IS NOT NULL GROUP BY class_no, marks) WHERE rn = 1
"""


def marks_zeros_last(spark: SparkSession, root: str) -> DataFrame:
    """Per class in id order, students with zero marks moved to the end."""
    s = _students(spark, root).filter(F.col("class_no").isNotNull()).select("class_no", "student_id", "marks")
    s = s.withColumn("__zero", F.coalesce(F.col("marks") == 0, F.lit(False)))
    placed = positions(s, [F.col("__zero").asc(), F.col("student_id").asc()], partition_by=["class_no"])
    return placed.select("class_no", "student_id", "marks", F.col("position").cast("int"))


MARKS_ZEROS_LAST_SQL = """
SELECT class_no, student_id, marks,
       CAST(ROW_NUMBER() OVER (PARTITION BY class_no ORDER BY COALESCE(marks = 0, FALSE), student_id) AS INTEGER) AS position
FROM students WHERE class_no IS NOT NULL
"""


def marks_pivot_split(spark: SparkSession, root: str) -> DataFrame:
    """Per class: below, equal to, then above the first student's mark; id order kept."""
    s = (
        _students(spark, root)
        .filter(F.col("class_no").isNotNull() & F.col("marks").isNotNull())
        .select("class_no", "student_id", "marks")
    )
    pivots = s.groupBy("class_no").agg(F.min_by("marks", "student_id").alias("pivot"))
    part = F.signum(F.col("marks") - F.col("pivot"))
    tagged = join_small(s, pivots, "class_no").withColumn("__part", part).drop("pivot")
    placed = positions(tagged, [F.col("__part").asc(), F.col("student_id").asc()], partition_by=["class_no"])
    return placed.select("class_no", "student_id", "marks", F.col("position").cast("int"))


MARKS_PIVOT_SPLIT_SQL = """
WITH s AS (SELECT class_no, student_id, marks FROM students WHERE class_no IS NOT NULL AND marks IS NOT NULL),
p AS (SELECT class_no, arg_min(marks, student_id) AS pivot FROM s GROUP BY class_no)
SELECT s.class_no, s.student_id, s.marks,
       CAST(ROW_NUMBER() OVER (PARTITION BY s.class_no ORDER BY sign(s.marks - p.pivot), s.student_id) AS INTEGER) AS position
FROM s JOIN p ON s.class_no = p.class_no
"""


def marks_transfer(spark: SparkSession, root: str, src: int | None = None, dst: int | None = None) -> DataFrame:
    """Move five marks from ``src`` to ``dst`` as one unit: both or neither.

    The default pair is the two smallest student ids. The pair and the
    decision are scalar subqueries, so nothing passes the driver and no
    row is joined to a decision table.
    """
    s = _students(spark, root)
    two = s.select("student_id").orderBy("student_id").limit(2)
    src_c = F.lit(src).cast("bigint") if src is not None else two.select(F.min("student_id")).scalar()
    dst_c = F.lit(dst).cast("bigint") if dst is not None else two.select(F.max("student_id")).scalar()
    known = s.filter(F.col("marks").isNotNull())
    has_src = known.filter(F.col("student_id") == src_c).select(F.count(F.lit(1))).scalar()
    has_dst = known.filter(F.col("student_id") == dst_c).select(F.count(F.lit(1))).scalar()
    ok = (has_src == 1) & (has_dst == 1) & (src_c != dst_c)
    sid = F.col("student_id")
    moved = (
        F.when(ok & (sid == src_c), F.col("marks") - 5)
        .when(ok & (sid == dst_c), F.col("marks") + 5)
        .otherwise(F.col("marks"))
    )
    return s.select("student_id", moved.alias("marks"))


MARKS_TRANSFER_SQL = """
WITH ids AS (SELECT MIN(student_id) AS src, MAX(student_id) AS dst FROM (SELECT student_id FROM students ORDER BY student_id LIMIT 2)),
ok AS (SELECT (SELECT COUNT(*) FROM students WHERE student_id = ids.src AND marks IS NOT NULL) = 1
          AND (SELECT COUNT(*) FROM students WHERE student_id = ids.dst AND marks IS NOT NULL) = 1
          AND ids.src <> ids.dst AS ok, src, dst FROM ids)
SELECT student_id, CASE WHEN ok AND student_id = src THEN marks - 5 WHEN ok AND student_id = dst THEN marks + 5 ELSE marks END AS marks
FROM students, ok
"""


def class_roster(spark: SparkSession, root: str, class_no: int = 6) -> DataFrame:
    """Named temporary view of one class's students and their marks."""
    view = f"class_{int(class_no)}_roster"
    _students(spark, root).filter(F.col("class_no") == class_no).select(
        "student_id", "first_name", "last_name", "marks"
    ).createOrReplaceTempView(view)
    return spark.table(view)


CLASS_ROSTER_SQL = "SELECT student_id, first_name, last_name, marks FROM students WHERE class_no = 6"


def class_student_count(spark: SparkSession, root: str, class_no: int = 6) -> DataFrame:
    """One-row count of a class's students, for use by later queries."""
    return _students(spark, root).agg(F.count_if(F.col("class_no") == class_no).alias("total"))


CLASS_STUDENT_COUNT_SQL = "SELECT COUNT(*) FILTER (WHERE class_no = 6) AS total FROM students"


def students_by_department_name(spark: SparkSession, root: str) -> DataFrame:
    """Students per department name, case and surrounding blanks ignored."""
    return _students(spark, root).groupBy(fold_key("department_name").alias("department_name")).agg(
        F.count(F.lit(1)).alias("n_students")
    )


STUDENTS_BY_DEPARTMENT_NAME_SQL = (
    f"SELECT {SQL_KEY.format(c='department_name')} AS department_name, COUNT(*) AS n_students FROM students GROUP BY 1"
)


def student_email_unique(spark: SparkSession, root: str) -> DataFrame:
    """Students whose email key (trimmed, lower-cased) is shared with another."""
    s = _students(spark, root).select("student_id", fold_key("email").alias("email_key")).filter(
        F.col("email_key").isNotNull()
    )
    shared = s.groupBy("email_key").agg(F.count(F.lit(1)).alias("n_students")).filter(F.col("n_students") > 1)
    return s.join(shared, "email_key").select("student_id", "email_key", "n_students")


STUDENT_EMAIL_UNIQUE_SQL = f"""
WITH k AS (SELECT student_id, {SQL_KEY.format(c='email')} AS email_key FROM students WHERE email IS NOT NULL)
SELECT student_id, email_key, COUNT(*) OVER (PARTITION BY email_key) AS n_students FROM k
QUALIFY COUNT(*) OVER (PARTITION BY email_key) > 1
"""


def students_admitted_since(spark: SparkSession, root: str, since: str = "2023-01-01") -> DataFrame:
    """Students admitted on or after a date, numbered in admission order."""
    s = _students(spark, root).filter(F.col("admission_date") >= F.lit(since).cast("date")).select(
        "student_id", "first_name", "last_name", "admission_date"
    )
    placed = positions(s, [F.col("admission_date").asc(), F.col("student_id").asc()])
    return placed.select("position", "student_id", "first_name", "last_name", "admission_date")


STUDENTS_ADMITTED_SINCE_SQL = """
SELECT ROW_NUMBER() OVER (ORDER BY admission_date, student_id) AS position, student_id, first_name, last_name, admission_date
FROM students WHERE admission_date >= DATE '2023-01-01'
"""


def students_drop_missing(spark: SparkSession, root: str, subset: list[str] | None = None) -> DataFrame:
    """Student rows with no NULL in the chosen columns (all by default)."""
    return _students(spark, root).dropna(how="any", subset=subset)


STUDENTS_DROP_MISSING_SQL = """
SELECT * FROM students WHERE student_id IS NOT NULL AND first_name IS NOT NULL AND last_name IS NOT NULL
  AND email IS NOT NULL AND dob IS NOT NULL AND admission_date IS NOT NULL AND department_id IS NOT NULL
  AND department_name IS NOT NULL AND class_no IS NOT NULL AND marks IS NOT NULL
"""


def students_sample(spark: SparkSession, root: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Repeatable Bernoulli sample decided only by (student_id, seed).

    The uniform draw is the top 53 bits of a 64-bit hash of the key and
    seed, so it does not depend on partitioning, ordering or the run.
    """
    h = F.xxhash64(F.col("student_id"), F.lit(seed).cast("bigint"))
    u = F.shiftrightunsigned(h, 11).cast("double") / F.lit(float(1 << 53))
    return _students(spark, root).select("student_id", u.alias("u")).filter(F.col("u") < fraction)


def students_without_marks(spark: SparkSession, root: str) -> DataFrame:
    """Students with no exam mark entry at all; the marks side is reduced to distinct ids first."""
    marks = read_table(spark, root, "exam_marks").select("student_id").distinct()
    return _students(spark, root).join(marks, "student_id", "left_anti").select(
        "student_id", full_name("first_name", "last_name").alias("student_name")
    )


STUDENTS_WITHOUT_MARKS_SQL = """
SELECT student_id, first_name || ' ' || last_name AS student_name FROM students s
WHERE NOT EXISTS (SELECT 1 FROM exam_marks m WHERE m.student_id = s.student_id)
"""


def name_substring_counts(spark: SparkSession, root: str, sub: str = "a") -> DataFrame:
    """Occurrences of ``sub`` in first names, and whether names start/end with it."""
    fn = F.col("first_name")
    return _students(spark, root).select(
        "student_id",
        count_literal(fn, sub).cast("int").alias("n"),
        fn.startswith(sub).alias("starts"),
        fn.endswith(sub).alias("ends"),
    )


NAME_SUBSTRING_COUNTS_SQL = """
SELECT student_id, CAST((length(first_name) - length(replace(first_name, 'a', ''))) / length('a') AS INTEGER) AS n,
       starts_with(first_name, 'a') AS starts, suffix(first_name, 'a') AS ends FROM students
"""


def student_age_years(spark: SparkSession, root: str, as_of: str | dt.date | None = None) -> DataFrame:
    """Age in fractional years: days from birth to ``as_of`` over 365."""
    return _students(spark, root).select("student_id", age_years("dob", as_of).alias("age"))


STUDENT_AGE_YEARS_SQL = "SELECT student_id, CAST(current_date - dob AS DOUBLE) / 365 AS age FROM students"


def students_column_check(spark: SparkSession, root: str) -> DataFrame:
    """One row per (student, rule) broken: text lengths and the marks range.

    Failing students are stored whole with their rules, apart from passing ones.
    """
    s = _students(spark, root)
    rules = [
        ("first_name_length", F.char_length("first_name") > 50),
        ("last_name_length", F.char_length("last_name") > 50),
        ("email_length", F.char_length("email") > 100),
        ("department_name_length", F.char_length("department_name") > 100),
        ("marks_range", (F.col("marks") < 0) | (F.col("marks") > 100)),
    ]
    broken = F.filter(
        F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in rules]),
        lambda x: x.isNotNull(),
    )
    checked = s.withColumn("rules", broken)
    write_version(checked.filter(F.size("rules") > 0), "students_failing")
    write_version(checked.filter(F.size("rules") == 0).drop("rules"), "students_passing")
    return checked.select("student_id", F.explode("rules").alias("rule"))


STUDENTS_COLUMN_CHECK_SQL = """
SELECT student_id, 'first_name_length' AS rule FROM students WHERE length(first_name) > 50
UNION ALL SELECT student_id, 'last_name_length' FROM students WHERE length(last_name) > 50
UNION ALL SELECT student_id, 'email_length' FROM students WHERE length(email) > 100
UNION ALL SELECT student_id, 'department_name_length' FROM students WHERE length(department_name) > 100
UNION ALL SELECT student_id, 'marks_range' FROM students WHERE marks < 0 OR marks > 100
"""


def student_department_courses(spark: SparkSession, root: str) -> DataFrame:
    """Every student paired with every course of their department."""
    courses = read_table(spark, root, "courses").select("course_id", "course_name", "department_id")
    return _students(spark, root).join(courses, "department_id").select(
        "student_id",
        "course_id",
        full_name("first_name", "last_name").alias("name"),
        "course_name",
        "department_name",
    )


STUDENT_DEPARTMENT_COURSES_SQL = """
SELECT s.student_id, c.course_id, s.first_name || ' ' || s.last_name AS name, c.course_name, s.department_name
FROM students s JOIN courses c ON s.department_id = c.department_id
"""


# ------------------------------------------------------------------ courses and exams

def exam_weekdays(spark: SparkSession, root: str) -> DataFrame:
    """Each exam's name, date and English weekday name."""
    return read_table(spark, root, "exams").select(
        "exam_id", "exam_name", "exam_date", weekday_name("exam_date").alias("day_of_week")
    )


EXAM_WEEKDAYS_SQL = "SELECT exam_id, exam_name, exam_date, dayname(exam_date) AS day_of_week FROM exams"


def exams_low_average(spark: SparkSession, root: str, threshold: float = 40) -> DataFrame:
    """Exam names (trimmed, lower-cased) whose mean mark is below ``threshold``.

    Marks are summed per exam first, so the join to ``exams`` carries one
    row per exam.
    """
    per_exam = read_table(spark, root, "exam_marks").groupBy("exam_id").agg(
        F.sum("marks").alias("s"), F.count("marks").alias("n")
    )
    exams = read_table(spark, root, "exams").select("exam_id", fold_key("exam_name").alias("exam_name"))
    per_name = per_exam.join(exams, "exam_id").groupBy("exam_name").agg(
        (F.sum("s").cast("double") / F.when(F.sum("n") > 0, F.sum("n"))).alias("avg_marks")
    )
    return per_name.filter(F.col("avg_marks") < threshold)


EXAMS_LOW_AVERAGE_SQL = f"""
SELECT {SQL_KEY.format(c='e.exam_name')} AS exam_name, AVG(m.marks) AS avg_marks
FROM exam_marks m JOIN exams e ON m.exam_id = e.exam_id GROUP BY 1 HAVING AVG(m.marks) < 40
"""


def course_department_grid(spark: SparkSession, root: str) -> DataFrame:
    """All department and course combinations, flagging owned courses.

    Both inputs are fixed lookups, so their product is bounded.
    """
    d = read_table(spark, root, "departments").select("dept_id", "dept_name")
    c = read_table(spark, root, "courses").select("course_id", "course_name", "department_id")
    return join_cross(d, c).select(
        "dept_id",
        "course_id",
        "dept_name",
        "course_name",
        F.coalesce(F.col("department_id") == F.col("dept_id"), F.lit(False)).alias("owns"),
    )


COURSE_DEPARTMENT_GRID_SQL = """
SELECT d.dept_id, c.course_id, d.dept_name, c.course_name, COALESCE(c.department_id = d.dept_id, FALSE) AS owns
FROM departments d CROSS JOIN courses c
"""


def course_mean_marks(spark: SparkSession, root: str) -> DataFrame:
    """Mean mark per course over all mark entries of its exams."""
    per_exam = read_table(spark, root, "exam_marks").groupBy("exam_id").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("marks").alias("s"), F.count("marks").alias("n")
    )
    exams = read_table(spark, root, "exams").select("exam_id", "course_id")
    per_course = per_exam.join(exams, "exam_id").groupBy("course_id").agg(
        F.sum("rows").alias("n_entries"), F.sum("s").alias("s"), F.sum("n").alias("n")
    )
    courses = read_table(spark, root, "courses").select("course_id", "course_name")
    return courses.join(per_course, "course_id").select(
        "course_id",
        "course_name",
        F.col("n_entries").cast("bigint"),
        (F.col("s").cast("double") / F.when(F.col("n") > 0, F.col("n"))).alias("avg_marks"),
    )


COURSE_MEAN_MARKS_SQL = """
SELECT c.course_id, c.course_name, COUNT(*) AS n_entries, AVG(m.marks) AS avg_marks
FROM exam_marks m JOIN exams e ON m.exam_id = e.exam_id JOIN courses c ON e.course_id = c.course_id
GROUP BY c.course_id, c.course_name
"""


def dept_course_mean_marks(spark: SparkSession, root: str) -> DataFrame:
    """Mean mark per course name over marks of students in the course's department.

    Each mark row would match every course of its department; summing
    per student and then per department first keeps the fan-out to one
    row per (department, course).
    """
    per_student = read_table(spark, root, "exam_marks").groupBy("student_id").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("marks").alias("s"), F.count("marks").alias("n")
    )
    students = _students(spark, root).select("student_id", "department_id").filter(F.col("department_id").isNotNull())
    per_dept = per_student.join(students, "student_id").groupBy("department_id").agg(
        F.sum("rows").alias("rows"), F.sum("s").alias("s"), F.sum("n").alias("n")
    )
    courses = read_table(spark, root, "courses").select("course_name", "department_id")
    per_name = courses.join(per_dept, "department_id").groupBy("course_name").agg(
        F.sum("rows").alias("rows"), F.sum("s").alias("s"), F.sum("n").alias("n")
    )
    return per_name.filter(F.col("rows") > 0).select(
        "course_name", (F.col("s").cast("double") / F.when(F.col("n") > 0, F.col("n"))).alias("avg_marks")
    )


DEPT_COURSE_MEAN_MARKS_SQL = """
SELECT c.course_name, AVG(m.marks) AS avg_marks FROM exam_marks m JOIN students s ON m.student_id = s.student_id
JOIN courses c ON c.department_id = s.department_id GROUP BY c.course_name
"""


def course_report_cards(spark: SparkSession, root: str) -> DataFrame:
    """Per student and course: current mean mark, PASS/FAIL and rank in the course.

    The rank (one plus students with a strictly higher mean) comes from
    range-spread positions: the rank of a tie group is the first position
    of that group, so no window holds a whole course. These first positions
    are stored, so that the planner knows whether they can be broadcast.
    """
    cur = latest_marks(read_table(spark, root, "exam_marks")).filter(F.col("marks").isNotNull())
    exams = read_table(spark, root, "exams").select("exam_id", "course_id").filter(F.col("course_id").isNotNull())
    students = _students(spark, root).select("student_id")
    rows = cur.join(exams, "exam_id").join(students, "student_id", "left_semi")
    per = rows.groupBy("course_id", "student_id").agg(
        F.count(F.lit(1)).alias("n_exams"), F.avg("marks").alias("avg_marks")
    )
    placed = positions(per, [F.col("avg_marks").desc(), F.col("student_id").asc()], partition_by=["course_id"])
    first = placed.groupBy("course_id", "avg_marks").agg(F.min("position").alias("rank"))
    ranked = placed.join(store(first, "report_card_ranks"), ["course_id", "avg_marks"])
    courses = read_table(spark, root, "courses").select("course_id", "course_name")
    return ranked.join(courses, "course_id", "left").select(
        "course_id",
        "course_name",
        "student_id",
        "n_exams",
        "avg_marks",
        pass_fail("avg_marks").alias("result"),
        F.col("rank").cast("int"),
    )


def _report_cards_sql() -> str:
    from tabwright.plans.marks import LATEST_SQL

    return f"""
WITH cur AS ({LATEST_SQL}),
r AS (SELECT e.course_id, cur.student_id, COUNT(*) AS n_exams, AVG(cur.marks) AS avg_marks
      FROM cur JOIN exams e ON cur.exam_id = e.exam_id
      WHERE cur.marks IS NOT NULL AND e.course_id IS NOT NULL
        AND cur.student_id IN (SELECT student_id FROM students)
      GROUP BY e.course_id, cur.student_id)
SELECT r.course_id, c.course_name, r.student_id, r.n_exams, r.avg_marks,
       CASE WHEN r.avg_marks >= 40 THEN 'PASS' ELSE 'FAIL' END AS result,
       CAST(RANK() OVER (PARTITION BY r.course_id ORDER BY r.avg_marks DESC) AS INTEGER) AS rank
FROM r LEFT JOIN courses c ON r.course_id = c.course_id
"""


COURSE_REPORT_CARDS_SQL = _report_cards_sql()


def students_fill_zero(spark: SparkSession, root: str, value: int = 0) -> DataFrame:
    """Missing numbers replaced by ``value``, and a flag for every value that was missing."""
    students = _students(spark, root)
    flags = {f"{c}_missing": F.col(c).isNull() for c in students.columns if c != "student_id"}
    return fill_constant(students.withColumns(flags), value, ["department_id", "class_no", "marks"])


STUDENTS_FILL_ZERO_SQL = """
SELECT student_id, first_name, last_name, email, dob, admission_date, COALESCE(department_id, 0) AS department_id, department_name,
       COALESCE(class_no, 0) AS class_no, COALESCE(marks, 0) AS marks,
       first_name IS NULL AS first_name_missing, last_name IS NULL AS last_name_missing, email IS NULL AS email_missing,
       dob IS NULL AS dob_missing, admission_date IS NULL AS admission_date_missing, department_id IS NULL AS department_id_missing,
       department_name IS NULL AS department_name_missing, class_no IS NULL AS class_no_missing, marks IS NULL AS marks_missing
FROM students
"""


def student_names_replace(spark: SparkSession, root: str, pattern: str = "a", old: str = "a", new: str = "A") -> DataFrame:
    """Whether each first name matches a regular expression, and the name with one text replaced by another."""
    return _students(spark, root).select(
        "student_id",
        str_contains("first_name", pattern).alias("has_pattern"),
        str_replace("first_name", old, new).alias("name_replaced"),
    )


STUDENT_NAMES_REPLACE_SQL = """
SELECT student_id, contains(first_name, 'a') AS has_pattern, replace(first_name, 'a', 'A') AS name_replaced FROM students
"""


def class_view_redefine(spark: SparkSession, root: str, class_no: int = 6, view: str = "class_list") -> DataFrame:
    """A class list as a named view, redefined to show no marks, read, and dropped."""
    mine = _students(spark, root).filter(F.col("class_no") == class_no)
    names = mine.select(F.col("student_id").alias("id"), F.col("first_name").alias("name"), "marks")
    view_create(names, view)
    rows = view_alter_drop(spark, view, names.drop("marks"))
    view_alter_drop(spark, view)
    return rows


CLASS_VIEW_REDEFINE_SQL = "SELECT student_id AS id, first_name AS name FROM students WHERE class_no = 6"

# Exam results of one class, for any session that has the three views it reads.
CLASS_RESULTS = """
CREATE OR REPLACE TEMPORARY FUNCTION class_results(wanted INT)
RETURNS TABLE (student_id BIGINT, first_name STRING, last_name STRING, exam_id INT, exam_name STRING, marks INT, result STRING)
RETURN SELECT s.student_id, s.first_name, s.last_name, m.exam_id, e.exam_name, m.marks,
              CASE WHEN m.marks >= 40 THEN 'PASS' ELSE 'FAIL' END
       FROM class_results_students s JOIN class_results_marks m ON m.student_id = s.student_id
       LEFT JOIN class_results_exams e ON e.exam_id = m.exam_id
       WHERE s.class_no = wanted
"""


def class_result_sheet(spark: SparkSession, root: str, class_no: int = 6) -> DataFrame:
    """Current exam results of one class, by the session's table function ``class_results``."""
    view_create(_students(spark, root), "class_results_students")
    view_create(latest_marks(read_table(spark, root, "exam_marks")), "class_results_marks")
    view_create(read_table(spark, root, "exams"), "class_results_exams")
    spark.sql(CLASS_RESULTS)
    return routine_table(spark, "SELECT * FROM class_results(:class_no)", class_no=class_no)


CLASS_RESULT_SHEET_SQL = f"""
SELECT s.student_id, s.first_name, s.last_name, m.exam_id, e.exam_name, m.marks,
       CASE WHEN m.marks >= 40 THEN 'PASS' ELSE 'FAIL' END AS result
FROM students s JOIN ({LATEST_SQL}) m ON m.student_id = s.student_id LEFT JOIN exams e ON e.exam_id = m.exam_id
WHERE s.class_no = 6
"""
