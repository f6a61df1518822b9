"""Exam-mark statistics and per-student sequences over ``exam_marks``.

``exam_marks`` is the largest table: meant key (exam_id, student_id),
exact repeats, later corrections, and one exam holding about a tenth of
all rows. Everything here is a partial (map-side) aggregate, a join to a
table with one row per exam, or a chunked per-key scan, so the hot exam
never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.functions.text import full_name
from tabwright.operators.charts import chart_histogram
from tabwright.operators.ordering import positions
from tabwright.operators.sequences import Scan, chunked_scan, max_gain, record_breaks
from tabwright.operators.summaries import KeptSummary
from tabwright.sources.tables import read_table
from tabwright.storage import write_version


def _marks(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "exam_marks")


def latest_marks(marks: DataFrame) -> DataFrame:
    """Current mark per (exam_id, student_id): latest entry, then highest mark.

    The greatest ``(entered_at, marks)``, where NULL is lowest, is a partial
    aggregate, so repeated and corrected rows of a pair are reduced before
    the shuffle.
    """
    latest = F.max(F.struct("entered_at", "marks")).alias("r")
    return marks.groupBy("exam_id", "student_id").agg(latest).select("exam_id", "student_id", "r.marks", "r.entered_at")


def exam_marks_latest(spark: SparkSession, root: str) -> DataFrame:
    """Current mark per exam and student; repeats and superseded rows removed."""
    return latest_marks(_marks(spark, root))


LATEST_SQL = """
SELECT exam_id, student_id, marks, entered_at FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY exam_id, student_id
                               ORDER BY entered_at DESC, marks DESC NULLS LAST) AS rn FROM exam_marks) WHERE rn = 1
"""

EXAM_MARKS_LATEST_SQL = LATEST_SQL


def exam_marks_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Exact repeated rows removed; corrections stay."""
    return _marks(spark, root).distinct()


EXAM_MARKS_DEDUP_SQL = "SELECT DISTINCT * FROM exam_marks"


def exam_marks_key_check(spark: SparkSession, root: str) -> DataFrame:
    """(exam, student) pairs entered more than once."""
    return (
        _marks(spark, root)
        .groupBy("exam_id", "student_id")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("marks").alias("n_distinct_marks"))
        .filter(F.col("n_rows") > 1)
    )


EXAM_MARKS_KEY_CHECK_SQL = """
SELECT exam_id, student_id, COUNT(*) AS n_rows, COUNT(DISTINCT marks) AS n_distinct_marks
FROM exam_marks GROUP BY 1, 2 HAVING COUNT(*) > 1
"""


def exam_marks_stats_by_exam(spark: SparkSession, root: str) -> DataFrame:
    """Rows, marks, sum, mean, minimum and maximum per exam."""
    return _marks(spark, root).groupBy("exam_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count("marks").alias("n_marks"),
        F.coalesce(F.sum("marks"), F.lit(0)).cast("bigint").alias("sum_marks"),
        F.avg("marks").alias("avg_marks"),
        F.min("marks").alias("min_marks"),
        F.max("marks").alias("max_marks"),
    )


EXAM_MARKS_STATS_BY_EXAM_SQL = """
SELECT exam_id, COUNT(*) AS n_rows, COUNT(marks) AS n_marks, COALESCE(SUM(marks), 0) AS sum_marks,
       AVG(marks) AS avg_marks, MIN(marks) AS min_marks, MAX(marks) AS max_marks FROM exam_marks GROUP BY exam_id
"""


def exam_mark_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Per exam, disjoint pairs of equal marks: sum of floor(count / 2)."""
    per_value = _marks(spark, root).filter(F.col("marks").isNotNull()).groupBy("exam_id", "marks").agg(
        F.count(F.lit(1)).alias("n")
    )
    return per_value.groupBy("exam_id").agg(F.sum(F.floor(F.col("n") / 2)).cast("bigint").alias("pairs"))


EXAM_MARK_PAIRS_SQL = """
SELECT exam_id, CAST(SUM(n // 2) AS BIGINT) AS pairs FROM (
  SELECT exam_id, marks, COUNT(*) AS n FROM exam_marks WHERE marks IS NOT NULL GROUP BY 1, 2) GROUP BY exam_id
"""


def exam_marks_describe(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean, sample deviation, min, exact quartiles and max of marks.

    The exact ``percentile`` keeps a value-to-count map per task, which
    stays small because marks take few distinct values.
    """
    m = F.col("marks")
    q = F.percentile(m, [0.25, 0.5, 0.75])
    return _marks(spark, root).agg(
        F.count(m).alias("n"),
        F.avg(m).alias("mean"),
        F.stddev_samp(m).alias("std"),
        F.min(m).cast("double").alias("min"),
        q.alias("q"),
        F.max(m).cast("double").alias("max"),
    ).select("n", "mean", "std", "min", F.col("q")[0].alias("p25"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p75"), "max")


EXAM_MARKS_DESCRIBE_SQL = """
SELECT COUNT(marks) AS n, AVG(marks) AS mean, stddev_samp(marks) AS std, CAST(MIN(marks) AS DOUBLE) AS min,
       quantile_cont(marks, 0.25) AS p25, quantile_cont(marks, 0.5) AS p50, quantile_cont(marks, 0.75) AS p75,
       CAST(MAX(marks) AS DOUBLE) AS max FROM exam_marks
"""


def marks_percentiles(spark: SparkSession, root: str, qs: list[float] | None = None) -> DataFrame:
    """Exact, linearly interpolated percentiles of all non-NULL marks."""
    qs = [float(x) for x in (qs if qs is not None else [25, 50, 75, 90])]
    vals = _marks(spark, root).agg(F.percentile("marks", [q / 100 for q in qs]).alias("v"))
    return vals.select(
        F.explode(F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("v").alias("value"))).alias("p")
    ).select(F.col("p.q").alias("q"), F.col("p.value").alias("value"))


MARKS_PERCENTILES_SQL = " UNION ALL ".join(
    f"SELECT {q}::DOUBLE AS q, quantile_cont(marks, {q / 100}) AS value FROM exam_marks" for q in (25, 50, 75, 90)
)


def marks_approx_percentiles(
    spark: SparkSession, root: str, qs: list[float] | None = None, error: float = 0.01
) -> DataFrame:
    """Approximate per-exam percentiles within rank error ``error``.

    ``percentile_approx`` keeps a bounded quantile summary per task and
    merges them, so memory does not grow with the rows of a hot exam.
    Its accuracy parameter is the inverse of the relative rank error.
    """
    qs = [float(x) for x in (qs if qs is not None else [50, 90])]
    accuracy = int(round(10.0 / error))
    per_exam = (
        _marks(spark, root)
        .filter(F.col("marks").isNotNull())
        .groupBy("exam_id")
        .agg(F.percentile_approx("marks", [q / 100 for q in qs], accuracy).alias("v"))
    )
    return per_exam.select(
        "exam_id", F.explode(F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("v").alias("value"))).alias("p")
    ).select("exam_id", F.col("p.q").alias("q"), F.col("p.value").cast("int").alias("value"))


def marks_spread(spark: SparkSession, root: str, per_exam: bool = False) -> DataFrame:
    """Population variance and standard deviation of marks."""
    m = _marks(spark, root).filter(F.col("marks").isNotNull())
    aggs = [
        F.count(F.lit(1)).alias("n"),
        F.avg("marks").alias("mean"),
        F.var_pop("marks").alias("variance"),
        F.stddev_pop("marks").alias("std"),
    ]
    if per_exam:
        return m.groupBy("exam_id").agg(*aggs)
    return m.agg(*aggs).select(F.lit(None).cast("int").alias("exam_id"), "n", "mean", "variance", "std")


MARKS_SPREAD_SQL = """
SELECT CAST(NULL AS INTEGER) AS exam_id, COUNT(marks) AS n, AVG(marks) AS mean, var_pop(marks) AS variance,
       stddev_pop(marks) AS std FROM exam_marks WHERE marks IS NOT NULL
"""


def marks_histogram(spark: SparkSession, root: str, bins: int = 5) -> DataFrame:
    """Equal-width bins from the lowest to the highest mark; empty bins kept."""
    return chart_histogram(_marks(spark, root), "marks", bins)


MARKS_HISTOGRAM_SQL = """
WITH v AS (SELECT CAST(marks AS DOUBLE) AS v FROM exam_marks WHERE marks IS NOT NULL),
s AS (SELECT CASE WHEN MIN(v) = MAX(v) THEN MIN(v) - 0.5 ELSE MIN(v) END AS lo,
             CASE WHEN MIN(v) = MAX(v) THEN MAX(v) + 0.5 ELSE MAX(v) END AS hi FROM v),
s2 AS (SELECT lo, hi, (hi - lo) / 5.0 AS w FROM s),
c AS (SELECT CAST(LEAST(FLOOR((v - lo) / w) + 1, 5) AS INTEGER) AS bin, COUNT(*) AS n FROM v, s2 GROUP BY 1)
SELECT g.bin, lo + (g.bin - 1) * w AS bin_lo, lo + g.bin * w AS bin_hi, COALESCE(c.n, 0) AS n
FROM (SELECT CAST(range AS INTEGER) AS bin FROM range(1, 6)) g CROSS JOIN s2 LEFT JOIN c ON c.bin = g.bin
"""


def marks_arg_extreme(spark: SparkSession, root: str) -> DataFrame:
    """Per exam, the first 0-based entry positions of the highest and lowest mark.

    Positions come from counting, not from a window: the first row holding
    the maximum is found per exam, and its position is the number of the
    exam's rows ordered before it. Each step is a partial aggregate joined
    to a table with one row per exam.
    """
    m = _marks(spark, root).select("exam_id", "student_id", "marks", "entered_at")
    ext = m.groupBy("exam_id").agg(F.max("marks").alias("max_marks"), F.min("marks").alias("min_marks")).filter(
        F.col("max_marks").isNotNull()
    )
    at = F.struct("entered_at", "student_id")
    firsts = m.join(ext, "exam_id").groupBy("exam_id", "max_marks", "min_marks").agg(
        F.min(F.when(F.col("marks") == F.col("max_marks"), at)).alias("fmax"),
        F.min(F.when(F.col("marks") == F.col("min_marks"), at)).alias("fmin"),
    )

    def before(first: str, value: str) -> Column:
        t, s = F.col(f"{first}.entered_at"), F.col(f"{first}.student_id")
        same = (F.col("entered_at") == t) & (F.col("student_id") == s)
        return (
            (F.col("entered_at") < t)
            | ((F.col("entered_at") == t) & (F.col("student_id") < s))
            | (same & (F.col("marks").isNull() | (F.col("marks") < F.col(value))))
        )

    return m.join(firsts, "exam_id").groupBy("exam_id", "max_marks", "min_marks").agg(
        F.count_if(before("fmax", "max_marks")).alias("argmax"),
        F.count_if(before("fmin", "min_marks")).alias("argmin"),
    ).select("exam_id", "argmax", "max_marks", "argmin", "min_marks")


MARKS_ARG_EXTREME_SQL = """
WITH p AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY exam_id ORDER BY entered_at, student_id, marks NULLS FIRST) - 1 AS pos
           FROM exam_marks),
e AS (SELECT exam_id, MAX(marks) AS mx, MIN(marks) AS mn FROM exam_marks GROUP BY exam_id HAVING MAX(marks) IS NOT NULL)
SELECT e.exam_id, (SELECT MIN(pos) FROM p WHERE p.exam_id = e.exam_id AND p.marks = e.mx) AS argmax, e.mx AS max_marks,
       (SELECT MIN(pos) FROM p WHERE p.exam_id = e.exam_id AND p.marks = e.mn) AS argmin, e.mn AS min_marks FROM e
"""


def exam_rank_top(spark: SparkSession, root: str, k: int = 2, per_exam: bool = False) -> DataFrame:
    """Rows with rank <= k by marks (NULL last), ties kept, overall or per exam.

    The rank of a mark is one plus the rows with a strictly better mark,
    so it is computed on per-(scope, mark) counts, a table with one row
    per distinct mark value; only the rows at the top ranks are joined
    back, and only those meet ``students`` for the names.
    """
    students = read_table(spark, root, "students").select("student_id", "first_name", "last_name")
    rows = _marks(spark, root).join(students.select("student_id"), "student_id", "left_semi")
    scope = ["exam_id"] if per_exam else []
    counts = rows.groupBy(*scope, "marks").agg(F.count(F.lit(1)).alias("n"))
    from pyspark.sql import Window

    w = Window.partitionBy(*scope).orderBy(F.col("marks").desc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = counts.withColumn("rank", (F.coalesce(F.sum("n").over(w), F.lit(0)) + 1).cast("int")).filter(
        F.col("rank") <= k
    ).drop("n")
    cond = F.col("r.marks").eqNullSafe(F.col("k.marks"))
    for s in scope:
        cond = cond & (F.col(f"r.{s}") == F.col(f"k.{s}"))
    top = rows.alias("r").join(ranks.alias("k"), cond).select("r.exam_id", "r.student_id", "r.marks", "k.rank")
    return top.join(students, "student_id").select(
        "exam_id", "student_id", full_name("first_name", "last_name").alias("name"), "marks", "rank"
    )


EXAM_RANK_TOP_SQL = """
SELECT exam_id, student_id, name, marks, rank FROM (
  SELECT m.exam_id, m.student_id, s.first_name || ' ' || s.last_name AS name, m.marks,
         CAST(RANK() OVER (ORDER BY m.marks DESC NULLS LAST) AS INTEGER) AS rank
  FROM exam_marks m JOIN students s ON m.student_id = s.student_id) WHERE rank <= 2
"""


def exam_seat_admit(spark: SparkSession, root: str, seats: int = 500) -> DataFrame:
    """Admit distinct requests per exam in arrival order until seats run out."""
    order = ["entered_at", "student_id", "marks"]
    placed = positions(_marks(spark, root), order, partition_by=["exam_id"], distinct=True)
    return placed.select("exam_id", "student_id", "marks", "entered_at", (F.col("position") <= seats).alias("admitted"))


EXAM_SEAT_ADMIT_SQL = """
SELECT exam_id, student_id, marks, entered_at,
       ROW_NUMBER() OVER (PARTITION BY exam_id ORDER BY entered_at, student_id, marks NULLS FIRST) <= 500 AS admitted
FROM (SELECT DISTINCT * FROM exam_marks)
"""


def marks_above_mean(spark: SparkSession, root: str) -> DataFrame:
    """Mark rows strictly above the mean of all marks, for existing students."""
    m = _marks(spark, root)
    total = m.select(F.sum("marks")).scalar()
    n = m.select(F.count("marks")).scalar()
    above = m.filter(F.col("marks") * n > total)
    students = read_table(spark, root, "students").select("student_id", "first_name", "last_name")
    return above.join(students, "student_id").select("student_id", "first_name", "last_name", "exam_id", "marks")


MARKS_ABOVE_MEAN_SQL = """
SELECT s.student_id, s.first_name, s.last_name, m.exam_id, m.marks FROM exam_marks m
JOIN students s ON m.student_id = s.student_id WHERE m.marks > (SELECT AVG(marks) FROM exam_marks)
"""


def marks_bonus(spark: SparkSession, root: str, exam_id: int = 1, bonus: int = 5) -> DataFrame:
    """Next exam_marks state with ``bonus`` added to every entry of one exam."""
    m = _marks(spark, root)
    nxt = m.withColumn("marks", F.when(F.col("exam_id") == exam_id, F.col("marks") + bonus).otherwise(F.col("marks")))
    return write_version(nxt, "exam_marks")


MARKS_BONUS_SQL = """
SELECT exam_id, student_id, CASE WHEN exam_id = 1 THEN marks + 5 ELSE marks END AS marks, entered_at FROM exam_marks
"""


def marks_delete_early_students(spark: SparkSession, root: str, before: str = "2020-01-01") -> DataFrame:
    """Next exam_marks state without entries of students admitted before a date."""
    early = read_table(spark, root, "students").filter(F.col("admission_date") < F.lit(before).cast("date")).select(
        "student_id"
    )
    nxt = _marks(spark, root).join(early, "student_id", "left_anti").select("exam_id", "student_id", "marks", "entered_at")
    return write_version(nxt, "exam_marks")


MARKS_DELETE_EARLY_STUDENTS_SQL = """
SELECT * FROM exam_marks m WHERE NOT EXISTS (
  SELECT 1 FROM students s WHERE s.student_id = m.student_id AND s.admission_date < DATE '2020-01-01')
"""


def _entry_order(desc: bool = False) -> list[Column]:
    if desc:
        return [F.col("entered_at").desc(), F.col("exam_id").desc(), F.col("marks").desc_nulls_last()]
    return [F.col("entered_at").asc(), F.col("exam_id").asc(), F.col("marks").asc_nulls_first()]


def _entry_key() -> Column:
    return F.struct("entered_at", "exam_id", "marks")


def marks_fill_forward(spark: SparkSession, root: str, direction: str = "forward") -> DataFrame:
    """Fill NULL marks from the student's nearest earlier (or later) known mark.

    A chunked scan per student: the last known mark of each day is
    carried across days, then finished within the day.
    """
    m = _marks(spark, root).select("exam_id", "student_id", "entered_at", "marks")
    backward = direction == "backward"
    scanned = chunked_scan(
        m,
        ["student_id"],
        _entry_order(desc=backward),
        F.to_date("entered_at"),
        [Scan("marks_filled", "last", "marks", inclusive=True)],
        descending=backward,
        order_key=_entry_key(),
    )
    return scanned.select("exam_id", "student_id", "entered_at", "marks", F.col("marks_filled").cast("int"))


MARKS_FILL_FORWARD_SQL = """
SELECT exam_id, student_id, entered_at, marks,
       LAST_VALUE(marks IGNORE NULLS) OVER (PARTITION BY student_id ORDER BY entered_at, exam_id, marks NULLS FIRST
                                            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS marks_filled
FROM exam_marks
"""


def student_marks_max_gain(spark: SparkSession, root: str) -> DataFrame:
    """Per student, the best rise from an earlier mark entry to a later one."""
    m = _marks(spark, root).filter(F.col("marks").isNotNull())
    out = max_gain(m, ["student_id"], _entry_order(), F.to_date("entered_at"), "marks")
    return out.select("student_id", F.col("max_gain").cast("int"))


STUDENT_MARKS_MAX_GAIN_SQL = """
SELECT student_id, CAST(GREATEST(COALESCE(MAX(marks - prev_min), 0), 0) AS INTEGER) AS max_gain FROM (
  SELECT student_id, marks, MIN(marks) OVER (PARTITION BY student_id ORDER BY entered_at, exam_id, marks
                                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_min
  FROM exam_marks WHERE marks IS NOT NULL) GROUP BY student_id
"""


def student_marks_record_breaks(spark: SparkSession, root: str) -> DataFrame:
    """Per student, entries that set a strict new personal best or worst."""
    m = _marks(spark, root).filter(F.col("marks").isNotNull())
    return record_breaks(m, ["student_id"], _entry_order(), F.to_date("entered_at"), "marks")


STUDENT_MARKS_RECORD_BREAKS_SQL = """
SELECT student_id, CAST(COUNT(*) FILTER (WHERE marks > pmax) AS INTEGER) AS new_highs,
       CAST(COUNT(*) FILTER (WHERE marks < pmin) AS INTEGER) AS new_lows FROM (
  SELECT student_id, marks,
         MAX(marks) OVER w AS pmax, MIN(marks) OVER w AS pmin FROM exam_marks WHERE marks IS NOT NULL
  WINDOW w AS (PARTITION BY student_id ORDER BY entered_at, exam_id, marks ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
GROUP BY student_id
"""


def exam_marks_late_entries(spark: SparkSession, root: str, days: int = 30) -> DataFrame:
    """Mark entries keyed in more than ``days`` days after their exam, per exam and entry month.

    Exams are a small lookup joined to the marks; the report is a partial
    aggregate per (exam, month), so the large exam is combined map-side.
    """
    exams = read_table(spark, root, "exams").filter(F.col("exam_date").isNotNull()).select(
        "exam_id", "exam_name", "exam_date"
    )
    late = _marks(spark, root).join(exams, "exam_id").withColumn(
        "__days", F.datediff(F.to_date("entered_at"), F.col("exam_date"))
    ).filter(F.col("__days") > days)
    return late.groupBy("exam_id", "exam_name", F.trunc(F.to_date("entered_at"), "month").alias("entry_month")).agg(
        F.count(F.lit(1)).alias("n_late"), F.max("__days").alias("max_days_late")
    )


EXAM_MARKS_LATE_ENTRIES_SQL = """
SELECT m.exam_id, e.exam_name, CAST(date_trunc('month', m.entered_at) AS DATE) AS entry_month,
       COUNT(*) AS n_late, MAX(date_diff('day', e.exam_date, CAST(m.entered_at AS DATE))) AS max_days_late
FROM exam_marks m JOIN exams e ON e.exam_id = m.exam_id
WHERE e.exam_date IS NOT NULL AND date_diff('day', e.exam_date, CAST(m.entered_at AS DATE)) > 30
GROUP BY 1, 2, 3
"""


def marks_clean_histogram(spark: SparkSession, root: str, bins: int = 10) -> DataFrame:
    """Clean, then chart: exact repeats dropped, missing marks filled with the mean, equal-width bins.

    Built from the cleaning and chart operators: ``dedup_rows``,
    ``fill_mean`` (a scalar subquery, not a join) and ``chart_histogram``.
    """
    from tabwright.operators.cleaning import dedup_rows, fill_mean

    cleaned = fill_mean(dedup_rows(_marks(spark, root)), "marks")
    return chart_histogram(cleaned, "marks", bins)


MARKS_CLEAN_HISTOGRAM_SQL = """
WITH d AS (SELECT DISTINCT * FROM exam_marks),
f AS (SELECT CAST(COALESCE(marks, CAST(TRUNC((SELECT AVG(marks) FROM d)) AS INTEGER)) AS DOUBLE) AS v FROM d),
s AS (SELECT MIN(v) AS lo, MAX(v) AS hi, (MAX(v) - MIN(v)) / 10.0 AS w FROM f),
c AS (SELECT CAST(LEAST(FLOOR((v - lo) / w) + 1, 10) AS INTEGER) AS bin, COUNT(*) AS n FROM f, s GROUP BY 1)
SELECT g.bin, lo + (g.bin - 1) * w AS bin_lo, lo + g.bin * w AS bin_hi, COALESCE(c.n, 0) AS n
FROM (SELECT CAST(range AS INTEGER) AS bin FROM range(1, 11)) g CROSS JOIN s LEFT JOIN c ON c.bin = g.bin
"""


def student_marks_summary_upkeep(spark: SparkSession, root: str, since: str = "2024-12-01 00:00:00") -> DataFrame:
    """Each student's marks in short, stored before ``since`` and then mended from the later entries alone."""
    marks = _marks(spark, root)
    late = ~F.coalesce(F.col("entered_at") < F.lit(since).cast(marks.schema["entered_at"].dataType), F.lit(False))
    before = KeptSummary("student_id", "exam_id", "marks", "entered_at").with_batch(marks.filter(~late))
    after = before.with_batch(marks.filter(late))
    arrived = marks.filter(late).select("student_id").distinct().withColumn("arrived", F.lit(True))
    return after.summary.join(arrived, "student_id", "left").select(
        "student_id",
        F.col("n_items").alias("n_exams"),
        F.col("n_values").alias("n_marks"),
        F.col("total").alias("sum_marks"),
        F.col("least").alias("min_marks"),
        F.col("greatest").alias("max_marks"),
        F.coalesce("arrived", F.lit(False)).alias("updated"),
    )


STUDENT_MARKS_SUMMARY_UPKEEP_SQL = f"""
SELECT student_id, COUNT(*) AS n_exams, COUNT(marks) AS n_marks, COALESCE(SUM(marks), 0) AS sum_marks,
       MIN(marks) AS min_marks, MAX(marks) AS max_marks,
       student_id IN (SELECT student_id FROM exam_marks WHERE entered_at >= '2024-12-01') AS updated
FROM ({LATEST_SQL}) GROUP BY student_id
"""


def exam_day_clashes(spark: SparkSession, root: str) -> DataFrame:
    """Exams of one day that have students in common, and how many."""
    exams = read_table(spark, root, "exams").filter("exam_date is not null").select("exam_id", "exam_date")
    # Only days with several exams can hold a clash, which leaves out most marks before the join.
    shared = exams.groupBy("exam_date").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("exam_date")
    taken = _marks(spark, root).join(exams.join(shared, "exam_date"), "exam_id").select("exam_date", "student_id", "exam_id").distinct()
    first, second = taken.withColumnRenamed("exam_id", "exam_a"), taken.withColumnRenamed("exam_id", "exam_b")
    pairs = first.join(second, ["exam_date", "student_id"]).filter("exam_a < exam_b")
    return pairs.groupBy("exam_a", "exam_b", "exam_date").agg(F.count(F.lit(1)).alias("n_students"))


EXAM_DAY_CLASHES_SQL = """
WITH taken AS (SELECT DISTINCT exam_id, student_id, exam_date FROM exam_marks JOIN exams USING (exam_id) WHERE exam_date IS NOT NULL)
SELECT a.exam_id AS exam_a, b.exam_id AS exam_b, a.exam_date, COUNT(*) AS n_students
FROM taken a JOIN taken b ON a.student_id = b.student_id AND a.exam_date = b.exam_date AND a.exam_id < b.exam_id
GROUP BY ALL
"""
