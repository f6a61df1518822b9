"""Staff register reports over ``employees`` and ``departments``.

Department-level figures are aggregated before they meet employee rows:
the grouped side has one row per department, so the join that brings a
total or mean back to each employee never shuffles the employee table
by a handful of department keys. Company-wide scalars (mean, maximum)
are one-row aggregates cross-joined back, which is bounded by design.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.functions.dates import year_range
from tabwright.functions.numeric import share_percent
from tabwright.functions.text import fold_key
from tabwright.operators.hierarchy import team_totals
from tabwright.operators.ordering import top_k
from tabwright.operators.quality import check_foreign_key
from tabwright.sources.tables import read_table


def _emp(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "employees")


def _dept(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "departments")


# ------------------------------------------------------------------ salary share

def dept_salary_share(spark: SparkSession, root: str) -> DataFrame:
    """Each employee's salary as a percentage of their department's total."""
    emp = _emp(spark, root).filter(F.col("dept_id").isNotNull())
    totals = emp.groupBy("dept_id").agg(F.sum("salary").alias("dept_total"))
    return (
        emp.join(totals, "dept_id")
        .select(
            "dept_id", "emp_id", "emp_name", "salary",
            share_percent(F.col("salary"), F.col("dept_total")).alias("salary_percentage"),
        )
        .orderBy("dept_id", "emp_name", "emp_id")
    )


DEPT_SALARY_SHARE_SQL = """
SELECT e.dept_id, e.emp_id, e.emp_name, e.salary,
       CAST(e.salary AS DOUBLE) / NULLIF(CAST(t.total AS DOUBLE), 0) * 100 AS salary_percentage
FROM employees e
JOIN (SELECT dept_id, SUM(salary) AS total FROM employees WHERE dept_id IS NOT NULL GROUP BY dept_id) t
  ON e.dept_id = t.dept_id
"""


def dept_salary_stats(spark: SparkSession, root: str) -> DataFrame:
    """Headcount, salary total and mean per department code (NULL is a group)."""
    return _emp(spark, root).groupBy("dept_id").agg(
        F.count(F.lit(1)).alias("n_employees"),
        F.sum("salary").alias("total_salary"),
        F.avg("salary").alias("avg_salary"),
    )


DEPT_SALARY_STATS_SQL = """
SELECT dept_id, COUNT(*) AS n_employees, SUM(salary) AS total_salary, AVG(salary) AS avg_salary
FROM employees GROUP BY dept_id
"""


def dept_headcount_over_two(spark: SparkSession, root: str, threshold: int = 2) -> DataFrame:
    """Whole department rows whose headcount exceeds ``threshold``."""
    counts = _emp(spark, root).groupBy("dept_id").agg(F.count(F.lit(1)).alias("n"))
    big = counts.filter(F.col("n") > threshold)
    return _dept(spark, root).join(big, "dept_id", "left_semi").select("dept_id", "dept_name", "location")


DEPT_HEADCOUNT_OVER_TWO_SQL = """
SELECT d.dept_id, d.dept_name, d.location FROM departments d
WHERE (SELECT COUNT(*) FROM employees e WHERE e.dept_id = d.dept_id) > 2
"""


def hires_per_year(spark: SparkSession, root: str) -> DataFrame:
    """Employees hired per calendar year; NULL hire dates form one row."""
    return _emp(spark, root).groupBy(F.year("hire_date").cast("int").alias("hire_year")).agg(
        F.count(F.lit(1)).alias("hires")
    )


HIRES_PER_YEAR_SQL = """
SELECT CAST(year(hire_date) AS INTEGER) AS hire_year, COUNT(*) AS hires FROM employees GROUP BY 1
"""


def mean_salary_by_title(spark: SparkSession, root: str) -> DataFrame:
    """Mean salary per job title, case and surrounding blanks ignored."""
    return _emp(spark, root).groupBy(fold_key("job_title").alias("job_title")).agg(
        F.count(F.lit(1)).alias("n_employees"), F.avg("salary").alias("avg_salary")
    )


MEAN_SALARY_BY_TITLE_SQL = r"""
SELECT lower(regexp_replace(job_title, '^\s+|\s+$', '', 'g')) AS job_title,
       COUNT(*) AS n_employees, AVG(salary) AS avg_salary
FROM employees GROUP BY 1
"""


def dept_of_top_salary(spark: SparkSession, root: str) -> DataFrame:
    """Departments of the employees earning the company's highest salary."""
    emp = _emp(spark, root)
    at_top = emp.filter(F.col("salary") == emp.select(F.max("salary")).scalar())
    return at_top.join(_dept(spark, root), "dept_id").select("emp_id", "dept_id", "dept_name")


DEPT_OF_TOP_SALARY_SQL = """
SELECT e.emp_id, e.dept_id, d.dept_name FROM employees e JOIN departments d ON e.dept_id = d.dept_id
WHERE e.salary = (SELECT MAX(salary) FROM employees)
"""


def employees_vs_dept_mean(spark: SparkSession, root: str, cmp: str = "=") -> DataFrame:
    """Employees whose salary equals (or exceeds) their department's exact mean.

    ``salary = sum / n`` is tested as ``salary * n = sum`` so no rounded
    mean takes part.
    """
    emp = _emp(spark, root).filter(F.col("salary").isNotNull())
    stats = emp.groupBy("dept_id").agg(F.sum("salary").alias("total"), F.count(F.lit(1)).alias("n"))
    lhs = F.col("salary") * F.col("n")
    test = {"=": lhs == F.col("total"), ">": lhs > F.col("total")}[cmp]
    return (
        emp.join(stats, "dept_id")
        .filter(test)
        .join(_dept(spark, root), "dept_id")
        .select("emp_id", "dept_name", "dept_id", "salary")
    )


EMPLOYEES_VS_DEPT_MEAN_SQL = """
SELECT e.emp_id, d.dept_name, e.dept_id, e.salary FROM employees e JOIN departments d ON e.dept_id = d.dept_id
WHERE e.salary IS NOT NULL
  AND e.salary * (SELECT COUNT(salary) FROM employees x WHERE x.dept_id = e.dept_id)
      = (SELECT SUM(salary) FROM employees x WHERE x.dept_id = e.dept_id)
"""


def employee_managers(spark: SparkSession, root: str) -> DataFrame:
    """Every employee with the name of their direct manager."""
    emp = _emp(spark, root)
    mgr = emp.select(F.col("emp_id").alias("manager_id"), F.col("emp_name").alias("manager_name"))
    return emp.select("emp_id", "emp_name", "dept_id", "manager_id").join(mgr, "manager_id", "left").select(
        "emp_id", "emp_name", "dept_id", "manager_id", "manager_name"
    )


EMPLOYEE_MANAGERS_SQL = """
SELECT e.emp_id, e.emp_name, e.dept_id, e.manager_id, m.emp_name AS manager_name
FROM employees e LEFT JOIN employees m ON e.manager_id = m.emp_id
"""


def top_three_salaries(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """The ``k`` highest-paid employees, NULL salaries last, ties by id."""
    emp = _emp(spark, root).select("emp_id", "emp_name", "salary")
    ranked = top_k(emp, [F.col("salary").desc_nulls_last(), F.col("emp_id").asc()], k)
    return ranked.select(F.col("position").cast("int"), "emp_id", "emp_name", "salary")


TOP_THREE_SALARIES_SQL = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY salary DESC NULLS LAST, emp_id) AS INTEGER) AS position,
       emp_id, emp_name, salary
FROM employees ORDER BY salary DESC NULLS LAST, emp_id LIMIT 3
"""


def salary_above_mean(spark: SparkSession, root: str) -> DataFrame:
    """Employees paid strictly more than the exact company-wide mean."""
    emp = _emp(spark, root)
    total = emp.select(F.sum("salary")).scalar()
    n = emp.select(F.count("salary")).scalar()
    return emp.filter(F.col("salary") * n > total).select("emp_id", "emp_name", "salary")


SALARY_ABOVE_MEAN_SQL = """
SELECT emp_id, emp_name, salary FROM employees
WHERE salary * (SELECT COUNT(salary) FROM employees) > (SELECT SUM(salary) FROM employees)
"""


def pay_expr() -> F.Column:
    """Pay by pay type: salary plus bonus, rate times hours, or stipend."""
    kind = F.col("pay_type")
    pay = (
        F.when(kind == "salaried", F.col("salary") + F.coalesce(F.col("bonus"), F.lit(0)))
        .when(kind == "hourly", F.col("hourly_rate") * F.col("hours"))
        .when(kind == "stipend", F.col("stipend"))
    )
    return pay.cast("decimal(20,2)")


def payroll_by_kind(spark: SparkSession, root: str) -> DataFrame:
    """Pay for each employee computed from the fields of its pay type."""
    return _emp(spark, root).select("emp_id", "pay_type", pay_expr().alias("pay"))


PAY_CASE_SQL = """
CAST(CASE pay_type WHEN 'salaried' THEN salary + COALESCE(bonus, 0)
                   WHEN 'hourly' THEN hourly_rate * hours
                   WHEN 'stipend' THEN stipend END AS DECIMAL(20,2))
"""

PAYROLL_BY_KIND_SQL = f"SELECT emp_id, pay_type, {PAY_CASE_SQL} AS pay FROM employees"


def dept_payroll_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per department: headcount and payroll by pay type and in total."""
    emp = _emp(spark, root).select("dept_id", "pay_type", pay_expr().alias("pay"))

    def part(kind: str) -> F.Column:
        return F.coalesce(F.sum(F.when(F.col("pay_type") == kind, F.col("pay"))), F.lit(0)).cast("decimal(22,2)")

    per_dept = emp.groupBy("dept_id").agg(
        F.count(F.lit(1)).alias("headcount"),
        part("salaried").alias("salaried_pay"),
        part("hourly").alias("hourly_pay"),
        part("stipend").alias("stipend_pay"),
    )
    zero = F.lit(0).cast("decimal(22,2)")
    out = _dept(spark, root).join(per_dept, "dept_id", "left").select(
        "dept_id",
        "dept_name",
        F.coalesce(F.col("headcount"), F.lit(0)).cast("bigint").alias("headcount"),
        F.coalesce(F.col("salaried_pay"), zero).alias("salaried_pay"),
        F.coalesce(F.col("hourly_pay"), zero).alias("hourly_pay"),
        F.coalesce(F.col("stipend_pay"), zero).alias("stipend_pay"),
    )
    total = (F.col("salaried_pay") + F.col("hourly_pay") + F.col("stipend_pay")).cast("decimal(23,2)")
    return out.withColumn("total_pay", total)


DEPT_PAYROLL_SUMMARY_SQL = f"""
WITH p AS (SELECT dept_id, pay_type, {PAY_CASE_SQL} AS pay FROM employees)
SELECT d.dept_id, d.dept_name,
       (SELECT COUNT(*) FROM p WHERE p.dept_id = d.dept_id) AS headcount,
       COALESCE((SELECT SUM(pay) FROM p WHERE p.dept_id = d.dept_id AND pay_type = 'salaried'), 0) AS salaried_pay,
       COALESCE((SELECT SUM(pay) FROM p WHERE p.dept_id = d.dept_id AND pay_type = 'hourly'), 0) AS hourly_pay,
       COALESCE((SELECT SUM(pay) FROM p WHERE p.dept_id = d.dept_id AND pay_type = 'stipend'), 0) AS stipend_pay,
       COALESCE((SELECT SUM(pay) FROM p WHERE p.dept_id = d.dept_id
                 AND pay_type IN ('salaried', 'hourly', 'stipend')), 0) AS total_pay
FROM departments d
"""


def annual_pay(spark: SparkSession, root: str) -> DataFrame:
    """Names and annual salaries (salary times twelve, exact)."""
    return _emp(spark, root).select(
        "emp_id", "emp_name", (F.col("salary") * F.lit(12)).cast("decimal(13,2)").alias("annual_salary")
    )


ANNUAL_PAY_SQL = "SELECT emp_id, emp_name, salary * 12 AS annual_salary FROM employees"


def employee_manager_orphans(spark: SparkSession, root: str) -> DataFrame:
    """Employees pointing at a manager or department that does not exist."""
    emp = _emp(spark, root)
    bad_mgr = check_foreign_key(emp, emp, "manager_id", ["emp_id"]).select(
        "emp_id", F.lit("manager").alias("reference"), F.col("manager_id").alias("missing_id")
    )
    bad_dept = check_foreign_key(emp, _dept(spark, root), "dept_id").select(
        "emp_id", F.lit("department").alias("reference"), F.col("dept_id").cast("bigint").alias("missing_id")
    )
    return bad_mgr.unionByName(bad_dept)


EMPLOYEE_MANAGER_ORPHANS_SQL = """
SELECT emp_id, 'manager' AS reference, manager_id AS missing_id FROM employees e
WHERE manager_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM employees m WHERE m.emp_id = e.manager_id)
UNION ALL
SELECT emp_id, 'department', CAST(dept_id AS BIGINT) FROM employees e
WHERE dept_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM departments d WHERE d.dept_id = e.dept_id)
"""


def employees_of_named_depts(spark: SparkSession, root: str, names: list[str] | None = None) -> DataFrame:
    """Employees of departments given by name, ignoring letter case."""
    wanted = [n.lower() for n in (names if names is not None else ["finance"])]
    depts = _dept(spark, root).filter(F.lower("dept_name").isin(wanted)).select("dept_id", "dept_name")
    return _emp(spark, root).join(depts, "dept_id").select("emp_id", "emp_name", "dept_name")


EMPLOYEES_OF_NAMED_DEPTS_SQL = """
SELECT e.emp_id, e.emp_name, d.dept_name FROM employees e JOIN departments d ON e.dept_id = d.dept_id
WHERE lower(d.dept_name) IN ('finance')
"""


def employee_department_location(spark: SparkSession, root: str) -> DataFrame:
    """Each employee with their department's name and location."""
    return _emp(spark, root).join(_dept(spark, root), "dept_id").select("emp_id", "emp_name", "dept_name", "location")


EMPLOYEE_DEPARTMENT_LOCATION_SQL = """
SELECT e.emp_id, e.emp_name, d.dept_name, d.location FROM employees e JOIN departments d ON e.dept_id = d.dept_id
"""


def salary_band_filters(
    spark: SparkSession, root: str, lo: float = 50000, hi: float = 80000, mode: str = "inside"
) -> DataFrame:
    """Employees inside an open salary band, or outside a closed one."""
    s = F.col("salary")
    lo_c, hi_c = F.lit(lo).cast("decimal(12,2)"), F.lit(hi).cast("decimal(12,2)")
    cond = (s > lo_c) & (s < hi_c) if mode == "inside" else (s < lo_c) | (s > hi_c)
    return _emp(spark, root).filter(cond).select("emp_id", "emp_name", "salary")


SALARY_BAND_FILTERS_SQL = "SELECT emp_id, emp_name, salary FROM employees WHERE salary > 50000 AND salary < 80000"


def dept_headcount_by_name(spark: SparkSession, root: str) -> DataFrame:
    """Employees per department name (inner match on dept_id).

    Employees are counted per dept_id first, so only one row per
    department reaches the join.
    """
    per_id = _emp(spark, root).groupBy("dept_id").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_id.join(_dept(spark, root), "dept_id")
        .groupBy("dept_name")
        .agg(F.sum("n").cast("bigint").alias("n_employees"))
    )


DEPT_HEADCOUNT_BY_NAME_SQL = """
SELECT d.dept_name, COUNT(*) AS n_employees FROM employees e JOIN departments d ON e.dept_id = d.dept_id
GROUP BY d.dept_name
"""


def salary_extremes(spark: SparkSession, root: str) -> DataFrame:
    """Company-wide headcount and highest and lowest salary."""
    return _emp(spark, root).agg(
        F.count(F.lit(1)).alias("n_employees"), F.max("salary").alias("max_salary"), F.min("salary").alias("min_salary")
    )


SALARY_EXTREMES_SQL = "SELECT COUNT(*) AS n_employees, MAX(salary), MIN(salary) FROM employees"


def employee_name_filters(
    spark: SparkSession, root: str, prefix: str | None = "n", suffix: str | None = "a"
) -> DataFrame:
    """Employees whose name starts and/or ends with given text, ignoring the case of whole characters."""
    name = F.col("emp_name")
    cond = F.lit(True)
    if prefix is not None:
        cond = cond & (F.lower(F.left(name, F.lit(len(prefix)))) == F.lower(F.lit(prefix)))
    if suffix is not None:
        cond = cond & (F.lower(F.right(name, F.lit(len(suffix)))) == F.lower(F.lit(suffix)))
    return _emp(spark, root).filter(cond).select("emp_id", "emp_name")


EMPLOYEE_NAME_FILTERS_SQL = """
SELECT emp_id, emp_name FROM employees WHERE starts_with(lower(emp_name), 'n') AND suffix(lower(emp_name), 'a')
"""


def employee_name_length(spark: SparkSession, root: str) -> DataFrame:
    """Length of each employee name in UTF-8 bytes and in code points."""
    return _emp(spark, root).select(
        "emp_id",
        "emp_name",
        F.octet_length("emp_name").cast("int").alias("n_bytes"),
        F.char_length("emp_name").cast("int").alias("n_chars"),
    )


EMPLOYEE_NAME_LENGTH_SQL = """
SELECT emp_id, emp_name, CAST(octet_length(encode(emp_name)) AS INTEGER) AS n_bytes,
       CAST(length(emp_name) AS INTEGER) AS n_chars FROM employees
"""


def employees_hired_in_year(spark: SparkSession, root: str, year: int = 2020, op: str = "=") -> DataFrame:
    """Employees hired in (``=``) or after (``>``) a calendar year."""
    return _emp(spark, root).filter(year_range("hire_date", year, op)).select("emp_id", "emp_name", "hire_date")


EMPLOYEES_HIRED_IN_YEAR_SQL = "SELECT emp_id, emp_name, hire_date FROM employees WHERE year(hire_date) = 2020"


def employees_manager_presence(spark: SparkSession, root: str, has_manager: bool = True) -> DataFrame:
    """Employees that have a manager id, or that have none."""
    m = F.col("manager_id")
    return _emp(spark, root).filter(m.isNotNull() if has_manager else m.isNull()).select(
        "emp_id", "emp_name", "manager_id"
    )


EMPLOYEES_MANAGER_PRESENCE_SQL = "SELECT emp_id, emp_name, manager_id FROM employees WHERE manager_id IS NOT NULL"


def distinct_job_titles(spark: SparkSession, root: str) -> DataFrame:
    """Distinct job titles exactly as stored, with their headcount."""
    return _emp(spark, root).groupBy("job_title").agg(F.count(F.lit(1)).alias("n_employees"))


DISTINCT_JOB_TITLES_SQL = "SELECT job_title, COUNT(*) AS n_employees FROM employees GROUP BY job_title"


# ------------------------------------------------------------------ whole teams

def manager_team_totals(spark: SparkSession, root: str) -> DataFrame:
    """Size, salaries and depth of everyone below each manager, through all levels."""
    emp = _emp(spark, root)
    totals = team_totals(emp, "emp_id", "manager_id", "salary")
    return totals.join(emp.select("emp_id", "emp_name"), "emp_id").select(
        "emp_id", "emp_name", "direct", "team_size", F.col("team_total").cast("decimal(20,2)").alias("team_salary"), "levels"
    )


MANAGER_TEAM_TOTALS_SQL = """
WITH RECURSIVE above(member, manager, path) AS (
  SELECT e.emp_id, m.emp_id, [e.emp_id, m.emp_id] FROM employees e JOIN employees m ON e.manager_id = m.emp_id
  UNION ALL
  SELECT a.member, m.emp_id, list_append(a.path, m.emp_id)
  FROM above a JOIN employees e ON e.emp_id = a.manager JOIN employees m ON e.manager_id = m.emp_id
  WHERE NOT list_contains(a.path, m.emp_id))
SELECT m.emp_id, m.emp_name, COUNT(*) FILTER (e.manager_id = m.emp_id) AS direct, COUNT(*) AS team_size,
       COALESCE(SUM(e.salary), 0) AS team_salary, MAX(len(path) - 1) AS levels
FROM above JOIN employees e ON e.emp_id = member JOIN employees m ON m.emp_id = manager
WHERE member <> manager
GROUP BY m.emp_id, m.emp_name
"""
