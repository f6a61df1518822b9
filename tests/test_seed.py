"""The original demo tables (a few hand-entered rows each) and their hand-derived results.

The rows are the small staff-register and film-rental tables the
exercises were written against; names and amounts are made up. They are
written as parquet tables in a scratch folder and the jobs run on them.
"""

from __future__ import annotations

import datetime as dt
import decimal
import tempfile

import pytest

from tabwright.plans import hr, rental

D = decimal.Decimal

# Staff register: (emp_id, emp_name, salary, hire_date, job_title, dept_id, manager_id).
EMPLOYEES = [
    (1, "John Doe", "90000", "2018-05-01", "Manager", 10, None),
    (2, "Mary Jones", "75000", "2019-07-15", "Developer", 20, 1),
    (3, "Sam Smith", "85000", "2020-01-20", "Developer", 30, 1),
    (4, "Jane Lee", "60000", "2021-09-10", "HR Specialist", 10, 1),
    (5, "Robert Brown", "120000", "2017-11-30", "Director", 40, None),
    (6, "Lucy White", "95000", "2019-02-25", "Developer", 50, 5),
    (7, "David Black", "70000", "2020-06-12", "HR Specialist", 10, 1),
    (8, "Peter Green", "110000", "2020-03-01", "Manager", 20, None),
    (9, "Emily Clarke", "92000", "2021-08-23", "Developer", 30, 8),
    (10, "Nina Black", "67000", "2021-05-14", "Developer", 50, 5),
]
DEPARTMENTS = [
    (10, "HR", "New York"),
    (20, "IT", "Bangalore"),
    (30, "Finance", "London"),
    (40, "Marketing", "Los Angeles"),
    (50, "Engineering", "San Francisco"),
]
# Rental desk: renter n rents movie n once, at the movie's price and dates.
RENTALS = [
    (1, "Adithya", "Hyderabad", "LOVE", "Romance", 100, "2023-07-15", "2023-08-15"),
    (2, "Raj", "Mumbai", "ROBOT", "Action", 150, "2023-06-20", "2023-07-20"),
    (3, "Pramod", "Delhi", "COMEDY CENTRAL", "Comedy", 120, "2023-07-10", "2023-08-10"),
    (4, "Sandy", "Kolkata", "THRILLER NIGHT", "Thriller", 180, "2023-07-05", "2023-08-05"),
    (5, "Pankaj", "Bangalore", "HOLIDAY FUN", "Comedy", 130, "2023-07-12", "2023-08-12"),
]


def _d(s):
    return dt.date.fromisoformat(s)


@pytest.fixture(scope="module")
def seed(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    emp = [
        (i, n, D(s), _d(h), t, d, m, "salaried", None, None, None, None)
        for i, n, s, h, t, d, m in EMPLOYEES
    ]
    spark.createDataFrame(
        emp,
        "emp_id bigint, emp_name string, salary decimal(10,2), hire_date date, job_title string, dept_id int, "
        "manager_id bigint, pay_type string, bonus decimal(10,2), hourly_rate decimal(8,2), hours int, stipend decimal(10,2)",
    ).write.parquet(f"{root}/employees.parquet")
    spark.createDataFrame(DEPARTMENTS, "dept_id int, dept_name string, location string").write.parquet(
        f"{root}/departments.parquet"
    )
    spark.createDataFrame(
        [(n, name, f"{name.lower()}@mail.test", "0000000000", addr) for n, name, addr, *_ in RENTALS],
        "renter_id bigint, name string, mail string, phonenumber string, address string",
    ).write.parquet(f"{root}/renters.parquet")
    spark.createDataFrame(
        [(n, title, genre, float(p), _d(i), _d(r)) for n, _, _, title, genre, p, i, r in RENTALS],
        "movie_id int, title string, type string, price double, issue_date date, return_date date",
    ).write.parquet(f"{root}/movies.parquet")
    spark.createDataFrame(
        [(n, n, n, _d(i), _d(r), D(p)) for n, _, _, _, _, p, i, r in RENTALS],
        "inv_no bigint, renter_id bigint, movie_id int, issue_date date, return_date date, price decimal(10,2)",
    ).write.parquet(f"{root}/invoices.parquet")
    return root


def test_totals_by_department(spark, seed):
    got = {r.dept_id: r.total_salary for r in hr.dept_salary_stats(spark, seed).collect()}
    assert got == {10: D("220000.00"), 20: D("185000.00"), 30: D("177000.00"), 40: D("120000.00"), 50: D("162000.00")}


def test_departments_with_more_than_two(spark, seed):
    assert [r.dept_name for r in hr.dept_headcount_over_two(spark, seed).collect()] == ["HR"]


def test_hires_per_year(spark, seed):
    got = {r.hire_year: r.hires for r in hr.hires_per_year(spark, seed).collect()}
    assert got == {2017: 1, 2018: 1, 2019: 2, 2020: 3, 2021: 3}


def test_mean_by_title(spark, seed):
    got = {r.job_title: float(r.avg_salary) for r in hr.mean_salary_by_title(spark, seed).collect()}
    assert got == {"manager": 100000.0, "developer": 82800.0, "hr specialist": 65000.0, "director": 120000.0}


def test_department_of_top_salary(spark, seed):
    assert [r.dept_name for r in hr.dept_of_top_salary(spark, seed).collect()] == ["Marketing"]


def test_equal_to_and_above_department_mean(spark, seed):
    eq = [(r.dept_name, r.dept_id, r.salary) for r in hr.employees_vs_dept_mean(spark, seed).collect()]
    assert eq == [("Marketing", 40, D("120000.00"))]
    above = sorted(r.emp_id for r in hr.employees_vs_dept_mean(spark, seed, cmp=">").collect())
    assert above == [1, 6, 8, 9]


def test_salary_share_first_slice(spark, seed):
    got = {r.emp_id: round(r.salary_percentage, 2) for r in hr.dept_salary_share(spark, seed).collect()}
    want = [40.91, 40.54, 48.02, 27.27, 100.00, 58.64, 31.82, 59.46, 51.98, 41.36]
    assert got == {i + 1: v for i, v in enumerate(want)}


def test_managers_self_join(spark, seed):
    rows = hr.employee_managers(spark, seed).collect()
    assert len(rows) == 10
    assert sorted(r.emp_id for r in rows if r.manager_name is None) == [1, 5, 8]


def test_top_three_and_above_mean(spark, seed):
    assert [r.emp_id for r in sorted(hr.top_three_salaries(spark, seed).collect(), key=lambda r: r.position)] == [5, 8, 6]
    assert sorted(r.emp_id for r in hr.salary_above_mean(spark, seed).collect()) == [1, 5, 6, 8, 9]


def test_rental_seed_results(spark, seed):
    means = {r.genre: r.avg_price for r in rental.mean_price_by_type(spark, seed).collect()}
    assert means == {"romance": 100.0, "action": 150.0, "comedy": 125.0, "thriller": 180.0}
    counts = {r.genre: r.n_movies for r in rental.movie_type_counts(spark, seed, genres=["Comedy", "Thriller"]).collect()}
    assert counts == {"comedy": 2, "thriller": 1}
    assert sorted(r.name for r in rental.renter_name_patterns(spark, seed).collect()) == ["Pankaj", "Pramod"]
    assert sorted(r.name for r in rental.renter_name_patterns(spark, seed, pattern="_a%").collect()) == ["Pankaj", "Raj", "Sandy"]
    dates = {r.inv_no: r.formatted for r in rental.invoice_date_render(spark, seed).collect()}
    assert dates[1] == "15-07-23"


# School: (student_id, first_name, last_name, dob, admission_date, department_id, department_name).
STUDENTS = [
    (1, "Alice", "Johnson", "2000-05-12", "2023-01-15", 1, None),
    (2, "Bob", "Smith", "1999-07-22", "2022-12-10", 2, "Electronics"),
    (3, "Charlie", "Davis", "2001-02-03", "2023-03-20", 1, None),
]
COURSES = [(101, "Database Systems", 1, 4), (102, "Circuit Analysis", 2, 3), (103, "Thermodynamics", 3, 4)]
EXAMS = [(1, "Midterm Exam", "2023-05-15", 101), (2, "Final Exam", "2023-06-10", 102), (3, "Final Exam", "2023-06-20", 103)]
EXAM_MARKS = [(1, 1, 85), (2, 2, 78), (3, 3, 88)]


@pytest.fixture(scope="module")
def school_seed(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.createDataFrame(
        [(i, f, l, f"{f.lower()}@mail.test", _d(b), _d(a), d, n, None, None) for i, f, l, b, a, d, n in STUDENTS],
        "student_id bigint, first_name string, last_name string, email string, dob date, admission_date date, "
        "department_id int, department_name string, class_no int, marks int",
    ).write.parquet(f"{root}/students.parquet")
    spark.createDataFrame(COURSES, "course_id int, course_name string, department_id int, credits int").write.parquet(
        f"{root}/courses.parquet"
    )
    spark.createDataFrame(
        [(i, n, _d(d), c) for i, n, d, c in EXAMS], "exam_id int, exam_name string, exam_date date, course_id int"
    ).write.parquet(f"{root}/exams.parquet")
    spark.createDataFrame(
        [(e, s, m, dt.datetime(2023, 7, 1, 9, 0)) for e, s, m in EXAM_MARKS],
        "exam_id int, student_id bigint, marks int, entered_at timestamp_ntz",
    ).write.parquet(f"{root}/exam_marks.parquet")
    return root


def test_school_seed_results(spark, school_seed):
    from tabwright.plans import marks, school

    by_name = {r.department_name: r.n_students for r in school.students_by_department_name(spark, school_seed).collect()}
    assert by_name[None] == 2 and sum(by_name.values()) == 3
    above = sorted((r.first_name, r.marks) for r in marks.marks_above_mean(spark, school_seed).collect())
    assert above == [("Alice", 85), ("Charlie", 88)]
    days = {r.exam_id: r.day_of_week for r in school.exam_weekdays(spark, school_seed).collect()}
    assert days == {1: "Monday", 2: "Saturday", 3: "Tuesday"}
    top = sorted((r.rank, r.name) for r in marks.exam_rank_top(spark, school_seed).collect())
    assert top == [(1, "Charlie Davis"), (2, "Alice Johnson")]
    bonus = {r.exam_id: r.marks for r in marks.marks_bonus(spark, school_seed).collect()}
    assert bonus == {1: 90, 2: 78, 3: 88}
    assert school.students_without_marks(spark, school_seed).count() == 0
