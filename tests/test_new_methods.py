"""Hierarchies, text search and kept summaries against plain-Python versions.

All rows below are made up for the tests.
"""

from __future__ import annotations

import random
import re
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tabwright.operators import text
from tabwright.operators.hierarchy import team_totals
from tabwright.operators.matrix import exact_percentiles, stat_correlation, values_at
from tabwright.operators.relational import subquery_above_average, subquery_correlated
from tabwright.operators.summaries import KeptSummary
from tabwright.operators.tables import source_csv, write_interleaved
from tabwright.operators.text import text_index, text_search
from tabwright.operators.versions import differing_folders, store_version, version_changes
from tabwright.plans import articles, changes, hr, layouts, marks, rental
from tests.oracle import assert_same


def teams(staff):
    """Everyone's chain of managers, walked link by link."""
    up, pay, out = {k: m for k, m, _ in staff}, {k: v or 0 for k, _, v in staff}, {}
    for k in up:
        at, steps, seen = up[k], 1, {k}
        while at in up and at not in seen:
            direct, size, total, levels = out.get(at, (0, 0, 0, 0))
            out[at] = (direct + (steps == 1), size + 1, total + pay[k], max(levels, steps))
            seen.add(at)
            at, steps = up[at], steps + 1
    return out


CHAIN = [(i, i + 1 if i < 40 else None, 1) for i in range(41)]
LOOPS = [(1, 2, 5), (2, 3, None), (3, 1, 7), (4, 3, 1), (5, 4, 1), (6, 5, 1), (7, 1, 2), (8, 8, 3), (9, 8, 3), (10, 77, 4), (11, 10, 4), (12, 13, 1), (13, 12, 1), (14, None, 9)]


@pytest.mark.parametrize("staff", [CHAIN, LOOPS, [(1, None, 1)], []])
def test_team_totals_of_chains_and_loops(spark, staff):
    df = spark.createDataFrame(staff, "id long, boss long, pay int")
    got = {r["id"]: tuple(r)[1:] for r in team_totals(df, "id", "boss", "pay").collect()}
    assert got == {k: (d, n, Decimal(t), v) for k, (d, n, t, v) in teams(staff).items()}


def test_team_totals_of_random_links(spark):
    pick = random.Random(3)
    staff = [(i, pick.choice([None, *range(320)]), pick.randint(0, 9)) for i in range(300)]
    df = spark.createDataFrame(staff, "id long, boss long, pay int")
    got = {r["id"]: tuple(r)[1:] for r in team_totals(df, "id", "boss", "pay").collect()}
    assert got == {k: (d, n, Decimal(t), v) for k, (d, n, t, v) in teams(staff).items()}


def test_search_finds_words_and_phrases(spark):
    texts = ["To be, or not to be", "be to BE to be", "", None, "tobe", "not: to", "été à l'été"]
    index = text_index(spark.createDataFrame(list(enumerate(texts)), "id long, t string"), "id", "t")
    searches = ["to be", "to be", "be", "not to be", "to to", "été", "?!", "be missing"]
    want = set()
    for s in searches:
        asked = re.findall(r"\w+", s.lower())
        for i, t in enumerate(texts):
            own = re.findall(r"\w+", (t or "").lower())
            if asked and set(asked) <= set(own):
                want.add((s, i, sum(own[k : k + len(asked)] == asked for k in range(len(own)))))
    assert {tuple(r) for r in text_search(index, searches).collect()} == want


def test_texts_are_indexed_in_one_shuffle(spark, monkeypatch):
    written = []
    monkeypatch.setattr(text, "write_version", lambda df, table: written.append(df) or df)
    texts = [(1, "a b a"), (1, "b a"), (2, None), (3, "b, b a"), (None, "a")]
    index = text_index(spark.createDataFrame(texts, "id long, t string"), "id", "t")
    plan = written[0]._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1
    assert {(r.term, r.id, tuple(r.places)) for r in index.collect()} == {
        ("a", 1, (0, 2)), ("b", 1, (1,)), ("b", 1, (0,)), ("a", 1, (1,)), ("b", 3, (0, 1)), ("a", 3, (2,)), ("a", None, (0,)),
    }


def test_search_skips_other_terms(spark):
    index = text_index(spark.createDataFrame([(1, "a b c")], "id long, t string"), "id", "t")
    plan = text_search(index, ["b"])._jdf.queryExecution().toString()
    assert re.search(r"PushedFilters: \[.*(In|EqualTo)\(?term", plan)


def test_kept_summary_equals_a_new_one(spark):
    pick = random.Random(5)
    row = lambda t: (pick.randint(1, 30), pick.randint(1, 4), t + pick.randint(0, 5), pick.choice([None, *range(9)]))
    batches = [[row(10 * b) for _ in range(60 if b == 0 else 8)] for b in range(4)]
    kept, seen = KeptSummary("g", "i", "v", "at", folders=4), []
    for rows in batches:
        kept, seen = kept.with_batch(spark.createDataFrame(rows, "g int, i int, at int, v int")), seen + rows
        newest = {}
        for g, i, at, v in sorted(seen, key=lambda r: (r[2], r[3] is not None, r[3] or 0)):
            newest[g, i] = v
        want = set()
        for g in {g for g, _ in newest}:
            own = [v for (k, _), v in newest.items() if k == g]
            there = [v for v in own if v is not None]
            want.add((g, len(own), len(there), sum(there), min(there, default=None), max(there, default=None)))
        assert {tuple(r) for r in kept.summary.collect()} == want


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_jobs_match_their_sql(spark, request, folder):
    root = request.getfixturevalue(folder)
    assert_same(hr.manager_team_totals(spark, root), root, hr.MANAGER_TEAM_TOTALS_SQL)
    assert_same(articles.article_text_search(spark, root), root, articles.ARTICLE_TEXT_SEARCH_SQL)
    assert_same(marks.student_marks_summary_upkeep(spark, root), root, marks.STUDENT_MARKS_SUMMARY_UPKEEP_SQL)
    assert_same(marks.exam_day_clashes(spark, root), root, marks.EXAM_DAY_CLASHES_SQL)
    assert_same(changes.students_versions_diff(spark, root), root, changes.STUDENTS_VERSIONS_DIFF_SQL)
    assert_same(layouts.invoices_two_way_layout(spark, root), root, layouts.INVOICES_TWO_WAY_LAYOUT_SQL)
    assert_same(rental.renter_cohort_retention(spark, root), root, rental.RENTER_COHORT_RETENTION_SQL)


def test_means_of_large_groups_are_compared_exactly(spark):
    df = spark.range(30_001).selectExpr("id", "1 AS g", "IF(id = 0, 0, 1) AS v")
    assert subquery_above_average(df, "v").count() == 30_000
    assert subquery_correlated(df, ["g"], "v", "=").count() == 0
    assert subquery_correlated(df, ["g"], "v", ">").count() == 30_000


def test_correlation_counts_rows_with_both_values(spark):
    df = spark.createDataFrame([(1, 2), (2, 4), (3, 6), (None, 900), (500, None)], "a int, b int")
    assert all(r["r"] == pytest.approx(1) for r in stat_correlation(df, ["a", "b"]).collect())


def test_csv_tells_null_from_empty_text(spark, tmp_path):
    (tmp_path / "rows.csv").write_text('a,b,c\n1,"",x\n2,,\n3,"a ""b""",\n')
    got = source_csv(spark, str(tmp_path / "rows.csv"), "a int, b string, c string").collect()
    assert [tuple(r) for r in got] == [(1, "", "x"), (2, None, None), (3, 'a "b"', None)]


def test_places_among_distinct_and_tied_values(spark):
    df = spark.range(40_000).selectExpr("IF(id % 4 = 0, 7.0D, sin(id) * id) AS x").unionAll(spark.createDataFrame([(None,)], "x double"))
    values = sorted(r.x for r in df.collect() if r.x is not None)
    places = [0, 1, 9_999, 20_000, 25_000, 39_998, 39_999]
    # A coarse sketch, so that ranges have to be narrowed several times.
    assert values_at(df, "x", places, accuracy=20) == {p: values[p] for p in places}
    got = exact_percentiles(df, "x", [0, 33.3, 50, 100])
    at = 0.333 * 39_999
    want = values[int(at)] + (at % 1) * (values[int(at) + 1] - values[int(at)])
    assert got[33.3] == pytest.approx(want) and got[0] == values[0] and got[100] == values[-1]
    assert exact_percentiles(df.filter("x is null"), "x", [50]) == {50: None}


def test_lookups_on_either_column_skip_most_files(spark, tmp_path):
    df = spark.range(20_000).selectExpr("id", "cast(rand(1) * 1000 AS int) AS a", "IF(id % 50 = 0, NULL, cast(rand(2) * 1000 AS int)) AS b")
    write_interleaved(df, path := str(tmp_path / "rows"), ["a", "b"], files=64)
    stored = spark.read.parquet(path)
    assert stored.exceptAll(df).isEmpty() and stored.count() == 20_000
    spans = [pq.ParquetFile(f).metadata.row_group(0) for f in Path(path).glob("*.parquet")]
    for column, low, high in ((1, 400, 410), (2, 700, 710)):
        stats = [g.column(column).statistics for g in spans]
        read = sum(s.has_min_max and s.min <= high and s.max >= low for s in stats)
        assert 0 < read <= len(spans) / 3


def test_versions_are_compared_where_digests_differ(spark):
    schema = "k int, a string, b string"
    old = store_version(spark.createDataFrame([(1, "x", None), (2, "x", "y"), (3, None, "x"), (4, "", "z")], schema), "k", 64)
    new = store_version(spark.createDataFrame([(1, None, "x"), (2, "x", "y"), (4, None, "Z"), (5, None, None)], schema), "k", 64)
    want = {(1, "UPDATE", "a,b"), (3, "DELETE", None), (4, "UPDATE", "a,b"), (5, "INSERT", None)}
    assert {tuple(r) for r in version_changes(old, new).collect()} == want
    swap = {"INSERT": "DELETE", "DELETE": "INSERT", "UPDATE": "UPDATE"}
    assert {tuple(r) for r in version_changes(new, old).collect()} == {(k, swap[a], c) for k, a, c in want}
    assert differing_folders(old, old) == [] and version_changes(old, old).isEmpty()
    assert len(differing_folders(old, new)) <= 4
