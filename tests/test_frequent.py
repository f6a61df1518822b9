"""Merged summaries of frequent values against plain counts of made-up rows."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import pytest

from tabwright.operators.frequent import frequent_values, value_summary
from tabwright.plans import rental
from tests.oracle import assert_same

START = dt.date(2024, 2, 20)


def test_counts_lie_within_their_bounds(spark):
    pick, slots = random.Random(4), 12
    rows = [(START + dt.timedelta(pick.randrange(20)), int(pick.paretovariate(0.6)) % 200) for _ in range(4000)]
    odd = [(None, 1), (START, None)]
    summary = value_summary(spark.createDataFrame(rows + odd, "d date, v int"), "d", "v", slots).cache()
    assert all(len(r.kept) < slots for r in summary.collect())
    spans = [("all", 0, 19), ("one", 3, 3), ("some", 5, 14), ("none", 40, 50)]
    spans = [(s, START + dt.timedelta(a), START + dt.timedelta(b)) for s, a, b in spans]
    got = frequent_values(summary, spark.createDataFrame(spans, "span string, first date, last date"), top=1000).collect()
    assert any(r.at_least < r.at_most for r in got)
    for span, first, last in spans:
        true = Counter(v for d, v in rows if first <= d <= last)
        found = {r.value: r for r in got if r.span == span}
        assert all(r.at_least <= true[v] <= r.at_most <= r.at_least + true.total() / slots for v, r in found.items())
        assert {v for v, n in true.items() if n * slots > true.total()} <= set(found)


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_popular_movies_match_their_sql(spark, request, folder):
    root = request.getfixturevalue(folder)
    assert_same(rental.movies_popular_lately(spark, root), root, rental.MOVIES_POPULAR_LATELY_SQL)
