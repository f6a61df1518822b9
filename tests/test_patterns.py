"""Many LIKE patterns at once against one LIKE per pattern, on made-up texts."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from tabwright.operators.patterns import PatternSet, filter_like_any, like_any
from tabwright.plans import rental
from tests.oracle import assert_same

FIXED = ["", "%", "_", "__%", "a%", "%a", "%a%b%", "a_b", r"%\%%", r"\_%", r"%\\", "%ab%ab%", "%é_", "ab", "AB%", "%a\nb%"]


@pytest.mark.parametrize("ignore_case", [False, True])
def test_every_pattern_finds_what_like_finds(spark, ignore_case):
    pick = random.Random(6)
    word = lambda letters, n: "".join(pick.choices(letters, k=pick.randint(0, n)))
    patterns = list(dict.fromkeys(FIXED + [word("abB%_", 6) for _ in range(60)]))
    texts = [None, "", "%", "_x", "x\\", "é𝄞", "a\nb", "ab" * 20] + [word("abAB%_é", 9) for _ in range(300)]
    df = spark.createDataFrame(list(enumerate(texts)), "id int, t string")
    got = {r.id: r.found for r in df.select("id", like_any("t", patterns, ignore_case).alias("found")).collect()}
    one = lambda p: F.col("t").ilike(p) if ignore_case else F.col("t").like(p)
    plain = df.select("id", F.array(*[one(p) for p in patterns]).alias("hits")).collect()
    want = {r.id: None if texts[r.id] is None else [p for p, hit in zip(patterns, r.hits) if hit] for r in plain}
    assert got == want
    assert filter_like_any(df, "t", ["a%", "%b"], ignore_case).count() == df.filter(one("a%") | one("%b")).count()


def test_no_patterns_and_wrong_ones(spark):
    df = spark.createDataFrame([("a",)], "t string")
    assert filter_like_any(df, "t", []).count() == 0
    with pytest.raises(ValueError):
        like_any("t", ["a\\b"])


def test_long_texts_take_one_pass():
    text = "ab" * 100_000
    assert PatternSet(["%a%b%a%b%c", "%ba%ab%", "a%b", "%c%"]).matching(text) == [1, 2]


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_titles_within_titles_match_their_sql(spark, request, folder):
    root = request.getfixturevalue(folder)
    assert_same(rental.titles_within_titles(spark, root), root, rental.TITLES_WITHIN_TITLES_SQL)
