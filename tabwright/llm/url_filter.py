"""Allow or block URLs: by rule where one fits, else by boosted trees.

A rule is a host and the beginning of a path. It fits that host and its
subdomains; the longest fitting rule wins. The URLs that rules judge are
the labelled ones from which gradient-boosted trees learn to judge the
rest, by lexical features: lengths, depth, digit ratio, entropy, parameter
counts, and how often URLs with the same host ending or first folder are
blocked. Those shares count all labelled URLs; only the trees are fitted to
a sample.

Defined cases: a URL that is null or has no ``://`` has an empty host and
path and fits no rule; when the rules judge no URL, or all alike, the
method gives every other URL that one verdict (``allow`` if there is none);
repeated rows are judged each; an empty table gives an empty table.
"""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabwright.llm.clashes import make_room
from tabwright.llm.sampling import bounded_sample
from tabwright.storage import store

# Labelled URLs that the trees are fitted to, at most.
FIT_ROWS = 20_000
_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_KINDS = ("suffix", "folder")
_NUMBERS = ("length", "host_length", "labels", "hyphens", "depth", "digits", "entropy", "parameters", "suffix_rate", "folder_rate")


def host_of(url: str) -> Column:
    host = F.regexp_extract(F.coalesce(F.col(url), F.lit("")), _PARTS, 1)
    return F.translate(host, ascii_uppercase, ascii_lowercase)


def path_of(url: str) -> Column:
    return F.regexp_extract(F.coalesce(F.col(url), F.lit("")), _PARTS, 2)


def matched_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """(rule, verdict) of the longest of the rules ``(verdict, host/path)`` that fits, or null."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):
        domain, folder = rule.split("/", 1)
        fits = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(f"/{folder}")
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def _entropy(text: Column) -> Column:
    """Bits per character."""
    letters = F.split(text, "")
    size = F.greatest(F.length(text), F.lit(1))
    share = lambda c: F.size(F.filter(letters, lambda x: x == c)) / size
    return F.aggregate(F.array_distinct(letters), F.lit(0.0), lambda sum_, c: sum_ - share(c) * F.log2(F.greatest(share(c), F.lit(1e-9))))


def _lexical(urls: DataFrame, url: str) -> DataFrame:
    whole, host, path = F.coalesce(F.col(url), F.lit("")), F.col("url_host"), F.col("url_path")
    return urls.withColumns(
        {
            "length": F.length(whole).cast("double"),
            "host_length": F.length(host).cast("double"),
            "labels": F.regexp_count(host, F.lit(r"\.")).cast("double"),
            "hyphens": F.regexp_count(host, F.lit("-")).cast("double"),
            "depth": F.regexp_count(path, F.lit("/")).cast("double"),
            "digits": F.regexp_count(whole, F.lit("[0-9]")) / F.greatest(F.length(whole), F.lit(1)),
            "entropy": _entropy(whole),
            "parameters": F.regexp_count(whole, F.lit("[?&][^=&#]+=")).cast("double"),
            **_groups(),
        }
    )


def _groups() -> dict[str, Column]:
    return {"suffix": F.substring_index("url_host", ".", -1), "folder": F.regexp_extract("url_path", "^/([^/]*)", 1)}


def _with_rates(urls: DataFrame, rates: dict[str, DataFrame], base: float) -> DataFrame:
    for kind in _KINDS:
        urls = urls.join(rates[kind], kind, "left").fillna(base, [f"{kind}_rate"])
    return urls


def judge(pages: DataFrame, rules: Sequence[tuple[str, str]], url: str = "url", rows: int = FIT_ROWS) -> DataFrame:
    """``pages`` with url_host, url_path, url_rule and url_verdict; input columns of these names are renamed."""
    pages = make_room(pages, "url_host", "url_path", "url_rule", "url_verdict")
    parts = pages.withColumns({"url_host": host_of(url), "url_path": path_of(url)})
    parts = parts.withColumn("url_match", matched_rule(F.col("url_host"), F.col("url_path"), rules))
    known = parts.filter("url_match is not null").select(url, "url_host", "url_path", (F.col("url_match.verdict") == "block").cast("double").alias("label"))
    groups = known.withColumns(_groups()).groupBy(*_KINDS).agg(F.count(F.lit(1)).alias("n"), F.sum("label").alias("blocked"))
    groups = store(groups, "url_groups")
    total, base = groups.agg(F.sum("n"), F.sum("blocked") / F.sum("n")).first()
    rule, verdict = F.col("url_match.rule").alias("url_rule"), F.col("url_match.verdict")
    kept = [*pages.columns, "url_host", "url_path", rule]
    if not total or base in (0.0, 1.0):
        return parts.select(*kept, F.coalesce(verdict, F.lit("block" if base == 1.0 else "allow")).alias("url_verdict"))
    rates = {
        # Rare endings stay near the overall rate.
        kind: store(groups.groupBy(kind).agg(((F.sum("blocked") + 5 * base) / (F.sum("n") + 5)).alias(f"{kind}_rate")), f"{kind}_rates")
        for kind in _KINDS
    }
    known = store(_lexical(bounded_sample(known, F.xxhash64(url), rows).repartition(8), url), "labelled_urls")
    trees = GBTClassifier(featuresCol="url_features", predictionCol="url_blocked", maxIter=20, maxDepth=4, seed=0)
    model = Pipeline(stages=[VectorAssembler(inputCols=list(_NUMBERS), outputCol="url_features"), trees]).fit(_with_rates(known, rates, base))
    own = F.struct(*[F.col(f"`{c}`") for c in pages.columns]).alias("url_page")
    judged = model.transform(_with_rates(_lexical(parts.select(own, F.col(url).alias("url_text"), "url_host", "url_path", "url_match"), "url_text"), rates, base))
    by_model = F.when(F.col("url_blocked") == 1, "block").otherwise("allow")
    return judged.select("url_page.*", "url_host", "url_path", rule, F.coalesce(verdict, by_model).alias("url_verdict"))
