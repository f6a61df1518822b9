"""Film rental desk reports over ``renters``, ``invoices`` and ``movies``.

``invoices`` is the fact table and is skewed (one movie holds a large
share of rows, some renters rent far more than others). Facts are
aggregated per movie or renter before they meet a dimension, so the
join carries one row per key; ``movies`` is a fixed lookup that the
planner broadcasts on its measured size.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabwright.functions.dates import as_of_date, render_dmy
from tabwright.functions.text import (
    char_signature,
    find_literal,
    first_word,
    fold_key,
    is_alnum,
    is_digits,
    is_letters,
    is_lower,
    is_upper,
    last_word,
    split_literal,
    strip_ws,
    terms,
    title_runs,
    zero_pad_number,
)
from tabwright.operators.frequent import frequent_values, value_summary
from tabwright.operators.ordering import positions
from tabwright.operators.patterns import like_any
from tabwright.operators.quality import audit_delete, check_foreign_key
from tabwright.functions.dates import year_range
from tabwright.operators.relational import join_cross
from tabwright.sources.tables import read_table
from tabwright.storage import append_rows, store, write_version


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


SQL_WS = r"'^\s+|\s+$'"


def _sql_key(col: str) -> str:
    return f"lower(regexp_replace({col}, {SQL_WS}, '', 'g'))"


# ------------------------------------------------------------------ renters

def renter_contact_tidy(spark: SparkSession, root: str, width: int = 10) -> DataFrame:
    """Trimmed, word-capitalised names and zero-padded numeric phones."""
    r = _t(spark, root, "renters")
    return r.select(
        "renter_id",
        title_runs(strip_ws("name")).alias("name_clean"),
        zero_pad_number(strip_ws("phonenumber"), width).alias("phone_clean"),
    )


def renter_invoice_movies(spark: SparkSession, root: str) -> DataFrame:
    """Invoices with the renter's name and the movie's number and title."""
    inv = _t(spark, root, "invoices").select("inv_no", "renter_id", "movie_id")
    ren = _t(spark, root, "renters").select("renter_id", F.col("name").alias("renter_name"))
    mov = _t(spark, root, "movies").select("movie_id", "title")
    return inv.join(mov, "movie_id").join(ren, "renter_id").select("inv_no", "renter_name", "movie_id", "title")


RENTER_INVOICE_MOVIES_SQL = """
SELECT i.inv_no, r.name AS renter_name, i.movie_id, m.title
FROM invoices i JOIN renters r ON i.renter_id = r.renter_id JOIN movies m ON i.movie_id = m.movie_id
"""


def renter_name_patterns(spark: SparkSession, root: str, pattern: str = "p%", column: str = "name") -> DataFrame:
    """Renters whose name (or address) matches a LIKE pattern, ignoring case; a backslash stands for itself."""
    if column not in ("name", "address"):
        raise ValueError(column)
    return _t(spark, root, "renters").filter(F.col(column).ilike(pattern.replace("\\", "\\\\")))


RENTER_NAME_PATTERNS_SQL = "SELECT * FROM renters WHERE name ILIKE 'p%'"


def renter_name_tokens(spark: SparkSession, root: str) -> DataFrame:
    """First word, last word and the last word's length of each name."""
    r = _t(spark, root, "renters")
    last = last_word("name")
    return r.select(
        "renter_id",
        first_word("name").alias("first_word"),
        last.alias("last_word"),
        F.when(F.col("name").isNull(), F.lit(None)).otherwise(F.coalesce(F.char_length(last), F.lit(0))).cast("int").alias("last_length"),
    )


def renter_rental_summary(spark: SparkSession, root: str) -> DataFrame:
    """Rentals, amount invoiced, open rentals and issue span per renter."""
    per = _t(spark, root, "invoices").groupBy("renter_id").agg(
        F.count(F.lit(1)).alias("n_invoices"),
        F.sum("price").alias("total_price"),
        F.count_if(F.col("return_date").isNull()).alias("n_open"),
        F.min("issue_date").alias("first_issue"),
        F.max("issue_date").alias("last_issue"),
    )
    return _t(spark, root, "renters").select("renter_id", "name").join(per, "renter_id", "left").select(
        "renter_id",
        "name",
        F.coalesce("n_invoices", F.lit(0)).cast("bigint").alias("n_invoices"),
        F.coalesce("total_price", F.lit(0).cast("decimal(20,2)")).cast("decimal(20,2)").alias("total_price"),
        F.coalesce("n_open", F.lit(0)).cast("bigint").alias("n_open"),
        "first_issue",
        "last_issue",
    )


RENTER_RENTAL_SUMMARY_SQL = """
SELECT r.renter_id, r.name, COUNT(i.inv_no) AS n_invoices, COALESCE(SUM(i.price), 0) AS total_price,
       COUNT(i.inv_no) FILTER (WHERE i.return_date IS NULL) AS n_open,
       MIN(i.issue_date) AS first_issue, MAX(i.issue_date) AS last_issue
FROM renters r LEFT JOIN invoices i ON i.renter_id = r.renter_id
GROUP BY r.renter_id, r.name
"""


def renters_both_years(spark: SparkSession, root: str, year_a: int = 2023, year_b: int = 2024) -> DataFrame:
    """Renter ids with an invoice issued in each of two calendar years.

    One grouped pass with two flags instead of intersecting two distinct
    sets, so the invoices are read and shuffled once.
    """
    y = F.year("issue_date")
    inv = _t(spark, root, "invoices").filter(
        F.col("renter_id").isNotNull() & (year_range("issue_date", year_a) | year_range("issue_date", year_b))
    )
    flags = inv.groupBy("renter_id").agg(
        F.max((y == year_a).cast("int")).alias("in_a"), F.max((y == year_b).cast("int")).alias("in_b")
    )
    return flags.filter((F.col("in_a") == 1) & (F.col("in_b") == 1)).select("renter_id")


RENTERS_BOTH_YEARS_SQL = """
SELECT renter_id FROM invoices WHERE year(issue_date) = 2023 AND renter_id IS NOT NULL
INTERSECT
SELECT renter_id FROM invoices WHERE year(issue_date) = 2024
"""


def renters_in_areas(spark: SparkSession, root: str, areas: list[str] | None = None) -> DataFrame:
    """Renters whose whole address equals one of the areas, ignoring case."""
    wanted = [a.lower() for a in (areas if areas is not None else ["Delta Heights", "Murrow", "Dasgrove"])]
    return _t(spark, root, "renters").filter(F.lower("address").isin(wanted)).select("renter_id", "name", "address")


RENTERS_IN_AREAS_SQL = """
SELECT renter_id, name, address FROM renters WHERE lower(address) IN ('delta heights', 'murrow', 'dasgrove')
"""


def renters_never_rented(spark: SparkSession, root: str) -> DataFrame:
    """Renters with no invoice at all (an anti join, not an outer join).

    The invoices side is reduced to distinct renter ids first (a partial
    aggregate), so a renter with very many invoices is one row.
    """
    inv = _t(spark, root, "invoices").select("renter_id").filter(F.col("renter_id").isNotNull()).distinct()
    return _t(spark, root, "renters").join(inv, "renter_id", "left_anti").select("renter_id", "name")


RENTERS_NEVER_RENTED_SQL = """
SELECT renter_id, name FROM renters r WHERE NOT EXISTS (SELECT 1 FROM invoices i WHERE i.renter_id = r.renter_id)
"""


def renters_of_movie(spark: SparkSession, root: str, movie_id: int = 9) -> DataFrame:
    """One row per invoice of a movie whose renter and movie exist."""
    inv = _t(spark, root, "invoices").filter(F.col("movie_id") == movie_id)
    mov = _t(spark, root, "movies").filter(F.col("movie_id") == movie_id).select("movie_id")
    ren = _t(spark, root, "renters").select("renter_id", "name")
    return inv.join(mov, "movie_id", "left_semi").join(ren, "renter_id").select("inv_no", "renter_id", "name", "issue_date")


RENTERS_OF_MOVIE_SQL = """
SELECT i.inv_no, i.renter_id, r.name, i.issue_date FROM invoices i
JOIN renters r ON i.renter_id = r.renter_id JOIN movies m ON i.movie_id = m.movie_id WHERE i.movie_id = 9
"""


def area_value_counts(spark: SparkSession, root: str) -> DataFrame:
    """Frequency of each address value, most frequent first, with position."""
    counts = (
        _t(spark, root, "renters")
        .filter(F.col("address").isNotNull())
        .groupBy("address")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return positions(counts, [F.col("n").desc(), F.col("address").asc()]).select("address", "n", "position")


AREA_VALUE_COUNTS_SQL = """
SELECT address, n, ROW_NUMBER() OVER (ORDER BY n DESC, address) AS position
FROM (SELECT address, COUNT(*) AS n FROM renters WHERE address IS NOT NULL GROUP BY address)
"""


def phone_split_join(spark: SparkSession, root: str, sep: str = "-", joiner: str = " ") -> DataFrame:
    """Split phone entries on a literal separator and rejoin the pieces."""
    parts = split_literal("phonenumber", sep)
    return (
        _t(spark, root, "renters")
        .filter(F.col("phonenumber").isNotNull())
        .select("renter_id", F.size(parts).cast("int").alias("n_parts"), F.array_join(parts, joiner).alias("joined"))
    )


PHONE_SPLIT_JOIN_SQL = """
SELECT renter_id, CAST(len(string_split(phonenumber, '-')) AS INTEGER) AS n_parts,
       array_to_string(string_split(phonenumber, '-'), ' ') AS joined
FROM renters WHERE phonenumber IS NOT NULL
"""


def phone_character_classes(spark: SparkSession, root: str) -> DataFrame:
    """Digit, letter, alphanumeric, upper and lower flags per phone entry."""
    p = "phonenumber"
    return (
        _t(spark, root, "renters")
        .filter(F.col(p).isNotNull())
        .select(
            "renter_id",
            is_digits(p).alias("is_digit"),
            is_letters(p).alias("is_alpha"),
            is_alnum(p).alias("is_alnum"),
            is_upper(p).alias("is_upper"),
            is_lower(p).alias("is_lower"),
        )
    )


PHONE_CHARACTER_CLASSES_SQL = r"""
SELECT renter_id,
       regexp_full_match(phonenumber, '\p{N}+') AS is_digit,
       regexp_full_match(phonenumber, '\p{L}+') AS is_alpha,
       regexp_full_match(phonenumber, '[\p{L}\p{N}]+') AS is_alnum,
       (phonenumber = upper(phonenumber) AND phonenumber <> lower(phonenumber)) AS is_upper,
       (phonenumber = lower(phonenumber) AND phonenumber <> upper(phonenumber)) AS is_lower
FROM renters WHERE phonenumber IS NOT NULL
"""


def mail_domain_split(spark: SparkSession, root: str) -> DataFrame:
    """Renters per mail domain (text after the first '@', trimmed, lower-cased)."""
    mail = F.col("mail")
    at = find_literal(mail, "@")
    after_at = F.substr(mail, F.instr(mail, "@") + 1)
    domain = F.when(at >= 0, F.lower(strip_ws(after_at)))
    return (
        _t(spark, root, "renters")
        .filter(mail.isNotNull())
        .groupBy(domain.alias("domain"))
        .agg(F.count(F.lit(1)).alias("n_renters"))
    )


MAIL_DOMAIN_SPLIT_SQL = f"""
SELECT CASE WHEN strpos(mail, '@') > 0
            THEN {_sql_key("substr(mail, strpos(mail, '@') + 1)")} END AS domain,
       COUNT(*) AS n_renters
FROM renters WHERE mail IS NOT NULL GROUP BY 1
"""


def places_union(spark: SparkSession, root: str) -> DataFrame:
    """Distinct places named as renter addresses or department locations."""
    rent = (
        _t(spark, root, "renters")
        .filter(F.col("address").isNotNull())
        .groupBy(F.col("address").alias("place"))
        .agg(F.lit(True).alias("in_renters"), F.lit(False).alias("in_departments"))
    )
    dept = (
        _t(spark, root, "departments")
        .filter(F.col("location").isNotNull())
        .select(F.col("location").alias("place"), F.lit(False).alias("in_renters"), F.lit(True).alias("in_departments"))
    )
    return rent.unionByName(dept).groupBy("place").agg(
        F.bool_or("in_renters").alias("in_renters"), F.bool_or("in_departments").alias("in_departments")
    )


PLACES_UNION_SQL = """
SELECT place, bool_or(r) AS in_renters, bool_or(d) AS in_departments FROM (
  SELECT address AS place, TRUE AS r, FALSE AS d FROM renters WHERE address IS NOT NULL
  UNION ALL
  SELECT location, FALSE, TRUE FROM departments WHERE location IS NOT NULL) GROUP BY place
"""


# ------------------------------------------------------------------ invoices

def invoice_date_render(spark: SparkSession, root: str) -> DataFrame:
    """Issue dates rendered as 'DD-MM-YY'."""
    return _t(spark, root, "invoices").select("inv_no", render_dmy("issue_date").alias("formatted"))


INVOICE_DATE_RENDER_SQL = "SELECT inv_no, strftime(issue_date, '%d-%m-%y') AS formatted FROM invoices"


def invoice_due_dates(
    spark: SparkSession, root: str, days: int = 15, as_of: str | dt.date | None = None
) -> DataFrame:
    """Issue date plus ``days``, and ``as_of`` (default today) plus ``days``."""
    return _t(spark, root, "invoices").select(
        "inv_no",
        F.date_add("issue_date", days).alias("due_date"),
        F.date_add(as_of_date(as_of), days).alias("from_today"),
    )


INVOICE_DUE_DATES_SQL = """
SELECT inv_no, CAST(issue_date + INTERVAL 15 DAY AS DATE) AS due_date,
       CAST(current_date + INTERVAL 15 DAY AS DATE) AS from_today FROM invoices
"""


def invoice_delete_window(
    spark: SparkSession, root: str, lo: str = "2023-07-10", hi: str = "2023-07-15"
) -> DataFrame:
    """Next invoices state after deleting rows returned within [lo, hi].

    A NULL predicate keeps the row, as a SQL ``DELETE`` would.
    """
    inv = _t(spark, root, "invoices")
    hit = F.col("return_date").between(F.lit(lo).cast("date"), F.lit(hi).cast("date"))
    return write_version(inv.filter(~F.coalesce(hit, F.lit(False))), "invoices")


INVOICE_DELETE_WINDOW_SQL = """
SELECT * FROM invoices WHERE NOT COALESCE(return_date BETWEEN DATE '2023-07-10' AND DATE '2023-07-15', FALSE)
"""


def invoice_movie_same_day(spark: SparkSession, root: str) -> DataFrame:
    """Invoices paired with catalogue movies sharing the same issue date."""
    inv = _t(spark, root, "invoices").filter(F.col("issue_date").isNotNull()).select(
        "inv_no", F.col("movie_id").alias("invoice_movie_id"), "issue_date"
    )
    mov = _t(spark, root, "movies").filter(F.col("issue_date").isNotNull()).select("movie_id", "issue_date")
    return inv.join(mov, "issue_date").select("inv_no", "invoice_movie_id", "movie_id", "issue_date")


INVOICE_MOVIE_SAME_DAY_SQL = """
SELECT i.inv_no, i.movie_id AS invoice_movie_id, m.movie_id, i.issue_date
FROM invoices i JOIN movies m ON i.issue_date = m.issue_date
"""


def invoice_reference_check(spark: SparkSession, root: str) -> DataFrame:
    """Invoices pointing at a renter or movie that does not exist."""
    inv = _t(spark, root, "invoices")
    bad_r = check_foreign_key(inv, _t(spark, root, "renters"), "renter_id").select(
        "inv_no", F.lit("renter").alias("reference"), F.col("renter_id").alias("missing_id")
    )
    bad_m = check_foreign_key(inv, _t(spark, root, "movies"), "movie_id").select(
        "inv_no", F.lit("movie").alias("reference"), F.col("movie_id").cast("bigint").alias("missing_id")
    )
    return bad_r.unionByName(bad_m)


INVOICE_REFERENCE_CHECK_SQL = """
SELECT inv_no, 'renter' AS reference, renter_id AS missing_id FROM invoices i
WHERE renter_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM renters r WHERE r.renter_id = i.renter_id)
UNION ALL
SELECT inv_no, 'movie', CAST(movie_id AS BIGINT) FROM invoices i
WHERE movie_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM movies m WHERE m.movie_id = i.movie_id)
"""


def invoice_calendar_grid(spark: SparkSession, root: str) -> DataFrame:
    """Invoice counts by genre and issue month, zero-filled over the span.

    Counts are aggregated first; the grid is the product of the genres
    present and the months of the span, both dimension-sized.
    """
    inv = _t(spark, root, "invoices").filter(F.col("issue_date").isNotNull()).select("movie_id", "issue_date")
    mov = _t(spark, root, "movies").select("movie_id", fold_key("type").alias("genre"))
    month = F.trunc("issue_date", "month")
    counts = inv.join(mov, "movie_id").groupBy("genre", month.alias("month")).agg(F.count(F.lit(1)).alias("n"))
    span = counts.agg(F.min("month").alias("lo"), F.max("month").alias("hi"))
    months = span.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 MONTH"))).alias("month"))
    genres = counts.select("genre").distinct()
    grid = join_cross(genres, months)
    c = counts.select(F.col("genre").alias("__g"), F.col("month").alias("__m"), "n")
    on = F.col("genre").eqNullSafe(F.col("__g")) & (F.col("month") == F.col("__m"))
    return grid.join(c, on, "left").select(
        "genre", "month", F.coalesce("n", F.lit(0)).cast("bigint").alias("n_invoices")
    )


INVOICE_CALENDAR_GRID_SQL = f"""
WITH c AS (
  SELECT {_sql_key("m.type")} AS genre, CAST(date_trunc('month', i.issue_date) AS DATE) AS month, COUNT(*) AS n
  FROM invoices i JOIN movies m ON i.movie_id = m.movie_id WHERE i.issue_date IS NOT NULL GROUP BY 1, 2),
months AS (SELECT CAST(unnest(generate_series(MIN(month), MAX(month), INTERVAL 1 MONTH)) AS DATE) AS month FROM c),
g AS (SELECT DISTINCT genre FROM c)
SELECT g.genre, months.month, COALESCE(c.n, 0) AS n_invoices
FROM g CROSS JOIN months LEFT JOIN c ON c.genre IS NOT DISTINCT FROM g.genre AND c.month = months.month
"""


def invoice_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Pearson correlations between price, rental length and list price."""
    inv = _t(spark, root, "invoices").select("movie_id", "price", "issue_date", "return_date")
    mov = _t(spark, root, "movies").select("movie_id", F.col("price").alias("list_price"))
    x = inv.join(mov, "movie_id").select(
        F.col("price").cast("double").alias("price"),
        F.datediff("return_date", "issue_date").cast("double").alias("rental_days"),
        F.col("list_price").cast("double").alias("list_price"),
    ).dropna()
    cols = ["price", "rental_days", "list_price"]
    aggs = [F.count(F.lit(1)).alias("n")]
    for c in cols:
        aggs.append(F.stddev_pop(c).alias(f"sd_{c}"))
    for a in cols:
        for b in cols:
            aggs.append(F.covar_pop(a, b).alias(f"cov_{a}_{b}"))
    stats = x.agg(*aggs)
    pairs = []
    for a in cols:
        for b in cols:
            denom = F.col(f"sd_{a}") * F.col(f"sd_{b}")
            corr = F.when((F.col("n") >= 2) & (denom != 0), F.col(f"cov_{a}_{b}") / denom)
            pairs.append(F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"), corr.alias("corr")))
    return stats.select(F.explode(F.array(*pairs)).alias("p")).select("p.col_a", "p.col_b", "p.corr")


def _corr_sql() -> str:
    cols = ["price", "rental_days", "list_price"]
    parts = []
    for a in cols:
        for b in cols:
            parts.append(
                f"SELECT '{a}' AS col_a, '{b}' AS col_b, CASE WHEN COUNT(*) >= 2 AND stddev_pop({a}) * stddev_pop({b}) <> 0 "
                f"THEN covar_pop({a}, {b}) / (stddev_pop({a}) * stddev_pop({b})) END AS corr FROM x"
            )
    return (
        "WITH x AS (SELECT CAST(i.price AS DOUBLE) AS price, CAST(i.return_date - i.issue_date AS DOUBLE) AS rental_days, "
        "m.price AS list_price FROM invoices i JOIN movies m ON i.movie_id = m.movie_id "
        "WHERE i.price IS NOT NULL AND i.return_date IS NOT NULL AND i.issue_date IS NOT NULL AND m.price IS NOT NULL) "
        + " UNION ALL ".join(parts)
    )


INVOICE_CORRELATION_SQL = _corr_sql()


def daily_invoice_series(spark: SparkSession, root: str, max_points: int = 5000) -> DataFrame:
    """Invoices and revenue per issue day, every day of the span, in order.

    ``max_points`` bounds the chart series; the day axis comes from the
    span of the data, so the grid never grows with the row count.
    """
    inv = _t(spark, root, "invoices").filter(F.col("issue_date").isNotNull())
    per_day = inv.groupBy(F.col("issue_date").alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("price").alias("rev")
    )
    span = per_day.agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    days = span.select(F.explode(F.sequence("lo", "hi")).alias("day"))
    series = days.join(per_day, "day", "left").select(
        "day",
        F.coalesce("n", F.lit(0)).cast("bigint").alias("n_invoices"),
        F.coalesce("rev", F.lit(0)).cast("decimal(20,2)").alias("revenue"),
    )
    return series.orderBy("day").limit(max_points)


DAILY_INVOICE_SERIES_SQL = """
WITH d AS (SELECT issue_date AS day, COUNT(*) AS n, SUM(price) AS rev FROM invoices WHERE issue_date IS NOT NULL GROUP BY 1),
s AS (SELECT CAST(unnest(generate_series(MIN(day), MAX(day), INTERVAL 1 DAY)) AS DATE) AS day FROM d)
SELECT s.day, COALESCE(d.n, 0) AS n_invoices, COALESCE(d.rev, 0) AS revenue
FROM s LEFT JOIN d ON s.day = d.day ORDER BY s.day LIMIT 5000
"""


# ------------------------------------------------------------------ movies

def movie_price_arithmetic(spark: SparkSession, root: str, base: float = 100) -> DataFrame:
    """Square of the price and the margin over ``base``."""
    p = F.col("price")
    return _t(spark, root, "movies").select(
        "movie_id", (p * p).alias("price_squared"), F.try_divide(p - F.lit(float(base)), F.when(p != 0, p)).alias("margin")
    )


MOVIE_PRICE_ARITHMETIC_SQL = """
SELECT movie_id, price * price AS price_squared, (price - 100) / NULLIF(price, 0) AS margin FROM movies
"""


def movie_price_to_int(spark: SparkSession, root: str) -> DataFrame:
    """Prices as whole numbers, truncating toward zero."""
    return _t(spark, root, "movies").select("movie_id", "price", F.col("price").cast("int").alias("price_int"))


MOVIE_PRICE_TO_INT_SQL = "SELECT movie_id, price, CAST(trunc(price) AS INTEGER) AS price_int FROM movies"


def movie_reprice(spark: SparkSession, root: str, title: str = "ECHO", price: float = 280) -> DataFrame:
    """Next movies state after setting a price on movies with a given title."""
    mov = _t(spark, root, "movies")
    hit = F.coalesce(F.lower("title") == title.lower(), F.lit(False))
    nxt = mov.withColumn("price", F.when(hit, F.lit(float(price))).otherwise(F.col("price")))
    return write_version(nxt, "movies").select("movie_id", "title", "price")


MOVIE_REPRICE_SQL = """
SELECT movie_id, title, CASE WHEN lower(title) = 'echo' THEN 280.0 ELSE price END AS price FROM movies
"""


def movie_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Rental count and revenue per movie, aggregated before the join."""
    per = _t(spark, root, "invoices").groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("price").alias("rev")
    )
    return _t(spark, root, "movies").select("movie_id", "title", "type").join(per, "movie_id", "left").select(
        "movie_id",
        "title",
        "type",
        F.coalesce("n", F.lit(0)).cast("bigint").alias("n_invoices"),
        F.coalesce("rev", F.lit(0)).cast("decimal(20,2)").alias("revenue"),
    )


MOVIE_REVENUE_SQL = """
SELECT m.movie_id, m.title, m.type, COUNT(i.inv_no) AS n_invoices, COALESCE(SUM(i.price), 0) AS revenue
FROM movies m LEFT JOIN invoices i ON i.movie_id = m.movie_id GROUP BY m.movie_id, m.title, m.type
"""


def movie_title_postings(spark: SparkSession, root: str) -> DataFrame:
    """Keyword postings: (term, movie, occurrences) from lower-cased titles."""
    mov = _t(spark, root, "movies").select("movie_id", F.explode(terms("title")).alias("term"))
    return mov.groupBy("term", "movie_id").agg(F.count(F.lit(1)).alias("n"))


MOVIE_TITLE_POSTINGS_SQL = r"""
SELECT term, movie_id, COUNT(*) AS n FROM (
  SELECT movie_id, unnest(regexp_extract_all(lower(title), '[\p{L}\p{N}]+')) AS term FROM movies)
GROUP BY term, movie_id
"""


def title_palindromes(spark: SparkSession, root: str) -> DataFrame:
    """Title terms equal to their own reverse, with occurrence counts."""
    t = _t(spark, root, "movies").select(F.explode(terms("title")).alias("term"))
    return t.filter(F.col("term") == F.reverse("term")).groupBy("term").agg(F.count(F.lit(1)).alias("n"))


TITLE_PALINDROMES_SQL = r"""
SELECT term, COUNT(*) AS n FROM (SELECT unnest(regexp_extract_all(lower(title), '[\p{L}\p{N}]+')) AS term FROM movies)
WHERE term = reverse(term) GROUP BY term
"""


def title_anagram_groups(spark: SparkSession, root: str) -> DataFrame:
    """Sets of distinct title terms (case kept) made of the same characters."""
    vocab = _t(spark, root, "movies").select(F.explode(terms("title", lower=False)).alias("term")).distinct()
    groups = vocab.groupBy(char_signature("term").alias("signature")).agg(
        F.array_sort(F.collect_list("term")).alias("terms")
    )
    return groups.withColumn("n_terms", F.size("terms").cast("int")).filter(F.col("n_terms") >= 2)


TITLE_ANAGRAM_GROUPS_SQL = r"""
WITH v AS (SELECT DISTINCT unnest(regexp_extract_all(title, '[\p{L}\p{N}]+')) AS term FROM movies),
s AS (SELECT term, array_to_string(list_sort(string_split(term, '')), '') AS signature FROM v)
SELECT signature, list_sort(list(term)) AS terms, CAST(COUNT(*) AS INTEGER) AS n_terms FROM s
GROUP BY signature HAVING COUNT(*) >= 2
"""


def movie_type_counts(
    spark: SparkSession, root: str, genres: list[str] | None = None, min_price: float | None = None
) -> DataFrame:
    """Movies per genre key, optionally for chosen genres or a price floor."""
    mov = _t(spark, root, "movies").withColumn("genre", fold_key("type"))
    if genres is not None:
        mov = mov.filter(F.col("genre").isin([g.lower() for g in genres]))
    if min_price is not None:
        mov = mov.filter(F.col("price") >= F.lit(float(min_price)))
    return mov.groupBy("genre").agg(F.count(F.lit(1)).alias("n_movies"))


MOVIE_TYPE_COUNTS_SQL = f"SELECT {_sql_key('type')} AS genre, COUNT(*) AS n_movies FROM movies GROUP BY 1"


def movies_price_window(spark: SparkSession, root: str, lo: float = 100, hi: float = 180) -> DataFrame:
    """Movies with lo < price <= hi."""
    p = F.col("price")
    return _t(spark, root, "movies").filter((p > float(lo)) & (p <= float(hi))).select("movie_id", "title", "type", "price")


MOVIES_PRICE_WINDOW_SQL = "SELECT movie_id, title, type, price FROM movies WHERE price > 100 AND price <= 180"


def movies_sorted(spark: SparkSession, root: str, order: str = "type_desc") -> DataFrame:
    """The catalogue in a stated order with 1-based positions."""
    orders = {
        "type_desc": [F.col("type").desc_nulls_last(), F.col("movie_id").asc()],
        "title_asc": [F.col("title").asc_nulls_last(), F.col("movie_id").asc()],
    }
    mov = _t(spark, root, "movies").select("movie_id", "title", "type", "price")
    return positions(mov, orders[order]).select("position", "movie_id", "title", "type", "price")


MOVIES_SORTED_SQL = """
SELECT ROW_NUMBER() OVER (ORDER BY type DESC NULLS LAST, movie_id) AS position, movie_id, title, type, price FROM movies
"""


def genre_counts_with_missing(spark: SparkSession, root: str, genres: list[str] | None = None) -> DataFrame:
    """Counts for listed genres, with a zero row for each genre with no movie."""
    listed = sorted({g.lower() for g in (genres if genres is not None else ["romance", "suspence"])})
    wanted = spark.createDataFrame([(g,) for g in listed], "genre string")
    counts = (
        _t(spark, root, "movies")
        .withColumn("genre", fold_key("type"))
        .filter(F.col("genre").isin(listed))
        .groupBy("genre")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return wanted.join(counts, "genre", "left").select("genre", F.coalesce("n", F.lit(0)).cast("bigint").alias("n_movies"))


GENRE_COUNTS_WITH_MISSING_SQL = f"""
SELECT g.genre, (SELECT COUNT(*) FROM movies WHERE {_sql_key('type')} = g.genre) AS n_movies
FROM (VALUES ('romance'), ('suspence')) g(genre)
"""


def genre_having_max_price(spark: SparkSession, root: str, top: float = 190) -> DataFrame:
    """Mean price of genres whose most expensive movie costs exactly ``top``."""
    g = _t(spark, root, "movies").groupBy(fold_key("type").alias("genre")).agg(
        F.max("price").alias("mx"), F.avg("price").alias("avg_price")
    )
    return g.filter(F.col("mx") == float(top)).select("genre", "avg_price")


GENRE_HAVING_MAX_PRICE_SQL = f"""
SELECT {_sql_key('type')} AS genre, AVG(price) AS avg_price FROM movies GROUP BY 1 HAVING MAX(price) = 190
"""


def genre_revenue_shares(spark: SparkSession, root: str) -> DataFrame:
    """Invoiced revenue per genre and its share of the total, to one decimal."""
    per_movie = _t(spark, root, "invoices").groupBy("movie_id").agg(
        F.sum("price").alias("rev"), F.count(F.lit(1)).alias("n")
    )
    mov = _t(spark, root, "movies").select("movie_id", fold_key("type").alias("genre"))
    per_genre = per_movie.join(mov, "movie_id").groupBy("genre").agg(F.sum("rev").cast("decimal(20,2)").alias("revenue"))
    total = per_genre.select(F.sum("revenue")).scalar()
    share = F.round(F.col("revenue") * F.lit(100) / F.when(total != 0, total), 1).cast("double")
    return per_genre.select("genre", "revenue", share.alias("share"))


GENRE_REVENUE_SHARES_SQL = f"""
WITH g AS (SELECT {_sql_key('m.type')} AS genre, SUM(i.price) AS revenue
           FROM invoices i JOIN movies m ON i.movie_id = m.movie_id GROUP BY 1 HAVING COUNT(*) > 0)
SELECT genre, revenue,
       CAST(ROUND(CAST(revenue AS DECIMAL(38,10)) * 100 / NULLIF((SELECT SUM(revenue) FROM g), 0), 1) AS DOUBLE) AS share
FROM g
"""


def mean_price_by_type(spark: SparkSession, root: str, min_price: float | None = None) -> DataFrame:
    """Count, mean, highest and lowest price per genre key."""
    mov = _t(spark, root, "movies")
    if min_price is not None:
        mov = mov.filter(F.col("price") >= float(min_price))
    return mov.groupBy(fold_key("type").alias("genre")).agg(
        F.count(F.lit(1)).alias("n_movies"),
        F.avg("price").alias("avg_price"),
        F.max("price").alias("max_price"),
        F.min("price").alias("min_price"),
    )


MEAN_PRICE_BY_TYPE_SQL = f"""
SELECT {_sql_key('type')} AS genre, COUNT(*) AS n_movies, AVG(price), MAX(price), MIN(price) FROM movies GROUP BY 1
"""


def movie_peak_copies(spark: SparkSession, root: str) -> DataFrame:
    """The most copies of each movie out on one day, the first such day, and the copies still out.

    Issues and returns are netted per movie and day first, so the running
    count of a popular movie passes over days, not invoices.
    """
    inv = _t(spark, root, "invoices").filter(
        F.col("issue_date").isNotNull() & (F.col("return_date").isNull() | (F.col("return_date") >= F.col("issue_date")))
    )
    moves = F.array(
        F.struct(F.col("issue_date").alias("day"), F.lit(1).alias("copies"), F.col("return_date").isNull().cast("int").alias("open")),
        F.struct(F.col("return_date").alias("day"), F.lit(-1).alias("copies"), F.lit(0).alias("open")),
    )
    days = (
        inv.select("movie_id", F.inline(moves)).filter("day is not null")
        .groupBy("movie_id", "day").agg(F.sum("copies").alias("copies"), F.sum("open").alias("open"))
    )
    held = F.sum("copies").over(Window.partitionBy("movie_id").orderBy("day"))
    peaks = days.withColumn("held", held).groupBy("movie_id").agg(
        F.max(F.struct("held", (-F.unix_date("day")).alias("early"))).alias("peak"), F.sum("open").alias("open")
    )
    copies = F.coalesce(F.col("peak.held"), F.lit(0))
    return _t(spark, root, "movies").select("movie_id", "title").join(peaks, "movie_id", "left").select(
        "movie_id",
        "title",
        copies.alias("peak_copies"),
        F.when(copies > 0, F.date_from_unix_date(-F.col("peak.early"))).alias("peak_day"),
        F.coalesce("open", F.lit(0)).alias("still_out"),
    )


MOVIE_PEAK_COPIES_SQL = """
WITH i AS (SELECT movie_id, issue_date, return_date FROM invoices
           WHERE issue_date IS NOT NULL AND (return_date IS NULL OR return_date >= issue_date)),
d AS (SELECT DISTINCT movie_id, issue_date AS day FROM i),
n AS (SELECT d.movie_id, d.day, COUNT(*) AS held FROM d JOIN i ON i.movie_id = d.movie_id
      AND i.issue_date <= d.day AND (i.return_date IS NULL OR i.return_date > d.day) GROUP BY ALL)
SELECT m.movie_id, m.title, COALESCE((SELECT MAX(held) FROM n WHERE n.movie_id = m.movie_id), 0) AS peak_copies,
       (SELECT arg_max(day, (held, -epoch(day))) FROM n WHERE n.movie_id = m.movie_id) AS peak_day,
       (SELECT COUNT(*) FROM i WHERE i.movie_id = m.movie_id AND return_date IS NULL) AS still_out
FROM movies m
"""


def movies_rented_together(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of movies issued to one renter on one day, and how far that exceeds chance."""
    visit = ["renter_id", "issue_date"]
    items = store(_t(spark, root, "invoices").select(*visit, "movie_id").dropna().distinct(), "visit_movies")
    pairs = (
        items.withColumnRenamed("movie_id", "movie_a").join(items.withColumnRenamed("movie_id", "movie_b"), visit)
        .filter("movie_a < movie_b").groupBy("movie_a", "movie_b").agg(F.count(F.lit(1)).alias("n_visits"))
    )
    visits = items.select(*visit).distinct().select(F.count(F.lit(1))).scalar()
    seen = store(items.groupBy("movie_id").agg(F.count(F.lit(1)).cast("double").alias("n")), "movie_visits")
    seen = seen.join(_t(spark, root, "movies").select("movie_id", "title"), "movie_id", "left")
    for side in "ab":
        pairs = pairs.join(seen.toDF(f"movie_{side}", f"n_{side}", f"title_{side}"), f"movie_{side}")
    lift = F.col("n_visits") * visits.cast("double") / (F.col("n_a") * F.col("n_b"))
    return pairs.select("movie_a", "movie_b", "title_a", "title_b", "n_visits", lift.alias("lift"))


MOVIES_RENTED_TOGETHER_SQL = """
WITH v AS (SELECT DISTINCT renter_id, issue_date, movie_id FROM invoices
           WHERE renter_id IS NOT NULL AND issue_date IS NOT NULL AND movie_id IS NOT NULL),
n AS (SELECT movie_id, COUNT(*) AS n FROM v GROUP BY movie_id),
p AS (SELECT a.movie_id AS movie_a, b.movie_id AS movie_b, COUNT(*) AS n_visits FROM v a
      JOIN v b ON a.renter_id = b.renter_id AND a.issue_date = b.issue_date AND a.movie_id < b.movie_id GROUP BY ALL)
SELECT movie_a, movie_b, ma.title AS title_a, mb.title AS title_b, n_visits,
       n_visits * (SELECT COUNT(*) FROM (SELECT DISTINCT renter_id, issue_date FROM v)) / (na.n * nb.n) AS lift
FROM p JOIN n na ON na.movie_id = movie_a JOIN n nb ON nb.movie_id = movie_b
LEFT JOIN movies ma ON ma.movie_id = movie_a LEFT JOIN movies mb ON mb.movie_id = movie_b
"""


def renter_retention_purge(spark: SparkSession, root: str, cutoff: str | dt.date = "2024-01-01") -> DataFrame:
    """Delete renters without business since ``cutoff`` and their invoices; returns the audit rows.

    A film still out keeps its renter. The next states of both tables are
    stored as new versions, and the audit rows are appended to theirs.
    """
    renters, invoices = _t(spark, root, "renters"), _t(spark, root, "invoices")
    recent = (F.col("issue_date") >= F.lit(cutoff).cast("date")) | F.col("return_date").isNull()
    gone = renters.join(invoices.filter(recent).select("renter_id"), "renter_id", "left_anti")
    gone = store(gone.select("renter_id").distinct(), "purged_renters")
    audit = []
    for table, rows, key in (("renters", renters, "renter_id"), ("invoices", invoices, "inv_no")):
        write_version(rows.join(gone, "renter_id", "left_anti").select(*rows.columns), table)
        deleted = audit_delete(rows.join(gone, "renter_id", "left_semi"), F.lit(True), key, F.localtimestamp())
        audit.append(deleted.select(F.lit(table).alias("source"), F.col("key").cast("bigint").alias("row_id"), "action", F.col("at").alias("deleted_at")))
    return append_rows(audit[0].unionByName(audit[1]), "rental_deletes")


def renter_cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    """For renters by the month of their first rental: how many rent in each later month."""
    month = lambda c: F.trunc(c, "month")
    used = _t(spark, root, "invoices").filter("renter_id is not null and issue_date is not null")
    active = used.select("renter_id", month("issue_date").alias("month")).distinct()
    firsts = active.groupBy("renter_id").agg(F.min("month").alias("cohort"))
    counts = active.join(firsts, "renter_id").groupBy("cohort", "month").agg(F.count(F.lit(1)).alias("n_active"))
    counts = write_version(counts, "cohort_months")
    sizes = counts.filter("month = cohort").select("cohort", F.col("n_active").alias("cohort_size"))
    last = counts.agg(F.max("month")).scalar()
    grid = sizes.select("cohort", "cohort_size", F.explode(F.sequence("cohort", last, F.expr("interval 1 month"))).alias("month"))
    n = F.coalesce("n_active", F.lit(0))
    return grid.join(counts, ["cohort", "month"], "left").select("cohort", "month", "cohort_size", n.alias("n_active"), (n / F.col("cohort_size")).alias("share"))


RENTER_COHORT_RETENTION_SQL = """
WITH used AS (SELECT DISTINCT renter_id, CAST(date_trunc('month', issue_date) AS DATE) AS month
              FROM invoices WHERE renter_id IS NOT NULL AND issue_date IS NOT NULL),
firsts AS (SELECT renter_id, MIN(month) AS cohort FROM used GROUP BY renter_id),
sizes AS (SELECT cohort, COUNT(*) AS cohort_size FROM firsts GROUP BY cohort),
months AS (SELECT CAST(unnest(generate_series(MIN(month), MAX(month), INTERVAL 1 MONTH)) AS DATE) AS month FROM used),
counts AS (SELECT cohort, month, COUNT(*) AS n FROM used JOIN firsts USING (renter_id) GROUP BY cohort, month)
SELECT s.cohort, m.month, cohort_size, COALESCE(n, 0) AS n_active, COALESCE(n, 0) / cohort_size AS share
FROM sizes s JOIN months m ON m.month >= s.cohort LEFT JOIN counts c ON c.cohort = s.cohort AND c.month = m.month
"""


def movies_popular_lately(spark: SparkSession, root: str, days: int = 90, top: int = 10) -> DataFrame:
    """The most rented movies of the last ``days`` days, as of the end of each month.

    The spans overlap, so invoices are counted once, into a stored summary
    per day, and each span merges the summaries of its days.
    """
    summary = write_version(value_summary(_t(spark, root, "invoices"), "issue_date", "movie_id"), "movies_by_day")
    ends = summary.select(F.last_day("day").alias("last")).distinct()
    spans = ends.select(F.col("last").alias("span"), F.date_sub("last", days - 1).alias("first"), "last")
    found = frequent_values(summary, spans, top)
    return found.select(F.col("span").alias("until"), "rank", F.col("value").alias("movie_id"), "at_least", "at_most")


# Exact counts, which the summaries give too while a day has under 1,000 invoices.
MOVIES_POPULAR_LATELY_SQL = """
WITH ends AS (SELECT DISTINCT last_day(issue_date) AS until FROM invoices WHERE issue_date IS NOT NULL AND movie_id IS NOT NULL),
counts AS (
  SELECT until, movie_id, COUNT(*) AS n FROM ends JOIN invoices ON issue_date BETWEEN until - 89 AND until
  WHERE movie_id IS NOT NULL GROUP BY until, movie_id)
SELECT until, ROW_NUMBER() OVER (PARTITION BY until ORDER BY n DESC, movie_id) AS rank, movie_id, n AS at_least, n AS at_most
FROM counts QUALIFY rank <= 10
"""


def titles_within_titles(spark: SparkSession, root: str, most: int = 100_000) -> DataFrame:
    """Movies whose title holds another title, ignoring case, to tell sequels and mix-ups in searches.

    All titles are searched for at once, so every task holds them; more
    than ``most`` of them are refused.
    """
    movies = _t(spark, root, "movies").select("movie_id", F.lower("title").alias("title"))
    titles = [r[0] for r in movies.filter(F.trim("title") != "").select("title").distinct().limit(most + 1).collect()]
    if len(titles) > most:
        raise ValueError(f"more than {most} titles")
    pattern = lambda t: "%" + t.replace("\\", "\\\\").replace("%", "\\%").replace("_", "\\_") + "%"
    found = movies.select("movie_id", "title", F.explode(like_any("title", [pattern(t) for t in titles])).alias("p"))
    inner = F.regexp_replace(F.expr("substring(p, 2, length(p) - 2)"), r"\\(.)", "$1")
    return found.select("movie_id", "title", inner.alias("holds")).filter("title <> holds").distinct()


TITLES_WITHIN_TITLES_SQL = """
SELECT DISTINCT m.movie_id, lower(m.title) AS title, lower(o.title) AS holds
FROM movies m JOIN movies o ON contains(lower(m.title), lower(o.title)) AND lower(m.title) <> lower(o.title)
WHERE trim(o.title) <> ''
"""
