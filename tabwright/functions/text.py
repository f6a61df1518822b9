"""Text column expressions.

Python's one-string methods recast as Spark Column expressions so they
run inside whole-stage codegen over entire tables. None needs a UDF.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# The Unicode White_Space characters, as one regex character class that
# both Java and RE2 accept.
WHITE_SPACE = (
    r"[\x{9}-\x{D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)

NON_WHITE_SPACE = "[^" + WHITE_SPACE[1:]

# Maximal runs of Unicode letters and digits: the terms of a title.
TERM_PATTERN = r"[\p{L}\p{N}]+"


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: str | Column, side: str = "both") -> Column:
    """Remove leading and/or trailing Unicode white space.

    ``trim`` removes only the space character, so tabs and line breaks
    would survive it.
    """
    pattern = {
        "both": f"^{WHITE_SPACE}+|{WHITE_SPACE}+$",
        "leading": f"^{WHITE_SPACE}+",
        "trailing": f"{WHITE_SPACE}+$",
    }[side]
    return F.regexp_replace(_c(c), pattern, "")


def fold_key(c: str | Column) -> Column:
    """Grouping key that ignores letter case and surrounding blanks."""
    return F.lower(strip_ws(c))


def full_name(first: str | Column, last: str | Column) -> Column:
    """``first || ' ' || last``; NULL when either part is NULL."""
    return F.concat(_c(first), F.lit(" "), _c(last))


def title_runs(c: str | Column) -> Column:
    """Each run of letters starts upper case and continues lower case.

    ``initcap`` only breaks words at spaces, so the string is cut into
    letter runs and other runs, each letter run is re-cased, and the
    pieces are joined again, all with JVM-side higher-order functions.
    """
    pieces = F.regexp_extract_all(_c(c), F.lit(r"(\p{L}+|[^\p{L}]+)"), 1)
    recased = F.transform(
        pieces,
        lambda p: F.when(
            p.rlike(r"^\p{L}"), F.concat(F.upper(F.substring(p, 1, 1)), F.lower(F.substring(p, 2, 1 << 30)))
        ).otherwise(p),
    )
    return F.when(_c(c).isNull(), F.lit(None)).otherwise(F.array_join(recased, ""))


def zero_pad_number(c: str | Column, width: int) -> Column:
    """Pad a signed run of digits with zeros after the sign; never truncate.

    Values that are not an optional sign followed by digits are returned
    unchanged. ``lpad`` alone would truncate longer values.
    """
    s = _c(c)
    sign = F.regexp_extract(s, r"^([+-]?)[0-9]+$", 1)
    digits = F.regexp_extract(s, r"^[+-]?([0-9]+)$", 1)
    padded = F.concat(sign, F.lpad(digits, F.greatest(F.length(digits), F.lit(width)), "0"))
    return F.when(s.rlike(r"^[+-]?[0-9]+$"), padded).otherwise(s)


def split_literal(c: str | Column, sep: str) -> Column:
    """Split on every occurrence of literal ``sep``, keeping empty pieces."""
    return F.split(_c(c), re.escape(sep), -1)


def count_literal(c: str | Column, sub: str) -> Column:
    """Non-overlapping occurrences of literal ``sub``, scanning left to right."""
    return F.regexp_count(_c(c), F.lit(re.escape(sub)))


def find_literal(c: str | Column, sub: str) -> Column:
    """Zero-based position of the first ``sub``, or -1 when absent."""
    return F.instr(_c(c), sub) - 1


def first_word(c: str | Column) -> Column:
    """First maximal run of non-white-space characters, NULL if none."""
    w = F.regexp_extract(_c(c), f"^{WHITE_SPACE}*({NON_WHITE_SPACE}+)", 1)
    return F.when(w == "", F.lit(None)).otherwise(w)


def last_word(c: str | Column) -> Column:
    """Last maximal run of non-white-space characters, NULL if none."""
    w = F.regexp_extract(_c(c), f"({NON_WHITE_SPACE}+){WHITE_SPACE}*$", 1)
    return F.when(w == "", F.lit(None)).otherwise(w)


def terms(c: str | Column, lower: bool = True) -> Column:
    """Array of maximal runs of letters and digits."""
    s = F.lower(_c(c)) if lower else _c(c)
    return F.regexp_extract_all(s, F.lit(f"({TERM_PATTERN})"), 1)


def char_signature(c: str | Column) -> Column:
    """The characters of a term sorted by code point and joined."""
    return F.array_join(F.array_sort(F.split(_c(c), "", -1)), "")


def is_digits(c: str | Column) -> Column:
    return F.coalesce(_c(c).rlike(r"\A\p{Nd}+\z"), F.lit(False))


def is_letters(c: str | Column) -> Column:
    return F.coalesce(_c(c).rlike(r"\A\p{L}+\z"), F.lit(False))


def is_alnum(c: str | Column) -> Column:
    return F.coalesce(_c(c).rlike(r"\A[\p{L}\p{N}]+\z"), F.lit(False))


def is_upper(c: str | Column) -> Column:
    """Has a cased letter and no lower-case one."""
    s = _c(c)
    return (s == F.upper(s)) & (s != F.lower(s))


def is_lower(c: str | Column) -> Column:
    """Has a cased letter and no upper-case one."""
    s = _c(c)
    return (s == F.lower(s)) & (s != F.upper(s))


def like_pattern_ci(c: str | Column, pattern: str) -> Column:
    """SQL ``LIKE`` over the whole value, ignoring letter case."""
    return _c(c).ilike(pattern)
