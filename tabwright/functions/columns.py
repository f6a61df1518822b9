"""Column expressions for text, dates and numbers, by the name a user looks for.

Every function returns a Column built from Spark's built-in
expressions, so it runs inside whole-stage codegen over whole tables.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tabwright.functions.dates import age_years, clock12_to_24, parse_date_layouts
from tabwright.functions.numeric import round_up_near
from tabwright.functions.text import (
    count_literal,
    find_literal,
    first_word,
    is_alnum,
    is_digits,
    is_letters,
    is_lower,
    is_upper,
    last_word,
    split_literal,
    strip_ws,
    title_runs,
    zero_pad_number,
)


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


# ------------------------------------------------------------------------- text


def str_concat(cols: Sequence[str | Column], sep: str = "") -> Column:
    """Fields joined with ``sep``; NULL if any field is NULL."""
    parts: list[Column] = []
    for i, c in enumerate(cols):
        if i and sep:
            parts.append(F.lit(sep))
        parts.append(_c(c))
    return F.concat(*parts)


def str_length(c: str | Column, unit: str = "chars") -> Column:
    """Length in characters, or in UTF-8 bytes with ``unit='bytes'``."""
    return F.octet_length(_c(c)) if unit == "bytes" else F.char_length(_c(c))


def str_case(c: str | Column, mode: str = "upper") -> Column:
    return F.upper(_c(c)) if mode == "upper" else F.lower(_c(c))


def str_title(c: str | Column, mode: str = "words") -> Column:
    """Capitalise each run of letters (``'words'``) or only the first character (``'first'``)."""
    if mode == "first":
        s = _c(c)
        return F.concat(F.upper(F.substring(s, 1, 1)), F.lower(F.substring(s, 2, 1 << 30)))
    return title_runs(c)


def str_strip(c: str | Column, side: str = "both") -> Column:
    """Remove Unicode white space at both ends, or only ``'leading'`` or ``'trailing'``."""
    return strip_ws(c, side)


def str_replace(c: str | Column, old: str, new: str) -> Column:
    """Replace every literal occurrence of ``old``."""
    return F.replace(_c(c), F.lit(old), F.lit(new))


def str_contains(c: str | Column, pattern: str) -> Column:
    """Case-sensitive regular-expression search."""
    return _c(c).rlike(pattern)


def str_split_join(c: str | Column, sep: str, joiner: str) -> Column:
    """Split on literal ``sep`` and join the parts with ``joiner``."""
    return F.array_join(split_literal(c, sep), joiner)


def str_token(c: str | Column, end: str = "first") -> Column:
    """First or last white-space separated word; ``'last_length'`` gives the last word's length (0 if none)."""
    if end == "first":
        return first_word(c)
    if end == "last":
        return last_word(c)
    return F.coalesce(F.char_length(last_word(c)), F.lit(0))


def str_find(c: str | Column, sub: str, strict: bool = False) -> Column:
    """Zero-based position of ``sub`` or -1; with ``strict`` a missing ``sub`` fails the query."""
    pos = find_literal(c, sub)
    if strict:
        return F.when(pos >= 0, pos).otherwise(F.raise_error(F.lit(f"substring not found: {sub}")))
    return pos


def str_affix(c: str | Column, text: str, end: str = "start") -> Column:
    return _c(c).startswith(text) if end == "start" else _c(c).endswith(text)


def str_count(c: str | Column, sub: str) -> Column:
    """Non-overlapping occurrences of literal ``sub``."""
    return count_literal(c, sub)


def str_classify(c: str | Column) -> Column:
    """Struct of flags: digits, letters, alphanumeric, upper, lower; all false when empty."""
    return F.struct(
        is_digits(c).alias("is_digit"),
        is_letters(c).alias("is_alpha"),
        is_alnum(c).alias("is_alnum"),
        F.coalesce(is_upper(c), F.lit(False)).alias("is_upper"),
        F.coalesce(is_lower(c), F.lit(False)).alias("is_lower"),
    )


def str_zero_pad(c: str | Column, width: int) -> Column:
    """Pad a signed integer text with zeros after the sign; never truncate."""
    return zero_pad_number(c, width)


def str_format(template: str, cols: Sequence[str | Column]) -> Column:
    """A label from a ``printf``-style template, e.g. ``'%s (%d)'``."""
    return F.format_string(template, *[_c(c) for c in cols])


# ------------------------------------------------------------------ dates, math


def date_render(c: str | Column, pattern: str = "dd-MM-yy") -> Column:
    """A date as text in a Spark datetime pattern."""
    return F.date_format(_c(c), pattern)


def date_shift(c: str | Column | None, days: int) -> Column:
    """A date ``days`` later (``c=None`` means today)."""
    return F.date_add(F.current_date() if c is None else _c(c), days)


def date_age(c: str | Column, as_of: str | dt.date | None = None) -> Column:
    """Fractional years between ``c`` and ``as_of`` (default today) as days divided by 365."""
    return age_years(c, as_of)


def date_year(c: str | Column) -> Column:
    return F.year(_c(c))


def date_weekday(c: str | Column) -> Column:
    """Full English weekday name."""
    return F.date_format(_c(c), "EEEE")


def date_parse(c: str | Column, pattern: str | None = None) -> Column:
    """Text to a date: with ``pattern`` strictly in that pattern, else in the ISO, unpadded or
    day-month-year layouts; NULL when the text names no valid date."""
    if pattern is None:
        return parse_date_layouts(c)
    return F.try_to_date(_c(c), pattern)


def time_24h(c: str | Column) -> Column:
    """12-hour ``hh:mm:ssAM`` text as ``HH:mm:ss``; NULL when it does not parse."""
    return clock12_to_24(c)


def math_elementwise(c: str | Column, fn: str) -> Column:
    """``'sqrt'``, ``'ln'``, ``'exp'`` or ``'abs'``; out-of-domain input gives NULL."""
    v = _c(c).cast("double")
    if fn == "sqrt":
        return F.when(v >= 0, F.sqrt(v))
    if fn == "ln":
        return F.when(v > 0, F.ln(v))
    if fn == "exp":
        return F.exp(v)
    if fn == "abs":
        return F.abs(_c(c))
    raise ValueError(f"unknown function {fn!r}")


def math_round_up(c: str | Column, step: int = 5, gap: int = 3, lo: int = 38) -> Column:
    """Values of at least ``lo`` raised to the next multiple of ``step`` when under ``gap`` away."""
    return round_up_near(c, step, gap, lo)

