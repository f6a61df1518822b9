"""Numeric column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_sqrt(c: str | Column) -> Column:
    """Square root; NULL for negative input instead of NaN."""
    return F.when(_c(c) >= 0, F.sqrt(_c(c)))


def safe_ln(c: str | Column) -> Column:
    """Natural logarithm; NULL for zero or negative input."""
    return F.when(_c(c) > 0, F.ln(_c(c)))


def round_up_near(c: str | Column, step: int = 5, gap: int = 3, lo: int = 38) -> Column:
    """Raise values of at least ``lo`` to the next multiple of ``step`` when closer than ``gap``."""
    v = _c(c)
    d = F.lit(step) - F.pmod(v, F.lit(step))
    return F.when((v >= lo) & (d < gap), v + d).otherwise(v)


def clamp_marks(c: str | Column, lo: int = 0, hi: int = 100, default: int = 0) -> Column:
    """Insert rule: NULL or below ``lo`` becomes ``default``/``lo``; above ``hi`` becomes ``hi``."""
    v = _c(c)
    return F.when(v.isNull(), F.lit(default)).when(v < lo, F.lit(lo)).when(v > hi, F.lit(hi)).otherwise(v)


def cap_marks(c: str | Column, hi: int = 100) -> Column:
    """Update rule: values above ``hi`` become ``hi``; NULL and low values stay."""
    v = _c(c)
    return F.when(v > hi, F.lit(hi)).otherwise(v)


def pass_fail(c: str | Column, cut: float = 40, yes: str = "PASS", no: str = "FAIL") -> Column:
    """``yes`` at or above ``cut``, otherwise ``no``; NULL gives ``no``."""
    return F.when(_c(c) >= cut, F.lit(yes)).otherwise(F.lit(no))


def share_percent(part: Column, total: Column) -> Column:
    """``100 * part / total`` as a double; NULL when the total is NULL or 0."""
    return F.try_divide(part.cast("double"), F.when(total != 0, total.cast("double"))) * F.lit(100.0)
