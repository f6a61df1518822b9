"""Row-labelled conversions: clock text, safe division."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabwright.functions.dates import clock12_to_24


def time_normalize(df: DataFrame, c: str, name: str = "clock24") -> DataFrame:
    """Add the 24-hour form of 12-hour clock text and a status ('ok' or 'invalid')."""
    c24 = clock12_to_24(F.col(c))
    return df.withColumns({name: c24, "status": F.when(c24.isNull(), F.lit("invalid")).otherwise(F.lit("ok"))})


def math_safe_divide(df: DataFrame, a: str, b: str, name: str = "quotient") -> DataFrame:
    """Parse two text columns as numbers and divide; label each row 'ok', 'invalid' or 'zero_divisor'."""
    x, y = F.col(a).try_cast("double"), F.col(b).try_cast("double")
    status = (
        F.when(x.isNull() | y.isNull(), F.lit("invalid")).when(y == 0, F.lit("zero_divisor")).otherwise(F.lit("ok"))
    )
    return df.withColumns({name: F.when(status == "ok", F.try_divide(x, y)), "status": status})
