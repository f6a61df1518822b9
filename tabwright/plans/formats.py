"""Reading dates and clock times back from text in several layouts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabwright.functions.dates import clock12_to_24, parse_date_layouts


def date_text_parse(texts: DataFrame, key: str = "inv_no", text: str = "text") -> DataFrame:
    """``key, text, parsed, ok``: the date each text names, NULL and not ok when none."""
    parsed = parse_date_layouts(F.col(text))
    return texts.select(key, text, parsed.alias("parsed"), parsed.isNotNull().alias("ok"))


def clock_text_normalize(texts: DataFrame, key: str = "change_id", text: str = "clock12") -> DataFrame:
    """``key, clock12, clock24, status``: 12-hour text as 24-hour text, or 'invalid'."""
    c24 = clock12_to_24(F.col(text))
    return texts.select(
        key,
        F.col(text).alias("clock12"),
        c24.alias("clock24"),
        F.when(c24.isNull(), F.lit("invalid")).otherwise(F.lit("ok")).alias("status"),
    )
