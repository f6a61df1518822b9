"""Columns of the input that are named like those an operator adds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def make_room(rows: DataFrame, *added: str) -> DataFrame:
    """``rows`` with each column named like an ``added`` one renamed: ``input_`` comes before its name."""
    taken, names = {a.lower() for a in added}, []
    for column in rows.columns:
        name = column
        while name.lower() in taken or (name != column and name in rows.columns):
            name = f"input_{name}"
        names.append(name)
    return rows if names == rows.columns else rows.toDF(*names)


def whole_row(rows: DataFrame) -> Column:
    """All columns as one struct, which keeps them apart from an operator's own."""
    return F.struct(*[F.col(f"`{c}`") for c in rows.columns])
