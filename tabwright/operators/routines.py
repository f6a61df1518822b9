"""Named, parameterized queries that stand in for stored routines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def routine_table(spark: SparkSession, query: str, **params) -> DataFrame:
    """Run a named-parameter SQL query (``:name`` markers) and return its rows."""
    return spark.sql(query, args=params or None)


def routine_scalar(spark: SparkSession, query: str, **params):
    """Run a one-row, one-column SQL query and return a Column usable by later queries.

    The value stays a scalar subquery; nothing is fetched to the driver.
    """
    return spark.sql(query, args=params or None).scalar()
