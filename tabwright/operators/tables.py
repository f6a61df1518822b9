"""Scans, sources, stored tables, session tables, views and lookup layouts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tabwright.sources.files import read_number_files, read_workbooks
from tabwright.sources.tables import read_table
from tabwright.storage import new_location, write_version


def scan_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """All rows and columns of a stored table; Catalyst prunes what is unused."""
    return read_table(spark, root, name)


def source_rows(spark: SparkSession, rows, schema: StructType | str | None = None) -> DataFrame:
    """A table from literal rows, a dict of columns or a pandas frame."""
    if isinstance(rows, dict):
        import pandas as pd

        rows = pd.DataFrame(rows)
    return spark.createDataFrame(rows, schema)


def source_csv(spark: SparkSession, path: str | Sequence[str], schema: StructType | str | None = None) -> DataFrame:
    """CSV files with a header; types from ``schema``, else inferred (an extra pass over the data).

    An empty field is NULL, a quoted empty one is empty text.
    """
    reader = spark.read.option("header", True).option("escape", '"').option("multiLine", True)
    # No field holds this character, so only fields without quotes are NULL.
    reader = reader.option("nullValue", "\x00")
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
    return reader.csv(path)


def source_excel(spark: SparkSession, path: str, schema: StructType, glob: str = "*.xlsx") -> DataFrame:
    """First sheet of every workbook below ``path``, decoded one workbook per task."""
    return read_workbooks(spark, path, schema, glob=glob)


def source_number_files(spark: SparkSession, root: str, manifest: DataFrame, key: str = "account_id") -> DataFrame:
    """Status and ``100 / n`` for each listed key's one-number file."""
    return read_number_files(spark, manifest, root, key)


def table_create(
    spark: SparkSession, db: str, name: str, schema: StructType, location: str | None = None
) -> DataFrame:
    """Create the namespace if needed and an empty typed parquet table in it."""
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS `{db}`")
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE TABLE `{db}`.`{name}` ({cols}) USING parquet{where}")
    return spark.table(f"`{db}`.`{name}`")


def table_add_column(df: DataFrame, name: str, type_: str) -> DataFrame:
    """The table with one more column; existing rows read NULL in it."""
    return df.withColumn(name, F.lit(None).cast(type_))


def table_add_column_stored(spark: SparkSession, table: str, name: str, type_: str) -> DataFrame:
    """Add a column to a stored table as a metadata change; no file is rewritten."""
    spark.sql(f"ALTER TABLE {table} ADD COLUMNS (`{name}` {type_})")
    return spark.table(table)


def table_stage(df: DataFrame, name: str) -> DataFrame:
    """A session-scoped table: ``df`` stored below the shared root and named for this session."""
    stored = write_version(df, f"stage_{name}")
    stored.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def table_from_query(df: DataFrame, name: str) -> DataFrame:
    """Snapshot a query result as a table (create table as select)."""
    path = new_location(df.sparkSession, "tables", name)
    df.write.option("path", path).saveAsTable(name)
    return df.sparkSession.table(name)


def view_create(df: DataFrame, name: str) -> DataFrame:
    """Name a query for this session and select from it."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def view_alter_drop(spark: SparkSession, name: str, df: DataFrame | None = None) -> DataFrame | None:
    """Redefine a session view as ``df``, or drop it if no ``df`` is given."""
    if df is None:
        spark.catalog.dropTempView(name)
        return None
    df.createOrReplaceTempView(name)
    return spark.table(name)


def summary_refresh(query: DataFrame, table: str = "summary") -> DataFrame:
    """Recompute a stored aggregate and store it as one new version (stale until the next refresh)."""
    return write_version(query, table)


def write_sorted(
    df: DataFrame, path: str, cols: Sequence[str], bloom: Sequence[str] = (), files: int | None = None
) -> None:
    """Range-partition and sort by ``cols`` so each file and row group covers a narrow key range.

    Range and point lookups on ``cols`` skip row groups by their min/max
    statistics; parquet bloom filters on ``bloom`` columns let point
    lookups on them skip row groups too.
    """
    n = files or df.sparkSession.sparkContext.defaultParallelism
    w = df.repartitionByRange(n, *cols).sortWithinPartitions(*cols).write
    for c in bloom:
        w = w.option(f"parquet.bloom.filter.enabled#{c}", "true")
    w.parquet(path)


def write_interleaved(df: DataFrame, path: str, cols: Sequence[str], files: int | None = None) -> None:
    """Store rows so that range lookups on any one of ``cols`` skip most files.

    Each column is cut into ranges of about equally many rows, and rows go
    along a curve that takes the bits of the range numbers in turn, so a
    file covers a narrow range of every column. NULLs come first.
    """
    n = files or df.sparkSession.sparkContext.defaultParallelism
    bits = -(-n.bit_length() // len(cols)) + 2
    cuts = df.agg(*[F.percentile_approx(c, [i / 2**bits for i in range(1, 2**bits)]) for c in cols]).first()
    place = F.lit(0).cast("long")
    for i, (c, at) in enumerate(zip(cols, cuts)):
        number = F.coalesce(F.size(F.filter(F.lit(sorted(set(at or []))), lambda x: x < F.col(c))), F.lit(0))
        for b in range(bits):
            place = place + F.shiftleft(F.shiftright(number, b).bitwiseAND(1).cast("long"), b * len(cols) + i)
    df.withColumn("__place", place).repartitionByRange(n, "__place", *cols).sortWithinPartitions("__place", *cols).drop("__place").write.parquet(path)


def write_partitioned(
    df: DataFrame, path: str, lead: str, rest: Sequence[str] = (), files: int | None = None
) -> None:
    """Partition folders on a low-cardinality ``lead`` column, sorted by ``rest`` inside each file.

    The range exchange on ``(lead, *rest)`` splits a large ``lead`` value
    over several tasks instead of one task per value.
    """
    n = files or df.sparkSession.sparkContext.defaultParallelism
    df.repartitionByRange(n, lead, *rest).sortWithinPartitions(lead, *rest).write.partitionBy(lead).parquet(path)
