"""Where jobs keep the tables and checkpoints they write.

Jobs that change a table never overwrite what they read: they write the
next state as a new version directory and read it back. The root for
those directories is the cluster's shared checkpoint folder, taken from
the session (``spark.checkpoint.dir``). Only a session on one machine
(``local[...]``, as in tests) may leave it unset; it then gets a private one.
"""

from __future__ import annotations

import atexit
import contextlib
import os
import tempfile
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

_SCRATCH: list[tuple[SparkSession, str]] = []

# A reader decodes up to 4,096 rows of one row group at once, so row groups end after 8 MB, checked at every row.
_SMALL_GROUPS = {"parquet.block.size": 8 << 20, "parquet.page.size.row.check.min": 1}


def shared_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; a private one on a local session that names none."""
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not root:
        if not context.master.startswith("local[") and context.master != "local":
            raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        context.setCheckpointDir(tempfile.mkdtemp(prefix="tabwright-"))
        root = context.getCheckpointDir()
    return root.rstrip("/")


def new_location(spark: SparkSession, *parts: str) -> str:
    """A fresh, never used path below the shared root; later ones sort after earlier ones."""
    leaf = f"{time.time_ns():020d}-{uuid.uuid4().hex}"
    return "/".join([shared_root(spark), "tabwright", *parts, leaf])


def write_version(df: DataFrame, table: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as the new version of ``table`` and return the stored rows.

    It becomes the current version in one step, when Spark marks it complete.
    """
    spark = df.sparkSession
    path = new_location(spark, "tables", table)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return spark.read.schema(df.schema).parquet(path) if not partition_by else spark.read.parquet(path)


def current_version(spark: SparkSession, table: str) -> DataFrame | None:
    """The newest complete version of a stored table, also one that an earlier session wrote."""
    done = spark._jvm.org.apache.hadoop.fs.Path(f"{shared_root(spark)}/tabwright/tables/{table}/*/_SUCCESS")
    found = done.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(done)
    paths = sorted(f.getPath().getParent().toString() for f in found or [])
    return spark.read.parquet(paths[-1]) if paths else None


def cut_lineage(df: DataFrame) -> DataFrame:
    """Reliable checkpoint into the shared folder, for long change chains."""
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme for Python-side file access."""
    if path.startswith("file:"):
        path = path[len("file:"):]
        while path.startswith("//"):
            path = path[1:]
    return os.path.abspath(path)


def append_rows(df: DataFrame, table: str, path: str | None = None) -> DataFrame:
    """Append ``df`` to a stored table.

    With a path, returns all that is stored there. Without, the table is
    the one of that name below the shared root, which ``appended_rows``
    reads, and the rows of this call are returned.
    """
    spark = df.sparkSession
    if path is None:
        return write_version(df, f"{table}/appended")
    df.write.mode("append").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def appended_rows(spark: SparkSession, table: str) -> DataFrame:
    """All rows that calls without a path have appended to ``table``."""
    return spark.read.parquet(f"{shared_root(spark)}/tabwright/tables/{table}/appended/*")


def store(df: DataFrame, name: str, large_rows: bool = False) -> DataFrame:
    """Write an intermediate result once, below the shared folder, and read it back.

    Later steps read the stored rows instead of working them out again,
    survive lost executors, and let the planner see the real size. The
    folder is removed when the Python process that made it ends. With
    ``large_rows``, for rows of megabytes, readers and writers hold a few
    rows at a time instead of thousands.
    """
    spark = df.sparkSession
    path = new_location(spark, "scratch", name)
    _SCRATCH.append((spark, path))
    df.write.options(**(_SMALL_GROUPS if large_rows else {})).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@atexit.register
def _remove_scratch() -> None:
    for spark, path in _SCRATCH:
        with contextlib.suppress(Exception):  # the session may be gone already
            folder = spark._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
