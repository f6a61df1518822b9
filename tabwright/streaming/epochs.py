"""Reading tables as streams and storing per-batch output by batch id."""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tabwright.sources.tables import table_path
from tabwright.storage import local_path, new_location

# Bytes of files that make up a micro-batch.
_BATCH = 1 << 30
_COMMITS = StructType([StructField("epoch", LongType())])


def table_stream(spark: SparkSession, root: str, name: str, max_files: int | None = None) -> DataFrame:
    """The raw table ``name`` below ``root`` as a file stream.

    A table stored as a folder streams its files as they arrive; a table
    stored as one local file streams that file from its folder. Paths on a
    remote store are read as folders of files, the layout Spark writes.
    Files that wait are taken together, up to a gigabyte per micro-batch, as
    each batch has fixed costs whatever its size; ``max_files`` bounds their
    number instead.
    """
    path = table_path(root, name)
    schema = spark.read.parquet(path).schema
    bound = ("maxBytesPerTrigger", _BATCH) if max_files is None else ("maxFilesPerTrigger", max_files)
    reader = spark.readStream.schema(schema).option(*bound)
    if os.path.isfile(local_path(path)):
        return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))
    return reader.parquet(path)


class EpochStore:
    """Tables written once per micro-batch below one output folder."""

    def __init__(self, spark: SparkSession, out: str | None, job: str):
        self.spark = spark
        self.out = (out or new_location(spark, "streams", job)).rstrip("/")

    def path(self, table: str, epoch: int | None = None) -> str:
        base = f"{self.out}/{table}"
        return base if epoch is None else f"{base}/epoch={epoch}"

    def write(self, df: DataFrame, table: str, epoch: int, partition_by: list[str] | None = None) -> None:
        """Write ``df`` as batch ``epoch`` of ``table``, replacing any earlier attempt."""
        w = df.write.mode("overwrite")
        if partition_by:
            w = w.partitionBy(*partition_by)
        w.parquet(self.path(table, epoch))

    def read(self, table: str, epoch: int, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.path(table, epoch))

    def read_all(self, table: str, schema: StructType) -> DataFrame:
        """Every stored batch of ``table`` with its ``epoch`` column."""
        full = StructType(list(schema.fields) + [StructField("epoch", LongType())])
        return self.spark.read.schema(full).option("basePath", self.path(table)).parquet(self.path(table))

    def commit(self, epoch: int) -> None:
        """Record that batch ``epoch`` finished all its writes."""
        self.spark.createDataFrame([(epoch,)], _COMMITS).write.mode("append").parquet(self.path("_commits"))

    def last_epoch(self, before: int | None = None) -> int | None:
        """The latest finished batch, or the latest one before ``before``."""
        try:
            commits = self.spark.read.schema(_COMMITS).parquet(self.path("_commits"))
        except AnalysisException:
            return None
        if before is not None:
            commits = commits.filter(F.col("epoch") < before)
        return commits.agg(F.max("epoch")).first()[0]


def run_to_end(stream: DataFrame, handle, checkpoint: str) -> None:
    """Process everything available in micro-batches, then stop."""
    query = (
        stream.writeStream.foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
