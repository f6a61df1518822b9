"""Stored versions of a table that can be compared without reading what is equal.

A version lies in folders by a hash of its key, with a digest of each folder.
Two versions are compared by digest first; only folders that differ are read.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabwright.storage import write_version

_FOLDER = "__folder"


@dataclass(frozen=True)
class StoredVersion:
    """``rows`` in folders, and ``digests``: (folder, n, a, b)."""

    key: str
    rows: DataFrame
    digests: DataFrame


def store_version(df: DataFrame, key: str, folders: int = 256) -> StoredVersion:
    """Write ``df`` as a version; versions to be compared have the same number of folders."""
    folder = F.pmod(F.xxhash64(key), F.lit(folders)).cast("int")
    rows = write_version(df.withColumn(_FOLDER, folder).repartition(_FOLDER), "versions", partition_by=[_FOLDER])
    # NULLs don't change a hash, so where they stand is hashed too.
    whole = [F.col(c) for c in df.columns] + [F.col(c).isNull() for c in df.columns]
    digest = lambda seed: F.sum(F.xxhash64(F.lit(seed), *whole).cast("decimal(38,0)"))
    digests = rows.groupBy(_FOLDER).agg(F.count(F.lit(1)).alias("n"), digest(1).alias("a"), digest(2).alias("b"))
    return StoredVersion(key, rows, write_version(digests, "version_digests"))


def differing_folders(old: StoredVersion, new: StoredVersion) -> list[int]:
    """Folders whose rows aren't the same in both versions."""
    once = old.digests.unionByName(new.digests).groupBy(*old.digests.columns).count().filter("count = 1")
    return sorted(r[0] for r in once.select(_FOLDER).distinct().collect())


def version_changes(old: StoredVersion, new: StoredVersion) -> DataFrame:
    """(key, action, changed): rows added, removed or changed, and the columns that differ, comma-joined."""
    key, columns = old.key, [c for c in old.rows.columns if c not in (old.key, _FOLDER)]
    some = differing_folders(old, new)
    side = lambda v, name: v.rows.filter(F.col(_FOLDER).isin(some)).select(key, F.struct(F.lit(1).alias("there"), *columns).alias(name))
    both = side(old, "old").join(side(new, "new"), key, "full")
    differs = [F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c)) for c in columns]
    changed = F.array_compact(F.array(*differs))
    action = F.when(F.col("old").isNull(), "INSERT").when(F.col("new").isNull(), "DELETE").when(F.size(changed) > 0, "UPDATE")
    return both.withColumn("action", action).filter("action is not null").select(
        key, "action", F.when(F.col("action") == "UPDATE", F.array_join(changed, ",")).alias("changed")
    )
