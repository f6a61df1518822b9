"""Summaries that are brought up to date from what has arrived, not worked out anew.

A summary of each group's current values can't be mended from the summary
alone, since a correction may take away its least or greatest value. So the
current values are stored beside it, in folders by a hash of the group. A
batch reads the folders of its groups, works these groups out again and
adds their new rows as a layer. Stored rows of other groups stay as they are
and are not even read for their values.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabwright.storage import write_version

_FOLDER = "__folder"


@dataclass(frozen=True)
class KeptSummary:
    """Stored ``current`` values, one per group and item, and the ``summary`` of each group.

    Of several values of an item the one with the latest ``moment`` counts,
    then the greatest; null is the least.
    """

    group: str
    item: str
    value: str
    moment: str
    folders: int = 64
    current: DataFrame | None = None
    summary: DataFrame | None = None

    def _folder(self) -> Column:
        return F.pmod(F.xxhash64(self.group), F.lit(self.folders)).cast("int")

    def _latest(self, rows: DataFrame) -> DataFrame:
        newest = F.max(F.struct(self.moment, self.value)).alias("newest")
        return rows.groupBy(self.group, self.item).agg(newest).select(self.group, self.item, f"newest.{self.moment}", f"newest.{self.value}")

    def _summarised(self, current: DataFrame) -> DataFrame:
        v = F.col(self.value)
        return current.groupBy(self.group).agg(
            F.count(F.lit(1)).alias("n_items"), F.count(v).alias("n_values"), F.coalesce(F.sum(v), F.lit(0)).alias("total"), F.min(v).alias("least"), F.max(v).alias("greatest")
        )

    def with_batch(self, batch: DataFrame) -> KeptSummary:
        """The summary after ``batch``; the first batch makes it."""
        groups = write_version(batch.select(self.group).distinct().withColumn(_FOLDER, self._folder()), "batch_groups")
        rows, others, summary = batch.select(self.group, self.item, self.moment, self.value), None, None
        if self.current is not None:
            # As many numbers as there are folders at most; the others' files are skipped.
            touched = [r[0] for r in groups.select(_FOLDER).distinct().collect()]
            here = self.current.filter(F.col(_FOLDER).isin(touched))
            rows = rows.unionByName(here.join(groups, self.group, "left_semi").select(*rows.columns))
            others = self.current.join(groups.select(self.group), self.group, "left_anti")
            summary = self.summary.join(groups.select(self.group), self.group, "left_anti")
        current = write_version(self._latest(rows).withColumn(_FOLDER, self._folder()).repartition(_FOLDER), "current_values", partition_by=[_FOLDER])
        mended = write_version(self._summarised(current), "summary_rows")
        return replace(
            self,
            current=current if others is None else others.unionByName(current),
            summary=mended if summary is None else summary.unionByName(mended),
        )
