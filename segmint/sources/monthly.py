"""A table kept month by month, whose months can be replaced together at one moment.

Every month has two places.  New rows of a month go to the place that is not in
use; a manifest then names the places that count, and switches all replaced
months at once.  Only after that are the places given up emptied.

A stop at any point leaves either the old months or the new ones, all of them
whole: the manifest has two places as well, and the one in use is never written.
What a stopped job left behind is replaced or emptied by the next one.  One job
at a time may write a table; results that still read replaced months become
unreadable, as the table keeps no superseded copies.
"""

from __future__ import annotations

import datetime as dt
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmint.sources.sinks import COMPLETE, _path_exists, overwrite_partitions

MANIFEST_SCHEMA = "version long, loaded_through timestamp, period date, place int"


class Manifest(NamedTuple):
    """Which place of each month counts, and up to when deliveries are in the table."""

    version: int
    loaded_through: dt.datetime | None
    places: dict[dt.date, int]


class MonthlyTable:
    """The table under ``path``; its rows have a ``period``, the first day of their month."""

    def __init__(self, spark: SparkSession, path: str, schema):
        self.spark, self.path, self.schema = spark, path.rstrip("/"), schema

    def _manifest_folder(self, version: int) -> str:
        return f"{self.path}/manifest={version % 2}"

    def _month(self, period: dt.date, place: int) -> str:
        return f"{self.path}/months/month={period}/place={place}"

    def manifest(self) -> Manifest | None:
        """The manifest that counts; None while the table has none."""
        folders = [f for f in map(self._manifest_folder, (0, 1)) if _path_exists(self.spark, f"{f}/{COMPLETE}")]
        rows = [row for folder in folders for row in self.spark.read.schema(MANIFEST_SCHEMA).parquet(folder).collect()]
        if not rows:
            return None
        newest = max(row["version"] for row in rows)
        rows = [row for row in rows if row["version"] == newest]
        return Manifest(newest, rows[0]["loaded_through"], {row["period"]: row["place"] for row in rows if row["period"]})

    def read(self, periods=None) -> DataFrame:
        """The table, or only the given months of it; other months are not even listed."""
        manifest = self.manifest()
        places = manifest.places if manifest else {}
        kept = [self._month(p, place) for p, place in sorted(places.items()) if periods is None or p in periods]
        if not kept:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*kept)

    def replace_months(self, rows: DataFrame, loaded_through: dt.datetime | None) -> None:
        """Replace every month that ``rows`` has, leave the others as they are, and drop what is superseded.

        Rows without a period belong to no month and are left out.
        """
        self.drop_superseded()  # so that only months of this call can be found in unused places
        manifest = self.manifest() or Manifest(0, None, {})
        place = F.when(F.col("period").isin([p for p, place in manifest.places.items() if place == 0]), 1).otherwise(0)
        # Spark evens out the files of large and small months.
        rows = rows.where("period is not null").withColumn("month", F.col("period")).withColumn("place", place).hint("rebalance", "month")
        overwrite_partitions(rows, f"{self.path}/months", ["month", "place"])
        written = self._written_months(manifest)
        self._switch(Manifest(manifest.version + 1, loaded_through, manifest.places | written))
        self.drop_superseded()

    def _written_months(self, manifest: Manifest) -> dict[dt.date, int]:
        """Months that have rows in the place that is not in use."""
        months = f"{self.path}/months"
        if not _path_exists(self.spark, months):
            return {}
        root = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(months)
        found = root.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).listStatus(root)
        names = [status.getPath().getName() for status in found]
        periods = [dt.date.fromisoformat(name.removeprefix("month=")) for name in names if name.startswith("month=")]
        spare = {p: 1 - manifest.places.get(p, 1) for p in periods}
        return {p: place for p, place in spare.items() if self._holds_rows(p, place)}

    def _holds_rows(self, period: dt.date, place: int) -> bool:
        folder = self._month(period, place)
        return _path_exists(self.spark, folder) and not _path_exists(self.spark, f"{folder}/{COMPLETE}")

    def _switch(self, manifest: Manifest) -> None:
        rows = [(manifest.version, manifest.loaded_through, p, place) for p, place in manifest.places.items()]
        rows = rows or [(manifest.version, manifest.loaded_through, None, None)]
        table = self.spark.createDataFrame(rows, MANIFEST_SCHEMA).coalesce(1)
        table.write.mode("overwrite").parquet(self._manifest_folder(manifest.version))

    def drop_superseded(self) -> None:
        """Empty every place that the manifest does not name."""
        manifest = self.manifest() or Manifest(0, None, {})
        for period, place in self._written_months(manifest).items():
            # Spark marks the emptied folder as complete, which months with rows never are.
            self.spark.createDataFrame([], self.schema).write.mode("overwrite").parquet(self._month(period, place))
