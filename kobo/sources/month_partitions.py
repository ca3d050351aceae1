"""A folder of rows partitioned by month whose months can be replaced one at a time.

Files live under ``<folder>/<column>=<month>/v=<version>/``. A small manifest, committed
through a snapshot log in ``<folder>/_manifest``, says which version of each month is
current. Writing a month adds a new version folder and then commits a manifest that points
at it; nothing is deleted, so the other months' files stay byte-for-byte as they were, a
stop part way leaves the previous manifest in force, and a rerun produces the same table.
Readers list the current month folders from the manifest (one row per month) and read them
with partition discovery, so filters on the month still prune folders.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kobo.session import run_id
from kobo.sources.snapshots import SnapshotTable, nothing_stored

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# One row per month: the version folder holding it (NULL when the month has no rows) and,
# for folders derived from another one, the source version it was computed from.
_MANIFEST = T.StructType([T.StructField("month", T.DateType()),
                          T.StructField("v", T.StringType()),
                          T.StructField("source", T.StringType())])


class MonthPartitionedFolder:
    def __init__(self, spark: SparkSession, folder: str, schema: T.StructType,
                 column: str = "sale_month"):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.column = column
        self.schema = schema
        self.manifest = SnapshotTable(spark, os.path.join(self.folder, "_manifest"))

    def entries(self) -> dict:
        """month -> (version folder or None, source version); one entry per month, so the
        manifest is small enough to hold on the driver."""
        current = self.manifest.read(_MANIFEST)
        if current is None:
            return {}
        return {m: (v, src) for m, v, src in current.collect()}

    def has_units(self, units: list[str]) -> bool:
        return self.manifest.has_units(units)

    def committed_units(self) -> DataFrame:
        return self.manifest.committed_units()

    def _path(self, month, version: str) -> str:
        value = month.isoformat() if month is not None else _NULL_PARTITION
        return os.path.join(self.folder, f"{self.column}={value}", f"v={version}")

    def _write_version(self, rows: DataFrame) -> tuple[str, set]:
        """Write ``rows`` as a new version; returns it and the months it holds, taken from the
        written folders' partition values rather than by computing ``rows`` again."""
        version = f"r{run_id()}"
        tagged = rows.select(*self.schema.fieldNames()).withColumn("v", F.lit(version))
        tagged.hint("rebalance", self.column).write.mode("append") \
            .partitionBy(self.column, "v").parquet(self.folder)
        pattern = os.path.join(self.folder, f"{self.column}=*", f"v={version}")
        full = T.StructType(self.schema.fields + [T.StructField("v", T.StringType())])
        try:
            written = self.spark.read.schema(full).option("basePath", self.folder) \
                .parquet(pattern).select(self.column).distinct().collect()
        except AnalysisException as error:
            if not nothing_stored(error):
                raise
            written = []
        return version, {r[0] for r in written}

    def _commit(self, entries: dict, units: list[str] | None) -> None:
        rows = [(m, v, src) for m, (v, src) in entries.items()]
        self.manifest.commit(self.spark.createDataFrame(rows, _MANIFEST), units)

    def write_all(self, rows: DataFrame, units: list[str] | None = None) -> None:
        """Make ``rows`` the whole content: every month points at the new version."""
        version, months = self._write_version(rows)
        self._commit({m: (version, None) for m in months}, units)

    def replace_months(self, rows: DataFrame, months: list, units: list[str] | None = None,
                       entries: dict | None = None) -> None:
        """Make ``rows`` the content of ``months`` (a month without rows disappears); all other
        months keep their files. ``entries`` is the manifest the caller already read."""
        current = self.entries() if entries is None else entries
        version, written = self._write_version(rows)
        kept = {m: e for m, e in current.items() if m not in set(months)}
        kept.update({m: (version, None) for m in written})
        self._commit(kept, units)

    def set_derived_months(self, rows: DataFrame, sources: dict) -> None:
        """Replace the months in ``sources`` (month -> source version) with ``rows`` computed
        from those source versions; a month without rows is recorded as empty, and a source of
        None removes the month."""
        current = self.entries()
        version, written = self._write_version(rows)
        kept = {m: e for m, e in current.items() if m not in sources}
        kept.update({m: (version if m in written else None, src)
                     for m, src in sources.items() if src is not None})
        self._commit(kept, None)

    def read(self, months: list | None = None, entries: dict | None = None) -> DataFrame:
        current = self.entries() if entries is None else entries
        chosen = set(months) if months is not None else None
        paths = [self._path(m, v) for m, (v, _) in current.items()
                 if v is not None and (chosen is None or m in chosen)]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        full = T.StructType(self.schema.fields + [T.StructField("v", T.StringType())])
        rows = self.spark.read.schema(full).option("basePath", self.folder).parquet(*paths)
        return rows.select(*self.schema.fieldNames())
