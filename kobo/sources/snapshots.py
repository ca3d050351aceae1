"""A table kept as immutable snapshot folders plus an append-only commit log.

Each commit writes the complete new table to a fresh folder and then appends one log row per
unit of work it covers (for example one export workbook). Readers take the snapshot of the
highest committed version. A job that stops before its log rows are written leaves only an
unreferenced folder behind, so a unit of work is committed all or nothing and a rerun
resumes from the last commit. Both the snapshots and the log live in a shared folder and are
written with ordinary DataFrame writes, so an executor lost mid-write only costs a retry.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kobo.session import run_id

_LOG_SCHEMA = T.StructType([
    T.StructField("version", T.LongType(), False),
    T.StructField("snapshot", T.StringType(), False),
    T.StructField("unit", T.StringType(), True),
])


def nothing_stored(error: AnalysisException) -> bool:
    """Whether a read failed only because its folder isn't there yet."""
    return error.getCondition() == "PATH_NOT_FOUND"


class SnapshotTable:
    """One writer per table: the object remembers the head it last read or committed, so a
    job reads the log once; other processes see new commits through their own objects."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.log_path = os.path.join(self.root, "_commits")
        self._head: tuple[int, str | None] | None = None

    def log(self) -> DataFrame:
        """Committed log rows: version, snapshot folder, unit of work."""
        try:
            return self.spark.read.schema(_LOG_SCHEMA).json(self.log_path)
        except AnalysisException as error:
            if not nothing_stored(error):
                raise
            return self.spark.createDataFrame([], _LOG_SCHEMA)

    def head(self) -> tuple[int, str | None]:
        """(latest committed version, its snapshot folder); (0, None) before the first commit."""
        if self._head is None:
            latest = self.log().agg(F.max_by("snapshot", "version").alias("snapshot"),
                                    F.max("version").alias("version")).first()
            if latest is None or latest["version"] is None:
                self._head = (0, None)
            else:
                self._head = (int(latest["version"]), latest["snapshot"])
        return self._head

    def read(self, schema: T.StructType | None = None, part: str | None = None) -> DataFrame | None:
        """The latest committed snapshot (or one named part of it); None before any commit."""
        _, snapshot = self.head()
        if snapshot is None:
            return None
        reader = self.spark.read.schema(schema) if schema is not None else self.spark.read
        return reader.parquet(os.path.join(snapshot, part) if part else snapshot)

    def committed_units(self) -> DataFrame:
        return self.log().where(F.col("unit").isNotNull()).select("unit").distinct()

    def has_units(self, units: list[str]) -> bool:
        """Whether every one of ``units`` is committed."""
        asked = self.spark.createDataFrame([(u,) for u in set(units)], "unit string")
        return self.committed_units().join(asked, "unit", "left_semi").count() == len(set(units))

    def commit(self, rows: DataFrame | dict[str, DataFrame], units: list[str] | None = None) -> int:
        """Write ``rows`` (or several named parts) as the next snapshot, then record the units
        it covers. Parts of one snapshot become visible together."""
        version, _ = self.head()
        version += 1
        snapshot = os.path.join(self.root, f"v{version:08d}-{run_id()}")
        if isinstance(rows, dict):
            for part, frame in rows.items():
                frame.write.mode("errorifexists").parquet(os.path.join(snapshot, part))
        else:
            rows.write.mode("errorifexists").parquet(snapshot)
        entries = [(version, snapshot, u) for u in (units or [None])]
        self.spark.createDataFrame(entries, _LOG_SCHEMA).coalesce(1).write.mode("append") \
            .json(self.log_path)
        self._head = (version, snapshot)
        return version
