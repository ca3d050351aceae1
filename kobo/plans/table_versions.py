"""Which stored versions of replaced tables nothing refers to any more.

Replacing a table leaves its earlier files in place, so that readers and stopped runs find what
they need. This report says which of these folders can go. It deletes nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kobo.sources.catalog import locations, warehouse_dir
from kobo.sources.snapshots import SnapshotTable

#: A version's folder, as the writers of tables and snapshots name it.
VERSION_FOLDER = r"^(.*/v[0-9T]*-[0-9a-f]{12})(/.*)?$"


def _plain(path: Column) -> Column:
    """A path without the scheme of local files, which is written in several ways."""
    return F.regexp_replace(path, "^file:/+", "/")


def unused_versions(spark: SparkSession, state_roots: Sequence[str] = ()) -> DataFrame:
    """(folder, n_files, n_bytes, last_written) of every version that no table and no commit log names.

    Looks at the warehouse and at the snapshot tables in ``state_roots``. Folders with other names are
    never listed, nor is a version of which a single partition is still in use. Run it while no job
    writes: a version that is being written isn't referred to yet.
    """
    folders = [warehouse_dir(spark), *state_roots]
    # Only names, sizes and times are read, not the contents.
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet") \
        .load(folders).select(F.regexp_extract(_plain(F.col("path")), VERSION_FOLDER, 1).alias("folder"), "length", "modificationTime")
    stored = files.where("folder != ''").groupBy("folder").agg(
        F.count("*").alias("n_files"), F.sum("length").alias("n_bytes"), F.max("modificationTime").alias("last_written"))
    used = spark.createDataFrame([(f,) for f in locations(spark)], "used string")
    for root in state_roots:
        used = used.unionByName(SnapshotTable(spark, root).log().select(F.col("snapshot").alias("used")))
    used = used.select(F.regexp_extract(_plain(F.col("used")), VERSION_FOLDER, 1).alias("folder"))
    return stored.join(used, "folder", "left_anti")
