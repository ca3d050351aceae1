"""Cut a table into shards of bounded size by extendible hashing.

A document's address is a 64-bit hash. A shard holds the documents whose addresses share a
prefix; only a shard over the limit is split on the next bit. The directory that results is
small, and later runs put the same documents into the same place.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kobo.llm.text import documents, stored
from kobo.session import run_id, work_folder

SHARD_BYTES = 1 << 26
#: Full shards that one task writes about; half full ones are twice as many.
SHARDS_A_TASK = 4
#: Bits below which addresses are counted before the directory is built.
SPARE_BITS = 4


def address(*key: Column) -> Column:
    """48 bits from the key, then 16 from the row's place in the table.

    The last bits matter only where so many rows repeat one key that they exceed a shard.
    """
    place = F.shiftrightunsigned(F.xxhash64(F.monotonically_increasing_id()), 48)
    return F.xxhash64(*key).bitwiseAND(F.lit(-65536)).bitwiseOR(place)


def _prefix(value: str, depth: Column) -> Column:
    """The first ``depth`` bits of a 64-bit value, the others zero."""
    kept = F.call_function("shiftleft", F.lit(-1).cast("long"), F.lit(64) - depth)
    # A shift by 64 bits is none at all.
    return F.when(depth > 0, F.col(value).bitwiseAND(kept)).otherwise(F.lit(0).cast("long"))


def split_by_size(rows: DataFrame, limit: int = SHARD_BYTES) -> DataFrame:
    """Adds shard, shard_depth and shard_bytes to rows with ``address`` and ``n_bytes``.

    ``shard`` is the shard's address prefix as bits. No shard exceeds the limit unless it is a
    single row that does. An empty table stays empty. The rows should be stored ones, since
    they are read more than once.
    """
    total = rows.agg(F.sum("n_bytes")).first()[0] or 0
    depth = min(60, max(0, math.ceil(math.log2(max(1, total / limit)))) + SPARE_BITS)
    placed = rows.withColumn("_depth", F.lit(depth)).withColumn("_cell", _prefix("address", F.lit(depth)))
    # Cells that are over the limit by themselves are cut on; the others keep their depth.
    while True:
        cells = stored(placed.groupBy("_depth", "_cell").agg(
            F.sum("n_bytes").alias("cell_bytes"), F.count("*").alias("n")), "shard-cells")
        over = cells.where((F.col("cell_bytes") > limit) & (F.col("n") > 1) & (F.col("_depth") < 64))
        if over.isEmpty():
            break
        deeper = over.select("_depth", "_cell", F.least(F.col("_depth") + SPARE_BITS, F.lit(64)).alias("_next"))
        placed = placed.join(deeper, ["_depth", "_cell"], "left") \
            .withColumn("_depth", F.coalesce("_next", "_depth")).drop("_next") \
            .withColumn("_cell", _prefix("address", F.col("_depth")))

    # A shard is the shortest prefix whose rows fit; below it nothing is split.
    levels = cells.select("_depth", "_cell", "cell_bytes", F.explode(F.sequence(F.lit(0), "_depth")).alias("shard_depth")) \
        .withColumn("start", _prefix("_cell", F.col("shard_depth")))
    sizes = levels.groupBy("shard_depth", "start").agg(F.sum("cell_bytes").alias("shard_bytes"))
    fits = levels.join(sizes, ["shard_depth", "start"]) \
        .where((F.col("shard_bytes") <= limit) | (F.col("shard_depth") == F.col("_depth")))
    first = Window.partitionBy("_depth", "_cell").orderBy("shard_depth")
    directory = fits.withColumn("_n", F.row_number().over(first)).where("_n = 1").select(
        "_depth", "_cell", "shard_depth", "shard_bytes",
        F.substring(F.lpad(F.bin("start"), 64, "0"), F.lit(1), F.col("shard_depth")).alias("shard"))
    # Stored, its size is known, and the rows needn't be shuffled to meet a small one.
    return placed.join(stored(directory, "shard-directory"), ["_depth", "_cell"]).drop("_depth", "_cell")


def write_shards(docs: DataFrame, folder: str, limit: int = SHARD_BYTES) -> DataFrame:
    """Stores whole documents by shard in ``folder``, which must not exist yet, and reads them back.

    Every shard is a folder of its own, named by its bits after ``part=s``, with at most ``limit`` bytes
    of text. Needs doc_id and text; shard, shard_depth and shard_bytes are added to the columns.
    """
    # The addresses hold places in the table, so they are stored before they are counted.
    rows = stored(docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_row"),
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        address(F.col("doc_id")).alias("address")), "shard-rows", compression="zstd")
    placed = split_by_size(rows, limit).select("_row.*", "shard", "shard_depth", "shard_bytes")
    # A folder's name can't be empty, and bits alone would be read as a number.
    parts = placed.withColumn("part", F.concat(F.lit("s"), "shard"))
    # The tasks grow with the table, so none has to write more than a few shards.
    total = rows.agg(F.sum("n_bytes")).first()[0] or 0
    tasks = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), math.ceil(total / limit / SHARDS_A_TASK))
    parts.repartition(tasks, "part").write.partitionBy("part").option("compression", "zstd").parquet(folder)
    return docs.sparkSession.read.schema(placed.schema).parquet(folder)


def document_shards(spark: SparkSession, tables: str) -> DataFrame:
    """Cuts the documents into shards of at most 64 MiB of text and lists what each shard holds."""
    written = write_shards(documents(spark, tables), work_folder(spark, "llm", f"shards-{run_id()}"))
    return written.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                          "shard", "shard_depth", "shard_bytes")
