"""Streaming jobs over transaction export rows.

Export rows are read with the file stream source from a folder (by default only the files
named like the transactions table). Every job keeps its progress in a checkpoint folder, so
a restarted query resumes after the last committed micro-batch, and writes its results
idempotently: a replayed micro-batch is recognised by its id and skipped, so no row is lost
or applied twice across restarts.

* current state: each micro-batch is merged into the month-partitioned current-state table.
* daily region revenue: each micro-batch is merged into the month-partitioned current state
  and the (region, day) totals of the months whose state changed are recomputed. All of it
  runs in the JVM; a per-sale Python state function was measured far slower.
* late-row quarantine: stateless routing into two file sinks, each exactly-once.
* export monitor: a windowed streaming aggregation per hour and workbook.
"""

from __future__ import annotations

import os
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kobo.functions.calendar import days_between, sale_date
from kobo.operators.versions import is_returned
from kobo.plans.analytics import UNKNOWN, distributor_regions
from kobo.plans.current_state import CurrentStateTable
from kobo.session import run_id, work_folder
from kobo.sources.sheets import TRANSACTIONS, read_sheet
from kobo.sources.month_partitions import MonthPartitionedFolder
from kobo.sources.snapshots import SnapshotTable


def export_stream(spark: SparkSession, folder: str, pattern: str = "transactions.parquet",
                  files_per_batch: int | None = None) -> DataFrame:
    """Streaming DataFrame of export rows from the tables in ``folder`` matching ``pattern``.

    A table may be a file or a folder of part files. The braces make the path a pattern, which
    the file source expands to both.
    """
    reader = spark.readStream.schema(TRANSACTIONS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(f"{folder}/{{{pattern}}}")


def _run_to_end(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _folders(spark: SparkSession, name: str, root: str | None) -> str:
    return root or work_folder(spark, "streams", name, run_id())


# Current state ---------------------------------------------------------------------------

def start_current_state(rows: DataFrame, state_root: str, checkpoint: str,
                        available_now: bool = True):
    """Merge each micro-batch into the current-state table stored at ``state_root``."""
    spark = rows.sparkSession
    table = CurrentStateTable(spark, state_root)
    label = checkpoint.rstrip("/")

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        table.merge(batch, [f"{label}:{batch_id}"])

    writer = rows.writeStream.foreachBatch(merge_batch).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def streaming_upsert_transactions(spark: SparkSession, tables_dir: str,
                                  root: str | None = None) -> DataFrame:
    """Stream the transactions into a stored current-state table; return the table."""
    root = _folders(spark, "current_state", root)
    state = os.path.join(root, "table")
    _run_to_end(start_current_state(export_stream(spark, tables_dir), state,
                                    os.path.join(root, "checkpoint")))
    return CurrentStateTable(spark, state).read()


# Daily region revenue ----------------------------------------------------------------------

_TOTALS_SCHEMA = T.StructType([
    T.StructField("region", T.StringType()),
    T.StructField("sale_date", T.DateType()),
    T.StructField("revenue", T.DecimalType(38, 4)),
    T.StructField("n_lines", T.LongType()),
    T.StructField("sale_month", T.DateType()),
])


def daily_region_totals(current: DataFrame, distributors: DataFrame) -> DataFrame:
    """(region, day) revenue and lines over current sale versions, with their sale month."""
    counted = current.where(~is_returned() & F.col("transaction_date").isNotNull())
    labelled = counted.join(distributor_regions(distributors), "distributor_id", "left")
    return labelled.groupBy(
        F.coalesce(F.col("region"), F.lit(UNKNOWN)).alias("region"),
        sale_date().alias("sale_date"), "sale_month",
    ).agg(F.sum(F.col("revenue_ngn").cast("decimal(20,4)")).cast("decimal(38,4)").alias("revenue"),
          F.count("*").alias("n_lines")).select(*_TOTALS_SCHEMA.fieldNames())


def refresh_totals(state: CurrentStateTable, totals: MonthPartitionedFolder,
                   distributors: DataFrame) -> None:
    """Recompute the totals of every month whose current-state version changed since the
    totals were last computed; other months keep their files."""
    have = {m: v for m, (v, _) in state.folder.entries().items()}
    done = {m: src for m, (_, src) in totals.entries().items()}
    changed = {m: v for m, v in have.items() if done.get(m) != v}
    changed.update({m: None for m in done if m not in have})
    if not changed:
        return
    current = state.folder.read([m for m, v in changed.items() if v is not None])
    totals.set_derived_months(daily_region_totals(current, distributors), changed)


def _region_folders(spark: SparkSession, root: str):
    state = CurrentStateTable(spark, os.path.join(root, "state"))
    totals = MonthPartitionedFolder(spark, os.path.join(root, "totals"), _TOTALS_SCHEMA,
                                    "sale_month")
    return state, totals


def start_daily_region_revenue(rows: DataFrame, distributors: DataFrame, root: str,
                               checkpoint: str, available_now: bool = True):
    """Keep running daily revenue per region. Each micro-batch is merged into the
    month-partitioned current state; then the totals of the months whose state changed are
    recomputed. Totals record the state version they were computed from, so a stop between
    the two steps is repaired by the next batch and a replayed batch changes nothing."""
    spark = rows.sparkSession
    state, totals = _region_folders(spark, root)
    label = checkpoint.rstrip("/")

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        state.merge(batch, [f"{label}:{batch_id}"])
        refresh_totals(state, totals, distributors)

    writer = rows.writeStream.foreachBatch(apply_batch).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_daily_region_revenue(spark: SparkSession, root: str) -> DataFrame:
    _, totals = _region_folders(spark, root)
    stored = totals.read()
    revenue = F.coalesce(F.col("revenue").cast("double"), F.lit(0.0))
    return stored.select("region", "sale_date", revenue.alias("revenue"), "n_lines")


def streaming_daily_region_revenue(spark: SparkSession, tables_dir: str,
                                   root: str | None = None) -> DataFrame:
    """Stream the transactions into running daily revenue per distributor region."""
    root = _folders(spark, "daily_region_revenue", root)
    _run_to_end(start_daily_region_revenue(
        export_stream(spark, tables_dir), read_sheet(spark, tables_dir, "distributors"), root,
        os.path.join(root, "checkpoint")))
    return read_daily_region_revenue(spark, root)


# Late-row quarantine ---------------------------------------------------------------------

def with_lateness(rows: DataFrame, late_days: int = 7) -> DataFrame:
    delay = days_between("extracted_at", "transaction_date").cast("int")
    reason = F.when(F.col("transaction_date").isNull(), F.lit("no_date")) \
        .when(delay >= late_days, F.lit("late"))
    return rows.withColumn("delay_days", delay).withColumn("reason", reason)


def start_late_row_quarantine(rows: DataFrame, main_folder: str, quarantine_folder: str,
                              checkpoint_root: str, late_days: int = 7,
                              available_now: bool = True):
    """Two exactly-once file sinks: passing rows to ``main_folder``, diverted rows (with
    reason and delay) to ``quarantine_folder``."""
    routed = with_lateness(rows, late_days)
    passing = routed.where(F.col("reason").isNull()).drop("reason", "delay_days")
    diverted = routed.where(F.col("reason").isNotNull())
    queries = []
    for frame, folder, name in ((passing, main_folder, "main"),
                                (diverted, quarantine_folder, "quarantine")):
        writer = frame.writeStream.format("parquet").option("path", folder) \
            .option("checkpointLocation", os.path.join(checkpoint_root, name))
        if available_now:
            writer = writer.trigger(availableNow=True)
        queries.append(writer.start())
    return queries


def streaming_late_row_quarantine(spark: SparkSession, tables_dir: str, root: str | None = None,
                                  late_days: int = 7) -> DataFrame:
    """Stream the transactions, divert late or undated rows; return the diverted rows."""
    root = _folders(spark, "late_row_quarantine", root)
    quarantine = os.path.join(root, "quarantine")
    for q in start_late_row_quarantine(export_stream(spark, tables_dir),
                                       os.path.join(root, "main"), quarantine,
                                       os.path.join(root, "checkpoints"), late_days):
        _run_to_end(q)
    schema = T.StructType(TRANSACTIONS.fields + [T.StructField("delay_days", T.IntegerType()),
                                                 T.StructField("reason", T.StringType())])
    stored = spark.read.schema(schema).parquet(quarantine)
    return stored.select("source_file", "source_row", "transaction_id", "reason", "delay_days") \
        .dropDuplicates(["source_file", "source_row"])


# Export monitor ----------------------------------------------------------------------------

_MONITOR_SCHEMA = T.StructType([
    T.StructField("window_start", T.TimestampNTZType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("n_rows", T.LongType()),
    T.StructField("n_late", T.LongType()),
])


def start_export_monitor(rows: DataFrame, table_root: str, checkpoint: str,
                         late_days: int = 3, available_now: bool = True):
    """Hourly counts per workbook kept in Spark's state store; each micro-batch's updated
    (hour, workbook) counts replace their earlier values in a small stored table."""
    spark = rows.sparkSession
    table = SnapshotTable(spark, table_root)
    label = checkpoint.rstrip("/")
    late = days_between("extracted_at", "transaction_date") >= late_days
    counts = rows.groupBy(F.window("extracted_at", "1 hour").alias("w"), "source_file").agg(
        F.count("*").alias("n_rows"), F.count_if(late).alias("n_late"))
    updates = counts.select(F.col("w.start").alias("window_start"), "source_file", "n_rows",
                            "n_late")

    def replace_counts(batch: DataFrame, batch_id: int) -> None:
        unit = f"{label}:{batch_id}"
        if table.has_units([unit]):
            return
        stored = table.read(_MONITOR_SCHEMA)
        merged = batch if stored is None else stored.join(
            batch, ["window_start", "source_file"], "left_anti").unionByName(batch)
        table.commit(merged, [unit])

    writer = updates.writeStream.outputMode("update").foreachBatch(replace_counts) \
        .option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_export_monitor(spark: SparkSession, table_root: str) -> DataFrame:
    stored = SnapshotTable(spark, table_root).read(_MONITOR_SCHEMA)
    if stored is None:
        stored = spark.createDataFrame([], _MONITOR_SCHEMA)
    return stored.groupBy("window_start").agg(
        F.sum("n_rows").cast("long").alias("n_rows"), F.count("*").alias("n_files"),
        F.sum("n_late").cast("long").alias("n_late"))


def streaming_export_monitor(spark: SparkSession, tables_dir: str,
                             root: str | None = None) -> DataFrame:
    """Stream the transactions by export time; return hourly row, workbook and late counts."""
    root = _folders(spark, "export_monitor", root)
    table = os.path.join(root, "table")
    _run_to_end(start_export_monitor(export_stream(spark, tables_dir), table,
                                     os.path.join(root, "checkpoint")))
    return read_export_monitor(spark, table)


# Expected-result SQL (DuckDB) over the sheet tables, used by the tests.
DAILY_REGION_REVENUE_SQL = """
WITH latest AS (
  SELECT * FROM transactions
  QUALIFY row_number() OVER (PARTITION BY transaction_id
                             ORDER BY extracted_at DESC, source_file DESC, source_row DESC) = 1),
regions AS (SELECT DISTINCT distributor_id, lower(trim(region)) AS region FROM distributors)
SELECT COALESCE(r.region, 'unknown') AS region, CAST(l.transaction_date AS DATE) AS sale_date,
       COALESCE(CAST(SUM(CAST(l.revenue_ngn AS DECIMAL(20,4))) AS DOUBLE), 0) AS revenue,
       COUNT(*) AS n_lines
FROM latest l LEFT JOIN regions r ON l.distributor_id = r.distributor_id
WHERE lower(trim(l.transaction_status)) IS DISTINCT FROM 'returned'
  AND l.transaction_date IS NOT NULL
GROUP BY 1, 2
"""

LATE_ROW_QUARANTINE_SQL = """
SELECT DISTINCT source_file, source_row, transaction_id,
       CASE WHEN transaction_date IS NULL THEN 'no_date' ELSE 'late' END AS reason,
       CAST(CAST(extracted_at AS DATE) - CAST(transaction_date AS DATE) AS INTEGER) AS delay_days
FROM transactions
WHERE transaction_date IS NULL
   OR CAST(extracted_at AS DATE) - CAST(transaction_date AS DATE) >= 7
"""

EXPORT_MONITOR_SQL = """
SELECT date_trunc('hour', extracted_at) AS window_start, COUNT(*) AS n_rows,
       COUNT(DISTINCT source_file) AS n_files,
       COUNT(*) FILTER (WHERE CAST(extracted_at AS DATE) - CAST(transaction_date AS DATE) >= 3)
         AS n_late
FROM transactions GROUP BY 1
"""
