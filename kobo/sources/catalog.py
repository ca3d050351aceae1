"""Catalog tables and views: the raw, staging and mart databases.

A table is replaced by writing its new rows to a fresh folder under the warehouse and then
pointing the catalog entry at that folder. The previous folder is left in place, so a write
that fails part way leaves the table exactly as it was, and nothing outside the new folder is
ever deleted; old versions can be expired by whatever retention the warehouse uses.
"""

from __future__ import annotations

import datetime as dt
import os
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kobo.session import run_id

RAW, STAGING, MART = "raw", "staging", "mart"


def ensure_database(spark: SparkSession, name: str) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name}")


def warehouse_dir(spark: SparkSession) -> str:
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def overwrite_table(spark: SparkSession, rows: DataFrame, database: str, table: str) -> str:
    """Replace a catalog table with ``rows``, schema included; adds no index column."""
    ensure_database(spark, database)
    name = f"{database}.{table}"
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    location = os.path.join(warehouse_dir(spark), f"{database}.db", table,
                            f"v{stamp}-{run_id()}")
    rows.write.mode("errorifexists").parquet(location)
    return register_table(spark, database, table, location, rows.schema)


def _quoted(text: object) -> str:
    return "'" + str(text).replace("\\", "\\\\").replace("'", "\\'") + "'"


#: Table property that says what a table was made from.
MADE_FROM = "kobo.made_from"


def made_from(spark: SparkSession, name: str) -> str | None:
    """What a partitioned table was made from; None if there is no such table."""
    if not spark.catalog.tableExists(name):
        return None
    return next((r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {name}").collect() if r["key"] == MADE_FROM), None)


def overwrite_partitioned_table(spark: SparkSession, rows: DataFrame, database: str, table: str, by: str,
                                source: str, folder: str | None = None) -> str:
    """Replace a catalog table that has one partition for each value of ``by``, and note its ``source``.

    The rows go to a new version below ``folder`` (by default the table's own in the warehouse), and
    the catalog entry is made anew over it, which removes no files. A stop in between is mended by
    running the job again.
    """
    ensure_database(spark, database)
    name = f"{database}.{table}"
    root = folder or os.path.join(warehouse_dir(spark), f"{database}.db", table)
    location = os.path.join(root, f"v-{run_id()}")
    rows.hint("rebalance", by).write.mode("errorifexists").partitionBy(by).parquet(location)
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet PARTITIONED BY (`{by}`) "
              f"LOCATION {_quoted(location)} TBLPROPERTIES ({_quoted(MADE_FROM)} = {_quoted(source)})")
    spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
    return name


def _location(spark: SparkSession, name: str, partition: str = "") -> str | None:
    """Where a table's or a partition's files are; None for a view."""
    rows = spark.sql(f"DESCRIBE FORMATTED {name} {partition}").collect()
    return next((r["data_type"] for r in rows if r["col_name"] == "Location"), None)


def locations(spark: SparkSession) -> list[str]:
    """Every folder that a catalog table or one of its partitions points to."""
    found = []
    for database in spark.catalog.listDatabases():
        for table in spark.catalog.listTables(database.name):
            if table.isTemporary or table.tableType == "VIEW":
                continue
            name = f"`{database.name}`.`{table.name}`"
            partitions = []
            if any(c.isPartition for c in spark.catalog.listColumns(name)):
                for row in spark.sql(f"SHOW PARTITIONS {name}").collect():
                    values = [part.split("=", 1) for part in row["partition"].split("/")]
                    spec = ", ".join(f"`{k}` = {'null' if v == '__HIVE_DEFAULT_PARTITION__' else _quoted(unquote(v))}" for k, v in values)
                    partitions.append(_location(spark, name, f"PARTITION ({spec})"))
            # A partitioned table's own folder only says where new partitions would go.
            found += partitions or [_location(spark, name)]
    return [f for f in found if f]


def replace_partition(spark: SparkSession, rows: DataFrame, database: str, table: str, by: str, value: object) -> None:
    """Give one partition new contents: a new folder, to which the catalog's entry is then pointed.

    Other partitions keep their files, readers find the old rows or the new ones, and a rerun after a
    stop gives the same table.
    """
    name = f"{database}.{table}"
    location = os.path.join(os.path.dirname(_location(spark, name).rstrip("/")), f"v-{run_id()}", f"{by}={value}")
    rows.drop(by).write.mode("errorifexists").parquet(location)
    partition = f"PARTITION (`{by}` = {'null' if value is None else _quoted(value)})"
    spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {partition} LOCATION {_quoted(location)}")
    spark.sql(f"ALTER TABLE {name} {partition} SET LOCATION {_quoted(location)}")
    spark.catalog.refreshTable(name)


def register_table(spark: SparkSession, database: str, table: str, path: str, schema) -> str:
    """Point catalog table ``database.table`` at the Parquet files in ``path`` with a declared
    schema (extra columns in the files are ignored).

    An entry with the same schema is repointed in one step, so readers always find the table.
    With another schema the entry is dropped, which for these external tables removes no
    files, and made anew; a stop in between is mended by running the job again."""
    ensure_database(spark, database)
    name = f"{database}.{table}"
    if spark.catalog.tableExists(name) and spark.table(name).schema.simpleString() == schema.simpleString():
        spark.sql(f"ALTER TABLE {name} SET LOCATION {_quoted(path)}")
        return name
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.catalog.createTable(name, path=path, source="parquet", schema=schema)
    return name


def scan_table(spark: SparkSession, name: str, database: str | None = None) -> DataFrame:
    """A catalog table or view by qualified name (``raw.raw_products``) or by name within
    ``database`` (or the current database)."""
    if "." in name or database is None:
        return spark.table(name)
    return spark.table(f"{database}.{name}")


def publish_view(spark: SparkSession, database: str, view: str, select_sql: str) -> str:
    """Create or replace a persistent view holding ``select_sql``."""
    ensure_database(spark, database)
    name = f"{database}.{view}"
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS {select_sql}")
    return name


def row_counts(spark: SparkSession, names: dict[str, str], label: str) -> DataFrame:
    """One row per relation: ``label`` (the given short name) and row_count, counted lazily
    from the stored relations when the result is read."""
    parts = [
        spark.table(full).agg(F.count("*").alias("row_count")).select(
            F.lit(short).alias(label), "row_count"
        )
        for short, full in names.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
