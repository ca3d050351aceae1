"""Raw tables in an external relational database through JDBC.

``replace_table`` replaces the target table (its rows and column types) the way the loader
replaces raw tables, writing in parallel batches; ``read_table`` reads it back, split into
parallel range queries when a numeric key column is given. The database driver jar must be
on the Spark classpath. The jobs in this package do not run these against a database in
tests, because none is available to them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_options(table: str, properties: dict[str, str] | None = None, batch_size: int = 10_000,
                  partitions: int | None = None) -> dict[str, str]:
    """Writer options for replacing ``table``: overwrite drops and recreates it with the
    DataFrame's columns (``truncate`` stays off so that the schema is replaced too)."""
    options = {"dbtable": table, "batchsize": str(batch_size), "truncate": "false"}
    if partitions:
        options["numPartitions"] = str(partitions)
    options.update(properties or {})
    return options


def replace_table(rows: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
                  batch_size: int = 10_000, partitions: int | None = None) -> None:
    """Replace ``table`` at ``url`` with ``rows``. ``partitions`` caps concurrent connections."""
    writer = rows.write.format("jdbc").option("url", url).mode("overwrite")
    for key, value in write_options(table, properties, batch_size, partitions).items():
        writer = writer.option(key, value)
    writer.save()


def read_table(spark: SparkSession, url: str, table: str,
               properties: dict[str, str] | None = None, key: str | None = None,
               partitions: int = 8) -> DataFrame:
    """Read ``table`` back; with a numeric ``key`` the read is split into ``partitions``
    range queries between the key's minimum and maximum."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if key is None:
        return reader.load()
    bounds = reader.load().agg(F.min(key).alias("lo"), F.max(key).alias("hi")).first()
    if bounds["lo"] is None:
        return reader.load()
    return reader.option("partitionColumn", key).option("lowerBound", str(bounds["lo"])) \
        .option("upperBound", str(bounds["hi"])).option("numPartitions", str(partitions)).load()
