"""Territories: distributors connected through the salespersons who sell to them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kobo.operators.graph import bipartite_components
from kobo.sources.sheets import Sheets


def distributor_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distributor with the smallest distributor id reachable through shared salespersons
    (any status, all rows) and the size of that group."""
    edges = Sheets(spark, tables_dir).transactions.where(
        F.col("distributor_id").isNotNull() & F.col("salesperson_id").isNotNull())
    return bipartite_components(spark, edges, "distributor_id", "salesperson_id")
