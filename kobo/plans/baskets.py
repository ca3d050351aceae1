"""Products bought together: pairs of products that distributors buy on the same day.

A basket is the set of distinct products one distributor bought on one date. Pair counting
works in three steps. Products in fewer than ``min_baskets`` baskets cannot be part of a
frequent pair, so baskets are first cut down to the frequent products. Each batch of baskets
is then counted with NumPy and gives one partial count per distinct pair, so a task never
holds more than one batch. The aggregate that follows adds the partial counts, first within
the task and then across tasks. A basket holds at most one entry per product, so its size is
bounded by the catalogue.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kobo.functions.calendar import sale_date
from kobo.operators.versions import current_sales
from kobo.session import ship_package
from kobo.sources.sheets import Sheets

_PAIR_SCHEMA = "product_a long, product_b long, baskets long"


def count_pairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Partial pair counts of each batch of baskets (``items``: sorted product ids)."""
    for batch in batches:
        firsts, seconds = [], []
        for items in batch["items"]:
            ids = np.asarray(items, dtype=np.int64)
            i, j = np.triu_indices(len(ids), 1)
            firsts.append(ids[i])
            seconds.append(ids[j])
        if firsts:
            pairs = pd.DataFrame({"product_a": np.concatenate(firsts),
                                  "product_b": np.concatenate(seconds)})
            counts = pairs.groupby(["product_a", "product_b"], sort=False).size()
            yield counts.rename("baskets").reset_index()


def frequent_pairs(baskets: DataFrame, min_baskets: int) -> DataFrame:
    """Pairs in at least ``min_baskets`` baskets from (basket, product_id) rows."""
    total = baskets.select("basket").distinct().agg(F.count("*").alias("_all")) \
        .withColumn("_k", F.lit(1))
    item_counts = baskets.groupBy("product_id").agg(F.count("*").alias("_with_a"))
    frequent = item_counts.where(F.col("_with_a") >= min_baskets).select("product_id")
    kept = baskets.join(frequent, "product_id")
    grouped = kept.groupBy("basket").agg(F.array_sort(F.collect_list("product_id")).alias("items"))
    partial = grouped.select("items").mapInPandas(count_pairs, _PAIR_SCHEMA)
    pairs = partial.groupBy("product_a", "product_b").agg(F.sum("baskets").alias("baskets")) \
        .where(F.col("baskets") >= min_baskets)
    with_a = item_counts.select(F.col("product_id").alias("product_a"), "_with_a")
    # The totals table has exactly one row, so broadcasting it is always safe.
    scored = pairs.join(with_a, "product_a").withColumn("_k", F.lit(1)) \
        .join(F.broadcast(total), "_k")
    return scored.select(
        "product_a", "product_b", F.col("baskets").cast("long"),
        (F.col("baskets") / F.col("_all")).alias("support"),
        (F.col("baskets") / F.col("_with_a")).alias("confidence"),
    )


def frequent_product_pairs(spark: SparkSession, tables_dir: str, min_baskets: int = 5) -> DataFrame:
    """Product pairs bought together by one distributor on one day in enough baskets."""
    ship_package(spark)
    sales = current_sales(Sheets(spark, tables_dir).transactions,
                          ["transaction_date", "distributor_id", "product_id"])
    baskets = sales.where(
        F.col("distributor_id").isNotNull() & F.col("product_id").isNotNull()
        & F.col("transaction_date").isNotNull()
    ).select(F.struct("distributor_id", sale_date().alias("day")).alias("basket"),
             "product_id").distinct()
    return frequent_pairs(baskets, min_baskets)


# Expected-result SQL (DuckDB) over the sheet tables, used by the tests: a brute-force self-join.
FREQUENT_PRODUCT_PAIRS_SQL = """
WITH latest AS (
  SELECT * FROM transactions
  QUALIFY row_number() OVER (PARTITION BY transaction_id
                             ORDER BY extracted_at DESC, source_file DESC, source_row DESC) = 1),
b AS (
  SELECT DISTINCT distributor_id, CAST(transaction_date AS DATE) AS day, product_id
  FROM latest
  WHERE lower(trim(transaction_status)) IS DISTINCT FROM 'returned'
    AND distributor_id IS NOT NULL AND product_id IS NOT NULL AND transaction_date IS NOT NULL),
n AS (SELECT COUNT(*) AS total FROM (SELECT DISTINCT distributor_id, day FROM b)),
item AS (SELECT product_id, COUNT(*) AS with_a FROM b GROUP BY 1),
pairs AS (
  SELECT x.product_id AS product_a, y.product_id AS product_b, COUNT(*) AS baskets
  FROM b x JOIN b y ON x.distributor_id = y.distributor_id AND x.day = y.day
   AND x.product_id < y.product_id
  GROUP BY 1, 2 HAVING COUNT(*) >= 5)
SELECT p.product_a, p.product_b, p.baskets,
       CAST(p.baskets AS DOUBLE) / n.total AS support,
       CAST(p.baskets AS DOUBLE) / i.with_a AS confidence
FROM pairs p JOIN item i ON p.product_a = i.product_id, n
"""
