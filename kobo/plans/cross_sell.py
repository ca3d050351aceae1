"""Products to offer: what distributors with similar purchases buy and this one never did."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kobo.functions.values import TRUE_WORDS, canonical
from kobo.plans.current_state import LATEST_VERSIONS_SQL
from kobo.sources.sheets import Sheets

CANDIDATES = 5


def product_similarity(bought: DataFrame) -> DataFrame:
    """(product_id, other_id, similarity) of products with common buyers, in both directions.

    The buyers that two products share, over the geometric mean of their numbers of buyers.
    Pairs arise within one distributor's products, which the catalogue bounds, and are counted in
    each task before they are shuffled.
    """
    buyers = bought.groupBy("product_id").agg(F.count("*").alias("buyers"))
    other = bought.select("distributor_id", F.col("product_id").alias("other_id"))
    shared = bought.join(other, "distributor_id").where("product_id < other_id") \
        .groupBy("product_id", "other_id").agg(F.count("*").alias("shared"))
    scored = shared.join(buyers, "product_id").join(buyers.toDF("other_id", "other_buyers"), "other_id").select(
        "product_id", "other_id", (F.col("shared") / F.sqrt(F.col("buyers") * F.col("other_buyers"))).alias("similarity"))
    return scored.select(F.explode(F.array(
        F.struct("product_id", "other_id", "similarity"),
        F.struct(F.col("other_id").alias("product_id"), F.col("product_id").alias("other_id"), "similarity"))).alias("pair")) \
        .select("pair.*")


def candidates(bought: DataFrame, offered: DataFrame, k: int = CANDIDATES) -> DataFrame:
    """The ``k`` best of the ``offered`` products for each distributor in ``bought`` (distinct distributor_id, product_id).

    Each task scores whole distributors against a copy of the similarities, which the catalogue bounds, so
    that only purchases are shuffled and none of the far more numerous scores.
    """
    # Purchases are small next to the work they make, so their partitions must not be merged by size.
    tasks = int(bought.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bought = bought.repartition(tasks, "distributor_id")
    similar = product_similarity(bought).withColumn("own", F.lit(False))
    # A product paired with itself marks what the distributor has bought already.
    own = bought.select("product_id").distinct().select(
        "product_id", F.col("product_id").alias("other_id"), F.lit(0.0).alias("similarity"), F.lit(True).alias("own"))
    similar = similar.unionByName(own).join(offered.select(F.col("product_id").alias("other_id")), "other_id")
    # Whole numbers add up to the same score in any order, so ties stay ties. Sixteen digits are summed in two halves.
    half = 10 ** 8
    exact = (F.col("similarity").cast("decimal(18,16)") * F.lit(half).cast("decimal(9,0)"))
    similar = similar.select("product_id", "other_id", "own", F.floor(exact).cast("long").alias("high"),
                             ((exact - F.floor(exact)) * half).cast("long").alias("low"))
    total = F.sum("high").cast("decimal(19,0)") / half + F.sum("low").cast("decimal(19,0)") / half / half
    scores = bought.join(F.broadcast(similar), "product_id").groupBy("distributor_id", F.col("other_id").alias("product_id")).agg(
        F.round(total, 6).cast("double").alias("score"), F.max("own").alias("own"))
    best = Window.partitionBy("distributor_id").orderBy(F.desc("score"), "product_id")
    return scores.where("score > 0 and not own").withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k) \
        .select("distributor_id", "rank", "product_id", "score")


def cross_sell_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each distributor, the five active products it should be offered first."""
    sheets = Sheets(spark, tables_dir)
    sales = sheets.current_sales(["distributor_id", "product_id"]).where("distributor_id is not null")
    bought = sales.select("distributor_id", "product_id").distinct() \
        .join(sheets.products.select("product_id"), "product_id", "left_semi")
    return candidates(bought, sheets.products.where(canonical("is_active").isin(*TRUE_WORDS)))


# Expected-result SQL (DuckDB) over the sheet tables, used by the tests: scores every distributor and product.
CROSS_SELL_CANDIDATES_SQL = f"""
WITH latest AS ({LATEST_VERSIONS_SQL}),
b AS (SELECT DISTINCT distributor_id AS d, product_id AS p FROM latest SEMI JOIN products USING (product_id)
      WHERE lower(trim(transaction_status)) IS DISTINCT FROM 'returned' AND distributor_id IS NOT NULL),
n AS (SELECT p, count(*) AS n FROM b GROUP BY p),
s AS (SELECT x.p AS p, y.p AS q, count(*) / sqrt(any_value(nx.n) * any_value(ny.n)) AS s
      FROM b x JOIN b y USING (d) JOIN n nx ON nx.p = x.p JOIN n ny ON ny.p = y.p GROUP BY ALL),
scores AS (SELECT b.d, s.q AS p, round(sum(s.s::DECIMAL(18, 16)), 6)::DOUBLE AS score FROM b JOIN s ON s.p = b.p
           WHERE (b.d, s.q) NOT IN (SELECT (d, p) FROM b) GROUP BY ALL)
SELECT d AS distributor_id, row_number() OVER (PARTITION BY d ORDER BY score DESC, p) AS rank, p AS product_id, score
FROM scores JOIN products ON product_id = p
WHERE score > 0 AND lower(trim(is_active)) IN ({", ".join(f"'{w}'" for w in TRUE_WORDS)})
QUALIFY rank <= {CANDIDATES}
"""
