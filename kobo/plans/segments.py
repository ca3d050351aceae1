"""Group distributors that buy alike."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kobo.functions.calendar import days_between
from kobo.functions.values import money
from kobo.plans.analytics import UNKNOWN
from kobo.session import checkpoint_root
from kobo.sources.sheets import Sheets

MEASURES = ["recency_days", "n_lines", "revenue"]


def buying_behaviour(sheets: Sheets) -> DataFrame:
    """One row per buying distributor: days since its last sale, lines, revenue and each category's share of it."""
    sales = sheets.current_sales(["transaction_date", "product_id", "distributor_id", "revenue_ngn"], dated_only=True)
    per_product = sales.where("distributor_id is not null").groupBy("distributor_id", "product_id").agg(
        F.max("transaction_date").alias("last"), F.count("*").alias("n_lines"),
        F.coalesce(F.sum(money("revenue_ngn")), F.lit(0)).alias("revenue"))
    placed = per_product.join(sheets.products.select("product_id", "category"), "product_id", "left") \
        .groupBy("distributor_id", F.coalesce("category", F.lit(UNKNOWN)).alias("category")).agg(
            F.max("last").alias("last"), F.sum("n_lines").alias("n_lines"), F.sum("revenue").cast("double").alias("revenue"))
    latest = placed.agg(F.max("last").alias("latest"))
    return placed.groupBy("distributor_id").agg(
        F.max("last").alias("last"), F.sum("n_lines").alias("n_lines"), F.sum("revenue").alias("revenue"),
        F.map_from_entries(F.collect_list(F.struct("category", "revenue"))).alias("by_category")) \
        .join(F.broadcast(latest)).select("distributor_id", days_between("latest", "last").cast("long").alias("recency_days"),
                                          "n_lines", "revenue", "by_category")


def segmented(behaviour: DataFrame, categories: list[str], sizes: range = range(2, 7)) -> DataFrame:
    """``behaviour`` with a segment from 1, the one that buys most, and the segments' silhouette.

    The number of segments is the one of ``sizes`` that separates them best. Amounts are compared by
    their order of magnitude, so that one large wholesaler doesn't make a scale of its own.
    """
    spark = behaviour.sparkSession
    checkpoint_root(spark)
    if behaviour.isEmpty():
        measures = ", ".join(behaviour.select(m).schema[0].simpleString().replace(":", " ") for m in MEASURES)
        return spark.createDataFrame([], f"distributor_id long, segment int, {measures}, silhouette double")
    share = [F.coalesce(F.try_divide(F.col("by_category")[c], F.col("revenue")), F.lit(0.0)).alias(f"share_{i}")
             for i, c in enumerate(categories)]
    scales = [F.log1p(F.greatest(F.col(m), F.lit(0))).alias(f"log_{m}") for m in MEASURES]
    names = [f"log_{m}" for m in MEASURES] + [f"share_{i}" for i in range(len(categories))]
    # The same order every time, so that a rerun starts from the same centres.
    table = behaviour.select("distributor_id", *MEASURES, *scales, *share).orderBy("distributor_id")
    table = VectorAssembler(inputCols=names, outputCol="raw").transform(table)
    scaled = StandardScaler(inputCol="raw", outputCol="features", withMean=True).fit(table).transform(table) \
        .select("distributor_id", *MEASURES, "features").checkpoint()
    distinct = scaled.select("features").distinct().count()
    best = None
    for k in (k for k in sizes if k < distinct):
        found = KMeans(k=k, seed=1, maxIter=50).fit(scaled).transform(scaled)
        if found.select("prediction").distinct().count() < 2:
            continue
        quality = ClusteringEvaluator().evaluate(found)
        if best is None or quality > best[0]:
            best = quality, found
    quality, found = best or (None, scaled.withColumn("prediction", F.lit(0)))
    # At most one row for each segment.
    order = found.groupBy("prediction").agg(F.avg("revenue").alias("mean")).orderBy(F.desc("mean"), "prediction").collect()
    number = F.create_map(*[F.lit(x) for i, r in enumerate(order) for x in (r["prediction"], i + 1)])
    return found.select("distributor_id", number[F.col("prediction")].alias("segment"), *MEASURES,
                        F.lit(quality).cast("double").alias("silhouette"))


def distributor_segmentation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Segments of distributors by how recently, how often, how much and what they buy."""
    sheets = Sheets(spark, tables_dir)
    # The catalogue's few categories.
    categories = sorted({r["category"] or UNKNOWN for r in sheets.products.select("category").distinct().collect()})
    return segmented(buying_behaviour(sheets), categories)
