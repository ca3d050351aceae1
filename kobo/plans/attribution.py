"""Suggest who bought the sales that were recorded without a distributor.

A distributor's share of the sales is estimated three times, each time more closely: among all
sales, among those of the salesperson, and among those of the salesperson and product. Each
estimate starts from the one before it, as if PRIOR_SALES sales had been seen to follow it, so a
few sales can't outweigh many.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kobo.functions.calendar import days_between
from kobo.sources.sheets import Sheets

PRIOR_SALES = 50
#: Days up to the latest sale whose recorded distributors are kept back to test the suggestions.
HELD_OUT_DAYS = 90


def _ranked(share: Column, distributor: Column) -> Column:
    """What the greatest of is the largest share, or of equal ones the smallest id."""
    return F.struct(share.alias("share"), (-distributor).alias("minus_id"))


def refined(sales: DataFrame, context: list[str], shares: DataFrame, best: DataFrame, known: list[str]) -> tuple[DataFrame, DataFrame]:
    """Shares of distributors within ``context``, and the best distributor there.

    ``shares`` (known, distributor_id, share) and ``best`` hold the same for the wider context
    ``known``. A distributor without a sale in the context keeps a share of its wider one, so of
    those only the best of the wider context can win.
    """
    counts = sales.groupBy(*context, "distributor_id").agg(F.count("*").alias("n"))
    total = F.sum("n").over(Window.partitionBy(*context))
    wider = shares.withColumnRenamed("share", "before")
    found = counts.withColumn("total", total).join(wider, [*known, "distributor_id"]).select(
        *context, "distributor_id", "total", ((F.col("n") + PRIOR_SALES * F.col("before")) / (F.col("total") + PRIOR_SALES)).alias("share"))
    own = found.groupBy(*context).agg(F.max("total").alias("total"), F.max(_ranked(F.col("share"), F.col("distributor_id"))).alias("own"))
    fallback = best.select(*known, F.col("distributor_id").alias("usual"), F.col("share").alias("before"))
    rest = PRIOR_SALES * F.col("before") / (F.col("total") + PRIOR_SALES)
    joined = own.join(fallback, known) if known else own.join(F.broadcast(fallback))
    top = joined.select(*context, F.greatest("own", _ranked(rest, F.col("usual"))).alias("top"))
    return found.select(*context, "distributor_id", "share"), top.select(
        *context, (-F.col("top.minus_id")).alias("distributor_id"), F.col("top.share").alias("share"))


def suggest_missing_distributors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The likely distributor of every sale without one, and of recent sales whose distributor is known.

    The latter (``held_out``) are not learned from, so they show how good the suggestions are.
    Where nothing can be learned the smallest distributor_id is named, with score 0; without any
    distributors there are no suggestions.
    """
    sheets = Sheets(spark, tables_dir)
    sales = sheets.current_sales(["transaction_date", "distributor_id", "salesperson_id", "product_id"])
    known = sheets.distributors.select("distributor_id").distinct()
    last = sales.agg(F.max("transaction_date").alias("last"))
    marked = sales.join(known.withColumn("listed", F.lit(True)), "distributor_id", "left") \
        .where("distributor_id is null or listed").join(F.broadcast(last)) \
        .withColumn("held_out", F.coalesce(F.col("listed") & (days_between("last", "transaction_date") < HELD_OUT_DAYS), F.lit(False)))
    learned = marked.where("listed and not held_out")

    counts = learned.groupBy("distributor_id").agg(F.count("*").alias("n"))
    total = counts.agg(F.sum("n").alias("total"))
    shares = known.join(counts, "distributor_id", "left").join(F.broadcast(total)).select(
        "distributor_id", F.coalesce(F.col("n") / F.col("total"), F.lit(0.0)).alias("share"))
    best = shares.groupBy().agg(F.max(_ranked(F.col("share"), F.col("distributor_id"))).alias("top")).where("top is not null") \
        .select((-F.col("top.minus_id")).alias("distributor_id"), "top.share")
    by_person, best_of_person = refined(learned, ["salesperson_id"], shares, best, [])
    _, best_of_both = refined(learned, ["salesperson_id", "product_id"], by_person, best_of_person, ["salesperson_id"])

    def named(found: DataFrame, name: str) -> DataFrame:
        return found.withColumn(name, F.struct("distributor_id", "share")).drop("distributor_id", "share")

    suggested = marked.where("held_out or distributor_id is null") \
        .select("transaction_id", "held_out", "salesperson_id", "product_id") \
        .join(named(best_of_both, "both"), ["salesperson_id", "product_id"], "left") \
        .join(named(best_of_person, "person"), "salesperson_id", "left") \
        .join(F.broadcast(named(best, "any")))
    choice = F.coalesce("both", "person", "any")
    return suggested.select(
        "transaction_id", "held_out", choice["distributor_id"].alias("suggested_distributor_id"), choice["share"].alias("score"))
