"""Learn monthly targets per salesperson a year ahead from past targets, reported actuals and sales.

Whatever describes a month is at least a year older than it, so the model can be asked about the
whole next year at once, and a test on past months knows no more than it would have then.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kobo.functions.calendar import month_start
from kobo.functions.values import money
from kobo.session import checkpoint_root
from kobo.sources.sheets import Sheets

KEY = ["salesperson_id", "month"]
AMOUNTS = ["target", "actual", "sales"]
KINDS = ["same_month", "year"]
FEATURES = [f"{kind}_{amount}" for amount in AMOUNTS for kind in KINDS]


def monthly_amounts(sheets: Sheets) -> DataFrame:
    """(salesperson_id, month, target, actual, sales); an amount that is zero or missing is null."""
    first = F.make_date("year", "month", F.lit(1))
    targets = sheets.monthly_targets.groupBy("salesperson_id", first.alias("month")).agg(
        F.max("target_revenue_ngn").alias("target"), F.max("actual_revenue_ngn").alias("actual"))
    sales = sheets.current_sales(["transaction_date", "salesperson_id", "revenue_ngn"], dated_only=True) \
        .groupBy("salesperson_id", month_start().alias("month")).agg(F.sum(money("revenue_ngn")).cast("double").alias("sales"))
    joined = targets.join(sales, KEY, "left")
    return joined.select(*KEY, *[F.when(F.col(a) > 0, F.col(a)).alias(a) for a in AMOUNTS])


def described(amounts: DataFrame) -> DataFrame:
    """Every month of each salesperson, and the year after the last one, with what was known a year before.

    Amounts are logarithms. A month that is missing is taken from the salesperson's year.
    """
    last = amounts.agg(F.max("month").alias("last"))
    following = amounts.groupBy("salesperson_id").agg(F.min("month").alias("first")).join(F.broadcast(last))
    every = following.select("salesperson_id", "last", F.explode(
        F.sequence("first", F.add_months("last", 12), F.expr("interval 1 month"))).alias("month"))
    rows = every.join(amounts, KEY, "left").withColumn("at", F.year("month") * 12 + F.month("month"))
    own = Window.partitionBy("salesperson_id").orderBy("at")

    def known(amount: str) -> list[Column]:
        year = F.avg(F.log(amount)).over(own.rangeBetween(-23, -12))
        same = F.avg(F.log(amount)).over(own.rangeBetween(-12, -12))
        return [F.coalesce(same, year).alias(f"same_month_{amount}"), year.alias(f"year_{amount}")]

    found = rows.select(*KEY, "last", "target", (F.month("month") - 1).alias("of_year"),
                        F.avg("target").over(own.rangeBetween(-12, -12)).alias("last_year_target"),
                        *reduce(list.__add__, map(known, AMOUNTS)))
    found = found.where("year_target is not null")
    # Where one has no actuals or sales, the target stands in for them.
    return found.select(*KEY, "last", "target", "of_year", "last_year_target", *[
        F.coalesce(f"{kind}_{amount}", f"{kind}_target").alias(f"{kind}_{amount}") for amount in AMOUNTS for kind in KINDS])


def fitted(rows: DataFrame) -> PipelineModel:
    """A ridge regression of the logarithm of the target."""
    stages = [OneHotEncoder(inputCols=["of_year"], outputCols=["season"]),
              VectorAssembler(inputCols=[*FEATURES, "season"], outputCol="features"),
              LinearRegression(labelCol="label", predictionCol="log_target", regParam=0.01, elasticNetParam=0.0)]
    return Pipeline(stages=stages).fit(rows.where("target is not null").withColumn("label", F.log("target")))


def held_out(rows: DataFrame, months: int = 12) -> DataFrame:
    """The last ``months`` with a target, as a model of the time before them would have set it."""
    begin = F.add_months("last", -months)
    return fitted(rows.where(F.col("month") <= begin)).transform(rows.where((F.col("month") > begin) & F.col("target").isNotNull())) \
        .select(*KEY, "target", F.exp("log_target").alias("proposed"), "last_year_target")


def target_setting_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A proposed target for each salesperson and month of the next year.

    ``error`` is the mean absolute error on the last twelve months, held out, as a share of their targets,
    and ``last_year_error`` that of repeating the target of the year before.
    """
    checkpoint_root(spark)
    # Both models and the error read these rows several times: a few for each salesperson and month, stored once.
    rows = described(monthly_amounts(Sheets(spark, tables_dir))).checkpoint()

    def error(guess: str) -> Column:
        return F.sum(F.abs(F.col(guess) - F.col("target"))) / F.sum("target")

    errors = held_out(rows).where("last_year_target is not null").agg(
        error("proposed").alias("error"), error("last_year_target").alias("last_year_error"))
    proposed = fitted(rows).transform(rows.where("month > last"))
    return proposed.select(*KEY, F.round(F.exp("log_target"), 2).alias("target"), "last_year_target").join(F.broadcast(errors))
