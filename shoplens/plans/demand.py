"""Weekly demand per product category: the weeks ahead, and how well earlier ones were forecast."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators.scalars import scalar_row
from shoplens.plans.tables import catalog

WEEKS = 8
#: Weights of the newest week that are tried for each category.
NEWEST_WEIGHTS = [0.02, 0.05, 0.1, 0.2, 0.3, 0.5, 0.8]


def expected_demand(weeks: Column, warm_up: int = WEEKS) -> Column:
    """The level of a series of weekly counts, by exponential smoothing.

    It starts from the mean of the first ``warm_up`` weeks.  The weight of the
    newest week is the one that would have foretold the later weeks best.
    """
    start = F.aggregate(F.slice(weeks, 1, warm_up), F.lit(0.0), lambda total, n: total + n) / warm_up
    later = F.slice(weeks, warm_up + 1, F.greatest(F.size(weeks) - warm_up, F.lit(0)))

    def smoothed(weight: float) -> Column:
        def follow(state: Column, n: Column) -> Column:
            miss = n - state["level"]
            return F.struct((state["error"] + miss * miss).alias("error"), (state["level"] + weight * miss).alias("level"))
        return F.aggregate(later, F.struct(F.lit(0.0).alias("error"), start.alias("level")), follow)

    return F.array_min(F.array(*[smoothed(w) for w in NEWEST_WEIGHTS]))["level"]


def category_demand_forecast(spark: SparkSession, base: str) -> DataFrame:
    """Order lines per category in the last ``WEEKS`` complete weeks and those to expect in the next ones.

    The forecast of the past weeks knows only what came before the first of
    them.  Under ``2 * WEEKS + 1`` complete weeks there is too little to learn from, and no row.
    """
    t = catalog(spark, base)
    orders = t.orders.where("order_purchase_timestamp is not null").select(
        "order_id", F.to_date(F.date_trunc("week", "order_purchase_timestamp")).alias("week"))
    span = scalar_row(orders.agg(F.min("week").alias("first"), F.max("week").alias("last")))
    complete = (span["last"] - span["first"]).days // 7 - 1 if span["first"] else 0
    if complete < 2 * WEEKS + 1:
        return spark.createDataFrame([], "product_category string, week_start date, actual bigint, forecast double")
    # Weeks are numbered; 0 and the last one are incomplete.
    number = F.floor(F.date_diff("week", F.lit(span["first"])) / 7).cast("int")
    categories = t.products.where("product_category_name is not null").select("product_id", F.col("product_category_name").alias("product_category"))
    weekly = (t.items.select("order_id", "product_id").join(categories, "product_id").join(orders.select("order_id", number.alias("week")), "order_id")
              .where(F.col("week").between(1, complete)).groupBy("product_category", "week").agg(F.count("*").alias("lines")))
    # One row per category: as many counts as there are weeks.
    found = weekly.groupBy("product_category").agg(F.map_from_entries(F.collect_list(F.struct("week", "lines"))).alias("found"))
    series = found.select("product_category", F.transform(F.sequence(F.lit(1), F.lit(complete)), lambda w: F.coalesce(F.col("found")[w], F.lit(0))).alias("weeks"))
    known = series.select("product_category", "weeks", expected_demand(F.slice("weeks", 1, complete - WEEKS)).alias("before"), expected_demand(F.col("weeks")).alias("ahead"))
    shown = known.withColumn("week", F.explode(F.sequence(F.lit(complete - WEEKS + 1), F.lit(complete + WEEKS))))
    return shown.select("product_category", F.date_add(F.lit(span["first"]), F.col("week") * 7).alias("week_start"),
                        F.get("weeks", F.col("week") - 1).alias("actual"), F.when(F.col("week") <= complete, F.col("before")).otherwise(F.col("ahead")).alias("forecast"))
