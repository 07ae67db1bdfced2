"""What makes buyers return and what to expect of them: hazard ratios of the
second order, and purchases and spend in the days ahead."""

from __future__ import annotations

import math

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.columns import cents
from shoplens.operators.hazard import fit_hazard
from shoplens.operators.purchase_model import fit_purchases
from shoplens.operators.scalars import with_scalars
from shoplens.plans.customers import days_to_second_order, purchases
from shoplens.plans.design import Design, fit_design
from shoplens.plans.features import add_geo_features, first_order_details, order_payment_summary_from
from shoplens.plans.tables import Tables, catalog

PERSON = "customer_unique_id"
#: What is known of a first order when it is placed.
KNOWN_AT_PURCHASE = ["num_items", "items_price", "freight_value", "payment_value", "payment_installments",
                     "customer_seller_distance_km", "same_state", "seller_state_seller_count"]
AHEAD_DAYS = 90


def first_order_waits(t: Tables) -> tuple[Design, DataFrame]:
    """The design fitted on all first-time buyers, and (day, event, x) of each."""
    def build() -> DataFrame:
        people = (days_to_second_order(t)
                  .join(t.orders.select(F.col("order_id").alias("first_order_id"), "customer_id"), "first_order_id")
                  .join(t.customers.select("customer_id", "customer_state", "customer_zip_code_prefix"), "customer_id"))
        return add_geo_features(first_order_details(t, people))

    people = t.memo("features:first_order_waits", build, cut=True)
    design = fit_design(people, numeric=KNOWN_AT_PURCHASE)
    return design, design.features(people, ["day", "returned"]).select("day", F.col("returned").alias("event"), vector_to_array("features").alias("x"))


def return_hazard_ratios(spark: SparkSession, base: str) -> DataFrame:
    """How much each feature of a first order speeds up (above 1) or delays the second.

    Recent buyers count as waiting for as long as they could be seen.
    Numeric features are per standard deviation.
    """
    design, waits = first_order_waits(catalog(spark, base))
    waits = waits.persist()
    weights = fit_hazard(waits, len(design.names))
    waits.unpersist()
    return spark.createDataFrame([(name, math.exp(w)) for name, w in zip(design.names, weights, strict=True)], "feature string, hazard_ratio double")


def purchase_histories(t: Tables) -> DataFrame:
    """Per person: purchases ``later`` than the first, days to the ``last`` one and days ``seen``, and money ``spent``.

    Orders of one day are one purchase.
    """
    spent = order_payment_summary_from(t).select("order_id", cents("payment_value").alias("cents"))
    daily = (purchases(t).join(spent, "order_id", "left").groupBy(PERSON, F.to_date("bought").alias("day"))
             .agg(F.sum("cents").alias("cents")))
    people = daily.groupBy(PERSON).agg(F.count("*").alias("days"), F.min("day").alias("first"), F.max("day").alias("latest"),
                                       (F.coalesce(F.sum("cents"), F.lit(0)) / 100).alias("spent"))
    return with_scalars(people, daily.agg(F.max("day").alias("end"))).select(
        PERSON, (F.col("days") - 1).alias("later"), F.date_diff("latest", "first").alias("last"), F.date_diff("end", "first").alias("seen"), "spent")


def customer_value_forecast(spark: SparkSession, base: str, days: int = AHEAD_DAYS) -> DataFrame:
    """Purchases and spend to expect of every buyer in the next ``days``.

    The spend is that many purchases of the person's average value.  Without
    anybody who returned, nothing can be told and the result is empty.
    """
    t = catalog(spark, base)
    people = t.memo("purchase_histories", lambda: purchase_histories(t), cut=True)
    alike = people.groupBy("later", "last", "seen").agg(F.count("*").alias("people")).persist()
    if alike.where("later > 0").isEmpty():
        return spark.createDataFrame([], f"{PERSON} string, active_chance double, expected_purchases double, expected_value double")
    model = fit_purchases(alike)
    alike.unpersist()
    later, last, seen = (F.col(c) for c in ("later", "last", "seen"))
    return (people.withColumn("active_chance", model.active(later, last, seen))
            .withColumn("expected_purchases", F.col("active_chance") * model.purchases(later, seen, days))
            .select(PERSON, "active_chance", "expected_purchases", (F.col("expected_purchases") * F.col("spent") / (later + 1)).alias("expected_value")))
