"""How sellers and regions do: punctuality, reviews and returning buyers per
seller, and order value against order volume per customer state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.functions.columns import cents, haversine_km
from shoplens.plans.features import (FIRST_ORDER_PER_PERSON_SQL, HAVERSINE_SQL, REPEAT_PURCHASE_FEATURES_SQL,
                                     SEGMENTATION_ORDER_FEATURES_SQL, first_order_per_person_from,
                                     order_item_summary_from, repeat_purchase_features_from,
                                     segmentation_order_features_from)
from shoplens.plans.tables import catalog
from shoplens.sources.clean import CLEAN_TABLES_SQL


def seller_scorecard(spark: SparkSession, base: str) -> DataFrame:
    """Punctuality, reviews and returning first-time buyers of every seller.

    An order counts once for each seller with lines in it.  It was dispatched
    late if the carrier got it after the latest limit of the seller's lines,
    and delivered late if it came on a day after the promised one.  Shares and
    means are NULL where no order can be judged; sellers without sales stay.
    """
    t = catalog(spark, base)
    sold = t.items.where("seller_id is not null").groupBy("order_id", "seller_id").agg(
        F.max("shipping_limit_date").alias("limit"), F.sum(cents("price")).alias("cents"))
    orders = t.orders.select("order_id", "order_delivered_carrier_date", "order_delivered_customer_date",
                             "order_estimated_delivery_date")
    newcomers = (first_order_per_person_from(t).select("customer_unique_id", F.col("first_order_id").alias("order_id"))
                 .join(repeat_purchase_features_from(t).select("customer_unique_id", "repeat_purchase"), "customer_unique_id")
                 .drop("customer_unique_id"))
    judged = (orders.join(t.reviews.select("order_id", "review_score"), "order_id", "left")
              .join(newcomers, "order_id", "left").join(sold, "order_id"))
    late_delivery = F.to_date("order_delivered_customer_date") > F.to_date("order_estimated_delivery_date")
    per_seller = judged.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("orders"), (F.sum("cents") / 100).alias("revenue"),
        F.avg((F.col("order_delivered_carrier_date") > F.col("limit")).cast("int")).alias("late_dispatch_share"),
        F.avg(late_delivery.cast("int")).alias("late_delivery_share"),
        F.avg("review_score").alias("avg_review_score"),
        F.count("repeat_purchase").alias("first_buyers"), F.avg("repeat_purchase").alias("repeat_rate"))
    return (t.sellers.select("seller_id").join(per_seller, "seller_id", "left")
            .fillna({"orders": 0, "revenue": 0.0, "first_buyers": 0}))


def region_value_drivers(spark: SparkSession, base: str) -> DataFrame:
    """Order volume, order value, freight and seller distance per customer state.

    Values are means per order of any status.  The two ranks show where many
    orders don't mean valuable ones; equal states share a rank.
    """
    t = catalog(spark, base)
    states = t.orders.select("order_id", "customer_id").join(
        t.customers.select("customer_id", "customer_state"), "customer_id").drop("customer_id")
    orders = (segmentation_order_features_from(t).join(states, "order_id")
              .join(order_item_summary_from(t).select("order_id", "items_price"), "order_id", "left"))
    # Whole cents add up alike in any order, so equal means are equal numbers.
    value, items, freight = cents("payment_value"), cents("items_price"), cents("freight_value")
    both = items + freight
    distance = haversine_km(*[F.col(c) for c in ("customer_lat", "customer_lng", "seller_lat", "seller_lng")])
    per_state = orders.groupBy("customer_state").agg(
        F.count(F.lit(1)).alias("orders"), (F.avg(value) / 100).alias("avg_order_value"),
        (F.avg(items) / 100).alias("avg_items_price"), (F.avg(freight) / 100).alias("avg_freight_value"),
        F.try_divide(F.sum(F.when(both.isNotNull(), freight)), F.sum(both)).alias("freight_share"),
        F.avg(distance).alias("avg_distance_km"))

    def ranked(column: str):
        # One row per state is ranked.
        return F.rank().over(Window.orderBy(F.col(column).desc_nulls_last()))

    return per_state.withColumns({
        "volume_rank": ranked("orders"),
        "value_rank": F.when(F.col("avg_order_value").isNotNull(), ranked("avg_order_value"))})


# Reference SQL (DuckDB) over the raw extracts.
SELLER_SCORECARD_SQL = CLEAN_TABLES_SQL + ", firsts AS (" + FIRST_ORDER_PER_PERSON_SQL + "), labelled AS (" + \
    REPEAT_PURCHASE_FEATURES_SQL + """),
sold AS (SELECT seller_id, order_id, max(shipping_limit_date) AS due, sum(price) AS revenue
         FROM items WHERE seller_id IS NOT NULL GROUP BY ALL),
judged AS (
  SELECT s.*, o.order_delivered_carrier_date > s.due AS late_dispatch, r.review_score, l.repeat_purchase,
         CAST(o.order_delivered_customer_date AS DATE) > CAST(o.order_estimated_delivery_date AS DATE) AS late_delivery
  FROM sold s JOIN orders o USING (order_id) LEFT JOIN reviews r USING (order_id)
  LEFT JOIN firsts f ON f.first_order_id = s.order_id LEFT JOIN labelled l USING (customer_unique_id))
SELECT s.seller_id, count(j.order_id) AS orders, coalesce(sum(j.revenue), 0) AS revenue,
       avg(CAST(late_dispatch AS INT)) AS late_dispatch_share, avg(CAST(late_delivery AS INT)) AS late_delivery_share,
       avg(review_score) AS avg_review_score, count(repeat_purchase) AS first_buyers, avg(repeat_purchase) AS repeat_rate
FROM sells s LEFT JOIN judged j USING (seller_id) GROUP BY s.seller_id"""

REGION_VALUE_DRIVERS_SQL = CLEAN_TABLES_SQL + ", seg AS (" + SEGMENTATION_ORDER_FEATURES_SQL + """),
priced AS (SELECT order_id, sum(price) AS items_price FROM items GROUP BY order_id),
per AS (
  SELECT c.customer_state, count(*) AS orders, avg(CAST(round(payment_value * 100) AS BIGINT)) / 100 AS avg_order_value,
         avg(items_price) AS avg_items_price, avg(freight_value) AS avg_freight_value,
         sum(freight_value) FILTER (items_price IS NOT NULL) / nullif(sum(items_price + freight_value), 0) AS freight_share,
         avg(""" + HAVERSINE_SQL.format(lat1="customer_lat", lng1="customer_lng", lat2="seller_lat", lng2="seller_lng") + """)
           FILTER (customer_lat + customer_lng + seller_lat + seller_lng IS NOT NULL) AS avg_distance_km
  FROM seg JOIN orders o USING (order_id) JOIN customers c USING (customer_id) LEFT JOIN priced USING (order_id)
  GROUP BY c.customer_state)
SELECT *, (SELECT 1 + count(*) FROM per q WHERE q.orders > per.orders) AS volume_rank,
       CASE WHEN avg_order_value IS NOT NULL
            THEN (SELECT 1 + count(*) FROM per q WHERE q.avg_order_value > per.avg_order_value) END AS value_rank
FROM per"""
