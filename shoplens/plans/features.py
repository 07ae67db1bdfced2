"""Leakage-safe first-order features, scoring candidates and segmentation inputs.

A person is ``customer_unique_id``.  Features come from the person's first
order only; the label says whether the person ever ordered again.  The
training rows and the live scoring candidates come from one builder on the
two sides of a right-censoring cutoff, so they partition the delivered first
orders exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.columns import (floor_days, fractional_days, haversine_km,
                                        same_value_flag)
from shoplens.operators.scalars import with_scalars
from shoplens.plans.tables import Tables, catalog
from shoplens.sources.sinks import write_table
from shoplens.sources.clean import CLEAN_TABLES_SQL

REVIEW_GATE_DAYS = 30
CENSOR_MONTHS = 3

TRAINING_COLUMNS = [
    "customer_unique_id", "customer_state", "first_order_date", "num_items", "items_price",
    "freight_value", "product_category", "payment_value", "payment_installments",
    "payment_type", "review_score", "review_delay_days", "delivery_time_days",
    "delivery_delay_days", "customer_lat", "customer_lng", "seller_state", "seller_lat",
    "seller_lng", "seller_state_seller_count", "repeat_purchase",
]
CANDIDATE_COLUMNS = [c for c in TRAINING_COLUMNS
                     if c not in ("first_order_date", "review_delay_days", "repeat_purchase")]
GEO_COLUMNS = ["customer_seller_distance_km", "same_state"]


def first_order_per_person_from(t: Tables) -> DataFrame:
    """Per person: order count and the first order (NULL time first, then smallest id)."""
    return t.memo("first_order_per_person", lambda: _first_orders(t))


def _first_orders(t: Tables) -> DataFrame:
    """One aggregate over the person key: it combines map-side, so a person with
    very many orders is reduced before the shuffle.
    """
    joined = t.orders.join(
        t.clean_once("customers").select("customer_id", "customer_unique_id", "customer_state",
                                         "customer_zip_code_prefix"), "customer_id")
    first = F.min(F.struct(
        F.col("order_purchase_timestamp").isNotNull().alias("has_ts"),
        F.col("order_purchase_timestamp").alias("ts"), F.col("order_id").alias("order_id"),
        "customer_state", "customer_zip_code_prefix",
        "order_delivered_customer_date", "order_estimated_delivery_date"))
    per = joined.groupBy("customer_unique_id").agg(
        F.count(F.lit(1)).alias("num_orders"), first.alias("f"))
    return per.select(
        "customer_unique_id", F.col("f.order_id").alias("first_order_id"),
        F.col("f.ts").alias("first_purchase_ts"), "num_orders",
        F.col("f.customer_state").alias("customer_state"),
        F.col("f.customer_zip_code_prefix").alias("customer_zip_code_prefix"),
        F.col("f.order_delivered_customer_date").alias("delivered"),
        F.col("f.order_estimated_delivery_date").alias("estimated"))


def first_order_per_person(spark: SparkSession, base: str) -> DataFrame:
    """Each person's first order and total order count."""
    return first_order_per_person_from(catalog(spark, base)).drop("delivered", "estimated")


def order_item_summary_from(t: Tables) -> DataFrame:
    """Per order: lines, price and freight sums, smallest category and seller."""
    return t.memo("order_item_summary", lambda: _item_summary(t))


def _item_summary(t: Tables) -> DataFrame:
    items = t.clean_once("order_items").join(t.products.select("product_id", "product_category_name"),
                                             "product_id", "left")
    return items.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("num_items"),
        F.sum("price").alias("items_price"),
        F.sum("freight_value").alias("freight_value"),
        F.min("product_category_name").alias("product_category"),
        F.min("seller_id").alias("seller_id"))


def order_item_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per order: item count, sums of price and freight, main category and seller."""
    return order_item_summary_from(catalog(spark, base))


def order_payment_summary_from(t: Tables) -> DataFrame:
    """Per order: total paid, most installments, type of the largest payment.

    NULL amounts rank below every number; ties go to the smallest sequence.
    """
    return t.memo("order_payment_summary", lambda: _payment_summary(t))


def _payment_summary(t: Tables) -> DataFrame:
    key = F.struct(F.col("payment_value").isNotNull(), F.col("payment_value"),
                   -F.col("payment_sequential"))
    return t.clean_once("order_payments").groupBy("order_id").agg(
        F.sum("payment_value").alias("payment_value"),
        F.max("payment_installments").alias("payment_installments"),
        F.max_by("payment_type", key).alias("payment_type"))


def order_payment_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per order: total paid, most installments and the type of its largest payment."""
    return order_payment_summary_from(catalog(spark, base))


def sellers_per_state_from(t: Tables) -> DataFrame:
    return t.sellers.groupBy("seller_state").agg(
        F.count(F.lit(1)).alias("seller_state_seller_count"))


def sellers_per_state(spark: SparkSession, base: str) -> DataFrame:
    """Number of sellers in each seller state (NULL state is its own row)."""
    return sellers_per_state_from(catalog(spark, base))


def censoring_cutoff(orders: DataFrame) -> DataFrame:
    """One row: ``cutoff`` = midnight of (date of max purchase - 3 months).

    Month arithmetic overflows like day-count arithmetic: 31 May minus three
    months is 3 March, not 28 February.
    """
    d = F.to_date(F.max("order_purchase_timestamp"))
    shifted = F.date_add(F.add_months(F.trunc(d, "MM"), -CENSOR_MONTHS), F.dayofmonth(d) - 1)
    return orders.agg(
        F.max("order_purchase_timestamp").alias("max_purchase"),
        shifted.cast("timestamp_ntz").alias("cutoff"))


def first_order_details(t: Tables, people: DataFrame) -> DataFrame:
    """``people`` with what their first order held and cost, its seller and both positions."""
    geo = t.geolocation
    cust_geo = geo.select(F.col("geolocation_zip_code_prefix").alias("customer_zip_code_prefix"),
                          F.col("geolocation_lat").alias("customer_lat"),
                          F.col("geolocation_lng").alias("customer_lng"))
    seller_geo = geo.select(F.col("geolocation_zip_code_prefix").alias("seller_zip_code_prefix"),
                            F.col("geolocation_lat").alias("seller_lat"),
                            F.col("geolocation_lng").alias("seller_lng"))
    sellers = (t.sellers.select("seller_id", "seller_state", "seller_zip_code_prefix")
               .join(seller_geo, "seller_zip_code_prefix", "left")
               .join(sellers_per_state_from(t), "seller_state", "left"))
    return (people
            .join(t.once("order_item_summary", lambda: _item_summary(t)).withColumnRenamed("order_id", "first_order_id"),
                  "first_order_id", "left")
            .join(t.once("order_payment_summary", lambda: _payment_summary(t)).withColumnRenamed("order_id", "first_order_id"),
                  "first_order_id", "left")
            .join(cust_geo, "customer_zip_code_prefix", "left")
            .join(sellers, "seller_id", "left"))


def _first_order_features(t: Tables) -> DataFrame:
    """Feature rows of all delivered first orders, stored once for both sides of the cutoff.

    ``is_train`` tells whether the first purchase was before the cutoff midnight.
    """
    def build():
        first = t.once("first_order_per_person", lambda: _first_orders(t))
        bounds = censoring_cutoff(t.orders).select("cutoff")
        ts = F.col("first_purchase_ts")
        people = (with_scalars(first, bounds)
                  .where(F.col("delivered").isNotNull() & ts.isNotNull())
                  .withColumn("is_train", ts < F.col("cutoff")).drop("cutoff"))

        reviews = t.review_scores().select(F.col("order_id").alias("first_order_id"),
                                           "review_score", "review_creation_date")
        rows = first_order_details(t, people.join(reviews, "first_order_id", "left"))

        delay = fractional_days("review_creation_date", "delivered")
        out = rows.select(
            "customer_unique_id", "customer_state",
            F.col("first_purchase_ts").alias("first_order_date"),
            "num_items", "items_price", "freight_value", "product_category",
            "payment_value", "payment_installments", "payment_type",
            F.when(delay <= REVIEW_GATE_DAYS, F.col("review_score")).alias("review_score"),
            delay.alias("review_delay_days"),
            fractional_days("delivered", "first_purchase_ts").alias("delivery_time_days"),
            fractional_days("delivered", "estimated").alias("delivery_delay_days"),
            "customer_lat", "customer_lng", "seller_state", "seller_lat", "seller_lng",
            "seller_state_seller_count",
            F.when(F.col("num_orders") > 1, 1).otherwise(0).alias("repeat_purchase"), "is_train")
        return write_table(out, "first_order_features", "features")
    return t.keep("first_order_features", build)


def repeat_purchase_features_from(t: Tables) -> DataFrame:
    return _first_order_features(t).where("is_train").select(*TRAINING_COLUMNS)


def scoring_candidates_from(t: Tables) -> DataFrame:
    return _first_order_features(t).where("not is_train").select(*CANDIDATE_COLUMNS)


def repeat_purchase_features(spark: SparkSession, base: str) -> DataFrame:
    """One training row per person from their first order, with the repeat label; also stored as a table."""
    return write_table(repeat_purchase_features_from(catalog(spark, base)), "repeat_purchase_features", "features")


def scoring_candidates(spark: SparkSession, base: str) -> DataFrame:
    """Feature rows for recent first-time buyers whose outcome is not yet known; also stored as a table."""
    return write_table(scoring_candidates_from(catalog(spark, base)), "scoring_candidates", "features")


def add_geo_features(df: DataFrame) -> DataFrame:
    """Append customer-to-seller great-circle distance and a same-state flag."""
    return df.withColumns({
        "customer_seller_distance_km": haversine_km(
            F.col("customer_lat"), F.col("customer_lng"), F.col("seller_lat"), F.col("seller_lng")),
        "same_state": same_value_flag(F.col("customer_state"), F.col("seller_state")),
    })


def model_features_geo_from(t: Tables) -> DataFrame:
    return add_geo_features(repeat_purchase_features_from(t))


def candidate_features_geo_from(t: Tables) -> DataFrame:
    return add_geo_features(scoring_candidates_from(t))


def model_features_geo(spark: SparkSession, base: str) -> DataFrame:
    """Training features plus distance and same-state features."""
    return model_features_geo_from(catalog(spark, base))


def segmentation_order_features_from(t: Tables) -> DataFrame:
    """One row per order (all statuses) with the values used for segmentation."""
    def build():
        geo = t.geolocation
        cust_geo = geo.select(F.col("geolocation_zip_code_prefix").alias("customer_zip_code_prefix"),
                              F.col("geolocation_lat").alias("customer_lat"),
                              F.col("geolocation_lng").alias("customer_lng"))
        seller_geo = (t.sellers.select("seller_id", "seller_zip_code_prefix")
                      .join(geo.select(F.col("geolocation_zip_code_prefix").alias("seller_zip_code_prefix"),
                                       F.col("geolocation_lat").alias("seller_lat"),
                                       F.col("geolocation_lng").alias("seller_lng")),
                            "seller_zip_code_prefix", "left")
                      .drop("seller_zip_code_prefix"))
        orders = t.orders.select("order_id", "customer_id", "order_purchase_timestamp",
                                 "order_delivered_customer_date")
        rows = (orders
                .join(t.clean_once("customers").select("customer_id", "customer_unique_id",
                                         "customer_zip_code_prefix"), "customer_id")
                .join(t.once("order_item_summary", lambda: _item_summary(t)).select("order_id", "freight_value", "seller_id"),
                      "order_id", "left")
                .join(t.once("order_payment_summary", lambda: _payment_summary(t)).select("order_id", "payment_value",
                                                                                         "payment_installments"),
                      "order_id", "left")
                .join(t.review_scores().select("order_id", "review_score"), "order_id", "left")
                .join(cust_geo, "customer_zip_code_prefix", "left")
                .join(seller_geo, "seller_id", "left"))
        return rows.select(
            "customer_unique_id", "order_id", "order_purchase_timestamp",
            "order_delivered_customer_date", "freight_value", "payment_value",
            "payment_installments", "review_score", "customer_lat", "customer_lng",
            "seller_lat", "seller_lng")
    return t.memo("segmentation_order_features", build)


def segmentation_order_features(spark: SparkSession, base: str) -> DataFrame:
    """One row per order with money, review and location values for segmentation."""
    return segmentation_order_features_from(catalog(spark, base))


def customer_rfm_from(t: Tables) -> DataFrame:
    """Recency, frequency, money and behaviour averages per person."""
    def build():
        orders = segmentation_order_features_from(t)
        snapshot = orders.agg(
            (F.max("order_purchase_timestamp") + F.expr("INTERVAL 1 DAY")).alias("snapshot"))
        per_order = orders.where(F.col("customer_unique_id").isNotNull()).select(
            "customer_unique_id", "order_id", "order_purchase_timestamp", "payment_value",
            "review_score", "freight_value", "payment_installments",
            floor_days("order_delivered_customer_date", "order_purchase_timestamp")
            .alias("delivery_time_days"),
            haversine_km(F.col("customer_lat"), F.col("customer_lng"),
                         F.col("seller_lat"), F.col("seller_lng")).alias("distance_km"))
        per_person = per_order.groupBy("customer_unique_id").agg(
            F.max("order_purchase_timestamp").alias("last_purchase"),
            F.count("order_id").alias("frequency"),
            F.coalesce(F.sum("payment_value"), F.lit(0.0)).alias("monetary"),
            F.avg("review_score").alias("avg_review_score"),
            F.avg("delivery_time_days").alias("avg_delivery_time_days"),
            F.avg("freight_value").alias("avg_freight_value"),
            F.avg("payment_installments").alias("avg_payment_installments"),
            F.avg("distance_km").alias("avg_distance_km"))
        return with_scalars(per_person, snapshot).select(
            "customer_unique_id",
            floor_days(F.col("snapshot"), F.col("last_purchase")).alias("recency_days"),
            F.col("frequency").cast("long"), "monetary", "avg_review_score",
            "avg_delivery_time_days", "avg_freight_value", "avg_payment_installments",
            "avg_distance_km")
    return t.memo("customer_rfm", build)


def customer_rfm(spark: SparkSession, base: str) -> DataFrame:
    """Recency, frequency, money and behaviour averages per person for segmentation."""
    return customer_rfm_from(catalog(spark, base))


# Reference SQL (DuckDB) over the raw extracts.
FIRST_ORDER_PER_PERSON_SQL = CLEAN_TABLES_SQL + """
SELECT customer_unique_id, first_order_id, first_purchase_ts, num_orders, customer_state,
       customer_zip_code_prefix
FROM (SELECT c.customer_unique_id, o.order_id AS first_order_id,
             o.order_purchase_timestamp AS first_purchase_ts,
             count(*) OVER (PARTITION BY c.customer_unique_id) AS num_orders,
             c.customer_state, c.customer_zip_code_prefix,
             row_number() OVER (PARTITION BY c.customer_unique_id
                                ORDER BY o.order_purchase_timestamp ASC NULLS FIRST, o.order_id) AS rn
      FROM orders o JOIN customers c USING (customer_id))
WHERE rn = 1"""

_SUMMARIES_SQL = """,
item_sum AS (
  SELECT i.order_id, count(*) AS num_items, sum(i.price) AS items_price,
         sum(i.freight_value) AS freight_value, min(p.product_category_name) AS product_category,
         min(i.seller_id) AS seller_id
  FROM items i LEFT JOIN prods p USING (product_id) GROUP BY i.order_id),
top_pay AS (
  SELECT order_id, payment_type FROM payments
  QUALIFY row_number() OVER (PARTITION BY order_id
                             ORDER BY payment_value DESC NULLS LAST, payment_sequential) = 1),
pay_sum AS (
  SELECT p.order_id, sum(p.payment_value) AS payment_value,
         max(p.payment_installments) AS payment_installments, any_value(t.payment_type) AS payment_type
  FROM payments p JOIN top_pay t USING (order_id) GROUP BY p.order_id),
state_sellers AS (SELECT seller_state, count(*) AS seller_state_seller_count FROM sells GROUP BY 1)"""

ORDER_ITEM_SUMMARY_SQL = CLEAN_TABLES_SQL + _SUMMARIES_SQL + " SELECT * FROM item_sum"
ORDER_PAYMENT_SUMMARY_SQL = CLEAN_TABLES_SQL + _SUMMARIES_SQL + " SELECT * FROM pay_sum"
SELLERS_PER_STATE_SQL = CLEAN_TABLES_SQL + _SUMMARIES_SQL + " SELECT * FROM state_sellers"

_DAYS = "(epoch_us({a}) - epoch_us({b})) / 86400000000.0"

_FIRST_ORDER_ROWS_SQL = _SUMMARIES_SQL + """,
first_orders AS (
  SELECT * FROM (
    SELECT c.customer_unique_id, c.customer_state, c.customer_zip_code_prefix, o.*,
           count(*) OVER (PARTITION BY c.customer_unique_id) AS num_orders,
           row_number() OVER (PARTITION BY c.customer_unique_id
                              ORDER BY o.order_purchase_timestamp ASC NULLS FIRST, o.order_id) AS rn
    FROM orders o JOIN customers c USING (customer_id)) WHERE rn = 1),
bounds AS (
  SELECT CAST(date_trunc('month', d) - INTERVAL 3 MONTH + to_days(CAST(day(d) - 1 AS INTEGER))
              AS TIMESTAMP) AS cutoff
  FROM (SELECT CAST(max(order_purchase_timestamp) AS DATE) AS d FROM orders)),
fo AS (
  SELECT f.*, b.cutoff FROM first_orders f, bounds b
  WHERE f.order_delivered_customer_date IS NOT NULL AND f.order_purchase_timestamp IS NOT NULL),
feat AS (
  SELECT fo.customer_unique_id, fo.customer_state, fo.order_purchase_timestamp AS first_order_date,
         fo.order_purchase_timestamp < fo.cutoff AS is_train,
         i.num_items, i.items_price, i.freight_value, i.product_category,
         p.payment_value, p.payment_installments, p.payment_type,
         CASE WHEN """ + _DAYS.format(a="r.review_creation_date", b="fo.order_delivered_customer_date") + """ <= 30
              THEN r.review_score END AS review_score,
         """ + _DAYS.format(a="r.review_creation_date", b="fo.order_delivered_customer_date") + """ AS review_delay_days,
         """ + _DAYS.format(a="fo.order_delivered_customer_date", b="fo.order_purchase_timestamp") + """ AS delivery_time_days,
         """ + _DAYS.format(a="fo.order_delivered_customer_date", b="fo.order_estimated_delivery_date") + """ AS delivery_delay_days,
         cg.geolocation_lat AS customer_lat, cg.geolocation_lng AS customer_lng,
         s.seller_state, sg.geolocation_lat AS seller_lat, sg.geolocation_lng AS seller_lng,
         ss.seller_state_seller_count,
         CASE WHEN fo.num_orders > 1 THEN 1 ELSE 0 END AS repeat_purchase
  FROM fo
  LEFT JOIN item_sum i ON i.order_id = fo.order_id
  LEFT JOIN pay_sum p ON p.order_id = fo.order_id
  LEFT JOIN reviews r ON r.order_id = fo.order_id
  LEFT JOIN geo cg ON cg.geolocation_zip_code_prefix = fo.customer_zip_code_prefix
  LEFT JOIN sells s ON s.seller_id = i.seller_id
  LEFT JOIN geo sg ON sg.geolocation_zip_code_prefix = s.seller_zip_code_prefix
  LEFT JOIN state_sellers ss ON ss.seller_state = s.seller_state)"""

REPEAT_PURCHASE_FEATURES_SQL = CLEAN_TABLES_SQL + _FIRST_ORDER_ROWS_SQL + """
SELECT """ + ", ".join(TRAINING_COLUMNS) + " FROM feat WHERE is_train"

SCORING_CANDIDATES_SQL = CLEAN_TABLES_SQL + _FIRST_ORDER_ROWS_SQL + """
SELECT """ + ", ".join(CANDIDATE_COLUMNS) + " FROM feat WHERE NOT is_train"

HAVERSINE_SQL = """2 * 6371.0 * asin(least(1.0, sqrt(
    pow(sin(radians({lat2} - {lat1}) / 2), 2)
    + cos(radians({lat1})) * cos(radians({lat2})) * pow(sin(radians({lng2} - {lng1}) / 2), 2))))"""

MODEL_FEATURES_GEO_SQL = CLEAN_TABLES_SQL + _FIRST_ORDER_ROWS_SQL + """
SELECT """ + ", ".join(TRAINING_COLUMNS) + """,
  CASE WHEN customer_lat IS NOT NULL AND customer_lng IS NOT NULL AND seller_lat IS NOT NULL
            AND seller_lng IS NOT NULL THEN """ + HAVERSINE_SQL.format(
    lat1="customer_lat", lng1="customer_lng", lat2="seller_lat", lng2="seller_lng") + """ END
    AS customer_seller_distance_km,
  CAST(customer_state = seller_state AS DOUBLE) AS same_state
FROM feat WHERE is_train"""

SEGMENTATION_ORDER_FEATURES_SQL = CLEAN_TABLES_SQL + _SUMMARIES_SQL + """
SELECT c.customer_unique_id, o.order_id, o.order_purchase_timestamp,
       o.order_delivered_customer_date, i.freight_value, p.payment_value,
       p.payment_installments, r.review_score, cg.geolocation_lat AS customer_lat,
       cg.geolocation_lng AS customer_lng, sg.geolocation_lat AS seller_lat,
       sg.geolocation_lng AS seller_lng
FROM orders o JOIN customers c USING (customer_id)
LEFT JOIN item_sum i ON i.order_id = o.order_id
LEFT JOIN pay_sum p ON p.order_id = o.order_id
LEFT JOIN reviews r ON r.order_id = o.order_id
LEFT JOIN geo cg ON cg.geolocation_zip_code_prefix = c.customer_zip_code_prefix
LEFT JOIN sells s ON s.seller_id = i.seller_id
LEFT JOIN geo sg ON sg.geolocation_zip_code_prefix = s.seller_zip_code_prefix"""

CUSTOMER_RFM_SQL = """
WITH seg AS (""" + SEGMENTATION_ORDER_FEATURES_SQL + """),
snap AS (SELECT max(order_purchase_timestamp) + INTERVAL 1 DAY AS snapshot FROM seg),
per AS (
  SELECT customer_unique_id, order_id, order_purchase_timestamp, payment_value, review_score,
         freight_value, payment_installments,
         floor((epoch_us(order_delivered_customer_date) - epoch_us(order_purchase_timestamp))
               / 86400000000.0) AS delivery_time_days,
         CASE WHEN customer_lat IS NOT NULL AND customer_lng IS NOT NULL AND seller_lat IS NOT NULL
                   AND seller_lng IS NOT NULL THEN """ + HAVERSINE_SQL.format(
    lat1="customer_lat", lng1="customer_lng", lat2="seller_lat", lng2="seller_lng") + """ END
           AS distance_km
  FROM seg WHERE customer_unique_id IS NOT NULL)
SELECT customer_unique_id,
       CAST(floor((epoch_us(max(snapshot)) - epoch_us(max(order_purchase_timestamp)))
                  / 86400000000.0) AS BIGINT) AS recency_days,
       count(DISTINCT order_id) AS frequency, coalesce(sum(payment_value), 0) AS monetary,
       avg(review_score) AS avg_review_score, avg(delivery_time_days) AS avg_delivery_time_days,
       avg(freight_value) AS avg_freight_value,
       avg(payment_installments) AS avg_payment_installments, avg(distance_km) AS avg_distance_km
FROM per, snap GROUP BY customer_unique_id"""
