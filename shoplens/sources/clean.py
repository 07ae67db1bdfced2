"""Cleaning jobs: one current, typed row per key for each raw extract.

Every dedupe is an aggregate over the key (``max``/``min`` of a struct that
spells out the winning order), so it gives the same table on any cluster
layout or rerun.  Few rows share a key, so the large extracts are first dealt
out by order or customer: they are sorted in small parts only, and later steps
per order find its rows together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.columns import parse_time
from shoplens.sources.raw import ORDER_TIME_COLUMNS, REVIEW_TIME_COLUMNS

ORDER_COLUMNS = [
    "order_id", "customer_id", "order_status", "order_purchase_timestamp",
    "order_approved_at", "order_approved_raw", "order_delivered_carrier_date",
    "order_delivered_customer_date", "order_estimated_delivery_date",
]


def typed_order_snapshots(raw: DataFrame) -> DataFrame:
    """Raw snapshots with parsed times; keeps loaded_at and the raw approval text."""
    parsed = [parse_time(c).alias(c) for c in ORDER_TIME_COLUMNS]
    return raw.select(
        "order_id", "customer_id", "order_status", *parsed,
        F.col("order_approved_at").alias("order_approved_raw"), "loaded_at",
    )


def snapshot_rank(df: DataFrame) -> F.Column:
    """Order of preference between snapshots of one order (greatest wins).

    Latest ``loaded_at``; then a snapshot with a delivery date; then the
    greatest status text; remaining fields only make the choice total.
    """
    return F.struct(
        F.col("loaded_at"),
        F.col("order_delivered_customer_date").isNotNull(),
        F.col("order_status"),
        *[F.col(c) for c in df.columns if c not in ("loaded_at", "order_status", "order_id")],
    )


def clean_orders(raw: DataFrame) -> DataFrame:
    """One current row per order_id from raw order snapshots."""
    snaps = typed_order_snapshots(
        raw.where(F.col("order_id").isNotNull() & F.col("customer_id").isNotNull()).repartition("order_id"))
    best = snaps.groupBy("order_id").agg(F.max(snapshot_rank(snaps)).alias("s"))
    return best.select("order_id", *[F.col(f"s.{c}").alias(c) for c in ORDER_COLUMNS[1:]])


def clean_customers(raw: DataFrame) -> DataFrame:
    """One row per customer_id; rows sharing an id are copies."""
    return (raw.where(F.col("customer_id").isNotNull()).repartition("customer_id")
            .dropDuplicates(["customer_id"])
            .select("customer_id", "customer_unique_id", "customer_zip_code_prefix",
                    "customer_city", "customer_state"))


def clean_order_items(raw: DataFrame) -> DataFrame:
    """One row per (order_id, order_item_id); lines of unknown orders are kept."""
    return (raw.where(F.col("order_id").isNotNull()).repartition("order_id")
            .dropDuplicates(["order_id", "order_item_id"])
            .select("order_id", "order_item_id", "product_id", "seller_id",
                    parse_time("shipping_limit_date").alias("shipping_limit_date"),
                    "price", "freight_value"))


def clean_order_payments(raw: DataFrame) -> DataFrame:
    """One row per (order_id, payment_sequential); values pass unchanged."""
    return (raw.where(F.col("order_id").isNotNull()).repartition("order_id")
            .dropDuplicates(["order_id", "payment_sequential"])
            .select("order_id", "payment_sequential", "payment_type",
                    "payment_installments", "payment_value"))


REVIEW_COLUMNS = [
    "order_id", "review_id", "review_score", "review_comment_title",
    "review_comment_message", "review_creation_date", "review_answer_timestamp",
]


def typed_reviews(raw: DataFrame) -> DataFrame:
    return raw.where(F.col("order_id").isNotNull()).select(
        "order_id", "review_id", "review_score", "review_comment_title",
        "review_comment_message", *[parse_time(c).alias(c) for c in REVIEW_TIME_COLUMNS])


REVIEW_TEXTS = ["review_comment_title", "review_comment_message"]


def review_rank(texts: bool = True) -> F.Column:
    """Preference between reviews of one order (greatest wins): an undated
    review first, then the latest creation date, latest answer, greatest id."""
    return F.struct(
        F.col("review_creation_date").isNull(), F.col("review_creation_date"),
        F.col("review_answer_timestamp"), F.col("review_id"), F.col("review_score"),
        *[F.col(c) for c in REVIEW_TEXTS if texts])


def clean_order_reviews(raw: DataFrame, texts: bool = True) -> DataFrame:
    """At most one review per order: the latest one, with or without its ``texts``."""
    best = typed_reviews(raw.repartition("order_id")).groupBy("order_id").agg(F.max(review_rank(texts)).alias("r"))
    return best.select("order_id", *[F.col(f"r.{c}").alias(c) for c in REVIEW_COLUMNS[1:] if texts or c not in REVIEW_TEXTS])


def clean_products(raw: DataFrame) -> DataFrame:
    """One row per product_id; rows sharing an id are copies."""
    return (raw.where(F.col("product_id").isNotNull())
            .dropDuplicates(["product_id"])
            .select("product_id", "product_category_name", "product_photos_qty",
                    "product_weight_g"))


def clean_sellers(raw: DataFrame) -> DataFrame:
    """One row per seller_id; a repeated id keeps its smallest (zip, city, state)."""
    best = (raw.where(F.col("seller_id").isNotNull())
            .groupBy("seller_id")
            .agg(F.min(F.struct("seller_zip_code_prefix", "seller_city", "seller_state")).alias("s")))
    return best.select("seller_id", "s.seller_zip_code_prefix", "s.seller_city", "s.seller_state")


def clean_geolocation(raw: DataFrame) -> DataFrame:
    """One mean position per zip prefix over all its readings."""
    return (raw.where(F.col("geolocation_zip_code_prefix").isNotNull())
            .groupBy("geolocation_zip_code_prefix")
            .agg(F.avg("geolocation_lat").alias("geolocation_lat"),
                 F.avg("geolocation_lng").alias("geolocation_lng")))


# Logical table name -> (raw extract, cleaning function).
CLEANERS = {
    "orders": ("shop_orders", clean_orders),
    "order_items": ("order_items", clean_order_items),
    "order_payments": ("order_payments", clean_order_payments),
    "customers": ("shop_customers", clean_customers),
    "order_reviews": ("order_reviews", clean_order_reviews),
    "products": ("products", clean_products),
    "geolocation": ("geolocation", clean_geolocation),
    "sellers": ("sellers", clean_sellers),
}


# Reference SQL (DuckDB) of the cleaned tables over the raw extracts, used to
# check the jobs above.  It is a WITH-list prefix: queries append their own
# CTEs and final SELECT.
_TS = "'%Y-%m-%d %H:%M:%S'"
CLEAN_TABLES_SQL = f"""
WITH orders AS (
  SELECT order_id, customer_id, order_status,
    try_strptime(order_purchase_timestamp, {_TS}) AS order_purchase_timestamp,
    try_strptime(order_approved_at, {_TS}) AS order_approved_at,
    order_approved_at AS order_approved_raw,
    try_strptime(order_delivered_carrier_date, {_TS}) AS order_delivered_carrier_date,
    try_strptime(order_delivered_customer_date, {_TS}) AS order_delivered_customer_date,
    try_strptime(order_estimated_delivery_date, {_TS}) AS order_estimated_delivery_date
  FROM shop_orders
  WHERE order_id IS NOT NULL AND customer_id IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY order_id
    ORDER BY loaded_at DESC,
             (try_strptime(order_delivered_customer_date, {_TS}) IS NOT NULL) DESC,
             order_status DESC) = 1
),
customers AS (
  SELECT customer_id, customer_unique_id, customer_zip_code_prefix, customer_city, customer_state
  FROM shop_customers WHERE customer_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY customer_id) = 1
),
items AS (
  SELECT order_id, order_item_id, product_id, seller_id,
    try_strptime(shipping_limit_date, {_TS}) AS shipping_limit_date, price, freight_value
  FROM order_items WHERE order_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY order_id, order_item_id) = 1
),
payments AS (
  SELECT order_id, payment_sequential, payment_type, payment_installments, payment_value
  FROM order_payments WHERE order_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY order_id, payment_sequential) = 1
),
reviews AS (
  SELECT order_id, review_id, review_score, review_comment_title, review_comment_message,
    try_strptime(review_creation_date, {_TS}) AS review_creation_date,
    try_strptime(review_answer_timestamp, {_TS}) AS review_answer_timestamp
  FROM order_reviews WHERE order_id IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY order_id
    ORDER BY (try_strptime(review_creation_date, {_TS}) IS NULL) DESC,
             try_strptime(review_creation_date, {_TS}) DESC NULLS LAST,
             try_strptime(review_answer_timestamp, {_TS}) DESC NULLS LAST,
             review_id DESC) = 1
),
prods AS (
  SELECT product_id, product_category_name, product_photos_qty, product_weight_g
  FROM products WHERE product_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY product_id) = 1
),
sells AS (
  SELECT seller_id, seller_zip_code_prefix, seller_city, seller_state
  FROM sellers WHERE seller_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY seller_id
                             ORDER BY seller_zip_code_prefix, seller_city, seller_state) = 1
),
geo AS (
  SELECT geolocation_zip_code_prefix, avg(geolocation_lat) AS geolocation_lat,
         avg(geolocation_lng) AS geolocation_lng
  FROM geolocation WHERE geolocation_zip_code_prefix IS NOT NULL
  GROUP BY geolocation_zip_code_prefix
)"""
