"""Declared schemas of the eight raw marketplace extracts and their readers.

Raw time columns arrive as text and are parsed during cleaning, so a bad
value becomes NULL instead of failing the read.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, I, D = T.StringType(), T.IntegerType(), T.DoubleType()


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


RAW_SCHEMAS: dict[str, T.StructType] = {
    "shop_orders": _schema(
        ("order_id", S), ("customer_id", S), ("order_status", S),
        ("order_purchase_timestamp", S), ("order_approved_at", S),
        ("order_delivered_carrier_date", S), ("order_delivered_customer_date", S),
        ("order_estimated_delivery_date", S), ("loaded_at", T.TimestampNTZType())),
    "shop_customers": _schema(
        ("customer_id", S), ("customer_unique_id", S), ("customer_zip_code_prefix", I),
        ("customer_city", S), ("customer_state", S)),
    "order_items": _schema(
        ("order_id", S), ("order_item_id", I), ("product_id", S), ("seller_id", S),
        ("shipping_limit_date", S), ("price", D), ("freight_value", D)),
    "order_payments": _schema(
        ("order_id", S), ("payment_sequential", I), ("payment_type", S),
        ("payment_installments", I), ("payment_value", D)),
    "order_reviews": _schema(
        ("review_id", S), ("order_id", S), ("review_score", I),
        ("review_comment_title", S), ("review_comment_message", S),
        ("review_creation_date", S), ("review_answer_timestamp", S)),
    "products": _schema(
        ("product_id", S), ("product_category_name", S), ("product_photos_qty", I),
        ("product_weight_g", I)),
    "sellers": _schema(
        ("seller_id", S), ("seller_zip_code_prefix", I), ("seller_city", S),
        ("seller_state", S)),
    "geolocation": _schema(
        ("geolocation_zip_code_prefix", I), ("geolocation_lat", D), ("geolocation_lng", D),
        ("geolocation_city", S), ("geolocation_state", S)),
}

# Time columns of the raw extracts, parsed with the strict layout.
ORDER_TIME_COLUMNS = [
    "order_purchase_timestamp", "order_approved_at", "order_delivered_carrier_date",
    "order_delivered_customer_date", "order_estimated_delivery_date",
]
REVIEW_TIME_COLUMNS = ["review_creation_date", "review_answer_timestamp"]


def raw_path(base: str, table: str) -> str:
    """Location of a raw extract: ``<base>/<table>.parquet`` (file or folder)."""
    return os.path.join(base, f"{table}.parquet")


def read_raw(spark: SparkSession, base: str, table: str, fmt: str = "parquet") -> DataFrame:
    """Read one raw extract with its declared schema.

    ``fmt`` may be ``parquet`` or ``csv``; CSV files carry a header row and
    may hold quoted fields with commas, quotes and line breaks.
    """
    schema = RAW_SCHEMAS[table]
    if fmt == "csv":
        return (spark.read.schema(schema)
                .option("header", True).option("multiLine", True)
                .option("quote", '"').option("escape", '"')
                .csv(os.path.join(base, f"{table}.csv")))
    return spark.read.schema(schema).parquet(raw_path(base, table))
