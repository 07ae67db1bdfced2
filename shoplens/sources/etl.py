"""The load: eight raw extracts cleaned and written as tables, plus the
integrity checks and quarantines that come with it."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.columns import bad_time
from shoplens.plans.tables import Tables, catalog
from shoplens.sources.clean import CLEAN_TABLES_SQL, CLEANERS
from shoplens.sources.raw import ORDER_TIME_COLUMNS, REVIEW_TIME_COLUMNS
from shoplens.sources.sinks import write_table

LOAD_PARALLELISM = 4


def load_table(spark: SparkSession, base: str, table: str) -> DataFrame:
    """Read one raw extract afresh, clean it and store it as ``table``."""
    return write_table(Tables(spark, base, persist=False).clean(table), table)


def load_orders(spark: SparkSession, base: str) -> DataFrame:
    """One current row per order with typed timestamps, written as ``orders``."""
    return load_table(spark, base, "orders")


def load_order_items(spark: SparkSession, base: str) -> DataFrame:
    """One row per order line, written as ``order_items``."""
    return load_table(spark, base, "order_items")


def load_order_payments(spark: SparkSession, base: str) -> DataFrame:
    """One row per order payment, written as ``order_payments``."""
    return load_table(spark, base, "order_payments")


def load_customers(spark: SparkSession, base: str) -> DataFrame:
    """One row per customer_id, written as ``customers``."""
    return load_table(spark, base, "customers")


def load_order_reviews(spark: SparkSession, base: str) -> DataFrame:
    """The latest review per order, written as ``order_reviews``."""
    return load_table(spark, base, "order_reviews")


def load_products(spark: SparkSession, base: str) -> DataFrame:
    """One row per product, written as ``products``."""
    return load_table(spark, base, "products")


def load_sellers(spark: SparkSession, base: str) -> DataFrame:
    """One row per seller, written as ``sellers``."""
    return load_table(spark, base, "sellers")


def load_geolocation(spark: SparkSession, base: str) -> DataFrame:
    """One mean position per zip prefix, written as ``geolocation``."""
    return load_table(spark, base, "geolocation")


def etl_full_load(spark: SparkSession, base: str) -> DataFrame:
    """Run all eight loads; one row per written table with its row count.

    Each load replaces its table, so a rerun after a stop yields the same
    tables.  Counts are taken from the stored files.  The loads are
    independent Spark jobs and are submitted concurrently, so small tables
    do not wait behind large ones.
    """
    def run(table: str) -> tuple[str, int]:
        return table, load_table(spark, base, table).count()
    with ThreadPoolExecutor(max_workers=LOAD_PARALLELISM) as pool:
        rows = list(pool.map(run, CLEANERS))
    return spark.createDataFrame(rows, "table_name string, rows_written bigint")


def _check(name: str, violations: DataFrame) -> DataFrame:
    return violations.select(F.lit(name).alias("check_name"),
                             F.col("v").cast("long").alias("violations"))


def etl_integrity_checks(spark: SparkSession, base: str) -> DataFrame:
    """Not-empty, null-key, unique-key and reference checks on the cleaned tables."""
    t = catalog(spark, base)
    checks = []
    for name, df in [("orders", t.orders), ("order_items", t.items), ("customers", t.customers),
                     ("order_payments", t.payments), ("geolocation", t.geolocation),
                     ("sellers", t.sellers)]:
        checks.append(_check(f"not_empty_{name}",
                             df.limit(1).agg(F.when(F.count(F.lit(1)) == 0, 1).otherwise(0).alias("v"))))
    for name, df, key in [("orders", t.orders, "order_id"), ("customers", t.customers, "customer_id"),
                          ("sellers", t.sellers, "seller_id")]:
        checks.append(_check(f"null_key_{name}",
                             df.agg(F.sum(F.col(key).isNull().cast("long")).alias("v"))))
    dup = (t.geolocation.groupBy("geolocation_zip_code_prefix").count()
           .agg(F.sum((F.col("count") > 1).cast("long")).alias("v")))
    checks.append(_check("unique_geolocation_zip", dup))
    orphans = t.items.join(t.orders.select("order_id"), "order_id", "left_anti")
    checks.append(_check("items_order_exists", orphans.agg(F.count(F.lit(1)).alias("v"))))
    lost = t.orders.join(t.customers.select("customer_id"), "customer_id", "left_anti")
    checks.append(_check("orders_customer_exists", lost.agg(F.count(F.lit(1)).alias("v"))))
    out = reduce(DataFrame.unionByName, checks)
    return out.select("check_name", F.coalesce("violations", F.lit(0)).alias("violations"),
                      (F.coalesce("violations", F.lit(0)) == 0).alias("passed"))


def orphan_lines_from(t) -> DataFrame:
    return (t.items.join(t.orders.select("order_id"), "order_id", "left_anti")
            .select("order_id", "order_item_id", "product_id", "seller_id", "price",
                    "freight_value"))


def orphan_order_lines(spark: SparkSession, base: str) -> DataFrame:
    """Order lines whose order is not in the cleaned orders, written to quarantine."""
    return write_table(orphan_lines_from(catalog(spark, base)), "orphan_order_lines", "quarantine")


def bad_timestamps_from(t) -> DataFrame:
    """Raw time values that are present but unparsable, one row per occurrence."""
    def rejects(raw: DataFrame, source: str, id_col: str, cols: list[str]) -> DataFrame:
        pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_value"))
                          for c in cols])
        exploded = raw.select(F.col(id_col).alias("record_id"), F.explode(pairs).alias("p"))
        return (exploded.where(bad_time(F.col("p.raw_value")))
                .select(F.lit(source).alias("source_table"), "record_id",
                        "p.column_name", "p.raw_value"))
    return rejects(t.raw("shop_orders"), "shop_orders", "order_id", ORDER_TIME_COLUMNS).unionByName(
        rejects(t.raw("order_reviews"), "order_reviews", "review_id", REVIEW_TIME_COLUMNS))


def bad_timestamp_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Quarantine raw order/review time texts that are present but unparsable."""
    return write_table(bad_timestamps_from(catalog(spark, base)), "bad_timestamps", "quarantine")


# Reference SQL (DuckDB) of each load over the raw extracts.
LOAD_ORDERS_SQL = CLEAN_TABLES_SQL + " SELECT * FROM orders"
LOAD_CUSTOMERS_SQL = CLEAN_TABLES_SQL + " SELECT * FROM customers"
LOAD_ORDER_ITEMS_SQL = CLEAN_TABLES_SQL + " SELECT * FROM items"
LOAD_ORDER_PAYMENTS_SQL = CLEAN_TABLES_SQL + " SELECT * FROM payments"
LOAD_ORDER_REVIEWS_SQL = CLEAN_TABLES_SQL + " SELECT * FROM reviews"
LOAD_PRODUCTS_SQL = CLEAN_TABLES_SQL + " SELECT * FROM prods"
LOAD_SELLERS_SQL = CLEAN_TABLES_SQL + " SELECT * FROM sells"
LOAD_GEOLOCATION_SQL = CLEAN_TABLES_SQL + " SELECT * FROM geo"
ORPHAN_ORDER_LINES_SQL = CLEAN_TABLES_SQL + """
SELECT i.order_id, i.order_item_id, i.product_id, i.seller_id, i.price, i.freight_value
FROM items i WHERE NOT EXISTS (SELECT 1 FROM orders o WHERE o.order_id = i.order_id)"""
BAD_TIMESTAMP_QUARANTINE_SQL = """
WITH o AS (
  SELECT 'shop_orders' AS source_table, order_id AS record_id, c.column_name, c.raw_value
  FROM shop_orders,
  LATERAL (VALUES ('order_purchase_timestamp', order_purchase_timestamp),
                  ('order_approved_at', order_approved_at),
                  ('order_delivered_carrier_date', order_delivered_carrier_date),
                  ('order_delivered_customer_date', order_delivered_customer_date),
                  ('order_estimated_delivery_date', order_estimated_delivery_date)) c(column_name, raw_value)
), r AS (
  SELECT 'order_reviews' AS source_table, review_id AS record_id, c.column_name, c.raw_value
  FROM order_reviews,
  LATERAL (VALUES ('review_creation_date', review_creation_date),
                  ('review_answer_timestamp', review_answer_timestamp)) c(column_name, raw_value)
)
SELECT * FROM (SELECT * FROM o UNION ALL SELECT * FROM r)
WHERE raw_value IS NOT NULL AND try_strptime(raw_value, '%Y-%m-%d %H:%M:%S') IS NULL"""
