"""Streaming versions of the order, review and order-line loads.

Each job reads a raw extract as a file stream (any split into batches, any
arrival order) and keeps its result current:

* Latest-snapshot tables use a streaming aggregate -- ``max`` of the same
  preference struct as the batch cleaning -- held in Spark's checkpointed
  state store, so a stale snapshot arriving late can never win and replays
  after a restart change nothing.
* Order lines are deduplicated on their key in the state store and
  appended to a file sink, which commits each batch exactly once.

Progress lives in a checkpoint folder under ``spark.checkpoint.dir`` (or a
path passed in), so a stopped job resumes where it left off.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.plans.dashboard import funnel_from_orders, orders_by_month_from
from shoplens.session import output_root
from shoplens.sources.clean import (ORDER_COLUMNS, REVIEW_COLUMNS, review_rank, snapshot_rank,
                                    typed_order_snapshots, typed_reviews)
from shoplens.functions.columns import parse_time
from shoplens.sources.raw import RAW_SCHEMAS, raw_path
from shoplens.sources.sinks import current_version, table_path, write_table


def read_stream(spark: SparkSession, base: str, table: str,
                files_per_batch: int | None = None) -> DataFrame:
    """The raw extract ``table`` as a file stream with its declared schema."""
    path = raw_path(base, table)
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    reader = spark.readStream.schema(RAW_SCHEMAS[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if fs.isDirectory(hpath):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))


def source_key(base: str) -> str:
    """Short stable key of a source folder; progress and outputs are kept per source."""
    return hashlib.sha1(base.rstrip("/").encode()).hexdigest()[:10]


def _checkpoint(spark: SparkSession, name: str, base: str, checkpoint: str | None) -> str:
    """Progress folder of a stream: given, or under ``spark.checkpoint.dir``, or
    beside the job's outputs -- always the same folder for the same source."""
    if checkpoint:
        return checkpoint
    shared = spark.conf.get("spark.checkpoint.dir", None)
    root = os.path.join(shared, "streams") if shared else os.path.join(output_root(spark), "_checkpoints")
    return os.path.join(root, f"{name}_{source_key(base)}")


def latest_orders_stream(raw: DataFrame) -> DataFrame:
    """Streaming aggregate: the preferred snapshot per order_id so far."""
    snaps = typed_order_snapshots(
        raw.where(F.col("order_id").isNotNull() & F.col("customer_id").isNotNull()))
    best = snaps.groupBy("order_id").agg(F.max(snapshot_rank(snaps)).alias("s"))
    return best.select("order_id", *[F.col(f"s.{c}").alias(c) for c in ORDER_COLUMNS[1:]])


def _run_complete(state: DataFrame, name: str, checkpoint: str, on_batch) -> None:
    """Run a stateful query over all available input; ``on_batch`` receives the
    complete current result of each micro-batch."""
    query = (state.writeStream.outputMode("complete")
             .foreachBatch(lambda df, batch_id: on_batch(df))
             .option("checkpointLocation", checkpoint)
             .queryName(name)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def orders_stream_upsert(spark: SparkSession, base: str, checkpoint: str | None = None,
                         files_per_batch: int | None = None) -> DataFrame:
    """Maintain the current orders table (latest snapshot per order) from a stream."""
    name = "orders_stream_upsert"
    target = f"orders_current_{source_key(base)}"
    state = latest_orders_stream(read_stream(spark, base, "shop_orders", files_per_batch))
    _run_complete(state, name, _checkpoint(spark, name, base, checkpoint),
                  lambda df: write_table(df, target, "streams"))
    return _read_or_empty(spark, target, ", ".join(
        f"{c} {'string' if c in ('order_id', 'customer_id', 'order_status', 'order_approved_raw') else 'timestamp_ntz'}"
        for c in ORDER_COLUMNS))


def orders_stream_monthly_counts(spark: SparkSession, base: str, checkpoint: str | None = None,
                                 files_per_batch: int | None = None) -> DataFrame:
    """Orders per purchase month from the latest snapshot of each order, kept current."""
    name = "orders_stream_monthly_counts"
    state = latest_orders_stream(read_stream(spark, base, "shop_orders", files_per_batch))
    _run_complete(state, name, _checkpoint(spark, name, base, checkpoint),
                  lambda df: write_table(orders_by_month_from(df), f"orders_by_month_current_{source_key(base)}", "streams"))
    return _read_or_empty(spark, f"orders_by_month_current_{source_key(base)}", "month string, order_count bigint")


def order_funnel_stream(spark: SparkSession, base: str, checkpoint: str | None = None,
                        files_per_batch: int | None = None) -> DataFrame:
    """Lifecycle stage counts following each order's latest snapshot, kept current."""
    name = "order_funnel_stream"
    state = latest_orders_stream(read_stream(spark, base, "shop_orders", files_per_batch))
    _run_complete(state, name, _checkpoint(spark, name, base, checkpoint),
                  lambda df: write_table(funnel_from_orders(df), f"order_funnel_current_{source_key(base)}", "streams"))
    return _read_or_empty(spark, f"order_funnel_current_{source_key(base)}",
                          "stage string, orders_reached bigint, pct_of_total double")


def reviews_stream_latest(spark: SparkSession, base: str, checkpoint: str | None = None,
                          files_per_batch: int | None = None) -> DataFrame:
    """Maintain the latest review per order from a stream of reviews."""
    name = "reviews_stream_latest"
    raw = read_stream(spark, base, "order_reviews", files_per_batch)
    state = (typed_reviews(raw).groupBy("order_id").agg(F.max(review_rank()).alias("r"))
             .select("order_id", *[F.col(f"r.{c}").alias(c) for c in REVIEW_COLUMNS[1:]]))
    _run_complete(state, name, _checkpoint(spark, name, base, checkpoint),
                  lambda df: write_table(df, f"order_reviews_current_{source_key(base)}", "streams"))
    return _read_or_empty(spark, f"order_reviews_current_{source_key(base)}",
                          "order_id string, review_id string, review_score int, "
                          "review_comment_title string, review_comment_message string, "
                          "review_creation_date timestamp_ntz, review_answer_timestamp timestamp_ntz")


def order_lines_stream_append(spark: SparkSession, base: str, checkpoint: str | None = None,
                              files_per_batch: int | None = None) -> DataFrame:
    """Append streamed order lines to the order items table once per (order, line)."""
    name = "order_lines_stream_append"
    raw = read_stream(spark, base, "order_items", files_per_batch)
    lines = (raw.where(F.col("order_id").isNotNull())
             .dropDuplicates(["order_id", "order_item_id"])
             .select("order_id", "order_item_id", "product_id", "seller_id",
                     parse_time("shipping_limit_date").alias("shipping_limit_date"),
                     "price", "freight_value"))
    path = table_path(spark, f"order_items_appended_{source_key(base)}", "streams")
    query = (lines.writeStream.outputMode("append").format("parquet")
             .option("path", path)
             .option("checkpointLocation", _checkpoint(spark, name, base, checkpoint))
             .queryName(name).trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.schema(
        "order_id string, order_item_id int, product_id string, seller_id string, "
        "shipping_limit_date timestamp_ntz, price double, freight_value double").parquet(path)


def _read_or_empty(spark: SparkSession, name: str, schema: str) -> DataFrame:
    path = current_version(spark, name, "streams")
    if path:
        return spark.read.parquet(path)
    return spark.createDataFrame([], schema)
