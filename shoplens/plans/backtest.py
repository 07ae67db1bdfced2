"""Replay the repeat-purchase model at past dates, with only what was known then."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.columns import parse_time
from shoplens.operators.scalars import scalar_row
from shoplens.operators.scoring import score_metrics_from
from shoplens.plans.design import LABEL, fit_design
from shoplens.plans.features import candidate_features_geo_from, model_features_geo_from
from shoplens.plans.propensity import ID, fit_penalised, predict
from shoplens.plans.tables import Tables, catalog

PARALLEL_ORIGINS = 2
AHEAD_MONTHS = 3


class TablesAsOf(Tables):
    """The tables as they stood at the start of ``day``: later order snapshots and review answers are unknown."""

    def __init__(self, spark: SparkSession, base: str, day: date):
        super().__init__(spark, base)
        self.day = F.lit(day).cast("timestamp_ntz")

    def raw(self, table: str) -> DataFrame:
        rows = super().raw(table)
        if table == "shop_orders":
            return rows.where(F.col("loaded_at").cast("timestamp_ntz") < self.day)
        if table == "order_reviews":
            return rows.where(parse_time("review_answer_timestamp") < self.day)
        return rows


def _months_later(day: date, months: int) -> date:
    years, month = divmod(day.month - 1 + months, 12)
    return date(day.year + years, month + 1, 1)


def origins(t: Tables) -> list[date]:
    """Quarter starts after the first purchase whose look-ahead lies within the data."""
    span = scalar_row(t.orders.agg(F.min("order_purchase_timestamp").alias("first"), F.max("order_purchase_timestamp").alias("last")))
    if span["first"] is None:
        return []
    day, found = date(span["first"].year, 1, 1), []
    while (ahead := _months_later(day, AHEAD_MONTHS)) <= span["last"].date():
        if (day.year, day.month, day.day) > (span["first"].year, span["first"].month, span["first"].day):
            found.append(day)
        day = ahead
    return found


def replay(spark: SparkSession, base: str, day: date) -> tuple:
    """Fit on what was known at ``day``, rank the candidates of then, and see who ordered within three months."""
    then, now = TablesAsOf(spark, base, day), catalog(spark, base)
    train, candidates = model_features_geo_from(then), candidate_features_geo_from(then)
    counts = scalar_row(train.agg(F.count("*").alias("n"), F.coalesce(F.sum(F.col(LABEL).cast("long")), F.lit(0)).alias("positives")))
    bought = F.col("order_purchase_timestamp")
    ordered = (now.orders.where((bought >= F.lit(day).cast("timestamp_ntz")) & (bought < F.lit(_months_later(day, AHEAD_MONTHS)).cast("timestamp_ntz")))
               .join(now.customers, "customer_id").select(ID).distinct().withColumn("reordered", F.lit(1)))
    people = candidates.join(ordered, ID, "left").na.fill(0, ["reordered"])
    seen = scalar_row(people.agg(F.count("*").alias("n"), F.coalesce(F.sum("reordered"), F.lit(0)).alias("reordered")))
    metrics = (None, None, None)
    if 0 < counts["positives"] < counts["n"] and seen["n"]:
        design = fit_design(train)
        scored = predict(design, fit_penalised(design, train), people, [ID, "reordered"]).persist()
        row = score_metrics_from(scored, label="reordered").first()
        metrics = (row["roc_auc"], row["average_precision"], row["capture_top10_pct"])
        scored.unpersist()
    then.release()
    return (day, counts["n"], counts["positives"], seen["n"], seen["reordered"], *metrics)


def propensity_backtest(spark: SparkSession, base: str) -> DataFrame:
    """How well the model would have ranked people at each past quarter start."""
    with ThreadPoolExecutor(max_workers=PARALLEL_ORIGINS) as pool:
        rows = list(pool.map(lambda day: replay(spark, base, day), origins(catalog(spark, base))))
    return spark.createDataFrame(rows, "origin date, n_train bigint, train_positives bigint, n_scored bigint, n_reordered bigint, "
                                       "roc_auc double, average_precision double, capture_top10_pct double")
