"""Can the model's tables be trusted, and which run does each result belong to?"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.functions.columns import int_div
from shoplens.operators.ordering import ROWS_PER_RANGE
from shoplens.operators.scalars import scalar_row
from shoplens.plans.dashboard import calendar_labels
from shoplens.plans.features import CANDIDATE_COLUMNS, repeat_purchase_features, scoring_candidates
from shoplens.plans.propensity import (ID, METRICS_EXPORT, ODDS_EXPORT, model_metrics_row, odds_ratio_table,
                                       score_candidates)
from shoplens.plans.reporting import HYPOTHESIS_EXPORT, hypothesis_tests_table
from shoplens.sources.sinks import current_version, single_run

TRAINING_TYPES = {
    "customer_unique_id": "string", "customer_state": "string", "first_order_date": "timestamp_ntz",
    "num_items": "bigint", "items_price": "double", "freight_value": "double", "product_category": "string",
    "payment_value": "double", "payment_installments": "int", "payment_type": "string", "review_score": "int",
    "review_delay_days": "double", "delivery_time_days": "double", "delivery_delay_days": "double",
    "customer_lat": "double", "customer_lng": "double", "seller_state": "string", "seller_lat": "double",
    "seller_lng": "double", "seller_state_seller_count": "bigint", "repeat_purchase": "int",
}
CANDIDATE_TYPES = {c: TRAINING_TYPES[c] for c in CANDIDATE_COLUMNS}
SCORE_TYPES = {"customer_unique_id": "string", "repeat_probability": "double", "rank": "bigint", "decile": "int"}
MOSTLY_KNOWN = ["customer_lat", "seller_lat", "seller_state"]
LEAST_COVERAGE = 0.95


def _schema_faults(df: DataFrame, types: dict[str, str]) -> int:
    """Columns that are missing, extra or of another type."""
    found = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    return sum(types.get(c) != found.get(c) for c in types.keys() | found.keys())


def _as_declared(df: DataFrame, types: dict[str, str]) -> DataFrame:
    """The declared columns; one that is missing or unreadable is NULL, so all other checks can run."""
    return df.select(*[(F.col(c).try_cast(t) if c in df.columns else F.lit(None).cast(t)).alias(c)
                       for c, t in types.items()])


def _out_of_order(scores: DataFrame, rows_per_range: int) -> DataFrame:
    """One row: how many rows have a higher probability than some row of smaller rank.

    Only the lowest probability of each rank is put in order, in ranges of
    ranks; the ranges before one count with their lowest probability.
    """
    p = F.col("repeat_probability")
    lowest = (scores.where("rank is not null").groupBy("rank").agg(F.min(p).alias("lowest"))
              .withColumn("range", F.floor(F.col("rank") / rows_per_range)))
    smaller = Window.rowsBetween(Window.unboundedPreceding, -1)
    ranges = lowest.groupBy("range").agg(F.min("lowest").alias("lowest")).select(
        "range", F.min("lowest").over(smaller.orderBy("range")).alias("before"))
    seen = lowest.join(ranges, "range").select(
        "rank", F.least("before", F.min("lowest").over(smaller.partitionBy("range").orderBy("rank"))).alias("seen"))
    return scores.join(seen, "rank").agg(F.count_if(p > F.col("seen")).alias("scores_order"))


def table_checks(training: DataFrame, candidates: DataFrame, scores: DataFrame,
                 rows_per_range: int = ROWS_PER_RANGE) -> dict[str, int]:
    """Violations per check of the two feature tables and the scored candidates."""
    found = {"schema_training": _schema_faults(training, TRAINING_TYPES),
             "schema_candidates": _schema_faults(candidates, CANDIDATE_TYPES),
             "schema_scores": _schema_faults(scores, SCORE_TYPES)}
    training, candidates, scores = (_as_declared(df, types) for df, types in [
        (training, TRAINING_TYPES), (candidates, CANDIDATE_TYPES), (scores, SCORE_TYPES)])
    covered = scalar_row(training.agg(F.count(F.lit(1)).alias("rows"), *[F.count(c).alias(c) for c in MOSTLY_KNOWN]))
    found |= {f"coverage_{c}": int(covered[c] <= LEAST_COVERAGE * covered["rows"]) for c in MOSTLY_KNOWN}
    found |= scalar_row(candidates.agg(F.count_if(F.col("delivery_time_days") < 0).alias("candidates_delivery_time")))

    people = (scores.select(ID, F.lit(1).alias("scored"), F.lit(0).alias("waiting"))
              .unionAll(candidates.select(ID, F.lit(0), F.lit(1)))
              .groupBy(ID).agg(F.sum("scored").alias("scored"), F.sum("waiting").alias("waiting")))
    found |= scalar_row(people.agg(
        F.count_if(F.col("scored") > 1).alias("scores_unique_person"),
        F.count_if((F.col("scored") > 0) != (F.col("waiting") > 0)).alias("scores_population")))

    p, decile = F.col("repeat_probability"), F.col("decile")
    seen = scalar_row(scores.agg(F.count(F.lit(1)).alias("rows"), F.min(F.when(decile == 1, p)).alias("top")))
    found |= scalar_row(scores.agg(
        F.count_if(p.isNull() | ~p.between(0, 1)).alias("scores_probability"),
        F.count_if(decile.isNull() | ~decile.between(1, 10)).alias("scores_decile"),
        F.count_if(~decile.eqNullSafe(1) & (p > F.lit(seen["top"]).cast("double"))).alias("scores_top_decile")))
    # Ranks are 1..n exactly if n different ones lie between 1 and n.
    ranks = scores.where(F.col("rank").between(1, seen["rows"])).select("rank").distinct().count()
    return found | {"scores_rank": seen["rows"] - ranks} | scalar_row(_out_of_order(scores, rows_per_range))


def model_table_checks(spark: SparkSession, base: str) -> DataFrame:
    """Schema, coverage and ranking checks of the model's tables; a failed check is a row, not an error."""
    found = table_checks(repeat_purchase_features(spark, base), scoring_candidates(spark, base), score_candidates(spark, base))
    return spark.createDataFrame([(name, n, n == 0) for name, n in found.items()],
                                 "check_name string, violations bigint, passed boolean")


STAMP = ", model string, run_tag string, run_at timestamp"
REPORTED = {
    HYPOTHESIS_EXPORT: (hypothesis_tests_table, "test string, statistic double"),
    ODDS_EXPORT: (odds_ratio_table, "feature string, odds_ratio double"),
    METRICS_EXPORT: (model_metrics_row, "test_roc_auc double, test_average_precision double"),
}


def results_with_runs(hypotheses: DataFrame, odds: DataFrame, metrics: DataFrame) -> DataFrame:
    """Every result once, with the metrics of its run (hypotheses) or its model (odds ratios).

    The calendar columns come from the result's own time, so they don't depend
    on the days that a calendar table covers.
    """
    figures = ["model", "test_roc_auc", "test_average_precision"]
    stamp = ["run_tag", "run_at"]
    by_run = metrics.select("run_tag", *figures).dropDuplicates(["run_tag"])
    by_model = metrics.select(*figures).dropDuplicates(["model"])
    tests = hypotheses.select(F.lit("hypothesis").alias("result_kind"), F.col("test").alias("name"),
                              F.col("statistic").alias("value"), *stamp).join(by_run, "run_tag", "left")
    ratios = odds.select(F.lit("odds_ratio").alias("result_kind"), F.col("feature").alias("name"),
                         F.col("odds_ratio").alias("value"), F.col("model").alias("fitted"), *stamp)
    ratios = ratios.join(by_model, F.col("fitted") == F.col("model"), "left").drop("fitted")
    utc_day = F.date_from_unix_date(int_div(F.unix_seconds("run_at"), F.lit(86400)).cast("int"))
    labels = calendar_labels("run_date")
    return (tests.unionByName(ratios).withColumn("run_date", utc_day)
            .select("result_kind", "name", "value", *figures, *stamp, "run_date",
                    *[labels[c].alias(c) for c in ("year", "month_name", "quarter")]))


def model_run_report(spark: SparkSession, base: str) -> DataFrame:
    """Hypothesis results and odds ratios of the last exports, linked to their model run and date.

    Exports that don't exist yet are made first, as one run.
    """
    missing = [make for name, (make, _) in REPORTED.items() if current_version(spark, name, "dashboard") is None]
    if missing:
        with single_run(spark):
            for make, _ in REPORTED.values():
                make(spark, base)
    return results_with_runs(*[spark.read.schema(columns + STAMP).parquet(current_version(spark, name, "dashboard"))
                               for name, (_, columns) in REPORTED.items()])
