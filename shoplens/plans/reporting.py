"""Dashboard tables built from the statistics and model results, the run
log, and the two end-to-end jobs (dashboard refresh, modelling run)."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.plans import dashboard, propensity
from shoplens.plans.analysis import payment_type_chi_from, welch_from
from shoplens.plans.features import model_features_geo_from
from shoplens.plans.tables import catalog
from shoplens.session import output_root
from shoplens.sources.sinks import append_table, current_version, export, single_run

HYPOTHESIS_EXPORT = "repeat_purchase_hypothesis_tests"
HYPOTHESIS_SCHEMA = (
    "hypothesis string, test string, statistic_name string, statistic double, p_value double, "
    "dof double, effect_size_name string, effect_size double, significant_05 boolean, "
    "detail string")


def _hypothesis_row(hypothesis, test, stat_name, stat, p, dof, eff_name, eff, detail):
    sig = None if p is None else bool(p < 0.05)
    return (hypothesis, test, stat_name, stat, p, None if dof is None else float(dof),
            eff_name, eff, sig, detail)


def hypothesis_rows(spark: SparkSession, base: str) -> DataFrame:
    t = catalog(spark, base)
    g = model_features_geo_from(t)
    w = welch_from(g)
    c = payment_type_chi_from(g)
    lr = propensity.lr_test_from(t)
    rows = [
        _hypothesis_row("Review score differs: repeat vs one-time buyers", "Welch's t-test", "t",
                        w["t"], w["p_value"], None, "Cohen's d", w["cohens_d"],
                        f"mean repeat {w['mean_repeat']}, one-time {w['mean_one_time']}; "
                        f"n {w['n_repeat']} vs {w['n_one_time']}"),
        _hypothesis_row("Repeat-purchase rate differs by payment type",
                        "Chi-square test of independence", "chi2", c["chi2"], c["p_value"],
                        c["dof"], None, None, f"{c['levels']} payment types, n {c['n']}"),
        _hypothesis_row("Pairwise interactions of numeric features improve the model",
                        "Likelihood-ratio test", "LR", lr["lr"], lr["p_value"], lr["dof"], None,
                        None, f"deviance {lr['deviance_base']:.3f} -> {lr['deviance_full']:.3f}"),
    ]
    return spark.createDataFrame(rows, HYPOTHESIS_SCHEMA)


def hypothesis_tests_table(spark: SparkSession, base: str) -> DataFrame:
    """Welch, chi-square and likelihood-ratio results in one ten-column table; exported."""
    return export(hypothesis_rows(spark, base), HYPOTHESIS_EXPORT)


def verdict_text(p: F.Column, significant: F.Column) -> F.Column:
    """'p = 0.039 · significant'; below 0.0005 'p < 0.001'; NULL p 'p = n/a'."""
    shown = F.format_number(F.round(p.cast("decimal(38,18)"), 3), 3)
    value = (F.when(p.isNull(), F.lit("= n/a"))
             .when(p < 0.0005, F.lit("< 0.001"))
             .otherwise(F.concat(F.lit("= "), F.regexp_replace(shown, ",", ""))))
    word = F.when(p.isNotNull() & significant, "significant").otherwise("not significant")
    return F.concat(F.lit("p "), value, F.lit(" · "), word)


def hypothesis_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """One verdict line per hypothesis test, as the dashboard cards show it."""
    rows = hypothesis_rows(spark, base)
    return rows.select("test", verdict_text(F.col("p_value"), F.col("significant_05")).alias("verdict"))


RUN_LOG_SCHEMA = ("run_name string, params map<string,string>, metrics map<string,double>, "
                  "run_tag string, run_at timestamp")


def run_log(spark: SparkSession, base: str) -> DataFrame:
    """Append one record per model run (CV runs and the final fit) to the run log."""
    t = catalog(spark, base)
    cv = {r["model"]: r for r in propensity.cv_results(t)}
    inter = propensity.chosen_interactions(t)
    m = propensity.score_metrics_from(propensity.test_scores_from(t)).first()
    tag, run_at = propensity._run_stamp(spark)
    common = {"folds": str(propensity.FOLDS), "seed": str(propensity.SEED),
              "class_weight": "balanced", "C": "1.0"}
    rows = []
    for name in ("base", "interactions"):
        r = cv[name]
        rows.append((f"cv_{name}", {**common, "interaction_terms": str(name == "interactions")},
                     {k: float(v) for k, v in (("mean_train_ap", r["mean_train_ap"]),
                                               ("mean_val_ap", r["mean_val_ap"])) if v is not None},
                     tag, run_at))
    final_metrics = {k: float(m[k]) for k in ("roc_auc", "average_precision", "capture_top10_pct",
                                              "capture_top20_pct", "base_rate") if m[k] is not None}
    rows.append(("final_model", {**common, "interaction_terms": str(inter)}, final_metrics, tag, run_at))
    df = spark.createDataFrame(rows, RUN_LOG_SCHEMA.replace("run_at timestamp", "run_at timestamp_ntz"))
    df = df.withColumn("run_at", F.col("run_at").cast("timestamp"))
    append_table(df, "run_log", "model")
    return df


def propensity_model_job(spark: SparkSession, base: str) -> DataFrame:
    """The whole modelling run: tests, CV, fit, explain, evaluate, score, log.

    Returns one row per written dashboard table with its row count; every
    export is stamped with the same run tag and time.
    """
    steps = {
        "repeat_purchase_hypothesis_tests": hypothesis_tests_table,
        "repeat_purchase_odds_ratios": propensity.odds_ratio_table,
        "repeat_purchase_confidence_intervals": propensity.wald_intervals,
        "repeat_purchase_metric_confidence_intervals": propensity.bootstrap_metric_intervals,
        "repeat_purchase_model_metrics": propensity.model_metrics_row,
        "test_set_scores": propensity.test_set_scores,
        "scored_candidates": propensity.score_candidates,
    }
    # The steps share the split, the CV choice and the fitted models through
    # the catalog, which builds each of them once; the rest of each step is an
    # independent Spark job, so the steps are submitted side by side.
    with single_run(spark), ThreadPoolExecutor(max_workers=MODEL_JOB_PARALLELISM) as pool:
        futures = {name: pool.submit(step, spark, base) for name, step in steps.items()}
        outputs = {name: f.result() for name, f in futures.items()}
        run_log(spark, base)
    rows = [(name, df.count()) for name, df in outputs.items()]
    return spark.createDataFrame(rows, "table_name string, rows_written bigint")


EXPORT_PARALLELISM = 3
MODEL_JOB_PARALLELISM = 4

DASHBOARD_QUERIES = {
    "order_funnel": dashboard.order_funnel,
    "step_funnel": dashboard.step_funnel,
    "cohort_retention": dashboard.cohort_retention,
    "payment_by_state": dashboard.payment_by_state,
    "orders_by_month": dashboard.orders_by_month,
    "kpi_overview": dashboard.kpi_overview,
}


def dashboard_export(spark: SparkSession, base: str) -> DataFrame:
    """Refresh the dashboard: write each dashboard query as a table and one CSV file.

    The exports are independent Spark jobs over the shared cleaned tables and
    are submitted concurrently; the catalog builds each shared table once.
    """
    def run(item):
        name, query = item
        return name, export(query(spark, base), name).count()
    with single_run(spark), ThreadPoolExecutor(max_workers=EXPORT_PARALLELISM) as pool:
        rows = list(pool.map(run, DASHBOARD_QUERIES.items()))
    return spark.createDataFrame(rows, "export_name string, rows_written bigint")


COHORT_CSV_SCHEMA = ("cohort_month string, cohort_size bigint, customers_active_month_1 bigint, "
                     "retention_month_1_pct double, customers_active_month_2 bigint, "
                     "retention_month_2_pct double")


def read_cohort_export(spark: SparkSession, path: str) -> DataFrame:
    """Typed re-import of a cohort-retention CSV export, with BI date and label columns."""
    df = spark.read.option("header", True).schema(COHORT_CSV_SCHEMA).csv(path)
    date = F.to_date(F.concat(F.col("cohort_month"), F.lit("-01")))
    return df.select("cohort_month", date.alias("cohort_date"),
                     F.date_format(date, "MMM yy").alias("cohort_label"),
                     "cohort_size", "customers_active_month_1", "retention_month_1_pct",
                     "customers_active_month_2", "retention_month_2_pct")


def bi_csv_reimport(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """Re-import the cohort-retention CSV export with declared types for the BI layer.

    With no ``path`` the export is refreshed first.
    """
    if path is None:
        export(dashboard.cohort_retention(spark, base), "cohort_retention")
        path = current_version(spark, "cohort_retention", "exports")
    return read_cohort_export(spark, path)
