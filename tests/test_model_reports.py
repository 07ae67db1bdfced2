"""Checks of the model's tables, each made to fail once, and results linked to their runs."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shoplens.plans import model_reports
from shoplens.plans.model_reports import CANDIDATE_TYPES, SCORE_TYPES, TRAINING_TYPES, results_with_runs, table_checks

ID = "customer_unique_id"


def _schema(types):
    return ", ".join(f"{c} {t}" for c, t in types.items())


@pytest.fixture(scope="module")
def tables(spark):
    """Thirty made-up persons whose tables pass every check."""
    def row(types, i):
        given = {ID: f"p{i:02d}", "customer_lat": 1.0, "seller_lat": 1.0, "seller_state": "SP", "delivery_time_days": 3.0}
        return tuple(given.get(c) for c in types)
    training = spark.createDataFrame([row(TRAINING_TYPES, i) for i in range(30)], _schema(TRAINING_TYPES))
    candidates = spark.createDataFrame([row(CANDIDATE_TYPES, i) for i in range(30)], _schema(CANDIDATE_TYPES))
    scores = spark.createDataFrame([(f"p{i:02d}", 0.9 - i // 2 / 50, i + 1, i // 3 + 1) for i in range(30)], _schema(SCORE_TYPES))
    return training, candidates, scores


def _failed(*tables):
    found = table_checks(*tables, rows_per_range=7)
    assert len(found) == 14
    return {name: n for name, n in found.items() if n}


def test_sound_tables_pass(tables):
    assert _failed(*tables) == {}


def test_each_check_can_fail(spark, tables):
    training, candidates, scores = tables
    p01, p29 = F.col(ID) == "p01", F.col(ID) == "p29"

    def changed(df, where, column, value):
        return df.withColumn(column, F.when(where, F.lit(value)).otherwise(F.col(column)).cast(df.schema[column].dataType))

    assert _failed(training.withColumn("extra", F.lit(1)).drop("num_items"), candidates, scores) == {"schema_training": 2}
    assert _failed(training, candidates.withColumn("review_score", F.lit(5.0)), scores) == {"schema_candidates": 1}
    for column in ("customer_lat", "seller_lat", "seller_state"):
        assert _failed(changed(training, p01 | p29, column, None), candidates, scores) == {f"coverage_{column}": 1}
    assert _failed(training, changed(candidates, p01, "delivery_time_days", -0.5), scores) == {"candidates_delivery_time": 1}
    assert _failed(training, candidates.where(~p29), scores) == {"scores_population": 1}
    assert _failed(training, candidates, changed(scores, p29, "repeat_probability", -0.1)) == {"scores_probability": 1}
    assert _failed(training, candidates, changed(scores, p29, "decile", 11)) == {"scores_decile": 1}
    assert _failed(training, candidates, changed(scores, p01, "decile", 2)) == {"scores_top_decile": 1}
    assert _failed(training, candidates, changed(scores, p29, "rank", 40)) == {"scores_rank": 1}
    assert _failed(training, candidates, changed(scores, p29, "repeat_probability", 0.89)) == {"scores_order": 1, "scores_top_decile": 1}
    assert _failed(training, candidates, changed(scores, p29, ID, "p28")) == {"scores_unique_person": 1, "scores_population": 1}
    assert _failed(training, candidates, scores.drop("rank")) == {"schema_scores": 1, "scores_rank": 30}


def test_order_check_counts_rows_above_any_smaller_rank(spark, tables):
    drawn = [(f"p{i}", (i * 37 % 101) / 101, i * 53 % 89) for i in range(300)]
    scores = spark.createDataFrame([(*r, 1) for r in drawn], _schema(SCORE_TYPES))
    want = sum(any(q < p and s < r for _, q, s in drawn) for _, p, r in drawn)
    assert table_checks(*tables[:2], scores, rows_per_range=10)["scores_order"] == want


def test_results_are_linked_by_run_and_by_model(spark):
    at = dt.datetime(2024, 12, 31, 23, 30, tzinfo=dt.timezone.utc)
    stamp = "run_tag string, run_at timestamp"
    hypotheses = spark.createDataFrame([("a", 1.5, "v1", at), ("b", None, "v2", at)], f"test string, statistic double, {stamp}")
    odds = spark.createDataFrame([("x", 2.0, "m", "v2", at), ("y", 0.5, "old", "v1", at), ("z", 1.0, None, "v1", at)],
                                 f"feature string, odds_ratio double, model string, {stamp}")
    metrics = spark.createDataFrame([("m", 0.7, 0.2, "v1", at)], f"model string, test_roc_auc double, test_average_precision double, {stamp}")
    got = {r.name: r for r in results_with_runs(hypotheses, odds, metrics).collect()}
    assert {name: r.test_roc_auc for name, r in got.items()} == {"a": 0.7, "b": None, "x": 0.7, "y": None, "z": None}
    assert {(r.run_date, r.year, r.month_name, r.quarter) for r in got.values()} == {(dt.date(2024, 12, 31), 2024, "December", "Qtr 4")}


def test_reports_on_the_models_own_tables(spark, sf001):
    checks = {r.check_name: r.violations for r in model_reports.model_table_checks(spark, sf001).collect()}
    assert {name: n for name, n in checks.items() if n and not name.startswith("coverage")} == {}
    report = model_reports.model_run_report(spark, sf001).collect()
    assert len({(r.result_kind, r.name) for r in report}) == len(report) > 20
    assert all(r.model and r.run_at for r in report) and sum(r.result_kind == "hypothesis" for r in report) == 3
