"""Model fits against closed-form numpy solutions on the same design."""

import math

import numpy as np
import pytest
from pyspark.ml.linalg import DenseVector
from shoplens.operators.logit import Logit
from shoplens.plans import propensity
from shoplens.plans.design import LABEL, fit_design
from shoplens.plans.tables import catalog


def _matrix(design, rows):
    data = design.features(rows, [LABEL]).collect()
    X = np.array([r.features.toArray() for r in data])
    y = np.array([r[LABEL] for r in data], dtype=float)
    return X, y


def _newton(X, y, w, lam_vec, iters=100):
    """argmin 1/2 sum(lam_j b_j^2) + sum w_i logloss_i with intercept (last column)."""
    Xi = np.hstack([X, np.ones((len(X), 1))])
    b = np.zeros(Xi.shape[1])
    for _ in range(iters):
        p = 1 / (1 + np.exp(-Xi @ b))
        g = Xi.T @ (w * (p - y)) + lam_vec * b
        H = (Xi * (w * p * (1 - p))[:, None]).T @ Xi + np.diag(lam_vec)
        step = np.linalg.solve(H, g)
        b -= step
        if np.max(np.abs(step)) < 1e-12:
            break
    return b, H


@pytest.fixture(scope="module")
def tables(spark, sf001):
    return catalog(spark, sf001)


def test_split_is_stratified_and_stable(spark, sf001, tables):
    split = propensity.train_test_split(spark, sf001)
    counts = {(r[LABEL], r.split): r["count"] for r in split.groupBy(LABEL, "split").count().collect()}
    for label in (0, 1):
        n = counts.get((label, "train"), 0) + counts.get((label, "test"), 0)
        assert abs(counts.get((label, "test"), 0) - 0.2 * n) <= 1
    again = propensity.split_from(tables).select("customer_unique_id", "split")
    assert split.exceptAll(again.select(split.columns[0], "split").join(
        split.select("customer_unique_id", LABEL), "customer_unique_id").select(*split.columns)).count() == 0


def test_models_read_stored_rows_of_a_side(tables):
    rows = propensity._rows(tables, "train")
    assert rows.inputFiles() and all("split_features" in f for f in rows.inputFiles())
    sides = sum(propensity._rows(tables, side).count() for side in ("train", "test"))
    assert sides == propensity._rows(tables, "all").count()


def test_penalised_fit_matches_newton(spark, sf001, tables):
    design, model = propensity.fitted_model(tables, False, "train")
    rows = propensity._rows(tables, "train")
    X, y = _matrix(design, rows)
    n = len(y)
    w = np.where(y == 1, n / (2 * y.sum()), n / (2 * (n - y.sum())))
    lam = np.ones(X.shape[1] + 1)
    lam[-1] = 0.0
    b, _ = _newton(X, y, w, lam)
    spark_b = np.append(model.coefficients.toArray(), model.intercept)
    assert np.max(np.abs(spark_b - b)) < 1e-4


def test_wald_intervals_solve_score_equations(spark, sf001, tables):
    out = {r.feature: r for r in propensity.wald_intervals(spark, sf001).collect()}
    design, _ = propensity.final_model_from(tables)
    wdesign = design.with_options(drop_reference=True)
    X, y = _matrix(wdesign, propensity._rows(tables, "train"))
    names = wdesign.names + ["intercept"]
    b = np.array([out[n].coef for n in names])
    Xi = np.hstack([X, np.ones((len(X), 1))])
    p = 1 / (1 + np.exp(-Xi @ b))
    grad = Xi.T @ (p - y)
    H = (Xi * (p * (1 - p))[:, None]).T @ Xi
    se = np.sqrt(np.clip(np.diag(np.linalg.pinv(H)), 0, None))
    assert np.max(np.abs(grad)) < 1e-3
    checked = 0
    for name, s_np in zip(names, se):
        r = out[name]
        if r.se < 10:  # well-identified; separated levels have huge, unstable errors
            assert math.isclose(r.se, s_np, rel_tol=1e-3)
            assert math.isclose(r.ci_low, r.coef - 1.959964 * r.se, rel_tol=1e-9)
            assert r.excludes_zero == (r.ci_low > 0 or r.ci_high < 0)
            checked += 1
    assert checked >= 11


def test_design_merges_rare_levels_and_keeps_none(spark):
    rows = [("A", "card", None)] * 995 + [("B", "card", "x")] * 5
    df = spark.createDataFrame(
        [(s, p, c, *([1.0] * 11), 0) for s, p, c in rows],
        "customer_state string, payment_type string, product_category string, " +
        ", ".join(f"{f} double" for f in
                  ["num_items", "items_price", "freight_value", "payment_value", "payment_installments",
                   "review_score", "delivery_time_days", "delivery_delay_days",
                   "customer_seller_distance_km", "same_state", "seller_state_seller_count"]) +
        ", repeat_purchase int")
    d = fit_design(df)
    assert d.levels["customer_state"] == ["A"] and d.infrequent["customer_state"] == ["B"]
    assert d.levels["product_category"] == ["None"]
    assert "cat__customer_state_infrequent" in d.names
    assert all(d.stds[f] == 1.0 for f in d.stds)


def test_interaction_test_is_consistent(spark, sf001):
    r = propensity.interaction_lr_test(spark, sf001).first()
    assert r.dof == 55 and r.lr >= -1e-6 and 0 <= r.p_value <= 1
    assert math.isclose(r.lr, r.deviance_base - r.deviance_full, rel_tol=1e-9)


def test_cv_and_metrics_row(spark, sf001):
    cv = {r.model: r for r in propensity.cv_average_precision(spark, sf001).collect()}
    assert set(cv) == {"base", "interactions"}
    assert sum(r.chosen for r in cv.values()) == 1
    assert all(0 <= r.mean_val_ap <= 1 and 0 <= r.mean_train_ap <= 1 for r in cv.values())
    m = propensity.model_metrics_row(spark, sf001).first()
    assert m.n_train + m.n_test == propensity.train_test_split(spark, sf001).count()


def test_scored_candidates_invariants(spark, sf001):
    scored = propensity.score_candidates(spark, sf001)
    rows = sorted(scored.collect(), key=lambda r: r["rank"])
    n = len(rows)
    assert [r["rank"] for r in rows] == list(range(1, n + 1))
    assert all(0 <= r.repeat_probability <= 1 for r in rows)
    assert all(rows[i].repeat_probability >= rows[i + 1].repeat_probability for i in range(n - 1))
    assert all(r.decile == (r["rank"] - 1) * 10 // n + 1 for r in rows)
    cands = {r[0] for r in propensity.candidate_features_geo_from(catalog(spark, sf001))
             .select("customer_unique_id").collect()}
    assert {r.customer_unique_id for r in rows} == cands


def test_odds_table_and_labels(spark, sf001):
    odds = propensity.odds_ratio_table(spark, sf001).collect()
    assert all(not r.feature.startswith(("num__", "cat__")) for r in odds)
    assert all(math.isclose(r.odds_ratio, math.exp(r.coef)) for r in odds)
    top = propensity.odds_ratio_top_bottom(spark, sf001).collect()
    assert all(r["rank"] <= 5 for r in top)
    names = {r.feature: r for r in propensity.feature_display_names(spark, sf001).collect()}
    if "customer_seller_distance_km" in names:
        assert names["customer_seller_distance_km"].display_name == "Customer Seller Distance Km"
        assert names["customer_seller_distance_km"].feature_type == "numeric"


def test_compact_rows_hold_the_whole_design(spark, sf001, tables):
    rows = propensity._rows(tables, "train").limit(500).persist()
    base = fit_design(rows, True)
    for design in (base, base.with_options(drop_reference=True), base.numeric_only(), base.with_options(interactions=False)):
        data = design.features(rows.withColumn("x", design.compact()), ["x"]).collect()
        assert len(data[0].x) < len(design.names) or not design.interactions
        assert np.allclose(design.expand(np.array([r.x for r in data])), np.array([r.features.toArray() for r in data]), rtol=1e-12)


def test_candidate_decile_summary_matches_scored_rows(spark, sf001):
    scored = propensity.score_candidates(spark, sf001).toPandas()
    summary = {r.decile: r for r in propensity.candidate_decile_summary(spark, sf001).collect()}
    by = scored.groupby("decile")["repeat_probability"]
    assert set(summary) == set(by.groups)
    total = scored["repeat_probability"].sum()
    running = 0.0
    for d in sorted(summary):
        r, probs = summary[d], by.get_group(d)
        running += probs.sum()
        assert r.persons == len(probs)
        assert math.isclose(r.share_of_persons_pct, len(probs) * 100.0 / len(scored))
        assert math.isclose(r.mean_probability, probs.mean(), rel_tol=1e-9)
        assert r.min_probability == probs.min() and r.max_probability == probs.max()
        assert math.isclose(r.expected_repeat_buyers, probs.sum(), rel_tol=1e-9)
        assert math.isclose(r.cumulative_expected_share_pct, running * 100.0 / total, rel_tol=1e-9)


def test_equal_rows_get_equal_log_odds(spark):
    draw = np.random.default_rng(3)
    model = Logit(DenseVector(draw.normal(size=23)), 0.25, 0.0, np.zeros((24, 24)))
    kinds = draw.normal(size=(7, 23))
    rows = spark.createDataFrame([(i, kinds[i % 7].tolist()) for i in range(500)], "id long, x array<double>").repartition(9)
    found = {r.id: r.log_odds for r in model.log_odds(rows).collect()}
    assert len(found) == 500 and len(set(found.values())) == 7
    assert np.allclose([found[i] for i in range(7)], kinds @ model.coefficients.toArray() + 0.25)
