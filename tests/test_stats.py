"""Statistics queries against numpy/pandas recomputations on the same rows."""

import math

import numpy as np
import pandas as pd
import pytest

from shoplens.functions.distributions import t_two_sided
from shoplens.plans import analysis, dashboard
from shoplens.plans.features import model_features_geo_from
from shoplens.plans.tables import catalog


@pytest.fixture(scope="module")
def geo(spark, sf001):
    return model_features_geo_from(catalog(spark, sf001)).toPandas()


def test_welch(spark, sf001, geo):
    r = analysis.review_score_welch_test(spark, sf001).first()
    a = geo.loc[geo.repeat_purchase == 1, "review_score"].dropna().astype(float)
    b = geo.loc[geo.repeat_purchase == 0, "review_score"].dropna().astype(float)
    se = math.sqrt(a.var() / len(a) + b.var() / len(b))
    t = (a.mean() - b.mean()) / se
    dof = se ** 4 / ((a.var() / len(a)) ** 2 / (len(a) - 1) + (b.var() / len(b)) ** 2 / (len(b) - 1))
    assert math.isclose(r.t, t, rel_tol=1e-9) and math.isclose(r.dof, dof, rel_tol=1e-9)
    assert math.isclose(r.p_value, t_two_sided(t, dof), rel_tol=1e-9)
    pooled = ((len(a) - 1) * a.var() + (len(b) - 1) * b.var()) / (len(a) + len(b) - 2)
    assert math.isclose(r.cohens_d, (a.mean() - b.mean()) / math.sqrt(pooled), rel_tol=1e-9)


def test_chi_square_payment_type(spark, sf001, geo):
    r = analysis.payment_type_chi_square(spark, sf001).first()
    tab = pd.crosstab(geo.payment_type.dropna(), geo.loc[geo.payment_type.notna(), "repeat_purchase"]).values
    e = tab.sum(1, keepdims=True) * tab.sum(0, keepdims=True) / tab.sum()
    assert math.isclose(r.chi2, ((tab - e) ** 2 / e).sum(), rel_tol=1e-9)
    assert r.dof == (tab.shape[0] - 1) * (tab.shape[1] - 1)


def test_point_biserial_and_pearson(spark, sf001, geo):
    pb = {r.feature: r for r in analysis.point_biserial_ranking(spark, sf001).collect()}
    for f in analysis.NUMERIC_FEATURES:
        sub = geo[[f, "repeat_purchase"]].dropna().astype(float)
        r = np.corrcoef(sub[f], sub.repeat_purchase)[0, 1]
        assert pb[f].n == len(sub) and math.isclose(pb[f].r, r, rel_tol=1e-7, abs_tol=1e-12)
    assert sorted(x["rank"] for x in pb.values()) == list(range(1, 12))
    pm = analysis.geo_pearson_matrix(spark, sf001).collect()
    assert len(pm) == 24


def test_spearman_with_average_ranks(spark, sf001, geo):
    out = {(r.feature_a, r.feature_b): r for r in analysis.spearman_correlations(spark, sf001).collect()}
    sub = geo[["review_score", "delivery_delay_days"]].dropna().astype(float)
    rho = sub.rank().corr().iloc[0, 1]
    got = out[("review_score", "delivery_delay_days")]
    assert got.n == len(sub) and math.isclose(got.rho, rho, rel_tol=1e-9)
    assert out[("review_score", "review_score")].rho == 1.0


def test_vif(spark, sf001, geo):
    got = {r.feature: r.vif for r in analysis.vif_check(spark, sf001).collect()}
    cols = analysis.DELIVERY_TRIO
    df = geo[cols].astype(float).copy()
    df["review_score"] = df["review_score"].fillna(df["review_score"].median())
    df = df.dropna()
    for c in cols:
        others = df[[x for x in cols if x != c]].values
        X = np.hstack([others, np.ones((len(df), 1))])
        beta, *_ = np.linalg.lstsq(X, df[c].values, rcond=None)
        r2 = 1 - ((df[c].values - X @ beta) ** 2).sum() / ((df[c] - df[c].mean()) ** 2).sum()
        assert math.isclose(got[c], 1 / (1 - r2), rel_tol=1e-7)


def test_describe_histogram_box_tail(spark, sf001, geo):
    x = geo.customer_seller_distance_km.dropna().values
    d = analysis.distance_describe(spark, sf001).first()
    assert d["count"] == len(x)
    assert np.allclose([d.p05, d.p50, d.p99], np.percentile(x, [5, 50, 99]))
    assert math.isclose(d.std, x.std(ddof=1), rel_tol=1e-9)
    h = analysis.feature_histogram(spark, sf001).orderBy("bin").collect()
    counts, _ = np.histogram(x, bins=60, range=(x.min(), x.max()))
    assert [r["count"] for r in h] == list(counts)
    box = {r.repeat_purchase: r for r in analysis.box_stats_by_label(spark, sf001).collect()}
    for lab, r in box.items():
        v = geo.loc[geo.repeat_purchase == lab, "customer_seller_distance_km"].dropna().values
        q1, q3 = np.percentile(v, [25, 75])
        lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
        assert math.isclose(r.q1, q1) and r.outliers == ((v < lo) | (v > hi)).sum()
        assert r.whisker_high == v[v <= hi].max()
    tail = {r.feature: r for r in analysis.tail_check_p99(spark, sf001).collect()}
    v = geo.items_price.dropna().values
    p99 = np.percentile(v, 99)
    assert math.isclose(tail["items_price"].p99, p99) and tail["items_price"].rows_beyond == (v > 3 * p99).sum()


def test_rates_and_balance(spark, sf001, geo):
    cb = {r.value: r for r in analysis.class_balance(spark, sf001).collect()}
    assert cb["1"]["count"] == (geo.repeat_purchase == 1).sum()
    lv = analysis.repeat_rate_by_level(spark, sf001).collect()
    assert [r["count"] for r in lv] == sorted([r["count"] for r in lv], reverse=True)
    top = analysis.top_categories_repeat_rate(spark, sf001).collect()
    assert len(top) <= 10
    miss = {r.column_name: r for r in analysis.feature_missingness(spark, sf001).collect()}
    assert len(miss) == 21


def test_checks_pass_on_clean_data(spark, sf001):
    assert all(r.passed for r in analysis.null_pattern_consistency(spark, sf001).collect())
    dom = {r.check_name: r for r in analysis.feature_domain_checks(spark, sf001).collect()}
    assert dom["disjoint_populations"].passed and dom["review_gate"].passed
    cw = {r.population: r for r in analysis.cutoff_window_checks(spark, sf001).collect()}
    assert cw["training"].passed and cw["candidates"].passed


def test_approximate_queries_within_bounds(spark, sf001):
    t = catalog(spark, sf001)
    exact = {r.month: r for r in dashboard.orders_by_month(spark, sf001).collect()}
    buyers = analysis.approx_monthly_buyers(spark, sf001).collect()
    people = (t.orders.where("order_purchase_timestamp is not null")
              .join(t.customers, "customer_id")
              .selectExpr("date_format(order_purchase_timestamp, 'yyyy-MM') m", "customer_unique_id")
              .distinct().groupBy("m").count().collect())
    truth = {r.m: r["count"] for r in people}
    for r in buyers:
        assert r.orders == exact[r.month].order_count
        assert abs(r.buyers_approx - truth[r.month]) <= max(50, 0.05 * truth[r.month])
    pct = analysis.approx_delivery_percentiles(spark, sf001).collect()
    assert all(r.p50 <= r.p90 <= r.p99 for r in pct if r.n > 0)
