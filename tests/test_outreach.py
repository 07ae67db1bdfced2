"""Calibration, explanations, the outreach list, drift and the backtest against plain recomputations."""

import datetime as dt
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from rawdata import customer, order, write_raw

from shoplens.functions.columns import display_name
from shoplens.operators.isotonic import isotonic_blocks, on_curve
from shoplens.operators.logit import fit_logit
from shoplens.plans import analysis, backtest, customers, outreach, propensity
from shoplens.plans.features import candidate_features_geo_from, model_features_geo_from
from shoplens.plans.tables import catalog

ID = "customer_unique_id"


def test_isotonic_curve_is_the_best_one(spark):
    draw = random.Random(4)
    rows = [(score := draw.randrange(60) / 60, int(draw.random() < score / 2)) for _ in range(500)]
    scored = spark.createDataFrame(rows, "p double, y int").repartition(7)
    blocks = isotonic_blocks(scored, "p", "y")
    scores = sorted({p for p, _ in rows})

    def mean(low, high):
        labels = [y for p, y in rows if low <= p <= high]
        return sum(labels) / len(labels)

    for r in on_curve(scored, blocks, "p", "value").distinct().collect():
        best = max(min(mean(low, high) for high in scores if high >= r.p) for low in scores if low <= r.p)
        assert math.isclose(r.value, best)
    assert math.isclose(on_curve(scored, blocks, "p", "value").agg(F.avg("value")).first()[0], np.mean([y for _, y in rows]))
    ends = spark.createDataFrame([(-1.0,), (2.0,), (None,)], "p double")
    assert [r.value for r in on_curve(ends, blocks, "p", "value").collect()] == [blocks[0][3] / blocks[0][2], blocks[-1][3] / blocks[-1][2], None]


def test_singular_design_keeps_the_errors_it_can_tell(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(400, 2))
    y = (rng.random(400) < 1 / (1 + np.exp(-x[:, 0]))).astype(float)
    rows = [([float(a), float(b), float(b)], float(label), 1.0) for (a, b), label in zip(x, y, strict=True)]
    fit = fit_logit(spark.createDataFrame(rows, "x array<double>, y double, w double").persist(), 3)
    full = np.column_stack([x, np.ones(400)])
    b = np.array([fit.coefficients[0], fit.coefficients[1] + fit.coefficients[2], fit.intercept])
    p = 1 / (1 + np.exp(-full @ b))
    assert np.abs(full.T @ (p - y)).max() < 1e-6
    errors = fit.standard_errors()
    expected = np.sqrt(np.diag(np.linalg.inv((full * (p * (1 - p))[:, None]).T @ full)))
    assert errors[1] is None and errors[2] is None
    assert math.isclose(errors[0], expected[0], rel_tol=1e-4) and math.isclose(errors[3], expected[2], rel_tol=1e-4)


def test_contributions_add_up_to_the_log_odds(spark, sf001):
    scores = {r[ID]: r.repeat_probability for r in propensity.score_candidates(spark, sf001).collect()}
    people = {}
    for r in outreach.candidate_score_explanations(spark, sf001).collect():
        people.setdefault(r[ID], []).append(r)
    assert set(people) == set(scores)
    for person, rows in people.items():
        assert len({r.feature for r in rows}) == 14 and sorted(r.reason_rank for r in rows) == list(range(1, 15))
        assert math.isclose(rows[0].baseline + sum(r.contribution for r in rows), math.log(scores[person] / (1 - scores[person])), abs_tol=1e-9)
        ordered = sorted(rows, key=lambda r: r.reason_rank)
        assert all(a.contribution >= b.contribution for a, b in zip(ordered, ordered[1:], strict=False))


def test_outreach_list(spark, sf001):
    scored = propensity.score_candidates(spark, sf001).count()
    rows = sorted(outreach.outreach_list_job(spark, sf001).collect(), key=lambda r: r["rank"])
    assert [r["rank"] for r in rows] == list(range(1, scored // 5 + 1))
    chances = [r.expected_probability for r in rows]
    assert all(0 <= c <= 1 for c in chances) and chances == sorted(chances, reverse=True)
    assert all(r.main_reason for r in rows)


def test_drift_against_numpy(spark, sf001):
    t = catalog(spark, sf001)
    sides = [df.toPandas() for df in (model_features_geo_from(t), candidate_features_geo_from(t))]
    found = {r.feature: r for r in analysis.training_candidate_drift(spark, sf001).collect()}
    assert len(found) == 14 and sorted(r.drift_rank for r in found.values()) == list(range(1, 15))
    for feature, r in found.items():
        one, other = (side[feature].dropna() for side in sides)
        if feature in analysis.NUMERIC_FEATURES:
            one, other = one.astype(float), other.astype(float)
            gaps = [abs((one <= x).mean() - (other <= x).mean()) for x in {*one, *other}]
            assert math.isclose(r.drift, max(gaps), abs_tol=1e-9)
        else:
            gap = one.value_counts(normalize=True).sub(other.value_counts(normalize=True), fill_value=0).abs().sum() / 2
            assert math.isclose(r.drift, gap, abs_tol=1e-9)
        assert math.isclose(r.train_null_share, sides[0][feature].isna().mean(), abs_tol=1e-9)


def test_backtest_knows_only_the_past(spark):
    late = "2022-03-01 00:00:00"
    base = write_raw(spark, {
        "shop_orders": [order("a", "c1", "2022-01-05 10:00:00", loaded="2022-01-06 00:00:00"), order("a", "c1", "2022-01-05 10:00:00", loaded="2022-05-06 00:00:00"),
                        order("b", "c2", late, loaded="2022-04-01 00:00:00"), order("z", "c3", "2022-07-01 00:00:00", loaded="2022-07-02 00:00:00")],
        "shop_customers": [customer("c1", "p1"), customer("c2", "p2"), customer("c3", "p1")]})
    day = dt.date(2022, 4, 1)
    known = backtest.TablesAsOf(spark, base, day).raw("shop_orders").collect()
    assert [(r.order_id, r.loaded_at.month) for r in known] == [("a", 1)]
    assert backtest.origins(catalog(spark, base)) == [day]


def test_states_that_return_are_new_versions(spark):
    rows = [order("a", "c", "2022-01-01 00:00:00", delivered=None, status=status, loaded=f"2022-01-0{day} 00:00:00")
            for day, status in [(4, "shipped"), (1, "created"), (2, "shipped"), (2, "approved"), (3, "created"), (4, "shipped")]]
    raw = catalog(spark, write_raw(spark, {"shop_orders": rows})).raw("shop_orders")
    got = sorted(customers.status_versions(raw).collect(), key=lambda r: r.version)
    assert [(r.order_status, r.valid_from.day, r.valid_to and r.valid_to.day, r.is_current) for r in got] == [
        ("created", 1, 2, False), ("shipped", 2, 3, False), ("created", 3, 4, False), ("shipped", 4, None, True)]


@pytest.mark.parametrize(("name", "label"), [("num_items items_price", "Num Items Items Price"), ("sport__outdoor", "Sport Outdoor")])
def test_display_names_split_at_blanks(spark, name, label):
    assert spark.range(1).select(display_name(F.lit(name))).first()[0] == label


def test_drivers_chart(spark, sf001):
    odds = {r.feature: r.odds_ratio for r in propensity.odds_ratio_table(spark, sf001).collect()}
    everything = propensity.odds_ratio_chart(spark, sf001, n=999).collect()
    assert sum(r.features for r in everything) == len(odds)
    states = [v for f, v in odds.items() if f.startswith("customer_state_")]
    chart = propensity.odds_ratio_chart(spark, sf001, "Customer state", 1).collect()
    assert {round(r.avg_odds_ratio, 9) for r in chart} <= {round(v, 9) for v in states} and 1 <= len(chart) <= 2
