"""Hazard ratios and purchase forecasts against plain recomputations, and sellers across the date line."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from rawdata import EMPTY, customer, order, write_raw

from shoplens.operators.hazard import fit_hazard
from shoplens.operators.purchase_model import fit_purchases
from shoplens.plans.coverage import seller_coverage_map
from shoplens.plans.returning import customer_value_forecast, return_hazard_ratios


def test_hazard_fit_has_no_slope_left(spark):
    rng = np.random.default_rng(3)
    x = np.column_stack([rng.normal(size=(300, 2)), np.ones(300)])
    day = np.minimum(rng.exponential(20 * np.exp(-x[:, 0])), 30).astype(int)
    event = day < 30
    rows = [(int(d), bool(e), v.tolist()) for d, e, v in zip(day, event, x, strict=True)]
    data = spark.createDataFrame(rows, "day int, event boolean, x array<double>").repartition(5)
    w = fit_hazard(data.persist(), 3)
    weight = np.exp(x @ w)
    slope = w.copy()
    for i in np.flatnonzero(event):
        waiting = day >= day[i]
        slope -= x[i] - weight[waiting] @ x[waiting] / weight[waiting].sum()
    assert np.abs(slope).max() < 1e-5 and w[0] > 0.5
    assert fit_hazard(data.withColumn("event", F.lit(False)), 3).tolist() == [0, 0, 0]


def test_hazard_ratios_are_one_if_nobody_returned(spark):
    base = write_raw(spark, EMPTY | {"shop_orders": [order(f"o{i}", f"c{i}", f"2022-01-0{i} 10:00:00") for i in (1, 2, 3)],
                                     "shop_customers": [customer(f"c{i}", f"u{i}") for i in (1, 2, 3)]})
    assert {r.hazard_ratio for r in return_hazard_ratios(spark, base).collect()} == {1.0}
    assert customer_value_forecast(spark, base).count() == 0


@pytest.fixture(scope="module")
def histories():
    """People who buy at gamma-distributed rates and stop with a chance of 0.3 after each later purchase."""
    rng = np.random.default_rng(5)
    found = []
    for rate in rng.gamma(0.8, 1 / 60, size=3000):
        seen, day, later, last = int(rng.integers(1, 400)), 0.0, 0, 0
        while (day := day + rng.exponential(1 / rate)) < seen:
            later, last = later + 1, int(day)
            if rng.random() < 0.3:
                break
        found.append((later, last, seen))
    return found


def log_likelihood(histories, shape, scale, stop):
    total = 0.0
    for later, last, seen in histories:
        def wait(days):
            return math.exp(math.lgamma(shape + later) - math.lgamma(shape) + shape * math.log(scale) - (shape + later) * math.log(scale + days))
        total += math.log(wait(seen) if later == 0 else (1 - stop) ** (later - 1) * (stop * wait(last) + (1 - stop) * wait(seen)))
    return total


def test_purchase_fit_has_the_greatest_likelihood(spark, histories):
    alike = spark.createDataFrame(histories, "later long, last int, seen int").groupBy("later", "last", "seen").agg(F.count("*").alias("people"))
    model = fit_purchases(alike.persist())
    best = [model.shape, model.scale, model.stop]
    top = log_likelihood(histories, *best)
    for i in range(3):
        for factor in (0.9, 0.999, 1.001, 1.1):
            near = [v * factor if i == k else v for k, v in enumerate(best)]
            assert log_likelihood(histories, *near) < top
    assert math.isclose(model.stop, 0.3, abs_tol=0.05)

    # One history, summed over all rates that the person may have.
    later, last, seen, ahead = 3, 80, 200, 90
    rate = np.linspace(1e-6, 0.6, 400_000)
    prior = rate ** (model.shape - 1) * np.exp(-rate * model.scale) * rate**later
    still, stopped = (1 - model.stop) * np.exp(-rate * seen), model.stop * np.exp(-rate * last)
    active = (prior * still).sum() / (prior * (still + stopped)).sum()
    bought = (prior * still * (1 - np.exp(-rate * model.stop * ahead)) / model.stop).sum() / (prior * still).sum()
    row = spark.range(1).select(model.active(F.lit(later), F.lit(last), F.lit(seen)), model.purchases(F.lit(later), F.lit(seen), ahead)).first()
    assert math.isclose(row[0], active, rel_tol=1e-6) and math.isclose(row[1], bought, rel_tol=1e-6)


def test_forecast_covers_every_buyer_once(spark, sf001):
    rows = customer_value_forecast(spark, sf001).collect()
    assert len({r.customer_unique_id for r in rows}) == len(rows)
    assert all(0 <= r.active_chance <= 1 and r.expected_purchases >= 0 and r.expected_value >= 0 for r in rows)


def test_sellers_across_the_date_line_and_far_away(spark):
    base = write_raw(spark, EMPTY | {
        "geolocation": [(1, 0.0, 179.9, "a", "A"), (2, 0.0, -179.9, "b", "B"), (3, 0.0, 0.0, "c", "C"), (4, None, 3.0, "d", "D")],
        "sellers": [("s1", 2, "b", "B"), ("s2", 2, "b", "B"), ("s3", 4, "d", "D")]})
    found = {r.zip_code_prefix: r for r in seller_coverage_map(spark, base).collect()}
    degree = math.pi * 6371.0 / 180
    assert set(found) == {1, 2, 3} and [found[z].sellers_nearby for z in (1, 2, 3)] == [2, 2, 0]
    for prefix, km in ((1, 0.2 * degree), (2, 0.0), (3, 179.9 * degree)):
        assert math.isclose(found[prefix].nearest_seller_km, km, abs_tol=1e-6)
    alone = write_raw(spark, EMPTY | {"geolocation": [(1, 0.0, 0.0, "a", "A")]})
    assert [tuple(r) for r in seller_coverage_map(spark, alone).collect()] == [(1, 0, None, 0)]
