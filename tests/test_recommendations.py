"""Recommendations whose sums are spread over many blocks and slices (made-up shop)."""

import numpy as np
import pytest
from rawdata import customer, order, write_raw

from shoplens.plans.recommendations import product_recommendations


def test_a_bestseller_split_over_blocks_and_slices(spark):
    rng = np.random.default_rng(2)
    owned = [{0} | set(rng.choice(np.arange(1, 40), rng.integers(0, 5), replace=False).tolist()) for _ in range(60)]
    base = write_raw(spark, {
        "shop_orders": [order(f"o{i}", f"c{i}", "2022-01-01 00:00:00") for i in range(60)],
        "shop_customers": [customer(f"c{i}", f"p{i:02d}") for i in range(60)],
        "order_items": [(f"o{i}", n, f"q{q:02d}", "s", "2022-01-02 00:00:00", 1.0, 1.0) for i, have in enumerate(owned) for n, q in enumerate(have)],
        "products": [(f"q{q:02d}", "toys", 1, 1) for q in range(40)]})
    has = np.array([[q in have for q in range(40)] for have in owned], float)
    both = has.T @ has
    similar = both / np.sqrt(np.maximum(np.outer(np.diag(both), np.diag(both)), 1))
    np.fill_diagonal(similar, 0)
    scores = np.where(has > 0, 0, has @ similar)
    expected = {}
    for i, row in enumerate(scores):
        best = sorted((q for q in range(40) if row[q] > 0), key=lambda q: (-round(row[q], 9), q))[:5]
        expected |= {(f"p{i:02d}", rank): (f"q{q:02d}", pytest.approx(row[q])) for rank, q in enumerate(best, 1)}
    found = product_recommendations(spark, base, baskets_per_block=10, pairs_per_slice=100).collect()
    assert {(r.customer_unique_id, r["rank"]): (r.product_id, r.score) for r in found} == expected
