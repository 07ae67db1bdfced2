"""Weekly demand forecasts: what they may know and how well they do."""

import datetime as dt
from collections import defaultdict

from compare import duck
from rawdata import EMPTY, customer, order, write_raw

from shoplens.plans.demand import WEEKS, category_demand_forecast
from shoplens.sources.clean import CLEAN_TABLES_SQL

MONDAY = dt.date(2022, 1, 3)


def shop(spark, lines_per_week):
    """Made-up extracts with the given number of toy lines in each week."""
    orders, items = [], []
    for week, lines in enumerate(lines_per_week):
        oid = f"o{week}"
        orders.append(order(oid, f"c{week}", f"{MONDAY + dt.timedelta(7 * week)} 10:00:00"))
        items += [(oid, i + 1, "p", "s", "2022-01-05 00:00:00", 5.0, 1.0) for i in range(lines)]
    people = [customer(f"c{week}", f"u{week}") for week in range(len(lines_per_week))]
    return write_raw(spark, EMPTY | {"shop_orders": orders, "shop_customers": people, "order_items": items, "products": [("p", "toys", 1, 100)]})


def test_past_forecasts_know_only_earlier_weeks(spark):
    early = [9, 3, 4, 2, 3, 5, 4, 3, 4, 2, 3, 4]
    one, other = (category_demand_forecast(spark, shop(spark, [*early, *late, 9])).orderBy("week_start").collect()
                  for late in ([3] * WEEKS, [0, 8] * (WEEKS // 2)))
    assert [r.actual for r in one] == [3] * WEEKS + [None] * WEEKS
    assert [r.actual for r in other] == [0, 8] * (WEEKS // 2) + [None] * WEEKS
    assert [r.forecast for r in one[:WEEKS]] == [r.forecast for r in other[:WEEKS]]
    assert one[-1].forecast != other[-1].forecast
    assert one[0].week_start == MONDAY + dt.timedelta(7 * len(early)) and one[-1].week_start == one[0].week_start + dt.timedelta(7 * 15)


def test_too_few_weeks_give_no_rows(spark):
    assert category_demand_forecast(spark, shop(spark, [1] * (2 * WEEKS + 2))).count() == 0
    assert category_demand_forecast(spark, shop(spark, [1] * (2 * WEEKS + 3))).count() == 2 * WEEKS
    assert category_demand_forecast(spark, write_raw(spark, EMPTY)).count() == 0


def test_better_than_repeating_the_last_week(spark, sf001):
    rows = category_demand_forecast(spark, sf001).collect()
    assert all(r.forecast >= 0 for r in rows)
    actual = defaultdict(dict)
    for r in rows:
        if r.actual is not None:
            actual[r.product_category][r.week_start] = (r.actual, r.forecast)
    start = min(w for weeks in actual.values() for w in weeks)
    last = last_week(sf001, start - dt.timedelta(7))
    ours = sum((n - f) ** 2 for weeks in actual.values() for n, f in weeks.values())
    repeated = sum((n - last.get(c, 0)) ** 2 for c, weeks in actual.items() for n, _ in weeks.values())
    assert ours < repeated


def last_week(base, monday):
    """Lines per category in the week from ``monday``."""
    return dict(duck(base).sql(CLEAN_TABLES_SQL + f"""
        SELECT product_category_name, count(*) FROM items JOIN prods USING (product_id) JOIN orders USING (order_id)
        WHERE date_trunc('week', order_purchase_timestamp) = DATE '{monday}' GROUP BY 1""").fetchall())
