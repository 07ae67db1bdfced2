"""Edge-case rules of the cleaning and feature jobs, on tiny made-up extracts."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from rawdata import customer, order, write_raw
from shoplens.functions.columns import haversine_km, pct_round, same_value_flag
from shoplens.plans import dashboard, features
from shoplens.plans.tables import Tables
from shoplens.sources import clean

D = dt.datetime


@pytest.fixture(scope="module")
def shop(spark):
    """A made-up shop whose dataset maximum is 2018-05-31, so the cutoff is 2018-03-03."""
    orders = [
        order("o_max", "c_max", "2018-05-31 10:00:00", delivered="2018-06-05 10:00:00"),
        order("o1", "c1", "2018-03-02 23:59:59", delivered="2018-03-10 00:00:00"),
        order("o2", "c2", "2018-03-03 00:00:00", delivered="2018-03-10 00:00:00"),
        order("o3", "c3", "2018-03-03 00:00:01", delivered="2018-03-10 00:00:00"),
        order("o4b", "c4b", "2018-01-05 00:00:00"),
        order("o4a", "c4a", "2018-01-05 00:00:00"),
        order("o5a", "c5a", "31/12/2017 10:00"),
        order("o5b", "c5b", "2018-01-01 00:00:00"),
        order("o6", "c6", "2018-01-01 00:00:00", delivered="2018-01-10 00:00:00"),
        order("o7", "c7", "2018-01-01 00:00:00", delivered="2018-01-10 00:00:00"),
        order("o8", "c8", "2018-01-01 00:00:00", delivered="2018-01-10 00:00:00"),
        order("o9", "c9", "2018-01-01 00:00:00", delivered="2018-01-10 00:00:00"),
        # Two snapshots of one order: the later one (with a delivery) wins.
        order("o10", "c10", "2018-01-01 00:00:00", delivered=None, status="shipped",
              loaded="2022-01-01 00:00:00"),
        order("o10", "c10", "2018-01-01 00:00:00", delivered="2018-01-09 00:00:00",
              loaded="2022-02-01 00:00:00"),
        # A stale snapshot loaded earlier must not win even if listed last.
        order("o11", "c11", "2018-01-01 00:00:00", delivered="2018-01-09 00:00:00",
              loaded="2022-03-01 00:00:00"),
        order("o11", "c11", "2018-01-01 00:00:00", delivered=None, status="shipped",
              loaded="2022-01-01 00:00:00"),
    ]
    customers = [customer(c, p) for c, p in [
        ("c_max", "p_max"), ("c1", "P1"), ("c2", "P2"), ("c3", "P3"), ("c4a", "P4"), ("c4b", "P4"),
        ("c5a", "P5"), ("c5b", "P5"), ("c6", "P6"), ("c7", "P7"), ("c8", "P8"), ("c9", "P9"),
        ("c10", "P10"), ("c11", "P11")]]
    payments = [("o4a", 1, "boleto", 1, 10.0), ("o4b", 1, "credit_card", 3, 99.0),
                ("o1", 2, "voucher", 1, 10.0), ("o1", 1, "credit_card", 2, 90.0),
                ("o2", 1, "debit_card", 1, None), ("o2", 2, "voucher", 1, None)]
    reviews = [
        ("r1", "o1", 1, None, None, "2018-01-01 00:00:00", "2018-01-05 00:00:00"),
        ("r2", "o1", 2, None, None, "2018-01-02 00:00:00", "2018-01-05 00:00:00"),
        ("r3", "o1", 3, None, None, None, "2018-01-05 00:00:00"),
        ("r6", "o6", 5, None, None, "2018-01-08 00:00:00", "2018-01-09 00:00:00"),
        ("r7", "o7", 4, None, None, "2018-02-09 00:00:00", "2018-02-10 00:00:00"),
        ("r8", "o8", 3, None, None, "2018-02-09 12:00:00", "2018-02-10 00:00:00"),
    ]
    products = [("pr1", None, None, 100)]
    items = [("o4a", 1, "pr1", "s1", "2018-01-06 00:00:00", 5.0, 1.0)]
    sellers = [("s1", 2000, "x", "RJ")]
    geolocation = [(1000, -23.5, -46.6, "city", "SP"), (2000, -22.9, -43.2, "x", "RJ")]
    return write_raw(spark, {"shop_orders": orders, "shop_customers": customers,
                             "order_payments": payments, "order_reviews": reviews,
                             "products": products, "order_items": items, "sellers": sellers,
                             "geolocation": geolocation})


def _t(spark, base):
    return Tables(spark, base, persist=False)


def test_cutoff_boundary_and_partition(spark, shop):
    t = _t(spark, shop)
    cut = features.censoring_cutoff(t.orders).first()["cutoff"]
    assert cut == D(2018, 3, 3)
    train = {r[0] for r in features.repeat_purchase_features_from(t).select("customer_unique_id").collect()}
    cand = {r[0] for r in features.scoring_candidates_from(t).select("customer_unique_id").collect()}
    assert "P1" in train and "P2" in cand and "P3" in cand
    assert not train & cand


def test_null_purchase_time_person_is_in_neither_table(spark, shop):
    t = _t(spark, shop)
    train = {r[0] for r in features.repeat_purchase_features_from(t).select("customer_unique_id").collect()}
    cand = {r[0] for r in features.scoring_candidates_from(t).select("customer_unique_id").collect()}
    assert "P5" not in train | cand


def test_tie_on_first_order_takes_smallest_id(spark, shop):
    first = {r["customer_unique_id"]: r for r in features.first_order_per_person_from(_t(spark, shop)).collect()}
    assert first["P4"]["first_order_id"] == "o4a"
    assert first["P4"]["num_orders"] == 2
    row = [r for r in features.repeat_purchase_features_from(_t(spark, shop)).collect()
           if r["customer_unique_id"] == "P4"][0]
    assert row["payment_value"] == 10.0 and row["repeat_purchase"] == 1


def test_review_dedupe_keeps_undated_review(spark, shop):
    rv = {r["order_id"]: r for r in _t(spark, shop).reviews.collect()}
    assert rv["o1"]["review_id"] == "r3"


def test_review_gate(spark, shop):
    rows = {r["customer_unique_id"]: r for r in features.repeat_purchase_features_from(_t(spark, shop)).collect()}
    assert rows["P6"]["review_score"] == 5 and math.isclose(rows["P6"]["review_delay_days"], -2.0)
    assert rows["P7"]["review_score"] == 4 and math.isclose(rows["P7"]["review_delay_days"], 30.0)
    assert rows["P8"]["review_score"] is None and math.isclose(rows["P8"]["review_delay_days"], 30.5)
    assert rows["P9"]["review_score"] is None and rows["P9"]["review_delay_days"] is None


def test_top_payment_type(spark, shop):
    pay = {r["order_id"]: r for r in features.order_payment_summary_from(_t(spark, shop)).collect()}
    assert pay["o1"]["payment_type"] == "credit_card" and pay["o1"]["payment_value"] == 100.0
    assert pay["o2"]["payment_type"] == "debit_card" and pay["o2"]["payment_value"] is None


def test_latest_snapshot_wins(spark, shop):
    orders = {r["order_id"]: r for r in _t(spark, shop).orders.collect()}
    assert orders["o10"]["order_delivered_customer_date"] == D(2018, 1, 9)
    assert orders["o11"]["order_status"] == "delivered"
    assert len([1 for k in orders if k == "o10"]) == 1


def test_monetary_zero_without_payments(spark, shop):
    rfm = {r["customer_unique_id"]: r for r in features.customer_rfm_from(_t(spark, shop)).collect()}
    assert rfm["P6"]["monetary"] == 0.0


def test_month_end_cutoff_overflows(spark):
    df = spark.createDataFrame([(D(2018, 5, 31, 12, 0),)], "order_purchase_timestamp timestamp_ntz")
    assert features.censoring_cutoff(df).first()["cutoff"] == D(2018, 3, 3)


def test_zero_stage_gives_null_conversion(spark):
    df = spark.createDataFrame(
        [(D(2020, 1, 1), None, None, None)],
        "order_purchase_timestamp timestamp_ntz, order_approved_raw string, "
        "order_delivered_carrier_date timestamp_ntz, order_delivered_customer_date timestamp_ntz")
    steps = {r["from_stage"]: r for r in dashboard.step_funnel_from_orders(df).collect()}
    assert steps["approved"]["pct_moved_to_next"] is None
    assert steps["created"]["pct_moved_to_next"] == 0.0


def test_unparsable_approval_still_counts(spark):
    raw = spark.createDataFrame(
        [("o", "c", "approved", "2020-01-01 00:00:00", "n/a", None, None, "2020-01-20 00:00:00",
          D(2021, 1, 1))],
        "order_id string, customer_id string, order_status string, order_purchase_timestamp string, "
        "order_approved_at string, order_delivered_carrier_date string, "
        "order_delivered_customer_date string, order_estimated_delivery_date string, "
        "loaded_at timestamp_ntz")
    orders = clean.clean_orders(raw)
    funnel = {r["stage"]: r["orders_reached"] for r in dashboard.funnel_from_orders(orders).collect()}
    assert funnel["approved"] == 1
    assert orders.first()["order_approved_at"] is None


def test_haversine_antipode_and_nulls(spark):
    df = spark.createDataFrame([(0.0, 0.0, 0.0, 180.0), (0.0, 0.0, None, 1.0)],
                               "a double, b double, c double, d double")
    got = [r[0] for r in df.select(haversine_km(F.col("a"), F.col("b"), F.col("c"), F.col("d"))).collect()]
    assert math.isclose(got[0], math.pi * 6371.0, rel_tol=1e-12) and got[1] is None


def test_same_state_flag(spark):
    df = spark.createDataFrame([("A", "A"), ("A", "B"), ("A", None)], "a string, b string")
    assert [r[0] for r in df.select(same_value_flag(F.col("a"), F.col("b"))).collect()] == [1.0, 0.0, None]


def test_pct_round_is_half_away_from_zero(spark):
    df = spark.createDataFrame([(1, 8), (1, 3), (2, 3), (1, 0), (201, 200000)], "a long, b long")
    got = [r[0] for r in df.select(pct_round(F.col("a"), F.col("b"), 2)).collect()]
    assert got == [12.5, 33.33, 66.67, None, 0.1]


def test_csv_with_quotes_and_line_breaks(spark, tmp_path):
    from shoplens.sources.raw import read_raw
    text = ('product_id,product_category_name,product_photos_qty,product_weight_g\n'
            'p1,"say ""hi"", then\nbreak",1,2\n')
    (tmp_path / "products.csv").write_text(text)
    rows = read_raw(spark, str(tmp_path), "products", fmt="csv").collect()
    assert len(rows) == 1 and rows[0]["product_category_name"] == 'say "hi", then\nbreak'


def test_features_keep_no_review_texts_in_memory(spark, shop):
    tables = Tables(spark, shop, persist=True)
    assert features.model_features_geo_from(tables).count() and features.candidate_features_geo_from(tables).count()
    assert not {"clean:order_reviews", "clean:customers", "clean:order_items"} & set(tables._frames)
