"""Dashboard questions: funnel, step funnel, cohorts, payments, volume, KPIs.

Each function takes a Spark session and the folder holding the raw extracts
and returns a small result DataFrame.  Counting jobs are written as single
aggregates so the order table is scanned once per question.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.functions.columns import cents, pct_round, ratio_round
from shoplens.operators.scalars import with_scalars
from shoplens.plans.tables import Tables, catalog
from shoplens.sources.clean import CLEAN_TABLES_SQL

FUNNEL_STAGES = ["purchased", "approved", "shipped", "delivered"]
STEP_STAGES = ["created", "approved", "shipped", "delivered"]
DEFAULT_EXCLUDED_COHORTS = ("2018-09", "2018-10")


def stage_counts(orders: DataFrame) -> DataFrame:
    """One row: all orders and orders reaching each stage (counted independently).

    The approval stage counts the raw approval text, so an unparsable but
    present value still counts as approved.
    """
    return orders.agg(
        F.count(F.lit(1)).alias("total"),
        F.count("order_purchase_timestamp").alias("s1"),
        F.count("order_approved_raw").alias("s2"),
        F.count("order_delivered_carrier_date").alias("s3"),
        F.count("order_delivered_customer_date").alias("s4"),
    )


def funnel_from_orders(orders: DataFrame) -> DataFrame:
    counts = stage_counts(orders)
    pairs = ", ".join(f"'{name}', s{i + 1}" for i, name in enumerate(FUNNEL_STAGES))
    rows = counts.select("total", F.expr(f"stack(4, {pairs}) as (stage, orders_reached)"))
    return rows.select(
        "stage", F.col("orders_reached").cast("long").alias("orders_reached"),
        pct_round(F.col("orders_reached"), F.col("total"), 2).alias("pct_of_total"))


def order_funnel(spark: SparkSession, base: str) -> DataFrame:
    """Orders reaching each lifecycle stage and their share of all orders."""
    return funnel_from_orders(catalog(spark, base).orders)


def step_funnel_from_orders(orders: DataFrame) -> DataFrame:
    counts = stage_counts(orders)
    steps = ", ".join(
        f"'{STEP_STAGES[i]}', '{STEP_STAGES[i + 1]}', s{i + 1}, s{i + 2}" for i in range(3))
    rows = counts.select(F.expr(f"stack(3, {steps}) as (from_stage, to_stage, from_count, to_count)"))
    return rows.select(
        "from_stage", "to_stage",
        F.col("from_count").cast("long").alias("from_count"),
        F.col("to_count").cast("long").alias("to_count"),
        pct_round(F.col("to_count"), F.col("from_count"), 2).alias("pct_moved_to_next"))


def step_funnel(spark: SparkSession, base: str) -> DataFrame:
    """Conversion between consecutive lifecycle stages of orders."""
    return step_funnel_from_orders(catalog(spark, base).orders)


def worst_step_from_steps(steps: DataFrame) -> DataFrame:
    """The step with the smallest conversion; ties go to the greatest label."""
    labelled = (steps.where(F.col("pct_moved_to_next").isNotNull())
                .select(F.concat_ws(" → ", "from_stage", "to_stage").alias("label"),
                        F.col("pct_moved_to_next").alias("pct")))
    key = F.struct((-F.col("pct")).alias("neg_pct"), F.col("label"))
    return labelled.agg(
        F.max_by("label", key).alias("worst_step"),
        F.min("pct").alias("worst_pct"))


def worst_funnel_step(spark: SparkSession, base: str) -> DataFrame:
    """Name the step of the step funnel with the lowest conversion."""
    return worst_step_from_steps(step_funnel(spark, base))


def _month_index(ts: F.Column) -> F.Column:
    return F.year(ts) * 12 + F.month(ts) - 1


def _month_text(index: F.Column) -> F.Column:
    return F.date_format(F.make_date(F.floor(index / 12).cast("int"),
                                     (F.pmod(index, F.lit(12)) + 1).cast("int"), F.lit(1)),
                         "yyyy-MM")


def person_month_activity(t: Tables) -> DataFrame:
    """Per person: first purchase month and whether they bought 1 and 2 months later.

    Orders are first reduced to distinct (person, month) pairs, so a person
    with very many orders contributes at most one row per calendar month to
    the per-person step.
    """
    def build():
        months = (t.orders.where(F.col("order_purchase_timestamp").isNotNull())
                  .join(t.customers, "customer_id")
                  .select("customer_unique_id",
                          _month_index(F.col("order_purchase_timestamp")).alias("m"))
                  .distinct())
        per_person = months.groupBy("customer_unique_id").agg(
            F.min("m").alias("m0"), F.collect_set("m").alias("ms"))
        return per_person.select(
            "customer_unique_id", _month_text(F.col("m0")).alias("cohort_month"),
            F.array_contains("ms", F.col("m0") + 1).cast("int").alias("active_1"),
            F.array_contains("ms", F.col("m0") + 2).cast("int").alias("active_2"))
    return t.memo("person_month_activity", build)


def cohort_retention_from(activity: DataFrame,
                          excluded_months=DEFAULT_EXCLUDED_COHORTS) -> DataFrame:
    cohorts = activity.groupBy("cohort_month").agg(
        F.count(F.lit(1)).alias("cohort_size"),
        F.coalesce(F.sum("active_1"), F.lit(0)).cast("long").alias("customers_active_month_1"),
        F.coalesce(F.sum("active_2"), F.lit(0)).cast("long").alias("customers_active_month_2"))
    if excluded_months:
        cohorts = cohorts.where(~F.col("cohort_month").isin(list(excluded_months)))
    return cohorts.select(
        "cohort_month", "cohort_size", "customers_active_month_1",
        pct_round(F.col("customers_active_month_1"), F.col("cohort_size")).alias("retention_month_1_pct"),
        "customers_active_month_2",
        pct_round(F.col("customers_active_month_2"), F.col("cohort_size")).alias("retention_month_2_pct"),
    ).orderBy("cohort_month")


def cohort_retention(spark: SparkSession, base: str,
                     excluded_months=DEFAULT_EXCLUDED_COHORTS) -> DataFrame:
    """Monthly acquisition cohorts and their month-1 and month-2 retention."""
    return cohort_retention_from(person_month_activity(catalog(spark, base)), excluded_months)


def cohort_retention_summary(spark: SparkSession, base: str, cohorts=None) -> DataFrame:
    """Pooled month-1/month-2 retention over chosen cohorts and the median cohort."""
    rows = cohort_retention(spark, base)
    chosen = rows if cohorts is None else rows.where(F.col("cohort_month").isin(list(cohorts)))
    pooled = chosen.agg(
        F.sum("customers_active_month_1").alias("a1"),
        F.sum("customers_active_month_2").alias("a2"),
        F.sum("cohort_size").alias("n"))
    median = rows.agg(F.median("retention_month_1_pct").alias("median_retention_month_1_pct"))
    return with_scalars(pooled, median).select(
        F.when(F.col("n") > 0, F.col("a1") * 100.0 / F.col("n")).alias("retention_month_1_pct"),
        F.when(F.col("n") > 0, F.col("a2") * 100.0 / F.col("n")).alias("retention_month_2_pct"),
        F.col("median_retention_month_1_pct").cast("double"))


def payment_by_state_from(t: Tables, min_rows: int = 100) -> DataFrame:
    """Per customer state over joined payment rows, states with >= min_rows rows.

    Payments are first summed per order (sums of cents and counts), then joined
    1:1 to orders and customers, so the joins move one row per order rather
    than one per payment; the per-state sums are the same.
    """
    per_order = t.payments.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(cents("payment_value")).alias("cents"),
        F.count("payment_value").alias("n_value"),
        F.sum("payment_installments").alias("inst"),
        F.count("payment_installments").alias("n_inst"))
    joined = (per_order.join(t.orders.select("order_id", "customer_id"), "order_id")
              .join(t.customers.select("customer_id", "customer_state"), "customer_id"))
    per_state = joined.groupBy("customer_state").agg(
        F.sum("rows").alias("num_orders"), F.sum("cents").alias("cents"),
        F.sum("n_value").alias("n_value"), F.sum("inst").alias("inst"),
        F.sum("n_inst").alias("n_inst"))
    return (per_state.where(F.col("num_orders") >= min_rows)
            .select("customer_state",
                    ratio_round(F.col("cents"), F.col("n_value") * 100, 2).alias("avg_payment_val"),
                    F.col("num_orders").cast("long").alias("num_orders"),
                    ratio_round(F.col("inst"), F.col("n_inst"), 1).alias("avg_payment_instals"))
            .orderBy(F.col("avg_payment_val").asc_nulls_last(), F.col("customer_state").asc_nulls_last()))


def payment_by_state(spark: SparkSession, base: str, min_rows: int = 100) -> DataFrame:
    """Average payment value and installments per customer state."""
    return payment_by_state_from(catalog(spark, base), min_rows)


def top_payment_states(spark: SparkSession, base: str, n: int = 10) -> DataFrame:
    """The n states with the highest average payment value, with their volume."""
    return (payment_by_state(spark, base)
            .orderBy(F.col("avg_payment_val").desc_nulls_last(), F.col("num_orders").desc(),
                     F.col("customer_state").asc_nulls_last())
            .limit(n)
            .select("customer_state", "avg_payment_val", "num_orders"))


def seller_concentration(spark: SparkSession, base: str, n: int = 10) -> DataFrame:
    """The n sellers with the most order lines and their share of all lines and revenue.

    Lines and revenue (in whole cents) are summed per seller with a map-side
    partial aggregate, so the seller holding a tenth of all lines costs one
    row per task before the shuffle.  Shares are over every cleaned line,
    lines without a seller included; the running share shows how much of the
    marketplace the leading sellers hold together.
    """
    t = catalog(spark, base)
    items = t.items.select("seller_id", cents("price").alias("cents"))
    totals = items.agg(F.count(F.lit(1)).alias("__lines"), F.sum("cents").alias("__cents"))
    per_seller = (items.where(F.col("seller_id").isNotNull()).groupBy("seller_id")
                  .agg(F.count(F.lit(1)).alias("lines"), F.sum("cents").alias("cents")))
    top = per_seller.orderBy(F.col("lines").desc(), F.col("seller_id").asc()).limit(n)
    ranked = with_scalars(top, totals).withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("lines").desc(), F.col("seller_id").asc())))
    running = F.sum("lines").over(Window.orderBy("rank").rowsBetween(Window.unboundedPreceding, 0))
    states = t.sellers.select("seller_id", "seller_state")
    return (ranked.join(states, "seller_id", "left")
            .select(F.col("rank").cast("int"), "seller_id", "seller_state",
                    F.col("lines").cast("long"), (F.col("cents") / 100.0).alias("revenue"),
                    (F.col("lines") * 100.0 / F.col("__lines")).alias("line_share_pct"),
                    (F.col("cents") * 100.0 / F.col("__cents")).alias("revenue_share_pct"),
                    (running * 100.0 / F.col("__lines")).alias("cumulative_line_share_pct"))
            .orderBy("rank"))


def late_delivery_by_state(spark: SparkSession, base: str) -> DataFrame:
    """Delivered orders per customer state, the share delivered after the
    promised date, and the mean days late of those late orders.

    An order is late when its delivery falls on a calendar day after the
    estimated (always midnight) date, so a delivery during the promised day
    is on time.  One pass over the delivered orders with a map-side partial
    aggregate per state; customers join one row per order.  Orders whose
    customer has no state form their own NULL group, listed last.
    """
    t = catalog(spark, base)
    delivered = t.orders.where(F.col("order_delivered_customer_date").isNotNull())
    days_late = F.datediff(F.to_date("order_delivered_customer_date"),
                           F.to_date("order_estimated_delivery_date"))
    rows = (delivered.select("customer_id", days_late.alias("days_late"))
            .join(t.customers.select("customer_id", "customer_state"), "customer_id"))
    late = F.col("days_late") > 0
    per_state = rows.groupBy("customer_state").agg(
        F.count(F.lit(1)).alias("delivered_orders"),
        F.sum(late.cast("long")).alias("late_orders"),
        F.sum(F.when(late, F.col("days_late"))).alias("late_days"))
    return (per_state.select(
                "customer_state", F.col("delivered_orders").cast("long"),
                F.col("late_orders").cast("long"),
                pct_round(F.col("late_orders"), F.col("delivered_orders"), 2).alias("late_pct"),
                ratio_round(F.col("late_days"), F.col("late_orders"), 2).alias("avg_days_late"))
            .orderBy(F.col("late_pct").desc(), F.col("customer_state").asc_nulls_last()))


# Lateness bands in days after the promised date: (label, lowest day, highest day).
LATENESS_BANDS = [
    ("early", None, -1),
    ("on time", 0, 0),
    ("1-3 days late", 1, 3),
    ("4-7 days late", 4, 7),
    ("8-14 days late", 8, 14),
    ("15+ days late", 15, None),
]


def review_score_by_lateness(spark: SparkSession, base: str) -> DataFrame:
    """Mean review score and share of 1-2 star reviews by how late the order arrived.

    Delivered orders with a scored review (the latest review per order) are
    banded by calendar days between the promised and the actual delivery
    day (orders whose promised date is unknown are left out, as are bands
    with no orders).  The mean is rounded to four
    places with exact integer arithmetic.
    """
    t = catalog(spark, base)
    days_late = F.datediff(F.to_date("order_delivered_customer_date"),
                           F.to_date("order_estimated_delivery_date"))
    rows = (t.orders.where(F.col("order_delivered_customer_date").isNotNull())
            .select("order_id", days_late.alias("d"))
            .where(F.col("d").isNotNull())
            .join(t.reviews.where(F.col("review_score").isNotNull())
                  .select("order_id", "review_score"), "order_id"))
    band = None
    for i, (_, lo, hi) in enumerate(LATENESS_BANDS):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col("d") >= lo)
        if hi is not None:
            cond = cond & (F.col("d") <= hi)
        band = F.when(cond, F.lit(i)) if band is None else band.when(cond, F.lit(i))
    labels = F.element_at(F.array(*[F.lit(name) for name, _, _ in LATENESS_BANDS]),
                          F.col("band_order") + 1)
    per_band = rows.groupBy(band.alias("band_order")).agg(
        F.count(F.lit(1)).alias("reviewed_orders"),
        F.sum("review_score").alias("score_sum"),
        F.sum((F.col("review_score") <= 2).cast("long")).alias("low"))
    return (per_band.select(
                labels.alias("lateness_band"), F.col("band_order").cast("int"),
                F.col("reviewed_orders").cast("long"),
                ratio_round(F.col("score_sum"), F.col("reviewed_orders"), 4).alias("avg_review_score"),
                pct_round(F.col("low"), F.col("reviewed_orders"), 2).alias("low_score_pct"))
            .orderBy("band_order"))


def orders_by_month_from(orders: DataFrame) -> DataFrame:
    return (orders.groupBy(F.date_format("order_purchase_timestamp", "yyyy-MM").alias("month"))
            .agg(F.count(F.lit(1)).alias("order_count"))
            .orderBy(F.col("month").asc_nulls_first()))


def orders_by_month(spark: SparkSession, base: str) -> DataFrame:
    """Number of orders per purchase month (orders without a time form a NULL month)."""
    return orders_by_month_from(catalog(spark, base).orders)


def kpi_overview(spark: SparkSession, base: str) -> DataFrame:
    """Headline figures: orders, distinct buyers, average payment, repeat rate.

    Average order value is the mean over payment rows of clean orders; the
    repeat rate is the label mean of the training features.
    """
    from shoplens.plans.features import repeat_purchase_features_from
    t = catalog(spark, base)
    orders = t.orders.select("order_id", "customer_id")
    totals = orders.agg(F.count(F.lit(1)).alias("total_orders"))
    buyers = (orders.join(t.customers.select("customer_id", "customer_unique_id"), "customer_id")
              .agg(F.countDistinct("customer_unique_id").alias("total_unique_customers")))
    money = (t.payments.join(orders.select("order_id"), "order_id", "left_semi")
             .agg(ratio_round(F.sum(cents("payment_value")), F.count("payment_value") * 100, 1)
                  .alias("avg_order_value")))
    labels = repeat_purchase_features_from(t).agg(
        pct_round(F.sum("repeat_purchase"), F.count(F.lit(1)), 1).alias("repeat_purchase_rate_pct"))
    return (with_scalars(with_scalars(with_scalars(totals, buyers), money), labels)
            .select(F.col("total_orders").cast("long"),
                    F.col("total_unique_customers").cast("long"),
                    "avg_order_value", "repeat_purchase_rate_pct"))


def calendar_labels(date: str) -> dict[str, Column]:
    """The calendar's columns for a date column."""
    return {
        "year": F.year(date), "month_no": F.month(date), "month_name": F.date_format(date, "MMMM"),
        "quarter_no": F.quarter(date), "quarter": F.concat(F.lit("Qtr "), F.quarter(date).cast("string")),
        "day": F.dayofmonth(date)}


def calendar_dimension(spark: SparkSession, base: str) -> DataFrame:
    """Every date from 1 January of the first purchase year to 31 December of the last."""
    bounds = catalog(spark, base).orders.agg(
        F.year(F.min("order_purchase_timestamp")).alias("y0"),
        F.year(F.max("order_purchase_timestamp")).alias("y1"))
    days = (bounds.where(F.col("y0").isNotNull())
            .select(F.explode(F.sequence(F.make_date("y0", F.lit(1), F.lit(1)),
                                         F.make_date("y1", F.lit(12), F.lit(31)))).alias("date")))
    return days.select("date", *[c.alias(name) for name, c in calendar_labels("date").items()])


def retention_and_volume_views(spark: SparkSession, base: str,
                               start: str | None = None, end: str | None = None) -> DataFrame:
    """Month-1 retention per cohort, and order volume per month within [start, end].

    ``start``/``end`` are ``yyyy-MM`` months; by default the first and last
    month with orders.
    """
    retention = cohort_retention(spark, base).select(
        F.lit("retention").alias("view"), F.col("cohort_month").alias("period"),
        F.col("retention_month_1_pct").cast("double").alias("value"))
    months = orders_by_month(spark, base).where(F.col("month").isNotNull())
    first_day = F.to_date(F.concat(F.col("month"), F.lit("-01")))
    lo = F.to_date(F.lit(f"{start}-01")) if start else None
    hi = F.to_date(F.lit(f"{end}-01")) if end else None
    if lo is not None:
        months = months.where(first_day >= lo)
    if hi is not None:
        months = months.where(first_day <= hi)
    volume = months.select(F.lit("volume").alias("view"), F.col("month").alias("period"),
                           F.col("order_count").cast("double").alias("value"))
    return retention.unionByName(volume).orderBy("view", "period")


# Reference SQL (DuckDB) over the raw extracts.  Ratios are rounded half away
# from zero with integer arithmetic: round(100*a/b, 2) = (20000*a + b) // (2*b) / 100.
ORDER_FUNNEL_SQL = CLEAN_TABLES_SQL + """,
c AS (SELECT count(*) AS total, count(order_purchase_timestamp) AS s1,
             count(order_approved_raw) AS s2, count(order_delivered_carrier_date) AS s3,
             count(order_delivered_customer_date) AS s4 FROM orders)
SELECT v.stage, v.orders_reached,
       CASE WHEN c.total = 0 THEN NULL
            ELSE ((20000 * v.orders_reached + c.total) // (2 * c.total)) / 100.0 END AS pct_of_total
FROM c, LATERAL (VALUES ('purchased', c.s1, 1), ('approved', c.s2, 2), ('shipped', c.s3, 3),
                        ('delivered', c.s4, 4)) v(stage, orders_reached, pos)
ORDER BY v.pos"""

STEP_FUNNEL_SQL = CLEAN_TABLES_SQL + """,
c AS (SELECT count(order_purchase_timestamp) AS s1, count(order_approved_raw) AS s2,
             count(order_delivered_carrier_date) AS s3,
             count(order_delivered_customer_date) AS s4 FROM orders),
st AS (SELECT v.* FROM c, LATERAL (VALUES (1, 'created', c.s1), (2, 'approved', c.s2),
                                          (3, 'shipped', c.s3), (4, 'delivered', c.s4)) v(k, stage, n))
SELECT a.stage AS from_stage, b.stage AS to_stage, a.n AS from_count, b.n AS to_count,
       CASE WHEN a.n = 0 THEN NULL ELSE ((20000 * b.n + a.n) // (2 * a.n)) / 100.0 END
         AS pct_moved_to_next
FROM st a JOIN st b ON b.k = a.k + 1 ORDER BY a.k"""

COHORT_RETENTION_SQL = CLEAN_TABLES_SQL + """,
oc AS (SELECT c.customer_unique_id AS p, o.order_purchase_timestamp AS ts
       FROM orders o JOIN customers c USING (customer_id)
       WHERE o.order_purchase_timestamp IS NOT NULL),
f AS (SELECT p, min(ts) AS first_ts FROM oc GROUP BY p),
off AS (SELECT oc.p, strftime(f.first_ts, '%Y-%m') AS cohort_month,
               (year(oc.ts) - year(f.first_ts)) * 12 + month(oc.ts) - month(f.first_ts) AS k
        FROM oc JOIN f USING (p)),
sizes AS (SELECT strftime(first_ts, '%Y-%m') AS cohort_month, count(*) AS cohort_size
          FROM f GROUP BY 1),
act AS (SELECT cohort_month, count(DISTINCT CASE WHEN k = 1 THEN p END) AS a1,
               count(DISTINCT CASE WHEN k = 2 THEN p END) AS a2 FROM off GROUP BY 1)
SELECT s.cohort_month, s.cohort_size, a.a1 AS customers_active_month_1,
       ((20000 * a.a1 + s.cohort_size) // (2 * s.cohort_size)) / 100.0 AS retention_month_1_pct,
       a.a2 AS customers_active_month_2,
       ((20000 * a.a2 + s.cohort_size) // (2 * s.cohort_size)) / 100.0 AS retention_month_2_pct
FROM sizes s JOIN act a USING (cohort_month)
WHERE s.cohort_month NOT IN ('2018-09', '2018-10')
ORDER BY s.cohort_month"""

PAYMENT_BY_STATE_SQL = CLEAN_TABLES_SQL + """,
j AS (SELECT c.customer_state, p.payment_value, p.payment_installments
      FROM payments p JOIN orders o USING (order_id) JOIN customers c USING (customer_id)),
g AS (SELECT customer_state, count(*) AS num_orders,
             sum(CAST(round(payment_value * 100) AS BIGINT)) AS cents, count(payment_value) AS nv,
             sum(payment_installments) AS si, count(payment_installments) AS ni
      FROM j GROUP BY customer_state HAVING count(*) >= 100)
SELECT customer_state, ((200 * cents + 100 * nv) // (200 * nv)) / 100.0 AS avg_payment_val,
       num_orders, ((20 * si + ni) // (2 * ni)) / 10.0 AS avg_payment_instals
FROM g ORDER BY avg_payment_val, customer_state"""

ORDERS_BY_MONTH_SQL = CLEAN_TABLES_SQL + """
SELECT strftime(order_purchase_timestamp, '%Y-%m') AS month, count(*) AS order_count
FROM orders GROUP BY 1 ORDER BY 1 NULLS FIRST"""

CALENDAR_DIMENSION_SQL = CLEAN_TABLES_SQL + """,
b AS (SELECT year(min(order_purchase_timestamp)) AS y0, year(max(order_purchase_timestamp)) AS y1
      FROM orders),
d AS (SELECT CAST(g.generate_series AS DATE) AS date
      FROM b, generate_series(make_date(b.y0, 1, 1), make_date(b.y1, 12, 31), INTERVAL 1 DAY) g
      WHERE b.y0 IS NOT NULL)
SELECT date, year(date) AS year, month(date) AS month_no, strftime(date, '%B') AS month_name,
       quarter(date) AS quarter_no, 'Qtr ' || quarter(date) AS quarter, day(date) AS day
FROM d ORDER BY date"""

SELLER_CONCENTRATION_SQL = CLEAN_TABLES_SQL + """,
li AS (SELECT seller_id, CAST(round(price * 100) AS BIGINT) AS cents FROM items),
tot AS (SELECT count(*) AS all_lines, sum(cents) AS all_cents FROM li),
per AS (SELECT seller_id, count(*) AS lines, sum(cents) AS cents
        FROM li WHERE seller_id IS NOT NULL GROUP BY seller_id),
top AS (SELECT *, row_number() OVER (ORDER BY lines DESC, seller_id) AS rank FROM per
        QUALIFY rank <= 10)
SELECT CAST(top.rank AS INTEGER) AS rank, top.seller_id, s.seller_state, top.lines,
       top.cents / 100.0 AS revenue,
       top.lines * 100.0 / (SELECT all_lines FROM tot) AS line_share_pct,
       top.cents * 100.0 / (SELECT all_cents FROM tot) AS revenue_share_pct,
       sum(top.lines) OVER (ORDER BY top.rank) * 100.0 / (SELECT all_lines FROM tot)
         AS cumulative_line_share_pct
FROM top LEFT JOIN sells s USING (seller_id)
ORDER BY rank"""

LATE_DELIVERY_BY_STATE_SQL = CLEAN_TABLES_SQL + """,
d AS (SELECT c.customer_state,
             date_diff('day', CAST(o.order_estimated_delivery_date AS DATE),
                       CAST(o.order_delivered_customer_date AS DATE)) AS days_late
      FROM orders o JOIN customers c USING (customer_id)
      WHERE o.order_delivered_customer_date IS NOT NULL),
g AS (SELECT customer_state, count(*) AS delivered_orders,
             count(*) FILTER (WHERE days_late > 0) AS late_orders,
             sum(days_late) FILTER (WHERE days_late > 0) AS late_days
      FROM d GROUP BY customer_state)
SELECT customer_state, delivered_orders, late_orders,
       ((20000 * late_orders + delivered_orders) // (2 * delivered_orders)) / 100.0 AS late_pct,
       CASE WHEN late_orders > 0
            THEN ((200 * late_days + late_orders) // (2 * late_orders)) / 100.0 END AS avg_days_late
FROM g ORDER BY late_pct DESC, customer_state NULLS LAST"""

REVIEW_SCORE_BY_LATENESS_SQL = CLEAN_TABLES_SQL + """,
d AS (SELECT date_diff('day', CAST(o.order_estimated_delivery_date AS DATE),
                       CAST(o.order_delivered_customer_date AS DATE)) AS d, r.review_score
      FROM orders o JOIN reviews r USING (order_id)
      WHERE o.order_delivered_customer_date IS NOT NULL AND r.review_score IS NOT NULL),
b AS (SELECT CASE WHEN d <= -1 THEN 0 WHEN d = 0 THEN 1 WHEN d <= 3 THEN 2
                  WHEN d <= 7 THEN 3 WHEN d <= 14 THEN 4 ELSE 5 END AS band_order,
             review_score FROM d WHERE d IS NOT NULL),
g AS (SELECT band_order, count(*) AS n, sum(review_score) AS s,
             count(*) FILTER (WHERE review_score <= 2) AS low
      FROM b GROUP BY band_order)
SELECT ['early', 'on time', '1-3 days late', '4-7 days late', '8-14 days late',
        '15+ days late'][band_order + 1] AS lateness_band,
       CAST(band_order AS INTEGER) AS band_order, n AS reviewed_orders,
       ((20000 * s + n) // (2 * n)) / 10000.0 AS avg_review_score,
       ((20000 * low + n) // (2 * n)) / 100.0 AS low_score_pct
FROM g ORDER BY band_order"""
