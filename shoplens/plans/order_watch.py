"""Orders that need somebody's attention: payments that don't add up, and
orders on their way that may miss their promised date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.functions.columns import cents
from shoplens.operators.scalars import with_scalars
from shoplens.plans.tables import catalog
from shoplens.sources.clean import CLEAN_TABLES_SQL
from shoplens.sources.sinks import write_table

TOLERANCE = 0.01
#: 2^22 days are more than years of four digits can span.
DAY_BITS = 22


def payment_reconciliation(spark: SparkSession, base: str, tolerance: float = TOLERANCE) -> DataFrame:
    """What each order owes for lines and freight against what was paid for it.

    Covers every order id of the orders, lines and payments.  Amounts are
    added up in whole cents, missing ones are skipped.  Orders that don't
    match are written as a table, which replaces the one before.
    """
    t = catalog(spark, base)
    price, freight, value = (cents(F.round(c, 2)) for c in ("price", "freight_value", "payment_value"))
    line = F.coalesce(price + freight, price, freight)
    lines = t.items.groupBy("order_id").agg(
        F.sum(line).alias("due"), F.max(price.isNull() | freight.isNull()).alias("line_gap"))
    payments = t.payments.groupBy("order_id").agg(F.sum(value).alias("paid"), F.max(value.isNull()).alias("payment_gap"))
    orders = t.orders.select("order_id", F.lit(True).alias("known"))
    every = orders.join(lines, "order_id", "full").join(payments, "order_id", "full")
    difference, allowed = F.col("paid") - F.col("due"), round(tolerance * 100)
    result = (F.when(F.col("known").isNull(), "unknown_order").when(F.col("line_gap").isNull(), "no_lines")
              .when(F.col("payment_gap").isNull(), "no_payment").when(F.col("line_gap") | F.col("payment_gap"), "missing_amount")
              .when(F.abs(difference) <= allowed, "matched").when(difference < 0, "underpaid").otherwise("overpaid"))
    checked = every.select("order_id", (F.col("due") / 100).alias("due"), (F.col("paid") / 100).alias("paid"),
                           (difference / 100).alias("difference"), result.alias("result"))
    write_table(checked.where("result != 'matched'"), "unreconciled_orders")
    return checked


def _comparable_deliveries(history: DataFrame, questions: DataFrame) -> DataFrame:
    """``questions`` (shipped, age_days, after) with ``deliveries``: how many orders took
    more than ``after`` days to the buyer and were, or weren't yet, shipped at ``age_days``.

    Each day of shipping lies in one block of 1, 2, 4, ... days per size, and the
    days up to an age are made of one block per binary digit.  So a question
    reads a few running counts, and no order is compared with another.
    """
    shipped_on, until = F.greatest("to_carrier", F.lit(0)), F.col("age_days") + 1
    sizes = F.sequence(F.lit(0), F.lit(DAY_BITS))
    per_day = history.groupBy(shipped_on.alias("day"), F.col("to_buyer").alias("after")).agg(F.count("*").alias("orders"))
    counts = (per_day.select("after", "orders", "day", F.explode(sizes).alias("size"))
              .groupBy("size", F.expr("shiftright(day, size)").alias("block"), "after").agg(F.sum("orders").alias("orders")))
    digits = F.transform(F.filter(sizes, lambda k: F.pmod(F.call_function("shiftright", until, k), F.lit(2)) == 1), lambda k: F.struct(
        k.alias("size"), (F.call_function("shiftright", until, k) - 1).alias("block"), F.when(F.col("shipped"), 1).otherwise(-1).alias("sign")))
    everything = F.array(F.struct(F.lit(DAY_BITS).alias("size"), F.lit(0).alias("block"), F.lit(1).alias("sign")))
    asked = questions.select("shipped", "age_days", "after", F.inline(F.when(F.col("shipped"), digits).otherwise(F.concat(digits, everything))))
    # At equal days the question comes first: it counts only what took longer.
    longer = Window.partitionBy("size", "block").orderBy(F.desc("after"), F.col("sign").isNull()).rowsBetween(Window.unboundedPreceding, 0)
    running = asked.unionByName(counts, allowMissingColumns=True).withColumn("longer", F.coalesce(F.sum("orders").over(longer), F.lit(0)))
    return (running.where("sign is not null").groupBy("shipped", "age_days", "after")
            .agg(F.sum(F.col("sign") * F.col("longer")).alias("deliveries")))


def late_order_watch(spark: SparkSession, base: str) -> DataFrame:
    """The chance of every order still on its way to miss its promised date.

    It is the share of late ones among earlier orders that had come equally
    far at the same age; 1 if the promised day is reached, NULL if it is
    unknown or no earlier order compares.
    """
    orders = catalog(spark, base).orders.where("order_purchase_timestamp is not null")
    bought = F.to_date("order_purchase_timestamp")

    def days_to(column: str) -> F.Column:
        return F.date_diff(F.to_date(column), bought)

    history = orders.select(days_to("order_delivered_carrier_date").alias("to_carrier"),
                            days_to("order_delivered_customer_date").alias("to_buyer")).dropna()
    on_their_way = orders.where("order_delivered_customer_date is null and order_status not in ('canceled', 'unavailable')")
    waiting = with_scalars(on_their_way, orders.agg(F.max(bought).alias("today"))).select(
        "order_id", F.col("order_delivered_carrier_date").isNotNull().alias("shipped"), days_to("today").alias("age_days"),
        days_to("order_estimated_delivery_date").alias("promised_days"))
    questions = waiting.select("shipped", "age_days", F.explode(F.array("age_days", "promised_days")).alias("after")).dropna().distinct()
    answers = _comparable_deliveries(history, questions)
    alike = answers.where("after = age_days").select("shipped", "age_days", F.col("deliveries").alias("comparable_orders"))
    late = answers.select("shipped", "age_days", F.col("after").alias("promised_days"), F.col("deliveries").alias("late"))
    chance = F.when(F.col("age_days") >= F.col("promised_days"), 1.0).otherwise(F.try_divide("late", "comparable_orders"))
    return (waiting.join(alike, ["shipped", "age_days"]).join(late, ["shipped", "age_days", "promised_days"], "left")
            .select("order_id", "shipped", "age_days", "promised_days", "comparable_orders", chance.alias("late_chance")))


# Reference SQL (DuckDB) over the raw extracts.
PAYMENT_RECONCILIATION_SQL = CLEAN_TABLES_SQL + """,
amounts AS (
  SELECT order_id, 'line' AS kind, unnest([price, freight_value]) AS amount FROM items
  UNION ALL SELECT order_id, 'payment', payment_value FROM payments
  UNION ALL SELECT order_id, 'order', 0 FROM orders
), sums AS (
  SELECT order_id, sum(round(amount * 100)::BIGINT) FILTER (kind = 'line') AS due,
    sum(round(amount * 100)::BIGINT) FILTER (kind = 'payment') AS paid,
    list(DISTINCT kind) AS kinds, bool_or(amount IS NULL) AS gap
  FROM amounts GROUP BY order_id)
SELECT order_id, due / 100 AS due, paid / 100 AS paid, (paid - due) / 100 AS difference,
  CASE WHEN NOT list_contains(kinds, 'order') THEN 'unknown_order' WHEN NOT list_contains(kinds, 'line') THEN 'no_lines'
    WHEN NOT list_contains(kinds, 'payment') THEN 'no_payment' WHEN gap THEN 'missing_amount'
    WHEN abs(paid - due) <= 1 THEN 'matched' WHEN paid < due THEN 'underpaid' ELSE 'overpaid' END AS result
FROM sums"""

LATE_ORDER_WATCH_SQL = CLEAN_TABLES_SQL + """,
days AS (
  SELECT order_id, order_status, order_delivered_carrier_date IS NOT NULL AS shipped,
    date_diff('day', order_purchase_timestamp::DATE, (SELECT max(order_purchase_timestamp) FROM orders)::DATE) AS age_days,
    date_diff('day', order_purchase_timestamp::DATE, order_estimated_delivery_date::DATE) AS promised_days,
    date_diff('day', order_purchase_timestamp::DATE, order_delivered_carrier_date::DATE) AS to_carrier,
    date_diff('day', order_purchase_timestamp::DATE, order_delivered_customer_date::DATE) AS to_buyer
  FROM orders WHERE order_purchase_timestamp IS NOT NULL
), waiting AS (SELECT * FROM days WHERE to_buyer IS NULL AND order_status NOT IN ('canceled', 'unavailable'))
SELECT w.order_id, any_value(w.shipped) AS shipped, any_value(w.age_days) AS age_days, any_value(w.promised_days) AS promised_days,
  count(d.order_id) AS comparable_orders,
  CASE WHEN any_value(w.age_days) >= any_value(w.promised_days) THEN 1.0
    ELSE avg((d.to_buyer > w.promised_days)::INT) END AS late_chance
FROM waiting w LEFT JOIN days d ON d.to_carrier IS NOT NULL AND d.to_buyer > w.age_days AND (d.to_carrier <= w.age_days) = w.shipped
GROUP BY w.order_id"""
