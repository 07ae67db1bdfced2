"""What orders tell about customers over time: the states an order went
through, when buyers return, what they buy next and what a cohort spends."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.functions.columns import cents, floor_days
from shoplens.operators.scalars import with_scalars
from shoplens.plans.dashboard import _month_index, _month_text
from shoplens.plans.features import first_order_per_person_from, order_payment_summary_from
from shoplens.plans.tables import Tables, catalog
from shoplens.sources.clean import CLEAN_TABLES_SQL, typed_order_snapshots
from shoplens.sources.sinks import write_table


def status_versions(raw_orders: DataFrame) -> DataFrame:
    """One row per state of an order, with the period in which it held.

    Snapshots that arrive together count as one, so only the times at which an
    order was loaded are ordered; a snapshot that repeats the state before it
    adds nothing, and one that returns to an earlier state is a new version.
    """
    snapshots = typed_order_snapshots(raw_orders.where("order_id is not null and customer_id is not null"))
    state = F.struct("order_delivered_customer_date", "order_status")
    arrived = snapshots.groupBy("order_id", F.col("loaded_at").cast("timestamp_ntz").alias("valid_from")).agg(F.max(state).alias("state"))
    by_time = Window.partitionBy("order_id").orderBy("valid_from")
    changed = arrived.withColumn("before", F.lag("state").over(by_time)).where("before is null or not (state <=> before)")
    return changed.select(
        "order_id", F.row_number().over(by_time).alias("version"), "state.order_status", "state.order_delivered_customer_date",
        "valid_from", F.lead("valid_from").over(by_time).alias("valid_to"), F.lead("valid_from").over(by_time).isNull().alias("is_current"))


def order_status_history(spark: SparkSession, base: str) -> DataFrame:
    """Every state of every order with its validity period; written as a table."""
    return write_table(status_versions(catalog(spark, base).raw("shop_orders")), "order_status_history")


def purchases(t: Tables) -> DataFrame:
    """(customer_unique_id, order_id, bought) of every order with a purchase time and a customer."""
    orders = t.orders.where("order_purchase_timestamp is not null")
    return (orders.join(t.customers, "customer_id")
            .select("customer_unique_id", "order_id", F.col("order_purchase_timestamp").alias("bought")))


def days_to_second_order(t: Tables) -> DataFrame:
    """Per person the first order, whether they returned, and the whole days until then or until last seen.

    Only the two earliest purchases of a person are kept, before the rows are moved.
    """
    in_order = Window.partitionBy("customer_unique_id").orderBy("bought", "order_id")
    earliest = purchases(t).withColumn("place", F.row_number().over(in_order)).where("place <= 2")
    people = earliest.groupBy("customer_unique_id").agg(F.min(F.struct("bought", "order_id")).alias("first"), F.max("bought").alias("second"), F.count("*").alias("orders"))
    people = with_scalars(people, t.orders.agg(F.max("order_purchase_timestamp").alias("end")))
    returned = F.col("orders") == 2
    return people.select("customer_unique_id", F.col("first.order_id").alias("first_order_id"), returned.alias("returned"),
                         floor_days(F.when(returned, F.col("second")).otherwise(F.col("end")), "first.bought").cast("int").alias("day"))


def time_to_second_order(spark: SparkSession, base: str) -> DataFrame:
    """Share of first-time buyers who have returned by each day after their first order.

    The Kaplan-Meier estimate: people who haven't returned yet count as
    at risk up to the last day on which they could be seen.
    """
    days = days_to_second_order(catalog(spark, base))
    per_day = days.groupBy("day").agg(F.sum(F.col("returned").cast("long")).alias("returned"), F.sum((~F.col("returned")).cast("long")).alias("last_seen"))
    # One row per day from here on: the window holds no more rows than the data span days.
    up_to, from_here = Window.orderBy("day"), Window.orderBy("day").rowsBetween(0, Window.unboundedFollowing)
    at_risk = per_day.withColumn("at_risk", F.sum(F.col("returned") + F.col("last_seen")).over(from_here))
    stay = F.col("returned") / F.col("at_risk")
    none_left = F.max((F.col("returned") == F.col("at_risk")).cast("int")).over(up_to) == 1
    staying = F.exp(F.sum(F.when(stay < 1, F.log1p(-stay)).otherwise(0.0)).over(up_to))
    return at_risk.select("day", "at_risk", "returned", "last_seen", F.when(none_left, 1.0).otherwise(1 - staying).alias("share_returned")).orderBy("day")


def category_cross_sell(spark: SparkSession, base: str) -> DataFrame:
    """Which categories returning buyers choose later, given those of their first order.

    Each person is reduced to the distinct categories of the first and of all
    later orders before pairs are made, so repeated purchases cost nothing.
    """
    t = catalog(spark, base)
    lines = t.items.join(t.products.where("product_category_name is not null"), "product_id").select("order_id", F.col("product_category_name").alias("category")).distinct()
    first = first_order_per_person_from(t).select("first_order_id", "customer_unique_id")
    orders = t.orders.join(t.customers, "customer_id").select("customer_unique_id", "order_id").join(first, "customer_unique_id")
    chosen = (orders.join(lines, "order_id").select("customer_unique_id", "category", (F.col("order_id") == F.col("first_order_id")).alias("is_first")).distinct()
              .groupBy("customer_unique_id").agg(F.collect_list(F.when(F.col("is_first"), F.col("category"))).alias("firsts"),
                                                 F.collect_list(F.when(~F.col("is_first"), F.col("category"))).alias("laters"))
              .where("size(firsts) > 0 and size(laters) > 0"))
    # Totals are the pairs with one side left out.
    sides = chosen.select(F.explode(F.concat("firsts", F.array(F.lit(None)))).alias("first_category"), "laters")
    counts = sides.select("first_category", F.explode(F.concat("laters", F.array(F.lit(None)))).alias("later_category")).groupBy("first_category", "later_category").agg(F.count("*").alias("persons"))
    pairs = counts.where("first_category is not null and later_category is not null")
    of_first = counts.where("first_category is not null and later_category is null").select("first_category", F.col("persons").alias("with_first"))
    of_later = counts.where("first_category is null and later_category is not null").select("later_category", F.col("persons").alias("with_later"))
    everyone = counts.where("first_category is null and later_category is null").select(F.col("persons").alias("base"))
    share = F.col("persons") / F.col("with_first")
    return (with_scalars(pairs.join(of_first, "first_category").join(of_later, "later_category"), everyone)
            .select("first_category", "later_category", "persons", share.alias("share"), (share / (F.col("with_later") / F.col("base"))).alias("lift")))


def cohort_customer_value(spark: SparkSession, base: str) -> DataFrame:
    """Running spend per acquired customer for every cohort and month since the first order.

    Money is added up in whole cents.
    """
    t = catalog(spark, base)
    bought = purchases(t).join(order_payment_summary_from(t).select("order_id", "payment_value"), "order_id", "left").withColumn("month", _month_index(F.col("bought")))
    monthly = bought.groupBy("customer_unique_id", "month").agg(F.count("*").alias("orders"), F.sum(F.coalesce(cents("payment_value"), F.lit(0))).alias("revenue"))
    starts = monthly.groupBy("customer_unique_id").agg(F.min("month").alias("cohort"))
    active = monthly.join(starts, "customer_unique_id").groupBy("cohort", "month").agg(
        F.count("*").alias("active_persons"), F.sum("orders").alias("orders"), F.sum("revenue").alias("revenue"))
    sizes = starts.groupBy("cohort").agg(F.count("*").alias("cohort_size"))
    grid = with_scalars(sizes, monthly.agg(F.max("month").alias("last"))).select("cohort", "cohort_size", F.explode(F.sequence("cohort", "last")).alias("month"))
    so_far = F.sum("revenue").over(Window.partitionBy("cohort").orderBy("month"))
    full = grid.join(active, ["cohort", "month"], "left").na.fill(0, ["active_persons", "orders", "revenue"]).withColumn("cumulative_revenue", so_far)
    return full.select(_month_text(F.col("cohort")).alias("cohort_month"), (F.col("month") - F.col("cohort")).cast("int").alias("month_offset"), "cohort_size",
                       "active_persons", "orders", (F.col("revenue") / 100.0).alias("revenue"), (F.col("cumulative_revenue") / 100.0).alias("cumulative_revenue"),
                       (F.col("cumulative_revenue") / 100.0 / F.col("cohort_size")).alias("revenue_per_person"))


_TS = "'%Y-%m-%d %H:%M:%S'"
ORDER_STATUS_HISTORY_SQL = f"""
WITH arrived AS (
  SELECT order_id, loaded_at::TIMESTAMP AS valid_from, order_status, try_strptime(order_delivered_customer_date, {_TS}) AS delivered
  FROM shop_orders WHERE order_id IS NOT NULL AND customer_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY order_id, loaded_at ORDER BY delivered DESC NULLS LAST, order_status DESC) = 1
), changed AS (
  SELECT * FROM arrived WINDOW w AS (PARTITION BY order_id ORDER BY valid_from)
  QUALIFY row_number() OVER w = 1 OR order_status IS DISTINCT FROM lag(order_status) OVER w OR delivered IS DISTINCT FROM lag(delivered) OVER w
)
SELECT order_id, row_number() OVER w AS version, order_status, delivered AS order_delivered_customer_date, valid_from,
  lead(valid_from) OVER w AS valid_to, lead(valid_from) OVER w IS NULL AS is_current
FROM changed WINDOW w AS (PARTITION BY order_id ORDER BY valid_from)"""

TIME_TO_SECOND_ORDER_SQL = CLEAN_TABLES_SQL + """,
people AS (
  SELECT customer_unique_id, list_sort(list(order_purchase_timestamp)) AS bought
  FROM orders JOIN customers USING (customer_id) WHERE order_purchase_timestamp IS NOT NULL GROUP BY 1
), days AS (
  SELECT len(bought) > 1 AS returned,
    floor(epoch(CASE WHEN len(bought) > 1 THEN bought[2] ELSE (SELECT max(order_purchase_timestamp) FROM orders) END - bought[1]) / 86400)::INT AS day
  FROM people
), per_day AS (SELECT day, count(*) FILTER (returned) AS returned, count(*) FILTER (NOT returned) AS last_seen FROM days GROUP BY day),
risk AS (SELECT a.day, sum(b.returned + b.last_seen) AS at_risk, any_value(a.returned) AS returned, any_value(a.last_seen) AS last_seen
  FROM per_day a JOIN per_day b ON b.day >= a.day GROUP BY a.day)
SELECT a.day, any_value(a.at_risk) AS at_risk, any_value(a.returned) AS returned, any_value(a.last_seen) AS last_seen,
  1 - product(1 - b.returned / b.at_risk) AS share_returned
FROM risk a JOIN risk b ON b.day <= a.day GROUP BY a.day"""

CATEGORY_CROSS_SELL_SQL = CLEAN_TABLES_SQL + """,
ranked AS (
  SELECT customer_unique_id, order_id, row_number() OVER (
    PARTITION BY customer_unique_id ORDER BY order_purchase_timestamp NULLS FIRST, order_id) = 1 AS is_first
  FROM orders JOIN customers USING (customer_id)
), chosen AS (
  SELECT DISTINCT customer_unique_id AS person, is_first, product_category_name AS category
  FROM ranked JOIN items USING (order_id) JOIN prods USING (product_id) WHERE product_category_name IS NOT NULL
), base AS (SELECT person FROM chosen GROUP BY person HAVING bool_or(is_first) AND bool_or(NOT is_first)),
firsts AS (SELECT person, category FROM chosen JOIN base USING (person) WHERE is_first),
laters AS (SELECT person, category FROM chosen JOIN base USING (person) WHERE NOT is_first),
pairs AS (SELECT f.category AS first_category, l.category AS later_category, count(*) AS persons FROM firsts f JOIN laters l USING (person) GROUP BY 1, 2)
SELECT first_category, later_category, persons,
  persons / (SELECT count(*) FROM firsts WHERE category = first_category) AS share,
  persons / (SELECT count(*) FROM firsts WHERE category = first_category)
    / ((SELECT count(*) FROM laters WHERE category = later_category) / (SELECT count(*) FROM base)) AS lift
FROM pairs"""

COHORT_CUSTOMER_VALUE_SQL = CLEAN_TABLES_SQL + """,
paid AS (SELECT order_id, sum(payment_value) AS value FROM payments GROUP BY order_id),
bought AS (
  SELECT customer_unique_id AS person, year(order_purchase_timestamp) * 12 + month(order_purchase_timestamp) - 1 AS m, coalesce(round(value * 100)::BIGINT, 0) AS value
  FROM orders JOIN customers USING (customer_id) LEFT JOIN paid USING (order_id) WHERE order_purchase_timestamp IS NOT NULL
), starts AS (SELECT person, min(m) AS c FROM bought GROUP BY person),
grid AS (SELECT c, count(*) AS cohort_size, unnest(range(c, (SELECT max(m) FROM bought) + 1)) AS m FROM starts GROUP BY c),
active AS (SELECT c, m, count(DISTINCT person) AS persons, count(*) AS orders, sum(value) AS revenue FROM bought JOIN starts USING (person) GROUP BY c, m)
SELECT printf('%04d-%02d', c // 12, c % 12 + 1) AS cohort_month, m - c AS month_offset, cohort_size, coalesce(persons, 0) AS active_persons,
  coalesce(orders, 0) AS orders, coalesce(revenue, 0) / 100.0 AS revenue, sum(coalesce(revenue, 0)) OVER w / 100.0 AS cumulative_revenue,
  sum(coalesce(revenue, 0)) OVER w / 100.0 / cohort_size AS revenue_per_person
FROM grid LEFT JOIN active USING (c, m) WINDOW w AS (PARTITION BY c ORDER BY m)"""
