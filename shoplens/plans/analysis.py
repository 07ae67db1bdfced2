"""Exploratory statistics and hypothesis tests over the model features.

Every statistic is one or a few Spark aggregates; only the aggregated
numbers (counts, sums, a handful of order statistics) reach the driver,
where the closed-form test formulas are applied.
"""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.functions.distributions import clean, corr_p_value, t_two_sided
from shoplens.operators.contingency import chi_square, cramers_v
from shoplens.operators.ordering import ordered_totals
from shoplens.operators.quantiles import exact_quantiles, exact_quantile_values
from shoplens.operators.scalars import with_scalars
from shoplens.plans.design import CATEGORICAL_FEATURES
from shoplens.plans.features import (candidate_features_geo_from,
                                     SEGMENTATION_ORDER_FEATURES_SQL, HAVERSINE_SQL,
                                     TRAINING_COLUMNS, model_features_geo_from,
                                     segmentation_order_features_from,
                                     repeat_purchase_features_from, scoring_candidates_from,
                                     censoring_cutoff, first_order_per_person_from)
from shoplens.plans.tables import catalog
from shoplens.sources.clean import CLEAN_TABLES_SQL
from shoplens.functions.columns import (cents, floor_days, fractional_days, haversine_km,
                                        ratio_round)

LABEL = "repeat_purchase"
NUMERIC_FEATURES = [
    "num_items", "items_price", "freight_value", "payment_value", "payment_installments",
    "review_score", "delivery_time_days", "delivery_delay_days",
    "customer_seller_distance_km", "same_state", "seller_state_seller_count",
]
GEO_FEATURES = ["customer_seller_distance_km", "same_state", "seller_state_seller_count"]
GEO_DRIVERS = ["freight_value", "delivery_time_days", "delivery_delay_days", "payment_value",
               "items_price"]
DELIVERY_TRIO = ["review_score", "delivery_delay_days", "delivery_time_days"]
MAX_DISTANCE_KM = 20015.09


def _geo(spark: SparkSession, base: str) -> DataFrame:
    return model_features_geo_from(catalog(spark, base))


def _long(df: DataFrame, cols: list[str]) -> DataFrame:
    """(feature, value) rows: one per row and listed column, as doubles."""
    pairs = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value"))
                      for c in cols])
    return df.select(F.explode(pairs).alias("p")).select("p.feature", "p.value")


def feature_missingness(spark: SparkSession, base: str) -> DataFrame:
    """Missing count and share per column of the training features."""
    df = repeat_purchase_features_from(catalog(spark, base))
    agg = df.agg(F.count(F.lit(1)).alias("__n"),
                 *[F.sum(F.col(c).isNull().cast("long")).alias(c) for c in TRAINING_COLUMNS])
    stack = ", ".join(f"'{c}', `{c}`" for c in TRAINING_COLUMNS)
    rows = agg.select("__n", F.expr(f"stack({len(TRAINING_COLUMNS)}, {stack}) as (column_name, missing_count)"))
    return rows.select("column_name",
                       F.coalesce(F.col("missing_count"), F.lit(0)).cast("long").alias("missing_count"),
                       F.when(F.col("__n") > 0, F.coalesce(F.col("missing_count"), F.lit(0)) * 100.0
                              / F.col("__n")).alias("missing_pct"))


def _check_rows(spark: SparkSession, rows: list[tuple[str, int]]) -> DataFrame:
    df = spark.createDataFrame(rows, "check_name string, violations bigint")
    return df.withColumn("passed", F.col("violations") == 0)


def null_pattern_consistency(spark: SparkSession, base: str) -> DataFrame:
    """Geo features are NULL exactly when their inputs are NULL."""
    g = _geo(spark, base)
    state_in = F.col("customer_state").isNull() | F.col("seller_state").isNull()
    coord_in = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in
                                           ["customer_lat", "customer_lng", "seller_lat", "seller_lng"]])
    r = g.agg(
        F.sum((F.col("same_state").isNull() != state_in).cast("long")).alias("a"),
        F.sum((F.col("customer_seller_distance_km").isNull() != coord_in).cast("long")).alias("b"),
    ).first()
    return _check_rows(spark, [("same_state_null", r["a"] or 0), ("distance_null", r["b"] or 0)])


def feature_domain_checks(spark: SparkSession, base: str) -> DataFrame:
    """Value-range, uniqueness, gate and population checks on the feature tables."""
    t = catalog(spark, base)
    tr, sc, g = repeat_purchase_features_from(t), scoring_candidates_from(t), model_features_geo_from(t)
    a = tr.agg(
        F.count(F.lit(1)).alias("n"), F.countDistinct("customer_unique_id").alias("d"),
        F.avg(LABEL).alias("rate"),
        F.sum((~F.col(LABEL).isin(0, 1)).cast("long")).alias("label_bad"),
        F.sum((F.col("delivery_time_days") < 0).cast("long")).alias("neg_dt"),
        F.sum((F.col("seller_state_seller_count") < 1).cast("long")).alias("bad_count"),
        F.sum((F.col("review_score").isNotNull()
               & (F.col("review_delay_days").isNull() | (F.col("review_delay_days") > 30)))
              .cast("long")).alias("gate")).first()
    s = sc.agg(F.count(F.lit(1)).alias("n"), F.countDistinct("customer_unique_id").alias("d")).first()
    dist = g.agg(F.sum(((F.col("customer_seller_distance_km") < 0)
                        | (F.col("customer_seller_distance_km") > MAX_DISTANCE_KM)).cast("long"))
                 .alias("v")).first()["v"] or 0
    both = tr.select("customer_unique_id").join(sc.select("customer_unique_id"),
                                                "customer_unique_id").count()
    rate = a["rate"]
    rows = [
        ("t_unique_person", a["n"] - a["d"]), ("s_unique_person", s["n"] - s["d"]),
        ("label_domain", a["label_bad"] or 0),
        ("repeat_rate_bounds", 0 if rate is not None and 0 < rate < 0.5 else 1),
        ("delivery_time_nonnegative", a["neg_dt"] or 0),
        ("seller_count_positive", a["bad_count"] or 0),
        ("review_gate", a["gate"] or 0), ("distance_range", dist),
        ("disjoint_populations", both), ("s_not_empty", 1 if s["n"] == 0 else 0),
    ]
    return _check_rows(spark, rows)


def cutoff_window_checks(spark: SparkSession, base: str) -> DataFrame:
    """Gap in whole days from each population's first purchase to the data's last one."""
    t = catalog(spark, base)
    bounds = censoring_cutoff(t.orders).select("max_purchase")
    first = first_order_per_person_from(t).select("customer_unique_id", "first_purchase_ts")

    def gaps(pop: DataFrame, name: str) -> DataFrame:
        joined = pop.select("customer_unique_id").join(first, "customer_unique_id")
        rows = with_scalars(joined, bounds).select(
            floor_days("max_purchase", "first_purchase_ts").alias("gap"))
        return rows.agg(F.count(F.lit(1)).alias("persons"), F.min("gap").alias("min_gap_days"),
                        F.max("gap").alias("max_gap_days")).select(F.lit(name).alias("population"), "*")

    out = gaps(repeat_purchase_features_from(t), "training").unionByName(
        gaps(scoring_candidates_from(t), "candidates"))
    ok = F.when(F.col("population") == "training", F.col("min_gap_days") >= 85).otherwise(
        (F.col("min_gap_days") >= 0) & (F.col("max_gap_days") <= 95))
    return out.select("population", F.col("persons").cast("long"),
                      F.col("min_gap_days").cast("long"), F.col("max_gap_days").cast("long"),
                      F.when(F.col("persons") > 0, ok).alias("passed"))


DESCRIBE_QS = [0.05, 0.25, 0.5, 0.75, 0.9, 0.95, 0.99]


def distance_describe(spark: SparkSession, base: str,
                      column: str = "customer_seller_distance_km") -> DataFrame:
    """Count, missing share, moments and exact percentiles of one column."""
    g = _geo(spark, base)
    m = g.agg(F.count(F.lit(1)).alias("rows"), F.count(column).alias("count"),
              F.avg(column).alias("mean"), F.stddev_samp(column).alias("std"),
              F.min(column).alias("min"), F.max(column).alias("max")).first()
    q = exact_quantile_values(g, column, DESCRIBE_QS)
    row = (m["count"], (100.0 * (m["rows"] - m["count"]) / m["rows"]) if m["rows"] else None,
           clean(m["mean"]), clean(m["std"]), clean(m["min"]),
           *[clean(q[x]) for x in DESCRIBE_QS], clean(m["max"]))
    schema = ("count bigint, missing_pct double, mean double, std double, min double, "
              "p05 double, p25 double, p50 double, p75 double, p90 double, p95 double, "
              "p99 double, max double")
    return spark.createDataFrame([row], schema)


def feature_histogram(spark: SparkSession, base: str,
                      column: str = "customer_seller_distance_km", bins: int = 60) -> DataFrame:
    """Equal-width histogram over [min, max], the last bin closed, empty bins kept."""
    g = _geo(spark, base).select(F.col(column).cast("double").alias("x")).where(F.col("x").isNotNull())
    b = g.agg(F.min("x").alias("a"), F.max("x").alias("b")).first()
    schema = "bin int, bin_start double, bin_end double, count bigint"
    if b["a"] is None:
        return spark.createDataFrame([], schema)
    lo, hi = float(b["a"]), float(b["b"])
    nb = 1 if lo == hi else bins
    width = (hi - lo) / nb if nb > 1 else 0.0
    idx = (F.lit(1) if nb == 1 else
           (F.least(F.floor((F.col("x") - lo) / width), F.lit(nb - 1)) + 1)).cast("int")
    counts = g.groupBy(idx.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    frame = spark.range(1, nb + 1).select(F.col("id").cast("int").alias("bin"))
    out = frame.join(counts, "bin", "left").select(
        "bin", (F.lit(lo) + (F.col("bin") - 1) * width).alias("bin_start"),
        F.when(F.col("bin") == nb, F.lit(hi)).otherwise(F.lit(lo) + F.col("bin") * width).alias("bin_end"),
        F.coalesce("count", F.lit(0)).cast("long").alias("count"))
    return out.orderBy("bin")


def repeat_rate_by_same_state(spark: SparkSession, base: str) -> DataFrame:
    """Repeat rate and mean distance for same-state vs cross-state first orders."""
    return (_geo(spark, base).groupBy("same_state").agg(
        F.count(F.lit(1)).alias("n"), (F.avg(LABEL) * 100.0).alias("repeat_rate_pct"),
        F.avg("customer_seller_distance_km").alias("mean_distance_km"))
        .orderBy(F.col("same_state").desc_nulls_last()))


def repeat_rate_by_level(spark: SparkSession, base: str, column: str = "payment_type") -> DataFrame:
    """Count and repeat rate per level of a categorical feature, largest first."""
    return (_geo(spark, base).where(F.col(column).isNotNull())
            .groupBy(F.col(column).cast("string").alias("level"))
            .agg(F.count(F.lit(1)).alias("count"), F.avg(LABEL).alias("repeat_rate"))
            .orderBy(F.col("count").desc(), F.col("level").asc()))


def top_categories_repeat_rate(spark: SparkSession, base: str, n: int = 10) -> DataFrame:
    """Repeat rate of the n most frequent first-order categories."""
    g = _geo(spark, base).where(F.col("product_category").isNotNull())
    per = g.groupBy("product_category").agg(F.count(F.lit(1)).alias("rows"),
                                            F.avg(LABEL).alias("repeat_rate"))
    top = per.orderBy(F.col("rows").desc(), F.col("product_category").asc()).limit(n)
    return top.orderBy(F.col("repeat_rate").asc(), F.col("product_category").asc())


def class_balance(spark: SparkSession, base: str, column: str = LABEL) -> DataFrame:
    """Value counts (NULL included) with their share of all rows."""
    g = _geo(spark, base)
    counts = g.groupBy(F.col(column).cast("string").alias("value")).agg(
        F.count(F.lit(1)).alias("count"))
    total = g.agg(F.count(F.lit(1)).alias("__all"))
    return (with_scalars(counts, total)
            .select("value", "count", (F.col("count") * 100.0 / F.col("__all")).alias("pct"))
            .orderBy(F.col("count").desc(), F.col("value").asc_nulls_last()))


def box_stats_by_label(spark: SparkSession, base: str,
                       column: str = "customer_seller_distance_km") -> DataFrame:
    """Five-number summary, whiskers and outlier count of a column per label."""
    g = _geo(spark, base).select(LABEL, F.col(column).cast("double").alias("x")).where(
        F.col("x").isNotNull())
    q = exact_quantiles(g, "x", [0.25, 0.5, 0.75], group_by=[LABEL])
    if not q:
        return spark.createDataFrame([], "repeat_purchase int, n bigint, min double, q1 double, "
                                         "median double, q3 double, max double, whisker_low double, "
                                         "whisker_high double, outliers bigint")
    fences = spark.createDataFrame(
        [(k[0], v[0.25], v[0.5], v[0.75], v[0.25] - 1.5 * (v[0.75] - v[0.25]),
          v[0.75] + 1.5 * (v[0.75] - v[0.25])) for k, v in q.items()],
        "repeat_purchase int, q1 double, median double, q3 double, lo double, hi double")
    j = g.join(F.broadcast(fences), LABEL)
    out = j.groupBy(LABEL, "q1", "median", "q3").agg(
        F.count(F.lit(1)).alias("n"), F.min("x").alias("min"), F.max("x").alias("max"),
        F.min(F.when(F.col("x") >= F.col("lo"), F.col("x"))).alias("whisker_low"),
        F.max(F.when(F.col("x") <= F.col("hi"), F.col("x"))).alias("whisker_high"),
        F.sum(((F.col("x") < F.col("lo")) | (F.col("x") > F.col("hi"))).cast("long")).alias("outliers"))
    return out.select(F.col(LABEL).cast("int"), "n", "min", "q1", "median", "q3", "max",
                      "whisker_low", "whisker_high", "outliers").orderBy(LABEL)


def tail_check_p99(spark: SparkSession, base: str) -> DataFrame:
    """Rows beyond 3x the exact 99th percentile, per numeric feature."""
    long = _long(_geo(spark, base), NUMERIC_FEATURES).where(F.col("value").isNotNull())
    p99 = exact_quantiles(long, "value", [0.99], group_by=["feature"])
    lim = spark.createDataFrame([(k[0], v[0.99]) for k, v in p99.items()] or [("", None)],
                                "feature string, p99 double")
    counts = long.join(F.broadcast(lim), "feature").groupBy("feature", "p99").agg(
        F.count(F.lit(1)).alias("nn"),
        F.sum((F.col("value") > 3 * F.col("p99")).cast("long")).alias("rows_beyond"))
    names = spark.createDataFrame([(f, i) for i, f in enumerate(NUMERIC_FEATURES)],
                                  "feature string, __o int")
    return (names.join(counts, "feature", "left")
            .select("feature", "p99", F.coalesce("rows_beyond", F.lit(0)).cast("long").alias("rows_beyond"),
                    (F.col("rows_beyond") * 100.0 / F.col("nn")).alias("pct_beyond"), "__o")
            .orderBy("__o").drop("__o"))


def _corr_table(df: DataFrame, pairs: list[tuple[str, str]]) -> dict[tuple[str, str], tuple]:
    """{(a, b): (n, r)} over pairwise-complete rows, one aggregate for all pairs."""
    aggs = []
    for i, (a, b) in enumerate(pairs):
        both = F.col(a).isNotNull() & F.col(b).isNotNull()
        aggs += [F.sum(both.cast("long")).alias(f"n{i}"),
                 F.corr(F.col(a).cast("double"), F.col(b).cast("double")).alias(f"r{i}")]
    row = df.agg(*aggs).first()
    return {p: (row[f"n{i}"] or 0, clean(row[f"r{i}"])) for i, p in enumerate(pairs)}


def point_biserial_ranking(spark: SparkSession, base: str) -> DataFrame:
    """Correlation of each numeric feature with the label, ranked by |r|."""
    g = _geo(spark, base)
    tab = _corr_table(g, [(f, LABEL) for f in NUMERIC_FEATURES])
    rows = []
    for f in NUMERIC_FEATURES:
        n, r = tab[(f, LABEL)]
        if n < 2:
            r = None
        rows.append((f, r, corr_p_value(r, n), n, f in GEO_FEATURES))
    ordered = sorted(rows, key=lambda x: (x[1] is None, -abs(x[1]) if x[1] is not None else 0, x[0]))
    out = [(*x, i + 1) for i, x in enumerate(ordered)]
    return spark.createDataFrame(out, "feature string, r double, p_value double, n bigint, "
                                      "is_geo_feature boolean, rank int")


def geo_pearson_matrix(spark: SparkSession, base: str) -> DataFrame:
    """Pearson r between each geo feature and the geo features and drivers."""
    g = _geo(spark, base)
    pairs = [(a, b) for a in GEO_FEATURES for b in GEO_FEATURES + GEO_DRIVERS]
    tab = _corr_table(g, pairs)
    rows = []
    for a, b in pairs:
        n, r = tab[(a, b)]
        if n < 2 or r is None:
            r = None
        elif a == b:
            r = 1.0
        rows.append((a, b, n, r))
    return spark.createDataFrame(rows, "geo_feature string, other_feature string, n bigint, r double")


def _average_ranks(df: DataFrame, col: str) -> DataFrame:
    """Average (tie-shared) rank of each distinct value of ``col`` among ``df``'s rows."""
    per = df.groupBy(col).agg(F.count(F.lit(1)).alias("__c"))
    cum = ordered_totals(per, col, sums={"__cum": F.col("__c")})
    return cum.select(col, (F.col("__cum") - (F.col("__c") - 1) / 2.0).alias(f"__rank_{col}"))


def spearman_correlations(spark: SparkSession, base: str) -> DataFrame:
    """Spearman rho (average ranks on ties), p and n for each ordered pair."""
    g = _geo(spark, base).select(*[F.col(c).cast("double").alias(c) for c in DELIVERY_TRIO])
    g = g.persist()
    results = {}
    for i, a in enumerate(DELIVERY_TRIO):
        for b in DELIVERY_TRIO[i:]:
            if a == b:
                s = g.where(F.col(a).isNotNull()).agg(F.count(F.lit(1)).alias("n"),
                                                      F.stddev_pop(a).alias("s")).first()
                n = s["n"]
                ok = n >= 3 and (s["s"] or 0) > 0
                results[(a, a)] = (n, 1.0 if ok else None, 0.0 if ok else None)
                continue
            both = g.where(F.col(a).isNotNull() & F.col(b).isNotNull()).select(a, b)
            ranked = both.join(_average_ranks(both, a), a).join(_average_ranks(both, b), b)
            r = ranked.agg(F.count(F.lit(1)).alias("n"),
                           F.corr(f"__rank_{a}", f"__rank_{b}").alias("rho")).first()
            n, rho = r["n"], clean(r["rho"])
            if n < 3:
                rho = None
            res = (n, rho, corr_p_value(rho, n))
            results[(a, b)] = res
            results[(b, a)] = res
    rows = [(a, b, *results[(a, b)]) for a in DELIVERY_TRIO for b in DELIVERY_TRIO]
    g.unpersist()
    return spark.createDataFrame(rows, "feature_a string, feature_b string, n bigint, rho double, "
                                       "p_value double")


def vif_check(spark: SparkSession, base: str) -> DataFrame:
    """Variance inflation of review score, delivery delay and delivery time."""
    g = _geo(spark, base)
    med = exact_quantile_values(g, "review_score", [0.5])[0.5]
    filled = g.select(F.coalesce(F.col("review_score").cast("double"), F.lit(med)).alias("review_score"),
                      F.col("delivery_delay_days").cast("double"), F.col("delivery_time_days").cast("double"))
    filled = filled.dropna()
    pairs = [(a, b) for i, a in enumerate(DELIVERY_TRIO) for b in DELIVERY_TRIO[i + 1:]]
    tab = _corr_table(filled, pairs)
    k = len(DELIVERY_TRIO)
    corr = np.eye(k)
    bad = False
    for (a, b), (_, r) in tab.items():
        if r is None:
            bad = True
            continue
        i, j = DELIVERY_TRIO.index(a), DELIVERY_TRIO.index(b)
        corr[i, j] = corr[j, i] = r
    rows = []
    try:
        inv = np.linalg.inv(corr) if not bad else None
    except np.linalg.LinAlgError:
        inv = None
    for i, f in enumerate(DELIVERY_TRIO):
        v = clean(inv[i, i]) if inv is not None else None
        verdict = None if v is None else ("ok" if v < 5 else "moderate" if v < 10 else "high")
        rows.append((f, v, verdict))
    return spark.createDataFrame(rows, "feature string, vif double, verdict string")


def welch_from(df: DataFrame, column: str = "review_score") -> dict:
    s = {r[LABEL]: r for r in df.where(F.col(column).isNotNull()).groupBy(LABEL).agg(
        F.count(F.lit(1)).alias("n"), F.avg(column).alias("m"), F.var_samp(column).alias("v")).collect()}
    g1, g0 = s.get(1), s.get(0)
    n1 = g1["n"] if g1 else 0
    n0 = g0["n"] if g0 else 0
    m1 = g1["m"] if g1 else None
    m0 = g0["m"] if g0 else None
    out = {"n_repeat": n1, "n_one_time": n0, "mean_repeat": m1, "mean_one_time": m0,
           "t": None, "dof": None, "p_value": None, "cohens_d": None}
    if n1 >= 2 and n0 >= 2:
        v1, v0 = g1["v"], g0["v"]
        se2 = v1 / n1 + v0 / n0
        if se2 > 0:
            t = (m1 - m0) / math.sqrt(se2)
            dof = se2 ** 2 / ((v1 / n1) ** 2 / (n1 - 1) + (v0 / n0) ** 2 / (n0 - 1))
            out.update(t=t, dof=dof, p_value=t_two_sided(t, dof))
        pooled = ((n1 - 1) * v1 + (n0 - 1) * v0) / (n1 + n0 - 2)
        if pooled > 0:
            out["cohens_d"] = (m1 - m0) / math.sqrt(pooled)
    return out


def review_score_welch_test(spark: SparkSession, base: str) -> DataFrame:
    """Welch t-test of review score between repeat and one-time buyers, with Cohen's d."""
    w = welch_from(_geo(spark, base))
    return spark.createDataFrame(
        [(w["n_repeat"], w["n_one_time"], w["mean_repeat"], w["mean_one_time"], w["t"], w["dof"],
          w["p_value"], w["cohens_d"])],
        "n_repeat bigint, n_one_time bigint, mean_repeat double, mean_one_time double, t double, "
        "dof double, p_value double, cohens_d double")


def _cells(df: DataFrame, row: str) -> dict[tuple, int]:
    return {(r[row], r[LABEL]): r["count"] for r in
            df.where(F.col(row).isNotNull()).groupBy(row, LABEL).count().collect()}


def payment_type_chi_from(df: DataFrame) -> dict:
    return chi_square(_cells(df, "payment_type"))


def payment_type_chi_square(spark: SparkSession, base: str) -> DataFrame:
    """Chi-square test of independence of payment type and repeat purchase."""
    c = payment_type_chi_from(_geo(spark, base))
    return spark.createDataFrame([(c["levels"], c["n"], c["chi2"], c["dof"], c["p_value"])],
                                 "levels bigint, n bigint, chi2 double, dof bigint, p_value double")


def same_state_cramers_v(spark: SparkSession, base: str) -> DataFrame:
    """Continuity-corrected chi-square and Cramér's V of same-state vs repeat."""
    c = chi_square(_cells(_geo(spark, base), "same_state"), yates=True)
    ok = c["rows"] == 2 and c["cols"] == 2
    chi2 = c["chi2"] if ok else None
    return spark.createDataFrame(
        [(c["n"], chi2, 1, chi2_p(chi2), cramers_v(chi2, c["n"], c["rows"], c["cols"]) if ok else None)],
        "n bigint, chi2 double, dof bigint, p_value double, cramers_v double")


def chi2_p(chi2):
    from shoplens.functions.distributions import chi2_sf
    return None if chi2 is None else chi2_sf(chi2, 1)


def approx_delivery_percentiles(spark: SparkSession, base: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate delivery-time percentiles per customer state (mergeable sketches)."""
    t = catalog(spark, base)
    rows = (t.orders.join(t.customers.select("customer_id", "customer_state"), "customer_id")
            .select("customer_state", fractional_days("order_delivered_customer_date",
                                                      "order_purchase_timestamp").alias("d"))
            .where(F.col("d").isNotNull()))
    q = F.percentile_approx("d", [0.5, 0.9, 0.99], accuracy)
    return rows.groupBy("customer_state").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "customer_state", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
        F.col("q")[2].alias("p99"))


def approx_monthly_buyers(spark: SparkSession, base: str, rsd: float = 0.01) -> DataFrame:
    """Exact orders and approximate distinct buyers (HyperLogLog++) per purchase month."""
    t = catalog(spark, base)
    rows = (t.orders.where(F.col("order_purchase_timestamp").isNotNull())
            .join(t.customers.select("customer_id", "customer_unique_id"), "customer_id"))
    return (rows.groupBy(F.date_format("order_purchase_timestamp", "yyyy-MM").alias("month"))
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.approx_count_distinct("customer_unique_id", rsd).alias("buyers_approx"))
            .orderBy("month"))


# Customer-to-seller distance bands in km: (label, lower bound inclusive, upper bound exclusive).
DISTANCE_BANDS = [
    ("under 100 km", 0.0, 100.0),
    ("100-500 km", 100.0, 500.0),
    ("500-1000 km", 500.0, 1000.0),
    ("1000-2000 km", 1000.0, 2000.0),
    ("2000 km and more", 2000.0, None),
]


def delivery_days_by_distance_band(spark: SparkSession, base: str) -> DataFrame:
    """Mean delivery time and freight of delivered orders by customer-to-seller distance.

    Every delivered order (not only first orders) with both positions known
    is placed in a distance band by the great-circle distance between the
    customer's and the main seller's zip-prefix positions.  Delivery time is
    purchase to delivery in days; both means are rounded with exact integer
    arithmetic (microseconds and cents).  One grouped pass, partial
    aggregates map-side.
    """
    t = catalog(spark, base)
    rows = segmentation_order_features_from(t).where(
        F.col("order_delivered_customer_date").isNotNull()
        & F.col("order_purchase_timestamp").isNotNull())
    km = haversine_km(F.col("customer_lat"), F.col("customer_lng"),
                      F.col("seller_lat"), F.col("seller_lng"))
    band = None
    for i, (_, lo, hi) in enumerate(DISTANCE_BANDS):
        cond = km >= lo if hi is None else (km >= lo) & (km < hi)
        band = F.when(cond, F.lit(i)) if band is None else band.when(cond, F.lit(i))
    micros = F.timestamp_diff("MICROSECOND", F.col("order_purchase_timestamp"),
                              F.col("order_delivered_customer_date"))
    per_band = (rows.select(band.alias("band_order"), micros.alias("us"),
                            cents("freight_value").alias("freight_cents"))
                .where(F.col("band_order").isNotNull())
                .groupBy("band_order")
                .agg(F.count(F.lit(1)).alias("delivered_orders"),
                     F.sum("us").alias("us"),
                     F.sum("freight_cents").alias("freight_cents"),
                     F.count("freight_cents").alias("with_freight")))
    labels = F.element_at(F.array(*[F.lit(name) for name, _, _ in DISTANCE_BANDS]),
                          F.col("band_order") + 1)
    return (per_band.select(
                labels.alias("distance_band"), F.col("band_order").cast("int"),
                F.col("delivered_orders").cast("long"),
                ratio_round(F.col("us"), F.col("delivered_orders") * F.lit(86_400_000_000), 4)
                .alias("avg_delivery_days"),
                ratio_round(F.col("freight_cents"), F.col("with_freight") * 100, 2)
                .alias("avg_freight_value"))
            .orderBy("band_order"))


DELIVERY_DAYS_BY_DISTANCE_BAND_SQL = """
WITH q AS (""" + SEGMENTATION_ORDER_FEATURES_SQL + """),
k AS (SELECT *, """ + HAVERSINE_SQL.format(lat1="customer_lat", lng1="customer_lng",
                                           lat2="seller_lat", lng2="seller_lng") + """ AS km
      FROM q WHERE order_delivered_customer_date IS NOT NULL
        AND order_purchase_timestamp IS NOT NULL
        AND customer_lat IS NOT NULL AND customer_lng IS NOT NULL
        AND seller_lat IS NOT NULL AND seller_lng IS NOT NULL),
b AS (SELECT CASE WHEN km < 100 THEN 0 WHEN km < 500 THEN 1 WHEN km < 1000 THEN 2
                  WHEN km < 2000 THEN 3 ELSE 4 END AS band_order,
             epoch_us(order_delivered_customer_date) - epoch_us(order_purchase_timestamp) AS us,
             CAST(round(freight_value * 100) AS BIGINT) AS fc
      FROM k WHERE km IS NOT NULL),
g AS (SELECT band_order, count(*) AS n, sum(us) AS us, sum(fc) AS fc, count(fc) AS nf
      FROM b GROUP BY band_order)
SELECT ['under 100 km', '100-500 km', '500-1000 km', '1000-2000 km',
        '2000 km and more'][band_order + 1] AS distance_band,
       CAST(band_order AS INTEGER) AS band_order, n AS delivered_orders,
       CASE WHEN us >= 0 THEN (2 * 10000 * us + n * 86400000000) // (2 * n * 86400000000)
            ELSE -((2 * 10000 * (-us) + n * 86400000000) // (2 * n * 86400000000)) END
         / 10000.0 AS avg_delivery_days,
       CASE WHEN nf > 0 THEN
         CASE WHEN fc >= 0 THEN (200 * fc + 100 * nf) // (200 * nf)
              ELSE -((200 * (-fc) + 100 * nf) // (200 * nf)) END / 100.0 END AS avg_freight_value
FROM g ORDER BY band_order"""


def training_candidate_drift(spark: SparkSession, base: str) -> DataFrame:
    """How far each model feature's values differ between fitted and scored persons.

    Numeric features: the greatest distance between the two running shares over
    the merged distinct values.  Categories: half the sum of the differences
    between the levels' shares.  Values are counted before they are compared,
    so a value that most people share costs one row.
    """
    t = catalog(spark, base)
    sides = {"train": model_features_geo_from(t), "candidate": candidate_features_geo_from(t)}
    features = NUMERIC_FEATURES + CATEGORICAL_FEATURES

    def pair(feature: str) -> Column:
        number = F.col(feature).cast("double") if feature in NUMERIC_FEATURES else F.lit(None).cast("double")
        level = F.lit(None).cast("string") if feature in NUMERIC_FEATURES else F.col(feature)
        return F.struct(F.lit(feature).alias("feature"), number.alias("number"), level.alias("level"))

    def counted(side: str) -> DataFrame:
        values = sides[side].select(F.explode(F.array(*map(pair, features))).alias("value")).select("value.*")
        return values.groupBy("feature", "number", "level").agg(F.count("*").alias(side))

    both = (counted("train").unionByName(counted("candidate"), allowMissingColumns=True).groupBy("feature", "number", "level")
            .agg(*[F.coalesce(F.sum(side), F.lit(0)).alias(side) for side in sides]))
    known = F.col("number").isNotNull() | F.col("level").isNotNull()
    totals = both.groupBy("feature").agg(*[F.sum(side).alias(f"{side}_rows") for side in sides],
                                         *[F.sum(F.when(known, F.col(side)).otherwise(0)).alias(f"{side}_known") for side in sides])
    totals = totals.select("*", *[F.nullif(F.col(f"{side}_{part}"), F.lit(0)).alias(f"{side}_{part}_or_null") for side in sides for part in ("rows", "known")])

    def gap(suffix: str) -> Column:
        train, candidate = (F.col(f"{side}{suffix}") / F.col(f"{side}_known_or_null") for side in sides)
        return F.abs(train - candidate)

    running = ordered_totals(both.where("number is not null"), "number", partition_by=["feature"], sums={f"{side}_up_to": F.col(side) for side in sides})
    numeric = running.join(totals, "feature").groupBy("feature").agg(F.max(gap("_up_to")).alias("drift"))
    levels = both.where("level is not null").join(totals, "feature").groupBy("feature").agg((F.sum(gap("")) / 2).alias("drift"))
    every = spark.createDataFrame([(f,) for f in features], "feature string").join(totals, "feature", "left").join(numeric.unionByName(levels), "feature", "left")
    # Fourteen rows, one per feature, are ranked.
    by_drift = Window.orderBy(F.col("drift").desc_nulls_last(), "feature")
    return every.select("feature", *[(1 - F.col(f"{side}_known") / F.col(f"{side}_rows_or_null")).alias(f"{side}_null_share") for side in sides],
                        "drift", F.row_number().over(by_drift).alias("drift_rank"))


def review_terms_by_score(spark: SparkSession, base: str) -> DataFrame:
    """Every word of the reviews' messages with the share of bad scores where it stands.

    ``lift`` compares that share with the one of all reviews that have words.
    """
    reviews = catalog(spark, base).reviews.where("review_score is not null and review_comment_message is not null")
    terms = F.array_distinct(F.transform(F.regexp_extract_all("review_comment_message", F.lit(r"\p{L}[\p{L}\p{M}]*"), F.lit(0)), F.lower))
    said = reviews.select((F.col("review_score") <= 2).cast("long").alias("low"), terms.alias("terms")).where("size(terms) > 0")
    per_term = said.select("low", F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("reviews"), F.sum("low").alias("low_reviews"))
    share = F.col("low_reviews") / F.col("reviews")
    return with_scalars(per_term, said.agg(F.avg("low").alias("usual"))).select(
        "term", "reviews", "low_reviews", share.alias("low_share"), F.when(F.col("usual") > 0, share / F.col("usual")).alias("lift"))


REVIEW_TERMS_BY_SCORE_SQL = CLEAN_TABLES_SQL + r""",
said AS (
  SELECT review_score <= 2 AS low, list_distinct(list_transform(regexp_extract_all(review_comment_message, '\p{L}[\p{L}\p{M}]*'), lambda t: lower(t))) AS terms
  FROM reviews WHERE review_score IS NOT NULL AND review_comment_message IS NOT NULL
), per_term AS (SELECT unnest(terms) AS term, low FROM said)
SELECT term, count(*) AS reviews, count(*) FILTER (low) AS low_reviews, avg(low::INT) AS low_share,
  avg(low::INT) / nullif((SELECT avg(low::INT) FROM said WHERE len(terms) > 0), 0) AS lift
FROM per_term GROUP BY term"""
