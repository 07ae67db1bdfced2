"""Repeat-purchase propensity: split, cross-validation, fit, explain, score.

Models are Spark ML fits on an assembled design (see ``design.py``); the
driver only holds the fitted coefficients and a few aggregated metrics.
"""

from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.functions.columns import display_name
from shoplens.functions.distributions import chi2_sf, clean, normal_two_sided
from shoplens.operators.logit import Logit, fit_logit
from shoplens.operators.ordering import ordered_totals, rank_and_decile
from shoplens.operators.scalars import with_scalars
from shoplens.operators.scoring import auc_ap, bootstrap_intervals, score_metrics_from
from shoplens.plans.design import CATEGORICAL_FEATURES, LABEL, NUMERIC_FEATURES, Design, fit_design, fit_designs
from shoplens.plans.features import candidate_features_geo_from, model_features_geo_from
from shoplens.plans.tables import Tables, catalog
from shoplens.sources.sinks import current_version, export, run_stamp, write_table

ID = "customer_unique_id"
SEED = 42
TEST_SHARE = 0.2
FOLDS = 5
CHOOSE_MARGIN = 0.01
Z_95 = 1.959964
MODEL_NAMES = {False: "Balanced logit, single features", True: "Balanced logit, features and their products"}


# ---------------------------------------------------------------- split

def split_from(t: Tables, seed: int = SEED) -> DataFrame:
    """Stratified 80/20 split and 5 stratified folds, a pure function of id and seed.

    Within each label, persons are ordered by a seeded hash of their id; the
    first round(20 %) go to test and the rest are dealt round-robin into
    folds, so both sides keep the label rate and every run agrees.
    """
    def build():
        g = model_features_geo_from(t).select(ID, F.col(LABEL).cast("int").alias(LABEL))
        u = F.pmod(F.xxhash64(F.col(ID), F.lit(seed)), F.lit(1 << 53)).cast("double") / float(1 << 53)
        ranked = ordered_totals(g.withColumn("__u", u), "__u", tie_breakers=[F.col(ID)],
                                partition_by=[LABEL], position="__pos", group_size="__n")
        n_test = F.floor(F.col("__n") * TEST_SHARE + 0.5)
        out = ranked.select(
            ID, LABEL,
            F.when(F.col("__pos") <= n_test, "test").otherwise("train").alias("split"),
            F.when(F.col("__pos") > n_test,
                   F.pmod(F.col("__pos") - n_test - 1, F.lit(FOLDS))).cast("int").alias("fold"))
        return write_table(out, "train_test_split", "model")
    return t.memo("split", build)


def train_test_split(spark: SparkSession, base: str) -> DataFrame:
    """Each labelled person assigned to train or test (80/20, stratified)."""
    return split_from(catalog(spark, base)).select(ID, LABEL, "split")


MODEL_COLUMNS = [ID, LABEL, *NUMERIC_FEATURES, *CATEGORICAL_FEATURES]


def _split_rows(t: Tables) -> DataFrame:
    """What the models read of each labelled person, with its side and fold; joined and stored once."""
    def build():
        rows = model_features_geo_from(t).select(*MODEL_COLUMNS).join(split_from(t).select(ID, "split", "fold"), ID)
        return write_table(rows, "split_features", "model")
    return t.keep("split_features", build)


def _rows(t: Tables, which: str) -> DataFrame:
    """Labelled feature rows of the ``train``/``test`` side, or ``all``."""
    if which == "all":
        return model_features_geo_from(t).select(*MODEL_COLUMNS, F.lit(None).cast("int").alias("fold"))
    return _split_rows(t).where(F.col("split") == which).drop("split")


# ---------------------------------------------------------------- fitting

def _balanced(df: DataFrame) -> DataFrame:
    """Add w = n / (2 * n_label): both classes carry equal total weight."""
    counts = df.groupBy(LABEL).count().collect()
    n = sum(r["count"] for r in counts)
    k = len(counts)
    w = {r[LABEL]: n / (k * r["count"]) for r in counts}
    expr = F.lit(0.0)
    for label, weight in w.items():
        expr = F.when(F.col(LABEL) == label, F.lit(weight)).otherwise(expr)
    return df.withColumn("w", expr)


ROWS_PER_FIT_PARTITION = 200_000


def _fitting_rows(design: Design, rows: DataFrame, weight: str | None = None) -> DataFrame:
    """``rows`` as the fit reads them, cached: compact features, label and weight.

    The design has some hundred columns, most of them products and flags, so
    they are made anew in each pass rather than stored or moved.
    """
    parts = max(1, math.ceil(rows.count() / ROWS_PER_FIT_PARTITION))
    return rows.select(design.compact().alias("x"), F.col(LABEL).cast("double").alias("y"),
                       (F.col(weight) if weight else F.lit(1.0)).alias("w")).coalesce(parts).persist()


def fit_penalised(design: Design, rows: DataFrame) -> Logit:
    """L2 logistic regression, C = 1, balanced class weights, free intercept."""
    data = _fitting_rows(design, _balanced(rows), "w")
    model = fit_logit(data, len(design.names), penalty=1.0, expand=design.expand)
    data.unpersist()
    return model


def fit_unpenalised(design: Design, rows: DataFrame) -> Logit:
    """The maximum-likelihood fit, every row counting once."""
    data = _fitting_rows(design, rows)
    model = fit_logit(data, len(design.names), expand=design.expand)
    data.unpersist()
    return model


def predict(design: Design, model: Logit, rows: DataFrame, keep: list[str]) -> DataFrame:
    """Rows with ``repeat_probability`` = P(label 1) from the fitted model."""
    scored = model.log_odds(rows.select(*keep, design.compact().alias("x")), design.expand)
    return scored.select(*keep, (1.0 / (1.0 + F.exp(-F.col("log_odds")))).alias("repeat_probability"))


def fitted_model(t: Tables, interactions: bool, fit_on: str = "train"):
    """(design, model) fitted on the ``train`` rows or on ``all`` labelled rows."""
    def build():
        rows = _rows(t, fit_on).persist()
        design = fit_design(rows, interactions)
        model = fit_penalised(design, rows)
        rows.unpersist()
        return design, model
    return t.keep(f"model:{fit_on}:{interactions}", build)


# ---------------------------------------------------------------- cross-validation

CV_PARALLELISM = 5


def _fold_models(train: DataFrame, design: Design, k: int) -> list[tuple[Design, Logit]]:
    """The models of both designs fitted with fold ``k`` held out; they read the same stored rows."""
    designs = [design.with_options(interactions=interactions) for interactions in (False, True)]
    data = _fitting_rows(design, _balanced(train.where(F.col("fold") != k)), "w")
    with ThreadPoolExecutor(max_workers=len(designs)) as pool:
        models = list(pool.map(lambda d: fit_logit(data, len(d.names), penalty=1.0, expand=d.expand), designs))
    data.unpersist()
    return list(zip(designs, models, strict=True))


def cv_results(t: Tables) -> list[dict]:
    """Mean train/validation AP over 5 stratified folds for both designs.

    The folds are independent Spark jobs and are submitted concurrently (as
    Spark ML's CrossValidator does with ``parallelism``).  The scores of all
    ten models are put in order together.
    """
    def build():
        train = _rows(t, "train").persist()
        held_out = F.explode(F.array(*[F.lit(k) for k in range(FOLDS)]))
        designs = fit_designs(train.withColumn("held_out", held_out).where("held_out != fold"), "held_out")
        folds = sorted(designs)
        with ThreadPoolExecutor(max_workers=CV_PARALLELISM) as pool:
            models = list(pool.map(lambda k: _fold_models(train, designs[k], k), folds))
        tasks = [(inter, k) for inter in (False, True) for k in folds]
        results = [(None, None)] * len(tasks)
        if tasks:
            scored = reduce(DataFrame.unionAll, [
                predict(*models[folds.index(k)][inter], train, [LABEL, "fold"]).select(
                    F.lit(i).alias("model"), (F.col("fold") == k).alias("held_out"), LABEL, "repeat_probability")
                for i, (inter, k) in enumerate(tasks)]).persist()
            aps = {(r["model"], r["held_out"]): r["average_precision"]
                   for r in auc_ap(scored, "repeat_probability", LABEL, partition_by=["model", "held_out"]).collect()}
            results = [(aps.get((i, False)), aps.get((i, True))) for i in range(len(tasks))]
            scored.unpersist()
        out = []
        for inter in (False, True):
            res = [r for (i, _), r in zip(tasks, results) if i == inter]
            out.append({"model": "interactions" if inter else "base",
                        "mean_train_ap": _mean([r[0] for r in res]),
                        "mean_val_ap": _mean([r[1] for r in res])})
        base, inter = out
        choose_inter = (inter["mean_val_ap"] is not None and base["mean_val_ap"] is not None
                        and inter["mean_val_ap"] - base["mean_val_ap"] > CHOOSE_MARGIN)
        base["chosen"], inter["chosen"] = not choose_inter, choose_inter
        train.unpersist()
        return out
    return t.keep("cv", build)


def _mean(xs):
    xs = [x for x in xs if x is not None]
    return sum(xs) / len(xs) if xs else None


def chosen_interactions(t: Tables) -> bool:
    return next(r["chosen"] for r in cv_results(t) if r["model"] == "interactions")


def cv_average_precision(spark: SparkSession, base: str) -> DataFrame:
    """Five-fold cross-validated average precision of base and interaction models."""
    rows = [(r["model"], r["mean_train_ap"], r["mean_val_ap"], r["chosen"])
            for r in cv_results(catalog(spark, base))]
    return spark.createDataFrame(rows, "model string, mean_train_ap double, mean_val_ap double, "
                                       "chosen boolean")


# ---------------------------------------------------------------- likelihood-ratio test

def lr_test_from(t: Tables) -> dict:
    """The test compares the eleven numeric features with these and their 55 products."""
    def build():
        train = _rows(t, "train").persist()
        single = fit_design(train, False).numeric_only()
        full = single.with_options(interactions=True)
        with ThreadPoolExecutor(max_workers=2) as pool:
            d_base, d_full = pool.map(lambda d: 2 * fit_unpenalised(d, train).loss, [single, full])
        train.unpersist()
        dof, lr = len(full.names) - len(single.names), d_base - d_full
        return {"lr": lr, "dof": dof, "p_value": chi2_sf(max(lr, 0.0), dof),
                "deviance_base": d_base, "deviance_full": d_full}
    return t.keep("lr_test", build)


def interaction_lr_test(spark: SparkSession, base: str) -> DataFrame:
    """Likelihood-ratio test of the 55 pairwise products of numeric features."""
    r = lr_test_from(catalog(spark, base))
    return spark.createDataFrame([(r["lr"], r["dof"], r["p_value"], r["deviance_base"],
                                   r["deviance_full"])],
                                 "lr double, dof bigint, p_value double, deviance_base double, "
                                 "deviance_full double")


# ---------------------------------------------------------------- coefficients

def _coef_rows(design: Design, model) -> list[tuple[str, float]]:
    coefs = model.coefficients.toArray().tolist()
    return list(zip(design.names, coefs)) + [("intercept", float(model.intercept))]


def _model_name(spark: SparkSession, base: str) -> str:
    return MODEL_NAMES[chosen_interactions(catalog(spark, base))]


def final_model_from(t: Tables, fit_on: str = "train"):
    """(design, model) with the cross-validated interaction choice."""
    return fitted_model(t, chosen_interactions(t), fit_on)


def final_model_coefficients(spark: SparkSession, base: str, fit_on: str = "train") -> DataFrame:
    """Fit the propensity model and return its coefficients; the model is saved."""
    t = catalog(spark, base)
    design, model = final_model_from(t, fit_on)
    saved = [(design.to_json(), model.coefficients.toArray().tolist(), model.intercept)]
    write_table(spark.createDataFrame(saved, "design string, coefficients array<double>, intercept double"),
                f"propensity_{fit_on}", "models")
    return spark.createDataFrame(_coef_rows(design, model), "feature string, coef double")


def odds_ratio_table_from(spark: SparkSession, base: str) -> DataFrame:
    coefs = final_model_coefficients(spark, base).where(F.col("feature") != "intercept")
    return coefs.select(
        F.regexp_replace("feature", r"^(num|cat)__", "").alias("feature"), "coef",
        F.exp("coef").alias("odds_ratio"), F.abs("coef").alias("abs_coef"),
        F.when(F.col("coef") >= 0, "higher repeat odds").otherwise("lower repeat odds")
        .alias("direction")).orderBy(F.col("coef").desc())


def odds_ratio_table(spark: SparkSession, base: str) -> DataFrame:
    """Odds ratios of the model's features, sorted by coefficient; exported."""
    return export(odds_ratio_table_from(spark, base), ODDS_EXPORT, _model_name(spark, base)).orderBy(
        F.col("coef").desc())


def odds_ratio_top_bottom(spark: SparkSession, base: str, n: int = 5) -> DataFrame:
    """The n strongest positive and n strongest negative odds ratios (dense ranks)."""
    from pyspark.sql import Window
    odds = odds_ratio_table_from(spark, base)
    side = F.when(F.col("odds_ratio") >= 1, "positive").otherwise("negative")
    order = F.when(F.col("odds_ratio") >= 1, -F.col("odds_ratio")).otherwise(F.col("odds_ratio"))
    w = Window.partitionBy("side").orderBy("__o")
    ranked = odds.withColumn("side", side).withColumn("__o", order).withColumn(
        "rank", F.dense_rank().over(w))
    label = display_name(F.col("feature"))
    return (ranked.where(F.col("rank") <= n)
            .select("feature", label.alias("label"), "odds_ratio", "side",
                    F.col("rank").cast("int"))
            .orderBy(F.col("side").desc(), "rank", "feature"))


#: How the name of a category's column begins, and the type shown for it.
FEATURE_TYPES = {"customer_state_": "Customer state", "product_category_": "Product category", "payment_type_": "Payment type"}


def odds_ratio_chart(spark: SparkSession, base: str, feature_type: str | None = None, n: int = 5) -> DataFrame:
    """Mean odds ratio per readable label, for the ``n`` strongest features on each side.

    ``feature_type`` keeps one of 'Customer state', 'Product category', 'Payment
    type' and 'Other'; the ranks are taken among the features kept.
    """
    kind = F.lit("Other")
    for start, name in FEATURE_TYPES.items():
        kind = F.when(F.col("feature").startswith(start), name).otherwise(kind)
    label = display_name(F.regexp_replace("feature", "^(" + "|".join(FEATURE_TYPES) + ")", ""))
    odds = odds_ratio_table_from(spark, base).select("odds_ratio", kind.alias("type"), label.alias("label"))
    if feature_type:
        odds = odds.where(F.col("type") == feature_type)
    raises = F.col("odds_ratio") >= 1
    strongest = Window.partitionBy(raises).orderBy(F.when(raises, -F.col("odds_ratio")).otherwise(F.col("odds_ratio")))
    return (odds.withColumn("rank", F.dense_rank().over(strongest)).groupBy("label")
            .agg(F.count("*").alias("features"), F.avg("odds_ratio").alias("avg_odds_ratio"), F.min("rank").alias("rank"))
            .where(F.col("rank") <= n).drop("rank").orderBy(F.col("avg_odds_ratio").desc(), "label"))


def feature_display_names(spark: SparkSession, base: str) -> DataFrame:
    """Readable label and numeric/categorical type for each model feature."""
    odds = odds_ratio_table_from(spark, base)
    return odds.select(
        "feature",
        F.when(F.col("feature").isin(NUMERIC_FEATURES), "numeric").otherwise("categorical")
        .alias("feature_type"),
        display_name(F.col("feature")).alias("display_name"))


ODDS_EXPORT = "repeat_purchase_odds_ratios"
METRICS_EXPORT = "repeat_purchase_model_metrics"
GEO_FEATURES = ["customer_seller_distance_km", "same_state", "seller_state_seller_count"]


def read_previous_odds_export(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """Read an exported odds-ratio CSV back and keep the geo features.

    With no ``path`` it is the last complete export; the first call of all makes one.
    """
    if path is None and (path := current_version(spark, ODDS_EXPORT, "exports")) is None:
        odds_ratio_table(spark, base)
        path = current_version(spark, ODDS_EXPORT, "exports")
    df = (spark.read.option("header", True).option("quote", '"').option("escape", '"')
          .schema("feature string, coef double, odds_ratio double, abs_coef double, direction string")
          .csv(path))
    return (df.where(F.col("feature").isin(GEO_FEATURES))
            .select("feature", "coef", "odds_ratio", "direction")
            .orderBy(F.abs("coef").desc()))


# ---------------------------------------------------------------- Wald intervals

def wald_intervals(spark: SparkSession, base: str, alpha: float = 0.05) -> DataFrame:
    """Unpenalised logit on the design with a reference level dropped per category."""
    t = catalog(spark, base)
    design, model = final_model_from(t)
    wdesign = design.with_options(drop_reference=True)
    fit = fit_unpenalised(wdesign, _rows(t, "train"))
    names = wdesign.names + ["intercept"]
    coefs = fit.coefficients.toArray().tolist() + [fit.intercept]
    ses = fit.standard_errors()
    z_crit = Z_95 if abs(alpha - 0.05) < 1e-12 else _z_quantile(1 - alpha / 2)
    deployed = dict(_coef_rows(design, model))
    rows = []
    for name, b, se in zip(names, coefs, ses):
        se = clean(se)
        z = b / se if se else None
        lo = b - z_crit * se if se is not None else None
        hi = b + z_crit * se if se is not None else None
        rows.append((name, b, se, z, normal_two_sided(z) if z is not None else None, lo, hi,
                     clean(math.exp(lo)) if lo is not None and lo < 700 else None,
                     clean(math.exp(hi)) if hi is not None and hi < 700 else None,
                     (lo > 0 or hi < 0) if lo is not None else None, deployed.get(name)))
    out = spark.createDataFrame(
        rows, "feature string, coef double, se double, z double, p_value double, ci_low double, "
              "ci_high double, or_low double, or_high double, excludes_zero boolean, "
              "deployed_coef double")
    return export(out, "repeat_purchase_confidence_intervals", _model_name(spark, base))


def _z_quantile(p: float) -> float:
    lo, hi = -40.0, 40.0
    for _ in range(200):
        mid = (lo + hi) / 2
        if 0.5 * math.erfc(-mid / math.sqrt(2)) < p:
            lo = mid
        else:
            hi = mid
    return (lo + hi) / 2


# ---------------------------------------------------------------- test-set evaluation

def test_scores_from(t: Tables) -> DataFrame:
    def build():
        design, model = final_model_from(t)
        scored = predict(design, model, _rows(t, "test"), [ID, LABEL]).select(
            ID, "repeat_probability", F.col(LABEL).cast("int").alias("actual_repeat_purchase")).persist()
        ranked = rank_and_decile(scored)
        stored = write_table(ranked.select(ID, "repeat_probability", "actual_repeat_purchase",
                                           "rank", "decile"), "test_set_scores", "model")
        scored.unpersist()
        return stored
    return t.memo("test_scores", build)


def test_set_scores(spark: SparkSession, base: str) -> DataFrame:
    """Held-out persons scored by the fitted model, ranked, with deciles."""
    return test_scores_from(catalog(spark, base))


def rank_and_decile_scores(spark: SparkSession, base: str) -> DataFrame:
    """Rank and decile of the scored live candidates by probability."""
    scored = score_candidates(spark, base).select(ID, "repeat_probability")
    return rank_and_decile(scored)


def candidate_decile_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per decile of the scored live candidates: size, share, score range and
    expected repeat buyers (the sum of probabilities) -- the table a campaign
    planner reads to pick how deep into the ranking to go.

    One grouped pass over the scored table; the overall count enters as a
    literal, and the running share of expected buyers is a window over the
    ten decile rows only.
    """
    scored = score_candidates(spark, base)
    p = F.col("repeat_probability")
    per = scored.groupBy("decile").agg(
        F.count(F.lit(1)).alias("persons"), F.avg(p).alias("mean_probability"),
        F.min(p).alias("min_probability"), F.max(p).alias("max_probability"),
        F.sum(p).alias("expected_repeat_buyers"))
    totals = scored.agg(F.count(F.lit(1)).alias("__n"), F.sum(p).alias("__expected"))
    upto = Window.orderBy("decile").rowsBetween(Window.unboundedPreceding, 0)
    return (with_scalars(per, totals)
            .select(F.col("decile").cast("int"), F.col("persons").cast("long"),
                    (F.col("persons") * 100.0 / F.col("__n")).alias("share_of_persons_pct"),
                    "mean_probability", "min_probability", "max_probability",
                    "expected_repeat_buyers",
                    (F.sum("expected_repeat_buyers").over(upto) * 100.0 / F.col("__expected"))
                    .alias("cumulative_expected_share_pct"))
            .orderBy("decile"))


def score_metrics(spark: SparkSession, base: str) -> DataFrame:
    """ROC-AUC, average precision and top-k capture on the test set."""
    return score_metrics_from(test_scores_from(catalog(spark, base)))


def classification_report(spark: SparkSession, base: str, threshold: float = 0.5) -> DataFrame:
    """Per-class precision/recall/F1 at a threshold, for the model and a majority baseline."""
    t = catalog(spark, base)
    scores = test_scores_from(t)
    train_counts = {r[LABEL]: r["count"] for r in
                    split_from(t).where(F.col("split") == "train").groupBy(LABEL).count().collect()}
    majority = 1 if train_counts.get(1, 0) > train_counts.get(0, 0) else 0
    preds = scores.select(
        F.col("actual_repeat_purchase").alias("y"),
        (F.col("repeat_probability") >= threshold).cast("int").alias("model"),
        F.lit(majority).alias("majority_baseline"))
    cells = preds.groupBy("y", "model", "majority_baseline").count().collect()
    rows = []
    for m in ("model", "majority_baseline"):
        for cls in (0, 1):
            tp = sum(r["count"] for r in cells if r["y"] == cls and r[m] == cls)
            fp = sum(r["count"] for r in cells if r["y"] != cls and r[m] == cls)
            fn = sum(r["count"] for r in cells if r["y"] == cls and r[m] != cls)
            support = tp + fn
            p = tp / (tp + fp) if tp + fp else 0.0
            rc = tp / (tp + fn) if tp + fn else 0.0
            f1 = 2 * p * rc / (p + rc) if p + rc else 0.0
            rows.append((m, cls, support, tp, fp, fn, p, rc, f1))
    return spark.createDataFrame(rows, "model string, class int, support bigint, tp bigint, "
                                       "fp bigint, fn bigint, precision double, recall double, "
                                       "f1 double")


def bootstrap_metric_intervals(spark: SparkSession, base: str, resamples: int = 1000,
                               alpha: float = 0.05, seed: int = SEED) -> DataFrame:
    """Percentile bootstrap intervals of the test-set metrics; exported."""
    scores = test_scores_from(catalog(spark, base))
    out = bootstrap_intervals(scores, resamples=resamples, alpha=alpha, seed=seed)
    return export(out, "repeat_purchase_metric_confidence_intervals", _model_name(spark, base))


def _run_stamp(spark: SparkSession) -> tuple[str, datetime]:
    return run_stamp(spark)


def _r4(x):
    return None if x is None else round(float(x), 4)


def model_metrics_row(spark: SparkSession, base: str) -> DataFrame:
    """One row of the chosen model's CV and test metrics for the dashboard; exported."""
    t = catalog(spark, base)
    inter = chosen_interactions(t)
    cv = next(r for r in cv_results(t) if r["chosen"])
    m = score_metrics_from(test_scores_from(t)).first()
    counts = {r["split"]: r["count"] for r in split_from(t).groupBy("split").count().collect()}
    _, run_at = _run_stamp(spark)
    row = (MODEL_NAMES[inter], inter, _r4(cv["mean_val_ap"]), _r4(m["roc_auc"]),
           _r4(m["average_precision"]), _r4(m["capture_top10_pct"]), _r4(m["capture_top20_pct"]),
           _r4(m["base_rate"]), _r4(m["capture_top10_pct"] / 10), _r4(m["capture_top20_pct"] / 20),
           counts.get("train", 0), counts.get("test", 0), run_at)
    out = spark.createDataFrame([row], "model string, interaction_terms boolean, cv_val_ap double, "
                                       "test_roc_auc double, test_average_precision double, "
                                       "capture_top10_pct double, capture_top20_pct double, "
                                       "base_rate double, lift_top10 double, lift_top20 double, "
                                       "n_train bigint, n_test bigint, run_at timestamp_ntz")
    return export(out.withColumn("run_at", F.col("run_at").cast("timestamp")),
                  METRICS_EXPORT)


def score_candidates(spark: SparkSession, base: str) -> DataFrame:
    """Refit on all labelled persons; score, rank and decile the live candidates."""
    t = catalog(spark, base)

    def build():
        candidates = candidate_features_geo_from(t)
        empty_schema = "customer_unique_id string, repeat_probability double, rank bigint, decile int"
        if candidates.isEmpty():
            return spark.createDataFrame([], empty_schema)
        design, model = final_model_from(t, "all")
        scored = predict(design, model, candidates, [ID]).persist()
        ranked = rank_and_decile(scored).select(ID, "repeat_probability", "rank", "decile")
        stored = write_table(ranked, "scored_candidates", "model")
        scored.unpersist()
        return stored
    return t.memo("scored_candidates", build)
