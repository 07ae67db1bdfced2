"""From scored candidates to a list of people worth contacting: calibrated
probabilities, the reasons behind each score, and the list itself."""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators.isotonic import isotonic_blocks, on_curve
from shoplens.operators.logit import dot
from shoplens.operators.scalars import scalar_row
from shoplens.plans.design import CATEGORICAL_FEATURES, NUMERIC_FEATURES
from shoplens.plans.features import candidate_features_geo_from, model_features_geo_from
from shoplens.plans.propensity import ID, final_model_from, score_candidates, test_scores_from
from shoplens.plans.tables import catalog
from shoplens.sources.sinks import write_table

LIST_SHARE = 0.20


def calibrated_candidate_scores(spark: SparkSession, base: str) -> DataFrame:
    """The real repeat-purchase probability behind each candidate's score.

    The model is fitted with balanced classes, which inflates its
    probabilities.  Held-out persons show how often people with a score
    really returned; the curve through them never falls.
    """
    scored = score_candidates(spark, base).select(ID, F.col("repeat_probability").alias("raw_probability"))
    curve = [] if scored.isEmpty() else isotonic_blocks(test_scores_from(catalog(spark, base)), "repeat_probability", "actual_repeat_purchase")
    if not curve:
        return scored.withColumn("calibrated_probability", F.lit(None).cast("double")).limit(0)
    return on_curve(scored, curve, "raw_probability", "calibrated_probability")


def candidate_score_explanations(spark: SparkSession, base: str) -> DataFrame:
    """How much each feature raises or lowers a candidate's log odds, largest first.

    A feature's contribution is what its design columns add compared with the
    average person the model was fitted on; a product's is split in half.
    """
    t = catalog(spark, base)
    candidates = candidate_features_geo_from(t)
    schema = f"{ID} string, feature string, contribution double, baseline double, reason_rank int"
    if candidates.isEmpty():
        return spark.createDataFrame([], schema)
    design, model = final_model_from(t, "all")
    fitted_on = design.features(model_features_geo_from(t), [])
    means = scalar_row(fitted_on.agg(Summarizer.mean(F.col("features")).alias("mean")))["mean"].toArray()
    coefficients = model.coefficients.toArray()
    parts = []
    x = F.col("x")
    for feature in NUMERIC_FEATURES + CATEGORICAL_FEATURES:
        weights = [c * shares.get(feature, 0.0) for c, shares in zip(coefficients, design.feature_shares(), strict=True)]
        average = float(sum(w * m for w, m in zip(weights, means, strict=True)))
        parts.append(F.struct((average - dot(x, weights)).alias("minus"), F.lit(feature).alias("feature")))
    baseline = model.intercept + float(coefficients @ means)
    rows = design.features(candidates, [ID]).select(ID, vector_to_array("features").alias("x"))
    return (rows.select(ID, F.posexplode(F.sort_array(F.array(*parts))).alias("place", "part"))
            .select(ID, "part.feature", (-F.col("part.minus")).alias("contribution"), F.lit(baseline).alias("baseline"), (F.col("place") + 1).alias("reason_rank")))


def outreach_list_job(spark: SparkSession, base: str, share: float = LIST_SHARE) -> DataFrame:
    """The best-ranked ``share`` of the candidates with probability and main reason.

    The list is written as a table and replaces the one before; without
    candidates the earlier list stays and the result is empty.
    """
    scored = score_candidates(spark, base)
    listed = scored.where(F.col("rank") <= int(scored.count() * share + 1e-9))
    chances = calibrated_candidate_scores(spark, base).select(ID, F.col("calibrated_probability").alias("expected_probability"))
    reasons = candidate_score_explanations(spark, base).where("reason_rank = 1").select(ID, F.col("feature").alias("main_reason"))
    states = candidate_features_geo_from(catalog(spark, base)).select(ID, "customer_state")
    out = listed.join(chances, ID, "left").join(reasons, ID, "left").join(states, ID, "left").select(
        ID, "rank", "decile", "repeat_probability", "expected_probability", "main_reason", "customer_state")
    return out if scored.isEmpty() else write_table(out, "outreach_list")
