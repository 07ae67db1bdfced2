"""Ranking quality of scores: ROC-AUC, average precision, top-k capture,
and a bootstrap of all four.

Running counts of positives and negatives in descending score order come from
:func:`ordered_totals`; rows with equal scores share one threshold.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from shoplens.operators.ordering import ordered_totals
from shoplens.operators.scalars import with_scalars

TOP_SHARES = (0.1, 0.2)


def auc_ap(scores: DataFrame, score: str = "repeat_probability", label: str = "actual_repeat_purchase",
           weight: str | None = None, partition_by: Sequence[str] = ()) -> DataFrame:
    """Per group: positives, negatives, ROC-AUC (ties count half) and step-sum AP.

    The pairs of a positive and a negative fall into those where the negative
    is above, below or level; each running count tells two of the three.
    """
    w = F.col(weight) if weight else F.lit(1)
    y = F.col(label).cast("long")
    rows = scores.select(*partition_by, score, (w * y).alias("pos"), (w * (1 - y)).alias("neg"))
    cum = ordered_totals(rows, score, descending=True, partition_by=partition_by, ties_together=True,
                         sums={"tp": F.col("pos"), "fp": F.col("neg")})
    agg = cum.groupBy(*partition_by).agg(
        F.sum("pos").alias("P"), F.sum("neg").alias("N"),
        F.sum(F.col("pos") * F.col("fp")).alias("not_below"), F.sum(F.col("neg") * F.col("tp")).alias("not_above"),
        F.sum(F.when(F.col("pos") > 0, F.col("pos") * F.col("tp") / (F.col("tp") + F.col("fp"))))
        .alias("S")).withColumn("A", (F.col("not_below") - F.col("not_above") + F.col("P") * F.col("N")) / 2)
    both = (F.col("P") > 0) & (F.col("N") > 0)
    return agg.select(
        *partition_by, F.col("P").alias("positives"), F.col("N").alias("negatives"),
        F.when(both, 1.0 - F.col("A") / (F.col("P") * F.col("N"))).alias("roc_auc"),
        F.when(both, F.col("S") / F.col("P")).alias("average_precision"))


def score_metrics_from(scored: DataFrame, score: str = "repeat_probability",
                       label: str = "actual_repeat_purchase",
                       id_col: str = "customer_unique_id") -> DataFrame:
    """n, positives, base rate, AUC, AP and top-10 %/top-20 % capture in one row."""
    scored = scored.select(id_col, score, F.col(label).cast("int").alias(label))
    core = auc_ap(scored, score, label)
    ranked = ordered_totals(scored, score, descending=True, tie_breakers=[F.col(id_col)],
                            position="rank", group_size="n")
    caps = ranked.agg(
        F.count(F.lit(1)).alias("n"),
        *[F.sum(F.when(F.col("rank") <= F.floor(F.col("n") * k), F.col(label)).otherwise(0))
          .alias(f"hit{int(k * 100)}") for k in TOP_SHARES])
    out = with_scalars(core, caps)
    pos = F.col("positives")
    return out.select(
        F.col("n").cast("long"), pos.cast("long").alias("positives"),
        (pos / F.col("n")).alias("base_rate"), "roc_auc", "average_precision",
        *[(F.col(f"hit{int(k * 100)}") * 100.0 / F.greatest(pos, F.lit(1)))
          .alias(f"capture_top{int(k * 100)}_pct") for k in TOP_SHARES])


#: Test rows whose draws are made together.
DRAW_BLOCK = 1000


def _block_copies(block: int, n: int, resamples: int, seed: int) -> np.ndarray:
    """How often each resample draws each row of a block: one line per resample.

    A resample is n uniform draws from n rows.  They are shared out by halving
    the blocks again and again, each half taking its binomial part.  The seed
    of a split depends on its place alone, so all tasks agree on the splits
    they have in common and every resample has exactly n draws.
    """
    def rows(first: int, end: int) -> int:
        return min(end * DRAW_BLOCK, n) - first * DRAW_BLOCK

    draws = np.full(resamples, n)
    first, end = 0, math.ceil(n / DRAW_BLOCK)
    while end - first > 1:
        middle = (first + end) // 2
        left = np.random.default_rng([seed, first, end]).binomial(draws, rows(first, middle) / rows(first, end))
        if block < middle:
            draws, end = left, middle
        else:
            draws, first = draws - left, middle
    size = rows(first, end)
    return np.random.default_rng([seed, first, end]).multinomial(draws, np.full(size, 1 / size))


def _in_blocks(scored: DataFrame, score: str, label: str, id_col: str) -> DataFrame:
    """``scored`` from the best score down, with each row's ``place``, ``block`` and the number ``n`` of all rows."""
    placed = ordered_totals(scored.select(id_col, score, F.col(label).cast("int").alias(label)), score,
                            descending=True, tie_breakers=[F.col(id_col)], position="place", group_size="n")
    return placed.withColumn("block", F.floor((F.col("place") - 1) / DRAW_BLOCK))


def resampled(scored: DataFrame, resamples: int = 1000, seed: int = 42, score: str = "repeat_probability",
              label: str = "actual_repeat_purchase", id_col: str = "customer_unique_id") -> DataFrame:
    """Rows of ``resamples`` resamples with replacement: ``rep`` and ``w``, the copies drawn."""
    blocks = _in_blocks(scored, score, label, id_col)

    def draw(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("place")
        copies = _block_copies(int(rows["block"].iloc[0]), int(rows["n"].iloc[0]), resamples, seed)
        return rows.drop(columns=["block", "place"]).assign(copies=list(copies.T))

    kept = blocks.select(id_col, score, label, "n").schema.add("copies", ArrayType(LongType()))
    drawn = blocks.groupBy("block").applyInPandas(draw, kept)
    return drawn.select(id_col, score, label, "n", F.posexplode("copies").alias("rep", "w")).where(F.col("w") > 0)


def bootstrap_metrics(scored: DataFrame, resamples: int = 1000, seed: int = 42, score: str = "repeat_probability",
                      label: str = "actual_repeat_purchase", id_col: str = "customer_unique_id") -> DataFrame:
    """Per resample, as :func:`resampled` draws it: AUC, AP and top-k capture.

    The drawn rows are never stored.  A first pass adds up each block's draws
    per resample; a second one makes the same draws again and, knowing what
    comes before the block, adds up its part of every metric.  The first and
    the last score of a block may go on in others, so their parts are added
    once all blocks that hold them are known.  Resamples with one class only are dropped.
    """
    blocks = _in_blocks(scored, score, label, id_col).select(
        "block", "place", "n", F.col(score).alias("score"), F.col(label).alias("label")).persist()

    def drawn(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
        """(copies, copies of positives, scores, n) of a block; one line per resample."""
        rows, n = rows.sort_values("place"), int(rows["n"].iloc[0])
        copies = _block_copies(int(rows["block"].iloc[0]), n, resamples, seed)
        return copies, copies * rows["label"].to_numpy(), rows["score"].to_numpy(), n

    def add_up(rows: pd.DataFrame) -> pd.DataFrame:
        copies, positive, scores, _ = drawn(rows)
        out = {"block": rows["block"].iloc[0], "rep": np.arange(resamples), "drawn": copies.sum(axis=1), "pos": positive.sum(axis=1)}
        for end, value in (("first", scores[0]), ("last", scores[-1])):
            same = scores == value
            out |= {f"{end}_score": value, f"{end}_drawn": copies[:, same].sum(axis=1), f"{end}_pos": positive[:, same].sum(axis=1)}
        return pd.DataFrame(out)

    ends = "".join(f", {e}_score double, {e}_drawn long, {e}_pos long" for e in ("first", "last"))
    sums = blocks.groupBy("block").applyInPandas(add_up, "block long, rep int, drawn long, pos long" + ends)
    earlier = Window.partitionBy("rep").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.withColumns({f"{c}_before": F.coalesce(F.sum(c).over(earlier), F.lit(0)) for c in ("drawn", "pos")}).persist()

    def reach(end: str) -> F.Column:
        """From where to where the rows with the block's first or last score go, in draws and in positives."""
        start = {c: F.col(f"{c}_before") + (F.col(c) - F.col(f"last_{c}") if end == "last" else 0) for c in ("drawn", "pos")}
        return F.struct(F.col(f"{end}_score").alias("score"), *[start[c].alias(f"{c}_from") for c in start],
                        *[(start[c] + F.col(f"{end}_{c}")).alias(f"{c}_to") for c in start])

    shared = (sums.select("rep", F.explode(F.array(reach("first"), reach("last"))).alias("e")).groupBy("rep", "e.score")
              .agg(*[F.min(f"e.{c}_from").alias(f"{c}_from") for c in ("drawn", "pos")],
                   *[F.max(f"e.{c}_to").alias(f"{c}_to") for c in ("drawn", "pos")]))
    pos, negatives_from, negatives_to = F.expr("pos_to - pos_from"), F.expr("drawn_from - pos_from"), F.expr("drawn_to - pos_to")
    none = F.lit(0).cast("long")
    at_ends = shared.select("rep", none.alias("pos"), (pos * (negatives_from + negatives_to) / 2).alias("above"),
                            F.when(pos > 0, pos * F.col("pos_to") / F.col("drawn_to")).otherwise(0.0).alias("precision"),
                            *[none.alias(f"hit{int(k * 100)}") for k in TOP_SHARES])

    def inside(rows: pd.DataFrame, before: pd.DataFrame) -> pd.DataFrame:
        copies, positive, scores, n = drawn(rows)
        before = before.sort_values("rep")
        upto = copies.cumsum(axis=1) + before["drawn_before"].to_numpy()[:, None]
        found = positive.cumsum(axis=1) + before["pos_before"].to_numpy()[:, None]
        out = {"rep": np.arange(resamples), "pos": positive.sum(axis=1)}
        for k in TOP_SHARES:
            taken = np.clip(math.floor(n * k) - (upto - copies), 0, copies)
            out[f"hit{int(k * 100)}"] = (taken * (positive > 0)).sum(axis=1)
        steps = np.flatnonzero(scores[1:] != scores[:-1])
        upto, found = upto[:, steps], found[:, steps]
        gained, negatives = np.diff(found), upto - found
        out["above"] = (gained * (negatives[:, 1:] + negatives[:, :-1]) / 2).sum(axis=1)
        out["precision"] = (gained * found[:, 1:] / np.maximum(upto[:, 1:], 1)).sum(axis=1)
        return pd.DataFrame(out)

    parts = blocks.groupBy("block").cogroup(sums.select(F.col("block").alias("of"), "rep", "drawn_before", "pos_before").groupBy("of")).applyInPandas(
        inside, at_ends.schema)
    total = parts.unionByName(at_ends).groupBy("rep").agg(*[F.sum(c).alias(c) for c in at_ends.columns[1:]])
    n = blocks.agg(F.max("n").alias("n"))
    positives, negatives = F.col("pos"), F.col("n") - F.col("pos")
    return with_scalars(total, n).where((positives > 0) & (negatives > 0)).select(
        "rep", (1.0 - F.col("above") / (positives * negatives)).alias("roc_auc"), (F.col("precision") / positives).alias("average_precision"),
        *[(F.col(f"hit{int(k * 100)}") * 100.0 / positives).alias(f"capture_top{int(k * 100)}_pct") for k in TOP_SHARES])


METRICS = ["roc_auc", "average_precision", "capture_top10_pct", "capture_top20_pct"]


def bootstrap_intervals(scored: DataFrame, resamples: int = 1000, alpha: float = 0.05,
                        seed: int = 42, **cols) -> DataFrame:
    """point, percentile interval and resamples used, one row per metric."""
    point = score_metrics_from(scored, **cols)
    per = bootstrap_metrics(scored, resamples, seed, **cols)
    qs = F.array(F.lit(alpha / 2), F.lit(1 - alpha / 2))
    stats = per.agg(F.count(F.lit(1)).alias("n_used"),
                    *[F.percentile(m, qs).alias(m) for m in METRICS])
    joined = with_scalars(point, stats.withColumnsRenamed({m: f"b_{m}" for m in METRICS}))
    stack = ", ".join(f"'{m}', {m}, b_{m}[0], b_{m}[1]" for m in METRICS)
    return joined.select(
        F.expr(f"stack({len(METRICS)}, {stack}) as (metric, point, ci_low, ci_high)"),
        F.col("n_used").cast("long"))
