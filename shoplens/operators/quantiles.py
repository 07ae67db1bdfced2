"""Exact, linearly interpolated quantiles computed by distributed selection.

Spark's exact ``percentile`` holds a whole group's values in one buffer.
Here approximate percentiles first tell between which values a quantile must
lie.  The values outside count as the nearest border, so only the few between
the borders are moved, and equal ones as one row; :func:`ordered_totals` then
tells which places of its group each value takes.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.operators.ordering import ROWS_PER_RANGE, ordered_totals

#: Approximate percentiles are off by at most 1 / ACCURACY of the rows; the borders leave MARGIN on both sides.
ACCURACY = 1000
MARGIN = 0.003


def _between_borders(values: DataFrame, qs: Sequence[float], groups: list[str]) -> DataFrame:
    """``values`` with each ``__x`` that can't be a quantile moved to a border; ``__moved`` tells to which side."""
    shares = [share for q in sorted(qs) for share in (max(q - MARGIN, 0.0), min(q + MARGIN, 1.0))]
    near = values.groupBy(*groups).agg(F.percentile_approx("__x", shares, ACCURACY).alias("__borders")).select(
        *[F.col(g).alias(f"__g_{g}") for g in groups], "__borders")
    same = F.lit(True)
    for g in groups:
        same = same & F.col(g).eqNullSafe(F.col(f"__g_{g}"))
    x, borders = F.col("__x"), F.col("__borders")
    kept = F.when(F.lit(False), x)
    for i in range(0, len(shares), 2):
        kept = kept.when(x < borders[i], borders[i]).when(x <= borders[i + 1], x)
    rows = values.join(F.broadcast(near), same).select(*groups, x.alias("__was"), kept.otherwise(borders[len(shares) - 1]).alias("__x"))
    moved = F.when(F.col("__was") < F.col("__x"), -1).when(F.col("__was") > F.col("__x"), 1).otherwise(0)
    return rows.select(*groups, "__x", moved.alias("__moved"))


def exact_quantiles(df: DataFrame, column: str, qs: Sequence[float], group_by: Sequence[str] = (),
                    rows_per_range: int = ROWS_PER_RANGE) -> dict[tuple, dict[float, float]]:
    """{group key tuple: {q: value}} over the non-null values of ``column``.

    One row per group reaches the driver; a group without values has no entry.
    """
    groups = list(group_by)
    values = df.where(F.col(column).isNotNull()).select(*groups, F.col(column).cast("double").alias("__x"))
    found = _at_quantiles(_between_borders(values, qs, groups), qs, groups, rows_per_range)
    if any(v is None for of_group in found.values() for v in of_group.values()):
        found = _at_quantiles(values.withColumn("__moved", F.lit(0)), qs, groups, rows_per_range)
    return found


def _at_quantiles(values: DataFrame, qs: Sequence[float], groups: list[str], rows_per_range: int) -> dict[tuple, dict[float, float | None]]:
    """The quantiles of ``__x``, None for those at a place that a moved value takes."""
    counted = values.groupBy(*groups, "__x", "__moved").agg(F.count(F.lit(1)).alias("__copies")).persist()
    placed = ordered_totals(counted, "__x", tie_breakers=[F.col("__moved")], partition_by=groups, position="__upto",
                            group_size="__n", copies=F.col("__copies"), rows_per_range=rows_per_range)

    def value_at(place: Column) -> Column:
        """The value at a place of the sorted group, counted from 0."""
        covers = (place < F.col("__upto")) & (place >= F.col("__upto") - F.col("__copies"))
        return F.max(F.when(covers & (F.col("__moved") == 0), F.col("__x")))

    places = [F.lit(float(q)) * (F.col("__n") - 1) for q in qs]
    found = placed.groupBy(*groups, "__n").agg(
        *[value_at(F.floor(p)).alias(f"__low{i}") for i, p in enumerate(places)],
        *[value_at(F.ceil(p)).alias(f"__high{i}") for i, p in enumerate(places)]).collect()
    counted.unpersist()
    out = {}
    for r in found:
        values_of = {}
        for i, q in enumerate(qs):
            low, high, place = r[f"__low{i}"], r[f"__high{i}"], q * (r["__n"] - 1)
            if low is None or high is None:
                values_of[q] = None
            else:
                values_of[q] = low if low == high else low + (high - low) * (place - math.floor(place))
        out[tuple(r[g] for g in groups)] = values_of
    return out


def exact_quantile_values(df: DataFrame, column: str, qs: Sequence[float]) -> dict[float, float | None]:
    """Quantiles of one column over all rows; NULLs when there are no values."""
    res = exact_quantiles(df, column, qs)
    return res.get((), {q: None for q in qs})
