"""Exact isotonic regression: the non-decreasing curve with the least squared error."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Block = tuple[float, float, float, float]  # lowest and highest score, rows, sum of labels


def pooled(blocks: Iterable[Block]) -> list[Block]:
    """Neighbouring ``blocks``, by score, joined until their means rise."""
    found: list[Block] = []
    for low, high, rows, total in blocks:
        while found and found[-1][3] * rows >= total * found[-1][2]:
            before = found.pop()
            low, rows, total = before[0], rows + before[2], total + before[3]
        found.append((low, high, rows, total))
    return found


def isotonic_blocks(scored: DataFrame, score: str, label: str) -> list[Block]:
    """The steps of the curve over all rows of ``scored``; rows with equal scores share one value.

    Scores are pooled within ranges, each in one task, and the few blocks that
    stay are then pooled across the ranges' borders.  Pooling may start from
    any blocks already pooled, so the curve is the same for every choice of ranges.
    """
    points = scored.where(F.col(score).isNotNull() & F.col(label).isNotNull()).groupBy(F.col(score).cast("double").alias("low")).agg(
        F.count("*").cast("double").alias("n"), F.sum(F.col(label).cast("double")).alias("total"))

    def pool(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: list[Block] = []
        for batch in batches:
            found = pooled([*found, *zip(batch["low"], batch["low"], batch["n"], batch["total"], strict=True)])
        yield pd.DataFrame(found, columns=["low", "high", "n", "total"])

    ranges = points.repartitionByRange("low").sortWithinPartitions("low")
    return pooled(sorted(tuple(r) for r in ranges.mapInPandas(pool, "low double, high double, n double, total double").collect()))


def on_curve(rows: DataFrame, blocks: list[Block], score: str, name: str) -> DataFrame:
    """``rows`` with the curve's value at ``score``: linear between blocks, the
    nearest end's value outside them, null for a null score."""
    steps = {x: total / n for low, high, n, total in blocks for x in (low, high)}
    scores, values = np.array(list(steps)), np.array(list(steps.values()))

    @F.pandas_udf("double")
    def value(column: pd.Series) -> pd.Series:
        return pd.Series(np.interp(column, scores, values)).where(column.notna())

    return rows.withColumn(name, value(F.col(score).cast("double")))
