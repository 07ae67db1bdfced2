"""What the trained scorers share: folds, labels and isotonic calibration."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Steps into which the range of a score is cut before it is calibrated.
STEPS = 1000


def fold(doc_id: Column, folds: int) -> Column:
    """A fixed fold from 0 to ``folds`` - 1 for each id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def average_labels(labels: DataFrame, name: str) -> DataFrame:
    """(doc_id, label) of all ids whose label is known; several labels of one id are averaged."""
    return labels.where(F.col(name).isNotNull()).groupBy("doc_id").agg(F.avg(name).alias("label"))


def labelled(rows: DataFrame, labels: DataFrame, name: str) -> DataFrame:
    """``rows`` whose label is known, with it in ``label``."""
    return rows.join(average_labels(labels, name), "doc_id")


class Calibration:
    """A rising curve from a raw score to a probability."""

    def __init__(self, scored: DataFrame):
        """Fit to the columns ``value`` and ``label`` by pooling neighbours
        that break the order.  Scores are counted in at most ``STEPS`` + 1
        steps first, so the fit is as large for any number of rows."""
        low, high, base = scored.agg(F.min("value"), F.max("value"), F.avg("label")).first()
        width = (high - low) / STEPS if low is not None and high > low else 1.0
        step = F.round((F.col("value") - F.lit(low or 0.0)) / F.lit(width))
        base = 0.5 if base is None else base
        blocks: list[list[float]] = []  # rows, sum of labels, sum of values
        for _, n, hits, total in sorted(scored.groupBy(step.alias("step")).agg(F.count("*"), F.sum("label"), F.sum("value")).collect()):
            blocks.append([n, hits, total])
            while len(blocks) > 1 and blocks[-2][1] * blocks[-1][0] >= blocks[-1][1] * blocks[-2][0]:
                blocks[-2:] = [[a + b for a, b in zip(*blocks[-2:], strict=True)]]
        self.values = np.array([total / n for n, _, total in blocks] or [0.0])
        # One more row of the average kind keeps small blocks from being sure.
        self.chances = np.array([(hits + base) / (n + 1) for n, hits, _ in blocks] or [base])
        self.chances = np.maximum.accumulate(self.chances)

    def __call__(self, values: np.ndarray) -> np.ndarray:
        return np.interp(values, self.values, self.chances)


def with_scores(values: DataFrame, calibration: Calibration, held_out: Column) -> DataFrame:
    """doc_id, held_out, score and predicted for each row of doc_id and value."""

    def rows(batches):
        for batch in batches:
            score = calibration(batch["value"].to_numpy())
            yield batch.drop(columns="value").assign(score=score, predicted=(score >= 0.5).astype("int32"))

    kind = values.schema["doc_id"].dataType.simpleString()
    return (values.select("doc_id", held_out.alias("held_out"), "value")
            .mapInPandas(rows, f"doc_id {kind}, held_out boolean, score double, predicted int"))
