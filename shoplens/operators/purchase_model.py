"""How often people buy and when they stop, fitted by greatest likelihood.

An active person buys at random times at a rate of their own; rates follow a
gamma distribution over people.  After each purchase but the first, a person
stops for good with one chance that is equal for all.  People with the same
history count as one row with a weight, and every step of the fit adds up the
slope of the likelihood per partition.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_PASSES = 100
#: The fit ends once a full step promises to raise the log likelihood by less than this.
TOLERANCE = 1e-9
SHIFT = 1e-5
MAX_STEP = 2.0
#: Of the logarithms that are fitted: beyond, the model no longer changes.
MAX_LOG = 25.0


@dataclass
class PurchaseModel:
    """Rates are gamma-distributed with ``shape`` and ``scale`` (days); ``stop`` is the chance to stop."""

    shape: float
    scale: float
    stop: float

    def active(self, later: Column, last: Column, seen: Column) -> Column:
        """The chance that somebody hasn't stopped, ``later`` purchases after the first, the last on
        day ``last`` of ``seen`` days."""
        odds = self.stop / (1 - self.stop) * F.exp((later + self.shape) * F.log((seen + self.scale) / (last + self.scale)))
        return F.when(later == 0, 1.0).otherwise(1 / (1 + odds))

    def purchases(self, later: Column, seen: Column, days: float) -> Column:
        """Mean number of purchases within the next ``days`` of somebody who is active."""
        longer = F.log1p(self.stop * days / (seen + self.scale))
        return -F.expm1(-(later + self.shape) * longer) / self.stop


def _likelihood(later: np.ndarray, last: np.ndarray, seen: np.ndarray, logs: np.ndarray) -> np.ndarray:
    """Columns: log likelihood of each history and its slopes along ``logs``."""
    shape, scale = np.exp(logs[:2])
    stop = 1 / (1 + np.exp(-logs[2]))
    counted = shape + np.arange(later.max(initial=0))
    rising, slope = (np.concatenate([[0.0], np.cumsum(v)])[later] for v in (np.log(counted), 1 / counted))
    stopped = np.where(later > 0, np.log(stop) - (shape + later) * np.log1p(last / scale), -np.inf)
    still = np.log1p(-stop) - (shape + later) * np.log1p(seen / scale)
    either = np.logaddexp(stopped, still)
    active = np.exp(still - either)
    value = (later - 1) * np.log1p(-stop) + rising - later * np.log(scale) + either
    by_shape = slope - (1 - active) * np.log1p(last / scale) - active * np.log1p(seen / scale)
    by_scale = shape / scale - (shape + later) * ((1 - active) / (scale + last) + active / (scale + seen))
    by_stop = (1 - active) * (1 - stop) - active * stop - (later - 1) * stop
    return np.column_stack([value, by_shape * shape, by_scale * scale, by_stop])


def _sums(histories: DataFrame, points: np.ndarray) -> np.ndarray:
    """Likelihood and slopes over all people, one row for each of ``points``."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(points), 4))
        for batch in batches:
            later, last, seen, people = (batch.column(c).to_numpy() for c in ("later", "last", "seen", "people"))
            total += [people @ _likelihood(later, last, seen, logs) for logs in points]
        yield pa.RecordBatch.from_arrays([pa.array([total.ravel().tolist()], pa.list_(pa.float64()))], ["sums"])

    rows = histories.select("later", "last", "seen", "people").mapInArrow(add, "sums array<double>").collect()
    return np.sum([r["sums"] for r in rows], axis=0).reshape(len(points), 4)


def fit_purchases(histories: DataFrame) -> PurchaseModel:
    """Fit to ``later`` purchases, the ``last`` one's day, days ``seen`` and number of ``people`` alike.

    Keep ``histories`` cached: it is read once a step.  The curvature comes
    from slopes nearby, which are added up in the same pass.
    """
    def at(logs: np.ndarray) -> np.ndarray:
        return _sums(histories, np.vstack([logs, logs + SHIFT * np.eye(3), logs - SHIFT * np.eye(3)]))

    logs = np.array([0.0, np.log(100.0), -1.0])
    sums = at(logs)
    for _ in range(MAX_PASSES):
        slope = sums[0, 1:]
        curvature = (sums[1:4, 1:] - sums[4:, 1:]) / (2 * SHIFT)
        values, vectors = np.linalg.eigh(-(curvature + curvature.T) / 2)
        # Uphill in every direction, also where the likelihood isn't curved like a hilltop yet.
        step = vectors @ ((vectors.T @ slope) / np.maximum(np.abs(values), 1e-9 * np.abs(values).max() + 1e-12))
        promised = slope @ step / 2
        step *= min(1.0, MAX_STEP / max(np.abs(step).max(), 1e-300))
        if promised < TOLERANCE:
            break
        share = 1.0
        while (tried := at(np.clip(logs + share * step, -MAX_LOG, MAX_LOG)))[0, 0] < sums[0, 0] and share > 1e-6:
            share /= 2
        if tried[0, 0] <= sums[0, 0]:
            break
        logs, sums = np.clip(logs + share * step, -MAX_LOG, MAX_LOG), tried
    return PurchaseModel(float(np.exp(logs[0])), float(np.exp(logs[1])), float(1 / (1 + np.exp(-logs[2]))))
