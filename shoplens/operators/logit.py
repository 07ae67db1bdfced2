"""Logistic regression by Newton's method over partition sums.

Every step reads the data once: each partition adds up its loss, gradient and
information matrix, and the driver solves for the next step.  A step that
doesn't lower the loss is halved, so the fit also settles where products of
features nearly separate the classes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.linalg import DenseVector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

MAX_PASSES = 100
#: The fit ends once a full step promises to lower the loss by less than this.
TOLERANCE = 1e-9
#: Directions with less than this share of the greatest information count as unknown.
SINGULAR = 1e-10


def dot(features: Column, weights: list[float]) -> Column:
    """The sum of an array column's elements times ``weights``."""
    terms = F.zip_with(features, F.array(*[F.lit(float(w)) for w in weights]), lambda x, w: x * w)
    return F.aggregate(terms, F.lit(0.0), lambda total, x: total + x)


@dataclass
class Logit:
    """A fitted model; ``information`` has the intercept last."""

    coefficients: DenseVector
    intercept: float
    loss: float
    information: np.ndarray

    def log_odds(self, rows: DataFrame, expand: Callable[[np.ndarray], np.ndarray] | None = None) -> DataFrame:
        """``rows`` with ``log_odds`` of label 1 in place of ``x``, which :func:`fit_logit` describes.

        The terms are added feature by feature, so that equal rows get equal sums wherever they lie.
        """
        kept = [f for f in rows.schema.fields if f.name != "x"]
        names, weights, intercept = [f.name for f in kept], self.coefficients.toArray(), self.intercept

        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if not batch.num_rows:
                    continue
                total = np.zeros(batch.num_rows)
                for column, weight in zip(_features(batch, expand).T, weights, strict=True):
                    total += column * weight
                yield pa.RecordBatch.from_arrays([*[batch.column(n) for n in names], pa.array(total + intercept)], [*names, "log_odds"])

        return rows.mapInArrow(add, StructType([*kept, StructField("log_odds", DoubleType())]))

    def standard_errors(self) -> list[float | None]:
        """Of every coefficient and the intercept; None where the data can't tell it from others."""
        scale = np.sqrt(np.maximum(np.diag(self.information), 1e-300))
        values, vectors = np.linalg.eigh(self.information / np.outer(scale, scale))
        known = values > SINGULAR * values[-1]
        variance = (vectors[:, known] ** 2 / values[known]).sum(axis=1)
        unknown = (vectors[:, ~known] ** 2).sum(axis=1) > 1e-9
        return [None if u else float(np.sqrt(v) / s) for u, v, s in zip(unknown, variance, scale, strict=True)]


def _features(batch: pa.RecordBatch, expand: Callable[[np.ndarray], np.ndarray] | None) -> np.ndarray:
    """The features of a batch that isn't empty, one line per row."""
    x = batch.column("x").flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
    return expand(x) if expand else x


def _partition_sums(data: DataFrame, beta: np.ndarray, expand: Callable[[np.ndarray], np.ndarray] | None) -> tuple[float, np.ndarray, np.ndarray]:
    """(loss, gradient, information) at ``beta``; one row per partition comes to the driver."""
    size = len(beta)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 + size + size * size)
        for batch in batches:
            if not batch.num_rows:
                continue
            x = np.column_stack([_features(batch, expand), np.ones(batch.num_rows)])
            y, w = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("y", "w"))
            margin = x @ beta
            p = np.exp(-np.logaddexp(0, -margin))
            total[0] += (w * np.logaddexp(0, np.where(y > 0.5, -margin, margin))).sum()
            total[1:size + 1] += x.T @ (w * (p - y))
            total[size + 1:] += ((x * (w * p * (1 - p))[:, None]).T @ x).ravel()
        yield pa.RecordBatch.from_arrays([pa.array([total.tolist()], pa.list_(pa.float64()))], ["sums"])

    rows = data.select("x", "y", "w").mapInArrow(add, "sums array<double>").collect()
    total = np.sum([r["sums"] for r in rows], axis=0) if rows else np.zeros(1 + size + size * size)
    return total[0], total[1:size + 1], total[size + 1:].reshape(size, size)


def fit_logit(data: DataFrame, features: int, penalty: float = 0.0,
              expand: Callable[[np.ndarray], np.ndarray] | None = None) -> Logit:
    """Minimise ``penalty / 2 * |coefficients|^2 + sum of w * log-loss`` over ``data`` (x, y, w).

    ``x`` is an array of ``features`` doubles, or a shorter one that ``expand`` turns into
    them in each pass; ``y`` is 0 or 1 and ``w`` the row's weight.
    The intercept isn't penalised.  Keep ``data`` cached: it is read once a step.
    """
    ridge = np.full(features + 1, penalty)
    ridge[-1] = 0.0

    def at(beta: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        loss, gradient, information = _partition_sums(data, beta, expand)
        return loss + (ridge * beta**2).sum() / 2, gradient + ridge * beta, information

    beta = np.zeros(features + 1)
    loss, gradient, information = at(beta)
    passes, share = 1, 1.0
    step = _newton_step(information + np.diag(ridge), gradient)
    while passes < MAX_PASSES:
        promised = gradient @ step / 2
        if promised < TOLERANCE:
            beta = beta - step
            break
        new_loss, new_gradient, new_information = at(beta - share * step)
        passes += 1
        if new_loss > loss:
            share /= 2
            continue
        beta, loss, gradient, information, share = beta - share * step, new_loss, new_gradient, new_information, 1.0
        step = _newton_step(information + np.diag(ridge), gradient)
    return Logit(DenseVector(beta[:-1]), float(beta[-1]), float(loss), information)


def _newton_step(information: np.ndarray, gradient: np.ndarray) -> np.ndarray:
    """The step to the minimum of the local parabola, none in directions without information."""
    scale = np.sqrt(np.maximum(np.diag(information), 1e-300))
    return np.linalg.lstsq(information / np.outer(scale, scale), gradient / scale, rcond=1e-13)[0] / scale
