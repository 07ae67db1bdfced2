"""Proportional hazards by Newton's method over sums per day.

What happens on a day is compared with everybody still waiting then.  Each
step reads the data twice: once for the weight and mean features of those who
leave on each day, whose running sums describe everybody still waiting, and
once for the information matrix.  Only one row per day and one per partition
reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_PASSES = 50
#: The fit ends once a full step promises to lower the loss by less than this.
TOLERANCE = 1e-11


def _matrix(batch: pa.RecordBatch, size: int) -> np.ndarray:
    return batch.column("x").flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, size)


def _waiting(data: DataFrame, w: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(days, weight, weighted features) of everybody whose day count reaches each day."""
    size = len(w)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            if not batch.num_rows:
                continue
            x = _matrix(batch, size)
            weight = np.exp(x @ w)
            days, place = np.unique(batch.column("day").to_numpy(), return_inverse=True)
            part = np.zeros((len(days), size + 1))
            np.add.at(part, place, np.column_stack([weight, x * weight[:, None]]))
            for day, row in zip(days.tolist(), part, strict=True):
                sums[day] = sums.get(day, 0.0) + row
        if sums:
            yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int32()), pa.array([v.tolist() for v in sums.values()], pa.list_(pa.float64()))], ["day", "sums"])

    per_part = data.select("day", "x").mapInArrow(add, "day int, sums array<double>")
    totals = [F.sum(F.col("sums")[i]).alias(f"s{i}") for i in range(size + 1)]
    rows = np.array([tuple(r) for r in per_part.groupBy("day").agg(*totals).collect()])
    rows = rows[np.argsort(-rows[:, 0])]
    running = np.cumsum(rows[:, 1:], axis=0)[::-1]
    return rows[::-1, 0], running[:, 0], running[:, 1:]


def _information(data: DataFrame, w: np.ndarray, days: np.ndarray, shares: np.ndarray) -> np.ndarray:
    """Sum of exp(w.x) * share of the row's day * x x'."""
    size = len(w)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            if batch.num_rows:
                x = _matrix(batch, size)
                total += (x * (np.exp(x @ w) * shares[np.searchsorted(days, batch.column("day").to_numpy())])[:, None]).T @ x
        yield pa.RecordBatch.from_arrays([pa.array([total.ravel().tolist()], pa.list_(pa.float64()))], ["sums"])

    rows = data.select("day", "x").mapInArrow(add, "sums array<double>").collect()
    return np.sum([r["sums"] for r in rows], axis=0).reshape(size, size)


def fit_hazard(data: DataFrame, features: int, penalty: float = 1.0) -> np.ndarray:
    """Coefficients that minimise ``penalty / 2 * |w|^2`` minus the log partial likelihood.

    ``data`` holds ``day`` (int), ``event`` (whether it happened on that day or
    the person was only last seen then) and ``x``, an array of ``features``
    doubles.  Events of one day are each compared with all who reach that day.
    Keep ``data`` cached: it is read twice a step.
    """
    w = np.zeros(features)
    happened = data.where("event").groupBy("day").agg(F.count("*").alias("n"), *[F.sum(F.col("x")[i]).alias(f"s{i}") for i in range(features)]).collect()
    if not happened:
        return w
    events = {r["day"]: r["n"] for r in happened}
    seen = np.sum([tuple(r)[2:] for r in happened], axis=0)

    def loss_at(w: np.ndarray) -> tuple[float, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        days, weight, weighted = _waiting(data, w)
        n = np.array([events.get(int(day), 0) for day in days], dtype=float)
        loss = penalty / 2 * (w @ w) - w @ seen + n @ np.log(weight)
        return loss, days, n, weight, weighted

    loss, days, n, weight, weighted = loss_at(w)
    for _ in range(MAX_PASSES):
        mean = weighted / weight[:, None]
        gradient = penalty * w - seen + n @ mean
        information = _information(data, w, days, np.cumsum(n / weight)) - (mean * n[:, None]).T @ mean
        step = np.linalg.solve(information + penalty * np.eye(features), gradient)
        if gradient @ step / 2 < TOLERANCE:
            return w - step
        share = 1.0
        while (tried := loss_at(w - share * step))[0] > loss and share > 1e-6:
            share /= 2
        w, (loss, days, n, weight, weighted) = w - share * step, tried
    return w
