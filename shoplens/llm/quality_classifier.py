"""A quality score learned from labelled texts.

Each text is reduced to a few statistics of its characters, words and lines.
Random Fourier features of these approximate a Gaussian kernel, so a linear
ridge fit on them can follow curved boundaries.  The fit needs only sums over
rows (the normal equations), which each partition adds up by itself.  Isotonic
calibration on rows that the fit has not seen turns its output into a
probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import isqrt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.learning import Calibration, fold, labelled, with_scores
from shoplens.llm.tables import read, stored

#: Rows of the fold HELD_OUT are never learned from; of the others, one fold
#: fits the ridge and one calibrates it.
FOLDS, FITTED, HELD_OUT, CALIBRATED = 3, 0, 1, 2
#: Random features, seed of their directions, and the ridge penalty per row.
FEATURES, SEED, PENALTY = 256, 7, 1e-3
#: Classes of bytes whose shares are statistics; all others count as letters beyond ASCII.
BYTE_CLASSES = [b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t\n\x0b\f\r",
                b".,", b"!?", b"#*$%&|<>", b"()[]{}\"';:-_/\\@+=~^`"]
CLASS_OF = np.full(256, len(BYTE_CLASSES), dtype=np.uint8)
for _k, _letters in enumerate(BYTE_CLASSES):
    CLASS_OF[list(_letters)] = _k
N_STATISTICS = len(BYTE_CLASSES) + 7


def text_statistics(text: str | None) -> np.ndarray:
    """The statistics of a whole text; all zero for null and for texts without words."""
    data = (text or "").encode()
    words = data.split()
    if not words:
        return np.zeros(N_STATISTICS)
    lines = [line for line in data.split(b"\n") if line.strip()]
    shares = np.bincount(CLASS_OF[np.frombuffer(data, dtype=np.uint8)], minlength=len(BYTE_CLASSES) + 1) / len(data)
    repeated = sum(a == b for a, b in zip(words, words[1:], strict=False))
    return np.array([*shares, np.log1p(len(words)), np.log(len(data) / len(words)), len(set(words)) / len(words),
                     repeated / len(words), len(set(lines)) / len(lines), np.log1p(len(words) / len(lines))])


def _fourier(x: np.ndarray, centre: np.ndarray, spread: np.ndarray) -> np.ndarray:
    """Random features whose inner products approximate a Gaussian kernel, and a constant."""
    draw = np.random.default_rng(SEED)
    directions = draw.normal(size=(N_STATISTICS, FEATURES)) / np.sqrt(N_STATISTICS)
    phases = draw.uniform(0, 2 * np.pi, FEATURES)
    waves = np.cos((x - centre) / spread @ directions + phases) * np.sqrt(2 / FEATURES)
    return np.hstack([waves, np.ones((len(x), 1))])


def _sum_of(parts: DataFrame, size: int) -> np.ndarray:
    """The sum of the arrays of ``size`` doubles in ``parts.sums``, added up in
    the partitions of a smaller table before the rest reaches the driver."""

    def added(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = None
        for batch in batches:
            for data in batch["sums"]:
                one = np.frombuffer(data)
                total = one.copy() if total is None else total + one
        if total is not None:
            yield pd.DataFrame({"sums": [total.tobytes()]})

    few = max(1, isqrt(parts.sparkSession.sparkContext.defaultParallelism))
    return sum((np.frombuffer(r["sums"]) for r in parts.repartition(few).mapInPandas(added, "sums binary").collect()), np.zeros(size))


def _fit(train: DataFrame, centre: np.ndarray, spread: np.ndarray) -> np.ndarray:
    """Ridge weights from the normal equations summed over ``train``."""
    size = FEATURES + 1

    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((size + 1, size))
        for batch in batches:
            if len(batch):
                z = _fourier(np.stack(batch["statistics"]), centre, spread)
                total[:size] += z.T @ z
                total[size] += batch["label"].to_numpy() @ z
        yield pd.DataFrame({"sums": [total.tobytes()]})

    total = _sum_of(train.select("statistics", "label").mapInPandas(sums, "sums binary"), (size + 1) * size).reshape(-1, size)
    return np.linalg.solve(total[:size] + np.eye(size) * (PENALTY * total[-2, -1] + 1e-6), total[size])


def score_quality(docs: DataFrame, labels: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """doc_id, held_out, score (0 to 1) and predicted (1 from 0.5) for each row of ``docs``.

    ``labels`` has doc_id and quality (0 or 1; null: unknown).  Null and empty
    texts get the score of a text without words.  Without any label all scores
    are 0.5.  Repeated rows get equal scores.
    """

    def measured(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "statistics": [text_statistics(t) for t in batch["text"]]})

    kind = docs.schema[doc_id].dataType.simpleString()
    rows = stored(docs.select(docs[doc_id].alias("doc_id"), docs[text].alias("text"))
                  .mapInPandas(measured, f"doc_id {kind}, statistics array<double>"))
    known = stored(labelled(rows, labels, "quality").where(fold(F.col("doc_id"), FOLDS) != HELD_OUT))
    part = fold(F.col("doc_id"), FOLDS)
    moments = known.agg(*[f(F.get("statistics", F.lit(k))) for f in (F.avg, F.stddev_pop) for k in range(N_STATISTICS)]).first()
    centre, spread = np.array([x or 0.0 for x in moments]).reshape(2, -1)
    spread = np.where(spread > 1e-9, spread, 1.0)
    weights = _fit(known.where(part == FITTED), centre, spread)

    def raw(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            value = _fourier(np.stack(batch["statistics"]), centre, spread) @ weights if len(batch) else []
            yield batch.drop(columns="statistics").assign(value=value)

    values = rows.mapInPandas(raw, f"doc_id {kind}, value double")
    seen = known.where(part == CALIBRATED).select("label", "statistics").mapInPandas(raw, "label double, value double")
    return with_scores(values, Calibration(seen), part == HELD_OUT)


def document_quality_scores(spark: SparkSession, base: str) -> DataFrame:
    """Quality score of every document."""
    return score_quality(read(spark, base, "documents"), read(spark, base, "labels"))
