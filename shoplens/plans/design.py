"""Model design: median imputation, population scaling, pairwise products
and one-hot encoding with rare levels merged, fitted with Spark aggregates.

The fitted design is a small driver-side description (medians, means,
deviations, kept levels); applying it is a projection of native column
expressions followed by ``VectorAssembler``.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field, replace
from itertools import combinations

import numpy as np
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.operators.quantiles import exact_quantiles

NUMERIC_FEATURES = [
    "num_items", "items_price", "freight_value", "payment_value", "payment_installments",
    "review_score", "delivery_time_days", "delivery_delay_days",
    "customer_seller_distance_km", "same_state", "seller_state_seller_count",
]
CATEGORICAL_FEATURES = ["customer_state", "payment_type", "product_category"]
LABEL = "repeat_purchase"
MIN_LEVEL_SHARE = 0.01
MISSING_LEVEL = "None"


@dataclass
class Design:
    medians: dict[str, float]
    means: dict[str, float]
    stds: dict[str, float]
    levels: dict[str, list[str]]
    infrequent: dict[str, list[str]]
    interactions: bool = False
    drop_reference: bool = False
    numeric: list[str] = field(default_factory=lambda: list(NUMERIC_FEATURES))
    names: list[str] = field(default_factory=list)

    def __post_init__(self):
        self.names = [n for n, _ in self._columns()]

    def _z(self, f: str) -> Column:
        x = F.coalesce(F.col(f).cast("double"), F.lit(self.medians[f]))
        return (x - F.lit(self.means[f])) / F.lit(self.stds[f])

    def _columns(self) -> list[tuple[str, Column]]:
        scaled = {f: self._z(f) for f in self.numeric}
        cols = [(f"num__{f}", z) for f, z in scaled.items()]
        if self.interactions:
            cols += [(f"num__{a} {b}", scaled[a] * scaled[b])
                     for a, b in combinations(self.numeric, 2)]
        for c in CATEGORICAL_FEATURES:
            v = F.coalesce(F.col(c).cast("string"), F.lit(MISSING_LEVEL))
            kept = self.levels[c][1:] if self.drop_reference else self.levels[c]
            cols += [(f"cat__{c}_{lvl}", (v == F.lit(lvl)).cast("double")) for lvl in kept]
            if self.infrequent[c]:
                cols.append((f"cat__{c}_infrequent",
                             v.isin(self.infrequent[c]).cast("double")))
        return cols

    def features(self, df: DataFrame, keep: list[str]) -> DataFrame:
        """``keep`` columns plus a ``features`` vector of the design columns."""
        cols = self._columns()
        wide = df.select(*keep, *[e.alias(f"__d{i}") for i, (_, e) in enumerate(cols)])
        asm = VectorAssembler(inputCols=[f"__d{i}" for i in range(len(cols))],
                              outputCol="features", handleInvalid="keep")
        return asm.transform(wide).select(*keep, "features")

    def compact(self) -> Column:
        """What :meth:`expand` needs of a row: the scaled numbers and the place of each category's column."""
        places = []
        for c in CATEGORICAL_FEATURES:
            v = F.coalesce(F.col(c).cast("string"), F.lit(MISSING_LEVEL))
            kept = self.levels[c][1:] if self.drop_reference else self.levels[c]
            place = F.when(v.isin(self.infrequent[c]), float(len(kept))) if self.infrequent[c] else F.when(F.lit(False), 0.0)
            for i, level in enumerate(kept):
                place = place.when(v == level, float(i))
            places.append(place.otherwise(-1.0))
        return F.array(*[self._z(f) for f in self.numeric], *places)

    def expand(self, rows: np.ndarray) -> np.ndarray:
        """The design columns of compact rows, in the order of ``names``."""
        scaled, places = np.split(rows, [len(self.numeric)], axis=1)
        parts = [scaled]
        if self.interactions:
            left, right = np.triu_indices(len(self.numeric), 1)
            parts.append(scaled[:, left] * scaled[:, right])
        for c, place in zip(CATEGORICAL_FEATURES, places.T, strict=True):
            columns = max(0, len(self.levels[c]) - self.drop_reference) + bool(self.infrequent[c])
            parts.append((place[:, None] == np.arange(columns)).astype(float))
        return np.hstack(parts)

    def feature_shares(self) -> list[dict[str, float]]:
        """For each design column, the features it belongs to and their shares in it."""
        shares = [{f: 1.0} for f in self.numeric]
        if self.interactions:
            shares += [{a: 0.5, b: 0.5} for a, b in combinations(self.numeric, 2)]
        for c in CATEGORICAL_FEATURES:
            kept = len(self.levels[c]) - self.drop_reference + bool(self.infrequent[c])
            shares += [{c: 1.0}] * kept
        return shares

    def numeric_only(self) -> "Design":
        """The same design without its categorical columns."""
        none = {c: [] for c in CATEGORICAL_FEATURES}
        return replace(self, levels=none, infrequent=none, names=[])

    def with_options(self, interactions: bool | None = None,
                     drop_reference: bool | None = None) -> "Design":
        d = asdict(self)
        d.pop("names")
        if interactions is not None:
            d["interactions"] = interactions
        if drop_reference is not None:
            d["drop_reference"] = drop_reference
        return Design(**d)

    def to_json(self) -> str:
        return json.dumps(asdict(self))


def fit_design(df: DataFrame, interactions: bool = False, numeric: Sequence[str] = tuple(NUMERIC_FEATURES)) -> Design:
    """Fit imputation, scaling and level choice on the fitting rows ``df``."""
    designs = fit_designs(df.withColumn("__group", F.lit(0)), "__group", interactions, numeric)
    if designs:
        return designs[0]
    return Design(dict.fromkeys(numeric, 0.0), dict.fromkeys(numeric, 0.0), dict.fromkeys(numeric, 1.0),
                  {c: [] for c in CATEGORICAL_FEATURES}, {c: [] for c in CATEGORICAL_FEATURES}, interactions, numeric=list(numeric))


def fit_designs(df: DataFrame, by: str, interactions: bool = False,
                numeric: Sequence[str] = tuple(NUMERIC_FEATURES)) -> dict[int, Design]:
    """One design for each of the few values of ``by``, fitted on its rows; all share the same passes."""
    long = df.select(by, F.explode(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value"))
        for f in numeric])).alias("p")).select(by, "p.*")
    found = exact_quantiles(long.where(F.col("value").isNotNull()), "value", [0.5], group_by=[by, "feature"])
    groups = sorted({group for group, _ in found})

    def median(group: int, feature: str) -> float:
        return found[group, feature][0.5] if (group, feature) in found else 0.0

    filled = [F.coalesce(F.col(f).cast("double"), *[F.when(F.col(by) == g, median(g, f)) for g in groups], F.lit(0.0)) for f in numeric]
    moments = df.groupBy(by).agg(F.count(F.lit(1)).alias("__n"),
                                 *[F.avg(x).alias(f"m{i}") for i, x in enumerate(filled)],
                                 *[F.stddev_pop(x).alias(f"s{i}") for i, x in enumerate(filled)]).collect()

    cats = df.select(by, F.explode(F.array(*[
        F.struct(F.lit(c).alias("col"),
                 F.coalesce(F.col(c).cast("string"), F.lit(MISSING_LEVEL)).alias("level"))
        for c in CATEGORICAL_FEATURES])).alias("p")).select(by, "p.*")
    counts = cats.groupBy(by, "col", "level").count().collect()
    designs = {}
    for m in moments:
        levels: dict[str, list[str]] = {c: [] for c in CATEGORICAL_FEATURES}
        rare: dict[str, list[str]] = {c: [] for c in CATEGORICAL_FEATURES}
        for r in counts:
            if r[by] == m[by]:
                (levels if r["count"] >= MIN_LEVEL_SHARE * m["__n"] else rare)[r["col"]].append(r["level"])
        designs[m[by]] = Design(
            {f: median(m[by], f) for f in numeric}, {f: float(m[f"m{i}"]) for i, f in enumerate(numeric)},
            {f: float(m[f"s{i}"] or 1.0) for i, f in enumerate(numeric)},
            {c: sorted(v) for c, v in levels.items()}, {c: sorted(v) for c, v in rare.items()}, interactions, numeric=list(numeric))
    return designs
