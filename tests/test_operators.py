"""Distributed operators against brute-force numpy versions."""

import math
import random

import numpy as np
import pytest

from shoplens.functions.distributions import chi2_sf, normal_two_sided, t_two_sided
from shoplens.operators.contingency import chi_square, cramers_v
from shoplens.operators.ordering import ordered_totals, rank_and_decile
from shoplens.operators.quantiles import _between_borders, exact_quantiles
from shoplens.operators.scoring import METRICS, auc_ap, bootstrap_intervals, bootstrap_metrics, resampled, score_metrics_from

SCORE_SCHEMA = "customer_unique_id string, repeat_probability double, actual_repeat_purchase int"


def test_decile_by_position_103_and_3(spark):
    r = spark.createDataFrame([(f"p{i:03d}", float(i)) for i in range(103)],
                              "customer_unique_id string, repeat_probability double")
    for per_range in (1000, 17):
        out = rank_and_decile(r, rows_per_range=per_range)
        sizes = [n for _, n in sorted((x.decile, x["count"]) for x in out.groupBy("decile").count().collect())]
        assert sizes == [11, 10, 10, 11, 10, 10, 11, 10, 10, 10]
        ranks = sorted((x["rank"], x.repeat_probability) for x in out.collect())
        assert [a for a, _ in ranks] == list(range(1, 104))
        assert all(ranks[i][1] >= ranks[i + 1][1] for i in range(102))
    r3 = spark.createDataFrame([("a", 0.9), ("b", 0.5), ("c", 0.1)],
                               "customer_unique_id string, repeat_probability double")
    assert [x.decile for x in rank_and_decile(r3).orderBy("rank").collect()] == [1, 4, 7]


def test_rank_ties_broken_by_id_across_ranges(spark):
    random.seed(3)
    rows = [(f"id{i:04d}", float(random.randint(0, 20))) for i in range(600)]
    df = spark.createDataFrame(rows, "customer_unique_id string, repeat_probability double")
    got = {r.customer_unique_id: r["rank"] for r in rank_and_decile(df, rows_per_range=50).collect()}
    want = sorted(rows, key=lambda x: (-x[1], x[0]))
    assert all(got[k] == i + 1 for i, (k, _) in enumerate(want))


def test_running_totals_per_group(spark):
    random.seed(5)
    rows = [(g, float(random.random()), random.randint(0, 9)) for g in "ab" for _ in range(300)]
    df = spark.createDataFrame(rows, "g string, k double, v int")
    out = ordered_totals(df, "k", partition_by=["g"], sums={"cv": df["v"]}, rows_per_range=40)
    for g in "ab":
        mine = sorted((r.k, r.cv) for r in out.where(out.g == g).collect())
        vals = sorted((k, v) for gg, k, v in rows if gg == g)
        assert [c for _, c in mine] == list(np.cumsum([v for _, v in vals]))


@pytest.mark.parametrize("rows_per_range", [40, 10 ** 6])
def test_exact_quantiles_match_numpy(spark, rows_per_range):
    random.seed(7)
    rows = [(g, random.gauss(0, 1)) for g in (0, None) for _ in range(257)]
    rows += [(0, 0.25)] * 900 + [(None, None)] * 9
    df = spark.createDataFrame(rows, "g int, x double")
    qs = [0.0, 0.05, 0.25, 0.5, 0.99, 1.0]
    got = exact_quantiles(df, "x", qs, group_by=["g"], rows_per_range=rows_per_range)
    for g in (0, None):
        want = np.percentile([x for gg, x in rows if gg == g and x is not None], [q * 100 for q in qs])
        assert np.allclose([got[(g,)][q] for q in qs], want)
    assert exact_quantiles(df.limit(0), "x", qs) == {}


def test_quantiles_move_only_the_values_near_them(spark):
    df = spark.range(20000).selectExpr("id % 2 as g", "cast(id * 7919 % 20011 as double) as __x")
    moved = _between_borders(df, [0.5], ["g"]).select("g", "__x").distinct().count()
    assert 0 < moved < 0.05 * 20000


def test_ranges_keep_nulls_and_nans_in_order(spark):
    values = [None, float("nan"), -1.0, 0.0, 2.5]
    rows = [(f"id{i:04d}", values[i % 5]) for i in range(500)]
    df = spark.createDataFrame(rows, "customer_unique_id string, repeat_probability double").repartition(5)
    whole, cut = (rank_and_decile(df, rows_per_range=n) for n in (10 ** 6, 30))
    assert {r.customer_unique_id: r["rank"] for r in cut.collect()} == {r.customer_unique_id: r["rank"] for r in whole.collect()}


def test_equal_scores_share_a_threshold(spark):
    random.seed(11)
    rows = [(random.randint(0, 9) / 10, random.randint(0, 1)) for _ in range(400)]
    got = auc_ap(spark.createDataFrame(rows, "p double, y int"), "p", "y").first()
    positives, negatives = ([p for p, y in rows if y == label] for label in (1, 0))
    above = sum((p > n) + (p == n) / 2 for p in positives for n in negatives)
    assert math.isclose(got.roc_auc, above / (len(positives) * len(negatives)))
    precision = [sum(q >= p for q in positives) / sum(q >= p for q, _ in rows) for p in positives]
    assert math.isclose(got.average_precision, sum(precision) / len(positives))


def test_one_key_for_most_rows_is_split_and_ranked(spark):
    rows = [(f"id{i:04d}", 0.5 if i % 10 else i / 1000) for i in range(1000)]
    df = spark.createDataFrame(rows, "customer_unique_id string, repeat_probability double").repartition(6)
    out = rank_and_decile(df, rows_per_range=100).orderBy("rank").collect()
    assert [r["rank"] for r in out] == list(range(1, 1001))
    assert [r.customer_unique_id for r in out] == [i for i, _ in sorted(rows, key=lambda r: (-r[1], r[0]))]


def _brute_metrics(rows):
    p = np.array([r[1] for r in rows])
    y = np.array([r[2] for r in rows])
    pos, neg = p[y == 1], p[y == 0]
    auc = np.mean([(a > b) + 0.5 * (a == b) for a in pos for b in neg])
    ap = 0.0
    for s in sorted(set(p), reverse=True):
        sel = p >= s
        tp = (y[sel] == 1).sum()
        ap += ((y[p == s] == 1).sum() / y.sum()) * tp / sel.sum()
    order = sorted(rows, key=lambda r: (-r[1], r[0]))
    caps = [100.0 * sum(r[2] for r in order[: int(math.floor(len(rows) * k))]) / max(y.sum(), 1)
            for k in (0.1, 0.2)]
    return auc, ap, caps


def test_score_metrics_brute_force(spark):
    fixed = [("a", 0.9, 1), ("b", 0.8, 0), ("c", 0.8, 1), ("d", 0.3, 0), ("e", 0.2, 1)]
    m = score_metrics_from(spark.createDataFrame(fixed, SCORE_SCHEMA)).first()
    assert round(m.average_precision, 4) == 0.7556 and round(m.roc_auc, 4) == 0.5833
    random.seed(11)
    rows = [(f"i{i}", round(random.random(), 2), int(random.random() < 0.3)) for i in range(400)]
    m = score_metrics_from(spark.createDataFrame(rows, SCORE_SCHEMA)).first()
    auc, ap, caps = _brute_metrics(rows)
    assert math.isclose(m.roc_auc, auc, abs_tol=1e-12)
    assert math.isclose(m.average_precision, ap, abs_tol=1e-12)
    assert math.isclose(m.capture_top10_pct, caps[0]) and math.isclose(m.capture_top20_pct, caps[1])


def _weighted_metrics(p, y, w):
    """The four metrics of rows sorted by falling score that count ``w`` times each."""
    _, group = np.unique(-p, return_inverse=True)
    pos, neg = np.bincount(group, w * y), np.bincount(group, w * (1 - y))
    tp, fp = np.cumsum(pos), np.cumsum(neg)
    seen = tp + fp > 0
    before = np.cumsum(w) - w
    captures = [100 * (y * np.clip(math.floor(w.sum() * k) - before, 0, w)).sum() / pos.sum() for k in (0.1, 0.2)]
    return [1 - (pos * (fp - neg / 2)).sum() / (pos.sum() * neg.sum()),
            (pos[seen] * tp[seen] / (tp + fp)[seen]).sum() / pos.sum(), *captures]


def test_every_bootstrap_bound_is_near_an_independent_bootstrap(spark):
    rng = np.random.default_rng(0)
    n = 2500
    y = (rng.random(n) < 0.25).astype(int)
    p = np.round(np.clip(0.25 + 0.2 * (y - 0.25) + rng.normal(0, 0.2, n), 0, 1), 3)
    ids = np.array([f"i{i:04d}" for i in range(n)])
    out = {r.metric: r for r in bootstrap_intervals(
        spark.createDataFrame(list(zip(ids.tolist(), p.tolist(), y.tolist(), strict=True)), SCORE_SCHEMA), resamples=1000).collect()}
    order = np.lexsort((ids, -p))
    p, y = p[order], y[order]
    values = np.array([_weighted_metrics(p, y, np.bincount(rng.integers(0, n, n), minlength=n)) for _ in range(4000)])
    for metric, drawn in zip(METRICS, values.T, strict=True):
        low, high = np.percentile(drawn, [2.5, 97.5])
        r = out[metric]
        assert r.ci_low <= r.point <= r.ci_high and r.n_used == 1000
        assert abs(r.ci_low - low) < 0.1 * (high - low) and abs(r.ci_high - high) < 0.1 * (high - low)


def test_metrics_of_the_drawn_rows_with_scores_that_span_blocks(spark):
    rng = np.random.default_rng(3)
    n = 3500
    p = np.where(np.arange(n) % 2, 0.5, np.round(rng.random(n), 3))
    y = (rng.random(n) < 0.1 + 0.2 * p).astype(int)
    scored = spark.createDataFrame([(f"i{i:04d}", float(p[i]), int(y[i])) for i in range(n)], SCORE_SCHEMA)
    found = {r.rep: r for r in bootstrap_metrics(scored, resamples=5, seed=1).collect()}
    copies = np.zeros((5, n), int)
    for r in resampled(scored, resamples=5, seed=1).collect():
        copies[r.rep, int(r.customer_unique_id[1:])] = r.w
    order = np.lexsort((np.arange(n), -p))
    for rep in range(5):
        expected = _weighted_metrics(p[order], y[order], copies[rep][order])
        assert [found[rep][m] for m in METRICS] == pytest.approx(expected, rel=1e-12)


def test_every_resample_has_as_many_draws_as_rows(spark):
    rows = [(f"i{i}", i / 2300, i % 2) for i in range(2300)]
    drawn = resampled(spark.createDataFrame(rows, SCORE_SCHEMA), resamples=20).groupBy("rep").sum("w").collect()
    assert sorted((r[0], r[1]) for r in drawn) == [(rep, 2300) for rep in range(20)]


def test_chi_square_and_yates():
    cells = {(0, 0): 10, (0, 1): 5, (1, 0): 4, (1, 1): 9}
    assert round(chi_square(cells, yates=False)["chi2"], 4) == 3.5897
    c = chi_square(cells)
    assert round(c["chi2"], 4) == 2.2974 and c["dof"] == 1
    assert math.isclose(cramers_v(c["chi2"], 28, 2, 2), math.sqrt(2.2974 / 28), rel_tol=1e-4)


def test_tails_against_published_values():
    assert round(t_two_sided(2.064059, 1e7), 5) == 0.03901
    assert round(chi2_sf(5.637696, 3), 6) == 0.130631
    assert round(chi2_sf(81.465108, 55), 6) == 0.011736
    assert round(normal_two_sided(1.959964), 6) == 0.05
    assert math.isclose(t_two_sided(1.0, 1.0), 0.5, rel_tol=1e-12)


def test_catalog_builds_shared_entries_once_under_concurrency(spark, sf001):
    import threading
    import time
    from concurrent.futures import ThreadPoolExecutor

    from shoplens.plans.tables import Tables, catalog

    t = Tables(spark, sf001, persist=False)
    calls = []
    lock = threading.Lock()

    def build():
        with lock:
            calls.append(1)
        time.sleep(0.2)
        return spark.range(3)

    with ThreadPoolExecutor(max_workers=8) as pool:
        frames = list(pool.map(lambda _: t.memo("shared", build), range(8)))
        objects = list(pool.map(lambda _: t.keep("fitted", lambda: (calls.append(1), object())[1]),
                                range(8)))
    assert len(calls) == 2
    assert all(f is frames[0] for f in frames) and all(o is objects[0] for o in objects)
    with ThreadPoolExecutor(max_workers=8) as pool:
        catalogs = list(pool.map(lambda _: catalog(spark, sf001 + "/"), range(8)))
    assert all(c is catalogs[0] for c in catalogs)
