"""AUC, bounds, padded AUC and cross-entropy against hand-checked values and
brute-force pair counting."""

import itertools
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from labelkit.functions.numeric import bce
from labelkit.operators import auc as aucs

CASES = [
    # name, y, score, auc (soft ignored), lower, upper, padded, cross-entropy
    ("inversion", [0, 0, 1, 1], [0.1, 0.4, 0.35, 0.8], 0.75, 0.75, 0.75, 0.5, 0.472288),
    ("perfect", [0, 0, 1, 1], [0.1, 0.2, 0.8, 0.9], 1.0, 1.0, 1.0, 0.666667, 0.164252),
    ("soft", [0, 1, 0.66, 1], [0.2, 0.7, 0.6, 0.5], 1.0, 0.5, 1.0, 0.333333, 0.480412),
    ("one_class", [0, 0, 0, 0], [0.1, 0.2, 0.3, 0.4], None, None, None, 0.0, 0.299001),
    ("tie", [0, 1], [0.5, 0.5], 0.5, 0.5, 0.5, 0.25, 0.693147),
    ("saturated", [0, 1], [0.0, 1.0], 1.0, 1.0, 1.0, 1.0, 0.0),
]


def _cells(spark, rows):
    return spark.createDataFrame(rows, "g string, y double, score double")


def _all_cases(spark):
    rows = [(name, float(y), float(s)) for name, ys, ss, *_ in CASES for y, s in zip(ys, ss)]
    return _cells(spark, rows)


def close(a, b, tol=1e-6):
    if a is None or b is None:
        return a is None and b is None
    return abs(a - b) <= tol


def test_auc_bounds_goldens(spark):
    out = {r["g"]: r for r in aucs.auc_with_bounds(_all_cases(spark), ["g"]).collect()}
    for name, _, _, ign, low, up, _, _ in CASES:
        r = out[name]
        assert close(r["auc_ignore"], ign), name
        assert close(r["auc_lower"], low), name
        assert close(r["auc_upper"], up), name


def test_exact_auc_ignores_soft(spark):
    cells = _all_cases(spark).where(F.col("y").isin(0.0, 1.0))
    out = {r["g"]: r["auc"] for r in aucs.exact_auc(cells, ["g"]).collect()}
    for name, _, _, ign, *_ in CASES:
        assert close(out.get(name), ign), name


def test_padded_goldens(spark):
    out = {r["g"]: r["auc"] for r in aucs.padded_auc(_all_cases(spark), ["g"]).collect()}
    for name, *_, padded, _ in CASES:
        assert close(out[name], padded), name


def test_cross_entropy_goldens(spark):
    out = {
        r["g"]: r["loss"]
        for r in _all_cases(spark).groupBy("g").agg(F.avg(bce(F.col("y"), F.col("score"))).alias("loss")).collect()
    }
    for name, *_, ce in CASES:
        assert close(out[name], ce), name


def test_confident_miss_costs_one_hundred(spark):
    r = _cells(spark, [("a", 1.0, 0.0)]).select(bce(F.col("y"), F.col("score")).alias("l")).first()
    assert r["l"] == pytest.approx(100.0)


def test_lower_bound_is_not_a_true_bound(spark):
    # a soft row scored lowest: counted as a miss it helps, as a hit it hurts
    cells = _cells(spark, [("q", float(y), s) for y, s in zip([0, 0, 0, 1, 0.66], [0.1, 0.2, 0.3, 0.9, 0.05])])
    r = aucs.auc_with_bounds(cells, ["g"]).first()
    assert r["auc_lower"] == pytest.approx(0.75)
    real = aucs.exact_auc(_cells(spark, [("q", float(y), s) for y, s in zip([0, 0, 0, 1, 1], [0.1, 0.2, 0.3, 0.9, 0.05])]), ["g"]).first()
    assert real["auc"] == pytest.approx(0.5)


def brute_auc(ys, ss):
    pos = [s for y, s in zip(ys, ss) if y == 1]
    neg = [s for y, s in zip(ys, ss) if y == 0]
    if not pos or not neg:
        return None
    win = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p, n in itertools.product(pos, neg))
    return win / (len(pos) * len(neg))


@pytest.mark.parametrize("buckets", [1, 7, 1024])
def test_exact_auc_matches_pair_counting(spark, buckets):
    rng = np.random.default_rng(7)
    rows, expect = [], {}
    for g in range(30):
        n = int(rng.integers(1, 60))
        # coarse scores give many ties; a few values lie outside [0, 1]
        ss = np.round(rng.uniform(-0.1, 1.1, n), 1 if g % 3 == 0 else 3)
        ys = rng.integers(0, 2, n)
        rows += [(f"g{g}", float(y), float(s)) for y, s in zip(ys, ss)]
        expect[f"g{g}"] = brute_auc(list(ys), list(ss))
    out = {r["g"]: r["auc"] for r in aucs.exact_auc(_cells(spark, rows), ["g"], buckets=buckets).collect()}
    for g, e in expect.items():
        assert close(out[g], e, 1e-12), g


def test_padded_matches_explicit_sentinels(spark):
    rng = np.random.default_rng(11)
    rows, expect = [], {}
    for g in range(20):
        n = int(rng.integers(1, 30))
        ss = np.round(rng.uniform(0, 1, n), 1)
        ys = rng.choice([0.0, 1.0, 0.66], n)
        rows += [(f"g{g}", float(y), float(s)) for y, s in zip(ys, ss)]
        y2 = [y if y in (0.0, 1.0) else 0.0 for y in ys] + [0.0, 1.0]
        s2 = [s if y in (0.0, 1.0) else 1.0 for y, s in zip(ys, ss)] + [1.0, 0.0]
        expect[f"g{g}"] = brute_auc(y2, s2) * (n + 2) / n
    out = {r["g"]: r["auc"] for r in aucs.padded_auc(_cells(spark, rows), ["g"]).collect()}
    for g, e in expect.items():
        assert math.isclose(out[g], e, rel_tol=1e-12), g
