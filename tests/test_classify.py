"""Class breaks: known answers, brute force, and agreement of the two ways the iterative schemes run."""

from __future__ import annotations

import itertools
import math

import numpy as np
import pytest

from atlasframe.operators import classify as C

SAMPLE = [1, 2, 3, 4, 10, 11, 12, 30, 31, 100]


def frame(spark, values):
    return spark.createDataFrame([(float(v),) for v in values], "v double")


def test_jenks_caspall_known_answer(spark):
    df = frame(spark, SAMPLE)
    assert C.breaks_jenks_caspall(df, "v", 3) == [4.0, 12.0, 100.0]


def test_maximum_breaks_known_answer(spark):
    assert C.breaks_maximum(frame(spark, SAMPLE), "v", 3) == [21.0, 65.5, 100.0]


def test_right_closed_classes(spark):
    df = frame(spark, [1, 2, 2, 3])
    got = {r["class_id"]: r["count"] for r in C.class_table(df, "v", [2.0, 3.0]).collect()}
    assert got == {0: 3, 1: 1}


def _sse(values, breaks):
    v = np.sort(np.asarray(values, float))
    cls = np.searchsorted(np.asarray(breaks), v, side="left")
    return sum(((v[cls == k] - v[cls == k].mean()) ** 2).sum() for k in np.unique(cls))


def _brute_fisher(values, k):
    d = sorted(set(values))
    best = None
    for cut in itertools.combinations(range(len(d) - 1), k - 1):
        breaks = [d[i] for i in cut] + [d[-1]]
        e = _sse(values, breaks)
        if best is None or e < best[0] - 1e-9:
            best = (e, breaks)
    return best


@pytest.mark.parametrize("seed", [0, 1, 2])
def test_fisher_jenks_is_optimal(spark, seed):
    rng = np.random.default_rng(seed)
    # Made-up values with repeats, so ties and multiplicities are exercised.
    values = [float(x) for x in rng.integers(0, 40, size=25)]
    got = C.breaks_fisher_jenks(frame(spark, values), "v", 4)
    best_sse, _ = _brute_fisher(values, 4)
    assert _sse(values, got) == pytest.approx(best_sse, abs=1e-6)


@pytest.mark.parametrize(("k", "whole"), [(5, True), (4, False), (2, True), (1, True), (90, True)])
def test_fisher_jenks_by_many_tasks_equals_one_task(spark, k, whole):
    draw = np.random.default_rng(k)
    values = draw.integers(0, 80, 400).astype(float) if whole else draw.lognormal(3, 2, 500)
    df = frame(spark, values)
    assert C.breaks_fisher_jenks(df, "v", min(k, 6), task_values=30) == C.breaks_fisher_jenks(df, "v", min(k, 6))
    few = frame(spark, [3.0, 1.0, 2.0, 2.0])
    assert C.breaks_fisher_jenks(few, "v", k, task_values=1) == C.breaks_fisher_jenks(few, "v", k)


@pytest.mark.parametrize("seed", [3, 4])
@pytest.mark.parametrize("bucket", [3, 1024])
def test_iterative_schemes_match_plain_rounds(spark, monkeypatch, seed, bucket):
    monkeypatch.setattr(C, "LEAST_BUCKET", bucket)
    rng = np.random.default_rng(seed)
    values = rng.lognormal(3, 1.5, size=300).round(1)
    df = frame(spark, values)
    for breaks, centre in ((C.breaks_natural, np.mean), (C.breaks_jenks_caspall, np.median)):
        cls, before = np.searchsorted(C.breaks_quantiles(df, "v", 5), values), None
        while before is None or (cls != before).any():
            centres = np.array([centre(values[cls == k]) for k in np.unique(cls)])
            before, cls = cls, np.abs(values[:, None] - centres).argmin(axis=1)
        assert breaks(df, "v", 5) == [values[cls == k].max() for k in np.unique(cls)]


def test_natural_breaks_is_a_fixed_point(spark):
    rng = np.random.default_rng(7)
    values = np.sort(rng.normal(50, 20, size=200).round(2))
    breaks = C.breaks_natural(frame(spark, list(values)), "v", 4)
    cls = np.searchsorted(np.asarray(breaks), values, side="left")
    means = [values[cls == k].mean() for k in np.unique(cls)]
    nearest = np.argmin(np.abs(values[:, None] - np.asarray(means)[None, :]), axis=1)
    assert (nearest == cls).all()


def test_unknown_scheme_raises(spark):
    with pytest.raises(ValueError):
        C.breaks_for(frame(spark, SAMPLE), "v", "head_tail", 3)


@pytest.mark.parametrize("seed", [5, 6])
def test_natural_breaks_no_worse_than_quantiles(spark, seed):
    rng = np.random.default_rng(seed)
    values = [float(x) for x in rng.gamma(2.0, 50.0, size=400).round(0)]
    df = frame(spark, values)
    natural = C.breaks_natural(df, "v", 5)
    quant = C.breaks_quantiles(df, "v", 5)
    assert _sse(values, natural) <= _sse(values, quant) + 1e-6
    assert natural[-1] == max(values)


def test_approx_quantile_ranks_within_error(spark, tables):
    from atlasframe.plans import classification

    rows = classification.approx_quantile_breaks(spark, tables).orderBy("class_id").collect()
    values = sorted(r["v"] for r in classification.positive_values(spark, tables).collect())
    n = len(values)
    assert rows[-1]["upper_bound"] == values[-1]
    assert sum(r["count"] for r in rows) == n
    for i, r in enumerate(rows[:-1], start=1):
        b = r["upper_bound"]
        assert b in values
        lo, hi = values.index(b) + 1, n - values[::-1].index(b)
        target = math.ceil(n * i / 5)
        assert lo - 0.001 * n - 1 <= target <= hi + 0.001 * n + 1


def test_class_fits_match_direct_sums(spark):
    rng = np.random.default_rng(12)
    values = [float(x) for x in rng.integers(1, 200, size=150)]
    breaks = {"a": [50.0, 120.0, 199.0], "b": C.breaks_quantiles(frame(spark, values), "v", 4)}
    fits = C.class_fits(frame(spark, values), "v", breaks)
    v = np.array(values)
    for name, bs in breaks.items():
        cls = np.searchsorted(np.asarray(bs), v, side="left")
        adcm = sum(np.abs(v[cls == c] - np.median(v[cls == c])).sum() for c in np.unique(cls))
        assert fits[name]["adcm"] == pytest.approx(adcm)
        assert fits[name]["sse"] == pytest.approx(_sse(values, bs))
        assert fits[name]["sst"] == pytest.approx(((v - v.mean()) ** 2).sum())
