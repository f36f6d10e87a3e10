"""Queen contiguity and Moran statistics on a 3 × 3 lattice with known answers."""

from __future__ import annotations

import pytest

from atlasframe.operators import spatial

GEOM = "array<array<array<struct<x:double,y:double>>>>"


def lattice(spark):
    rows = []
    for r in range(3):
        for c in range(3):
            cell = [{"x": float(x), "y": float(y)} for x, y in ((c, r), (c + 1, r), (c + 1, r + 1), (c, r + 1), (c, r))]
            rows.append((r * 3 + c + 1, float(r * 3 + c + 1), [[cell]]))
    return spark.createDataFrame(rows, f"zone_id long, y double, geometry {GEOM}")


@pytest.fixture(scope="module")
def moran(spark):
    z = lattice(spark)
    weights = spatial.row_standardize(spatial.queen_neighbors(z))
    lagged = spatial.spatial_lag(z.select("zone_id", "y"), weights)
    return z, weights, lagged


def test_queen_neighbors_are_symmetric(moran):
    _, weights, _ = moran
    pairs = {(r["zone_id"], r["neighbor_id"]) for r in weights.collect()}
    assert all((b, a) in pairs for a, b in pairs)
    degree = {}
    for a, _ in pairs:
        degree[a] = degree.get(a, 0) + 1
    assert degree[5] == 8 and degree[1] == 3 and degree[2] == 5


def test_weights_sum_to_one(moran):
    _, weights, _ = moran
    sums = {r[0]: r[1] for r in weights.groupBy("zone_id").sum("weight").collect()}
    assert all(v == pytest.approx(1.0) for v in sums.values())


def test_global_moran_known_answer(moran):
    _, weights, lagged = moran
    row = spatial.global_moran(lagged, weights).first()
    assert row["moran_i"] == pytest.approx(0.355556, abs=1e-6)
    assert row["expected_i"] == pytest.approx(-0.125)
    assert row["variance"] == pytest.approx(0.020863, abs=1e-6)
    assert row["z_score"] == pytest.approx(3.327046, abs=1e-5)
    assert row["p_value"] == pytest.approx(0.000878, abs=1e-6)


def test_local_moran_known_answer(moran):
    _, _, lagged = moran
    got = [r["local_i"] for r in spatial.local_moran(lagged).orderBy("zone_id").collect()]
    want = [0.711111, 0.48, 0.177778, 0.053333, 0, 0.053333, 0.177778, 0.48, 0.711111]
    assert got == pytest.approx(want, abs=1e-6)


def test_permutation_pvalues_independent_of_partitioning(spark, moran):
    _, weights, lagged = moran
    a = {r[0]: r[1] for r in spatial.local_moran_pvalues(lagged, weights, permutations=99).collect()}
    b = {r[0]: r[1] for r in spatial.local_moran_pvalues(lagged.repartition(5), weights, permutations=99).collect()}
    assert a == b
    assert all(0 < p <= 0.5 for p in a.values())


def test_permutation_pvalues_do_not_depend_on_how_many_draws_are_shipped(moran):
    _, weights, lagged = moran
    at_once, in_passes = ({row["zone_id"]: row["p_sim"] for row in spatial.local_moran_pvalues(lagged, weights, permutations=99, max_drawn=limit).collect()}
                          for limit in (10_000, 70))
    assert at_once == in_passes


def test_permutation_pvalues_match_direct_computation(moran):
    import numpy as np

    _, weights, lagged = moran
    p = 99
    got = {r[0]: r[1] for r in spatial.local_moran_pvalues(lagged, weights, permutations=p, seed=7).collect()}
    rows = sorted((r["zone_id"], r["z"], r["lag"]) for r in lagged.collect())
    k = {}
    for r in weights.collect():
        k[r["zone_id"]] = k.get(r["zone_id"], 0) + 1
    z = np.array([t[1] for t in rows])
    m, zz = len(z), float((z * z).sum())
    width = max(k.values())
    rng = np.random.default_rng(7)
    table = np.stack([rng.choice(m - 1, size=width, replace=False) for _ in range(p)])
    for own, (zone, z_i, lag_i) in enumerate(rows):
        others = np.delete(z, own)
        sim = (m - 1) * z_i * others[table[:, :k[zone]]].mean(axis=1) / zz
        obs = (m - 1) * z_i * lag_i / zz
        larger = int((sim >= obs - 1e-9 * max(1.0, abs(obs))).sum())
        assert got[zone] == pytest.approx((min(larger, p - larger) + 1) / (p + 1))


def test_permutation_pvalues_of_many_zones_that_share_their_simulated_lags(spark):
    import numpy as np

    rng, n, p = np.random.default_rng(5), 3000, 9
    z = rng.normal(0, 1, n).round(1)
    z[::50] = 0
    lag = (np.roll(z, 1) + np.roll(z, -1)) / 2
    lagged = spark.createDataFrame(list(zip(range(n), z.tolist(), lag.tolist())), "zone_id long, z double, lag double")
    weights = spark.createDataFrame([(i, (i + step) % n, 0.5) for i in range(n) for step in (-1, 1)], "zone_id long, neighbor_id long, weight double")
    found = {row["zone_id"]: row["p_sim"] for row in spatial.local_moran_pvalues(lagged, weights, permutations=p, seed=3).collect()}
    draw = np.random.default_rng(3)
    table = np.stack([draw.choice(n - 1, size=2, replace=False) for _ in range(p)])
    for own in range(n):
        sim = z[own] * z[np.where(table >= own, table + 1, table)].mean(axis=1) * (n - 1) / (z @ z)
        seen = z[own] * lag[own] * (n - 1) / (z @ z)
        larger = int((sim >= seen - 1e-9 * max(1.0, abs(seen))).sum())
        assert found[own] == pytest.approx((min(larger, p - larger) + 1) / (p + 1))
