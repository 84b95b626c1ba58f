import numpy as np
import pytest
from pyspark.sql import functions as F

from hackney.operators import impute as I
from hackney.operators import neighbours
from hackney.operators.neighbours import neighbour_means


def _brute_knn(x, k):
    n, p = x.shape
    out = x.copy()
    obs = ~np.isnan(x)
    means = np.nanmean(x, axis=0)
    for r in range(n):
        if obs[r].all() or not obs[r].any():
            continue
        both = obs & obs[r]
        m = both.sum(axis=1)
        diff = np.where(both, x - np.where(obs[r], x[r], 0), 0.0)
        with np.errstate(divide="ignore", invalid="ignore"):
            d = np.sqrt(p / m * (diff ** 2).sum(axis=1))
        for c in np.where(~obs[r])[0]:
            ok = obs[:, c] & (m > 0)
            ok[r] = False
            idx = np.where(ok)[0]
            if not len(idx):
                out[r, c] = means[c]
                continue
            kth = np.sort(d[idx])[min(k, len(idx)) - 1]
            sel = idx[d[idx] <= kth]
            ds = d[sel]
            out[r, c] = x[sel[ds == 0], c].mean() if (ds == 0).any() else (x[sel, c] / ds).sum() / (1 / ds).sum()
    return out


def test_knn_example(spark):
    df = spark.createDataFrame([(0.0, 10.0), (3.0, 40.0), (1.0, None)], "x double, y double")
    out = {r["x"]: r["y"] for r in I.impute_knn(df, ["x", "y"], k=2).collect()}
    assert out[1.0] == pytest.approx(20.0)


def test_knn_matches_brute_force(spark):
    rng = np.random.default_rng(11)
    x = np.round(rng.normal(size=(150, 4)) * [1, 5, 2, 0.5], 1)
    x[rng.random(x.shape) < 0.15] = np.nan
    x[3] = np.nan  # a row with nothing observed
    df = spark.createDataFrame([tuple(None if np.isnan(v) else float(v) for v in row) + (i,) for i, row in enumerate(x)],
                               "a double, b double, c double, d double, i int")
    out = I.impute_knn(df, ["a", "b", "c", "d"], k=5).orderBy("i").toPandas()
    expected = _brute_knn(x, 5)
    got = out[["a", "b", "c", "d"]].to_numpy(dtype=float)
    rows = ~np.isnan(x).all(axis=1)
    np.testing.assert_allclose(got[rows], expected[rows], rtol=1e-9, atol=1e-9)


@pytest.mark.parametrize("cell", [8, 512])
def test_neighbour_cells_miss_no_donor(spark, cell):
    rng = np.random.default_rng(12)
    x = np.round(rng.normal(size=(400, 3)) * [1, 20, 3])
    x[rng.random(x.shape) < 0.2] = np.nan
    x[:60] = x[100]  # equal rows count once each
    x[60:90, 0] = 7.0
    df = spark.createDataFrame([tuple(None if np.isnan(v) else float(v) for v in row) for row in x], "a double, b double, c double")
    expected = _brute_knn(x, 7)
    found = {tuple(r[:3]): r[3:] for r in neighbour_means(df, "abc", "abc", 7, cell=cell).collect()}
    for row, filled in zip(x, expected):
        if np.isnan(row).any() and not np.isnan(row).all():
            fills = found[tuple(None if np.isnan(v) else v for v in row)]
            for value, fill, right in zip(row, fills, filled):
                assert fill is None if not np.isnan(value) else fill == pytest.approx(right)


def _chained_least_squares(x, rounds, tolerance=1e-3):
    missing, means = np.isnan(x), np.nanmean(x, axis=0)
    now = np.where(missing, means, x)
    for turn in range(1, rounds + 1):
        before = now.copy()
        for c in sorted(np.flatnonzero(missing.any(axis=0)), key=lambda c: missing[:, c].sum()):
            rest, seen = np.delete(now, c, axis=1), ~missing[:, c]
            middle = rest[seen].mean(axis=0)
            slopes = np.linalg.lstsq(rest[seen] - middle, x[seen, c] - x[seen, c].mean(), rcond=None)[0]
            now[~seen, c] = x[seen, c].mean() + (rest[~seen] - middle) @ slopes
        if np.abs(now - before).sum(axis=1).max() < tolerance * np.nanmax(np.abs(x)):
            break
    return now, turn


@pytest.mark.parametrize("rounds, patterns", [(100, 4096), (2, 4096), (100, 1)])  # 1: row by row instead of on sums
def test_linear_equations_equal_a_row_by_row_computation(spark, rounds, patterns):
    rng = np.random.default_rng(21)
    x = rng.normal(size=(300, 2)) @ rng.normal(size=(2, 4)) + rng.normal(scale=0.5, size=(300, 4)) + [0, 50, -3, 7]
    x = np.column_stack([x, np.full(300, 4.0)])  # a constant column
    x[rng.random(x.shape) < 0.25] = np.nan
    rows = [tuple(None if np.isnan(v) else float(v) for v in row) + (i,) for i, row in enumerate(x)]
    df = spark.createDataFrame(rows, "a double, b double, c double, d double, e double, `odd.name` int")
    out, turns = I.linear_equations(df, list("abcde"), rounds, max_patterns=patterns)
    expected, expected_turns = _chained_least_squares(x, rounds)
    found = np.array(sorted(out.collect(), key=lambda r: r[5]), float)[:, :5]
    assert turns == expected_turns
    np.testing.assert_allclose(found, expected, rtol=1e-7, atol=1e-7)


def test_observed_integers_never_pass_through_doubles(spark):
    big = 2**60 + 1
    df = spark.createDataFrame([(big, 1.0), (5, 2.0), (None, 3.0), (7, None)], "n bigint, v double")
    for fill in (I.impute_simple, I.impute_mice_linear, I.impute_knn):
        assert {big, 5, 7} <= {r["n"] for r in fill(df, ["n", "v"]).collect()}


def test_simple_uses_median_for_skewed_and_keeps_types(spark):
    df = spark.createDataFrame([(1, 1.0), (2, None), (100, 3.0), (None, 2.0)], "n bigint, v double")
    out = I.impute_simple(df, ["n", "v"])
    assert dict(out.dtypes)["n"] == "bigint"
    filled = [tuple(r) for r in out.collect()]
    assert filled[3][0] == 2 and filled[1][1] == 2.0


def test_linear_one_predictor_matches_slope(spark):
    rows = [(float(i), 3.0 * i + 1 if i % 4 else None) for i in range(40)]
    df = spark.createDataFrame(rows, "x double, y double")
    out = I.impute_mice_linear(df, ["x", "y"]).collect()
    for r in out:
        assert r["y"] == pytest.approx(3.0 * r["x"] + 1)


def test_auto_single_column_uses_simple(spark):
    df = spark.createDataFrame([(1.0,), (None,), (3.0,)], "v double")
    out, method = I.impute_auto(df, ["v"])
    assert method == "mean" and sorted(r[0] for r in out.collect()) == [1.0, 2.0, 3.0]


def test_all_null_column_left_alone(spark):
    df = spark.createDataFrame([(1.0, None), (None, None), (3.0, None)], "v double, w double")
    out, _ = I.impute_auto(df, ["v", "w"])
    assert [r["w"] for r in out.collect()] == [None, None, None]


def test_forest_laws(spark):
    rng = np.random.default_rng(2)
    x = rng.uniform(0, 10, 300)
    y = np.sin(x) * 5 + x
    hide = rng.random(300) < 0.2
    rows = [(float(a), None if h else float(b), i) for i, (a, b, h) in enumerate(zip(x, y, hide))]
    df = spark.createDataFrame(rows, "x double, y double, i int")
    out = I.impute_mice_forest(df, ["x", "y"], max_rounds=2, trees=10).orderBy("i").toPandas()
    assert out["y"].notna().all()
    assert out["y"].between(y[~hide].min(), y[~hide].max()).all()
    err_forest = np.abs(out["y"].to_numpy()[hide] - y[hide]).mean()
    err_mean = np.abs(y[~hide].mean() - y[hide]).mean()
    assert err_forest < err_mean


def test_approximate_knn_stays_close_to_exact(spark):
    rng = np.random.default_rng(17)
    base = rng.normal(size=(400, 1))
    x = np.round(np.hstack([base, 2 * base + rng.normal(scale=0.3, size=(400, 1)), rng.normal(size=(400, 2))]), 2)
    x[rng.random(x.shape) < 0.1] = np.nan
    df = spark.createDataFrame([tuple(None if np.isnan(v) else float(v) for v in row) + (i,) for i, row in enumerate(x)],
                               "a double, b double, c double, d double, i int")
    cols = ["a", "b", "c", "d"]
    exact = I.impute_knn(df, cols).orderBy("i").toPandas()[cols].to_numpy(dtype=float)
    approx = I.impute_knn(df, cols, exact=False).orderBy("i").toPandas()[cols].to_numpy(dtype=float)
    hidden = np.isnan(x)
    for j in range(4):
        rows = hidden[:, j]
        lo, hi = np.nanmin(x[:, j]), np.nanmax(x[:, j])
        assert (approx[rows, j] >= lo).all() and (approx[rows, j] <= hi).all()
        assert np.abs(approx[rows, j] - exact[rows, j]).mean() <= 0.1 * np.nanstd(x[:, j], ddof=1)


def test_voting_laws(spark):
    rng = np.random.default_rng(4)
    x = rng.uniform(0, 10, 120)
    z = rng.uniform(0, 1, 120)
    y = 2 * x + z
    hide = rng.random(120) < 0.2
    rows = [(float(a), float(c), None if h else float(b), i) for i, (a, c, b, h) in enumerate(zip(x, z, y, hide))]
    df = spark.createDataFrame(rows, "x double, z double, y double, i int")
    out = I.impute_mice_voting(df, ["x", "z", "y"], max_rounds=1, trees=5, k=3).orderBy("i").toPandas()
    assert out["y"].notna().all()
    assert out["y"].between(y[~hide].min(), y[~hide].max()).all()
    np.testing.assert_array_equal(out["y"].to_numpy()[~hide], y[~hide])


def test_neighbour_regions_miss_no_donor_and_compare_few(spark, monkeypatch):
    rng = np.random.default_rng(11)
    x = rng.normal(size=(3000, 3)).round(3)
    x[rng.random(x.shape) < 0.05] = np.nan
    df = spark.createDataFrame([[None if np.isnan(v) else float(v) for v in row] for row in x], "a double, b double, c double")
    expected = _brute_knn(x, 5)
    found = {tuple(r[:3]): r[3:] for r in neighbour_means(df, "abc", "abc", 5, cell=16, region=400).collect()}
    for row, full in zip(x.tolist(), expected):
        key = tuple(None if np.isnan(v) else v for v in row)
        if None in key and any(v is not None for v in key):
            assert all(v is not None or abs(found[key][i] - full[i]) < 1e-9 for i, v in enumerate(key))

    compared = []
    monkeypatch.setattr(neighbours, "squares", lambda a, b, f=neighbours.squares: compared.append(len(a) * len(b)) or f(a, b))
    donors = rng.normal(size=(20_000, 3))
    for _ in neighbours.nearest_donors(donors[:500] + 0.01, np.full(500, np.inf), donors, donors[:, 0], np.ones(20_000, int), 5, 64):
        pass
    assert sum(compared) < 500 * 20_000 / 10


def test_searches_without_the_widest_feature_compare_few(monkeypatch):
    rng = np.random.default_rng(13)
    donors, values = rng.normal(size=(20_000, 3)) * [1, 1, 50], rng.normal(size=20_000)
    points = rng.normal(size=(500, 3)) * [1, 1, np.nan]
    expected = neighbours.nearest_means(points, donors, values, np.ones(20_000, int), 5)
    compared = []
    monkeypatch.setattr(neighbours, "squares", lambda a, b, f=neighbours.squares: compared.append(len(a) * len(b)) or f(a, b))
    sums = np.zeros((2, 500))
    for row, far, weight, value in neighbours.nearest_donors(points, np.full(500, np.inf), donors, values, np.ones(20_000, int), 5, 64):
        np.add.at(sums, (0, row), weight / far)
        np.add.at(sums, (1, row), weight / far * value)
    np.testing.assert_allclose(sums[1] / sums[0], expected)
    assert sum(compared) < 500 * 20_000 / 10


def test_searches_with_several_features_compare_very_few(monkeypatch):
    rng = np.random.default_rng(14)
    donors, values = rng.normal(size=(30_000, 4)), rng.normal(size=30_000)
    donors[rng.random(donors.shape) < 0.03] = np.nan
    points = rng.normal(size=(1000, 4))
    expected = neighbours.nearest_means(points, donors, values, np.ones(30_000, int), 10)
    compared = []
    monkeypatch.setattr(neighbours, "squares", lambda a, b, f=neighbours.squares: compared.append(len(a) * len(b)) or f(a, b))
    sums = np.zeros((2, 1000))
    for row, far, weight, value in neighbours.nearest_donors(points, np.full(1000, np.inf), donors, values, np.ones(30_000, int), 10, 128):
        np.add.at(sums, (0, row), weight / far)
        np.add.at(sums, (1, row), weight / far * value)
    np.testing.assert_allclose(sums[1] / sums[0], expected)
    assert sum(compared) < 1000 * 30_000 / 6
