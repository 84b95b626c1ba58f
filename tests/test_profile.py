import math

import numpy as np

from hackney.functions.order_stats import exact_medians
from hackney.operators import profile as P


def test_iqr_example(spark):
    df = spark.createDataFrame([(float(v),) for v in (1, 2, 3, 4, 100)], "x double")
    r = P.iqr_outliers(df, ["x"]).first()
    assert (r["q1"], r["q3"], r["lower_bound"], r["upper_bound"], r["outlier_count"]) == (2.0, 4.0, -1.0, 7.0, 1)


def test_exact_median_matches_numpy(spark):
    rng = np.random.default_rng(3)
    values = np.round(rng.normal(size=301), 2)
    values = np.concatenate([values, values[:40]])  # repeated values
    df = spark.createDataFrame([(float(v), float(v) * 2 if i % 5 else None) for i, v in enumerate(values)], "a double, b double")
    got = {r["column_name"]: r["median"] for r in exact_medians(df, ["a", "b"]).collect()}
    b = np.array([v * 2 for i, v in enumerate(values) if i % 5])
    assert math.isclose(got["a"], float(np.median(values)))
    assert math.isclose(got["b"], float(np.median(b)))


def test_constant_column_correlation_is_null_and_low(spark):
    df = spark.createDataFrame([(1.0, float(i), float(i) ** 2) for i in range(10)], "c double, x double, y double")
    rows = {(r["column_a"], r["column_b"]): r for r in P.pearson_pairs(df, ["c", "x", "y"]).collect()}
    assert rows[("c", "x")]["correlation"] is None and rows[("c", "x")]["is_high"] is False
    assert rows[("x", "y")]["is_high"] is True


def test_spearman_matches_ranks(spark):
    rng = np.random.default_rng(5)
    x = rng.integers(0, 20, 200).astype(float)
    y = x ** 3 + rng.integers(0, 3, 200)
    df = spark.createDataFrame([(float(a), float(b)) for a, b in zip(x, y)], "x double, y double")
    got = P.spearman_pairs(df, ["x", "y"]).first()["correlation"]

    def ranks(v):
        order = v.argsort(kind="stable")
        r = np.empty(len(v))
        r[order] = np.arange(1, len(v) + 1)
        for value in np.unique(v):
            idx = v == value
            r[idx] = r[idx].mean()
        return r

    expected = np.corrcoef(ranks(x), ranks(y))[0, 1]
    assert math.isclose(got, expected, rel_tol=1e-9)


def test_null_profile_and_shapes(spark):
    df = spark.createDataFrame([(1, "a", 1.0), (None, None, 2.0), (3, "c", 30.0)], "i bigint, s string, d double")
    rows = {r["column_name"]: r for r in P.null_profile(df).collect()}
    assert (rows["i"]["data_type"], rows["i"]["type_class"], rows["i"]["null_count"]) == ("bigint", "Numeric", 1)
    assert rows["s"]["type_class"] == "Category"
    prof = {r["column_name"]: r for r in P.numeric_profile(df).collect()}
    assert prof["d"]["shape"] == "right-skewed" and prof["i"]["median"] == 2.0


def test_missingness_tie_goes_to_first_column(spark):
    assert P.most_common_shape(["left-skewed", "right-skewed"]) == "left-skewed"
    assert P.most_common_shape(["right-skewed", "left-skewed", "left-skewed"]) == "left-skewed"


def test_approx_fences_are_data_values(spark):
    df = spark.createDataFrame([(float(i),) for i in range(1000)], "x double")
    r = P.iqr_outliers_approx(df, ["x"]).first()
    assert abs(r["q1"] - 250) <= 2 and abs(r["q3"] - 749) <= 2 and r["outlier_count"] == 0
