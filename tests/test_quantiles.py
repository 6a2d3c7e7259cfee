import numpy as np
import pytest

from tillpoint.operators.quantiles import exact_medians, exact_quantiles


# a coarse sketch with a small cap takes several narrowing rounds, as a very large column does
@pytest.mark.parametrize("cap, accuracy", [(10_000, 10_000), (5, 10_000), (5, 100)])
def test_exact_quantiles_match_numpy(spark, cap, accuracy):
    rng = np.random.default_rng(3)
    a = rng.normal(size=2000).round(2)          # many ties
    b = np.concatenate([np.full(700, 7.0), rng.integers(0, 50, 1300)]).astype(float)  # hot value
    rows = [(float(x), float(y)) for x, y in zip(a, b)] + [(None, None)] * 5
    df = spark.createDataFrame(rows, "a double, b double")
    qs = [0.0, 0.1, 0.25, 0.5, 0.75, 0.9, 1.0]
    got = exact_quantiles(df, ["a", "b"], qs, cap=cap, accuracy=accuracy)
    for col, values in (("a", a), ("b", b)):
        want = np.quantile(values, qs, method="linear")
        assert np.allclose(got[col], want, rtol=0, atol=1e-12), col


def test_medians_even_count_and_empty(spark):
    df = spark.createDataFrame([(1.0, None), (2.0, None), (3.0, None), (10.0, None), (None, None)],
                               "x double, y double")
    med = exact_medians(df, ["x", "y"])
    assert med["x"] == 2.5
    assert med["y"] is None
