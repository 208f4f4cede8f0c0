"""Box plots, histograms, grids, correlation and exact quantiles against NumPy."""

from __future__ import annotations

import math

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from sparkprep.operators.distributions import approx_quantiles, box_stats, correlation, histogram, scatter_grid
from sparkprep.operators.quantiles import exact_quantiles
from sparkprep.sources.tables import read_table


def doubles(spark, values):
    return spark.createDataFrame([(v,) for v in values], "v double")


def test_quartiles_of_one_to_four(spark):
    df = doubles(spark, [4.0, 2.0, 1.0, 3.0])
    names = ["a", "b", "c"]
    linear = exact_quantiles(df, "v", [0.25, 0.5, 0.75], names).first()
    lower = exact_quantiles(df, "v", [0.25, 0.5, 0.75], names, method="lower").first()
    assert [linear.a, linear.b, linear.c] == [1.75, 2.5, 3.25]
    assert [lower.a, lower.b, lower.c] == [1.0, 2.0, 3.0]


QS = [0.0, 0.1, 0.25, 0.5, 0.75, 0.9, 1.0]


@settings(max_examples=6, deadline=None)
@given(st.lists(st.integers(-50, 50), min_size=1, max_size=60), st.lists(st.integers(0, 3), min_size=1, max_size=30))
def test_quantiles_match_numpy_per_group(spark, first, second):
    rows = [("a", float(v)) for v in first] + [("b", float(v)) for v in second]
    df = spark.createDataFrame(rows, "g string, v double")
    names = [f"q{i}" for i in range(len(QS))]
    for method, np_method in (("linear", "linear"), ("lower", "inverted_cdf")):
        got = {r.g: r for r in exact_quantiles(df, "v", QS, names, by="g", method=method, ranges=4).collect()}
        for g, values in (("a", first), ("b", second)):
            expected = np.percentile(np.array(values, dtype=float), [q * 100 for q in QS], method=np_method)
            assert got[g]["__n"] == len(values)
            assert all(math.isclose(got[g][n], e, abs_tol=1e-9) for n, e in zip(names, expected))


def test_box_stats_match_numpy(spark, data_root):
    dump = read_table(spark, f"{data_root}/sf0.001", "purchase_dump")
    prices = np.array([r[0] for r in dump.select("price").collect() if r[0] is not None and math.isfinite(r[0])])
    row = box_stats(dump, "price").first()
    q1, med, q3 = np.percentile(prices, [25, 50, 75])
    assert row.n == len(prices)
    assert math.isclose(row.q1, q1) and math.isclose(row.median, med) and math.isclose(row.q3, q3)
    lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
    inside = prices[(prices >= lo) & (prices <= hi)]
    assert row.lower_whisker == inside.min() and row.upper_whisker == inside.max()
    assert row.outliers == len(prices) - len(inside)


def test_box_stats_of_nothing(spark):
    row = box_stats(doubles(spark, [None, float("nan")]), "v").first()
    assert row.n == 0 and row.q1 is None and row.outliers is None


def test_approx_box_stats_rank_error(spark, data_root):
    dump = read_table(spark, f"{data_root}/sf0.01", "purchase_dump")
    prices = np.sort([r[0] for r in dump.select("price").collect() if r[0] is not None and math.isfinite(r[0])])
    n = len(prices)
    row = approx_quantiles(dump, "price", [0.25, 0.5, 0.75]).first()
    for q, v in zip([0.25, 0.5, 0.75], row):
        assert np.sum(prices < v) <= (q + 0.01) * n and np.sum(prices <= v) >= (q - 0.01) * n


def test_histogram_edges(spark):
    rows = histogram(doubles(spark, [0.0, 1.0, 10.0, float("nan"), None, float("inf")]), "v", 10).orderBy("bin").collect()
    assert [r.rows for r in rows] == [1, 1, 0, 0, 0, 0, 0, 0, 0, 1]
    assert rows[0].lower == 0.0 and rows[-1].upper == 10.0


def test_histogram_constant_and_empty(spark):
    rows = histogram(doubles(spark, [3.0, 3.0]), "v", 10).orderBy("bin").collect()
    assert rows[0].lower == 2.5 and rows[-1].upper == 3.5 and sum(r.rows for r in rows) == 2
    assert histogram(doubles(spark, [None]), "v", 10).count() == 0


def test_histogram_matches_numpy(spark, data_root):
    dump = read_table(spark, f"{data_root}/sf0.01", "purchase_dump")
    prices = [r[0] for r in dump.select("price").collect() if r[0] is not None and math.isfinite(r[0])]
    expected, _ = np.histogram(prices, bins=10)
    got = [r.rows for r in histogram(dump, "price", 10).orderBy("bin").collect()]
    assert got == list(expected)


def test_grid_counts_all_points(spark):
    df = spark.createDataFrame([(1, 1.0), (1, 1.0), (5, 9.0), (None, 2.0), (3, float("nan"))], "x long, y double")
    cells = scatter_grid(df, "x", "y", 10).collect()
    assert sum(c.rows for c in cells) == 3
    assert {(c.x_bin, c.y_bin) for c in cells} == {(0, 0), (9, 9)}


def test_correlation_edge_cases(spark):
    constant = spark.createDataFrame([(1, 2.0), (2, 2.0), (3, 2.0)], "x long, y double")
    assert correlation(constant, "x", "y").first().correlation is None
    single = spark.createDataFrame([(1, 2.0)], "x long, y double")
    assert correlation(single, "x", "y").first().correlation is None
    line = spark.createDataFrame([(1, 2.0), (2, 4.0), (3, 6.5)], "x long, y double")
    r = correlation(line, "x", "y").first()
    assert r.pairs == 3 and math.isclose(r.correlation, np.corrcoef([1, 2, 3], [2, 4, 6.5])[0, 1])


def test_approx_box_stats_are_exact_given_their_quartiles(spark, data_root):
    dump = read_table(spark, f"{data_root}/sf0.01", "purchase_dump")
    prices = np.sort([r[0] for r in dump.select("price").collect() if r[0] is not None and math.isfinite(r[0])])
    row = box_stats(dump, "price", exact=False).first()
    n = len(prices)
    assert row.n == n
    for q, v in ((0.25, row.q1), (0.5, row.median), (0.75, row.q3)):
        assert np.sum(prices < v) <= (q + 0.01) * n and np.sum(prices <= v) >= (q - 0.01) * n
    lo, hi = row.q1 - 1.5 * (row.q3 - row.q1), row.q3 + 1.5 * (row.q3 - row.q1)
    inside = prices[(prices >= lo) & (prices <= hi)]
    assert row.lower_fence == lo and row.upper_fence == hi
    assert row.lower_whisker == inside.min() and row.upper_whisker == inside.max()
    assert row.outliers == n - len(inside)
