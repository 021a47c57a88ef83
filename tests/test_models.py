"""Regression, fit summary and quantiles against closed forms and brute force."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from tonemeter.operators import aggregates as A
from tonemeter.operators import models as M

SCORES = [("A", 1.0), ("A", 2.0), ("A", 3.0), ("B", 2.0), ("B", 4.0), ("C", 5.0), ("C", 7.0)]


@pytest.fixture
def scores(spark):
    rows = SCORES + [(None, 9.0), ("B", None)]
    return spark.createDataFrame(rows, "g string, y double")


def test_group_regression_worked_example(scores):
    got = {r.term: r for r in M.group_regression(scores, "y", "g").collect()}
    expected = {
        "(Intercept)": (2.0, 0.707107, 2.828427, 0.047421),
        "B": (1.0, 1.118034, 0.894427, 0.421648),
        "C": (4.0, 1.118034, 3.577709, 0.023215),
    }
    assert set(got) == set(expected)
    for term, (est, se, t, p) in expected.items():
        r = got[term]
        assert r.estimate == pytest.approx(est, abs=1e-6)
        assert r.std_error == pytest.approx(se, abs=1e-6)
        assert r.t_value == pytest.approx(t, abs=1e-6)
        assert r.p_value == pytest.approx(p, abs=1e-6)


def test_model_fit_worked_example(scores):
    r = M.model_fit(scores, "y", "g").first()
    assert (r.n_obs, r.n_dropped, r.df_residual) == (7, 2, 4)
    assert r.residual_std_error == pytest.approx(1.224745, abs=1e-6)
    assert r.r_squared == pytest.approx(0.766667, abs=1e-6)
    assert r.adj_r_squared == pytest.approx(0.65, abs=1e-6)
    assert r.f_statistic == pytest.approx(6.571429, abs=1e-6)
    assert r.f_p_value == pytest.approx(0.054444, abs=1e-6)
    assert [r.resid_min, r.resid_q1, r.resid_median, r.resid_q3, r.resid_max] == pytest.approx([-1, -1, 0, 1, 1])


def test_regression_with_one_group_has_null_tests(spark):
    df = spark.createDataFrame([("A", 1.0), ("A", 3.0)], "g string, y double")
    r = M.group_regression(df, "y", "g").first()
    assert r.term == "(Intercept)" and r.estimate == 2.0
    fit = M.model_fit(df, "y", "g").first()
    assert fit.f_statistic is None and fit.f_p_value is None


def test_binary_regression_matches_least_squares(spark):
    rng = random.Random(7)
    rows = [(rng.choice(["left", "right", "centre", None, "Left "]), rng.gauss(0, 1)) for _ in range(300)]
    df = spark.createDataFrame(rows, "bias string, y double")
    r = M.binary_regression(df, "y", "bias", "left", "right").first()
    x = np.array([1.0 if b == "left" else 0.0 for b, _ in rows if b in ("left", "right")])
    y = np.array([v for b, v in rows if b in ("left", "right")])
    X = np.column_stack([np.ones_like(x), x])
    beta, res, *_ = np.linalg.lstsq(X, y, rcond=None)
    s2 = res[0] / (len(y) - 2)
    cov = s2 * np.linalg.inv(X.T @ X)
    assert r.intercept == pytest.approx(beta[0])
    assert r.slope == pytest.approx(beta[1])
    assert r.slope_std_error == pytest.approx(math.sqrt(cov[1, 1]))
    assert (r.n0, r.n1) == (int((x == 0).sum()), int((x == 1).sum()))


def test_exact_quantiles_equal_sorted_values(spark):
    rng = random.Random(3)
    # Ties on purpose: many values repeat.
    vals = [float(rng.randint(-50, 50)) for _ in range(5000)] + [rng.random() for _ in range(500)]
    df = spark.createDataFrame([(v,) for v in vals], "v double")
    probs = [0.0, 0.1, 0.25, 0.5, 0.75, 0.9, 1.0]
    got = A.exact_quantiles(df, "v", probs)
    want = np.quantile(np.array(vals), probs, method="linear")
    assert got == pytest.approx(list(want))


def test_approx_quantiles_rank_within_tolerance(spark):
    vals = [float(i % 997) * 1.5 for i in range(20000)]
    df = spark.createDataFrame([(v,) for v in vals], "v double")
    s = sorted(vals)
    n = len(s)
    for row in A.approx_quantiles(df, "v", [0.1 * i for i in range(1, 10)]).collect():
        lo = sum(1 for v in s if v < row.value)
        hi = sum(1 for v in s if v <= row.value)
        target = row.p * n
        assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_model_fit_matches_least_squares_with_nulls(spark):
    rng = random.Random(11)
    groups = ["a", "b", "c", "d", None]
    rows = [(rng.choice(groups), None if rng.random() < 0.05 else rng.gauss(3.0, 2.0)) for _ in range(400)]
    rows.append(("solo", 10.0))  # a group of one row
    df = spark.createDataFrame(rows, "g string, y double")
    used = [(g, y) for g, y in rows if g is not None and y is not None]
    names = sorted({g for g, _ in used})
    X = np.array([[1.0] + [1.0 if g == h else 0.0 for h in names[1:]] for g, _ in used])
    y = np.array([v for _, v in used])
    beta, *_ = np.linalg.lstsq(X, y, rcond=None)
    resid = y - X @ beta
    rss = float(resid @ resid)
    tss = float(((y - y.mean()) ** 2).sum())
    n, k = len(y), len(names)
    r = M.model_fit(df, "y", "g").first()
    assert (r.n_obs, r.n_dropped, r.df_residual) == (n, len(rows) - n, n - k)
    assert r.residual_std_error == pytest.approx(math.sqrt(rss / (n - k)), rel=1e-9)
    assert r.r_squared == pytest.approx(1 - rss / tss, rel=1e-9)
    assert r.adj_r_squared == pytest.approx(1 - (rss / (n - k)) / (tss / (n - 1)), rel=1e-9)
    assert r.f_statistic == pytest.approx(((tss - rss) / (k - 1)) / (rss / (n - k)), rel=1e-9)
    assert 0.0 <= r.f_p_value <= 1.0
    assert [r.resid_min, r.resid_q1, r.resid_median, r.resid_q3, r.resid_max] == pytest.approx(
        list(np.quantile(resid, [0, 0.25, 0.5, 0.75, 1.0])), abs=1e-9)


def test_model_fit_of_no_usable_rows(spark):
    df = spark.createDataFrame([(None, 1.0), ("A", None)], "g string, y double")
    r = M.model_fit(df, "y", "g").first()
    assert (r.n_obs, r.n_dropped) == (0, 2)
    assert r.df_residual is None and r.r_squared is None and r.resid_median is None
    empty = spark.createDataFrame([], "g string, y double")
    r = M.model_fit(empty, "y", "g").first()
    assert (r.n_obs, r.n_dropped) == (0, 0)


def test_exact_quantiles_equal_sorted_values(spark):
    rng = random.Random(5)
    # Ties on purpose.
    vals = [float(rng.randint(-20, 20)) for _ in range(3000)] + [rng.gauss(0, 3) for _ in range(700)]
    df = spark.createDataFrame([(v,) for v in vals], "v double")
    probs = [0.0, 0.1, 0.25, 0.5, 0.75, 0.9, 1.0]
    want = np.quantile(np.array(vals), probs, method="linear")
    assert A.exact_quantiles(df, "v", probs) == pytest.approx(list(want))


def test_fit_with_group_means_that_do_not_terminate(spark):
    rows = [(g, v / 7) for g, values in {"a": (1, 2, 4), "b": (3, 5, 11), "c": (0, 1, 1)}.items() for v in values]
    r = M.model_fit(spark.createDataFrame(rows, "g string, y double"), "y", "g").first()
    residuals = np.concatenate([np.array(v) / 7 - np.mean(np.array(v) / 7) for v in ((1, 2, 4), (3, 5, 11), (0, 1, 1))])
    assert [r.resid_min, r.resid_median, r.resid_max] == pytest.approx([residuals.min(), np.median(residuals), residuals.max()])


@pytest.mark.parametrize("labels,estimates,n_obs", [
    (["left", "right"], (2.0, -1.0), 4),
    (["left"], (None, None), 2),
    (["right"], (2.0, None), 2),
    ([], (None, None), 0),
])
def test_both_terms_are_there_whatever_labels_occur(spark, labels, estimates, n_obs):
    rows = [(label, value) for label, value in [("left", 0.5), ("left", 1.5), ("right", 1.0), ("right", 3.0)] if label in labels]
    df = spark.createDataFrame([*rows, ("centre", 9.0), (None, 9.0), ("left", None)], "bias string, tone double")
    table = M.indicator_regression(df, "tone", "bias", "left", "right", "left_bias").collect()
    assert [r.term for r in table] == ["(Intercept)", "left_bias"]
    assert tuple(r.estimate for r in table) == estimates
    assert [r.n_obs for r in table] == [n_obs, n_obs]
