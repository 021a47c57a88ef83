"""The valence model and approximate summaries on real scores, against brute force."""

from __future__ import annotations

import numpy as np
import pytest

from tonemeter.plans import valence


@pytest.fixture(scope="module")
def scores(spark, sf001):
    return [(r.country, r.article_sentiment) for r in valence.valence_document_scores(spark, sf001).collect()]


def test_valence_regression_equals_least_squares(spark, sf001, scores):
    rows = [(c, y) for c, y in scores if c is not None and y is not None]
    groups = sorted({c for c, _ in rows})
    base = groups[0]
    X = np.array([[1.0] + [1.0 if c == g else 0.0 for g in groups[1:]] for c, _ in rows])
    y = np.array([v for _, v in rows])
    beta, *_ = np.linalg.lstsq(X, y, rcond=None)
    resid = y - X @ beta
    s2 = resid @ resid / (len(y) - len(groups))
    se = np.sqrt(np.diag(s2 * np.linalg.inv(X.T @ X)))
    got = {r.term: r for r in valence.valence_regression(spark, sf001).collect()}
    assert set(got) == {"(Intercept)", *groups[1:]}
    assert base not in got
    for i, term in enumerate(["(Intercept)", *groups[1:]]):
        assert got[term].estimate == pytest.approx(beta[i], abs=1e-9)
        assert got[term].std_error == pytest.approx(se[i], rel=1e-6)
    fit = valence.valence_model_fit(spark, sf001).first()
    assert fit.n_obs == len(y)
    assert fit.n_dropped == sum(1 for c, v in scores if c is None or v is None)
    assert [fit.resid_min, fit.resid_q1, fit.resid_median, fit.resid_q3, fit.resid_max] == pytest.approx(
        list(np.quantile(resid, [0, 0.25, 0.5, 0.75, 1.0])), abs=1e-9)


def _rank_ok(values, v, target, tol):
    s = sorted(values)
    lo = sum(1 for x in s if x < v) + 1
    hi = sum(1 for x in s if x <= v)
    return lo - tol <= target <= hi + tol


def test_residual_deciles_within_tolerance(spark, sf001, scores):
    rows = [(c, y) for c, y in scores if c is not None]
    means = {}
    for c, y in rows:
        means.setdefault(c, []).append(y)
    resid = [y - np.mean(means[c]) for c, y in rows]
    n = len(resid)
    got = valence.residual_quantiles_approx(spark, sf001).collect()
    assert sorted(round(r.p, 1) for r in got) == [round(0.1 * i, 1) for i in range(1, 10)]
    for r in got:
        assert _rank_ok(resid, r.value, r.p * n, 0.01 * n + 1e-9)


def test_group_median_within_tolerance(spark, sf001, scores):
    by = {}
    for c, y in scores:
        by.setdefault(c, []).append(y)
    got = {r.country: r for r in valence.group_median_valence_approx(spark, sf001).collect()}
    assert set(got) == set(by)
    for c, vals in by.items():
        assert got[c].n_documents == len(vals)
        assert _rank_ok(vals, got[c].median_sentiment, len(vals) / 2, max(1.0, 0.01 * len(vals)))
