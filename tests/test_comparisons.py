"""Countries at equal outlet, distinctive words and the effect of edits against plain Python versions."""

from __future__ import annotations

import math
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tonemeter.operators.two_way import group_effects
from tonemeter.plans import valence


def dense_effects(rows):
    """Differences from the first group, their errors and the degrees of freedom, by least squares on all dummy columns."""
    groups, blocks = sorted({g for g, _, _ in rows}), sorted({b for _, b, _ in rows})
    x = np.array([[g == k for k in groups] + [b == k for k in blocks] for g, b, _ in rows], float)
    y = np.array([v for *_, v in rows])
    inverse = np.linalg.pinv(x.T @ x)
    beta, df = inverse @ x.T @ y, len(rows) - np.linalg.matrix_rank(x)
    variance = ((y - x @ beta) ** 2).sum() / df if df else None
    result = {}
    for n, name in enumerate(groups):
        contrast = np.zeros(x.shape[1])
        contrast[n] += 1
        contrast[0] -= 1
        known = np.allclose(contrast @ inverse @ x.T @ x, contrast, atol=1e-8)
        error = math.sqrt(variance * (contrast @ inverse @ contrast)) if known and n and variance else None
        result[name] = (contrast @ beta if known else None, error, df)
    return result


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_group_effects_equal_dense_least_squares(spark, seed):
    draw = random.Random(seed)
    # The last two countries share outlets with each other only.
    rows = [(c := draw.choice("abcde"), f"s{draw.randint(0, 6)}", ord(c) / 3 + draw.gauss(0, 1)) for _ in range(120)]
    rows += [(draw.choice("yz"), f"t{draw.randint(0, 2)}", draw.gauss(0, 1)) for _ in range(20)]
    frame = spark.createDataFrame([*rows, (None, "s1", 4.0), ("a", None, 4.0), ("a", "s1", None)], "country string, outlet string, score double")
    found, want = group_effects(frame, "score", "country", "outlet").collect(), dense_effects(rows)
    assert [r.country for r in found] == sorted(want)
    for r in found:
        effect, error, df = want[r.country]
        assert r.df_residual == df and r.n == sum(c == r.country for c, *_ in rows)
        assert r.effect == (None if effect is None else pytest.approx(effect, abs=1e-9))
        assert r.std_error == (None if error is None else pytest.approx(error))
        assert (r.t_value is None) == (r.p_value is None) == (error is None)


def test_effects_without_spread_or_rows(spark):
    schema = "country string, outlet string, score double"
    exact = [(c, o, float(ord(c) + 3 * ord(o)) / 7) for c in "abc" for o in "xyz"]
    found = group_effects(spark.createDataFrame(exact, schema), "score", "country", "outlet").collect()
    assert [r.effect for r in found] == pytest.approx([0, 1 / 7, 2 / 7])
    assert {(r.std_error, r.p_value, r.df_residual) for r in found} == {(None, None, 4)}
    assert group_effects(spark.createDataFrame([], schema), "score", "country", "outlet").count() == 0


WORD = re.compile(r"[^\W]+(?:['’][^\W]+)*")


def keyness(a, b, a_all, b_all):
    cells = [(a, a + b, a_all), (b, a + b, b_all), (a_all - a, a_all + b_all - a - b, a_all), (b_all - b, a_all + b_all - a - b, b_all)]
    ratio = 2 * sum(o * math.log(o * (a_all + b_all) / (row * column)) for o, row, column in cells if o)
    return -ratio if b * a_all > a * b_all else ratio
