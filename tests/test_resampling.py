"""Resampled intervals against all possible resamples."""

from __future__ import annotations

import itertools

import numpy as np
import pytest

from tonemeter.operators import resampling
from tonemeter.plans import valence

SCHEMA = "country string, outlet string, score double"


def all_means(clusters):
    """The mean of every possible resample, each equally likely."""
    drawn = itertools.product(clusters, repeat=len(clusters))
    return np.array([np.mean(list(itertools.chain(*sample))) for sample in drawn])


def is_interval(lower, upper, means):
    tiny = 1e-9
    low = (means < lower - tiny).mean() <= 0.035 and (means <= lower + tiny).mean() >= 0.015
    return low and (means > upper + tiny).mean() <= 0.035 and (means >= upper - tiny).mean() >= 0.015


@pytest.mark.parametrize("part_size", [2, 500])
def test_intervals_fit_all_possible_resamples(spark, monkeypatch, part_size):
    monkeypatch.setattr(resampling, "PART_SIZE", part_size)
    rng, groups = np.random.default_rng(3), {}
    for country, outlets in (("a", 5), (None, 4), ("", 2), ("z", 1)):
        names = [None, *map(str, range(outlets - 1))]
        groups[country] = {name: rng.normal(n, 1, rng.integers(1, 9)).tolist() for n, name in enumerate(names)}
    rows = [(g, o, s) for g, clusters in groups.items() for o, scores in clusters.items() for s in scores]
    frame = spark.createDataFrame([*rows, ("a", "new", None)], SCHEMA)
    found = {r.country: r for r in resampling.resampled_means(frame, "score", "country", "outlet").collect()}
    assert set(found) == set(groups)
    for country, clusters in groups.items():
        r, scores = found[country], list(itertools.chain(*clusters.values()))
        assert (r.n_clusters, r.n) == (len(clusters), len(scores)) and r["mean"] == pytest.approx(np.mean(scores))
        if len(clusters) == 1:
            assert r.lower is None and r.upper is None
        else:
            assert is_interval(r.lower, r.upper, all_means(list(clusters.values())))
    again = resampling.resampled_means(spark.createDataFrame(rows[::-1], SCHEMA).repartition(5), "score", "country", "outlet")
    assert {r.country: r for r in again.collect()} == found


def test_no_rows_give_no_groups(spark):
    assert resampling.resampled_means(spark.createDataFrame([], SCHEMA), "score", "country", "outlet").count() == 0
