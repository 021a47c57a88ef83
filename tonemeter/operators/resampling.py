"""Intervals for group means when rows come in clusters that resemble each other.

Articles of one outlet are no independent observations, so whole outlets are drawn again, not articles. A resample
of a group draws as many clusters as the group has, with replacement. The clusters of a group are dealt into parts
of bounded size. For each resample, every part first works out how many draws each part gets (all parts find the
same numbers, from the same seed), then deals its own draws to its clusters. So a group may have any number of
clusters, and what moves between tasks is one pair of sums for each part and resample.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonemeter.plans.store import saved_step

#: Resamples of each group. The chance of a mean beyond an end of the interval is then right to 0.002 (one sigma).
RESAMPLES = 10_000
#: Clusters in one part, on average.
PART_SIZE = 500
_AT_ONCE = 1000


def _resample(seed: int, resamples: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Sum and number of the scores that each resample draws from one part of a group."""

    def draw(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row in frame.itertuples():
                name = zlib.crc32(row.name.encode())
                shared, own = np.random.default_rng([seed, name]), np.random.default_rng([seed, name, row.part])
                sizes = np.array([part["size"] for part in row.parts])
                place = [part["part"] for part in row.parts].index(row.part)
                clusters = pd.DataFrame([(c["n"], c["total"]) for c in row.clusters]).to_numpy(float)
                for first in range(0, resamples, _AT_ONCE):
                    count = min(_AT_ONCE, resamples - first)
                    draws = shared.multinomial(sizes.sum(), sizes / sizes.sum(), count)[:, place]
                    times = own.multinomial(draws, np.full(len(clusters), 1 / len(clusters)))
                    n, total = (times @ clusters).T
                    yield pd.DataFrame({"name": row.name, "resample": range(first, first + count), "n": n.astype(int), "total": total})

    return draw


def resampled_means(rows: DataFrame, score: str, group: str, cluster: str, seed: int = 0, resamples: int = RESAMPLES) -> DataFrame:
    """One row for each ``group``: ``n_clusters``, ``n``, ``mean``, and the ends ``lower`` and ``upper`` of its 95% interval.

    Null is a group and a cluster of its own; rows without score are left out. A group of one cluster has no
    interval. The result depends on the seed and the rows, not on their order.
    """
    # Sums of decimals are the same in any order. A null name becomes '', any other one starts with '='.
    name = lambda column: F.coalesce(F.concat(F.lit("="), F.col(column).cast("string")), F.lit(""))
    used = rows.select(name(group).alias("name"), name(cluster).alias("cluster"), F.col(score).cast("decimal(28,15)").alias("score")).where("score IS NOT NULL")
    cells = saved_step(used.groupBy("name", "cluster").agg(F.count("*").alias("n"), F.sum("score").alias("total")), "clusters")
    groups = cells.groupBy("name").agg(F.count("*").alias("n_clusters"), F.sum("n").alias("n"), (F.sum("total").cast("double") / F.sum("n")).alias("mean"))

    part = F.pmod(F.xxhash64("cluster"), F.ceil(F.col("n_clusters") / PART_SIZE)).alias("part")
    dealt = cells.join(groups.where("n_clusters > 1").select("name", "n_clusters"), "name").select("name", part, F.struct("cluster", "n", F.col("total").cast("double").alias("total")).alias("row"))
    parts = dealt.groupBy("name", "part").agg(F.sort_array(F.collect_list("row")).alias("clusters"))
    sizes = dealt.groupBy("name", "part").agg(F.count("*").alias("size")).groupBy("name").agg(F.sort_array(F.collect_list(F.struct("part", "size"))).alias("parts"))
    drawn = parts.join(sizes, "name").mapInPandas(_resample(seed, resamples), "name string, resample int, n long, total double")
    means = drawn.groupBy("name", "resample").agg((F.sum(F.col("total").cast("decimal(28,15)")).cast("double") / F.sum("n")).alias("drawn"))
    tail = max(1, int(0.025 * resamples))
    ends = means.groupBy("name").agg(F.sort_array(F.collect_list("drawn")).alias("drawn"))
    ends = ends.select("name", F.element_at("drawn", tail).alias("lower"), F.element_at("drawn", -tail).alias("upper"))
    label = F.when(F.col("name") != "", F.expr("substring(name, 2)")).alias(group)
    return groups.join(ends, "name", "left").select(label, "n_clusters", "n", "mean", "lower", "upper")
