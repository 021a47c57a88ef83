"""Least squares of a score on two categorical columns: groups compared at equal block.

The fit needs only the number, the mean and the spread of the scores in each cell of group and block. The
blocks are solved for first, which leaves one equation for each group. So the equations that reach the driver
grow with the square of the number of groups (countries, say), never with the rows or the blocks (outlets,
say); ``MOST_GROUPS`` guards that. The spread of the residuals is summed over the cells in Spark.

Groups are linked where a block has scores of both. Differences between groups that no chain of blocks links
aren't determined by the data; they come out as null.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonemeter.operators.models import t_two_sided_p
from tonemeter.plans.store import saved_step

#: More groups than this raise an error instead of filling the driver's memory.
MOST_GROUPS = 5000


def _linked_to(links: np.ndarray) -> np.ndarray:
    """For each group, the smallest place of a group that a chain of links leads to."""
    part = np.arange(len(links))
    for start in range(len(links)):
        if part[start] == start:
            reached, edge = links[start].copy(), links[start]
            reached[start] = True
            while edge.any():
                edge = links[edge].any(axis=0) & ~reached
                reached |= edge
            part[reached] = start
    return part


def _solve(matrix: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per group: its linked part, the difference from the part's first group, and the variance factor of that."""
    part = _linked_to(matrix != 0)
    effect, factor = np.zeros(len(right)), np.zeros(len(right))
    for first in np.unique(part):
        others = np.flatnonzero(part == first)[1:]
        if len(others):
            inverse = np.linalg.inv(matrix[np.ix_(others, others)])
            effect[others], factor[others] = inverse @ right[others], np.diag(inverse)
    return part, effect, factor


def group_effects(rows: DataFrame, score: str, group: str, block: str) -> DataFrame:
    """One row for each ``group``: its number, plain mean, and difference from the first group at equal ``block``.

    Columns: the group, ``n``, ``mean``, ``effect``, ``std_error``, ``t_value``, ``p_value`` and ``df_residual``.
    Rows without score, group or block are left out. The first group in code-point order has effect 0
    and no test. Tests are null when nothing is left to estimate the spread from, or when it is 0.
    """
    spark = rows.sparkSession
    used = rows.select(F.col(group).alias("g"), F.col(block).alias("b"), F.col(score).cast("double").alias("y")).dropna()
    spread = F.coalesce(F.var_samp("y") * (F.count("*") - 1), F.lit(0.0))
    cells = saved_step(used.groupBy("g", "b").agg(F.count("*").alias("n"), F.avg("y").alias("mean"), spread.alias("ss")), "cells")

    size = F.sum("n").alias("size")
    blocks = cells.groupBy("b").agg(size, (F.sum(F.col("n") * F.col("mean")) / F.sum("n")).alias("block_mean"))
    within = cells.join(blocks, "b")
    groups = within.groupBy("g").agg(F.sum("n").alias("n"), (F.sum(F.col("n") * F.col("mean")) / F.sum("n")).alias("mean"),
                                     F.sum(F.col("n") * (F.col("mean") - F.col("block_mean"))).alias("right"))
    groups = groups.orderBy("g").limit(MOST_GROUPS + 1).collect()
    if len(groups) > MOST_GROUPS:
        raise ValueError(f"more than {MOST_GROUPS} different values of {group}")
    other = cells.select("b", F.col("g").alias("h"), F.col("n").alias("m"))
    shared = within.join(other, "b").groupBy("g", "h").agg(F.sum(F.col("n") * F.col("m") / F.col("size")).alias("shared")).collect()

    place = {row["g"]: n for n, row in enumerate(groups)}
    matrix = np.diag([float(row["n"]) for row in groups]) if groups else np.zeros((0, 0))
    apart = np.zeros(matrix.shape, bool)
    for row in shared:
        matrix[place[row["g"]], place[row["h"]]] -= row["shared"]
        apart[place[row["g"]], place[row["h"]]] = True
    matrix[~apart] = 0
    part, effect, factor = _solve(matrix, np.array([row["right"] for row in groups]))

    schema = f"{group} string, n bigint, mean double, effect double, _factor double"
    table = [(row["g"], row["n"], row["mean"], float(effect[n]), float(factor[n])) for n, row in enumerate(groups)]
    effects = spark.createDataFrame(table, schema)
    fitted = within.join(effects.select(F.col(group).alias("g"), "effect"), "g").withColumn("rest", F.col("mean") - F.col("effect"))
    level = fitted.groupBy("b").agg((F.sum(F.col("n") * F.col("rest")) / F.sum("n")).alias("level"))
    squares = F.sum(F.col("ss") + F.col("n") * F.pow(F.col("rest") - F.col("level"), 2))
    total = fitted.join(level, "b").agg(squares.alias("rss"), F.sum("n").alias("n"), F.sum(F.col("ss") + F.col("n") * F.col("mean") ** 2).alias("all"), F.count_distinct("b").alias("blocks")).first()
    df = (total["n"] or 0) - (len(groups) + total["blocks"] - len(np.unique(part)))
    # Below this share of all squares, what is left is rounding.
    variance = total["rss"] / df if df > 0 and total["rss"] > 1e-24 * total["all"] else None

    linked = [row["g"] for n, row in enumerate(groups) if part[n] == 0]
    known = F.col(group).isin(linked) if linked else F.lit(False)
    error = F.when(known & (F.col("_factor") > 0), F.sqrt(F.lit(variance).cast("double") * F.col("_factor")))
    return (
        effects.select(group, "n", "mean", F.when(known, F.col("effect")).alias("effect"), error.alias("std_error"), F.lit(df).cast("bigint").alias("df_residual"))
        .withColumn("t_value", F.col("effect") / F.col("std_error"))
        .withColumn("p_value", t_two_sided_p(F.col("t_value"), F.col("df_residual").cast("double")))
        .select(group, "n", "mean", "effect", "std_error", "t_value", "p_value", "df_residual")
    )
