"""Group summaries: mean and standard error, report rows, exact and approximate quantiles.

Group statistics use Spark's one-pass moment aggregates (``avg``,
``stddev_samp``) with partial aggregation before the shuffle, so a hot group
(one outlet holding a third of the rows) is reduced inside each task first and
never concentrated as raw rows.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def std_error(value: str, n: Column) -> Column:
    """Sample standard deviation over the square root of n; null when n < 2."""
    return F.when(n >= 2, F.stddev_samp(value) / F.sqrt(n))


def group_mean_se(df: DataFrame, value: str, group: str | list[str], names=("mean", "std_error", "n")) -> DataFrame:
    """Mean, standard error and count of non-null ``value`` per group (null is a group)."""
    groups = [group] if isinstance(group, str) else group
    mean, se, n = names
    cnt = F.count(value)
    return (
        df.where(F.col(value).isNotNull())
        .groupBy(*groups)
        .agg(F.avg(value).alias(mean), std_error(value, cnt).alias(se), cnt.cast("bigint").alias(n))
    )


def with_total(df: DataFrame, n: str, total: str) -> DataFrame:
    """Add the sum of ``n`` over all rows; meant for small per-group tables."""
    return df.withColumn(total, F.sum(n).over(Window.partitionBy()).cast("bigint"))


def group_report(doc_scores: DataFrame, value: str = "article_sentiment", group: str = "country") -> DataFrame:
    """Per group: mean, standard error, count, mean plus and minus one error, grand total."""
    stats = group_mean_se(doc_scores, value, group, ("mean_sentiment", "std_error", "n_documents"))
    return with_total(
        stats.withColumn("lower_bound", F.col("mean_sentiment") - F.col("std_error")).withColumn(
            "upper_bound", F.col("mean_sentiment") + F.col("std_error")
        ),
        "n_documents",
        "total_documents",
    ).select(group, "mean_sentiment", "std_error", "n_documents", "lower_bound", "upper_bound", "total_documents")


# Relative rank error of the approximate bracket used by exact_quantiles.
_BRACKET_ACCURACY = 100_000

def exact_quantiles(df: DataFrame, value: str, probs: list[float], n: int | None = None) -> list[float | None]:
    """Exact quantiles with linear interpolation at rank ``1 + (N - 1) p``.

    Nothing is sorted globally and no task holds all values: one pass gets an
    approximate bracket around each needed rank, the next counts the values
    below each bracket, and the last finds each order statistic from running
    counts of the distinct values inside its bracket, of which there are about
    ``8 N / accuracy``. One value for each rank reaches the driver. All passes
    must see the same values, so save ``df`` first if computing it again could
    round differently. A caller that knows the number ``n`` of non-null values
    passes it and saves the counting pass.
    """
    vals = df.select(F.col(value).cast("double").alias("v")).where(F.col("v").isNotNull())
    if n is None:
        n = vals.count()
    if n == 0:
        return [None for _ in probs]
    ranks = sorted({r for p in probs for r in (math.floor(1 + (n - 1) * p), math.ceil(1 + (n - 1) * p))})
    margin = 3 * n / _BRACKET_ACCURACY + 2
    lo_p = [max(0.0, (r - margin) / n) for r in ranks]
    hi_p = [min(1.0, (r + margin) / n) for r in ranks]
    row = vals.agg(
        F.percentile_approx("v", lo_p, _BRACKET_ACCURACY).alias("lo"),
        F.percentile_approx("v", hi_p, _BRACKET_ACCURACY).alias("hi"),
        F.min("v").alias("mn"),
        F.max("v").alias("mx"),
    ).first()
    lows = [row.mn if p == 0.0 else x for p, x in zip(lo_p, row.lo)]
    highs = [row.mx if p == 1.0 else x for p, x in zip(hi_p, row.hi)]
    order_stat = _order_stats(vals, ranks, lows, highs)
    out = []
    for p in probs:
        pos = 1 + (n - 1) * p
        lo_r, hi_r = math.floor(pos), math.ceil(pos)
        a, b = order_stat[lo_r], order_stat[hi_r]
        out.append(a + (pos - lo_r) * (b - a))
    return out


def _order_stats(vals: DataFrame, ranks: list[int], lows: list[float], highs: list[float]) -> dict:
    """Two passes: counts below each bracket; then, per bracket, the first value whose running count reaches its rank."""
    below_row = vals.agg(*[F.count_if(F.col("v") < F.lit(lo)).alias(f"b{i}") for i, lo in enumerate(lows)]).first()
    # Position wanted inside each bracket, counted from 1.
    wanted = [r - below_row[f"b{i}"] for i, r in enumerate(ranks)]
    member = F.array(*[F.when(F.col("v").between(F.lit(lo), F.lit(hi)), F.lit(i)) for i, (lo, hi) in enumerate(zip(lows, highs))])
    per_value = (
        vals.select("v", F.explode(F.filter(member, lambda x: x.isNotNull())).alias("b"))
        .groupBy("b", "v")
        .agg(F.count("*").alias("c"))
    )
    # Each window partition is one bracket: its distinct values are bounded by the bracket width.
    running = per_value.withColumn("seen", F.sum("c").over(Window.partitionBy("b").orderBy("v")))
    target = F.element_at(F.array(*[F.lit(w) for w in wanted]), F.col("b") + 1)
    picked = running.where(F.col("seen") >= target).groupBy("b").agg(F.min("v").alias("v")).collect()
    by_bracket = {r.b: r.v for r in picked}
    return {r: by_bracket[i] for i, r in enumerate(ranks)}


def approx_quantiles(df: DataFrame, value: str, probs: list[float], accuracy: int = 10_000) -> DataFrame:
    """One row per p: a value whose rank is within N / accuracy of p N."""
    return (
        df.where(F.col(value).isNotNull())
        .agg(F.percentile_approx(value, probs, accuracy).alias("_q"))
        .select(F.posexplode("_q").alias("_i", "value"))
        .select(F.element_at(F.array(*[F.lit(float(p)) for p in probs]), F.col("_i") + 1).alias("p"), "value")
    )


def group_approx_median(df: DataFrame, value: str, group: str, accuracy: int = 10_000) -> DataFrame:
    """Per group: exact count and an approximate median of ``value``."""
    return (
        df.where(F.col(value).isNotNull())
        .groupBy(group)
        .agg(
            F.count("*").cast("bigint").alias("n_documents"),
            F.percentile_approx(value, 0.5, accuracy).alias("median_sentiment"),
        )
    )
