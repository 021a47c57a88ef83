"""Least squares of a score on one categorical column, from group moments.

With an intercept and one factor, the fit needs only the count, mean and sum
of squared deviations of each group: a single aggregation with partial
aggregation before the shuffle. Everything after it works on one row per
group. Student t and F tail probabilities come from the regularized
incomplete beta function of the JVM's math library, called through Spark's
``reflect``.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from tonemeter.operators.aggregates import exact_quantiles
from tonemeter.plans.store import saved_step

_BETA = "org.apache.commons.math3.special.Beta"


def regularized_beta(x: Column, a: Column, b: Column) -> Column:
    """I_x(a, b) evaluated in the JVM."""
    return F.reflect(F.lit(_BETA), F.lit("regularizedBeta"), x.cast("double"), a.cast("double"), b.cast("double")).cast("double")


def t_two_sided_p(t: Column, df: Column) -> Column:
    """Two-sided tail probability of Student t with ``df`` degrees of freedom."""
    return F.when(
        t.isNotNull() & (df > 0),
        regularized_beta(df / (df + t * t), df / F.lit(2.0), F.lit(0.5)),
    )


def f_upper_p(f: Column, d1: Column, d2: Column) -> Column:
    """Upper tail probability of F(d1, d2)."""
    return F.when(
        f.isNotNull() & (d1 > 0) & (d2 > 0),
        regularized_beta(d2 / (d2 + d1 * f), d2 / F.lit(2.0), d1 / F.lit(2.0)),
    )


def _used_rows(df: DataFrame, score: str, group: str) -> DataFrame:
    return df.where(F.col(score).isNotNull() & F.col(group).isNotNull()).select(
        F.col(score).cast("double").alias("y"), F.col(group).cast("string").alias("g")
    )


def group_moments(df: DataFrame, score: str, group: str) -> DataFrame:
    """Per group: ``n``, ``mean`` and ``ss`` (sum of squared deviations from the mean)."""
    return _used_rows(df, score, group).groupBy("g").agg(
        F.count("*").cast("bigint").alias("n"),
        F.avg("y").alias("mean"),
        F.coalesce(F.var_samp("y") * (F.count("*") - 1), F.lit(0.0)).alias("ss"),
    )


def _with_fit_terms(moments: DataFrame, baseline: str | None) -> DataFrame:
    everything = Window.partitionBy()
    base = F.lit(baseline) if baseline is not None else F.min("g").over(everything)
    out = (
        moments.withColumn("_base", base)
        .withColumn("n_total", F.sum("n").over(everything))
        .withColumn("n_groups", F.count("*").over(everything))
        .withColumn("rss", F.sum("ss").over(everything))
        .withColumn("grand", F.sum(F.col("mean") * F.col("n")).over(everything) / F.col("n_total"))
        .withColumn("n0", F.max(F.when(F.col("g") == F.col("_base"), F.col("n"))).over(everything))
        .withColumn("mean0", F.max(F.when(F.col("g") == F.col("_base"), F.col("mean"))).over(everything))
        .withColumn("df", F.col("n_total") - F.col("n_groups"))
    )
    s = F.sqrt(F.col("rss") / F.col("df"))
    return out.withColumn("s", F.when((F.col("df") > 0) & (F.col("rss") > 0), s))


def group_regression(df: DataFrame, score: str, group: str, baseline: str | None = None,
                     with_n_obs: bool = False) -> DataFrame:
    """Coefficients of ``score ~ group`` with intercept: estimate, error, t and two-sided p.

    The baseline is the alphabetically first group (code-point order) unless
    given; it appears as ``(Intercept)``. ``with_n_obs`` adds the number of
    rows used, on every term.
    """
    fit = _with_fit_terms(group_moments(df, score, group), baseline)
    is_base = F.col("g") == F.col("_base")
    se = F.when(
        is_base, F.col("s") / F.sqrt(F.col("n0").cast("double"))
    ).otherwise(F.col("s") * F.sqrt(F.lit(1.0) / F.col("n") + F.lit(1.0) / F.col("n0")))
    est = F.when(is_base, F.col("mean")).otherwise(F.col("mean") - F.col("mean0"))
    return (
        fit.select(
            F.when(is_base, F.lit("(Intercept)")).otherwise(F.col("g")).alias("term"),
            est.alias("estimate"),
            se.alias("std_error"),
            "df",
            F.col("n_total").cast("bigint").alias("n_obs"),
        )
        .withColumn("t_value", F.col("estimate") / F.col("std_error"))
        .withColumn("p_value", t_two_sided_p(F.col("t_value"), F.col("df").cast("double")))
        .select("term", "estimate", "std_error", "t_value", "p_value", *(["n_obs"] if with_n_obs else []))
    )


FIT_SCHEMA = (
    "n_obs bigint, n_dropped bigint, df_residual bigint, residual_std_error double, r_squared double, "
    "adj_r_squared double, f_statistic double, f_p_value double, resid_min double, resid_q1 double, "
    "resid_median double, resid_q3 double, resid_max double"
)
FIT_COLUMNS = [
    "n_obs", "n_dropped", "df_residual", "residual_std_error", "r_squared", "adj_r_squared",
    "f_statistic", "f_p_value", "resid_min", "resid_q1", "resid_median", "resid_q3", "resid_max",
]


def _fit_totals(pair: DataFrame) -> Row:
    """One row: rows used ``n``, groups ``k``, residual and total sums of squares, rows dropped.

    A single rollup over ``(y, g)`` gives the per-group moments and the grand
    moments in one aggregation (partial in every task). Rows with a null score
    or group land in a group of their own that only counts them. Only the one
    summary row reaches the driver; the per-group rows never do.
    """
    used = F.col("_y").isNotNull() & F.col("_g").isNotNull()
    rows = pair.select(
        F.when(used, F.col("_y").cast("double")).alias("y"),
        F.when(used, F.col("_g").cast("string")).alias("g"),
        F.when(used, 0).otherwise(1).alias("bad"),
    )
    ss = F.coalesce(F.var_samp("y") * (F.count("y") - 1), F.lit(0.0))
    cells = rows.rollup("g").agg(
        F.grouping("g").alias("total"), F.count("y").alias("n"), ss.alias("ss"), F.sum("bad").alias("bad")
    )
    group = (F.col("total") == 0) & (F.col("n") > 0)
    grand = F.col("total") == 1
    return cells.agg(
        F.max(F.when(grand, F.col("n"))).alias("n"),
        F.count_if(group).alias("k"),
        F.sum(F.when(group, F.col("ss"))).alias("rss"),
        F.max(F.when(grand, F.col("ss"))).alias("tss"),
        F.max(F.when(grand, F.col("bad"))).alias("dropped"),
    ).first()


def model_fit(df: DataFrame, score: str, group: str) -> DataFrame:
    """One-row fit summary of ``score ~ group``: spread, R squared, F test, residual quantiles.

    The two needed columns are saved once, and so are the residuals, so all
    passes of the exact quantiles read the same values. The explained sum of
    squares is the total minus the residual one, both from Spark's stable
    moment aggregates.
    """
    spark = df.sparkSession
    pair = saved_step(df.select(F.col(score).alias("_y"), F.col(group).alias("_g")), "model-input")
    t = _fit_totals(pair)
    n, k, dropped = int(t.n or 0), int(t.k or 0), int(t.dropped or 0)
    values: dict[str, object] = {c: None for c in FIT_COLUMNS}
    values.update(n_obs=n, n_dropped=dropped)
    if n > 0:
        rss, tss = float(t.rss or 0.0), float(t.tss or 0.0)
        ess = max(tss - rss, 0.0)
        dfr = n - k
        r2 = ess / tss if tss > 0 else None
        values.update(
            df_residual=dfr,
            residual_std_error=math.sqrt(rss / dfr) if dfr > 0 else None,
            r_squared=r2,
            adj_r_squared=1.0 - (1.0 - r2) * (n - 1) / dfr if dfr > 0 and r2 is not None else None,
            f_statistic=(ess / (k - 1)) / (rss / dfr) if k > 1 and dfr > 0 and rss > 0 else None,
        )
        means = group_moments(pair, "_y", "_g").select("g", "mean")
        residuals = _used_rows(pair, "_y", "_g").join(means, "g").select(
            (F.col("y") - F.col("mean")).alias("r")
        )
        q = exact_quantiles(saved_step(residuals, "residuals"), "r", [0.0, 0.25, 0.5, 0.75, 1.0], n=n)
        values.update(zip(["resid_min", "resid_q1", "resid_median", "resid_q3", "resid_max"], q))
    out = spark.createDataFrame([tuple(values[c] for c in FIT_COLUMNS)], FIT_SCHEMA)
    p = f_upper_p(F.col("f_statistic"), F.lit(float(k - 1)), F.col("df_residual").cast("double"))
    return out.withColumn("f_p_value", p).select(*FIT_COLUMNS)


def indicator(label: str, a: str, b: str) -> Column:
    """1 where ``label`` equals ``a`` exactly, 0 where it equals ``b``, otherwise null."""
    return F.when(F.col(label) == a, 1).when(F.col(label) == b, 0).cast("int")


def binary_regression(df: DataFrame, score: str, label: str, a: str = "left", b: str = "right") -> DataFrame:
    """Least squares of ``score`` on a 0/1 indicator: intercept, slope and its test."""
    m = group_moments(df.withColumn("_x", indicator(label, a, b)), score, "_x")
    one = m.groupBy().agg(
        F.max(F.when(F.col("g") == "0", F.col("n"))).alias("n0"),
        F.max(F.when(F.col("g") == "1", F.col("n"))).alias("n1"),
        F.max(F.when(F.col("g") == "0", F.col("mean"))).alias("m0"),
        F.max(F.when(F.col("g") == "1", F.col("mean"))).alias("m1"),
        F.sum("ss").alias("ss"),
    )
    n0 = F.coalesce(F.col("n0"), F.lit(0))
    n1 = F.coalesce(F.col("n1"), F.lit(0))
    dfr = n0 + n1 - 2
    s = F.when((dfr > 0) & (F.col("ss") > 0), F.sqrt(F.col("ss") / dfr))
    se = F.when((n0 > 0) & (n1 > 0), s * F.sqrt(F.lit(1.0) / n1 + F.lit(1.0) / n0))
    slope = F.col("m1") - F.col("m0")
    return (
        one.select(
            F.col("m0").alias("intercept"),
            slope.alias("slope"),
            se.alias("slope_std_error"),
            (slope / se).alias("t_value"),
            dfr.alias("_df"),
            n0.cast("bigint").alias("n0"),
            n1.cast("bigint").alias("n1"),
        )
        .withColumn("p_value", t_two_sided_p(F.col("t_value"), F.col("_df").cast("double")))
        .select("intercept", "slope", "slope_std_error", "t_value", "p_value", "n0", "n1")
    )


def indicator_regression(df: DataFrame, score: str, label: str, a: str, b: str, term: str) -> DataFrame:
    """Coefficient table of ``score`` on a 0/1 indicator named ``term``, with ``n_obs``.

    Both terms are always there. What cannot be estimated, because a label has no scores or all
    scores are equal within the labels, is null.
    """
    x = df.select(F.col(score).cast("double").alias("y"), indicator(label, a, b).alias("x")).where("y IS NOT NULL AND x IS NOT NULL")
    cells = [(F.when(F.col("x") == value, F.col("y")), value) for value in (0, 1)]
    one = x.agg(
        *[F.count(y).alias(f"n{v}") for y, v in cells],
        *[F.avg(y).alias(f"m{v}") for y, v in cells],
        *[F.coalesce(F.var_samp(y) * (F.count(y) - 1), F.lit(0.0)).alias(f"ss{v}") for y, v in cells],
    )
    n0, n1 = F.col("n0").cast("double"), F.col("n1").cast("double")
    dfr, ss = n0 + n1 - 2, F.col("ss0") + F.col("ss1")
    s = F.when((dfr > 0) & (ss > 0), F.sqrt(ss / dfr))
    rows = F.array(
        F.struct(F.lit("(Intercept)").alias("term"), F.col("m0").alias("estimate"),
                 F.when(n0 > 0, s / F.sqrt(n0)).alias("std_error")),
        F.struct(F.lit(term).alias("term"), (F.col("m1") - F.col("m0")).alias("estimate"),
                 F.when((n0 > 0) & (n1 > 0), s * F.sqrt(1 / n0 + 1 / n1)).alias("std_error")),
    )
    return (
        one.select(F.explode(rows).alias("r"), dfr.alias("df"), (F.col("n0") + F.col("n1")).cast("bigint").alias("n_obs"))
        .select("r.*", "df", "n_obs")
        .withColumn("t_value", F.col("estimate") / F.col("std_error"))
        .withColumn("p_value", t_two_sided_p(F.col("t_value"), F.col("df")))
        .select("term", "estimate", "std_error", "t_value", "p_value", "n_obs")
    )
