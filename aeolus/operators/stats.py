"""Statistics built from mergeable aggregates: correlation and least squares."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aeolus.functions.columns import number_or_null, pair_count, pearson


def correlation_by(df: DataFrame, keys: list[str], y: str, x: str) -> DataFrame:
    """Pair count and Pearson r of ``y`` on ``x`` per key; NaN counts as missing."""
    yv, xv = number_or_null(y), number_or_null(x)
    return df.groupBy(*keys).agg(pair_count(yv, xv).alias("pair_count"),
                                 pearson(yv, xv).alias("r"))


def _det3(m: list[list[Column]]) -> Column:
    return (m[0][0] * (m[1][1] * m[2][2] - m[1][2] * m[2][1])
            - m[0][1] * (m[1][0] * m[2][2] - m[1][2] * m[2][0])
            + m[0][2] * (m[1][0] * m[2][1] - m[1][1] * m[2][0]))


def least_squares_3(df: DataFrame, keys: list[str], y: str, xs: list[str],
                    min_rows: int = 5, tolerance: float = 1e-9) -> DataFrame:
    """Ordinary least squares ``y = a + b1 x1 + b2 x2 + b3 x3`` per key.

    Each group reduces to its means and population covariances, which Spark
    aggregates partially on every task (a hot key costs one partial row per
    task). The centred normal equations ``C b = c`` are then solved by
    Cramer's rule in column expressions. Coefficients are null with fewer
    than ``min_rows`` rows or a singular ``C`` (relative to its diagonal);
    ``r2`` is also null when ``y`` is constant.
    """
    assert len(xs) == 3, "three regressors"
    aggs = [F.count(F.lit(1)).alias("n"), F.avg(y).alias("_my"), F.var_pop(y).alias("_vy")]
    for i, a in enumerate(xs):
        aggs.append(F.avg(a).alias(f"_m{i}"))
        aggs.append(F.covar_pop(a, y).alias(f"_c{i}"))
        for j in range(i, 3):
            aggs.append(F.covar_pop(a, xs[j]).alias(f"_s{i}{j}"))
    stats = df.groupBy(*keys).agg(*aggs)

    def s(i: int, j: int) -> Column:
        return F.col(f"_s{min(i, j)}{max(i, j)}")

    cov = [[s(i, j) for j in range(3)] for i in range(3)]
    rhs = [F.col(f"_c{i}") for i in range(3)]
    det = _det3(cov)
    scale = F.col("_s00") * F.col("_s11") * F.col("_s22")
    solvable = (F.col("n") >= min_rows) & (F.abs(det) > F.lit(tolerance) * scale) & (scale > 0)
    betas = []
    for k in range(3):
        replaced = [[rhs[i] if j == k else cov[i][j] for j in range(3)] for i in range(3)]
        betas.append(F.when(solvable, _det3(replaced) / det))
    intercept = F.col("_my") - sum((betas[i] * F.col(f"_m{i}") for i in range(3)), F.lit(0.0))
    explained = sum((betas[i] * rhs[i] for i in range(3)), F.lit(0.0))
    r2 = F.when(solvable & (F.col("_vy") > 0), explained / F.col("_vy"))
    return stats.select(*keys, "n", F.when(solvable, intercept).alias("intercept"),
                        *[b.alias(f"_b{k}") for k, b in enumerate(betas)], r2.alias("r2"))
