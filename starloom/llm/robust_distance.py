"""Minimum covariance determinant (MCD) estimation for many cohorts at once, using DataFrame operations.

Concentration steps (Rousseeuw and Van Driessen, 1999) refit each cohort to the fraction of its points
closest to the previous fit, until all determinants converge. Two deterministic initialisations run in
parallel and the fit with the lower determinant is selected. As in the regularised MCD of Boudt et al.
(2020), a small ridge term is added to every covariance so it stays invertible with constant features.

Points have a bigint ``cohort`` and coordinates ``x0``, ``x1`` and so on. A model consists of the centre
``m0``, ``m1``, ... and the Cholesky factor ``l0_0``, ``l1_0``, ... of its covariance. Every step uses
partial aggregation over all points, so large cohorts do not cause skew.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    explode,
    expr,
    lit,
    log1p,
    max_by,
    min_by,
    percentile,
    struct,
)

from starloom.llm.joins import broadcast_or_skew_join, lookup, materialize_with_size
from starloom.sources.scratch import materialize_with_metrics, release_materialized

FIT_KEYS = ["cohort", "start"]
# A fit has converged once a step reduces its log determinant by less than this.
CONVERGENCE_TOLERANCE = 0.01
# Distances are binned on a log scale with this many bins per unit, to bound the percentile aggregation's state.
GRID_RESOLUTION = 500


def chi_square_cdf(value: float, dof: int) -> float:
    """Evaluate the chi-square CDF using the series expansion of the incomplete gamma function."""
    x, shape = value / 2, dof / 2
    return sum(
        math.exp((shape + n) * math.log(x) - x - math.lgamma(shape + n + 1))
        for n in range(1000)
    )


def chi_square_quantile(probability: float, dof: int) -> float:
    """Find the chi-square quantile for ``probability`` by bisection."""
    low, high = 0.0, 1000.0
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if chi_square_cdf(middle, dof) < probability
            else (low, middle)
        )
    return high


def fit_mcd(
    points: DataFrame, min_stddevs: Sequence[float], support_fraction: float
) -> DataFrame:
    """Fit one model per cohort to the most concentrated ``support_fraction`` of its points.

    ``min_stddevs`` are the per-feature standard deviations that define the ridge term. Points tied
    at the distance cutoff are included in the support.
    """
    size = len(min_stddevs)
    ridge = _ridge_exprs(min_stddevs)
    correction = _consistency_factor(support_fraction, size)
    models, model_bytes = materialize_with_size(
        _cholesky_factorize(_starts(points, min_stddevs), ridge)
    )
    points_per_start = points.withColumn("start", explode(array(lit(0), lit(1))))
    improvement = math.inf
    while improvement >= CONVERGENCE_TOLERANCE:
        distances = with_squared_distance(
            broadcast_or_skew_join(
                points_per_start, models, FIT_KEYS, "inner", model_bytes
            ),
            size,
        )
        distances = distances.withColumn(
            "ring", ceil(GRID_RESOLUTION * log1p("squared_distance"))
        )
        cutoffs = distances.groupBy(FIT_KEYS).agg(
            percentile("ring", support_fraction).alias("edge")
        )
        inliers = broadcast_or_skew_join(
            distances, cutoffs, FIT_KEYS, "left", model_bytes
        ).filter("coalesce(ring <= edge, false)")
        moments = inliers.groupBy(FIT_KEYS).agg(
            F.max("log_det").alias("previous"), *map(expr, _moment_exprs(size))
        )
        previous_models = models
        refitted = _cholesky_factorize(moments, ridge, correction)
        models, metrics = materialize_with_metrics(
            refitted, gain=F.max(col("previous") - col("log_det"))
        )
        release_materialized(previous_models)
        # The initial estimates are not fitted to a subset, so the first step's improvement is not meaningful.
        improvement = (
            (metrics["gain"] or 0.0)
            if "previous" in previous_models.columns
            else math.inf
        )
    param_cols = [
        name for name in models.columns if name not in (*FIT_KEYS, "previous")
    ]
    best_model = min_by(struct(*param_cols), struct(F.round("log_det", 9), "start"))
    return (
        models.groupBy("cohort")
        .agg(best_model.alias("best"))
        .select("cohort", "best.*")
    )


def reweight(
    points: DataFrame,
    models: DataFrame,
    min_stddevs: Sequence[float],
    coverage: float = 0.975,
) -> DataFrame:
    """Refit each cohort to all points inside its model's ``coverage`` tolerance ellipsoid.

    The raw MCD excludes many inliers. Including them improves precision without reducing robustness.
    """
    size = len(min_stddevs)
    distances = with_squared_distance(lookup(points, models, "cohort"), size)
    is_inlier = (col("squared_distance") <= chi_square_quantile(coverage, size)).alias(
        "ordinary"
    )
    # Group rather than filter: a filter would be pushed into the join with the distance expression fully inlined.
    moments = distances.groupBy("cohort", is_inlier).agg(
        *map(expr, _moment_exprs(size))
    )
    selected_moments = max_by(struct(*moments.columns[2:]), "ordinary").alias("chosen")
    moments = (
        moments.groupBy("cohort").agg(selected_moments).select("cohort", "chosen.*")
    )
    return _cholesky_factorize(
        moments, _ridge_exprs(min_stddevs), _consistency_factor(coverage, size)
    )


def add_noise_variance(df: DataFrame, variances: Sequence[str]) -> DataFrame:
    """Add independent per-point noise ``variances``, given as SQL expressions, to each row's covariance diagonal."""
    indices = _lower_triangle_indices(len(variances))
    covariance_exprs = [
        " + ".join(f"l{i}_{k} * l{j}_{k}" for k in range(j + 1)) + f" AS c{i}_{j}"
        for i, j in indices
    ]
    covariances = df.selectExpr("*", *covariance_exprs).drop(
        "log_det", *[f"l{i}_{j}" for i, j in indices]
    )
    return _cholesky_factorize(covariances, variances)


def shrink_toward_parents(
    models: DataFrame, parents: DataFrame, hierarchy: DataFrame
) -> DataFrame:
    """Return the weighted average of each cohort's model and its parent's model.

    ``hierarchy`` has the columns ``cohort``, ``parent`` and ``trust``, the weight of the cohort's own
    model. Centres and Cholesky factors are averaged, which yields another valid Cholesky factor.
    """
    param_cols = [name for name in models.columns if name not in ("cohort", "log_det")]
    child_params = models.select("cohort", struct(*param_cols).alias("own"))
    parent_params = parents.select(col("cohort").alias("parent"), *param_cols)
    shrinkage_exprs = [
        f"trust * own.{name} + (1 - trust) * {name} AS {name}" for name in param_cols
    ]
    children = hierarchy.withColumn("parent", col("parent").cast("bigint")).join(
        child_params, "cohort"
    )
    return lookup(children, parent_params, "parent").selectExpr(
        "cohort", *shrinkage_exprs
    )


def with_squared_distance(df: DataFrame, size: int) -> DataFrame:
    """Add the squared Mahalanobis distance to rows that contain a ``size``-dimensional point and a model."""
    whitened = df
    for i in range(size):
        solved_terms = "".join(f" - l{i}_{j} * z{j}" for j in range(i))
        whitened = whitened.selectExpr(
            "*", f"(x{i} - m{i}{solved_terms}) / l{i}_{i} AS z{i}"
        )
    sum_of_squares = " + ".join(f"z{i} * z{i}" for i in range(size))
    return whitened.selectExpr(*df.columns, f"{sum_of_squares} AS squared_distance")


def _lower_triangle_indices(size: int) -> list[tuple[int, int]]:
    return [(i, j) for i in range(size) for j in range(i + 1)]


def _ridge_exprs(min_stddevs: Sequence[float]) -> list[str]:
    return [f"{stddev**2}D" for stddev in min_stddevs]


def _consistency_factor(fraction: float, size: int) -> float:
    """Return the factor that scales the covariance of the central ``fraction`` of a normal sample to the full one."""
    return fraction / chi_square_cdf(chi_square_quantile(fraction, size), size + 2)


def _moment_exprs(size: int) -> list[str]:
    means = [f"avg(x{i}) AS m{i}" for i in range(size)]
    return means + [
        f"avg(x{i} * x{j}) - avg(x{i}) * avg(x{j}) AS c{i}_{j}"
        for i, j in _lower_triangle_indices(size)
    ]


def _starts(points: DataFrame, min_stddevs: Sequence[float]) -> DataFrame:
    """Return each cohort's initial estimates: mean and covariance (start 0), median and zero covariance (start 1)."""
    size = len(min_stddevs)
    medians = [
        f"median(rint(x{i} / {stddev / 10}D)) * {stddev / 10}D AS median{i}"
        for i, stddev in enumerate(min_stddevs)
    ]
    summary = points.groupBy("cohort").agg(*map(expr, _moment_exprs(size) + medians))
    return summary.selectExpr("*", "explode(array(0, 1)) AS start").selectExpr(
        *FIT_KEYS,
        *[f"if(start = 0, m{i}, median{i}) AS m{i}" for i in range(size)],
        *[
            f"if(start = 0, c{i}_{j}, 0D) AS c{i}_{j}"
            for i, j in _lower_triangle_indices(size)
        ],
    )


def _cholesky_factorize(
    moments: DataFrame, diagonal: Sequence[str], scale: float = 1.0
) -> DataFrame:
    """Replace the covariance columns with the Cholesky factor and ``log_det`` of ``scale * covariance + diagonal``."""
    size = len(diagonal)

    def residual_expr(i: int, j: int) -> str:
        return f"{scale}D * c{i}_{j}" + "".join(
            f" - l{i}_{k} * l{j}_{k}" for k in range(j)
        )

    for j, diagonal_term in enumerate(diagonal):
        moments = moments.selectExpr(
            "*", f"sqrt({residual_expr(j, j)} + {diagonal_term}) AS l{j}_{j}"
        )
        moments = moments.selectExpr(
            "*",
            *[
                f"({residual_expr(i, j)}) / l{j}_{j} AS l{i}_{j}"
                for i in range(j + 1, size)
            ],
        )
    log_det = " + ".join(f"2 * ln(l{j}_{j})" for j in range(size))
    return moments.selectExpr("*", f"{log_det} AS log_det").drop(
        *[f"c{i}_{j}" for i, j in _lower_triangle_indices(size)]
    )
