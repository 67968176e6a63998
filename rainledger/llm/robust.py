"""Minimum covariance determinant (MCD) estimation for many cohorts at once, in pure Spark SQL.

The MCD estimate is the mean and covariance of the subset of a cohort's points whose covariance has the
smallest determinant. It is computed with concentration steps (Rousseeuw and Van Driessen, 1999),
initialized from the median and quartiles. Each step is one aggregation over all points, with no sampling.

A ``weight`` below 1 marks a less precisely measured point: its covariance is the cohort's covariance
divided by that weight.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    expr,
    floor,
    least,
    lit,
    log2,
    rint,
)

from rainledger.llm.joins import join_lookup_table
from rainledger.llm.ordering import sum_preceding_rows
from rainledger.scratch import materialize

log = logging.getLogger(__name__)

# Points are quantized to a power-of-two grid so that exact quartiles need little aggregation state.
_QUANTIZATION_SCALE = 1024
_DISTANCE_BINS_PER_DOUBLING = 16
_COHORTS_PER_TASK = 1000

# Interquartile range of the standard normal distribution.
_NORMAL_IQR = 1.349

# In-place Gauss-Jordan elimination. A positive definite matrix needs no pivoting.
_INVERSE_SQL = """
    aggregate(
        sequence(0, size(scatter) - 1),
        named_struct('m', scatter, 'log_det', 0D),
        (s, k) -> named_struct(
            'm', transform(s.m, (line, i) -> transform(line, (v, j) -> CASE
                WHEN i = k AND j = k THEN 1 / v
                WHEN i = k THEN v / s.m[k][k]
                WHEN j = k THEN -v / s.m[k][k]
                ELSE v - line[k] * s.m[k][j] / s.m[k][k] END)),
            'log_det', s.log_det + ln(s.m[k][k])))
"""


def chi_square_cdf(value: float, dimensions: int) -> float:
    """Compute the chi-square CDF using the series expansion of the incomplete gamma function."""
    shape, half_value = dimensions / 2, value / 2
    return sum(
        math.exp(
            (shape + n) * math.log(half_value) - half_value - math.lgamma(shape + n + 1)
        )
        for n in range(400)
    )


def chi_square_quantile(probability: float, dimensions: int) -> float:
    low, high = 0.0, 400.0
    for _ in range(50):
        mid = (low + high) / 2
        low, high = (
            (mid, high) if chi_square_cdf(mid, dimensions) < probability else (low, mid)
        )
    return high


def consistency_factor(support_fraction: float, dimensions: int) -> float:
    """Return the ratio of a normal distribution's covariance to that of its innermost ``support_fraction``."""
    return support_fraction / chi_square_cdf(
        chi_square_quantile(support_fraction, dimensions), dimensions + 2
    )


def quantize_point(coordinates: Sequence[Column]) -> Column:
    return array(
        *(
            rint(value * _QUANTIZATION_SCALE) / _QUANTIZATION_SCALE
            for value in coordinates
        )
    )


def squared_mahalanobis_distance(dimensions: int) -> Column:
    """Return the squared Mahalanobis distance of ``point`` from ``centre`` under ``precision``, times ``weight``."""
    terms = (
        f"{1 + (i < j)} * precision[{i}][{j}] * (point[{i}] - centre[{i}]) * (point[{j}] - centre[{j}])"
        for i, j in combinations_with_replacement(range(dimensions), 2)
    )
    return expr(f"weight * abs({' + '.join(terms)})")


def fit_minimum_covariance(
    points: DataFrame,
    fallback_variances: Sequence[float],
    support_fraction: float,
    tolerance: float = 0.05,
    max_steps: int = 100,
) -> DataFrame:
    """Fit ``centre``, ``scatter``, ``precision`` and ``log_det`` per ``cohort`` from (point, weight) rows.

    ``support_fraction`` is the fraction of points used for the estimate, and ``evidence`` is their total
    weight. A dimension in which a cohort's median equals a quartile, such as a count that is mostly 0,
    would make the covariance singular. Only those dimensions are regularized by adding their entry in
    ``fallback_variances``.

    A cohort has ``converged`` once a step reduces its log determinant by at most ``tolerance``. Cohorts that
    have not converged after ``max_steps`` keep their latest estimate, and are reported in that column and the log.
    """
    quartiles_sql = ", ".join(
        f"percentile(point[{i}], array(0.25, 0.5, 0.75))"
        for i in range(len(fallback_variances))
    )
    # Adding the quantization variance keeps the covariance invertible for cohorts with fewer points than dimensions.
    regularization_sql = f"zip_with(quartiles, spare, (q, v) -> IF(q[1] IN (q[0], q[2]), v, 0) + {_QUANTIZATION_SCALE**-2 / 12}D)"
    diagonal_sql = (
        f"(own, j) -> IF(i = j, pow((q[2] - q[0]) / {_NORMAL_IQR}, 2) + own, 0)"
    )
    initial_models = (
        points.groupBy("cohort")
        .agg(
            expr(f"array({quartiles_sql}) AS quartiles"),
            (support_fraction * F.sum("weight")).alias("evidence"),
        )
        .withColumn("spare", lit(list(fallback_variances)))
        .selectExpr(
            "*",
            "transform(quartiles, q -> q[1]) AS centre",
            f"{regularization_sql} AS widening",
        )
        .withColumn(
            "scatter",
            expr(
                f"transform(quartiles, (q, i) -> transform(widening, {diagonal_sql}))"
            ),
        )
    )
    # The initial estimate is not fitted to a subset, so its determinant is not comparable with the first step's.
    initial_state = {"log_det": lit(None).cast("double"), "converged": lit(False)}
    models = materialize(
        _add_precision_matrix(initial_models)
        .drop("quartiles", "spare")
        .withColumns(initial_state)
    )
    num_cohorts = num_unconverged = models.count()
    for _ in range(max_steps):
        if not num_unconverged:
            break
        updated_models = _run_concentration_step(
            points,
            models.filter("NOT converged"),
            len(fallback_variances),
            support_fraction,
            tolerance,
        )
        models = updated_models.unionByName(models.filter("converged"))
        models = materialize(
            models.coalesce(math.ceil(num_cohorts / _COHORTS_PER_TASK))
        )
        num_unconverged = models.filter("NOT converged").count()
    if num_unconverged:
        log.warning(
            "%d of %d cohorts have not converged after %d steps.",
            num_unconverged,
            num_cohorts,
            max_steps,
        )
    return models


def shrink_nested_estimates(
    nested_fits: DataFrame, prior_variances: Sequence[float], prior_strength: float
) -> DataFrame:
    """Reduce ``fits``, the estimates of nested cohorts from root to leaf, to one estimate for the leaf.

    Each cohort's estimate is shrunk toward its parent's, whose weight decays as ``evidence`` exceeds
    ``prior_strength``. Correlations are averaged linearly and standard deviations in log space, because
    even a small weight on a high-variance parent would otherwise mask outliers. The shift of the centre
    also adds to the covariance. The root is shrunk toward a prior with the same centre and ``prior_variances``.
    """
    parent_weight = f"exp(-pow(own.evidence / {prior_strength}, 2))"
    child_scale, parent_scale = (
        f"sqrt({alias}.scatter[i][i] * {alias}.scatter[j][j])"
        for alias in ("own", "around")
    )
    correlation = f"(1 - {parent_weight}) * own.scatter[i][j] / {child_scale} + {parent_weight} * around.scatter[i][j] / {parent_scale}"
    shift_product = " * ".join(
        f"{parent_weight} * (around.centre[{dim}] - own.centre[{dim}])" for dim in "ij"
    )
    pooled_sql = f"""aggregate(
        fits,
        struct(fits[0].centre, transform(prior, (v, i) -> transform(prior, (w, j) -> IF(i = j, v, 0))) AS scatter),
        (around, own) -> struct(
            zip_with(own.centre, around.centre, (a, b) -> a + {parent_weight} * (b - a)) AS centre,
            transform(prior, (v, i) -> transform(prior, (w, j) ->
                ({correlation}) * {child_scale} * pow({parent_scale} / {child_scale}, {parent_weight}) + (1 - {parent_weight}) * {shift_product})) AS scatter))"""
    pooled_df = nested_fits.withColumn("prior", lit(list(prior_variances))).withColumn(
        "pooled", expr(pooled_sql)
    )
    passthrough_cols = nested_fits.drop("fits").columns
    return _add_precision_matrix(
        pooled_df.selectExpr(
            *passthrough_cols,
            "pooled.*",
            "forall(fits, own -> own.converged) AS converged",
        )
    )


def _add_precision_matrix(models: DataFrame) -> DataFrame:
    inverted_df = models.withColumn("inverse", expr(_INVERSE_SQL))
    return inverted_df.selectExpr(
        *models.columns, "inverse.m AS precision", "inverse.log_det"
    )


def _run_concentration_step(
    points: DataFrame,
    models: DataFrame,
    dimensions: int,
    support_fraction: float,
    tolerance: float,
) -> DataFrame:
    """Refit each model to its nearest points.

    Moments are aggregated into narrow distance bins to avoid sorting each cohort. Bins are included in
    order of increasing distance, and the last one is weighted fractionally to reach the support size.
    """
    dims = range(dimensions)
    moments = {"m": "1"} | {f"m{i}": f"point[{i}]" for i in dims}
    moments |= {
        f"m{i}_{j}": f"point[{i}] * point[{j}]"
        for i, j in combinations_with_replacement(dims, 2)
    }
    distance_bin = floor(
        log2(squared_mahalanobis_distance(dimensions) + 2**-10)
        * _DISTANCE_BINS_PER_DOUBLING
    )
    binned_moments = (
        join_lookup_table(points, models, ["cohort"], ["point"])
        .groupBy("cohort", distance_bin.alias("shell"))
        .agg(
            count("*").alias("n"),
            *(
                expr(f"sum(weight * {term}) AS {name}")
                for name, term in moments.items()
            ),
        )
    )
    support_size = ceil(
        support_fraction * F.sum("n").over(Window.partitionBy("cohort"))
    )
    included_fraction = least(
        (support_size - sum_preceding_rows("n", ["cohort"], ["shell"])) / col("n"),
        lit(1.0),
    )
    correction = consistency_factor(support_fraction, dimensions)

    def build_covariance_sql(i: int, j: int) -> str:
        return (
            f"{correction}D * (m{min(i, j)}_{max(i, j)} - m{i} * m{j} / m) / n"
            + f" + widening[{i}]" * (i == j)
        )

    matrix_rows = (
        f"array({', '.join(build_covariance_sql(i, j) for j in dims)})" for i in dims
    )
    updated_models = (
        binned_moments.withColumn("taken", included_fraction)
        .filter("taken > 0")
        .groupBy("cohort")
        .agg(*(expr(f"sum(taken * {name}) AS {name}") for name in ("n", *moments)))
        .join(models, "cohort")
        .selectExpr(
            "cohort",
            "widening",
            "m AS evidence",
            "log_det AS before",
            f"array({', '.join(f'm{i} / m' for i in dims)}) AS centre",
            f"array({', '.join(matrix_rows)}) AS scatter",
        )
    )
    converged = expr(f"coalesce(before - log_det <= {tolerance}, false)")
    return (
        _add_precision_matrix(updated_models)
        .withColumn("converged", converged)
        .drop("before")
    )
