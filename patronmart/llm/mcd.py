"""Minimum-covariance-determinant estimates for any number of groups, in built-in functions only.

This is the concentration method of Rousseeuw and Van Driessen (1999), from two fixed starts and
with a reweighting step. The identity is added to every scatter matrix, as in the regularised form
of Boudt and others (2020), because most documents share the value zero in several statistics.

A step sums the points' moments in narrow bands of distance, so each task sends a bounded number of
rows per group, and no group is ever sorted or gathered. Models stay in DataFrames throughout.
"""

import functools
import itertools
import math
import operator
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patronmart.operators.joins import skew_safe_join
from patronmart.sinks.scratch import written

_BANDS_PER_DOUBLING = 16
_BINS_PER_UNIT = 8
_REWEIGHTING_QUANTILE = 0.975


def fit_mcd(
    points: DataFrame,
    dimensions: int,
    support: float = 0.75,
    min_points: int = 30,
    tolerance: float = 0.02,
    max_steps: int = 20,
) -> DataFrame:
    """The `centre` and flat `precision` matrix of each `group` with `min_points` rows of `point`.

    The estimate rests on the share `support` of a group whose scatter has the least determinant.
    Steps end when no log-determinant falls by more than `tolerance`.
    """
    steps = _McdSteps(dimensions, support)
    models = written(_build_initial_models(points, dimensions, min_points))
    for _ in range(max_steps):
        models = written(steps.concentrated(points, models))
        if models.filter(
            F.col("last_log_det") - F.col("log_det") > tolerance
        ).isEmpty():
            break
    tightest = F.min(F.struct("log_det", "start", "centre", "precision")).alias("model")
    best = models.groupBy("group").agg(tightest).select("group", "model.*")
    return written(
        steps.reweighted(points, written(best)).select("group", "centre", "precision")
    )


def squared_distance(
    point: Column, centre: Column, precision: Column, dimensions: int
) -> Column:
    """The squared Mahalanobis distance."""
    gaps = [point[n] - centre[n] for n in range(dimensions)]
    terms = (
        gaps[row]
        * gaps[column]
        * precision[row * dimensions + column]
        * (2 - (row == column))
        for row, column in itertools.combinations_with_replacement(range(dimensions), 2)
    )
    return functools.reduce(operator.add, terms)


def chi_squared_quantile(share: float, degrees: int) -> float:
    low, high = 0.0, 200.0 + 4 * degrees
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if _chi_squared_cdf(middle, degrees) < share
            else (low, middle)
        )
    return high


def _chi_squared_cdf(value: float, degrees: int) -> float:
    """The distribution function, by the power series of the incomplete gamma function."""
    half = value / 2
    powers = (degrees / 2 + n for n in range(1000))
    return sum(math.exp(n * math.log(half) - half - math.lgamma(n + 1)) for n in powers)


def _build_initial_models(
    points: DataFrame, dimensions: int, min_points: int
) -> DataFrame:
    """Two spheres per group, around its medians and its means, from a histogram of each axis."""
    value, count = F.col("value"), F.col("count")
    on_axis = [F.when(F.col("axis") == n, value) for n in range(dimensions)]
    size = F.sum(count) / dimensions
    medians = F.array(*(F.percentile(values, 0.5, count) for values in on_axis))
    means = F.array(*(F.sum(values * count) / size for values in on_axis))
    identity = [float(row == column) for row, column in _matrix_indices(dimensions)]
    return (
        points.select("group", F.posexplode("point").alias("axis", "value"))
        .groupBy(
            "group",
            "axis",
            (F.rint(value * _BINS_PER_UNIT) / _BINS_PER_UNIT).alias("value"),
        )
        .count()
        .groupBy("group")
        .agg(size.alias("size"), F.array(medians, means).alias("starts"))
        .filter(F.col("size") >= min_points)
        .select("group", F.posexplode("starts").alias("start", "centre"))
        .withColumns({"precision": F.lit(identity), "log_det": F.lit(math.inf)})
    )


def _matrix_indices(dimensions: int) -> list[tuple[int, int]]:
    return list(itertools.product(range(dimensions), repeat=2))


class _McdSteps:
    """The two ways from models to better models. Their wide expressions are built only once."""

    KEYS = ("group", "start", "log_det")

    def __init__(self, dimensions: int, support: float):
        self.dimensions = dimensions
        self.support = support
        point = F.col("point")
        self.distance = squared_distance(
            point, F.col("centre"), F.col("precision"), dimensions
        )
        terms = {"n": F.lit(1.0)} | {f"s{n}": point[n] for n in range(dimensions)}
        terms |= {
            f"s{i}_{j}": point[i] * point[j]
            for i, j in _matrix_indices(dimensions)
            if i <= j
        }
        self.moments = [F.sum(term).alias(name) for name, term in terms.items()]
        self.weighted = [
            F.sum(F.col(name) * F.col("weight")).alias(name) for name in terms
        ]
        self.from_support = self._estimator(support)

    def concentrated(self, points: DataFrame, models: DataFrame) -> DataFrame:
        """Refit on the nearest points. The band on the border counts with just the needed part."""
        band = F.floor(F.log2(F.abs(self.distance) + 1e-3) * _BANDS_PER_DOUBLING).alias(
            "band"
        )
        bands = (
            skew_safe_join(points, models, "group")
            .groupBy(*self.KEYS, band)
            .agg(*self.moments)
        )
        model = Window.partitionBy(*self.KEYS)
        excess = F.sum("n").over(model.orderBy("band")) - self.support * F.sum(
            "n"
        ).over(model)
        weighted = bands.withColumn(
            "weight", F.least(1 - excess / F.col("n"), F.lit(1.0))
        )
        nearest = weighted.filter(F.col("weight") > 0)
        return self.from_support(nearest.groupBy(*self.KEYS).agg(*self.weighted))

    def reweighted(self, points: DataFrame, models: DataFrame) -> DataFrame:
        """Refit on all points that the robust estimate finds ordinary."""
        limit = chi_squared_quantile(_REWEIGHTING_QUANTILE, self.dimensions)
        ordinary = skew_safe_join(points, models, "group").filter(
            self.distance <= limit
        )
        return self._estimator(_REWEIGHTING_QUANTILE)(
            ordinary.groupBy(*self.KEYS).agg(*self.moments)
        )

    def _estimator(self, share: float) -> Callable[[DataFrame], DataFrame]:
        """From the moments of the central `share` of a normal group to a model of all of it."""
        size = self.dimensions
        widening = share / _chi_squared_cdf(chi_squared_quantile(share, size), size + 2)
        means = [F.col(f"s{n}") / F.col("n") for n in range(size)]
        products = {
            cell: F.col("s{}_{}".format(*sorted(cell)))
            for cell in _matrix_indices(size)
        }
        scatter = [
            widening * (product / F.col("n") - means[i] * means[j]) + float(i == j)
            for (i, j), product in products.items()
        ]
        keys = ["group", "start", F.col("log_det").alias("last_log_det")]
        inverse = F.inline(F.array(_invert_matrix(F.array(*scatter), size)))
        return lambda moments: moments.select(
            *keys, F.array(*means).alias("centre"), inverse
        )


def _invert_matrix(matrix: Column, size: int) -> Column:
    """The inverse and log-determinant of a flat positive definite matrix, by Gauss-Jordan."""

    def state(cells: Column, log_det: Column) -> Column:
        return F.struct(cells.alias("precision"), log_det.alias("log_det"))

    def eliminate(last: Column, k: Column) -> Column:
        cells = last.precision
        pivot = cells[k * size + k]

        def updated(cell: Column, place: Column) -> Column:
            row = (place / size).cast("int")
            column = place % size
            return (
                F.when((row == k) & (column == k), 1 / pivot)
                .when(row == k, cell / pivot)
                .when(column == k, -cell / pivot)
                .otherwise(
                    cell - cells[row * size + k] * cells[k * size + column] / pivot
                )
            )

        return state(F.transform(cells, updated), last.log_det + F.log(pivot))

    return F.aggregate(F.lit(list(range(size))), state(matrix, F.lit(0.0)), eliminate)
