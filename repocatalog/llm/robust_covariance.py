"""Minimum covariance determinant (MCD) estimation for any number of cohorts, in pure Spark SQL.

The search applies the concentration steps (C-steps) of Rousseeuw and Van Driessen, "A Fast Algorithm
for the Minimum Covariance Determinant Estimator" (1999), to all points. Each step is one aggregation
with a map-side combine, so large cohorts do not cause task skew.

Points must have a numeric `cohort` and finite coordinates. The covariance matrix is regularized by
adding one to every variance, which keeps it invertible when most points are identical. Scale the
coordinates so that a difference of one is negligible.
"""

import math
from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame

from repocatalog.functions.sql import Sql, columns, alias_expressions, struct
from repocatalog.operators.balance import join_aggregate
from repocatalog.runtime.scratch import Checkpoint, checkpoint

_REWEIGHTING_LEVEL = 0.975
# Points are ranked by squared-distance bin (`ring`), each about 3% wider than the previous one.
_RINGS_PER_LOG_UNIT = 32
# C-steps stop once no determinant decreases by at least this fraction.
_TOLERANCE = 0.01


class RobustCovariance:
    """MCD estimator over the given feature columns.

    `support` is the fraction of each cohort used for the estimate; the rest may be arbitrary outliers.
    """

    def __init__(self, feature_cols: Sequence[str], support: float = 0.5):
        if not 0.5 <= support < 1:
            raise ValueError("The support must be at least 0.5 and below 1.")
        self._coordinates = list(feature_cols)
        self._support = support
        self._pairs = list(combinations_with_replacement(feature_cols, 2))
        self._moments = {f"mean_{x}": x for x in feature_cols} | {
            f"product_{x}_{y}": f"{x} * {y}" for x, y in self._pairs
        }

    @property
    def squared_distance(self) -> Sql:
        """The squared Mahalanobis distance of a point that has been joined to its estimate."""
        return " + ".join(
            f"{1 if x == y else 2} * precision_{x}_{y} * ({x} - mean_{x}) * ({y} - mean_{y})"
            for x, y in self._pairs
        )

    def fit(self, points: DataFrame) -> Checkpoint:
        """Estimate `mean_*`, the `precision_*` matrix and the scatter matrix's `log_det` per `cohort`.

        The best subset found by the C-steps is expanded with one reweighting step.
        """
        cutoff = chi_square_quantile(_REWEIGHTING_LEVEL, len(self._coordinates))
        joined_df = join_aggregate(points, self.fit_subset(points).lookup, "cohort")
        moments_df = self._averaged(
            joined_df.filter(f"{self.squared_distance} <= {cutoff}")
        )
        return checkpoint(
            self._estimates(moments_df, self._consistency(_REWEIGHTING_LEVEL))
        )

    def fit_subset(self, points: DataFrame) -> Checkpoint:
        """Like `fit`, but use the subset with the smallest determinant found, without reweighting."""
        estimates = checkpoint(
            self._starts(points).selectExpr("*", "double('inf') AS lowest")
        )
        while True:
            updated_df = self._concentrated(points, estimates.lookup).selectExpr(
                "* EXCEPT (lowest)",
                "lowest - log_det AS gain",
                "least(lowest, log_det) AS lowest",
            )
            estimates = checkpoint(updated_df, best_gain="coalesce(max(gain), 0)")
            if estimates.measures["best_gain"] < _TOLERANCE:
                break
        rank_expr = (
            "row_number() OVER (PARTITION BY cohort ORDER BY log_det, start) AS place"
        )
        best_df = estimates.rows.selectExpr("*", rank_expr).filter("place = 1")
        return checkpoint(best_df.drop("place", "start", "gain", "lowest"))

    def _starts(self, points: DataFrame) -> DataFrame:
        """Build two initial estimates per cohort: empirical, and spherical around the median."""
        # Rounding bounds the number of distinct values that an exact median must keep in memory.
        medians = {f"mean_{x}": f"median(rint({x} * 8) / 8)" for x in self._coordinates}
        zero_cov = {f"product_{x}_{y}": f"mean_{x} * mean_{y}" for x, y in self._pairs}
        medians_df = points.groupBy("cohort").agg(*columns(**medians))
        moments_df = medians_df.selectExpr(
            "*", *alias_expressions(**zero_cov), "0 AS start"
        ).unionByName(self._averaged(points).selectExpr("*", "1 AS start"))
        return self._estimates(moments_df, 1.0)

    def _concentrated(self, points: DataFrame, estimates: DataFrame) -> DataFrame:
        """Run one C-step: refit on the nearest points, giving the last distance bin partial weight."""
        distance_bin = f"floor(log1p({self.squared_distance}) * {_RINGS_PER_LOG_UNIT})"
        sums = {name: f"sum({expr})" for name, expr in self._moments.items()}
        bins_df = (
            join_aggregate(points, estimates, "cohort")
            .groupBy("cohort", "start", "lowest", *columns(ring=distance_bin))
            .agg(*columns(n="count(*)", **sums))
        )
        support_size = (
            f"floor({self._support} * sum(n) OVER (PARTITION BY cohort, start)) + 1"
        )
        n_closer = "sum(n) OVER (PARTITION BY cohort, start ORDER BY ring) - n"
        weight_expr = (
            f"greatest(0, least(1, ({support_size} - ({n_closer})) / n)) AS share"
        )
        weighted_df = bins_df.selectExpr("*", weight_expr)
        moments_df = weighted_df.groupBy("cohort", "start", "lowest").agg(
            *columns(**{name: f"sum(share * {name}) / sum(share * n)" for name in sums})
        )
        return self._estimates(moments_df, self._consistency(self._support))

    def _averaged(self, points: DataFrame) -> DataFrame:
        averages = {name: f"avg({expr})" for name, expr in self._moments.items()}
        return points.groupBy("cohort").agg(*columns(**averages))

    def _estimates(self, moments_df: DataFrame, consistency_factor: float) -> DataFrame:
        """Replace the second moments with the inverse and log determinant of the scatter matrix."""
        names = self._coordinates
        size = len(self._coordinates)
        scatter = {}
        for x, y in self._pairs:
            covariance = f"product_{x}_{y} - mean_{x} * mean_{y}"
            scatter[x, y] = scatter[y, x] = (
                f"{consistency_factor}D * ({covariance}) + {int(x == y)}"
            )
        matrix = f"array({', '.join(scatter[x, y] for x in names for y in names)})"
        precision = {
            f"precision_{x}_{y}": f"-swept.cells[{names.index(x) * size + names.index(y)}]"
            for x, y in self._pairs
        }
        retained_cols = [
            column for column in moments_df.columns if not column.startswith("product_")
        ]
        swept_df = moments_df.selectExpr(
            *retained_cols, *alias_expressions(swept=_sweep_matrix(matrix, size))
        )
        return swept_df.selectExpr(
            *retained_cols, *alias_expressions(**precision), "swept.log_det"
        )

    def _consistency(self, fraction: float) -> float:
        """Return the covariance consistency factor for the central `fraction` of a normal sample."""
        dof = len(self._coordinates)
        return fraction / _chi_square_cdf(chi_square_quantile(fraction, dof), dof + 2)


def _sweep_matrix(matrix: Sql, size: int) -> Sql:
    """Apply the sweep operator to all pivots, giving `cells` (row-major negated inverse) and `log_det`."""
    row = f"(n DIV {size})"
    column = f"(n % {size})"
    pivot = f"m.cells[k * {size + 1}]"
    cell = f"""CASE
        WHEN {row} = k AND {column} = k THEN -1 / x
        WHEN {row} = k OR {column} = k THEN x / {pivot}
        ELSE x - m.cells[int({row}) * {size} + k] * m.cells[k * {size} + {column}] / {pivot} END"""
    step = struct(
        cells=f"transform(m.cells, (x, n) -> {cell})",
        log_det=f"m.log_det + ln({pivot})",
    )
    initial_state = struct(cells=matrix, log_det="0D")
    return f"aggregate(sequence(0, {size - 1}), {initial_state}, (m, k) -> {step})"


def chi_square_quantile(probability: float, dof: int) -> float:
    """Return the squared distance enclosing the given probability mass of a normal distribution."""
    low, high = 0.0, 10.0 * dof + 100
    while high - low > 1e-9:
        mid = (low + high) / 2
        low, high = (
            (mid, high) if _chi_square_cdf(mid, dof) < probability else (low, mid)
        )
    return high


def _chi_square_cdf(value: float, dof: int) -> float:
    """Compute the chi-square CDF using the series for the lower incomplete gamma function."""
    shape, half_value = dof / 2, value / 2
    total = term = math.exp(
        shape * math.log(half_value) - half_value - math.lgamma(shape + 1)
    )
    while term > total * 1e-17:
        shape += 1
        term *= half_value / shape
        total += term
    return total
