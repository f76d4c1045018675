"""Minimum covariance determinant (MCD) estimates for any number of cohorts, each of any size.

Concentration steps (Rousseeuw and Van Driessen, 1999) start from a cohort's medians and refit on the rows nearest to
the current estimate until its determinant converges. Each step is a single aggregation over all rows: moments are
summed in narrow buckets of Mahalanobis distance (shells), and the innermost shells give the next estimate. Only a few
hundred shells per cohort are sorted and collected in one task, never the rows themselves.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from itertools import combinations_with_replacement
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, log2, percentile_approx

from storepulse.llm.frames import join_side
from storepulse.storage.scratch import ScratchTable, save

# The quartiles are only used for the initial estimate, so low accuracy is sufficient.
INITIAL_QUANTILE_ACCURACY = 200
SHELLS_PER_DOUBLING = 16
INNERMOST_SHELL = 1e-3
NORMAL_INTERQUARTILE_RANGE = 1.349
REWEIGHTING_LEVEL = 0.975


def chi_square_quantile(level: float, dof: int) -> float:
    """Approximate a chi-square quantile using the Wilson-Hilferty cube-root transformation."""
    variance = 2 / (9 * dof)
    return dof * NormalDist(1 - variance, variance**0.5).inv_cdf(level) ** 3


def _consistency_factor(coverage: float, dof: int) -> float:
    """Return the bias correction for a covariance fitted on the innermost ``coverage`` fraction of normal data."""
    variance = 2 / (9 * (dof + 2))
    cutoff = (chi_square_quantile(coverage, dof) / (dof + 2)) ** (1 / 3)
    return coverage / NormalDist(1 - variance, variance**0.5).cdf(cutoff)


@dataclass(frozen=True)
class RobustCovariance:
    """MCD estimator for the columns in ``floors``, fitted on the most concentrated ``support`` fraction of each cohort.

    A column's floor is a standard deviation whose square is added to its variance. It keeps the covariance invertible
    when most rows have the same value, and sets the scale below which differences are negligible.
    """

    floors: Mapping[str, float]
    support: float = 0.6
    max_steps: int = 30
    tolerance: float = 0.01

    def _pairs(self) -> list[tuple[int, int]]:
        return list(combinations_with_replacement(range(len(self.floors)), 2))

    def squared_distance(self) -> Column:
        """Return the squared Mahalanobis distance. Rows must already be joined with their cohort's estimate."""
        columns = list(self.floors)
        whitened_exprs = (
            " + ".join(
                f"whitening_{i}_{j} * (`{columns[i]}` - centre_{i})"
                for i in range(j + 1)
            )
            for j in range(len(columns))
        )
        return F.expr(" + ".join(f"pow({expr}, 2)" for expr in whitened_exprs))

    def _start(self, df: DataFrame) -> DataFrame:
        """Build the initial estimate, using each column's median as its centre and interquartile range for scale."""
        quartiles = (
            percentile_approx(name, [0.25, 0.5, 0.75], INITIAL_QUANTILE_ACCURACY).alias(
                f"q{i}"
            )
            for i, name in enumerate(self.floors)
        )
        scale_exprs = [
            f"hypot((q{i}[2] - q{i}[0]) / {NORMAL_INTERQUARTILE_RANGE}, {floor})"
            for i, floor in enumerate(self.floors.values())
        ]
        cohort_stats = df.groupBy("cohort").agg(count("*").alias("members"), *quartiles)
        return cohort_stats.selectExpr(
            "cohort",
            "members",
            "double('inf') AS log_determinant",
            *(f"q{i}[1] AS centre_{i}" for i in range(len(scale_exprs))),
            *(
                f"{int(i == j)} / {scale_exprs[i]} AS whitening_{i}_{j}"
                for i, j in self._pairs()
            ),
        )

    def _solver(
        self, fraction: float, consistency: float
    ) -> Callable[[pa.Table], pa.Table]:
        """Return a function that takes a cohort's shells and fits on the innermost ``fraction`` of their rows."""
        n_features = len(self.floors)
        pairs = self._pairs()
        ridge = np.diag(np.square(list(self.floors.values())))

        def solve(shells: pa.Table) -> pa.Table:
            shells = shells.sort_by("shell")
            counts = shells["count"].to_numpy()
            support_size = np.ceil(fraction * counts.sum())
            # The boundary shell gets a fractional weight, which avoids tie-breaking.
            weights = np.clip(
                (support_size - np.cumsum(counts) + counts) / counts, 0, 1
            )
            moments = weights @ np.array(shells["sums"].to_pylist()) / support_size
            centre = moments[:n_features]
            second_moments = np.zeros((n_features, n_features))
            for (i, j), moment in zip(pairs, moments[n_features:]):
                second_moments[i, j] = second_moments[j, i] = moment
            factor = np.linalg.cholesky(
                consistency * (second_moments - np.outer(centre, centre)) + ridge
            )
            whitening = np.linalg.inv(factor)
            log_determinant = 2 * np.log(np.diag(factor)).sum()
            estimate = {
                "cohort": shells["cohort"][0].as_py(),
                "members": shells["members"][0].as_py(),
                "log_determinant": log_determinant,
                "gain": shells["log_determinant"][0].as_py() - log_determinant,
                **{f"centre_{i}": centre[i] for i in range(n_features)},
                **{f"whitening_{i}_{j}": whitening[j, i] for i, j in pairs},
            }
            return pa.Table.from_pylist([estimate])

        return solve

    def _refit(
        self, joined: DataFrame, fraction: float, coverage: float
    ) -> ScratchTable:
        """Refit on the innermost ``fraction`` of ``joined``, which corresponds to ``coverage`` of normal data."""
        columns, pairs = list(self.floors), self._pairs()
        sums = [
            *(f"sum(`{name}`)" for name in columns),
            *(f"sum(`{columns[i]}` * `{columns[j]}`)" for i, j in pairs),
        ]
        shell = F.floor(
            log2(self.squared_distance() + INNERMOST_SHELL) * SHELLS_PER_DOUBLING
        ).alias("shell")
        shells = joined.groupBy("cohort", "members", "log_determinant", shell).agg(
            count("*").alias("count"), F.expr(f"array({', '.join(sums)})").alias("sums")
        )
        estimate_cols = [
            *(f"centre_{i}" for i in range(len(columns))),
            *(f"whitening_{i}_{j}" for i, j in pairs),
        ]
        schema = "cohort long, members long, log_determinant double, gain double"
        schema += "".join(f", {name} double" for name in estimate_cols)
        solve = self._solver(fraction, _consistency_factor(coverage, len(columns)))
        return save(shells.groupBy("cohort").applyInArrow(solve, schema), "estimates")

    def fit(self, df: DataFrame) -> ScratchTable:
        """Fit one estimate per bigint ``cohort``. ``df`` is scanned several times and must not contain nulls.

        Each estimate has the cohort's row count (``members``), its centre (``centre_<i>``) and the inverse Cholesky
        factor of its covariance (``whitening_<i>_<j>``). A final reweighting step refits on the raw estimate's inliers.
        """
        estimates = save(self._start(df), "estimates")
        for _ in range(self.max_steps):
            estimates = self._refit(
                df.join(join_side(estimates), "cohort"), self.support, self.support
            )
            if not estimates.rows.filter(col("gain") > self.tolerance).count():
                break
        is_inlier = self.squared_distance() <= chi_square_quantile(
            REWEIGHTING_LEVEL, len(self.floors)
        )
        return self._refit(
            df.join(join_side(estimates), "cohort").filter(is_inlier),
            1.0,
            REWEIGHTING_LEVEL,
        )
