"""Ridge regression.

Two forms:

* :func:`ridge_stats` / :func:`solve_ridge`: exact ridge from sufficient
  statistics. Executors compute shifted sums of x, y, x x' and x y per group in
  one aggregate; the driver solves a (p x p) system. Because statistics of
  disjoint groups add up, any union of groups (e.g. an expanding fold) is
  solved and scored without touching the rows again.
* :func:`ridge_estimator`: MLlib ``LinearRegression`` configured to minimise
  the same objective (for pipelines with many one-hot features).

Objective: ``sum (y - b - x'w)^2 + alpha * |w|^2``; the intercept b is not penalised.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass
class RidgeStats:
    """Sums over a set of rows of shifted values x~ = x - g, y~ = y - gy."""

    n: float
    sx: np.ndarray
    sy: float
    sxx: np.ndarray
    sxy: np.ndarray
    syy: float
    shift_x: np.ndarray
    shift_y: float

    def __add__(self, other: "RidgeStats") -> "RidgeStats":
        return RidgeStats(self.n + other.n, self.sx + other.sx, self.sy + other.sy, self.sxx + other.sxx,
                          self.sxy + other.sxy, self.syy + other.syy, self.shift_x, self.shift_y)


def ridge_stats(df: DataFrame, features: Sequence[str], label: str,
                group: str | None = None) -> dict[object, RidgeStats]:
    """Sufficient statistics per value of ``group`` (or one entry, key None).

    Values are shifted by their global means (a scalar pass) so the sums stay
    well conditioned. Only (groups x p^2) numbers reach the driver.
    """
    feats = list(features)
    p = len(feats)
    means = df.agg(*[F.avg(c).alias(f"g{i}") for i, c in enumerate(feats)],
                   F.avg(label).alias("gy")).first()
    gx = np.array([float(means[f"g{i}"] or 0.0) for i in range(p)])
    gy = float(means["gy"] or 0.0)
    xs = [(F.col(c) - F.lit(gx[i])) for i, c in enumerate(feats)]
    y = F.col(label) - F.lit(gy)
    aggs = [F.count(F.lit(1)).alias("n"), F.sum(y).alias("sy"), F.sum(y * y).alias("syy")]
    aggs += [F.sum(xs[i]).alias(f"sx{i}") for i in range(p)]
    aggs += [F.sum(xs[i] * y).alias(f"sxy{i}") for i in range(p)]
    aggs += [F.sum(xs[i] * xs[j]).alias(f"sxx{i}_{j}") for i in range(p) for j in range(i, p)]
    grouped = df.groupBy(group) if group else df.groupBy()
    out: dict[object, RidgeStats] = {}
    for row in grouped.agg(*aggs).collect():
        sxx = np.zeros((p, p))
        for i in range(p):
            for j in range(i, p):
                sxx[i, j] = sxx[j, i] = float(row[f"sxx{i}_{j}"] or 0.0)
        out[row[group] if group else None] = RidgeStats(
            float(row["n"]), np.array([float(row[f"sx{i}"] or 0.0) for i in range(p)]),
            float(row["sy"] or 0.0), sxx, np.array([float(row[f"sxy{i}"] or 0.0) for i in range(p)]),
            float(row["syy"] or 0.0), gx, gy)
    return out


def solve_ridge(st: RidgeStats, alpha: float = 1.0) -> tuple[float, np.ndarray]:
    """(intercept, coefficients) minimising SSE + alpha |w|^2 on the rows of ``st``."""
    n = st.n
    mx, my = st.sx / n, st.sy / n
    cxx = st.sxx - n * np.outer(mx, mx)
    cxy = st.sxy - n * mx * my
    w = np.linalg.solve(cxx + alpha * np.eye(len(mx)), cxy)
    b = (my + st.shift_y) - float(np.dot(mx + st.shift_x, w))
    return b, w


def sse(st: RidgeStats, intercept: float, w: np.ndarray) -> float:
    """Sum of squared errors of ``intercept + x'w`` on the rows of ``st``."""
    c = intercept + float(np.dot(st.shift_x, w)) - st.shift_y
    return float(st.syy - 2 * c * st.sy - 2 * np.dot(w, st.sxy) + st.n * c * c
                 + 2 * c * np.dot(w, st.sx) + w @ st.sxx @ w)


def prediction(features: Sequence[str], intercept: float, w: np.ndarray):
    """Column expression ``intercept + sum coef * feature`` (null if any feature is null)."""
    expr = F.lit(float(intercept))
    for c, wi in zip(features, w):
        expr = expr + F.lit(float(wi)) * F.col(c)
    return expr


def ridge_estimator(features_col: str, label: str, alpha: float, n_rows: int, label_std_pop: float,
                    prediction_col: str = "prediction", solver: str = "l-bfgs", tol: float = 1e-9) -> LinearRegression:
    """MLlib linear regression minimising ``SSE + alpha |w|^2`` with a free intercept.

    MLlib minimises ``SSE / (2n) + regParam / 2 * |w|^2`` after scaling the label
    by its population std, hence ``regParam = alpha * std(y) / n``. The iterative
    solver keeps vectors of the features' width; ``normal`` builds a square
    matrix and is for a few features only.
    """
    reg = alpha * label_std_pop / max(n_rows, 1)
    return LinearRegression(featuresCol=features_col, labelCol=label, predictionCol=prediction_col,
                            regParam=reg, elasticNetParam=0.0, standardization=False,
                            fitIntercept=True, solver=solver, maxIter=1000, tol=tol)
