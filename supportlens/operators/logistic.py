"""Maximum-likelihood logistic regression over any number of rows."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class LogisticFit:
    """Coefficients with their covariance matrix; the first belongs to the intercept."""

    coefficients: np.ndarray
    covariance: np.ndarray

    @property
    def standard_errors(self) -> np.ndarray:
        return np.sqrt(np.diag(self.covariance))


def _linear(coefficients: Sequence[float], terms: Sequence[Column]) -> Column:
    return reduce(Column.__add__, (F.lit(float(b)) * x for b, x in zip(coefficients, terms)))


def _step_sums(rows: DataFrame, outcome: str, terms: Sequence[Column], coefficients: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """Log-likelihood, gradient and information matrix at ``coefficients``, from one aggregate."""
    n = len(terms)
    pairs = [(i, j) for i in range(n) for j in range(i, n)]
    at = rows.select(F.col(outcome).alias("y"), *(x.alias(f"x{i}") for i, x in enumerate(terms)), _linear(coefficients, terms).alias("eta"))
    small = F.exp(-F.abs("eta"))  # never overflows
    at = at.withColumns({"p": F.when(F.col("eta") >= 0, 1 / (1 + small)).otherwise(small / (1 + small)), "w": small / ((1 + small) * (1 + small))})
    likelihood = F.col("y") * F.col("eta") - F.greatest("eta", F.lit(0.0)) - F.log1p(F.exp(-F.abs("eta")))
    sums = [F.sum(likelihood), *(F.sum((F.col("y") - F.col("p")) * F.col(f"x{i}")) for i in range(n))]
    sums += [F.sum(F.col("w") * F.col(f"x{i}") * F.col(f"x{j}")) for i, j in pairs]
    found = np.array(at.agg(*(s.alias(f"s{k}") for k, s in enumerate(sums))).first(), float)
    information = np.zeros((n, n))
    for (i, j), value in zip(pairs, found[1 + n :]):
        information[i, j] = information[j, i] = value
    return found[0], found[1 : 1 + n], information


def fit_logistic(rows: DataFrame, outcome: str, terms: Sequence[str], *, tolerance: float = 1e-8, most_steps: int = 40) -> LogisticFit | None:
    """Fit ``outcome`` (0 or 1) on an intercept and numeric ``terms``; None if no unique finite maximum exists.

    Newton's method: a step needs only sums over all rows, so each is one
    aggregate that returns a few numbers, whatever the number of rows.  Terms
    are standardized while fitting.  ``rows`` is read once per step, so pass a
    stored table; rows with a null are left out.

    There is no unique maximum if a term is constant or follows from the others,
    which shows in the terms' correlations.  It isn't finite if the terms
    separate the outcomes, wholly or at the edge: then every step moves the
    coefficients on by about the same distance instead of ever less.
    """
    rows = rows.select(F.col(outcome).cast("double").alias("y"), *(F.col(c).cast("double").alias(c) for c in terms)).dropna()
    shape = rows.agg(F.avg("y"), *(f(c) for c in terms for f in (F.avg, F.stddev_pop))).first()
    if shape[0] is None or not 0 < shape[0] < 1 or not all(shape[2::2]):
        return None
    means, spreads = np.array(shape[1::2], float), np.array(shape[2::2], float)
    columns = [F.lit(1.0), *((F.col(c) - float(m)) / float(s) for c, m, s in zip(terms, means, spreads))]

    beta, step, best = np.zeros(len(columns)), np.zeros(len(columns)), -np.inf
    for _ in range(most_steps):
        likelihood, gradient, information = _step_sums(rows, "y", columns, beta)
        if likelihood < best - 1e-9 * abs(best):
            step = step / 2  # too far: go back half the way
            beta = beta - step
            continue
        best = likelihood
        scale = np.sqrt(np.diag(information))
        if not scale.all() or np.linalg.eigvalsh(information / np.outer(scale, scale))[0] < 1e-10:
            return None
        covariance = np.linalg.inv(information)
        step = covariance @ gradient
        if np.abs(step).max() < tolerance:
            back = np.diag(np.append(1.0, 1 / spreads))
            back[0, 1:] = -means / spreads
            return LogisticFit(back @ beta, back @ covariance @ back.T)
        beta = beta + step
    return None
