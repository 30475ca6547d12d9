"""Distributed logistic regression against a fit on one machine, and data without a finite maximum."""

import numpy as np
import pytest

from supportlens.operators.logistic import fit_logistic
from supportlens.plans.drivers import trip_contact_drivers
from supportlens.sources import load_tables
from worked_example import worked_tables


def plain_fit(x, y):
    x, beta = np.column_stack([np.ones(len(x)), x]), np.zeros(x.shape[1] + 1)
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ beta))
        information = (x * (p * (1 - p))[:, None]).T @ x
        beta = beta + np.linalg.solve(information, x.T @ (y - p))
    return beta, np.sqrt(np.diag(np.linalg.inv(information)))


def test_fit_equals_one_machine(spark):
    draw = np.random.default_rng(7)
    x = np.column_stack([draw.random(4000) < 0.01, draw.normal(5000, 3, 4000), draw.exponential(0.001, 4000)]).astype(float)
    y = (draw.random(4000) < 1 / (1 + np.exp(-(-3 + 4 * x[:, 0] + 0.3 * (x[:, 1] - 5000) - 200 * x[:, 2])))).astype(float)
    df = spark.createDataFrame([(*map(float, r), float(o)) for r, o in zip(x, y)] + [(None, 1.0, 1.0, 1.0)], "a double, b double, c double, y double")
    fit, (beta, errors) = fit_logistic(df, "y", ["a", "b", "c"]), plain_fit(x, y)
    assert fit.coefficients == pytest.approx(beta, rel=1e-6) and fit.standard_errors == pytest.approx(errors, rel=1e-6)


@pytest.mark.parametrize(
    "rows",
    [
        [],
        [(1, 0, 1), (2, 0, 1)],  # one outcome only
        [(1, 3, 0), (2, 3, 1), (3, 3, 0)],  # a constant term
        [(1, 2, 0), (2, 4, 1), (3, 6, 0), (4, 8, 1)],  # a term that follows from another
        [(1, 5, 0), (2, 1, 0), (3, 4, 1), (4, 2, 1)],  # separated
        [(0, 5, 0), (0, 1, 1), (0, 2, 0), (0, 3, 1), (1, 4, 1), (1, 1, 1)],  # separated at the edge: a = 1 always gives 1
    ],
)
def test_no_unique_finite_maximum(spark, rows):
    assert fit_logistic(spark.createDataFrame(rows, "a int, b int, y int"), "y", ["a", "b"]) is None


def test_trip_contact_drivers(spark, sf0001):
    t = load_tables(spark, sf0001)
    trips, contacted = t.trips.toPandas(), set(t.support_tickets.toPandas().trip_id)
    trips = trips[trips.ride_type.isin(["AV", "Traditional"]) & trips.fare_amount.notna() & trips.distance_km.notna()]
    x = np.column_stack([trips.ride_type == "AV", trips.trip_status == "cancelled", trips.fare_amount.astype(float), trips.distance_km.astype(float)]).astype(float)
    beta, errors = plain_fit(x, trips.trip_id.isin(contacted).to_numpy(float))
    found = trip_contact_drivers(t).collect()
    assert [r.term for r in found] == ["intercept", "av", "cancelled", "fare_amount", "distance_km"]
    for r, b, se in zip(found, beta, errors):
        assert tuple(r)[1:] == pytest.approx(np.exp([b, b - 1.96 * se, b + 1.96 * se]), rel=1e-4)
    assert {tuple(r)[1:] for r in trip_contact_drivers(worked_tables(spark)).collect()} == {(None, None, None)}
