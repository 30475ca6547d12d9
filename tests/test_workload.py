"""Channels, response times, backlog, agents and unit performance, worked out by hand."""

from datetime import date
from decimal import Decimal

import pytest

from supportlens.plans import trends
from worked_example import worked_tables

D = Decimal


@pytest.fixture(scope="module")
def t(spark):
    return worked_tables(spark)


def test_monthly_unit_performance(t):
    found = {r.ride_type: tuple(r) for r in trends.monthly_unit_performance(t).collect()}
    april = date(2026, 4, 1)
    assert found == {
        "AV": (april, "AV", 2, 3, 45.0, D("8.00"), 4.0),
        "Traditional": (april, "Traditional", 2, 2, 10.0, D("12.00"), 6.0),
    }

