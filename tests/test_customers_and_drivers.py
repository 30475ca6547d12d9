"""Rider mart, support cases, reconciliation and cost drivers, worked out by hand."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from supportlens.plans import drivers, reconciliation
from supportlens.sources import schema_of
from worked_example import ts, worked_tables

D = Decimal


@pytest.fixture(scope="module")
def t(spark):
    return worked_tables(spark)


def test_reconciliation_gives_each_row_one_status(spark, t):
    extra = [
        ("j4", "kx", "t1", "refund", D("1.00"), None, ts(1, 9), "USD"),
        ("j5", "k1", None, "refund", D("2.00"), None, ts(1, 9), "usd"),
        ("j6", "k1", "t2", "refund", None, None, ts(1, 9), None),
        ("j7", "k5", "t1", "refund", D("4.00"), None, ts(1, 9), None),  # the ticket has no trip
        (None, "k1", "t1", "refund", D("3.00"), None, ts(1, 9), "USD"),
        (None, "k1", "t1", "refund", D("5.00"), None, ts(2, 9), "USD"),
    ]
    rows = t.financial_adjustments.unionByName(spark.createDataFrame(extra, schema_of("financial_adjustments")))
    found = {tuple(r)[:3]: tuple(r)[3:] for r in reconciliation.adjustment_reconciliation(t.replace(financial_adjustments=rows)).collect()}
    assert found == {
        ("repeated", "refund", "USD"): (2, D("13.00")),
        ("matched", "refund", "USD"): (3, D("23.00")),
        ("matched", "appeasement_credit", "USD"): (1, D("5.00")),
        ("unknown_ticket", "refund", "USD"): (1, D("1.00")),
        ("unknown_trip", "refund", "usd"): (1, D("2.00")),
        ("trip_mismatch", "refund", None): (2, D("4.00")),
    }
    assert spark.table("unmatched_adjustments").agg(F.sum("copies")).first()[0] == 6


def test_cost_change_drivers(t):
    found = {tuple(r)[:2]: tuple(r)[2:] for r in drivers.av_cost_change_drivers(t, launch=ts(2, 0)).collect()}
    everything = (2, 1, D("9.53"), D("3.00"), D("-6.53"), 100.0)
    assert found == {
        ("city", "Port Alder"): everything,
        ("channel", "phone"): everything,
        ("customer_segment", "Regular"): everything,
        ("issue_type", "pickup_issue"): (2, 0, D("9.53"), D("0.00"), D("-9.53"), pytest.approx(9525 / 65.25)),
        ("issue_type", "cancellation_issue"): (0, 1, D("0.00"), D("3.00"), D("3.00"), pytest.approx(-3000 / 65.25)),
    }


def test_experiment_balance(t):
    found = {r.check_name: tuple(r)[1:] for r in drivers.experiment_balance_check(t).collect()}
    assert len(found) == 6
    assert found["arm_split"] == (2, 1, pytest.approx(1 / 3), 1, pytest.approx(0.5637028616507731))
    assert found["issue_type"] == (2, 1, pytest.approx(0.75), 1, pytest.approx(0.3864762307712327))
    assert found["customer_segment"] == (2, 1, None, 0, None)


def test_experiment_balance_without_assignments(t):
    found = drivers.experiment_balance_check(t.replace(experiment_assignments=t.experiment_assignments.limit(0))).collect()
    assert len(found) == 6 and all((r.control_tickets, r.chi_square, r.p_value) == (0, None, None) for r in found)


def test_rollout_estimate(t):
    same_issue = t.support_tickets.withColumn("issue_type", F.lit("pickup_issue"))
    found = {r.issue_type: tuple(r)[1:] for r in drivers.workflow_rollout_estimate(t.replace(support_tickets=same_issue)).collect()}
    assert len(found) == 4
    # k1 (treated) had a repeat contact within seven days; k6 (control) had none
    assert found["pickup_issue"] == (2, 1, 1, pytest.approx(6.525), 8.0, -100.0, pytest.approx(13.05))
    assert found["cancellation_issue"] == (0, 0, 0, None, None, None, None)
