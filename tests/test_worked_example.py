"""Hand-computed results on the worked example."""

from decimal import Decimal

import pytest

from supportlens.plans import cost_kpis, marts, quality, scorecard, support_kpis
from worked_example import worked_tables

D = Decimal


@pytest.fixture(scope="module")
def t(spark):
    return worked_tables(spark)


def one(df):
    rows = df.collect()
    assert len(rows) == 1
    return rows[0]


def by_key(df, key):
    return {r[key]: r for r in df.collect()}


def test_ticket_mart(t):
    m = by_key(marts.mart_ticket_performance(t), "ticket_id")
    expected = {
        # had_repeat, escalated, resolution, handling, labor, refund, appeasement, total, score, satisfied
        "k1": (1, 0, 60.0, D("5.00"), D("1.53"), D("8.00"), D("0.00"), D("9.53"), 5, 1),
        "k2": (0, 0, 30.0, D("4.00"), D("0.00"), D("0.00"), D("0.00"), D("0.00"), 4, 1),
        "k3": (0, 1, 0.0, D("10.00"), D("5.00"), D("12.00"), D("5.00"), D("22.00"), 2, 0),
        "k4": (0, 0, 20.0, D("0.00"), D("0.00"), D("0.00"), D("0.00"), D("0.00"), None, None),
        "k5": (0, 0, None, D("0.00"), D("0.00"), D("0.00"), D("0.00"), D("0.00"), None, None),
        "k6": (0, 0, 45.0, D("6.00"), D("3.00"), D("0.00"), D("0.00"), D("3.00"), None, None),
    }
    cols = [
        "had_repeat_contact", "was_escalated", "resolution_minutes", "total_handling_minutes",
        "agent_labor_cost", "refund_cost", "appeasement_cost", "total_support_cost",
        "csat_score", "csat_satisfied",
    ]
    assert set(m) == set(expected)
    for k, want in expected.items():
        assert tuple(m[k][c] for c in cols) == want, k
    assert m["k5"]["missing_trip_flag"] == 1 and m["k5"]["invalid_resolution_time_flag"] == 1
    assert m["k2"]["is_repeat_ticket"] == 1


def test_contact_rates(t):
    assert one(support_kpis.contact_rate(t))["contacts_per_1000_trips"] == 1250.0
    by_type = by_key(support_kpis.contact_rate_by_ride_type(t), "ride_type")
    assert by_type["AV"]["contacts_per_1000_trips"] == 1500.0
    assert by_type["Traditional"]["contacts_per_1000_trips"] == 1000.0


def test_support_rates(t):
    assert one(support_kpis.repeat_contact_rate(t))["repeat_contact_rate_pct"] == 33.33
    assert one(support_kpis.escalation_rate(t))["escalation_pct_rate"] == 16.67
    assert one(support_kpis.csat_overall(t))["csat_pct"] == 66.67
    assert one(support_kpis.first_contact_resolution(t))["first_contact_resolution_pct"] == 33.33


def test_linked_repeat_rate_by_ride_type(t):
    perf = by_key(support_kpis.performance_by_ride_type(t), "ride_type")
    assert perf["AV"]["repeat_contact_rate_pct"] == 50.0
    assert perf["Traditional"]["repeat_contact_rate_pct"] == 100.0


def test_cost_per_1000_trips_uses_unrounded_costs(t):
    cost = by_key(cost_kpis.cost_per_1000_trips_by_ride_type(t), "ride_type")
    assert cost["AV"]["support_cost_per_1000_trips"] == D("6262.50")
    assert cost["Traditional"]["support_cost_per_1000_trips"] == D("11000.00")


def test_refund_cost_per_ticket(t):
    assert one(cost_kpis.refund_cost_per_ticket(t))["refund_cost_per_ticket"] == D("3.33")


def test_labor_half_cent_rounds_up(t):
    labor = by_key(cost_kpis.labor_cost_per_ticket(t), "ticket_id")
    assert labor["k1"]["agent_labor_cost"] == D("1.53")
    assert "k2" not in labor  # only an unknown agent worked on it


def test_audit_finds_each_planted_case_once(t):
    counts = {r["check_name"]: r["issue_count"] for r in quality.audit_counts(t).collect()}
    for check in [
        "duplicate_keys_financial_adjustments", "missing_trip_id", "orphan_events",
        "resolved_before_opened", "invalid_csat", "refund_above_fare", "event_agent_fk",
        "unverifiable_assignment",
    ]:
        assert counts[check] == 1, check


def test_scorecard_agrees_with_single_kpis(t):
    row = one(scorecard.support_kpi_scorecard(t))
    assert row["contact_rate_per_1000_trips"] == 1250.0
    assert row["repeat_contact_rate_pct"] == 33.33
    assert row["escalation_rate_pct"] == 16.67
    assert row["csat_pct"] == 66.67
    assert row["first_contact_resolution_pct"] == 33.33
    assert row["cost_per_1000_trips"] == 8631.25  # (12.525 + 22) x 1000 / 4 trips
    assert row["refund_cost_per_ticket"] == 3.33


def test_trip_mart_keeps_trips_without_tickets(t):
    trips = by_key(marts.mart_trip_support_performance(t), "trip_id")
    assert set(trips) == {"t1", "t2", "t3", "t4"}
    assert trips["t4"]["support_ticket_count"] == 0 and trips["t4"]["avg_resolution_minutes"] is None
    assert trips["t1"]["total_support_cost"] == D("9.53")
    assert trips["t1"]["avg_csat_score"] == D("5")  # (5 + 4) / 2 = 4.5 rounds half away from zero


def test_experiment_mart_drops_nothing_known(t):
    m = marts.mart_experiment_performance(t).collect()
    assert sorted(r["ticket_id"] for r in m) == ["k1", "k5", "k6"]
