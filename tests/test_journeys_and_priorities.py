"""Ticket steps, returning riders, priorities and avoidable costs, worked out by hand."""

from datetime import datetime
from decimal import Decimal

import pytest

from supportlens.plans import journeys, priorities
from supportlens.sources import schema_of
from worked_example import ts, worked_tables

D = Decimal


@pytest.fixture(scope="module")
def t(spark):
    return worked_tables(spark)


def test_ticket_steps(spark, t):
    extra = [
        ("e7", "k1", ts(1, 10, 9), "agent_reply", "a1", False, None),
        ("e7", "k1", ts(1, 10, 9), "agent_reply", "a1", False, None),  # a copy
        ("ea", "k1", ts(1, 10, 10), "agent_reply", "a1", False, None),
        ("e9", "k2", ts(8, 11, 8), "agent_reply", "a1", False, None),  # same time as e8, but after it
        ("e8", "k2", ts(8, 11, 8), "customer_reply", None, None, None),
    ]
    events = t.support_events.unionAll(spark.createDataFrame(extra, schema_of("support_events")))
    found = {tuple(r)[:3]: tuple(r)[3:] for r in journeys.ticket_flow_transitions(t.replace(support_events=events)).collect()}
    agent, customer = "agent_reply", "customer_reply"
    assert found == {
        ("pickup_issue", agent, customer): (2, pytest.approx(200 / 3), 2.0, 50.0),
        ("pickup_issue", customer, agent): (2, 100.0, 1.5, 37.5),
        ("pickup_issue", agent, agent): (1, pytest.approx(100 / 3), 1.0, 12.5),
    }


def test_riders_who_return(spark, t):
    asked = {"t5": ("r1", datetime(2026, 5, 10, 7)), "t6": ("r9", ts(4, 7)), "t7": ("r9", ts(4, 7)), "t8": ("r9", ts(4, 9))}
    schema = schema_of("trips")
    rows = [tuple({"trip_id": k, "rider_id": r, "ride_type": "AV", "requested_at": at}.get(c) for c in schema.names) for k, (r, at) in asked.items()]
    trips = t.trips.unionAll(spark.createDataFrame(rows, schema))
    found = {tuple(r)[:3]: tuple(r)[3:] for r in journeys.rider_return_after_support(t.replace(trips=trips)).collect()}
    assert found == {
        ("AV", "Regular", "repeated"): (1, 1, 100.0, pytest.approx(46 / 24)),
        ("AV", "Regular", "single"): (1, 0, 0.0, None),  # the next trip comes after 37 days
        ("Traditional", "Frequent", "repeated"): (1, 1, 100.0, pytest.approx(47 / 24)),
        ("Traditional", "Frequent", "none"): (1, 0, 0.0, None),
        ("AV", None, "none"): (3, 2, pytest.approx(200 / 3), pytest.approx(2 / 24)),  # trips at the same time don't follow each other
    }


def test_priorities(t):
    rows = priorities.intervention_priorities(t).collect()
    found = {tuple(r)[:5]: tuple(r)[5:] for r in rows}
    assert len(rows) == len(found) == 7 * 2 + 8 * 3
    assert found["city", "Port Alder", None, None, None] == (2, 3, D("12.53"), D("-4.74"))
    assert found["city", "Greyhaven", None, None, None] == (2, 2, D("22.00"), D("4.74"))
    assert found["issue_type", None, None, None, "pickup_issue"] == (4, 2, D("9.53"), D("0.00"))
    assert found["city,issue_type", "Port Alder", None, None, "pickup_issue"] == (2, 2, D("9.53"), D("4.76"))


def test_avoidable_costs(t):
    found = {(r.ride_type, r.issue_type): tuple(r)[2:] for r in priorities.avoidable_support_costs(t).collect()}
    none = D("0.00")
    assert found == {
        ("AV", "pickup_issue"): (2, D("9.53"), none, none, none, 100.0),
        ("Traditional", "payment_issue"): (2, D("22.00"), none, D("5.00"), D("2.00"), 0.0),
        ("AV", "cancellation_issue"): (1, D("3.00"), none, none, none, None),
    }


def test_empty_tables(t):
    empty = t.replace(**{n: t.table(n).limit(0) for n in ("trips", "support_tickets", "support_events", "financial_adjustments", "customer_feedback")})
    plans = [journeys.ticket_flow_transitions, journeys.rider_return_after_support, priorities.intervention_priorities, priorities.avoidable_support_costs]
    assert [plan(empty).count() for plan in plans] == [0] * 4
