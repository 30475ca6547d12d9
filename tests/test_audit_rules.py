"""Each audit rule on rows made up by hand: the rows that break it, its boundaries, and rows with nulls."""

from datetime import datetime, timedelta
from decimal import Decimal

import pytest

from supportlens.plans import quality
from supportlens.sources import schema_of, tables_from_frames
from supportlens.sources.schemas import PRIMARY_KEYS

T = datetime(2026, 4, 1)
H = timedelta(hours=1)
DEFAULTS = {
    "riders": {"rider_id": "r"},
    "agents": {"agent_id": "a"},
    "trips": {
        "trip_id": "av", "ride_type": "AV", "trip_status": "completed", "requested_at": T, "started_at": T, "completed_at": T, "fare_amount": Decimal(20)
    },
    "support_tickets": {"ticket_id": "k", "trip_id": "av", "opened_at": T, "resolved_at": T, "issue_type": "pickup_issue", "initial_agent_id": "a"},
    "support_events": {"event_id": "e", "ticket_id": "k", "event_type": "agent_reply", "agent_id": "a"},
    "financial_adjustments": {"adjustment_id": "j", "ticket_id": "k", "trip_id": "av", "adjustment_type": "refund", "amount": Decimal(20)},
    "customer_feedback": {"feedback_id": "f", "ticket_id": "k", "rider_id": "r", "csat_score": 5},
    "experiment_assignments": {"assignment_id": "x", "ticket_id": "k", "experiment_group": "Control", "assigned_at": T},
}
#: Rows that differ from the defaults, by key.
ROWS = {
    "trips": {
        "not-av": {"ride_type": "Traditional"},
        "no-type": {"ride_type": None},
        "no-start": {"started_at": None},
        "no-end": {"completed_at": None},
        "ended-and-cancelled": {"cancelled_at": T},
        "early-start": {"requested_at": T + H, "completed_at": T + H},
        "early-end": {"started_at": T + H},
        "cancelled": {"trip_status": "cancelled", "started_at": None, "completed_at": None, "cancelled_at": T},
        "cancelled-no-time": {"trip_status": "cancelled", "completed_at": None},
        "cancelled-ended": {"trip_status": "cancelled", "cancelled_at": T},
        "unknown-state": {"trip_status": None, "started_at": None},
        "no-fare": {"fare_amount": None},
    },
    "support_tickets": {
        "no-trip": {"trip_id": None},
        "lost-trip": {"trip_id": "?"},
        "backwards": {"resolved_at": T - timedelta(microseconds=1)},
        "open": {"resolved_at": None},
        "own-parent": {"parent_ticket_id": "own-parent"},
        "child": {"parent_ticket_id": "k"},
        "lost-parent": {"parent_ticket_id": "?"},
        "lost-agent": {"initial_agent_id": "?"},
        "no-agent": {"initial_agent_id": None},
        "payment": {"issue_type": "payment_issue"},
        "no-issue": {"issue_type": None},
        "on-traditional": {"trip_id": "not-av"},
        "on-no-type": {"trip_id": "no-type"},
    },
    "support_events": {
        "orphan": {"ticket_id": "?"},
        "no-ticket": {"ticket_id": None},
        "unknown-agent": {"agent_id": "?"},
        "customer": {"agent_id": None, "event_type": "customer_reply"},
        "agentless": {"agent_id": None},
        "agentless-no-type": {"agent_id": None, "event_type": None},
    },
    "financial_adjustments": {
        "lost-ticket": {"ticket_id": "?"},
        "no-ticket": {"ticket_id": None},
        "lost-trip": {"trip_id": "?"},
        "no-trip": {"trip_id": None},
        "zero": {"amount": Decimal(0)},
        "negative": {"amount": Decimal("-0.01")},
        "no-amount": {"amount": None},
        "too-much": {"amount": Decimal("20.01")},
        "credit": {"amount": Decimal(30), "adjustment_type": "appeasement_credit"},
        "of-no-fare": {"trip_id": "no-fare", "amount": Decimal(30)},
    },
    "customer_feedback": {
        "zero": {"csat_score": 0},
        "one": {"csat_score": 1},
        "six": {"csat_score": 6},
        "none": {"csat_score": None},
        "lost-ticket": {"ticket_id": "?"},
        "no-ticket": {"ticket_id": None},
        "lost-rider": {"rider_id": "?"},
    },
    "experiment_assignments": {
        "lost-ticket": {"ticket_id": "?"},
        "early": {"assigned_at": T - timedelta(microseconds=1)},
        "arm": {"experiment_group": "control"},
        "no-arm": {"experiment_group": None},
        "payment": {"ticket_id": "payment"},
        "no-issue": {"ticket_id": "no-issue"},
        "traditional": {"ticket_id": "on-traditional"},
        "no-type": {"ticket_id": "on-no-type"},
        "no-trip": {"ticket_id": "no-trip"},
        "lost-trip": {"ticket_id": "lost-trip"},
    },
}
#: The keys that each rule must find, worked out from its meaning.
BROKEN = {
    "missing_trip_id": {"no-trip"},
    "ticket_trip_fk": {"lost-trip"},
    "orphan_events": {"orphan"},
    "resolved_before_opened": {"backwards"},
    "invalid_csat": {"zero", "six"},
    "self_parent_tickets": {"own-parent"},
    "repeat_tickets": {"own-parent", "child", "lost-parent"},
    "parent_ticket_fk": {"lost-parent"},
    "completed_trip_state": {"no-start", "no-end", "ended-and-cancelled"},
    "trip_time_order": {"early-start", "early-end"},
    "cancelled_trip_state": {"cancelled-no-time", "cancelled-ended"},
    "feedback_ticket_fk": {"lost-ticket", "no-ticket"},
    "feedback_rider_fk": {"lost-rider"},
    "assignment_ticket_fk": {"lost-ticket"},
    "pre_launch_assignments": {"early"},
    "invalid_arm": {"arm"},
    "ineligible_issue": {"payment"},
    "non_av_assignment": {"traditional"},
    "unverifiable_assignment": {"no-trip", "lost-trip"},
    "adjustment_ticket_fk": {"lost-ticket", "no-ticket"},
    "adjustment_trip_fk": {"lost-trip", "no-trip"},
    "nonpositive_amount": {"zero", "negative"},
    "refund_above_fare": {"too-much"},
    "event_agent_fk": {"unknown-agent"},
    "initial_agent_fk": {"lost-agent", "no-agent"},
    "agentless_non_reply_events": {"agentless", "agentless-no-type"},
}


@pytest.fixture(scope="module")
def t(spark):
    frames = {}
    for table, default in DEFAULTS.items():
        rows = [default, *({**default, PRIMARY_KEYS[table]: key, **change} for key, change in ROWS.get(table, {}).items())]
        frames[table] = spark.createDataFrame([tuple(r.get(c) for c in schema_of(table).fieldNames()) for r in rows], schema_of(table))
    return tables_from_frames(spark, frames)


def test_every_rule_finds_its_rows_and_no_others(t):
    assert set(BROKEN) == set(quality.RULES_BY_NAME)
    found = {name: set() for name in BROKEN}
    for table in ROWS:
        for row in quality.offending_rows(t, table).select("check_name", PRIMARY_KEYS[table]).collect():
            found[row[0]].add(row[1])
    assert found == BROKEN


def test_counts_agree_and_repeats_are_counted(t):
    doubled = t.replace(agents=t.agents.union(t.agents), support_events=t.support_events.union(t.support_events.where("event_id = 'orphan'")))
    counts = {r.check_name: r.issue_count for r in quality.audit_counts(doubled).collect()}
    assert counts.pop("orphan_events") == 2
    surplus = {k.removeprefix("duplicate_keys_"): counts.pop(k) for k in list(counts) if k.startswith("duplicate_keys_")}
    assert {k: n for k, n in surplus.items() if n} == {"agents": 1, "support_events": 1}
    assert counts == {name: len(keys) for name, keys in BROKEN.items() if name != "orphan_events"}
    assert {tuple(r) for r in quality.duplicate_keys(doubled).where("table_name <> 'customer_feedback'").collect()} == {
        ("agents", "agent_id", "a", 2), ("support_events", "event_id", "orphan", 2)
    }


def test_listings_by_value(t):
    assert {tuple(r) for r in quality.arm_split(t).collect()} == {("Control", 9), ("control", 1), (None, 1)}
    assert [tuple(r) for r in quality.adjustment_types(t).collect()] == [("refund", 10), ("appeasement_credit", 1)]
    assert {tuple(r) for r in quality.agentless_events(t).collect()} == {("customer_reply", 1), ("agent_reply", 1), (None, 1)}
