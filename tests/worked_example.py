"""A small hand-made support data set whose results are worked out by hand.

All rows are made up for the tests.  Times are in April 2026.  It covers the
boundaries: a repeat opened exactly 7 days after resolution, one opened a
second too late, a zero duration, a negative one, a half-cent of labor
(5 minutes at 18.30 an hour), an unknown agent, an orphan event, a repeated
adjustment and an out-of-range survey score.
"""

from datetime import datetime
from decimal import Decimal

from supportlens.sources import schema_of, tables_from_frames


def ts(day: int, h: int, m: int = 0, s: int = 0) -> datetime:
    return datetime(2026, 4, day, h, m, s)


D = Decimal


def rows():
    agents = [("a1", "General Support", 12, D("18.30"), "x", True), ("a2", "Payments", 30, D("30.00"), "y", True)]
    riders = [("r1", None, "Port Alder", "Regular"), ("r2", None, "Greyhaven", "Frequent")]
    trips = [
        ("t1", "r1", "Port Alder", "AV", ts(1, 9), ts(1, 9, 5), ts(1, 9, 30), None, "completed", D("20.00"), D("5.00")),
        ("t2", "r2", "Greyhaven", "Traditional", ts(2, 8), ts(2, 8, 5), ts(2, 8, 30), None, "completed", D("10.00"), D("3.00")),
        ("t3", "r1", "Port Alder", "AV", ts(3, 7), None, None, ts(3, 7, 10), "cancelled", D("0.00"), None),
        ("t4", "r2", "Greyhaven", "Traditional", ts(4, 7), ts(4, 7, 5), ts(4, 7, 40), None, "completed", D("12.00"), D("4.00")),
    ]
    tickets = [
        ("k1", "t1", "r1", None, ts(1, 10), ts(1, 11), "pickup_issue", "phone", "low", "resolved", "a1"),
        ("k2", "t1", "r1", "k1", ts(8, 11), ts(8, 11, 30), "pickup_issue", "phone", "low", "resolved", "a1"),
        ("k3", "t2", "r2", None, ts(2, 9), ts(2, 9), "payment_issue", "email", "high", "resolved", "a2"),
        ("k4", "t2", "r2", "k3", ts(9, 9, 0, 1), ts(9, 9, 20, 1), "payment_issue", "email", "high", "resolved", "a2"),
        ("k5", None, "r1", None, ts(3, 12), ts(3, 10), "pickup_issue", "in_app_chat", "medium", "resolved", "a1"),
        ("k6", "t3", "r1", None, ts(4, 8), ts(4, 8, 45), "cancellation_issue", "phone", "low", "resolved", "a2"),
    ]
    events = [
        ("e1", "k1", ts(1, 10, 5), "agent_reply", "a1", False, D("5.00")),
        ("e2", "k1", ts(1, 10, 6), "customer_reply", None, False, D("0.00")),
        ("e3", "k2", ts(8, 11, 5), "agent_reply", "a9", False, D("4.00")),
        ("e4", "k3", ts(2, 9), "escalated", "a2", True, D("10.00")),
        ("e5", "k6", ts(4, 8, 5), "agent_reply", "a2", False, D("6.00")),
        ("e6", "kx", ts(5, 8), "escalated", "a1", True, D("30.00")),
    ]
    adjustments = [
        ("j1", "k1", "t1", "refund", D("8.00"), "pickup_issue", ts(1, 12), "USD"),
        ("j1", "k1", "t1", "refund", D("8.00"), "pickup_issue", ts(1, 12), "USD"),
        ("j2", "k3", "t2", "appeasement_credit", D("5.00"), "service_recovery", ts(2, 10), "USD"),
        ("j3", "k3", "t2", "refund", D("12.00"), "payment_issue", ts(2, 10), "USD"),
    ]
    feedback = [
        ("f1", "k1", "r1", 5, ts(1, 13), "positive"),
        ("f2", "k2", "r1", 4, ts(8, 13), "positive"),
        ("f3", "k3", "r2", 2, ts(2, 13), "negative"),
        ("f4", "k6", "r1", 6, ts(4, 13), None),
    ]
    assignments = [
        ("x1", "k1", "guided_resolution_flow", "Treatment", ts(1, 10), True),
        ("x2", "k5", "guided_resolution_flow", "Control", ts(3, 12), True),
        ("x3", "k6", "guided_resolution_flow", "Control", ts(4, 8), True),
    ]
    return {
        "agents": agents, "riders": riders, "trips": trips, "support_tickets": tickets,
        "support_events": events, "financial_adjustments": adjustments,
        "customer_feedback": feedback, "experiment_assignments": assignments,
    }


def worked_tables(spark):
    frames = {name: spark.createDataFrame(data, schema_of(name)) for name, data in rows().items()}
    return tables_from_frames(spark, frames)
