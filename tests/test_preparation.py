"""Enrolment, weighted draws, re-keying and planted defects."""

import math
from datetime import datetime

import pandas as pd
import pytest
from pyspark.sql import functions as F

from supportlens.plans import preparation
from supportlens.sources import load_tables, schema_of


@pytest.fixture(scope="module")
def t(spark, sf001):
    return load_tables(spark, sf001)


def test_enrolment_matches_brute_force(t):
    got = preparation.assign_experiment(t).toPandas()
    tickets = t.support_tickets.toPandas()
    trips = t.trips.toPandas()
    av = set(trips.loc[trips.ride_type == "AV", "trip_id"])
    want = tickets[
        tickets.parent_ticket_id.isna()
        & (tickets.opened_at >= datetime(2026, 4, 1))
        & tickets.issue_type.isin(preparation.ELIGIBLE_ISSUES)
        & tickets.trip_id.isin(av)
    ]
    assert sorted(got.ticket_id) == sorted(want.ticket_id)
    assert (got.assigned_at.values == want.set_index("ticket_id").loc[got.ticket_id, "opened_at"].values).all()
    assert set(got.experiment_group) <= {"Control", "Treatment"} and got.eligibility_flag.all()
    n, k = len(got), (got.experiment_group == "Treatment").sum()
    assert abs(k - n / 2) <= 4 * math.sqrt(n / 4)


def test_enrolment_does_not_depend_on_partitioning(t):
    shuffled = t.replace(support_tickets=t.support_tickets.repartition(7, "rider_id"))
    a = {r["ticket_id"]: r["experiment_group"] for r in preparation.assign_experiment(t, seed=9).collect()}
    b = {r["ticket_id"]: r["experiment_group"] for r in preparation.assign_experiment(shuffled, seed=9).collect()}
    assert a == b


def test_weighted_draw_laws(t):
    n = 20000
    draws = preparation.weighted_rider_draw(t, seed=3, n=n)
    pdf = draws.toPandas()
    assert len(pdf) == n and sorted(pdf.draw_index) == list(range(1, n + 1))
    riders = t.riders.toPandas()
    weights = riders.customer_segment.map(preparation.SEGMENT_WEIGHTS).fillna(0.0)
    weighted = riders[weights > 0]
    assert set(pdf.rider_id) <= set(weighted.rider_id)
    seg = pdf.merge(riders, on="rider_id").customer_segment.value_counts()
    total = weights.sum()
    for name, w in preparation.SEGMENT_WEIGHTS.items():
        p = w * (riders.customer_segment == name).sum() / total
        assert abs(seg.get(name, 0) / n - p) <= 4 * math.sqrt(p * (1 - p) / n), name
    again = preparation.weighted_rider_draw(
        t.replace(riders=t.riders.repartition(5, "home_city")), seed=3, n=n
    ).toPandas()
    assert pdf.sort_values("draw_index").rider_id.tolist() == again.sort_values("draw_index").rider_id.tolist()


def test_append_and_rekey_matches_sorting_by_hand(spark, sf0001):
    events = load_tables(spark, sf0001).support_events
    even = F.substring("ticket_id", -1, 1).isin("0", "2", "4", "6", "8")
    first = events.where(F.coalesce(even, F.lit(False)))
    second = events.where(~F.coalesce(even, F.lit(False))).drop("escalation_flag")
    got = preparation.append_and_rekey([first, second]).toPandas()

    a = first.toPandas().assign(batch=0)
    b = second.toPandas().assign(batch=1, escalation_flag=None)
    both = pd.concat([a, b], ignore_index=True)
    keys = ["batch", "event_time", "event_id", "ticket_id", "event_type", "agent_id", "escalation_flag", "handling_minutes"]
    both = both.sort_values(keys, na_position="last", kind="mergesort").reset_index(drop=True)
    both["event_id"] = [f"EVT{i:07d}" for i in range(1, len(both) + 1)]
    cols = list(schema_of("support_events").fieldNames())
    assert list(got.columns) == cols
    g = got.sort_values("event_id").reset_index(drop=True)
    w = both[cols]
    assert g.event_id.tolist() == w.event_id.tolist()
    # Rows that tie on every ordering column are copies, so only the multiset matters.
    assert g.drop(columns="event_id").astype(str).equals(w.drop(columns="event_id").astype(str))


def test_planted_defects_are_found_exactly(t):
    rows = preparation.plant_audit_defects(t).collect()
    assert len(rows) == len(preparation.DEFECTS)
    for r in rows:
        assert r["found"] == r["planted"], r["defect"]
