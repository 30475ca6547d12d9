"""The sketch-based summaries stay within their stated error."""

from supportlens.plans import blocks
from supportlens.sources import load_tables


def test_percentiles_are_within_one_percent_of_rank(spark, sf001):
    t = load_tables(spark, sf001)
    got = blocks.approx_resolution_percentiles(t).toPandas()
    tk = t.support_tickets.toPandas()
    ok = (tk.status == "resolved") & (tk.resolved_at >= tk.opened_at)
    tk = tk[ok].assign(m=(tk.resolved_at - tk.opened_at).dt.total_seconds() / 60)
    for _, row in got.iterrows():
        vals = tk.loc[tk.issue_type == row.issue_type, "m"].sort_values().tolist()
        n = len(vals)
        assert row.resolved_tickets == n
        for q, col in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            ranks = [i + 1 for i, v in enumerate(vals) if abs(v - row[col]) < 1e-6]
            assert ranks and min(abs(r / n - q) for r in ranks) <= 0.01 + 1e-12, (row.issue_type, col)


def test_distinct_riders_within_five_percent(spark, sf001):
    t = load_tables(spark, sf001)
    got = blocks.approx_distinct_contacting_riders(t).toPandas()
    tk = t.support_tickets.toPandas().merge(t.trips.select("trip_id", "city", "ride_type").toPandas(), on="trip_id")
    exact = tk.groupby(["city", "ride_type"], dropna=False).agg(n=("ticket_id", "size"), r=("rider_id", "nunique"))
    exact = exact.reset_index()
    merged = got.merge(exact, on=["city", "ride_type"], how="outer")
    assert merged.n.notna().all() and merged.support_tickets.notna().all()
    assert (merged.n == merged.support_tickets).all()
    for _, row in merged.iterrows():
        if row.r < 100:
            assert row.approx_riders == row.r
        else:
            assert abs(row.approx_riders - row.r) <= 0.05 * row.r
