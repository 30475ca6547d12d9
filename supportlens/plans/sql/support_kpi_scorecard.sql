-- One-row headline scorecard.
WITH d AS (
  SELECT * FROM financial_adjustments
  QUALIFY row_number() OVER (PARTITION BY adjustment_id ORDER BY created_at NULLS LAST,
    ticket_id NULLS LAST, trip_id NULLS LAST, adjustment_type NULLS LAST, amount NULLS LAST,
    reason NULLS LAST, currency NULLS LAST) = 1
), adj AS (
  SELECT ticket_id,
    coalesce(sum(amount) FILTER (WHERE adjustment_type = 'refund'), 0) AS refund,
    coalesce(sum(amount) FILTER (WHERE adjustment_type = 'appeasement_credit'), 0) AS credit,
    coalesce(sum(amount), 0) AS all_types
  FROM d GROUP BY ticket_id
), lab AS (
  SELECT e.ticket_id, sum(e.handling_minutes * a.cost_per_hour) AS units
  FROM support_events e JOIN agents a ON a.agent_id = e.agent_id GROUP BY e.ticket_id
), ev AS (
  SELECT ticket_id, max(CASE WHEN escalation_flag THEN 1 ELSE 0 END) AS esc,
    sum(coalesce(handling_minutes, 0)) AS mins
  FROM support_events GROUP BY ticket_id
), tf AS (
  SELECT s.*, tr.city, tr.ride_type, tr.trip_status, tr.fare_amount, tr.distance_km,
    tr.trip_id IS NOT NULL AS matched,
    coalesce(ev.esc, 0) AS esc, coalesce(ev.mins, 0) AS mins,
    coalesce(lab.units, 0) AS units,
    coalesce(adj.refund, 0) AS refund, coalesce(adj.credit, 0) AS credit,
    coalesce(adj.all_types, 0) AS all_types,
    CASE WHEN s.resolved_at >= s.opened_at THEN date_diff('microsecond', s.opened_at, s.resolved_at)::HUGEINT END AS us,
    EXISTS (SELECT 1 FROM support_tickets c WHERE c.parent_ticket_id = s.ticket_id) AS linked,
    EXISTS (SELECT 1 FROM support_tickets c
      WHERE c.parent_ticket_id = s.ticket_id AND c.rider_id = s.rider_id AND c.issue_type = s.issue_type
        AND c.opened_at BETWEEN s.resolved_at AND s.resolved_at + INTERVAL 7 DAY) AS win
  FROM support_tickets s
  LEFT JOIN trips tr ON tr.trip_id = s.trip_id
  LEFT JOIN ev ON ev.ticket_id = s.ticket_id
  LEFT JOIN lab ON lab.ticket_id = s.ticket_id
  LEFT JOIN adj ON adj.ticket_id = s.ticket_id
), k AS (
  SELECT count(*) AS tickets, count(*) FILTER (WHERE matched) AS contacts,
    count(*) FILTER (WHERE parent_ticket_id IS NULL AND us IS NOT NULL) AS rp,
    count(*) FILTER (WHERE parent_ticket_id IS NULL AND us IS NOT NULL AND win) AS rw,
    sum(esc) AS esc,
    sum(us) FILTER (WHERE status = 'resolved') AS rus, count(us) FILTER (WHERE status = 'resolved') AS rn,
    count(*) FILTER (WHERE parent_ticket_id IS NULL AND us IS NOT NULL AND status = 'resolved') AS fp,
    count(*) FILTER (WHERE parent_ticket_id IS NULL AND us IS NOT NULL AND status = 'resolved' AND esc = 0 AND NOT win) AS fr,
    coalesce(sum(units + 60 * all_types) FILTER (WHERE matched), 0) AS c60
  FROM tf
), n AS (SELECT count(*) AS trips FROM trips),
f AS (SELECT count(*) AS v, count(*) FILTER (WHERE csat_score >= 4) AS s FROM customer_feedback WHERE csat_score BETWEEN 1 AND 5),
r AS (SELECT sum(amount) AS refunds FROM d WHERE adjustment_type = 'refund')
SELECT
  CASE WHEN trips > 0 THEN ((2 * contacts * 100000 + trips) // (2 * trips)) / 100.0 END AS contact_rate_per_1000_trips,
  CASE WHEN (rp) > 0 THEN ((2 * (rw) * 10000 + (rp)) // (2 * (rp))) / 100.0 END AS repeat_contact_rate_pct,
  CASE WHEN (tickets) > 0 THEN ((2 * (esc) * 10000 + (tickets)) // (2 * (tickets))) / 100.0 END AS escalation_rate_pct,
  CASE WHEN rn > 0 THEN ((2 * rus + rn * 600000) // (2 * rn * 600000)) / 100.0 END AS avg_resolution_minutes,
  CASE WHEN (v) > 0 THEN ((2 * (s) * 10000 + (v)) // (2 * (v))) / 100.0 END AS csat_pct,
  CASE WHEN (fp) > 0 THEN ((2 * (fr) * 10000 + (fp)) // (2 * (fp))) / 100.0 END AS first_contact_resolution_pct,
  CASE WHEN trips > 0 THEN CAST(CAST(sign(c60 * 1000) * ((2 * abs((c60 * 1000) * 10000)::HUGEINT * 100 + 600000 * (trips)) // (1200000 * (trips))) AS DECIMAL(38,0)) / 100 AS DOUBLE) END AS cost_per_1000_trips,
  CASE WHEN tickets > 0 THEN CAST(sign(refunds) * ((2 * abs(refunds * 100)::HUGEINT + tickets) // (2 * tickets)) AS DOUBLE) / 100 END AS refund_cost_per_ticket
FROM k, n, f, r
