-- Per issue on AV trips: volume, escalation, linked repeats, resolution and cost.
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
)
SELECT issue_type, count(*) AS support_tickets,
  CASE WHEN (count(*)) > 0 THEN ((2 * (sum(esc)) * 10000 + (count(*))) // (2 * (count(*)))) / 100.0 END AS escalation_rate_pct,
  CASE WHEN (count(*) FILTER (WHERE parent_ticket_id IS NULL)) > 0 THEN ((2 * (count(*) FILTER (WHERE parent_ticket_id IS NULL AND linked)) * 10000 + (count(*) FILTER (WHERE parent_ticket_id IS NULL))) // (2 * (count(*) FILTER (WHERE parent_ticket_id IS NULL)))) / 100.0 END AS repeat_contact_rate_pct,
  CASE WHEN count(us) > 0 THEN ((2 * sum(us) + count(us) * 600000) // (2 * count(us) * 600000)) / 100.0 END AS avg_resolution_minutes,
  CAST(sign(sum(units + 60 * all_types)) * ((2 * abs((sum(units + 60 * all_types)) * 10000)::HUGEINT * 100 + 600000 * (1)) // (1200000 * (1))) AS DECIMAL(38,0)) / 100 AS total_support_cost,
  CAST(sign(sum(units + 60 * all_types)) * ((2 * abs((sum(units + 60 * all_types)) * 10000)::HUGEINT * 100 + 600000 * (count(*))) // (1200000 * (count(*)))) AS DECIMAL(38,0)) / 100 AS avg_support_per_ticket
FROM tf WHERE matched AND ride_type = 'AV' GROUP BY issue_type
