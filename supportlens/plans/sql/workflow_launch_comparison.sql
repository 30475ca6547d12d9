-- Support KPIs of eligible first AV tickets before and after the workflow launch.
WITH d AS (
  SELECT * FROM financial_adjustments
  QUALIFY row_number() OVER (PARTITION BY adjustment_id ORDER BY created_at NULLS LAST,
    ticket_id NULLS LAST, trip_id NULLS LAST, adjustment_type NULLS LAST, amount NULLS LAST,
    reason NULLS LAST, currency NULLS LAST) = 1
), adj AS (SELECT ticket_id, sum(amount) AS a FROM d GROUP BY ticket_id),
lab AS (
  SELECT e.ticket_id, sum(e.handling_minutes * a.cost_per_hour) AS units
  FROM support_events e JOIN agents a ON a.agent_id = e.agent_id GROUP BY e.ticket_id
), esc AS (
  SELECT ticket_id, max(CASE WHEN escalation_flag THEN 1 ELSE 0 END) AS e FROM support_events GROUP BY ticket_id
), fb AS (
  SELECT ticket_id, count(*) AS n, count(*) FILTER (WHERE csat_score >= 4) AS s
  FROM customer_feedback WHERE csat_score BETWEEN 1 AND 5 GROUP BY ticket_id
), x AS (
  SELECT CASE WHEN s.opened_at < TIMESTAMP '2026-04-01 00:00:00' THEN 'before_launch' ELSE 'after_launch' END AS period,
    coalesce(esc.e, 0) AS e,
    CASE WHEN EXISTS (SELECT 1 FROM support_tickets c WHERE c.parent_ticket_id = s.ticket_id
      AND c.rider_id = s.rider_id AND c.issue_type = s.issue_type
      AND c.opened_at BETWEEN s.resolved_at AND s.resolved_at + INTERVAL 7 DAY) THEN 1 ELSE 0 END AS r,
    CASE WHEN s.resolved_at >= s.opened_at THEN date_diff('microsecond', s.opened_at, s.resolved_at)::HUGEINT END AS us,
    coalesce(fb.n, 0) AS fn, coalesce(fb.s, 0) AS fs,
    coalesce(lab.units, 0) + 60 * coalesce(adj.a, 0) AS c60
  FROM support_tickets s JOIN trips tr ON tr.trip_id = s.trip_id
  LEFT JOIN esc ON esc.ticket_id = s.ticket_id LEFT JOIN fb ON fb.ticket_id = s.ticket_id
  LEFT JOIN lab ON lab.ticket_id = s.ticket_id LEFT JOIN adj ON adj.ticket_id = s.ticket_id
  WHERE tr.ride_type = 'AV' AND s.parent_ticket_id IS NULL
    AND s.issue_type IN ('pickup_issue', 'vehicle_access_issue', 'trip_status_issue', 'cancellation_issue')
)
SELECT period, count(*) AS tickets,
  ((2 * sum(e) * 10000 + count(*)) // (2 * count(*))) / 100.0 AS escalation_rate_pct,
  ((2 * sum(r) * 10000 + count(*)) // (2 * count(*))) / 100.0 AS repeat_contact_rate_pct,
  CASE WHEN count(us) > 0 THEN ((2 * sum(us) + count(us) * 600000) // (2 * count(us) * 600000)) / 100.0 END AS avg_resolution_minutes,
  CASE WHEN sum(fn) > 0 THEN ((2 * sum(fs) * 10000 + sum(fn)) // (2 * sum(fn))) / 100.0 END AS csat_pct,
  CAST(sign(sum(c60)) * ((2 * abs(sum(c60) * 10000)::HUGEINT * 100 + 600000 * count(*)) // (1200000 * count(*))) AS DECIMAL(38,0)) / 100
    AS avg_support_cost
FROM x GROUP BY period
