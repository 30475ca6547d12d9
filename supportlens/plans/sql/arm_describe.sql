-- Descriptive statistics per metric and arm, with treatment minus control differences.
WITH x AS (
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
), m AS (
SELECT tf.ticket_id, trip_id, tf.rider_id, parent_ticket_id, issue_type, channel, status, initial_agent_id,
  opened_at, resolved_at, priority, city, ride_type, trip_status, fare_amount, distance_km,
  CASE WHEN parent_ticket_id IS NOT NULL THEN 1 ELSE 0 END AS is_repeat_ticket,
  CASE WHEN win THEN 1 ELSE 0 END AS had_repeat_contact,
  esc AS was_escalated, us / 60000000.0 AS resolution_minutes, mins AS total_handling_minutes,
  CAST(sign(units) * ((2 * abs((units) * 10000)::HUGEINT * 100 + 600000 * (1)) // (1200000 * (1))) AS DECIMAL(38,0)) / 100 AS agent_labor_cost, refund AS refund_cost, credit AS appeasement_cost,
  CAST(sign(units + 60 * (refund + credit)) * ((2 * abs((units + 60 * (refund + credit)) * 10000)::HUGEINT * 100 + 600000 * (1)) // (1200000 * (1))) AS DECIMAL(38,0)) / 100 AS total_support_cost,
  CASE WHEN f.csat_score BETWEEN 1 AND 5 THEN f.csat_score END AS csat_score,
  CASE WHEN f.csat_score BETWEEN 4 AND 5 THEN 1 WHEN f.csat_score BETWEEN 1 AND 3 THEN 0 END AS csat_satisfied,
  CASE WHEN trip_id IS NULL THEN 1 ELSE 0 END AS missing_trip_flag,
  CASE WHEN resolved_at < opened_at THEN 1 ELSE 0 END AS invalid_resolution_time_flag
FROM tf LEFT JOIN customer_feedback f ON f.ticket_id = tf.ticket_id
)
SELECT a.assignment_id, a.ticket_id, a.experiment_name, a.experiment_group, a.assigned_at,
  m.trip_id, m.rider_id, m.city, m.ride_type, m.issue_type, m.channel, m.priority, m.was_escalated,
  m.had_repeat_contact, m.resolution_minutes, m.total_handling_minutes, m.agent_labor_cost, m.refund_cost,
  m.appeasement_cost, m.total_support_cost, m.csat_score, m.csat_satisfied, m.missing_trip_flag,
  m.invalid_resolution_time_flag
FROM experiment_assignments a JOIN m ON m.ticket_id = a.ticket_id
), l AS (
  SELECT experiment_group AS g, 'resolution_minutes' AS metric, resolution_minutes AS v FROM x
  UNION ALL SELECT experiment_group, 'total_handling_minutes', CAST(total_handling_minutes AS DOUBLE) FROM x
  UNION ALL SELECT experiment_group, 'total_support_cost', CAST(total_support_cost AS DOUBLE) FROM x
), s AS (
  SELECT metric, g AS experiment_group, count(*) AS count, avg(v) AS mean, stddev_samp(v) AS std,
    min(v) AS min, quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS median,
    quantile_cont(v, 0.75) AS q75, max(v) AS max
  FROM l WHERE v IS NOT NULL AND g IN ('Control', 'Treatment') GROUP BY metric, g
)
SELECT s.*,
  max(mean) FILTER (WHERE experiment_group = 'Treatment') OVER w - max(mean) FILTER (WHERE experiment_group = 'Control') OVER w AS mean_diff,
  max(median) FILTER (WHERE experiment_group = 'Treatment') OVER w - max(median) FILTER (WHERE experiment_group = 'Control') OVER w AS median_diff
FROM s WINDOW w AS (PARTITION BY metric)
