-- Labor per known ticket: sum(minutes x rate) / 60, rounded once.
WITH u AS (
  SELECT e.ticket_id, sum(e.handling_minutes * a.cost_per_hour) AS units
  FROM support_events e JOIN agents a ON a.agent_id = e.agent_id
  WHERE e.ticket_id IN (SELECT ticket_id FROM support_tickets)
  GROUP BY e.ticket_id
)
SELECT ticket_id,
  CAST(sign(units) * ((2 * abs(units * 10000)::HUGEINT * 100 + 600000) // 1200000) AS DECIMAL(38,0)) / 100
    AS agent_labor_cost
FROM u
