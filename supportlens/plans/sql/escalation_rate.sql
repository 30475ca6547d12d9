-- Share of all tickets with an escalation-flagged event.
WITH t AS (
  SELECT s.ticket_id,
    EXISTS (SELECT 1 FROM support_events e WHERE e.ticket_id = s.ticket_id AND e.escalation_flag) AS esc
  FROM support_tickets s
)
SELECT count(*) AS support_tickets, count(*) FILTER (WHERE esc) AS escalated_tickets,
  CASE WHEN count(*) > 0 THEN ((2 * count(*) FILTER (WHERE esc) * 10000 + count(*)) // (2 * count(*))) / 100.0 END
    AS escalation_pct_rate
FROM t
