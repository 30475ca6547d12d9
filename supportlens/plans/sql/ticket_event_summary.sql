-- Handling minutes and escalation per ticket.
SELECT s.ticket_id, coalesce(sum(coalesce(e.handling_minutes, 0)), 0) AS total_handling_minutes,
  CASE WHEN bool_or(coalesce(e.escalation_flag, false)) THEN 1 ELSE 0 END AS was_escalated
FROM support_tickets s LEFT JOIN support_events e ON e.ticket_id = s.ticket_id
GROUP BY s.ticket_id
