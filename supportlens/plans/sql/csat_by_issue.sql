-- Satisfaction per issue type of the responded ticket.
SELECT s.issue_type, count(*) AS survey_responses,
  ((2 * count(*) FILTER (WHERE f.csat_score >= 4) * 10000 + count(*)) // (2 * count(*))) / 100.0 AS csat_pct
FROM customer_feedback f JOIN support_tickets s ON s.ticket_id = f.ticket_id
WHERE f.csat_score BETWEEN 1 AND 5
GROUP BY s.issue_type
