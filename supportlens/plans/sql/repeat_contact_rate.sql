-- First tickets with a same-rider, same-issue repeat within 7 days of resolution.
WITH pop AS (
  SELECT p.ticket_id,
    EXISTS (SELECT 1 FROM support_tickets c
      WHERE c.parent_ticket_id = p.ticket_id AND c.rider_id = p.rider_id
        AND c.issue_type = p.issue_type
        AND c.opened_at BETWEEN p.resolved_at AND p.resolved_at + INTERVAL 7 DAY) AS rep
  FROM support_tickets p
  WHERE p.parent_ticket_id IS NULL AND p.resolved_at >= p.opened_at
)
SELECT count(*) AS eligible_primary_tickets, count(*) FILTER (WHERE rep) AS tickets_with_repeat_contacts,
  CASE WHEN count(*) > 0 THEN ((2 * count(*) FILTER (WHERE rep) * 10000 + count(*)) // (2 * count(*))) / 100.0 END
    AS repeat_contact_rate_pct
FROM pop
