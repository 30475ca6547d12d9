-- Window and linked repeat flags per ticket.
SELECT p.ticket_id,
  CASE WHEN EXISTS (
    SELECT 1 FROM support_tickets c
    WHERE c.parent_ticket_id = p.ticket_id AND c.rider_id = p.rider_id
      AND c.issue_type = p.issue_type
      AND c.opened_at BETWEEN p.resolved_at AND p.resolved_at + INTERVAL 7 DAY) THEN 1 ELSE 0 END
    AS had_repeat_window,
  CASE WHEN EXISTS (SELECT 1 FROM support_tickets c WHERE c.parent_ticket_id = p.ticket_id)
    THEN 1 ELSE 0 END AS had_repeat_linked
FROM support_tickets p
