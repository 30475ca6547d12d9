SELECT 'self_parent_tickets' AS check_name, count(*) AS issue_count FROM support_tickets WHERE parent_ticket_id = ticket_id
UNION ALL SELECT 'repeat_tickets', count(*) FROM support_tickets WHERE parent_ticket_id IS NOT NULL
UNION ALL SELECT 'parent_ticket_fk', count(*) FROM support_tickets c WHERE c.parent_ticket_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM support_tickets p WHERE p.ticket_id = c.parent_ticket_id)
