SELECT 'orphan_events' AS check_name, count(*) AS issue_count FROM support_events e
WHERE e.ticket_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM support_tickets s WHERE s.ticket_id = e.ticket_id)
