SELECT 'feedback_ticket_fk' AS check_name, count(*) AS issue_count FROM customer_feedback f
WHERE f.ticket_id IS NULL OR NOT EXISTS (SELECT 1 FROM support_tickets s WHERE s.ticket_id = f.ticket_id)
UNION ALL SELECT 'feedback_rider_fk', count(*) FROM customer_feedback f
WHERE f.rider_id IS NULL OR NOT EXISTS (SELECT 1 FROM riders r WHERE r.rider_id = f.rider_id)
