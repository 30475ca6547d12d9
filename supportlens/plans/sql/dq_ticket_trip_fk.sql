SELECT 'ticket_trip_fk' AS check_name, count(*) AS issue_count FROM support_tickets s
WHERE s.trip_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM trips t WHERE t.trip_id = s.trip_id)
