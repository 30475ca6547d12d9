SELECT 'missing_trip_id' AS check_name, count(*) AS issue_count FROM support_tickets WHERE trip_id IS NULL
