SELECT 'completed_trip_state' AS check_name, count(*) AS issue_count FROM trips
WHERE trip_status = 'completed' AND (started_at IS NULL OR completed_at IS NULL OR cancelled_at IS NOT NULL)
UNION ALL SELECT 'trip_time_order', count(*) FROM trips
WHERE trip_status = 'completed' AND (started_at < requested_at OR completed_at < started_at)
UNION ALL SELECT 'cancelled_trip_state', count(*) FROM trips
WHERE trip_status = 'cancelled' AND (cancelled_at IS NULL OR completed_at IS NOT NULL)
