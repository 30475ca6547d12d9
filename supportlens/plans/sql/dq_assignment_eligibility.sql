WITH a AS (
  SELECT s.issue_type, s.trip_id, tr.trip_id AS found_trip, tr.ride_type
  FROM experiment_assignments x JOIN support_tickets s ON s.ticket_id = x.ticket_id
  LEFT JOIN trips tr ON tr.trip_id = s.trip_id
)
SELECT 'ineligible_issue' AS check_name, count(*) FILTER (WHERE issue_type IS NOT NULL AND issue_type NOT IN
  ('pickup_issue', 'vehicle_access_issue', 'trip_status_issue', 'cancellation_issue')) AS issue_count FROM a
UNION ALL SELECT 'non_av_assignment', count(*) FILTER (WHERE found_trip IS NOT NULL AND ride_type IS NOT NULL AND ride_type <> 'AV') FROM a
UNION ALL SELECT 'unverifiable_assignment', count(*) FILTER (WHERE trip_id IS NULL OR found_trip IS NULL) FROM a
