-- Every audit check's issue count, duplicate-key surpluses included.
SELECT * FROM (
SELECT 'duplicate_keys_riders' AS check_name, count(*) - count(DISTINCT rider_id) AS issue_count FROM riders
UNION ALL
SELECT 'duplicate_keys_agents' AS check_name, count(*) - count(DISTINCT agent_id) AS issue_count FROM agents
UNION ALL
SELECT 'duplicate_keys_trips' AS check_name, count(*) - count(DISTINCT trip_id) AS issue_count FROM trips
UNION ALL
SELECT 'duplicate_keys_support_tickets' AS check_name, count(*) - count(DISTINCT ticket_id) AS issue_count FROM support_tickets
UNION ALL
SELECT 'duplicate_keys_support_events' AS check_name, count(*) - count(DISTINCT event_id) AS issue_count FROM support_events
UNION ALL
SELECT 'duplicate_keys_financial_adjustments' AS check_name, count(*) - count(DISTINCT adjustment_id) AS issue_count FROM financial_adjustments
UNION ALL
SELECT 'duplicate_keys_customer_feedback' AS check_name, count(*) - count(DISTINCT feedback_id) AS issue_count FROM customer_feedback
UNION ALL
SELECT 'duplicate_keys_experiment_assignments' AS check_name, count(*) - count(DISTINCT assignment_id) AS issue_count FROM experiment_assignments
)
UNION ALL
SELECT * FROM (
SELECT 'missing_trip_id' AS check_name, count(*) AS issue_count FROM support_tickets WHERE trip_id IS NULL
)
UNION ALL
SELECT * FROM (
SELECT 'ticket_trip_fk' AS check_name, count(*) AS issue_count FROM support_tickets s
WHERE s.trip_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM trips t WHERE t.trip_id = s.trip_id)
)
UNION ALL
SELECT * FROM (
SELECT 'orphan_events' AS check_name, count(*) AS issue_count FROM support_events e
WHERE e.ticket_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM support_tickets s WHERE s.ticket_id = e.ticket_id)
)
UNION ALL
SELECT * FROM (
SELECT 'resolved_before_opened' AS check_name, count(*) AS issue_count FROM support_tickets WHERE resolved_at < opened_at
)
UNION ALL
SELECT * FROM (
SELECT 'invalid_csat' AS check_name, count(*) AS issue_count FROM customer_feedback
WHERE csat_score IS NOT NULL AND csat_score NOT BETWEEN 1 AND 5
)
UNION ALL
SELECT * FROM (
SELECT 'self_parent_tickets' AS check_name, count(*) AS issue_count FROM support_tickets WHERE parent_ticket_id = ticket_id
UNION ALL SELECT 'repeat_tickets', count(*) FROM support_tickets WHERE parent_ticket_id IS NOT NULL
UNION ALL SELECT 'parent_ticket_fk', count(*) FROM support_tickets c WHERE c.parent_ticket_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM support_tickets p WHERE p.ticket_id = c.parent_ticket_id)
)
UNION ALL
SELECT * FROM (
SELECT 'completed_trip_state' AS check_name, count(*) AS issue_count FROM trips
WHERE trip_status = 'completed' AND (started_at IS NULL OR completed_at IS NULL OR cancelled_at IS NOT NULL)
UNION ALL SELECT 'trip_time_order', count(*) FROM trips
WHERE trip_status = 'completed' AND (started_at < requested_at OR completed_at < started_at)
UNION ALL SELECT 'cancelled_trip_state', count(*) FROM trips
WHERE trip_status = 'cancelled' AND (cancelled_at IS NULL OR completed_at IS NOT NULL)
)
UNION ALL
SELECT * FROM (
SELECT 'feedback_ticket_fk' AS check_name, count(*) AS issue_count FROM customer_feedback f
WHERE f.ticket_id IS NULL OR NOT EXISTS (SELECT 1 FROM support_tickets s WHERE s.ticket_id = f.ticket_id)
UNION ALL SELECT 'feedback_rider_fk', count(*) FROM customer_feedback f
WHERE f.rider_id IS NULL OR NOT EXISTS (SELECT 1 FROM riders r WHERE r.rider_id = f.rider_id)
)
UNION ALL
SELECT * FROM (
SELECT 'assignment_ticket_fk' AS check_name, count(*) AS issue_count FROM experiment_assignments a
WHERE a.ticket_id IS NULL OR NOT EXISTS (SELECT 1 FROM support_tickets s WHERE s.ticket_id = a.ticket_id)
UNION ALL SELECT 'pre_launch_assignments', count(*) FROM experiment_assignments WHERE assigned_at < TIMESTAMP '2026-04-01 00:00:00'
UNION ALL SELECT 'invalid_arm', count(*) FROM experiment_assignments
WHERE experiment_group IS NOT NULL AND experiment_group NOT IN ('Control', 'Treatment')
)
UNION ALL
SELECT * FROM (
WITH a AS (
  SELECT s.issue_type, s.trip_id, tr.trip_id AS found_trip, tr.ride_type
  FROM experiment_assignments x JOIN support_tickets s ON s.ticket_id = x.ticket_id
  LEFT JOIN trips tr ON tr.trip_id = s.trip_id
)
SELECT 'ineligible_issue' AS check_name, count(*) FILTER (WHERE issue_type IS NOT NULL AND issue_type NOT IN
  ('pickup_issue', 'vehicle_access_issue', 'trip_status_issue', 'cancellation_issue')) AS issue_count FROM a
UNION ALL SELECT 'non_av_assignment', count(*) FILTER (WHERE found_trip IS NOT NULL AND ride_type IS NOT NULL AND ride_type <> 'AV') FROM a
UNION ALL SELECT 'unverifiable_assignment', count(*) FILTER (WHERE trip_id IS NULL OR found_trip IS NULL) FROM a
)
UNION ALL
SELECT * FROM (
SELECT 'adjustment_ticket_fk' AS check_name, count(*) AS issue_count FROM financial_adjustments f
WHERE f.ticket_id IS NULL OR NOT EXISTS (SELECT 1 FROM support_tickets s WHERE s.ticket_id = f.ticket_id)
UNION ALL SELECT 'adjustment_trip_fk', count(*) FROM financial_adjustments f
WHERE f.trip_id IS NULL OR NOT EXISTS (SELECT 1 FROM trips t WHERE t.trip_id = f.trip_id)
)
UNION ALL
SELECT * FROM (
SELECT 'nonpositive_amount' AS check_name, count(*) AS issue_count FROM financial_adjustments WHERE amount <= 0
)
UNION ALL
SELECT * FROM (
SELECT 'refund_above_fare' AS check_name, count(*) AS issue_count
FROM financial_adjustments f JOIN trips t ON t.trip_id = f.trip_id
WHERE f.adjustment_type = 'refund' AND f.amount > t.fare_amount
)
UNION ALL
SELECT * FROM (
SELECT 'event_agent_fk' AS check_name, count(*) AS issue_count FROM support_events e
WHERE e.agent_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM agents a WHERE a.agent_id = e.agent_id)
UNION ALL SELECT 'initial_agent_fk', count(*) FROM support_tickets s
WHERE s.initial_agent_id IS NULL OR NOT EXISTS (SELECT 1 FROM agents a WHERE a.agent_id = s.initial_agent_id)
)
UNION ALL
SELECT 'agentless_non_reply_events', count(*) FROM support_events
WHERE agent_id IS NULL AND (event_type IS NULL OR event_type <> 'customer_reply')
