-- Surplus rows per primary key.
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
