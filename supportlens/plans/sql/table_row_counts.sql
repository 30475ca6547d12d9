-- Rows of each table.
SELECT 'riders' AS table_name, count(*) AS row_count FROM riders
UNION ALL SELECT 'agents', count(*) FROM agents
UNION ALL SELECT 'trips', count(*) FROM trips
UNION ALL SELECT 'support_tickets', count(*) FROM support_tickets
UNION ALL SELECT 'support_events', count(*) FROM support_events
UNION ALL SELECT 'financial_adjustments', count(*) FROM financial_adjustments
UNION ALL SELECT 'customer_feedback', count(*) FROM customer_feedback
UNION ALL SELECT 'experiment_assignments', count(*) FROM experiment_assignments
