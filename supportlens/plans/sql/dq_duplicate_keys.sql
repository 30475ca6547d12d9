-- Key values seen in two or more rows.
SELECT 'riders' AS table_name, 'rider_id' AS key_column, rider_id AS key_value, count(*) AS duplicate_num FROM riders GROUP BY rider_id HAVING count(*) > 1
UNION ALL
SELECT 'agents' AS table_name, 'agent_id' AS key_column, agent_id AS key_value, count(*) AS duplicate_num FROM agents GROUP BY agent_id HAVING count(*) > 1
UNION ALL
SELECT 'trips' AS table_name, 'trip_id' AS key_column, trip_id AS key_value, count(*) AS duplicate_num FROM trips GROUP BY trip_id HAVING count(*) > 1
UNION ALL
SELECT 'support_tickets' AS table_name, 'ticket_id' AS key_column, ticket_id AS key_value, count(*) AS duplicate_num FROM support_tickets GROUP BY ticket_id HAVING count(*) > 1
UNION ALL
SELECT 'support_events' AS table_name, 'event_id' AS key_column, event_id AS key_value, count(*) AS duplicate_num FROM support_events GROUP BY event_id HAVING count(*) > 1
UNION ALL
SELECT 'financial_adjustments' AS table_name, 'adjustment_id' AS key_column, adjustment_id AS key_value, count(*) AS duplicate_num FROM financial_adjustments GROUP BY adjustment_id HAVING count(*) > 1
UNION ALL
SELECT 'customer_feedback' AS table_name, 'feedback_id' AS key_column, feedback_id AS key_value, count(*) AS duplicate_num FROM customer_feedback GROUP BY feedback_id HAVING count(*) > 1
UNION ALL
SELECT 'experiment_assignments' AS table_name, 'assignment_id' AS key_column, assignment_id AS key_value, count(*) AS duplicate_num FROM experiment_assignments GROUP BY assignment_id HAVING count(*) > 1
UNION ALL
SELECT 'customer_feedback' AS table_name, 'ticket_id' AS key_column, ticket_id AS key_value, count(*) AS duplicate_num FROM customer_feedback GROUP BY ticket_id HAVING count(*) > 1
