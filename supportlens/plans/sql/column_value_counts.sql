-- Rows per non-null value of the categorical columns, with the share of the column.
WITH v AS (
  SELECT 'trips' AS table_name, 'city' AS column_name, CAST(city AS VARCHAR) AS value, count(*) AS value_count FROM trips WHERE city IS NOT NULL GROUP BY city
  UNION ALL
  SELECT 'trips' AS table_name, 'ride_type' AS column_name, CAST(ride_type AS VARCHAR) AS value, count(*) AS value_count FROM trips WHERE ride_type IS NOT NULL GROUP BY ride_type
  UNION ALL
  SELECT 'trips' AS table_name, 'trip_status' AS column_name, CAST(trip_status AS VARCHAR) AS value, count(*) AS value_count FROM trips WHERE trip_status IS NOT NULL GROUP BY trip_status
  UNION ALL
  SELECT 'support_tickets' AS table_name, 'issue_type' AS column_name, CAST(issue_type AS VARCHAR) AS value, count(*) AS value_count FROM support_tickets WHERE issue_type IS NOT NULL GROUP BY issue_type
  UNION ALL
  SELECT 'support_tickets' AS table_name, 'channel' AS column_name, CAST(channel AS VARCHAR) AS value, count(*) AS value_count FROM support_tickets WHERE channel IS NOT NULL GROUP BY channel
  UNION ALL
  SELECT 'support_tickets' AS table_name, 'priority' AS column_name, CAST(priority AS VARCHAR) AS value, count(*) AS value_count FROM support_tickets WHERE priority IS NOT NULL GROUP BY priority
  UNION ALL
  SELECT 'support_tickets' AS table_name, 'status' AS column_name, CAST(status AS VARCHAR) AS value, count(*) AS value_count FROM support_tickets WHERE status IS NOT NULL GROUP BY status
  UNION ALL
  SELECT 'support_events' AS table_name, 'event_type' AS column_name, CAST(event_type AS VARCHAR) AS value, count(*) AS value_count FROM support_events WHERE event_type IS NOT NULL GROUP BY event_type
  UNION ALL
  SELECT 'financial_adjustments' AS table_name, 'adjustment_type' AS column_name, CAST(adjustment_type AS VARCHAR) AS value, count(*) AS value_count FROM financial_adjustments WHERE adjustment_type IS NOT NULL GROUP BY adjustment_type
  UNION ALL
  SELECT 'financial_adjustments' AS table_name, 'currency' AS column_name, CAST(currency AS VARCHAR) AS value, count(*) AS value_count FROM financial_adjustments WHERE currency IS NOT NULL GROUP BY currency
  UNION ALL
  SELECT 'customer_feedback' AS table_name, 'csat_score' AS column_name, CAST(csat_score AS VARCHAR) AS value, count(*) AS value_count FROM customer_feedback WHERE csat_score IS NOT NULL GROUP BY csat_score
  UNION ALL
  SELECT 'customer_feedback' AS table_name, 'feedback_category' AS column_name, CAST(feedback_category AS VARCHAR) AS value, count(*) AS value_count FROM customer_feedback WHERE feedback_category IS NOT NULL GROUP BY feedback_category
  UNION ALL
  SELECT 'experiment_assignments' AS table_name, 'experiment_name' AS column_name, CAST(experiment_name AS VARCHAR) AS value, count(*) AS value_count FROM experiment_assignments WHERE experiment_name IS NOT NULL GROUP BY experiment_name
  UNION ALL
  SELECT 'experiment_assignments' AS table_name, 'experiment_group' AS column_name, CAST(experiment_group AS VARCHAR) AS value, count(*) AS value_count FROM experiment_assignments WHERE experiment_group IS NOT NULL GROUP BY experiment_group
)
SELECT table_name, column_name, value, value_count,
  ((2 * value_count * 10000 + sum(value_count) OVER w) // (2 * sum(value_count) OVER w)) / 100.0 AS value_pct
FROM v WINDOW w AS (PARTITION BY table_name, column_name)
