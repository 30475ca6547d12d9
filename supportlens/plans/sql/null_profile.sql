-- Null count and percent of every column of every table.
SELECT 'riders' AS table_name, column_name, null_count::BIGINT AS null_count,
  CASE WHEN n > 0 THEN ((2 * null_count * 10000 + n) // (2 * n)) / 100.0 END AS null_pct
FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM riders) ON COLUMNS(*) INTO NAME column_name VALUE null_count),
  (SELECT count(*) AS n FROM riders)
UNION ALL
SELECT 'agents' AS table_name, column_name, null_count::BIGINT AS null_count,
  CASE WHEN n > 0 THEN ((2 * null_count * 10000 + n) // (2 * n)) / 100.0 END AS null_pct
FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM agents) ON COLUMNS(*) INTO NAME column_name VALUE null_count),
  (SELECT count(*) AS n FROM agents)
UNION ALL
SELECT 'trips' AS table_name, column_name, null_count::BIGINT AS null_count,
  CASE WHEN n > 0 THEN ((2 * null_count * 10000 + n) // (2 * n)) / 100.0 END AS null_pct
FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM trips) ON COLUMNS(*) INTO NAME column_name VALUE null_count),
  (SELECT count(*) AS n FROM trips)
UNION ALL
SELECT 'support_tickets' AS table_name, column_name, null_count::BIGINT AS null_count,
  CASE WHEN n > 0 THEN ((2 * null_count * 10000 + n) // (2 * n)) / 100.0 END AS null_pct
FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM support_tickets) ON COLUMNS(*) INTO NAME column_name VALUE null_count),
  (SELECT count(*) AS n FROM support_tickets)
UNION ALL
SELECT 'support_events' AS table_name, column_name, null_count::BIGINT AS null_count,
  CASE WHEN n > 0 THEN ((2 * null_count * 10000 + n) // (2 * n)) / 100.0 END AS null_pct
FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM support_events) ON COLUMNS(*) INTO NAME column_name VALUE null_count),
  (SELECT count(*) AS n FROM support_events)
UNION ALL
SELECT 'financial_adjustments' AS table_name, column_name, null_count::BIGINT AS null_count,
  CASE WHEN n > 0 THEN ((2 * null_count * 10000 + n) // (2 * n)) / 100.0 END AS null_pct
FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM financial_adjustments) ON COLUMNS(*) INTO NAME column_name VALUE null_count),
  (SELECT count(*) AS n FROM financial_adjustments)
UNION ALL
SELECT 'customer_feedback' AS table_name, column_name, null_count::BIGINT AS null_count,
  CASE WHEN n > 0 THEN ((2 * null_count * 10000 + n) // (2 * n)) / 100.0 END AS null_pct
FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM customer_feedback) ON COLUMNS(*) INTO NAME column_name VALUE null_count),
  (SELECT count(*) AS n FROM customer_feedback)
UNION ALL
SELECT 'experiment_assignments' AS table_name, column_name, null_count::BIGINT AS null_count,
  CASE WHEN n > 0 THEN ((2 * null_count * 10000 + n) // (2 * n)) / 100.0 END AS null_pct
FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM experiment_assignments) ON COLUMNS(*) INTO NAME column_name VALUE null_count),
  (SELECT count(*) AS n FROM experiment_assignments)
