SELECT 'invalid_csat' AS check_name, count(*) AS issue_count FROM customer_feedback
WHERE csat_score IS NOT NULL AND csat_score NOT BETWEEN 1 AND 5
