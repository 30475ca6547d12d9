SELECT 'nonpositive_amount' AS check_name, count(*) AS issue_count FROM financial_adjustments WHERE amount <= 0
