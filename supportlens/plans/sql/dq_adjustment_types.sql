SELECT adjustment_type, count(*) AS row_count FROM financial_adjustments GROUP BY adjustment_type
