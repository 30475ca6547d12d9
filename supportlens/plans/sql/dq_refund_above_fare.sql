SELECT 'refund_above_fare' AS check_name, count(*) AS issue_count
FROM financial_adjustments f JOIN trips t ON t.trip_id = f.trip_id
WHERE f.adjustment_type = 'refund' AND f.amount > t.fare_amount
