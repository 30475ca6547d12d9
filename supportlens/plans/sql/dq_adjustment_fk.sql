SELECT 'adjustment_ticket_fk' AS check_name, count(*) AS issue_count FROM financial_adjustments f
WHERE f.ticket_id IS NULL OR NOT EXISTS (SELECT 1 FROM support_tickets s WHERE s.ticket_id = f.ticket_id)
UNION ALL SELECT 'adjustment_trip_fk', count(*) FROM financial_adjustments f
WHERE f.trip_id IS NULL OR NOT EXISTS (SELECT 1 FROM trips t WHERE t.trip_id = f.trip_id)
