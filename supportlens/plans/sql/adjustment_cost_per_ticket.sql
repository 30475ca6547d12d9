-- De-duplicated adjustments of every type per ticket id.
WITH d AS (
  SELECT * FROM financial_adjustments
  QUALIFY row_number() OVER (PARTITION BY adjustment_id ORDER BY created_at NULLS LAST,
    ticket_id NULLS LAST, trip_id NULLS LAST, adjustment_type NULLS LAST, amount NULLS LAST,
    reason NULLS LAST, currency NULLS LAST) = 1
)
SELECT ticket_id, sum(amount) AS adjustment_cost FROM d GROUP BY ticket_id
