-- One row per adjustment id: earliest created, ties by the other columns, nulls last.
SELECT * FROM financial_adjustments
QUALIFY row_number() OVER (PARTITION BY adjustment_id ORDER BY created_at NULLS LAST,
  ticket_id NULLS LAST, trip_id NULLS LAST, adjustment_type NULLS LAST, amount NULLS LAST,
  reason NULLS LAST, currency NULLS LAST) = 1
