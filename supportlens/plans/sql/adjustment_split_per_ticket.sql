-- Refund, appeasement credit and their sum per ticket id after de-duplication.
WITH d AS (
  SELECT * FROM financial_adjustments
  QUALIFY row_number() OVER (PARTITION BY adjustment_id ORDER BY created_at NULLS LAST,
    ticket_id NULLS LAST, trip_id NULLS LAST, adjustment_type NULLS LAST, amount NULLS LAST,
    reason NULLS LAST, currency NULLS LAST) = 1
)
SELECT ticket_id,
  coalesce(sum(amount) FILTER (WHERE adjustment_type = 'refund'), 0) AS refund_cost,
  coalesce(sum(amount) FILTER (WHERE adjustment_type = 'appeasement_credit'), 0) AS appeasement_cost,
  coalesce(sum(amount) FILTER (WHERE adjustment_type IN ('refund', 'appeasement_credit')), 0)
    AS total_adjustment_cost
FROM d GROUP BY ticket_id
