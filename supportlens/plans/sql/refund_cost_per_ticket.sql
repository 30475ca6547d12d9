-- All de-duplicated refunds divided by all tickets.
WITH d AS (
  SELECT * FROM financial_adjustments
  QUALIFY row_number() OVER (PARTITION BY adjustment_id ORDER BY created_at NULLS LAST,
    ticket_id NULLS LAST, trip_id NULLS LAST, adjustment_type NULLS LAST, amount NULLS LAST,
    reason NULLS LAST, currency NULLS LAST) = 1
), r AS (SELECT sum(amount) AS total FROM d WHERE adjustment_type = 'refund'),
n AS (SELECT count(*) AS k FROM support_tickets)
SELECT r.total AS total_refund_cost, n.k AS support_tickets,
  CAST(sign(r.total) * ((2 * abs(r.total * 100)::HUGEINT + n.k) // (2 * n.k)) AS DECIMAL(38,0)) / 100
    AS refund_cost_per_ticket
FROM r, n WHERE n.k > 0
