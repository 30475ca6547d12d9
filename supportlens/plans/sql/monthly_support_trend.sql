-- Per request month and ride type: trips, contacts, cost and rates per 1,000 trips.
WITH d AS (
  SELECT * FROM financial_adjustments
  QUALIFY row_number() OVER (PARTITION BY adjustment_id ORDER BY created_at NULLS LAST,
    ticket_id NULLS LAST, trip_id NULLS LAST, adjustment_type NULLS LAST, amount NULLS LAST,
    reason NULLS LAST, currency NULLS LAST) = 1
), adj AS (SELECT ticket_id, sum(amount) AS a FROM d GROUP BY ticket_id),
lab AS (
  SELECT e.ticket_id, sum(e.handling_minutes * a.cost_per_hour) AS units
  FROM support_events e JOIN agents a ON a.agent_id = e.agent_id GROUP BY e.ticket_id
), tk AS (
  SELECT s.trip_id, count(*) AS k, sum(coalesce(lab.units, 0) + 60 * coalesce(adj.a, 0)) AS c60
  FROM support_tickets s LEFT JOIN lab ON lab.ticket_id = s.ticket_id LEFT JOIN adj ON adj.ticket_id = s.ticket_id
  WHERE s.trip_id IS NOT NULL GROUP BY s.trip_id
), g AS (
  SELECT strftime(tr.requested_at, '%Y-%m') AS month, tr.ride_type, count(*) AS trips,
    coalesce(sum(tk.k), 0) AS contacts, coalesce(sum(tk.c60), 0) AS c60
  FROM trips tr LEFT JOIN tk ON tk.trip_id = tr.trip_id GROUP BY 1, 2
)
SELECT month, ride_type, trips, contacts::BIGINT AS support_contacts,
  ((2 * contacts * 100000 + trips) // (2 * trips)) / 100.0 AS contacts_per_1000_trips,
  CAST(sign(c60) * ((2 * abs(c60 * 10000)::HUGEINT * 100 + 600000) // 1200000) AS DECIMAL(38,0)) / 100 AS total_support_cost,
  CAST(sign(c60) * ((2 * abs(c60 * 1000 * 10000)::HUGEINT * 100 + 600000 * trips) // (1200000 * trips)) AS DECIMAL(38,0)) / 100
    AS support_cost_per_1000_trips
FROM g
