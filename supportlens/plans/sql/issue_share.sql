-- Each issue's percent of its ride type's matched tickets.
WITH c AS (
  SELECT tr.ride_type, s.issue_type, count(*) AS k
  FROM support_tickets s JOIN trips tr ON tr.trip_id = s.trip_id
  WHERE tr.ride_type IS NOT NULL GROUP BY tr.ride_type, s.issue_type
), t AS (SELECT ride_type, sum(k) AS total FROM c GROUP BY ride_type)
SELECT c.ride_type, c.issue_type, c.k AS support_tickets, t.total::BIGINT AS total_support_tickets,
  ((2 * c.k * 10000 + t.total) // (2 * t.total)) / 100.0 AS pct_of_ride_type_tickets
FROM c JOIN t ON t.ride_type = c.ride_type
