-- Contacts per 1,000 trips for each ride type, trips without tickets included.
WITH per_trip AS (
  SELECT tr.trip_id, tr.ride_type,
    (SELECT count(*) FROM support_tickets s WHERE s.trip_id = tr.trip_id) AS k
  FROM trips tr
)
SELECT ride_type, sum(k)::BIGINT AS support_contacts, count(DISTINCT trip_id) AS trips,
  ((2 * sum(k) * 100000 + count(DISTINCT trip_id)) // (2 * count(DISTINCT trip_id))) / 100.0
    AS contacts_per_1000_trips
FROM per_trip GROUP BY ride_type
