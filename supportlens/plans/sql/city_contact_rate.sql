-- Contacts per 1,000 trips per city and ride type.
WITH per_trip AS (
  SELECT tr.trip_id, tr.city, tr.ride_type,
    (SELECT count(*) FROM support_tickets s WHERE s.trip_id = tr.trip_id) AS k
  FROM trips tr
)
SELECT city, ride_type, count(DISTINCT trip_id) AS trips, sum(k)::BIGINT AS support_contacts,
  ((2 * sum(k) * 100000 + count(DISTINCT trip_id)) // (2 * count(DISTINCT trip_id))) / 100.0
    AS contacts_per_1000_trips
FROM per_trip GROUP BY city, ride_type
