-- Tickets matched to a trip per 1,000 trips, over all trips.
WITH c AS (
  SELECT count(*) AS support_contacts FROM support_tickets s
  WHERE s.trip_id IN (SELECT trip_id FROM trips)
), n AS (SELECT count(DISTINCT trip_id) AS trips FROM trips)
SELECT c.support_contacts, n.trips,
  CASE WHEN n.trips > 0 THEN ((2 * c.support_contacts * 100000 + n.trips) // (2 * n.trips)) / 100.0 END
    AS contacts_per_1000_trips
FROM c, n
