-- Tickets per (city, ride type) of trips, zero-ticket cells kept.
SELECT tr.city, tr.ride_type, count(s.ticket_id)::BIGINT AS support_tickets
FROM trips tr LEFT JOIN support_tickets s ON s.trip_id = tr.trip_id
GROUP BY tr.city, tr.ride_type
