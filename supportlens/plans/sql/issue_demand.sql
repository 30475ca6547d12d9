-- Tickets matched to a trip per ride type and issue type.
SELECT tr.ride_type, s.issue_type, count(*) AS support_tickets
FROM support_tickets s JOIN trips tr ON tr.trip_id = s.trip_id
GROUP BY tr.ride_type, s.issue_type
