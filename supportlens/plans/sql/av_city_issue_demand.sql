-- AV tickets per city and issue.
SELECT tr.city, s.issue_type, count(*) AS av_support_tickets
FROM support_tickets s JOIN trips tr ON tr.trip_id = s.trip_id
WHERE tr.ride_type = 'AV'
GROUP BY tr.city, s.issue_type
