-- Mean minutes to resolve per issue type for resolved tickets with a non-negative duration.
WITH r AS (
  SELECT issue_type, date_diff('microsecond', opened_at, resolved_at)::HUGEINT AS us
  FROM support_tickets WHERE status = 'resolved' AND resolved_at >= opened_at
)
SELECT issue_type, count(*) AS resolved_tickets,
  ((2 * sum(us) + count(*) * 600000) // (2 * count(*) * 600000)) / 100.0 AS avg_resolution_minutes
FROM r GROUP BY issue_type
