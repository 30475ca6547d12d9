-- Fractional minutes from open to resolve, null when unknown or negative.
SELECT ticket_id,
  CASE WHEN resolved_at >= opened_at THEN date_diff('microsecond', opened_at, resolved_at) / 60000000.0 END
    AS resolution_minutes
FROM support_tickets
