-- Satisfied share of valid survey responses.
SELECT count(*) AS valid_survey_responses, count(*) FILTER (WHERE csat_score >= 4) AS satisfied_responses,
  CASE WHEN count(*) > 0 THEN ((2 * count(*) FILTER (WHERE csat_score >= 4) * 10000 + count(*)) // (2 * count(*))) / 100.0 END
    AS csat_pct
FROM customer_feedback WHERE csat_score BETWEEN 1 AND 5
