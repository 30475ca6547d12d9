-- Valid score, satisfied flag and sentiment per survey response.
SELECT feedback_id, ticket_id,
  CASE WHEN csat_score BETWEEN 1 AND 5 THEN csat_score END AS csat_score,
  CASE WHEN csat_score IN (4, 5) THEN 1 WHEN csat_score IN (1, 2, 3) THEN 0 END AS csat_satisfied,
  CASE WHEN csat_score IN (4, 5) THEN 'positive' WHEN csat_score = 3 THEN 'neutral'
       WHEN csat_score IN (1, 2) THEN 'negative' END AS csat_category
FROM customer_feedback
