SELECT event_type, count(*) AS event_count FROM support_events WHERE agent_id IS NULL GROUP BY event_type
