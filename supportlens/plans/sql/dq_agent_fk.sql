SELECT 'event_agent_fk' AS check_name, count(*) AS issue_count FROM support_events e
WHERE e.agent_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM agents a WHERE a.agent_id = e.agent_id)
UNION ALL SELECT 'initial_agent_fk', count(*) FROM support_tickets s
WHERE s.initial_agent_id IS NULL OR NOT EXISTS (SELECT 1 FROM agents a WHERE a.agent_id = s.initial_agent_id)
