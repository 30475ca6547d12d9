SELECT 'assignment_ticket_fk' AS check_name, count(*) AS issue_count FROM experiment_assignments a
WHERE a.ticket_id IS NULL OR NOT EXISTS (SELECT 1 FROM support_tickets s WHERE s.ticket_id = a.ticket_id)
UNION ALL SELECT 'pre_launch_assignments', count(*) FROM experiment_assignments WHERE assigned_at < TIMESTAMP '2026-04-01 00:00:00'
UNION ALL SELECT 'invalid_arm', count(*) FROM experiment_assignments
WHERE experiment_group IS NOT NULL AND experiment_group NOT IN ('Control', 'Treatment')
