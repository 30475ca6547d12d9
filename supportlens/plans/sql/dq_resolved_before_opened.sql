SELECT 'resolved_before_opened' AS check_name, count(*) AS issue_count FROM support_tickets WHERE resolved_at < opened_at
