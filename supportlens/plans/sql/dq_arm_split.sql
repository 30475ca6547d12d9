SELECT experiment_group, count(*) AS assignment_count FROM experiment_assignments GROUP BY experiment_group
