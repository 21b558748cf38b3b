SELECT id, CASE WHEN repo.name LIKE '%/%' THEN split_part(repo.name, '/', 2) END AS repo_name FROM (SELECT * REPLACE (timezone('UTC', created_at) AS created_at) FROM hub_events) hub_events
