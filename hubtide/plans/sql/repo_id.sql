SELECT id, repo.id AS repo_id FROM (SELECT * REPLACE (timezone('UTC', created_at) AS created_at) FROM hub_events) hub_events
