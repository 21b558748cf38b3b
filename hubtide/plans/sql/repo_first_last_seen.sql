SELECT repo.id AS repo_id, min(created_at)::TIMESTAMP AS first_seen, max(created_at)::TIMESTAMP AS last_seen,
       count(DISTINCT id) AS events, count(DISTINCT actor.id) AS actors, count(*) AS rows
FROM (SELECT * REPLACE (timezone('UTC', created_at) AS created_at) FROM hub_events) hub_events WHERE repo.id IS NOT NULL GROUP BY 1
