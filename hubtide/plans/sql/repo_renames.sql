WITH b AS (SELECT repo.id AS repo_id, repo.name AS name, created_at FROM (SELECT * REPLACE (timezone('UTC', created_at) AS created_at) FROM hub_events) hub_events
           WHERE repo.id IS NOT NULL AND repo.name IS NOT NULL AND created_at IS NOT NULL),
  v AS (SELECT repo_id, name, min(created_at) AS first FROM b GROUP BY 1, 2)
SELECT repo_id, CAST(count(*) AS INTEGER) AS n_names, list(name ORDER BY first, name) AS names,
       max(first)::TIMESTAMP AS renamed_at
FROM v GROUP BY 1 HAVING count(*) >= 2
