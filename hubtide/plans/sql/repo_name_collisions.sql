SELECT split_part(repo.name, '/', 2) AS repo_name, count(DISTINCT repo.id) AS repo_ids,
       count(DISTINCT split_part(repo.name, '/', 1)) AS owners, count(*) AS rows
FROM (SELECT * REPLACE (timezone('UTC', created_at) AS created_at) FROM hub_events) hub_events WHERE repo.id IS NOT NULL AND repo.name LIKE '%/%'
GROUP BY 1 HAVING count(DISTINCT repo.id) >= 2
