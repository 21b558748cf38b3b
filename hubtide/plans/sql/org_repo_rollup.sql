SELECT CASE GROUPING(org_login, repo_id) WHEN 0 THEN 'repo' WHEN 1 THEN 'org' ELSE 'all' END AS level,
       org_login, repo_id, count(DISTINCT id) AS events
FROM (SELECT CASE WHEN org IS NOT NULL THEN org.login END AS org_login, repo.id AS repo_id, id
      FROM (SELECT * REPLACE (timezone('UTC', created_at) AS created_at) FROM hub_events) hub_events WHERE id IS NOT NULL)
GROUP BY ROLLUP (org_login, repo_id)
