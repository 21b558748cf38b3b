SELECT strftime(created_at, '%Y-%m-%d') AS day, org_exists, count(*) AS events,
       CAST(sum(count_commits) AS BIGINT) AS commits
FROM (SELECT * REPLACE (timezone('UTC', created_at) AS created_at) FROM activity_history) activity_history GROUP BY 1, 2
