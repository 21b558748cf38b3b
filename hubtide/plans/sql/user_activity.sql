SELECT user_name, count(*) AS events, CAST(sum(count_commits) AS BIGINT) AS commits,
       count(DISTINCT repo_id) AS repos
FROM (SELECT * REPLACE (timezone('UTC', created_at) AS created_at) FROM activity_history) activity_history GROUP BY 1
