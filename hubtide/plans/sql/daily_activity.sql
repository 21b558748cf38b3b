SELECT strftime(created_at, '%Y-%m-%d') AS day, dayname(created_at) AS weekday, type, count(*) AS events,
       CAST(sum(count_commits) AS BIGINT) AS commits, count(DISTINCT user_name) AS users
FROM (SELECT * REPLACE (timezone('UTC', created_at) AS created_at) FROM activity_history) activity_history GROUP BY 1, 2, 3
