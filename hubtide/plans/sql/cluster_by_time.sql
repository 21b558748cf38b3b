SELECT id, type, public, created_at::TIMESTAMP AS created_at, user_name, repo_id, repo_name, org_exists,
       count_commits, event_date, source_day FROM (SELECT * REPLACE (timezone('UTC', created_at) AS created_at) FROM activity_history) activity_history
