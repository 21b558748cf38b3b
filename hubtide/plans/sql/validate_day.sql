WITH b AS (
    SELECT source_day, count(*) AS rows, count(*) FILTER (WHERE id IS NULL) AS null_id,
           count(*) FILTER (WHERE created_at IS NULL) AS null_time,
           count(*) FILTER (WHERE user_name IS NULL) AS null_user,
           count(*) FILTER (WHERE repo_id IS NULL) AS null_repo,
           count(*) FILTER (WHERE repo_name IS NULL OR repo_name = '') AS bad_repo_name,
           count(*) FILTER (WHERE event_date IS NOT NULL AND event_date <> source_day) AS off_day
    FROM (SELECT * REPLACE (timezone('UTC', created_at) AS created_at) FROM activity_history) activity_history GROUP BY 1),
  d AS (SELECT source_day, count(*) AS dr FROM (SELECT DISTINCT * FROM (SELECT * REPLACE (timezone('UTC', created_at) AS created_at) FROM activity_history) activity_history) GROUP BY 1),
  r AS (SELECT source_day, count(*) AS ri FROM (
          SELECT source_day, id FROM (SELECT * REPLACE (timezone('UTC', created_at) AS created_at) FROM activity_history) activity_history WHERE id IS NOT NULL GROUP BY 1, 2 HAVING count(*) > 1)
        GROUP BY 1)
SELECT b.*, b.rows - d.dr AS repeated, coalesce(r.ri, 0) AS repeated_ids
FROM b JOIN d USING (source_day) LEFT JOIN r USING (source_day)
