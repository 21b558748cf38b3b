WITH b AS (
    SELECT id, lake_file, repo.id AS repo_id, created_at,
           CASE WHEN json_type(payload, '$.issue.number') IN ('UBIGINT', 'BIGINT')
                THEN CAST(json_extract_string(payload, '$.issue.number') AS BIGINT) END AS number,
           json_extract_string(payload, '$.action') AS action,
           coalesce(TRY_CAST(json_extract(payload, '$.pull_request.merged') AS BOOLEAN), false) AS merged
    FROM (SELECT * REPLACE (timezone('UTC', created_at) AS created_at) FROM hub_events) hub_events
    WHERE type = 'IssuesEvent'),
  f AS (SELECT * FROM b WHERE repo_id IS NOT NULL AND created_at IS NOT NULL AND number IS NOT NULL
        QUALIFY id IS NULL OR row_number() OVER (PARTITION BY id ORDER BY
            CAST(regexp_extract(lake_file, 'data/(\d{4}-\d{2}-\d{2})/', 1) AS DATE),
            CAST(regexp_extract(lake_file, '-(\d{1,2})\.json\.gz$', 1) AS INTEGER), lake_file,
            created_at, repo_id, number, action NULLS LAST, merged) = 1),
  o AS (SELECT repo_id, number, min(created_at) AS opened_at FROM f WHERE action = 'opened' GROUP BY 1, 2),
  c AS (SELECT o.repo_id, o.number, f.created_at AS closed_at, f.merged,
               row_number() OVER (PARTITION BY o.repo_id, o.number ORDER BY f.created_at, f.merged) AS rn
        FROM o JOIN f ON f.repo_id = o.repo_id AND f.number = o.number
        WHERE f.action = 'closed' AND f.created_at >= o.opened_at)
SELECT o.repo_id, o.number, o.opened_at::TIMESTAMP AS opened_at, c.closed_at::TIMESTAMP AS closed_at,
       CAST(epoch(c.closed_at) - epoch(o.opened_at) AS BIGINT) AS seconds_to_close
FROM o LEFT JOIN c ON c.repo_id = o.repo_id AND c.number = o.number AND c.rn = 1
