SELECT id, type, created_at::TIMESTAMP AS created_at, user_name, repo_id, lake_file, copies FROM (
  SELECT id, type, created_at, actor.login AS user_name, repo.id AS repo_id, lake_file,
         row_number() OVER (PARTITION BY id ORDER BY CAST(regexp_extract(lake_file, 'data/(\d{4}-\d{2}-\d{2})/', 1) AS DATE), CAST(regexp_extract(lake_file, '-(\d{1,2})\.json\.gz$', 1) AS INTEGER), lake_file, type NULLS LAST,
                            created_at NULLS LAST, actor.login NULLS LAST, repo.id NULLS LAST) AS rn,
         count(*) OVER (PARTITION BY id) AS copies
  FROM (SELECT * REPLACE (timezone('UTC', created_at) AS created_at) FROM hub_events) hub_events WHERE id IS NOT NULL) WHERE rn = 1
