WITH p AS (SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY CAST(regexp_extract(lake_file, 'data/(\d{4}-\d{2}-\d{2})/', 1) AS DATE), CAST(regexp_extract(lake_file, '-(\d{1,2})\.json\.gz$', 1) AS INTEGER), lake_file,
        type NULLS LAST, created_at NULLS LAST, actor NULLS LAST, repo NULLS LAST,
        payload NULLS LAST, public NULLS LAST, org NULLS LAST) AS rn
    FROM (SELECT * REPLACE (timezone('UTC', created_at) AS created_at) FROM hub_events) hub_events WHERE id IS NOT NULL AND type = 'PushEvent') WHERE rn = 1),
  a AS (SELECT org.id AS org_id, actor.id AS actor_id, sum((CASE WHEN (CASE WHEN json_type(payload, '$.size') IN ('UBIGINT', 'BIGINT')
             THEN TRY_CAST(json_extract_string(payload, '$.size') AS BIGINT)
           WHEN json_type(payload, '$.size') = 'VARCHAR'
                AND regexp_full_match(json_extract_string(payload, '$.size'), '[+-]?[0-9]+')
             THEN TRY_CAST(json_extract_string(payload, '$.size') AS BIGINT) END) >= 1 THEN (CASE WHEN json_type(payload, '$.size') IN ('UBIGINT', 'BIGINT')
             THEN TRY_CAST(json_extract_string(payload, '$.size') AS BIGINT)
           WHEN json_type(payload, '$.size') = 'VARCHAR'
                AND regexp_full_match(json_extract_string(payload, '$.size'), '[+-]?[0-9]+')
             THEN TRY_CAST(json_extract_string(payload, '$.size') AS BIGINT) END) ELSE 0 END)) AS commits
        FROM p WHERE org.id IS NOT NULL AND actor.id IS NOT NULL GROUP BY 1, 2),
  l AS (SELECT org_id, login AS org_login FROM (
          SELECT org.id AS org_id, org.login AS login, row_number() OVER (PARTITION BY org.id
                 ORDER BY created_at DESC NULLS LAST, org.login DESC NULLS LAST) AS rn
          FROM p WHERE org.id IS NOT NULL AND actor.id IS NOT NULL) WHERE rn = 1),
  r AS (SELECT org_id, commits, row_number() OVER (PARTITION BY org_id ORDER BY commits DESC, actor_id) AS n,
               sum(commits) OVER (PARTITION BY org_id ORDER BY commits DESC, actor_id ROWS UNBOUNDED PRECEDING) AS running,
               sum(commits) OVER (PARTITION BY org_id) AS total FROM a),
  g AS (SELECT org_id, max(total) AS commits, count(*) AS contributors,
               min(CASE WHEN running * 2 >= total THEN n END) AS bus_factor FROM r GROUP BY 1)
SELECT g.org_id, l.org_login, CAST(g.commits AS BIGINT) AS commits, g.contributors,
       CAST(g.bus_factor AS INTEGER) AS bus_factor
FROM g JOIN l USING (org_id) WHERE g.commits > 0
