WITH p AS (SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY CAST(regexp_extract(lake_file, 'data/(\d{4}-\d{2}-\d{2})/', 1) AS DATE), CAST(regexp_extract(lake_file, '-(\d{1,2})\.json\.gz$', 1) AS INTEGER), lake_file,
        type NULLS LAST, created_at NULLS LAST, actor NULLS LAST, repo NULLS LAST,
        payload NULLS LAST, public NULLS LAST, org NULLS LAST) AS rn
    FROM (SELECT * REPLACE (timezone('UTC', created_at) AS created_at) FROM hub_events) hub_events WHERE id IS NOT NULL AND type = 'PushEvent') WHERE rn = 1),
  a AS (SELECT actor.id AS actor_id, CAST(sum((CASE WHEN (CASE WHEN json_type(payload, '$.size') IN ('UBIGINT', 'BIGINT')
             THEN TRY_CAST(json_extract_string(payload, '$.size') AS BIGINT)
           WHEN json_type(payload, '$.size') = 'VARCHAR'
                AND regexp_full_match(json_extract_string(payload, '$.size'), '[+-]?[0-9]+')
             THEN TRY_CAST(json_extract_string(payload, '$.size') AS BIGINT) END) >= 1 THEN (CASE WHEN json_type(payload, '$.size') IN ('UBIGINT', 'BIGINT')
             THEN TRY_CAST(json_extract_string(payload, '$.size') AS BIGINT)
           WHEN json_type(payload, '$.size') = 'VARCHAR'
                AND regexp_full_match(json_extract_string(payload, '$.size'), '[+-]?[0-9]+')
             THEN TRY_CAST(json_extract_string(payload, '$.size') AS BIGINT) END) ELSE 0 END)) AS BIGINT) AS commits, count(*) AS pushes
        FROM p WHERE actor.id IS NOT NULL GROUP BY 1),
  l AS (SELECT actor_id, login FROM (
          SELECT actor.id AS actor_id, actor.login AS login, row_number() OVER (PARTITION BY actor.id
                 ORDER BY created_at DESC NULLS LAST, actor.login DESC NULLS LAST) AS rn
          FROM p WHERE actor.id IS NOT NULL) WHERE rn = 1),
  r AS (SELECT a.actor_id, l.login, a.commits, a.pushes,
               CAST(rank() OVER (ORDER BY a.commits DESC) AS INTEGER) AS rank
        FROM a JOIN l USING (actor_id))
SELECT * FROM r WHERE rank <= 20
