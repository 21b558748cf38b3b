WITH p AS (SELECT (CASE WHEN (CASE WHEN json_type(payload, '$.size') IN ('UBIGINT', 'BIGINT')
             THEN TRY_CAST(json_extract_string(payload, '$.size') AS BIGINT)
           WHEN json_type(payload, '$.size') = 'VARCHAR'
                AND regexp_full_match(json_extract_string(payload, '$.size'), '[+-]?[0-9]+')
             THEN TRY_CAST(json_extract_string(payload, '$.size') AS BIGINT) END) >= 1 THEN (CASE WHEN json_type(payload, '$.size') IN ('UBIGINT', 'BIGINT')
             THEN TRY_CAST(json_extract_string(payload, '$.size') AS BIGINT)
           WHEN json_type(payload, '$.size') = 'VARCHAR'
                AND regexp_full_match(json_extract_string(payload, '$.size'), '[+-]?[0-9]+')
             THEN TRY_CAST(json_extract_string(payload, '$.size') AS BIGINT) END) ELSE 0 END) AS n FROM (SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY CAST(regexp_extract(lake_file, 'data/(\d{4}-\d{2}-\d{2})/', 1) AS DATE), CAST(regexp_extract(lake_file, '-(\d{1,2})\.json\.gz$', 1) AS INTEGER), lake_file,
        type NULLS LAST, created_at NULLS LAST, actor NULLS LAST, repo NULLS LAST,
        payload NULLS LAST, public NULLS LAST, org NULLS LAST) AS rn
    FROM (SELECT * REPLACE (timezone('UTC', created_at) AS created_at) FROM hub_events) hub_events WHERE id IS NOT NULL AND type = 'PushEvent') WHERE rn = 1)),
  b AS (SELECT CASE WHEN n = 0 THEN '0' WHEN n = 1 THEN '1' WHEN n <= 5 THEN '2-5' WHEN n <= 20 THEN '6-20'
                    WHEN n <= 100 THEN '21-100' ELSE '>100' END AS bucket FROM p)
SELECT bucket, count(*) AS pushes, count(*) / sum(count(*)) OVER () AS share FROM b GROUP BY 1
