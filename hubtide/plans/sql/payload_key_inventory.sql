WITH u AS (SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY CAST(regexp_extract(lake_file, 'data/(\d{4}-\d{2}-\d{2})/', 1) AS DATE), CAST(regexp_extract(lake_file, '-(\d{1,2})\.json\.gz$', 1) AS INTEGER), lake_file,
        type NULLS LAST, created_at NULLS LAST, actor NULLS LAST, repo NULLS LAST,
        payload NULLS LAST, public NULLS LAST, org NULLS LAST) AS rn
    FROM (SELECT * REPLACE (timezone('UTC', created_at) AS created_at) FROM hub_events) hub_events WHERE id IS NOT NULL) WHERE rn = 1),
  t AS (SELECT type, count(*) AS n FROM u GROUP BY 1),
  k AS (SELECT type, key, count(*) AS events FROM (
          SELECT DISTINCT id, type, unnest(json_keys(payload)) AS key FROM u
          WHERE payload IS NOT NULL AND json_type(payload) = 'OBJECT') GROUP BY 1, 2)
SELECT k.type, k.key, k.events, k.events / t.n AS share FROM k JOIN t ON k.type IS NOT DISTINCT FROM t.type
