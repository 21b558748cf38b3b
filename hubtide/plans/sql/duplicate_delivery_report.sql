WITH e AS (SELECT * FROM (SELECT * REPLACE (timezone('UTC', created_at) AS created_at) FROM hub_events) hub_events WHERE id IS NOT NULL),
  g AS (SELECT id, count(*) AS copies, count(DISTINCT lake_file) AS files FROM e GROUP BY id HAVING count(*) > 1),
  f AS (SELECT id, lake_file AS first_file FROM (
          SELECT id, lake_file, row_number() OVER (PARTITION BY id ORDER BY CAST(regexp_extract(lake_file, 'data/(\d{4}-\d{2}-\d{2})/', 1) AS DATE), CAST(regexp_extract(lake_file, '-(\d{1,2})\.json\.gz$', 1) AS INTEGER), lake_file) AS rn FROM e)
        WHERE rn = 1),
  v AS (SELECT id, count(*) AS variants FROM (
          SELECT DISTINCT id, type, created_at, actor, repo, payload, public, org FROM e) GROUP BY id)
SELECT g.id, g.copies, g.files, f.first_file, v.variants = 1 AS identical
FROM g JOIN f USING (id) JOIN v USING (id)
