WITH f AS (SELECT id, created_at, actor_id, type FROM (
    SELECT id, created_at, actor.id AS actor_id, type,
           row_number() OVER (PARTITION BY id ORDER BY created_at, actor.id, type NULLS FIRST) AS rn
    FROM (SELECT * REPLACE (timezone('UTC', created_at) AS created_at) FROM hub_events) hub_events
    WHERE id IS NOT NULL AND created_at IS NOT NULL AND actor.id IS NOT NULL) WHERE rn = 1),
  w AS (SELECT DISTINCT actor_id, CAST(date_trunc('week', created_at) AS DATE) AS week FROM f),
  c AS (SELECT actor_id, min(week) AS cohort_week FROM w GROUP BY 1),
  s AS (SELECT cohort_week, count(*) AS cohort_size FROM c GROUP BY 1),
  lw AS (SELECT max(week) AS last_week FROM w),
  g AS (SELECT cohort_week, cohort_size,
               unnest(generate_series(0, CAST((last_week - cohort_week) / 7 AS BIGINT))) AS week_offset FROM s, lw),
  h AS (SELECT c.cohort_week, CAST((w.week - c.cohort_week) / 7 AS BIGINT) AS week_offset, count(*) AS active
        FROM w JOIN c USING (actor_id) GROUP BY 1, 2)
SELECT g.cohort_week, CAST(g.week_offset AS INTEGER) AS week_offset, g.cohort_size,
       coalesce(h.active, 0) AS active, coalesce(h.active, 0) / g.cohort_size AS retention
FROM g LEFT JOIN h USING (cohort_week, week_offset)
