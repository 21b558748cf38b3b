WITH f AS (SELECT id, created_at, actor_id, type FROM (
    SELECT id, created_at, actor.id AS actor_id, type,
           row_number() OVER (PARTITION BY id ORDER BY created_at, actor.id, type NULLS FIRST) AS rn
    FROM (SELECT * REPLACE (timezone('UTC', created_at) AS created_at) FROM hub_events) hub_events
    WHERE id IS NOT NULL AND created_at IS NOT NULL AND actor.id IS NOT NULL) WHERE rn = 1),
  d AS (SELECT DISTINCT CAST(created_at AS DATE) AS day, actor_id FROM f),
  days AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM d)
SELECT days.day,
       (SELECT count(*) FROM d WHERE d.day = days.day) AS daily_actors,
       (SELECT count(DISTINCT actor_id) FROM d WHERE d.day BETWEEN days.day - 6 AND days.day) AS active_7d
FROM days
