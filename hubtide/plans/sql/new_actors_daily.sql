WITH f AS (SELECT id, created_at, actor_id, type FROM (
    SELECT id, created_at, actor.id AS actor_id, type,
           row_number() OVER (PARTITION BY id ORDER BY created_at, actor.id, type NULLS FIRST) AS rn
    FROM (SELECT * REPLACE (timezone('UTC', created_at) AS created_at) FROM hub_events) hub_events
    WHERE id IS NOT NULL AND created_at IS NOT NULL AND actor.id IS NOT NULL) WHERE rn = 1),
  a AS (SELECT actor_id, min(CAST(created_at AS DATE)) AS day FROM f GROUP BY 1),
  n AS (SELECT day, count(*) AS new_actors FROM a GROUP BY 1)
SELECT day, new_actors, CAST(sum(new_actors) OVER (ORDER BY day) AS BIGINT) AS total_actors FROM n
