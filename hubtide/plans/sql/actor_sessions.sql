WITH f AS (SELECT id, created_at, actor_id, type FROM (
    SELECT id, created_at, actor.id AS actor_id, type,
           row_number() OVER (PARTITION BY id ORDER BY created_at, actor.id, type NULLS FIRST) AS rn
    FROM (SELECT * REPLACE (timezone('UTC', created_at) AS created_at) FROM hub_events) hub_events
    WHERE id IS NOT NULL AND created_at IS NOT NULL AND actor.id IS NOT NULL) WHERE rn = 1),
  o AS (SELECT *, lag(created_at) OVER (PARTITION BY actor_id ORDER BY created_at, id) AS prev FROM f),
  s AS (SELECT *, sum(CASE WHEN prev IS NULL OR epoch(created_at) - epoch(prev) > 1800 THEN 1 ELSE 0 END)
                  OVER (PARTITION BY actor_id ORDER BY created_at, id ROWS UNBOUNDED PRECEDING) AS session_no
        FROM o)
SELECT actor_id, CAST(session_no AS INTEGER) AS session_no, min(created_at)::TIMESTAMP AS session_start,
       max(created_at)::TIMESTAMP AS session_end, count(*) AS events, count(DISTINCT type) AS types
FROM s GROUP BY 1, 2
