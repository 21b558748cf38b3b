WITH b AS (SELECT actor.id AS actor_id, actor.login AS login, created_at FROM (SELECT * REPLACE (timezone('UTC', created_at) AS created_at) FROM hub_events) hub_events
           WHERE actor.id IS NOT NULL AND actor.login IS NOT NULL AND created_at IS NOT NULL),
  v AS (SELECT actor_id, login, min(created_at) AS first FROM b GROUP BY 1, 2),
  a AS (SELECT actor_id, min(created_at) AS fs, max(created_at) AS ls FROM b GROUP BY 1)
SELECT v.actor_id, CAST(count(*) AS INTEGER) AS n_logins, list(v.login ORDER BY v.first, v.login) AS logins,
       a.fs::TIMESTAMP AS first_seen, a.ls::TIMESTAMP AS last_seen
FROM v JOIN a USING (actor_id) GROUP BY v.actor_id, a.fs, a.ls HAVING count(*) >= 2
