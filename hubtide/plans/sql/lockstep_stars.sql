WITH s AS (SELECT actor.id AS a, CAST(repo.id AS BIGINT) AS r, epoch_us(min(created_at)) AS t FROM hub_events
           WHERE type = 'WatchEvent' AND actor.id IS NOT NULL AND repo.id IS NOT NULL AND created_at IS NOT NULL GROUP BY ALL),
  p AS (SELECT x.a, y.a AS b, x.r FROM s x JOIN s y ON x.r = y.r AND x.a != y.a AND abs(x.t - y.t) <= 3 * 86400000000),
  l AS (SELECT r, count(DISTINCT a) AS n FROM p WHERE (a, b) IN (SELECT (a, b) FROM p GROUP BY a, b HAVING count(*) >= 2) GROUP BY r)
SELECT s.r AS repo_id, count(*) AS stars, coalesce(any_value(l.n), 0) AS lockstep_stars, coalesce(any_value(l.n), 0) / count(*) AS lockstep_share
FROM s LEFT JOIN l ON s.r = l.r GROUP BY s.r
