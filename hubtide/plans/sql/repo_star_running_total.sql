WITH s AS (SELECT repo.id AS repo_id, actor.id AS aid, min(created_at) AS starred_at FROM (SELECT * REPLACE (timezone('UTC', created_at) AS created_at) FROM hub_events) hub_events
           WHERE type = 'WatchEvent' AND repo.id IS NOT NULL AND actor.id IS NOT NULL AND created_at IS NOT NULL
           GROUP BY 1, 2),
  d AS (SELECT repo_id, CAST(starred_at AS DATE) AS day, count(*) AS new_stars FROM s GROUP BY 1, 2)
SELECT repo_id, day, new_stars, CAST(sum(new_stars) OVER (PARTITION BY repo_id ORDER BY day) AS BIGINT) AS total_stars
FROM d
